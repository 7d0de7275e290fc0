"""eventlens: client event-log ingestion and user-retention analytics on Spark.

The package is a set of lazy DataFrame and Column functions built from Spark's
own expressions:

* ``eventlens.functions`` - column expressions: JSON line parsing, UTC dates,
  calendar periods and the legacy text period keys, rounding.
* ``eventlens.sources`` - schemas, readers and writers for the raw log and the
  two date-partitioned event tables.
* ``eventlens.operators`` - relational building blocks: event splitting,
  retention, cohorts, activity, data quality and approximate counts.
* ``eventlens.plans`` - end-to-end batch jobs (ingest variants, reports) that
  read tables from a folder and return a DataFrame.
* ``eventlens.streaming`` - Structured Streaming versions of the ingest,
  de-duplication, watermarked counts and retention.

``python -m eventlens ingest|retention`` runs the two batch jobs from the
command line.
"""

__version__ = "0.1.0"
