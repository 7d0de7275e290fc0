"""Event tables that change as a whole: one record names the folders that hold their rows.

Jobs that append to, rewrite or erase from stored tables write new folders
beside the old ones, then publish the next *snapshot*: a small JSON file that
lists, for each table and date, the folders in force. Publishing is one rename,
so all tables of a change switch together; a job stopped at any moment before
leaves the former snapshot in force, and its half-written folders are never read.

::

    <root>/registered/date=2024-12-01/...            written by the first ingest
    <root>/changes/<key>/registered/date=.../...     written by a later change
    <root>/changes/<key>/registered/batch=.../...    written for many changes at once, then by date
    <root>/snapshots/00000002.json                   names the folders in force

Tables may have any columns; those without a ``date`` are one part. The file
system must rename atomically without replacing (HDFS does). Folders that no
snapshot in force names any more are listed by :func:`superseded_folders` and
are the operator's to delete.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.sources.commit import _Fs
from eventlens.sources.tables import cluster_by_date

#: The part of a table without dates.
WHOLE = ""
Parts = dict[str, list[str]]


@dataclass(frozen=True)
class Snapshot:
    """The folders of each table's parts (``date=...``), and what the change that made it did.

    ``progress`` holds the last micro-batch of each stream that writes here.
    """

    version: int = 0
    tables: dict[str, Parts] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    note: dict = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)


class ConcurrentChange(RuntimeError):
    """Another job published a snapshot first; run the change again."""


def _folder(root: str) -> str:
    return f"{root.rstrip('/')}/snapshots"


def current(spark: SparkSession, root: str) -> Snapshot:
    """The snapshot in force; an empty one where nothing is stored."""
    fs = _Fs(spark, root)
    versions = [name for name in fs.children(_folder(root)) if name.endswith(".json") and name[0].isdigit()]
    return Snapshot(**json.loads(fs.read_text(f"{_folder(root)}/{max(versions)}"))) if versions else Snapshot()


def adopt(spark: SparkSession, root: str, tables: dict[str, T.StructType]) -> Snapshot:
    """Take date-partitioned tables under ``<root>/<name>`` as the first snapshot."""
    fs = _Fs(spark, root)
    base = current(spark, root)
    if base.version:
        return base
    parts = {name: {day: [f"{name}/{day}"] for day in fs.children(f"{root}/{name}") if day.startswith("date=")} for name in tables}
    return publish(spark, root, base, parts, {name: schema.jsonValue() for name, schema in tables.items()})


def publish(
    spark: SparkSession,
    root: str,
    base: Snapshot,
    changed: dict[str, Parts],
    schemas: dict[str, dict] | None = None,
    note: dict | None = None,
    progress: dict[str, int] | None = None,
) -> Snapshot:
    """Put ``changed`` parts in force on top of ``base``; a part without folders is gone."""
    tables = {name: dict(parts) for name, parts in base.tables.items()}
    for name, parts in changed.items():
        held = tables.setdefault(name, {})
        held.update(parts)
        for part in [part for part, folders in held.items() if not folders]:
            del held[part]
    new = Snapshot(base.version + 1, tables, {**base.schemas, **(schemas or {})}, note or {}, {**base.progress, **(progress or {})})
    fs = _Fs(spark, root)
    target, draft = f"{_folder(root)}/{new.version:08d}.json", f"{_folder(root)}/draft-{uuid.uuid4().hex}"
    if not fs.create_exclusive(draft, json.dumps(new.__dict__)):
        raise FileExistsError(draft)
    if fs.exists(target) or not fs.fs.rename(fs.path(draft), fs.path(target)):
        raise ConcurrentChange(f"{root} has a snapshot {new.version} already")
    return new


def write_parts(rows: DataFrame, root: str, name: str, key: str, clustered: bool = False) -> Parts:
    """Write rows to a new folder, by ``date`` if they have one; its parts, for :func:`publish`."""
    base, folder = root.rstrip("/"), f"changes/{key}/{name}"
    if "date" not in rows.columns:
        rows.write.parquet(f"{base}/{folder}")
        return {WHOLE: [folder]}
    (rows if clustered else cluster_by_date(rows)).write.partitionBy("date").parquet(f"{base}/{folder}")
    return {day: [f"{folder}/{day}"] for day in _Fs(rows.sparkSession, root).children(f"{base}/{folder}") if day.startswith("date=")}


def write_batches(rows: DataFrame, root: str, name: str, key: str) -> dict[int, Parts]:
    """Write the rows of many batches, told apart by ``batch``, in one job; each batch's parts, for :func:`publish`."""
    base, folder, fs = root.rstrip("/"), f"changes/{key}/{name}", _Fs(rows.sparkSession, root)
    dated = "date" in rows.columns
    writer = rows.hint("rebalance", "batch", "date").write.partitionBy("batch", "date") if dated else rows.write.partitionBy("batch")
    writer.parquet(f"{base}/{folder}")
    found = {}
    for batch in fs.children(f"{base}/{folder}"):
        if batch.startswith("batch="):
            days = [day for day in fs.children(f"{base}/{folder}/{batch}") if day.startswith("date=")] if dated else []
            found[int(batch[6:])] = {day: [f"{folder}/{batch}/{day}"] for day in days} if dated else {WHOLE: [f"{folder}/{batch}"]}
    return found


def added(base: Snapshot, name: str, parts: Parts) -> Parts:
    """``parts`` beside what ``base`` holds for the same dates."""
    held = base.tables.get(name, {})
    return {part: [*held.get(part, []), *folders] for part, folders in parts.items()}


def new_key(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex}"


def part_name(date) -> str:
    """The part that holds a date's rows; those without a date have one of their own."""
    return f"date={'__HIVE_DEFAULT_PARTITION__' if date is None else date}"


def read(spark: SparkSession, root: str, name: str, snapshot: Snapshot | None = None, parts: list[str] | None = None) -> DataFrame:
    """A table as its snapshot has it, or only some of its parts: no other folder is listed or read."""
    snapshot = snapshot or current(spark, root)
    schema = T.StructType.fromJson(snapshot.schemas[name])
    held = snapshot.tables.get(name, {})
    folders = [folder for part in (held if parts is None else parts) for folder in held.get(part, [])]
    if not folders:
        return spark.createDataFrame([], schema)
    inside = T.StructType([column for column in schema if column.name != "date"])
    rows = spark.read.schema(inside).parquet(*(f"{root.rstrip('/')}/{folder}" for folder in folders))
    if "date" in schema.names:
        rows = rows.withColumn("date", F.regexp_extract("_metadata.file_path", "/date=([0-9-]+)/[^/]*$", 1).try_cast("date"))
    return rows.select(*schema.names)


def superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders that earlier snapshots name and the one in force does not."""
    fs = _Fs(spark, root)
    named = lambda snapshot: {folder for parts in snapshot.tables.values() for folders in parts.values() for folder in folders}
    earlier = [Snapshot(**json.loads(fs.read_text(f"{_folder(root)}/{name}"))) for name in fs.children(_folder(root)) if name[0].isdigit()]
    return sorted(set().union(*map(named, earlier)) - named(current(spark, root)))
