"""End-to-end jobs: each reads tables from a folder and returns a DataFrame.

``sql/`` holds, per report, an independent SQL statement of the same result
over views named ``registered``, ``app_loaded`` and ``event_log``; the test
suite runs it with DuckDB and compares.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL statement for report ``name``."""
    return with_parts((SQL_DIR / f"{name}.sql").read_text())


def with_parts(text: str) -> str:
    """SQL text with each ``{name}`` replaced by the reference statement of that name."""
    return re.sub(r"\{([a-z_]+)\}", lambda found: reference_sql(found[1]), text)
