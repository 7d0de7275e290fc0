"""Parsing raw JSON-lines event text into typed columns.

A raw line is usable when it is exactly one JSON object, with nothing but white
space around it; where it repeats a field name, the last one counts. Fields follow the
raw schema (seven text fields). The rules, applied per line:

* ``event``, ``timestamp``, ``device_type``, ``browser_version``, ``channel``
  and ``campaign`` take the decoded JSON string value unchanged; an absent
  field, JSON null or a non-string value gives null; extra fields are ignored.
* ``initiator_id`` is a JSON integer, or a string holding an integer with
  optional surrounding white space, within BIGINT range and read without loss
  of digits; anything else (decimals, text, booleans, objects) is null.
* ``time`` is the ``timestamp`` text when it has exactly the form
  ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` with a valid calendar date, read as UTC;
  anything else is null.
* ``date`` is the UTC date of ``time``.

The line is parsed once into Spark's VARIANT type, which keeps JSON value
types exactly (integers, decimals, strings) and so needs no Python code.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.periods import utc_date
from eventlens.sources.schemas import RAW_FIELDS

# The one timestamp text form the log is meant to carry.
TIMESTAMP_TEXT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
INTEGER_TEXT_RE = r"^\s*([+-]?[0-9]+)\s*$"
OBJECT_START_RE = r"^\s*\{"

_VARIANT = "_v"
_JSON_SPACE = re.compile(r"[ \t\n\r]*")


def _field(name: str) -> Column:
    return F.try_variant_get(F.col(_VARIANT), f"$.{name}", "variant")


def string_field(name: str) -> Column:
    """Decoded string value of a top-level field; null unless it is a JSON string."""
    f = _field(name)
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def integer_id(name: str = "initiator_id") -> Column:
    """BIGINT from a JSON integer or integer text; null for anything else, 5.0 included."""
    value = _field(name)
    text = F.when(F.schema_of_variant(value).isin("BIGINT", "STRING"), F.try_variant_get(value, "$", "string"))
    digits = F.regexp_extract(text, INTEGER_TEXT_RE, 1)
    return F.when(text.rlike(INTEGER_TEXT_RE), digits.try_cast("bigint"))


def as_text(name: str) -> Column:
    """A top-level field's value as text, whatever its JSON type; null if absent or null."""
    return F.try_variant_get(_field(name), "$", "string")


def event_time(ts) -> Column:
    """UTC TIMESTAMP from exact ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` text, else null.

    The trailing ``Z`` is parsed as the UTC offset, so the instant does not
    depend on the session time zone; invalid calendar dates give null.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.when(ts.rlike(TIMESTAMP_TEXT_RE), F.try_to_timestamp(ts, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))


def _line_values(df: DataFrame, line_col: str, keep: list[str]) -> DataFrame:
    """``keep`` columns and each line's value, null unless the line is one JSON object.

    Sets ``spark.sql.variant.allowDuplicateKeys`` in the session, without which
    Spark takes an object that repeats a field name for invalid.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line = F.col(line_col)
    # The parser stops at the end of the first value. With the line inside a list, anything
    # after the object ends the list early or takes the place of the line's hash, which must follow.
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), F.xxhash64(line), F.lit("]")))
    staged = df.select(*keep, F.when(line.rlike(OBJECT_START_RE), listed).alias("_listed"), F.xxhash64(line).alias("_hash"))
    whole = F.try_variant_get("_listed", "$[1]", "long") == F.col("_hash")
    value = F.when(whole, F.try_variant_get("_listed", "$[0]", "variant"))
    # Filters on the parsed fields stay above the explosion of this one-item list. Without it
    # Spark copies them below the parse, with a further parse of the line in each copy.
    return staged.select(*keep, F.explode(F.array(value)).alias(_VARIANT))


def parse_lines(df: DataFrame, line_col: str = "line", keep: list[str] | None = None, typed_id: bool = True) -> DataFrame:
    """Parse a column of raw JSON lines.

    Returns ``keep`` columns (default: all input columns) followed by
    ``is_object`` (the line is one JSON object), the seven raw fields with
    ``initiator_id`` typed BIGINT, ``time`` and ``date``. Fields are null on
    lines that are not one JSON object. Without ``typed_id`` the id stays text
    as received, so that ids which are no integers can be seen.
    """
    keep = list(df.columns) if keep is None else keep
    fields = {name: string_field(name) for name in RAW_FIELDS[1:]}
    fields["initiator_id"] = integer_id() if typed_id else as_text("initiator_id")
    out = _line_values(df, line_col, keep).select(
        *keep,
        F.col(_VARIANT).isNotNull().alias("is_object"),
        *[fields[n].alias(n) for n in RAW_FIELDS],
    )
    return out.withColumn("time", event_time("timestamp")).withColumn("date", utc_date("time"))


def field_source(line: str, name: str) -> str | None:
    """The characters of a top-level field's value in a JSON object's text; of the last one, if repeated."""
    decoder, found = json.JSONDecoder(strict=False), None
    skip = lambda at: _JSON_SPACE.match(line, at).end()
    at = skip(line.index("{") + 1)
    while line[at] != "}":
        key, at = decoder.raw_decode(line, at)
        start = skip(skip(at) + 1)
        _, end = decoder.raw_decode(line, start)
        if key == name:
            found = line[start:end]
        at = skip(end)
        if line[at] == ",":
            at = skip(at + 1)
    return found


def unreadable_ids(event_log: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``raw_id`` of lines whose user id is there but no integer, as the client wrote it.

    A string gives its decoded text. Any other value gives its characters in the
    line, which the parsed value no longer has (``505.50``, ``1e3``); only those
    few lines are read once more, by Python.
    """

    @F.pandas_udf("string")
    def source(lines: pd.Series) -> pd.Series:
        return lines.map(lambda line: None if line is None else field_source(line, "initiator_id"))

    value = _field("initiator_id")
    kind = F.schema_of_variant(value)
    rows = _line_values(event_log, "line", [*keep, "line"]).where(value.isNotNull() & (kind != "VOID") & integer_id().isNull())
    text = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
    parts = rows.select(*keep, text.alias("text"), F.when(kind != "STRING", F.col("line")).alias("line"))
    return parts.select(*keep, F.coalesce("text", source("line")).alias("raw_id"))


def line_fields(event_log: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``field`` and ``type`` for each field of each line that is one JSON object.

    Types are string, integer, decimal, boolean, null, object and array. An
    integer has neither fraction nor exponent. Where the parsed number no longer
    tells (``1e3``, integers beyond 64 bits), the line is read once more as text.
    """
    values = _line_values(event_log, "line", [*keep, "line"]).where(F.col(_VARIANT).isNotNull())
    fields = values.select(*keep, "line", F.explode(F.try_variant_get(_VARIANT, "$", "map<string,variant>")).alias("field", "value"))
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    # a decimal within 64 bits would have been read as an integer if written as one
    unclear = (kind == "DOUBLE") | ((kind == "DECIMAL") & F.try_variant_get("value", "$", "long").isNull())
    same_name = F.filter(F.map_entries(F.from_json("line", "map<string,string>")), lambda entry: entry["key"] == F.col("field"))
    # as text, only numbers written as integers are digits alone; the last of repeated names counts
    digits = F.try_element_at(same_name, F.lit(-1))["value"].rlike("^-?[0-9]+$")
    names = {"STRING": "string", "BIGINT": "integer", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    plain = F.create_map(*[F.lit(text) for pair in names.items() for text in pair])[kind]
    return fields.select(*keep, "field", F.when(unclear & digits, "integer").otherwise(F.coalesce(plain, F.lit("decimal"))).alias("type"))


def parse_event_log(event_log: DataFrame) -> DataFrame:
    """The timestamped log: one row per line that is a JSON object, any event type."""
    parsed = parse_lines(event_log, keep=["line_id"])
    return parsed.where("is_object").select(
        "line_id",
        "event",
        "timestamp",
        "initiator_id",
        "device_type",
        "browser_version",
        "channel",
        "campaign",
        "time",
        "date",
    )
