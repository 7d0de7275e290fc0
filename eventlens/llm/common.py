"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import fresh_dir, shared_dir

#: Stands for a missing document id where ids are compared: later than any other.
NO_ID = 2**63 - 1

#: A run of ASCII white space, in Java's pattern syntax.
SPACE = r"[\x20\x09-\x0D]+"

_MULTIPLIER = 0x9E3779B97F4A7C15
_SECOND_MULTIPLIER = 0xC2B2AE3D27D4EB4F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settled(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the cluster's shared checkpoint folder.

    Later steps read the stored rows, so neither a second use nor a lost
    executor repeats the work before this point.
    """
    context = frame.sparkSession.sparkContext
    folder = shared_dir(frame.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` written as a table to the shared folder and read again.

    Takes a third of a checkpoint's disk for many rows of numbers, and lets
    Spark choose later joins by the table's size. The folder may be emptied once
    the results that depend on it are written.
    """
    path = fresh_dir(frame.sparkSession, "stored")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def boxed(documents: DataFrame) -> DataFrame:
    """``text``, and all other columns in one struct ``box``, so that no name clashes with a helper column."""
    others = [F.col(f"`{name}`") for name in documents.columns if name != "text"]
    return documents.select("text", F.struct(*others).alias("box"))


def unboxed(names: list[str]) -> list[Column]:
    """The columns ``names`` out of :func:`boxed` documents."""
    return [F.col("text") if name == "text" else F.col("box").getField(name).alias(name) for name in names]


def order_key(doc_id: str = "doc_id") -> Column:
    """The document id, or a value after all others where it is null."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_column(text: Column) -> Column:
    """The words of a text as an array; empty for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int, second: bool = False) -> np.ndarray:
    """One 64-bit hash for each run of ``length`` consecutive word hashes.

    ``second`` selects an independent hash function.
    """
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if second:
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    multiplier = _SECOND_MULTIPLIER if second else _MULTIPLIER
    total, factor = np.zeros(n, np.uint64), 1
    for j in range(length):
        total += hashes[j : j + n] * np.uint64(factor)
        factor = factor * multiplier % 2**64
    return mixed(total)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread each hash's information over all of its bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """A mask of ``size`` places, true where a span of ``length`` begins at a true start."""
    edges = np.zeros(size + 1, np.int32)
    places = np.flatnonzero(starts)
    np.add.at(edges, places, 1)
    np.add.at(edges, places + length, -1)
    return np.cumsum(edges[:-1]) > 0
