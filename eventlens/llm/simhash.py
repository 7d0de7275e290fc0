"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import boxed, order_key, settled, unboxed
from eventlens.llm.graph import components

SEED = 42


def fingerprint(words: list[bytes], shingle: int) -> int:
    """The 64-bit SimHash of a word sequence; 0 without words.

    Every run of ``shingle`` words (all words, if fewer) is hashed by XXH64; a
    bit is set if it is set in over half of the hashes.
    """
    if not words:
        return 0
    runs = list(zip(*(words[i:] for i in range(shingle)))) or [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64, len(runs))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, text_hash, fingerprint (long)`` of each document's lower-cased (A-Z) words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter(
                (fingerprint(body.as_py().lower().split(), shingle) for body in batch["body"]), np.uint64, batch.num_rows
            )
            columns = [batch["doc_id"], batch["text_hash"], pa.array(found.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    bodies = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    return bodies.mapInArrow(scan, f"doc_id {kind}, text_hash long, fingerprint long")


def segment_balls(distance: int, segments: int = 4) -> list[int]:
    """Bit masks that flip up to ``distance`` bits, listed segment by segment.

    The first is 0. A mask's flips may lie in one segment or, from two flips
    on, in several.
    """
    width = 64 // segments
    within = [[0, *(1 << bit for bit in range(s * width, (s + 1) * width))] for s in range(segments)]
    flips = [mask for ball in within for mask in ball[1:]]
    return [0, *(sum(chosen) for size in range(1, distance + 1) for chosen in combinations(flips, size))]


def fingerprint_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``max_distance`` bits apart.

    The index holds, for each fingerprint, the small Hamming balls around its
    segments: entries with up to half the allowed bits flipped. Two fingerprints
    within the distance meet in an entry half-way between them. Entries link
    their members to one of them, never all pairs, after a check of the complete
    distance; since ``distinct (fingerprint long)`` has no repeats, an entry has
    at most as many members as a ball has points (65 for two bits), however
    many documents are alike.
    """
    near, far = max_distance // 2, -(-max_distance // 2)
    masks = [mask - 2**64 if mask >= 2**63 else mask for mask in segment_balls(far)]
    flips = F.explode(F.array(*map(F.lit, masks)).cast("array<bigint>")).alias("flip")
    entries = distinct.select("fingerprint", flips).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("entry"), F.bit_count("flip").alias("flipped")
    )
    hub = F.min(F.when(F.col("flipped") <= near, F.col("fingerprint"))).over(Window.partitionBy("entry"))
    return (
        entries.withColumn("hub", hub)
        .where("hub <> fingerprint")
        .where(F.bit_count(F.col("hub").bitwiseXOR(F.col("fingerprint"))) <= max_distance)
        .select(F.col("hub").alias("a"), F.col("fingerprint").alias("b"))
        .distinct()
    )


def near_duplicates(documents: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of up to ``max_distance`` bits.

    Returns ``doc_id, text_hash, fingerprint (long), component`` (the group's
    least fingerprint) and ``component_id``, the least ``doc_id`` of the group,
    the document's own included. Null texts are empty; documents without words
    share the fingerprint 0. A group whose ids are all null has a null
    ``component_id``.
    """
    marked = settled(fingerprints(documents, shingle))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    labels = components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    grouped = distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(grouped.join(least, "component").drop("first"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component", "component_id"
    )


def keep_first_of_group(documents: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each near-duplicate group: that with the least ``doc_id``.

    All columns are kept. Of rows that repeat this id or the whole document one
    stays; a group without any id keeps one row too.
    """
    groups = near_duplicates(documents, shingle, max_distance)
    chosen = groups.groupBy("component").agg(F.min(F.struct(order_key().alias("_place"), F.col("text_hash").alias("_text"))).alias("_kept")).select("_kept.*")
    keyed = boxed(documents).withColumns({"_place": order_key("box.doc_id"), "_text": F.xxhash64("text")}).join(chosen, ["_place", "_text"], "left_semi")
    turn = F.row_number().over(Window.partitionBy("_place", "_text").orderBy("_place"))
    return keyed.withColumn("_turn", turn).where("_turn = 1").select(*unboxed(documents.columns))
