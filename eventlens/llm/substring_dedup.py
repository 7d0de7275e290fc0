"""Removal of word passages that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import covered, order_key, run_hashes, word_hashes

#: Remainders modulo 7 such that any two positions reach a listed remainder each by one common step below 7.
PERIOD, COVER = 7, (0, 1, 3)


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word covered by a ``window``-word passage of an earlier document.

    Passages are compared on the texts as given, not on what other removals
    leave; earlier means a smaller ``doc_id``. Only word runs that start at the
    cover positions modulo 7 are hashed and compared across documents. Two
    equal passages always have such a run at the same place in both, so the
    documents whose runs are unique need no further look; the others are
    extended to full passages around their shared runs and compared exactly
    (88-bit hashes).

    Returns ``doc_id, text, n_words, n_removed``: the kept words joined by one
    space. A null text is empty. A null ``doc_id`` counts as the last one. Rows
    that repeat a ``doc_id`` are parts of one document: they aren't compared
    with each other.
    """
    anchor_length = window - PERIOD + 1
    if anchor_length < 1:
        raise ValueError(f"window must be at least {PERIOD}")
    texts = documents.select(
        order_key().alias("place"), F.col("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("body")
    )

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, found = [], []
            for place, body in zip(batch["place"].to_numpy(), batch["body"]):
                _, own = _cover_runs(word_hashes(body.as_py().split()), anchor_length, window)
                own = np.unique(own)
                found.append(own)
                places.append(np.full(len(own), place))
            yield _rows(run=found, place=places)

    by_run = Window.partitionBy("run")
    shared = (
        texts.select("place", "body")
        .mapInArrow(anchors, "run long, place long")
        .withColumns({"first": F.min("place").over(by_run), "last": F.max("place").over(by_run)})
        .where("first < last")
        .groupBy("place")
        .agg(F.collect_list("run").alias("found"))
    )

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, keys, checks = [], [], []
            for place, body, runs in zip(batch["place"].to_numpy(), batch["body"], batch["found"]):
                if not runs.is_valid:
                    continue
                hashes = word_hashes(body.as_py().split())
                at, own = _cover_runs(hashes, anchor_length, window)
                hit = np.zeros(len(hashes) + 1, bool)
                hit[at[np.isin(own, runs.values.to_numpy())]] = True
                # a passage that starts here has a shared run within the next PERIOD places
                before = np.cumsum(hit) - hit
                n = max(0, len(hashes) - window + 1)
                starts = before[PERIOD : PERIOD + n] > before[:n] if n else np.zeros(0, bool)
                key, first = np.unique(_signed(run_hashes(hashes, window)[starts]), return_index=True)
                keys.append(key)
                checks.append((run_hashes(hashes, window, second=True)[starts][first] >> np.uint64(40)).astype(np.int64))
                places.append(np.full(len(key), place))
            yield _rows(passage=keys, check=checks, place=places)

    by_passage = Window.partitionBy("passage", "check")
    repeated = (
        texts.join(shared, "place", "left")
        .select("place", "doc_id", "body", "found")  # the same columns as below, so that texts are shuffled once
        .mapInArrow(passages, "passage long, check long, place long")
        .withColumn("first", F.min("place").over(by_passage))
        .where("first < place")
        .groupBy("place")
        .agg(F.collect_list("passage").alias("found"))
    )

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for body, passages_ in zip(batch["body"], batch["found"]):
                words = body.as_py().split()
                left = words
                if passages_.is_valid:
                    own = _signed(run_hashes(word_hashes(words), window))
                    gone = covered(np.isin(own, passages_.values.to_numpy()), window, len(words))
                    left = [word for word, out_ in zip(words, gone) if not out_]
                out.append((b" ".join(left), len(words), len(words) - len(left)))
            texts_, counts, removed = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts_, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (
        texts.join(repeated, "place", "left")
        .select("doc_id", "body", "found")
        .mapInArrow(kept, f"doc_id {kind}, text string, n_words long, n_removed long")
    )


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _cover_runs(hashes: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs at cover positions, in documents that can hold a passage.

    The hashes have 48 bits: the few different runs that share one only cost a further look.
    """
    if len(hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = _signed(run_hashes(hashes, length) >> np.uint64(16))
    places = np.arange(len(runs))
    places = places[np.isin(places % PERIOD, COVER)]
    return places, runs[places]


def _rows(**columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([*parts, np.zeros(0, np.int64)]).astype(np.int64), pa.int64()) for parts in columns.values()],
        list(columns),
    )
