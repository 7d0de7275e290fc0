"""Removal of long byte strings that occur more than once anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import covered, mixed, order_key, stored


class _Stretches:
    """A document's windows of ``length`` bytes, grouped by their least inner hash.

    Equal windows have the same least hash (``anchors``), wherever they stand.
    Consecutive windows with one anchor form a stretch; ``starts`` and ``ends``
    bound its windows, ``contents`` hashes all bytes that they cover, and
    ``folded`` tells whether the anchor stands in it more than once, in which
    case its windows may equal each other.
    """

    def __init__(self, body: bytes, length: int):
        self.size, self.count = len(body), max(0, len(body) - length + 1)
        self.length = length
        if not self.count:
            self.anchors = self.contents = np.zeros(0, np.int64)
            self.starts = self.ends = np.zeros(0, np.int64)
            self.folded = np.zeros(0, bool)
            return
        self._body = np.frombuffer(body, np.uint8)
        self._sums = _prefix_sums(self._body, 0)
        inner = length // 2
        hashes = mixed(_window_hashes(self._sums, inner, 0))
        span = length - inner + 1
        least = _sliding_least(hashes, span)
        self.starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        self.ends = np.append(self.starts[1:], self.count)
        self.anchors = least[self.starts].view(np.int64)
        sums, inverse = self._sums, _powers(self.size, 0)[1]
        sizes = (self.ends - self.starts + length - 1).astype(np.uint64)
        content = (sums[self.ends + length - 1] - sums[self.starts]) * inverse[self.starts]
        self.contents = mixed(content + sizes * np.uint64(0x9FB21C651E98DF25)).view(np.int64)
        # the places that are least in some window: the greatest of the least values around them is their own
        padded = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
        chosen = hashes[hashes == ~_sliding_least(~padded, span)]
        first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        self.folded = np.diff(np.append(first, len(chosen))) > 1

    def window_keys(self, check: bool = False) -> np.ndarray:
        """A hash of each window; ``check`` selects an independent second one."""
        sums = _prefix_sums(self._body, 1) if check else self._sums
        return mixed(_window_hashes(sums, self.length, int(check))).view(np.int64)


def remove_repeated_spans(documents: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    Texts are compared as UTF-8 bytes and as given, not as other removals leave
    them; elsewhere includes other places of the same document, overlapping
    ones too, and matches never cross documents. All copies go, the first too.

    Windows are grouped by the least hash inside them, which equal windows
    share, so only about one row per hundred bytes is compared across documents.
    Stretches of windows that recur whole are settled by that; only where
    stretches with one anchor differ are single windows compared (by 88-bit
    hashes), once for each different stretch.

    Returns ``doc_id, kept (binary), n_bytes, n_removed, n_spans``. A null text
    is empty; rows that repeat a ``doc_id`` are separate places.
    """
    texts = documents.select(
        order_key().alias("place"), F.col("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("body")
    )

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for place, body in zip(batch["place"].to_numpy(), batch["body"]):
                own = _Stretches(body.as_py(), length)
                rows.append((own.anchors, own.contents, own.folded, np.full(len(own.anchors), place)))
            yield _batch(["anchor", "content", "folded", "place"], rows)

    found = stored(texts.select("place", "body").mapInArrow(stretches, "anchor long, content long, folded long, place long"))
    contents = found.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min("place").alias("first"), F.max("folded").alias("folded")
    )
    # an anchor is of interest if it has several stretches, or one that may repeat itself
    anchors = (
        contents.groupBy("anchor")
        .agg(F.count("*").alias("variants"), F.sum("copies").alias("stretches"), F.max("folded").alias("any_folded"))
        .where("stretches > 1 or any_folded = 1")
        .select("anchor", "variants", "any_folded")
    )
    shared = stored(contents.join(anchors, "anchor"))
    whole = (
        found.join(shared.where("copies > 1").select("anchor", "content"), ["anchor", "content"])
        .groupBy("place")
        .agg(F.collect_list("content").alias("whole"))
    )
    open_ = (
        shared.where("variants > 1 or any_folded = 1")
        .groupBy(F.col("first").alias("place"))
        .agg(F.collect_set("content").alias("open"))
    )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for place, body, contents_ in zip(batch["place"].to_numpy(), batch["body"], batch["open"]):
                if not contents_.is_valid:
                    continue
                own = _Stretches(body.as_py(), length)
                mask = _windows_of(own, contents_.values.to_numpy())
                if mask.any():
                    keys = own.window_keys()[mask]
                    rows.append((keys, own.window_keys(check=True)[mask] & 0xFFFFFF, np.full(len(keys), place)))
            yield _batch(["key", "check", "place"], rows)

    single = texts.join(open_, "place", "left").select("place", "doc_id", "body", "open").mapInArrow(windows, "key long, check long, place long")
    repeated = (
        single.withColumn("copies", F.count("*").over(Window.partitionBy("key", "check")))
        .where("copies > 1")
        .groupBy("place")
        .agg(F.collect_list("key").alias("keys"))
    )

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for body, whole_, keys in zip(batch["body"], batch["whole"], batch["keys"]):
                body = body.as_py()
                left, spans = body, 0
                if whole_.is_valid or keys.is_valid:
                    own = _Stretches(body, length)
                    mask = np.zeros(own.count, bool)
                    if whole_.is_valid:
                        mask |= _windows_of(own, whole_.values.to_numpy())
                    if keys.is_valid and own.count:
                        mask |= np.isin(own.window_keys(), keys.values.to_numpy())
                    gone = covered(mask, length, len(body))
                    left = np.frombuffer(body, np.uint8)[~gone].tobytes()
                    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                out.append((left, len(body), len(body) - len(left), spans))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(columns[0], pa.binary()), *(pa.array(x, pa.int64()) for x in columns[1:])],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (
        texts.join(whole, "place", "left")
        .join(repeated, "place", "left")
        .select("doc_id", "body", "whole", "keys")
        .mapInArrow(kept, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
    )


def _windows_of(own: _Stretches, contents: np.ndarray) -> np.ndarray:
    """A mask over a document's windows: those in stretches with the given contents."""
    return np.repeat(np.isin(own.contents, contents), own.ends - own.starts)


@lru_cache(maxsize=2)
def _bases(which: int) -> tuple[np.ndarray, int]:
    """Random byte values and an odd multiplier for one of the two hash functions."""
    random = np.random.default_rng(2024 + which)
    return random.integers(0, 2**64, 256, np.uint64), int(random.integers(2**62, 2**63)) | 5


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int, which: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, at least ``size`` of each."""
    known = _POWERS.get(which)
    if known is None or len(known[0]) < size:
        n, base = max(1 << size.bit_length(), 1 << 16), _bases(which)[1]
        known = tuple(
            np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(n, x, np.uint64))])
            for x in (base, pow(base, -1, 2**64))
        )
        _POWERS[which] = known
    return known


def _prefix_sums(body: np.ndarray, which: int) -> np.ndarray:
    sums = np.zeros(len(body) + 1, np.uint64)
    np.cumsum(_bases(which)[0][body] * _powers(len(body), which)[0][: len(body)], out=sums[1:])
    return sums


def _window_hashes(sums: np.ndarray, length: int, which: int) -> np.ndarray:
    n = len(sums) - length
    return (sums[length:] - sums[:n]) * _powers(len(sums), which)[1][:n]


def _sliding_least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of each ``span`` consecutive values, in linear time."""
    n = len(values) - span + 1
    blocks = np.full(-(-len(values) // span) * span, np.uint64(2**64 - 1))
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[span - 1 : span - 1 + n])


def _batch(names: list[str], rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([*parts, np.zeros(0, np.int64)]).astype(np.int64), pa.int64()) for parts in columns], names
    )
