"""Hard negatives for contrastive training: near misses of each anchor's positives.

An anchor's positives are the rows of its own label that score highest with it;
its hard negatives are rows of other labels that score somewhat less than a
positive. Vectors meet anchors in blocks of bounded size, each of which keeps
only the pairs that can still count. Those pairs are keyed by (anchor,
descending score, id), dealt out by anchor and sorted within their partitions,
so that one pass over the stream sees a positive before its negatives: it opens
a window of scores there, gives out negatives while they fall into it, and holds
no more of an anchor than its open windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventlens.llm.common import stored

#: Vectors and anchors in a block.
BLOCK, ANCHOR_BLOCK = 16384, 4096
#: Anchors scored at a time within a block.
SLICE = 256
PAIRS = pa.schema([("anchor_id", pa.int64()), ("score", pa.int64()), ("negative", pa.bool_()), ("id", pa.int64())])
FOUND = pa.schema(
    [("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("rank", pa.int32()), ("negative_id", pa.int64())]
    + [("positive_score", pa.int64()), ("negative_score", pa.int64())]
)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, embedding`` of rows with an id, a label and only finite components.

    Of rows that share an id, the one with the least label and vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    row = F.min(F.struct("label", "embedding")).alias("row")
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row).select("vec_id", "row.*")


def whole_components(column: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Vectors as a matrix of ``floor(scale * x)``; short ones end in zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    flat = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < sizes[:, None]] = flat
    return rows


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, also where doubles (or a hundred times them) would round."""
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1] >= 2**46:
        whole = np.frompyfunc(int, 1, 1)
        return whole(left) @ whole(right).T
    return left @ right.T


def take_highest(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and values of each row's ``count`` highest scores, the first column first among equals.

    Scores of minus infinity are none. Overwrites ``scores``.
    """
    rows = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        best = scores.argmax(axis=1)
        found = scores[rows, best]
        there = found > -np.inf
        yield rows[there], best[there], found[there]
        scores[rows, best] = -np.inf


def _blocks(vectors: DataFrame, anchors: DataFrame, pick, scale: int) -> DataFrame:
    """Pairs that ``pick`` takes from each block of vectors scored with each block of anchors.

    Every vector meets every anchor once. The number of blocks follows the
    number of rows, so a block's size does not.
    """
    across, down = -(-vectors.count() // BLOCK) or 1, -(-anchors.count() // ANCHOR_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = ["vector_block", "anchor_block"]
    left = vectors.select("*", block(across).alias(cell[0]), every(down).alias(cell[1])).groupBy(*cell)
    right = anchors.toDF(*anchors.columns).select("*", every(across).alias(cell[0]), block(down).alias(cell[1])).groupBy(*cell)

    def scan(rows: pa.Table, asked: pa.Table) -> pa.Table:
        parts = []
        if rows.num_rows and asked.num_rows:
            rows = rows.sort_by("vec_id")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            width = max(int(np.diff(t["embedding"].combine_chunks().offsets.to_numpy()).max()) for t in (rows, asked))
            matrix = whole_components(rows["embedding"], width, scale)
            for start in range(0, asked.num_rows, SLICE):
                part = asked.slice(start, SLICE)
                scores = products(whole_components(part["embedding"], width, scale), matrix)
                anchor_ids = part["vec_id"].to_numpy()
                alike = part["label"].to_numpy()[:, None] == labels
                for negative, (at, place, score) in pick(part, scores, alike, anchor_ids[:, None] == ids):
                    whole = pa.array(map(int, score), pa.int64())
                    parts.append(pa.table([anchor_ids[at], whole, np.full(len(at), negative), ids[place]], schema=PAIRS))
        return pa.concat_tables(parts) if parts else PAIRS.empty_table()

    return left.cogroup(right).applyInArrow(scan, from_arrow_schema(PAIRS))


def mine_hard_negatives(
    vectors: DataFrame,
    anchor_every: int = 50,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of every anchor, for ``vectors`` of ``vec_id, embedding, label``.

    Anchors are the rows whose id is divisible by ``anchor_every``. A score is
    the exact inner product of two vectors' components, each ``floor(scale *
    x)``; the higher comes first, then the smaller id. For each of an anchor's
    first ``positives`` other rows of its label, the first ``negatives`` rows of
    other labels are returned whose score lies within the ``window`` of per
    cents of the positive's. Rows that :func:`usable_vectors` leaves out take no
    part. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without such rows gives none.
    """
    low, high = window
    if not 0 <= low <= high <= 100:
        raise ValueError(f"window must lie between 0 and 100 per cent, got {window}")
    usable = stored(usable_vectors(vectors))
    anchors = usable.where(F.col("vec_id") % anchor_every == 0)

    def nearest(part, scores, alike, same):
        yield from ((False, found) for found in take_highest(np.where(alike & ~same, scores, -np.inf), positives))

    def within_windows(part, scores, alike, same):
        opened = part["opened"].to_pylist()
        for turn in range(positives):
            asked = np.array([scores_[turn] if turn < len(scores_) else -1 for scores_ in opened], scores.dtype)[:, None]
            inside = ~alike & (100 * scores >= low * asked) & (100 * scores <= high * asked)
            yield from ((True, found) for found in take_highest(np.where(inside, scores, -np.inf), negatives))

    turn = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    chosen = stored(_blocks(usable, anchors, nearest, scale).withColumn("turn", turn).where(F.col("turn") <= positives).drop("turn"))
    opened = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("opened"))
    pairs = _blocks(usable, anchors.join(opened, "vec_id"), within_windows, scale).distinct().unionByName(chosen)
    keyed = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for anchor_id, score, negative, row_id in zip(*(column.to_pylist() for column in batch.columns)):
                if anchor_id != anchor:
                    anchor, windows = anchor_id, []
                if not negative:
                    windows.append([row_id, score, 0])
                    continue
                for opened_window in windows:
                    positive_id, positive_score, given = opened_window
                    if given < negatives and low * positive_score <= 100 * score <= high * positive_score:
                        opened_window[2] += 1
                        out.append((anchor, positive_id, given + 1, row_id, positive_score, score))
            columns = zip(*out) if out else [()] * len(FOUND)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, FOUND)], schema=FOUND)

    return keyed.mapInArrow(stream, from_arrow_schema(FOUND))
