"""Benchmark items inside training documents, edited copies included."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items are searched in blocks of at most this many characters, so that what each task holds is bounded.
BLOCK_CHARS = 8_000_000


class ItemMatcher:
    """Finds normalised items with at most one edit for each ``piece_chars`` characters.

    An item with an error budget of k is cut into k + 1 pieces. Whatever the k
    edits change, one piece stays whole, so all places are found by exact search
    for the pieces; each is then verified by its full edit distance.
    """

    def __init__(self, items: list[tuple[int, str]], piece_chars: int):
        self.items = {}
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item, text in items:
            budget = len(text) // piece_chars
            self.items[item] = (text, budget, _letter_masks(text))
            bounds = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(bounds, bounds[1:]):
                pieces.setdefault(text[start:end], []).append((item, start))
        self.finder = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.finder.add_word(piece, (len(piece), places))
        self.finder.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """``(item, end, distance)``: the best place of each item found in a normalised text."""
        best: dict[int, tuple[int, int]] = {}
        tried: dict[int, range] = {}
        for last, (size, places) in self.finder.iter(text) if self.items else ():
            for item, start in places:
                whole, budget, masks = self.items[item]
                if best.get(item, (1, 0))[0] == 0:
                    continue
                begin = last - size + 1 - start
                if text.startswith(whole, max(begin, 0)) and begin >= 0:
                    best[item] = (0, begin + len(whole))
                    continue
                # the window below also holds the places that start a few characters later
                if begin in tried.get(item, ()):
                    continue
                tried[item] = range(begin, begin + budget + 1)
                low, high = max(0, begin - budget), begin + len(whole) + 3 * budget
                distance, end = closest_end(masks, len(whole), text[low:high])
                if distance <= budget and (distance, low + end) < best.get(item, (budget + 1, 0)):
                    best[item] = (distance, low + end)
        return ((item, end, distance) for item, (distance, end) in best.items())


def _letter_masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, letter in enumerate(pattern):
        masks[letter] = masks.get(letter, 0) | 1 << i
    return masks


def closest_end(masks: dict[str, int], size: int, text: str) -> tuple[int, int]:
    """The least edit distance of a pattern to any part of ``text``, and where that part ends.

    Holds a whole column of the distance table in the bits of two integers:
    where it rises and where it falls from one row to the next.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    rises, falls, distance = full, 0, size
    best = (size, 0)
    for end, letter in enumerate(text, 1):
        equal = masks.get(letter, 0)
        vertical = equal | falls
        diagonal = (((equal & rises) + rises) ^ rises) | equal
        up, down = falls | ~(diagonal | rises), rises & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1, down << 1
        rises, falls = (down | ~(vertical | up)) & full, up & vertical & full
        if distance < best[0]:
            best = (distance, end)
    return best


def normalised(text: str) -> str:
    """Lower-cased, with single spaces."""
    return " ".join(text.lower().split())


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, piece_chars: int = 20, min_chars: int = 40) -> DataFrame:
    """Find the benchmark items that documents hold, with up to one edit for every ``piece_chars`` characters.

    Case and white space don't count. Items under ``min_chars`` characters are
    left out: they would match ordinary text. The items are the query set: they
    go to every task in blocks of bounded size, each searched in all documents.

    Returns one row for each document and item: ``doc_id, item_id, distance``
    and ``end``, where the best match ends in the normalised text. Null texts
    hold nothing; of items that repeat, each is reported.
    """
    found = None
    for items in _blocks(benchmark, min_chars):
        part = _search(documents, items, piece_chars)
        found = part if found is None else found.union(part)
    return found.groupBy("doc_id", "item_id").agg(F.min(F.struct("distance", "end")).alias("best")).select("doc_id", "item_id", "best.*")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, piece_chars: int = 20, min_chars: int = 40) -> DataFrame:
    """The documents that hold no benchmark item, by the rules of :func:`benchmark_matches`; all columns stay."""
    for items in _blocks(benchmark, min_chars):
        documents = documents.where(~_holds(documents, items, piece_chars)(F.coalesce("text", F.lit(""))))
    return documents


def _blocks(benchmark: DataFrame, min_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The normalised items in blocks of bounded size; one empty block if there are none."""
    clean = F.trim(F.regexp_replace(F.lower("text"), r"\s+", " "))
    items = benchmark.where("item_id is not null").select("item_id", "text", F.length(clean).alias("size")).where(F.col("size") >= min_chars)
    blocks = 1 + 2 * (items.agg(F.sum("size")).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield [(row["item_id"], normalised(row["text"])) for row in rows]


def _holds(documents: DataFrame, items: list[tuple[int, str]], piece_chars: int):
    shared = documents.sparkSession.sparkContext.broadcast(items)

    @F.pandas_udf("boolean")
    def holds(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = ItemMatcher([(i, text) for i, (_, text) in enumerate(shared.value)], piece_chars)
        for texts in parts:
            yield texts.map(lambda text: any(True for _ in matcher.matches(normalised(text)))).astype(bool)

    return holds


def _search(documents: DataFrame, items: list[tuple[int, str]], piece_chars: int) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ItemMatcher([(i, text) for i, (_, text) in enumerate(shared.value)], piece_chars)
        for batch in batches:
            rows = [
                (at, shared.value[item][0], distance, end)
                for at, text in enumerate(batch["text"])
                if text.is_valid
                for item, end, distance in matcher.matches(normalised(text.as_py()))
            ]
            at, item, distance, end = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(at, pa.int64())), pa.array(item, pa.int64()), pa.array(distance, pa.int64()), pa.array(end, pa.int64())],
                ["doc_id", "item_id", "distance", "end"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, item_id long, distance long, end long")
