"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import bisect
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.common import settled

#: Pieces of one length are numbered in this many groups, so that a length shared by many documents isn't one task.
GROUPS = 256
#: A worker forgets its words' token ids when it knows this many.
KNOWN_WORDS = 1_000_000


class WordTokenizer(dict):
    """Token ids of whole texts, for tokenizers that never join words.

    The tokenizer's own model splits each different word once; a text is the
    sequence of its words' ids. As a dictionary, it maps the words seen to ids.
    """

    def __init__(self, path: str):
        super().__init__()
        self._whole = Tokenizer.from_file(path)
        self._special = tuple(token.content.encode() for token in self._whole.get_added_tokens_decoder().values())

    def ids(self, body: bytes) -> bytes:
        """The ids of a UTF-8 text, each as 4 little-endian bytes."""
        if any(token in body for token in self._special):
            return self._encoded(body.decode())
        if len(self) > KNOWN_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, body.lower().split()))

    def __missing__(self, word: bytes) -> bytes:
        self[word] = ids = self._word(word.decode())
        return ids

    def _word(self, word: str) -> bytes:
        if word[-1] in ".,;:" and word[:-1].isascii() and word[:-1].isalpha():
            return self._word(word[:-1]) + self._encoded(word[-1])
        if word.isalpha() and word.islower() and unicodedata.is_normalized("NFC", word):
            # only letters: one piece, spelled in the model's alphabet of bytes
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(_byte_alphabet())
            return np.array([token.id for token in self._whole.model.tokenize(spelled)], "<u4").tobytes()
        return self._encoded(word)

    def _encoded(self, text: str) -> bytes:
        return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _byte_alphabet() -> dict[int, int]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | {byte: 256 + i for i, byte in enumerate(others)}


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity``.

    A document is its text's ids and ``end_id``. Returns, for each piece,
    ``doc_id, piece, start, length, ids_crc32`` (CRC-32 of the little-endian
    32-bit ids). ``tokenizer`` is the path of a tokenizer file on every machine.
    """
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizer(tokenizer)
        for batch in batches:
            at, rows = [], []
            for i, body in enumerate(batch["body"]):
                ids = own.ids(body.as_py()) + end
                for piece, start in enumerate(range(0, len(ids), width)):
                    part = ids[start : start + width]
                    at.append(i)
                    rows.append((piece, start // 4, len(part) // 4, zlib.crc32(part)))
            piece, start, length, crc = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    bodies = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    return bodies.mapInArrow(scan, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Fill bins by best-two-fit; ``counts`` has the number of pieces of each length.

    A bin takes the longest piece left, then again and again the longest that
    fits. Then its smallest piece is exchanged for the two pieces left that fill
    the widened gap best, if they fill it better. Returns ``(repeats, lengths)``:
    equal bins are planned once and repeated while the pieces last, so the plan
    has at most one entry for each length, whatever the number of pieces.
    """
    left = {length: count for length, count in counts.items() if count > 0}
    lengths = sorted(left)
    plan = []
    while lengths:
        taken: dict[int, int] = {}
        room = capacity

        def free(length: int) -> int:
            return left[length] - taken.get(length, 0)

        def take(length: int, times: int = 1) -> None:
            taken[length] = taken.get(length, 0) + times

        at = len(lengths) - 1
        while at >= 0:
            length = lengths[at]
            times = min(free(length), room // length)
            if times:
                take(length, times)
                room -= times * length
            at = min(at, bisect.bisect_right(lengths, room)) - 1
        smallest = min(taken)
        if room and sum(taken.values()) > 1:
            pair = _best_pair(lengths, free, room + smallest)
            if pair and sum(pair) > smallest:
                taken[smallest] -= 1
                for length in pair:
                    take(length)
        taken = {length: times for length, times in taken.items() if times}
        repeats = min(left[length] // times for length, times in taken.items())
        for length, times in taken.items():
            left[length] -= repeats * times
        plan.append((repeats, [length for length in sorted(taken, reverse=True) for _ in range(taken[length])]))
        lengths = [length for length in lengths if left[length]]
    return plan


def _best_pair(lengths: list[int], free, gap: int) -> tuple[int, int] | None:
    """The two free pieces with the greatest sum up to ``gap``."""
    low, high, best = 0, bisect.bisect_right(lengths, gap) - 1, None
    while low <= high:
        a, b = lengths[low], lengths[high]
        if a + b > gap:
            high -= 1
            continue
        enough = free(a) > 0 and free(b) > (a == b)
        if enough and (best is None or a + b > sum(best)):
            best = (a, b)
            if a + b == gap:
                break
        if free(b) > 0:
            low += 1
        else:
            high -= 1
    return best


def pack(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Only the number of pieces of each length, at most ``capacity`` numbers,
    decides which lengths share a sequence; the pieces then take their places
    by their number within their length.

    Returns :func:`token_pieces`' columns with ``sequence_id`` and ``offset``,
    the piece's place in its sequence. A null text is an empty document, which
    still has its end token. Rows that repeat a document are packed each.
    """
    pieces = settled(
        token_pieces(documents, tokenizer, capacity, end_id).withColumn(
            "_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(GROUPS)).cast("int")
        )
    )
    groups = pieces.groupBy("length", "_group").agg(F.count("*").alias("_size"))
    counts = {row["length"]: row["n"] for row in groups.groupBy("length").agg(F.sum("_size").alias("n")).collect()}

    # one row for each length in each planned bin: its first number, times in the bin, first sequence, first offset
    slots, used, sequence = [], dict.fromkeys(counts, 0), 0
    for repeats, lengths in plan_bins(counts, capacity):
        offset = 0
        for length in dict.fromkeys(lengths):
            times = lengths.count(length)
            slots.append((length, used[length], times, sequence, offset))
            used[length] += repeats * times
            offset += times * length
        sequence += repeats
    slots.sort()
    table = np.array(slots, np.int64).reshape(-1, 5)

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = groups.select("length", "_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    own = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    numbered = pieces.withColumn("_own", F.row_number().over(own) - 1).join(firsts, ["length", "_group"])

    shared = documents.sparkSession.sparkContext.broadcast(table)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = shared.value
        bounds = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            row = slots[np.searchsorted(bounds, length << 48 | number, "right") - 1] if len(length) else slots[:0]
            bin_, turn = np.divmod(number - row[:, 1], np.maximum(row[:, 2], 1))
            columns = [*batch.columns[:5], pa.array(row[:, 3] + bin_), pa.array(row[:, 4] + turn * length)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:5], "sequence_id", "offset"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("_first") + F.col("_own")).alias("number")).mapInArrow(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
