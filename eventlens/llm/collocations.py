"""Phrases of words that stand together more often than their parts alone would suggest.

Phrases are counted in tries over word ids whose leaves are hash containers: a
container that grows large bursts into one for each next word. When a task's
trie reaches its bound, it gives out whole subtrees as a sorted run of
phrases with their counts. The runs of all tasks are dealt out by prefix and
added up.

A phrase can only be frequent if its parts are. Words are counted first, then
pairs of frequent words, then longer phrases of frequent pairs; which parts are
frequent is looked up in a bitmap of fixed size, whose false hits cost work but
no accuracy.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import stored

#: Languages of documents without one.
NO_LANGUAGE = "und"
#: Bits in the map of frequent parts (8 MB), and in each of its pages.
MAP_BITS, PAGE_BITS = 1 << 26, 1 << 15
#: Phrases that a task holds before it gives subtrees out; words it knows before it forgets them.
MAX_PHRASES, MAX_WORDS = 1_000_000, 1 << 20
#: Phrases in a hash container before it bursts.
BURST = 4096
#: Bytes of text counted at a time, except that a document is never divided; and words of it.
CHUNK, STRETCH = 4_000_000, (1 << 20) - 8
#: Bits of a word's id: enough for the known words and one more stretch.
ID_BITS = 21

_BREAK = b"."
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + _BREAK * 9)

RUN = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("count", pa.int64())])


class PhraseTrie:
    """Counts of phrases that have ``rests`` words after the first.

    A branch leads from the first word to a hash container, whose keys pack the
    ids of the words that follow, or to a trie of them once that has burst.
    """

    def __init__(self, rests: int) -> None:
        self.rests = rests
        self.branches: dict[int, Counter | PhraseTrie] = {}

    def _cut(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next word of packed ones, and those after it."""
        shift = ID_BITS * (self.rests - 1)
        return packed >> shift, packed & ((1 << shift) - 1)

    def add(self, first: np.ndarray, rest: np.ndarray) -> int:
        """Count phrases; how many of them are new."""
        order = np.argsort(first, kind="stable")
        first, rest = first[order], rest[order]
        starts = np.flatnonzero(np.diff(first, prepend=-1))
        new = 0
        for word, start, end in zip(first[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(first)]):
            branch = self.branches.get(word)
            if branch is None:
                branch = self.branches[word] = Counter()
            if isinstance(branch, PhraseTrie):
                new += branch.add(*self._cut(rest[start:end]))
                continue
            before = len(branch)
            branch.update(rest[start:end].tolist())
            new += len(branch) - before
            if self.rests > 1 and len(branch) > BURST:
                self.branches[word] = self._burst(branch)
        return new

    def _burst(self, container: Counter) -> PhraseTrie:
        node = PhraseTrie(self.rests - 1)
        words, rests = self._cut(np.fromiter(container, np.int64, len(container)))
        for word, rest, count in zip(words.tolist(), rests.tolist(), container.values()):
            node.branches.setdefault(word, Counter())[rest] = count
        return node

    def __len__(self) -> int:
        return sum(map(len, self.branches.values()))

    def phrases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words, packed rests and counts of all phrases."""
        containers = {word: branch for word, branch in self.branches.items() if isinstance(branch, Counter)}
        sizes = [len(container) for container in containers.values()]
        held = lambda parts: np.fromiter(chain.from_iterable(parts), np.int64, sum(sizes))
        first = np.repeat(np.fromiter(containers, np.int64, len(sizes)), sizes)
        found = [(first, held(containers.values()), held(container.values() for container in containers.values()))]
        for word, branch in self.branches.items():
            if isinstance(branch, PhraseTrie):
                follow, rest, count = branch.phrases()
                found.append((np.full(len(rest), word), follow << ID_BITS * branch.rests | rest, count))
        return tuple(map(np.concatenate, zip(*found)))

    def take_subtrees(self, least: int) -> PhraseTrie:
        """Remove the largest subtrees, whole, until ``least`` phrases are out."""
        out, taken = PhraseTrie(self.rests), 0
        for word in sorted(self.branches, key=lambda word: -len(self.branches[word])):
            if taken >= least:
                break
            out.branches[word] = self.branches.pop(word)
            taken += len(out.branches[word])
        return out


class Vocabulary(dict):
    """Ids of words in order of appearance; 0 is the break between pieces."""

    def __init__(self) -> None:
        self.words, self.hashes = [], array("Q")
        self[_BREAK]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        self.hashes.append(xxhash.xxh64_intdigest(word, 42))
        return number

    def ids(self, tokens: pa.Array) -> np.ndarray:
        """The id of each word; each different word is looked up once."""
        coded = tokens.dictionary_encode()
        return np.array([self[word] for word in coded.dictionary.to_pylist()], np.int64)[coded.indices.to_numpy()]

    def run(self, lang: str, trie: PhraseTrie) -> pa.RecordBatch:
        """A trie's phrases as a sorted run."""
        first, rest, count = trie.phrases()
        ids = [first] if first.any() else []  # single words have no prefix
        ids += [rest >> ID_BITS * i & (1 << ID_BITS) - 1 for i in range(trie.rests - 1, -1, -1)]
        words = pa.array(self.words, pa.binary())
        rank = np.empty(len(words), np.int64)
        rank[pc.array_sort_indices(words).to_numpy()] = np.arange(len(words))
        order = np.lexsort([rank[column] for column in reversed(ids)])
        texts = [words.take(pa.array(column[order])) for column in ids]
        phrases = pc.binary_join_element_wise(*texts, b" ") if len(texts) > 1 else texts[0]
        langs = pa.array([lang], pa.string()).take(pa.array(np.zeros(len(order), np.int64)))
        return pa.RecordBatch.from_arrays([langs, phrases.cast(pa.string()), pa.array(count[order])], schema=RUN)


def _part_hashes(hashes: np.ndarray, length: int, lang: str) -> np.ndarray:
    """A hash for each run of one or two words, as :func:`_part_slot` computes it."""
    if length == 2:
        follow = hashes[1:]
        hashes = hashes[:-1] ^ (follow << np.uint64(1) | follow >> np.uint64(63))
    return hashes ^ np.uint64(xxhash.xxh64_intdigest(lang.encode(), 42))


def _part_slot(length: int) -> Column:
    """The bit of a frequent phrase of one or two words."""
    words = F.split("phrase", " ")
    value = F.xxhash64(words[0]).bitwiseXOR(F.xxhash64("lang"))
    if length == 2:
        follow = F.xxhash64(words[1])
        value = value.bitwiseXOR(F.shiftleft(follow, 1).bitwiseOR(F.shiftrightunsigned(follow, 63)))
    return value.bitwiseAND(F.lit(MAP_BITS - 1))


def frequent_parts(frequent: DataFrame, length: int) -> np.ndarray:
    """A bitmap of fixed size over the hashes of frequent phrases of ``length`` words."""
    slot = _part_slot(length)
    pages = frequent.select(F.shiftright(slot, 15).alias("page"), slot.bitwiseAND(F.lit(PAGE_BITS - 1)).alias("bit"))
    found = np.zeros((MAP_BITS // PAGE_BITS, PAGE_BITS // 8), np.uint8)
    for page, bits in pages.groupBy("page").agg(F.bitmap_construct_agg("bit")).collect():
        found[page] = np.frombuffer(bits, np.uint8)
    return found.reshape(-1)


def count_runs(documents: DataFrame, lengths: tuple[int, ...], part: int = 0, frequent: np.ndarray | None = None) -> DataFrame:
    """``lang, phrase, count`` of phrases of the given ``lengths``, as sorted runs.

    A phrase may occur in several runs. With ``frequent``, only phrases count
    whose runs of ``part`` words all are in that bitmap.
    """
    shared = None if frequent is None else documents.sparkSession.sparkContext.broadcast(frequent)

    def phrases(ids: np.ndarray, hashes: np.ndarray, lang: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the phrases that begin in this stretch: first words and packed rests."""
        word = ids > 0
        fits, size = word, 1
        if shared is not None:
            size = part
            slots = _part_hashes(hashes[ids], part, lang) & np.uint64(MAP_BITS - 1)
            fits = (shared.value[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            for i in range(part):
                fits = fits & word[i : len(word) - part + 1 + i]
        for length in lengths:
            starts = min(len(ids) - length + 1, STRETCH)
            if starts <= 0:
                continue
            places = np.flatnonzero(np.logical_and.reduce([fits[i : i + starts] for i in range(length - size + 1)]))
            columns = [ids[places + i] for i in range(length)]
            first = columns.pop(0) if length > 1 else np.zeros(len(places), np.int64)
            rest = columns.pop(0)
            for column in columns:
                rest = rest << ID_BITS | column
            yield length, first, rest

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, tries, held = Vocabulary(), {}, 0
        for lang, body in _chunks(batches):
            spaced = pa.array([body.translate(_LOWER).replace(_BREAK, b" . ")], pa.large_binary()).cast(pa.large_string())
            tokens = pc.ascii_split_whitespace(spaced).flatten()
            tokens = tokens.filter(pc.not_equal(tokens, ""))
            for start in range(0, len(tokens), STRETCH):
                stretch = tokens[start : start + STRETCH + max(lengths) - 1]
                ids = vocabulary.ids(stretch.cast(pa.large_binary()))
                for length, first, rest in phrases(ids, np.array(vocabulary.hashes, np.uint64), lang):
                    held += tries.setdefault((lang, length), PhraseTrie(max(1, length - 1))).add(first, rest)
                forget = len(vocabulary.words) > MAX_WORDS
                while held > (0 if forget else MAX_PHRASES):
                    largest = max(tries, key=lambda key: len(tries[key]))
                    subtrees = tries[largest].take_subtrees(held if forget else MAX_PHRASES // 2)
                    held -= len(subtrees)
                    yield vocabulary.run(largest[0], subtrees)
                if forget:
                    vocabulary, tries = Vocabulary(), {}
        yield from (vocabulary.run(lang, trie) for (lang, _), trie in tries.items() if len(trie))

    return documents.select(
        F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("body")
    ).where("body is not null").mapInArrow(scan, "lang string, phrase string, count long")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined by line breaks, a few megabytes at a time."""
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        sizes: Counter = Counter()
        for lang, body in zip(batch["lang"].to_pylist(), batch["body"]):
            held.setdefault(lang, []).append(body.as_py())
            sizes[lang] += len(held[lang][-1])
            if sizes[lang] >= CHUNK:
                yield lang, b"\n".join(held.pop(lang))
                del sizes[lang]
        yield from ((lang, b"\n".join(bodies)) for lang, bodies in held.items())


def merge_runs(runs: DataFrame, min_count: int = 1, longest: int = 2) -> DataFrame:
    """Counts of all runs added up by prefix, for phrases of up to ``longest`` words that reach ``min_count``.

    The prefix is two words, so that phrases after a very common word are spread.
    """
    keys = ["lang", "phrase"]
    if longest > 2:
        runs, keys = runs.withColumn("prefix", F.substring_index("phrase", " ", 2)), ["lang", "prefix"]
    merged = runs.repartition(*keys).groupBy(*dict.fromkeys([*keys, "phrase"])).agg(F.sum("count").alias("count"))
    return merged.where(F.col("count") >= min_count).select("lang", "phrase", "count")


def mine_collocations(
    documents: DataFrame, min_count: int = 30, max_words: int = 4, top: int = 2000, contained: int = 80
) -> DataFrame:
    """The phrases of each language whose words belong together most, for documents with ``text`` and ``lang``.

    Words are compared in lower case (A-Z) and phrases lie within pieces between
    punctuation marks and line breaks. A phrase of 2 to ``max_words`` words that
    occurs ``min_count`` times or more is cut in two where that gives the least
    score ``2000000 * a / (l + r)``, rounded down, from the counts ``a`` of the
    phrase and ``l, r`` of its parts; the first such cut counts. A phrase is left
    out if a longer one that holds it occurs at least ``contained`` per cent as
    often. Returns ``lang, rank, phrase, a, l, r, n, score`` of the ``top`` first
    by score, count and phrase, ``n`` being the words of the language. Null texts
    are empty; a null language counts as ``und``.
    """
    words = stored(merge_runs(count_runs(documents, (1,))))
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    levels = [words.where(F.col("count") >= min_count)]
    for part, lengths in ((1, (2,)), (2, tuple(range(3, max_words + 1)))):
        if lengths and lengths[0] <= max_words:
            known = frequent_parts(levels[-1], part)
            levels.append(stored(merge_runs(count_runs(documents, lengths, part, known), min_count, lengths[-1])))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)
    phrases = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)

    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    size = F.size("words")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", F.col("count").alias("a"), "cut", joined(F.lit(1), F.col("cut")).alias("first"), joined(F.col("cut") + 1, size).alias("rest"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r) as long)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least"))

    inner = phrases.where(size > 2).select("lang", "count", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    inner = inner.select("lang", "count", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    holders = inner.groupBy("lang", joined(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("count").alias("longer"))
    held = F.coalesce(F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * contained, F.lit(False))

    free = scored.join(holders, ["lang", "phrase"], "left").where(~held).select("lang", "phrase", "a", "least.l", "least.r", "least.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = free.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
