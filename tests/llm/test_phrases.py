"""Collocation mining against brute force, on small made-up texts."""

import functools
import random
import re
from collections import Counter

import numpy as np
import pytest

from eventlens.llm import collocations

SCHEMA = "doc_id long, text string, lang string"


def expected(rows, min_count, top):
    counts, total = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    found = {}
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count}
    for (lang, words), a in frequent.items():
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((2000000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        inside = lambda longer: any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        if not any(other == lang and len(longer) > len(words) and 100 * b >= 80 * a and inside(longer) for (other, longer), b in frequent.items()):
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return [
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top], 1)
    ]


def made_up_documents():
    pick = random.Random(3)
    words = ["New", "york", "the", "city", "of", "é", "ÉTÉ", "%", "a.b", "x"]
    some = lambda n: "".join(pick.choice(words[: pick.randint(2, 10)]) + pick.choice([" ", " ", " ", "\t", "  ", ", ", "\n", " "]) for _ in range(n))
    rows = [(i, some(pick.randint(0, 60)), pick.choice(["en", "fr"])) for i in range(120)]
    # odd rows: no text, no language, repeated rows, one word over and over, a very long word
    return rows + [(200, None, "en"), (201, "", None), (202, "to be or not to be " * 9, None)] + [(203, "ha " * 500, "en")] * 2 + [(204, "z" * 9000, "fr")]


@pytest.mark.parametrize("bound", [(collocations.MAX_PHRASES, collocations.MAX_WORDS, collocations.BURST), (40, 10**6, 3), (40, 12, 3)])
def test_collocations_equal_brute_force(spark, monkeypatch, bound):
    rows = made_up_documents()
    for name, value in zip(("MAX_PHRASES", "MAX_WORDS", "BURST"), bound):
        monkeypatch.setattr(collocations, name, value)
    monkeypatch.setattr(collocations, "CHUNK", 300)
    monkeypatch.setattr(collocations, "STRETCH", 50)
    documents = spark.createDataFrame(rows, SCHEMA)
    found = collocations.mine_collocations(documents, min_count=5, top=40)
    want = expected(rows, 5, 40)
    assert len(want) > 80
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_collocations_of_an_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("rests", [1, 2, 3])
def test_phrase_trie_gives_out_whole_subtrees(monkeypatch, rests):
    monkeypatch.setattr(collocations, "BURST", 4)
    trie, pick, counts = collocations.PhraseTrie(rests), random.Random(1), Counter()
    packed = lambda words: functools.reduce(lambda key, word: key << collocations.ID_BITS | word, words)
    for _ in range(20):
        phrases = [tuple(pick.randint(1, 6) for _ in range(rests + 1)) for _ in range(30)]
        new = set(phrases) - set(counts)
        counts.update(phrases)
        assert trie.add(np.array([p[0] for p in phrases]), np.array([packed(p[1:]) for p in phrases])) == len(new)
    assert len(trie) == len(counts)
    out = trie.take_subtrees(len(counts) // 2)
    assert len(out) >= len(counts) // 2 and len(out) + len(trie) == len(counts)
    assert set(out.branches).isdisjoint(trie.branches)
    found = [dict(zip(zip(first.tolist(), rest.tolist()), count.tolist())) for first, rest, count in (out.phrases(), trie.phrases())]
    assert found[0] | found[1] == {(p[0], packed(p[1:])): n for p, n in counts.items()}
