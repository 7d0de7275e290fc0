"""Hard-negative mining against brute force, on small made-up vectors."""

import math
import random

import pytest

from eventlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, every=5, positives=3, negatives=2):
    usable = {}
    for vec_id, vector, label, _ in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[vec_id] = min(usable.get(vec_id, (label, vector)), (label, vector))
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in usable.items()}
    out = []
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (_, other) in whole.items() if i != anchor)
        for score, positive in [(s, i) for s, i in scored if whole[i][0] == label][:positives]:
            near = [(s, i) for s, i in scored if whole[i][0] != label and -50 * score <= -100 * s <= -95 * score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(near[:negatives], 1)]
    return out


def made_up_vectors(scale=1.0):
    pick = random.Random(8)
    some = lambda: [pick.choice([-0.5, 0.0, 0.25, 0.5, 0.75]) * scale for _ in range(4)]
    rows = [(i, some(), pick.randint(0, 2), "own column") for i in range(-20, 120)]
    # odd rows: no id, label or vector, components that are no numbers, repeated rows and ids, ragged and equal vectors
    rows += [(None, some(), 1, None), (500, some(), None, None), (505, None, 1, None), (510, [0.5, None, 0.5, 0.5], 1, None)]
    rows += [(515, [0.5, math.nan, 0.5, 0.5], 1, None), (520, [0.5, math.inf, 0.5, 0.5], 1, None), (525, [], 2, None), (530, [0.5], 2, None)]
    return rows + [rows[30], rows[30], (rows[40][0], some(), 0, None)] + [(i, [0.5 * scale] * 4, i % 2, None) for i in range(600, 640)]


@pytest.mark.parametrize("blocks", [(16384, 4096, 256), (40, 10, 3)])
@pytest.mark.parametrize("scale", [1.0, 2.0**20])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, blocks, scale):
    for name, value in zip(("BLOCK", "ANCHOR_BLOCK", "SLICE"), blocks):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = made_up_vectors(scale)
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), anchor_every=5, positives=3, negatives=2)
    want = expected(rows)
    assert len(want) > 100
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []


def test_window_must_lie_below_the_positive(spark):
    with pytest.raises(ValueError):
        hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), window=(50, 120))
