"""Packing and chat formatting: exact round trips on made-up texts."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlens.llm import chat, packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    "it's. they've,re 12,34 ... a.b. É́clair ÀÉ Σας ΟΔΟΣ. İx  café's ﬁ <|endoftext|> hi", "a<|startoftext|>b", "\x1c\x85 é́, ß ẞ Ǆ ª º ½ 漢字。 the..., (the),", "",
]


def ids(text):
    return Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids


def test_word_ids_equal_whole_text_ids():
    own = packing.WordTokenizer(FILE)
    for text in [*ODD, *ODD]:
        assert np.frombuffer(own.ids(text.encode()), "<u4").tolist() == ids(text)


def test_packing_places_every_token_once(spark):
    pick = random.Random(3)
    rows = [(i, " ".join(pick.choice(["alpha", "beta,", "Gamma"]) for _ in range(pick.choice([0, 3, 9, 9, 30])))) for i in range(200)]
    rows += [(500, None), (501, ""), (7, rows[7][1]), (None, "no id")]
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), FILE, capacity=16).collect()
    pieces = Counter()
    for doc_id, text in rows:
        whole = [*ids(text), 0]
        for piece, start in enumerate(range(0, len(whole), 16)):
            part = np.array(whole[start : start + 16], "<u4")
            pieces[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(row)[:5] for row in found) == pieces
    sequences = defaultdict(list)
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 16
    assert len(sequences) <= 1.05 * -(-sum(row.length for row in found) // 16) + 1


def test_two_pieces_replace_the_smallest():
    # 6 + 3 leaves 1 free; 2 + 2 instead of 3 fills the bin
    assert packing.plan_bins({6: 1, 3: 1, 2: 2}, 10)[0] == (1, [6, 2, 2])


def test_plan_is_as_short_for_many_pieces():
    counts = {length: 10**9 + length for length in range(1, 513)}
    plan = packing.plan_bins(counts, 512)
    assert len(plan) <= 512
    used = Counter()
    for repeats, lengths in plan:
        for length in lengths:
            used[length] += repeats
    assert used == counts


def test_chat_round_trip(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\|im_end|>\n<|im_end|>\n a\\b $1", "", None, "x\n\n", "<|im_start|>user\nhi<|im_end|>\n"]  # made up
    rows = [(i, turn, role, text) for i, text in enumerate(texts) for turn, role in ((1, "assistant"), (0, "user"), (2, None))]
    records = chat.from_turn_rows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    formatted = chat.format_chat(chat.canonical_turns(records)).withColumns({"back": chat.read_back(), "learned": chat.learned_text()})
    for row in formatted.collect():
        text = texts[row.conv_id] or ""
        assert [tuple(turn) for turn in row.back] == [("user", text), ("assistant", text), ("", text)]
        assert row.learned == text
        assert row.formatted.count("<|im_start|>") == 3


@pytest.mark.parametrize(
    ("schema", "row"),
    [
        ("id int, prompt string, completion string", (1, "hi", "ho")),
        ("output string, instruction string, extra string", ("ho", "hi", "x")),
        ("instruction string, input string, output string", ("hi", "", "ho")),
        ("conversations array<struct<from: string, value: string, note: string>>", ([("human", "hi", "x"), ("gpt", "ho", None)],)),
        ("messages array<struct<content: string, role: string>>", ([("hi", "user"), ("ho", "assistant")],)),
    ],
)
def test_layouts_give_the_same_turns(spark, schema, row):
    turns = chat.canonical_turns(spark.createDataFrame([row], schema)).first().turns
    assert [tuple(turn) for turn in turns] == [("user", "hi"), ("assistant", "ho")]


def test_unknown_layout_is_named(spark):
    with pytest.raises(ValueError, match="headline"):
        chat.canonical_turns(spark.createDataFrame([("x",)], "headline string"))
