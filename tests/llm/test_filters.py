"""Privacy, quality, toxicity and decontamination, on small made-up texts."""

import random
import re
from math import comb

import numpy as np
from pyspark.sql import functions as F

from eventlens.llm import decontamination, privacy, quality, toxicity

SCHEMA = "doc_id long, text string"


def plain_search(text):
    """The same kinds of data by whole patterns, which are slow on long runs."""
    digits = lambda match: re.sub("[^0-9]", "", match[0])
    luhn = lambda number: sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))) % 10 == 0
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, valid in kinds for m in re.finditer(pattern, text) if valid(m)]


def test_personal_data_equals_plain_patterns():
    pick = random.Random(3)
    parts = ["a", "b", "@", ".", "1", "23", "255", "256", "4111", "1111", " ", "-", "+", "(", "é", "@b.c"]
    for _ in range(20_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 30)))
        assert privacy.personal_data(text) == plain_search(text)


def test_long_runs_take_linear_time():
    for letter in "a1.@+ ":
        assert privacy.personal_data(letter * 300_000) == []


def test_terms_that_reveal_an_entity_are_removed(spark):
    # made-up people and addresses
    rows = [(i, f"letter {word} Kowalski jan@example.org {word} today") for i, word in enumerate(["one", "two", "three", "four"])]
    rows += [(10, "Kowalski left today"), (11, None), (12, "")] + [(20 + i, f"a letter {i} of today") for i in range(20)]
    documents = spark.createDataFrame([(*row, 1) for row in rows], SCHEMA + ", spans int")
    clean = privacy.sanitise(documents, privacy.find_disclosures(documents))
    texts = {row.doc_id: row.text for row in clean.collect()}
    assert clean.columns == documents.columns
    assert texts[0] == "letter one [TERM] [EMAIL] one today"
    assert texts[10] == "[TERM] left today"
    assert (texts[11], texts[12], texts[20]) == (None, "", "a letter 0 of today")


def test_copies_are_no_evidence_for_terms(spark):
    rows = [(i, "Kowalski jan@example.org") for i in range(9)]  # made up
    found = privacy.find_disclosures(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all([span.kind for span in row.spans] == ["email"] for row in found)


def test_terms_near_rarely_mentioned_entities_are_found(spark):
    # made-up people and addresses: no address occurs twice, but they share a domain or an owner
    rows = [(i, f"{word} Zubrowka {word}@zubrowka.example {word}") for i, word in enumerate(["one", "two", "three"])]
    rows += [(10 + i, f"{word} Kowalski jan.k@{word}.example {word}") for i, word in enumerate(["four", "five"])]
    documents = spark.createDataFrame([*rows, (20, "six Nowak ewa@six.example")], SCHEMA)
    texts = {row.doc_id: row.text for row in privacy.sanitise(documents, privacy.find_disclosures(documents)).collect()}
    assert texts[0] == "one [TERM] [EMAIL] one" and texts[10] == "four [Name] [EMAIL] four"
    assert texts[20] == "six Nowak [EMAIL]"  # one mention proves nothing


def test_copies_do_not_hide_terms(spark):
    # made-up person and address; each text is copied many times
    rows = [(i, f"{word} Kowalski jan@example.org {word}") for i, word in enumerate(["one", "two", "three"] * 30)]
    documents = spark.createDataFrame(rows, SCHEMA)
    clean = privacy.sanitise(documents, privacy.find_disclosures(documents))
    assert {row.text for row in clean.collect()} == {f"{word} [TERM] [EMAIL] {word}" for word in ["one", "two", "three"]}


def test_quality_measures_equal_brute_force(spark):
    pick = random.Random(2)
    parts = ["a ", "b ", "c\n", "  ", "\t", "#d ", "é ", "\n", "x\x0b", "\xa0"]
    rows = [(i, "".join(pick.choice(parts) for _ in range(pick.randint(0, 60)))) for i in range(200)]
    rows += [(900, None), (901, ""), (902, "a b c"), (903, "a a a a"), (904, "a b c a b c")]

    def measured(text):
        text, space = text or "", "\x20\x09-\x0d"
        words = re.findall(f"[^{space}]+", text)
        lines = [line for line in text.split("\n") if re.search(f"[^{space}]", line)]
        runs = list(zip(words, words[1:], words[2:]))
        repeated = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in (i, i + 1, i + 2)}
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)), len(repeated))

    found = {row[0]: tuple(row[1:]) for row in quality.quality_measures(spark.createDataFrame(rows, SCHEMA), "doc_id").collect()}
    assert found == {doc_id: measured(text) for doc_id, text in rows}


def test_binomial_chance_is_exact(spark):
    cases = [(k, n) for n in (5, 60, 900) for k in (0, 1, 4)]
    chance = quality.chance_of_at_most(F.col("k"), F.col("n"), 0.03)
    for row in spark.createDataFrame(cases, "k long, n long").withColumn("p", chance).collect():
        assert abs(row.p - sum(comb(row.n, i) * 0.03**i * 0.97 ** (row.n - i) for i in range(row.k + 1))) < 1e-12


def test_cutoffs_spare_good_documents(spark):
    good, poor = "word " * 0 + " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}####" for i in range(60))
    rows = [(i, good, "a") for i in range(2000)] + [(5000 + i, poor, "a") for i in range(20)] + [(9000, poor, "b"), (9001, None, None)]
    documents = spark.createDataFrame(rows, SCHEMA + ", lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(2000)] + [(5000, 0), (9000, 1), (None, 1)], "doc_id long, quality int")
    verdicts = {row.doc_id: (row.kept, row.reasons) for row in quality.judge_quality(documents, labels).collect()}
    assert verdicts[0] == (True, []) and verdicts[5001] == (False, ["symbol_share"])
    assert verdicts[9000][0]  # its stratum has too few labels to prove a cutoff
    assert verdicts[9001] == (False, [])


def brute_segments(scores):
    """Maximal scoring segments by definition: take the best one, then look to both sides."""
    best = max(((sum(scores[i:j]), -(j - i), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0, 0))
    if best[0] <= 0:
        return []
    _, _, i, j = best
    return [*brute_segments(scores[:i]), (i, j), *((a + j, b + j) for a, b in brute_segments(scores[j:]))]


def test_maximal_segments_equal_their_definition():
    pick = np.random.default_rng(1)
    for _ in range(300):
        scores = pick.normal(-0.2, 1, pick.integers(0, 14))
        assert [(start, end) for _, start, end in toxicity.maximal_segments(scores)] == brute_segments(list(scores))


def test_toxicity_on_held_out_documents(spark):
    pick = random.Random(9)
    # invented words; the last two mark the made-up toxic documents
    some = lambda n: [f"{pick.choice('bcdfglmnprst')}{pick.choice('aeiou')}{pick.choice('lmnrst')}{pick.choice('aeiou')}{pick.randrange(9)}" for _ in range(n)]
    rows, labels = [], []
    for i in range(900):
        words, toxic = some(pick.randint(20, 60)), i % 5 == 0
        if toxic:
            words[5:5] = [pick.choice(["grumok", "zlaxter"]) + pick.choice(["", "ed"]) for _ in range(4)]
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    rows += [(1000, None), (1001, ""), (None, rows[0][1])]
    documents = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.fit(documents, spark.createDataFrame([x for x in labels if x[0] % 3] + [(None, 1), (4, None)], "doc_id long, toxic int"))
    scores = {row.doc_id: row.score for row in toxicity.score(documents, model).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, toxic in labels if i % 3 == 0)
    assert scores[None] >= 0.5 and scores[1000] == scores[1001] == min(scores.values())
    kept = toxicity.drop_toxic(documents, model)
    assert {row.doc_id for row in kept.collect()} == {i for i, score in scores.items() if score < 0.5}


def test_long_clean_texts_have_no_evidence():
    model = toxicity.ToxicityModel(np.zeros(1), 1.7, 0.003, 0.1, -4.5, 2.8)
    pick = np.random.default_rng(4)
    for tokens in (1_000, 10_000, 100_000, 1_000_000):
        n = round(model.scale * tokens)
        usual = -np.log((np.arange(n) + 0.5) / n) / model.rate  # as many passages of each score as chance gives
        assert model.evidence(tokens, list(usual)) < 1
        found = [model.evidence(tokens, list(pick.exponential(1 / model.rate, pick.poisson(n)))) for _ in range(300)]
        assert np.mean(np.array(found) > 3) < 0.05
        assert model.evidence(tokens, [*usual, *[9.0] * 5]) > 10


def test_toxicity_without_labels(spark):
    documents = spark.createDataFrame([(1, "some text")], SCHEMA)
    model = toxicity.fit(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(documents, model).first().score < 0.5


def test_closest_end_equals_the_full_table():
    pick = random.Random(1)
    for _ in range(500):
        pattern, text = ("".join(pick.choice("abc") for _ in range(pick.randint(*size))) for size in ((1, 12), (0, 25)))
        column, best = list(range(len(pattern) + 1)), (len(pattern), 0)
        for end, letter in enumerate(text, 1):
            new = [0]
            for i, own in enumerate(pattern, 1):
                new.append(min(new[-1] + 1, column[i] + 1, column[i - 1] + (own != letter)))
            column = new
            best = min(best, (column[-1], end), key=lambda x: x[0])
        assert decontamination.closest_end(decontamination._letter_masks(pattern), len(pattern), text) == best


def test_edited_benchmark_items_are_found(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly box"
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (None, item)], "item_id long, text string")
    rows = [
        (1, f"before {item} after"), (2, f"x {item.upper().replace(' ', '  ')}"), (3, item.replace("quick", "quikc").replace("lazy", "lzy")),
        (4, item[:40]), (5, None), (6, ""), (None, item), (7, "too short"), (8, "x" * 1000 + item[3:] + "y" * 1000),
    ]
    documents = spark.createDataFrame([(*row, 0) for row in rows], SCHEMA + ", item_id int")
    found = {row.doc_id: row.distance for row in decontamination.benchmark_matches(documents, items).collect()}
    assert found == {1: 0, 2: 0, 3: 3, None: 0, 8: 3}
    assert {row.doc_id for row in decontamination.drop_contaminated(documents, items).collect()} == {4, 5, 6, 7}
