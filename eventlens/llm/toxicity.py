"""Toxic passages and document scores from token evidence."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import mixed, run_hashes, word_hashes

#: Tokens are counted in this many hash buckets, which bounds the model's size.
BUCKETS = 2**18
#: A token is known by its beginnings of these many bytes, so that a stem counts with any ending.
STEMS = (4, 5, 6, 8)
#: Of the labelled documents, at most this many are used, chosen by a hash of their id.
MAX_LABELLED = 50_000
#: Total weight of the Dirichlet prior, in tokens.
PRIOR = 2_000.0
#: What a token without evidence takes from a passage's score.
DRIFT = 0.5
#: Standard deviations taken off a token's log-odds, so that rare tokens need more to count.
CAUTION = 3.0

_SEPARATORS = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """Token weights and the calibration of passage scores."""

    weights: np.ndarray  # log-odds less the drift, by token bucket
    rate: float  # the exponential rate at which chance passages get rarer with their score
    scale: float  # the number of chance passages for each token at score 0
    spread: float  # the variance of that number between documents, relative to its square
    intercept: float
    slope: float

    def passages(self, body: bytes) -> tuple[int, list[tuple[float, int, int]]]:
        """The number of tokens, and every maximal scoring run as (score, start, end)."""
        weights = self.weights[stem_buckets(body)].max(axis=0)
        return len(weights), maximal_segments(weights)

    def evidence(self, tokens: int, scores: list[float]) -> float:
        """How unlikely a document's best passages are by chance, as a negative logarithm.

        For each ``r``, compares the number of passages as good as the ``r``-th
        with the number that chance gives in as many tokens, and keeps the most
        telling comparison. Chance passages are counted as a Poisson number
        whose mean differs between documents by a gamma distribution, so a long
        text with slightly more of them than usual is not unlikely.
        """
        if not tokens or not scores:
            return 0.0
        best, r, shape = np.sort(np.array(scores))[::-1], np.arange(1.0, len(scores) + 1), 1 / self.spread
        mean = self.scale * tokens * np.exp(-self.rate * best)
        share = mean / (mean + shape)
        exactly = np.cumsum(np.log(shape + r - 1) - np.log(r)) + r * np.log(share) - shape * np.log1p(mean / shape)
        # above the mean, each further passage is less likely by this factor at least
        factor = np.maximum((r + shape) / (r + 1) * share, share)
        more = np.where(r > mean, exactly - np.log1p(-np.minimum(factor, 1 - 1e-12)), 0)
        # the chances 1 / (r (r + 1)) sum to 1 over all comparisons
        return float(max(0.0, (-more - np.log(r * (r + 1))).max()))

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-(self.intercept + self.slope * np.log1p(evidence)))))


def stem_buckets(body: bytes) -> np.ndarray:
    """The hash bucket of each stem (rows) of each token (columns) of a text.

    Tokens are lower-cased runs of letters and digits. A token shorter than a
    stem length stands for itself there.
    """
    starts = np.array(body.lower().translate(_SEPARATORS).split(), "S8").view("<u8")
    stems = np.stack([starts & np.uint64(2 ** (8 * size) - 1) for size in STEMS])
    return (mixed(stems * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(BUCKETS - 1)).astype(np.int64)


def maximal_segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal scoring segments of a sequence, as (score, start, end), in linear time.

    They are disjoint; none can be made longer or shorter for a greater sum.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, end, last one with a lesser sum before
    for place in np.flatnonzero(scores > 0).tolist():
        before, after, start = float(sums[place]), float(sums[place + 1]), place
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= before:
                j = found[j][4]
            if j < 0 or found[j][1] >= after:
                found.append((before, after, start, place + 1, j))
                break
            before, start = found[j][0], found[j][2]
            del found[j:]
    return [(after - before, start, end) for before, after, start, end, _ in found]


def fit(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from ``labels (doc_id, toxic 0/1)``; token counts of all documents form the prior.

    Two thirds of the labelled documents give the token weights, the others the
    calibration. A stem counts once for each document, and of near copies among
    the labelled documents one counts, so that a much copied text doesn't make
    all of its words telling. Labels that are null or contradict each other are
    left out.
    Without labels of both kinds nothing counts as toxic.
    """
    sample = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.min("toxic").cast("int").alias("toxic"), F.max("toxic").cast("int").alias("other"))
        .where("toxic = other")
        .withColumn("part", F.xxhash64("doc_id"))
        .orderBy("part", "doc_id")
        .limit(max_labelled)
        .select("doc_id", "toxic", (F.pmod("part", F.lit(3)) == 0).cast("int").alias("part"))
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    sample = _without_copies(texts.join(F.broadcast(sample), "doc_id"))
    bodies = texts.join(F.broadcast(sample), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((3, BUCKETS), np.int64)  # all documents, clean ones, toxic ones
        for batch in batches:
            known = batch["kind"].to_numpy()
            of = [np.unique(stem_buckets(body.as_py())) for body in batch["body"]]
            for row, chosen in enumerate((known >= 0, known == 1, known == 2)):
                part = [tokens for tokens, own in zip(of, chosen) if own]
                if part:
                    counts[row] += np.bincount(np.concatenate(part), minlength=BUCKETS)
        bucket = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(bucket), *(pa.array(row[bucket]) for row in counts)], ["bucket", "n", "clean", "toxic"])

    kind = F.when(F.col("part") == 0, F.col("toxic") + 1).otherwise(0).cast("int").alias("kind")
    rows = (
        bodies.select("body", kind)
        .mapInArrow(count, "bucket long, n long, clean long, toxic long")
        .groupBy("bucket")
        .agg(F.sum("n"), F.sum("clean"), F.sum("toxic"))
        .toPandas()
        .to_numpy(np.int64)
    )
    counts = np.zeros((BUCKETS, 3))
    counts[rows[:, 0]] = rows[:, 1:]
    everything, clean, toxic = counts.T
    nothing = ToxicityModel(np.full(BUCKETS, -DRIFT), 1.0, 1.0, 1.0, -5.0, 0.0)
    if not clean.sum() or not toxic.sum():
        return nothing

    prior = PRIOR * (everything + 0.1) / (everything + 0.1).sum()
    odds = lambda own: np.log((own + prior) / (own.sum() + PRIOR - own - prior))
    deviation = np.sqrt(1 / (toxic + prior) + 1 / (clean + prior))
    log_odds = odds(toxic) - odds(clean)
    weights = np.maximum(log_odds - CAUTION * deviation, 0) - DRIFT
    rough = ToxicityModel(weights.astype(np.float32), 1.0, 1.0, 1.0, 0.0, 1.0)
    held = [
        (row["toxic"], row["tokens"], row["scores"])
        for row in _passage_scores(bodies.where("part = 1").select("toxic", "body"), rough).collect()
    ]
    # passages of clean documents are chance: how many there are, and how fast they get rarer with their score
    chance = [value for label, _, scores in held if not label for value in scores]
    rate = (1 + len(chance)) / (1 + sum(chance))
    scale = (1 + len(chance)) / (1 + sum(tokens for label, tokens, _ in held if not label))
    clean_held = np.array([(tokens, len(scores)) for label, tokens, scores in held if not label], float).reshape(-1, 2)
    expected, seen = scale * clean_held[:, 0], clean_held[:, 1]
    # what the documents vary beyond a Poisson number, and the error of the scale itself
    spread = max(0.0, ((seen - expected) ** 2 - seen).sum() / max((expected**2).sum(), 1e-9)) + 1 / (1 + len(chance))
    scaled = ToxicityModel(rough.weights, rate, scale, spread, 0.0, 1.0)
    evidence = np.array([scaled.evidence(tokens, scores) for _, tokens, scores in held])
    intercept, slope = _logistic(np.log1p(evidence), np.array([label for label, *_ in held], float))
    return ToxicityModel(rough.weights, rate, scale, spread, intercept, slope)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, passages`` of each document.

    ``score`` is the probability of the label 1; ``passages`` lists the token
    ranges (``start, end``, end exclusive) of the passages that chance would
    give in under one of a hundred such documents. An empty or null text has no
    evidence and gets the lowest score.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            scores, found = [], []
            for body in batch["body"]:
                tokens, passages = own.passages(body.as_py())
                scores.append(own.probability(own.evidence(tokens, [value for value, *_ in passages])))
                least = np.log(100 * own.scale * max(tokens, 1)) / own.rate
                found.append([{"start": start, "end": end} for value, start, end in passages if value >= least])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64()), pa.array(found, kind)], ["doc_id", "score", "passages"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    bodies = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    return bodies.mapInArrow(scan, f"doc_id {kind}, score double, passages array<struct<start: long, end: long>>")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents with a score under ``threshold``, all columns kept."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(bodies):
        own = shared.value
        found = (own.passages(bytes(body)) for body in bodies)
        return type(bodies)([own.probability(own.evidence(tokens, [value for value, *_ in passages])) for tokens, passages in found], dtype=float)

    return documents.where(probability(F.coalesce("text", F.lit("")).cast("binary")) < threshold)


def _without_copies(labelled: DataFrame) -> DataFrame:
    """The rows of a bounded labelled sample, without texts, that share no sketch value with an earlier one.

    A sketch holds the least of four hashes over a document's tokens; copies
    with few changes share one almost surely, other texts hardly ever.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F], [0x165667B19E3779F9], [0x27D4EB2F165667C5]], np.uint64)
        for batch in batches:
            found = []
            for body in batch["body"]:
                hashes = run_hashes(word_hashes(body.as_py().lower().translate(_SEPARATORS).split()), 2)
                found.append(mixed(hashes * turns).min(axis=1).view(np.int64).tolist() if len(hashes) else [])
            columns = [batch["doc_id"], batch["toxic"], batch["part"], pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "toxic", "part", "sketch"])

    kind = labelled.schema["doc_id"].dataType.simpleString()
    rows = labelled.select("doc_id", "toxic", "part", "body").mapInArrow(sketch, f"doc_id {kind}, toxic int, part int, sketch array<long>")
    seen, chosen, ids = set(), [], set()
    for doc_id, toxic, part, values in sorted(map(tuple, rows.collect())):
        if doc_id not in ids and seen.isdisjoint(values):
            chosen.append((doc_id, toxic, part))
        seen.update(values)
        ids.add(doc_id)
    return labelled.sparkSession.createDataFrame(chosen, f"doc_id {kind}, toxic int, part int")


def _passage_scores(labelled: DataFrame, model: ToxicityModel) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.passages(body.as_py()) for body in batch["body"]]
            columns = [
                pa.array([tokens for tokens, _ in found], pa.int64()),
                pa.array([[value for value, *_ in passages] for _, passages in found], pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays([batch["toxic"], *columns], ["toxic", "tokens", "scores"])

    return labelled.mapInArrow(scan, "toxic int, tokens long, scores array<double>")


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression with a slight penalty, by Newton steps."""
    if not len(x):
        return -5.0, 0.0
    columns, at = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-columns @ at))
        slope = columns.T @ (y - p) - 1e-2 * at
        step = np.linalg.solve((columns.T * (p * (1 - p))) @ columns + 1e-2 * np.eye(2), slope)
        at = at + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(at[0]), float(at[1])
