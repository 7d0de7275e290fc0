"""Document quality rules whose cutoffs keep a promise about good documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import settled, words_column

#: Measures of poor text, each 0 or more, and the cutoffs tried for it, from lenient to strict.
RULES = {
    "symbol_share": [0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.05],
    "dup_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "repeat_word_share": [0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1],
    "word_length_excess": [12.0, 10.0, 8.0, 6.0, 5.0, 4.0, 3.0],
}


def quality_measures(documents: DataFrame, *keep: str) -> DataFrame:
    """Counts over each text's words, and the ``keep`` columns.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, those of
    ``#*$%&|<>``; ``n_lines`` with a word and ``n_dup_lines``, those equal to an
    earlier one; ``n_repeat_words``, the words in three-word runs that the text
    has twice or more. A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = documents.select(*keep, text.alias("_text"), words_column(F.col("text")).alias("_words"), lines.alias("_lines")).select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size("_words") > 3,
            F.transform(
                F.arrays_zip(
                    F.col("_words").alias("a"),
                    F.slice("_words", F.lit(2), F.size("_words")).alias("b"),
                    F.slice("_words", F.lit(3), F.size("_words")).alias("c"),
                ),
                lambda run: F.when(run["c"].isNotNull(), F.xxhash64(run["a"], run["b"], run["c"])),
            ),
        ).alias("_runs"),
    )
    return counted.select(
        *keep, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", _repeated_words("_runs").cast("long").alias("n_repeat_words")
    )


def _repeated_words(runs: str) -> Column:
    """The number of words covered by three-word runs whose hash stands in ``runs`` more than once.

    The last two places of ``runs`` are null. Sorting the hashes with their
    places brings equal ones together, in texts that have any.
    """
    placed = F.array_sort(F.transform(F.slice(runs, F.lit(1), F.size(runs) - 2), lambda run, at: F.struct(run.alias("run"), at.alias("at"))))

    def starts(ordered: Column) -> Column:
        repeated = F.filter(
            ordered,
            lambda one, at: (one["run"] == F.get(ordered, at - 1)["run"]) | (one["run"] == F.get(ordered, at + 1)["run"]),
        )
        return F.transform(repeated, lambda one: one["at"])

    def words(places: Column) -> Column:
        second, third = F.transform(places, lambda at: at + 1), F.transform(places, lambda at: at + 2)
        return F.size(F.array_distinct(F.concat(places, second, third)))

    found = F.get(F.transform(F.transform(F.array(placed), starts), words), F.lit(0))
    # one null stands for both last places
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs) - 1, found).otherwise(0)


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def measures_of_poor_text() -> dict[str, Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / chars,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_word_share": F.col("n_repeat_words") / words,
        "word_length_excess": F.greatest(F.lit(0.0), F.col("word_chars") / words - 6),
    }


def chance_of_at_most(successes: Column, trials: Column, rate: float) -> Column:
    """P(X <= successes) for a binomial X with ``trials`` and ``rate``, summed exactly."""
    ratio = math.log(rate / (1 - rate))
    first = F.struct((trials * math.log(1 - rate)).alias("log"), F.exp(trials * math.log(1 - rate)).alias("sum"))

    def add(so_far: Column, i: Column) -> Column:
        log = so_far["log"] + F.log((trials - i + 1) / i) + ratio
        return F.struct(log.alias("log"), (so_far["sum"] + F.exp(log)).alias("sum"))

    terms = F.when(successes > 0, F.sequence(F.lit(1).cast("long"), successes)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(terms, first, add, lambda end: F.least(end["sum"], F.lit(1.0)))


def controlled_cutoffs(measured: DataFrame, stratum: str, max_false_rejection: float = 0.02, risk: float = 0.05) -> DataFrame:
    """Select, for each stratum and rule, the strictest cutoff proven to spare good documents.

    ``measured`` has :func:`quality_measures` of labelled documents and
    ``quality`` (1 good, 0 poor). With probability ``1 - risk`` over the choice
    of labelled documents, every selected cutoff rejects at most its part of
    ``max_false_rejection`` of its stratum's good documents, so all rules
    together keep to that limit. A cutoff is proven if the good documents that
    it rejects are so few that a rate above the limit would give them with a
    probability, by the exact binomial law, under ``risk`` divided by the number
    of strata and rules. A rule's cutoffs are tested from lenient to strict up
    to the first failure, which needs no further correction.

    Returns ``stratum, rule, cutoff`` for the rules with a proven cutoff.
    """
    good = measured.where("quality = 1").withColumn("_stratum", F.col(stratum))
    strata = good.select("_stratum").distinct().count()
    measures = measures_of_poor_text()
    tests = [(rule, cutoff) for rule, cutoffs in RULES.items() for cutoff in cutoffs]
    rejected = good.groupBy("_stratum").agg(
        F.count("*").alias("_trials"), *(F.count_if(measures[rule] > cutoff).alias(f"_{i}") for i, (rule, cutoff) in enumerate(tests))
    )
    each = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), F.col(f"_{i}").alias("n")) for i, (rule, cutoff) in enumerate(tests)))
    chance = chance_of_at_most(F.col("test.n"), F.col("_trials"), max_false_rejection / len(RULES))
    return (
        rejected.select("_stratum", "_trials", F.explode(each).alias("test"))
        # stricter cutoffs reject no fewer, so those proven come before the first failure
        .where(F.when(F.col("test.n") <= F.col("_trials") * max_false_rejection, chance).otherwise(1.0) <= risk / len(RULES) / max(1, strata))
        .groupBy(F.col("_stratum").alias("stratum"), "test.rule")
        .agg(F.min("test.cutoff").alias("cutoff"))
    )


def judge_quality(
    documents: DataFrame, labels: DataFrame, stratum: str = "lang", max_false_rejection: float = 0.02, risk: float = 0.05
) -> DataFrame:
    """Measure all documents and reject poor ones, by fixed rules and by :func:`controlled_cutoffs`.

    ``labels (doc_id, quality)`` is the holdout; a document labelled twice
    counts if its labels agree. A stratum with too few labels to prove anything
    has only the fixed rules; a null stratum is one of its own.

    Returns ``doc_id``, the columns of :func:`quality_measures`, ``base_failed``,
    ``kept`` and ``reasons``, the rules that reject the document.
    """
    own = documents.select("doc_id", "text", F.col(stratum).alias("stratum"))
    measured = settled(quality_measures(own, "doc_id", "stratum"))
    agreed = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("_other")).where("quality = _other").drop("_other")
    cutoffs = controlled_cutoffs(measured.join(agreed, "doc_id"), "stratum", max_false_rejection, risk)
    by_stratum = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    reasons = F.array_compact(
        F.array(*(F.when(measure > F.col("_cutoffs")[rule], F.lit(rule)) for rule, measure in measures_of_poor_text().items()))
    )
    return (
        measured.join(by_stratum, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
        .select("*", base_failed().alias("base_failed"), reasons.alias("reasons"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
        .drop("_stratum", "_cutoffs")
    )
