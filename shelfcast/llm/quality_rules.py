"""Quality rules with thresholds calibrated to bound the false rejection rate.

All rules share one scale of strictness levels. In each stratum, an exact binomial test on a
labelled holdout certifies the levels whose false rejection rate is within the limit, as in Learn
then Test (Angelopoulos et al., 2021). The rate increases with the level, so fixed-sequence testing
applies. A Bonferroni correction makes the guarantee hold for all strata simultaneously.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    coalesce_empty,
    hash_columns,
    words,
)
from shelfcast.llm.frames import anti_join_keys
from shelfcast.sources.folders import materialized

STRICTNESS_LEVELS = 40
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Character classes to count, keyed by metric name.
CHARACTER_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
}


@dataclass(frozen=True)
class Rule:
    """A rejection threshold on the ratio of two metrics, interpolated from lenient to strict."""

    name: str
    measure: str
    per: str
    lenient: float
    strict: float

    def first_level(self) -> Column:
        """Return the lowest level that rejects the row, or ``STRICTNESS_LEVELS + 1`` if none."""
        ratio = F.col(self.measure) / F.greatest(self.per, F.lit(1))
        normalized = (ratio - self.lenient) / (self.strict - self.lenient)
        return F.least(
            F.greatest(F.floor(normalized * STRICTNESS_LEVELS) + 1, F.lit(0)),
            F.lit(STRICTNESS_LEVELS + 1),
        )

    def cutoff(self, level: Column) -> Column:
        return self.lenient + (self.strict - self.lenient) * level / STRICTNESS_LEVELS


RULES = (
    Rule("symbols", "n_symbols", "n_words", lenient=0.5, strict=0.1),
    Rule("capitals", "n_capitals", "word_chars", lenient=0.8, strict=0.2),
    Rule("digits", "n_digits", "word_chars", lenient=0.7, strict=0.2),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.8, strict=0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", lenient=0.5, strict=0.3),
    Rule("long_words", "word_chars", "n_words", lenient=30.0, strict=10.0),
    Rule("short_words", "word_chars", "n_words", lenient=1.5, strict=3.0),
)


@dataclass(frozen=True)
class CalibrationConfig:
    """The maximum false rejection rate per stratum and the confidence with which it must hold."""

    false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    rules: tuple[Rule, ...] = RULES

    def __post_init__(self) -> None:
        if not (
            0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1 and self.rules
        ):
            raise ValueError(f"no such guarantee can be given: {self}")


def evaluate_documents(
    docs: DataFrame, labels: DataFrame, config: CalibrationConfig = CalibrationConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`compute_text_metrics` fields and quality check results.

    Texts that are too short or too repetitive are always rejected (``base_failed``); the false
    rejection bound covers only the rest. ``labels`` has ``doc_id`` and ``quality`` (1 for good).
    ``kept`` is true for texts that pass, and ``failed_rule`` names the rule that rejected a text.
    A stratum with too few labels is not ``certified``, and no calibrated rule applies to it.

    Null and empty texts fail the length check. Null is treated as a separate stratum. Label rows
    with a null ID or label are ignored, and a text with conflicting labels counts as good.
    Duplicates count once in the holdout and get the same result. Empty input returns no rows.
    Other columns are ignored.
    """
    return _apply_quality_rules(docs, labels, config).drop("key")


def filter_documents(
    docs: DataFrame, labels: DataFrame, config: CalibrationConfig = CalibrationConfig()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_documents`, with all their columns."""
    rejected_keys = (
        _apply_quality_rules(docs, labels, config)
        .filter(~F.col("kept"))
        .select("key")
        .distinct()
    )
    return anti_join_keys(
        docs, hash_columns(config.stratum, "text"), materialized(rejected_keys)
    )


def calibrate(
    docs: DataFrame, labels: DataFrame, config: CalibrationConfig = CalibrationConfig()
) -> DataFrame:
    """Return the selected ``level``, test statistics and rule thresholds per certified stratum."""
    levels = _select_strictness_levels(
        materialized(_with_text_metrics(docs, config)), labels, config
    )
    thresholds = {rule.name: rule.cutoff(F.col("level")) for rule in config.rules}
    return levels.withColumns({"stratum": F.col("stratum.name")} | thresholds)


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of the text metrics used by the quality rules.

    ``word_chars`` counts code points in words, ``n_lines`` counts lines containing a word,
    ``n_dup_lines`` counts those that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by a trigram that occurs more than once.
    """
    text = coalesce_empty(text)
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            **{
                name: F.regexp_count(text, F.lit(pattern))
                for name, pattern in CHARACTER_PATTERNS.items()
            },
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(tokens) > 3, _count_repeated_words(tokens)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return evaluate_once(
        words(text),
        lambda tokens: evaluate_once(
            nonblank_lines, lambda lines: build_metrics(tokens, lines)
        ),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are sorted as longs, with a 32-bit hash in the high bits and the position in the low
    bits. Only those with equal hashes are compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [tokens[start], tokens[start + 1], tokens[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    packed_trigrams = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3), pack_trigram
    )
    candidates = F.transform(
        _filter_duplicate_keys(packed_trigrams, lambda x: F.shiftright(x, 32)),
        unpack_trigram,
    )
    starts = _filter_duplicate_keys(candidates, lambda candidate: candidate["text"])[
        "start"
    ]
    return F.size(
        F.array_distinct(F.flatten(F.transform(starts, lambda i: F.sequence(i, i + 2))))
    )


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose ``key`` occurs more than once. Elements must sort by key first."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, i: Column) -> Column:
            prev_key = key(F.get(sorted_values, i - 1))
            next_key = key(F.get(sorted_values, i + 1))
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, has_duplicate_key)

    return evaluate_once(F.sort_array(values), filter_sorted)


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Return the exact ``P(X <= successes)``, summed in log space to avoid underflow."""

    def add_term(acc: Column, i: Column) -> Column:
        log_term = acc["term"] + F.log((trials - i + 1) / i) + log(rate / (1 - rate))
        log_total = F.greatest(log_term, acc["total"]) + F.log1p(
            F.exp(-F.abs(log_term - acc["total"]))
        )
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    log_prob_zero = trials * log(1 - rate)
    steps = F.slice(F.sequence(F.lit(0), successes), 2, successes)
    summed = F.aggregate(
        steps,
        F.struct(log_prob_zero.alias("term"), log_prob_zero.alias("total")),
        add_term,
    )
    return F.exp(summed["total"])


def _with_text_metrics(docs: DataFrame, config: CalibrationConfig) -> DataFrame:
    metrics = docs.select(
        "doc_id",
        hash_columns(config.stratum, "text").alias("key"),
        F.struct(F.col(config.stratum).alias("name")).alias("stratum"),
        F.inline(F.array(compute_text_metrics("text"))),
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    rejection_levels = [
        F.struct(rule.first_level().alias("level"), F.lit(rule.name).alias("rule"))
        for rule in config.rules
    ]
    return metrics.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | is_repetitive,
            "trip": F.array_min(F.array(*rejection_levels)),
        }
    )


def _select_strictness_levels(
    metrics: DataFrame, labels: DataFrame, config: CalibrationConfig
) -> DataFrame:
    """Select each stratum's certified level with the fewest errors, taking the median on ties."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("quality") == 1).alias("good"))
        .dropna()
    )
    labelled = metrics.filter(~F.col("base_failed")).join(doc_labels, "doc_id")
    holdout = labelled.groupBy("key", "stratum", "trip").agg(
        F.max("good").alias("good")
    )
    counts = materialized(holdout.groupBy("stratum", "trip", "good").count())
    n_strata = max(counts.select("stratum").distinct().count(), 1)

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_good = F.col("good")
    is_rejected = F.col("trip.level") <= F.col("level")
    counts_by_level = counts.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(STRICTNESS_LEVELS)))
    )
    level_stats = counts_by_level.groupBy("stratum", "level").agg(
        count_where(is_good).alias("n_good"),
        count_where(is_good & is_rejected).alias("n_rejected"),
        count_where(is_good == is_rejected).alias("n_wrong"),
    )
    n_good = F.col("n_good")
    n_rejected = F.col("n_rejected")
    max_rate = config.false_rejection
    p_value = F.when(
        n_rejected < max_rate * n_good, binomial_cdf(n_rejected, n_good, max_rate)
    )
    certified_levels = level_stats.withColumn("p_value", p_value).filter(
        F.col("p_value") <= (1 - config.confidence) / n_strata
    )
    stratum_window = Window.partitionBy("stratum")
    best_levels = certified_levels.withColumn(
        "least", F.min("n_wrong").over(stratum_window)
    ).filter("n_wrong = least")
    with_median = best_levels.withColumn(
        "middle", F.percentile_approx("level", 0.5).over(stratum_window)
    )
    return with_median.filter("level = middle").drop("least", "middle")


def _apply_quality_rules(
    docs: DataFrame, labels: DataFrame, config: CalibrationConfig
) -> DataFrame:
    metrics = materialized(_with_text_metrics(docs, config))
    levels = materialized(
        _select_strictness_levels(metrics, labels, config).select("stratum", "level")
    )
    base_passed = ~F.col("base_failed")
    failed_rule = F.when(
        base_passed & (F.col("trip.level") <= F.col("level")), F.col("trip.rule")
    )
    result_cols = {
        "kept": base_passed & failed_rule.isNull(),
        "failed_rule": failed_rule,
        "certified": F.col("level").isNotNull(),
    }
    evaluated = metrics.join(levels, "stratum", "left").withColumns(result_cols)
    return evaluated.drop("stratum", "trip", "level")
