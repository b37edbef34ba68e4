"""Quality filters with thresholds calibrated to bound the false rejection rate.

The thresholds of all rules tighten together in fixed steps, called levels. Labelled documents form
the calibration set: a level is *certified* for a stratum if the exact binomial bound on its false
rejection rate is within the limit (Angelopoulos et al., "Learn then Test", 2021). Levels are
nested, so fixed-sequence testing applies with no multiple-testing penalty; a Bonferroni correction
is applied across strata. Any certified level is valid, and the one with the fewest errors on the
labels is selected.

Implemented entirely in Spark SQL. Texts are read once, and only numeric signals are shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from marketmart.llm.binomial import lower_tail, clopper_pearson_upper_bound
from marketmart.llm.corpus import (
    ASCII_WHITESPACE,
    WORD,
    deduplicate_by_id,
    text_or_empty,
    exclude_ids,
    split_words,
)
from marketmart.operators.joins import lookup_join
from marketmart.runtime import materialize_as_parquet

LEVELS = 32
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """A filter that rejects a document when the ratio of two signals crosses a threshold.

    The threshold is interpolated geometrically from `lenient` at level 1 to `strict` at the last
    level. It is an upper bound if it decreases and a lower bound if it increases. Level 0 rejects
    nothing.
    """

    name: str
    numerator: str
    denominator: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the threshold at `level`, which must be greater than 0."""
        return self.lenient * F.pow(
            self.strict / self.lenient, (level - 1) / (LEVELS - 1)
        )

    def rejects_from(self) -> Column:
        """Return the lowest level that rejects the document, or `LEVELS + 1` if none does."""
        ratio = greatest(try_divide(self.numerator, self.denominator), lit(1e-300))
        scaled_ratio = log(ratio / self.lenient) / math.log(self.strict / self.lenient)
        level = floor(scaled_ratio * (LEVELS - 1)) + 2
        return least(greatest(level, lit(1)), lit(LEVELS + 1))


RULES = (
    Rule("symbols", "n_symbols", "n_words", 1.0, 0.02),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.9, 0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.5, 0.3),
    Rule("capitals", "n_capitals", "word_chars", 0.9, 0.2),
    Rule("non_letters", "n_non_letters", "word_chars", 0.8, 0.2),
    Rule("long_words", "word_chars", "n_words", 40.0, 10.0),
    Rule("short_words", "word_chars", "n_words", 1.2, 3.0),
)


@dataclass(frozen=True)
class RiskControl:
    """Calibration settings: the false rejection guarantee and the rules it applies to.

    With probability `confidence`, the combined rules reject at most `max_false_rejection` of the
    good documents that pass the base check, in all strata simultaneously. This assumes that the
    labelled documents are a random sample of their stratum.

    Attributes:
        stratum: The column to stratify by. Each value, including null, is calibrated separately.
        borrow: Pool the strata that have too few labels and calibrate shared thresholds for them.
            The guarantee does not hold for these strata. By default they get no thresholds.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[Rule] = RULES
    borrow: bool = False

    def __post_init__(self):
        if not (
            0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
            and self.rules
        ):
            raise ValueError(f"invalid settings: {self}")


def judge_quality(
    documents: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Compute quality signals, calibrate thresholds on the labels, and classify each document.

    A null or empty text has no words and fails the base check. Long texts are not truncated. Rows
    with a null id are dropped, duplicate ids are deduplicated (see `deduplicate_by_id`), extra
    columns are ignored, and empty input returns no rows. If a stratum's own labels certify no
    level, only the base check applies to it.

    Returns:
        The columns of `compute_quality_signals`, followed by those added by `apply_cutoffs`.
    """
    signals = materialize_as_parquet(
        compute_quality_signals(documents, control.stratum)
    )
    return apply_cutoffs(
        signals, materialize_as_parquet(calibrate(signals, labels, control)), control
    )


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return the documents that pass `judge_quality`, with their columns unchanged."""
    quality_results = judge_quality(documents, labels, control)
    return exclude_ids(deduplicate_by_id(documents), quality_results.filter("NOT kept"))


def compute_quality_signals(documents: DataFrame, stratum: str) -> DataFrame:
    """Return each `doc_id` with its `stratum` as a string, the rule signals, and `base_failed`.

    `word_chars` counts the code points in words. `n_lines` counts the lines that contain a word,
    and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words
    covered by a trigram that occurs more than once. A text fails the base check if it has fewer
    than 50 words or more than half of them are repeated.
    """
    text, words, lines, trigrams, special_chars = map(
        col, ("text", "words", "lines", "windows", "rare")
    )

    def build_trigram(word: Column, start: Column) -> Column:
        content_hash = xxhash64(word, words[start + 1], words[start + 2])
        return struct(content_hash.alias("content"), start.alias("start"))

    def is_repeated(trigram: Column, index: Column) -> Column:
        before = get(trigrams, index - 1)
        after = get(trigrams, index + 1)
        return (trigram["content"] == before["content"]) | (
            trigram["content"] == after["content"]
        )

    def count_special_chars(char_class: str) -> Column:
        return length(special_chars) - length(
            regexp_replace(special_chars, f"{char_class}+", "")
        )

    repeat_starts = F.filter(trigrams, is_repeated)["start"]
    repeat_positions = transform(
        repeat_starts, lambda start: array(start, start + 1, start + 2)
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_special_chars("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": size(array_distinct(flatten(repeat_positions))),
        "n_lines": size(lines),
        "n_capitals": count_special_chars(r"\p{Lu}"),
        "n_non_letters": count_special_chars(r"[^\p{L}\p{M}]"),
    }
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    trigram_first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return (
        deduplicate_by_id(documents)
        .select("doc_id", col(stratum).cast("string").alias("stratum"), text_or_empty())
        .withColumn("words", split_words(text))
        .withColumn("lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD)))
        .withColumn("rare", regexp_replace(text, f"[a-z{ASCII_WHITESPACE}]+", ""))
        .withColumn(
            "windows", sort_array(transform(trigram_first_words, build_trigram))
        )
        .select(
            "doc_id",
            "stratum",
            *(n.cast("long").alias(name) for name, n in counts.items()),
        )
        .withColumn(
            "base_failed",
            (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words),
        )
    )


def calibrate(signals: DataFrame, labels: DataFrame, control: RiskControl) -> DataFrame:
    """Select a level for each stratum using `labels` (`doc_id`, `quality`: 1 good, 0 bad).

    Other label values are ignored, and a document with both labels counts as good. Strata with too
    few good labels to certify any level are excluded, or pooled if `borrow` is set. Ties between
    equally accurate levels go to the middle one, which leaves a margin on both sides.

    Returns:
        One row per calibrated `stratum`: `pooled`, `level`, `cutoffs` by rule (null at level 0),
        and the statistics `n_good`, `good_rejected`, `n_bad`, `bad_rejected` and `risk_bound`.
    """
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    is_good = col("quality") == 1
    min_rejecting_level = array_min(
        array(*(rule.rejects_from() for rule in control.rules))
    )
    label_counts = materialize_as_parquet(
        signals.filter("NOT base_failed")
        .join(labels_by_doc.agg(F.max("quality").alias("quality")), "doc_id")
        .groupBy("stratum", min_rejecting_level.alias("rejects_from"))
        .agg(count_if(is_good).alias("good"), count_if(~is_good).alias("bad"))
    )
    strata = _select_test_strata(label_counts, control)
    pool_keys = ["pooled", "pool"]
    significance = (1 - control.confidence) / max(
        1, strata.select(pool_keys).distinct().count()
    )

    level = col("level")
    errors = col("good_rejected")
    trials = col("n_good")
    is_rejected = (col("rejects_from") <= level).cast("int")
    p_value = lower_tail(errors, trials, lit(control.max_false_rejection))
    candidate = struct(
        (errors - col("bad_rejected")).alias("loss"),
        *("level", "n_good", "good_rejected", "n_bad", "bad_rejected"),
    )
    candidates = col("options")
    best = F.filter(candidates, lambda x: x["loss"] == candidates[0]["loss"])
    selected_levels = (
        lookup_join(label_counts, strata, ["stratum"])
        .withColumn("level", explode(sequence(lit(0), lit(LEVELS))))
        .groupBy(*pool_keys, "level")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(col("good") * is_rejected).alias("good_rejected"),
            F.sum("bad").alias("n_bad"),
            F.sum(col("bad") * is_rejected).alias("bad_rejected"),
        )
        .filter((level == 0) | (p_value <= significance))
        .groupBy(*pool_keys)
        .agg(sort_array(collect_list(candidate)).alias("options"))
        .select(*pool_keys, inline(F.slice(best, ceil(size(best) / 2).cast("int"), 1)))
    )
    cutoffs = map_from_arrays(
        lit([rule.name for rule in control.rules]),
        array(*(rule.cutoff(level) for rule in control.rules)),
    )
    risk_bound = clopper_pearson_upper_bound(errors, trials, significance)
    return (
        lookup_join(strata, selected_levels, pool_keys)
        .drop("pool", "loss")
        .withColumn("risk_bound", when(level > 0, risk_bound).otherwise(0.0))
        .withColumn("cutoffs", when(level > 0, cutoffs))
    )


def apply_cutoffs(
    signals: DataFrame, calibration: DataFrame, control: RiskControl
) -> DataFrame:
    """Apply the calibrated thresholds, adding `level`, `certified`, `failed_rules` and `kept`.

    A stratum is certified if it has thresholds calibrated on its own labels. An uncalibrated
    stratum defaults to level 0. If `borrow` is set, it falls back to the pooled level instead, or
    to the most lenient calibrated level when there is no pool.
    """
    level, fallback_level = col("level"), 0
    if control.borrow:
        pooled_level = F.min(when(col("pooled"), level))
        (fallback_level,) = calibration.agg(
            coalesce(pooled_level, F.min(level), lit(0))
        ).first()
    failed_rules = [
        when(rule.rejects_from() <= level, rule.name) for rule in control.rules
    ]
    levels = calibration.selectExpr(
        "stratum", "level", "level > 0 AND NOT pooled AS certified"
    )
    return (
        lookup_join(signals, levels, ["stratum"], "left")
        .fillna({"certified": False})
        .withColumn("level", coalesce(level, lit(fallback_level)))
        .withColumn("failed_rules", array_compact(array(*failed_rules)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def _select_test_strata(label_counts: DataFrame, control: RiskControl) -> DataFrame:
    """Return the strata to test, with `pool` set to the stratum name, or null if `pooled`.

    A stratum is too small if even zero false rejections would not be statistically significant.
    This depends only on the sample size, not on the rejection outcomes, so the tests remain valid.
    """

    def is_too_small(n_tests: int) -> Column:
        significance = (1 - control.confidence) / max(1, n_tests)
        return col("n_good") < math.log(significance) / math.log1p(
            -control.max_false_rejection
        )

    sample_sizes = (
        label_counts.groupBy("stratum")
        .agg(F.sum("good").alias("n_good"))
        .filter("n_good > 0")
    )
    is_pooled = is_too_small(sample_sizes.filter(~is_too_small(1)).count())
    pool = when(~is_pooled, col("stratum"))
    strata = sample_sizes.select(
        "stratum", is_pooled.alias("pooled"), pool.alias("pool")
    )
    return strata if control.borrow else strata.filter("NOT pooled")
