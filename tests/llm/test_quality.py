"""Test quality signals against a Python reference and the risk guarantee on held-out labels."""

import math
import random
import re
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from marketmart.llm import binomial, queries
from marketmart.llm.corpus import read_table
from marketmart.llm.quality import (
    RULES,
    RiskControl,
    Rule,
    apply_cutoffs,
    calibrate,
    judge_quality,
    compute_quality_signals,
)
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    random_text,
    read_sample_column,
    table,
)
from tests.measure import get_physical_plan

pytestmark = pytest.mark.side_by_side

BASE_SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NOISE_CONTROL = RiskControl(rules=[Rule("noise", "noise", "size", 1.0, 0.5)])
NOISE_CONTROL_WITH_BORROWING = replace(NOISE_CONTROL, borrow=True)


def reference_signals(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(byte in b"#*$%&|<>" for byte in data),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def exact_binomial_tail(errors: int, trials: int, rate: float) -> float:
    rate = Fraction(rate).limit_denominator(10**12)
    terms = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (errors - k)
        for k in range(errors + 1)
    )
    return float(sum(terms) * (1 - rate) ** (trials - errors))


def is_rejected(row, level: int) -> bool:
    def violates_rule(rule: Rule) -> bool:
        ratio = row[rule.numerator] / row[rule.denominator]
        cutoff = rule.lenient * (rule.strict / rule.lenient) ** ((level - 1) / 31)
        return ratio > cutoff if rule.strict < rule.lenient else ratio < cutoff

    return any(map(violates_rule, RULES))


def noisy(spark, rows):
    """Build the signals and labels DataFrames from (stratum, noise, quality) tuples."""
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    schema = {"doc_id": pa.int64(), "stratum": pa.string(), "noise": pa.float64()}
    signals_df = table(spark, rows, **schema).selectExpr(
        "*", "1 AS size", "false AS base_failed"
    )
    return signals_df, labels(spark, [(row[0], row[-1]) for row in rows])


def test_sample_signals_match_python_reference(spark, samples):
    result_df = queries.quality_verdicts(spark, str(samples / "sf0.01"))
    texts = read_sample_column(samples / "sf0.01", "documents")
    expected = [(doc_id, *reference_signals(text)) for doc_id, text in texts.items()]
    assert_same_rows(to_tuples(result_df, "doc_id", *BASE_SIGNAL_COLUMNS), expected)
    verdicts = set(to_tuples(result_df, "base_failed", "kept"))
    assert verdicts == {(True, False), (False, False), (False, True)}


def test_signals_plan_has_no_python_udf_or_shuffle(spark, samples):
    signals_df = compute_quality_signals(
        read_table(spark, str(samples / "sf0.001"), "documents"), "lang"
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(signals_df))


def test_signals_on_edge_cases_and_base_check_boundaries(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\nx \nx\n \n \n",
        random_text(rng, 49),
        random_text(rng, 50),
    ]
    texts += [f"{'a ' * repeats}{random_text(rng, 50)}" for repeats in (50, 51)]
    texts += ["".join(rng.choices("ab#  \n", k=400)) for _ in range(30)]
    result_df = compute_quality_signals(documents(spark, texts), stratum="doc_id")
    expected = [(doc_id, *reference_signals(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(to_tuples(result_df, "doc_id", *BASE_SIGNAL_COLUMNS), expected)


def test_binomial_tail_and_upper_bound_match_exact_values(spark):
    cases = [(0, 1), (0, 59), (1, 21), (3, 200), (20, 700), (21, 700), (80, 2_000)]
    errors, trials = col("errors"), col("trials")
    result_df = table(spark, cases, errors=pa.int64(), trials=pa.int64()).select(
        "*",
        binomial.lower_tail(errors, trials, lit(0.05)),
        binomial.clopper_pearson_upper_bound(errors, trials, 0.01),
    )
    for k, n, tail, bound in result_df.collect():
        assert tail == pytest.approx(exact_binomial_tail(k, n, 0.05), rel=1e-9)
        assert exact_binomial_tail(k, n, bound) == pytest.approx(0.01, rel=1e-6)


def test_error_rates_are_low_on_held_out_labels(spark, samples):
    sample_dir = samples / "sf0.1"
    calibration_labels_df = read_table(spark, str(sample_dir), "labels").where(
        "doc_id % 2 = 0"
    )
    verdicts_df = judge_quality(
        read_table(spark, str(sample_dir), "documents"), calibration_labels_df
    )
    label_by_doc_id = read_sample_column(sample_dir, "labels", "quality")
    held_out_rows = to_tuples(
        verdicts_df.where("doc_id % 2 = 1 AND NOT base_failed"), "doc_id", "kept"
    )
    confusion_matrix = Counter(
        (label_by_doc_id.get(doc_id), kept) for doc_id, kept in held_out_rows
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.02 * confusion_matrix[0, False]


def test_risk_limit_takes_priority_over_accuracy_in_every_stratum(spark):
    rng = random.Random(1)
    max_good_noise = {"calm": 0.7, "noisy": 1.0, None: 0.85}
    rows = [
        (stratum, rng.uniform(0, upper), 1)
        for stratum, upper in max_good_noise.items()
        for _ in range(3_000)
    ]
    rows += [
        (stratum, rng.uniform(0.5, 1.2), 0)
        for stratum in max_good_noise
        for _ in range(9_000)
    ]
    calibration = calibrate(*noisy(spark, rows), NOISE_CONTROL).collect()
    assert len(calibration) == 3
    for row in calibration:
        true_risk = 1 - row.cutoffs["noise"] / max_good_noise[row.stratum]
        assert 0.01 < true_risk <= row.risk_bound <= 0.05 and not row.pooled
        assert exact_binomial_tail(row.good_rejected, row.n_good, 0.05) <= 0.05 / 3


@pytest.mark.parametrize(
    ("sizes", "control", "rejecting"),
    [
        ({"a": 59}, NOISE_CONTROL, {"a"}),
        ({"a": 59}, NOISE_CONTROL_WITH_BORROWING, {"a", "unlabelled"}),
        ({"a": 58}, NOISE_CONTROL_WITH_BORROWING, set()),
        ({"a": 59, "b": 72}, NOISE_CONTROL, {"b"}),
        ({"a": 59, "b": 72}, NOISE_CONTROL_WITH_BORROWING, {"b"}),
        ({"a": 30, "b": 30}, NOISE_CONTROL, set()),
        ({"a": 30, "b": 30}, NOISE_CONTROL_WITH_BORROWING, {"a", "b", "unlabelled"}),
    ],
)
def test_cutoffs_require_enough_labels_after_bonferroni_correction(
    spark, sizes, control, rejecting
):
    rows = [(stratum, 0.1, 1) for stratum, size in sizes.items() for _ in range(size)]
    signals_df, labels_df = noisy(
        spark, rows + [(stratum, 5.0, None) for stratum in (*sizes, "unlabelled")]
    )
    verdicts_df = apply_cutoffs(
        signals_df, calibrate(signals_df, labels_df.union(labels_df), control), control
    )
    assert {
        stratum for (stratum,) in to_tuples(verdicts_df.where("NOT kept"), "stratum")
    } == rejecting


def test_small_outlier_stratum_keeps_all_good_documents(spark):
    rows = [(stratum, 0.1, 1) for stratum in "abcde" for _ in range(50)] + [
        ("large", 0.1, 1)
    ] * 200
    signals_df, labels_df = noisy(
        spark, rows + [("odd", 0.99, 1)] * 4 + [("odd", 0.99, None)] * 100
    )
    verdicts = apply_cutoffs(
        signals_df, calibrate(signals_df, labels_df, NOISE_CONTROL), NOISE_CONTROL
    ).collect()
    assert all(
        row.kept and row.certified == (row.stratum == "large") for row in verdicts
    )


def test_levels_and_verdicts_match_reference_calibration(spark, samples):
    sample_dir = samples / "sf0.01"
    tables = (
        read_table(spark, str(sample_dir), name) for name in ("documents", "labels")
    )
    rows = judge_quality(*tables).collect()
    label_by_doc_id = read_sample_column(sample_dir, "labels", "quality")
    calibration_rows = [
        row for row in rows if row.doc_id in label_by_doc_id and not row.base_failed
    ]
    n_good = Counter(
        row.stratum for row in calibration_rows if label_by_doc_id[row.doc_id]
    )
    n_testable = sum(0.95**size <= 0.05 for size in n_good.values())
    tested_strata = [
        stratum for stratum, size in n_good.items() if 0.95**size <= 0.05 / n_testable
    ]
    levels = Counter()
    for stratum in tested_strata:
        stratum_rows, losses = [
            row for row in calibration_rows if row.stratum == stratum
        ], {0: 0}
        for level in range(1, 33):
            rejected = Counter(
                label_by_doc_id[row.doc_id]
                for row in stratum_rows
                if is_rejected(row, level)
            )
            if exact_binomial_tail(rejected[1], n_good[stratum], 0.05) > 0.05 / len(
                tested_strata
            ):
                break
            losses[level] = rejected[1] - rejected[0]
        best_levels = [
            level for level, loss in losses.items() if loss == min(losses.values())
        ]
        levels[stratum] = best_levels[(len(best_levels) - 1) // 2]
    assert 0 < len(+levels) < len(n_good)
    for row in rows:
        level = levels[row.stratum]
        expected_kept = not row.base_failed and not (level and is_rejected(row, level))
        assert (row.level, row.certified, row.kept) == (level, level > 0, expected_kept)


def test_strata_without_good_labels_use_pooled_level_and_are_uncertified(spark):
    rows = [(stratum, 0.1, 1) for stratum in "ab" for _ in range(40)] + [
        ("large", 0.8, 1)
    ] * 200
    rows += [(stratum, 0.1, None) for stratum in ("unlabelled", "all bad", None)]
    rows += [("unlabelled", 5.0, None), ("all bad", 5.0, 0), (None, 5.0, None)]
    signals_df, labels_df = noisy(spark, rows)
    verdicts = apply_cutoffs(
        signals_df,
        calibrate(signals_df, labels_df, NOISE_CONTROL_WITH_BORROWING),
        NOISE_CONTROL_WITH_BORROWING,
    ).collect()
    levels = {row.stratum: row.level for row in verdicts}
    assert levels["unlabelled"] == levels["all bad"] == levels[None] == levels["a"]
    assert levels["a"] > levels["large"] > 0
    assert all(row.kept == (row.noise < 1) for row in verdicts)
    assert {row.stratum for row in verdicts if row.certified} == {"large"}
