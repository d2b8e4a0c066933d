"""Tests rule counts against a Python reference and the false rejection bound in each stratum."""

from collections import Counter
from fractions import Fraction
from math import comb
from random import Random

import pytest
from pyspark.sql.functions import col

from feedlens.llm.quality_rules import (
    CUTOFF_GRID,
    RejectionBound,
    apply_rules,
    binomial_cdf,
    calibrate_cutoffs,
    run_quality_rules,
)
from tests.comparing import collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    table,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"
HOLDOUT_SCHEMA = "stratum string, severity double, good boolean"


def reference_base_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_filters_low_quality_documents_from_sample_data(spark, sample_dir):
    rows = collect_rows(run_quality_rules(spark, sample_dir))
    expected = [
        reference_base_counts(d["doc_id"], d["text"])
        for d in read_table_rows(sample_dir, "documents")
    ]
    assert sorted(tuple(row.values())[:7] for row in rows) == sorted(expected)
    assert not any(row["kept"] for row in rows if row["base_failed"])
    quality_by_id = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(sample_dir, "labels")
    }
    evaluated_rows = [
        r
        for r in rows
        if r["doc_id"] in quality_by_id and r["cutoff"] and not r["base_failed"]
    ]
    assert sum(
        row["kept"] == quality_by_id[row["doc_id"]] for row in evaluated_rows
    ) > 0.98 * len(evaluated_rows)


def test_edge_case_rows_and_null_stratum(spark):
    rows = [
        (n, generate_text(n, 60) if n % 5 else generate_text(n, 60).replace(" ", "$ "))
        for n in range(120)
    ]
    rows += [
        *make_edge_case_rows(),
        (200, "a b c a b c"),
        (201, "a a a a"),
        (202, "x\r\nx\nx\r\n\n\n"),
    ]
    labels = [
        *((n, int(n % 5 > 0)) for n in range(120)),
        (1, 1),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    result_rows = collect_rows(
        apply_rules(documents(spark, rows), table(spark, labels, LABEL_SCHEMA))
    )
    base_counts = Counter(tuple(row.values())[:7] for row in result_rows)
    assert base_counts == Counter(reference_base_counts(*row[:2]) for row in rows)
    accepted_ids = {row["doc_id"] for row in result_rows if row["kept"]}
    assert accepted_ids == {n for n in range(120) if n % 5} | {None, 999, 1010}


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 10), (10, 10), (4100, 16_500)]
    cdf_col = binomial_cdf(col("k"), col("n"), 0.25)
    for k, n, actual in (
        table(spark, cases, "k long, n long").select("k", "n", cdf_col).collect()
    ):
        expected = Fraction(sum(comb(n, i) * 3 ** (n - i) for i in range(k + 1)), 4**n)
        assert actual == pytest.approx(float(expected), rel=1e-8)


def test_rejection_bound_holds_per_stratum_even_if_stricter_cutoffs_reduce_errors(
    spark,
):
    rng = Random(0)
    bound = RejectionBound(false_rejection=0.2)
    scales = {f"s{n}": 1 + n / 10 for n in range(40)}
    rows = [
        (stratum, scales[stratum] * rng.random(), True)
        for stratum in scales
        for _ in range(150)
    ]
    rows += [
        (stratum, scales[stratum] * rng.random(), False)
        for stratum in scales
        for _ in range(400)
    ]
    rows += [("too few", 0.1, True)] * 25 + [("too few", 9.0, False)] * 25
    cutoffs = collect_rows(calibrate_cutoffs(table(spark, rows, HOLDOUT_SCHEMA), bound))
    assert {row["stratum"] for row in cutoffs} == set(scales)
    false_rejection_rates = [
        1 - row["cutoff"] / scales[row["stratum"]] for row in cutoffs
    ]
    assert 0.05 < max(false_rejection_rates) <= bound.false_rejection
    assert all(row["p_value"] <= 0.05 / 41 for row in cutoffs)


def test_cutoffs_match_exact_grid_search(spark):
    rng, rows, expected = Random(1), [], {}
    for stratum, scale in {"a": 0.8, "b": 1.5, "c": 4}.items():
        good_severities = [scale * rng.random() for _ in range(200)]
        bad_severities = [scale * (0.6 + rng.random()) for _ in range(300)]
        rows += [(stratum, s, True) for s in good_severities] + [
            (stratum, s, False) for s in bad_severities
        ]
        valid_cutoffs = []
        for grid_index, cutoff in enumerate(CUTOFF_GRID):
            false_rejections = sum(severity > cutoff for severity in good_severities)
            p_value = Fraction(
                sum(comb(200, k) * 9 ** (200 - k) for k in range(false_rejections + 1)),
                10**200,
            )
            if p_value <= Fraction(1, 20 * 3):
                errors = false_rejections + sum(
                    severity <= cutoff for severity in bad_severities
                )
                valid_cutoffs.append(
                    (errors, abs(grid_index - CUTOFF_GRID.index(1)), cutoff)
                )
        expected[stratum] = min(valid_cutoffs)[-1]
    cutoffs_df = calibrate_cutoffs(
        table(spark, rows, HOLDOUT_SCHEMA), RejectionBound(false_rejection=0.1)
    )
    assert dict(cutoffs_df.select("stratum", "cutoff").collect()) == expected


def test_severity_cutoff_is_inclusive(spark):
    rows = [(n, generate_text(n, 64) + "#" * (16 + (n == 0))) for n in range(80)]
    labels_df = table(spark, [(n, int(n > 0)) for n in range(80)], LABEL_SCHEMA)
    bound = RejectionBound(limits={("n_symbols", "n_words"): 0.25})
    result_df = apply_rules(documents(spark, rows), labels_df, bound)
    outcomes = Counter(result_df.select("severity", "cutoff", "kept").collect())
    assert outcomes == {(1, 1, True): 79, (17 / 16, 1, False): 1}


def test_empty_input(spark):
    assert apply_rules(documents(spark, []), table(spark, [], LABEL_SCHEMA)).isEmpty()
