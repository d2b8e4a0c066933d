"""Tests that source mixing meets its targets, samples without bias and is deterministic."""

from collections import Counter, defaultdict
from itertools import cycle, product
from random import Random

import pytest
from pyspark.sql.functions import col, sort_array

from feedlens.llm.mixing import (
    MixConfig,
    _pivotal_sample,
    mix,
    plan_mix,
    run_source_mix,
)
from feedlens.settings import SettingsError
from tests.comparing import collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    split_words,
)


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, budget = (
        dict(zip(sources, cycle((3, 1, 2)))),
        {},
        1.5 * sum(sizes.values()),
    )
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_meets_targets(plan: list[dict], input_rows: list[tuple]) -> None:
    expected = Counter(
        (doc_id, source, len(split_words(text))) for doc_id, text, source in input_rows
    )
    assert (
        Counter((row["doc_id"], row["source"], row["size"]) for row in plan) == expected
    )
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = defaultdict(int)
    for (_, source, size), row_count in expected.items():
        source_sizes[source] += size * row_count
        max_doc_sizes[source] = max(max_doc_sizes[source], size * row_count)
    targets = reference_targets(source_sizes)
    for row in plan:
        assert row["source_size"] == source_sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] == row["copies"] * row["size"] <= 2 * row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 1e-6


def test_sample_data_meets_targets_without_python_udfs(spark, sample_dir):
    plan_df = run_source_mix(spark, sample_dir)
    input_rows = [
        (d["doc_id"], d["text"], d["source"])
        for d in read_table_rows(sample_dir, "documents")
    ]
    assert_meets_targets(collect_rows(plan_df), input_rows)
    physical_plan = plan_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in physical_plan for keyword in ("Python", "Arrow", "Pandas")
    )


def test_mix_is_independent_of_partitioning_with_skew_and_edge_cases(spark, hot_groups):
    rows = [
        (n, generate_text(n, 1 + n % 40), "en", "hot" if n % 3 else f"é{n % 11}")
        for n in range(300)
    ]
    rows += [(300, "", "en", "wordless"), *make_edge_case_rows()]
    docs_df = documents(spark, rows)
    config = MixConfig(fan_in=8)
    plan = collect_rows(plan_mix(docs_df, config))
    assert_meets_targets(
        plan, [(row[0], row[1], (*row, None, None)[3]) for row in rows]
    )
    mixed_df = mix(docs_df.repartition(5), config)
    assert mixed_df.columns == docs_df.columns
    planned_copies = Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    assert (
        Counter(row["doc_id"] for row in collect_rows(mixed_df.where("size = 'extra'")))
        == planned_copies
    )


def test_inclusion_probability_is_independent_of_document_length(spark):
    docs_df = documents(
        spark, [(n, "w " * (1 + n % 2 * 8), "en", "only") for n in range(6000)]
    )
    plan = collect_rows(
        plan_mix(docs_df, MixConfig({"only": 1}, budget=0.3, fan_in=20))
    )
    assert abs(sum(row["taken"] for row in plan) - 9000) <= 4.5
    for size in (1, 9):
        sampled_count = sum(row["copies"] for row in plan if row["size"] == size)
        assert sampled_count / 3000 == pytest.approx(0.3, abs=0.03)


def run_mass_trades(spark, groups: list[list[tuple]]) -> list[list[float]]:
    """Run pivotal sampling on groups of (words, mass, coin) and return the final masses."""
    schema = "members array<struct<unit int, words double, mass double, coin double>>"
    rows = [
        ([(unit, *member) for unit, member in enumerate(group)],) for group in groups
    ]
    final_masses_col = sort_array(_pivotal_sample(col("members")))["mass"]
    return [
        masses
        for (masses,) in spark.createDataFrame(rows, schema)
        .select(final_masses_col)
        .collect()
    ]


def reference_mass_trades(group: list[tuple]) -> list[float]:
    word_counts, masses, random_draws = map(list, zip(*group))
    pivot = 0
    for i in range(1, len(group)):
        max_gain = min(word_counts[pivot] - masses[pivot], masses[i])
        max_loss = min(word_counts[i] - masses[i], masses[pivot])
        delta = (
            max_gain
            if random_draws[i] * (max_gain + max_loss) < max_loss
            else -max_loss
        )
        masses[pivot], masses[i] = masses[pivot] + delta, masses[i] - delta
        pivot = pivot if 0 < masses[pivot] < word_counts[pivot] else i
    return masses


def test_pivotal_sampling_matches_reference_and_leaves_at_most_one_fractional_document(
    spark,
):
    rng = Random(0)
    sizes_by_group = [rng.choices(range(1, 6), k=rng.randint(1, 9)) for _ in range(500)]
    groups = [
        [(n * 1.0, n * rng.randint(0, 8) / 8, rng.random()) for n in sizes]
        for sizes in sizes_by_group
    ]
    for group, masses in zip(groups, run_mass_trades(spark, groups), strict=True):
        assert masses == reference_mass_trades(group)
        assert sum(masses) == sum(mass for _, mass, _ in group)
        assert (
            sum(
                0 < mass < word_count for mass, (word_count, _, _) in zip(masses, group)
            )
            <= 1
        )


def test_pivotal_sampling_preserves_expected_mass(spark):
    draw_grid = product([(step + 0.5) / 60 for step in range(60)], repeat=2)
    outcomes = run_mass_trades(
        spark, [[(2.0, 1.0, 0.0), (3.0, 2.0, a), (4.0, 1.0, b)] for a, b in draw_grid]
    )
    assert [sum(masses) / len(masses) for masses in zip(*outcomes)] == pytest.approx(
        [1, 2, 1]
    )


def test_documents_with_null_ids_are_sampled_individually(spark):
    docs_df = documents(spark, [(None, f"text {n}", "en", "only") for n in range(40)])
    assert mix(docs_df, MixConfig(budget=0.5)).count() == 20


def test_sources_without_a_configured_weight_are_excluded(spark):
    docs_df = documents(
        spark, [(1, "a b", "en", "x"), (2, "a b", "en", None), (3, "a b", "en", "y")]
    )
    plan_df = plan_mix(docs_df, MixConfig({"x": 1, None: 5}, budget=10, max_copies=3))
    assert dict(plan_df.select("doc_id", "copies").collect()) == {1: 3, 2: 3, 3: 0}


def test_empty_input_and_invalid_config(spark):
    assert plan_mix(documents(spark, [])).isEmpty()
    with pytest.raises(SettingsError):
        MixConfig(weights=(1, -1))
