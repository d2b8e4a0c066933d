"""Mix sources to target weights with pivotal dependent rounding, using only DataFrame functions.

All documents in a source have the same expected number of copies, which is usually fractional.
Rounding them independently would miss the target through sampling error. The pivotal method
(Deville and Tillé, 1998) randomly transfers fractional mass between two undecided documents until
one has an integer count. Each step preserves their total word count and each document's expected
copies. Steps run in small groups, and the one undecided document left in each group moves to the
next level of a tree reduction, so no task has to hold an entire source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedlens.llm.corpus import (
    WORD_PATTERN,
    bound,
    null_to_empty,
    read_corpus,
    hash_uniform,
)
from feedlens.operators.groups import GroupSpec, max_group_rows, total
from feedlens.operators.joins import join_group_aggregates
from feedlens.settings import SettingsError
from feedlens.storage.scratch import materialize, materialize_with_metrics

# Composite key that identifies a document. `version` is the hash of the text.
DOCUMENT_KEYS = ("doc_id", "source", "version")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    `weights` maps source names to weights, and unlisted sources get 0. If it is a sequence, the
    weights are assigned round-robin to sources in code point order, nulls last. The total word
    budget is `budget` times the corpus word count, and each document appears at most `max_copies`
    times.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 64

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget, self.max_copies) < 0
            or self.fan_in < 2
        ):
            raise SettingsError(
                "a mix needs weights, no negative number and a fan-in of 2 or more"
            )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Deterministically compute each document's number of copies, with one row per input row.

    The output columns are `doc_id`, `size` (in words), the source's `source_size` and `target`,
    `taken` (words sampled), `source` and `copies`. Each source is within half a document of its
    target.

    Null texts have size 0, and documents of size 0 are never sampled. Null sources and ids are
    treated as regular values. Rows with the same id, source and text are rounded together as one
    document. Other columns are ignored, and empty input returns no rows. Long texts are never split.
    """
    doc_sizes = _compute_document_sizes(docs)
    with_copies = join_group_aggregates(
        doc_sizes.select(*DOCUMENT_KEYS),
        _compute_copy_counts(doc_sizes, config),
        DOCUMENT_KEYS,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return with_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the rows of `docs` with all columns, each repeated as specified by `plan_mix`."""
    copy_counts = (
        _compute_copy_counts(_compute_document_sizes(docs), config)
        .where("copies > 0")
        .select(*DOCUMENT_KEYS, "copies")
    )
    keyed_rows = _select_with_keys(docs, struct("*").alias("row"))
    sampled_rows = join_group_aggregates(
        keyed_rows, copy_counts.hint("shuffle_hash"), DOCUMENT_KEYS
    )
    return sampled_rows.withColumn(
        "copies", explode(sequence(lit(1), "copies"))
    ).select("row.*")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of all documents with the default configuration."""
    return plan_mix(read_corpus(spark, data_dir, "documents"))


def _select_with_keys(docs: DataFrame, value: Column) -> DataFrame:
    return docs.select("doc_id", "source", xxhash64("text").alias("version"), value)


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    word_count = regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast("long")
    return materialize(_select_with_keys(docs, word_count.alias("size")))


def _compute_copy_counts(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per distinct `DOCUMENT_KEYS` value, with its row count (`rows`) and `copies`."""
    unique_docs = doc_sizes.groupBy(*DOCUMENT_KEYS).agg(
        F.max("size").alias("size"), count("*").alias("rows")
    )
    source_aggs = F.sum("size").alias("source_size"), count("*").alias("units")
    sources, metrics = materialize_with_metrics(
        doc_sizes.groupBy("source").agg(*source_aggs),
        sources=count("*"),
        most_units=coalesce(F.max("units"), lit(0)),
    )
    global_group = GroupSpec(
        (), sliced=metrics["sources"] > max_group_rows(doc_sizes.sparkSession)
    )
    targets = _allocate_source_budgets(
        _assign_source_weights(sources, global_group, config), global_group, config
    )

    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0.0
    )
    word_count = (col("size") * col("rows")).cast("double")
    payload = struct(
        *unique_docs.columns,
        "source_size",
        "target",
        floor(sampling_rate).alias("copies"),
    )
    leaves = join_group_aggregates(unique_docs, targets, ["source"]).select(
        payload.alias("unit"),
        word_count.alias("words"),
        ((sampling_rate - floor(sampling_rate)) * word_count).alias("mass"),
        pmod(xxhash64(lit(config.seed), "doc_id", "version"), "units").alias("node"),
    )
    # After the reduction, only the undecided document at each source's root is still fractional.
    extra_copy = (2 * col("mass") > col("words")).cast("long")
    rounded = _reduce_tree(leaves, metrics["most_units"], config)
    return rounded.select("unit.*", extra_copy.alias("extra")).select(
        *unique_docs.columns,
        "source_size",
        "target",
        (col("copies") + col("extra")).alias("copies"),
    )


def _assign_source_weights(
    sources: DataFrame, global_group: GroupSpec, config: MixConfig
) -> DataFrame:
    if isinstance(config.weights, Mapping):
        source = col("source")
        weight_cases = (
            when(source.eqNullSafe(name), float(w))
            for name, w in config.weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    weight_cycle = lit([float(weight) for weight in config.weights])
    ranked_sources = global_group.numbered(sources, [asc_nulls_last("source")], "place")
    return ranked_sources.withColumn(
        "weight", weight_cycle[(col("place") - 1) % len(config.weights)]
    )


def _allocate_source_budgets(
    weighted_sources: DataFrame, global_group: GroupSpec, config: MixConfig
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's limit.

    This is non-iterative water-filling: sources saturate in order of limit / weight. Assuming that
    all sources before a given one are saturated yields a lower bound on the words per unit weight
    for the rest, and the largest of these bounds is exact.
    """
    with_limits = weighted_sources.withColumn(
        "limit", col("source_size") * config.max_copies
    )
    total_words, total_weight = (
        with_limits.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
    )
    prefix_sums = global_group.before(
        with_limits.where("weight > 0"),
        [col("limit") / col("weight"), "source"],
        full_words=total("limit"),
        full_weight=total("weight"),
    )
    lower_bound = try_divide(
        config.budget * total_words - col("full_words"),
        total_weight - col("full_weight"),
    )
    words_per_weight = prefix_sums.agg(F.max(lower_bound)).first()[0] or 0.0
    target = least(col("limit").cast("double"), col("weight") * words_per_weight)
    return with_limits.select("source", "source_size", "units", target.alias("target"))


def _reduce_tree(leaves: DataFrame, num_nodes: int, config: MixConfig) -> DataFrame:
    """Apply pivotal sampling level by level up a tree.

    Each node has `fan_in` children, or roughly that many hash-partitioned leaves.
    """
    is_undecided = (col("mass") > 0) & (col("mass") < col("words"))
    decided_dfs, pending_df = [], leaves
    while True:
        random_draw = hash_uniform(
            lit(config.seed), lit(len(decided_dfs)), "unit.doc_id", "unit.version"
        )
        parent = expr(f"node div {config.fan_in}").alias("node")
        member = struct("unit", "words", "mass", random_draw.alias("coin"))
        members = sort_array(collect_list(member))
        groups = pending_df.groupBy("unit.source", parent).agg(members.alias("members"))
        sampled_df = groups.select(
            "node", inline(_pivotal_sample(col("members")))
        ).drop("coin")
        num_nodes = -(-num_nodes // config.fan_in)
        if num_nodes <= 1:
            return reduce(DataFrame.unionByName, decided_dfs, sampled_df)
        sampled_df = materialize(sampled_df)
        decided_dfs.append(sampled_df.where(~is_undecided))
        pending_df = sampled_df.where(is_undecided)


def _pivotal_sample(members: Column) -> Column:
    """Run a pivotal step between each member and the undecided one, kept first in the array."""

    def merge(acc: Column, member: Column) -> Column:
        return concat(_pivotal_step(acc[0], member), F.slice(acc, 2, size(acc)))

    return aggregate(F.slice(members, 2, size(members)), F.slice(members, 1, 1), merge)


def _pivotal_step(current: Column, incoming: Column) -> Column:
    """Move as much mass as possible to a randomly chosen member; return both, the decided one last."""
    current_gain = least(current["words"] - current["mass"], incoming["mass"])
    incoming_gain = least(incoming["words"] - incoming["mass"], current["mass"])
    current_wins = incoming["coin"] * (current_gain + incoming_gain) < incoming_gain
    winner_first = when(current_wins | (current_gain == 0), array(current, incoming))

    def transfer_mass(pair: Column) -> Column:
        winner, loser = pair[0], pair[1]
        total_mass = winner["mass"] + loser["mass"]
        winner_rounded_up = array(
            loser.withField(
                "mass", least(total_mass - winner["words"], loser["words"])
            ),
            winner.withField("mass", winner["words"]),
        )
        loser_rounded_down = array(
            winner.withField("mass", total_mass), loser.withField("mass", lit(0.0))
        )
        return when(total_mass >= winner["words"], winner_rounded_up).otherwise(
            loser_rounded_down
        )

    return bound(winner_first.otherwise(array(incoming, current)), transfer_mass)
