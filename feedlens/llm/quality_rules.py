"""Quality rules with statistically guaranteed cutoffs, using only built-in DataFrame functions.

Each rule has a nominal limit, and a document's `severity` is its highest value-to-limit ratio
across the rules. Cutoffs on severity come from a fixed grid. Labeled documents serve as a holdout
set: they are used only to test candidate cutoffs, never for fitting, as in "Learn then Test"
(Angelopoulos et al., 2021).

A cutoff is certified for a stratum if an exact binomial test rejects the null hypothesis that its
false rejection rate exceeds the allowed rate. Looser cutoffs reject a subset of the documents that
stricter ones do, so the grid forms a fixed-sequence test. A Bonferroni correction is applied
across strata.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from math import log, log1p

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from feedlens.llm.corpus import (
    WORD_PATTERN,
    bound,
    repartition_if_small,
    null_to_empty,
    read_corpus,
)
from feedlens.operators.joins import join_group_aggregates
from feedlens.settings import SettingsError
from feedlens.storage.scratch import materialize, materialize_with_metrics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Maps each rule's (numerator, denominator) columns to the highest ratio that is normal in prose.
NOMINAL_LIMITS = {
    ("n_symbols", "n_words"): 0.1,
    ("n_exclamations", "n_words"): 0.1,
    ("n_capitals", "word_chars"): 0.25,
    ("n_dup_lines", "n_lines"): 0.3,
    ("n_repeat_words", "n_words"): 0.3,
    ("word_chars", "n_words"): 10.0,
}
CUTOFF_GRID = tuple(2 ** (step / 4) for step in range(-4, 17))
TERM_BLOCK_SIZE = 4096


@dataclass(frozen=True)
class RejectionBound:
    """An upper bound, `false_rejection`, on the fraction of good documents rejected per stratum.

    The bound holds at the given `confidence` for good documents that pass the base rules and
    follow the same distribution as the labeled ones. `stratum` is the column to stratify by, and
    `limits` defines the rules.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    limits: Mapping[tuple[str, str], float] = field(default_factory=NOMINAL_LIMITS.copy)

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise SettingsError(
                "false_rejection must lie in (0, 1) and confidence in (0.5, 1)"
            )


def compute_text_counts(docs: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return `keep_cols`, the counts used by the rules, and `base_failed` for every row."""
    texts_df = repartition_if_small(
        docs.select(*keep_cols, null_to_empty("text").alias("text"))
    )
    keep_names = texts_df.columns[:-1]
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    count_exprs = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": bound(col("words"), _count_repeated_words),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_exclamations": octet_length("text")
        - octet_length(replace("text", lit("!"))),
    }
    counts_df = texts_df.withColumns({"words": words, "lines": lines}).select(
        *keep_names,
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items()),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counts_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    holdout: DataFrame, guarantee: RejectionBound = RejectionBound()
) -> DataFrame:
    """Select a `cutoff` per `stratum` from holdout rows of `stratum`, `severity` and `good`.

    Pick the certified cutoff with the fewest holdout errors, breaking ties by proximity to the
    nominal limits. Each row also has `n_good`, `n_rejected` (good documents rejected) and
    `p_value`. Strata with too few labels to certify any cutoff are omitted.
    """
    cutoff_grid = lit(list(CUTOFF_GRID))
    is_rejected = col("severity") > col("cutoff")
    is_good = col("good")
    grouped = holdout.withColumn("cutoff", explode(cutoff_grid)).groupBy(
        "stratum", "cutoff"
    )
    candidates_df, metrics = materialize_with_metrics(
        grouped.agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("n_rejected"),
            count_if(is_good == is_rejected).alias("mistakes"),
        ),
        strata=count_if(col("cutoff") == CUTOFF_GRID[0]),
    )
    alpha = (1 - guarantee.confidence) / max(metrics["strata"], 1)
    max_rate = guarantee.false_rejection
    # At or above the expected count the CDF is at least 0.5, so there is no need to compute it.
    p_value = when(
        col("n_rejected") < max_rate * col("n_good"),
        binomial_cdf(col("n_rejected"), col("n_good"), max_rate),
    )
    certified_df = candidates_df.withColumn("p_value", p_value).where(
        col("p_value") <= alpha
    )
    rank_window = Window.partitionBy("stratum").orderBy(
        "mistakes", F.abs(F.log("cutoff")), "cutoff"
    )
    best_df = certified_df.withColumn("choice", row_number().over(rank_window)).where(
        "choice = 1"
    )
    return best_df.select("stratum", "cutoff", "n_good", "n_rejected", "p_value")


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial P(X <= successes), summing terms blockwise in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc["term"]
            + F.log((trials - k + 1) / k)
            + log(probability)
            - log1p(-probability)
        )
        log_sum = greatest(log_term, acc["sum"]) + F.log1p(
            exp(-F.abs(log_term - acc["sum"]))
        )
        updated = struct(log_term.alias("term"), log_sum.alias("sum"))
        return when(k > 0, updated).otherwise(acc)

    def add_block(acc: Column, block_start: Column) -> Column:
        block_end = least(block_start + TERM_BLOCK_SIZE - 1, successes)
        return aggregate(sequence(block_start, block_end), acc, add_term)

    log_prob_zero = trials * log1p(-probability)
    block_starts = sequence(lit(0), successes, lit(TERM_BLOCK_SIZE))
    initial = struct(log_prob_zero.alias("term"), log_prob_zero.alias("sum"))
    return aggregate(block_starts, initial, add_block, lambda acc: exp(acc["sum"]))


def apply_rules(
    docs: DataFrame, labels: DataFrame, guarantee: RejectionBound = RejectionBound()
) -> DataFrame:
    """Evaluate each row of `docs` with cutoffs calibrated on all `labels` (doc_id, quality 0 or 1).

    A row is `kept` unless it fails the base rules (fewer than 50 words, or more than half of its
    words in repeated trigrams) or its `severity` strictly exceeds its stratum's `cutoff`.

    Null text has no words. A null stratum is treated like any other, and strata without a
    certified cutoff apply only the base rules. Null IDs and null labels are excluded from
    calibration. Duplicate IDs count once per stratum in calibration, using the highest severity
    and lowest label, but every row is still evaluated. Extra columns are ignored, and empty input
    returns no rows. Long texts are not truncated.
    """
    ratios = (try_divide(*rule) / limit for rule, limit in guarantee.limits.items())
    counts_df = compute_text_counts(
        docs, "doc_id", col(guarantee.stratum).alias("stratum")
    )
    severity_df = materialize(counts_df).withColumn(
        "severity", greatest(lit(0.0), *ratios)
    )

    doc_labels_df = (
        labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good")).dropna()
    )
    labeled_df = severity_df.where(~col("base_failed")).join(doc_labels_df, "doc_id")
    holdout_df = labeled_df.groupBy("doc_id", "stratum", "good").agg(
        F.max("severity").alias("severity")
    )
    cutoffs_df = calibrate_cutoffs(holdout_df, guarantee).select("stratum", "cutoff")

    within_cutoff = isnull("cutoff") | (col("severity") <= col("cutoff"))
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    is_kept = (~col("base_failed") & within_cutoff).alias("kept")
    joined_df = join_group_aggregates(severity_df, cutoffs_df, ["stratum"], "left")
    return joined_df.select(
        "doc_id", *base_cols, is_kept, "stratum", "severity", "cutoff"
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to all documents, with per-language cutoffs."""
    return apply_rules(
        *(read_corpus(spark, data_dir, name) for name in ("documents", "labels"))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting makes duplicate trigrams adjacent."""

    def build_trigram(start: Column) -> Column:
        text = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(text.alias("text"), start.alias("at"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_text, next_text = (
                get(trigrams, index + offset)["text"] for offset in (-1, 1)
            )
            return (trigram["text"] == prev_text) | (trigram["text"] == next_text)

        spans = transform(
            F.filter(trigrams, is_duplicate), lambda t: sequence(t["at"], t["at"] + 2)
        )
        return size(array_distinct(flatten(spans)))

    trigrams = sort_array(transform(sequence(lit(0), size(words) - 3), build_trigram))
    return when(size(words) > 3, bound(trigrams, count_covered_words)).otherwise(0)
