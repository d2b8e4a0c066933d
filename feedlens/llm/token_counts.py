"""Exact token counts for texts and all their prefixes, with truncation and budget reporting.

`count_prefix_tokens` is the only step that needs the vocabulary. Its `prefix_tokens` column can be
stored alongside the texts. Everything else here is plain SQL on that column, so no text is ever
re-tokenized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    least,
    left,
    lit,
    nullif,
    octet_length,
    reverse,
    size,
    transform,
    when,
)

from feedlens.llm.batches import map_chunks
from feedlens.llm.corpus import null_to_empty, read_corpus
from feedlens.llm.prefix_bpe import PrefixCounter
from feedlens.llm.prefix_bytes import BytePrefixCounter
from feedlens.settings import require_non_negative_int
from feedlens.storage.files import read_bytes

TokenCounter = PrefixCounter | BytePrefixCounter

TOKEN_LIMIT = 4096


def load_counter(path: str | None = None) -> TokenCounter:
    """Load a token counter from a `tokenizers` .json file, or else from a SentencePiece model."""
    if str(path).endswith(".json"):
        return BytePrefixCounter(read_bytes(path).decode())
    return PrefixCounter.load(path)


def count_prefix_tokens(
    docs: DataFrame, counter: TokenCounter, keep: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Return the `keep` columns plus a `prefix_tokens` array for each row's `text`.

    Element k (zero-based) is the token count of the first k code points when encoded on their own,
    without BOS or EOS tokens. The counts are not monotonic, since a whole word often has fewer
    tokens than its prefix. Special tokens such as '<s>' follow each library's default: ordinary
    text for SentencePiece, and a single token for `tokenizers`.

    A null or empty text yields [0]. Long texts are not truncated, and the array takes four bytes
    per code point. Duplicate rows are preserved, the new column replaces a `keep` column of the
    same name, and empty input returns no rows. No shuffle is required.
    """
    schema = "prefix_tokens array<int>"
    return map_chunks(
        docs, keep, lambda texts: [counter.tables(texts).to_lists()], schema
    )


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return element_at("prefix_tokens", -1).cast("long")


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Return the token count of the first `num_chars` code points, clamped to the text's bounds."""
    index = least(greatest(lit(num_chars), lit(0)), size("prefix_tokens") - 1)
    return get("prefix_tokens", index.cast("int")).cast("long")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most `budget` tokens.

    The result is null if no prefix fits, which only happens for a null or negative budget.
    """
    fits_budget = transform(reverse("prefix_tokens"), lambda tokens: tokens <= budget)
    position_from_end = when(total_tokens() <= budget, 1).otherwise(
        array_position(fits_budget, True)
    )
    return size("prefix_tokens") - nullif(position_from_end, lit(0))


def truncate(df: DataFrame, budget: int = TOKEN_LIMIT) -> DataFrame:
    """Truncate each `text` from `count_prefix_tokens` to its longest prefix within `budget` tokens.

    Adds or replaces the `n_tokens` and `truncated` columns. A null text stays null, and
    `prefix_tokens` is truncated along with the text, so it remains valid for further queries.
    """
    require_non_negative_int("budget", budget)
    prefix_tokens = F.slice(
        "prefix_tokens", 1, max_prefix_length(budget).cast("int") + 1
    )
    truncated_df = df.withColumns(
        {"truncated": total_tokens() > budget, "prefix_tokens": prefix_tokens}
    )
    text = left("text", size("prefix_tokens") - 1)
    return truncated_df.withColumns({"text": text, "n_tokens": total_tokens()})


def budget_report(df: DataFrame, budgets: Sequence[int]) -> DataFrame:
    """Summarise the effect of `truncate` on a corpus at each of several budgets, in one pass.

    Returns `budget`, `documents`, `truncated_documents`, `tokens` and `kept_tokens`. Budgets are
    deduplicated, and empty input returns no rows.
    """
    for budget in budgets:
        require_non_negative_int("budget", budget)
    budget_col = explode(lit(sorted(set(budgets))).cast("array<long>")).alias("budget")
    return (
        df.select("prefix_tokens", budget_col)
        .groupBy("budget")
        .agg(
            count("*").alias("documents"),
            count_if(total_tokens() > col("budget")).alias("truncated_documents"),
            F.sum(total_tokens()).alias("tokens"),
            F.sum(tokens_in_prefix(max_prefix_length(col("budget")))).alias(
                "kept_tokens"
            ),
        )
    )


def run_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = TOKEN_LIMIT,
    tokenizer: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those over `limit` tokens."""
    docs = read_corpus(spark, data_dir, "documents").withColumn(
        "n_bytes", octet_length(null_to_empty("text")).cast("long")
    )
    keep = ("doc_id", "n_bytes")
    return count_prefix_tokens(docs, load_counter(tokenizer), keep).select(
        *keep,
        total_tokens().alias("n_tokens"),
        (total_tokens() > limit).alias("over_limit"),
    )
