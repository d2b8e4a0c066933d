"""Derive topics from the category labels that users assign to their feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

# The default category of every account, which carries no information about a feed's topic.
CATCH_ALL_LABEL = "all"
TOPIC_COUNT = 12


def get_top_topics(labelled_df: DataFrame, limit: int = TOPIC_COUNT) -> list[str]:
    """Return the `limit` most frequent feed labels, excluding the default category."""
    counts_df = (
        labelled_df.where(col("label") != CATCH_ALL_LABEL).groupBy("label").count()
    )
    return [row.label for row in counts_df.orderBy(desc("count"), "label").take(limit)]
