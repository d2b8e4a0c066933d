"""Save and load models and their evaluation metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from feedlens.storage.table_set import TableSet

logger = logging.getLogger(__name__)

EVALUATION_DIR = "evaluation"


@dataclass(frozen=True)
class Model:
    """Base class for models whose fields are all DataFrames, so they can scale with the data."""

    def save(self, model_dir: str) -> Self:
        """Overwrite the model in `model_dir` and return it reloaded from storage."""
        tables = vars(self)
        spark = next(iter(tables.values())).sparkSession
        table_set = TableSet(spark, model_dir)
        table_set.replace_all(tables)
        table_set.commit()
        return self.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the model saved in `model_dir`."""
        table_set = TableSet(spark, model_dir)
        return cls(*(table_set.read(field.name) for field in fields(cls)))


def report_evaluation(metrics: DataFrame, model_dir: str) -> None:
    """Save a single-row DataFrame of evaluation metrics to `model_dir` and log it."""
    table_set = TableSet(metrics.sparkSession, model_dir)
    row = table_set.replace(EVALUATION_DIR, metrics).first()
    table_set.commit()
    logger.info("the model in %s scores %s", model_dir, row.asDict())


def read_evaluation(spark: SparkSession, model_dir: str) -> dict:
    """Return the evaluation metrics saved for the model in `model_dir`."""
    return TableSet(spark, model_dir).read(EVALUATION_DIR).first().asDict()
