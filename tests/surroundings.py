"""Setup shared by all test suites: the Spark session and the sample data directory."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedlens.session import get_or_create_session


def started_session(checkpoint_dir: Path) -> SparkSession:
    """Return the test session. Spark starts once per process, so all suites share this config."""
    spark_conf = {
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.memory": "3g",
        "spark.sql.ui.retainedExecutions": "20",
    }
    spark = get_or_create_session("local[4,2]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_sample_folder() -> str:
    """Return the path of the sample dataset (scale factor 0.01)."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
