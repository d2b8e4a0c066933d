"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tests
from feedlens.operators.groups import GROUP_ROWS_SETTING
from tests.samples import make_messy_tables, make_small_reader_tables, write_tables
from tests.surroundings import get_sample_folder, started_session

cloudpickle.register_pickle_by_value(tests)

# Query planning and codegen dominate the runtime on tiny datasets, so minimize both.
FAST_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.ui.explainMode": "simple",
}

# Results must not depend on the session time zone. This zone has a half-hour offset and DST.
NON_UTC_TIME_ZONE = "America/St_Johns"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = started_session(tmp_path_factory.mktemp("shared"))
    for name, value in {
        **FAST_SPARK_CONF,
        "spark.sql.session.timeZone": NON_UTC_TIME_ZONE,
    }.items():
        session.conf.set(name, value)
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def hot_groups(configure) -> None:
    """Lower the group size threshold so that small groups trigger skew handling."""
    configure(GROUP_ROWS_SETTING, 8)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_folder()


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), make_messy_tables())


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("small"), make_small_reader_tables())


@pytest.fixture(params=["sample", "messy"])
def data_dir(request) -> str:
    """Parametrize over the sample tables and the messy tables, forcing skew handling on the latter."""
    if request.param == "messy":
        request.getfixturevalue("hot_groups")
    return request.getfixturevalue(f"{request.param}_dir")
