from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from ledgersift.plans.dataset import Dataset
from ledgersift.session import BROADCAST_ROWS_KEY, MIN_SLICE_ROWS_KEY, build_session
from ledgersift.sources.scratch import materialize
from tests.samples import write_edge_case_dataset

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that sets Spark config values for the duration of one test."""
    overridden_keys = []

    def set_conf(key: str, value) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def without_broadcasts(configure) -> None:
    """Disable broadcast joins so that small test tables use the same join strategies as very large ones."""
    configure(BROADCAST_ROWS_KEY, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def small_slices(configure) -> None:
    """Lower the minimum slice size so that small groups are split across tasks like very large ones."""
    configure(MIN_SLICE_ROWS_KEY, 20)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    return str(
        write_edge_case_dataset(
            data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
        )
    )


@pytest.fixture(scope="session")
def bank(spark, data_root, tmp_path_factory) -> Dataset:
    """Return a dataset with the same edge cases as ``awkward_dir`` that is large enough for model training."""
    return Dataset(
        spark,
        write_edge_case_dataset(data_root / "sf0.01", tmp_path_factory.mktemp("bank")),
    )


@pytest.fixture(scope="session")
def labelled(bank) -> DataFrame:
    return materialize(bank.labelled_features)
