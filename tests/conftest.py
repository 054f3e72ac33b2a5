import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from brokerbook.session import build_session
from brokerbook.sources.location import Location
from tests.awkward_book import EDGE_CASE_DATASET
from tests.building import LOW_LIMITS_CONF, settings, write_dataset
from tests.tiny_book import TINY_DATASET

pytest.register_assert_rewrite("tests.comparing")


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            # Shuffle metrics need every stage, and a full status store evicts skipped stages immediately.
            "spark.ui.retainedStages": "1000000",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_book() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_book() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_book(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), EDGE_CASE_DATASET)


@pytest.fixture(scope="session")
def tiny_book(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("tiny"), TINY_DATASET)


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(EDGE_CASE_DATASET, ())
    )


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    with settings(spark, LOW_LIMITS_CONF):
        yield
