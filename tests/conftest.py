import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from chainloom.session import build_session, changed_settings
from tests import builders, tangled


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "chainloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark) -> Iterator:
    """Override Spark session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def passes_over(spark, monkeypatch) -> Callable[[str], int]:
    """Count the test's writes and collects whose input file paths contain a given substring."""
    dataframe_cls = type(spark.range(0))
    files_per_action = []
    original_write = DataFrameWriter.parquet
    original_collect = dataframe_cls.collect

    def spy_write(writer, *args, **options):
        files_per_action.append(writer._df.inputFiles())
        return original_write(writer, *args, **options)

    def spy_collect(df):
        files_per_action.append(df.inputFiles())
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    return lambda substring: sum(
        any(substring in file for file in files) for files in files_per_action
    )


def get_sample_tables_path(scale: str) -> str:
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(data_root, scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_tables_path("sf0.1")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory) -> str:
    """Write small edge-case tables with nulls, duplicates, conflicts, cycles and unusual text."""
    return builders.write_dataset(
        tmp_path_factory.mktemp("tangled"), **tangled.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return builders.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_dir", "tangled_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
