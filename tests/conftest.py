"""Shared fixtures for Spark sessions and job input datasets."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthwise.operators.skew import HOT_KEY_SETTING
from monthwise.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import Dataset

DATASETS = ("sample", "awkward", "empty")

# Force small tables through the large-table code paths, in a time zone with daylight saving time.
_STRESS_SETTINGS = {
    HOT_KEY_SETTING: "60",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.session.timeZone": "America/New_York",
}


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "dataset" in metafunc.fixturenames:
        marker = metafunc.definition.get_closest_marker("only_on")
        metafunc.parametrize(
            "dataset", marker.args if marker else DATASETS, indirect=True
        )


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run tests that block on a job result last, so other tests can run while ``open_dataset`` computes it."""
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Some tests read their stage metrics while other jobs run concurrently.
        "spark.ui.retainedJobs": "5000",
        "spark.ui.retainedStages": "5000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
    }
    # Allow one task retry to mimic a cluster.
    return build_session("local[*, 2]", settings)


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for name, value in _STRESS_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def frame(strained: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from a DDL schema and rows."""

    def create_df(schema: str, *rows: tuple) -> DataFrame:
        struct_type = StructType.fromDDL(schema)
        records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
        return strained.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        )

    return create_df


def _get_sample_tables_dir() -> Path:
    """Resolve the sample data directory lazily, so only tests that read it require ``TEST_DATA_DIR``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_root() -> Path:
    return _get_sample_tables_dir()


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def selected_tests(request: pytest.FixtureRequest) -> list[pytest.Item]:
    return [
        test
        for test in request.session.items
        if test.path.is_relative_to(Path(__file__).parent)
    ]


@pytest.fixture(scope="session", autouse=True)
def open_dataset(
    selected_tests, spark, strained, awkward_folder, tmp_path_factory
) -> Iterator[Callable]:
    """Open datasets by name. The selected tests' jobs run concurrently because query planning dominates small jobs."""
    source_factories = {
        "sample": lambda: (spark, _get_sample_tables_dir() / "sf0.01"),
        "large": lambda: (spark, _get_sample_tables_dir() / "sf0.1"),
        "awkward": lambda: (strained, awkward_folder),
        "empty": lambda: (
            spark,
            write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True),
        ),
    }
    pool = ThreadPoolExecutor(6)
    get_dataset = cache(
        lambda name: Dataset(
            *source_factories[name](), tmp_path_factory.mktemp(f"{name}_output"), pool
        )
    )
    for test in selected_tests:
        params = test.callspec.params if hasattr(test, "callspec") else {}
        if {"dataset", "job"} <= params.keys():
            get_dataset(params["dataset"]).start(params["job"])
    yield get_dataset
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def dataset(request: pytest.FixtureRequest, open_dataset: Callable) -> Dataset:
    return open_dataset(request.param)


@pytest.fixture
def result(dataset: Dataset, job: Callable) -> pa.Table:
    return dataset.start(job).result()


@pytest.fixture
def published(
    dataset: Dataset, job: Callable, result: pa.Table
) -> Callable[[str], DataFrame]:
    """Return a function that reads one of the job's published tables by name."""
    return lambda name: dataset.outputs(job).table(name).read()
