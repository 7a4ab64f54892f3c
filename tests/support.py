"""Test helpers for running jobs on a directory of input tables and comparing their results."""

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import Executor, Future
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession

from monthwise.sources.schemas import SCHEMAS
from monthwise.sources.tables import Outputs


class Dataset:
    """A directory of input tables queryable from Spark and DuckDB. Each job runs once and tests share its result."""

    def __init__(
        self, spark: SparkSession, data_dir: Path, scratch_dir: Path, pool: Executor
    ) -> None:
        self.spark, self.folder = spark, str(data_dir)
        self._scratch, self._pool = scratch_dir, pool
        self._runs: dict[Callable, Future] = {}
        self._database = duckdb.connect(
            config={"threads": 2, "temp_directory": str(scratch_dir / "duckdb")}
        )
        for table_name in SCHEMAS:
            self._database.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )

    def start(self, job: Callable) -> Future:
        """Submit a job asynchronously with its default settings, reusing its future if already submitted."""
        if job not in self._runs:
            options = (
                {"output_dir": self.outputs(job).folder}
                if "output_dir" in job.__annotations__
                else {}
            )
            self._runs[job] = self._pool.submit(
                lambda: job(self.spark, self.folder, **options).toArrow()
            )
        return self._runs[job]

    def outputs(self, job: Callable) -> Outputs:
        """Return the job's output location."""
        return Outputs(self.spark, self._scratch / job.__name__)

    def sql(self, query: str, **tables: pa.Table) -> pa.Table:
        """Run a DuckDB query over the input tables and any extra tables passed as keyword arguments."""
        for name, table in tables.items():
            self._database.register(name, table)
        return self._database.sql(query).to_arrow_table()

    def count(self, query: str, **tables: pa.Table) -> int:
        """Return the row count of a DuckDB query."""
        return self.sql(query, **tables).num_rows

    def assert_none(self, query: str, **tables: pa.Table) -> None:
        """Assert that a DuckDB query for invalid rows returns no results."""
        assert self.sql(query, **tables).slice(0, 3).to_pylist() == []


def parametrize_jobs(*jobs: Callable) -> pytest.MarkDecorator:
    """Run a test once per job, with that job's output as the ``result`` fixture."""
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def only_on(*datasets: str) -> pytest.MarkDecorator:
    """Restrict a test to the given datasets."""
    return pytest.mark.only_on(*datasets)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert that columns, types and rows match, ignoring order. Floating-point values may differ by ``tolerance``."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(
        expected.select(actual.column_names)
    )
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths() == expected_col.value_lengths(), name
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null() == expected_col.is_null(), name
        if pa.types.is_floating(actual_col.type):
            col_tolerance = max(
                tolerance, 1e-6 if actual_col.type == pa.float32() else 0
            )
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                col_tolerance,
                col_tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame, or the selected columns, as tuples in ascending order with nulls first."""
    collected_rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected_rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_single_row(df: DataFrame) -> dict:
    """Return the DataFrame's only row as a dict."""
    (row,) = df.collect()
    return row.asDict()


def auc(scores: Iterable[float], labels: Iterable[int]) -> float:
    """Compute ROC AUC by brute force, as the fraction of positive-negative pairs ranked correctly."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


class Stage(NamedTuple):
    rows_read: int
    rows_shuffled: int
    bytes_shuffled: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[Stage]:
    """Run an action and return Spark's input and shuffle write metrics for each of its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # Spark evicts skipped stages from the status store early.
    retained_stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    stages = map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids)
    return [
        Stage(
            stage.inputRecords(), stage.shuffleWriteRecords(), stage.shuffleWriteBytes()
        )
        for stage in stages
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    exact_keys, rounded_keys = [], []
    for column in table.columns:
        if pa.types.is_list(column.type):
            exact_keys.append(pc.list_value_length(column))
            column = pa.array(
                [np.nansum(np.array(values, float)) for values in column.to_pylist()],
                pa.float64(),
            )
        if pa.types.is_floating(column.type):
            rounded_keys.append(pc.round(column, 5))
        else:
            exact_keys.append(column)
    sort_keys = pa.table(
        {str(index): values for index, values in enumerate(exact_keys + rounded_keys)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
