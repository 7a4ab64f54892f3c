"""Spark session utilities: a shared directory, reliable checkpoints and concurrent actions."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthwise.sources.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
UNIX_SOCKET_SETTING = "spark.python.unix.domain.socket.enabled"
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# AQE coalesces partitions by compressed size. Feature rows take many times more memory when sorted or hashed.
_TASK_SIZE = "16m"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    UNIX_SOCKET_SETTING: "true",
    # Jobs share most of their transformations, so generated code is worth caching across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM never JIT-compiles longer methods, which whole-stage codegen would otherwise emit for wide feature tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.ui.explainMode": "simple",
}
# Values from ``spark-submit`` or ``spark-defaults.conf`` take precedence over these defaults.
_DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams accept arbitrarily late data, so their state is unbounded and should be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Per session: the number of active ``small_tasks`` contexts and the original settings to restore.
_partition_overrides: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}
_partition_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("monthwise").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial AQE partition count, falling back to ``spark.sql.shuffle.partitions``."""
    initial_partitions = spark.conf.get(_PARTITIONS_SETTING, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def small_tasks(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily use at least ``partitions`` initial shuffle partitions and a small target size for coalescing.

    Unlike ``repartition``, this preserves map-side aggregation. Requires adaptive query execution. Contexts
    may overlap, including across threads; the original settings are restored when the last one exits.
    """
    with _partition_overrides_lock:
        current_settings = {
            name: spark.conf.get(name, None)
            for name in (_PARTITIONS_SETTING, _TASK_SIZE_SETTING)
        }
        ref_count, original_settings = _partition_overrides.get(
            spark, (0, current_settings)
        )
        if partitions > get_shuffle_partitions(spark):
            spark.conf.set(_PARTITIONS_SETTING, partitions)
        spark.conf.set(
            _TASK_SIZE_SETTING, original_settings[_TASK_SIZE_SETTING] or _TASK_SIZE
        )
        _partition_overrides[spark] = ref_count + 1, original_settings
    try:
        yield
    finally:
        with _partition_overrides_lock:
            ref_count, original_settings = _partition_overrides.pop(spark)
            if ref_count > 1:
                _partition_overrides[spark] = ref_count - 1, original_settings
            else:
                _restore_settings(spark, original_settings)


def _restore_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="monthwise-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark).rstrip('/')}/monthwise-{uuid.uuid4().hex}"
    Files(spark, scratch_dir).create_temporary()
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small DataFrame, such as model weights, as an Arrow table; raise if it exceeds ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(
            f"More than {limit} {description}; they would not fit in every task"
        )
    return table


def create_small_dataframe(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, such as model weights."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Run independent actions in a thread pool, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
