"""Binary file I/O on shared storage. Spark lists the files, and tasks write them or read them by byte range.

Spark's ``binaryFile`` source loads an entire file as one value in one task. These helpers use Arrow's file systems
(local, HDFS, S3, GCS, Azure) instead, so that a file of any size can be split across tasks.
"""

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, substr

from monthwise.sources.files import Files

BLOCK_BYTES = 16 * 2**20

_TASK_BYTES = 128 * 2**20


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list matching non-empty files in ``folder``, with ``path``, relative path (``file``) and ``size``."""
    root = Files(spark, folder).qualified()
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(root)
    )
    relative_path = substr("path", lit(len(root) + 2))
    return files.filter("length > 0").select(
        "path", relative_path.alias("file"), col("length").alias("size")
    )


def split_into_blocks(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row per file block with its byte range (``start``, ``stop``), distributed evenly across partitions."""
    total_bytes = files.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / _TASK_BYTES),
    )
    blocks = files.withColumn(
        "start", explode(sequence(lit(0), col("size") - 1, lit(block_bytes)))
    )
    return blocks.withColumn(
        "stop", least(col("start") + block_bytes, "size")
    ).repartition(num_partitions)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def prepare_output_dir(spark: SparkSession, folder: str) -> str:
    """Create a directory for task output files and return its fully qualified path. Raise if it is not empty."""
    files = Files(spark, folder)
    if files.names("*"):
        raise FileExistsError(f"{folder} is not empty")
    files.create()
    return files.qualified()


def get_task_file_name(extension: str) -> str:
    """Return the current task's output file name, which is stable across task retries."""
    return f"part-{TaskContext.get().partitionId():06d}{extension}"


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A failed task leaves only a hidden temporary file."""
    filesystem, fs_path = _resolve_filesystem(folder)
    temp_path = f"{fs_path}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{fs_path}/{name}")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", path):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", path), safe=":/@"))
