"""Publish job results as versioned Parquet or CSV tables.

Overwriting a directory in place exposes partial writes to readers and loses the old data if the job fails. Instead,
each write goes to a new version directory of plain data files and is then committed by writing a small manifest::

    geo_client_features/_versions/version=000000002/part-....parquet
    geo_client_features/_published/000000002.json

The library's readers resolve a table's directories from its latest manifest. Other readers ignore paths that start
with an underscore, so they never read all versions as a single table. This module never deletes data;
``Table.superseded`` lists the directories a retention policy may remove. Concurrent writers are not supported.
"""

import json
import logging
import os
import re
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, substring, substring_index
from pyspark.sql.types import StructType

from monthwise.functions.columns import quoted
from monthwise.operators.relational import deduplicate_by_key
from monthwise.session import run_concurrently, create_scratch_dir
from monthwise.sources.files import Files

_log = logging.getLogger(__name__)

# Strings round-trip exactly. An empty string is written as "", and null as an empty unquoted field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Override nullValue, or Spark also reads "" as null.
CSV_READ_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "enforceSchema": "false",
    "multiLine": "true",
    "nullValue": "\0",
}

_MANIFESTS_DIR = "_published"
_VERSIONS_DIR = "_versions"
_VERSION_DIGITS = 9

# Partition directory name ("" for an unpartitioned table) -> the versions that contain its rows.
_Layout = dict[str, list[str]]


class Table:
    """A versioned, manifest-backed table. Reads need only the path; the other arguments configure writes.

    A partition is compacted once appends or upserts spread it over more than ``merge_after`` versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: str | None = None,
        keys: list[str] | None = None,
        merge_after: int = 1,
        file_format: str = "parquet",
        codec: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = Files(spark, path)
        self._partition_by = partition_by
        self._keys = keys or []
        self._merge_after = merge_after
        self._format = file_format
        self._options = (CSV_WRITE_OPTIONS if file_format == "csv" else {}) | (
            {"compression": codec} if codec else {}
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._manifest() is not None

    def holds(self, batch_id: str) -> bool:
        """Whether a write under this delivery name has been completed."""
        return bool(self._files.names(_manifest_name("?" * _VERSION_DIGITS, batch_id)))

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as sorted strings."""
        return sorted(name.partition("=")[2] for name in self._layout() if name)

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot, for external readers."""
        return self._folders(self._layout())

    def superseded(self) -> list[str]:
        """Return the unreferenced version directories left by overwrites and failed writes."""
        active_dirs = {
            f"version={version}"
            for versions in self._layout().values()
            for version in versions
        }
        return [
            f"{self.path}/{_VERSIONS_DIR}/{name}"
            for name in self._files.names(_folder("*"))
            if name not in active_dirs
        ]

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        manifest = self._manifest()
        if manifest is None:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return self._read(manifest, manifest["layout"])

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists."""
        if not self.exists():
            self._commit(self._next_version(), schema, {})

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, without repartitioning or sorting, and read it back."""
        version, new_layout = self._write(df)
        return self._read(self._commit(version, df.schema, new_layout), new_layout)

    def replace_with_one_partition(
        self, df: DataFrame, value: str, other_table: "Table"
    ) -> tuple[DataFrame, DataFrame]:
        """Overwrite two tables in a single write and read both back.

        This table gets the ``value`` partition, without the partition column. ``other_table`` gets the rest.
        """
        version, new_layout = self._write(df)
        selected_layout = {
            name: versions
            for name, versions in new_layout.items()
            if name == f"{self._partition_by}={value}"
        }
        other_version = other_table._next_version()
        other_layout = {
            name: [other_version] for name in new_layout if name not in selected_layout
        }
        for name in other_layout:
            self._files.move(
                f"{_folder(version)}/{name}",
                f"{other_table.path}/{_folder(other_version)}/{name}",
            )
        other_df = other_table._read(
            other_table._commit(other_version, df.schema, other_layout), other_layout
        )
        return (
            self._read(
                self._commit(
                    version, df.drop(self._partition_by).schema, selected_layout
                ),
                selected_layout,
            ),
            other_df,
        )

    def replace_partitions(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Overwrite the partitions present in ``df``. Skip the write if ``batch_id`` is already committed."""
        if batch_id is None or not self.holds(batch_id):
            version, new_layout = self._write(self._in_even_files(df))
            self._commit(version, df.schema, self._layout() | new_layout, batch_id)

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append ``df`` unless ``batch_id`` is already committed. Only partitions due for compaction are rewritten."""
        if not self.holds(batch_id):
            version, new_layout = self._write(self._in_even_files(df))
            layout = self._layout()
            self._commit(
                version,
                df.schema,
                layout | {p: [*layout.get(p, []), version] for p in new_layout},
                batch_id,
            )
        manifest = self._manifest()
        if to_compact := {
            p: versions
            for p, versions in manifest["layout"].items()
            if len(versions) > self._merge_after
        }:
            self.replace_partitions(self._read(manifest, to_compact))

    def upsert(self, df: DataFrame, batch_id: str) -> None:
        """Upsert ``df`` using merge-on-read: rows are appended, and reads return the latest row per key."""
        if not self._keys:
            raise ValueError(f"{self.path} was opened without keys")
        self.append(df, batch_id)

    def _manifest(self) -> dict | None:
        latest_name = self._files.last(_manifest_name("*"))
        return (
            json.loads(self._files.read_text(f"{_MANIFESTS_DIR}/{latest_name}"))
            if latest_name
            else None
        )

    def _layout(self) -> _Layout:
        return (self._manifest() or {}).get("layout", {})

    def _folders(self, layout: _Layout) -> list[str]:
        return [
            f"{self.path}/{_folder(v)}/{partition}".rstrip("/")
            for partition, versions in layout.items()
            for v in versions
        ]

    def _next_version(self) -> str:
        latest_names = (
            self._files.last(pattern) or "0"
            for pattern in (_folder("*"), _manifest_name("*"))
        )
        return str(
            max(int(re.search(r"\d+", name).group()) for name in latest_names) + 1
        ).zfill(_VERSION_DIGITS)

    def _in_even_files(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files and split partitions too large for one task.

        Spark ignores the hint when adaptive query execution is disabled, as in a stateful stream.
        """
        return df.hint("rebalance", *filter(None, [self._partition_by]))

    def _write(self, df: DataFrame) -> tuple[str, _Layout]:
        version = self._next_version()
        writer = df.write.format(self._format).options(**self._options)
        writer.save(f"{self.path}/{_folder(version)}", partitionBy=self._partition_by)
        partitions = (
            self._files.names(f"{_folder(version)}/{self._partition_by}=*")
            if self._partition_by
            else [""]
        )
        return version, {partition: [version] for partition in partitions}

    def _commit(
        self,
        version: str,
        schema: StructType,
        layout: _Layout,
        batch_id: str | None = None,
    ) -> dict:
        manifest = {
            "format": self._format,
            "schema": schema.jsonValue(),
            "partition_by": self._partition_by,
            "keys": self._keys,
            "layout": layout,
        }
        self._files.write_text(_manifest_name(version, batch_id), json.dumps(manifest))
        _log.info("Published version %s of %s", int(version), self.path)
        return manifest

    def _read(self, manifest: dict, layout: _Layout) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if not layout:
            return self.spark.createDataFrame([], schema).limit(0)
        options = CSV_READ_OPTIONS if manifest["format"] == "csv" else {}
        reader = self.spark.read.format(manifest["format"]).options(**options)
        if manifest["partition_by"]:
            reader = reader.option("basePath", f"{self.path}/{_VERSIONS_DIR}")
        df = reader.schema(schema).load(self._folders(layout))
        if manifest["keys"] and any(len(versions) > 1 for versions in layout.values()):
            # Include the partition column in the deduplication keys to preserve partition pruning.
            keys = dict.fromkeys(
                filter(None, [*manifest["keys"], manifest["partition_by"]])
            )
            version = substring(
                substring_index("_metadata.file_path", "/version=", -1),
                1,
                _VERSION_DIGITS,
            )
            df = deduplicate_by_key(
                df.withColumn("_version", version), list(keys), [desc("_version")]
            )
        return (
            df
            if df.columns == schema.names
            else df.selectExpr(*map(quoted, schema.names))
        )


class Outputs:
    """A job's output directory. Defaults to a temporary directory scoped to the session."""

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike | None = None
    ) -> None:
        self.spark = spark
        self.folder = (
            os.fspath(folder).rstrip("/") if folder else create_scratch_dir(spark)
        )

    def subfolder(self, name: str) -> "Outputs":
        """Return an ``Outputs`` for a subdirectory, to group a job's tables."""
        return Outputs(self.spark, f"{self.folder}/{name}")

    def table(self, name: str, **table_options) -> Table:
        """Return the named table, forwarding ``table_options`` to ``Table``."""
        return Table(self.spark, f"{self.folder}/{name}", **table_options)

    def sink_parquet(
        self,
        name: str,
        df: DataFrame,
        *,
        codec: str | None = None,
        partition_by: str | None = None,
        run_time: datetime | None = None,
    ) -> DataFrame:
        """Publish a Parquet table and read it back. If given, ``run_time`` is appended to the table name."""
        return self.table(
            timestamped_name(name, run_time), partition_by=partition_by, codec=codec
        ).replace(df)

    def sink_csv(
        self,
        name: str,
        df: DataFrame,
        *,
        codec: str | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Publish a CSV table with a header, optionally partitioned by ``partition_by``, and read it back."""
        return self.table(
            name, partition_by=partition_by, file_format="csv", codec=codec
        ).replace(df)

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Publish rejected rows to a quarantine table and read them back."""
        return self.sink_parquet(f"quarantine/{name}", df)

    def publish(
        self, name: str, df: DataFrame, *, rejected: DataFrame, codec: str | None = None
    ) -> DataFrame:
        """Concurrently publish ``df`` as Parquet and quarantine ``rejected`` under the same name."""
        writes = partial(self.sink_parquet, name, df, codec=codec), partial(
            self.quarantine, name, rejected
        )
        return run_concurrently(self.spark, *writes)[0]

    def publish_checked(
        self, name: str, checked_df: DataFrame, quarantine_name: str
    ) -> tuple[DataFrame, DataFrame]:
        """Publish rows whose ``verdict`` is ``ok`` and quarantine the rest in a single pass. Return both DataFrames."""
        valid_table, quarantine_table = (
            self.table(path, partition_by="verdict")
            for path in (name, f"quarantine/{quarantine_name}")
        )
        return valid_table.replace_with_one_partition(
            checked_df, "ok", quarantine_table
        )


def timestamped_name(name: str, run_time: datetime | None) -> str:
    """Return the table name, suffixed with ``run_time`` if given."""
    return f"{name}_{run_time:%Y%m%dT%H%M%S}" if run_time else name


def _folder(version: str) -> str:
    return f"{_VERSIONS_DIR}/version={version}"


def _manifest_name(version: str, batch_id: str | None = None) -> str:
    if batch_id is None:
        return f"{_MANIFESTS_DIR}/{version}.json"
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_id):
        raise ValueError(
            f"A delivery name may hold only letters, digits, '_', '.' and '-': {batch_id!r}"
        )
    return f"{_MANIFESTS_DIR}/{version}-{batch_id}.json"
