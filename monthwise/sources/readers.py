"""Readers for input tables, CSV key lists and the inflation table."""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    substr,
    substring_index,
    url_decode,
)
from pyspark.sql.types import StructType

from monthwise.functions.columns import quoted
from monthwise.functions.dates import parse_date
from monthwise.operators.relational import union_all
from monthwise.session import run_concurrently
from monthwise.sources.files import Files
from monthwise.sources.schemas import SCHEMAS, SchemaError, resolve_read_types
from monthwise.sources.tables import CSV_READ_OPTIONS, Table

CLIENT_LIST_SCHEMA = "client_id string"
CLIENT_MONTH_LIST_SCHEMA = "client_id string, report_next_end string"


@dataclass(frozen=True)
class Inputs:
    """Input table locations: ``<folder>/<table>.parquet``, unless overridden in ``paths``."""

    folder: str
    paths: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def of(cls, inputs: "InputsOrFolder") -> "Inputs":
        return inputs if isinstance(inputs, Inputs) else cls(os.fspath(inputs))

    def locate(self, table: str) -> list[str]:
        return list(
            self.paths.get(table) or [f"{self.folder.rstrip('/')}/{table}.parquet"]
        )

    def using(self, **paths: Sequence[str]) -> "Inputs":
        """Return a copy with the paths of the given tables overridden."""
        return replace(self, paths={**self.paths, **paths})


InputsOrFolder = Inputs | str | os.PathLike


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())


def scan_parquet_parts(
    spark: SparkSession,
    paths: Sequence[str],
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union the Parquet files in ``paths`` without deduplicating, selecting only ``column_types`` if given.

    A path to a published table resolves to its current snapshot.
    """
    published_tables = {
        path: table for path in paths if (table := Table(spark, path)).exists()
    }
    dfs = [table.read() for table in published_tables.values()]
    if raw_paths := [path for path in paths if path not in published_tables]:
        dfs.append(
            (
                spark.read.schema(to_ddl(column_types)) if column_types else spark.read
            ).parquet(*raw_paths)
        )
    casts = [
        f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
        for name, dtype in (column_types or {}).items()
    ]
    return union_all([df.selectExpr(*casts) if casts else df for df in dfs])


def load(
    spark: SparkSession,
    inputs: InputsOrFolder,
    table: str,
    *,
    columns: list[str] | None = None,
    extras: bool = False,
) -> DataFrame:
    """Read an input table with its declared schema, failing fast on a schema mismatch.

    ``columns`` selects a subset of the declared columns. ``extras`` also includes undeclared columns.
    """
    paths = Inputs.of(inputs).locate(table)
    first_schema, *other_schemas = (
        scan_parquet_parts(spark, [path]).schema for path in paths
    )
    column_types = resolve_read_types(table, first_schema, columns)
    if any(
        resolve_read_types(table, schema, columns) != column_types
        for schema in other_schemas
    ):
        raise SchemaError(
            f"{table}: some paths hold their dates as text and others as dates"
        )
    if extras:
        column_types |= {
            f.name: f.dataType.simpleString()
            for f in first_schema
            if f.name not in SCHEMAS[table]
        }
    return scan_parquet_parts(spark, paths, column_types)


def load_all(
    spark: SparkSession, inputs: InputsOrFolder, *tables: str, extras: bool = False
) -> list[DataFrame]:
    """Read several tables with ``load``, listing files and validating schemas concurrently."""
    return run_concurrently(
        spark, *(partial(load, spark, inputs, table, extras=extras) for table in tables)
    )


def scan_table(
    spark: SparkSession,
    path: str,
    column_mapping: Mapping[str, str] | None = None,
    date_columns: Sequence[str] = (),
) -> DataFrame:
    """Read any Parquet table, renaming key columns and parsing date strings as the operators expect."""
    df = scan_parquet_parts(spark, [path]).withColumnsRenamed(
        dict(column_mapping or {})
    )
    return df.withColumns({name: parse_date(name) for name in date_columns})


def scan_clients_by_part(
    spark: SparkSession, paths: Sequence[str], depth: int | None = None
) -> DataFrame:
    """Recursively read the Parquet files under ``paths`` and return each row's ``client_id`` and ``part``.

    ``part`` is the file path relative to the common directory of ``paths``, truncated to ``depth`` segments if given.
    """
    locations = [Files(spark, path) for path in paths]
    qualified_paths = [
        location.qualified() + ("" if location.is_single_file() else "/")
        for location in locations
    ]
    common_dir = os.path.commonprefix(qualified_paths).rpartition("/")[0]
    df = spark.read.schema(CLIENT_LIST_SCHEMA).parquet(*paths, recursiveFileLookup=True)
    file_path = url_decode(F.replace("_metadata.file_path", lit("+"), lit("%2B")))
    relative_path = substr(
        regexp_replace(file_path, r"^(\w+:)///", "$1/"), lit(len(common_dir) + 2)
    )
    return df.select(
        "client_id",
        (substring_index(relative_path, "/", depth) if depth else relative_path).alias(
            "part"
        ),
    )


def scan_csv_keys(
    spark: SparkSession, path: str, schema: str = CLIENT_MONTH_LIST_SCHEMA
) -> DataFrame:
    """Read client or client-month keys from CSV as strings. A header that does not match the schema is an error.

    A path to a published table resolves to its current snapshot.
    """
    if (table := Table(spark, path)).exists():
        return table.read().select(
            *(col(name).cast("string") for name in StructType.fromDDL(schema).names)
        )
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def scan_rate_table(
    spark: SparkSession, path: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Read monthly inflation factors from Parquet, or from CSV if the path ends in ``.csv`` or ``.csv.gz``.

    The table is maintained manually, so ``column_mapping`` maps its column names to ``rate_year``,
    ``rate_month`` and ``cumulative_inflation``.
    """
    if path.rstrip("/").endswith((".csv", ".csv.gz")):
        rates_df = (
            spark.read.options(**CSV_READ_OPTIONS)
            .csv(path)
            .withColumnsRenamed(dict(column_mapping or {}))
        )
    else:
        rates_df = scan_table(spark, path, column_mapping)
    expected_types = SCHEMAS["inflation"]
    if missing_columns := [
        name for name in expected_types if name not in rates_df.columns
    ]:
        raise SchemaError(
            f"inflation: no column is mapped to {', '.join(missing_columns)}"
        )
    return rates_df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in expected_types.items()
        )
    )
