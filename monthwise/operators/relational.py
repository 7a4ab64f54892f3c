"""Projections, filters, unions and joins on client-month tables."""

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from monthwise.functions.columns import ColumnOrName, quoted
from monthwise.months import CLIENT_MONTH_KEY
from monthwise.operators.skew import HotKeys, salted_join


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Select, drop and rename columns, in that order. Missing columns in ``drop`` are ignored."""
    selected_cols = [name for name in keep or df.columns if name not in drop]
    return df.selectExpr(
        *(
            f"{quoted(name)} AS {quoted((rename or {}).get(name, name))}"
            for name in selected_cols
        )
    )


def add_feature_affixes(
    df: DataFrame, keys: Sequence[str], prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Add a prefix or suffix to every non-key column name."""
    return df.toDF(
        *(name if name in keys else f"{prefix}{name}{suffix}" for name in df.columns)
    )


def pack_columns_into_arrays(
    df: DataFrame, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each group of columns with one array column, at the position of the group's first column."""
    array_exprs = {
        cols[0]: f"array({', '.join(cols)}) AS {name}"
        for name, cols in column_groups.items()
    }
    dropped_cols = {col for cols in column_groups.values() for col in cols[1:]}
    return df.selectExpr(
        *(
            array_exprs.get(name, name)
            for name in df.columns
            if name not in dropped_cols
        )
    )


def filter_time_range(
    df: DataFrame,
    column: str,
    start: date | datetime | None,
    end: date | datetime | None,
) -> DataFrame:
    """Keep rows between ``start`` and ``end`` inclusive; either may be ``None``. Null timestamps are dropped.

    The raw column is compared with ``TIMESTAMP_NTZ`` literals, so predicate pushdown can skip Parquet row groups.
    """
    bounds = [(">=", start), ("<=", end)]
    conditions = [
        f"{op} TIMESTAMP_NTZ '{bound.isoformat()}'"
        for op, bound in bounds
        if bound is not None
    ]
    return df.filter(
        " AND ".join(
            f"{quoted(column)} {condition}"
            for condition in ["IS NOT NULL", *conditions]
        )
    )


def filter_rows(
    df: DataFrame, predicate: Column | str = "true", **allowed_values
) -> DataFrame:
    """Keep rows that satisfy ``predicate`` and every keyword filter (``column=value`` or ``column=[values]``)."""
    for name, values in allowed_values.items():
        df = df.filter(
            F.col(name).isin(
                list(values) if isinstance(values, list | tuple) else [values]
            )
        )
    return df.filter(predicate)


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with null, so that aggregates skip it like any other missing value."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    selected_cols = [name for name in float_cols if columns is None or name in columns]
    return df.withColumns(
        {c: expr(f"if(isnan({quoted(c)}), NULL, {quoted(c)})") for c in selected_cols}
    )


def fill_missing(
    df: DataFrame, value: float = 0, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace null and NaN in numeric columns with a constant."""
    return df.fillna(value, subset=None if columns is None else list(columns))


def distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, excluding any that contain a null."""
    return df.select(*columns).dropna().distinct()


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row for each key according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark also applies a small ``row_number`` limit before the shuffle, so each task shuffles at most
    ``n`` rows per group, however large the group is.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{quoted(rank_col)} <= {n}")


def sort_and_limit(
    df: DataFrame, keys: Sequence[str], limit: int | None = None, from_end: bool = False
) -> DataFrame:
    """Sort by ``keys``, optionally keeping only the first ``limit`` rows (or the last, with ``from_end``)."""
    if limit is not None:
        df = df.orderBy(*keys, ascending=not from_end).limit(limit)
    return df.orderBy(*keys)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str = "type") -> DataFrame:
    """Union DataFrames as in ``union_all``, adding a leading column that names each row's source."""
    return union_all(
        [df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()]
    )


def restrict_to_sample(
    df: DataFrame,
    sample_df: DataFrame,
    on: Sequence[str] = CLIENT_MONTH_KEY,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Keep the rows whose key appears in ``sample_df``. Duplicate sample keys do not duplicate rows."""
    return salted_join(df, distinct_keys(sample_df, on), on, "left_semi", hot)


def exclude_holdout(client_months: DataFrame, *holdouts: DataFrame) -> DataFrame:
    """Drop *every* month of each client that appears in a holdout set, to prevent leakage into any model."""
    holdout_clients = union_all(
        [holdout.select("client_id") for holdout in holdouts]
    ).distinct()
    return client_months.join(holdout_clients, "client_id", "left_anti")


def merge_feature_blocks(
    base_df: DataFrame, *blocks: DataFrame, keys: Sequence[str] = CLIENT_MONTH_KEY
) -> DataFrame:
    """Left-join feature blocks that have one row per key. Raise ``ValueError`` on duplicate non-key column names."""
    name_counts = Counter(
        name for df in (base_df, *blocks) for name in df.columns if name not in keys
    )
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise ValueError(f"Feature blocks share the names {duplicates}")
    return reduce(
        lambda merged_df, block: merged_df.join(block, list(keys), "left"),
        blocks,
        base_df,
    )
