"""Row numbers and running totals within groups that may be too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from monthwise.functions.columns import ColumnOrName
from monthwise.operators.skew import HotKeys, broadcast_if_small
from monthwise.session import materialize


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the group size (``group_rows``). Null keys are allowed.

    A window sorts an entire group in one task, so hot groups are range-partitioned instead. A row's
    position is then its position within its partition plus the group's row count in all earlier partitions.
    """

    def number_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        group_size = count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return df.withColumns(
            {
                "position": row_number().over(window).cast("bigint"),
                "group_rows": group_size,
            }
        )

    def number_with_offsets(df: DataFrame) -> DataFrame:
        sorted_df = _range_partition(df, keys, order_by)
        stats_df = sorted_df.groupBy(*keys, "_slice").agg(
            count("*").alias("_sum"), F.min("_place").alias("_start")
        )
        return (
            _with_partition_offsets(sorted_df, stats_df, keys, "group_rows")
            .withColumn("position", expr("_before + _place - _start + 1"))
            .select(*df.columns, "position", "group_rows")
        )

    return HotKeys.find(df, keys[0]).branch(df, number_with_window, number_with_offsets)


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: Column,
    hot: HotKeys,
) -> DataFrame:
    """Add ``previous``: the ``value`` of the preceding row in the group, null for the first. Keys must not be null.

    If there are hot keys, this uses ``add_row_number`` and a self-join instead of a ``lag`` window.
    """
    if not hot:
        return df.withColumn(
            "previous", lag(value).over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    numbered_df = add_row_number(df, keys, order_by)
    lagged_df = numbered_df.select(
        *keys, (col("position") + 1).alias("position"), value.alias("previous")
    )
    return numbered_df.join(lagged_df, [*keys, "position"], "left").select(
        *df.columns, "previous"
    )


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``weight_col`` (``running``) and its sum over the group (``total``).

    Hot groups are range-partitioned as in ``add_row_number``.
    """

    def window_sum(partition_cols: Sequence[str], frame_end: int) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return F.sum(weight_col).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def sum_with_window(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "running": window_sum(keys, 0),
                "total": window_sum(keys, Window.unboundedFollowing),
            }
        )

    def sum_with_offsets(df: DataFrame) -> DataFrame:
        sorted_df = _range_partition(df, keys, order_by)
        stats_df = sorted_df.groupBy(*keys, "_slice").agg(
            F.sum(weight_col).alias("_sum")
        )
        return (
            _with_partition_offsets(sorted_df, stats_df, keys, "total")
            .withColumn("running", col("_before") + window_sum([*keys, "_slice"], 0))
            .select(*df.columns, "running", "total")
        )

    return (HotKeys.find(df, keys[0]) if hot is None else hot).branch(
        df, sum_with_window, sum_with_offsets
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort the rows, add partition and row IDs, and materialize so the IDs stay stable."""
    # Use the source partition ID as the last range key, so that even identical rows can be split across partitions.
    ranged_df = df.withColumn("_source", spark_partition_id()).repartitionByRange(
        *keys, *order_by, "_source"
    )
    sorted_df = ranged_df.drop("_source").sortWithinPartitions(*keys, *order_by)
    id_cols = {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
    return materialize(sorted_df.withColumns(id_cols))


def _with_partition_offsets(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str], total_col: str
) -> DataFrame:
    """Join each row to its partition's stats, with the group's ``_sum`` over earlier partitions and over all."""
    window = Window.partitionBy(*keys)
    offset = F.sum("_sum").over(window.orderBy("_slice")) - col("_sum")
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct(*keys, "_slice")
    offsets_df = stats_df.withColumns(
        {"_home": join_key, "_before": offset, total_col: F.sum("_sum").over(window)}
    )
    return df.withColumn("_home", join_key).join(
        broadcast_if_small(offsets_df.drop(*keys, "_slice")), "_home"
    )
