"""Incremental updates: apply a new batch of rows to stored results, recomputing only what it can affect."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    last_day,
    lit,
    when,
    zeroifnull,
)

from monthwise.functions.dates import days_between, month_index, shift_months
from monthwise.months import CLIENT_MONTH_KEY, Months
from monthwise.operators import geo
from monthwise.operators.labels import merge_labels
from monthwise.operators.skew import (
    HotKeys,
    repartition_by_keys,
    filter_by_keys,
    apply_per_client,
)
from monthwise.operators.windows import EXPANDING_WINDOW, HALF_YEAR, assign_windows
from monthwise.sources.schemas import TARGETS

RECENT_MONTHS = 3


def select_history_labels(labels: DataFrame) -> DataFrame:
    """Select only the merged labels that ``running_history`` needs: all purchases and each client's first month."""
    first_months = labels.groupBy("client_id").agg(
        F.min("mon").alias("mon"), *(lit(0).alias(t) for t in TARGETS)
    )
    return merge_labels(
        labels.filter(greatest(*TARGETS) == 1).unionByName(first_months)
    )


def running_history(labels: DataFrame, months: Months) -> DataFrame:
    """Compute each client's purchase totals and recency for the report ``months`` after their first merged label."""
    is_recent = month_index("report_next_end") - month_index("mon") <= RECENT_MONTHS
    last_purchase = {
        target: F.max(when(col(target) == 1, col("mon"))) for target in TARGETS
    }
    return (
        assign_windows(
            repartition_by_keys(labels, "client_id"),
            EXPANDING_WINDOW,
            months,
            time="mon",
        )
        .groupBy(*CLIENT_MONTH_KEY)
        .agg(
            *(F.sum(t).alias(f"sum_{t}_by_all_period") for t in TARGETS),
            *(
                count_if(is_recent & (col(t) == 1)).alias(
                    f"sum_{t}_by_{RECENT_MONTHS}_mon"
                )
                for t in TARGETS
            ),
            *(
                zeroifnull(days_between(last_purchase[t], "report_next_end")).alias(
                    f"days_last_buy_{t}"
                )
                for t in TARGETS
            ),
        )
    )


def count_cell_months(events: DataFrame, level: int) -> DataFrame:
    """Count a batch's ``events`` per client, ``month`` and non-null cell. Counts are additive across batches."""
    cell_col = f"geohash_{level}"
    valid_events = events.dropna(subset=["event_time", cell_col])
    return valid_events.groupBy(
        "client_id", cell_col, last_day("event_time").alias("month")
    ).agg(count("*").alias("events"))


def recompute_affected_profiles(
    all_counts: DataFrame,
    new_counts: DataFrame,
    first_month: date,
    last_month: date,
    level: int,
) -> DataFrame:
    """Recompute ``visit_profile`` only for client-months whose half-year window includes rows of ``new_counts``.

    ``all_counts`` covers all batches, and the new batch spans ``first_month`` to ``last_month``. Only months that
    share a half-year window with that range are read, and for a small batch only its clients are shuffled.
    """
    affected_keys = assign_windows(
        new_counts.select("client_id", "month").distinct(), HALF_YEAR, time="month"
    )
    margin_months = HALF_YEAR - 1
    is_in_range = col("month").between(
        shift_months(lit(first_month), -margin_months),
        shift_months(lit(last_month), margin_months),
    )
    counts_in_range = all_counts.filter(is_in_range).withColumnRenamed(
        "month", "event_time"
    )

    def build_profiles(df: DataFrame, hot: HotKeys) -> DataFrame:
        return geo.visit_profile(
            geo.half_year_visits(
                df, levels=[level], requests=affected_keys, hot=hot, weight="events"
            )
        )

    return apply_per_client(
        filter_by_keys(counts_in_range, new_counts, ["client_id"], only_if_cheap=True),
        build_profiles,
    )
