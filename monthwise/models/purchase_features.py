"""Features for the purchase models. Training and scoring share ``assemble_features`` to avoid training/serving skew.

Each source provides a ``FeatureBlock``: aggregates per client and calendar month, plus lookback features over them.
Every window frame ends before the report month. Counts and amounts are log-transformed because they are
heavy-tailed and the models are linear.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    last_day,
    lit,
    log1p,
    sign,
    when,
    zeroifnull,
)

from monthwise.functions.dates import month_index
from monthwise.functions.numeric import is_finite
from monthwise.months import CLIENT_MONTH_KEY
from monthwise.operators.relational import union_all
from monthwise.operators.similarity import VectorSet, extreme_prototype
from monthwise.operators.skew import repartition_by_keys
from monthwise.operators.windows import HALF_YEAR, MONTH
from monthwise.sources.schemas import TARGETS

# Shrink averages toward zero, as if the client had this many additional zero-valued months or payments.
_PRIOR_WEIGHT = 4


@dataclass(frozen=True)
class FeatureBlock:
    """A source's ``monthly`` aggregates and the ``features`` derived from them.

    Aggregates are keyed by the last day of the month in which the activity occurred.
    """

    monthly: DataFrame
    features: Mapping[str, Column]


def history_block(labels: DataFrame) -> FeatureBlock:
    """Build purchase history features: a prior-purchase flag and a purchase rate per labelled month for each product."""
    purchase_cols = [col(target).alias(f"had_{target}") for target in TARGETS]
    monthly = labels.select(
        "client_id",
        col("mon").alias("report_next_end"),
        lit(1).alias("labelled"),
        *purchase_cols,
    )
    features = {"label_months": log1p(_sum_previous_months("labelled"))}
    for target in TARGETS:
        features[f"bought_{target}"] = sign(_sum_previous_months(f"had_{target}"))
        features[f"rate_{target}"] = _sum_previous_months(f"had_{target}") / (
            _sum_previous_months("labelled") + _PRIOR_WEIGHT
        )
    return FeatureBlock(monthly, features)


def build_payment_block(transactions: DataFrame) -> FeatureBlock:
    """Build payment frequency and amount features. ``transactions`` must have a ``normal_amount`` column."""
    log_amount = when(is_finite("normal_amount"), log1p(F.abs("normal_amount")))
    monthly = _by_month(
        transactions,
        payments=count("*"),
        sized=count(log_amount),
        size=F.sum(log_amount),
        paid=lit(1),
    )
    features = {
        "month_payments": log1p(_sum_previous_months("payments", MONTH)),
        "half_year_payments": log1p(_sum_previous_months("payments", HALF_YEAR)),
        "payments_per_month": log1p(
            _sum_previous_months("payments") / (_sum_previous_months("paid") + 1)
        ),
        "typical_amount": _sum_previous_months("size")
        / (_sum_previous_months("sized") + _PRIOR_WEIGHT),
        "amount_shrinkage": _PRIOR_WEIGHT
        / (_sum_previous_months("sized") + _PRIOR_WEIGHT),
    }
    return FeatureBlock(monthly, features)


def geo_block(events: DataFrame) -> FeatureBlock:
    """Build mobility features: visit counts and the number of recent months spanning multiple ``geohash_4`` cells."""
    has_multiple_cells = (F.min("geohash_4") != F.max("geohash_4")).cast("int")
    features = {
        "month_visits": log1p(_sum_previous_months("visits", MONTH)),
        "half_year_visits": log1p(_sum_previous_months("visits", HALF_YEAR)),
        "roaming_months": _sum_previous_months("roamed", HALF_YEAR),
    }
    return FeatureBlock(
        _by_month(events, visits=count("*"), roamed=has_multiple_cells), features
    )


def build_dialog_block(dialogs: DataFrame, topics: VectorSet) -> FeatureBlock:
    """Build features from usable dialogs: nearest-topic flags for the previous month and a half-year dialog count."""
    topic_counts = {
        f"asked_{topic}": count_if(col("nearest") == topic) for topic in topics.names
    }
    features = {name: sign(_sum_previous_months(name, MONTH)) for name in topic_counts}
    features["half_year_dialogs"] = log1p(_sum_previous_months("dialogs", HALF_YEAR))
    return FeatureBlock(
        _by_month(
            extreme_prototype(dialogs, topics), dialogs=count("*"), **topic_counts
        ),
        features,
    )


def assemble_features(
    df: DataFrame, blocks: Sequence[FeatureBlock]
) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with a ``features`` array column, along with the feature names. Keys in ``df`` must be unique.

    The input and all blocks are combined in a single shuffle, with at most one row per client, source and month.
    """
    unioned = union_all(
        [df.withColumn("_wanted", lit(True)), *(block.monthly for block in blocks)]
    )
    features = {
        name: expr.cast("double")
        for block in blocks
        for name, expr in block.features.items()
    }
    features_df = (
        repartition_by_keys(unioned, "client_id")
        .groupBy(*CLIENT_MONTH_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in unioned.columns
                if name not in CLIENT_MONTH_KEY
            )
        )
        .withColumn("_month", month_index("report_next_end"))
        .withColumn("features", array(*features.values()))
        .filter("_wanted")
    )
    return features_df.select(*df.columns, "features"), list(features)


def _by_month(events: DataFrame, **aggregations: Column) -> DataFrame:
    dated_events = events.filter("event_time IS NOT NULL").withColumn(
        "report_next_end", last_day("event_time")
    )
    return dated_events.groupBy(*CLIENT_MONTH_KEY).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )


def _sum_previous_months(column: str, months: int | None = None) -> Column:
    """Sum ``column`` over the client's previous ``months`` months (default: all), excluding the current month."""
    window = Window.partitionBy("client_id").orderBy("_month")
    return zeroifnull(
        F.sum(column).over(
            window.rangeBetween(-months if months else Window.unboundedPreceding, -1)
        )
    )
