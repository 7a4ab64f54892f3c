"""Purchase labels: deduplication, derived product-group labels and aggregates."""

from collections.abc import Sequence
from itertools import combinations
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
)

from monthwise.functions.dates import shift_months
from monthwise.months import CLIENT_MONTH_KEY
from monthwise.operators.skew import salted_join
from monthwise.sources.schemas import TARGETS

# Product groups by product number, in the column order of the published tables.
_PAIRS = tuple(combinations("1234", 2))
_TRIPLES = ("123", "134", "124", "234")

_ANY_OF_PAIR = {f"is_target_{a}_{b}": (a, b) for a, b in _PAIRS}
_BOTH_OF_PAIR = {f"is_target_{a}_and_{b}": (a, b) for a, b in _PAIRS}
_ANY_OF_TRIPLE = {f"is_target_{triple}": triple for triple in _TRIPLES}
_JOINT_TRIPLE = {f"is_target_and_{triple}": triple for triple in _TRIPLES}

PURCHASE_LABELS = (*TARGETS, "is_target")
TRACKED_LABELS = (
    *PURCHASE_LABELS,
    *_ANY_OF_PAIR,
    *_BOTH_OF_PAIR,
    *_ANY_OF_TRIPLE,
    "is_target_cnt",
)
ALL_LABELS = (*TRACKED_LABELS, *_JOINT_TRIPLE)


def _targets(products: Sequence[str], separator: str) -> str:
    return separator.join(f"target_{product}" for product in products)


def _max_target_aggs() -> list[Column]:
    return [expr(f"max({target}) AS {target}") for target in TARGETS]


def cast_label_types(labels: DataFrame) -> DataFrame:
    """Cast ``mon`` to a date and the targets to integers."""
    return labels.selectExpr(
        "client_id", "date(mon) AS mon", *(f"int({t}) AS {t}" for t in TARGETS)
    )


def merge_labels(labels: DataFrame, include_diagnostics: bool = False) -> DataFrame:
    """Deduplicate labels per client-month, taking each target's maximum so an all-zero row never masks a purchase.

    The result has at most one row per client and calendar month, so windows partitioned by client are safe.
    ``include_diagnostics`` adds a ``source_rows`` count and a ``conflicting`` flag for duplicates that disagree.
    """
    agg_exprs = _max_target_aggs()
    if include_diagnostics:
        has_conflict = " OR ".join(
            f"min({target}) != max({target})" for target in TARGETS
        )
        agg_exprs += [
            expr("count(*) AS source_rows"),
            expr(f"{has_conflict} AS conflicting"),
        ]
    return labels.groupBy("client_id", "mon").agg(*agg_exprs)


def with_any_purchase(labels: DataFrame) -> DataFrame:
    """Add ``is_target``: 1 if any product was bought."""
    return labels.withColumn("is_target", greatest(*TARGETS))


def key_by_report_month(labels: DataFrame) -> DataFrame:
    """Key merged labels by the report month whose features predict them, and add ``is_target``."""
    return with_any_purchase(labels.withColumnRenamed("mon", "report_next_end"))


def with_any_flags(labels: DataFrame) -> DataFrame:
    """Add flags for buying any product overall, any product in each pair and any product in each triple."""
    product_groups = _ANY_OF_PAIR | _ANY_OF_TRIPLE
    flag_exprs = [
        f"greatest({_targets(products, ', ')}) AS {name}"
        for name, products in product_groups.items()
    ]
    return with_any_purchase(labels).selectExpr("*", *flag_exprs)


def with_joint_flags(
    labels: DataFrame, triple_mode: Literal["two", "all"] = "two"
) -> DataFrame:
    """Add flags for buying both products in each pair, a joint flag per triple, and the number of products bought.

    By default a triple's flag means *exactly two* of the three, so buying all three gives 0. Set ``triple_mode``
    to ``"all"`` to require all three instead.
    """
    required_count = {"two": 2, "all": 3}[triple_mode]
    return labels.selectExpr(
        "*",
        *(
            f"int({_targets(pair, ' + ')} = 2) AS {name}"
            for name, pair in _BOTH_OF_PAIR.items()
        ),
        *(
            f"int({_targets(triple, ' + ')} = {required_count}) AS {name}"
            for name, triple in _JOINT_TRIPLE.items()
        ),
        f"{' + '.join(TARGETS)} AS is_target_cnt",
    )


def with_derived_labels(labels: DataFrame) -> DataFrame:
    """Add every derived label in ``ALL_LABELS``."""
    return with_joint_flags(with_any_flags(labels))


def monthly_totals(
    labels: DataFrame, label_cols: Sequence[str] = TRACKED_LABELS
) -> DataFrame:
    """Count merged label rows per ``mon`` and sum each of ``label_cols`` as ``sum_<label>``."""
    agg_exprs = [expr(f"sum({name}) AS sum_{name}") for name in label_cols]
    return labels.groupBy("mon").agg(expr("count(*) AS labelled_clients"), *agg_exprs)


def with_adjacent_months(totals: DataFrame) -> DataFrame:
    """Add lag and lead months to a table with one row per month, by row position rather than calendar offset.

    The column names describe *this* row's month relative to the value: it is the month after ``next_mon``,
    the month before ``pre_mon``, and two months before ``prepre_mon``.
    """
    month_window = Window.orderBy("mon")
    return totals.withColumns(
        {
            "next_mon": lag("mon").over(month_window),
            "pre_mon": lead("mon").over(month_window),
            "prepre_mon": lead("mon", 2).over(month_window),
        }
    )


def products_ever_bought(labels: DataFrame) -> DataFrame:
    """Flag whether each client ever bought each product, and any product at all."""
    return with_any_purchase(labels.groupBy("client_id").agg(*_max_target_aggs()))


def label_balance(
    labels: DataFrame,
    group_cols: Sequence[str] = (),
    label_cols: Sequence[str] = PURCHASE_LABELS,
) -> DataFrame:
    """Compute the class balance per group and label: positives, negatives and positives per 100 negatives."""
    positive_counts = [count_if(col(name) == 1).alias(name) for name in label_cols]
    counts = labels.groupBy(*group_cols).agg(
        count("*").alias("labelled"), *positive_counts
    )
    return counts.unpivot(
        [*group_cols, "labelled"], list(label_cols), "label", "positives"
    ).selectExpr(
        *group_cols,
        "label",
        "positives",
        "labelled - positives AS negatives",
        "try_divide(100 * positives, labelled - positives) AS per_100_negatives",
    )


def scoring_months(labels: DataFrame, snap: bool = True) -> DataFrame:
    """Return each client's scoring month, the month after their latest label. See ``shift_months`` for ``snap``."""
    return labels.groupBy("client_id").agg(
        shift_months(F.max("mon"), 1, snap).alias("report_next_end")
    )


def scoring_keys(clients: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each given client's scoring month; unlabelled clients get the month after the latest label overall."""
    default_month = labels.agg(shift_months(F.max("mon"), 1)).first()[0]
    keys = (
        clients.select("client_id")
        .distinct()
        .join(scoring_months(labels), "client_id", "left")
    )
    return keys.withColumn(
        "report_next_end", coalesce("report_next_end", lit(default_month))
    )


def with_scoring_rows(labels: DataFrame, keys: DataFrame) -> DataFrame:
    """Union merged labels with an all-zero row for each scoring key, flagged by ``is_scoring``."""
    labelled_df = labels.selectExpr(
        "client_id", "mon AS report_next_end", *TARGETS, "false AS is_scoring"
    )
    return labelled_df.unionByName(
        keys.selectExpr(
            *CLIENT_MONTH_KEY, *(f"0 AS {t}" for t in TARGETS), "true AS is_scoring"
        )
    )


def with_holdout(client_months: DataFrame, holdout: DataFrame) -> DataFrame:
    """Add the client's ``holdout`` split: ``test``, ``val`` or null. ``test`` takes precedence over ``val``."""
    return client_months.join(
        holdout.groupBy("client_id").agg(F.min("holdout").alias("holdout")),
        "client_id",
        "left",
    )


def join_labels(df: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Join merged labels on client and report month. The join is salted because many rows may share one label."""
    return salted_join(df, key_by_report_month(labels), CLIENT_MONTH_KEY, how)


def purchase_rates(
    exposures: DataFrame, labels: DataFrame, exposure_col: str, values: Sequence[str]
) -> DataFrame:
    """Compute each product's purchase rate among the labelled client-months exposed to each of ``values``.

    ``exposures`` lists client-months with a value in ``exposure_col``; each client-month counts once per value.
    ``lift`` is the rate divided by the overall rate of all client-months with any exposure.
    """
    exposure_sets = exposures.groupBy(*CLIENT_MONTH_KEY).agg(
        collect_set(exposure_col).alias("met")
    )
    # Every client-month is also counted once under a null value, which gives the overall rate.
    labelled_exposures = exposure_sets.join(
        key_by_report_month(labels), CLIENT_MONTH_KEY
    ).selectExpr(
        f"explode(array_append(met, NULL)) AS {exposure_col}",
        "1 AS client_months",
        *TARGETS,
    )
    all_values_df = exposures.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(exposure_col)
    )
    agg_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("client_months", *TARGETS)
    ]
    overall_rate = f"max(if({exposure_col} IS NULL, purchase_rate, NULL)) OVER (PARTITION BY label)"
    return (
        labelled_exposures.unionByName(all_values_df, allowMissingColumns=True)
        .groupBy(exposure_col)
        .agg(*agg_exprs)
        .unpivot([exposure_col, "client_months"], list(TARGETS), "label", "buyers")
        .selectExpr(
            exposure_col,
            "label",
            "client_months",
            "buyers",
            "try_divide(buyers, client_months) AS purchase_rate",
        )
        .selectExpr("*", f"try_divide(purchase_rate, {overall_rate}) AS lift")
        .filter(f"{exposure_col} IS NOT NULL")
    )
