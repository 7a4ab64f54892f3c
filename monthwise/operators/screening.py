"""Univariate screening of wide feature tables: single-feature AUC and distribution drift.

Both metrics are exact. They are computed from per-feature value counts, which avoids pairwise joins, and each
feature's values are sorted across many tasks. Values are compared as 32-bit floats; NaN is treated as missing.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    count,
    count_if,
    expr,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import NumericType

from monthwise.functions.columns import quoted
from monthwise.functions.matrices import to_matrix
from monthwise.months import CLIENT_MONTH_KEY
from monthwise.operators.batches import iter_key_runs, map_batches, split_vector_batches
from monthwise.operators.relational import union_all
from monthwise.operators.skew import repartition_by_keys
from monthwise.session import collect_bounded, materialize, create_small_dataframe
from monthwise.sources.schemas import TARGETS

# Maximum number of values sorted by a single task.
_VALUES_PER_PARTITION = 4_000_000
_MAX_PARTITION_TOTALS = 5_000_000


class _SortedValueCounts:
    """Value counts per feature and row class (``_kind``), range-partitioned, sorted and materialized.

    Features are indexed consecutively across ``tables``. ``totals`` holds the non-missing counts by feature and class.
    ``size`` is an upper bound on the number of values.
    """

    def __init__(
        self, tables: Sequence[DataFrame], num_classes: int, size: int
    ) -> None:
        offsets = np.cumsum(
            [0, *(len(get_feature_names(df.drop("_kind"))) for df in tables)]
        ).tolist()
        counts_df = union_all(
            [
                _count_values(df, offset, num_classes)
                for df, offset in zip(tables, offsets)
            ]
        )
        ranged_df = repartition_by_keys(
            counts_df,
            "number",
            "value",
            in_order=True,
            tasks=size / _VALUES_PER_PARTITION,
        )
        sorted_df = ranged_df.sortWithinPartitions("number", "value")
        self._counts = materialize(sorted_df.withColumn("slice", spark_partition_id()))

        partition_totals = self._counts.groupBy("number", "slice", "kind").agg(
            F.sum("n").alias("n")
        )
        partition_totals = collect_bounded(
            partition_totals, _MAX_PARTITION_TOTALS, "slice totals"
        ).sort_by("slice")
        self.totals = np.zeros((offsets[-1], num_classes), np.int64)
        self._before = {}
        for feature_idx, partition_id, class_idx, n in zip(
            *partition_totals.to_pydict().values()
        ):
            self._before.setdefault(
                (feature_idx, partition_id), self.totals[feature_idx].copy()
            )
            self.totals[feature_idx, class_idx] += n

    def scan(
        self, metric_fn: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Apply ``metric_fn`` to each chunk of a feature's sorted values and emit one row per output element.

        It receives the feature index, the counts and the inclusive cumulative counts (both distinct values by classes).
        Each row holds the feature index (``number``), the element's index (``place``) and its value (``result``).
        """
        offsets = self._before
        num_classes = self.totals.shape[1]

        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for key, runs in groupby(
                iter_key_runs(
                    split_vector_batches(batches, num_classes), ["number", "slice"]
                ),
                itemgetter(0),
            ):
                feature_idx = key["number"]
                offset = offsets[key["number"], key["slice"]]
                for counts in _iter_count_matrices(
                    (batch for _, batch in runs), num_classes
                ):
                    cum_counts = offset + counts.cumsum(axis=0)
                    results = metric_fn(feature_idx, counts, cum_counts)
                    offset = cum_counts[-1]
                    indices = np.arange(len(results), dtype=np.int32)
                    yield pa.record_batch(
                        {
                            "number": np.full_like(indices, feature_idx),
                            "place": indices,
                            "result": results,
                        }
                    )

        return map_batches(
            self._counts, scan_partition, "number int, place int, result double"
        )


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding keys and labels."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType)
        and f.name not in (*CLIENT_MONTH_KEY, *TARGETS)
    ]


def single_feature_auc(labels_df: DataFrame, blocks: Sequence[DataFrame]) -> DataFrame:
    """Compute the univariate AUC of each feature in ``blocks`` per product, over the client-months in ``labels_df``.

    All inputs must be unique by client-month. A feature is ``missing`` where it is null or its block has no row.
    ``auc`` is null unless the remaining rows include both ``positives`` and ``negatives``. Ties count as 0.5.
    """
    feature_names = [name for block in blocks for name in get_feature_names(block)]
    if len(set(feature_names)) < len(feature_names):
        raise ValueError("Some feature is in more than one block")
    labels_df = materialize(labels_df.select(*CLIENT_MONTH_KEY, *TARGETS))
    num_rows = labels_df.count()
    # Encode each row's class as a bitmask with one bit per purchased product.
    class_expr = " + ".join(
        f"if({target} = 1, {2**bit}, 0)" for bit, target in enumerate(TARGETS)
    )
    class_labels = np.arange(2 ** len(TARGETS))[:, None] >> np.arange(len(TARGETS)) & 1
    tables = [
        block.drop(*TARGETS).join(
            labels_df.selectExpr(*CLIENT_MONTH_KEY, f"{class_expr} AS _kind"),
            CLIENT_MONTH_KEY,
        )
        for block in blocks
    ]
    value_counts = _SortedValueCounts(
        tables,
        len(class_labels),
        sum(min(b.count(), num_rows) * len(get_feature_names(b)) for b in blocks),
    )

    def count_concordant_pairs(
        _: int, counts: np.ndarray, cum_counts: np.ndarray
    ) -> np.ndarray:
        return (
            (counts @ class_labels.astype(float))
            * ((cum_counts - counts / 2) @ (1 - class_labels))
        ).sum(axis=0)

    label_counts = [
        {
            "feature": name,
            "number": feature_idx,
            "place": target_idx,
            "positives": positives,
            "negatives": int(class_counts.sum()) - positives,
        }
        for feature_idx, (name, class_counts) in enumerate(
            zip(feature_names, value_counts.totals)
        )
        for target_idx, positives in enumerate((class_counts @ class_labels).tolist())
    ]
    schema = "feature string, number int, place int, positives bigint, negatives bigint"
    concordant_df = (
        value_counts.scan(count_concordant_pairs)
        .groupBy("number", "place")
        .agg(F.sum("result").alias("won"))
    )
    return (
        create_small_dataframe(labels_df.sparkSession, label_counts, schema)
        .join(concordant_df, ["number", "place"], "left")
        .selectExpr(
            "feature",
            "place + 1 AS product",
            "positives",
            "negatives",
            f"{num_rows} - positives - negatives AS missing",
            "try_divide(won, double(positives) * negatives) AS auc",
        )
    )


def feature_drift(df: DataFrame, baseline_predicate: str = "true") -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance from the baseline for each feature and report month.

    The baseline is all rows of earlier months that satisfy ``baseline_predicate``. The result also has the non-null
    and null counts of both samples. The distance is null if either sample has no values.
    """
    feature_names = get_feature_names(df)
    dated_df = df.filter("report_next_end IS NOT NULL").withColumn(
        "_is_base", expr(f"nvl({baseline_predicate}, false)")
    )
    month_stats = sorted(
        dated_df.groupBy("report_next_end")
        .agg(count("*"), count_if("_is_base"))
        .collect()
    )
    report_dates = lit([report_date for report_date, _, _ in month_stats]).cast(
        "array<date>"
    )
    # Each month has two row classes: non-baseline (even index) and baseline (odd index).
    class_idx = 2 * (
        array_position(report_dates, F.col("report_next_end").cast("date")) - 1
    ) + F.col("_is_base").cast("int")
    class_counts = np.array(
        [
            (num_rows - num_baseline, num_baseline)
            for _, num_rows, num_baseline in month_stats
        ]
        or [(0, 0)]
    ).ravel()
    value_counts = _SortedValueCounts(
        [dated_df.withColumn("_kind", class_idx)],
        len(class_counts),
        int(class_counts.sum()) * len(feature_names),
    )
    (month_rows, base_rows), (month_values, base_values) = _split_month_and_baseline(
        class_counts
    ), _split_month_and_baseline(value_counts.totals)

    def compute_max_cdf_gaps(
        feature_idx: int, _: np.ndarray, cum_counts: np.ndarray
    ) -> np.ndarray:
        # Scale the difference between the two empirical CDFs by both sample sizes, so that it is a whole number.
        month_cum, base_cum = _split_month_and_baseline(cum_counts.astype(float))
        return np.abs(
            month_cum * base_values[feature_idx] - base_cum * month_values[feature_idx]
        ).max(axis=0)

    sample_counts = {
        "month_values": month_values,
        "month_nulls": month_rows - month_values,
        "base_values": base_values,
        "base_nulls": base_rows - base_values,
    }
    # One row per feature and calendar month.
    totals = [
        {"feature": name, "number": feature_idx, "place": month_idx}
        | {col: int(n[feature_idx, month_idx]) for col, n in sample_counts.items()}
        for feature_idx, name in enumerate(feature_names)
        for month_idx in range(len(month_stats))
    ]
    schema = ", ".join(
        [
            "feature string, number int, place int",
            *(f"{col} bigint" for col in sample_counts),
        ]
    )
    max_gaps_df = (
        value_counts.scan(compute_max_cdf_gaps)
        .groupBy("number", "place")
        .agg(F.max("result").alias("gap"))
    )
    return (
        create_small_dataframe(df.sparkSession, totals, schema)
        .join(max_gaps_df, ["number", "place"], "left")
        .select(
            "feature",
            report_dates[F.col("place")].alias("report_next_end"),
            *sample_counts,
            expr("try_divide(gap, double(month_values) * base_values) AS ks_distance"),
        )
    )


def _split_month_and_baseline(
    class_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert class counts (last axis) to each month's count and the baseline count over all earlier months."""
    non_baseline = class_counts[..., ::2]
    baseline = class_counts[..., 1::2]
    return non_baseline + baseline, baseline.cumsum(axis=-1) - baseline


def _count_values(df: DataFrame, feature_offset: int, num_classes: int) -> DataFrame:
    """Count each batch's rows (``n``) by feature ``number``, non-missing ``value`` and ``kind``, without a shuffle."""
    feature_names = get_feature_names(df.drop("_kind"))
    num_features = len(feature_names)

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_vector_batches(batches, max(num_features, 1)):
            # Adding zero normalizes -0.0 to 0.0, so that equal values have the same bit pattern.
            values = (to_matrix(batch["values"], num_features) + 0.0).astype(np.float32)
            group_ids = (
                np.arange(num_features) * num_classes
                + batch["_kind"].to_numpy()[:, None]
            )
            packed_keys, counts = np.unique(
                (group_ids << 32 | values.view(np.uint32))[~np.isnan(values)],
                return_counts=True,
            )
            feature_idx, class_idx = np.divmod(
                (packed_keys >> 32).astype(np.int32), num_classes
            )
            value = packed_keys.astype(np.uint32).view(np.float32)
            yield pa.record_batch(
                {
                    "number": feature_offset + feature_idx,
                    "value": value,
                    "kind": class_idx,
                    "n": counts,
                }
            )

    float_casts = ", ".join(f"float({quoted(name)})" for name in feature_names)
    vectors_df = df.selectExpr(
        "_kind", f"CAST(array({float_casts}) AS array<float>) AS values"
    )
    return map_batches(
        vectors_df, count_batches, "number int, value float, kind int, n bigint"
    )


def _iter_count_matrices(
    batches: Iterable[pa.RecordBatch], num_classes: int
) -> Iterator[np.ndarray]:
    """Yield one feature's sorted counts as matrices of distinct values by classes. No value spans two matrices."""
    last_value = np.nan
    last_counts = np.zeros(num_classes, np.int64)
    for batch in batches:
        values = np.append(last_value, batch["value"].to_numpy())
        row_indices = np.cumsum(values[1:] != values[:-1])
        counts = np.zeros((row_indices[-1] + 1, num_classes), np.int64)
        counts[0] = last_counts
        np.add.at(
            counts, (row_indices, batch["kind"].to_numpy()), batch["n"].to_numpy()
        )
        last_value, last_counts = values[-1], counts[-1]
        if row_indices[-1]:
            yield counts[:-1]
    yield last_counts[None]
