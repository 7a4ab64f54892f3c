"""Self-supervised encoders for client event sequences.

Training uses a contrastive objective: two subsequences from the same client should have similar embeddings,
and subsequences from different clients should not. With a linear encoder this reduces to a generalized
eigenproblem, so training needs one distributed pass and no labels.

1. Each event's attributes, the time since the previous event and the transition between the two are hashed into
   ``NUM_HASH_BUCKETS`` buckets and counted per client and half month.
2. The two halves of a client-month form a positive pair. For each month, Spark aggregates the scatter matrices of the
   pair sums (between-client signal) and pair differences (noise). An encoder keeps the directions with the highest
   signal-to-noise ratio.
3. Each report month has its own encoder, fitted on all earlier months and no later data. It is aligned to the previous
   encoder so that embeddings stay comparable across months.
4. A client-month's embedding is the time-decayed sum of the client's encoded earlier months.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    day,
    explode,
    expr,
    lit,
    log2,
    pmod,
    posexplode,
    rint,
    struct,
)

from monthwise.functions.dates import month_index, seconds_between
from monthwise.functions.matrices import (
    normalize_signs,
    pack_vectors,
    iter_value_masks,
    to_arrow_array,
    normalize_rows,
)
from monthwise.months import CLIENT_MONTH_KEY
from monthwise.operators.batches import (
    extend_schema,
    iter_key_runs,
    map_batches,
    split_vector_batches,
)
from monthwise.operators.moments import merge_moments
from monthwise.operators.ordering import with_previous_value
from monthwise.operators.skew import HotKeys, repartition_by_keys, apply_per_client
from monthwise.session import collect_bounded, create_small_dataframe
from monthwise.sources.schemas import TRANSACTION_CODES

NUM_HASH_BUCKETS = 512
# Weight of each month relative to the following month.
MONTHLY_DECAY = 0.7

_TIME_ATTRIBUTES = ("dayofweek(event_time)", "hour(event_time) div 4")
_AMOUNT_BIN_SQL = (
    "if(abs(amount) < double('inf'), sign(amount) * rint(log2(1 + abs(amount))), NULL)"
)
# Attributes of each event kind, as SQL expressions over its table. Null is treated as a regular value.
EVENT_ATTRIBUTES = {
    "trx": (*_TIME_ATTRIBUTES, *TRANSACTION_CODES, _AMOUNT_BIN_SQL),
    "geo": (*_TIME_ATTRIBUTES, "geohash_4", "geohash_5", "geohash_6"),
}
# The attribute whose transition between consecutive events is also hashed as a token.
TRANSITION_ATTRIBUTES = {"trx": "event_type", "geo": "geohash_5"}
# Twenty years of monthly encoders of each kind.
MAX_ENCODERS = 480

_ENCODER_FIELDS = "emb_kind string, first_report int, pairs bigint, centre array<double>, weights array<float>"
# Strength of the scatter matrices' prior, in pseudo-pairs. It regularizes directions that have no data.
_PRIOR_PAIRS = 200
# End offsets in the flat training statistics: pair count, sum of pairs, and two Gram matrices.
_STATS_OFFSETS = np.cumsum(
    [1, NUM_HASH_BUCKETS, NUM_HASH_BUCKETS**2, NUM_HASH_BUCKETS**2]
)


def build_monthly_tokens(events: DataFrame, kind: str) -> DataFrame:
    """Aggregate events per client and month into an ``events`` count and hashed ``tokens``.

    Each token holds a hash bucket's count for the first (``early``) and second (``late``) half of the month.
    A row has at most ``NUM_HASH_BUCKETS`` tokens, regardless of how many events the client has.
    """

    def count_tokens(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        count_exprs = [
            "count_if(NOT is_late) AS early",
            "count_if(is_late) AS late",
            "count_if(place = 0) AS events",
        ]
        gap_bin = rint(log2(1 + seconds_between("previous.event_time", "event_time")))
        buckets = concat(
            "slots",
            array(
                _hash_bucket(-1, gap_bin),
                _hash_bucket(-2, col("previous.state"), col("state")),
            ),
        )
        period_cols = month_index("event_time").alias("month"), (
            day("event_time") > 15
        ).alias("is_late")
        return (
            with_previous_value(
                df,
                ["client_id"],
                ["event_time", "state"],
                struct("event_time", "state"),
                hot_keys,
            )
            .select(
                "client_id", *period_cols, posexplode(buckets).alias("place", "slot")
            )
            .groupBy("client_id", "month", "slot")
            .agg(*map(expr, count_exprs))
            .groupBy("client_id", "month")
            .agg(
                F.sum("events").alias("events"),
                collect_list(struct("slot", "early", "late")).alias("tokens"),
            )
        )

    buckets = array(
        *(
            _hash_bucket(i, expr(attribute))
            for i, attribute in enumerate(EVENT_ATTRIBUTES[kind])
        )
    )
    state = col(TRANSITION_ATTRIBUTES[kind]).alias("state")
    hashed = events.filter("event_time IS NOT NULL").select(
        "client_id", "event_time", state, buckets.alias("slots")
    )
    return apply_per_client(hashed, count_tokens).withColumn("emb_kind", lit(kind))


def train_encoders(monthly_tokens: DataFrame, dim: int, seed: int) -> DataFrame:
    """Fit an encoder (``centre`` and ``weights``) per kind and month with examples, on all data through that month.

    An encoder applies from its ``first_report`` month until the next encoder's, and ``pairs`` is its number of
    training examples. The first encoder of each kind is untrained: it is a seeded random projection.
    ``monthly_tokens`` should be materialized.
    """
    zero_stats = np.zeros(_STATS_OFFSETS[-1])
    initial_weights = _top_snr_directions(zero_stats, dim, seed)

    def build_encoder_row(
        kind: str, first_report: int, stats: np.ndarray, weights: np.ndarray
    ) -> dict:
        num_pairs = int(stats[0])
        centre = stats[1 : 1 + NUM_HASH_BUCKETS] / max(2 * stats[0], 1)
        params = {
            "pairs": num_pairs,
            "centre": centre,
            "weights": weights.astype(np.float32).ravel(),
        }
        return {"emb_kind": kind, "first_report": np.int32(first_report), **params}

    def fit_incrementally(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for kind, kind_rows in groupby(rows, itemgetter("emb_kind")):
            cumulative_stats = zero_stats
            weights = initial_weights
            for row in kind_rows:
                cumulative_stats = cumulative_stats + np.frombuffer(row["tally"])
                weights = _procrustes_align(
                    _top_snr_directions(cumulative_stats, dim, seed), weights
                )
                yield pa.RecordBatch.from_pylist(
                    [
                        build_encoder_row(
                            kind, row["month"] + 1, cumulative_stats, weights
                        )
                    ]
                )

    sorted_stats = (
        _aggregate_monthly_stats(monthly_tokens)
        .repartition("emb_kind")
        .sortWithinPartitions("emb_kind", "month")
    )
    initial_encoders = [
        build_encoder_row(kind, 0, zero_stats, initial_weights)
        for kind in EVENT_ATTRIBUTES
    ]
    trained_encoders = map_batches(sorted_stats, fit_incrementally, _ENCODER_FIELDS)
    return create_small_dataframe(
        monthly_tokens.sparkSession, initial_encoders, _ENCODER_FIELDS
    ).union(trained_encoders)


def encode_requests(
    monthly_tokens: DataFrame, requests: DataFrame, encoders: DataFrame
) -> DataFrame:
    """Compute the ``event_count`` and embedding (``emb_trx``) of events before the report month, per request and kind.

    Embeddings are L2-normalized, or all zeros if the client has no earlier events. ``encoder_pairs`` is the number
    of training examples for that month's encoder, so 0 means the embedding is only a random projection.
    """
    encoder_table = collect_bounded(encoders, MAX_ENCODERS, "encoders").sort_by(
        "first_report"
    )
    encoders_by_kind = {
        kind: encoder_table.filter(mask)
        for kind, mask in iter_value_masks(encoder_table["emb_kind"])
    }
    join_keys = ["client_id", "emb_kind"]
    report_month = month_index("report_next_end")
    # A client's history has at most one entry per calendar month.
    entries = collect_list(struct("month", "events", "tokens"))
    histories = (
        repartition_by_keys(_tokens_to_columnar(monthly_tokens), *join_keys)
        .groupBy(*join_keys)
        .agg(entries.alias("past"))
    )
    requests_by_kind = requests.withColumn(
        "emb_kind", explode(lit(list(encoders_by_kind)))
    )
    requests_with_history = (
        repartition_by_keys(requests_by_kind, *join_keys)
        .join(histories.hint("merge"), join_keys, "left")
        .withColumns(
            {
                "report": report_month,
                "past": F.filter("past", lambda entry: entry["month"] < report_month),
            }
        )
        .withColumn(
            "event_count",
            expr("coalesce(aggregate(past.events, 0L, (a, b) -> a + b), 0)"),
        )
    )
    passthrough_cols = [*CLIENT_MONTH_KEY, "emb_kind", "event_count"]
    schema = extend_schema(
        requests_with_history,
        passthrough_cols,
        "encoder_pairs bigint, emb_trx array<float>",
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_vector_batches(batches, NUM_HASH_BUCKETS):
            for kind, kind_mask in iter_value_masks(batch["emb_kind"]):
                encoder_indices = (
                    np.searchsorted(
                        encoders_by_kind[kind]["first_report"],
                        batch["report"],
                        side="right",
                    )
                    - 1
                )
                for i in np.unique(encoder_indices[kind_mask]):
                    rows, encoder = (
                        batch.filter(kind_mask & (encoder_indices == i)),
                        encoders_by_kind[kind][i : i + 1],
                    )
                    centre, weights = (
                        encoder[name][0].values.to_numpy()
                        for name in ("centre", "weights")
                    )
                    profiles = _time_decayed_profile(
                        rows["past"], rows["report"].to_numpy(), centre
                    )
                    embeddings = normalize_rows(
                        profiles @ weights.reshape(-1, NUM_HASH_BUCKETS).T
                    )
                    new_cols = pa.repeat(
                        encoder["pairs"][0], len(rows)
                    ), to_arrow_array(embeddings.astype(np.float32))
                    yield pa.record_batch(
                        [*rows.select(passthrough_cols).columns, *new_cols],
                        names=schema.names,
                    )

    return map_batches(requests_with_history, encode, schema)


def _hash_bucket(salt: int, *values: Column) -> Column:
    return pmod(F.hash(*values, lit(salt)), lit(NUM_HASH_BUCKETS))


def _tokens_to_columnar(monthly_tokens: DataFrame) -> DataFrame:
    """Convert ``tokens`` to a struct of three arrays, which takes less than half the space in a shuffle or sort."""
    field_exprs = (
        "CAST(tokens.slot AS array<smallint>) AS slot",
        "tokens.early AS early",
        "tokens.late AS late",
    )
    return monthly_tokens.withColumn("tokens", struct(*map(expr, field_exprs)))


def _aggregate_monthly_stats(monthly_tokens: DataFrame) -> DataFrame:
    """Aggregate the training statistics into one packed ``tally`` per kind and month.

    The statistics are large, so the input is range-partitioned to give each task only a few months.
    """
    keys = ["emb_kind", "month"]

    def compute_pair_stats(tokens: pa.StructArray) -> np.ndarray:
        early, late = (
            _to_dense(*_build_sparse_profiles(tokens, half), len(tokens))
            for half in ("early", "late")
        )
        sums, diffs = early + late, early - late
        return np.concatenate(
            [len(sums), sums.sum(axis=0), sums.T @ sums, diffs.T @ diffs], axis=None
        )

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group_key, runs in groupby(
            iter_key_runs(split_vector_batches(batches, NUM_HASH_BUCKETS), keys),
            itemgetter(0),
        ):
            total = sum(compute_pair_stats(run["tokens"]) for _, run in runs)
            state = {
                "members": [1],
                "total": pack_vectors(total[None]),
                "spread": pa.nulls(1, pa.binary()),
            }
            yield pa.record_batch(
                {
                    "emb_kind": [group_key["emb_kind"]],
                    "month": [group_key["month"]],
                    **state,
                }
            )

    examples = _tokens_to_columnar(monthly_tokens).filter(
        "array_max(tokens.early) > 0 AND array_max(tokens.late) > 0"
    )
    partitioned = (
        examples.repartitionByRange(*keys, "client_id")
        .sortWithinPartitions(*keys)
        .select(*keys, "tokens")
    )
    partials = map_batches(
        partitioned,
        aggregate_partition,
        "emb_kind string, month bigint, members bigint, total binary, spread binary",
    )
    stats_size = int(_STATS_OFFSETS[-1])
    return merge_moments(
        partials,
        keys,
        stats_size,
        None,
        lambda moments: [pack_vectors(moments.total)],
        "tally binary",
        few_groups=True,
    )


def _build_sparse_profiles(
    tokens: pa.StructArray, *halves: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token counts in sparse COO format: row indices, buckets and values.

    Counts are log-scaled and L2-normalized per row, so the type of activity matters more than its volume.
    """
    buckets = tokens.field("slot")
    row_indices = pc.list_parent_indices(buckets).to_numpy()
    log_counts = np.log1p(
        sum(tokens.field(half).flatten().to_numpy() for half in halves)
    )
    return (
        row_indices,
        buckets.flatten().to_numpy(),
        log_counts / np.sqrt(np.bincount(row_indices, log_counts**2))[row_indices],
    )


def _to_dense(
    row_indices: np.ndarray, buckets: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    return np.bincount(
        row_indices * NUM_HASH_BUCKETS + buckets, values, num_rows * NUM_HASH_BUCKETS
    ).reshape(num_rows, NUM_HASH_BUCKETS)


def _time_decayed_profile(
    histories: pa.ListArray, report_months: np.ndarray, centre: np.ndarray
) -> np.ndarray:
    """Sum each row's centred monthly profiles, weighted by exponential time decay."""
    entries = histories.flatten()
    row_indices = pc.list_parent_indices(histories).to_numpy()
    decay_weights = MONTHLY_DECAY ** (
        report_months[row_indices] - entries.field("month").to_numpy()
    )
    entry_indices, buckets, values = _build_sparse_profiles(
        entries.field("tokens"), "early", "late"
    )
    totals = _to_dense(
        row_indices[entry_indices],
        buckets,
        values * decay_weights[entry_indices],
        len(histories),
    )
    return totals - np.outer(
        np.bincount(row_indices, decay_weights, len(histories)), centre
    )


def _procrustes_align(weights: np.ndarray, previous_weights: np.ndarray) -> np.ndarray:
    """Rotate an encoder's output space to best match ``previous_weights`` (orthogonal Procrustes)."""
    u, _, vt = np.linalg.svd(previous_weights @ weights.T)
    return u @ vt @ weights


def _top_snr_directions(stats: np.ndarray, dim: int, seed: int) -> np.ndarray:
    """Return the ``dim`` directions with the highest signal-to-noise ratio, each scaled to unit noise."""
    (num_pairs,), total, gram, noise = np.split(stats, _STATS_OFFSETS[:-1])
    signal = gram.reshape(NUM_HASH_BUCKETS, NUM_HASH_BUCKETS) - np.outer(
        total, total
    ) / max(num_pairs, 1)
    prior_strength = _PRIOR_PAIRS / NUM_HASH_BUCKETS
    prior_factor = np.random.default_rng(seed).normal(
        size=(NUM_HASH_BUCKETS, 4 * NUM_HASH_BUCKETS)
    ) / np.sqrt(4 * NUM_HASH_BUCKETS)
    whitening = np.linalg.inv(
        np.linalg.cholesky(
            noise.reshape(NUM_HASH_BUCKETS, NUM_HASH_BUCKETS)
            + prior_strength * np.eye(NUM_HASH_BUCKETS)
        )
    )
    _, eigenvectors = np.linalg.eigh(
        whitening
        @ (signal + prior_strength * prior_factor @ prior_factor.T)
        @ whitening.T
    )
    return normalize_signs(eigenvectors.T[::-1][:dim] @ whitening)
