"""Jobs that assemble model inputs, train purchase models and score clients."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from monthwise.functions.dates import parse_date
from monthwise.functions.numeric import is_finite
from monthwise.models.logistic import fit_models, score_rows
from monthwise.models.purchase_features import (
    build_dialog_block,
    assemble_features,
    geo_block,
    history_block,
    build_payment_block,
)
from monthwise.months import CLIENT_MONTH_KEY, Months
from monthwise.operators.history import attach_population_lags, history_blocks
from monthwise.operators.labels import (
    key_by_report_month,
    scoring_keys,
    with_holdout,
    with_scoring_rows,
)
from monthwise.operators.moments import group_vector_mean
from monthwise.operators.money import normalize_currency, payment_features
from monthwise.operators.profiling import require_unique, roc_auc
from monthwise.operators.relational import (
    filter_rows,
    merge_feature_blocks,
    union_all,
    union_tagged,
)
from monthwise.operators.sampling import SEED, hard_negatives, sample_negatives
from monthwise.operators.skew import scaled_shuffle_partitions
from monthwise.plans.common import (
    HISTORY_MONTHS,
    ORIGIN,
    filter_valid_embeddings,
    load_merged_labels,
    load_raw_labels,
    load_requested_keys,
    load_sequence_embeddings,
    load_topic_vectors,
    load_valid_dialogs,
    load_normalized_payments,
)
from monthwise.plans.geo import build_geo_features
from monthwise.session import materialize, run_concurrently
from monthwise.sources.readers import InputsOrFolder, load
from monthwise.sources.schemas import DIALOG_DIM, SEQUENCE_DIM, TARGETS
from monthwise.sources.tables import Outputs

# L2 regularization strength for the purchase models, applied to the standardized coefficients.
PENALTY = 0.001
# Approximate size of one client-month feature row, as a multiple of an event row.
_WIDE_ROW = 5


def model_input_table(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    key_list: DataFrame | None = None,
    history_months: Months = HISTORY_MONTHS,
    origin: date = ORIGIN,
) -> DataFrame:
    """Write one wide row per requested key, with its labels, split role and history, geo and payment features.

    The output table is partitioned by report month and has one column per feature. In the returned DataFrame
    the history and geo features are packed into arrays, which are null where the feature block has no matching row.
    """
    requests = materialize(load_requested_keys(spark, inputs, key_list).distinct())
    labels = load_merged_labels(spark, inputs)

    def build_history_features() -> DataFrame:
        client_history, population = history_blocks(labels, history_months, origin)
        return attach_population_lags(
            client_history.join(requests, CLIENT_MONTH_KEY, "left_semi"), population
        )

    builders = {
        "history": build_history_features,
        "geo": lambda: build_geo_features(spark, inputs, requests),
        "payment": lambda: payment_features(
            load_normalized_payments(spark, inputs), requests
        ),
    }

    def build_block(name: str) -> DataFrame:
        block = materialize(builders[name]())
        require_unique(block, CLIENT_MONTH_KEY, f"The {name} block")
        return block

    labelled = with_holdout(requests, load(spark, inputs, "holdout_keys")).join(
        key_by_report_month(labels), CLIENT_MONTH_KEY, "left"
    )
    split_role_expr = (
        "coalesce(holdout, if(is_target IS NULL, 'unlabelled', 'train')) AS split_role"
    )
    base_df = labelled.selectExpr(*CLIENT_MONTH_KEY, split_role_expr, *TARGETS)
    with scaled_shuffle_partitions(
        spark, _WIDE_ROW * max(requests.count(), load_raw_labels(spark, inputs).count())
    ):
        blocks = dict(
            zip(
                builders,
                run_concurrently(
                    spark, *(partial(build_block, name) for name in builders)
                ),
            )
        )
        wide_df = merge_feature_blocks(base_df, *blocks.values()).hint(
            "rebalance", "report_next_end"
        )
        output_df = Outputs(spark, output_dir).sink_parquet(
            "model_input_table", wide_df, partition_by="report_next_end"
        )

    array_exprs = []
    for name in ("history", "geo"):
        int_cols = [
            column
            for column, dtype in blocks[name].dtypes
            if dtype in ("int", "bigint")
        ]
        double_cols = [
            column for column, dtype in blocks[name].dtypes if dtype == "double"
        ]
        # The first integer feature of each block is never null, so a null here means the join found no match.
        for suffix, columns in (("integers", int_cols), ("doubles", double_cols)):
            array_exprs.append(
                f"if({int_cols[0]} IS NULL, NULL, array({', '.join(columns)})) AS {name}_{suffix}"
            )
    return output_df.selectExpr(
        *base_df.columns,
        *array_exprs,
        *blocks["payment"].drop(*CLIENT_MONTH_KEY).columns,
    )


def _with_all_features(
    spark: SparkSession,
    inputs: InputsOrFolder,
    rows: DataFrame,
    labels: DataFrame,
    dim: int,
) -> tuple[DataFrame, list[str]]:
    """Add the purchase models' history, payment, geo and dialog features to client-month rows."""
    blocks = run_concurrently(
        spark,
        lambda: history_block(labels),
        lambda: build_payment_block(load_normalized_payments(spark, inputs)),
        lambda: geo_block(load(spark, inputs, "geo_events")),
        lambda: build_dialog_block(
            load_valid_dialogs(spark, inputs, dim),
            load_topic_vectors(spark, inputs, dim),
        ),
    )
    features_df, feature_names = assemble_features(rows, blocks)
    return materialize(features_df), feature_names


def train_purchase_models(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    dim: int = DIALOG_DIM,
) -> DataFrame:
    """Fit one purchase model per product on the non-holdout train clients, and score the holdout clients.

    Writes the models with their feature list, and each product's AUC on the validation and test clients.
    """
    outputs = Outputs(spark, output_dir)
    labels = load_merged_labels(spark, inputs, "train_targets")
    df = with_holdout(key_by_report_month(labels), load(spark, inputs, "holdout_keys"))
    df, feature_names = _with_all_features(spark, inputs, df, labels, dim)
    fitted = fit_models(df.filter("holdout IS NULL"), TARGETS, feature_names, PENALTY)
    models = outputs.sink_parquet("purchase_models/models", fitted)

    holdout_df = df.filter("holdout IS NOT NULL").withColumnsRenamed(
        {t: f"bought_{t}" for t in TARGETS}
    )
    stack_args = ", ".join(
        f"{product_id}, bought_{target}, {target}"
        for product_id, target in enumerate(TARGETS, 1)
    )
    scored = score_rows(holdout_df, models, feature_names).selectExpr(
        *CLIENT_MONTH_KEY,
        "holdout",
        f"stack({len(TARGETS)}, {stack_args}) AS (product, bought, score)",
    )
    scored = outputs.sink_parquet("purchase_models/scores", scored)
    outputs.sink_parquet(
        "purchase_models/quality", roc_auc(scored, ["product", "holdout"], "bought")
    )
    return scored.drop("holdout")


def score_submission(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    reuse_models: bool = False,
    dim: int = DIALOG_DIM,
) -> DataFrame:
    """Fit the purchase models on all labels, and write each scoring client's four purchase probabilities as CSV.

    Scoring always uses the saved models. ``reuse_models`` skips training and loads those already in ``output_dir``.
    """
    outputs = Outputs(spark, output_dir)
    model_table = outputs.table("submission/models")
    labels = materialize(load_merged_labels(spark, inputs))
    clients = load(spark, inputs, "scoring_clients")

    df = with_scoring_rows(labels, scoring_keys(clients, labels))
    df, feature_names = _with_all_features(
        spark, inputs, df.filter("is_scoring") if reuse_models else df, labels, dim
    )
    if not reuse_models:
        model_table.replace(
            fit_models(df.filter("NOT is_scoring"), TARGETS, feature_names, PENALTY)
        )

    scored = materialize(
        score_rows(
            df.filter("is_scoring").select(*CLIENT_MONTH_KEY, "features"),
            model_table.read(),
            feature_names,
        )
    )
    _require_scored_once(clients, scored)
    return outputs.sink_csv("submission/predictions", scored)


def _require_scored_once(clients: DataFrame, scored: DataFrame) -> None:
    combined = union_tagged({"due": clients, "scored": scored.select("client_id")})
    score_counts = combined.groupBy("client_id").agg(
        count_if(col("type") == "scored").alias("scores")
    )
    if invalid_row := score_counts.filter("scores != 1").first():
        raise ValueError(
            f"Client {invalid_row['client_id']} was scored {invalid_row['scores']} times"
        )


def compare_samplers(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    seed: int = SEED,
) -> DataFrame:
    """Fit the same any-purchase model on the full training set, a random sample and a hard-negative sample.

    Each model scores the client-months in the validation set. Writes each sampler's training row count and AUC.
    """
    labels = materialize(load_merged_labels(spark, inputs, "train_targets"))
    holdout = load(spark, inputs, "holdout_keys")
    keys = key_by_report_month(labels).select(*CLIENT_MONTH_KEY, "is_target")
    blocks = history_block(labels), build_payment_block(
        normalize_currency(load(spark, inputs, "trx_events"))
    )
    df, feature_names = assemble_features(with_holdout(keys, holdout), blocks)
    df = materialize(df)

    train_df = df.filter("holdout IS NULL")
    random_sample, hard_sample = run_concurrently(
        spark,
        partial(sample_negatives, train_df, seed=seed, strict=False),
        partial(hard_negatives, train_df, seed=seed),
    )
    samples = {"full": train_df, "random": random_sample, "hard": hard_sample}
    training_sets = [
        sample.select("features", col("is_target").alias(name))
        for name, sample in samples.items()
    ]
    models = fit_models(union_all(training_sets), list(samples), feature_names, PENALTY)
    sample_sizes = models.select("model", "train_rows").take(len(samples))

    val_keys = filter_rows(holdout, holdout="val").withColumn(
        "report_next_end", parse_date("report_next_end")
    )
    stack_args = ", ".join(
        f"'{name}', {size}L, `{name}`" for name, size in sample_sizes
    )
    scored = materialize(
        score_rows(
            df.join(val_keys.distinct(), CLIENT_MONTH_KEY, "left_semi"),
            models,
            feature_names,
        )
        .selectExpr(
            *CLIENT_MONTH_KEY,
            "is_target",
            f"stack({len(samples)}, {stack_args}) AS (sampler, train_rows, score)",
        )
        .select("sampler", *CLIENT_MONTH_KEY, "is_target", "train_rows", "score")
    )
    Outputs(spark, output_dir).sink_parquet(
        "sampler_quality", roc_auc(scored, ["sampler", "train_rows"], "is_target")
    )
    return scored


def embedding_purchase_classifier(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    kind: str = "trx",
    penalty: float = 0.005,
    dim: int = SEQUENCE_DIM,
) -> DataFrame:
    """Train an any-purchase classifier directly on the sequence embeddings, and write its weights.

    Holdout and unlabelled client-months are scored but excluded from training. If the training set is missing
    a class, no model can be fitted and all scores are null.
    """
    embeddings = filter_valid_embeddings(
        filter_rows(load_sequence_embeddings(spark, inputs), emb_kind=kind), dim
    )
    mean_embeddings = group_vector_mean(
        embeddings, CLIENT_MONTH_KEY, "emb_trx", dim, packed=True
    )
    labels = key_by_report_month(load_merged_labels(spark, inputs, "train_targets"))
    df = materialize(
        mean_embeddings.join(
            with_holdout(labels, load(spark, inputs, "holdout_keys")),
            CLIENT_MONTH_KEY,
            "left",
        ).selectExpr(
            *CLIENT_MONTH_KEY,
            "is_target",
            "is_target IS NOT NULL AND holdout IS NULL AS in_training",
            "mean_embedding AS features",
        )
    )
    feature_names = [f"{kind}_{i}" for i in range(1, dim + 1)]
    train_df = df.filter("in_training").selectExpr("features", "is_target AS score")
    fitted = fit_models(train_df, ["score"], feature_names, penalty, standardize=False)
    model = Outputs(spark, output_dir).sink_parquet("embedding_classifier", fitted)
    if model.filter(is_finite("intercept")).isEmpty():
        return df.selectExpr("* EXCEPT (features)", "double(NULL) AS score")
    return score_rows(df, model, feature_names)
