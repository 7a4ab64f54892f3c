"""Unsupervised learning jobs: clustering, PCA and sequence embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from monthwise.functions.vectors import is_valid_vector
from monthwise.models import components, sequence_encoder
from monthwise.models.clusters import Clusters, fit_clusters
from monthwise.months import CLIENT_MONTH_KEY
from monthwise.operators.moments import group_vector_mean
from monthwise.operators.relational import union_all
from monthwise.operators.sampling import SEED
from monthwise.plans.common import (
    filter_valid_embeddings,
    load_requested_keys,
    load_sequence_embeddings,
    load_valid_dialogs,
    with_report_month,
)
from monthwise.session import materialize
from monthwise.sources.readers import InputsOrFolder, load_all
from monthwise.sources.schemas import DIALOG_DIM, SEQUENCE_DIM
from monthwise.sources.tables import Outputs


def _cluster_months(
    rows: DataFrame,
    outputs: Outputs,
    *,
    dim: int,
    clusters: int,
    seed: int,
    reuse: bool,
) -> DataFrame:
    """Cluster client-months by mean ``embedding`` for each embedding kind, and write the centres and assignments."""
    mean_embeddings = group_vector_mean(
        rows, ["emb_kind", *CLIENT_MONTH_KEY], "embedding", dim, packed=True
    )
    points = materialize(mean_embeddings.drop("sum_embedding"))
    if reuse:
        model = Clusters.from_table(outputs.table("centres").read(), dim)
    else:
        model = fit_clusters(points, "mean_embedding", "emb_kind", dim, clusters, seed)
        outputs.sink_parquet("centres", model.to_table(outputs.spark))
    return outputs.sink_parquet(
        "assignments", model.assign(points, "mean_embedding", "emb_kind")
    )


def cluster_sequence_embeddings(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    clusters: int = 8,
    seed: int = SEED,
    reuse_centres: bool = False,
    dim: int = SEQUENCE_DIM,
) -> DataFrame:
    """Segment client-months by k-means on each kind of sequence embedding.

    ``reuse_centres`` assigns them to the centres already in ``output_dir``, so that later months are comparable.
    """
    df = filter_valid_embeddings(
        load_sequence_embeddings(spark, inputs), dim
    ).withColumnRenamed("emb_trx", "embedding")
    outputs = Outputs(spark, output_dir).subfolder("sequence_clusters")
    return _cluster_months(
        df, outputs, dim=dim, clusters=clusters, seed=seed, reuse=reuse_centres
    ).drop("members")


def cluster_dialog_months(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    clusters: int = 13,
    seed: int = SEED,
    reuse_centres: bool = False,
    dim: int = DIALOG_DIM,
) -> DataFrame:
    """Segment client-months by k-means on their mean dialog embedding.

    ``reuse_centres`` assigns them to the centres already in ``output_dir``, so that later months are comparable.
    """
    df = with_report_month(load_valid_dialogs(spark, inputs, dim)).withColumn(
        "emb_kind", lit("dialog")
    )
    outputs = Outputs(spark, output_dir).subfolder("dialog_clusters")
    assignments = _cluster_months(
        df, outputs, dim=dim, clusters=clusters, seed=seed, reuse=reuse_centres
    )
    return assignments.drop("emb_kind").withColumnRenamed("members", "dialog_count")


def embedding_principal_components(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    count: int = 16,
    dim: int = SEQUENCE_DIM,
) -> DataFrame:
    """Fit PCA per embedding kind, and write the principal axes and a compact feature block of projected embeddings.

    Returns the explained variance of each component.
    """
    outputs = Outputs(spark, output_dir)
    df = (
        load_sequence_embeddings(spark, inputs)
        .filter(is_valid_vector("emb_trx", dim))
        .select(*CLIENT_MONTH_KEY, "emb_kind", "emb_trx")
    )
    fitted = components.fit_pca(df, "emb_trx", "emb_kind", dim, count)
    axes = outputs.sink_parquet("principal_components/axes", fitted)
    projections = components.apply_pca(df, axes, "emb_trx", "emb_kind", dim, count)
    outputs.sink_parquet("principal_components/coordinates", projections)
    return components.explained_variance(axes, "emb_kind")


def learn_sequence_embeddings(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    key_list: DataFrame | None = None,
    dim: int = SEQUENCE_DIM,
    seed: int = SEED,
) -> DataFrame:
    """Train payment and geo encoders, and write one embedding of each kind per requested client-month.

    Each embedding covers only the client's events before its report month, and its encoder is trained on all
    clients' events before that month, so neither later events nor other requests affect it. ``encoder_pairs`` is 0
    where no training data was available yet. The output table can serve as the ``seq_embeddings`` input of other jobs.
    """
    outputs = Outputs(spark, output_dir)
    requests = load_requested_keys(spark, inputs, key_list).distinct()
    events = dict(
        zip(("trx", "geo"), load_all(spark, inputs, "trx_events", "geo_events"))
    )
    token_counts = materialize(
        union_all(
            [
                sequence_encoder.build_monthly_tokens(df, kind)
                for kind, df in events.items()
            ]
        )
    )
    encoders = outputs.sink_parquet(
        "sequence_encoders", sequence_encoder.train_encoders(token_counts, dim, seed)
    )
    embeddings = sequence_encoder.encode_requests(token_counts, requests, encoders)
    return outputs.sink_parquet("learned_embeddings", embeddings, codec="zstd")
