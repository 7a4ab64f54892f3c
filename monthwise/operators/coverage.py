"""Client coverage and overlap across sources.

A single aggregation builds a membership table (the client register) with one flag per client and set.
Intersections, differences and cohorts are then filters or counts on that table, which avoids a join for each.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from monthwise.functions.dates import month_index
from monthwise.operators.relational import union_all
from monthwise.operators.windows import HALF_YEAR
from monthwise.session import collect_bounded, materialize

# Capped because an overlap report has one row for every pair of parts.
MAX_PARTS = 5_000


def client_register(
    sources: Mapping[str, DataFrame], flag_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a membership table with one row per client in any source and a boolean column per source.

    ``flag_cols`` names 0/1 columns present in some sources, such as purchase labels. Each also becomes a
    boolean column that is true if any of the client's rows has a 1.
    """
    bitmasks = {
        name: 1 << position for position, name in enumerate([*sources, *flag_cols])
    }
    if len(bitmasks) > 63:
        raise ValueError("A register holds at most 63 sets")

    def encode_membership(name: str, df: DataFrame) -> DataFrame:
        mask_exprs = [
            f"if({col} = 1, {bitmasks[col]}L, 0L)"
            for col in flag_cols
            if col in df.columns
        ]
        return df.selectExpr(
            "client_id", f"{' | '.join([f'{bitmasks[name]}L', *mask_exprs])} AS sets"
        )

    masks_df = union_all([encode_membership(name, df) for name, df in sources.items()])
    flag_exprs = [f"(sets & {mask}L) != 0 AS {name}" for name, mask in bitmasks.items()]
    return (
        masks_df.groupBy("client_id")
        .agg(expr("bit_or(sets) AS sets"))
        .selectExpr("client_id", *flag_exprs)
    )


def overlap_matrix(membership_df: DataFrame, set_names: Sequence[str]) -> DataFrame:
    """Return the set sizes and the number of shared clients for every ordered pair of sets."""
    return (
        _count_membership_patterns(membership_df, set_names)
        .withColumn("left_set", explode(_string_array_literal(set_names)))
        .withColumn("right_set", explode(_string_array_literal(set_names)))
        .selectExpr(
            "left_set",
            "right_set",
            f"{_client_count_sql('p.flags[left_set]')} AS left_size",
            f"{_client_count_sql('p.flags[right_set]')} AS right_size",
            f"{_client_count_sql('p.flags[left_set] AND p.flags[right_set]')} AS shared",
        )
    )


def overlap_matrix_by_part(df: DataFrame) -> DataFrame:
    """Compute ``overlap_matrix`` for sets defined by the data: ``df`` has ``client_id`` and ``part`` columns.

    Clients with the same combination of parts are aggregated before the pairs of parts are generated.
    """
    client_parts = (
        df.distinct()
        .groupBy("client_id")
        .agg(sort_array(collect_list("part")).alias("parts"))
    )
    patterns = materialize(client_parts.groupBy("parts").count()).withColumn(
        "left_part", explode("parts")
    )
    sizes = materialize(
        patterns.groupBy("left_part").agg(F.sum("count").alias("left_size"))
    )
    names, counts = collect_bounded(sizes, MAX_PARTS, "parts").to_pydict().values()
    all_parts = arrays_zip(
        lit(names).cast("array<string>"), lit(counts).cast("array<bigint>")
    )
    pairs = sizes.select("*", inline(all_parts).alias("right_part", "right_size"))
    by_pair = patterns.withColumn("right_part", explode("parts")).groupBy(
        "left_part", "right_part"
    )
    return pairs.join(
        by_pair.agg(F.sum("count").alias("shared")), ["left_part", "right_part"], "left"
    ).fillna(0)


def find_missing_clients(membership_df: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return one row for each source and each client in the membership table that is missing from it."""
    unpivoted_df = membership_df.unpivot(
        "client_id", list(sources), "missing_from", "present"
    )
    return unpivoted_df.filter("NOT present").select("missing_from", "client_id")


def coverage_by_label(
    membership_df: DataFrame,
    cohorts: Mapping[str, Sequence[str]],
    labels: Sequence[str],
    due: str,
) -> DataFrame:
    """Count buyers, non-buyers and clients to score (the set named by ``due``), per cohort and label.

    A cohort contains the clients missing from all of its listed sources. Unlabelled clients count as non-buyers.
    """
    cohort_structs = [
        struct(lit(name).alias("cohort"), _string_array_literal(missing).alias("gaps"))
        for name, missing in cohorts.items()
    ]
    sources = sorted({source for missing in cohorts.values() for source in missing})
    in_cohort = "NOT exists(gaps, source -> p.flags[source])"
    return (
        _count_membership_patterns(membership_df, [*sources, *labels, due])
        .select("patterns", inline(array(*cohort_structs)))
        .withColumn("label", explode(_string_array_literal(labels)))
        .selectExpr(
            "cohort",
            "label",
            f"{_client_count_sql(in_cohort)} AS cohort_size",
            f"{_client_count_sql(f'{in_cohort} AND p.flags[label]')} AS buyers",
            f"{_client_count_sql(f'{in_cohort} AND NOT p.flags[label]')} AS non_buyers",
            f"{_client_count_sql(f'{in_cohort} AND p.flags[{due!r}]')} AS to_score",
        )
    )


def request_coverage(
    requests: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Count requested clients per report month and source, split by how recently they were active.

    A client is active in the previous month, active only earlier in the half-year, or inactive. Each client's
    months are collected into sets in a single shuffle; set size is bounded by the number of calendar months.
    """
    event_month = month_index("event_time")
    activity_dfs = [
        df.select("client_id", event_month.alias(name)) for name, df in sources.items()
    ]
    clients = (
        union_all([requests, *activity_dfs])
        .distinct()
        .groupBy("client_id")
        .agg(*(collect_set(name).alias(name) for name in ["report_next_end", *sources]))
    )
    months_since_active = month_index("report_next_end") - array_max(
        F.filter("months", lambda month: month < month_index("report_next_end"))
    )
    return (
        clients.withColumn("report_next_end", explode("report_next_end"))
        .unpivot("report_next_end", list(sources), "source", "months")
        .withColumn("idle", months_since_active)
        .groupBy("report_next_end", "source")
        .agg(
            expr("count(*) AS requested"),
            expr("count_if(idle = 1) AS active_month"),
            expr(f"count_if(idle > 1 AND idle <= {HALF_YEAR}) AS active_earlier"),
            expr(f"count_if(idle IS NULL OR idle > {HALF_YEAR}) AS inactive"),
        )
    )


def _count_membership_patterns(
    membership_df: DataFrame, set_names: Sequence[str]
) -> DataFrame:
    """Return a single row listing the client count per combination of flags; at most 2^n entries for n sets."""
    map_args = ", ".join(f"'{name}', {name}" for name in set_names)
    pattern_expr = f"struct(map({map_args}) AS flags, count AS clients)"
    return (
        membership_df.groupBy(*set_names)
        .count()
        .selectExpr(f"collect_list({pattern_expr}) AS patterns")
    )


def _client_count_sql(condition: str) -> str:
    """Build a SQL expression that counts the clients whose membership pattern ``p`` satisfies ``condition``."""
    return (
        f"aggregate(patterns, 0L, (total, p) -> total + if({condition}, p.clients, 0L))"
    )


def _string_array_literal(values: Sequence[str]) -> Column:
    return lit(list(values)).cast("array<string>")
