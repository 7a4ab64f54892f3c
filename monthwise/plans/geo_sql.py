"""DuckDB reference queries for the geo jobs."""

from monthwise.plans.common_sql import (
    FEATURE_MONTHS,
    MERGED_LABELS,
    TARGETS,
    age,
    render_each,
    merged,
    requests_for,
)

_LEVELS = (4, 5, 6)
_LEVEL_TEMPLATE = (
    "SELECT # AS geo_level, client_id, event_time, geohash_# AS cell FROM geo_events"
)
VALID_CELL_EVENTS = f"(FROM ({render_each(_LEVEL_TEMPLATE, _LEVELS, ' UNION ALL ')}) WHERE cell IS NOT NULL AND event_time IS NOT NULL)"


def _visits_query(window_months: int) -> str:
    return f"""(
        SELECT geo_level, last_day(report_next_end - INTERVAL 1 MONTH) AS report_end, report_next_end, client_id, cell,
            count(*) AS freq
        FROM {FEATURE_MONTHS} JOIN {VALID_CELL_EVENTS} ON {age("event_time")} BETWEEN 1 AND {window_months} GROUP BY ALL
    )"""


def _cell_shares_query(window_months: int) -> str:
    return f"""
    SELECT *, count(*) OVER own AS cnt_geo, sum(freq) OVER own::BIGINT AS sum_geo_trx, freq / sum_geo_trx AS prc_use
    FROM {_visits_query(window_months)} WINDOW own AS (PARTITION BY geo_level, report_next_end, client_id)
    """


def _top_cell_query(window_months: int) -> str:
    return f"{_cell_shares_query(window_months)} QUALIFY row_number() OVER (own ORDER BY freq DESC, cell) = 1"


def _in_window_predicate(time_col: str, window_months: int, legacy: bool) -> str:
    if not legacy:
        return f"{age(time_col)} BETWEEN 1 AND {window_months}"
    window_end = "last_day(report_next_end - INTERVAL 1 MONTH)"
    window_start = (
        f"date_trunc('month', {window_end})"
        if window_months == 1
        else f"{window_end} - INTERVAL '{window_months} months 1 day'"
    )
    return f"{time_col} BETWEEN {window_start} AND {window_end}"


def _requested_events_query(window_months: int, legacy: bool) -> str:
    return f"""(
        FROM {requests_for("geo_events")} JOIN geo_events USING (client_id)
        WHERE {_in_window_predicate("event_time", window_months, legacy)}
    )"""


def _popularity_query(prefix: str, window_months: int, legacy: bool) -> str:
    return f"""(
        WITH visitors AS (
            SELECT geohash_4, report_next_end, client_id, count(*) AS freq
            FROM {_requested_events_query(window_months, legacy)} WHERE geohash_4 IS NOT NULL GROUP BY ALL
        ), buyers AS (
            SELECT visitors.*, {render_each("coalesce(sum(#), 0) AS #")}
            FROM visitors LEFT JOIN {MERGED_LABELS} labels
                ON labels.client_id = visitors.client_id AND {_in_window_predicate("mon", window_months, legacy)}
            GROUP BY ALL
        )
        SELECT geohash_4, report_next_end, sum(freq)::BIGINT AS {prefix}_count_trx, count(*) AS {prefix}_uniq_clients,
            {render_each(f"sum(#)::BIGINT AS {prefix}_cur_sum_#")}, count(*) AS {prefix}_cur_uniq_clients,
            {render_each(f"sum(#) / count(*) AS {prefix}_cur_sum_#__by_clients")}
        FROM buyers GROUP BY ALL
    )"""


def _profile_query(prefix: str, window_months: int, level: int, legacy: bool) -> str:
    cell_col = f"geohash_{level}"
    return f"""(
        SELECT client_id, report_next_end,
            count(*) AS {prefix}cnt_{cell_col},
            coalesce(sum({cell_col}), 0)::BIGINT AS {prefix}sum_{cell_col},
            first({cell_col} ORDER BY freq DESC, {cell_col}) AS {prefix}mode_{cell_col},
            count(DISTINCT {cell_col}) AS {prefix}nunique_{cell_col},
            max(freq) AS {prefix}cnt_mode_{cell_col},
            max(freq) / count(*) AS {prefix}prc_visit_{cell_col}
        FROM (
            SELECT *, count({cell_col}) OVER (PARTITION BY client_id, report_next_end, {cell_col}) AS freq
            FROM {_requested_events_query(window_months, legacy)}
        )
        GROUP BY ALL
    )"""


def _cell_features_query(legacy: bool) -> str:
    return rf"""
    SELECT half_year.*, coalesce(COLUMNS('^pre_mon_.*'), 0) AS '\0'
    FROM {_popularity_query("pre_ftime", 6, legacy)} half_year
    LEFT JOIN {_popularity_query("pre_mon", 1, legacy)} USING (geohash_4, report_next_end)
    """


def _client_features_query(legacy: bool) -> str:
    profile_joins = " ".join(
        f"LEFT JOIN {_profile_query(prefix, window_months, level, legacy)} USING (client_id, report_next_end)"
        for prefix, window_months in (("ftime_geo_", 6), ("", 1))
        for level in _LEVELS
    )
    return f"""
    SELECT profile.*, cells.* EXCLUDE (geohash_4, report_next_end)
    FROM (FROM (SELECT DISTINCT client_id, report_next_end FROM {_requested_events_query(6, legacy)}) {profile_joins}) profile
    LEFT JOIN ({_cell_features_query(legacy)}) cells
        ON geohash_4 = mode_geohash_4 AND cells.report_next_end = profile.report_next_end
    """


_CELL_STATS = [
    f"cur_{stat}_{target}" for stat in ("sum", "median", "var") for target in TARGETS
]

GEO_CELL_MONTH_STATS = f"""
SELECT *, {render_each("# / uniq_clients AS #__by_clients", _CELL_STATS)}
FROM (
    SELECT geo_level, report_end, report_next_end, cell, sum(freq)::BIGINT AS count_trx, count(*) AS uniq_clients,
        {render_each("sum(coalesce(#, 0))::BIGINT AS cur_sum_#")},
        {render_each("median(coalesce(#, 0)::DOUBLE) AS cur_median_#")},
        {render_each("coalesce(var_samp(coalesce(#, 0)), 0) AS cur_var_#")}
    FROM {_visits_query(1)} visits LEFT JOIN {merged("train_targets")} labels
        ON labels.client_id = visits.client_id AND mon = report_end
    GROUP BY ALL
)
"""

GEO_CLIENT_CELL_SHARES = _cell_shares_query(1)

GEO_CLIENT_TOP_CELL = _top_cell_query(1)

GEO_CELL_POPULARITY = _cell_features_query(legacy=False)

GEO_CLIENT_FEATURES = _client_features_query(legacy=False)

GEO_CLIENT_FEATURES_LEGACY = _client_features_query(legacy=True)

GEO_TOP_FIVE_CELLS = f"""
SELECT geo_level, client_id, report_next_end, row_number() OVER best::INT AS cell_rank, cell, freq, prc_use,
    sum(prc_use) OVER best AS cum_prc_use
FROM ({_cell_shares_query(6)})
WINDOW best AS (PARTITION BY geo_level, client_id, report_next_end ORDER BY freq DESC, cell) QUALIFY cell_rank <= 5
"""

CELLS_PER_CLIENT_HISTOGRAM = f"""
WITH counts AS (
    SELECT geo_level, client_id, last_day(event_time), count(DISTINCT cell) AS cells FROM {VALID_CELL_EVENTS} GROUP BY ALL
), ranges AS (
    SELECT geo_level, if(min(cells) = max(cells), 0.5, 0) AS margin,
        min(cells) - margin AS low, max(cells) + margin AS high
    FROM counts GROUP BY geo_level
), bins AS (
    SELECT geo_level, bin::INT AS bin, low + (high - low) * (bin - 1) * 0.1 AS lower_edge,
        low + (high - low) * bin * 0.1 AS upper_edge
    FROM ranges, range(1, 11) AS numbers(bin)
)
SELECT geo_level, bin, lower_edge::DOUBLE AS lower_edge, upper_edge::DOUBLE AS upper_edge,
    count(*) FILTER (cells >= bins.lower_edge AND (cells < bins.upper_edge OR bin = 10)) AS client_months
FROM bins JOIN counts USING (geo_level) GROUP BY ALL
"""

_MEASURES = ["sum_geo_trx", "cnt_geo", "freq", "prc_use"]

GEO_FEATURES_MEDIAN_IMPUTED = f"""
SELECT client_id, report_next_end, {render_each("half_year.# AS #_ftime", _MEASURES)},
    {render_each("coalesce(recent.#, median(recent.#::DOUBLE) OVER (PARTITION BY report_next_end)) AS #", _MEASURES)},
    recent.freq IS NULL AS imputed
FROM ({_top_cell_query(6)}) half_year LEFT JOIN ({_top_cell_query(1)}) recent USING (geo_level, client_id, report_next_end)
WHERE geo_level = 4
"""

GEO_HALFYEAR_CELL_ENRICHMENT = f"""
WITH cells AS (
    SELECT geo_level, cell, report_next_end, sum(freq)::BIGINT AS count_trx, count(*) AS uniq_clients,
        {render_each("avg(coalesce(#, 0)) AS rate_#")}
    FROM {_visits_query(1)} visits LEFT JOIN {MERGED_LABELS} labels ON labels.client_id = visits.client_id AND mon = report_end
    GROUP BY ALL
)
SELECT client_id, report_next_end, cell AS geohash_4_ftime,
    {render_each("coalesce(#, 0) AS #", ["count_trx", "uniq_clients"])}, {render_each("coalesce(rate_#, 0) AS rate_#")}
FROM ({_top_cell_query(6)}) LEFT JOIN cells USING (geo_level, cell, report_next_end) WHERE geo_level = 4
"""

WINDOW_BOUNDS_COMPARISON = f"""
WITH calendar AS (
    SELECT report_next_end, last_day(report_next_end - INTERVAL 1 MONTH)::TIMESTAMP AS closing FROM {FEATURE_MONTHS}
)
SELECT client_id, report_next_end,
    count(*) FILTER (event_time BETWEEN date_trunc('month', closing) AND closing) AS legacy_month,
    count(*) FILTER (event_time BETWEEN closing - INTERVAL 6 MONTH - INTERVAL 1 DAY AND closing) AS legacy_ftime,
    count(*) FILTER (event_time BETWEEN TIMESTAMP '2022-01-01' AND closing) AS legacy_fullt,
    count(*) FILTER ({age("event_time")} = 1) AS calendar_month,
    count(*) FILTER ({age("event_time")} BETWEEN 1 AND 6) AS calendar_ftime,
    count(*) FILTER ({age("event_time")} >= 1 AND year(event_time) >= 2022) AS calendar_fullt
FROM calendar, geo_events
GROUP BY client_id, report_next_end
HAVING legacy_month + legacy_ftime + legacy_fullt + calendar_month + calendar_ftime + calendar_fullt > 0
"""

CLIENT_GEO_TIMELINE = f"""
SELECT client_id, row_number() OVER (own ORDER BY event_time, {render_each("geohash_# NULLS FIRST", _LEVELS)}) AS event_no,
    count(*) OVER own - event_no + 1 AS from_end, event_time, {render_each("geohash_#", _LEVELS)}
FROM geo_events WHERE event_time IS NOT NULL WINDOW own AS (PARTITION BY client_id)
"""
