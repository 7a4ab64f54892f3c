"""DuckDB SQL for the model input table."""

from monthwise.plans.common_sql import MERGED_LABELS, REQUESTS, render_each
from monthwise.plans.geo_sql import GEO_CLIENT_FEATURES
from monthwise.plans.labels_sql import PURCHASE_HISTORY_FEATURES
from monthwise.plans.transactions_sql import TRANSACTION_MONTH_FEATURES

MODEL_INPUT_TABLE = f"""
WITH history_block AS (
    SELECT client_id, report_next_end,
        list_value(*COLUMNS('^days_|_by_all_period$')) AS totals,
        flatten(list_value(*COLUMNS('_by_k_mon$'))) AS recent,
        flatten(list_value(*COLUMNS('^agg_sum_'))) AS population,
        totals || recent || [max_period_noactive_target, min_period_noactive_target] || population AS history_integers,
        list_value(*COLUMNS('^(prc|mean|avg|median)_')) AS history_doubles
    FROM ({PURCHASE_HISTORY_FEATURES})
), geo_block AS (
    SELECT client_id, report_next_end,
        list_value(*COLUMNS('(cnt|sum|mode|nunique)_geohash|(trx|uniq_clients|target_[1-4])$')) AS geo_integers,
        list_value(*COLUMNS('prc_visit|__by_clients')) AS geo_doubles
    FROM ({GEO_CLIENT_FEATURES})
)
SELECT client_id, report_next_end,
    CASE WHEN client_id IN (SELECT client_id FROM holdout_keys WHERE holdout = 'test') THEN 'test'
        WHEN client_id IN (SELECT client_id FROM holdout_keys) THEN 'val'
        WHEN target_1 IS NULL THEN 'unlabelled' ELSE 'train' END AS split_role,
    {render_each("#")}, history_integers, history_doubles, geo_integers, geo_doubles, COLUMNS('^(ftime_)?trx_')
FROM {REQUESTS}
LEFT JOIN (SELECT *, mon AS report_next_end FROM {MERGED_LABELS}) USING (client_id, report_next_end)
LEFT JOIN history_block USING (client_id, report_next_end)
LEFT JOIN geo_block USING (client_id, report_next_end)
LEFT JOIN ({TRANSACTION_MONTH_FEATURES}) USING (client_id, report_next_end)
"""
