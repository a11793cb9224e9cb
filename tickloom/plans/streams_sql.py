"""DuckDB SQL queries for the final results of the streaming analytics jobs."""

from tickloom.plans.common_sql import (
    MARGIN,
    MODELS,
    NUMBERED_TICKS,
    TICKS,
    TREND,
    json_or_null,
    period_end,
    period_start,
    string_at,
    tumbling_windows,
    filter_watched_as_of,
    with_features,
)
from tickloom.plans.ingest_sql import DECODED_TICKS
from tickloom.plans.outcomes_sql import predictions_with_horizon_ticks
from tickloom.plans.scoring_sql import signals
from tickloom.plans.stats_sql import SLIDING_STATS

STATS_MESSAGES = f"SELECT * EXCLUDE (n) FROM ({tumbling_windows(DECODED_TICKS)})"

SIGNAL_MESSAGES = f"""
SELECT symbol, window_end, average, variance, trend, prediction::VARCHAR AS prediction
FROM ({signals(DECODED_TICKS, "ts, partition_no, msg_offset")})
"""

RESULT_MESSAGES = f"""
SELECT 'stats' AS topic, * FROM ({STATS_MESSAGES})
UNION ALL BY NAME
SELECT 'signals' AS topic, * FROM ({SIGNAL_MESSAGES})
"""

REPAIRED_MESSAGES = f"""
WITH sent AS (
    SELECT topic, {string_at("doc", "$.symbol")} AS symbol,
           CASE topic WHEN 'stats' THEN {period_start("ts", 5)} ELSE {period_start("ts", 10)} END AS window_end
    FROM (SELECT DISTINCT *, {json_or_null("payload")} AS doc FROM result_records WHERE topic IN ('stats', 'signals'))),
counted AS (SELECT *, count(*) AS messages FROM sent WHERE symbol <> '' GROUP BY ALL)
SELECT topic, symbol, window_end, coalesce(messages, 0) AS found,
       CASE WHEN found = 0 THEN 'repaired' WHEN due THEN 'present' ELSE 'unexpected' END AS outcome,
       CASE WHEN found = 0 THEN COLUMNS(['average', 'variance', 'trend', 'prediction']) END
FROM (SELECT *, true AS due FROM ({RESULT_MESSAGES})) FULL JOIN counted USING (topic, symbol, window_end)
"""

SIGNALS_BY_ACTIVE_MODEL = f"""
WITH windows AS (
    SELECT *, (SELECT arg_max(model_id, (saved_at, model_id)) FROM svm_models
               WHERE saved_at <= window_end) AS model_id
    FROM ({with_features(SLIDING_STATS)}))
SELECT symbol, window_end, model_id, {MARGIN} AS margin, (margin > 0)::INT AS prediction
FROM windows LEFT JOIN ({MODELS}) USING (model_id)
"""

ON_TIME_STATS = f"""
WITH screened AS (
    SELECT symbol, {period_end("ts", 5)} AS window_end,
           CASE WHEN received_at < window_end + INTERVAL 10 SECOND THEN price END AS accepted
    FROM ({TICKS}))
SELECT symbol, window_end, count(accepted) AS n, count(*) - count(accepted) AS dropped,
       avg(accepted) AS average, var_pop(accepted) AS variance
FROM screened GROUP BY ALL
"""

DAILY_STATS = f"""
SELECT symbol, ts::DATE AS trade_date, count(*) AS n, avg(price) AS average,
       var_pop(price) AS variance, max(ts) AS last_ts, arg_max(price, place) AS last_price
FROM ({NUMBERED_TICKS}) GROUP BY ALL
"""

LAST_TICK_FRAMES = f"""
SELECT symbol, count(*)::INT AS n, arg_min(tick_id, place) AS first_tick_id,
       arg_max(tick_id, place) AS last_tick_id, avg(price) AS average, var_pop(price) AS variance,
       {TREND} AS trend
FROM (SELECT * FROM ({NUMBERED_TICKS}) QUALIFY place > max(place) OVER (PARTITION BY symbol) - 30)
GROUP BY ALL
"""

WATCHED_STATS = tumbling_windows(filter_watched_as_of(TICKS))

DAILY_SCORES = f"""
SELECT symbol, window_end::DATE AS trade_date, count(rose) AS scored, count(*) - scored AS pending,
       count(*) FILTER (prediction = 1 AND rose) AS hits, hits / nullif(scored, 0) AS hit_rate
FROM ({predictions_with_horizon_ticks(10)}) GROUP BY symbol, trade_date
"""

FEED_GAPS = f"""
SELECT symbol, ts AS silent_from, lead(ts) OVER w AS silent_until,
       price AS last_price, lead(price) OVER w AS next_price
FROM ({TICKS}) WINDOW w AS (PARTITION BY symbol ORDER BY ts, tick_id)
QUALIFY epoch_us(silent_until) - epoch_us(silent_from) > 30000000
"""
