"""DuckDB reference queries for the feature and label jobs."""

from tickloom.plans.common_sql import (
    BARS,
    NUMBERED_TICKS,
    explode_sliding_windows,
    with_features,
)
from tickloom.plans.stats_sql import SLIDING_STATS


def framed_bars(bars_sql: str, order_by: str) -> str:
    """Return SQL that adds a per-symbol row number, rolling statistics and a label to each bar."""
    return f"""
    SELECT *, avg(average) OVER frame AS mean, var_pop(average) OVER frame AS variance,
           CASE WHEN min(average) OVER frame < max(average) OVER frame
                THEN regr_slope(place, average) OVER frame END AS trend,
           (later_average > average)::INT AS label
    FROM (SELECT *, row_number() OVER w AS place, lead(average, 10) OVER w AS later_average
          FROM ({bars_sql}) WINDOW w AS (PARTITION BY symbol ORDER BY {order_by}))
    WINDOW frame AS (PARTITION BY symbol ORDER BY place ROWS 29 PRECEDING)
    """


FRAMED_BARS = framed_bars(BARS, "ts, bar_id")

FORWARD_LABELS = f"""
SELECT bar_id, symbol, ts, average, later_average, label FROM ({FRAMED_BARS}) WHERE label IS NOT NULL
"""

ROLLING_FEATURES = f"""
SELECT bar_id, symbol, ts, mean, variance, trend FROM ({FRAMED_BARS}) WHERE place >= 30
"""

BAR_EXAMPLES = f"""
SELECT bar_id, symbol, ts, x_mean, x_variance, x_trend, label FROM ({with_features(FRAMED_BARS, "mean")})
WHERE place >= 30 AND label IS NOT NULL
"""

FOLDS = f"""
SELECT bar_id, symbol, label,
       (ntile(5) OVER (PARTITION BY symbol, label ORDER BY ts, bar_id) - 1)::INT AS fold
FROM ({BAR_EXAMPLES})
"""

WINDOW_EXAMPLES = f"""
WITH ticks AS ({NUMBERED_TICKS}),
anchors AS (
    SELECT symbol, window_end, max(place) + 10 AS place, arg_max(price, place) AS anchor_price
    FROM ({explode_sliding_windows("FROM ticks")}) GROUP BY symbol, window_end)
SELECT symbol, window_end, x_mean, x_variance, x_trend, (price > anchor_price)::INT AS label
FROM ({with_features(SLIDING_STATS)}) JOIN anchors USING (symbol, window_end)
JOIN ticks USING (symbol, place)
"""

REFRESHED_EXAMPLES = f"""
WITH touched AS (
    SELECT bar_id, bool_or(trade_date = (SELECT max(trade_date) FROM minute_bars)) OVER (
        PARTITION BY symbol ORDER BY ts, bar_id ROWS BETWEEN 29 PRECEDING AND 10 FOLLOWING) AS refreshed
    FROM ({BARS}))
SELECT * EXCLUDE (ts) FROM ({BAR_EXAMPLES}) JOIN touched USING (bar_id)
"""

FEATURE_SCALES = f"""
WITH vectors AS (
    SELECT 'training' AS source, x_mean, x_variance, x_trend FROM ({BAR_EXAMPLES})
    UNION ALL
    SELECT 'scoring', x_mean, x_variance, x_trend FROM ({with_features(SLIDING_STATS)}))
SELECT source, feature, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS deviation,
       min(x) AS lowest, max(x) AS highest
FROM vectors UNPIVOT (x FOR feature IN (x_mean, x_variance, x_trend)) GROUP BY ALL
"""
