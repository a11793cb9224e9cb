"""DuckDB reference queries for the prediction evaluation jobs."""

from tickloom.plans.common_sql import NUMBERED_TICKS


def predictions_with_horizon_ticks(*horizons: int) -> str:
    """Return SQL with one row per prediction and horizon, left-joined to its anchor and horizon ticks."""
    return f"""
    WITH ticks AS ({NUMBERED_TICKS}),
    instants AS (SELECT symbol, ts, max(place) AS place FROM ticks GROUP BY symbol, ts),
    predictions AS (
        SELECT DISTINCT * FROM prediction_log WHERE symbol <> '' AND prediction IN ('0', '1')),
    anchored AS (
        SELECT p.*, i.place, unnest({list(horizons)}) AS horizon
        FROM predictions p ASOF LEFT JOIN instants i ON p.symbol = i.symbol AND p.window_end > i.ts)
    SELECT prediction_id, p.symbol, window_end, (prediction = '1')::INT AS prediction,
           a.tick_id AS anchor_tick_id, a.price AS anchor_price,
           l.tick_id AS later_tick_id, l.price AS later_price, l.price > a.price AS rose,
           p.place, horizon
    FROM anchored p
    LEFT JOIN ticks a ON a.symbol = p.symbol AND a.place = p.place
    LEFT JOIN ticks l ON l.symbol = p.symbol AND l.place = p.place + horizon
    """


PREDICTION_OUTCOMES = f"""
SELECT * EXCLUDE (place, horizon) FROM ({predictions_with_horizon_ticks(10)}) WHERE rose IS NOT NULL
"""

HIT_RATES = f"""
SELECT symbol, count(*) AS scored, count(*) FILTER (prediction = 1 AND rose) AS hits,
       hits / scored AS hit_rate, avg((prediction = rose::INT)::INT) AS accuracy
FROM ({PREDICTION_OUTCOMES}) GROUP BY symbol
"""

HORIZON_SWEEP = f"""
SELECT window_end::DATE AS trade_date, horizon,
       count(*) FILTER (prediction = 1 AND rose) AS true_up,
       count(*) FILTER (prediction = 1 AND NOT rose) AS false_up,
       count(*) FILTER (prediction = 0 AND rose) AS missed_up,
       count(*) FILTER (prediction = 0 AND NOT rose) AS true_not_up,
       true_up / count(*) AS hit_rate
FROM ({predictions_with_horizon_ticks(1, 5, 10, 30, 100)}) WHERE rose IS NOT NULL GROUP BY trade_date, horizon
"""

TRADES = f"""
WITH RECURSIVE ups AS MATERIALIZED (
    SELECT * FROM ({predictions_with_horizon_ticks(10)}) WHERE prediction = 1 AND rose IS NOT NULL),
trades AS (
    SELECT DISTINCT symbol, 0::BIGINT AS trade_no, NULL::BIGINT AS prediction_id, 0::BIGINT AS sold_at
    FROM ups
    UNION ALL
    SELECT symbol, trade_no + 1, ups.prediction_id, place + 10
    FROM trades JOIN ups USING (symbol) WHERE place >= sold_at
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_end, ups.prediction_id) = 1)
SELECT symbol, trade_no, prediction_id, anchor_price AS buy_price, later_price AS sell_price,
       sum(later_price - anchor_price) OVER (PARTITION BY symbol ORDER BY trade_no) AS total_profit
FROM trades JOIN ups USING (symbol, prediction_id)
"""
