"""DuckDB reference queries for the scoring jobs."""

from tickloom.plans.common_sql import (
    MODELS,
    TICKS,
    with_predictions,
    sliding_windows,
    with_features,
)
from tickloom.plans.examples_sql import BAR_EXAMPLES, ROLLING_FEATURES, WINDOW_EXAMPLES


def signals(ticks_sql: str, order_by: str = "ts, tick_id") -> str:
    """Return SQL that scores sliding windows of ticks with the latest model."""
    return f"""
    SELECT symbol, window_end, average, variance, trend, margin, prediction
    FROM ({with_predictions(with_features(sliding_windows(ticks_sql, order_by)))})
    """


BAR_PREDICTIONS = f"""
SELECT bar_id, symbol, ts, margin, prediction FROM ({with_predictions(with_features(ROLLING_FEATURES, "mean"))})
"""

ARCHIVE_SIGNALS = signals(TICKS)

TRUNCATION_EFFECT = f"""
SELECT symbol, count(*) AS windows,
       count(*) FILTER (exact.trend IS NOT NULL AND cut.trend IS NULL) AS flattened,
       count(*) FILTER (exact.prediction <> cut.prediction) AS flipped,
       avg(abs(exact.average - cut.average)) AS mean_shift
FROM ({ARCHIVE_SIGNALS}) exact
JOIN ({signals(f"SELECT * REPLACE (trunc(price) AS price) FROM ({TICKS})")}) cut
USING (symbol, window_end) GROUP BY ALL
"""

NAMED_MODEL_MARGINS = f"""
WITH named AS (
    SELECT model_name, model_id, gamma, intercept, len(terms) AS vectors FROM ({MODELS})
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY saved_at DESC, model_id DESC) = 1)
SELECT named.*, count(margin) AS examples, count(*) FILTER (margin > 0) AS predicted_up,
       avg(margin) AS mean_margin
FROM named LEFT JOIN ({with_predictions(BAR_EXAMPLES, MODELS)}) USING (model_id) GROUP BY ALL
"""

MODEL_COMPARISON = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_id ORDER BY round(margin, 6))
              + (count(*) OVER (PARTITION BY model_id, round(margin, 6)) - 1) / 2 AS mid_rank
    FROM ({with_predictions(BAR_EXAMPLES, MODELS)}))
SELECT model_id, model_name,
       count(*) FILTER (prediction = 1 AND label = 1) AS true_up,
       count(*) FILTER (prediction = 1 AND label = 0) AS false_up,
       count(*) FILTER (prediction = 0 AND label = 1) AS missed_up,
       count(*) FILTER (prediction = 0 AND label = 0) AS true_not_up,
       avg((prediction = label)::INT) AS accuracy,
       (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM ranked GROUP BY ALL
"""

REPLAY_SCORES = f"""
SELECT model_id, symbol, count(*) AS scored, count(*) FILTER (prediction = 1) AS predicted_up,
       count(*) FILTER (prediction = 1 AND label = 1) AS hits, avg(prediction * label) AS hit_rate,
       avg((prediction = label)::INT) AS accuracy
FROM ({with_predictions(WINDOW_EXAMPLES, MODELS)}) GROUP BY ALL
"""
