"""DuckDB reference queries for the exact statistics jobs."""

from tickloom.plans.common_sql import (
    NUMBERED_TICKS,
    TICKS,
    TREND,
    explode_sliding_windows,
    period_end,
    period_start,
    sliding_windows,
    tumbling_windows,
)

PRICE_MOMENTS = f"""
SELECT symbol, count(*) AS n, sum(price) AS price_sum, sum(price * price) AS square_sum,
       avg(price) AS average, var_pop(price) AS variance
FROM ({TICKS}) GROUP BY ALL
"""

TUMBLING_STATS = tumbling_windows(TICKS)

SLIDING_STATS = sliding_windows(TICKS)

ORDERED_PRICES = f"""
SELECT symbol, window_end, count(*) AS n, list(price ORDER BY ts, tick_id) AS prices
FROM ({explode_sliding_windows(TICKS)}) GROUP BY ALL
"""

DAILY_TRENDS = f"""
SELECT symbol, ts::DATE AS trade_date, count(*) AS n, arg_min(price, place) AS first_price,
       arg_max(price, place) AS last_price, {TREND} AS trend
FROM ({NUMBERED_TICKS}) GROUP BY ALL
"""

ARRIVAL_BATCH_STATS = f"""
SELECT symbol, batch_end, count(*) AS n, avg(price) AS average, var_pop(price) AS variance,
       count(*) FILTER (ts >= batch_end OR ts < batch_end - INTERVAL 5 SECOND) AS displaced
FROM (SELECT *, {period_end("received_at", 5)} AS batch_end FROM ({TICKS})) GROUP BY ALL
"""

STATS_ROLLUP = f"""
SELECT resolution, symbol, date_trunc(resolution, ts) AS period_start,
       count(*) AS n, avg(price) AS average, var_pop(price) AS variance
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS resolution FROM ({TICKS})) GROUP BY ALL
"""

MINUTE_BARS = f"""
SELECT symbol, date_trunc('minute', ts) AS bar_start, ts::DATE AS trade_date, count(*) AS n,
       avg(price) AS average, arg_min(price, place) AS open_price, max(price) AS high_price,
       min(price) AS low_price, arg_max(price, place) AS close_price
FROM ({NUMBERED_TICKS}) GROUP BY ALL
"""

MOST_VOLATILE_SYMBOLS = f"""
WITH swings AS (
    SELECT symbol, window_end, min(price) AS low_price, max(price) AS high_price,
           max(price) / min(price) AS swing
    FROM ({explode_sliding_windows(TICKS)}) GROUP BY ALL)
SELECT window_end,
       (row_number() OVER (PARTITION BY window_end ORDER BY swing DESC, symbol))::INT AS place,
       symbol, low_price, high_price, swing
FROM swings WHERE low_price > 0 AND low_price < high_price QUALIFY place <= 10
"""

PRICE_SPIKES = f"""
SELECT tick_id, symbol, ts, price, window_end, average, variance
FROM (SELECT *, {period_start("ts", 10)} AS window_end FROM ({TICKS}))
JOIN ({SLIDING_STATS}) USING (symbol, window_end)
WHERE n >= 5 AND trend IS NOT NULL AND abs(price - average) > 6 * sqrt(variance) + 1e-6
"""

CLIPPED_STATS = f"""
WITH RECURSIVE survivors AS (
    SELECT symbol, ts::DATE AS trade_date, price, 0 AS passes FROM ({TICKS})
    UNION ALL
    SELECT symbol, trade_date, price, passes + 1 FROM survivors WHERE passes < 10
    WINDOW w AS (PARTITION BY symbol, trade_date)
    QUALIFY abs(price - avg(price) OVER w) <= 3 * stddev_pop(price) OVER w + 1e-6),
per_pass AS (
    SELECT symbol, trade_date, passes, count(*) AS n, avg(price) AS mean, var_pop(price) AS spread
    FROM survivors GROUP BY ALL)
SELECT symbol, trade_date, min(n) AS kept, max(n) - min(n) AS dropped,
       (count(DISTINCT n) - 1)::INT AS rounds,
       arg_max(mean, passes) AS average, arg_max(spread, passes) AS variance
FROM per_pass GROUP BY ALL
"""
