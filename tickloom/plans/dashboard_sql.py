"""DuckDB reference queries for the dashboard jobs."""

from tickloom.plans.common_sql import (
    clock_label,
    json_or_null,
    last_points,
    number_at,
    string_at,
    tumbling_windows,
)
from tickloom.plans.ingest_sql import DECODED_TICKS, WATCHED_QUOTES
from tickloom.plans.scoring_sql import signals
from tickloom.plans.streams_sql import SIGNAL_MESSAGES, STATS_MESSAGES
from tickloom.plans.watchlist_sql import ACTIVE_WATCHLIST, SUBSCRIPTIONS

_STATISTICS = ("average", "variance", "window_average", "window_variance", "trend")

ROUTED_MESSAGES = rf"""
WITH envelopes AS (
    SELECT *, {string_at("wrapper", "$.topic")} AS topic, {string_at("wrapper", "$.value")} AS payload
    FROM (SELECT *, {json_or_null("message")} AS wrapper FROM feed_envelopes)),
payloads AS (
    SELECT *, {string_at("doc", "$[0].LastTradeDateTime")} AS minute_text
    FROM (SELECT *, {json_or_null("payload")} AS doc FROM envelopes)),
messages AS (
    SELECT envelope_id, received_at, topic, {string_at("doc", "$[0].StockSymbol")} AS symbol,
           CASE WHEN regexp_full_match(minute_text, '\d\d\d\d-\d\d-\d\dT\d\d:\d\dZ')
                THEN epoch(try_strptime(minute_text, '%Y-%m-%dT%H:%MZ')) END AS point_time,
           {number_at("doc", "$[0].LastTradePrice", quoted_too=True)} AS price
    FROM payloads WHERE topic = 'ticks'
    UNION ALL BY NAME
    SELECT envelope_id, received_at, topic, {string_at("doc", "$.symbol")} AS symbol,
           {number_at("doc", "$.timestamp")} AS point_time,
           {number_at("doc", "$.average")} AS average, {number_at("doc", "$.variance")} AS variance,
           CASE WHEN topic = 'signals' THEN {number_at("doc", "$.trend")} END AS trend,
           CASE WHEN topic = 'signals' THEN {string_at("doc", "$.prediction")} END AS prediction
    FROM payloads WHERE topic IN ('stats', 'signals'))
SELECT * FROM messages WHERE symbol <> ''
"""

METRIC_POINTS = f"""
SELECT envelope_id,
       CASE WHEN topic = 'signals' AND field <> 'trend' THEN 'window_' || field ELSE field END AS metric,
       symbol, received_at, point_time, value
FROM ({ROUTED_MESSAGES}) UNPIVOT (value FOR field IN (price, average, variance, trend))
WHERE point_time IS NOT NULL
"""

WINDOW_AVERAGE_SERIES = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY point_time, envelope_id) AS point_no,
       envelope_id, point_time, {clock_label("point_time")} AS time_label, value
FROM ({METRIC_POINTS}) WHERE metric = 'window_average'
"""

LATEST_POINTS = f"""
SELECT symbol, metric, point_no, envelope_id, point_time, value
FROM ({last_points(METRIC_POINTS, "point_time", "envelope_id")})
"""

_WATCHED_POINTS = f"""
SELECT * FROM ({METRIC_POINTS}) JOIN ({ACTIVE_WATCHLIST}) USING (symbol)
WHERE received_at >= watched_since
"""

_LATEST_VALUES = ", ".join(
    f"arg_max(value, (point_time, envelope_id)) FILTER (metric = '{metric}') AS {metric}"
    for metric in ("price", *_STATISTICS)
)

SNAPSHOT = f"""
SELECT symbol, {_LATEST_VALUES}, count(value) AS points, max(received_at) AS last_received_at
FROM ({ACTIVE_WATCHLIST}) LEFT JOIN ({_WATCHED_POINTS}) USING (symbol) GROUP BY symbol
"""

_AS_OF_VALUES = ", ".join(
    f"last_value(CASE WHEN metric = '{metric}' THEN value END IGNORE NULLS) OVER w AS {metric}"
    for metric in _STATISTICS
)

ALIGNED_PRICES = f"""
SELECT envelope_id, symbol, received_at, value AS price, {_AS_OF_VALUES} FROM ({METRIC_POINTS})
WINDOW w AS (PARTITION BY symbol ORDER BY received_at, envelope_id) QUALIFY metric = 'price'
"""

FEED_SCORES = f"""
WITH numbered AS (
    SELECT *, count(price) OVER (PARTITION BY symbol ORDER BY received_at, envelope_id) AS place
    FROM ({ROUTED_MESSAGES})),
prices AS (SELECT symbol, place, price FROM numbered WHERE price IS NOT NULL)
SELECT p.symbol, count(*) AS scored,
       count(*) FILTER (prediction = '1' AND later.price > anchor.price) AS hits,
       hits / scored AS score
FROM numbered p
JOIN prices anchor ON anchor.symbol = p.symbol AND anchor.place = p.place
JOIN prices later ON later.symbol = p.symbol AND later.place = p.place + 10
WHERE prediction IN ('0', '1') GROUP BY p.symbol
"""

WATCHED_CHART_SERIES = f"""
SELECT symbol, metric, point_no, envelope_id, point_time, value,
       {clock_label("point_time")} AS time_label
FROM ({last_points(_WATCHED_POINTS, "received_at", "envelope_id")})
"""

CHART_SERIES_FROM_QUOTES = f"""
WITH sent AS (SELECT fetch_id, symbol, ts, trunc(price) AS price FROM ({WATCHED_QUOTES})),
points AS (
    SELECT symbol, 'price' AS metric, ts, fetch_id, price AS value FROM sent
    UNION ALL BY NAME
    SELECT symbol, metric, window_end AS ts, value
    FROM ({tumbling_windows("FROM sent")}) UNPIVOT (value FOR metric IN (average, variance))
    UNION ALL BY NAME
    SELECT symbol, metric, window_end AS ts, value, prediction::VARCHAR AS prediction
    FROM ({signals("FROM sent", "ts, fetch_id")})
    UNPIVOT (value FOR metric IN (average AS window_average, variance AS window_variance, trend)))
SELECT symbol, metric, point_no, ts, value, prediction
FROM ({last_points("FROM points", "ts", "fetch_id")})
"""

SUBSCRIPTION_SERIES = f"""
SELECT command_id, s.symbol, metric, ended_at AS deleted_at,
       list(value ORDER BY received_at, envelope_id)[greatest(count(*) - 99, 1):] AS point_values,
       last(envelope_id ORDER BY received_at, envelope_id) AS last_envelope_id
FROM ({SUBSCRIPTIONS}) s JOIN ({METRIC_POINTS}) p
  ON p.symbol = s.symbol AND received_at >= started_at AND received_at < coalesce(ended_at, 'infinity')
GROUP BY command_id, s.symbol, metric, ended_at
"""

SERVICE_SCORES = f"""
WITH prices AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, partition_no, msg_offset) AS place
    FROM ({DECODED_TICKS})),
instants AS (SELECT symbol, ts, max(place) AS place FROM prices GROUP BY ALL),
outcomes AS (
    SELECT s.symbol, count(later.price) AS scored, count(*) - scored AS pending,
           count(*) FILTER (prediction = '1' AND later.price > anchor.price) AS hits
    FROM ({SIGNAL_MESSAGES}) s
    ASOF JOIN instants i ON i.symbol = s.symbol AND s.window_end > i.ts
    JOIN prices anchor ON anchor.symbol = s.symbol AND anchor.place = i.place
    LEFT JOIN prices later ON later.symbol = s.symbol AND later.place = i.place + 10
    GROUP BY s.symbol)
SELECT *, hits / nullif(scored, 0) AS score
FROM (SELECT symbol, count(*) AS prices FROM prices GROUP BY ALL)
JOIN (SELECT symbol, count(*) AS stats FROM ({STATS_MESSAGES}) GROUP BY ALL) USING (symbol)
JOIN outcomes USING (symbol)
"""
