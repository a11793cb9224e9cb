"""DuckDB SQL queries for the results of the watchlist jobs."""

from tickloom.plans.common_sql import COMMANDS, TICKS

_CHANGES = f"""
SELECT * FROM ({COMMANDS})
QUALIFY op <> lag(op, 1, 'remove') OVER (PARTITION BY symbol ORDER BY ts, command_id)
"""

LAST_COMMANDS = f"""
SELECT symbol, op = 'add' AS active, command_id AS last_command_id, ts AS last_ts FROM ({COMMANDS})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, command_id DESC) = 1
"""

SUBSCRIPTIONS = f"""
SELECT command_id, symbol, ts AS started_at,
       lead(ts) OVER (PARTITION BY symbol ORDER BY ts, command_id) AS ended_at
FROM ({_CHANGES}) QUALIFY op = 'add'
"""

ACTIVE_WATCHLIST = f"""
SELECT symbol, started_at AS watched_since FROM ({SUBSCRIPTIONS}) WHERE ended_at IS NULL
"""

COMMAND_OUTCOMES = f"""
SELECT command_id, w.symbol, w.ts,
       CASE WHEN c.op = 'add' THEN 'added' WHEN c.op = 'remove' THEN 'removed'
            WHEN w.symbol <> '' AND w.op IN ('add', 'remove') THEN 'unchanged'
            ELSE 'rejected' END AS outcome,
       (sum(CASE c.op WHEN 'add' THEN 1 WHEN 'remove' THEN -1 ELSE 0 END)
            OVER (ORDER BY w.ts, command_id))::BIGINT AS watchlist_size
FROM watch_commands w LEFT JOIN ({_CHANGES}) c USING (command_id)
"""

TICKS_OF_WATCHED_SYMBOLS = f"""
SELECT tick_id, symbol, ts, price FROM ({TICKS}) SEMI JOIN ({ACTIVE_WATCHLIST}) USING (symbol)
"""

SUBSCRIBED_TICKS = f"""
SELECT tick_id, symbol, ts, price, command_id FROM ({TICKS}) JOIN ({SUBSCRIPTIONS}) USING (symbol)
WHERE ts >= started_at AND (ended_at IS NULL OR ts < ended_at)
"""

POLL_COVERAGE = f"""
WITH ticks AS ({TICKS}),
clipped AS (
    SELECT command_id, symbol, greatest(started_at, (SELECT min(ts) FROM ticks)) AS from_ts,
           least(ended_at, (SELECT max(ts) FROM ticks)) AS to_ts
    FROM ({SUBSCRIPTIONS}) WHERE EXISTS (FROM ticks)),
marks AS (
    SELECT clipped.*, ts FROM clipped JOIN ticks USING (symbol) WHERE ts >= from_ts AND ts < to_ts
    UNION ALL
    SELECT *, unnest([from_ts, to_ts]) FROM clipped WHERE from_ts < to_ts)
SELECT command_id, symbol, from_ts, to_ts,
       (epoch_us(to_ts) - epoch_us(from_ts)) // 3000000 AS expected,
       count(*) - 2 AS received, max(silence) / 1e6 AS longest_silence
FROM (SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY command_id ORDER BY ts) AS silence
      FROM marks)
GROUP BY ALL
"""
