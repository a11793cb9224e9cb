"""DuckDB reference queries for the ingest jobs."""

from tickloom.defaults import RETENTION_CUTOFF
from tickloom.plans.common_sql import (
    TICKS,
    json_or_null,
    number_at,
    string_at,
    filter_watched_as_of,
)

_CHECKED_RECORDS = f"""
SELECT *, {string_at("doc", "$[0].StockSymbol")} AS symbol,
       {number_at("doc", "$[0].LastTradePrice", quoted_too=True)} AS price,
       CASE WHEN json_type(doc, '$[0]') IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN coalesce(symbol, '') = '' THEN 'missing_symbol'
            WHEN price IS NULL THEN 'bad_price' END AS reason
FROM (SELECT DISTINCT *, {json_or_null("payload")} AS doc FROM tick_records)
"""

_TICK_PAYLOAD = """
'[{"StockSymbol":' || to_json(symbol) || ',"LastTradePrice":' || trunc(price)::HUGEINT
|| ',"LastTradeDateTime":"' || strftime(ts, '%Y-%m-%dT%H:%MZ') || '"}]'
"""

_ALL_TOPICS = """
SELECT 'ticks' AS topic, * FROM tick_records
UNION ALL BY NAME
SELECT * FROM result_records WHERE topic <> 'ticks'
"""

DECODED_TICKS = f"""
SELECT partition_no, msg_offset, symbol, ts, price FROM ({_CHECKED_RECORDS}) WHERE reason IS NULL
"""

REJECTED_RECORDS = f"""
SELECT partition_no, msg_offset, ts, payload, reason FROM ({_CHECKED_RECORDS})
WHERE reason IS NOT NULL
"""

QUOTE_STATUSES = f"""
WITH checked AS (
    SELECT *, {number_at("doc", "$.quote.latestPrice")} AS quoted,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN coalesce(symbol, '') = '' THEN 'missing_symbol'
                WHEN quoted IS NULL THEN 'bad_price' ELSE 'ok' END AS status
    FROM (SELECT DISTINCT *, {json_or_null("body")} AS doc FROM quote_responses))
SELECT fetch_id, symbol, ts, CASE WHEN status = 'ok' THEN quoted END AS price, status FROM checked
"""

WATCHED_QUOTES = filter_watched_as_of(
    f"SELECT * FROM ({QUOTE_STATUSES}) WHERE status = 'ok'"
)

PRODUCED_MESSAGES = (
    f"SELECT fetch_id, symbol, ts, {_TICK_PAYLOAD} AS payload FROM ({WATCHED_QUOTES})"
)

REPLAYED_MESSAGES = (
    f"SELECT tick_id, symbol, ts, {_TICK_PAYLOAD} AS payload FROM ({TICKS})"
)

ARCHIVE_SUMMARY = f"""
SELECT symbol, ts::DATE AS trade_date, count(*) AS n, count(msg_offset) AS loaded,
       min(ts) AS first_ts, max(ts) AS last_ts, min(price) AS low_price, max(price) AS high_price
FROM (({TICKS}) UNION ALL BY NAME ({DECODED_TICKS})) GROUP BY ALL
"""

RELAYED_ENVELOPES = f"""
SELECT DISTINCT topic, partition_no, msg_offset, ts,
       json_object('topic', topic, 'value', payload)::VARCHAR AS envelope
FROM ({_ALL_TOPICS}) WHERE topic IN ('ticks', 'stats', 'signals')
"""

OFFSET_AUDIT = f"""
WITH distinct_records AS (
    SELECT topic, partition_no, msg_offset, ts, count(*) AS copies FROM ({_ALL_TOPICS}) GROUP BY ALL)
SELECT topic, partition_no, count(*) AS records, (sum(copies) - records)::BIGINT AS repeats,
       min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset,
       next_offset - first_offset - records AS lost, count(*) FILTER (ts < latest) AS out_of_order
FROM (SELECT *, max(ts) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) AS latest
      FROM distinct_records)
GROUP BY topic, partition_no
"""

QUOTE_OUTAGES = f"""
WITH polls AS (
    SELECT *, count(*) FILTER (status = 'ok') OVER w AS successes, lead(ts) OVER w AS next_ts
    FROM ({QUOTE_STATUSES}) WHERE symbol <> ''
    WINDOW w AS (PARTITION BY symbol ORDER BY ts, fetch_id))
SELECT first(fetch_id ORDER BY ts, fetch_id) AS first_fetch_id, symbol, min(ts) AS started_at,
       max(ts) AS last_failed_at, count(*) AS failures,
       last(next_ts ORDER BY ts, fetch_id) AS recovered_at
FROM polls WHERE status <> 'ok' GROUP BY symbol, successes
"""

RETAINED_MINUTES = f"""
SELECT symbol, date_trunc('minute', ts) AS minute_start,
       CASE WHEN minute_start < DATE '{RETENTION_CUTOFF}' THEN 'summary' ELSE 'ticks' END AS tier,
       CASE WHEN tier = 'summary' THEN 1 ELSE count(*) END AS stored_rows, count(*) AS n,
       avg(price) AS average, var_pop(price) AS variance, min(price) AS low_price, max(price) AS high_price
FROM ({TICKS}) GROUP BY symbol, minute_start
"""
