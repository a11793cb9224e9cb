"""DuckDB reference queries for the bar history jobs."""

from tickloom.plans.common_sql import BARS, json_or_null, number_at
from tickloom.plans.watchlist_sql import ACTIVE_WATCHLIST

_RESPONSES = f"""
SELECT *, coalesce(json_type({json_or_null("body")}) = 'ARRAY', false) AS usable,
       CASE WHEN length(request_date::VARCHAR) = 8
            THEN try_strptime(request_date::VARCHAR, '%Y%m%d')::DATE END AS trade_date
FROM bar_responses WHERE symbol <> ''
"""

BAR_HISTORY = f"""
WITH days AS (
    SELECT symbol, trade_date, json_extract(arg_max(body, (fetched_at, response_id)), '$[*]') AS bars
    FROM ({_RESPONSES}) WHERE usable AND trade_date IS NOT NULL GROUP BY symbol, trade_date),
elements AS (
    SELECT symbol, trade_date, (generate_subscripts(bars, 1) - 1)::INT AS bar_index, unnest(bars) AS bar
    FROM days)
SELECT symbol, trade_date, bar_index, {number_at("bar", "$.average")} AS average,
       row_number() OVER (PARTITION BY symbol ORDER BY trade_date, bar_index) AS bar_no
FROM elements WHERE average > 0
"""

BARS_IN_RANGE = f"""
SELECT * EXCLUDE (bar_no) FROM ({BAR_HISTORY}) WHERE trade_date BETWEEN '2019-04-01' AND '2019-04-30'
"""

WATCHED_BARS_IN_RANGE = (
    f"SELECT * FROM ({BARS_IN_RANGE}) SEMI JOIN ({ACTIVE_WATCHLIST}) USING (symbol)"
)

MERGED_DAYS = f"""
WITH old_bars AS ({BARS}), new_bars AS ({BAR_HISTORY}),
merged AS (
    SELECT symbol, trade_date, average, 'kept' AS outcome
    FROM old_bars ANTI JOIN new_bars USING (symbol, trade_date)
    UNION ALL
    SELECT symbol, trade_date, average, 'inserted'
    FROM new_bars ANTI JOIN old_bars USING (symbol, trade_date)
    UNION ALL
    SELECT symbol, trade_date, average, 'replaced'
    FROM new_bars SEMI JOIN old_bars USING (symbol, trade_date))
SELECT symbol, trade_date, outcome, count(*) AS bars, avg(average) AS mean_price,
       min(average) AS low_price, max(average) AS high_price
FROM merged GROUP BY ALL
"""

DAYS_TO_REFETCH = f"""
WITH responses AS ({_RESPONSES}),
calendar AS (
    SELECT symbol, DATE '2019-04-01' + unnest(range(30))::INT AS trade_date
    FROM (SELECT DISTINCT symbol FROM responses))
SELECT symbol, trade_date, count(response_id) AS attempts, max(fetched_at) AS last_attempt_at
FROM calendar LEFT JOIN responses USING (symbol, trade_date)
GROUP BY ALL HAVING count(*) FILTER (usable) = 0
"""
