"""Shared SQL for the DuckDB reference queries that compute each job's result independently of Spark.

The queries are written for clarity, not for scale. They expect the input tables as views and a
UTC session time zone.
"""

TICKS = """
SELECT DISTINCT * FROM tick_history WHERE symbol <> '' AND isfinite(price)
"""

NUMBERED_TICKS = f"""
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) AS place FROM ({TICKS})
"""

COMMANDS = """
SELECT * FROM watch_commands WHERE symbol <> '' AND op IN ('add', 'remove')
"""

BARS = """
SELECT * FROM minute_bars WHERE symbol <> '' AND isfinite(average) AND average > 0
"""

MODELS = """
SELECT *, (SELECT coalesce(list(v ORDER BY vector_id), []) FROM support_vectors v
           WHERE v.model_id = m.model_id) AS terms
FROM svm_models m
"""

LATEST_MODEL = f"SELECT * FROM ({MODELS}) ORDER BY saved_at DESC, model_id DESC LIMIT 1"

MARGIN = """
intercept + coalesce(list_sum([
    v.weight * tanh(gamma * (x_mean * v.z_mean + x_variance * v.z_variance + x_trend * v.z_trend))
    FOR v IN terms]), 0)
"""

TREND = "CASE WHEN min(price) < max(price) THEN regr_slope(place, price) END"


def period_start(ts: str, seconds: int) -> str:
    """Return SQL for the start of the epoch-aligned period containing `ts`."""
    return f"time_bucket(INTERVAL {seconds} SECOND, {ts}, TIMESTAMPTZ '1970-01-01 00:00:00Z')"


def period_end(ts: str, seconds: int) -> str:
    """Return SQL for the exclusive end of the epoch-aligned period containing `ts`."""
    return f"({period_start(ts, seconds)} + INTERVAL {seconds} SECOND)"


def clock_label(epoch_seconds: str) -> str:
    """Return SQL that formats epoch seconds as HH:MM:SS."""
    return f"strftime(to_timestamp(floor({epoch_seconds})), '%H:%M:%S')"


def json_or_null(text: str) -> str:
    """Return SQL that evaluates to `text` if it is valid JSON, else null."""
    return f"CASE WHEN json_valid({text}) THEN {text} END"


def string_at(doc: str, path: str) -> str:
    """Return SQL for the JSON string at `path`, or null."""
    return f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN ({doc} ->> '{path}') END"


def number_at(doc: str, path: str, quoted_too: bool = False) -> str:
    """Return SQL for the finite JSON number at `path`, or null. `quoted_too` also accepts numeric strings."""
    text = f"({doc} ->> '{path}')"
    is_numeric = f"json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    if quoted_too:
        is_numeric = (
            rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
        )
    number = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {is_numeric} AND isfinite({number}) THEN {number} END"


def explode_sliding_windows(ticks_sql: str) -> str:
    """Return SQL that explodes each tick into three rows, one per sliding window end."""
    return f"""
    SELECT *, {period_start("ts", 10)} + to_seconds(unnest([10, 20, 30])) AS window_end
    FROM ({ticks_sql})
    """


def tumbling_windows(ticks_sql: str) -> str:
    """Return SQL for the mean and variance per symbol and 5-second tumbling window."""
    return f"""
    SELECT symbol, {period_end("ts", 5)} AS window_end,
           count(*) AS n, avg(price) AS average, var_pop(price) AS variance
    FROM ({ticks_sql}) GROUP BY ALL
    """


def sliding_windows(ticks_sql: str, order_by: str = "ts, tick_id") -> str:
    """Return SQL for the mean, variance and trend per symbol and sliding window."""
    return f"""
    SELECT symbol, window_end, count(*) AS n, avg(price) AS average, var_pop(price) AS variance,
           {TREND} AS trend
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol, window_end ORDER BY {order_by}) AS place
          FROM ({explode_sliding_windows(ticks_sql)}))
    GROUP BY ALL
    """


def with_features(stats_sql: str, mean: str = "average") -> str:
    """Return SQL that adds L2-normalised features to each row of statistics."""
    return f"""
    SELECT * EXCLUDE (norm), coalesce({mean} / norm, 0) AS x_mean,
           coalesce(variance / norm, 0) AS x_variance, coalesce(trend / norm, 0) AS x_trend
    FROM (SELECT *, nullif(sqrt({mean} ** 2 + variance ** 2 + coalesce(trend, 0) ** 2), 0) AS norm
          FROM ({stats_sql}))
    """


def with_predictions(features_sql: str, models_sql: str = LATEST_MODEL) -> str:
    """Return SQL that scores each row against each model, adding the margin and prediction."""
    return f"""
    SELECT * EXCLUDE (terms), {MARGIN} AS margin, (margin > 0)::INT AS prediction
    FROM (SELECT *, unnest((SELECT list(m) FROM ({models_sql}) m), max_depth := 2) FROM ({features_sql}))
    """


def filter_watched_as_of(source_sql: str) -> str:
    """Return SQL that keeps rows whose symbol's latest command as of their `ts` was an add."""
    return f"""
    SELECT * FROM ({source_sql}) r
    WHERE 'add' = (SELECT arg_max(op, (c.ts, command_id)) FROM ({COMMANDS}) c
                   WHERE c.symbol = r.symbol AND c.ts <= r.ts)
    """


def last_points(points_sql: str, *order_by: str) -> str:
    """Return SQL for the last 100 points of each series, numbered oldest first."""
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY symbol, metric ORDER BY {", ".join(order_by)}))::INT
              AS point_no
    FROM (SELECT * FROM ({points_sql}) QUALIFY row_number() OVER (
              PARTITION BY symbol, metric ORDER BY {" DESC, ".join(order_by)} DESC) <= 100)
    """
