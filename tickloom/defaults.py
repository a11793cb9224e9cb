"""Default intervals, window sizes and date ranges that determine the service's results."""

# Polling interval for each watched symbol.
POLL_SECONDS = 3

# Tumbling window duration for the published mean and variance.
STATS_SECONDS = 5

# Sliding window duration and slide interval for published signals.
WINDOW_SECONDS = 30
SLIDE_SECONDS = 10

# Feature lookback window and label horizon of a training example, both in bars.
FRAME_ROWS = 30
HORIZON = 10

# Length (in calendar days) and end date of the bar history used for training.
HISTORY_DAYS = 30
HISTORY_END = "2019-04-30"

# Maximum number of points per chart series.
CHART_POINTS = 100

# Allowed lateness for ticks in a live stream.
LATENESS_SECONDS = 10

# The archive retains individual ticks from this date on, and per-minute aggregates before it.
RETENTION_CUTOFF = "2019-05-01"
