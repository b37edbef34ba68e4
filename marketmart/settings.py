"""Date settings shared across the warehouse."""

from datetime import date

# Facts are stored only for this date range. With one fact per dimension member per day, the range
# (4,018 days) bounds the size of every per-member history and every daily table.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Default as-of date for named queries, fixed so that results are reproducible.
DEFAULT_AS_OF = date(2025, 3, 14)

# Default start date of the holdout test set for named ML queries.
DEFAULT_TEST_FROM = date(2025, 2, 1)
