"""Default timestamps and dates for query parameters."""

from datetime import UTC, date, datetime

# The export timestamp, the preceding Monday morning, and the start of that month.
AS_OF = datetime(2025, 3, 14, 12, tzinfo=UTC)
MONDAY_MORNING = datetime(2025, 3, 10, 8, tzinfo=UTC)
MONTH_START = datetime(2025, 3, 1, tzinfo=UTC)

TODAY = AS_OF.date()
FIRST_DAY = date(2024, 9, 2)
LAST_FULL_DAY = date(2025, 3, 13)
HOLDOUT_START = date(2025, 2, 1)
