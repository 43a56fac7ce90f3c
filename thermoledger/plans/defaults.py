"""Default reference timestamps and reporting period for the jobs."""

from datetime import UTC, date, datetime

# As-of timestamps for views of the topic and of the history table.
TOPIC_AS_OF = datetime(2024, 1, 30, 15, tzinfo=UTC)
HISTORY_AS_OF = datetime(2024, 1, 13, tzinfo=UTC)

SNAPSHOT_MOMENT = datetime(2024, 1, 5, 12, tzinfo=UTC)
ARCHIVE_CUTOFF = datetime(2024, 1, 8, tzinfo=UTC)
FORECAST_SPLIT = datetime(2024, 1, 10, tzinfo=UTC)

# Reporting period; both bounds are inclusive.
FIRST_DAY = date(2023, 12, 28)
LAST_DAY = date(2024, 1, 12)
FIRST_HOUR = datetime(2023, 12, 28, 0, tzinfo=UTC)
LAST_HOUR = datetime(2024, 1, 12, 23, tzinfo=UTC)
