"""UTC date and time helpers for job arguments, operating on plain Python values."""

import itertools
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Monday to Friday are numbered 0 to 4.
WEEKDAYS_PER_WEEK = 5


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC; a naive datetime is assumed to be UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def weekdays_between(first_day: date, last_day: date) -> list[date]:
    """Return the weekdays (Monday to Friday) in an inclusive date range."""
    days = (
        first_day + offset * DAY for offset in range((last_day - first_day).days + 1)
    )
    return [day for day in days if day.weekday() < WEEKDAYS_PER_WEEK]


def weekdays_before(day: date, count: int) -> list[date]:
    """Return the last ``count`` weekdays before ``day``, most recent first."""
    previous_days = (day - offset * DAY for offset in itertools.count(1))
    return list(
        itertools.islice(
            (d for d in previous_days if d.weekday() < WEEKDAYS_PER_WEEK), count
        )
    )


def extend_over_weekends(limit: timedelta, as_of: datetime) -> timedelta:
    """Return the longest lookback from ``as_of`` containing at most ``limit`` of weekday time."""
    start = end = as_utc(as_of)
    while True:
        midnight = start - ((start - EPOCH) % DAY or DAY)
        if midnight.weekday() < WEEKDAYS_PER_WEEK:
            if start - midnight > limit:
                return end - start + limit
            limit -= start - midnight
        start = midnight


def merge_into_date_ranges(
    days: Iterable[date], at_most: int = 64
) -> list[tuple[date, date]]:
    """Group dates into up to ``at_most`` inclusive ranges, merging the closest ranges if needed."""
    days = sorted(set(days))
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in itertools.pairwise(days)
        if next_day - prev_day > DAY
    ]
    largest_gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: at_most - 1])
    boundaries = [*days[:1], *itertools.chain.from_iterable(largest_gaps), *days[-1:]]
    return list(zip(boundaries[::2], boundaries[1::2]))
