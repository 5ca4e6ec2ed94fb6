"""UTC calendar arithmetic on microseconds since the epoch."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotbook.days import (
    DAY,
    EPOCH,
    HOUR,
    WEEKDAYS_PER_WEEK,
    as_utc,
    micros,
    merge_into_date_ranges,
)
from spotbook.functions import ColumnOrName

_EPOCH_NTZ_SQL = "TIMESTAMP_NTZ '1970-01-01'"
_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal; a naive datetime is assumed to be UTC."""
    return F.timestamp_micros(F.lit(micros(as_utc(dt) - EPOCH)))


def shift_timestamp(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Add ``offset`` to a timestamp, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(offset))


def time_bucket_start(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the start of the fixed-width time bucket that contains the timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, micros(width)))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / DAY.total_seconds())
    return F.date_from_unix_date(epoch_days.cast("int"))


def is_on_days(column: str, days: Iterable[date]) -> Column:
    """Match timestamps on the given UTC dates, using range predicates to allow data skipping."""

    def build_predicate(date_ranges: list[tuple[date, date]]) -> str:
        if (mid := len(date_ranges) // 2) > 0:
            return f"({build_predicate(date_ranges[:mid])} OR {build_predicate(date_ranges[mid:])})"
        [(first_day, last_day)] = date_ranges
        start = micros(first_day - EPOCH.date())
        end = micros(last_day - EPOCH.date() + DAY)
        return f"{column} >= timestamp_micros({start}) AND {column} < timestamp_micros({end})"

    date_ranges = merge_into_date_ranges(days)
    return F.expr(build_predicate(date_ranges) if date_ranges else "false")


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def cutoff_day(timestamp: ColumnOrName, time_of_day: timedelta) -> Column:
    """Return the date of the first daily cut-off at or after the timestamp."""
    return utc_day(
        shift_timestamp(timestamp, DAY - time_of_day - timedelta(microseconds=1))
    )


def timestamp_at(day: ColumnOrName, time_of_day: timedelta = timedelta()) -> Column:
    """Combine a date and a UTC time of day into a timestamp."""
    return F.timestamp_micros(F.unix_date(day) * micros(DAY) + micros(time_of_day))


def is_weekday(day: ColumnOrName) -> Column:
    """Check whether a date is a weekday (Monday to Friday)."""
    return F.weekday(day) < WEEKDAYS_PER_WEEK


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / micros(HOUR)


def duration_exceeds(
    start: ColumnOrName, end: ColumnOrName, limit: timedelta
) -> Column:
    """Check whether the time from ``start`` to ``end`` exceeds ``limit``, to the microsecond."""
    return micros_between(start, end) > micros(limit)


def weekday_micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, excluding Saturdays and Sundays."""
    week_micros = micros(7 * DAY)
    workweek_micros = micros(WEEKDAYS_PER_WEEK * DAY)

    def to_weekday_micros(timestamp: ColumnOrName) -> Column:
        since_epoch_monday = F.unix_micros(timestamp) + micros(EPOCH.weekday() * DAY)
        week_offset = F.pmod(since_epoch_monday, week_micros)
        whole_weeks = F.rint((since_epoch_monday - week_offset) / week_micros).cast(
            "bigint"
        )
        return whole_weeks * workweek_micros + F.least(
            week_offset, F.lit(workweek_micros)
        )

    return to_weekday_micros(end) - to_weekday_micros(start)


def weekday_count(first_day: ColumnOrName, last_day: ColumnOrName) -> Column:
    """Count the weekdays in an inclusive date range; zero or negative if there are none."""
    weekday_micros = weekday_micros_between(
        timestamp_at(first_day), timestamp_at(last_day, DAY)
    )
    return F.rint(weekday_micros / micros(DAY)).cast("int")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH_NTZ_SQL)
    )


def from_utc_ntz(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to a timestamp, even in the session time zone's DST gap."""
    since_epoch = F.to_timestamp_ntz(timestamp_ntz) - F.expr(_EPOCH_NTZ_SQL)
    return F.timestamp_seconds(since_epoch.cast("decimal(18,6)"))


def format_utc(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as UTC ``yyyy-MM-dd HH:mm:ss[.ffffff]``; the inverse of ``parse_utc``."""
    return to_utc_ntz(timestamp).cast("string")


def format_utc_digits(timestamp: ColumnOrName, length: int = 20) -> Column:
    """Format a timestamp as the first ``length`` digits of ``yyyyMMddHHmmssSSSSSS`` in UTC."""
    return F.rpad(F.translate(format_utc(timestamp), "-: .", ""), length, "0")


def parse_utc(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]`` as UTC; other formats and invalid times yield null."""
    return F.when(
        F.rlike(text, F.lit(_UTC_TIMESTAMP_PATTERN)),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )
