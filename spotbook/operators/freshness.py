"""Rate freshness checks and gap detection."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotbook.conventions import MARKET_OPEN, MAX_RATE_AGE
from spotbook.functions import times
from spotbook.operators.profiles import build_quote_calendar
from spotbook.operators.rates import (
    latest_rates,
    get_rates_at_cutoffs,
    filter_usable_rates,
)


def rate_status(
    rate: str, quoted_at: str, as_of: str, max_age: timedelta | None
) -> Column:
    """Classify a rate as ``missing``, ``stale`` or ``fresh``; never stale without ``max_age``."""
    status = F.when(F.isnull(rate), "missing")
    if max_age is not None:
        status = status.when(times.duration_exceeds(quoted_at, as_of, max_age), "stale")
    return status.otherwise("fresh")


def rate_ages(
    rates: DataFrame, as_of: datetime, max_age: timedelta = MAX_RATE_AGE
) -> DataFrame:
    """Return the age of each symbol's latest rate, in wall-clock time and excluding weekends."""
    weekday_age = times.weekday_micros_between("quoted_at", "at")
    return (
        latest_rates(rates, as_of)
        .withColumn("at", times.timestamp_literal(as_of))
        .select(
            "symbol",
            "quoted_at",
            times.hours_between("quoted_at", "at").alias("hours_old"),
            (weekday_age / times.micros(times.HOUR)).alias("business_hours_old"),
            times.duration_exceeds("quoted_at", "at", max_age).alias("stale"),
            (weekday_age > times.micros(max_age)).alias("business_stale"),
        )
    )


def missing_business_days(
    profiles: DataFrame, rates: DataFrame, last_day: date
) -> DataFrame:
    """Return the days from ``build_quote_calendar`` on which a symbol has no usable rate."""
    quoted_days = filter_usable_rates(rates).select(
        "symbol", times.utc_day("quoted_at").alias("day")
    )
    return build_quote_calendar(profiles, last_day).join(
        quoted_days.distinct(), ["symbol", "day"], "anti"
    )


def daily_fixings(
    rates: DataFrame, last_day: date, max_age: timedelta = MAX_RATE_AGE
) -> DataFrame:
    """Return each symbol's rate at every weekday open, forward-filled and flagged when stale."""
    return (
        get_rates_at_cutoffs(rates, MARKET_OPEN, last_day)
        .withColumnRenamed("cutoff_at", "fixing_at")
        .withColumn("stale", times.duration_exceeds("quoted_at", "fixing_at", max_age))
    )


def quoted_spans(
    rates: DataFrame,
    max_age: timedelta = MAX_RATE_AGE,
    existing_spans: DataFrame | None = None,
) -> DataFrame:
    """Return the first and last usable quote times per symbol and time bucket.

    Any ``existing_spans`` are merged in. A bucket is ``max_age`` wide, so it cannot contain a gap
    longer than that.
    """
    spans = filter_usable_rates(rates).select(
        "symbol",
        times.time_bucket_start("quoted_at", max_age).alias("slice"),
        F.col("quoted_at").alias("first_at"),
        F.col("quoted_at").alias("last_at"),
    )
    return (
        (spans if existing_spans is None else spans.unionByName(existing_spans))
        .groupBy("symbol", "slice")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    )


def find_quote_gaps(
    spans: DataFrame, as_of: Column, max_age: timedelta = MAX_RATE_AGE
) -> DataFrame:
    """Return the periods up to ``as_of`` when the latest rate in ``quoted_spans`` was stale."""
    next_quote = F.lead("first_at").over(Window.partitionBy("symbol").orderBy("slice"))
    gap_end = F.coalesce("stale_until", as_of)
    return (
        spans.select(
            "symbol",
            F.col("last_at").alias("last_quoted_at"),
            times.shift_timestamp("last_at", max_age).alias("stale_from"),
            next_quote.alias("stale_until"),
        )
        .filter(gap_end > F.col("stale_from"))
        .withColumn("stale_hours", times.hours_between("stale_from", gap_end))
    )


def stale_periods(
    rates: DataFrame, as_of: datetime, max_age: timedelta = MAX_RATE_AGE
) -> DataFrame:
    """Return all periods up to ``as_of`` when a symbol's latest rate was too old for valuation."""
    return find_quote_gaps(
        quoted_spans(filter_usable_rates(rates, as_of), max_age),
        times.timestamp_literal(as_of),
        max_age,
    )
