"""Queries on the rates table: currency pairs, rate freshness and daily aggregates."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spotbook.functions.times import utc_day
from spotbook.operators import bars, freshness, rates
from spotbook.plans.defaults import AS_OF, MONDAY_MORNING, TODAY
from spotbook.plans.inputs import read, read_rates
from spotbook.sources.tables import FEED_PROFILES, RATES


def supported_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """List the pairs that have rates, split into base and quote currency."""
    return rates.get_quoted_pairs(read_rates(spark, folder))


def last_processed_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's high-water mark in the timestamp format used in file names."""
    return rates.get_high_water_marks(read_rates(spark, folder))


def recent_rates_per_pair(
    spark: SparkSession, folder: str, count: int = 3
) -> DataFrame:
    """Return the ``count`` most recent rates for each pair."""
    return rates.get_recent_rates(read_rates(spark, folder), count)


def business_hours_rate_age(
    spark: SparkSession, folder: str, at: datetime = MONDAY_MORNING
) -> DataFrame:
    """Compute the age of each pair's latest rate, including and excluding weekends."""
    return freshness.rate_ages(read_rates(spark, folder), at)


def business_day_rate_gaps(
    spark: SparkSession, folder: str, through: date = TODAY
) -> DataFrame:
    """Find the business days on which a configured pair has no rate."""
    return freshness.missing_business_days(
        *read(spark, folder, FEED_PROFILES, RATES), through
    )


def daily_rate_fixings(
    spark: SparkSession, folder: str, through: date = TODAY
) -> DataFrame:
    """Build a series of 09:00 fixings per pair, forward-filling gaps with the last known rate."""
    return freshness.daily_fixings(read_rates(spark, folder), through)


def stale_rate_periods(
    spark: SparkSession, folder: str, at: datetime = AS_OF
) -> DataFrame:
    """Find all historical periods in which a pair's latest rate was too stale for valuation."""
    return freshness.stale_periods(read_rates(spark, folder), at)


def daily_rate_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate rates into daily OHLC bars per pair."""
    daily_bars = bars.rate_bars(
        read_rates(spark, folder), utc_day("quoted_at").alias("day")
    )
    return daily_bars.drop("opened_at", "closed_at")


def time_weighted_rates(
    spark: SparkSession, folder: str, until: datetime = AS_OF
) -> DataFrame:
    """Compute each pair's daily average rate, weighted by how long each quote was in effect."""
    return bars.time_weighted_averages(read_rates(spark, folder), until)
