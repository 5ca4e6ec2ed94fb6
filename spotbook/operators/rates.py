"""Rates table lookups: quoted pairs, latest rates and as-of rates."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotbook.functions.pairs import base_currency, quote_currency, symbol_key
from spotbook.functions.times import (
    cutoff_day,
    timestamp_at,
    timestamp_literal,
    format_utc_digits,
)
from spotbook.operators.checkpoints import checkpoint
from spotbook.operators.joins import skew_safe_lookup_join
from spotbook.operators.series import as_of_join, explode_weekdays

# Rates usable for pricing: positive and within decimal(20,8), which also excludes null and NaN.
USABLE_RATE = "rate >= 1e-8 AND rate < 1e12"

_HIGH_WATER_MARK_DIGITS = len("yyyyMMddHHmmssSSS")


def filter_usable_rates(rates: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Keep the rates usable for pricing, optionally only those quoted at or before ``as_of``."""
    usable_rates = rates.filter(USABLE_RATE)
    return (
        usable_rates.filter(F.col("quoted_at") <= timestamp_literal(as_of))
        if as_of
        else usable_rates
    )


def latest_rates(rates: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each symbol's latest usable rate in one scan, shuffling one row per symbol and task."""
    return (
        filter_usable_rates(rates, as_of)
        .groupBy("symbol")
        .agg(
            F.max("quoted_at").alias("quoted_at"),
            F.max_by("rate", "quoted_at").alias("rate"),
        )
    )


def get_rates_as_of(
    requests: DataFrame, rates: DataFrame, as_of_col: str, sparse: bool = False
) -> DataFrame:
    """Return the latest usable rate per ``symbol`` and ``as_of_col``, dropping unmatched keys."""
    lookup_keys = checkpoint(requests.select("symbol", as_of_col).distinct())
    usable_rates = filter_usable_rates(rates)
    as_of_rates = as_of_join(
        lookup_keys,
        usable_rates,
        "symbol",
        at=as_of_col,
        stamp="quoted_at",
        sparse=sparse,
    )
    return as_of_rates.filter("rate IS NOT NULL")


def with_market_rate(
    df: DataFrame, rates: DataFrame, as_of_col: str, *, spread_by: str
) -> DataFrame:
    """Add ``market_rate`` and ``quoted_at`` for each row's symbol at ``as_of_col``, or nulls.

    Each distinct symbol and timestamp is looked up once, regardless of how many rows share it.
    """
    market_rates = get_rates_as_of(df, rates, as_of_col).withColumnRenamed(
        "rate", "market_rate"
    )
    return skew_safe_lookup_join(
        df, market_rates, ["symbol", as_of_col], "left", spread_by=spread_by
    )


def get_rates_at_cutoffs(
    rates: DataFrame,
    time_of_day: timedelta,
    last_day: date,
    first_day: date | None = None,
) -> DataFrame:
    """Return each symbol's latest usable rate at ``cutoff_at``, a UTC time of day, per weekday.

    Rates are aggregated to one per symbol and day before being forward-filled.
    """
    next_from_day = F.lead("from_day").over(
        Window.partitionBy("symbol").orderBy("from_day")
    )
    effective_rates = (
        filter_usable_rates(
            rates, datetime.combine(last_day, datetime.min.time()) + time_of_day
        )
        .groupBy("symbol", cutoff_day("quoted_at", time_of_day).alias("from_day"))
        .agg(
            F.max("quoted_at").alias("quoted_at"),
            F.max_by("rate", "quoted_at").alias("rate"),
        )
        .withColumn("through_day", F.coalesce(next_from_day - 1, F.lit(last_day)))
    )
    start_day = F.greatest("from_day", F.lit(first_day))
    return explode_weekdays(effective_rates, start_day, F.col("through_day")).select(
        "symbol",
        timestamp_at("day", time_of_day).alias("cutoff_at"),
        "rate",
        "quoted_at",
    )


def get_quoted_pairs(rates: DataFrame) -> DataFrame:
    """Return each distinct symbol with its base currency, quote currency and row count."""
    return (
        rates.groupBy("symbol")
        .count()
        .select(
            "symbol",
            base_currency("symbol").alias("base_currency"),
            quote_currency("symbol").alias("quote_currency"),
            F.col("count").alias("rate_count"),
        )
    )


def get_high_water_marks(rates: DataFrame) -> DataFrame:
    """Return each symbol's latest timestamp, also in file name format at millisecond precision."""
    return rates.groupBy("symbol").agg(
        symbol_key("symbol").alias("symbol_key"),
        F.max("quoted_at").alias("last_quoted_at"),
        format_utc_digits(F.max("quoted_at"), _HIGH_WATER_MARK_DIGITS).alias(
            "last_processed"
        ),
    )


def get_recent_rates(rates: DataFrame, limit: int = 3) -> DataFrame:
    """Return the latest ``limit`` rows per symbol, including unusable rates.

    Each task keeps only its local top N rows per symbol before the shuffle.
    """
    recency_window = Window.partitionBy("symbol").orderBy(F.desc("quoted_at"))
    recency = F.row_number().over(recency_window).alias("recency")
    return rates.select("symbol", recency, "quoted_at", "rate").filter(
        F.col("recency") <= limit
    )
