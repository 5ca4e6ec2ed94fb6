"""Rate aggregations per period: OHLC bars, closes and time-weighted averages."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotbook.conventions import MAX_RATE_AGE
from spotbook.days import DAY
from spotbook.functions.times import (
    timestamp_at,
    timestamp_literal,
    micros_between,
    shift_timestamp,
    utc_day,
)
from spotbook.operators.rates import filter_usable_rates
from spotbook.operators.series import with_neighbours


def rate_bars(rates: DataFrame, period: Column) -> DataFrame:
    """Return OHLC bars per symbol and ``period``, a named column derived from ``quoted_at``.

    ``opened_at`` and ``closed_at`` let ``merge_bars`` combine bars of the same period later.
    """
    return (
        filter_usable_rates(rates)
        .groupBy("symbol", period)
        .agg(
            F.min_by("rate", "quoted_at").alias("open_rate"),
            F.max("rate").alias("high_rate"),
            F.min("rate").alias("low_rate"),
            F.max_by("rate", "quoted_at").alias("close_rate"),
            F.count("*").alias("quote_count"),
            F.min("quoted_at").alias("opened_at"),
            F.max("quoted_at").alias("closed_at"),
        )
    )


def merge_bars(bars: DataFrame, *period_columns: str) -> DataFrame:
    """Merge partial bars built from disjoint sets of rates for the same symbol and period."""
    return bars.groupBy("symbol", *period_columns).agg(
        F.min_by("open_rate", "opened_at").alias("open_rate"),
        F.max("high_rate").alias("high_rate"),
        F.min("low_rate").alias("low_rate"),
        F.max_by("close_rate", "closed_at").alias("close_rate"),
        F.sum("quote_count").alias("quote_count"),
        F.min("opened_at").alias("opened_at"),
        F.max("closed_at").alias("closed_at"),
    )


def closes(rates: DataFrame, period: Column) -> DataFrame:
    """Return the last usable rate per symbol and ``period`` as ``close_rate``."""
    last_rate = F.max_by("rate", "quoted_at").alias("close_rate")
    return filter_usable_rates(rates).groupBy("symbol", period).agg(last_rate)


def daily_closes(rates: DataFrame) -> DataFrame:
    """Return one closing rate per symbol and UTC ``day``."""
    return closes(rates, utc_day("quoted_at").alias("day"))


def time_weighted_averages(
    rates: DataFrame, until: datetime, max_age: timedelta = MAX_RATE_AGE
) -> DataFrame:
    """Return each symbol's daily mean rate, weighted by how long each quote was valid.

    A quote is valid until the earliest of the next quote, its ``max_age`` expiry and ``until``.
    """
    series = with_neighbours(
        filter_usable_rates(rates, until),
        "symbol",
        stamp="quoted_at",
        values=[],
        sides=["next"],
    )
    ends_at = F.least(
        "next_quoted_at",
        shift_timestamp("quoted_at", max_age),
        timestamp_literal(until),
    )
    clipped_bounds = {
        "part_start": F.greatest("quoted_at", timestamp_at("day")),
        "part_end": F.least("ends_at", timestamp_at("day", DAY)),
    }
    return (
        series.withColumn("ends_at", ends_at)
        .withColumn(
            "day", F.explode(F.sequence(utc_day("quoted_at"), utc_day("ends_at")))
        )
        .withColumns(clipped_bounds)
        .withColumn("micros", micros_between("part_start", "part_end"))
        .groupBy("symbol", "day")
        .agg(
            F.expr("sum(micros) / 1e6 AS covered_seconds"),
            F.expr("try_divide(sum(rate * micros), sum(micros)) AS average_rate"),
        )
        .filter("covered_seconds > 0")
    )
