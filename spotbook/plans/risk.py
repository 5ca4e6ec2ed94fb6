"""Exposure, risk and performance queries for the current book."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spotbook.days import as_utc
from spotbook.operators import risk
from spotbook.operators.growth import compute_money_weighted_growth
from spotbook.plans.defaults import AS_OF
from spotbook.plans.inputs import read_current_lines, read_rates, read_spot


def currency_exposure(
    spark: SparkSession, folder: str, at: datetime = AS_OF
) -> DataFrame:
    """Net both legs of all positions per investor and currency, with the USD equivalent."""
    return risk.compute_net_exposures(
        read_spot(spark, folder), read_rates(spark, folder), at
    )


def book_totals_rollup(
    spark: SparkSession, folder: str, at: datetime = AS_OF
) -> DataFrame:
    """Roll up the book's market value and P&L by pair, by base currency and overall."""
    return risk.compute_book_totals(read_current_lines(spark, folder, at))


def top_positions_by_pnl(
    spark: SparkSession, folder: str, at: datetime = AS_OF
) -> DataFrame:
    """Return each investor's top five positions by absolute unrealised P&L."""
    return risk.get_largest_movers(read_current_lines(spark, folder, at))


def stress_test_portfolios(
    spark: SparkSession, folder: str, at: datetime = AS_OF
) -> DataFrame:
    """Revalue every portfolio under a +/-10% shock to each of its non-USD currencies."""
    return risk.compute_stressed_totals(read_current_lines(spark, folder, at))


def historical_value_at_risk(
    spark: SparkSession, folder: str, at: datetime = AS_OF
) -> DataFrame:
    """Estimate one-day 95% VaR and expected shortfall per portfolio from the last 100 weekdays."""
    lines = read_current_lines(spark, folder, at)
    return risk.compute_value_at_risk(
        lines, read_rates(spark, folder), before=as_utc(at).date()
    )


def portfolio_money_weighted_return(
    spark: SparkSession, folder: str, at: datetime = AS_OF
) -> DataFrame:
    """Compute each investor's daily money-weighted return on long positions."""
    return compute_money_weighted_growth(read_current_lines(spark, folder, at))
