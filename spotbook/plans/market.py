"""Market analytics queries: volatility, correlation and rate consistency."""

from pyspark.sql import DataFrame, SparkSession

from spotbook.operators import currency_graph, market_checks, returns
from spotbook.plans.inputs import read_rates


def rolling_rate_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pair's annualised volatility over a rolling window of 20 daily returns."""
    return returns.compute_rolling_volatility(read_rates(spark, folder))


def ewma_rate_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pair's daily volatility from an EWMA of squared returns."""
    return returns.compute_ewma_volatility(read_rates(spark, folder))


def pair_return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation of daily returns between all currency pairs."""
    return returns.compute_return_correlations(read_rates(spark, folder))


def rate_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Flag spikes relative to both the previous and next rate, as they could skew a valuation."""
    return market_checks.detect_rate_spikes(read_rates(spark, folder))


def cross_rate_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each cross rate with the rate implied by its two USD legs as of the quote time."""
    return market_checks.compute_cross_rate_ratios(read_rates(spark, folder))


def usd_conversion_multi_hop(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each currency's daily USD rate via the shortest path through quoted pairs."""
    return currency_graph.chained_usd_rates(read_rates(spark, folder))


def fit_currency_values(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one USD value per currency to each day's direct, inverse and cross rates."""
    return currency_graph.fitted_usd_rates(read_rates(spark, folder))


def find_arbitrage_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find each hour's best arbitrage cycle starting from USD to expose inconsistent rates."""
    return currency_graph.best_round_trips(read_rates(spark, folder))
