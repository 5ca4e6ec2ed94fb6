"""Queries that run each streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from spotbook.plans.inputs import (
    create_empty_landing,
    get_exported_landing,
    working_copy,
)
from spotbook.sources import tables
from spotbook.sources.dataset import Dataset
from spotbook.sources.tables import FEED_RESPONSES, PORTFOLIO_TABLES, RATES
from spotbook.streaming import feeds, portfolios, quotes, rates


def stream_land_feed_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream feed quotes to the landing zone, counting successes and failures per pair."""
    warehouse = working_copy(spark, folder)
    responses = Dataset(spark, folder).watch(FEED_RESPONSES)
    feeds.start_landing(
        warehouse, responses, create_empty_landing(spark)
    ).awaitTermination()
    return warehouse.read(tables.FEED_STATUS).drop("last_response_id")


def stream_feed_error_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Group the rate service's throttling and HTTP errors into bursts as responses arrive."""
    warehouse = working_copy(spark, folder)
    responses = Dataset(spark, folder).watch(FEED_RESPONSES)
    feeds.start_error_bursts(warehouse, responses).awaitTermination()
    return warehouse.read(tables.FEED_ERROR_BURSTS)


def stream_ingest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Append new quotes to the rates table exactly once as their files arrive."""
    warehouse = working_copy(spark, folder, RATES)
    quotes.start_ingest(
        warehouse, get_exported_landing(spark, folder)
    ).awaitTermination()
    return warehouse.snapshot().read_written(RATES)


def stream_dedupe_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate on-time quotes against recent keys only, and quarantine late files."""
    warehouse = working_copy(spark, folder)
    quotes.start_dedupe(
        warehouse, get_exported_landing(spark, folder)
    ).awaitTermination()
    return warehouse.read(tables.TIMELY_QUOTES)


def stream_latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest rate for each pair, accounting for late-arriving rates."""
    warehouse = working_copy(spark, folder)
    rates.start_latest_rates(
        warehouse, Dataset(spark, folder).watch(RATES)
    ).awaitTermination()
    return warehouse.read(tables.LATEST_RATES)


def stream_hourly_rate_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly OHLC bars per pair, updating them when late rates arrive."""
    warehouse = working_copy(spark, folder)
    rates.start_hourly_bars(
        warehouse, Dataset(spark, folder).watch(RATES)
    ).awaitTermination()
    return warehouse.read(tables.HOURLY_BARS).drop("opened_at", "closed_at", "month")


def stream_stale_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert with the affected investor count when a held pair has no rate for 24 hours."""
    warehouse = working_copy(spark, folder, tables.POSITIONS, tables.FX_POSITIONS)
    rates.start_stale_rate_alerts(
        warehouse, Dataset(spark, folder).watch(RATES)
    ).awaitTermination()
    return warehouse.read(tables.STALE_RATE_ALERTS)


def stream_portfolio_values(spark: SparkSession, folder: str) -> DataFrame:
    """Mark all portfolios to market as new rates arrive."""
    warehouse = working_copy(spark, folder, *PORTFOLIO_TABLES)
    portfolios.start_marking(
        warehouse, Dataset(spark, folder).watch(RATES)
    ).awaitTermination()
    return warehouse.read(tables.PORTFOLIO_VALUES)


def stream_position_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and book new positions as they arrive, keeping each investor's holdings current."""
    warehouse = working_copy(spark, folder, *PORTFOLIO_TABLES)
    requests = Dataset(spark, folder).watch(tables.POSITION_REQUESTS)
    portfolios.start_position_intake(warehouse, requests).awaitTermination()
    return portfolios.read_current_holdings(warehouse)
