"""Queries that process rate feeds and write quotes to the landing zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spotbook.jobs import fetch
from spotbook.operators import responses
from spotbook.operators.checkpoints import checkpoint
from spotbook.operators.returns import build_compounded_series
from spotbook.plans.inputs import create_empty_landing, read, working_copy
from spotbook.sources.landing import Landing
from spotbook.sources.tables import BASE_RATES, FEED_PROFILES, FEED_RESPONSES, RATES


def land_feed_quotes(
    spark: SparkSession, folder: str, landing: Landing | None = None
) -> DataFrame:
    """Write one feed quote per pair and timestamp to the landing zone, then read them back."""
    landing = landing or create_empty_landing(spark)
    fetch.land_responses(
        working_copy(spark, folder), *read(spark, folder, FEED_RESPONSES), landing
    )
    return landing.bundled_quotes(spark).select(
        "symbol", "quoted_at", "rate", "file_name"
    )


def poll_feed_profiles(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] | None = None,
    landing: Landing | None = None,
) -> DataFrame:
    """Poll each profile's tickers at its interval; an hourly run stops at its first API notice."""
    feed_responses, profiles = read(spark, folder, FEED_RESPONSES, FEED_PROFILES)
    if names is not None:
        profiles = profiles.filter(profiles.profile_name.isin(list(names)))
    warehouse = working_copy(spark, folder)
    landing = landing or create_empty_landing(spark)
    return fetch.land_scheduled_calls(
        warehouse, feed_responses, profiles, landing
    ).drop("message")


def classify_feed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each rate API response into a rate or an error category."""
    return responses.classify_responses(*read(spark, folder, FEED_RESPONSES)).select(
        "response_id", "pair", "received_at", "status", "rate", "message"
    )


def feed_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count API calls and quotes per profile, pair and day, with the longest gap between quotes."""
    return responses.compute_daily_feed_health(*read(spark, folder, FEED_RESPONSES))


def profile_base_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each profile's base-rate JSON into symbols and starting rates."""
    warehouse = working_copy(spark, folder)
    fetch.load_base_rates(warehouse, *read(spark, folder, FEED_PROFILES))
    return warehouse.read(BASE_RATES)


def compound_daily_returns(
    spark: SparkSession, folder: str, landing: Landing | None = None
) -> DataFrame:
    """Compound each pair's clipped weekday returns from its base rate and land the series."""
    series = checkpoint(
        build_compounded_series(*read(spark, folder, RATES, FEED_PROFILES))
    )
    fetch.land_daily_series(series, landing or create_empty_landing(spark))
    return series
