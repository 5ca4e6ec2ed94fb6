"""Feed profiles: their configured currency pairs and base-rate documents."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.conventions import MARKET_OPEN
from spotbook.functions.documents import (
    parse_finite_number,
    parse_json_object,
    with_columns_no_pushdown,
)
from spotbook.functions.times import timestamp_at, utc_day
from spotbook.operators.series import explode_weekdays

DOCUMENT_FIELDS = "symbols array<string>, base_rates map<string,variant>"
DEFAULT_BASE_RATE = 1.0


def _parse_documents(profiles: DataFrame) -> DataFrame:
    profiles_with_json = profiles.filter("base_rates_json IS NOT NULL")
    return with_columns_no_pushdown(
        profiles_with_json,
        document=parse_json_object("base_rates_json", DOCUMENT_FIELDS),
    )


def find_malformed_documents(profiles: DataFrame) -> DataFrame:
    """Return profiles whose base-rate document is non-null but not a valid JSON object."""
    return (
        _parse_documents(profiles)
        .filter("document IS NULL")
        .select("profile_name", "base_rates_json")
    )


def get_base_rates_by_profile(profiles: DataFrame) -> DataFrame:
    """Return the base rate per profile and symbol, using ``tickers`` if ``symbols`` is missing."""
    return (
        _parse_documents(profiles)
        .filter("document IS NOT NULL")
        .withColumn("symbol", F.expr("explode(coalesce(document.symbols, tickers))"))
        .filter("symbol IS NOT NULL")
        .withColumn(
            "stated",
            parse_finite_number(F.to_json(F.expr("document.base_rates[symbol]"))),
        )
        .groupBy("profile_name", "symbol")
        .agg(
            F.expr(f"coalesce(max(stated), {DEFAULT_BASE_RATE}D) AS base_rate"),
            F.expr("max(stated) IS NULL AS defaulted"),
        )
    )


def get_max_base_rates(profiles: DataFrame) -> DataFrame:
    """Return each symbol's maximum ``base_rate`` across documents, even if not in ``symbols``."""
    return (
        _parse_documents(profiles)
        .selectExpr("explode(document.base_rates) AS (symbol, stated)")
        .groupBy("symbol")
        .agg(F.max(parse_finite_number(F.to_json("stated"))).alias("base_rate"))
    )


def build_quote_calendar(profiles: DataFrame, last_day: date) -> DataFrame:
    """Return the expected quote time for each configured symbol and weekday through ``last_day``."""
    first_days = (
        profiles.selectExpr("explode(tickers) AS symbol", "since")
        .filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(utc_day(F.min("since")).alias("first_day"))
    )
    return explode_weekdays(first_days, F.col("first_day"), F.lit(last_day)).select(
        "symbol", "day", timestamp_at("day", MARKET_OPEN).alias("expected_at")
    )
