"""Queries for USD portfolio valuations and the rates they depend on."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spotbook.conventions import MAX_RATE_AGE
from spotbook.days import extend_over_weekends
from spotbook.functions.money import percent
from spotbook.jobs import valuation as jobs
from spotbook.jobs.reporting import write_answers
from spotbook.operators import coverage, history, pricing
from spotbook.operators.requests import valuation_key_conflicts
from spotbook.plans.defaults import AS_OF, FIRST_DAY, LAST_FULL_DAY, MONDAY_MORNING
from spotbook.plans.inputs import (
    read_current_lines,
    get_exported_landing,
    read,
    read_rates,
    read_spot,
    working_copy,
)
from spotbook.sources import tables
from spotbook.sources.landing import Landing
from spotbook.sources.scratch import make_scratch_path
from spotbook.sources.tables import (
    HISTORY_TABLES,
    INVESTORS,
    VALUATION_HEADERS,
    VALUATION_LINES,
)
from spotbook.sources.warehouse import Snapshot

_PRICING_TABLES = (tables.RATES, *tables.PORTFOLIO_TABLES)


def value_portfolios(
    spark: SparkSession,
    folder: str,
    at: datetime = AS_OF,
    max_age: timedelta = MAX_RATE_AGE,
) -> DataFrame:
    """Value every portfolio that has fresh rates, save the results and return the stored totals."""
    warehouse = working_copy(spark, folder, *_PRICING_TABLES)
    jobs.value_portfolios(warehouse, at, max_age)
    snapshot = warehouse.snapshot()
    investor_names = snapshot.read(INVESTORS).selectExpr(
        "id AS investor_id", "full_name"
    )
    return investor_names.join(
        _read_stored_totals(snapshot, at), "investor_id"
    ).withColumn("pnl_percent", percent("total_pnl_usd", "total_value_usd"))


def value_portfolios_after_weekend(
    spark: SparkSession, folder: str, at: datetime = MONDAY_MORNING
) -> DataFrame:
    """Value portfolios with weekends excluded from rate age, so Friday's rates remain valid."""
    return value_portfolios(spark, folder, at, extend_over_weekends(MAX_RATE_AGE, at))


def ingest_and_value_portfolios(
    spark: SparkSession,
    folder: str,
    at: datetime = AS_OF,
    landing: Landing | None = None,
) -> DataFrame:
    """Ingest landed quotes, value all portfolios using the updated rates and return the totals."""
    warehouse = working_copy(spark, folder, *_PRICING_TABLES)
    jobs.ingest_and_value(warehouse, landing or get_exported_landing(spark, folder), at)
    return _read_stored_totals(warehouse.snapshot(), at).drop("valuation_date")


def value_positions(
    spark: SparkSession,
    folder: str,
    at: datetime = AS_OF,
    max_age: timedelta = MAX_RATE_AGE,
) -> DataFrame:
    """Return the rate, USD market value and P&L of each position in a fully priced portfolio."""
    lines = read_current_lines(spark, folder, at, max_age)
    return pricing.get_valued_lines(lines, *read(spark, folder, INVESTORS)).select(
        "position_id",
        "investor_id",
        "symbol",
        "current_rate",
        "market_value_usd",
        "unrealized_pnl_usd",
        percent("unrealized_pnl_usd", "market_value_usd").alias("pnl_percent"),
    )


def value_requested_portfolios(
    spark: SparkSession, folder: str, max_age: timedelta = MAX_RATE_AGE
) -> DataFrame:
    """Value each named investor's portfolio as of the request time, or report why it failed."""
    warehouse = working_copy(spark, folder, *_PRICING_TABLES)
    jobs.value_on_request(
        warehouse, *read(spark, folder, tables.INVESTOR_REQUESTS), max_age
    )
    return warehouse.read(tables.VALUATION_ANSWERS).drop("valuation_date")


def answer_named_investors(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    at: datetime = AS_OF,
    path: str | None = None,
) -> DataFrame:
    """Write and return each named investor's position lines and totals, or the blocking rates."""
    if name is None:
        requests = read(spark, folder, tables.INVESTOR_REQUESTS)[0].filter(
            "command = 'VALUE'"
        )
    else:
        requests = spark.sql("SELECT ? AS investor_name", [name])
    responses, _ = jobs.answer_valuation_requests(
        working_copy(spark, folder, *_PRICING_TABLES), requests, at
    )
    write_answers(responses, path or make_scratch_path(spark, "answers"))
    return responses.drop("line")


def save_valuation_history(
    spark: SparkSession, folder: str, at: datetime = AS_OF
) -> DataFrame:
    """Append a valuation run to the history and return all valuations with their row counts."""
    warehouse = working_copy(spark, folder, *tables.BOOK_TABLES)
    jobs.value_portfolios(warehouse, at)
    snapshot = warehouse.snapshot()
    inserted = snapshot.read_written(VALUATION_HEADERS).selectExpr(
        "id AS valuation_id", "true AS is_new"
    )
    row_counts = history.valuation_sizes(*map(snapshot.read, HISTORY_TABLES))
    return row_counts.join(inserted, "valuation_id", "left").selectExpr(
        *row_counts.columns, "is_new IS NOT NULL AS is_new"
    )


def backfill_daily_valuations(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_FULL_DAY,
) -> DataFrame:
    """Backfill every investor's closing valuation for each weekday in a date range."""
    warehouse = working_copy(spark, folder, *_PRICING_TABLES)
    jobs.backfill_valuations(warehouse, first_day, last_day)
    return warehouse.read(tables.DAILY_VALUATIONS).drop("day")


def held_symbol_rate_status(
    spark: SparkSession, folder: str, at: datetime = AS_OF
) -> DataFrame:
    """Return each held pair's latest rate, its age and its status (fresh, stale or missing)."""
    return coverage.held_symbol_status(
        read_spot(spark, folder), read_rates(spark, folder), at
    )


def usd_conversion_rates(
    spark: SparkSession, folder: str, at: datetime = AS_OF
) -> DataFrame:
    """Return the USD conversion rate and freshness status for each held quote currency."""
    return coverage.conversion_table(
        read_spot(spark, folder), read_rates(spark, folder), at
    )


def valuation_refusals(
    spark: SparkSession, folder: str, at: datetime = AS_OF
) -> DataFrame:
    """List every missing or stale rate that blocks an investor's portfolio valuation."""
    lines = read_current_lines(spark, folder, at)
    return pricing.find_blocking_rates(lines, *read(spark, folder, INVESTORS)).drop(
        "valuation_date"
    )


def rate_outage_impact(
    spark: SparkSession, folder: str, at: datetime = AS_OF
) -> DataFrame:
    """Count the investors blocked by each missing or stale feed, to help prioritise fixes."""
    return coverage.outage_impact(
        read_current_lines(spark, folder, at), *read(spark, folder, INVESTORS)
    )


def implied_rates_for_blocked_pairs(
    spark: SparkSession, folder: str, at: datetime = AS_OF
) -> DataFrame:
    """Derive implied cross rates from fresh USD legs for held pairs with missing or stale rates."""
    return coverage.implied_rates(
        read_spot(spark, folder), read_rates(spark, folder), at
    )


def check_valuation_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find valuation requests that would violate the (investor_id, valuation_date) unique key."""
    inputs = read(spark, folder, tables.INVESTOR_REQUESTS, INVESTORS, VALUATION_HEADERS)
    return valuation_key_conflicts(*inputs)


def _read_stored_totals(after: Snapshot, at: datetime) -> DataFrame:
    return history.totals_at(
        after.read(VALUATION_HEADERS), after.read(VALUATION_LINES), at
    )
