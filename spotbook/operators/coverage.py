"""Rate coverage of held positions, outage impact on investors, and implied rates for gaps."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotbook.conventions import MAX_RATE_AGE, USD
from spotbook.functions.pairs import base_currency, is_pair, quote_currency
from spotbook.functions.times import hours_between, timestamp_literal
from spotbook.operators.freshness import rate_status
from spotbook.operators.pricing import (
    VALUATION_KEY,
    get_latest_rates,
    in_usd,
    filter_known_investors,
    with_usd_leg,
)
from spotbook.operators.rates import latest_rates


def held_symbol_status(
    spot: DataFrame,
    rates: DataFrame,
    as_of: datetime,
    max_age: timedelta = MAX_RATE_AGE,
) -> DataFrame:
    """Return the latest rate, age and status of every held symbol."""
    return (
        spot.groupBy("symbol")
        .agg(F.count("*").alias("position_count"), timestamp_literal(as_of).alias("at"))
        .join(latest_rates(rates, as_of), "symbol", "left")
        .select(
            "symbol",
            "position_count",
            "rate",
            "quoted_at",
            hours_between("quoted_at", "at").alias("hours_old"),
            rate_status("rate", "quoted_at", "at", max_age).alias("status"),
        )
    )


def conversion_table(
    spot: DataFrame,
    rates: DataFrame,
    as_of: datetime,
    max_age: timedelta = MAX_RATE_AGE,
) -> DataFrame:
    """Return the USD rate, source pair and status for USD and every held quote currency."""
    usd = spot.sparkSession.sql(f"SELECT '{USD}' AS currency")
    currencies = spot.selectExpr("quote_currency AS currency").union(usd).distinct()
    source_symbol = f"if(leg_inverted, '{USD}/' || currency, currency || '/{USD}')"
    return (
        with_usd_leg(
            currencies, get_latest_rates(rates, as_of), "currency", spread_by="currency"
        )
        .withColumn("at", timestamp_literal(as_of))
        .select(
            "currency",
            F.expr(
                f"if(leg_quoted_at IS NULL, NULL, {source_symbol}) AS source_symbol"
            ),
            in_usd("1", "leg_market_rate").alias("usd_rate"),
            F.col("leg_quoted_at").alias("quoted_at"),
            rate_status("leg_rate", "leg_quoted_at", "at", max_age).alias("status"),
        )
    )


def outage_impact(lines: DataFrame, investors: DataFrame) -> DataFrame:
    """Count the positions and investors blocked by each missing or stale feed.

    ``only_obstacle_count`` is the number of investors blocked by that feed alone. A feed is a
    symbol, either held or used for conversion. A currency with no USD leg is reported as ``C/USD``,
    except for positions in ``USD/C``, where that pair would supply both the price and the leg.
    """
    inverse_symbol = f"'{USD}/' || quote_currency"
    direct_symbol = f"quote_currency || '/{USD}'"
    leg_symbol = f"if(coalesce(leg_inverted, symbol = {inverse_symbol}), {inverse_symbol}, {direct_symbol})"
    required_feeds = f"""inline(array_distinct(array(
        struct(symbol, rate_status AS status, quoted_at),
        struct({leg_symbol} AS symbol, leg_status AS status, leg_quoted_at AS quoted_at))))"""
    age = hours_between("quoted_at", "valuation_date").alias("hours_old")
    blocked = (
        lines.filter("NOT priced")
        .selectExpr(*VALUATION_KEY, required_feeds)
        .filter("status <> 'fresh'")
        .groupBy("investor_id", "symbol", "status", age)
        .agg(F.count("*").alias("position_count"))
    )
    return (
        filter_known_investors(blocked, investors)
        .withColumn("obstacles", F.count("*").over(Window.partitionBy("investor_id")))
        .groupBy("symbol", "status", "hours_old")
        .agg(
            F.sum("position_count").alias("position_count"),
            F.count("*").alias("investor_count"),
            F.expr("count_if(obstacles = 1) AS only_obstacle_count"),
        )
    )


def implied_rates(
    spot: DataFrame,
    rates: DataFrame,
    as_of: datetime,
    max_age: timedelta = MAX_RATE_AGE,
) -> DataFrame:
    """Return held symbols with no fresh rate, adding ``implied_rate`` if both legs are fresh."""
    rate_snapshot = get_latest_rates(rates, as_of)
    uncovered = held_symbol_status(spot, rate_snapshot.rows, as_of, max_age).filter(
        "status <> 'fresh'"
    )
    codes = F.posexplode(F.array(base_currency("symbol"), quote_currency("symbol")))
    sides = uncovered.select(
        "*", timestamp_literal(as_of).alias("at"), codes.alias("side", "code")
    )
    is_fresh = rate_status("leg_rate", "leg_quoted_at", "at", max_age) == "fresh"
    cross_rate = (
        "max(price) FILTER (WHERE side = 0) / max(price) FILTER (WHERE side = 1)"
    )
    return (
        with_usd_leg(sides, rate_snapshot, "code", spread_by="symbol")
        .withColumn(
            "price",
            F.when(is_fresh & is_pair("symbol"), in_usd("1", "leg_market_rate")),
        )
        .groupBy("symbol", "status", "position_count", F.col("rate").alias("last_rate"))
        .agg(F.expr(f"{cross_rate} AS implied_rate"))
    )
