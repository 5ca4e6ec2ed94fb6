"""Exposure, concentration and loss estimates for the current book.

Except for ``compute_net_exposures``, these metrics take the output of
``pricing.price_positions_at`` and skip unpriced lines. Each task applies a partial aggregation or
top-N limit before any shuffle by investor, so a very large portfolio never ends up in one task.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotbook.conventions import MAX_RATE_AGE, USD
from spotbook.days import weekdays_before
from spotbook.functions import money
from spotbook.functions.documents import typed_literal
from spotbook.functions.times import timestamp_literal
from spotbook.operators.freshness import rate_status
from spotbook.operators.joins import skew_safe_lookup_join, get_shuffle_partitions
from spotbook.operators.pricing import get_latest_rates, in_usd, with_usd_leg
from spotbook.operators.returns import compute_daily_returns


def compute_net_exposures(
    spot_positions: DataFrame,
    rates: DataFrame,
    as_of: datetime,
    max_age: timedelta = MAX_RATE_AGE,
) -> DataFrame:
    """Compute net exposure per investor and currency, including both legs of every position."""
    legs_sql = (
        "stack(2, base_currency, bought, quote_currency, -paid) AS (currency, amount)"
    )
    leg_amounts = {
        "bought": F.col("position_amount").cast(money.TOTAL_TYPE),
        "paid": money.convert_to_usd("position_amount", "entry_rate"),
    }
    exposures = (
        spot_positions.withColumns(leg_amounts)
        .selectExpr("investor_id", legs_sql)
        .groupBy("investor_id", "currency")
        .agg(F.count("*").alias("leg_count"), money.total("amount").alias("net_amount"))
    )
    is_fresh = rate_status("leg_rate", "leg_quoted_at", "at", max_age) == "fresh"
    return (
        with_usd_leg(
            exposures,
            get_latest_rates(rates, as_of),
            "currency",
            spread_by="investor_id",
        )
        .withColumn("at", timestamp_literal(as_of))
        .select(
            *exposures.columns, F.when(is_fresh, in_usd("net_amount")).alias("net_usd")
        )
    )


def compute_book_totals(lines: DataFrame) -> DataFrame:
    """Roll up value and P&L by pair, by base currency and overall. An empty book totals zero."""
    holdings = (
        lines.filter("priced")
        .groupBy("base_currency", "quote_currency", "investor_id")
        .agg(
            F.count("*").alias("positions"),
            F.sum("market_value_usd").alias("value"),
            F.sum("unrealized_pnl_usd").alias("pnl"),
        )
    )
    level_sql = "CASE grouping_id() WHEN 0 THEN 'pair' WHEN 1 THEN 'base' ELSE 'all' END AS level"
    totals = (
        holdings.unionByName(lines.sparkSession.sql("SELECT 0L AS positions"), True)
        .rollup("base_currency", "quote_currency")
        .agg(
            F.expr(level_sql),
            F.sum("positions").alias("position_count"),
            F.count_distinct("investor_id").alias("investor_count"),
            money.total("value").alias("total_value_usd"),
            money.total("pnl").alias("total_pnl_usd"),
        )
        .filter("position_count > 0 OR level = 'all'")
    )
    return totals.select("level", *(name for name in totals.columns if name != "level"))


def get_largest_movers(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each investor's ``top_n`` positions by absolute unrealised P&L."""
    sort_cols = [F.abs("unrealized_pnl_usd").desc(), "position_id"]
    rank = F.row_number().over(Window.partitionBy("investor_id").orderBy(*sort_cols))
    output_cols = ["position_id", "symbol", "market_value_usd", "unrealized_pnl_usd"]
    ranked = lines.filter("priced").select(
        "investor_id", rank.alias("place"), *output_cols
    )
    return ranked.filter(F.col("place") <= top_n)


def compute_stressed_totals(
    lines: DataFrame, shocks_percent: Sequence[int] = (-10, 10)
) -> DataFrame:
    """Compute portfolio value and P&L with one currency at a time shocked against all others.

    A shock scales the value of positions with that base currency and the cost of those with that
    quote currency. Each scenario is thus the portfolio total plus one term, with no repricing.
    """
    amounts = {
        "value": in_usd("double(position_amount) * double(current_rate)"),
        "cost": in_usd("double(position_amount) * double(entry_rate)"),
        "pnl": in_usd("double(position_amount) * double(current_rate - entry_rate)"),
    }
    legs_sql = """stack(2, base_currency, value, 0D, pnl, quote_currency, 0D, cost, 0D)
               AS (currency, value, cost, pnl)"""
    investor_window = Window.partitionBy("investor_id")
    return (
        lines.filter("priced")
        .withColumns(amounts)
        .selectExpr("investor_id", legs_sql)
        .groupBy("investor_id", "currency")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .withColumns(
            {
                f"all_{name}": F.sum(name).over(investor_window)
                for name in ("value", "pnl")
            }
        )
        .filter(f"currency <> '{USD}'")
        .withColumn("shock_percent", F.explode(F.lit(list(shocks_percent))))
        .selectExpr(
            "investor_id",
            "currency",
            "shock_percent",
            "all_value + shock_percent / 100 * value AS stressed_value_usd",
            "all_pnl + shock_percent / 100 * (value - cost) AS stressed_pnl_usd",
        )
    )


def build_scenario_returns(rates: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build a ``moves`` array per symbol: its simple return on each of ``days``, 0 if missing."""
    return_entry = F.struct("day", F.col("close_rate") / F.col("previous_close") - 1)
    scenario_days = typed_literal([str(day) for day in days], "array<date>")
    scenario_returns = F.transform(
        scenario_days, lambda day: F.coalesce(F.col("by_day")[day], F.lit(0.0))
    )
    return (
        compute_daily_returns(rates)
        .filter(F.col("day").between(min(days), max(days)))
        .groupBy("symbol")
        .agg(F.map_from_entries(F.collect_list(return_entry)).alias("by_day"))
        .select("symbol", scenario_returns.alias("moves"))
    )


def compute_value_at_risk(
    lines: DataFrame,
    rates: DataFrame,
    before: date,
    num_scenarios: int = 100,
    tail_size: int = 5,
) -> DataFrame:
    """Compute historical value at risk (VaR) and expected shortfall per investor.

    Over the ``num_scenarios`` weekdays preceding ``before``, VaR is the loss on the
    ``tail_size``-th worst day and expected shortfall is the mean loss on the ``tail_size`` worst.
    """
    value_usd = in_usd("double(position_amount) * market_rate", "leg_market_rate")
    holdings = (
        lines.filter("priced")
        .groupBy("investor_id", "symbol")
        .agg(F.sum(value_usd).alias("value"))
    )
    scenario_returns = build_scenario_returns(
        rates, weekdays_before(before, num_scenarios)
    )

    def add_holding_pnl(acc: Column, holding: Column) -> Column:
        return F.zip_with(
            acc,
            holding.moves,
            lambda total, daily_return: total + holding.value * daily_return,
        )

    holdings_with_returns = F.collect_list(
        F.when(F.isnotnull("moves"), F.struct("value", "moves"))
    )
    scenario_pnl = F.aggregate(
        holdings_with_returns,
        F.array_repeat(F.lit(0.0), num_scenarios),
        add_holding_pnl,
    )
    # Repartition the per-symbol holdings by investor before the return arrays widen the rows.
    holdings_by_investor = holdings.repartition(
        get_shuffle_partitions(lines), "investor_id"
    )
    return (
        skew_safe_lookup_join(
            holdings_by_investor,
            scenario_returns,
            "symbol",
            "left",
            spread_by="investor_id",
        )
        .groupBy("investor_id")
        .agg(F.slice(F.sort_array(scenario_pnl), 1, tail_size).alias("worst"))
        .selectExpr(
            "investor_id",
            "0 - element_at(worst, -1) AS value_at_risk_usd",
            f"aggregate(worst, 0D, (loss, pnl) -> loss - pnl) / {tail_size} AS expected_shortfall_usd",
        )
    )
