"""Market data quality checks: rate spikes, cross-rate consistency and off-market entry rates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.conventions import MAX_RATE_AGE, USD
from spotbook.functions.pairs import base_currency, is_pair, quote_currency
from spotbook.functions.times import duration_exceeds, utc_day
from spotbook.operators.joins import skew_safe_lookup_join
from spotbook.operators.pricing import get_usd_quotes
from spotbook.operators.rates import filter_usable_rates, with_market_rate
from spotbook.operators.series import as_of_join, with_neighbours
from spotbook.operators.sizes import checkpoint_if_large


def detect_rate_spikes(rates: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Return rates above or below both adjacent rates by more than the relative ``threshold``."""
    direction_sql = f"""
        CASE WHEN rate > {1 + threshold}D * previous_rate AND rate > {1 + threshold}D * next_rate THEN 'up'
             WHEN rate < {1 - threshold}D * previous_rate AND rate < {1 - threshold}D * next_rate THEN 'down'
        END AS direction"""
    return (
        with_neighbours(
            filter_usable_rates(rates), "symbol", stamp="quoted_at", values=["rate"]
        )
        .selectExpr(
            "symbol", "quoted_at", "rate", "previous_rate", "next_rate", direction_sql
        )
        .filter("direction IS NOT NULL")
    )


def get_usd_prices(rates: DataFrame) -> DataFrame:
    """Return the USD ``price`` time series of each ``currency``, timestamped by ``priced_at``.

    The inverse pair is used only until the first quote of the direct pair.
    """
    usd_quotes = get_usd_quotes(filter_usable_rates(rates))
    direct_by_currency = usd_quotes.filter("NOT inverted").groupBy("currency")
    first_direct_times = direct_by_currency.agg(
        F.min("quoted_at").alias("direct_since")
    )
    return (
        skew_safe_lookup_join(
            usd_quotes, first_direct_times, "currency", "left", spread_by="quoted_at"
        )
        .filter("NOT inverted OR direct_since IS NULL OR quoted_at < direct_since")
        .selectExpr(
            "currency",
            "quoted_at AS priced_at",
            "if(inverted, 1 / rate, rate) AS price",
        )
    )


def compute_cross_rate_ratios(
    rates: DataFrame, tolerance: float = 0.005, max_age: timedelta = MAX_RATE_AGE
) -> DataFrame:
    """Summarise the ratio of quoted to USD-implied rate as of each quote, per cross pair and day."""
    cross_legs = (
        filter_usable_rates(rates)
        .filter(is_pair("symbol"))
        .withColumns(
            {"base": base_currency("symbol"), "quote": quote_currency("symbol")}
        )
        .filter(f"'{USD}' NOT IN (base, quote)")
        .selectExpr(
            *rates.columns, "stack(2, base, true, quote, false) AS (currency, is_base)"
        )
    )
    ratio_sql = "max(rate) * max(price) FILTER (WHERE NOT is_base) / max(price) FILTER (WHERE is_base)"
    breach_condition = f"ratio < {1 - tolerance}D OR ratio > {1 + tolerance}D"
    return (
        as_of_join(
            cross_legs,
            get_usd_prices(rates),
            "currency",
            at="quoted_at",
            stamp="priced_at",
        )
        .filter(~duration_exceeds("priced_at", "quoted_at", max_age))
        .groupBy("symbol", "quoted_at")
        .agg(F.expr(f"{ratio_sql} AS ratio"))
        .filter("ratio IS NOT NULL")
        .groupBy("symbol", utc_day("quoted_at").alias("day"))
        .agg(
            F.count("*").alias("checked_count"),
            F.expr(f"count_if({breach_condition}) AS breach_count"),
            F.min("ratio").alias("lowest_ratio"),
            F.max("ratio").alias("highest_ratio"),
        )
    )


def compare_entry_rates_to_market(
    spot_positions: DataFrame,
    rates: DataFrame,
    tolerance: float = 0.01,
    max_age: timedelta = MAX_RATE_AGE,
) -> DataFrame:
    """Check each position's entry rate against the market rate as of its opening time."""
    entries = checkpoint_if_large(
        spot_positions.select("position_id", "symbol", "entry_rate", "position_date")
    )
    is_fresh = ~duration_exceeds("quoted_at", "position_date", max_age)
    status_sql = f"""
        CASE WHEN market_rate IS NULL THEN 'no_rate'
             WHEN abs(entry_rate - market_rate) > {tolerance}D * market_rate THEN 'off_market'
             ELSE 'ok' END AS status"""
    return (
        with_market_rate(entries, rates, "position_date", spread_by="position_id")
        .withColumns(
            {
                name: F.when(is_fresh, F.col(name))
                for name in ("market_rate", "quoted_at")
            }
        )
        .selectExpr(
            "position_id",
            "symbol",
            "entry_rate",
            "market_rate",
            "quoted_at",
            status_sql,
        )
    )
