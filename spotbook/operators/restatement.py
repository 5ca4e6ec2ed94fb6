"""Reprice stored valuations whose rates no longer match the rates table."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.functions import money
from spotbook.operators import pricing
from spotbook.operators.checkpoints import checkpoint
from spotbook.operators.history import HEADER_ID, with_detail, with_header
from spotbook.operators.joins import skew_safe_lookup_join
from spotbook.operators.positions import FX_COLUMNS
from spotbook.operators.rates import get_rates_as_of, with_market_rate
from spotbook.operators.sizes import estimate_size_from_files, estimate_or_measure_size

TOLERANCE = Decimal("0.005")

_REASON = """
    CASE WHEN old_rate IS NULL THEN 'missing_detail'
         WHEN symbol IS NULL THEN 'missing_position'
         WHEN rate_status <> 'fresh' THEN rate_status || '_rate'
         WHEN leg_status <> 'fresh' THEN leg_status || '_usd_rate' END"""


def get_stored_lines(
    headers: DataFrame, lines: DataFrame, details: DataFrame, spot_positions: DataFrame
) -> DataFrame:
    """Return lines that have a header, with their ``old_*`` values and position terms, if any."""
    lines_with_header = with_header(
        lines,
        estimate_size_from_files(headers),
        *pricing.VALUATION_KEY,
        "total_value_usd",
    )
    terms = spot_positions.select("position_id", "symbol", *FX_COLUMNS)
    lines_with_terms = skew_safe_lookup_join(
        lines_with_header, terms, "position_id", "left", spread_by="id", keys_from=lines
    )
    return with_detail(lines_with_terms, details, "left").selectExpr(
        "id AS line_id",
        f"{HEADER_ID} AS valuation_id",
        *pricing.VALUATION_KEY,
        *terms.columns,
        "total_value_usd AS old_total_usd",
        "market_value_usd AS old_value_usd",
        "unrealized_pnl_usd AS old_pnl_usd",
        "current_rate AS old_rate",
    )


def reprice_lines(
    stored_lines: DataFrame,
    rates: DataFrame,
    max_age: timedelta,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Reprice all lines of each valuation with a rate more than ``tolerance`` off the market rate.

    ``reason`` is set on lines that cannot be priced.
    """
    stored_lines = checkpoint(stored_lines)
    market_rate_sql = f"cast(market_rate AS {money.AMOUNT_TYPE})"
    comparable_lines = stored_lines.filter(
        "symbol IS NOT NULL AND old_rate IS NOT NULL"
    )
    lines_with_rate = with_market_rate(
        comparable_lines, rates, "valuation_date", spread_by="line_id"
    )
    mispriced_ids = lines_with_rate.filter(
        f"abs(old_rate - {market_rate_sql}) > {tolerance} * {market_rate_sql}"
    ).select("valuation_id")
    affected_lines = checkpoint(
        skew_safe_lookup_join(
            stored_lines,
            mispriced_ids.distinct(),
            "valuation_id",
            "semi",
            spread_by="line_id",
        )
    )

    required_symbols = affected_lines.select(
        "valuation_date", pricing.explode_required_symbols()
    ).dropna()
    as_of_rates = estimate_or_measure_size(
        get_rates_as_of(required_symbols, rates, "valuation_date", sparse=True)
    )
    repriced = pricing.price_positions(
        affected_lines, as_of_rates, max_age, by=["valuation_date"]
    )
    return repriced.withColumn("reason", F.expr(_REASON))


def compute_restatement_outcomes(repriced: DataFrame) -> DataFrame:
    """Mark each valuation as ``restated`` with new totals, or ``blocked`` with its ``reasons``."""
    all_priced = F.count("reason") == 0
    return repriced.groupBy(
        "valuation_id", *pricing.VALUATION_KEY, "old_total_usd"
    ).agg(
        F.when(all_priced, "restated").otherwise("blocked").alias("status"),
        F.when(all_priced, money.total("market_value_usd")).alias("new_total_usd"),
        F.when(all_priced, money.total("unrealized_pnl_usd")).alias("new_pnl_usd"),
        F.sort_array(F.collect_set("reason")).alias("reasons"),
    )
