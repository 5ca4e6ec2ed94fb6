"""Valuation of spot positions in USD.

A *rate lookup* has one rate per symbol (``symbol``, ``quoted_at``, ``rate``), or one per symbol and
``valuation_date``. A position needs two rates from it: the rate of its own symbol, and the *leg*
that converts its quote currency to USD. Pricing turns positions into valuation *lines*, which keep
the position's columns and add:

- ``market_rate``, ``current_rate`` (rounded to 8 decimals), ``quoted_at`` and ``rate_status``;
- ``leg_market_rate``, ``leg_rate``, ``leg_inverted``, ``leg_quoted_at`` and ``leg_status``;
- ``priced``, true if both rates are fresh;
- ``market_value_usd`` and ``unrealized_pnl_usd``, null unless ``priced``.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotbook.conventions import MAX_RATE_AGE, USD
from spotbook.functions import money
from spotbook.functions.times import hours_between, timestamp_literal
from spotbook.operators.checkpoints import checkpoint
from spotbook.operators.freshness import rate_status
from spotbook.operators.joins import skew_safe_lookup_join, salted_many_to_many_join
from spotbook.operators.positions import FX_COLUMNS, read_spot_positions
from spotbook.operators.rates import latest_rates, get_rates_as_of
from spotbook.operators.sizes import Sized, estimate_or_measure_size
from spotbook.sources.tables import RATES, TableSource

VALUATION_KEY = ["investor_id", "valuation_date"]

POSITION_COLUMNS = ("position_id", "investor_id", "symbol", *FX_COLUMNS)
# Line columns required for portfolio totals, blocking-rate reports and the stored history.
LINE_COLUMNS = (
    *VALUATION_KEY,
    "position_id",
    "symbol",
    "quote_currency",
    "current_rate",
    "quoted_at",
    "rate_status",
    "leg_quoted_at",
    "leg_status",
    "priced",
    "market_value_usd",
    "unrealized_pnl_usd",
)

_OUTCOME = """
    CASE WHEN bool_or(rate_status = 'missing') THEN 'missing_rate'
         WHEN bool_or(rate_status = 'stale') THEN 'stale_rate'
         WHEN bool_or(leg_status = 'missing') THEN 'missing_usd_rate'
         WHEN bool_or(leg_status = 'stale') THEN 'stale_usd_rate'
         ELSE 'valued' END"""


def get_latest_rates(rates: DataFrame, as_of: datetime) -> Sized:
    """Return each symbol's latest usable rate at ``as_of``, as a ``Sized`` rate lookup."""
    return estimate_or_measure_size(latest_rates(rates, as_of))


def get_usd_quotes(rates: DataFrame) -> DataFrame:
    """Return the rates of ``C/USD`` and ``inverted`` ``USD/C`` pairs, with C as ``currency``."""
    currency_length_sql = f"length(symbol) - {len(USD) + 1}"
    direct_sql = (
        f"if(endswith(symbol, '/{USD}'), left(symbol, {currency_length_sql}), NULL)"
    )
    inverse_sql = (
        f"if(startswith(symbol, '{USD}/'), right(symbol, {currency_length_sql}), NULL)"
    )
    return (
        rates.filter(f"endswith(symbol, '/{USD}') OR startswith(symbol, '{USD}/')")
        .selectExpr(
            "*",
            f"stack(2, {direct_sql}, false, {inverse_sql}, true) AS (currency, inverted)",
        )
        .filter(f"currency <> '{USD}'")
    )


def explode_required_symbols() -> Column:
    """Explode a position into one row per ``symbol`` whose rate may be needed to price it."""
    leg_symbols_sql = f"quote_currency || '/{USD}', '{USD}/' || quote_currency"
    return F.expr(f"explode(array(symbol, {leg_symbols_sql})) AS symbol")


def get_usd_legs(rate_lookup: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the USD leg per ``currency``: the direct pair, even if stale, else the inverse pair."""
    return (
        get_usd_quotes(rate_lookup)
        .groupBy(*by, "currency")
        .agg(
            F.min_by("rate", "inverted").alias("leg_market_rate"),
            F.expr(f"cast(min_by(rate, inverted) AS {money.AMOUNT_TYPE}) AS leg_rate"),
            F.min("inverted").alias("leg_inverted"),
            F.min_by("quoted_at", "inverted").alias("leg_quoted_at"),
        )
    )


def with_usd_leg(
    df: DataFrame,
    rate_lookup: Sized,
    currency_col: str,
    by: Sequence[str] = (),
    *,
    spread_by: str,
) -> DataFrame:
    """Add the USD leg for ``currency_col``, or nulls if it has none. USD itself converts at 1."""
    legs = rate_lookup.derive(
        get_usd_legs(rate_lookup.rows, by).withColumnRenamed("currency", currency_col),
        growth=2,
    )
    identity_leg = {"leg_market_rate": "1", "leg_rate": "1", "leg_inverted": "false"}
    return skew_safe_lookup_join(
        df, legs, [*by, currency_col], "left", spread_by=spread_by
    ).withColumns(
        {
            name: F.expr(f"if({currency_col} = '{USD}', {value}, {name})")
            for name, value in identity_leg.items()
        }
    )


def in_usd(amount: str, leg_rate_col: str = "leg_rate") -> Column:
    """Convert an amount to USD using the row's leg, returning an unrounded double."""
    return F.expr(
        f"if(leg_inverted, double({amount}) / {leg_rate_col}, double({amount}) * {leg_rate_col})"
    )


def with_value_and_pnl(positions_with_rates: DataFrame) -> DataFrame:
    """Add USD market value and P&L to positions that have both rates and the ``priced`` flag."""
    price_exprs = {
        "market_value_usd": "current_rate",
        "unrealized_pnl_usd": "current_rate - entry_rate",
    }
    is_priced = F.col("priced")
    usd_columns = {
        name: F.when(
            is_priced,
            money.convert_to_usd("position_amount", price, "leg_rate", "leg_inverted"),
        )
        for name, price in price_exprs.items()
    }
    return positions_with_rates.withColumns(usd_columns)


def price_positions(
    spot_positions: DataFrame,
    rate_lookup: Sized,
    max_age: timedelta | None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Price positions into valuation lines, joining the rate lookup on ``by`` and ``symbol``.

    If ``max_age`` is set, the positions must have a ``valuation_date`` column.
    """
    current_rate_sql = f"cast(rate AS {money.AMOUNT_TYPE}) AS current_rate"
    symbol_rates = rate_lookup.rows.selectExpr(
        *by, "symbol", "quoted_at", "rate AS market_rate", current_rate_sql
    )
    positions_with_rates = skew_safe_lookup_join(
        spot_positions,
        rate_lookup.derive(symbol_rates, 2),
        [*by, "symbol"],
        "left",
        spread_by="position_id",
    )
    status_columns = {
        "rate_status": rate_status("quoted_at", "quoted_at", "valuation_date", max_age),
        "leg_status": rate_status(
            "leg_inverted", "leg_quoted_at", "valuation_date", max_age
        ),
    }
    return with_value_and_pnl(
        with_usd_leg(
            positions_with_rates,
            rate_lookup,
            "quote_currency",
            by,
            spread_by="position_id",
        )
        .withColumns(status_columns)
        .withColumn("priced", F.expr("rate_status = 'fresh' AND leg_status = 'fresh'"))
    )


def price_positions_at(
    spot_positions: DataFrame,
    rates: DataFrame,
    as_of: datetime,
    max_age: timedelta = MAX_RATE_AGE,
) -> DataFrame:
    """Return one valuation line per position, priced at ``as_of``."""
    dated_positions = spot_positions.withColumn(
        "valuation_date", timestamp_literal(as_of)
    )
    return price_positions(dated_positions, get_latest_rates(rates, as_of), max_age)


def read_priced_lines(
    source: TableSource, as_of: datetime, max_age: timedelta = MAX_RATE_AGE
) -> DataFrame:
    """Apply ``price_positions_at`` to the tables of a dataset or warehouse snapshot."""
    return price_positions_at(
        read_spot_positions(source), source.read(RATES), as_of, max_age
    )


def price_requested_positions(
    spot_positions: DataFrame,
    rates: DataFrame,
    requests: DataFrame,
    max_age: timedelta = MAX_RATE_AGE,
) -> DataFrame:
    """Price positions for each requested ``investor_id`` and ``valuation_date`` at as-of rates."""
    valuation_keys = requests.select(*VALUATION_KEY).dropna().distinct()
    requested_positions = checkpoint(
        salted_many_to_many_join(
            spot_positions.select(*POSITION_COLUMNS),
            valuation_keys,
            "investor_id",
            spread_by=("position_id", "valuation_date"),
        )
    )
    required_symbols = requested_positions.select(
        "valuation_date", explode_required_symbols()
    )
    rate_lookup = get_rates_as_of(
        required_symbols, rates, "valuation_date", sparse=True
    )
    return price_positions(
        requested_positions,
        estimate_or_measure_size(rate_lookup),
        max_age,
        by=["valuation_date"],
    )


def compute_portfolio_outcomes(lines: DataFrame) -> DataFrame:
    """Compute the status and totals per investor and valuation date.

    If any line is unpriced, the totals are null and the status is the highest-priority failure.
    """
    all_priced = F.expr("bool_and(priced)")
    return lines.groupBy(*VALUATION_KEY).agg(
        F.expr(f"{_OUTCOME} AS status"),
        F.count("*").alias("position_count"),
        F.when(all_priced, money.total("market_value_usd")).alias("total_value_usd"),
        F.when(all_priced, money.total("unrealized_pnl_usd")).alias("total_pnl_usd"),
    )


def filter_known_investors(df: DataFrame, investors: DataFrame) -> DataFrame:
    """Keep rows whose investor exists. Expects ``df`` to be aggregated to a few rows per investor."""
    return df.join(investors.selectExpr("id AS investor_id"), "investor_id", "semi")


def get_valued_portfolios(lines: DataFrame, investors: DataFrame) -> DataFrame:
    """Return the totals of known investors' portfolios whose required rates are all fresh."""
    valued_portfolios = (
        compute_portfolio_outcomes(lines).filter("status = 'valued'").drop("status")
    )
    return filter_known_investors(valued_portfolios, investors)


def get_valued_lines(lines: DataFrame, investors: DataFrame) -> DataFrame:
    """Return the lines of the portfolios selected by ``get_valued_portfolios``."""
    lines = checkpoint(lines.select(*LINE_COLUMNS))
    valued_keys = get_valued_portfolios(lines, investors).select(*VALUATION_KEY)
    return skew_safe_lookup_join(
        lines, valued_keys, VALUATION_KEY, "semi", spread_by="position_id"
    )


def find_blocking_rates(lines: DataFrame, investors: DataFrame) -> DataFrame:
    """Return every missing or stale rate that blocks a known investor's portfolio valuation."""
    unpivot_rates_sql = """stack(2,
        rate_status, '_rate', symbol, quoted_at,
        leg_status, '_usd_rate', quote_currency, leg_quoted_at
    ) AS (status, kind, subject, quoted_at)"""
    blocking_rates = (
        lines.filter("NOT priced")
        .selectExpr(*VALUATION_KEY, unpivot_rates_sql)
        .filter("status <> 'fresh'")
        .groupBy(*VALUATION_KEY, F.expr("status || kind AS reason"), "subject")
        .agg(
            F.count("*").alias("position_count"), F.max("quoted_at").alias("quoted_at")
        )
        .withColumn("hours_old", hours_between("quoted_at", "valuation_date"))
    )
    return filter_known_investors(blocking_rates, investors)
