"""Build the text position report and responses to investor valuation requests."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotbook.functions.money import TOTAL_TYPE, format_amount, format_percent
from spotbook.functions.times import format_utc
from spotbook.operators import pricing
from spotbook.operators.history import latest_headers, with_detail, with_header
from spotbook.operators.joins import skew_safe_lookup_join
from spotbook.operators.sizes import estimate_or_measure_size

# Format strings for position lines and the portfolio summary.
POSITION_LINE_TEMPLATE = (
    "%s: Amount %s Entry: %s Current: %s Value: $%s USD P&L: $%s USD (%s)"
)
SUMMARY_LINE_TEMPLATE = "Total Value: $%s USD Total Unrealized P&L: $%s USD (%s)"


def format_position_line() -> Column:
    """Format a priced position as a report line with its rates, value and P&L."""
    return F.format_string(
        POSITION_LINE_TEMPLATE,
        "symbol",
        format_amount("position_amount"),
        format_amount("entry_rate", 4),
        format_amount("current_rate", 4),
        format_amount("market_value_usd"),
        format_amount("unrealized_pnl_usd"),
        format_percent("unrealized_pnl_usd", "market_value_usd"),
    )


def format_summary_line(value_col: str, pnl_col: str) -> Column:
    """Format a portfolio's totals as a summary line."""
    format_args = (
        format_amount(value_col),
        format_amount(pnl_col),
        format_percent(pnl_col, value_col),
    )
    return F.format_string(SUMMARY_LINE_TEMPLATE, *format_args)


def build_report_lines(
    headers: DataFrame, lines: DataFrame, details: DataFrame, flat_positions: DataFrame
) -> DataFrame:
    """Build one text ``line`` per position and a summary for each investor's latest valuation.

    The summary row has a null ``position_id``. Its P&L covers all valuation lines, including those
    for positions that have since been deleted.
    """
    sized_headers = estimate_or_measure_size(latest_headers(headers))
    latest_lines = with_header(lines, sized_headers, "investor_id")
    position_lines = (
        with_detail(latest_lines, details)
        .join(flat_positions.drop("investor_id"), "position_id")
        .select("investor_id", "position_id", format_position_line().alias("line"))
    )
    investor_pnl = latest_lines.groupBy("investor_id").agg(
        F.sum("unrealized_pnl_usd").alias("pnl")
    )
    summary_lines = (
        sized_headers.rows.join(investor_pnl, "investor_id", "left")
        .fillna(0, ["pnl"])
        .select(
            "investor_id", format_summary_line("total_value_usd", "pnl").alias("line")
        )
    )
    return position_lines.unionByName(summary_lines, allowMissingColumns=True)


def build_investor_responses(investors: DataFrame, lines: DataFrame) -> DataFrame:
    """Build response rows for each ``investor_name``; a null ``investor_id`` means it is unknown.

    For a rejected request, ``kind`` is the first failure reason, with one row per affected rate.
    Otherwise there is one ``position`` row per valuation line and a ``total`` row. Every row also
    has its formatted text in ``line``.
    """
    fallback_status_sql = "if(investor_id IS NULL, 'unknown_investor', 'no_positions')"
    outcomes = pricing.compute_portfolio_outcomes(lines)
    outcomes = skew_safe_lookup_join(
        investors, outcomes, "investor_id", "left", spread_by="investor_name"
    )
    outcomes = estimate_or_measure_size(
        outcomes.withColumn("kind", F.expr(f"coalesce(status, {fallback_status_sql})"))
    )
    valued = outcomes.rows.filter("kind = 'valued'")
    kind_text = F.translate("kind", "_", " ")

    def build_response(df: DataFrame, line_text: Column, *columns: str) -> DataFrame:
        return df.withColumn("line", line_text).selectExpr(
            "investor_name", "line", *columns
        )

    investor_names = outcomes.derive(valued.select("investor_id", "investor_name"))
    position_rows = build_response(
        skew_safe_lookup_join(
            lines, investor_names, "investor_id", spread_by="position_id"
        ),
        format_position_line(),
        "'position' AS kind",
        "symbol AS subject",
        "position_id",
        "market_value_usd AS value_usd",
        "unrealized_pnl_usd AS pnl_usd",
    )
    amount_cols = "total_value_usd AS value_usd", "total_pnl_usd AS pnl_usd"
    line_text = format_summary_line("total_value_usd", "total_pnl_usd")
    total_rows = build_response(valued, line_text, "'total' AS kind", *amount_cols)

    blocking_rates = pricing.find_blocking_rates(
        lines, investors.selectExpr("investor_id AS id")
    )
    blocking_rates = blocking_rates.withColumnRenamed("reason", "kind")
    first_failures = blocking_rates.join(outcomes.rows, ["investor_id", "kind"])
    age_text = F.format_string(
        ", last quoted %s, %.1f hours ago", format_utc("quoted_at"), "hours_old"
    )
    line_text = F.format_string("Refused: %s of %s", kind_text, "subject")
    line_text = F.concat_ws("", line_text, F.when(F.isnotnull("quoted_at"), age_text))
    blocked_rows = build_response(
        first_failures, line_text, "kind", "subject", "quoted_at"
    )
    line_text = F.format_string("Refused: %s", kind_text)
    no_portfolio_rows = build_response(
        outcomes.rows.filter("status IS NULL"), line_text, "kind"
    )

    union_by_name = functools.partial(DataFrame.unionByName, allowMissingColumns=True)
    responses = functools.reduce(
        union_by_name, (position_rows, total_rows, blocked_rows, no_portfolio_rows)
    )
    amount_cols = (F.col(name).cast(TOTAL_TYPE) for name in ("value_usd", "pnl_usd"))
    detail_cols = ("kind", "subject", "position_id", "quoted_at")
    return responses.select("investor_name", *detail_cols, *amount_cols, "line")
