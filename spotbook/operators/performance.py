"""Portfolio performance from stored valuations: changes, monthly statements and drawdowns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotbook.functions import money
from spotbook.functions.times import utc_month
from spotbook.operators.history import HEADER_ID, latest_headers
from spotbook.operators.joins import skew_safe_lookup_join
from spotbook.operators.positions import IS_SPOT
from spotbook.operators.series import PRECEDING_ROWS_FRAME, TimeSlices, with_neighbours
from spotbook.operators.sizes import estimate_or_measure_size


def _with_previous_valuation(headers: DataFrame, value_col: str) -> DataFrame:
    return with_neighbours(
        headers.select("investor_id", "valuation_date", value_col),
        "investor_id",
        stamp="valuation_date",
        values=[value_col],
        sides=["previous"],
    )


def compute_valuation_changes(headers: DataFrame) -> DataFrame:
    """Compute each valuation's change from the same investor's previous valuation."""
    change = money.subtract_totals("total_value_usd", "previous_total_value_usd")
    return (
        _with_previous_valuation(headers, "total_value_usd")
        .withColumn("change_usd", change)
        .withColumn(
            "change_percent",
            money.percent("change_usd", "abs(previous_total_value_usd)"),
        )
        .withColumnRenamed("previous_valuation_date", "previous_date")
        .drop("previous_total_value_usd")
    )


def compute_change_attribution(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Attribute changes between consecutive valuations to retained, opened and closed positions.

    Each line supplies the new value for its own valuation and the old value for the next one.
    Aggregating by valuation and position pairs the two and avoids skew on very large portfolios.
    """
    valuation_pairs = estimate_or_measure_size(
        _with_previous_valuation(headers, "id")
        .filter("previous_id IS NOT NULL")
        .selectExpr("id AS valuation_id", "investor_id", "previous_id")
    )
    header_lookup = valuation_pairs.rows.selectExpr(
        "valuation_id",
        f"stack(2, valuation_id, true, previous_id, false) AS ({HEADER_ID}, is_new)",
    )
    attribution = (
        skew_safe_lookup_join(
            lines,
            valuation_pairs.derive(header_lookup, growth=2),
            HEADER_ID,
            spread_by="id",
        )
        .groupBy("valuation_id", "position_id")
        .agg(
            F.expr("sum(market_value_usd) FILTER (WHERE is_new) AS new"),
            F.expr("sum(market_value_usd) FILTER (WHERE NOT is_new) AS old"),
            F.count("*").alias("lines"),
        )
        .withColumn("change", money.subtract_totals("new", "old"))
        .groupBy("valuation_id")
        .agg(
            money.total("change").alias("kept_change_usd"),
            F.expr("sum(if(old IS NULL, lines, 0)) AS opened_count"),
            money.total("if(old IS NULL, new, NULL)").alias("opened_value_usd"),
            F.expr("sum(if(new IS NULL, lines, 0)) AS closed_count"),
            money.total("if(new IS NULL, old, NULL)").alias("closed_value_usd"),
        )
    )
    return valuation_pairs.rows.join(attribution, "valuation_id", "left").fillna(
        0, attribution.columns[1:]
    )


def build_monthly_statements(
    investors: DataFrame, headers: DataFrame, lines: DataFrame, positions: DataFrame
) -> DataFrame:
    """Report closing value, P&L, concentration and new spot positions per investor and month."""
    closing_headers = latest_headers(
        headers.withColumn("month", utc_month("valuation_date")), "month"
    )
    abs_value_sql = "abs(market_value_usd)"
    line_metrics = lines.groupBy(F.col(HEADER_ID).alias("id")).agg(
        money.total("unrealized_pnl_usd").alias("closing_pnl_usd"),
        F.count("*").alias("line_count"),
        F.expr(
            f"try_divide(double(max({abs_value_sql})), double(sum({abs_value_sql}))) AS largest_share"
        ),
    )
    opened_counts = (
        positions.filter(IS_SPOT)
        .groupBy("investor_id", utc_month("position_date").alias("month"))
        .agg(F.count("*").alias("opened_count"))
    )
    return (
        closing_headers.join(opened_counts, ["investor_id", "month"], "left")
        .join(line_metrics, "id", "left")
        .join(investors.selectExpr("id AS investor_id", "full_name"), "investor_id")
        .selectExpr(
            "investor_id",
            "month",
            "full_name",
            "valuation_date",
            "total_value_usd AS closing_value_usd",
            "coalesce(closing_pnl_usd, 0) AS closing_pnl_usd",
            "coalesce(line_count, 0) AS line_count",
            "largest_share",
            "coalesce(opened_count, 0) AS opened_count",
        )
    )


def compute_max_drawdowns(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each investor's maximum P&L drawdown, keeping the earliest in case of a tie.

    The maximum drawdown occurs either within one time slice, or between the peak of earlier slices
    and a slice's trough. The window over an investor's full history sees only one row per slice.
    """
    pnl = lines.groupBy(F.col(HEADER_ID).alias("id")).agg(
        F.sum("unrealized_pnl_usd").alias("pnl")
    )
    # Negate the timestamp so that max() picks the earliest valuation when P&L values tie.
    peak = F.struct("pnl", (-F.unix_micros("valuation_date")).alias("earliness"))
    trough = F.struct("pnl", "valuation_date")
    running_window = Window.partitionBy("investor_id", "slice").orderBy(
        "valuation_date"
    )
    prior_slices_window = (
        Window.partitionBy("investor_id")
        .orderBy("slice")
        .rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    drawdown = F.struct(
        money.subtract_totals("peak.pnl", "low.pnl").alias("depth"),
        F.expr("-unix_micros(low.valuation_date) AS trough_earliness"),
        F.expr("peak.earliness AS peak_earliness"),
    )
    time_slices = TimeSlices.of(headers, "investor_id", "valuation_date")
    slice_stats = (
        headers.join(pnl, "id")
        .withColumn("slice", time_slices.start("valuation_date"))
        .select(
            "investor_id",
            "slice",
            F.max(peak).over(running_window).alias("peak"),
            trough.alias("low"),
        )
        .groupBy("investor_id", "slice")
        .agg(
            F.count("*").alias("valuations"),
            F.max("peak").alias("slice_peak"),
            F.min("low").alias("low"),
            F.max(drawdown).alias("fall_within"),
        )
    )
    return (
        slice_stats.withColumn("peak", F.max("slice_peak").over(prior_slices_window))
        .groupBy("investor_id")
        .agg(
            F.sum("valuations").alias("valuation_count"),
            F.max(F.greatest("fall_within", drawdown)).alias("worst"),
        )
        .selectExpr(
            "investor_id",
            "valuation_count",
            "worst.depth AS max_drawdown_usd",
            "if(worst.depth > 0, timestamp_micros(-worst.peak_earliness), NULL) AS peak_date",
            "if(worst.depth > 0, timestamp_micros(-worst.trough_earliness), NULL) AS trough_date",
        )
    )
