"""Anomaly scores that measure how far a quote deviates from its pair's historical rates.

A pair's log rate is modelled as a random walk. The model estimates its hourly level and its
volatility with robust statistics, so that bad rates already in the history distort neither
estimate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotbook.days import HOUR
from spotbook.functions.times import hours_between, shift_timestamp, time_bucket_start
from spotbook.operators.checkpoints import checkpoint
from spotbook.operators.joins import skew_safe_lookup_join
from spotbook.operators.rates import USABLE_RATE, filter_usable_rates
from spotbook.operators.series import as_of_join

# 90% of a normal distribution lies within this many standard deviations of the mean.
_Z_SCORE_90 = 1.645
# Floor on hourly volatility, so that a rounding step in a pegged pair is not flagged as an outlier.
_MIN_VOLATILITY = 1e-5


def hourly_levels(rates: DataFrame) -> DataFrame:
    """Estimate the log rate ``level`` per symbol and quoted hour, as of the end of that hour.

    The hourly ``mean`` is trimmed of the highest and lowest rate. The level is the median of the
    last three hourly means, and ``level_at`` is its timestamp.
    """
    trimmed_mean = "(sum(ln(rate)) - ln(min(rate)) - ln(max(rate))) / (count(*) - 2)"
    trailing_window = (
        Window.partitionBy("symbol").orderBy("known_at").rowsBetween(-2, 0)
    )
    recent_means = F.collect_list(F.struct("mean", "mean_at")).over(trailing_window)
    return (
        filter_usable_rates(rates)
        .groupBy("symbol", time_bucket_start("quoted_at", HOUR).alias("mean_at"))
        .agg(F.expr(f"if(count(*) > 2, {trimmed_mean}, avg(ln(rate))) AS mean"))
        .withColumn("known_at", shift_timestamp("mean_at", HOUR))
        .withColumn("recent", F.sort_array(recent_means))
        .withColumn("middle", F.expr("recent[int(size(recent) / 2)]"))
        .selectExpr("*", "middle.mean AS level", "middle.mean_at AS level_at")
        .drop("recent", "middle")
    )


def hourly_volatilities(levels: DataFrame, min_moves: int = 10) -> DataFrame:
    """Estimate each symbol's hourly ``volatility``; null if it has under ``min_moves`` moves."""
    symbol_window = Window.partitionBy("symbol").orderBy("known_at")
    lagged_cols = {
        name: F.lag(name).over(symbol_window) for name in ("level", "level_at")
    }
    volatility_sql = (
        f"greatest(approx_percentile(move, 0.9) / {_Z_SCORE_90}, {_MIN_VOLATILITY})"
    )
    return (
        levels.withColumns(lagged_cols)
        .withColumn("move", _hourly_scaled_deviation(F.col("mean"), "mean_at"))
        .groupBy("symbol")
        .agg(
            F.expr(
                f"if(count(move) >= {min_moves}, {volatility_sql}, NULL) AS volatility"
            )
        )
    )


def score_quotes(
    quotes: DataFrame,
    rates: DataFrame,
    threshold: float = 6.0,
    min_deviation: float = 0.002,
) -> DataFrame:
    """Add ``expected_rate``, ``score`` (in standard deviations), ``verdict`` and ``anomalous``.

    The verdict is ``unusable_rate``, ``too_little_history``, ``outlier`` or ``normal``. An outlier
    must also have a relative deviation above ``min_deviation``, because tightly managed pairs score
    high on harmless moves. A quote is compared with earlier hours only, so it cannot leak into its
    own baseline if it is already stored. ``quotes`` should be deduplicated.
    """
    levels = checkpoint(hourly_levels(rates))
    quotes_with_hour = quotes.withColumn("hour", time_bucket_start("quoted_at", HOUR))
    symbol_hours = quotes_with_hour.select("symbol", "hour").distinct()
    level_history = levels.select("symbol", "known_at", "level", "level_at")
    baselines = as_of_join(
        symbol_hours, level_history, "symbol", at="hour", stamp="known_at"
    ).join(hourly_volatilities(levels), "symbol")
    deviation = _hourly_scaled_deviation(
        F.when(F.expr(USABLE_RATE), F.ln("rate")), "quoted_at"
    )
    verdict_sql = f"""
        CASE WHEN ({USABLE_RATE}) IS NOT TRUE THEN 'unusable_rate'
             WHEN score IS NULL THEN 'too_little_history'
             WHEN score > {threshold} AND abs(rate / expected_rate - 1) > {min_deviation}
             THEN 'outlier'
             ELSE 'normal' END"""
    return (
        skew_safe_lookup_join(
            quotes_with_hour,
            baselines,
            ["symbol", "hour"],
            "left",
            spread_by="quoted_at",
        )
        .select(
            *quotes.columns,
            F.exp("level").alias("expected_rate"),
            (deviation / F.col("volatility")).alias("score"),
        )
        .withColumn("verdict", F.expr(verdict_sql))
        .withColumn("anomalous", F.expr("verdict IN ('unusable_rate', 'outlier')"))
    )


def suggest_repairs(scored: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Add the likely error type (``slip``) and the ``repaired_rate`` for anomalous quotes.

    A ``sign``, ``reciprocal`` or ``decimal_point`` error is reported only if the quote deviates from
    the expected rate by more than twice ``tolerance`` and the repaired rate is within ``tolerance``.
    """
    repairs = {
        "sign": "-rate",
        "reciprocal": "try_divide(1, rate)",
        "decimal_point": "rate * pow(10, round(log10(try_divide(expected_rate, rate))))",
    }
    candidates = ", ".join(
        f"struct(abs({rate} / expected_rate - 1) AS off, '{error_type}' AS slip, {rate} AS repaired_rate)"
        for error_type, rate in repairs.items()
    )
    needs_repair = f"anomalous AND abs(rate / expected_rate - 1) > {2 * tolerance}"
    valid_candidates = f"filter(array({candidates}), offer -> {needs_repair} AND offer.off <= {tolerance})"
    with_best_repair = scored.withColumn("best", F.array_min(F.expr(valid_candidates)))
    return with_best_repair.select(*scored.columns, "best.slip", "best.repaired_rate")


def _hourly_scaled_deviation(log_rate: Column, time_col: str) -> Column:
    """Return the absolute deviation from the level, scaled to one hour.

    The standard deviation of a random walk grows with the square root of time.
    """
    return F.abs(log_rate - F.col("level")) / F.sqrt(
        hours_between("level_at", time_col)
    )
