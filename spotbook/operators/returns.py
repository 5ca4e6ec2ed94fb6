"""Daily returns and their statistics.

Quotes are first aggregated to one close per symbol and day. This bounds each symbol's series by
the number of days regardless of quote volume, so it fits in a window partition or a pandas group.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spotbook.functions.times import is_weekday
from spotbook.operators.bars import daily_closes
from spotbook.operators.checkpoints import checkpoint_with_metrics
from spotbook.operators.profiles import DEFAULT_BASE_RATE, get_max_base_rates

TRADING_DAYS_PER_YEAR = 252

_CORRELATION_SCHEMA = (
    "symbol_a string, symbol_b string, day_count bigint, correlation double"
)


def by_day() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by day."""
    return Window.partitionBy("symbol").orderBy("day")


def compute_daily_returns(rates: DataFrame) -> DataFrame:
    """Compute ``log_return`` from ``previous_close``, however old, to each day's ``close_rate``."""
    return (
        daily_closes(rates)
        .withColumn("previous_close", F.lag("close_rate").over(by_day()))
        .where("previous_close IS NOT NULL")
        .withColumn("log_return", F.expr("ln(close_rate / previous_close)"))
    )


def build_return_series(rates: DataFrame, min_returns: int = 1) -> DataFrame:
    """Collect date-ordered ``days`` (since the Unix epoch) and ``log_returns`` arrays per symbol.

    Symbols with fewer than ``min_returns`` returns are dropped.
    """
    points_sql = (
        "sort_array(collect_list(struct(unix_date(day) AS day, log_return))) AS points"
    )
    return (
        compute_daily_returns(rates)
        .groupBy("symbol")
        .agg(F.expr(points_sql))
        .where(f"size(points) >= {min_returns}")
        .selectExpr("symbol", "points.day AS days", "points.log_return AS log_returns")
    )


def build_compounded_series(
    rates: DataFrame, profiles: DataFrame, max_move: float = 0.005
) -> DataFrame:
    """Compound each symbol's base rate by its weekday returns, each clipped to +/- ``max_move``."""
    close_ratio = F.coalesce(
        F.col("close_rate") / F.lag("close_rate").over(by_day()), F.lit(1.0)
    )
    growth = F.least(F.greatest(close_ratio, F.lit(1 - max_move)), F.lit(1 + max_move))
    cumulative_growth = F.product("growth").over(by_day())
    return (
        daily_closes(rates)
        .where(is_weekday("day"))
        .withColumn("growth", growth)
        .withColumn("compounded", cumulative_growth)
        .join(get_max_base_rates(profiles), "symbol", "left")
        .withColumn(
            "rate", F.expr(f"coalesce(base_rate, {DEFAULT_BASE_RATE}D) * compounded")
        )
        .select("symbol", "day", "growth", "rate")
    )


def compute_rolling_volatility(rates: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute the annualised standard deviation of the last ``window_size`` returns.

    Days without a full window are dropped.
    """
    rolling_stddev = F.stddev_samp("log_return").over(
        by_day().rowsBetween(1 - window_size, 0)
    )
    window_cols = {
        "volatility": rolling_stddev * math.sqrt(TRADING_DAYS_PER_YEAR),
        "place": F.row_number().over(by_day()),
    }
    return (
        compute_daily_returns(rates)
        .withColumns(window_cols)
        .where(F.col("place") >= window_size)
        .select("symbol", "day", "close_rate", "volatility")
    )


def compute_ewma_volatility(rates: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute daily volatility from an exponentially weighted mean of squared returns to date."""

    def compute_symbol_ewma(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day", ignore_index=True)
        variance = (
            pdf.pop("log_return").pow(2).ewm(alpha=1 - decay, adjust=False).mean()
        )
        return pdf.assign(return_count=pdf.index + 1, volatility=np.sqrt(variance))

    return (
        compute_daily_returns(rates)
        .select("symbol", "day", "log_return")
        .groupBy("symbol")
        .applyInPandas(
            compute_symbol_ewma,
            "symbol string, day date, return_count bigint, volatility double",
        )
    )


def compute_return_correlations(
    rates: DataFrame, min_days: int = 20, symbols_per_block: int = 256
) -> DataFrame:
    """Compute pairwise Pearson correlations of symbol returns over their overlapping days.

    The matrix is computed in tiles, one per pair of symbol blocks. Only whole series are shuffled,
    never a row per day and symbol pair, and the work per task stays constant as symbols are added.
    """
    series, metrics = checkpoint_with_metrics(
        build_return_series(rates, min_days), symbols="count(*)"
    )
    num_blocks = max(1, math.ceil(metrics["symbols"] / symbols_per_block))
    return (
        series.withColumn("block", F.expr(f"pmod(hash(symbol), {num_blocks})"))
        .withColumn("other", F.expr(f"explode(sequence(0, {num_blocks - 1}))"))
        .groupBy(
            F.expr("least(block, other) AS low"),
            F.expr("greatest(block, other) AS high"),
        )
        .applyInPandas(
            lambda tile, pdf: _correlate_tile(tile, pdf, min_days), _CORRELATION_SCHEMA
        )
    )


def _correlate_tile(
    tile: tuple[int, int], pdf: pd.DataFrame, min_days: int
) -> pd.DataFrame:
    """Correlate each symbol pair once: across the two blocks, or within a diagonal tile's block."""
    pdf = pdf.sort_values("symbol", ignore_index=True)
    symbols = pdf["symbol"].to_numpy()
    blocks = pdf["block"].to_numpy()
    all_days = np.unique(np.concatenate(pdf["days"]))
    returns = np.full((len(pdf), len(all_days)), np.nan)
    for i, (days, values) in enumerate(zip(pdf["days"], pdf["log_returns"])):
        returns[i, np.searchsorted(all_days, days)] = values
    has_return = ~np.isnan(returns)

    records = []
    for i, symbol in enumerate(symbols):
        overlap_mask = has_return & has_return[i]
        day_counts = overlap_mask.sum(axis=1)
        pair_mask = (day_counts >= min_days) & (
            (blocks != blocks[i]) | (tile[0] == tile[1])
        )
        pair_mask[: i + 1] = False
        standardised_a = _standardise_rows(returns[i], overlap_mask[pair_mask])
        standardised_b = _standardise_rows(returns[pair_mask], overlap_mask[pair_mask])
        correlations = (standardised_a * standardised_b).sum(axis=1).clip(-1, 1)
        records += [
            (symbol, *r)
            for r in zip(symbols[pair_mask], day_counts[pair_mask], correlations)
        ]
    return pd.DataFrame(
        records, columns=["symbol_a", "symbol_b", "day_count", "correlation"]
    )


def _standardise_rows(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Centre and scale each row to unit norm where ``mask`` is true; NaN if constant there."""
    values = np.broadcast_to(values, mask.shape)
    reduce_kwargs = {"axis": 1, "where": mask, "keepdims": True}
    has_variance = values.max(initial=-np.inf, **reduce_kwargs) > values.min(
        initial=np.inf, **reduce_kwargs
    )
    centred = np.where(mask, values - values.mean(**reduce_kwargs), 0)
    return centred / np.where(
        has_variance, np.linalg.norm(centred, axis=1, keepdims=True), np.nan
    )
