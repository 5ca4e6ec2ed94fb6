"""Approximate quantiles of position values over the valuation history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotbook.functions import money
from spotbook.operators.checkpoints import checkpoint_with_metrics
from spotbook.operators.history import with_symbol
from spotbook.operators.joins import skew_safe_lookup_join

_QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
_ESTIMATE_TYPE = "decimal(36,8)"
# Below this limit, a double has enough precision to distinguish all values with 8 decimal places.
_EXACT_DOUBLE_LIMIT = 2**26


def estimate_value_quantiles(
    lines: DataFrame, positions: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate p50, p90 and p99 of absolute line values per symbol.

    The relative rank error is at most ``1 / accuracy``. The sketch stores doubles, which lose
    precision on very large values. If an estimate is that large, a second pass corrects it by
    adding the same quantile of the exact residuals.
    """
    abs_values = with_symbol(lines, positions, lines).withColumn(
        "size", F.abs("market_value_usd")
    )
    percentiles = F.approx_percentile(
        F.expr("double(size)"), list(_QUANTILES.values()), accuracy
    )
    initial_estimates = (
        percentiles[index].cast(_ESTIMATE_TYPE).alias(name)
        for index, name in enumerate(_QUANTILES)
    )
    quantiles, metrics = checkpoint_with_metrics(
        abs_values.groupBy("symbol").agg(
            F.count("*").alias("line_count"), *initial_estimates
        ),
        inexact=f"bool_or(p99_usd >= {_EXACT_DOUBLE_LIMIT})",
    )
    if metrics["inexact"]:
        quantiles = _correct_estimates(
            skew_safe_lookup_join(abs_values, quantiles, "symbol", spread_by="id"),
            accuracy,
        )
    value_type = dict(lines.dtypes)["market_value_usd"]
    return quantiles.withColumns(
        {name: F.col(name).cast(value_type) for name in _QUANTILES}
    )


def _correct_estimates(values_with_estimates: DataFrame, accuracy: int) -> DataFrame:
    def correct_quantile(name: str, probability: float) -> Column:
        residuals = money.subtract_totals("size", name).cast("double")
        correction = F.approx_percentile(residuals, probability, accuracy)
        return (F.max(name) + correction.cast(_ESTIMATE_TYPE)).alias(name)

    return values_with_estimates.groupBy("symbol").agg(
        F.count("*").alias("line_count"),
        *(correct_quantile(*entry) for entry in _QUANTILES.items()),
    )
