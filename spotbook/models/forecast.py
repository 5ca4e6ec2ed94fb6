"""Autoregressive model of daily returns, pooled across all symbols."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.operators.checkpoints import checkpoint_with_metrics
from spotbook.operators.returns import by_day, compute_daily_returns

_RANK_TOLERANCE = 1e-12


def forecast_closes(rates: DataFrame, holdout_start: date, lags: int = 5) -> DataFrame:
    """Fit on the days before ``holdout_start`` and predict each holdout close from lagged returns.

    The sums for the normal equations are computed in the same pass that checkpoints the examples.
    """
    lagged_cols = {
        f"lag_{lag}": F.lag("log_return", lag).over(by_day())
        for lag in range(1, lags + 1)
    }
    features = {"intercept": F.lit(1.0), **lagged_cols}

    def build_cross_products_sql(column: str) -> str:
        terms = (
            f"if(day < DATE '{holdout_start}', {column} * {name}, 0)"
            for name in features
        )
        return f"array({', '.join(f'coalesce(sum({term}), 0)' for term in terms)})"

    examples, sums = checkpoint_with_metrics(
        compute_daily_returns(rates)
        .withColumns(features)
        .filter(f"lag_{lags} IS NOT NULL"),
        gram=f"array({', '.join(map(build_cross_products_sql, features))})",
        moments=build_cross_products_sql("log_return"),
    )
    weights = solve_min_norm(np.array(sums["gram"]), np.array(sums["moments"]))
    predicted_return = sum(
        float(weight) * F.col(name) for weight, name in zip(weights, features)
    )
    return examples.filter(f"day >= DATE '{holdout_start}'").select(
        "symbol",
        "day",
        "previous_close",
        (F.col("previous_close") * F.exp(predicted_return)).alias("predicted_close"),
        F.col("close_rate").alias("actual_close"),
    )


def solve_min_norm(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Return the solution of the normal equations with the minimum Euclidean norm.

    Features are rescaled before the rank is determined, so small returns are not treated as zero.
    """
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
    eigenvalues, basis = np.linalg.eigh(gram / np.outer(scale, scale))
    basis = basis / scale[:, None]
    nonzero = eigenvalues > _RANK_TOLERANCE * eigenvalues.max()
    solution = basis[:, nonzero] @ (
        basis[:, nonzero].T @ moments / eigenvalues[nonzero]
    )
    null_space = np.linalg.qr(basis[:, ~nonzero]).Q
    return solution - null_space @ (null_space.T @ solution)
