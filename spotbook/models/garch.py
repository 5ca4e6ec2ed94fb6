"""GARCH(1,1) volatility per symbol, with the long-run variance fixed at the mean squared return."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.operators.joins import get_shuffle_partitions
from spotbook.operators.returns import build_return_series

# Search alpha and beta in steps of 0.01, subject to alpha + beta < 1.
_GRID_STEPS = 100
_FIT_COLUMNS = ("alpha", "beta", "loss", "next_volatility")


def fit_garch(rates: DataFrame, min_returns: int = 40) -> DataFrame:
    """Fit maximum-likelihood ``alpha`` and ``beta`` per symbol and forecast next-day volatility.

    The likelihood often has several local optima, so this runs an exhaustive grid search in a
    single pass over the symbol's daily returns.
    """
    fit_udf = F.pandas_udf(
        _fit_batch, ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    )
    return (
        build_return_series(rates, min_returns)
        .where("exists(log_returns, r -> r <> 0)")
        # The series are small but expensive to fit, and would otherwise be coalesced into one task.
        .repartition(get_shuffle_partitions(rates), F.xxhash64("symbol"))
        .withColumn("fit", fit_udf("log_returns"))
        .selectExpr("symbol", "bigint(size(log_returns)) AS return_count", "fit.*")
    )


def _fit_batch(series: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(_fit_series, series), columns=_FIT_COLUMNS)


def _fit_series(returns: np.ndarray) -> tuple[float, float, float, float]:
    persistence_steps, alpha_steps = np.tril_indices(_GRID_STEPS)
    alpha = alpha_steps / _GRID_STEPS
    beta = (persistence_steps - alpha_steps) / _GRID_STEPS
    squared_returns = np.square(returns)
    variance = np.full(len(alpha), squared_returns.mean())
    loss = np.zeros(len(alpha))
    omega = variance * (1 - alpha - beta)
    for squared_return in squared_returns:
        loss += np.log(variance) + squared_return / variance
        variance = omega + alpha * squared_return + beta * variance
    best = loss.argmin()
    return alpha[best], beta[best], loss[best], np.sqrt(variance[best])
