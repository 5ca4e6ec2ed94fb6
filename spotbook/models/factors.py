"""Principal component analysis (PCA) of the symbols' daily returns.

The symbol covariance matrix has the same positive eigenvalues, up to scale, as the day-by-day Gram
matrix, whose size depends only on the calendar. Tasks accumulate the Gram matrix, and each symbol's
loadings are then computed from its own series, so the series never need to be collected.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.functions.documents import typed_literal
from spotbook.operators.checkpoints import checkpoint
from spotbook.operators.returns import build_return_series

# Explained variance ratios and loading differences below this are treated as rounding error.
_ZERO_TOLERANCE = 1e-12
_FACTORS_SCHEMA = "array<struct<factor int, explained_share double, first_day int, weights array<double>>>"
_LOADING_SQL = """aggregate(
    zip_with(days, log_returns, (day, move) -> move * weights[day - first_day]),
    0D, (total, term) -> total + term)"""


def compute_factor_loadings(
    rates: DataFrame, num_factors: int = 3, min_returns: int = 30
) -> DataFrame:
    """Compute each symbol's ``loading`` on the leading factors, treating missing returns as 0.

    Each factor's sign is chosen so that its largest loading by magnitude is positive.
    """
    series = checkpoint(build_return_series(rates, min_returns))
    days = series.select(F.explode("days").alias("day")).distinct()
    calendar = np.sort(days.toArrow()["day"].to_numpy())
    factors = _leading_factors(series, calendar, num_factors) if len(calendar) else []
    loadings = series.select(
        "*", F.inline(typed_literal(factors, _FACTORS_SCHEMA))
    ).selectExpr("factor", "symbol", f"{_LOADING_SQL} AS loading", "explained_share")
    return _normalise_signs(checkpoint(loadings))


def _leading_factors(
    series: DataFrame, calendar: np.ndarray, num_factors: int
) -> list[dict]:
    """Return the leading factors, each with the daily weights used to compute its loadings.

    The weights sum to zero, so returns do not need to be centred before they are weighted.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(_compute_gram_matrix(series, calendar))
    factors = []
    for rank, eigenvalue, eigenvector in zip(
        range(1, num_factors + 1), eigenvalues[::-1], eigenvectors.T[::-1]
    ):
        if eigenvalue > _ZERO_TOLERANCE * eigenvalues.sum():
            weights = np.bincount(
                calendar - calendar[0], eigenvector / np.sqrt(eigenvalue)
            )
            factors.append(
                {
                    "factor": rank,
                    "explained_share": eigenvalue / eigenvalues.sum(),
                    "first_day": int(calendar[0]),
                    "weights": weights.tolist(),
                }
            )
    return factors


def _compute_gram_matrix(series: DataFrame, calendar: np.ndarray) -> np.ndarray:
    """Sum the products of centred returns over all symbols, for each pair of days."""
    partial_sums = series.select("days", "log_returns").mapInArrow(
        functools.partial(_accumulate_gram_matrix, calendar=calendar),
        "day int, products array<double>",
    )
    total = vector_to_array(Summarizer.sum(array_to_vector("products"))).alias(
        "products"
    )
    gram_rows = partial_sums.groupBy("day").agg(total).toArrow().sort_by("day")
    return np.stack(gram_rows["products"].to_numpy())


def _accumulate_gram_matrix(
    batches: Iterator[pa.RecordBatch], calendar: np.ndarray
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((len(calendar), len(calendar)))
    for batch in batches:
        symbol_indices = batch["days"].value_parent_indices().to_numpy()
        day_indices = np.searchsorted(calendar, batch["days"].flatten().to_numpy())
        returns = np.zeros((len(batch), len(calendar)))
        returns[symbol_indices, day_indices] = batch["log_returns"].flatten().to_numpy()
        returns -= returns.mean(axis=1, keepdims=True)
        gram += returns.T @ returns
    yield pa.record_batch({"day": calendar, "products": list(gram)})


def _normalise_signs(loadings: DataFrame) -> DataFrame:
    """Make each factor's largest loading by magnitude positive, breaking ties by lowest symbol."""
    # Both broadcasts hold one row per factor.
    max_loadings = loadings.groupBy("factor").agg(F.max(F.abs("loading")).alias("peak"))
    signs = (
        loadings.join(F.broadcast(max_loadings), "factor")
        .filter(F.abs("loading") > F.col("peak") - _ZERO_TOLERANCE)
        .groupBy("factor")
        .agg(F.min_by(F.sign("loading"), "symbol").alias("sign"))
    )
    return loadings.join(F.broadcast(signs), "factor").selectExpr(
        "factor", "symbol", "loading * sign AS loading", "explained_share"
    )
