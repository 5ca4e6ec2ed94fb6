"""Queries that fit models to rates and positions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotbook.models.anomalies import score_quotes, suggest_repairs
from spotbook.models.factors import compute_factor_loadings
from spotbook.models.forecast import forecast_closes
from spotbook.models.garch import fit_garch
from spotbook.models.segments import segment_by_mix
from spotbook.operators.checkpoints import checkpoint
from spotbook.operators.quote_files import get_valid_quotes
from spotbook.plans.defaults import HOLDOUT_START
from spotbook.plans.inputs import read, read_rates, read_spot
from spotbook.sources.tables import QUOTE_FILES, RELAY_QUOTE_FILES, Table


def forecast_daily_rates(
    spark: SparkSession, folder: str, held_out_from: date = HOLDOUT_START
) -> DataFrame:
    """Train one next-day return model on all pairs and forecast closes for the holdout period."""
    return forecast_closes(read_rates(spark, folder), held_out_from)


def fit_garch_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a GARCH model to each pair and forecast the next day's volatility."""
    return fit_garch(read_rates(spark, folder))


def pair_return_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Extract three common factors from daily returns and return each pair's loadings."""
    return compute_factor_loadings(read_rates(spark, folder))


def segment_investors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster investors into six segments by the mix of base currencies they trade."""
    return segment_by_mix(read_spot(spark, folder))


def detect_anomalous_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Score each landed quote against its pair's baseline to catch anomalies before valuation."""
    return _score_quote_files(spark, folder, QUOTE_FILES)


def repair_relay_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Score the unreliable relay feed's quotes and suggest corrected rates for clear errors."""
    return suggest_repairs(_score_quote_files(spark, folder, RELAY_QUOTE_FILES))


def _score_quote_files(spark: SparkSession, folder: str, files: Table) -> DataFrame:
    quotes = (
        get_valid_quotes(*read(spark, folder, files))
        .groupBy("symbol", "quoted_at", "rate")
        .agg(
            F.count("*").alias("file_count"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )
    return score_quotes(checkpoint(quotes), read_rates(spark, folder))
