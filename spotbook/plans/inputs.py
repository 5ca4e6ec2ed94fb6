"""Helpers for loading query inputs from a folder of exported tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spotbook.conventions import MAX_RATE_AGE
from spotbook.operators.positions import read_spot_positions
from spotbook.operators.pricing import read_priced_lines
from spotbook.sources.dataset import Dataset
from spotbook.sources.landing import Landing
from spotbook.sources.scratch import make_scratch_path
from spotbook.sources.tables import QUOTE_FILES, RATES, Table
from spotbook.sources.warehouse import Warehouse


def read(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read each table into a DataFrame, in the order given."""
    return [Dataset(spark, folder).read(table) for table in tables]


def read_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rates table."""
    return Dataset(spark, folder).read(RATES)


def read_spot(spark: SparkSession, folder: str) -> DataFrame:
    """Read the spot positions as one denormalised row per position."""
    return read_spot_positions(Dataset(spark, folder))


def read_current_lines(
    spark: SparkSession, folder: str, as_of: datetime, max_age: timedelta = MAX_RATE_AGE
) -> DataFrame:
    """Return each spot position with its rates at ``as_of``, and its value if they are fresh."""
    return read_priced_lines(Dataset(spark, folder), as_of, max_age)


def working_copy(spark: SparkSession, folder: str, *tables: Table) -> Warehouse:
    """Create a new warehouse seeded with the given tables."""
    return Warehouse.working_copy(Dataset(spark, folder), *tables)


def get_exported_landing(spark: SparkSession, folder: str) -> Landing:
    """Return a landing zone backed by the exported quote files table."""
    return Landing(Dataset(spark, folder).path(QUOTE_FILES), packed=True)


def create_empty_landing(spark: SparkSession) -> Landing:
    """Create an empty landing zone in a scratch directory."""
    return Landing(make_scratch_path(spark, "landing"))
