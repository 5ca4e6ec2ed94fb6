"""Views, summaries and audits of the stored positions."""

from pyspark.sql import DataFrame, SparkSession

from spotbook.jobs.reporting import register_positions_view
from spotbook.operators import audits, positions
from spotbook.operators.market_checks import compare_entry_rates_to_market
from spotbook.plans.inputs import read, read_rates, read_spot
from spotbook.sources.dataset import Dataset
from spotbook.sources.tables import FX_POSITIONS, POSITIONS


def fx_positions_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the denormalised spot positions and register them as a SQL view."""
    return register_positions_view(Dataset(spark, folder))


def position_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise position count, total amount and date range per investor and pair."""
    fx_positions = positions.join_fx_positions(
        *read(spark, folder, POSITIONS, FX_POSITIONS)
    )
    return positions.summarise_holdings(fx_positions)


def running_net_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running net position and break-even rate per investor and pair."""
    return positions.compute_running_holdings(read_spot(spark, folder))


def realised_pnl_fifo(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each holding's realised P&L and remaining open position using FIFO lot matching."""
    return positions.compute_fifo_pnl(read_spot(spark, folder))


def approx_distinct_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many distinct investors opened positions in each pair, per month and overall."""
    return positions.estimate_holders(*read(spark, folder, POSITIONS))


def check_entry_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each position's entry rate with the market rate as of its opening time."""
    return compare_entry_rates_to_market(
        read_spot(spark, folder), read_rates(spark, folder)
    )


def audit_stored_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the asset type, currency codes and symbol of each stored position."""
    return audits.find_position_violations(
        *read(spark, folder, POSITIONS, FX_POSITIONS)
    )


def audit_orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find position and valuation rows whose foreign keys reference a missing row."""
    return audits.find_orphan_rows(Dataset(spark, folder))


def audit_table_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows violating each key and check constraint, since Parquet enforces none."""
    return audits.constraint_report(Dataset(spark, folder))
