"""Queries that validate and apply investor and position change requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotbook.jobs import investors as investor_jobs
from spotbook.jobs import positions as position_jobs
from spotbook.operators.positions import (
    read_spot_positions,
    summarise_holdings,
    join_fx_positions,
)
from spotbook.operators.requests import (
    POSITION_TERMS,
    check_position_requests,
    unknown_names,
)
from spotbook.plans.inputs import read, working_copy
from spotbook.sources import tables
from spotbook.sources.tables import (
    FX_POSITIONS,
    INVESTOR_REQUESTS,
    INVESTORS,
    PORTFOLIO_TABLES,
    POSITION_REQUESTS,
    POSITIONS,
)
from spotbook.sources.warehouse import Snapshot


def validate_position_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each position request and list all of its rule violations."""
    validated = check_position_requests(
        *read(spark, folder, POSITION_REQUESTS, INVESTORS)
    )
    return validated.selectExpr(
        "request_id", "size(violations) = 0 AS valid", "violations"
    )


def unknown_investor_names(spark: SparkSession, folder: str) -> DataFrame:
    """List requested names that match no investor, with suggested matches for likely typos."""
    investor_requests, position_requests = (
        requests.select("request_id", "investor_name").distinct()
        for requests in read(spark, folder, INVESTOR_REQUESTS, POSITION_REQUESTS)
    )
    return unknown_names(
        investor_requests.union(position_requests), *read(spark, folder, INVESTORS)
    )


def create_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Insert valid new positions for existing investors and return the inserted rows."""
    warehouse = working_copy(spark, folder, *PORTFOLIO_TABLES)
    position_jobs.create_positions(warehouse, *read(spark, folder, POSITION_REQUESTS))
    booked = _read_booked_positions(warehouse.snapshot())
    return booked.select("request_id", "position_id", "investor_id", *POSITION_TERMS)


def load_investor_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Replace investors' spot positions with those they submitted, and summarise the new ones."""
    warehouse = working_copy(spark, folder, tables.RATES, *PORTFOLIO_TABLES)
    position_jobs.load_portfolios(warehouse, *read(spark, folder, POSITION_REQUESTS))
    snapshot = warehouse.snapshot()
    holdings = summarise_holdings(_read_booked_positions(snapshot))
    investors = _read_investors_with_new_flag(snapshot).withColumnsRenamed(
        {"id": "investor_id", "is_new": "new_investor"}
    )
    metric_columns = holdings.drop("investor_id", "symbol").columns
    investor_holdings = holdings.join(investors, "investor_id")
    return investor_holdings.select(
        "full_name", "symbol", "new_investor", *metric_columns
    )


def amend_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge amendments and return all spot positions with an ``amended`` flag."""
    warehouse = working_copy(spark, folder, POSITIONS, FX_POSITIONS)
    position_jobs.amend_positions(warehouse, *read(spark, folder, POSITION_REQUESTS))
    snapshot = warehouse.snapshot()
    spot_positions = read_spot_positions(snapshot).selectExpr(
        "position_id AS id", "investor_id", *POSITION_TERMS, "created_at", "updated_at"
    )
    return _with_membership_flag(
        spot_positions,
        "amended",
        snapshot.read(tables.APPLIED_AMENDMENTS).select("position_id"),
    )


def position_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each spot position for point-in-time queries."""
    warehouse = working_copy(spark, folder, POSITIONS, FX_POSITIONS)
    position_jobs.record_versions(warehouse, *read(spark, folder, POSITION_REQUESTS))
    return warehouse.read(tables.POSITION_VERSIONS)


def delete_investor_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the spot positions of investors with a CLEAR request and return the remaining rows."""
    warehouse = working_copy(spark, folder, *PORTFOLIO_TABLES)
    investor_jobs.clear_investors(warehouse, *read(spark, folder, INVESTOR_REQUESTS))
    snapshot = warehouse.snapshot()
    return join_fx_positions(
        snapshot.read(POSITIONS), snapshot.read(FX_POSITIONS), "full"
    ).select("position_id", "investor_id", "asset_type", "symbol", "position_amount")


def upsert_investors(spark: SparkSession, folder: str) -> DataFrame:
    """Get or create investors by name in bulk and return all investors with an ``is_new`` flag."""
    warehouse = working_copy(spark, folder, INVESTORS)
    investor_jobs.open_investors(warehouse, *read(spark, folder, INVESTOR_REQUESTS))
    investors = _read_investors_with_new_flag(warehouse.snapshot())
    return investors.select("full_name", "id", "created_at", "updated_at", "is_new")


def rename_investors(spark: SparkSession, folder: str) -> DataFrame:
    """Apply renames that keep names unique and return all investors with a ``renamed`` flag."""
    warehouse = working_copy(spark, folder, INVESTORS)
    investor_jobs.rename_investors(warehouse, *read(spark, folder, INVESTOR_REQUESTS))
    snapshot = warehouse.snapshot()
    renamed_ids = snapshot.read(tables.APPLIED_RENAMES).select("investor_id")
    return _with_membership_flag(snapshot.read(INVESTORS), "renamed", renamed_ids)


def _read_booked_positions(after: Snapshot) -> DataFrame:
    new_positions = join_fx_positions(
        after.read_written(POSITIONS), after.read_written(FX_POSITIONS)
    )
    return new_positions.join(after.read(tables.BOOKED_REQUESTS), "position_id")


def _read_investors_with_new_flag(after: Snapshot) -> DataFrame:
    return _with_membership_flag(
        after.read(INVESTORS), "is_new", after.read_written(INVESTORS).select("id")
    )


def _with_membership_flag(
    rows: DataFrame, flag_column: str, ids: DataFrame
) -> DataFrame:
    """Add a boolean column flagging rows whose ``id`` is in ``ids``, which must be distinct."""
    flagged_ids = ids.toDF("id").withColumn(flag_column, F.lit(True))
    return rows.join(flagged_ids, "id", "left").fillna(False, [flag_column])
