"""Jobs that process investor commands: ``OPEN``, ``RENAME`` and ``CLEAR``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.jobs.common import (
    append_new_rows,
    rewrite_partitions,
    filter_new_rows,
    assign_surrogate_ids,
)
from spotbook.operators.checkpoints import checkpoint, checkpoint_with_metrics
from spotbook.operators.joins import skew_safe_lookup_join, upsert
from spotbook.operators.positions import get_spot_position_ids
from spotbook.operators.requests import commands, decide_renames, name_problem
from spotbook.operators.sizes import Sized, checkpoint_and_measure
from spotbook.sources.tables import (
    APPLIED_CLEARS,
    APPLIED_RENAMES,
    FX_POSITIONS,
    INVESTORS,
    POSITIONS,
    REJECTED_INVESTOR_REQUESTS,
)
from spotbook.sources.warehouse import RowCounts, Transaction, Warehouse


def open_investors(warehouse: Warehouse, requests: DataFrame) -> RowCounts:
    """Create the investors named in ``OPEN`` requests if they do not already exist."""
    transaction = warehouse.begin()
    validated = commands(requests, "OPEN").withColumn(
        "reason", name_problem("investor_name")
    )
    stage_new_investors(transaction, validated.filter("reason IS NULL"), "requested_at")
    rejected = validated.filter("reason IS NOT NULL")
    append_new_rows(transaction, REJECTED_INVESTOR_REQUESTS, rejected)
    return transaction.commit()


def stage_new_investors(
    transaction: Transaction, requests: DataFrame, time_column: str
) -> Sized:
    """Stage and return an investor for each new ``investor_name``, dated by its first request."""
    new_investors = (
        requests.groupBy(F.col("investor_name").alias("full_name"))
        .agg(
            F.min(time_column).alias("created_at"),
            F.min(time_column).alias("updated_at"),
        )
        .join(transaction.read(INVESTORS), "full_name", "anti")
    )
    inserted = assign_surrogate_ids(transaction, INVESTORS, new_investors)
    transaction.append(INVESTORS, inserted.rows)
    return inserted


def rename_investors(warehouse: Warehouse, requests: DataFrame) -> RowCounts:
    """Apply the ``RENAME`` requests that keep names unique, and reject the rest with a reason.

    Each request is processed once. If reprocessed, it could claim a name freed by this run.
    """
    transaction = warehouse.begin()
    renames = commands(requests, "RENAME")
    for processed_table in (APPLIED_RENAMES, REJECTED_INVESTOR_REQUESTS):
        renames = filter_new_rows(transaction, processed_table, renames)
    investors = transaction.read(INVESTORS)
    decisions = checkpoint(decide_renames(renames, investors))
    if decisions.isEmpty():
        return RowCounts()
    applied = decisions.filter("reason IS NULL")
    changes = applied.selectExpr(
        "investor_id AS id", "new_name AS full_name", "requested_at AS updated_at"
    )
    renamed = changes.join(investors.select("id", "created_at"), "id")
    transaction.replace(INVESTORS, upsert(investors, renamed, "id"))
    transaction.append(APPLIED_RENAMES, applied)
    transaction.append(
        REJECTED_INVESTOR_REQUESTS, decisions.filter("reason IS NOT NULL")
    )
    return transaction.commit()


def clear_investors(warehouse: Warehouse, requests: DataFrame) -> RowCounts:
    """Delete the spot positions of the investors in ``CLEAR`` requests, keeping their history.

    Each request is applied once, so a rerun does not delete positions opened in the meantime.
    """
    transaction = warehouse.begin()
    new_requests = checkpoint_and_measure(
        filter_new_rows(transaction, APPLIED_CLEARS, commands(requests, "CLEAR"))
    )
    if not new_requests.size:
        return RowCounts()
    transaction.append(APPLIED_CLEARS, new_requests.rows)
    stage_position_deletes(
        transaction, get_investor_position_ids(transaction, new_requests)
    )
    return transaction.commit()


def get_investor_position_ids(transaction: Transaction, requests: Sized) -> DataFrame:
    """Return the ``id`` of every spot position held by the investors named in the requests."""
    names = requests.derive(
        requests.rows.selectExpr("investor_name AS full_name").distinct()
    )
    investors = skew_safe_lookup_join(
        transaction.read(INVESTORS), names, "full_name", "semi", spread_by="id"
    )
    investor_ids = requests.derive(investors.selectExpr("id AS investor_id"))
    return get_spot_position_ids(transaction.read(POSITIONS), investor_ids)


def stage_position_deletes(transaction: Transaction, position_ids: DataFrame) -> None:
    """Delete positions from both position tables, rewriting only the affected id ranges."""
    position_ids, metrics = checkpoint_with_metrics(
        position_ids, ranges=F.collect_set(POSITIONS.layout.value())
    )

    def exclude_deleted(df: DataFrame) -> DataFrame:
        return df.join(position_ids.toDF(df.columns[0]), df.columns[0], "anti")

    for table in (POSITIONS, FX_POSITIONS):
        rewrite_partitions(transaction, table, metrics["ranges"], exclude_deleted)
