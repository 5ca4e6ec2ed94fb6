"""Jobs that book position records: new positions, full portfolio loads and amendments."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.conventions import FX_SPOT, MAX_NAME_LENGTH
from spotbook.jobs.common import (
    append_new_rows,
    rewrite_partitions,
    filter_new_rows,
    assign_surrogate_ids,
)
from spotbook.jobs.investors import (
    get_investor_position_ids,
    stage_position_deletes,
    stage_new_investors,
)
from spotbook.operators import requests as records
from spotbook.operators.arrivals import IncomingBatch
from spotbook.operators.checkpoints import checkpoint, checkpoint_with_metrics
from spotbook.operators.joins import symmetric_difference, skew_safe_lookup_join, upsert
from spotbook.operators.positions import read_spot_positions, get_spot_positions
from spotbook.operators.sizes import (
    Sized,
    estimate_size_from_files,
    checkpoint_and_measure,
    estimate_or_measure_size,
)
from spotbook.operators.versions import position_versions
from spotbook.sources.tables import (
    APPLIED_AMENDMENTS,
    BOOKED_REQUESTS,
    FX_POSITIONS,
    INVESTORS,
    POSITION_VERSIONS,
    POSITIONS,
    RATES,
    REJECTED_POSITION_REQUESTS,
)
from spotbook.sources.warehouse import RowCounts, Transaction, Warehouse


def create_positions(warehouse: Warehouse, requests: DataFrame) -> RowCounts:
    """Book valid new positions for known investors and quarantine the rejected records."""
    transaction = warehouse.begin()
    stage_position_requests(transaction, requests)
    return transaction.commit()


def stage_position_requests(transaction: Transaction, requests: DataFrame) -> DataFrame:
    """Stage the writes of ``create_positions`` in a transaction and return the booked positions."""
    create_requests = requests.filter("position_id IS NULL").distinct()
    unbooked = filter_new_rows(transaction, BOOKED_REQUESTS, create_requests)
    validated = records.check_position_requests(unbooked, transaction.read(INVESTORS))
    return _stage_validated_requests(transaction, validated)


def load_portfolios(warehouse: Warehouse, requests: DataFrame) -> RowCounts:
    """Replace the spot positions of every investor who submits a valid position in a quoted pair.

    Unknown investors are created. Other asset types and the valuation history are unchanged.
    A position already booked from one of these records keeps its id, so reruns are idempotent
    and positions stay linked to their valuations.
    """
    transaction = warehouse.begin()
    quoted_symbols = (
        transaction.read(RATES).selectExpr("symbol", "true AS quoted").distinct()
    )
    create_requests = requests.filter("position_id IS NULL").distinct()
    submitted = checkpoint_and_measure(
        records.with_violations(
            skew_safe_lookup_join(
                create_requests,
                quoted_symbols,
                "symbol",
                "left",
                spread_by="request_id",
            ),
            unknown_pair=F.expr("symbol IS NOT NULL AND quoted IS NULL"),
            name_too_long=F.length("investor_name") > MAX_NAME_LENGTH,
        )
    )
    validated = submitted.rows
    accepted = records.accepted(submitted.rows)
    ids_to_delete = get_investor_position_ids(transaction, submitted.derive(accepted))
    if transaction.has(BOOKED_REQUESTS):
        join_keys = list(BOOKED_REQUESTS.key)
        ledger = IncomingBatch.of(accepted, join_keys, join_keys[0]).counterparts(
            transaction.read(BOOKED_REQUESTS)
        )
        booked = ledger.join(accepted, join_keys, "semi").withColumnRenamed(
            "position_id", "id"
        )
        retained = checkpoint(booked.join(ids_to_delete, "id", "semi"))
        ids_to_delete = ids_to_delete.join(retained, "id", "anti")
        validated = validated.join(retained, join_keys, "anti")
    stage_position_deletes(transaction, ids_to_delete)
    existing = estimate_size_from_files(transaction.read(INVESTORS))
    inserted = stage_new_investors(transaction, accepted, "received_at")
    investors = Sized(
        existing.rows.unionByName(inserted.rows), existing.size + inserted.size
    )
    _stage_validated_requests(
        transaction, records.with_investor_id(validated, investors)
    )
    return transaction.commit()


def amend_positions(warehouse: Warehouse, requests: DataFrame) -> RowCounts:
    """Update stored spot positions with their latest valid amendment.

    Applied amendments are tracked, so a late-arriving one never overwrites a newer one. Only the
    id ranges referenced by amendments are read, and only those that change are rewritten.
    """
    transaction = warehouse.begin()
    id_ranges = F.collect_set(FX_POSITIONS.layout.value())
    amendments = requests.filter("position_id IS NOT NULL").distinct()
    amendments, amendment_metrics = checkpoint_with_metrics(
        amendments, ranges=id_ranges
    )
    read_pruned = functools.partial(transaction.read, only=amendment_metrics["ranges"])
    immutable_fields = get_spot_positions(
        read_pruned(POSITIONS), read_pruned(FX_POSITIONS)
    ).select("position_id", "investor_id", "asset_type", "created_at")
    validated = _validate_amendments(amendments, immutable_fields)
    applied = read_pruned(APPLIED_AMENDMENTS)
    last_applied = applied.selectExpr(
        "position_id", "struct(received_at, request_id) AS in_force"
    )
    changes, change_metrics = checkpoint_with_metrics(
        records.latest_per_position(records.accepted(validated))
        .join(last_applied, "position_id", "left")
        .filter("in_force IS NULL OR in_force < struct(received_at, request_id)")
        .selectExpr("*", "position_id AS id", "received_at AS updated_at"),
        ranges=id_ranges,
    )
    for table in (POSITIONS, FX_POSITIONS, APPLIED_AMENDMENTS):
        upsert_changes = functools.partial(upsert, changes=changes, on=table.id_column)
        rewrite_partitions(transaction, table, change_metrics["ranges"], upsert_changes)
    _stage_rejected_requests(transaction, validated)
    return transaction.commit()


def record_versions(warehouse: Warehouse, requests: DataFrame) -> RowCounts:
    """Maintain ``position_versions``, the amendment history of each spot position's terms.

    Version 1 holds the terms stored when this job first sees a position, so run it before
    ``amend_positions``. Existing versions are kept; late-arriving amendments are inserted in order.
    """
    transaction = warehouse.begin()
    existing = transaction.read(POSITION_VERSIONS)
    spot_positions = read_spot_positions(transaction)
    columns = ["position_id", "investor_id", *records.POSITION_TERMS]
    first_versions = existing.filter("version = 1").select(*columns)
    unversioned = spot_positions.join(first_versions, "position_id", "anti").select(
        *columns
    )
    originals = estimate_or_measure_size(first_versions.union(unversioned))
    owners = originals.derive(originals.rows.select("position_id", "investor_id"))
    validated = _validate_amendments(
        requests.filter("position_id IS NOT NULL").distinct(), owners
    )

    columns += ["request_id", "valid_from"]
    accepted = records.accepted(validated).withColumnRenamed(
        "received_at", "valid_from"
    )
    amendments = accepted.select(*columns).union(
        existing.filter("version > 1").select(*columns)
    )
    versions = checkpoint(position_versions(originals.rows, amendments.distinct()))
    id_range = POSITION_VERSIONS.layout.value()
    changed_ranges = (
        symmetric_difference(versions, existing).agg(F.collect_set(id_range)).first()[0]
    )
    replacements = versions.filter(id_range.isin(changed_ranges))
    rewrite_partitions(
        transaction, POSITION_VERSIONS, changed_ranges, lambda _: replacements
    )
    _stage_rejected_requests(transaction, validated)
    return transaction.commit()


def _validate_amendments(
    amendments: DataFrame, positions: DataFrame | Sized
) -> DataFrame:
    """Join amendments to their positions and annotate them with any violations."""
    joined = skew_safe_lookup_join(
        amendments, positions, "position_id", "left", spread_by="request_id"
    )
    return checkpoint(
        records.with_violations(joined, unknown_position=F.isnull("investor_id"))
    )


def _stage_validated_requests(
    transaction: Transaction, validated: DataFrame
) -> DataFrame:
    """Book accepted records with new ids, quarantine the rest, and return the booked positions."""
    with_ids = assign_surrogate_ids(transaction, POSITIONS, validated).rows
    booked = records.accepted(with_ids).withColumns(
        {
            "position_id": F.col("id"),
            "asset_type": F.lit(FX_SPOT),
            "created_at": F.col("received_at"),
            "updated_at": F.col("received_at"),
        }
    )
    for table in (POSITIONS, FX_POSITIONS, BOOKED_REQUESTS):
        transaction.append(table, booked)
    _stage_rejected_requests(transaction, with_ids)
    return booked


def _stage_rejected_requests(transaction: Transaction, validated: DataFrame) -> None:
    rejected = records.rejected(validated)
    append_new_rows(transaction, REJECTED_POSITION_REQUESTS, rejected)
