"""Tests for atomic warehouse transactions and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from spotbook.jobs.maintenance import compact, find_unreferenced_folders
from spotbook.operators.checkpoints import checkpoint
from spotbook.sources.dataset import Dataset
from spotbook.sources.scratch import make_scratch_path, get_shared_folder
from spotbook.sources.tables import INVESTORS, Table
from spotbook.sources.warehouse import ConflictError, Warehouse
from tests.support import (
    export,
    populate_warehouse,
    make_dataframe,
    collect_sorted_rows,
    stopping_before_publishing,
)

LEFT = Table("left", "n bigint")
RIGHT = Table("right", "n bigint")
DAILY_TABLE = Table("daily", "n bigint, day date", partition_by=("day",))


def test_failed_write_commits_no_tables(spark, warehouse):
    transaction = warehouse.begin()
    transaction.append(LEFT, spark.range(3).toDF("n"))
    transaction.append(RIGHT, spark.range(0, 3, 1, 1).selectExpr("1 div id AS n"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        transaction.commit()
    assert warehouse.read(LEFT).isEmpty()


def test_interrupted_commit_leaves_only_unreferenced_folders(warehouse):
    populate_warehouse(warehouse, {LEFT: [(1,)]})
    with stopping_before_publishing():
        populate_warehouse(warehouse, {LEFT: [(2,)]})
    assert collect_sorted_rows(warehouse.read(LEFT)) == [(1,)]
    assert len(find_unreferenced_folders(warehouse, LEFT)) == 1


def test_snapshot_is_isolated_from_later_commits(warehouse):
    snapshots = []
    for i in range(6):
        snapshots.append(warehouse.snapshot())
        populate_warehouse(warehouse, {LEFT: [(i,)]})
    assert [(snap.version, snap.read(LEFT).count()) for snap in snapshots] == [
        *enumerate(range(6))
    ]


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    first_txn, disjoint_txn, conflicting_txn = (warehouse.begin() for _ in range(3))
    for transaction, table in [
        (first_txn, LEFT),
        (disjoint_txn, RIGHT),
        (conflicting_txn, LEFT),
    ]:
        transaction.append(table, make_dataframe(spark, table, [(1,)]))
    first_txn.commit()
    disjoint_txn.commit()
    with pytest.raises(ConflictError):
        conflicting_txn.commit()
    assert (
        collect_sorted_rows(warehouse.read(LEFT))
        == collect_sorted_rows(warehouse.read(RIGHT))
        == [(1,)]
    )


def test_replace_partitions_preserves_other_partitions(spark, warehouse):
    populate_warehouse(
        warehouse,
        {DAILY_TABLE: [(1, "2025-01-01"), (2, "2025-01-02"), (3, "2025-01-03")]},
    )
    transaction = warehouse.begin()
    second_day_df = make_dataframe(spark, DAILY_TABLE, [(9, "2025-01-02")])
    transaction.replace_partitions(DAILY_TABLE, second_day_df, also=["day=2025-01-03"])
    transaction.commit()
    assert collect_sorted_rows(warehouse.read(DAILY_TABLE)) == [
        (1, date(2025, 1, 1)),
        (9, date(2025, 1, 2)),
    ]


def test_compaction_preserves_rows_and_does_not_modify_export(spark, tmp_path):
    exported_dataset = Dataset(spark, export(tmp_path, {INVESTORS: [(1, "Ann")]}))
    warehouse = Warehouse.working_copy(exported_dataset, INVESTORS)
    for investor_id in (2, 3):
        populate_warehouse(
            warehouse, {INVESTORS: [(investor_id, f"Investor {investor_id}")]}
        )
    assert compact(warehouse, INVESTORS) == {"investors": 2}
    assert len(warehouse.snapshot().folders(INVESTORS)) == 1
    assert collect_sorted_rows(warehouse.read(INVESTORS), "id") == [(1,), (2,), (3,)]
    assert collect_sorted_rows(exported_dataset.read(INVESTORS), "id") == [(1,)]


def test_checkpoints_and_working_copies_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpointed_df = checkpoint(spark.range(3))
    assert make_scratch_path(spark, "copy").startswith(checkpoint_dir)
    assert any(Path(checkpoint_dir).glob("*/rdd-*")) and checkpointed_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
