"""Warehouse maintenance jobs: database import, export and compaction."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spotbook.functions.times import timestamp_at
from spotbook.jobs.common import repartition_for_write
from spotbook.operators.checkpoints import checkpoint
from spotbook.operators.history import with_dates
from spotbook.sources.database import Database
from spotbook.sources.dataset import Dataset
from spotbook.sources.tables import BOOK_TABLES, HISTORY_TABLES, Table, TableSource
from spotbook.sources.warehouse import RowCounts, Transaction, Warehouse


def import_database(
    warehouse: Warehouse, database: Database, tables: Iterable[Table] = BOOK_TABLES
) -> RowCounts:
    """Copy tables from a database into a warehouse, skipping those that already exist."""
    transaction = warehouse.begin()
    missing_tables = [table for table in tables if not transaction.has(table)]
    source_dfs = {
        table: database.read(warehouse.spark, table) for table in missing_tables
    }
    if source_dfs.keys() >= set(HISTORY_TABLES):
        _stage_history(
            transaction, [checkpoint(source_dfs.pop(table)) for table in HISTORY_TABLES]
        )
    for table, df in source_dfs.items():
        transaction.append(table, df)
    return transaction.commit()


def copy_valuations(
    warehouse: Warehouse, source: TableSource, date_filter: Column
) -> RowCounts:
    """Append complete valuations whose ``valuation_date`` matches the filter, preserving ids."""
    transaction = warehouse.begin()
    _stage_history(
        transaction, [source.read(table) for table in HISTORY_TABLES], date_filter
    )
    return transaction.commit()


def _stage_history(
    transaction: Transaction,
    history: list[DataFrame],
    date_filter: Column | str = "true",
) -> None:
    for table, df in zip(HISTORY_TABLES, with_dates(*history)):
        transaction.append(table, repartition_for_write(table, df.filter(date_filter)))


def export_tables(
    warehouse: Warehouse, target: Dataset, tables: Iterable[Table] = BOOK_TABLES
) -> None:
    """Export tables from a single snapshot to a new dataset that the built-in queries can read."""
    snapshot = warehouse.snapshot()
    for table in tables:
        snapshot.read(table).to(StructType.fromDDL(table.schema)).write.parquet(
            target.path(table)
        )


def compact(warehouse: Warehouse, table: Table) -> RowCounts:
    """Compact the folders a table has accumulated across runs or batches, keeping its layout."""
    transaction = warehouse.begin()
    if not transaction.folders(table):
        return RowCounts()
    df = transaction.read_written(table)
    if table.layout and table.layout.column not in df.columns:
        # Valuation lines and details have no date column, so derive it from the partition path.
        day = F.regexp_extract("_metadata.file_path", r"/day=([\d-]+)/[^/]*$", 1)
        df = df.withColumn(table.layout.column, timestamp_at(day.try_cast("date")))
    transaction.replace_written(table, repartition_for_write(table, df))
    return transaction.commit()


def find_unreferenced_folders(warehouse: Warehouse, table: Table) -> list[str]:
    """Return the table's folders that the latest version does not reference.

    They hold older versions or the output of aborted or in-progress runs. The library never
    deletes them; use a retention policy whose period outlasts every reader and job.
    """
    pattern = f"{warehouse.root}/{table.name}" + "/*=*" * (
        1 + len(table.folder_columns)
    )
    existing = warehouse.files.glob(pattern)
    referenced = {
        warehouse.files.absolute(folder)
        for folder in warehouse.snapshot().folders(table)
    }
    return sorted(set(existing) - referenced)
