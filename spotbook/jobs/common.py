"""Helpers shared by the batch jobs."""

import functools
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.operators.arrivals import IncomingBatch
from spotbook.operators.ids import Numbered, number_rows
from spotbook.operators.joins import get_shuffle_partitions
from spotbook.sources.tables import FOREIGN_KEYS, Table
from spotbook.sources.warehouse import Transaction


def assign_surrogate_ids(
    transaction: Transaction, table: Table, df: DataFrame
) -> Numbered:
    """Assign surrogate ids never before used in ``table``, and reserve them in the transaction."""
    counter_key = f"{table.name}.id"
    if counter_key not in transaction.counters:
        transaction.counters[counter_key] = _get_max_id(transaction, table)
    numbered = number_rows(df, table.id_column, after=transaction.counters[counter_key])
    transaction.counters[counter_key] = numbered.last_id
    return numbered


def _get_max_id(transaction: Transaction, table: Table) -> int:
    """Return the highest positive id in the table or the foreign keys referencing it, or 0 if none.

    Foreign keys are included so a new row cannot reuse a deleted id that orphaned rows reference.
    """
    foreign_keys = [
        (child, column) for child, column, parent in FOREIGN_KEYS if parent == table
    ]
    id_sources = [(table, table.id_column), *foreign_keys]
    id_dfs = [
        transaction.read(source).select(column)
        for source, column in id_sources
        if transaction.has(source)
    ]
    if not id_dfs:
        return 0
    used_ids_df = functools.reduce(DataFrame.union, id_dfs).toDF("id")
    max_row = used_ids_df.filter("id > 0").orderBy(F.desc("id")).first()
    return max_row.id if max_row else 0


def filter_new_rows(transaction: Transaction, table: Table, df: DataFrame) -> DataFrame:
    """Return the rows whose key is not yet in the table; keys must be unique within ``df``."""
    if not transaction.has(table):
        return df
    batch = IncomingBatch.of(df, table.key, time=table.key[0])
    return batch.unseen_in(transaction.read(table, batch.days))


def append_new_rows(transaction: Transaction, table: Table, df: DataFrame) -> None:
    """Append the rows whose key is not yet in the table, so that reruns are idempotent."""
    transaction.append(table, filter_new_rows(transaction, table, df))


def repartition_by_time(table: Table, df: DataFrame) -> DataFrame:
    """Range-partition and sort rows to write few files per day, splitting large days over tasks."""
    day_col = table.layout.value()
    time_col = table.layout.column
    # Hash the day to spread late-arriving data, or one task would open a file for every sparse day.
    repartitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df), F.xxhash64(day_col), time_col
    )
    return repartitioned_df.sortWithinPartitions(day_col, time_col)


def repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance rows to write few files per table partition, splitting large ones over tasks."""
    if table.layout:
        df = df.withColumn(table.layout.name, table.layout.value())
    return df.hint("rebalance", *table.folder_columns)


def rewrite_partitions(
    transaction: Transaction,
    table: Table,
    partitions: Collection,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``transform`` to the given ``partitions`` (days or id ranges) and overwrite them.

    An exported table is unpartitioned, so its first update rewrites it fully in the table's layout.
    """
    if not partitions:
        return
    full_rewrite = not transaction.is_split(table)
    updated_df = repartition_for_write(
        table, transform(transaction.read(table, None if full_rewrite else partitions))
    )
    if full_rewrite:
        transaction.replace(table, updated_df)
    else:
        transaction.replace_partitions(
            table, updated_df, also=table.layout.folder_names(partitions)
        )
