"""Jobs that ingest quotes from the landing zone into the rates table or an archive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.functions.times import utc_day
from spotbook.jobs.common import append_new_rows, repartition_by_time
from spotbook.operators.arrivals import IncomingBatch
from spotbook.operators.checkpoints import checkpoint
from spotbook.operators.joins import repartition_with_salt
from spotbook.operators.quote_files import (
    QUOTE_KEY,
    highest_per_key,
    make_high_water_mark_filter,
    parse_quote_files,
)
from spotbook.sources.landing import Landing
from spotbook.sources.tables import FILE_ARCHIVE, QUARANTINED_FILES, RATE_MARKS, RATES
from spotbook.sources.warehouse import RowCounts, Transaction, Warehouse


def ingest_quotes(
    warehouse: Warehouse, landing: Landing, incremental: bool = False
) -> RowCounts:
    """Append landed quotes that are not yet in the rates table, and quarantine invalid files.

    An ``incremental`` run skips reading files whose filename timestamp is at or before their
    symbol's high watermark. It is much cheaper, but leaves late-arriving files to the next full
    run. The first incremental run derives the watermarks from the rates table; after that, every
    load maintains them in ``rate_marks``.
    """
    transaction, marks = warehouse.begin(), None
    if transaction.has(RATE_MARKS):
        marks = transaction.read(RATE_MARKS)
    elif incremental:
        marks = checkpoint(_get_high_watermarks(transaction.read(RATES)))
    files = landing.read(
        warehouse.spark, make_high_water_mark_filter(marks) if incremental else None
    )
    stage_new_rates(transaction, files, highest_per_key, marks)
    return transaction.commit()


def stage_new_rates(
    transaction: Transaction,
    files: DataFrame,
    one_per_key: Callable[[DataFrame], DataFrame],
    marks: DataFrame | None = None,
) -> None:
    """Stage the files' new quotes in a transaction, deduplicated by ``one_per_key``.

    Only the day partitions covered by the quotes are read. High watermarks are advanced if they
    are passed as ``marks`` or already stored.
    """
    batch = stage_quarantine(transaction, files)
    if not batch.count:
        return
    quotes = batch.rows.filter("status = 'ok'")
    new_rates = batch.unseen_in(
        transaction.read(RATES, batch.days), one_per_key(quotes)
    )
    transaction.append(RATES, repartition_by_time(RATES, new_rates))
    if marks is None and transaction.has(RATE_MARKS):
        marks = transaction.read(RATE_MARKS)
    if marks is not None:
        transaction.replace(
            RATE_MARKS, _get_high_watermarks(marks.union(quotes.select(*QUOTE_KEY)))
        )


def _get_high_watermarks(rates: DataFrame) -> DataFrame:
    return rates.groupBy("symbol").agg(F.max("quoted_at").alias("quoted_at"))


def stage_quarantine(transaction: Transaction, files: DataFrame) -> IncomingBatch:
    """Parse files once, quarantine the invalid ones, and return all rows with their status."""
    body_if_invalid = F.expr("if(status = 'ok', NULL, body)")
    parsed = parse_quote_files(files.select("file_name", "landed_at", "body"))
    batch = IncomingBatch.of(
        parsed.withColumn("body", body_if_invalid), QUOTE_KEY, "quoted_at"
    )
    if batch.count:
        invalid = batch.rows.filter("status <> 'ok'").selectExpr(
            "file_name",
            "landed_at",
            "body",
            "xxhash64(body) AS checksum",
            "status AS reason",
        )
        append_new_rows(transaction, QUARANTINED_FILES, invalid.distinct())
    return batch


def archive_files(warehouse: Warehouse, files: DataFrame) -> RowCounts:
    """Archive files as Parquet by profile and landing day, overwriting the affected partitions.

    A small partition is written as one file, while a large one is spread across many tasks.
    """
    # Escape profile names: directory names restrict characters and conflate empty strings and null.
    partition_columns = {
        "profile": F.expr("coalesce(nullif(url_encode(profile_name), ''), '%')"),
        "day": utc_day("landed_at"),
    }
    # The input partition id also spreads duplicates of a file, and is stable across task retries.
    salt_key = F.struct("file_name", "landed_at", F.spark_partition_id())
    repartitioned = repartition_with_salt(
        files.withColumns(partition_columns), *partition_columns, spread_by=salt_key
    )
    transaction = warehouse.begin()
    transaction.replace_partitions(FILE_ARCHIVE, repartitioned)
    return transaction.commit()
