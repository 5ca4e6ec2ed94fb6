"""Streaming jobs for quote files in the landing zone.

Keys are looked up in the stored data for the days a batch touches rather than in streaming state.
Late quotes are never dropped, memory does not grow with the key count, and files can be replayed.
"""

import functools
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spotbook.days import micros
from spotbook.functions.times import micros_between
from spotbook.jobs.common import append_new_rows, repartition_by_time, filter_new_rows
from spotbook.jobs.ingest import stage_new_rates
from spotbook.operators.checkpoints import checkpoint_with_metrics
from spotbook.operators.quote_files import (
    LATE_THRESHOLD,
    QUOTE_KEY,
    first_landed_per_key,
    highest_per_key,
    get_valid_quotes,
)
from spotbook.sources.landing import Landing
from spotbook.sources.tables import LATE_QUOTES, TIMELY_QUOTES
from spotbook.sources.warehouse import Transaction, Warehouse
from spotbook.streaming.runner import start_stream


def start_ingest(
    warehouse: Warehouse,
    landing: Landing,
    every: timedelta | None = None,
    name: str = "ingest",
) -> StreamingQuery:
    """Append new quotes to the rates table, keeping the first to arrive for each key."""
    stage_batch = functools.partial(stage_new_rates, one_per_key=first_landed_per_key)
    return _start_landing_zone_stream(warehouse, name, landing, stage_batch, every)


def start_dedupe(
    warehouse: Warehouse,
    landing: Landing,
    every: timedelta | None = None,
    name: str = "dedupe",
    late_after: timedelta = LATE_THRESHOLD,
) -> StreamingQuery:
    """Deduplicate on-time quotes and route the rest to the late quotes table.

    A quote is on time if its event time is within ``late_after`` of its arrival time, so a batch
    only looks up keys from nearby days. Duplicates within a batch are combined before the shuffle.
    """

    def stage_batch(transaction: Transaction, files: DataFrame) -> None:
        quotes = get_valid_quotes(files).select(
            *QUOTE_KEY, "rate", "file_name", "landed_at"
        )
        quotes, metrics = checkpoint_with_metrics(quotes, count="count(*)")
        if not metrics["count"]:
            return
        is_late = F.abs(micros_between("quoted_at", "landed_at")) > micros(late_after)
        on_time = filter_new_rows(
            transaction, TIMELY_QUOTES, highest_per_key(quotes.filter(~is_late))
        )
        transaction.append(TIMELY_QUOTES, repartition_by_time(TIMELY_QUOTES, on_time))
        append_new_rows(transaction, LATE_QUOTES, quotes.filter(is_late).distinct())

    return _start_landing_zone_stream(warehouse, name, landing, stage_batch, every)


def _start_landing_zone_stream(
    warehouse: Warehouse,
    name: str,
    landing: Landing,
    stage_batch: Callable[[Transaction, DataFrame], None],
    every: timedelta | None,
) -> StreamingQuery:
    """Start a landing zone stream, adding the files that Spark's readers skip to every batch."""

    def stage_all_files(transaction: Transaction, batch_df: DataFrame) -> None:
        skipped_files = landing.overlooked_files(batch_df.sparkSession)
        stage_batch(
            transaction, batch_df.select(*skipped_files.columns).union(skipped_files)
        )

    return start_stream(
        warehouse, name, landing.watch(warehouse.spark), stage_all_files, every
    )
