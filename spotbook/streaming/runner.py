"""Exactly-once micro-batch writes to a warehouse."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spotbook.sources.warehouse import ConflictError, Transaction, Warehouse

logger = logging.getLogger(__name__)


def get_batch_counter_name(name: str) -> str:
    """Return the name of the transaction counter holding a stream's current or last batch ID."""
    return f"{name}.batch"


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    stage_batch: Callable[[Transaction, DataFrame], None],
    every: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``stage_batch`` on each micro-batch of ``stream_df`` and commit the staged changes.

    The batch ID is committed with the changes, making writes idempotent: if the job stops before
    Spark writes its checkpoint, the replayed batch is detected and changes nothing. If another job
    concurrently modifies one of the same tables, the batch is retried on top of its changes.
    """
    counter_name = get_batch_counter_name(name)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        transaction = warehouse.begin()
        last_committed_id = transaction.counters.get(counter_name, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint of stream {name} is older than the warehouse"
            )
        if batch_id == last_committed_id:
            # A replayed batch must still be evaluated so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        transaction.counters[counter_name] = batch_id
        stage_batch(transaction, batch_df)
        transaction.commit()

    def commit_batch_with_retry(batch_df: DataFrame, batch_id: int) -> None:
        while True:
            try:
                return commit_batch(batch_df, batch_id)
            except ConflictError as conflict:
                logger.info(
                    "Staging batch %d of stream %s again: %s", batch_id, name, conflict
                )

    trigger = {"availableNow": True}
    if every is not None:
        trigger = {"processingTime": f"{every.total_seconds()} seconds"}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch_with_retry)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
