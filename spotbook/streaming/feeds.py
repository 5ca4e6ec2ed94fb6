"""Streaming jobs for rate service responses, which may arrive out of order or more than once.

Responses are deduplicated against the rows that earlier batches stored for the same days rather
than against streaming state, so late responses are never dropped.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spotbook.jobs.common import repartition_for_write, filter_new_rows
from spotbook.jobs.fetch import filter_new_revisions
from spotbook.operators.arrivals import IncomingBatch
from spotbook.operators.checkpoints import checkpoint, checkpoint_with_metrics
from spotbook.operators.quote_files import QUOTE_KEY
from spotbook.operators.responses import (
    BURST_GAP,
    classify_responses,
    error_bursts,
    merge_error_spans,
    parse_responses,
    extract_latest_quotes,
)
from spotbook.sources import tables
from spotbook.sources.landing import Landing
from spotbook.sources.warehouse import Transaction, Warehouse
from spotbook.streaming.runner import get_batch_counter_name, start_stream


def start_landing(
    warehouse: Warehouse,
    responses: DataFrame,
    landing: Landing,
    every: timedelta | None = None,
    name: str = "landing",
) -> StreamingQuery:
    """Write quotes to the landing zone, quarantine failures, and update ``feed_status`` per pair.

    Landing zone writes are not transactional, so bundles are labelled with their batch ID. A batch
    replayed after a restart writes only the quotes that its previous attempt did not.
    """

    def stage_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        parsed = checkpoint(parse_responses(batch_df))
        incoming = IncomingBatch.of(
            extract_latest_quotes(parsed), QUOTE_KEY, "quoted_at"
        )
        existing = incoming.counterparts(
            transaction.read(tables.LANDED_RESPONSES, incoming.days)
        )
        new_quotes = checkpoint(filter_new_revisions(incoming.rows, existing))
        failures = parsed.filter("status <> 'quote'").distinct()
        failures = filter_new_rows(transaction, tables.FAILED_RESPONSES, failures)

        label = f"{name}-{transaction.counters[get_batch_counter_name(name)]}"
        already_landed = landing.bundled_quotes(warehouse.spark, label)
        landing.add_bundle(
            new_quotes.join(already_landed, [*QUOTE_KEY, "revision"], "anti"), label
        )
        transaction.append(
            tables.LANDED_RESPONSES,
            repartition_for_write(tables.LANDED_RESPONSES, new_quotes),
        )
        transaction.append(tables.FAILED_RESPONSES, failures)
        status = _merge_feed_status(
            transaction.read(tables.FEED_STATUS), new_quotes, failures
        )
        transaction.replace(tables.FEED_STATUS, status)

    return start_stream(warehouse, name, responses, stage_batch, every)


def _merge_feed_status(
    status: DataFrame, quotes: DataFrame, failures: DataFrame
) -> DataFrame:
    """Merge new quotes and failures into the feed status without double-counting revised quotes."""
    successes = quotes.selectExpr(
        "symbol AS pair",
        "bigint(landed_revision IS NULL) AS landed_count",
        "quoted_at AS last_quoted_at",
        "revision AS last_response_id",
        "rate AS last_rate",
    )
    return (
        status.unionByName(successes, allowMissingColumns=True)
        .unionByName(
            failures.selectExpr("pair", "1L AS failed_count"), allowMissingColumns=True
        )
        .groupBy("pair")
        .agg(
            F.expr("coalesce(sum(landed_count), 0) AS landed_count"),
            F.expr("coalesce(sum(failed_count), 0) AS failed_count"),
            F.expr(
                "max(struct(last_quoted_at, last_response_id, last_rate)) AS latest"
            ),
        )
        .select("pair", "landed_count", "failed_count", "latest.*")
    )


def start_error_bursts(
    warehouse: Warehouse,
    responses: DataFrame,
    every: timedelta | None = None,
    gap: timedelta = BURST_GAP,
) -> StreamingQuery:
    """Maintain ``feed_error_bursts``; ``gap`` must not change for the lifetime of the warehouse.

    Bursts are recomputed from one summary row per pair and time bucket rather than from raw errors,
    so merging two bursts when a late error arrives is cheap. A batch with no new errors writes
    nothing.
    """

    def stage_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        rejected = classify_responses(batch_df).filter("turned_away")
        errors = filter_new_rows(transaction, tables.FEED_ERRORS, rejected)
        errors, metrics = checkpoint_with_metrics(errors, count="count(*)")
        if not metrics["count"]:
            return
        spans = checkpoint(
            merge_error_spans(errors, transaction.read(tables.FEED_ERROR_SPANS), gap)
        )
        transaction.append(
            tables.FEED_ERRORS, repartition_for_write(tables.FEED_ERRORS, errors)
        )
        transaction.replace(tables.FEED_ERROR_SPANS, spans)
        transaction.replace(tables.FEED_ERROR_BURSTS, error_bursts(spans, gap))

    return start_stream(warehouse, "error_bursts", responses, stage_batch, every)
