"""Tables derived from the stream of stored rates, which may be out of order or arbitrarily late."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spotbook.conventions import MAX_RATE_AGE
from spotbook.days import HOUR
from spotbook.functions.times import time_bucket_start, utc_month
from spotbook.operators.bars import merge_bars, rate_bars
from spotbook.operators.checkpoints import checkpoint, checkpoint_with_metrics
from spotbook.operators.freshness import quoted_spans, find_quote_gaps
from spotbook.operators.joins import upsert
from spotbook.operators.positions import read_spot_positions
from spotbook.operators.rates import filter_usable_rates
from spotbook.sources.tables import (
    HOURLY_BARS,
    LATEST_RATES,
    QUOTED_SPANS,
    STALE_RATE_ALERTS,
)
from spotbook.sources.warehouse import Transaction, Warehouse
from spotbook.streaming.runner import start_stream


def start_latest_rates(
    warehouse: Warehouse, rates: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert each symbol's latest usable rate into ``latest_rates``; state is a row per symbol."""
    latest = (
        filter_usable_rates(rates)
        .groupBy("symbol")
        .agg(
            F.max_by("rate", "quoted_at").alias("rate"),
            F.max("quoted_at").alias("quoted_at"),
            F.count("*").alias("quote_count"),
        )
    )

    def stage_batch(transaction: Transaction, updates: DataFrame) -> None:
        existing = transaction.read(LATEST_RATES)
        transaction.replace(
            LATEST_RATES, upsert(existing, checkpoint(updates), "symbol")
        )

    return start_stream(
        warehouse, "latest_rates", latest, stage_batch, every, output_mode="update"
    )


def start_hourly_bars(
    warehouse: Warehouse, rates: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Incrementally update ``hourly_bars``.

    A bar can change at any time, so streaming state would never expire. Instead, each batch's bars
    are merged into the stored ones, and only the affected month partitions are rewritten.
    """

    def stage_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        bars = rate_bars(
            batch_df, time_bucket_start("quoted_at", HOUR).alias("hour_start")
        )
        bars, metrics = checkpoint_with_metrics(
            bars.withColumn("month", utc_month("hour_start")),
            months="collect_set(month)",
        )
        existing = transaction.read(HOURLY_BARS).filter(
            F.col("month").isin(metrics["months"])
        )
        merged = merge_bars(existing.unionByName(bars), "hour_start", "month")
        transaction.replace_partitions(HOURLY_BARS, merged.hint("rebalance", "month"))

    return start_stream(warehouse, "hourly_bars", rates, stage_batch, every)


def start_stale_rate_alerts(
    warehouse: Warehouse,
    rates: DataFrame,
    every: timedelta | None = None,
    max_age: timedelta = MAX_RATE_AGE,
) -> StreamingQuery:
    """Maintain ``stale_rate_alerts`` for the symbols held when the stream starts.

    Staleness is measured against the latest event time across all symbols. Alerts are recomputed
    from each day's first and last quote, so a late rate can correct or retract an alert.
    ``max_age`` must not change between runs.
    """
    investor_counts = checkpoint(
        read_spot_positions(warehouse.snapshot())
        .groupBy("symbol")
        .agg(F.count_distinct("investor_id").alias("investor_count"))
    )

    def stage_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        spans, metrics = checkpoint_with_metrics(
            quoted_spans(batch_df, max_age, transaction.read(QUOTED_SPANS)),
            clock="coalesce(max(unix_micros(last_at)), 0)",
        )
        alerts = find_quote_gaps(
            spans, F.timestamp_micros(F.lit(metrics["clock"])), max_age
        ).selectExpr("symbol", "stale_from AS alert_at", "stale_until AS cleared_at")
        transaction.replace(QUOTED_SPANS, spans)
        transaction.replace(STALE_RATE_ALERTS, alerts.join(investor_counts, "symbol"))

    return start_stream(warehouse, "stale_rate_alerts", rates, stage_batch, every)
