"""Streaming jobs that update portfolio values from new rates and holdings from new positions."""

import functools
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spotbook.functions import money
from spotbook.jobs.common import rewrite_partitions
from spotbook.jobs.positions import stage_position_requests
from spotbook.operators import pricing
from spotbook.operators.checkpoints import checkpoint, checkpoint_with_metrics
from spotbook.operators.joins import skew_safe_lookup_join, upsert
from spotbook.operators.positions import read_spot_positions
from spotbook.operators.rates import latest_rates
from spotbook.operators.sizes import estimate_or_measure_size
from spotbook.sources.tables import (
    HOLDINGS,
    INVESTORS,
    MARKING_RATES,
    PORTFOLIO_VALUES,
    TableSource,
)
from spotbook.sources.warehouse import Transaction, Warehouse
from spotbook.streaming.runner import start_stream


def start_marking(
    warehouse: Warehouse, rates: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Keep ``portfolio_values`` marked to market for the positions held when the stream starts.

    No maximum rate age applies. Each batch revalues only the portfolios that depend on a changed
    rate and rewrites only their ID range partitions. If no rate changed, no positions are read.
    """
    snapshot = warehouse.snapshot()
    investors = snapshot.read(INVESTORS)
    positions = checkpoint(
        read_spot_positions(snapshot).select(*pricing.POSITION_COLUMNS)
    )

    def stage_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        previous_rates = transaction.read(MARKING_RATES)
        current_rates = checkpoint(latest_rates(batch_df.unionByName(previous_rates)))
        changed_rates = current_rates.join(
            previous_rates, ["symbol", "quoted_at"], "anti"
        )
        if changed_rates.isEmpty():
            return
        valuations, metrics = checkpoint_with_metrics(
            pricing.filter_known_investors(
                _mark_to_market(
                    _get_affected_portfolios(positions, changed_rates), current_rates
                ),
                investors,
            ),
            ranges=F.collect_set(PORTFOLIO_VALUES.layout.value()),
        )
        transaction.replace(MARKING_RATES, current_rates)
        upsert_valuations = functools.partial(
            upsert, changes=valuations, on="investor_id"
        )
        rewrite_partitions(
            transaction, PORTFOLIO_VALUES, metrics["ranges"], upsert_valuations
        )

    return start_stream(warehouse, "marking", rates, stage_batch, every)


def _get_affected_portfolios(positions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return all positions of investors who hold, or may convert through, a symbol in ``rates``."""
    required_symbols = positions.select(
        "investor_id", "position_id", pricing.explode_required_symbols()
    )
    matched = skew_safe_lookup_join(
        required_symbols,
        rates.select("symbol"),
        "symbol",
        "semi",
        spread_by="position_id",
    )
    affected_investors = matched.select("investor_id").distinct()
    return skew_safe_lookup_join(
        positions, affected_investors, "investor_id", "semi", spread_by="position_id"
    )


def _mark_to_market(positions: DataFrame, rates: DataFrame) -> DataFrame:
    return (
        pricing.price_positions(
            positions, estimate_or_measure_size(rates), max_age=None
        )
        .groupBy("investor_id")
        .agg(
            money.total("market_value_usd").alias("total_value_usd"),
            money.total("unrealized_pnl_usd").alias("total_pnl_usd"),
            F.expr("min(least(quoted_at, leg_quoted_at)) AS oldest_quoted_at"),
            F.bool_and("priced").alias("priced"),
        )
        .filter("priced")
    )


def start_position_intake(
    warehouse: Warehouse,
    requests: DataFrame,
    every: timedelta | None = None,
    fold_at: int = 32,
) -> StreamingQuery:
    """Book incoming positions and add them to the holdings; see ``read_current_holdings``.

    Each batch appends only its own subtotals, so its cost does not grow with the stored positions.
    Once ``fold_at`` sets of subtotals accumulate, they are compacted into one row per holding.
    """

    def stage_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        if not transaction.has(HOLDINGS):
            transaction.append(
                HOLDINGS,
                _compute_holding_subtotals(
                    read_spot_positions(transaction), added=False
                ),
            )
        elif len(transaction.folders(HOLDINGS)) >= fold_at:
            transaction.replace(HOLDINGS, read_current_holdings(transaction))
        new_positions = stage_position_requests(transaction, checkpoint(batch_df))
        transaction.append(
            HOLDINGS, _compute_holding_subtotals(new_positions, added=True)
        )

    return start_stream(warehouse, "position_intake", requests, stage_batch, every)


def read_current_holdings(source: TableSource) -> DataFrame:
    """Return totals per investor and symbol, covering both initial and streamed positions."""
    return (
        source.read(HOLDINGS)
        .groupBy("investor_id", "symbol")
        .agg(
            F.sum("position_count").alias("position_count"),
            F.sum("added_count").alias("added_count"),
            money.total("total_amount").alias("total_amount"),
        )
    )


def _compute_holding_subtotals(positions: DataFrame, added: bool) -> DataFrame:
    return positions.groupBy("investor_id", "symbol").agg(
        F.count("*").alias("position_count"),
        F.count_if(F.lit(added)).alias("added_count"),
        money.total("position_amount").alias("total_amount"),
    )
