"""Restatement job that reprices stored valuations using late-arriving quotes."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.conventions import MAX_RATE_AGE
from spotbook.functions.times import timestamp_literal
from spotbook.jobs.common import repartition_for_write
from spotbook.operators.checkpoints import checkpoint, checkpoint_with_metrics
from spotbook.operators.history import with_dates
from spotbook.operators.joins import symmetric_difference, skew_safe_lookup_join
from spotbook.operators.positions import read_spot_positions
from spotbook.operators.restatement import (
    reprice_lines,
    compute_restatement_outcomes,
    get_stored_lines,
)
from spotbook.sources.tables import (
    BLOCKED_RESTATEMENTS,
    HISTORY_TABLES,
    RATES,
    REPLACED_FIGURES,
    VALUATION_HEADERS,
)
from spotbook.sources.warehouse import RowCounts, Transaction, Warehouse


def restate_valuations(
    warehouse: Warehouse, max_age: timedelta = MAX_RATE_AGE
) -> tuple[DataFrame, RowCounts]:
    """Reprice valuations that used an incorrect rate; return the outcomes and written row counts.

    A valuation is restated in full and keeps its ids; its old values go to ``replaced_figures``.
    One that cannot be fully priced is left unchanged and listed in ``blocked_restatements``.
    """
    transaction = warehouse.begin()
    stored_lines = get_stored_lines(
        *map(transaction.read, HISTORY_TABLES), read_spot_positions(transaction)
    )
    lines = checkpoint(reprice_lines(stored_lines, transaction.read(RATES), max_age))
    is_restated = F.col("status") == "restated"
    restated_days = F.collect_set(F.when(is_restated, VALUATION_HEADERS.layout.value()))
    outcomes, metrics = checkpoint_with_metrics(
        compute_restatement_outcomes(lines), days=restated_days
    )

    if metrics["days"]:
        totals = outcomes.filter(is_restated).select("valuation_id", "new_total_usd")
        lines = skew_safe_lookup_join(
            lines, totals, "valuation_id", "semi", spread_by="line_id"
        )
        _stage_restated_valuations(transaction, totals, lines, metrics["days"])
        now = timestamp_literal(datetime.now(UTC))
        transaction.append(REPLACED_FIGURES, lines.withColumn("restated_at", now))
    previously_blocked = transaction.read(BLOCKED_RESTATEMENTS)
    blocked = outcomes.filter(~is_restated).select(*previously_blocked.columns)
    if not symmetric_difference(previously_blocked, blocked).isEmpty():
        transaction.replace(BLOCKED_RESTATEMENTS, blocked)
    return outcomes, transaction.commit()


def _stage_restated_valuations(
    transaction: Transaction, totals: DataFrame, lines: DataFrame, days: list[date]
) -> None:
    """Rewrite the affected day partitions, or all history if it is an unpartitioned export."""
    needs_full_rewrite = not all(map(transaction.is_split, HISTORY_TABLES))
    history = [
        transaction.read(table, None if needs_full_rewrite else days)
        for table in HISTORY_TABLES
    ]
    changes = [
        totals.toDF("id", "total_value_usd"),
        lines.selectExpr("line_id AS id", "market_value_usd", "unrealized_pnl_usd"),
        lines.selectExpr("line_id AS position_valuation_id", "current_rate"),
    ]
    for table, df, updates in zip(HISTORY_TABLES, with_dates(*history), changes):
        join_key, *value_columns = updates.columns
        df = df.join(
            updates.select(join_key, F.struct(*value_columns).alias("new")),
            join_key,
            "left",
        )
        df = df.withColumns(
            {name: F.coalesce(f"new.{name}", name) for name in value_columns}
        )
        if needs_full_rewrite:
            transaction.replace(table, repartition_for_write(table, df))
        else:
            partitions = table.layout.folder_names(days)
            transaction.replace_partitions(
                table, repartition_for_write(table, df), also=partitions
            )
