"""Skew-safe window operations for series that are too large for one task.

Partitioning a window by key alone would send a hot symbol or investor to a single task. Instead,
each series is split into slices, values that cross slice boundaries are computed from one summary
row per slice, and row-level windows are partitioned by key and slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spotbook.functions import ColumnOrName
from spotbook.functions.times import is_weekday
from spotbook.operators.checkpoints import checkpoint, checkpoint_with_metrics
from spotbook.operators.joins import skew_safe_lookup_join, get_shuffle_partitions

# Window frames.
PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)

# Slices are 2 ** bits microseconds wide: from 19 hours down to 4 milliseconds.
_SLICE_BITS = (36, 30, 24, 18, 12)
_MIN_SKEW_THRESHOLD = 2 ** _SLICE_BITS[-1]

# Per side: the offset window function, and the aggregate that picks an adjacent slice's nearest row.
_OFFSET_FUNCTIONS = {"previous": F.lag, "next": F.lead}
_NEAREST_AGGREGATES = {"previous": F.max_by, "next": F.min_by}


def explode_weekdays(df: DataFrame, start_date: Column, end_date: Column) -> DataFrame:
    """Explode each row into one ``day`` per weekday from ``start_date`` through ``end_date``."""
    days = F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date)))
    return df.withColumn("day", days).filter(is_weekday("day"))


@dataclass(frozen=True)
class TimeSlices:
    """Adaptive time slices that limit each key's rows per slice to the average partition size.

    ``summaries`` has one row per key and ``_slice``. ``crowded`` lists, for each successive slice
    width, the start times of the skewed slices that are subdivided further.
    """

    summaries: DataFrame
    crowded: list[list[int]]

    @classmethod
    def of(
        cls, df: DataFrame, key: str, stamp: ColumnOrName, *aggregates: Column
    ) -> Self:
        """Aggregate rows by key and time slice, repeatedly subdividing skewed slices.

        There are always fewer skewed slices than partitions, so they are safe to collect.
        """
        skewed_starts = []
        while True:
            grouped = df.groupBy(
                key, _slice_start(stamp, skewed_starts).alias("_slice")
            )
            summaries, metrics = checkpoint_with_metrics(
                grouped.agg(F.count("*").alias("_rows"), *aggregates),
                largest="coalesce(max(_rows), 0)",
                total="coalesce(sum(_rows), 0)",
            )
            skew_threshold = max(
                metrics["total"] // get_shuffle_partitions(df), _MIN_SKEW_THRESHOLD
            )
            if metrics["largest"] <= skew_threshold or len(skewed_starts) + 1 == len(
                _SLICE_BITS
            ):
                return cls(summaries, skewed_starts)
            skewed_slices = summaries.filter(F.col("_rows") > skew_threshold).select(
                "_slice"
            )
            skewed_starts.append([start for (start,) in skewed_slices.collect()])

    def start(self, timestamp: ColumnOrName) -> Column:
        """Return the ``_slice`` value (start in epoch microseconds) for a timestamp."""
        return _slice_start(timestamp, self.crowded)


def _slice_start(timestamp: ColumnOrName, skewed_starts: list[list[int]]) -> Column:
    width_bits = _SLICE_BITS[: len(skewed_starts) + 1]
    *coarser_starts, finest_start = (
        F.unix_micros(timestamp).bitwiseAND(-(2**bits)) for bits in width_bits
    )
    unsplit_starts = (
        F.when(~start.isin(skewed), start)
        for start, skewed in zip(coarser_starts, skewed_starts)
    )
    return F.coalesce(*unsplit_starts, finest_start)


def _slice_window(key: str) -> WindowSpec:
    """Return a window partitioned by key and slice.

    The leading hash speeds up the sort by resolving most comparisons on the first column.
    """
    return Window.partitionBy(F.xxhash64(key, "_slice"), key, "_slice")


def as_of_join(
    probes: DataFrame,
    series: DataFrame,
    key: str,
    *,
    at: str,
    stamp: str,
    sparse: bool = False,
) -> DataFrame:
    """Join each probe row to the latest series row with the same key and ``stamp`` <= ``at``.

    Series columns are null for unmatched probes. On both sides, key and timestamp must be unique
    together, and nulls are not allowed. Set ``sparse`` if the probes cover little of the series'
    time range: rows outside the probed slices are then only aggregated, not shuffled.
    """
    series_cols = [name for name in series.columns if name != key]

    def forward_fill(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.last(name, ignorenulls=True).over(window) for name in series_cols
        }

    combined = probes.unionByName(series, allowMissingColumns=True)
    event_time = F.coalesce(at, stamp)
    last_row_aggs = (F.max_by(name, stamp).alias(name) for name in series_cols)
    slices = TimeSlices.of(
        combined, key, event_time, F.count(at).alias("_probes"), *last_row_aggs
    )
    combined = combined.withColumn("_slice", slices.start(event_time))
    if sparse:
        probed_slices = slices.summaries.filter("_probes > 0").select(key, "_slice")
        combined = skew_safe_lookup_join(
            combined, probed_slices, probed_slices.columns, "semi", spread_by=event_time
        )

    prior_slices_window = (
        Window.partitionBy(key).orderBy("_slice").rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    seed_rows = slices.summaries.select(key, "_slice", *series_cols).withColumns(
        forward_fill(prior_slices_window)
    )
    probes_last_window = _slice_window(key).orderBy(event_time, F.asc_nulls_first(at))
    return (
        combined.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(forward_fill(probes_last_window.rowsBetween(*CUMULATIVE_FRAME)))
        .filter(F.isnotnull(at))
        .select(*probes.columns, *series_cols)
    )


def with_neighbours(
    series: DataFrame,
    key: str,
    *,
    stamp: str,
    values: Sequence[str],
    sides: Sequence[str] = ("previous", "next"),
) -> DataFrame:
    """Add ``previous_<name>`` (lag) and ``next_<name>`` (lead) for ``stamp`` and ``values``.

    ``(key, stamp)`` must be unique. Each slice is temporarily padded with the nearest row from
    each adjacent slice, so neighbours are found regardless of the time gap.
    """
    source_cols = [stamp, *values]
    offset_specs = {
        f"{side}_{name}": (side, name) for side in sides for name in source_cols
    }
    boundary_aggs = (
        _NEAREST_AGGREGATES[side](name, stamp).alias(column)
        for column, (side, name) in offset_specs.items()
    )
    slices = TimeSlices.of(series, key, stamp, *boundary_aggs)

    def get_boundary_row(side: str) -> Column:
        boundary_row = F.struct(
            *(F.col(f"{side}_{name}").alias(name) for name in source_cols)
        )
        return _OFFSET_FUNCTIONS[side](boundary_row).over(
            Window.partitionBy(key).orderBy("_slice")
        )

    boundary_rows = (
        slices.summaries.select(
            key, "_slice", F.array(*map(get_boundary_row, sides)).alias("_guests")
        )
        .select(key, "_slice", F.inline("_guests"), F.lit(True).alias("_guest"))
        .filter(F.isnotnull(stamp))
    )
    window = _slice_window(key).orderBy(stamp)
    offset_cols = {
        column: _OFFSET_FUNCTIONS[side](name).over(window)
        for column, (side, name) in offset_specs.items()
    }
    return (
        series.withColumn("_slice", slices.start(stamp))
        .unionByName(boundary_rows, allowMissingColumns=True)
        .withColumns(offset_cols)
        .filter("_guest IS NULL")
        .drop("_slice", "_guest")
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Add running sums per key; ``totals`` maps each output column to its source column.

    The keys must not be null, and ``order`` must be unique within a key. Rows are range-partitioned
    into equal-sized blocks, which also splits a key whose rows all share one timestamp. The blocks
    are checkpointed because their bounds are sampled and could change on recomputation.
    """
    partitioned = df.repartitionByRange(get_shuffle_partitions(df), *keys, *order)
    blocks = checkpoint(partitioned.withColumn("_block", F.spark_partition_id()))
    block_totals = blocks.groupBy(*keys, "_block").agg(
        *(F.sum(source).alias(name) for name, source in totals.items())
    )
    dtypes = dict(block_totals.dtypes)
    prior_blocks_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*PRECEDING_ROWS_FRAME)
    )
    block_offsets = block_totals.withColumns(
        {
            name: F.sum(name).over(prior_blocks_window).cast(dtypes[name])
            for name in totals
        }
    ).dropna("all", subset=list(totals))

    cumulative_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    running_sums = {
        name: F.sum(source).over(cumulative_window) + F.coalesce(name, F.lit(0))
        for name, source in totals.items()
    }
    # Only a block's first key can span earlier blocks, so at most one row per block is broadcast.
    joined = blocks.join(F.broadcast(block_offsets), [*keys, "_block"], "left")
    return joined.withColumns(running_sums).drop("_block")
