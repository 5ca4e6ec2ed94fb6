"""Backfill of portfolio totals at the close of every weekday in a date range.

Each position is valued and rounded on each day, which makes this the library's largest
computation. Results match ``pricing``, but tasks use NumPy int64 fixed-point arithmetic (units of
1e-8), which is many times faster than decimals. Rare oversized positions fall back to decimals.
"""

import math
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.conventions import MARKET_CLOSE, MAX_CURRENCIES, MAX_RATE_AGE, USD
from spotbook.days import weekdays_between
from spotbook.functions import money, times
from spotbook.functions.documents import typed_literal
from spotbook.operators.checkpoints import checkpoint
from spotbook.operators.joins import (
    repartition_with_salt,
    skew_safe_lookup_join,
    get_shuffle_partitions,
)
from spotbook.operators.pricing import (
    POSITION_COLUMNS,
    get_usd_legs,
    with_value_and_pnl,
)
from spotbook.operators.rates import get_rates_at_cutoffs
from spotbook.operators.sizes import collect_at_most, checkpoint_if_large

_FIXED_POINT_SCALE = 10**8
# Up to this magnitude, a floating-point estimate is accurate enough to be corrected in int64.
_MAX_FIXED_POINT_VALUE = 2e9
# Valuation lines processed at a time, sized to fit in the CPU cache.
_LINES_PER_BATCH = 25_000

_SUBTOTALS_SCHEMA = f"""investor_id bigint, back bigint, positions bigint, priced boolean,
                 market_value_usd {money.TOTAL_TYPE}, unrealized_pnl_usd {money.TOTAL_TYPE}"""


def daily_totals(
    spot: DataFrame,
    rates: DataFrame,
    first_day: date,
    last_day: date,
    max_age: timedelta = MAX_RATE_AGE,
) -> DataFrame:
    """Return totals per investor and close, where all positions opened by then can be priced.

    Each position is joined once to arrays of its closing rates, indexed by ``back``, the offset
    from the last close. Positions are partitioned by investor first, so tasks emit only subtotals
    rather than the far more numerous valuation lines. The result is partitioned by ``day``, ready
    to be written.
    """
    start_day = F.greatest(
        times.cutoff_day("position_date", MARKET_CLOSE), F.lit(first_day)
    )
    close_count = times.weekday_count(start_day, F.lit(last_day)).alias("closes")
    open_positions = checkpoint_if_large(
        spot.select(*POSITION_COLUMNS, close_count)
    ).filter("closes > 0")
    partitioned = checkpoint(
        repartition_with_salt(open_positions, "investor_id", spread_by="position_id")
    )
    closing_rates = _get_closing_rates(rates, first_day, last_day, max_age)
    positions = _with_closing_rates(partitioned, closing_rates, max_age)

    amount = "abs(double(position_amount))"
    max_price = "(coalesce(top_rate, 0) + abs(entry_rate))"
    max_value = f"{amount} * {max_price} * coalesce(top_factor, 1)"
    fits_fixed_point = F.expr(
        f"greatest({max_value}, {amount}, {max_price}, top_leg) < {_MAX_FIXED_POINT_VALUE}"
    )
    in_range = positions.filter(fits_fixed_point)
    oversized = positions.filter(~fits_fixed_point)
    subtotals = _vectorised_subtotals(in_range).union(_decimal_lines(oversized))

    days = [str(day) for day in reversed(weekdays_between(first_day, last_day))]
    num_partitions = get_shuffle_partitions(spot)
    buckets_per_day = math.ceil(4 * num_partitions / max(len(days), 1))
    return (
        subtotals.withColumn(
            "day", typed_literal(days, "array<date>")[F.col("back").cast("int")]
        )
        .withColumn("part", F.expr(f"pmod(xxhash64(investor_id), {buckets_per_day})"))
        .repartition(num_partitions, "day", "part")
        .groupBy("day", "part", "investor_id")
        .agg(
            times.timestamp_at("day", MARKET_CLOSE).alias("valuation_date"),
            F.sum("positions").alias("position_count"),
            F.sum("market_value_usd").alias("total_value_usd"),
            F.sum("unrealized_pnl_usd").alias("total_pnl_usd"),
            F.bool_and("priced").alias("priced"),
        )
        .filter("priced")
        .drop("part", "priced")
    )


def _get_closing_rates(
    rates: DataFrame, first_day: date, last_day: date, max_age: timedelta
) -> DataFrame:
    """Return the rates as of each close without scanning the full history before the range.

    A rate before the lookback window is stale at every close, so it blocks a valuation just as a
    missing one does. Only an old ``C/USD`` matters, as it takes precedence over ``USD/C`` as the
    USD leg. Filtering on those symbols lets the scan skip every row group that lacks them.
    """

    def sample_at_closes(df: DataFrame) -> DataFrame:
        return checkpoint(get_rates_at_cutoffs(df, MARKET_CLOSE, last_day, first_day))

    lookback_start = times.timestamp_literal(
        datetime.combine(first_day, time()) + MARKET_CLOSE - max_age
    )
    closing_rates = sample_at_closes(rates.filter(F.col("quoted_at") >= lookback_start))
    inverted = (
        get_usd_legs(closing_rates, by=["cutoff_at"])
        .filter("leg_inverted")
        .select("currency")
        .distinct()
    )
    direct_symbols = [
        f"{code}/{USD}"
        for (code,) in collect_at_most(inverted, MAX_CURRENCIES, "USD legs")
    ]
    older_rates = rates.filter(
        (F.col("quoted_at") < lookback_start) & F.col("symbol").isin(direct_symbols)
    )
    return sample_at_closes(
        closing_rates.unionByName(older_rates, allowMissingColumns=True)
    )


def _with_closing_rates(
    positions: DataFrame, closing_rates: DataFrame, max_age: timedelta
) -> DataFrame:
    """Add symbol and USD leg rate arrays (indexed by ``back``, null if stale) and their maxima."""
    is_fresh = ~times.duration_exceeds("quoted_at", "cutoff_at", max_age)

    def collect_series(df: DataFrame, key: str, *fields: str) -> DataFrame:
        close = F.when(is_fresh, F.struct(*map(F.expr, fields))).alias("close")
        newest_first = F.sort_array(
            F.collect_list(F.struct("cutoff_at", close)), asc=False
        )
        return df.groupBy(key).agg(newest_first["close"].alias("series"))

    rate = f"cast(rate AS {money.AMOUNT_TYPE})"
    symbol_rates = collect_series(
        closing_rates, "symbol", f"{rate} AS rate", f"{_to_units_sql(rate)} AS units"
    ).selectExpr(
        "symbol",
        "series.rate AS rates",
        "series.units AS rate_units",
        "double(array_max(series.rate)) AS top_rate",
    )
    legs = collect_series(
        get_usd_legs(closing_rates, by=["cutoff_at"]).withColumnRenamed(
            "leg_quoted_at", "quoted_at"
        ),
        "currency",
        "leg_rate",
        "leg_inverted",
        f"if(leg_inverted, -1, 1) * {_to_units_sql('leg_rate')} AS signed_units",
        "if(leg_inverted, 1 / double(leg_rate), double(leg_rate)) AS factor",
    ).selectExpr(
        "currency AS quote_currency",
        "series.leg_rate AS legs",
        "series.leg_inverted AS inversions",
        "series.signed_units AS leg_units",
        "double(array_max(series.leg_rate)) AS top_leg",
        "array_max(series.factor) AS top_factor",
    )
    with_rates = skew_safe_lookup_join(
        positions, symbol_rates, "symbol", "left", spread_by="position_id"
    )
    return skew_safe_lookup_join(
        with_rates, legs, "quote_currency", "left", spread_by="position_id"
    )


def _to_units_sql(decimal_expr: str) -> str:
    return f"try_cast({decimal_expr} * {_FIXED_POINT_SCALE} AS bigint)"


def _decimal_lines(positions: DataFrame) -> DataFrame:
    lines = positions.withColumn(
        "back", F.expr("explode(sequence(0, closes - 1))")
    ).selectExpr(
        "*",
        "get(rates, back) AS current_rate",
        f"if(quote_currency = '{USD}', 1, get(legs, back)) AS leg_rate",
        "get(inversions, back) AS leg_inverted",
        "current_rate IS NOT NULL AND leg_rate IS NOT NULL AS priced",
    )
    return with_value_and_pnl(lines).selectExpr(
        "investor_id",
        "back",
        "1L AS positions",
        "priced",
        "market_value_usd",
        "unrealized_pnl_usd",
    )


def _vectorised_subtotals(positions: DataFrame) -> DataFrame:
    """Compute subtotals in fixed point, encoding inverted legs as negative values."""
    identity_rates = f"array_repeat({_FIXED_POINT_SCALE}L, closes)"
    legs = (
        f"if(quote_currency = '{USD}', {identity_rates}, slice(leg_units, 1, closes))"
    )
    return positions.selectExpr(
        "investor_id",
        "closes",
        f"{_to_units_sql('position_amount')} AS amount",
        f"{_to_units_sql('entry_rate')} AS entry",
        "slice(rate_units, 1, closes) AS rates",
        f"{legs} AS legs",
    ).mapInArrow(_aggregate_batches, _SUBTOTALS_SCHEMA)


def _aggregate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_size = math.ceil(_LINES_PER_BATCH / batch["closes"].to_numpy().mean())
        subtotals = (
            _aggregate_positions(batch.slice(start, chunk_size))
            for start in range(0, len(batch), chunk_size)
        )
        yield pa.concat_batches(subtotals)


def _aggregate_positions(positions: pa.RecordBatch) -> pa.RecordBatch:
    """Value each position at each of its closes, then aggregate by investor and close."""
    investor_ids, close_counts, amounts, entry_rates = (
        column.to_numpy() for column in positions.columns[:4]
    )
    position_idx, close_idx = (
        np.arange(close_counts.max()) < close_counts[:, None]
    ).nonzero()
    rates, legs = (
        _gather_list_values(positions[name], position_idx, close_idx)
        for name in ("rates", "legs")
    )
    unique_ids, investor_idx = np.unique(investor_ids, return_inverse=True)
    group_idx = investor_idx[position_idx] * close_counts.max() + close_idx
    counts = np.bincount(group_idx)
    groups = np.flatnonzero(counts)

    def sum_by_group(small_values: np.ndarray) -> np.ndarray:
        return np.bincount(group_idx, small_values)[groups].astype(np.int64)

    def sum_usd_values(prices: np.ndarray) -> pa.Array:
        """Sum the low and high 32 bits separately to stay exact, then combine into decimal128."""
        usd_values = convert_units_to_usd(amounts[position_idx], prices, legs)
        low = sum_by_group(usd_values & 0xFFFF_FFFF)
        high = sum_by_group(usd_values >> 32) + (low >> 32)
        words = np.stack([(high << 32) | (low & 0xFFFF_FFFF), high >> 32], axis=1)
        return pa.Array.from_buffers(
            pa.decimal128(38, 8), len(words), [None, pa.py_buffer(words)]
        )

    subtotals = {
        "investor_id": unique_ids[groups // close_counts.max()],
        "back": groups % close_counts.max(),
        "positions": counts[groups],
        "priced": sum_by_group((rates == 0) | (legs == 0)) == 0,
        "market_value_usd": sum_usd_values(rates),
        "unrealized_pnl_usd": sum_usd_values(rates - entry_rates[position_idx]),
    }
    return pa.record_batch(subtotals)


def _gather_list_values(
    lists: pa.ListArray, row_idx: np.ndarray, element_idx: np.ndarray
) -> np.ndarray:
    """Gather ``lists[row_idx][element_idx]``, returning 0 for nulls and out-of-range elements."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    values = np.append(lists.flatten().fill_null(0).to_numpy(), 0)
    offsets = np.cumsum(lengths) - lengths
    return values[
        np.where(element_idx < lengths[row_idx], offsets[row_idx] + element_idx, -1)
    ]


def convert_units_to_usd(
    amount: np.ndarray, price: np.ndarray, leg: np.ndarray
) -> np.ndarray:
    """Compute ``money.convert_to_usd`` in fixed-point units of 1e-8; a negative leg is inverted.

    The dividend overflows int64, but ``dividend - estimate * divisor`` does not for a close
    estimate. Wraparound arithmetic gives that remainder exactly, which then corrects the estimate.
    """
    factor = np.maximum(leg, 1)
    divisor = np.where(leg < 0, -leg, _FIXED_POINT_SCALE**2)
    quotient = amount.astype(float) * price * factor / divisor
    estimate = quotient.clip(-(2.0**62), 2.0**62).astype(np.int64)
    remainder = amount * price * factor - estimate * divisor
    return estimate + (2 * remainder + divisor - (quotient < 0)) // (2 * divisor)
