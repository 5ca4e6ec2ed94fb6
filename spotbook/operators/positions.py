"""Stored positions: the denormalised spot view and summaries of holdings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.conventions import FX_SPOT
from spotbook.functions import money
from spotbook.functions.times import utc_day, utc_month
from spotbook.operators.joins import skew_safe_lookup_join
from spotbook.operators.series import with_running_totals
from spotbook.operators.sizes import Sized, checkpoint_if_large
from spotbook.sources.tables import FX_POSITIONS, POSITIONS, TableSource

IS_SPOT = f"asset_type = '{FX_SPOT}'"
FX_COLUMNS = ("base_currency", "quote_currency", "position_amount", "entry_rate")


def join_fx_positions(
    positions: DataFrame, fx_positions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the two position tables one-to-one, renaming the join key to ``position_id``."""
    return positions.withColumnRenamed("id", "position_id").join(
        fx_positions, "position_id", how
    )


def get_spot_positions(positions: DataFrame, fx_positions: DataFrame) -> DataFrame:
    """Return one denormalised row for each FX spot position that has a matching FX row."""
    return join_fx_positions(positions.filter(IS_SPOT), fx_positions)


def read_spot_positions(source: TableSource) -> DataFrame:
    """Apply ``get_spot_positions`` to the tables of a dataset or warehouse snapshot."""
    return get_spot_positions(source.read(POSITIONS), source.read(FX_POSITIONS))


def get_spot_position_ids(
    positions: DataFrame, investors: DataFrame | Sized
) -> DataFrame:
    """Return the ``id`` of every spot position for the given distinct ``investor_id`` values."""
    spot_positions = positions.filter(IS_SPOT).select("id", "investor_id")
    return skew_safe_lookup_join(
        spot_positions, investors, "investor_id", "semi", spread_by="id"
    ).select("id")


def summarise_holdings(flat_positions: DataFrame) -> DataFrame:
    """Compute the position count, net amount and date range per investor and symbol."""
    return flat_positions.groupBy("investor_id", "symbol").agg(
        F.count("*").alias("position_count"),
        money.total("position_amount").alias("total_amount"),
        utc_day(F.min("position_date")).alias("earliest_date"),
        utc_day(F.max("position_date")).alias("latest_date"),
    )


def compute_running_holdings(spot_positions: DataFrame) -> DataFrame:
    """Compute each holding's running net amount and break-even rate as positions are opened."""
    fills = spot_positions.select(
        "position_id",
        "investor_id",
        "symbol",
        "position_date",
        "position_amount",
        money.product_units("position_amount", "entry_rate").alias("cost_units"),
    )
    return with_running_totals(
        fills,
        keys=["investor_id", "symbol"],
        order=["position_date", "position_id"],
        totals={"net": "position_amount", "net_cost_units": "cost_units"},
    ).selectExpr(
        "position_id",
        "investor_id",
        "symbol",
        "position_date",
        f"cast(net AS {money.TOTAL_TYPE}) AS net_amount",
        "try_divide(double(net_cost_units) / 1e16, double(net)) AS break_even_rate",
    )


def compute_fifo_pnl(spot_positions: DataFrame) -> DataFrame:
    """Compute realised P&L per holding, in the quote currency, using FIFO lot matching.

    Under FIFO the first units bought always match the first units sold, whichever side traded
    first. Each fill's matched amount therefore follows from a running total, without pairing lots.
    """
    holding_key = ["investor_id", "symbol"]
    fills = checkpoint_if_large(
        spot_positions.filter("position_amount <> 0").selectExpr(
            *holding_key,
            "position_id",
            "position_date",
            "entry_rate",
            "position_amount > 0 AS bought",
            "abs(position_amount) AS size",
        )
    )
    matched_amount_sql = (
        "least(sum(if(bought, size, 0)), sum(if(bought, 0, size))) AS matched_amount"
    )
    matched_amounts = fills.groupBy(*holding_key).agg(F.expr(matched_amount_sql))
    cumulative_fills = with_running_totals(
        fills,
        [*holding_key, "bought"],
        ["position_date", "position_id"],
        {"so_far": "size"},
    )
    closed_amount_sql = f"cast(greatest(least(matched_amount - so_far + size, size), 0) AS {money.AMOUNT_TYPE})"
    proceeds = money.product_units("if(bought, -closed, closed)", "entry_rate")
    open_cost_sql = "sum(double(size - closed) * entry_rate)"
    return (
        skew_safe_lookup_join(
            cumulative_fills, matched_amounts, holding_key, spread_by="position_id"
        )
        .withColumn("closed", F.expr(closed_amount_sql))
        .withColumn("proceeds", proceeds)
        .groupBy(*holding_key)
        .agg(
            money.total("if(bought, closed, 0)").alias("matched_amount"),
            money.from_product_units("sum(proceeds)").alias("realised_pnl"),
            money.total("if(bought, size, -size)").alias("open_amount"),
            F.expr("count_if(closed < size) AS open_lot_count"),
            F.expr(
                f"try_divide({open_cost_sql}, sum(size - closed)) AS open_entry_rate"
            ),
        )
    )


def estimate_holders(positions: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct investors per symbol and month, plus an all-time row with null ``month``.

    The monthly HyperLogLog sketches are merged for the total, so the positions are read once.
    With 14 bits the standard error is under 1%.
    """
    monthly_sketches = (
        positions.filter(IS_SPOT)
        .groupBy("symbol", utc_month("position_date").alias("month"))
        .agg(
            F.count("*").alias("positions"),
            F.expr(f"hll_sketch_agg(investor_id, {precision_bits}) AS holders"),
        )
    )
    return monthly_sketches.groupingSets(
        [["symbol", "month"], ["symbol"]], "symbol", "month"
    ).agg(
        F.sum("positions").alias("position_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(holders)) AS investor_estimate"),
    )
