"""Graph algorithms with currencies as nodes and quoted pairs as edges.

Each period is independent and has one close per symbol, so its graph size is bounded by the number
of pairs, regardless of quote volume. Periods are processed in parallel.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from spotbook.conventions import USD
from spotbook.days import HOUR
from spotbook.functions.pairs import base_currency, is_pair, quote_currency
from spotbook.functions.times import time_bucket_start
from spotbook.operators.bars import closes, daily_closes
from spotbook.operators.joins import get_shuffle_partitions


def links(period_closes: DataFrame) -> DataFrame:
    """Return the graph edges: closes of pairs with distinct ``base`` and ``quote`` currencies."""
    return (
        period_closes.where(is_pair("symbol"))
        .withColumns(
            {"base": base_currency("symbol"), "quote": quote_currency("symbol")}
        )
        .where("base <> quote AND base <> '' AND quote <> ''")
    )


def chained_usd_rates(rates: DataFrame) -> DataFrame:
    """Derive each currency's daily USD rate along the shortest path of pairs to USD."""
    schema = "day date, currency string, hops int, via string, usd_rate double"
    return _group_edges_by_day(rates).applyInPandas(_shortest_path_rates, schema)


def fitted_usd_rates(rates: DataFrame) -> DataFrame:
    """Fit each day's USD rates to all of its closes by least squares on log rates."""
    schema = "day date, currency string, usd_rate double, link_count bigint"
    return _group_edges_by_day(rates).applyInPandas(_least_squares_rates, schema)


def _group_edges_by_day(rates: DataFrame) -> GroupedData:
    """Group edges by day, repartitioning so small but costly groups are not coalesced."""
    return (
        links(daily_closes(rates))
        .repartition(get_shuffle_partitions(rates), "day")
        .groupBy("day")
    )


def _bfs_from_usd(day: pd.DataFrame) -> dict[str, tuple[int, str | None, float]]:
    """Return the hop count, predecessor and USD rate per currency by breadth-first search."""
    pairs = list(zip(day["base"], day["quote"], day["close_rate"]))
    # Sorting breaks ties by lowest neighbour code, then by direct pair before inverse pair.
    edges = sorted(
        [(quote, False, base, close) for base, quote, close in pairs]
        + [(base, True, quote, close) for base, quote, close in pairs]
    )
    visited, frontier = {}, {USD: (0, None, 1.0)}
    while frontier:
        visited |= frontier
        previous_frontier, frontier = frontier, {}
        for via, inverted, currency, close in edges:
            if via in previous_frontier and currency not in visited:
                hops, _, rate = previous_frontier[via]
                usd_rate = rate / close if inverted else rate * close
                frontier.setdefault(currency, (hops + 1, via, usd_rate))
    return visited


def _shortest_path_rates(key: tuple, day: pd.DataFrame) -> pd.DataFrame:
    reachable = _bfs_from_usd(day)
    currencies = sorted({*day["base"], *day["quote"]})
    return pd.DataFrame(
        (*key, code, *reachable.get(code, (None, None, None))) for code in currencies
    )


def _least_squares_rates(key: tuple, day: pd.DataFrame) -> pd.DataFrame:
    """Solve the normal equations, whose matrix is the graph Laplacian with USD removed."""
    day = day[day["base"].isin(_bfs_from_usd(day).keys())]
    endpoints, currencies = pd.factorize(np.concatenate([day["base"], day["quote"]]))
    base, quote = np.split(endpoints, 2)
    num_nodes = len(currencies)
    log_close = np.log(day["close_rate"].to_numpy())

    degrees = np.bincount(endpoints, minlength=num_nodes)
    laplacian = np.diag(degrees).astype(float)
    np.subtract.at(laplacian, (endpoints, np.concatenate([quote, base])), 1)
    rhs = np.bincount(base, log_close, num_nodes) - np.bincount(
        quote, log_close, num_nodes
    )
    non_usd = currencies != USD
    log_rates = np.zeros(num_nodes)
    log_rates[non_usd] = np.linalg.solve(
        laplacian[np.ix_(non_usd, non_usd)], rhs[non_usd]
    )
    fitted = {
        "currency": currencies,
        "usd_rate": np.exp(log_rates),
        "link_count": degrees,
    }
    return pd.DataFrame({"day": key[0], **fitted})


def best_round_trips(rates: DataFrame) -> DataFrame:
    """Return each hour's most profitable USD-to-USD round trip of two to four conversions.

    A round trip is a route to a pivot currency plus a reversed route with a different ``way``. The
    best return route has the lowest forward amount. At most two routes share a ``way``, so only the
    three lowest need checking and round trips are never enumerated.
    """
    hourly_edges = links(
        closes(rates, time_bucket_start("quoted_at", HOUR).alias("hour_start"))
    )
    pivot_window = Window.partitionBy("hour_start", "currency").orderBy(
        "worst.amount", "way", "last"
    )
    unbounded_window = pivot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return_route = F.struct("way", "worst", "last")
    candidates = (
        F.nth_value(return_route, rank).over(unbounded_window) for rank in (1, 2, 3)
    )
    best_return_route = F.coalesce(
        *(F.when(candidate.way != F.col("way"), candidate) for candidate in candidates)
    )

    gain_window = Window.partitionBy("hour_start").orderBy(
        F.desc("best_gain"), "currency", "last"
    )
    route = F.array_compact(
        F.array("best.first", "last", "back.last", "back.worst.first")
    )
    return (
        _routes_from_usd(
            hourly_edges.repartition(get_shuffle_partitions(rates), "hour_start")
        )
        .withColumn("back", best_return_route)
        .where("back IS NOT NULL")
        .withColumn("best_gain", F.col("best.amount") / F.col("back.worst.amount"))
        .withColumn("place", F.row_number().over(gain_window))
        .where("place = 1")
        .select("hour_start", "best_gain", route.alias("route"))
    )


def _routes_from_usd(hourly_edges: DataFrame) -> DataFrame:
    """Return the ``best`` and ``worst`` amount of each ``currency`` that one USD buys per route.

    A route is an optional ``first`` conversion followed by a ``last``. Its ``way`` is the
    intermediate currency, or the symbol for a single hop. Routes to a currency with different
    ``way`` values share no symbol or intermediate currency.
    """
    directions = "stack(2, base, quote, close_rate, quote, base, 1 / close_rate)"
    # An edge into USD represents its reverse: the single hop from USD to the source currency.
    is_single_hop = F.col("target") == USD
    reverse_amount = 1 / F.col("amount")

    def build_conversion(amount: Column, first_symbol: Column) -> Column:
        return F.struct(amount.alias("amount"), first_symbol.alias("first"))

    def select_conversion(agg_func: Callable[[Column], Column]) -> Column:
        first_hops = F.when(
            is_single_hop, build_conversion(reverse_amount, F.col("symbol"))
        )
        first_hop = agg_func(first_hops).over(
            Window.partitionBy("hour_start", "source")
        )
        two_hop = build_conversion(first_hop.amount * F.col("amount"), first_hop.first)
        return F.when(
            is_single_hop, build_conversion(reverse_amount, F.lit(None))
        ).otherwise(two_hop)

    return (
        hourly_edges.selectExpr(
            "hour_start", "symbol", f"{directions} AS (source, target, amount)"
        )
        .where(F.col("source") != USD)
        .select(
            "hour_start",
            F.when(is_single_hop, F.col("source"))
            .otherwise(F.col("target"))
            .alias("currency"),
            F.when(is_single_hop, F.col("symbol"))
            .otherwise(F.col("source"))
            .alias("way"),
            F.col("symbol").alias("last"),
            select_conversion(F.max).alias("best"),
            select_conversion(F.min).alias("worst"),
        )
        .where("best.amount IS NOT NULL")
    )
