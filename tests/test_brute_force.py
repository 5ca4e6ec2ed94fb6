"""Test results that SQL cannot express against Python reference implementations or invariants."""

import itertools
import math
from collections import Counter, defaultdict, deque
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from spotbook.operators import currency_graph
from spotbook.operators.returns import compute_return_correlations
from spotbook.plans import (
    bookkeeping,
    bookkeeping_sql,
    market,
    market_sql,
    positions,
    positions_sql,
    risk,
    risk_sql,
    valuation,
    valuation_sql,
)
from spotbook.plans.inputs import read_rates
from spotbook.sources import tables
from tests.support import (
    assert_same_rows,
    export,
    make_dataframe,
    group_by_first_column,
    collect_sorted_rows,
    run_sql,
)


def assert_quantiles(estimates, sorted_values: list) -> None:
    """Assert that the p50, p90 and p99 estimates are ordered and within 0.5% rank error."""
    count = len(sorted_values)
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
        min_rank = math.floor((quantile - 0.005) * count)
        max_rank = math.ceil((quantile + 0.005) * count) + 1
        assert (
            sorted_values[max(min_rank, 1) - 1]
            <= estimate
            <= sorted_values[min(max_rank, count) - 1]
        )


def assert_ids_above_existing(
    ids: list[tuple], folder: str, existing_ids_sql: str
) -> None:
    assert ids and len(set(ids)) == len(ids)
    assert min(ids) > max(collect_sorted_rows(run_sql(folder, existing_ids_sql)))


def test_create_positions_matches_sql_and_assigns_new_ids(spark, folder):
    created_df = bookkeeping.create_positions(spark, folder)
    expected = run_sql(folder, bookkeeping_sql.CREATED_POSITIONS)
    assert_same_rows(created_df.drop("position_id"), expected)
    existing_ids_sql = (
        "SELECT id FROM positions UNION SELECT position_id FROM fx_spot_positions"
    )
    assert_ids_above_existing(
        collect_sorted_rows(created_df, "position_id"), folder, existing_ids_sql
    )


def test_upsert_investors_matches_sql_and_assigns_new_ids(spark, folder):
    investors_df = bookkeeping.upsert_investors(spark, folder)
    assert_same_rows(
        investors_df.drop("id"),
        run_sql(folder, bookkeeping_sql.INVESTORS_AFTER_OPENING),
    )
    assert_ids_above_existing(
        collect_sorted_rows(investors_df.filter("is_new"), "id"),
        folder,
        "SELECT id FROM investors",
    )


def test_save_valuation_history_matches_sql_and_assigns_new_ids(spark, folder):
    history_df = valuation.save_valuation_history(spark, folder)
    expected = run_sql(folder, valuation_sql.HISTORY_AFTER_VALUATION)
    assert_same_rows(history_df.drop("valuation_id"), expected)
    existing_ids_sql = """SELECT id FROM portfolio_valuations
              UNION SELECT portfolio_valuation_id FROM position_valuations"""
    assert_ids_above_existing(
        collect_sorted_rows(history_df.filter("is_new"), "valuation_id"),
        folder,
        existing_ids_sql,
    )


def test_approx_distinct_holders_is_within_tolerance(spark, folder):
    exact_counts = collect_sorted_rows(
        run_sql(folder, positions_sql.EXACT_DISTINCT_HOLDERS)
    )
    approx_counts = collect_sorted_rows(
        positions.approx_distinct_holders(spark, folder)
    )
    for (*expected_key, count), (*actual_key, estimate) in zip(
        exact_counts, approx_counts, strict=True
    ):
        assert actual_key == expected_key and estimate >= 1
        assert abs(estimate - count) <= max(2, 0.05 * count)


def test_fitted_currency_values_match_numpy_least_squares(spark, folder):
    expected = []
    for day, edges in group_by_first_column(
        run_sql(folder, market_sql.DAILY_LINKS)
    ).items():
        reachable = {"USD"}
        for _ in range(len(edges)):
            reachable |= {
                currency
                for edge in edges
                if reachable & {*edge[:2]}
                for currency in edge[:2]
            }
        edges = [edge for edge in edges if edge[0] in reachable]
        currencies = sorted(reachable - {"USD"})
        if currencies:
            design_matrix = [
                [(c == base) - (c == quote) for c in currencies]
                for base, quote, _ in edges
            ]
            log_rates = np.linalg.lstsq(
                design_matrix, np.log([edge[2] for edge in edges])
            )[0]
            for currency, rate in [
                ("USD", 1.0),
                *zip(currencies, np.exp(log_rates).tolist()),
            ]:
                expected.append(
                    (day, currency, rate, sum(currency in edge for edge in edges))
                )
    assert_same_rows(market.fit_currency_values(spark, folder), expected)


def test_usd_rates_handle_long_chains_and_days_without_usd(spark):
    currencies = ["USD", *(f"C{i}" for i in range(60))]
    chain = [
        (f"{base}/{quote}", "2025-01-01", 2.0)
        for quote, base in itertools.pairwise(currencies)
    ]
    rates_df = make_dataframe(spark, tables.RATES, [*chain, ("A/B", "2025-01-02", 3.0)])
    first_day = date(2025, 1, 1)
    second_day = date(2025, 1, 2)
    assert_same_rows(
        currency_graph.chained_usd_rates(rates_df).drop("via"),
        [
            (first_day, currency, hops, 2.0**hops)
            for hops, currency in enumerate(currencies)
        ]
        + [(second_day, "A", None, None), (second_day, "B", None, None)],
    )
    assert_same_rows(
        currency_graph.fitted_usd_rates(rates_df).drop("link_count"),
        [(first_day, currency, 2.0**hops) for hops, currency in enumerate(currencies)],
    )


def find_arbitrage_cycles(edges: list[tuple], path=("USD",), route=(), gain=1.0):
    for base, quote, rate in edges:
        symbol = f"{base}/{quote}"
        if path[-1] in (base, quote) and symbol not in route:
            target, factor = (quote, rate) if path[-1] == base else (base, 1 / rate)
            if target == "USD":
                yield (*route, symbol), gain * factor
            elif target not in path and len(route) < 3:
                yield from find_arbitrage_cycles(
                    edges, (*path, target), (*route, symbol), gain * factor
                )


def test_arbitrage_cycles_match_brute_force(spark, folder):
    edges_by_hour = group_by_first_column(run_sql(folder, market_sql.HOURLY_LINKS))
    cycles_by_hour = {
        hour: dict(find_arbitrage_cycles(edges))
        for hour, edges in edges_by_hour.items()
    }
    actual = collect_sorted_rows(market.find_arbitrage_cycles(spark, folder))
    assert [hour for hour, _, _ in actual] == [
        hour for hour in cycles_by_hour if cycles_by_hour[hour]
    ]
    assert {len(route) for _, _, route in actual} == {2, 3, 4}
    for hour, gain, route in actual:
        assert gain == pytest.approx(max(cycles_by_hour[hour].values()), rel=1e-12)
        assert gain == pytest.approx(cycles_by_hour[hour][tuple(route)], rel=1e-12)


def test_correlations_are_independent_of_block_size(spark, odd):
    correlations_df = compute_return_correlations(
        read_rates(spark, odd), symbols_per_block=3
    )
    assert_same_rows(correlations_df, run_sql(odd, market_sql.PAIR_RETURN_CORRELATIONS))


def solve_growth_by_bisection(cash_flows: list[tuple]) -> float:
    days, costs, values = np.array(cash_flows).T
    low, high = -60.0, 60.0
    for _ in range(80):
        mid = (low + high) / 2
        too_high = np.logaddexp.reduce(np.log(costs) + mid * days) > np.log(
            values.sum()
        )
        low, high = (low, mid) if too_high else (mid, high)
    return math.exp(low)


def assert_money_weighted_return_matches_bisection(spark, folder: str) -> None:
    flows_by_investor = group_by_first_column(
        run_sql(folder, risk_sql.LONG_POSITION_FLOWS)
    )
    expected = [
        (investor, len(flows), solve_growth_by_bisection(flows))
        for investor, flows in flows_by_investor.items()
    ]
    assert_same_rows(risk.portfolio_money_weighted_return(spark, folder), expected)


def test_money_weighted_return_matches_bisection(spark, folder):
    assert_money_weighted_return_matches_bisection(spark, folder)


def test_money_weighted_return_handles_extreme_entry_rates_and_holding_periods(
    large_spark, tmp_path
):
    fills = list(
        itertools.product(["2025-03-13 12:00", "1925-01-01"], ["0.00000001", 2, 10**9])
    )
    holdings = [
        (n, *fill)
        for n, fill_pair in enumerate(itertools.combinations(fills, 2))
        for fill in fill_pair
    ]
    rows_by_table = {
        tables.RATES: [("AAA/USD", "2025-03-14", 2.0)],
        tables.POSITIONS: [
            (n, h[0], "FX_SPOT", "AAA/USD", h[1]) for n, h in enumerate(holdings)
        ],
        tables.FX_POSITIONS: [
            (n, "AAA", "USD", 10, h[2]) for n, h in enumerate(holdings)
        ],
    }
    assert_money_weighted_return_matches_bisection(
        large_spark, export(tmp_path, rows_by_table)
    )


def test_fifo_pnl_equals_sequential_lot_matching(spark, folder):
    fills = run_sql(folder, positions_sql.FX_POSITIONS_VIEW)
    columns = (
        "investor_id",
        "symbol",
        "position_date",
        "id",
        "position_amount",
        "entry_rate",
    )
    open_lots = defaultdict(deque)
    matched_amounts = Counter()
    realised_pnl = Counter()
    for *key, _, _, amount, rate in collect_sorted_rows(fills, *columns):
        holding = tuple(key)
        while amount and open_lots[holding] and open_lots[holding][0][0] * amount < 0:
            lot_amount, lot_rate = open_lots[holding].popleft()
            closed_amount = min(abs(lot_amount), abs(amount)).copy_sign(lot_amount)
            matched_amounts[holding] += abs(closed_amount)
            realised_pnl[holding] += closed_amount * (rate - lot_rate)
            amount += closed_amount
            if lot_amount != closed_amount:
                open_lots[holding].appendleft((lot_amount - closed_amount, lot_rate))
        if amount:
            open_lots[holding].append((amount, rate))

    expected = []
    for holding, lots in open_lots.items():
        open_amount = sum(lot_amount for lot_amount, _ in lots)
        avg_entry_rate = (
            float(sum(lot_amount * rate for lot_amount, rate in lots) / open_amount)
            if lots
            else None
        )
        pnl = Decimal(realised_pnl[holding]).quantize(Decimal("1e-8"), ROUND_HALF_UP)
        expected.append(
            (
                *holding,
                matched_amounts[holding],
                pnl,
                open_amount,
                len(lots),
                avg_entry_rate,
            )
        )
    assert_same_rows(positions.realised_pnl_fifo(spark, folder), expected)
