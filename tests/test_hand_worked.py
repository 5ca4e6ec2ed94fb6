"""Test queries against hand-calculated results on small datasets with fictional names and codes."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from spotbook.operators.backfill import daily_totals
from spotbook.operators.positions import read_spot_positions
from spotbook.plans import feeds, market, positions, rates, risk, valuation
from spotbook.sources import tables
from spotbook.sources.dataset import Dataset
from spotbook.sources.tables import FX_POSITIONS, INVESTORS, POSITIONS, RATES
from tests.support import (
    answer,
    assert_same_rows,
    at,
    export,
    recording_plans,
    collect_sorted_rows,
)

FRESH = "2025-03-14 09:00"
STALE = "2025-03-12 12:00"


@pytest.fixture
def book(tmp_path):
    """Return a function that exports rates and (investor, symbol, amount, entry rate) holdings."""

    def write_book(quotes: list[tuple], *holdings: tuple) -> str:
        indexed_holdings = list(enumerate(holdings))
        rows_by_table = {
            RATES: quotes,
            INVESTORS: [
                (investor_id, f"Investor {investor_id}")
                for investor_id in {row[0] for row in holdings}
            ],
            POSITIONS: [
                (n, row[0], "FX_SPOT", row[1], "2025-03-01")
                for n, row in indexed_holdings
            ],
            FX_POSITIONS: [
                (n, *row[1].split("/"), *row[2:]) for n, row in indexed_holdings
            ],
        }
        return export(tmp_path, rows_by_table)

    return write_book


@pytest.fixture
def past(tmp_path) -> str:
    """Export four valuations for one investor: P&L of 10, 30 and -5, then one with no lines."""
    days = ["2025-01-10", "2025-01-20", "2025-02-10", "2025-03-10"]
    lines = [
        (1, 1, 100, 10),
        (2, 1, 120, 25),
        (2, 2, -40, 5),
        (3, 2, -50, -6),
        (3, 3, 200, 1),
    ]
    rows_by_table = {
        INVESTORS: [(1, "Ann")],
        POSITIONS: [
            (2, 1, "FX_SPOT", "A/B", "2025-01-31"),
            (3, 1, "BOND", "A/B", "2025-02-01"),
        ],
        tables.VALUATION_HEADERS: [
            (n, 1, day, 100 * n) for n, day in enumerate(days, 1)
        ],
        tables.VALUATION_LINES: [(n, *line) for n, line in enumerate(lines)],
    }
    return export(tmp_path, rows_by_table)


def test_staleness_check_applies_only_to_selected_usd_leg(spark, book):
    quotes = [("AAA/BBB", FRESH, 2.0), ("BBB/USD", FRESH, 3.0), ("USD/BBB", STALE, 9.0)]
    quotes += [
        ("AAA/CCC", FRESH, 2.0),
        ("CCC/USD", STALE, 3.0),
        ("USD/CCC", FRESH, 9.0),
    ]
    folder = book(quotes, (1, "AAA/BBB", 10, 1), (2, "AAA/CCC", 10, 1))
    valuations_df = valuation.value_positions(spark, folder)
    assert collect_sorted_rows(valuations_df, "investor_id", "market_value_usd") == [
        (1, 60)
    ]
    refusals_df = valuation.valuation_refusals(spark, folder)
    assert collect_sorted_rows(refusals_df, "investor_id", "reason", "subject") == [
        (2, "stale_usd_rate", "CCC")
    ]


def test_usd_leg_requires_exact_currency_code_match(spark, book):
    symbols = ["AAA/BBB", "BBB/USDX", "USDX/BBB", "XUSD/BBB"]
    folder = book([(symbol, FRESH, 2.0) for symbol in symbols], (1, "AAA/BBB", 10, 1))
    refusals_df = valuation.valuation_refusals(spark, folder)
    assert collect_sorted_rows(refusals_df, "reason", "subject") == [
        ("missing_usd_rate", "BBB")
    ]


def test_outage_is_reported_once_per_feed_across_held_pairs_and_usd_legs(spark, book):
    holdings = [
        (1, "USD/BBB"),
        (1, "AAA/BBB"),
        (2, "AAA/BBB"),
        (3, "AAA/BBB"),
        (3, "AAA/CCC"),
    ]
    holdings += [(4, "USD/DDD")]
    quotes = [("USD/BBB", STALE, 5.0), ("AAA/BBB", FRESH, 2.0), ("AAA/CCC", FRESH, 2.0)]
    folder = book(quotes, *((*holding, 1, 1) for holding in holdings))
    assert collect_sorted_rows(valuation.rate_outage_impact(spark, folder)) == [
        ("CCC/USD", "missing", None, 1, 1, 0),
        ("USD/BBB", "stale", 48.0, 4, 3, 2),
        ("USD/DDD", "missing", None, 1, 1, 1),
    ]


def test_audit_checks_not_null_on_all_required_columns(spark, tmp_path):
    folder = export(tmp_path, {table: [()] for table in tables.BOOK_TABLES})
    report_df = positions.audit_table_constraints(spark, folder)
    violations_df = report_df.filter("violation_count = 1 AND rule NOT LIKE 'UNIQUE%'")
    assert set(collect_sorted_rows(violations_df, "table_name", "rule")) == {
        (table.name, f"{column} IS NOT NULL")
        for table in tables.BOOK_TABLES
        for column in StructType.fromDDL(table.schema).names
        if column not in ("rate", "created_at", "updated_at")
    }


def test_audit_checks_uniqueness_length_and_asset_type_but_not_sign(spark, tmp_path):
    rows_by_table = {
        RATES: [("A/B", FRESH, 1.0)] * 3 + [("ABCDE/FGHIJ", FRESH, None)],
        INVESTORS: [(1, "Ann"), (2, "Ann"), (None, "x" * 256), (4, "x" * 255)],
        POSITIONS: [
            (1, 1, "BOND", "x" * 51, FRESH),
            (2, 1, "FX_SPOT", "x" * 50, FRESH),
        ],
        FX_POSITIONS: [(1, "AAAA", "USDX", -1, 0), (2, "AAA", "USD", 0, -1)],
    }
    report_df = positions.audit_table_constraints(
        spark, export(tmp_path, rows_by_table)
    )
    assert collect_sorted_rows(report_df.filter("violation_count > 0")) == [
        ("fx_spot_positions", "length(base_currency) <= 3", 2, 1),
        ("fx_spot_positions", "length(quote_currency) <= 3", 2, 1),
        ("fx_spot_rates", "UNIQUE (symbol, quoted_at)", 4, 2),
        ("fx_spot_rates", "length(symbol) <= 10", 4, 1),
        ("investors", "UNIQUE (full_name)", 4, 1),
        ("investors", "UNIQUE (id)", 4, 1),
        ("investors", "id IS NOT NULL", 4, 1),
        ("investors", "length(full_name) <= 255", 4, 1),
        ("positions", "asset_type = 'FX_SPOT'", 2, 1),
        ("positions", "length(symbol) <= 50", 2, 1),
    ]


def test_exposure_nets_both_legs(spark, book):
    quotes = [("AAA/USD", FRESH, 2.0), ("USD/BBB", FRESH, 4.0), ("CCC/USD", STALE, 1.0)]
    folder = book(
        quotes, (1, "AAA/BBB", 10, 6), (1, "AAA/USD", -4, 1), (1, "CCC/USD", 1, 3)
    )
    assert collect_sorted_rows(risk.currency_exposure(spark, folder)) == [
        (1, "AAA", 2, 6, 12.0),
        (1, "BBB", 1, -60, -15.0),
        (1, "CCC", 1, 1, None),
        (1, "USD", 2, 1, 1.0),
    ]


def test_quote_currency_shock_changes_only_cost_basis(spark, book):
    folder = book(
        [("AAA/BBB", FRESH, 8.0), ("USD/BBB", FRESH, 4.0)], (1, "AAA/BBB", 10, 6)
    )
    expected = [(1, "AAA", -10, 18.0, 3.0), (1, "AAA", 10, 22.0, 7.0)]
    expected += [(1, "BBB", -10, 20.0, 6.5), (1, "BBB", 10, 20.0, 3.5)]
    assert_same_rows(risk.stress_test_portfolios(spark, folder), expected)


def test_value_at_risk_is_fifth_worst_daily_loss(spark, book):
    # The rate falls by 50%, 40%, 30%, 20%, 10% and 5%, then rises to a position value of 1,000.
    closes = {
        3: 100.0,
        4: 50.0,
        5: 30.0,
        6: 21.0,
        7: 16.8,
        10: 15.12,
        11: 14.364,
        14: 20.0,
    }
    quotes = [
        ("AAA/USD", f"2025-03-{day:02} 09:00", rate) for day, rate in closes.items()
    ]
    folder = book(quotes, (1, "AAA/USD", 50, 1))
    assert_same_rows(risk.historical_value_at_risk(spark, folder), [(1, 100.0, 300.0)])


def test_rates_are_weighted_by_duration_capped_at_one_day(spark, book):
    folder = book([("A/B", "2025-03-10 12:00", 1.0), ("A/B", "2025-03-10 21:00", 5.0)])
    expected = [
        ("A/B", date(2025, 3, 10), 43200.0, 2.0),
        ("A/B", date(2025, 3, 11), 75600.0, 5.0),
    ]
    assert_same_rows(rates.time_weighted_rates(spark, folder), expected)


def test_cross_rate_is_compared_only_with_fresh_usd_legs(spark, book):
    usd_legs = [
        ("AAA/USD", "2025-03-10 09:00", 2.0),
        ("USD/BBB", "2025-03-10 10:00", 5.0),
    ]
    cross_rates = {"10 09:30": 1.0, "10 10:00": 10.0, "10 11:00": 11.0, "11 09:30": 1.0}
    folder = book(
        usd_legs
        + [
            ("AAA/BBB", f"2025-03-{day_time}", rate)
            for day_time, rate in cross_rates.items()
        ]
    )
    expected = [("AAA/BBB", date(2025, 3, 10), 2, 1, 1.0, 1.1)]
    assert_same_rows(market.cross_rate_consistency(spark, folder), expected)


def test_quotes_with_same_timestamp_are_all_counted_with_zero_gap(spark, tmp_path):
    body = answer("1.5")
    calls = [("A/B", FRESH, 200, body)] * 500 + [("A/B", FRESH, 503, body)]
    calls += [("C/D", FRESH, 200, body)] * 2 + [("C/D", f"{FRESH}:01.5", 200, body)]
    calls += [("E/F", FRESH, 200, body), ("E/F", FRESH, None, None)]
    responses = [(response_id, "p", *call) for response_id, call in enumerate(calls)]
    folder = export(tmp_path, {tables.FEED_RESPONSES: responses * 2})
    metrics = [
        row[3:] for row in collect_sorted_rows(feeds.feed_health_daily(spark, folder))
    ]
    assert metrics == [(501, 500, 1, 0.0), (3, 3, 0, 1.5), (2, 1, 1, None)]


def test_backfill_scans_older_rates_only_for_direct_legs_that_block_valuation(
    spark, book
):
    quotes = [
        (symbol, FRESH, 2.0) for symbol in ("AAA/BBB", "USD/BBB", "AAA/CCC", "USD/CCC")
    ]
    quotes += [("CCC/USD", "2024-09-02", 0.5), ("BBB/USD", "2024-09-02", -1.0)]
    quotes += [
        ("DDD/USD", "2025-03-13 17:00", 3.0),
        ("EEE/USD", "2025-03-13 16:59:59", 3.0),
    ]
    holdings = enumerate(["AAA/BBB", "AAA/CCC", "DDD/USD", "EEE/USD"])
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    source = Dataset(
        session,
        book(
            quotes, *((investor_id, symbol, 10, 1) for investor_id, symbol in holdings)
        ),
    )
    friday = date(2025, 3, 14)
    with recording_plans(session) as plans:
        totals_df = daily_totals(
            read_spot_positions(source), source.read(RATES), friday, friday
        )
    assert collect_sorted_rows(totals_df, "investor_id", "total_value_usd") == [
        (0, 10),
        (2, 30),
    ]

    scans = [line for plan in plans for line in plan.splitlines() if RATES.name in line]
    recent_filters, history_filters = (
        scan.partition("PushedFilters")[2] for scan in scans
    )
    assert (
        "GreaterThanOrEqual(quoted_at" in recent_filters
        and "In(symbol, [BBB/USD,CCC/USD])" in history_filters
    )
