"""Tests for investor, position and valuation jobs: outputs, rejected records and idempotency."""

import contextlib
from datetime import date, timedelta
from decimal import Decimal

import pytest

from spotbook.jobs import investors, maintenance, positions, reporting, valuation
from spotbook.operators.audits import find_orphan_rows
from spotbook.operators.positions import read_spot_positions
from spotbook.operators.versions import get_positions_as_of
from spotbook.sources import tables
from spotbook.sources.dataset import Dataset
from spotbook.sources.landing import Landing
from spotbook.sources.layouts import IDS_PER_PARTITION
from spotbook.sources.tables import (
    FX_POSITIONS,
    INVESTORS,
    POSITIONS,
    VALUATION_HEADERS,
)
from spotbook.sources.warehouse import Warehouse
from tests.small_book import NOON, SMALL_BOOK
from tests.support import (
    at,
    get_scanned_day_partitions,
    export,
    populate_warehouse,
    make_dataframe,
    write_quote_file,
    collect_sorted_rows,
    stopping_before_publishing,
)


@pytest.fixture
def book(spark, tmp_path) -> Warehouse:
    dataset = Dataset(spark, export(tmp_path / "export", SMALL_BOOK))
    return Warehouse.working_copy(dataset, *SMALL_BOOK)


def make_position_request(
    request_id: int,
    investor_name: str,
    amount: str,
    position_id: int | None = None,
    pair="AAA/USD",
):
    received_at = NOON + timedelta(minutes=request_id)
    return (
        request_id,
        received_at,
        position_id,
        investor_name,
        pair,
        NOON,
        *pair.lower().split("/"),
        amount,
        "1.5",
    )


def make_position_requests_df(warehouse: Warehouse, *rows: tuple):
    return make_dataframe(warehouse.spark, tables.POSITION_REQUESTS, rows)


def make_investor_requests_df(warehouse: Warehouse, *rows: tuple):
    request_rows = [(request_id, NOON, *row) for request_id, row in enumerate(rows)]
    return make_dataframe(warehouse.spark, tables.INVESTOR_REQUESTS, request_rows * 2)


def get_position_amounts(warehouse: Warehouse, investor_id: int) -> list[Decimal]:
    spot_df = read_spot_positions(warehouse.snapshot()).filter(
        f"investor_id = {investor_id}"
    )
    return [amount for (amount,) in collect_sorted_rows(spot_df, "position_amount")]


def test_values_single_investor_by_name_with_custom_max_age(book):
    valuation.value_portfolios(book, NOON, timedelta(days=3), investor_name="Cy")
    assert collect_sorted_rows(
        book.read(VALUATION_HEADERS), "investor_id", "total_value_usd"
    ) == [(3, 20)]
    with pytest.raises(valuation.UnknownInvestorError):
        valuation.value_portfolios(book, NOON, investor_name="cy")


def test_daily_run_resumes_after_first_stage(book, tmp_path):
    write_quote_file(tmp_path, "OLD/USD", NOON, 3.0)
    with stopping_before_publishing(after=1):
        valuation.ingest_and_value(book, Landing(str(tmp_path)), NOON)
    assert (
        valuation.ingest_and_value(book, Landing(str(tmp_path)), NOON)["fx_spot_rates"]
        == 0
    )
    totals = collect_sorted_rows(
        book.read(VALUATION_HEADERS), "investor_id", "total_value_usd"
    )
    assert totals == [(1, 13105), (3, 30)]


def test_value_on_request_stores_only_successful_valuations_once_per_timestamp(book):
    requests_df = make_investor_requests_df(
        book, *(("VALUE", name) for name in ["Ann", "Ann", "Bo", "Cy", "Di", "Ed"])
    )
    valuation.value_on_request(book, requests_df)
    assert valuation.value_on_request(book, requests_df).total() == 0
    statuses = collect_sorted_rows(
        book.read(tables.VALUATION_ANSWERS), "request_id", "status"
    )
    expected = ["valued"] * 2 + [
        "missing_rate",
        "stale_rate",
        "no_positions",
        "unknown_investor",
    ]
    assert statuses == list(enumerate(expected))
    assert collect_sorted_rows(
        book.read(VALUATION_HEADERS), "investor_id", "valuation_date"
    ) == [(1, NOON)]
    assert book.read(tables.VALUATION_LINES).count() == 3


def test_backfill_overwrites_only_requested_days_even_with_empty_result(book):
    def read_daily_totals() -> list[tuple]:
        return collect_sorted_rows(
            book.read(tables.DAILY_VALUATIONS), "day", "investor_id", "total_value_usd"
        )

    wednesday = date(2025, 3, 12)
    friday = date(2025, 3, 14)
    for _ in range(2):
        valuation.backfill_valuations(book, wednesday, date(2025, 3, 16))
    assert read_daily_totals() == [(wednesday, 3, 20), (friday, 1, 13105)]
    valuation.backfill_valuations(book, friday, friday, max_age=timedelta(minutes=1))
    assert read_daily_totals() == [(wednesday, 3, 20)]


def test_backfill_matches_valuation_for_values_exceeding_64_bits(book):
    amounts = ["999999999999.99999999", "-0.00000001", *["1500000000.00000005"] * 200]
    rows_by_table = {
        POSITIONS: [
            (100 + n, 4, "FX_SPOT", "AAA/USD", "2025-03-01")
            for n in range(len(amounts))
        ],
        FX_POSITIONS: [
            (100 + n, "AAA", "USD", amount, "0.1") for n, amount in enumerate(amounts)
        ],
    }
    populate_warehouse(book, rows_by_table)
    valuation.backfill_valuations(book, NOON.date(), NOON.date())
    valuation.value_portfolios(book, at("2025-03-14 17:00"))
    totals = collect_sorted_rows(
        book.read(tables.DAILY_VALUATIONS), "investor_id", "total_value_usd"
    )
    assert totals == collect_sorted_rows(
        book.read(VALUATION_HEADERS), "investor_id", "total_value_usd"
    )
    assert totals[-1] == (4, Decimal("1430000000000.00001198"))


def test_report_groups_lines_by_investor_with_summary_last(book, tmp_path):
    valuation.value_portfolios(book, NOON, timedelta(days=3))
    reporting.write_report(book.snapshot(), str(tmp_path / "report"))
    text = "".join(
        part_file.read_text()
        for part_file in sorted((tmp_path / "report").glob("part-*"))
    )
    lines = [line.split("\t") for line in text.splitlines()]
    assert [(investor_id, line.split(":")[0]) for investor_id, line in lines] == [
        *(("1", prefix) for prefix in ["AAA/USD", "USD/BBB", "AAA/CCC", "Total Value"]),
        *(("3", prefix) for prefix in ["OLD/USD", "Total Value"]),
    ]
    assert lines[0][1] == (
        "AAA/USD: Amount 10,000.00 Entry: 1.0500 Current: 1.1000 "
        "Value: $11,000.00 USD P&L: $500.00 USD (4.55%)"
    )
    assert (
        lines[3][1]
        == "Total Value: $13,105.00 USD Total Unrealized P&L: $655.91 USD (5.01%)"
    )


def test_create_positions_inserts_exactly_once_into_both_tables(book):
    requests_df = make_position_requests_df(
        book,
        make_position_request(1, "Di", "5"),
        make_position_request(2, "Di", "5k"),
        make_position_request(3, "Ed", "5"),
    )
    with stopping_before_publishing():
        positions.create_positions(book, requests_df)
    positions.create_positions(book, requests_df)
    assert positions.create_positions(book, requests_df).total() == 0
    positions.create_positions(
        book, make_position_requests_df(book, make_position_request(4, "Di", "5"))
    )
    assert get_position_amounts(book, 4) == [5, 5]
    assert collect_sorted_rows(
        book.read(tables.REJECTED_POSITION_REQUESTS), "position_amount", "reasons"
    ) == [
        ("5", ["unknown_investor"]),
        ("5k", ["bad_number"]),
    ]


def test_load_replaces_only_spot_positions_and_is_idempotent(book):
    valuation.value_portfolios(book, NOON)
    requests_df = make_position_requests_df(
        book,
        make_position_request(1, "Ann", "7"),
        make_position_request(2, "Ed", "8"),
        make_position_request(3, "Bo", "9", pair="ZZZ/USD"),
    )
    with stopping_before_publishing():
        positions.load_portfolios(book, requests_df)
    assert get_position_amounts(book, 1) == [1000, 1000, 10000]
    for _ in range(2):
        positions.load_portfolios(book, requests_df)

    assert [get_position_amounts(book, investor_id) for investor_id in (1, 2, 5)] == [
        [7],
        [1, 2],
        [8],
    ]
    assert collect_sorted_rows(
        book.read(POSITIONS).filter("asset_type = 'BOND'"), "id"
    ) == [(7,)]
    assert book.read(INVESTORS).count() == 5
    assert book.read(tables.VALUATION_LINES).count() == 3
    assert set(collect_sorted_rows(find_orphan_rows(book), "child_table")) == {
        ("position_valuations",)
    }
    assert collect_sorted_rows(
        book.read(tables.REJECTED_POSITION_REQUESTS), "reasons"
    ) == [(["unknown_pair"],)]


def test_late_amendment_does_not_overwrite_newer_amendment(book):
    invalid_request = make_position_request(6, "Cy", "x", 6)
    bond_request = make_position_request(7, "Ann", "1", 7)
    requests_df = make_position_requests_df(
        book, make_position_request(5, "Cy", "50", 6), invalid_request, bond_request
    )
    positions.amend_positions(
        book, make_position_requests_df(book, make_position_request(3, "Cy", "30", 6))
    )
    positions.amend_positions(book, requests_df)
    amended_rows = collect_sorted_rows(book.read(POSITIONS))
    positions.amend_positions(
        book,
        requests_df.union(
            make_position_requests_df(book, make_position_request(4, "Cy", "40", 6))
        ),
    )
    assert collect_sorted_rows(book.read(POSITIONS)) == amended_rows
    assert get_position_amounts(book, 3) == [50]
    assert collect_sorted_rows(
        book.read(tables.REJECTED_POSITION_REQUESTS), "request_id", "reasons"
    ) == [
        (6, ["bad_number"]),
        (7, ["unknown_position"]),
    ]


def test_clear_deletes_from_both_position_tables_atomically(book):
    requests_df = make_investor_requests_df(book, ("CLEAR", "Ann"), ("clear", "Bo"))
    with stopping_before_publishing():
        investors.clear_investors(book, requests_df)
    assert find_orphan_rows(book).isEmpty()
    investors.clear_investors(book, requests_df)
    assert collect_sorted_rows(book.read(POSITIONS), "id") == [(4,), (5,), (6,), (7,)]
    assert collect_sorted_rows(book.read(FX_POSITIONS), "position_id") == [
        (4,),
        (5,),
        (6,),
    ]
    assert book.read(INVESTORS).count() == 4


def test_replayed_clear_request_does_not_delete_new_positions(book):
    requests_df = make_investor_requests_df(book, ("CLEAR", "Ann"))
    investors.clear_investors(book, requests_df)
    positions.create_positions(
        book, make_position_requests_df(book, make_position_request(1, "Ann", "5"))
    )
    assert investors.clear_investors(book, requests_df).total() == 0
    assert get_position_amounts(book, 1) == [5]


def test_open_investors_is_idempotent_and_preserves_ids(book):
    requests_df = make_investor_requests_df(
        book, ("OPEN", "Ann"), ("OPEN", "ann"), ("OPEN", None), ("OPEN", "x" * 256)
    )
    investors.open_investors(book, requests_df)
    assert investors.open_investors(book, requests_df).total() == 0
    assert collect_sorted_rows(book.snapshot().read_written(INVESTORS)) == [
        (5, "ann", NOON, NOON)
    ]
    rejected_rows = collect_sorted_rows(
        book.read(tables.REJECTED_INVESTOR_REQUESTS), "reason"
    )
    assert rejected_rows == [("missing_name",), ("name_too_long",)]


def test_renames_do_not_chain_within_or_across_runs(book):
    renames = [
        ("Ann", "Al"),
        ("Ann", "Ada"),
        ("Bo", "Ada"),
        ("Cy", "Ann"),
        ("Ada", "Z"),
        ("Di",),
    ]
    for _ in range(2):
        investors.rename_investors(
            book,
            make_investor_requests_df(
                book, *(("RENAME", *rename) for rename in renames)
            ),
        )
    names = collect_sorted_rows(book.read(INVESTORS), "id", "full_name")
    assert names == [(1, "Ada"), (2, "Bo"), (3, "Cy"), (4, "Di")]
    assert dict(
        collect_sorted_rows(
            book.read(tables.REJECTED_INVESTOR_REQUESTS), "request_id", "reason"
        )
    ) == {
        0: "superseded",
        2: "name_contested",
        3: "name_taken",
        4: "unknown_investor",
        5: "missing_name",
    }


def test_reload_preserves_ids_and_latest_valuations(book):
    requests_df = make_position_requests_df(book, make_position_request(1, "Ann", "7"))
    positions.load_portfolios(book, requests_df)
    valuation.value_portfolios(book, NOON)
    initial_rows = collect_sorted_rows(book.read(POSITIONS))
    assert positions.load_portfolios(book, requests_df).total() == 0
    positions.load_portfolios(
        book,
        requests_df.union(
            make_position_requests_df(book, make_position_request(2, "Ann", "8"))
        ),
    )
    assert collect_sorted_rows(book.read(POSITIONS))[:-1] == initial_rows
    view_df = reporting.register_latest_valuations_view(book.snapshot())
    assert collect_sorted_rows(view_df, "position_amount") == [(7,)]
    assert collect_sorted_rows(book.read(tables.BOOKED_REQUESTS), "request_id") == [
        (1,),
        (2,),
    ]


def test_changes_rewrite_only_affected_id_partitions(warehouse):
    position_ids = [1, IDS_PER_PARTITION + 1, 2 * IDS_PER_PARTITION + 1]
    rows_by_table = {
        INVESTORS: [(1, "Ann"), (2, "Bo"), (3, "Cy")],
        POSITIONS: [
            (position_id, investor_id, "FX_SPOT", "AAA/USD")
            for investor_id, position_id in enumerate(position_ids, 1)
        ],
        FX_POSITIONS: [
            (position_id, "AAA", "USD", 1, 1) for position_id in position_ids
        ],
    }
    populate_warehouse(warehouse, rows_by_table)
    initial_snapshot = warehouse.snapshot()

    def count_unchanged_partitions(table) -> int:
        return len(
            set(initial_snapshot.folders(table))
            & set(warehouse.snapshot().folders(table))
        )

    write_counts = positions.amend_positions(
        warehouse,
        make_position_requests_df(
            warehouse, make_position_request(1, "Bo", "5", position_ids[1])
        ),
    )
    assert write_counts["positions"] == write_counts["fx_spot_positions"] == 1
    assert (
        count_unchanged_partitions(POSITIONS)
        == count_unchanged_partitions(FX_POSITIONS)
        == 2
    )
    investors.clear_investors(
        warehouse, make_investor_requests_df(warehouse, ("CLEAR", "Cy"))
    )
    assert (
        count_unchanged_partitions(POSITIONS)
        == count_unchanged_partitions(FX_POSITIONS)
        == 1
    )
    assert [
        get_position_amounts(warehouse, investor_id) for investor_id in (1, 2, 3)
    ] == [[1], [5], []]


def test_successful_valuation_removes_matching_refusal(book):
    def read_refusals() -> list[tuple]:
        return collect_sorted_rows(
            book.read(tables.REFUSED_VALUATIONS), "valuation_date", "investor_id"
        )

    earlier = NOON - timedelta(minutes=1)
    for as_of in (earlier, NOON):
        valuation.value_portfolios(book, as_of)
    populate_warehouse(
        book, {tables.RATES: [("OLD/USD", NOON, 3.0), ("ZZZ/USD", NOON, 4.0)]}
    )
    valuation.value_portfolios(book, NOON, investor_name="Cy")
    assert read_refusals() == [(earlier, 2), (earlier, 3), (NOON, 2)]
    valuation.value_on_request(book, make_investor_requests_df(book, ("VALUE", "Bo")))
    assert read_refusals() == [(earlier, 2), (earlier, 3)]


def test_latest_valuations_view_prunes_older_day_partitions(book):
    for as_of in (NOON, NOON + timedelta(hours=13)):
        valuation.value_portfolios(book, as_of)
    maintenance.compact(book, tables.VALUATION_DETAILS)
    view_df = reporting.register_latest_valuations_view(book.snapshot())
    assert view_df.count() == 3
    for table in (tables.VALUATION_LINES, tables.VALUATION_DETAILS):
        assert get_scanned_day_partitions(view_df, table.name) == {"2025-03-15"}


def test_answers_are_written_as_text_and_only_valuations_are_stored_once(
    book, tmp_path
):
    names_df = make_dataframe(
        book.spark, "investor_name string", zip(["Ann", "Ann", "Bo", "Di", "Ed", None])
    )
    answers_df, write_counts = valuation.answer_valuation_requests(book, names_df, NOON)
    rerun_answers_df, rerun_write_counts = valuation.answer_valuation_requests(
        book, names_df, NOON
    )
    assert (write_counts.total(), rerun_write_counts.total()) == (1 + 3 + 3, 0)
    assert collect_sorted_rows(rerun_answers_df) == collect_sorted_rows(answers_df)
    reporting.write_answers(answers_df, str(tmp_path / "answers"))
    text = "".join(
        part_file.read_text()
        for part_file in sorted((tmp_path / "answers").glob("part-*"))
    )
    assert text.splitlines()[3:] == [
        "Ann\tTotal Value: $13,105.00 USD Total Unrealized P&L: $655.91 USD (5.01%)",
        "Bo\tRefused: missing rate of ZZZ/USD",
        "Di\tRefused: no positions",
        "Ed\tRefused: unknown investor",
    ]


def test_live_views_reflect_only_committed_data_without_reregistration(book):
    def get_view_counts() -> list[int]:
        queries = (
            f"SELECT count(*) FROM {name}"
            for name in (views.positions, views.valuations)
        )
        return [book.spark.sql(query).first()[0] for query in queries]

    with contextlib.closing(reporting.LiveViews(book)) as views:
        with stopping_before_publishing():
            valuation.value_portfolios(book, NOON)
        assert get_view_counts() == [6, 0]
        valuation.value_portfolios(book, NOON)
        assert get_view_counts() == [6, 3]
        other_writer = Warehouse(book.spark, book.root)
        investors.clear_investors(
            other_writer, make_investor_requests_df(book, ("CLEAR", "Ann"))
        )
        views.refresh()
        assert get_view_counts() == [3, 0]


def test_position_versions_support_late_amendments_and_as_of_queries(book):
    requests_df = make_position_requests_df(
        book,
        make_position_request(2, "Cy", "20", 6),
        make_position_request(3, "Cy", "20.0", 6),
    )
    positions.record_versions(book, requests_df)
    assert positions.record_versions(book, requests_df).total() == 0
    positions.amend_positions(book, requests_df)
    late_request = make_position_request(1, "Cy", "15", 6)
    unmatched_request = make_position_request(4, "Cy", "1", 9)
    positions.record_versions(
        book, make_position_requests_df(book, late_request, unmatched_request)
    )

    versions_df = book.read(tables.POSITION_VERSIONS).filter("position_id = 6")
    as_of_dfs = (
        get_positions_as_of(versions_df, NOON + timedelta(minutes=minutes))
        for minutes in (0, 1, 9)
    )
    actual = [collect_sorted_rows(df, "version", "position_amount") for df in as_of_dfs]
    assert actual == [[(1, 10)], [(2, 15)], [(3, 20)]]
    assert collect_sorted_rows(
        book.read(tables.REJECTED_POSITION_REQUESTS), "request_id"
    ) == [(4,)]
