"""Tests for fetching, landing, ingesting and archiving rates, using real files.

All credentials, malformed files and API responses are synthetic test data.
"""

import itertools
import json
from datetime import timedelta
from unittest import mock

import pytest

from spotbook.jobs import fetch, ingest
from spotbook.operators.quote_files import (
    make_high_water_mark_filter,
    parse_quote_files,
)
from spotbook.operators.responses import parse_responses
from spotbook.sources import tables
from spotbook.sources.landing import Landing, ObjectStore
from spotbook.sources.rate_service import RateService, http_get
from spotbook.sources.tables import (
    FAILED_RESPONSES,
    FEED_RESPONSES,
    QUARANTINED_FILES,
    RATES,
)
from spotbook.sources.warehouse import Warehouse
from tests.support import (
    answer,
    at,
    get_scanned_day_partitions,
    populate_warehouse,
    make_dataframe,
    write_quote_file,
    recording_writes,
    collect_sorted_rows,
    stopping_before_publishing,
)

NINE, TEN, ELEVEN = (at(f"2025-03-14 {hour:02}:00") for hour in (9, 10, 11))


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.mark.parametrize(
    "places", [{}, {"local_path": "a", "object_store": ObjectStore("s3", "b", "c")}]
)
def test_landing_zone_requires_exactly_one_location(places):
    with pytest.raises(ValueError, match="exactly one"):
        Landing(**places)


def test_object_store_builds_uri_and_configures_account_key(spark):
    session = spark.newSession()
    store = ObjectStore("Azure", "box", "/fx/", "acme", "made-up-key")
    assert (
        Landing(object_store=store).uri(session)
        == "wasbs://box@acme.blob.core.windows.net/fx"
    )
    assert (
        session.conf.get("fs.azure.account.key.acme.blob.core.windows.net")
        == "made-up-key"
    )
    assert "made-up-key" not in repr(store)
    with pytest.raises(ValueError, match="provider"):
        ObjectStore("tape", "box", "fx")


def test_ingest_appends_new_quotes_once_and_quarantines_malformed_files(
    warehouse, inbox
):
    populate_warehouse(warehouse, {RATES: [("A/B", TEN, None)]})
    write_quote_file(inbox, "A/B", NINE, 1.5)
    write_quote_file(inbox, "A/B", NINE, 2.5, name="copy + 100%.json")
    write_quote_file(inbox, "A/B", TEN, 3.5)
    write_quote_file(inbox, "A/B", ELEVEN, 4.5, name="unfinished.json.tmp")
    (inbox / "cut off + 5%.json").write_text('{"symbol": "A/B",\n')
    landing = Landing(str(inbox))

    with stopping_before_publishing():
        ingest.ingest_quotes(warehouse, landing)
    assert ingest.ingest_quotes(warehouse, landing) == {
        "fx_spot_rates": 1,
        "quarantined_files": 1,
    }
    assert ingest.ingest_quotes(warehouse, landing).total() == 0
    assert collect_sorted_rows(warehouse.read(RATES)) == [
        ("A/B", NINE, 2.5),
        ("A/B", TEN, None),
    ]
    assert collect_sorted_rows(
        warehouse.read(QUARANTINED_FILES), "file_name", "body", "reason"
    ) == [("cut off + 5%.json", '{"symbol": "A/B",\n', "malformed")]


@pytest.mark.parametrize("subfolder", ["", "missing"])
def test_ingest_from_empty_or_missing_directory_writes_nothing(
    warehouse, inbox, subfolder
):
    assert ingest.ingest_quotes(warehouse, Landing(str(inbox / subfolder))).total() == 0
    assert not warehouse.files.exists(warehouse.root)


def test_incremental_load_skips_late_files_until_full_load(warehouse, inbox):
    populate_warehouse(warehouse, {RATES: [("A/B", TEN, 1.0)]})
    write_quote_file(inbox, "A/B", NINE, 2.0)
    write_quote_file(inbox, "A/B", TEN, 3.0).write_text("broken")
    write_quote_file(inbox, "A/B", ELEVEN, 4.0)
    landing = Landing(str(inbox))

    def run_ingest(incremental: bool) -> tuple[int, int]:
        write_counts = ingest.ingest_quotes(warehouse, landing, incremental)
        return write_counts["fx_spot_rates"], write_counts["quarantined_files"]

    assert [run_ingest(incremental=True), run_ingest(incremental=True)] == [
        (1, 0),
        (0, 0),
    ]
    write_quote_file(inbox, "C/D", TEN, 5.0)
    assert run_ingest(incremental=False) == (2, 1)
    assert collect_sorted_rows(warehouse.read(tables.RATE_MARKS)) == [
        ("A/B", ELEVEN),
        ("C/D", TEN),
    ]


@pytest.mark.parametrize("symbols", [1, 1500])
def test_high_water_mark_filter_skips_files_without_opening_them(spark, inbox, symbols):
    old_file, boundary_file, new_file = (
        write_quote_file(inbox, "S0/B", quoted_at, 2.0)
        for quoted_at in (NINE, TEN, ELEVEN)
    )
    nonstandard_file = write_quote_file(
        inbox, "S0/B", NINE, 3.0, name="odd [1] {a,b} 5%.json"
    )
    rates_df = make_dataframe(
        spark, RATES, [(f"S{i}/B", TEN, 1.0) for i in range(symbols)]
    )
    files_df = Landing(str(inbox)).read(spark, make_high_water_mark_filter(rates_df))
    old_file.unlink()
    boundary_file.unlink()
    assert collect_sorted_rows(files_df, "file_name", "body") == [
        (f.name, f.read_text()) for f in (new_file, nonstandard_file)
    ]


@pytest.mark.parametrize("incremental", [False, True])
def test_ingest_quarantines_empty_files_and_loads_hidden_files(
    warehouse, inbox, incremental
):
    write_quote_file(inbox, "A/B", NINE, 1.5)
    write_quote_file(inbox, "/USD", NINE, 2.5)
    write_quote_file(inbox, ".X/USD", NINE, 3.5)
    (inbox / "empty.json").touch()
    (inbox / "_folder.json").mkdir()
    for _ in range(2):
        ingest.ingest_quotes(warehouse, Landing(str(inbox)), incremental)
    assert collect_sorted_rows(warehouse.read(RATES), "rate") == [
        (1.5,),
        (2.5,),
        (3.5,),
    ]
    quarantined_rows = collect_sorted_rows(
        warehouse.read(QUARANTINED_FILES), "file_name", "reason"
    )
    assert quarantined_rows == [("empty.json", "malformed")]


def test_file_and_response_parsers_tolerate_duplicate_json_keys(spark):
    quote_prefix = '{"symbol": "A/B", "date": "2025-03-14 09:00:00", "rate": 1.5'
    bodies = [
        quote_prefix + ', "m": {"x": 1, "x": 2}}',
        quote_prefix + '},{"_end":true}] junk',
    ]
    files_df = make_dataframe(
        spark, "body string, file_name string", zip(bodies, ["a.json", "b.json"])
    )
    parsed = collect_sorted_rows(
        parse_quote_files(files_df), "file_name", "status", "symbol", "rate"
    )
    assert parsed == [("a.json", "ok", "A/B", 1.5), ("b.json", "malformed", None, None)]

    duplicate_keys = '"x": 1, "x": 2, '
    bodies = [
        answer("1.5").replace("{", "{" + duplicate_keys, count) for count in (1, 2)
    ]
    bodies += [
        answer("no").replace("{", "{" + duplicate_keys),
        "{" + duplicate_keys + '"Note": "wait"}',
    ]
    rows = [
        (response_id, "p", "A/B", NINE, 200, body)
        for response_id, body in enumerate(bodies)
    ]
    parsed = parse_responses(make_dataframe(spark, FEED_RESPONSES, rows))
    assert collect_sorted_rows(parsed, "response_id", "status", "rate", "message") == [
        (0, "quote", 1.5, None),
        (1, "quote", 1.5, None),
        (2, "bad_rate", None, None),
        (3, "api_error", None, "wait"),
    ]


def test_late_quote_scans_only_one_extra_rates_partition(warehouse, inbox):
    populate_warehouse(
        warehouse,
        {RATES: [("A/B", NINE - timedelta(days), 1.0) for days in (0, 1, 90, 181)]},
    )
    write_quote_file(inbox, "A/B", TEN, 2.0)
    write_quote_file(inbox, "A/B", TEN - timedelta(181), 3.0)
    with recording_writes() as writes:
        assert (
            ingest.ingest_quotes(warehouse, Landing(str(inbox)))["fx_spot_rates"] == 2
        )
    assert get_scanned_day_partitions(dict(writes)[RATES], RATES.name) == {
        "2024-09-14",
        "2025-03-14",
    }


def test_old_bundles_are_pruned_and_malformed_lines_are_quarantined(
    spark, warehouse, inbox
):
    landing = Landing(str(inbox))
    yesterday = NINE - timedelta(1)
    rows = [
        (1, "p", "A/B", yesterday, 200, answer("1")),
        (2, "p", "A/B", TEN, 200, answer("2")),
    ]
    fetch.land_responses(
        warehouse, make_dataframe(spark, FEED_RESPONSES, rows), landing
    )
    for partition_dir in inbox.glob("bundles/*/day=*"):
        (partition_dir / "part-cut.json").write_text(
            f'{{"symbol": "{partition_dir.name}\n'
        )
    assert get_scanned_day_partitions(
        landing.bundled_quotes(spark, days=[TEN.date()]), "bundles"
    ) == {"2025-03-14"}

    populate_warehouse(warehouse, {RATES: [("A/B", NINE, 9.0)]})
    ingest.ingest_quotes(warehouse, landing, incremental=True)
    assert collect_sorted_rows(warehouse.read(RATES), "rate") == [(2.0,), (9.0,)]
    quarantined_rows = collect_sorted_rows(
        warehouse.read(QUARANTINED_FILES), "body", "reason"
    )
    assert quarantined_rows == [('{"symbol": "day=2025-03-14', "malformed")]
    write_counts = ingest.ingest_quotes(warehouse, landing)
    assert (write_counts["fx_spot_rates"], write_counts["quarantined_files"]) == (1, 1)


def test_ingest_uses_latest_landed_response(spark, warehouse, inbox):
    first_batch = [
        (1, "p", "A/B", NINE, 200, answer("9.5")),
        (2, "p", "A/B", TEN, 200, '{"Note": "wait"}'),
    ]
    second_batch = [(3, "p", "A/B", NINE, 200, answer("1.5"))]
    landing = Landing(str(inbox))

    def land_batch(rows: list[tuple]):
        return +fetch.land_responses(
            warehouse, make_dataframe(spark, FEED_RESPONSES, rows), landing
        )

    assert land_batch(first_batch * 2) == {"landed_quotes": 1, "failed_responses": 1}
    assert land_batch(first_batch) == {}
    assert land_batch(first_batch + second_batch) == {"landed_quotes": 1}
    assert collect_sorted_rows(
        warehouse.read(FAILED_RESPONSES), "status", "message"
    ) == [("api_error", "wait")]
    ingest.ingest_quotes(warehouse, landing)
    assert collect_sorted_rows(warehouse.read(RATES)) == [("A/B", NINE, 1.5)]


def test_daily_series_is_timestamped_at_market_open_and_rounded_to_six_decimals(
    spark, inbox
):
    def land_rate(rate: float) -> int:
        series_df = make_dataframe(
            spark, "symbol string, day date, rate double", [("A/B", "2025-03-14", rate)]
        )
        return fetch.land_daily_series(series_df, Landing(str(inbox))).total()

    assert [land_rate(2.0), land_rate(2.0), land_rate(1.23456789)] == [1, 0, 1]
    [(file_name, body)] = collect_sorted_rows(
        Landing(str(inbox)).read(spark), "file_name", "body"
    )
    assert file_name == "A_B_20250314090000000000.json"
    assert json.loads(body) == {
        "symbol": "A/B",
        "date": "2025-03-14 09:00:00",
        "rate": 1.234568,
    }


def test_polling_logs_every_response_and_lands_quotes(spark, warehouse, inbox):
    quote_body = answer("1.5")

    def fake_get(url: str):
        return (
            (200, quote_body)
            if "from_currency=A&to_currency=B&apikey=k" in url
            else (None, None)
        )

    rows = [
        ("live", "polled", ["A/B", "A/B", "C/D", None], NINE),
        ("x", "daily", ["E/F"], NINE),
    ]
    profiles_df = make_dataframe(spark, tables.FEED_PROFILES, rows)
    service = RateService("https://rates.invalid", "k", get=fake_get)
    landing = Landing(str(inbox))
    for _ in range(2):
        fetch.poll_service(warehouse, profiles_df, service, landing)
    assert (
        len(set(collect_sorted_rows(warehouse.read(FEED_RESPONSES), "response_id")))
        == 4
    )
    failed_rows = collect_sorted_rows(
        warehouse.read(FAILED_RESPONSES), "pair", "status"
    )
    assert failed_rows == [("C/D", "http_error")] * 2
    assert (
        collect_sorted_rows(landing.bundled_quotes(spark), "symbol", "rate")
        == [("A/B", 1.5)] * 2
    )


def test_polling_uses_profile_interval_and_backs_off_while_throttled(
    spark, warehouse, inbox
):
    response_file = inbox / "reply.txt"
    quote_body = answer("1.5")
    service = RateService(
        "https://rates.invalid", "k", get=lambda url: (200, response_file.read_text())
    )
    profiles_df = make_dataframe(
        spark, tables.FEED_PROFILES, [("live", "polled", ["A/B"], NINE, 30)]
    )
    polls = fetch.poll_continuously(
        warehouse, profiles_df, service, Landing(str(inbox))
    )
    with mock.patch.object(fetch, "time") as mock_time:
        for body in itertools.chain(['{"Note": "wait"}'] * 2, [quote_body] * 2):
            response_file.write_text(body)
            next(polls)
    assert [call.args for call in mock_time.sleep.call_args_list] == [
        (60,),
        (120,),
        (30,),
    ]


def test_each_profile_is_polled_at_its_own_interval(spark, warehouse, inbox):
    quote_body = answer("1.5")
    service = RateService(
        "https://rates.invalid", "k", 1, lambda url: (200, quote_body)
    )
    rows = [
        ("fast", "polled", ["A/B"], NINE, 20),
        ("slow", "polled", ["C/D"], NINE, 30),
    ]
    profiles_df = make_dataframe(
        spark, tables.FEED_PROFILES, [*rows, ("never", "daily", ["E/F"], NINE, 1)]
    )
    polls = fetch.poll_continuously(
        warehouse, profiles_df, service, Landing(str(inbox))
    )
    with mock.patch.object(fetch, "time") as mock_time:
        response_counts = [
            write_counts[FEED_RESPONSES.name]
            for write_counts in itertools.islice(polls, 3)
        ]
    assert response_counts == [2, 1, 1]
    assert [call.args for call in mock_time.sleep.call_args_list] == [(20,), (10,)]
    assert (
        collect_sorted_rows(warehouse.read(FEED_RESPONSES), "pair")
        == [("A/B",)] * 2 + [("C/D",)] * 2
    )


def test_connection_stops_polling_after_first_throttled_response(spark):
    service = RateService(
        "https://rates.invalid", "k", 1, lambda url: (200, '{"Note": "wait"}')
    )
    profiles_df = make_dataframe(
        spark, tables.FEED_PROFILES, [("live", "polled", ["A/B", "C/D"], NINE)]
    )
    assert service.poll(profiles_df).count() == 1


def test_scheduled_run_lands_quotes_until_first_throttled_response(
    spark, warehouse, inbox
):
    bodies_by_minute = {
        0: answer("1"),
        1: answer("2"),
        10: "cut",
        20: '{"Note": "wait"}',
        30: answer("3"),
    }
    bodies_by_minute[60] = answer("4")
    rows = [
        (n, "p", "A/B", NINE + timedelta(minutes=n), 200, body)
        for n, body in bodies_by_minute.items()
    ]
    profiles_df = make_dataframe(
        spark, tables.FEED_PROFILES, [("p", "polled", ["A/B"], NINE, 600)]
    )
    landing = Landing(str(inbox))
    responses_df = make_dataframe(spark, FEED_RESPONSES, rows)
    for _ in range(2):
        runs_df = fetch.land_scheduled_calls(
            warehouse, responses_df, profiles_df, landing
        )
    assert collect_sorted_rows(runs_df, "run_start", "call_count", "quote_count") == [
        (NINE, 3, 1),
        (TEN, 1, 1),
    ]
    assert collect_sorted_rows(landing.bundled_quotes(spark), "rate") == [
        (1.0,),
        (4.0,),
    ]
    assert collect_sorted_rows(warehouse.read(FAILED_RESPONSES), "response_id") == [
        (10,),
        (20,),
    ]
    throttled_df = warehouse.read(tables.THROTTLED_RUNS)
    assert collect_sorted_rows(throttled_df, "run_start", "message") == [(NINE, "wait")]


def test_http_get_does_not_raise_for_unreachable_url(tmp_path):
    assert http_get((tmp_path / "missing").as_uri()) == (None, None)


def test_malformed_base_rate_documents_are_reported(spark, warehouse):
    profiles = [
        ("good", "daily", ["A/B"], NINE, None, "{}"),
        ("cut", "daily", [], NINE, None, "{"),
    ]
    fetch.load_base_rates(
        warehouse, make_dataframe(spark, tables.FEED_PROFILES, profiles)
    )
    assert collect_sorted_rows(warehouse.read(tables.UNREADABLE_PROFILES)) == [
        ("cut", "{")
    ]


def test_archive_preserves_all_files_and_rerun_overwrites_affected_partitions(
    spark, warehouse
):
    recent_files = [("a", "p", NINE, "x")] * 2 + [
        ("b", "", TEN, ""),
        ("c", "q/r", TEN, None),
    ]
    older_files = [("d", "p", at("2025-03-01"), "y")]
    for rows in (recent_files + older_files, recent_files):
        ingest.archive_files(warehouse, make_dataframe(spark, tables.QUOTE_FILES, rows))
    archive_df = warehouse.read(tables.FILE_ARCHIVE)
    assert (
        collect_sorted_rows(archive_df.drop("profile", "day"))
        == recent_files + older_files
    )
    assert len(warehouse.snapshot().folders(tables.FILE_ARCHIVE)) == 4


def test_archive_splits_skewed_partition_of_duplicates_across_tasks_without_aqe(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 8)
    files_df = session.range(3000, numPartitions=24).selectExpr(
        "'a.json' AS file_name",
        "'p' AS profile_name",
        "timestamp_seconds(86400 * if(id % 100 < 3, id % 100, 3)) AS landed_at",
        "'x' AS body",
    )
    warehouse = Warehouse(session, str(tmp_path))
    assert ingest.archive_files(warehouse, files_df) == {tables.FILE_ARCHIVE.name: 3000}
    days = [
        path.split("/")[-2] for path in warehouse.read(tables.FILE_ARCHIVE).inputFiles()
    ]
    *small_day_file_counts, skewed_day_file_count = (
        days.count(day) for day in sorted(set(days))
    )
    assert small_day_file_counts == [1, 1, 1] and skewed_day_file_count > 4
