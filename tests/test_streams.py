"""Streaming tests that feed edge-case rows in batches and inject failures around commits.

Regardless of batching and restarts, each stream must match its reference SQL over the full input.
"""

import os
import threading
from collections.abc import Callable
from datetime import UTC, timedelta
from pathlib import Path
from unittest import mock

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from spotbook.jobs.fetch import land_responses
from spotbook.plans import feeds_sql, streams_sql
from spotbook.sources import tables
from spotbook.sources.dataset import Dataset, read_parquet_stream
from spotbook.sources.landing import Landing
from spotbook.sources.tables import (
    FEED_RESPONSES,
    POSITION_REQUESTS,
    QUOTE_FILES,
    RATES,
    Table,
)
from spotbook.sources.warehouse import Transaction, Warehouse
from spotbook.streaming import feeds, portfolios, quotes, rates
from tests.small_book import NOON, SMALL_BOOK
from tests.support import (
    answer,
    make_arrow_table,
    assert_same_rows,
    get_scanned_day_partitions,
    populate_warehouse,
    make_dataframe,
    write_quote_file,
    recording_writes,
    collect_sorted_rows,
    run_sql,
    stopping_before_publishing,
)


class StreamSourceFolder:
    """A streaming source directory that receives an edge-case table in three batches."""

    def __init__(self, spark, odd: str, folder: Path):
        self.source = Dataset(spark, odd)
        self.inbox = Dataset(spark, str(folder))
        self.landing = Landing(self.inbox.path(QUOTE_FILES), packed=True)

    def warehouse(self, *seed_tables: Table) -> Warehouse:
        return Warehouse.working_copy(self.source, *seed_tables)

    def run(
        self, table: Table, start_query: Callable[[], StreamingQuery]
    ) -> StreamingQuery:
        """Run three batches, failing the first just after its commit and the second just before."""
        original_commit = Transaction.commit

        def commit_then_fail(transaction: Transaction):
            original_commit(transaction)
            raise InterruptedError("stopped by the test")

        self._deliver(table, 0)
        with mock.patch.object(Transaction, "commit", commit_then_fail):
            with pytest.raises(Exception, match="stopped by the test"):
                start_query().awaitTermination()
        self._deliver(table, 1)
        with stopping_before_publishing():
            start_query().awaitTermination()
        self._deliver(table, 2)
        query = start_query()
        query.awaitTermination()
        return query

    def _deliver(self, table: Table, batch_index: int) -> None:
        rows = pq.read_table(self.source.path(table))
        row_ranks = range(len(rows))
        if table == QUOTE_FILES:
            row_ranks = [
                rank - 1
                for rank in pc.rank(rows["landed_at"], tiebreaker="min").to_pylist()
            ]
        input_dir = Path(self.inbox.path(table))
        input_dir.mkdir(exist_ok=True)
        batch_mask = [3 * rank // len(rows) == batch_index for rank in row_ranks]
        pq.write_table(rows.filter(batch_mask), input_dir / f"{batch_index}.parquet")


@pytest.fixture
def deliveries(spark, odd, tmp_path) -> StreamSourceFolder:
    return StreamSourceFolder(spark, odd, tmp_path)


@pytest.mark.parametrize(
    ("start", "source", "target", "sql"),
    [
        (rates.start_latest_rates, RATES, tables.LATEST_RATES, "LATEST_RATES"),
        (rates.start_hourly_bars, RATES, tables.HOURLY_BARS, "HOURLY_RATE_BARS"),
        (
            rates.start_stale_rate_alerts,
            RATES,
            tables.STALE_RATE_ALERTS,
            "STALE_RATE_ALERTS",
        ),
        (portfolios.start_marking, RATES, tables.PORTFOLIO_VALUES, "PORTFOLIO_VALUES"),
        (
            feeds.start_error_bursts,
            FEED_RESPONSES,
            tables.FEED_ERROR_BURSTS,
            "FEED_ERROR_BURSTS",
        ),
    ],
)
def test_derived_table_is_correct_after_restarts(
    deliveries, odd, start, source, target, sql
):
    warehouse = deliveries.warehouse(*tables.PORTFOLIO_TABLES)
    deliveries.run(source, lambda: start(warehouse, deliveries.inbox.watch(source)))
    expected = run_sql(odd, getattr(streams_sql, f"STREAM_{sql}"))
    assert_same_rows(warehouse.read(target).select(expected.column_names), expected)


def test_landing_is_correct_after_restarts(spark, deliveries, odd, tmp_path):
    warehouse = deliveries.warehouse()
    landing = Landing(str(tmp_path / "landing"))
    responses_df = deliveries.inbox.watch(FEED_RESPONSES)
    deliveries.run(
        FEED_RESPONSES, lambda: feeds.start_landing(warehouse, responses_df, landing)
    )
    status_df = warehouse.read(tables.FEED_STATUS).drop("last_response_id")
    assert_same_rows(status_df, run_sql(odd, streams_sql.STREAM_LAND_FEED_QUOTES))
    landed_df = landing.bundled_quotes(spark).select(
        "symbol", "quoted_at", "rate", "file_name"
    )
    assert_same_rows(landed_df, run_sql(odd, feeds_sql.LAND_FEED_QUOTES))
    part_files = (tmp_path / "landing").glob("bundles/*/day=*/part-*")
    lines = [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
    assert lines and len(lines) == len(set(lines))
    failed_count = sum(
        count for (count,) in collect_sorted_rows(status_df, "failed_count")
    )
    assert warehouse.read(tables.FAILED_RESPONSES).count() == failed_count


def test_ingest_is_correct_after_restarts(deliveries, odd):
    warehouse = deliveries.warehouse(RATES)
    deliveries.run(
        QUOTE_FILES, lambda: quotes.start_ingest(warehouse, deliveries.landing)
    )
    appended_df = warehouse.snapshot().read_written(RATES)
    assert_same_rows(appended_df, run_sql(odd, streams_sql.STREAM_INGEST_QUOTES))
    reasons = {
        reason
        for (reason,) in collect_sorted_rows(
            warehouse.read(tables.QUARANTINED_FILES), "reason"
        )
    }
    assert reasons == {"malformed", "bad_symbol", "bad_date", "bad_rate"}


def test_dedupe_emits_each_key_once_across_restarts(deliveries, odd):
    warehouse = deliveries.warehouse()
    deliveries.run(
        QUOTE_FILES, lambda: quotes.start_dedupe(warehouse, deliveries.landing)
    )
    expected = collect_sorted_rows(run_sql(odd, streams_sql.TIMELY_RATES_PER_KEY))
    actual = collect_sorted_rows(warehouse.read(tables.TIMELY_QUOTES))
    for (*expected_key, candidate_rates), (*actual_key, rate) in zip(
        expected, actual, strict=True
    ):
        assert actual_key == expected_key and rate in candidate_rates
    late_rows = collect_sorted_rows(
        warehouse.read(tables.LATE_QUOTES), "quoted_at", "landed_at"
    )
    assert late_rows and all(
        abs(landed_at - quoted_at) > timedelta(days=1)
        for quoted_at, landed_at in late_rows
    )


def test_dedupe_is_stateless_and_scans_only_recent_partitions(warehouse, tmp_path):
    populate_warehouse(
        warehouse,
        {tables.TIMELY_QUOTES: [("A/B", NOON - timedelta(n), 1.0) for n in range(5)]},
    )
    for quoted_at in (NOON, NOON + timedelta(minutes=1)):
        mtime = quoted_at.replace(tzinfo=UTC).timestamp()
        os.utime(write_quote_file(tmp_path, "A/B", quoted_at, 2.0), (mtime, mtime))
    with recording_writes() as writes:
        query = quotes.start_dedupe(warehouse, Landing(str(tmp_path)))
        query.awaitTermination()
    assert not query.lastProgress.stateOperators
    assert get_scanned_day_partitions(
        dict(writes)[tables.TIMELY_QUOTES], "timely_quotes"
    ) == {"2025-03-14"}
    assert warehouse.read(tables.TIMELY_QUOTES).count() == 6


def test_position_intake_is_correct_after_restarts_and_compaction(deliveries, odd):
    warehouse = deliveries.warehouse(*tables.PORTFOLIO_TABLES)
    requests_df = deliveries.inbox.watch(POSITION_REQUESTS)
    deliveries.run(
        POSITION_REQUESTS,
        lambda: portfolios.start_position_intake(warehouse, requests_df, fold_at=3),
    )
    holdings_df = portfolios.read_current_holdings(warehouse)
    assert_same_rows(holdings_df, run_sql(odd, streams_sql.STREAM_POSITION_INTAKE))
    position_ids = collect_sorted_rows(
        warehouse.snapshot().read_written(tables.POSITIONS), "id"
    )
    assert (
        len(position_ids)
        == len(set(position_ids))
        == sum(count for (count,) in collect_sorted_rows(holdings_df, "added_count"))
    )


def test_running_ingest_discovers_individual_files_and_bundles(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    query = quotes.start_ingest(
        warehouse, Landing(str(landing_dir)), every=timedelta(seconds=0.2)
    )
    try:
        landing_dir.mkdir()
        write_quote_file(tmp_path, "A/B", NOON, 1.5).rename(landing_dir / "first.json")
        query.processAllAvailable()
        responses_df = make_dataframe(
            spark, FEED_RESPONSES, [(1, "p", "C/D", NOON, 200, answer("2.5"))]
        )
        land_responses(warehouse, responses_df, Landing(str(landing_dir)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.read(RATES)) == [
        ("A/B", NOON, 1.5),
        ("C/D", NOON, 2.5),
    ]


def test_later_batch_processes_old_empty_and_hidden_files(warehouse, tmp_path):
    landing = Landing(str(tmp_path))
    write_quote_file(tmp_path, "A/B", NOON, 1.5)
    quotes.start_ingest(warehouse, landing).awaitTermination()
    os.utime(write_quote_file(tmp_path, "C/D", NOON, 2.5), (1e9, 1e9))
    write_quote_file(tmp_path, "/USD", NOON, 3.5)
    (tmp_path / "empty.json").touch()
    quotes.start_ingest(warehouse, landing).awaitTermination()
    assert collect_sorted_rows(warehouse.read(RATES), "rate") == [
        (1.5,),
        (2.5,),
        (3.5,),
    ]
    assert collect_sorted_rows(
        warehouse.read(tables.QUARANTINED_FILES), "file_name"
    ) == [("empty.json",)]


def test_concurrent_ingest_streams_share_warehouse_without_duplicates(
    warehouse, tmp_path
):
    original_commit = Transaction.commit
    commit_barrier = threading.Barrier(2)
    commit_attempts = []

    def commit_with_initial_barrier(transaction: Transaction):
        commit_attempts.append(transaction)
        if len(commit_attempts) <= 2:
            commit_barrier.wait(timeout=120)
        return original_commit(transaction)

    for name in "ab":
        (tmp_path / name).mkdir()
        for symbol in (f"{name}/USD", "both/USD"):
            write_quote_file(tmp_path / name, symbol, NOON, 1.5)
    with mock.patch.object(Transaction, "commit", commit_with_initial_barrier):
        queries = [
            quotes.start_ingest(warehouse, Landing(str(tmp_path / n)), name=n)
            for n in "ab"
        ]
        for query in queries:
            query.awaitTermination()
    assert collect_sorted_rows(warehouse.read(RATES), "symbol") == [
        ("a/USD",),
        ("b/USD",),
        ("both/USD",),
    ]


def test_mark_to_market_reads_old_files_and_writes_only_for_newer_rates(
    warehouse, tmp_path
):
    populate_warehouse(warehouse, SMALL_BOOK)
    input_dataset = Dataset(warehouse.spark, str(tmp_path))
    Path(input_dataset.path(RATES)).mkdir()

    def run_and_get_written_tables(hour: int, mtime: float) -> list[Table]:
        path = Path(input_dataset.path(RATES), f"{hour}.parquet")
        pq.write_table(
            make_arrow_table(RATES, [("OLD/USD", NOON.replace(hour=hour), hour)]), path
        )
        os.utime(path, (mtime, mtime))
        with recording_writes() as writes:
            portfolios.start_marking(
                warehouse, input_dataset.watch(RATES)
            ).awaitTermination()
        return [table for table, _ in writes]

    assert tables.PORTFOLIO_VALUES in run_and_get_written_tables(hour=5, mtime=1.7e9)
    assert not run_and_get_written_tables(hour=4, mtime=1.7e9)
    assert tables.PORTFOLIO_VALUES in run_and_get_written_tables(hour=6, mtime=1e9)
    assert collect_sorted_rows(
        warehouse.read(tables.PORTFOLIO_VALUES), "total_value_usd"
    ) == [(60,)]


def test_response_streams_prune_partitions_and_skip_redundant_burst_rebuilds(
    warehouse, tmp_path
):
    input_dataset = Dataset(warehouse.spark, str(tmp_path / "inbox"))
    input_dir = Path(input_dataset.path(FEED_RESPONSES))
    landing = Landing(str(tmp_path / "landing"))
    input_dir.mkdir(parents=True)
    responses_df = read_parquet_stream(
        warehouse.spark, str(input_dir), FEED_RESPONSES.schema
    )

    def run_batch(name: str, *rows: tuple) -> None:
        pq.write_table(
            make_arrow_table(FEED_RESPONSES, rows), input_dir / f"{name}.parquet"
        )
        feeds.start_landing(warehouse, responses_df, landing).awaitTermination()
        feeds.start_error_bursts(warehouse, responses_df).awaitTermination()

    days = {1: "2025-03-01", 2: "2025-03-14"}
    quote_rows = [(n, "p", "A/B", day, 200, answer("1.5")) for n, day in days.items()]
    failed_rows = [(n + 2, "p", "A/B", day, 503) for n, day in days.items()]
    run_batch("first", *quote_rows, *failed_rows)
    with mock.patch.object(
        Transaction, "read_folders", autospec=True, side_effect=Transaction.read_folders
    ) as mock_read_folders:
        with recording_writes() as writes:
            run_batch("again", quote_rows[1], failed_rows[1])

    tracking_tables = (tables.LANDED_RESPONSES, tables.FEED_ERRORS)
    scanned_paths = [
        call.args[2]
        for call in mock_read_folders.call_args_list
        if call.args[1] in tracking_tables
    ]
    assert [[path[-10:] for path in paths] for paths in scanned_paths] == [
        [days[2]]
    ] * 2
    assert tables.FEED_ERROR_BURSTS not in dict(writes)
    assert collect_sorted_rows(
        warehouse.read(tables.FEED_ERROR_BURSTS), "error_count"
    ) == [(1,), (1,)]
    assert collect_sorted_rows(
        warehouse.read(tables.FEED_STATUS), "landed_count", "failed_count"
    ) == [(2, 2)]
