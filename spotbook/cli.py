"""Run the library's jobs, streams and queries from the command line."""

import argparse
import functools
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spotbook.config import Config, ConfigError
from spotbook.conventions import MAX_RATE_AGE
from spotbook.days import HOUR, extend_over_weekends
from spotbook.jobs import (
    fetch,
    ingest,
    investors,
    maintenance,
    positions,
    reporting,
    valuation,
)
from spotbook.jobs.restatement import restate_valuations
from spotbook.jobs.sync import IdClashError, sync_books, sync_new_rates
from spotbook.jobs.valuation import UnknownInvestorError
from spotbook.operators.returns import build_compounded_series
from spotbook.plans.catalog import QUERIES
from spotbook.session import build_session
from spotbook.sources import tables
from spotbook.sources.dataset import Dataset
from spotbook.sources.landing import Landing
from spotbook.sources.tables import (
    FEED_RESPONSES,
    INVESTOR_REQUESTS,
    POSITION_REQUESTS,
    RATES,
)
from spotbook.sources.warehouse import ConflictError, RowCounts, Warehouse
from spotbook.streaming import feeds, portfolios, quotes, rates

# Jobs and streams that take the warehouse and one table of the input folder.
_TABLE_JOBS = {
    "base-rates": (fetch.load_base_rates, tables.FEED_PROFILES),
    "archive": (ingest.archive_files, tables.QUOTE_FILES),
    "open-investors": (investors.open_investors, INVESTOR_REQUESTS),
    "rename-investors": (investors.rename_investors, INVESTOR_REQUESTS),
    "clear-investors": (investors.clear_investors, INVESTOR_REQUESTS),
    "create-positions": (positions.create_positions, POSITION_REQUESTS),
    "load-portfolios": (positions.load_portfolios, POSITION_REQUESTS),
    "record-versions": (positions.record_versions, POSITION_REQUESTS),
    "amend-positions": (positions.amend_positions, POSITION_REQUESTS),
    "value-requests": (valuation.value_on_request, INVESTOR_REQUESTS),
}
_TABLE_STREAMS = {
    "stream-error-bursts": (feeds.start_error_bursts, FEED_RESPONSES),
    "stream-latest-rates": (rates.start_latest_rates, RATES),
    "stream-hourly-bars": (rates.start_hourly_bars, RATES),
    "stream-alerts": (rates.start_stale_rate_alerts, RATES),
    "stream-values": (portfolios.start_marking, RATES),
    "stream-positions": (portfolios.start_position_intake, POSITION_REQUESTS),
}
_LANDING_STREAMS = {
    "stream-ingest": quotes.start_ingest,
    "stream-dedupe": quotes.start_dedupe,
}

_ARGUMENTS = {
    "profile": {"help": "a profile under 'landings' in the configuration"},
    "folder": {"help": "a folder with one <table>.parquet per table"},
    "path": {"help": "a folder that does not exist yet"},
    "first_day": {"type": date.fromisoformat},
    "last_day": {"type": date.fromisoformat},
    "table": {"choices": tables.BY_NAME, "metavar": "table"},
    "query": {"choices": QUERIES, "metavar": "query"},
    "statement": {"help": "Spark SQL"},
    "--at": {
        "type": datetime.fromisoformat,
        "help": "in UTC unless it has a zone (default: now)",
    },
    "--max-age-hours": {"type": float, "default": MAX_RATE_AGE / HOUR},
    "--weekday-hours": {
        "action": "store_true",
        "help": "let no rate age over the weekend",
    },
    "--investor": {"help": "value and print only the investor with exactly this name"},
    "--incremental": {"action": "store_true", "help": "skip files by their names"},
    "--valuations": {
        "action": "store_true",
        "help": "also investors, positions and valuations",
    },
    "--every": {
        "type": float,
        "metavar": "SECONDS",
        "help": "keep running (default: run once)",
    },
    "--follow": {
        "action": "store_true",
        "help": "keep polling, at the profile's own interval",
    },
    "--output": {
        "help": "write Parquet to this new folder instead of showing the first rows"
    },
}


class Run:
    """One invocation: its arguments, what the configuration names, and a method per command."""

    def __init__(self, arguments: argparse.Namespace):
        self.arguments = arguments
        self.config = Config.load(arguments.config) if arguments.config else Config()

    @functools.cached_property
    def _spark(self) -> SparkSession:
        return build_session(**self.config.spark)

    @functools.cached_property
    def _at(self) -> datetime:
        return self.arguments.at or datetime.now(UTC)

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(root=self.config.require("warehouse"), spark=self._spark)

    @property
    def _inputs(self) -> Dataset:
        return Dataset(folder=self.config.require("inputs"), spark=self._spark)

    @property
    def _landing(self) -> Landing:
        return self.config.landing(self.arguments.profile)

    @property
    def _max_age(self) -> timedelta:
        limit = self.arguments.max_age_hours * HOUR
        return (
            extend_over_weekends(limit, self._at)
            if self.arguments.weekday_hours
            else limit
        )

    @property
    def _every(self) -> timedelta | None:
        return (
            None
            if self.arguments.every is None
            else timedelta(seconds=self.arguments.every)
        )

    @property
    def _stream_name(self) -> str:
        return f"{self.arguments.command}.{self.arguments.profile}"

    def init(self) -> None:
        """Start the warehouse from exported tables, which stay where they are."""
        export = Dataset(self._spark, self.arguments.folder)
        Warehouse.working_copy(
            export, *tables.BOOK_TABLES, root=self.config.require("warehouse")
        )

    def import_database(self) -> RowCounts:
        """Start the warehouse from the tables of the database."""
        return maintenance.import_database(
            self._warehouse, self.config.require("database")
        )

    def export(self) -> None:
        """Write the warehouse's books to a folder that the ready-made queries can read."""
        maintenance.export_tables(
            self._warehouse, Dataset(self._spark, self.arguments.path)
        )

    def poll(self) -> RowCounts:
        """Ask the rate service for a profile's tickers and land the quotes."""
        service = self.config.require("rate_service")
        profiles = self._of_profile(self._inputs.read(tables.FEED_PROFILES))
        if self._every is None and not self.arguments.follow:
            return fetch.poll_service(self._warehouse, profiles, service, self._landing)
        rounds = fetch.poll_continuously(
            self._warehouse, profiles, service, self._landing, self._every
        )
        return sum(rounds, RowCounts())

    def land(self) -> RowCounts:
        """Land the quotes among a profile's logged responses."""
        responses = self._of_profile(self._inputs.read(FEED_RESPONSES))
        return fetch.land_responses(self._warehouse, responses, self._landing)

    def land_daily(self) -> RowCounts:
        """Land a daily series per pair, compounded from its base rate."""
        profiles = self._inputs.read(tables.FEED_PROFILES)
        series = build_compounded_series(self._warehouse.read(RATES), profiles)
        return fetch.land_daily_series(series, self._landing)

    def ingest(self) -> RowCounts:
        """Append the landed quotes that the rates table lacks."""
        return ingest.ingest_quotes(
            self._warehouse, self._landing, self.arguments.incremental
        )

    def sync(self) -> RowCounts:
        """Insert into the database the rates, and if asked the other books, that it lacks."""
        database = self.config.require("database")
        inserted = sync_new_rates(self._warehouse, database)
        if self.arguments.valuations:
            inserted.update(sync_books(self._warehouse.snapshot(), database))
        return inserted

    def value(self) -> RowCounts:
        """Value portfolios at an instant and store the outcome; print that of a single investor."""
        if self.arguments.investor is None:
            return valuation.value_portfolios(self._warehouse, self._at, self._max_age)
        name = self._spark.sql("SELECT ? AS investor_name", [self.arguments.investor])
        answer, written = valuation.answer_valuation_requests(
            self._warehouse, name, self._at, self._max_age
        )
        for row in reporting.sort_answers(answer).toLocalIterator():
            if row.kind == "unknown_investor":
                raise UnknownInvestorError(
                    f"there is no investor named {row.investor_name!r}"
                )
            print(row.line)
        return written

    def daily(self) -> RowCounts:
        """Ingest, then value all portfolios."""
        return valuation.ingest_and_value(
            self._warehouse, self._landing, self._at, self._max_age
        )

    def backfill(self) -> RowCounts:
        """Rebuild the closing valuations of a range of days."""
        days = self.arguments.first_day, self.arguments.last_day
        return valuation.backfill_valuations(self._warehouse, *days)

    def restate(self) -> RowCounts:
        """Reprice the stored valuations whose rates disagree with the rates table."""
        return restate_valuations(self._warehouse)[1]

    def report(self) -> None:
        """Write every investor's latest valuation as text."""
        reporting.write_report(self._warehouse.snapshot(), self.arguments.path)

    def compact(self) -> RowCounts:
        """Merge the many folders of a table."""
        return maintenance.compact(
            self._warehouse, tables.BY_NAME[self.arguments.table]
        )

    def sql(self) -> None:
        """Run SQL over the warehouse's tables and views."""
        self._deliver(
            reporting.run_sql(self._warehouse.snapshot(), self.arguments.statement)
        )

    def query(self) -> None:
        """Run a ready-made query on exported tables."""
        self._deliver(QUERIES[self.arguments.query](self._spark, self.arguments.folder))

    def stream_land(self) -> None:
        """Land a profile's quotes as its responses arrive."""
        responses = self._of_profile(self._inputs.watch(FEED_RESPONSES))
        feeds.start_landing(
            self._warehouse, responses, self._landing, self._every, self._stream_name
        ).awaitTermination()

    def table_job(self) -> RowCounts:
        """One of ``_TABLE_JOBS``."""
        job, table = _TABLE_JOBS[self.arguments.command]
        return job(self._warehouse, self._inputs.read(table))

    def table_stream(self) -> None:
        """One of ``_TABLE_STREAMS``."""
        start, table = _TABLE_STREAMS[self.arguments.command]
        start(
            self._warehouse, self._inputs.watch(table), self._every
        ).awaitTermination()

    def landing_stream(self) -> None:
        """One of ``_LANDING_STREAMS``."""
        start = _LANDING_STREAMS[self.arguments.command]
        start(
            self._warehouse, self._landing, self._every, self._stream_name
        ).awaitTermination()

    def _of_profile(self, rows: DataFrame) -> DataFrame:
        return rows.filter(rows.profile_name == self.arguments.profile)

    def _deliver(self, result: DataFrame) -> None:
        if self.arguments.output:
            result.write.parquet(self.arguments.output)
        else:
            result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spotbook", description=__doc__)
    parser.add_argument("--config", help="the JSON configuration file")
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(
        method: Callable, *arguments: str, name: str = "", about: Callable | None = None
    ):
        summary = (about or method).__doc__.splitlines()[0].replace("``", "")
        name = name or method.__name__.replace("_", "-")
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(method=method)
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])

    timing = ("--at", "--max-age-hours", "--weekday-hours")
    add(Run.init, "folder")
    add(Run.import_database)
    add(Run.export, "path")
    add(Run.poll, "profile", "--every", "--follow")
    add(Run.land, "profile")
    add(Run.land_daily, "profile")
    add(Run.ingest, "profile", "--incremental")
    add(Run.sync, "--valuations")
    add(Run.value, *timing, "--investor")
    add(Run.daily, "profile", *timing)
    add(Run.backfill, "first_day", "last_day")
    add(Run.restate)
    add(Run.report, "path")
    for name, (job, _) in _TABLE_JOBS.items():
        add(Run.table_job, name=name, about=job)
    add(Run.stream_land, "profile", "--every")
    for name, start in _LANDING_STREAMS.items():
        add(Run.landing_stream, "profile", "--every", name=name, about=start)
    for name, (start, _) in _TABLE_STREAMS.items():
        add(Run.table_stream, "--every", name=name, about=start)
    add(Run.compact, "table")
    add(Run.sql, "statement", "--output")
    add(Run.query, "query", "folder", "--output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command; a job prints the rows that it wrote per table as a line of JSON."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spotbook").setLevel(logging.INFO)
    try:
        written = arguments.method(Run(arguments))
    except (ConfigError, ConflictError, IdClashError, UnknownInvestorError) as problem:
        parser.error(str(problem))
    if written is not None:
        print(json.dumps(written))
