"""Names and explicit schemas of all tables. Readers never infer a schema."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from spotbook.functions import money
from spotbook.sources.layouts import DailyLayout, IdRangeLayout, PartitionLayout


@dataclass(frozen=True)
class Table:
    """A table's name, DDL schema and partitioning.

    A table is partitioned by its own columns (``partition_by``) or by a derived value (``layout``).
    ``key`` is the deduplication key for idempotent appends. Its first column is a timestamp, so new
    rows only need to be compared with existing rows in the same time range.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    layout: PartitionLayout | None = None
    wide_amounts: bool = False

    @property
    def id_column(self) -> str:
        """The name of the first column, which is the id column if the table has one."""
        return self.schema.split()[0]

    @property
    def folder_columns(self) -> tuple[str, ...]:
        """The partition columns used when writing the table."""
        return (self.layout.name,) if self.layout else self.partition_by

    @property
    def warehouse_schema(self) -> str:
        """The schema, widened if ``wide_amounts`` is set: large portfolios can exceed 1e12 USD."""
        return (
            self.schema.replace(money.AMOUNT_TYPE, money.TOTAL_TYPE)
            if self.wide_amounts
            else self.schema
        )


class TableSource(Protocol):
    """A readable source of tables, such as a dataset, a warehouse or a warehouse snapshot."""

    def read(self, table: Table) -> DataFrame:
        """Read the rows of a table."""


# Inputs: feeds and requests.

FEED_PROFILES = Table(
    "feed_profiles",
    """profile_name string, api_type string, tickers array<string>, since timestamp,
    polling_interval int, base_rates_json string""",
)
FEED_RESPONSES = Table(
    "feed_responses",
    """response_id bigint, profile_name string, pair string, received_at timestamp,
    http_status int, body string""",
)
QUOTE_FILES = Table(
    "quote_files",
    "file_name string, profile_name string, landed_at timestamp, body string",
)
RELAY_QUOTE_FILES = Table("relay_quote_files", QUOTE_FILES.schema)
POSITION_REQUESTS = Table(
    "position_requests",
    """request_id bigint, received_at timestamp, position_id bigint, investor_name string,
    symbol string, position_date timestamp, base_currency string, quote_currency string,
    position_amount string, entry_rate string""",
)
INVESTOR_REQUESTS = Table(
    "investor_requests",
    """request_id bigint, requested_at timestamp, command string, investor_name string,
    new_name string""",
)

# Core book tables: rates, investors, positions and valuation history.

_BY_VALUATION_DAY = DailyLayout("valuation_date")

RATES = Table(
    "fx_spot_rates",
    "symbol string, quoted_at timestamp, rate double",
    layout=DailyLayout("quoted_at"),
)
INVESTORS = Table(
    "investors",
    "id bigint, full_name string, created_at timestamp, updated_at timestamp",
)
POSITIONS = Table(
    "positions",
    """id bigint, investor_id bigint, asset_type string, symbol string, position_date timestamp,
    created_at timestamp, updated_at timestamp""",
    layout=IdRangeLayout("id"),
)
FX_POSITIONS = Table(
    "fx_spot_positions",
    """position_id bigint, base_currency string, quote_currency string,
    position_amount decimal(20,8), entry_rate decimal(20,8)""",
    layout=IdRangeLayout("position_id"),
)
VALUATION_HEADERS = Table(
    "portfolio_valuations",
    """id bigint, investor_id bigint, valuation_date timestamp, total_value_usd decimal(20,8),
    created_at timestamp""",
    key=("valuation_date", "investor_id"),
    layout=_BY_VALUATION_DAY,
    wide_amounts=True,
)
VALUATION_LINES = Table(
    "position_valuations",
    """id bigint, portfolio_valuation_id bigint, position_id bigint,
    market_value_usd decimal(20,8), unrealized_pnl_usd decimal(20,8), created_at timestamp""",
    layout=_BY_VALUATION_DAY,
    wide_amounts=True,
)
VALUATION_DETAILS = Table(
    "fx_spot_valuation_details",
    "position_valuation_id bigint, current_rate decimal(20,8)",
    layout=_BY_VALUATION_DAY,
)

PORTFOLIO_TABLES = (INVESTORS, POSITIONS, FX_POSITIONS)
HISTORY_TABLES = (VALUATION_HEADERS, VALUATION_LINES, VALUATION_DETAILS)
BOOK_TABLES = (RATES, *PORTFOLIO_TABLES, *HISTORY_TABLES)
FEED_TABLES = (FEED_PROFILES, FEED_RESPONSES, QUOTE_FILES, RELAY_QUOTE_FILES)
INPUT_TABLES = (*FEED_TABLES, POSITION_REQUESTS, INVESTOR_REQUESTS)

# Foreign keys as (child table, column, parent table). Each column references the parent's id.
FOREIGN_KEYS = (
    (POSITIONS, "investor_id", INVESTORS),
    (FX_POSITIONS, "position_id", POSITIONS),
    (VALUATION_HEADERS, "investor_id", INVESTORS),
    (VALUATION_LINES, "portfolio_valuation_id", VALUATION_HEADERS),
    (VALUATION_LINES, "position_id", POSITIONS),
    (VALUATION_DETAILS, "position_valuation_id", VALUATION_LINES),
)

_RESPONSE_KEY = ("received_at", "response_id")
_RECORD_KEY = ("received_at", "request_id")
_COMMAND_KEY = ("requested_at", "request_id")

# Quarantine and audit tables: records that jobs reject, skip or replace, and why.

FAILED_RESPONSES = Table(
    "failed_responses",
    """response_id bigint, profile_name string, pair string, received_at timestamp,
    http_status int, status string, message string""",
    key=_RESPONSE_KEY,
)
UNREADABLE_PROFILES = Table(
    "unreadable_profiles", "profile_name string, base_rates_json string"
)
LATE_QUOTES = Table(
    "late_quotes",
    f"{RATES.schema}, file_name string, landed_at timestamp",
    key=("landed_at", "file_name", "symbol", "quoted_at", "rate"),
)
QUARANTINED_FILES = Table(
    "quarantined_files",
    "file_name string, landed_at timestamp, body string, checksum bigint, reason string",
    key=("landed_at", "file_name", "checksum"),
)
REJECTED_POSITION_REQUESTS = Table(
    "rejected_position_requests",
    f"{POSITION_REQUESTS.schema}, reasons array<string>",
    key=_RECORD_KEY,
)
REJECTED_INVESTOR_REQUESTS = Table(
    "rejected_investor_requests",
    f"{INVESTOR_REQUESTS.schema}, reason string",
    key=_COMMAND_KEY,
)
REFUSED_VALUATIONS = Table(
    "refused_valuations",
    """investor_id bigint, valuation_date timestamp, reason string, subject string,
    position_count bigint, quoted_at timestamp, hours_old double""",
    key=(*VALUATION_HEADERS.key, "reason", "subject"),
    layout=_BY_VALUATION_DAY,
)

THROTTLED_RUNS = Table(
    "throttled_runs",
    "profile_name string, run_start timestamp, stopped_at timestamp, message string",
    key=("stopped_at", "profile_name"),
)
BLOCKED_RESTATEMENTS = Table(
    "blocked_restatements",
    "valuation_id bigint, investor_id bigint, valuation_date timestamp, reasons array<string>",
)
REPLACED_FIGURES = Table(
    "replaced_figures",
    """line_id bigint, valuation_id bigint, old_total_usd decimal(38,8),
    old_value_usd decimal(38,8), old_pnl_usd decimal(38,8), old_rate decimal(20,8),
    restated_at timestamp""",
)
UNSENT_ROWS = Table("unsent_rows", "table_name string, id bigint, reason string")

# Processing state: tracks completed work so that reruns can skip it.

RATE_MARKS = Table("rate_marks", "symbol string, quoted_at timestamp")
LANDED_RESPONSES = Table(
    "landed_responses",
    "symbol string, quoted_at timestamp, revision bigint",
    layout=RATES.layout,
)
BOOKED_REQUESTS = Table(
    "booked_requests",
    "position_id bigint, request_id bigint, received_at timestamp",
    _RECORD_KEY,
)
APPLIED_AMENDMENTS = Table(
    "applied_amendments", BOOKED_REQUESTS.schema, layout=FX_POSITIONS.layout
)
APPLIED_CLEARS = Table("applied_clears", INVESTOR_REQUESTS.schema, key=_COMMAND_KEY)
APPLIED_RENAMES = Table(
    "applied_renames",
    f"{INVESTOR_REQUESTS.schema}, investor_id bigint",
    key=_COMMAND_KEY,
)
VALUATION_ANSWERS = Table(
    "valuation_answers",
    """request_id bigint, investor_id bigint, valuation_date timestamp, status string,
    total_value_usd decimal(38,8), total_pnl_usd decimal(38,8)""",
    key=("valuation_date", "request_id"),
)

# Derived tables maintained by batch and streaming jobs.

BASE_RATES = Table(
    "base_rates",
    "profile_name string, symbol string, base_rate double, defaulted boolean",
)
POSITION_VERSIONS = Table(
    "position_versions",
    """position_id bigint, version int, investor_id bigint, request_id bigint, symbol string,
    position_date timestamp, base_currency string, quote_currency string,
    position_amount decimal(20,8), entry_rate decimal(20,8), valid_from timestamp,
    valid_to timestamp""",
    layout=FX_POSITIONS.layout,
)
TIMELY_QUOTES = Table(
    "timely_quotes", RATES.schema, ("quoted_at", "symbol"), layout=RATES.layout
)
FILE_ARCHIVE = Table(
    "file_archive",
    f"{QUOTE_FILES.schema}, profile string, day date",
    partition_by=("profile", "day"),
)
DAILY_VALUATIONS = Table(
    "daily_valuations",
    """investor_id bigint, valuation_date timestamp, position_count bigint,
    total_value_usd decimal(38,8), total_pnl_usd decimal(38,8), day date""",
    partition_by=("day",),
)
FEED_STATUS = Table(
    "feed_status",
    """pair string, landed_count bigint, failed_count bigint, last_quoted_at timestamp,
    last_response_id bigint, last_rate double""",
)
LATEST_RATES = Table(
    "latest_rates",
    "symbol string, rate double, quoted_at timestamp, quote_count bigint",
)
HOURLY_BARS = Table(
    "hourly_bars",
    """symbol string, hour_start timestamp, open_rate double, high_rate double, low_rate double,
    close_rate double, quote_count bigint, opened_at timestamp, closed_at timestamp, month date""",
    partition_by=("month",),
)
QUOTED_SPANS = Table(
    "quoted_spans",
    "symbol string, slice timestamp, first_at timestamp, last_at timestamp",
)
STALE_RATE_ALERTS = Table(
    "stale_rate_alerts",
    "symbol string, alert_at timestamp, cleared_at timestamp, investor_count bigint",
)
MARKING_RATES = Table("marking_rates", RATES.schema)
PORTFOLIO_VALUES = Table(
    "portfolio_values",
    """investor_id bigint, total_value_usd decimal(38,8), total_pnl_usd decimal(38,8),
    oldest_quoted_at timestamp""",
    layout=IdRangeLayout("investor_id"),
)
HOLDINGS = Table(
    "holdings",
    """investor_id bigint, symbol string, position_count bigint, added_count bigint,
    total_amount decimal(38,8)""",
)
FEED_ERRORS = Table(
    "feed_errors",
    "response_id bigint, profile_name string, pair string, received_at timestamp",
    key=_RESPONSE_KEY,
    layout=DailyLayout("received_at"),
)
FEED_ERROR_SPANS = Table(
    "feed_error_spans",
    """profile_name string, slice timestamp, pair string, first_at timestamp, last_at timestamp,
    error_count bigint""",
)
FEED_ERROR_BURSTS = Table(
    "feed_error_bursts",
    """profile_name string, started_at timestamp, ended_at timestamp, error_count bigint,
    pair_count bigint""",
)

BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
