"""Jobs that value portfolios and store the results."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.conventions import MAX_RATE_AGE
from spotbook.days import as_utc, weekdays_between
from spotbook.functions.times import timestamp_literal
from spotbook.jobs.common import (
    repartition_for_write,
    rewrite_partitions,
    filter_new_rows,
    assign_surrogate_ids,
)
from spotbook.jobs.ingest import ingest_quotes
from spotbook.operators import pricing
from spotbook.operators.backfill import daily_totals
from spotbook.operators.checkpoints import checkpoint, checkpoint_with_metrics
from spotbook.operators.joins import symmetric_difference, skew_safe_lookup_join
from spotbook.operators.positions import read_spot_positions, get_spot_positions
from spotbook.operators.pricing import VALUATION_KEY
from spotbook.operators.reports import build_investor_responses
from spotbook.operators.requests import request_outcomes, valuation_requests
from spotbook.operators.sizes import estimate_size_from_files, estimate_or_measure_size
from spotbook.sources.landing import Landing
from spotbook.sources.tables import (
    DAILY_VALUATIONS,
    FX_POSITIONS,
    INVESTORS,
    POSITIONS,
    RATES,
    REFUSED_VALUATIONS,
    VALUATION_ANSWERS,
    VALUATION_DETAILS,
    VALUATION_HEADERS,
    VALUATION_LINES,
    TableSource,
)
from spotbook.sources.warehouse import RowCounts, Transaction, Warehouse


class UnknownInvestorError(LookupError):
    """Raised when a valuation is requested for an unknown investor name."""


def value_portfolios(
    warehouse: Warehouse,
    as_of: datetime,
    max_age: timedelta = MAX_RATE_AGE,
    investor_name: str | None = None,
) -> RowCounts:
    """Store a valuation or refusal reason at ``as_of`` for every portfolio, or for one investor.

    Existing valuations for that timestamp are kept. Previous refusals for it are replaced by this
    run's outcome, so no investor has both a valuation and a refusal.
    """
    transaction = warehouse.begin()
    days = [as_utc(as_of).date()]
    investors = transaction.read(INVESTORS)
    lines = pricing.read_priced_lines(transaction, as_of, max_age)
    in_scope = F.col("valuation_date") == timestamp_literal(as_of)
    if investor_name is not None:
        in_scope &= F.col("investor_id") == _get_investor_id(transaction, investor_name)
    lines = lines.filter(in_scope)
    if transaction.has(VALUATION_HEADERS, days):
        already_valued = (
            transaction.read(VALUATION_HEADERS, days)
            .filter(in_scope)
            .select("investor_id")
        )
        lines = skew_safe_lookup_join(
            lines, already_valued, "investor_id", "anti", spread_by="position_id"
        )

    lines = _assign_line_ids(transaction, lines)
    _stage_history(transaction, lines, pricing.get_valued_portfolios(lines, investors))
    refusals = pricing.find_blocking_rates(lines, investors)
    previous_refusals = transaction.read(REFUSED_VALUATIONS, days).filter(in_scope)
    if not transaction.has(REFUSED_VALUATIONS, days):
        transaction.append(REFUSED_VALUATIONS, refusals)
    elif not symmetric_difference(previous_refusals, refusals).isEmpty():
        rewrite_partitions(
            transaction,
            REFUSED_VALUATIONS,
            days,
            lambda existing: existing.filter(~in_scope).unionByName(refusals),
        )
    return transaction.commit()


def _get_investor_id(source: TableSource, name: str) -> int:
    """Look up an investor's id by exact name."""
    investor = source.read(INVESTORS).filter(F.col("full_name") == name).first()
    if investor is None:
        raise UnknownInvestorError(f"there is no investor named {name!r}")
    return investor.id


def answer_valuation_requests(
    warehouse: Warehouse,
    names: DataFrame,
    as_of: datetime,
    max_age: timedelta = MAX_RATE_AGE,
) -> tuple[DataFrame, RowCounts]:
    """Value each ``investor_name`` at ``as_of``; return the answers and written row counts.

    Valuations are stored once per investor and timestamp. Nothing is stored for names that cannot
    be valued.
    """
    transaction = warehouse.begin()
    investor_lookup = transaction.read(INVESTORS).selectExpr(
        "full_name AS investor_name", "id AS investor_id"
    )
    distinct_names = names.select("investor_name").dropna().distinct()
    requested = estimate_or_measure_size(
        distinct_names.join(investor_lookup, "investor_name", "left")
    )
    investor_ids = requested.derive(requested.rows.select("investor_id").dropna())
    positions = skew_safe_lookup_join(
        transaction.read(POSITIONS), investor_ids, "investor_id", "semi", spread_by="id"
    )
    spot_positions = get_spot_positions(positions, transaction.read(FX_POSITIONS))
    lines = pricing.price_positions_at(
        spot_positions, transaction.read(RATES), as_of, max_age
    )
    lines = _assign_line_ids(transaction, lines, "position_amount", "entry_rate")
    _stage_new_valuations(transaction, lines, [as_utc(as_of).date()])
    return (
        checkpoint(build_investor_responses(requested.rows, lines)),
        transaction.commit(),
    )


def ingest_and_value(
    warehouse: Warehouse,
    landing: Landing,
    as_of: datetime,
    max_age: timedelta = MAX_RATE_AGE,
) -> RowCounts:
    """Run the daily pipeline: ingest landed quotes, then value all portfolios at the new rates."""
    row_counts = ingest_quotes(warehouse, landing)
    row_counts.update(value_portfolios(warehouse, as_of, max_age))
    return row_counts


def value_on_request(
    warehouse: Warehouse, requests: DataFrame, max_age: timedelta = MAX_RATE_AGE
) -> RowCounts:
    """Answer each new ``VALUE`` request as of its own timestamp and store successful valuations."""
    transaction = warehouse.begin()
    investors = transaction.read(INVESTORS)
    new_requests, metrics = checkpoint_with_metrics(
        filter_new_rows(
            transaction, VALUATION_ANSWERS, valuation_requests(requests, investors)
        ),
        days=F.collect_set(VALUATION_HEADERS.layout.value()),
    )
    spot_positions = read_spot_positions(transaction)
    rates = transaction.read(RATES)
    lines = pricing.price_requested_positions(
        spot_positions, rates, new_requests, max_age
    )
    lines = _assign_line_ids(transaction, repartition_for_write(VALUATION_LINES, lines))
    _stage_new_valuations(transaction, lines, metrics["days"])
    answers = request_outcomes(new_requests, pricing.compute_portfolio_outcomes(lines))
    transaction.append(VALUATION_ANSWERS, answers)
    return transaction.commit()


def backfill_valuations(
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    max_age: timedelta = MAX_RATE_AGE,
) -> RowCounts:
    """Rebuild the closing valuations for a date range, leaving other partitions unchanged."""
    transaction = warehouse.begin()
    investor_ids = estimate_size_from_files(
        transaction.read(INVESTORS).selectExpr("id AS investor_id")
    )
    positions = skew_safe_lookup_join(
        transaction.read(POSITIONS), investor_ids, "investor_id", "semi", spread_by="id"
    )
    spot_positions = get_spot_positions(positions, transaction.read(FX_POSITIONS))
    valuations = daily_totals(
        spot_positions, transaction.read(RATES), first_day, last_day, max_age
    )
    partitions = [f"day={day}" for day in weekdays_between(first_day, last_day)]
    transaction.replace_partitions(DAILY_VALUATIONS, valuations, also=partitions)
    return transaction.commit()


def _assign_line_ids(
    transaction: Transaction, lines: DataFrame, *extra_columns: str
) -> DataFrame:
    projected = lines.select(*pricing.LINE_COLUMNS, *extra_columns)
    return assign_surrogate_ids(transaction, VALUATION_LINES, projected).rows


def _stage_history(
    transaction: Transaction, lines: DataFrame, valuations: DataFrame
) -> DataFrame:
    """Stage the header, lines and details of each portfolio valuation, and return the headers."""
    headers = assign_surrogate_ids(transaction, VALUATION_HEADERS, valuations)
    header_ids = headers.rows.selectExpr(*VALUATION_KEY, "id AS portfolio_valuation_id")
    joined_lines = skew_safe_lookup_join(
        lines, headers.derive(header_ids), VALUATION_KEY, spread_by="id"
    )

    now = timestamp_literal(datetime.now(UTC))
    transaction.append(VALUATION_HEADERS, headers.rows.withColumn("created_at", now))
    transaction.append(VALUATION_LINES, joined_lines.withColumn("created_at", now))
    transaction.append(
        VALUATION_DETAILS, joined_lines.withColumnRenamed("id", "position_valuation_id")
    )
    return headers.rows


def _stage_new_valuations(
    transaction: Transaction, lines: DataFrame, days: list[date]
) -> None:
    """Stage fully priced valuations not yet in the history, and delete their earlier refusals."""
    valuations = pricing.get_valued_portfolios(lines, transaction.read(INVESTORS))
    new_headers = _stage_history(
        transaction, lines, filter_new_rows(transaction, VALUATION_HEADERS, valuations)
    )
    rewrite_partitions(
        transaction,
        REFUSED_VALUATIONS,
        [day for day in days if transaction.has(REFUSED_VALUATIONS, [day])],
        lambda existing: existing.join(new_headers, VALUATION_KEY, "anti"),
    )
