"""Jobs that write quotes to the landing zone."""

import logging
import time
from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.conventions import MARKET_OPEN
from spotbook.functions.times import timestamp_at, utc_day
from spotbook.jobs.common import append_new_rows, assign_surrogate_ids
from spotbook.operators.checkpoints import checkpoint_with_metrics
from spotbook.operators.polling import select_scheduled_calls, summarise_runs
from spotbook.operators.profiles import (
    get_base_rates_by_profile,
    find_malformed_documents,
)
from spotbook.operators.quote_files import QUOTE_KEY
from spotbook.operators.responses import parse_responses, extract_latest_quotes
from spotbook.operators.sizes import collect_at_most
from spotbook.sources.landing import Landing
from spotbook.sources.rate_service import RateService
from spotbook.sources.tables import (
    BASE_RATES,
    FAILED_RESPONSES,
    FEED_RESPONSES,
    THROTTLED_RUNS,
    UNREADABLE_PROFILES,
)
from spotbook.sources.warehouse import RowCounts, Transaction, Warehouse

logger = logging.getLogger(__name__)

LANDED_QUOTES = "landed_quotes"
NOTICES = "notices"
DAILY_RATE_DECIMALS = 6
POLLING_INTERVAL = timedelta(minutes=1)
LONGEST_BACK_OFF = timedelta(hours=1)

_MAX_PROFILES = 10_000
_FEED_LABEL = "feed"
_DAILY_LABEL = "daily"


def land_responses(
    warehouse: Warehouse, responses: DataFrame, landing: Landing
) -> RowCounts:
    """Land the quotes from rate service responses and record each failure with its cause.

    A previously landed quote is rewritten only if a later call supersedes it. Existing bundles are
    read only for the days covered by the responses.
    """
    transaction = warehouse.begin()
    _, landed_count = _land_parsed_responses(
        transaction, parse_responses(responses), landing
    )
    return RowCounts({LANDED_QUOTES: landed_count, **transaction.commit()})


def land_scheduled_calls(
    warehouse: Warehouse, responses: DataFrame, profiles: DataFrame, landing: Landing
) -> DataFrame:
    """Replay the profiles' schedules against logged responses and return a summary of each run.

    Quotes and failures are handled as in ``land_responses``. A run stops at the first service
    notice and is recorded in ``throttled_runs`` with the notice's message.
    """
    transaction = warehouse.begin()
    calls, _ = _land_parsed_responses(
        transaction, select_scheduled_calls(responses, profiles), landing
    )
    runs = summarise_runs(calls)
    append_new_rows(transaction, THROTTLED_RUNS, runs.filter("stopped_at IS NOT NULL"))
    transaction.commit()
    return runs


def _land_parsed_responses(
    transaction: Transaction, parsed: DataFrame, landing: Landing
) -> tuple[DataFrame, int]:
    """Land quotes and stage failures; return the responses and the landed quote count."""
    parsed, metrics = checkpoint_with_metrics(
        parsed, days=F.collect_set(utc_day("received_at"))
    )
    landed = landing.bundled_quotes(parsed.sparkSession, _FEED_LABEL, metrics["days"])
    landed_count = landing.add_bundle(
        filter_new_revisions(extract_latest_quotes(parsed), landed), _FEED_LABEL
    )
    logger.info("Quotes landed: %d", landed_count)
    append_new_rows(
        transaction, FAILED_RESPONSES, parsed.filter("status <> 'quote'").distinct()
    )
    return parsed, landed_count


def poll_service(
    warehouse: Warehouse, profiles: DataFrame, service: RateService, landing: Landing
) -> RowCounts:
    """Poll the service once for the profiles' tickers, log the responses and land the quotes."""
    transaction = warehouse.begin()
    responses = assign_surrogate_ids(
        transaction, FEED_RESPONSES, service.poll(profiles)
    ).rows
    notice_count_expr = "count_if(status = 'api_error' OR http_status = 429)"
    parsed, metrics = checkpoint_with_metrics(
        parse_responses(responses), notices=notice_count_expr
    )
    landed_count = landing.add_bundle(extract_latest_quotes(parsed), _FEED_LABEL)
    transaction.append(FEED_RESPONSES, responses)
    transaction.append(FAILED_RESPONSES, parsed.filter("status <> 'quote'"))
    return RowCounts(
        {
            LANDED_QUOTES: landed_count,
            NOTICES: metrics["notices"],
            **transaction.commit(),
        }
    )


def poll_continuously(
    warehouse: Warehouse,
    profiles: DataFrame,
    service: RateService,
    landing: Landing,
    every: timedelta | None = None,
) -> Iterator[RowCounts]:
    """Poll each ``polled`` profile indefinitely, by default at its own ``polling_interval``.

    A service notice, such as throttling, triggers exponential backoff for the profiles just polled.
    """
    intervals = {
        name: every or interval
        for name, interval in _polling_intervals(profiles).items()
    }
    delays, time_until_due = dict(intervals), dict.fromkeys(intervals, timedelta())
    while time_until_due:
        due_names = [
            name for name, remaining in time_until_due.items() if not remaining
        ]
        due_profiles = profiles.filter(F.col("profile_name").isin(due_names))
        yield (row_counts := poll_service(warehouse, due_profiles, service, landing))
        for name in due_names:
            backoff = (
                min(2 * delays[name], LONGEST_BACK_OFF)
                if row_counts[NOTICES]
                else timedelta()
            )
            time_until_due[name] = delays[name] = max(intervals[name], backoff)
        sleep_time = min(time_until_due.values())
        time.sleep(sleep_time.total_seconds())
        time_until_due = {
            name: remaining - sleep_time for name, remaining in time_until_due.items()
        }


def _polling_intervals(profiles: DataFrame) -> dict[str, timedelta]:
    """Return each polled profile's longest configured interval, or the default if it has none."""
    max_interval = F.expr("max(polling_interval) FILTER (WHERE polling_interval > 0)")
    polled = (
        profiles.filter("api_type = 'polled'").groupBy("profile_name").agg(max_interval)
    )
    rows = collect_at_most(polled, _MAX_PROFILES, "polled profiles")
    return {
        name: timedelta(seconds=seconds) if seconds else POLLING_INTERVAL
        for name, seconds in rows
    }


def filter_new_revisions(quotes: DataFrame, landed: DataFrame) -> DataFrame:
    """Return quotes that are new or supersede a landed revision, added as ``landed_revision``."""
    revisions = landed.groupBy(*QUOTE_KEY).agg(
        F.max("revision").alias("landed_revision")
    )
    is_newer = "landed_revision IS NULL OR landed_revision < revision"
    return quotes.join(revisions, QUOTE_KEY, "left").filter(is_newer)


def land_daily_series(series: DataFrame, landing: Landing) -> RowCounts:
    """Land the ``rate`` for each ``symbol`` and ``day`` as a quote timestamped at market open.

    A previously landed day is rewritten only if its rate has changed.
    """
    quotes = series.select(
        "symbol",
        timestamp_at("day", MARKET_OPEN).alias("quoted_at"),
        F.round("rate", DAILY_RATE_DECIMALS).alias("rate"),
    )
    landed = landing.bundled_quotes(series.sparkSession, _DAILY_LABEL)
    changed = (
        quotes.join(landed.withColumnRenamed("rate", "landed_rate"), QUOTE_KEY, "left")
        .filter("NOT rate <=> landed_rate")
        .withColumn("revision", F.expr("coalesce(revision + 1, 0)"))
    )
    return RowCounts({LANDED_QUOTES: landing.add_bundle(changed, _DAILY_LABEL)})


def load_base_rates(warehouse: Warehouse, profiles: DataFrame) -> RowCounts:
    """Store the profiles' base rates and record malformed documents in a separate table."""
    transaction = warehouse.begin()
    transaction.replace(BASE_RATES, get_base_rates_by_profile(profiles))
    transaction.replace(UNREADABLE_PROFILES, find_malformed_documents(profiles))
    row_counts = transaction.commit()
    if malformed_count := row_counts[UNREADABLE_PROFILES.name]:
        logger.warning(
            "Unreadable documents, see %s: %d",
            UNREADABLE_PROFILES.name,
            malformed_count,
        )
    return row_counts
