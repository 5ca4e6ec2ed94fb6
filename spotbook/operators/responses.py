"""Parse and classify raw rate service responses, and compute feed health metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotbook.functions.documents import (
    parse_finite_number,
    parse_json_object,
    with_columns_no_pushdown,
)
from spotbook.functions.pairs import is_pair
from spotbook.functions.times import (
    duration_exceeds,
    micros_between,
    time_bucket_start,
    utc_day,
)
from spotbook.operators.series import TimeSlices

# JSON response keys: the quote object, its nested rate, and the two notice types.
QUOTE_FIELD = "Realtime Currency Exchange Rate"
RATE_FIELD = "5. Exchange Rate"
NOTICE_FIELDS = ("Note", "Information")

BURST_GAP = timedelta(minutes=10)

_STATUS = """
    CASE WHEN NOT well_named THEN 'bad_pair'
         WHEN http_error THEN 'http_error'
         WHEN number IS NOT NULL THEN 'quote'
         WHEN has_quote THEN 'bad_rate'
         WHEN notice IS NOT NULL THEN 'api_error'
         ELSE 'unexpected' END"""


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``status``, ``rate``, ``message``, ``notice`` and ``turned_away``.

    ``status`` is ``quote`` or the failure type. ``turned_away`` flags HTTP errors and API notices
    such as throttling, regardless of the requested pair, and ``notice`` holds the notice text.
    Duplicate rows are preserved.
    """
    body_schema = ", ".join(f"`{key}` variant" for key in (QUOTE_FIELD, *NOTICE_FIELDS))
    payload = F.col("answer")
    quote = payload[QUOTE_FIELD]
    rate_path = f"['{RATE_FIELD}']"

    def extract_from_raw_body(path: str) -> Column:
        """Fall back to the raw JSON, as a quote with duplicate keys is not a valid variant."""
        value = F.get_json_object("body", f"$['{QUOTE_FIELD}']{path}")
        return F.when(payload.isNotNull() & quote.isNull(), value)

    derived_cols = {
        "well_named": is_pair("pair"),
        "http_error": F.expr("NOT http_status <=> 200"),
        "has_quote": quote.isNotNull() | extract_from_raw_body("").isNotNull(),
        "rate_text": F.coalesce(
            F.try_variant_get(quote, f"${rate_path}", "string"),
            extract_from_raw_body(rate_path),
        ),
        "notice": F.coalesce(*(payload[key] for key in NOTICE_FIELDS)),
    }
    parsed = with_columns_no_pushdown(
        responses, answer=parse_json_object("body", body_schema)
    ).withColumns(derived_cols)
    return (
        with_columns_no_pushdown(parsed, number=parse_finite_number(F.col("rate_text")))
        .withColumn("status", F.expr(_STATUS))
        .selectExpr(
            *(name for name in responses.columns if name != "body"),
            "status",
            "if(status = 'quote', number, NULL) AS rate",
            "if(status = 'api_error', try_cast(notice AS string), NULL) AS message",
            "http_error OR (notice IS NOT NULL AND NOT has_quote) AS turned_away",
            "if(has_quote, NULL, try_cast(notice AS string)) AS notice",
        )
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Parse and deduplicate responses. Parsing first avoids shuffling the raw bodies."""
    return parse_responses(responses).distinct()


def extract_latest_quotes(parsed: DataFrame) -> DataFrame:
    """Return the latest quote per pair and timestamp, with its response id as ``revision``."""
    return (
        parsed.filter("status = 'quote'")
        .groupBy(F.col("pair").alias("symbol"), F.col("received_at").alias("quoted_at"))
        .agg(
            F.max_by("rate", "response_id").alias("rate"),
            F.max("response_id").alias("revision"),
        )
    )


def compute_daily_feed_health(responses: DataFrame) -> DataFrame:
    """Compute response, quote and HTTP error counts and max quote gap per profile, pair and day.

    Responses are pre-aggregated by timestamp, since any number can share one. Gaps are then
    measured within and between time slices, so no task has to sort a hot pair's entire day.
    """
    group_keys = ["profile_name", "pair", "day"]
    slice_window = Window.partitionBy("slice", *group_keys).orderBy("quoted_at")
    previous_quoted_at = F.lag("quoted_at").over(slice_window)
    previous_slice_last_at = F.lag("last_at").over(
        Window.partitionBy(*group_keys).orderBy("first_at")
    )
    time_cols = {
        "day": utc_day("received_at"),
        "slice": TimeSlices.of(responses, "pair", "received_at").start("received_at"),
        "quoted_at": F.expr("if(quotes > 0, received_at, NULL)"),
    }
    counts_by_timestamp = (
        classify_responses(responses)
        .groupBy("profile_name", "pair", "received_at")
        .agg(
            F.count("*").alias("responses"),
            F.expr("count_if(status = 'quote') AS quotes"),
            F.expr("count_if(NOT http_status <=> 200) AS http_errors"),
        )
    )
    slice_stats = (
        counts_by_timestamp.withColumns(time_cols)
        .withColumn("wait", micros_between(previous_quoted_at, "quoted_at"))
        .groupBy("slice", *group_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("responses", "quotes", "http_errors")
            ),
            F.min("quoted_at").alias("first_at"),
            F.max("quoted_at").alias("last_at"),
            F.expr("max(coalesce(wait, if(quotes > 1, 0, NULL))) AS wait_within"),
        )
    )
    return (
        slice_stats.withColumn(
            "wait_before", micros_between(previous_slice_last_at, "first_at")
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("responses").alias("response_count"),
            F.sum("quotes").alias("quote_count"),
            F.sum("http_errors").alias("http_error_count"),
            F.expr(
                "max(greatest(wait_within, wait_before)) / 1e6 AS longest_wait_seconds"
            ),
        )
    )


def merge_error_spans(
    errors: DataFrame, existing_spans: DataFrame, gap: timedelta = BURST_GAP
) -> DataFrame:
    """Merge errors into ``existing_spans``, keeping one row per profile, pair and time slice.

    Each slice is ``gap`` wide, so all of its errors are guaranteed to belong to the same burst.
    """
    new_spans = errors.withColumn(
        "slice", time_bucket_start("received_at", gap)
    ).selectExpr(
        "profile_name",
        "slice",
        "pair",
        "received_at AS first_at",
        "received_at AS last_at",
        "1L AS error_count",
    )
    return (
        new_spans.unionByName(existing_spans)
        .groupBy("profile_name", "slice", "pair")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("error_count").alias("error_count"),
        )
    )


def error_bursts(spans: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionise ``merge_error_spans`` output by profile, merging spans at most ``gap`` apart."""
    profile_window = Window.partitionBy("profile_name").orderBy("slice")
    burst_ids = (
        spans.groupBy("profile_name", "slice")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn(
            "after_pause",
            duration_exceeds(F.lag("last_at").over(profile_window), "first_at", gap),
        )
        .select(
            "profile_name",
            "slice",
            F.count_if("after_pause").over(profile_window).alias("burst"),
        )
    )
    return (
        spans.join(burst_ids, ["profile_name", "slice"])
        .groupBy("profile_name", "burst")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("error_count").alias("error_count"),
            F.count_distinct("pair").alias("pair_count"),
        )
        .drop("burst")
    )
