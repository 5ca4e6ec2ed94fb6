"""Landed quote files: parsing, deduplication, file name validation and rate reconciliation."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotbook.conventions import MAX_SYMBOL_LENGTH
from spotbook.days import micros
from spotbook.functions.documents import (
    parse_finite_number,
    parse_json_object,
    extract_json_string,
    with_columns_no_pushdown,
)
from spotbook.functions.pairs import (
    landing_file_name,
    extract_timestamp_digits,
    extract_symbol_key,
    symbol_key,
)
from spotbook.functions.times import (
    micros_between,
    parse_utc,
    utc_day,
    format_utc_digits,
)
from spotbook.operators.arrivals import IncomingBatch
from spotbook.operators.joins import skew_safe_lookup_join
from spotbook.operators.sizes import estimate_or_measure_size

QUOTE_KEY = ["symbol", "quoted_at"]
QUOTE_FIELDS = "symbol variant, date string, rate string"
LATE_THRESHOLD = timedelta(hours=24)

# The standard quote layout written by the feeds. Nearly all files match it, so their fields can be
# extracted as substrings at a fraction of the cost of JSON parsing. The rest use the JSON parser.
_STANDARD_LAYOUT_PATTERN = (
    rf'\A\{{"symbol": ?"[\w/]{{1,{MAX_SYMBOL_LENGTH}}}", ?"date": ?"[\d :.-]*", ?'
    r'"rate": ?(0|[1-9]\d{0,20})(\.\d{1,20})?\}\z'
)

_STATUS = """
    CASE WHEN NOT usual AND document IS NULL THEN 'malformed'
         WHEN symbol IS NULL THEN 'bad_symbol'
         WHEN quoted_at IS NULL THEN 'bad_date'
         WHEN rate IS NULL THEN 'bad_rate'
         ELSE 'ok' END"""


def parse_quote_files(files: DataFrame) -> DataFrame:
    """Parse the ``*.json`` files, adding ``symbol``, ``quoted_at``, ``rate`` and ``status``.

    Fields are parsed independently and are null if invalid; ``status`` names the first invalid one.
    """
    json_files = files.filter(F.col("file_name").endswith(".json"))
    is_standard_layout = F.col("usual")
    classified = with_columns_no_pushdown(
        json_files, usual=F.col("body").rlike(_STANDARD_LAYOUT_PATTERN).eqNullSafe(True)
    )
    nonstandard_body = F.when(~is_standard_layout, F.col("body"))
    parsed = with_columns_no_pushdown(
        classified, document=parse_json_object(nonstandard_body, QUOTE_FIELDS)
    )

    standard_fields = _extract_standard_layout_fields()
    json_fields = _extract_document_fields()
    fields = {
        name: F.when(is_standard_layout, standard_fields[name]).otherwise(
            json_fields[name]
        )
        for name in json_fields
    }
    typed = with_columns_no_pushdown(
        with_columns_no_pushdown(parsed, **fields), quoted_at=parse_utc("date")
    )
    return typed.select(
        *files.columns, *QUOTE_KEY, "rate", F.expr(_STATUS).alias("status")
    )


def _extract_standard_layout_fields() -> dict[str, Column]:
    def extract_nth_quoted_string(n: int) -> Column:
        return F.substring_index(F.substring_index("body", '"', 2 * n), '"', -1)

    rate = F.btrim(F.substring_index("body", ":", -1), F.lit("}")).cast("double")
    return {
        "symbol": extract_nth_quoted_string(2),
        "date": extract_nth_quoted_string(4),
        "rate": rate,
    }


def _extract_document_fields() -> dict[str, Column]:
    symbol = extract_json_string("document.symbol")
    return {
        "symbol": F.when(F.length(symbol).between(1, MAX_SYMBOL_LENGTH), symbol),
        "date": F.col("document.date"),
        "rate": parse_finite_number(F.col("document.rate")),
    }


def get_valid_quotes(files: DataFrame) -> DataFrame:
    """Return the files that contain a valid quote, with its parsed fields."""
    return parse_quote_files(files).filter("status = 'ok'")


def highest_per_key(quotes: DataFrame) -> DataFrame:
    """Deduplicate by symbol and timestamp, keeping the highest rate so row order never matters."""
    return quotes.groupBy(*QUOTE_KEY).agg(F.max("rate").alias("rate"))


def first_landed_per_key(quotes: DataFrame) -> DataFrame:
    """Deduplicate by symbol and timestamp, keeping the first quote landed (highest rate on ties)."""
    return quotes.groupBy(*QUOTE_KEY).agg(
        F.expr("max(struct(-unix_micros(landed_at), rate)).rate AS rate")
    )


def make_high_water_mark_filter(rates: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that drops file names timestamped at or before their symbol's high-water mark."""
    high_water_marks = estimate_or_measure_size(
        rates.groupBy(symbol_key("symbol").alias("_key")).agg(
            format_utc_digits(F.max("quoted_at")).alias("_mark")
        )
    )

    def filter_new_files(files: DataFrame) -> DataFrame:
        keyed_files = files.withColumn("_key", extract_symbol_key("file_name"))
        joined = skew_safe_lookup_join(
            keyed_files, high_water_marks, "_key", "left", spread_by="file_name"
        )
        is_newer = F.coalesce(
            extract_timestamp_digits("file_name") > F.col("_mark"), F.lit(True)
        )
        return joined.filter(is_newer).drop("_key", "_mark")

    return filter_new_files


def find_duplicate_keys(files: DataFrame) -> DataFrame:
    """Return quote keys that appear in multiple files, with the range of their rates."""
    return (
        get_valid_quotes(files)
        .groupBy(*QUOTE_KEY)
        .agg(
            F.count("*").alias("file_count"),
            F.count_distinct("rate").alias("rate_count"),
            F.min("rate").alias("lowest_rate"),
            F.max("rate").alias("kept_rate"),
        )
        .filter("file_count > 1")
    )


def find_misnamed_files(files: DataFrame) -> DataFrame:
    """Return files whose name does not match their content, with the type of mismatch."""
    file_symbol_key = extract_symbol_key("file_name")
    mismatch_type = (
        F.when(file_symbol_key.isNull(), "pattern")
        .when(file_symbol_key != extract_symbol_key("expected_name"), "symbol")
        .otherwise("time")
    )
    return (
        get_valid_quotes(files)
        .withColumn("expected_name", landing_file_name("symbol", "quoted_at"))
        .filter("file_name <> expected_name")
        .groupBy("file_name", "expected_name", mismatch_type.alias("problem"))
        .agg(F.count("*").alias("file_count"))
    )


def reconcile_landed_quotes(files: DataFrame, rates: DataFrame) -> DataFrame:
    """Count landed keys per symbol and day whose stored rate is missing, matching or conflicting."""
    landed_batch = IncomingBatch.of(
        highest_per_key(get_valid_quotes(files)), QUOTE_KEY, "quoted_at"
    )
    stored_rates = landed_batch.counterparts(rates).selectExpr(
        *QUOTE_KEY, "rate AS stored", "true AS loaded"
    )
    return (
        landed_batch.rows.join(stored_rates, QUOTE_KEY, "left")
        .groupBy("symbol", utc_day("quoted_at").alias("day"))
        .agg(
            F.count("*").alias("landed_count"),
            F.expr("count_if(loaded IS NULL) AS unloaded_count"),
            F.expr("count_if(rate = stored) AS matching_count"),
            F.expr("count_if(loaded AND NOT rate <=> stored) AS conflicting_count"),
        )
    )


def estimate_landing_delays(files: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 of quote-to-landing latency per profile and day.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles_sql = f"approx_percentile(delay, array(0.5, 0.9, 0.99), {accuracy})"
    return (
        get_valid_quotes(files)
        .withColumn("delay", micros_between("quoted_at", "landed_at"))
        .groupBy("profile_name", utc_day("landed_at").alias("day"))
        .agg(
            F.count("*").alias("quote_count"),
            F.expr(f"count_if(delay > {micros(LATE_THRESHOLD)}) AS late_count"),
            F.expr(f"{quantiles_sql}[0] AS p50_micros"),
            F.expr(f"{quantiles_sql}[1] AS p90_micros"),
            F.expr(f"{quantiles_sql}[2] AS p99_micros"),
        )
    )


def summarise_archive(archive: DataFrame) -> DataFrame:
    """Summarise archived file counts, total size and landing time range per profile and day."""
    return archive.groupBy("profile_name", "day").agg(
        F.count("*").alias("file_count"),
        F.count_distinct("file_name").alias("name_count"),
        F.expr("count_if(body IS NULL) AS unreadable_count"),
        F.expr("coalesce(sum(octet_length(body)), 0) AS body_bytes"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
