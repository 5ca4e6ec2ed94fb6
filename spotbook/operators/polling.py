"""Match the rate service's logged responses to the profiles' polling schedules."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotbook.days import HOUR
from spotbook.functions.times import micros_between, time_bucket_start
from spotbook.operators.joins import skew_safe_lookup_join
from spotbook.operators.responses import parse_responses

RUN_KEY = ["profile_name", "run_start"]

_THROTTLED = "turned_away AND http_status <=> 200"


def build_polling_schedule(profiles: DataFrame) -> DataFrame:
    """Return one row per polled profile and ``pair``.

    Rows with the same profile name are merged, using all their tickers and the longest interval.
    """
    return (
        profiles.filter("api_type = 'polled' AND polling_interval > 0")
        .groupBy("profile_name")
        .agg(
            F.max("polling_interval").alias("seconds"),
            F.collect_list("tickers").alias("lists"),
        )
        .selectExpr(
            "profile_name", "seconds", "explode(array_distinct(flatten(lists))) AS pair"
        )
    )


def select_scheduled_calls(
    responses: DataFrame, profiles: DataFrame, run_duration: timedelta = HOUR
) -> DataFrame:
    """Return the first parsed response per profile, pair and polling interval.

    Calls after a run's first throttling notice are dropped. A new run starts every
    ``run_duration``, so its call count is bounded by its intervals and tickers, regardless of the
    number of responses.
    """
    schedule = build_polling_schedule(profiles)
    order_cols = ["received_at", "response_id"]
    matched_responses = skew_safe_lookup_join(
        responses, schedule, ["profile_name", "pair"], spread_by="response_id"
    )
    parsed = parse_responses(matched_responses).withColumn(
        "run_start", time_bucket_start("received_at", run_duration)
    )
    payload_cols = parsed.drop(*RUN_KEY, "pair", *order_cols).columns
    interval_index = F.floor(
        micros_between("run_start", "received_at") / (F.col("seconds") * 1e6)
    )
    calls = (
        parsed.groupBy(*RUN_KEY, "pair", interval_index)
        .agg(F.min(F.struct(*order_cols, *payload_cols)).alias("first"))
        .select(*RUN_KEY, "pair", "first.*")
    )
    sort_key = F.struct(*order_cols)
    first_throttled = F.min(F.when(F.expr(_THROTTLED), sort_key)).over(
        Window.partitionBy(*RUN_KEY)
    )
    return (
        calls.withColumn("stop", first_throttled)
        .filter(sort_key <= F.coalesce("stop", sort_key))
        .drop("stop")
    )


def summarise_runs(calls: DataFrame) -> DataFrame:
    """Count calls and quotes per profile and run, with any throttling notice's time and message."""
    return calls.groupBy(*RUN_KEY).agg(
        F.count("*").alias("call_count"),
        F.expr("count_if(status = 'quote') AS quote_count"),
        F.expr(f"min(received_at) FILTER (WHERE {_THROTTLED}) AS stopped_at"),
        F.expr(f"min(notice) FILTER (WHERE {_THROTTLED}) AS message"),
    )
