"""Test that skew-safe operators match plain Spark results and spread hot keys across partitions."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spotbook.operators.arrivals import IncomingBatch
from spotbook.operators.joins import (
    repartition_with_salt,
    skew_safe_lookup_join,
    salted_many_to_many_join,
)
from spotbook.operators.rates import latest_rates
from spotbook.operators.series import as_of_join, with_running_totals, with_neighbours
from spotbook.operators.sizes import checkpoint_and_measure, collect_at_most
from spotbook.plans.rates import daily_rate_bars, recent_rates_per_pair
from spotbook.sources.tables import RATES
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows

NUM_PARTITIONS = 16


@pytest.fixture(scope="module")
def wide_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", NUM_PARTITIONS)
    return session


def make_skewed_df(session, num_rows: int = 6000):
    """Build a DataFrame where half of the rows have key 0 and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id END AS key"
    return session.range(num_rows).selectExpr("id", key_expr)


def largest_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def generate_time_series_rows(seed: int, count: int) -> list[tuple]:
    """Generate unique (key, timestamp) rows clustered at time bucket boundaries, with long gaps."""
    rng = random.Random(seed)
    start = datetime(1970, 1, 1)
    offsets = [n * 2**36 + m for n in (-1, 0, 1, 3, 4, 90) for m in (-1, 0, 1, 9)]
    timestamps = [start + timedelta(microseconds=offset) for offset in offsets]
    keys = {(rng.choice("aaabc"), rng.choice(timestamps)) for _ in range(count)}
    return [(*key, index) for index, key in enumerate(sorted(keys))]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(wide_spark, how):
    fact_df = make_skewed_df(wide_spark)
    lookup_df = wide_spark.range(3000).selectExpr("id AS key", "-id AS v")
    joined_df = skew_safe_lookup_join(fact_df, lookup_df, "key", how, spread_by="id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_and_null_keys_across_partitions(wide_spark):
    fact_df = make_skewed_df(wide_spark)
    lookup_df = wide_spark.range(3000).selectExpr("id AS key", "-id AS v")
    assert largest_share(fact_df.join(lookup_df, "key", "left")) >= 0.5
    assert (
        largest_share(
            skew_safe_lookup_join(fact_df, lookup_df, "key", "left", spread_by="id")
        )
        < 3 / NUM_PARTITIONS
    )


def test_lookup_is_broadcast_only_if_actual_size_is_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")

    def is_salted(repeat_count: int) -> bool:
        keys_df = session.range(200_000).selectExpr("id % 100 AS key").distinct()
        lookup_df = keys_df.selectExpr(
            "key", f"repeat(string(key), {repeat_count}) AS text"
        )
        return "_salt" in get_physical_plan(
            skew_safe_lookup_join(
                make_skewed_df(session), lookup_df, "key", spread_by="id"
            )
        )

    assert not is_salted(1)
    assert is_salted(2000)


def test_many_to_many_join_splits_key_skewed_on_both_sides(wide_spark):
    left_df = make_skewed_df(wide_spark, 600)
    right_df = make_skewed_df(wide_spark, 200).withColumnRenamed("id", "other")
    joined_df = salted_many_to_many_join(
        left_df, right_df, "key", spread_by=("id", "other")
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert largest_share(joined_df) < 3 / NUM_PARTITIONS


def test_repartition_with_salt_splits_only_hot_keys(wide_spark):
    df = wide_spark.range(6000).selectExpr("id", "if(id < 3000, 0, id div 10) AS key")
    repartitioned_df = repartition_with_salt(df, "key", spread_by="id").withColumn(
        "task", F.spark_partition_id()
    )
    partitions_per_key = dict(
        collect_sorted_rows(
            repartitioned_df.groupBy("key").agg(F.count_distinct("task"))
        )
    )
    assert partitions_per_key.pop(0) > NUM_PARTITIONS / 2
    assert set(partitions_per_key.values()) == {1}


@pytest.mark.parametrize("sparse", [False, True])
def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark, sparse):
    series = generate_time_series_rows(1, 30)
    probes = [*generate_time_series_rows(2, 60), ("z", datetime(2000, 1, 1), -1)]
    joined_df = as_of_join(
        make_dataframe(spark, "key string, at timestamp, probe int", probes),
        make_dataframe(spark, "key string, stamp timestamp, value int", series),
        "key",
        at="at",
        stamp="stamp",
        sparse=sparse,
    )
    assert dict(collect_sorted_rows(joined_df, "probe", "value")) == {
        probe_id: max(
            (v for k, timestamp, v in series if k == key and timestamp <= as_of),
            default=None,
        )
        for key, as_of, probe_id in probes
    }


def test_with_neighbours_matches_window_lag_and_lead(spark):
    series_df = make_dataframe(
        spark,
        "key string, stamp timestamp, value int",
        generate_time_series_rows(3, 50),
    )
    window_clause = "OVER (PARTITION BY key ORDER BY stamp)"
    expected_df = series_df.selectExpr(
        "value", f"lag(value) {window_clause}", f"lead(value) {window_clause}"
    )
    result_df = with_neighbours(series_df, "key", stamp="stamp", values=["value"])
    assert collect_sorted_rows(
        result_df, "value", "previous_value", "next_value"
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    "micros", ["id * 99000000", "if(id % 2 = 0, id, id * 99000000)"]
)
def test_single_key_series_is_spread_across_partitions_even_when_bursty(
    wide_spark, micros
):
    timestamp_expr = f"timestamp_micros({micros}) AS t"
    series_df = wide_spark.range(90_000).selectExpr("0 AS key", timestamp_expr, "id")
    neighbours_df = with_neighbours(series_df, "key", stamp="t", values=["id"])
    joined_df = as_of_join(
        series_df.selectExpr("key", "t AS at"), series_df, "key", at="at", stamp="t"
    )
    assert (
        max(largest_share(neighbours_df), largest_share(joined_df)) < 3 / NUM_PARTITIONS
    )
    assert joined_df.filter("t = at").count() == 90_000
    expected_df = series_df.selectExpr(
        "id", "lag(id) OVER (PARTITION BY key ORDER BY t)"
    )
    assert neighbours_df.select("id", "previous_id").exceptAll(expected_df).isEmpty()


def test_running_totals_match_window_sum(wide_spark):
    df = make_skewed_df(wide_spark).fillna(7).withColumn("step", F.expr("id % 13 - 6"))
    result_df = with_running_totals(df, ["key"], ["id"], {"total": "step"})
    expected_df = df.selectExpr("id", "sum(step) OVER (PARTITION BY key ORDER BY id)")
    assert collect_sorted_rows(result_df, "id", "total") == collect_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_batch_is_deduplicated_only_against_stored_rows_close_in_time(request, session):
    stored_df = (
        request.getfixturevalue(session)
        .range(9000)
        .selectExpr("timestamp_seconds(id) AS t")
    )
    batch = IncomingBatch.of(
        stored_df.filter("unix_seconds(t) IN (100, 8000)"), ["t"], "t"
    )
    assert 2 <= batch.counterparts(stored_df).count() <= 120
    assert batch.unseen_in(stored_df).isEmpty()


def test_latest_rates_returns_latest_valid_rate_regardless_of_age(spark):
    now = datetime(2025, 3, 14)
    ages = {"A": 0, "B": 1, "C": 5, "D": 30, "E": 900, "F": 0}
    rows = [
        (symbol, now - timedelta(days=days_ago), rate)
        for symbol, age in ages.items()
        for days_ago, rate in [(-1, 9.0), (0.5, None), (age, 1.0), (age + 20, 2.0)]
    ]
    assert collect_sorted_rows(
        latest_rates(make_dataframe(spark, RATES, rows), now)
    ) == [(symbol, now - timedelta(days=age), 1.0) for symbol, age in ages.items()]


def test_few_large_binary_values_exceed_broadcast_threshold(spark):
    df = spark.range(3).selectExpr("binary(repeat('x', 4000000 + int(id))) AS content")
    assert not checkpoint_and_measure(df).fits_broadcast


def test_rate_filter_is_pushed_down_to_scan(spark, sample):
    assert "GreaterThanOrEqual(rate,1.0E-8)" in get_physical_plan(
        daily_rate_bars(spark, sample)
    )


def test_recent_rates_applies_window_group_limit_before_shuffle(spark, sample):
    assert "row_number(), 3, Partial" in get_physical_plan(
        recent_rates_per_pair(spark, sample)
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(5), 5, "codes")) == 5
    with pytest.raises(ValueError, match="more than 4 codes"):
        collect_at_most(spark.range(5), 4, "codes")
