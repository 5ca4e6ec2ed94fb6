"""Investor segmentation using k-means on the mix of base currencies that each investor trades."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotbook.conventions import MAX_CURRENCIES
from spotbook.functions.documents import typed_literal
from spotbook.operators.checkpoints import checkpoint
from spotbook.operators.sizes import collect_at_most


def currency_mixes(positions: DataFrame) -> DataFrame:
    """Compute each investor's base currency ``mix`` by count and top currency (``favourite``)."""
    share_sql = (
        "struct(held.base_currency AS code, held.count / position_count AS share)"
    )
    return (
        positions.groupBy("investor_id", "base_currency")
        .count()
        .groupBy("investor_id")
        .agg(
            F.sum("count").alias("position_count"),
            F.expr("sort_array(collect_list(struct(base_currency, count))) AS mix"),
            F.expr("min(struct(-count, base_currency)).base_currency AS favourite"),
        )
        .withColumn("mix", F.expr(f"transform(mix, held -> {share_sql})"))
    )


def segment_by_mix(
    positions: DataFrame, num_segments: int = 6, tolerance: float = 0.01
) -> DataFrame:
    """Return each investor's ``segment`` and squared distance to that segment's centroid.

    Lloyd's algorithm is initialised by grouping on favourite currency and can only improve on that
    assignment. Spark ML's KMeans does not support this initialisation. Iteration stops once the
    fraction of investors closer to another centroid is at most ``tolerance``. The centroids are
    shipped to every task and must stay small, so more than ``MAX_CURRENCIES`` codes per segment
    raises an error.
    """
    investors = checkpoint(currency_mixes(positions))
    mixes = checkpoint(investors.groupBy("mix", "favourite").count())
    favourite_counts = mixes.groupBy("favourite").agg(F.sum("count").alias("fans"))
    top_favourites = favourite_counts.orderBy(F.desc("fans"), "favourite").take(
        num_segments - 1
    )
    seed_currencies = typed_literal(
        [row.favourite for row in top_favourites], "array<string>"
    )
    segment = F.array_position(seed_currencies, F.col("favourite")).cast("int")

    initial_cols = {"nearest": segment, "misplaced": F.lit(False)}
    sums = _sum_shares_by_segment(mixes.withColumns(initial_cols), num_segments)
    while True:
        distances = _centroid_distances(sums, num_segments)
        assignment_cols = {"segment": segment, "distances": distances}
        reassignment_cols = {
            "nearest": _nearest_segment(F.col("distances")),
            "misplaced": F.expr("array_min(distances) < distances[segment]"),
        }
        sums = _sum_shares_by_segment(
            mixes.withColumns(assignment_cols).withColumns(reassignment_cols),
            num_segments,
        )
        if sums["misplaced"].sum() <= tolerance * sums["shares"].sum():
            return investors.withColumns(assignment_cols).selectExpr(
                "investor_id",
                "position_count",
                "segment",
                "distances[segment] AS squared_distance",
            )
        segment = _nearest_segment(distances)


def _sum_shares_by_segment(mixes: DataFrame, num_segments: int) -> pd.DataFrame:
    """Sum shares by ``nearest`` segment and currency. Each investor contributes a total of 1."""
    sums = (
        mixes.selectExpr("nearest", "misplaced", "count", "inline(mix)")
        .groupBy("nearest", "code")
        .agg(
            F.expr("sum(count * share) AS shares"),
            F.expr("sum(if(misplaced, count * share, 0)) AS misplaced"),
        )
    )
    rows = collect_at_most(
        sums, num_segments * MAX_CURRENCIES, "currencies in the segments' means"
    )
    return pd.DataFrame(rows, columns=sums.columns)


def _centroid_distances(sums: pd.DataFrame, num_segments: int) -> Column:
    """Compute a mix's squared distance to each centroid, iterating only over its own currencies.

    An empty segment gets a zero centroid, so investors far from all others can be assigned to it.
    """
    shares = sums.pivot(index="code", columns="nearest", values="shares")
    centroids = (
        (shares / shares.sum().round())
        .reindex(columns=range(num_segments))
        .astype(float)
        .fillna(0)
    )
    means_by_currency = typed_literal(
        centroids.T.to_dict("list"), "map<string,array<double>>"
    )
    squared_norms = typed_literal(centroids.pow(2).sum().tolist(), "array<double>")

    def add_currency_term(acc: Column, entry: Column) -> Column:
        share = entry.share
        means = means_by_currency[entry.code]
        return F.zip_with(
            acc, means, lambda total, mean: total + share * (share - 2 * mean)
        )

    distances = F.aggregate("mix", squared_norms, add_currency_term)
    return F.transform(distances, lambda distance: F.greatest(distance, F.lit(0.0)))


def _nearest_segment(distances: Column) -> Column:
    indexed = F.transform(
        distances, lambda distance, i: F.struct(distance, i.alias("place"))
    )
    return F.array_min(indexed)["place"]
