"""Joins that keep partitions balanced when join keys are skewed.

A side is broadcast only after its size is checked against the session's
``spark.sql.autoBroadcastJoinThreshold``. Above that threshold, hot keys are detected and salted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotbook.functions import ColumnOrName
from spotbook.operators.checkpoints import checkpoint
from spotbook.operators.sizes import Sized, estimate_or_measure_size

_SHARES_PER_PARTITION = 4


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_safe_lookup_join(
    facts: DataFrame,
    lookup: DataFrame | Sized,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: ColumnOrName,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``lookup`` to ``facts``, whose join keys may be heavily skewed.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. ``spread_by`` is a fact column that varies
    within a key, such as the row id. A lookup table of unknown size is measured first. If it is too
    large to broadcast, hot keys are detected with an extra scan of ``facts``, or of ``keys_from``,
    a DataFrame with roughly the same keys that is cheaper to read.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup = lookup if isinstance(lookup, Sized) else estimate_or_measure_size(lookup)
    if lookup.fits_broadcast:
        return facts.join(F.broadcast(lookup.rows), keys, how)
    salting = _Salting.of(facts if keys_from is None else keys_from, keys, spread_by)
    return (
        salting.salt(facts)
        .join(salting.copy(lookup.rows), [*keys, "_salt"], how)
        .drop("_salt")
    )


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, *, spread_by: tuple[str, str]
) -> DataFrame:
    """Inner join on a key that may be skewed on either side, using a 2D grid of salts."""
    left_salting = _Salting.of(left, [key], spread_by[0], "_row")
    right_salting = _Salting.of(right, [key], spread_by[1], "_column")
    join_keys = [key, left_salting.name, right_salting.name]
    num_partitions = get_shuffle_partitions(left)
    left = right_salting.copy(left_salting.salt(left)).repartition(
        num_partitions, *join_keys
    )
    right = left_salting.copy(right_salting.salt(right)).repartition(
        num_partitions, *join_keys
    )
    return left.join(right, join_keys).drop(left_salting.name, right_salting.name)


def repartition_with_salt(
    df: DataFrame, *keys: str, spread_by: ColumnOrName
) -> DataFrame:
    """Repartition and sort within partitions by key, salting hot keys across multiple tasks."""
    salted = _Salting.of(df, list(keys), spread_by).salt(df)
    repartitioned = salted.repartition(get_shuffle_partitions(df), *keys, "_salt").drop(
        "_salt"
    )
    return repartitioned.sortWithinPartitions(*keys)


@dataclass(frozen=True)
class _Salting:
    """The hot keys on one side of a join and the number of salt values for each."""

    hot: DataFrame
    keys: list[str]
    spread_by: ColumnOrName
    name: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: list[str],
        spread_by: ColumnOrName,
        name: str = "_salt",
    ) -> Self:
        """Detect hot keys, whose rows exceed one bucket, and allocate a salt per bucket needed.

        A bucket holds ``1 / num_buckets`` of all rows, so there are always fewer than
        ``num_buckets`` hot keys and they are safe to broadcast.
        """
        num_buckets = _SHARES_PER_PARTITION * get_shuffle_partitions(df)
        counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
        rows_per_bucket = counts.agg(F.sum("_rows") / num_buckets).scalar()
        salt_counts = counts.select(
            *keys, F.ceil(F.col("_rows") / rows_per_bucket).alias("_salts")
        )
        return cls(
            F.broadcast(checkpoint(salt_counts.filter("_salts > 1"))),
            keys,
            spread_by,
            name,
        )

    def salt(self, df: DataFrame) -> DataFrame:
        """Add a salt to each row, using a hash so that task retries partition rows identically."""
        has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in self.keys))
        row_hash = F.xxhash64(self.spread_by)
        salt_bucket = F.pmod(row_hash, F.coalesce("_salts", F.lit(1)))
        return self._with(df, F.when(has_null_key, row_hash).otherwise(salt_bucket))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row on the other side of the join once per salt value of its key."""
        return self._with(df, F.expr("explode(sequence(0L, coalesce(_salts, 1) - 1))"))

    def _with(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(self.hot, self.keys, "left")
            .withColumn(self.name, salt)
            .drop("_salts")
        )


def upsert(stored: DataFrame, changes: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``stored``, replacing rows with matching keys and adding the rest."""
    keys = [on] if isinstance(on, str) else list(on)
    unchanged = stored.join(changes.select(*keys), keys, "anti")
    return unchanged.unionByName(changes.select(*stored.columns))


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows found in exactly one DataFrame. Neither input may contain duplicates."""
    combined = left.unionByName(right)
    return combined.groupBy(*combined.columns).count().filter("count = 1").drop("count")
