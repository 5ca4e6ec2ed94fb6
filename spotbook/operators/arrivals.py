"""Match an incoming batch against a much larger stored table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotbook.functions.times import is_on_days, time_bucket_start, utc_day
from spotbook.operators.checkpoints import checkpoint_with_metrics
from spotbook.operators.joins import skew_safe_lookup_join
from spotbook.operators.sizes import Sized, size_in_bytes_sql


@dataclass(frozen=True)
class IncomingBatch:
    """A checkpointed batch of timestamped rows, with its row count, keys and UTC dates."""

    rows: DataFrame
    count: int
    keys: Sized
    time: str
    days: list[date]

    @classmethod
    def of(cls, df: DataFrame, key_cols: Sequence[str], time: str) -> Self:
        """Checkpoint a batch and collect its metrics. Rows sharing a key must share a ``time``."""
        df, metrics = checkpoint_with_metrics(
            df,
            count="count(*)",
            key_bytes=size_in_bytes_sql(df.select(*key_cols)),
            days=F.collect_set(utc_day(time)),
        )
        keys = Sized(df.select(*key_cols), metrics["key_bytes"])
        return cls(df, metrics["count"], keys, time, sorted(metrics["days"]))

    def counterparts(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows whose keys could match the batch.

        The scan is pruned to the batch's dates, so a late-arriving row adds only one day. It is
        then semi-joined on the keys of a small batch or the minute buckets of a large one, which
        avoids shuffling the stored table for a few late rows.
        """
        pruned = stored.filter(is_on_days(self.time, self.days))
        if self.keys.fits_broadcast:
            return pruned.join(
                F.broadcast(self.keys.rows), self.keys.rows.columns, "semi"
            )
        minute = time_bucket_start(self.time, timedelta(minutes=1)).alias("_minute")
        batch_minutes = self.rows.select(minute).distinct()
        candidates = skew_safe_lookup_join(
            pruned.select("*", minute),
            batch_minutes,
            "_minute",
            "semi",
            spread_by=self.time,
        )
        return candidates.drop("_minute")

    def unseen_in(self, stored: DataFrame, df: DataFrame | None = None) -> DataFrame:
        """Return the rows of the batch, or of a ``df`` derived from it, whose keys are not stored."""
        df = self.rows if df is None else df
        return df.join(self.counterparts(stored), self.keys.rows.columns, "anti")
