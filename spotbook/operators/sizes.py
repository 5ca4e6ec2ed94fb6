"""Estimate or measure DataFrame sizes to decide when to broadcast or checkpoint."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    StringType,
    StructType,
)

from spotbook.operators.checkpoints import checkpoint, checkpoint_with_metrics

FIELD_BYTES = 12
_DECIMAL_BYTES = 24
_PARQUET_COMPRESSION = 4


@dataclass(frozen=True)
class Sized:
    """A DataFrame and its size in bytes."""

    rows: DataFrame
    size: int

    @property
    def fits_broadcast(self) -> bool:
        """True if the size is within the session's broadcast join threshold."""
        threshold = self.rows.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        number, unit = re.match(r"(-?\d+)(\w?)", threshold.strip().lower()).groups()
        return self.size <= int(number) * 1024 ** "bkmgtp".index(unit)

    def derive(self, df: DataFrame, growth: int = 1) -> "Sized":
        """Wrap a DataFrame derived from this one that is at most ``growth`` times its size."""
        return Sized(df, self.size * growth)


def estimate_size_from_files(df: DataFrame) -> Sized:
    """Estimate a DataFrame's uncompressed size from its files without running a Spark job."""
    compressed_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return Sized(df, compressed_bytes * _PARQUET_COMPRESSION)


def estimate_or_measure_size(df: DataFrame) -> Sized:
    """Use the file-based estimate if small enough to broadcast; otherwise checkpoint and measure."""
    estimated = estimate_size_from_files(df)
    return estimated if estimated.fits_broadcast else checkpoint_and_measure(df)


def checkpoint_and_measure(df: DataFrame) -> Sized:
    """Checkpoint a DataFrame and measure its size in the same pass."""
    df, metrics = checkpoint_with_metrics(df, size=size_in_bytes_sql(df))
    return Sized(df, metrics["size"])


def checkpoint_if_large(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse unless its estimated size is small enough to broadcast."""
    return df if estimate_size_from_files(df).fits_broadcast else checkpoint(df)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` rather than truncating if they exceed ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"found more than {limit:,} {description}")
    return rows


def size_in_bytes_sql(df: DataFrame) -> str:
    """Build a SQL aggregate for a DataFrame's byte size, using actual string and array lengths."""
    row_bytes_sql = " + ".join(
        _value_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return f"coalesce(sum({row_bytes_sql}), 0)"


def _value_bytes_sql(value_sql: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        content_bytes_sql = f"octet_length({value_sql})"
    elif isinstance(kind, ArrayType):
        element_bytes_sql = _value_bytes_sql("element", kind.elementType)
        content_bytes_sql = (
            f"aggregate({value_sql}, 0L, (size, element) -> size + {element_bytes_sql})"
        )
    elif isinstance(kind, StructType):
        content_bytes_sql = " + ".join(
            _value_bytes_sql(f"{value_sql}.`{f.name}`", f.dataType) for f in kind
        )
    else:
        return str(_DECIMAL_BYTES if isinstance(kind, DecimalType) else FIELD_BYTES)
    return f"{FIELD_BYTES} + coalesce({content_bytes_sql}, 0)"
