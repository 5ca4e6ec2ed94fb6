"""Partition layouts for large tables, so jobs read and rewrite only the partitions they need."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotbook.functions.times import utc_day

IDS_PER_PARTITION = 2**20

# Spark's placeholder for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by a value derived from ``column``. The derived value is hidden from readers."""

    column: str
    name: ClassVar[str]

    def value(self) -> Column:
        """Return the expression for a row's partition value."""
        raise NotImplementedError

    def folder_names(self, values: Iterable[date | int]) -> set[str]:
        """Return the partition folder names for ``values``, plus the null partition."""
        return {f"{self.name}={value}" for value in (*values, _NULL_PARTITION_VALUE)}


class DailyLayout(PartitionLayout):
    """One partition per UTC day."""

    name = "day"

    def value(self) -> Column:
        return utc_day(self.column)


class IdRangeLayout(PartitionLayout):
    """One partition per id range. Ids are sequential, so new rows go to the last few partitions."""

    name = "id_range"

    def value(self) -> Column:
        return F.expr(f"{self.column} div {IDS_PER_PARTITION}")
