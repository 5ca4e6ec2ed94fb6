"""Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, but a valuation spans three tables and a position spans two. Jobs
therefore write only to new folders, then publish a small JSON manifest that lists each table's
current folders. Readers use the latest manifest and never see uncommitted output::

    <root>/_versions/7.json
    <root>/<table>/write=<id>[/<partition>=<value>]/part-*.parquet

Files are never deleted or overwritten. Jobs use optimistic concurrency: if two modify the same
table, the later commit fails and that job can be retried. Across applications, this requires a
rename that never overwrites, as on HDFS. On other stores, only one application at a time should
write to a warehouse.
"""

import bisect
import copy
import json
import logging
import threading
import uuid
from collections import ChainMap, Counter
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spotbook.sources.dataset import Dataset, create_empty_dataframe
from spotbook.sources.filesystem import FileSystem
from spotbook.sources.scratch import make_scratch_path
from spotbook.sources.tables import Table

logger = logging.getLogger(__name__)

# Number of rows written by a job, keyed by table name.
RowCounts = Counter[str]

# Serialises commits from the jobs and streams of one application, on any file system.
_PUBLISH_LOCK = threading.Lock()


class ConflictError(RuntimeError):
    """Raised when a commit conflicts with another job's commit. Nothing is published."""


class Warehouse:
    """A folder of versioned tables. ``listeners`` are called after every commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark, self.root)
        self.listeners: list[Callable[[], None]] = []

    @classmethod
    def working_copy(
        cls, dataset: Dataset, *tables: Table, root: str | None = None
    ) -> "Warehouse":
        """Create a warehouse from exported tables, which are read in place and never modified."""
        warehouse = cls(
            dataset.spark, root or make_scratch_path(dataset.spark, "warehouse")
        )
        source_fs = FileSystem(dataset.spark, str(dataset.folder))
        imports = {
            table.name: source_fs.absolute(dataset.path(table)) for table in tables
        }
        manifest = {"imports": imports, "folders": {}, "counters": {}}
        warehouse.publish(1, manifest)
        return warehouse

    def version_path(self, version: int) -> str:
        """Return the path of a version's manifest."""
        return f"{self.root}/_versions/{version}.json"

    def publish(self, version: int, manifest: dict) -> None:
        """Publish a manifest as a new version. Raise ``ConflictError`` if the version exists."""
        try:
            self.files.publish_text(self.version_path(version), json.dumps(manifest))
        except FileExistsError as exc:
            raise ConflictError(f"{self.root} has a version {version} already") from exc

    def version(self) -> int:
        """Return the latest version number, or 0. Uses binary search because listing is slow."""

        def is_unpublished(version: int) -> bool:
            return not self.files.exists(self.version_path(version))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unpublished
        )

    def snapshot(self) -> "Snapshot":
        """Return the current snapshot. Use one snapshot for consistent reads of related tables."""
        return Snapshot(self)

    def read(self, table: Table) -> DataFrame:
        """Read a table at the latest version."""
        return self.snapshot().read(table)

    def begin(self) -> "Transaction":
        """Begin a transaction based on the latest version."""
        return Transaction(self)


class Snapshot:
    """A view of a warehouse's tables at one version, unaffected by later commits."""

    def __init__(self, warehouse: Warehouse, version: int | None = None):
        self.warehouse = warehouse
        self.version = warehouse.version() if version is None else version
        self._state = {"imports": {}, "folders": {}, "counters": {}}
        if self.version:
            path = warehouse.version_path(self.version)
            self._state = json.loads(warehouse.files.read_text(path))

    def is_split(self, table: Table) -> bool:
        """Return True if a table is fully partitioned, with no imported or unpartitioned data."""
        folders = self._state["folders"].get(table.name, [])
        return table.name not in self._state["imports"] and all(
            map(_get_partition_path, folders)
        )

    def has(self, table: Table, only: Iterable | None = None) -> bool:
        """Return True if ``read`` would scan any files."""
        return table.name in self._state["imports"] or bool(self.folders(table, only))

    def folders(self, table: Table, only: Iterable | None = None) -> list[str]:
        """List a table's written folders, optionally pruned to the partition values in ``only``."""
        folders = self._state["folders"].get(table.name, [])
        if only is not None and table.layout:
            partitions = table.layout.folder_names(only) | {""}
            folders = [
                folder
                for folder in folders
                if _get_partition_path(folder) in partitions
            ]
        return [f"{self.warehouse.root}/{table.name}/{folder}" for folder in folders]

    def read(self, table: Table, only: Iterable | None = None) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written or imported.

        ``only`` prunes partitions to the given days or id ranges of the table's layout.
        """
        written_df = self.read_folders(table, folders := self.folders(table, only))
        if not (path := self._state["imports"].get(table.name)):
            return written_df
        imported_df = self.warehouse.spark.read.schema(table.warehouse_schema).parquet(
            path
        )
        return imported_df.unionByName(written_df) if folders else imported_df

    def read_written(self, table: Table) -> DataFrame:
        """Read the rows written by jobs, excluding those imported from the initial export."""
        return self.read_folders(table, self.folders(table))

    def read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        """Read a table's rows from the given folders."""
        spark = self.warehouse.spark
        schema = table.warehouse_schema
        if not folders:
            return create_empty_dataframe(spark, schema)
        if not table.partition_by:
            return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)
        base_path = f"{self.warehouse.root}/{table.name}"
        reader = spark.read.schema(f"{schema}, write string").option(
            "basePath", base_path
        )
        return reader.parquet(*folders).drop("write")


@dataclass(frozen=True)
class _Write:
    table: Table
    rows: DataFrame
    drops_import: bool = False
    drops_folders: bool = False
    replaces_partitions: frozenset[str] | None = None

    def apply(self, manifest: dict, new_folders: list[str]) -> None:
        name = self.table.name
        retained = manifest["folders"].pop(name, [])
        if self.drops_import:
            manifest["imports"].pop(name, None)
        if self.drops_folders:
            retained = []
        if self.replaces_partitions is not None:
            replaced = self.replaces_partitions | set(
                map(_get_partition_path, new_folders)
            )
            retained = [
                folder
                for folder in retained
                if _get_partition_path(folder) not in replaced
            ]
        if retained or new_folders:
            manifest["folders"][name] = retained + new_folders


class Transaction(Snapshot):
    """Staged changes published atomically on ``commit``. Reads see the starting snapshot.

    ``counters`` holds integer metadata committed with the tables, such as the last assigned id or
    the last applied micro-batch id.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._counted: dict[str, int] = {}
        self.counters = ChainMap(self._counted, self._state["counters"])
        self._writes: list[_Write] = []

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table, dropping columns that are not in its schema.

        If the layout's column is missing, rows go to the null partition, which is never pruned.
        """
        self._writes.append(_Write(table, df))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the entire contents of a table with ``df``."""
        self._writes.append(_Write(table, df, drops_import=True, drops_folders=True))

    def replace_written(self, table: Table, df: DataFrame) -> None:
        """Replace the rows returned by ``read_written`` with ``df``, keeping imported rows."""
        self._writes.append(_Write(table, df, drops_folders=True))

    def replace_partitions(
        self, table: Table, df: DataFrame, also: Iterable[str] = ()
    ) -> None:
        """Replace the partitions present in ``df``, plus each ``column=value`` in ``also``."""
        self._writes.append(_Write(table, df, replaces_partitions=frozenset(also)))

    def commit(self) -> RowCounts:
        """Write all changes in parallel, publish them and return the row counts per table."""
        wrap_target = inheritable_thread_target(self.warehouse.spark)
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(wrap_target(self._write), change) for change in self._writes
            ]
        results = [future.result() for future in futures]

        row_counts: RowCounts = Counter()
        with _PUBLISH_LOCK:
            latest_snapshot = self.warehouse.snapshot()
            if self._footprint(latest_snapshot._state) != self._footprint(self._state):
                raise ConflictError(
                    f"{self.warehouse.root} changed since version {self.version}"
                )
            manifest = copy.deepcopy(latest_snapshot._state)
            manifest["counters"].update(self._counted)
            for change, (count, new_folders) in zip(self._writes, results):
                change.apply(manifest, new_folders)
                row_counts[change.table.name] += count
            if manifest != latest_snapshot._state:
                self.warehouse.publish(latest_snapshot.version + 1, manifest)
        logger.info("Rows written to %s: %s", self.warehouse.root, dict(row_counts))
        for listener in self.warehouse.listeners:
            listener()
        return row_counts

    def _footprint(self, manifest: dict) -> list:
        """Return the manifest entries for the tables and counters this transaction modifies."""
        names = [*(change.table.name for change in self._writes), *self._counted]
        return [
            manifest[section].get(name)
            for section in sorted(manifest)
            for name in names
        ]

    def _write(self, change: _Write) -> tuple[int, list[str]]:
        """Write to a new folder and return the row count and the non-empty leaf folders."""
        table, df = change.table, change.rows
        folder = f"write={uuid.uuid4().hex}"
        path = f"{self.warehouse.root}/{table.name}/{folder}"
        schema = StructType.fromDDL(table.warehouse_schema)
        if layout := table.layout:
            has_column = layout.column in df.columns
            df = df.withColumn(
                layout.name, layout.value() if has_column else F.expr("int(NULL)")
            )
            schema.add(df.schema[layout.name])
        df = df.to(schema)
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.partitionBy(*table.folder_columns).parquet(path)
        if not (count := observation.get["rows"]):
            return 0, []
        leaf_paths = self.warehouse.files.glob(
            path + "/*=*" * len(table.folder_columns)
        )
        return count, [
            leaf_path[leaf_path.rindex(folder) :] for leaf_path in leaf_paths
        ]


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]
