"""The landing zone, where fetched quotes are staged before loading.

Feeds deliver one JSON object per standalone ``*.json`` file. This library's own jobs write the same
objects as JSON Lines bundles, because billions of small files would overwhelm any store::

    bundles/<label>.<id>/day=<quote day>/part-*.json
    newest/<label>.<id>/part-*.parquet    bundle index: the latest file name per day and symbol

Standalone and bundled files are read with the same schema: ``file_name``, ``landed_at``, ``body``.
"""

import functools
import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from spotbook.functions.documents import parse_json_object, with_columns_no_pushdown
from spotbook.functions.pairs import landing_file_name
from spotbook.functions.times import parse_utc, utc_day, format_utc
from spotbook.operators.checkpoints import checkpoint_with_metrics
from spotbook.sources.dataset import (
    create_empty_dataframe,
    create_file_stream_reader,
    read_parquet_stream,
)
from spotbook.sources.filesystem import FileSystem
from spotbook.sources.tables import QUOTE_FILES

# Filters a DataFrame with a ``file_name`` column to the files that should be read.
NameFilter = Callable[[DataFrame], DataFrame]

# Maps each provider to its Hadoop URI template and credential config templates.
_PROVIDERS = {
    "azure": (
        "wasbs://{container}@{account}.blob.core.windows.net/{path}",
        {"fs.azure.account.key.{account}.blob.core.windows.net": "{key}"},
    ),
    "s3": (
        "s3a://{container}/{path}",
        {
            "fs.s3a.bucket.{container}.access.key": "{account}",
            "fs.s3a.bucket.{container}.secret.key": "{key}",
        },
    ),
    "gcs": ("gs://{container}/{path}", {}),
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BUNDLE_LINE_SCHEMA = (
    "symbol string, date string, rate double, file_name string, revision bigint"
)
_LISTING_SCHEMA = "file_name string, size bigint, landed_at timestamp"
_FILES_SCHEMA = "file_name string, landed_at timestamp, body string"
# Spark's readers silently skip empty and hidden files.
_IS_SKIPPED_BY_SPARK = (pc.field("size") == 0) | pc.match_substring_regex(
    pc.field("file_name"), r"^(\.|_[^=]*$)"
)


@dataclass(frozen=True)
class ObjectStore:
    """A folder in a cloud object store. Omit ``key`` if the cluster has its own credentials."""

    provider: str
    container: str
    path: str
    account: str | None = None
    key: str | None = field(default=None, repr=False)

    def __post_init__(self):
        if self.provider.lower() not in _PROVIDERS:
            raise ValueError(
                f"provider must be one of {sorted(_PROVIDERS)}: {self.provider!r}"
            )
        if not self.account and (self.key or self.provider.lower() == "azure"):
            raise ValueError("this object store needs an account")

    def connect(self, spark: SparkSession) -> str:
        """Set any credentials on the session and return the folder's URI."""
        uri_template, credentials = _PROVIDERS[self.provider.lower()]
        params = {**vars(self), "path": self.path.strip("/")}
        if self.key:
            for conf_key, value in credentials.items():
                spark.conf.set(conf_key.format(**params), value.format(**params))
        return uri_template.format(**params)


@dataclass(frozen=True)
class Landing:
    """A landing location, backed by either a local folder or an object store, but not both.

    A ``packed`` location is a Parquet table with one row per delivered file, like ``quote_files``.
    """

    local_path: str | None = None
    object_store: ObjectStore | None = None
    packed: bool = False

    def __post_init__(self):
        if bool(self.local_path) == bool(self.object_store):
            raise ValueError("give exactly one of local_path and object_store")

    def uri(self, spark: SparkSession) -> str:
        """Return the location's URI, setting any required credentials on the session."""
        uri = (
            self.object_store.connect(spark)
            if self.object_store
            else str(self.local_path)
        )
        return uri.rstrip("/")

    def read(
        self, spark: SparkSession, name_filter: NameFilter | None = None
    ) -> DataFrame:
        """Read delivered files, optionally filtered by name. A missing location yields no rows.

        ``name_filter`` may use only names, and must keep a symbol's newer names if it keeps an
        older one. Excluded standalone files and fully excluded bundle partitions are not opened.
        """
        uri = self.uri(spark)
        apply_filter = name_filter or (lambda df: df)
        if not FileSystem(spark, uri).exists(uri):
            return create_empty_dataframe(spark, QUOTE_FILES.schema)
        if self.packed:
            return apply_filter(spark.read.schema(QUOTE_FILES.schema).parquet(uri))

        listing = self._listing(spark)
        bundles = self._bundle_folders(spark)
        if name_filter:
            listing = name_filter(
                spark.createDataFrame(listing, _LISTING_SCHEMA)
            ).toArrow()
            bundles = sorted(
                set(bundles) - self._unwanted_folders(spark, bundles, name_filter)
            )
        dfs = [self._read_overlooked(spark, listing)]
        if names := listing.filter(~_IS_SKIPPED_BY_SPARK)["file_name"].to_pylist():
            paths = (
                [f"{uri}/{_escape_glob(name)}" for name in names]
                if name_filter
                else uri
            )
            dfs.append(self._loose_files(spark.read, paths))
        if bundles:
            dfs.append(
                _to_file_rows(
                    _get_latest_revisions(
                        apply_filter(_read_bundle_lines(spark.read, bundles))
                    )
                )
            )
        return functools.reduce(DataFrame.unionByName, dfs)

    def watch(self, spark: SparkSession) -> DataFrame:
        """Stream delivered files. Each micro-batch reads all new files to preserve their order.

        File streams never include ``overlooked_files``, so callers must add them to each batch.
        """
        uri = self.uri(spark)
        if self.packed:
            return read_parquet_stream(spark, uri, QUOTE_FILES.schema)
        lines_df = _read_bundle_lines(
            create_file_stream_reader(spark), f"{uri}/bundles/*"
        )
        return self._loose_files(
            create_file_stream_reader(spark), f"{uri}/*.json"
        ).union(_to_file_rows(lines_df))

    def overlooked_files(self, spark: SparkSession) -> DataFrame:
        """Read the standalone files that Spark skips: empty, or named like ``_x`` or ``.x``."""
        if self.packed:
            return create_empty_dataframe(spark, _FILES_SCHEMA)
        return self._read_overlooked(spark, self._listing(spark))

    def bundled_quotes(
        self, spark: SparkSession, label: str = "*", days: Iterable[date] | None = None
    ) -> DataFrame:
        """Read well-formed quotes from bundles matching ``label``, pruned to ``days`` if given.

        A higher ``revision`` of a quote supersedes a lower one, like overwriting a file.
        """
        folders = self._bundle_folders(spark, label)
        if days is not None:
            suffixes = tuple(f"/day={day}" for day in days)
            folders = [
                path
                for path in folders
                if path.endswith(suffixes) or "/day=" not in path
            ]
        if not folders:
            return create_empty_dataframe(
                spark,
                f"{_BUNDLE_LINE_SCHEMA}, landed_at timestamp, quoted_at timestamp",
            )
        valid_df = _read_bundle_lines(spark.read, folders).filter("damaged IS NULL")
        return (
            _get_latest_revisions(valid_df)
            .withColumn("quoted_at", parse_utc("date"))
            .drop("damaged")
        )

    def add_bundle(self, quotes_df: DataFrame, label: str) -> int:
        """Write ``symbol``, ``quoted_at``, ``rate`` and ``revision`` rows; return the row count."""
        if self.packed:
            raise ValueError("a packed landing location can only be read")
        lines_df = quotes_df.select(
            "symbol",
            format_utc("quoted_at").alias("date"),
            "rate",
            landing_file_name("symbol", "quoted_at").alias("file_name"),
            "revision",
            utc_day("quoted_at").alias("day"),
        )
        lines_df, metrics = checkpoint_with_metrics(lines_df, count="count(*)")
        if metrics["count"]:
            uri = self.uri(quotes_df.sparkSession)
            bundle = f"{label}.{uuid.uuid4().hex}"
            lines_df.write.partitionBy("day").json(f"{uri}/bundles/{bundle}")
            folder = F.concat(F.lit(f"{bundle}/day="), "day").alias("folder")
            index_df = lines_df.groupBy(folder, "symbol").agg(
                F.max("file_name").alias("file_name")
            )
            index_df.drop("symbol").write.parquet(f"{uri}/newest/{bundle}")
        return metrics["count"]

    def _listing(self, spark: SparkSession) -> pa.Table:
        uri = self.uri(spark)
        files = FileSystem(spark, uri).list_files(uri)
        files = files.filter(pc.ends_with(files["name"], ".json"))
        return files.rename_columns(["file_name", "size", "landed_at"])

    def _loose_files(
        self, reader: DataFrameReader | DataStreamReader, paths: str | list[str]
    ) -> DataFrame:
        """Read top-level files only, with partition discovery disabled for subfolders."""
        options = {"pathGlobFilter": "*.json", "recursiveFileLookup": True}
        files_df = reader.load(paths, "binaryFile", _BINARY_FILE_SCHEMA, **options)
        uri = self.uri(files_df.sparkSession)
        depth = len(
            re.split(
                "/+", FileSystem(files_df.sparkSession, uri).absolute(f"{uri}/file")
            )
        )
        return files_df.filter(
            F.size(F.split("_metadata.file_path", "/+")) == depth
        ).selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "modificationTime AS landed_at",
            "string(content) AS body",
        )

    def _read_overlooked(self, spark: SparkSession, listing: pa.Table) -> DataFrame:
        """Read skipped files on the driver. They are few and small, and need the Hadoop client."""
        if not len(skipped := listing.filter(_IS_SKIPPED_BY_SPARK)):
            return create_empty_dataframe(spark, _FILES_SCHEMA)
        uri = self.uri(spark)
        fs = FileSystem(spark, uri)
        entries = skipped.to_pylist()
        bodies = [
            fs.read_text(f"{uri}/{e['file_name']}") if e["size"] else ""
            for e in entries
        ]
        files = skipped.select(["file_name", "landed_at"]).append_column(
            "body", pa.array(bodies)
        )
        return spark.createDataFrame(files, _FILES_SCHEMA)

    def _bundle_folders(self, spark: SparkSession, label: str = "*") -> list[str]:
        pattern = f"{self.uri(spark)}/bundles/{label}.*/[^_.]*"
        return FileSystem(spark, pattern).glob(pattern)

    def _unwanted_folders(
        self, spark: SparkSession, folders: list[str], name_filter: NameFilter
    ) -> set[str]:
        """Return the indexed bundle partitions whose latest file names all fail the filter."""
        pattern = f"{self.uri(spark)}/newest/*/_SUCCESS"
        index_paths = [
            marker.rpartition("/")[0]
            for marker in FileSystem(spark, pattern).glob(pattern)
        ]
        if not index_paths:
            return set()
        index_df = spark.read.schema("folder string, file_name string").parquet(
            *index_paths
        )
        excluded = index_df.select("folder").subtract(
            name_filter(index_df).select("folder")
        )
        excluded = set(excluded.toArrow()["folder"].to_pylist())
        return {
            folder
            for folder in folders
            if folder.rpartition("/bundles/")[2] in excluded
        }


def _escape_glob(name: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def _read_bundle_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Parse bundle lines. A line with a missing field is kept in ``damaged`` for quarantine."""
    lines_df = reader.text(paths, recursiveFileLookup=True).selectExpr(
        "value",
        "_metadata.file_name AS part",
        "_metadata.file_modification_time AS landed_at",
    )
    lines_df = with_columns_no_pushdown(
        lines_df, line=parse_json_object("value", _BUNDLE_LINE_SCHEMA)
    )
    fields = [f"line.{field.split()[0]}" for field in _BUNDLE_LINE_SCHEMA.split(", ")]
    is_complete = " AND ".join(f"{field} IS NOT NULL" for field in fields)
    part_name = "regexp_replace(part, '[.]json$', '') || '.json'"
    return lines_df.selectExpr(
        *(field for field in fields if field != "line.file_name"),
        f"coalesce(line.file_name, {part_name}) AS file_name",
        "landed_at",
        f"if({is_complete}, NULL, value) AS damaged",
    )


def _get_latest_revisions(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("symbol", "date", "file_name", "damaged").agg(
        F.max_by("rate", "revision").alias("rate"),
        F.max("revision").alias("revision"),
        F.max("landed_at").alias("landed_at"),
    )


def _to_file_rows(lines_df: DataFrame) -> DataFrame:
    body = "coalesce(damaged, to_json(struct(symbol, date, rate))) AS body"
    return lines_df.selectExpr("file_name", "landed_at", body)
