"""Read-only access to a folder of exported Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from spotbook.sources.tables import Table


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can eliminate joins with it."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT cast(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of modification time.

    By default, Spark ignores files a week older than the latest one, which can skip moved or copied
    files. The trade-off is that the stream tracks the path of every file it has seen.
    """
    return spark.readStream.option("maxFileAge", "365000d")


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet table from a single file or a folder that receives new files."""
    reader = create_file_stream_reader(spark).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file as a glob pattern.
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


@dataclass(frozen=True)
class Dataset:
    """A folder with one ``<table name>.parquet`` file or subfolder per table."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        """Return the path of a table."""
        return f"{str(self.folder).rstrip('/')}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read all rows of a table."""
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def watch(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table. Without a file limit, each micro-batch reads all new files."""
        return read_parquet_stream(
            self.spark, self.path(table), table.schema, files_per_batch
        )
