"""Test helpers for building small DataFrames and comparing results."""

import contextlib
import importlib.util
import itertools
import json
import math
from collections.abc import Iterable, Iterator
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotbook.plans.catalog import QUERIES
from spotbook.sources.filesystem import FileSystem
from spotbook.sources.tables import BOOK_TABLES, INPUT_TABLES, Table
from spotbook.sources.warehouse import Transaction, Warehouse


def at(text: str) -> datetime:
    """Parse an ISO timestamp as a naive UTC datetime, matching ``collect_sorted_rows`` output."""
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str | Table, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table, parsing time and decimal strings. Omitted trailing columns are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(getattr(schema, "schema", schema))
    )

    def cast_value(value, data_type: pa.DataType):
        if value is None:
            return None
        if pa.types.is_timestamp(data_type):
            return at(str(value)).replace(tzinfo=UTC)
        if pa.types.is_date(data_type):
            return date.fromisoformat(str(value))
        return Decimal(str(value)) if pa.types.is_decimal(data_type) else value

    records = [
        {f.name: cast_value(value, f.type) for f, value in zip(arrow_schema, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str | Table, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from rows in the format accepted by ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def export(folder: Path, rows_by_table: dict[Table, list[tuple]]) -> str:
    """Write every table to ``folder`` as Parquet. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in (*INPUT_TABLES, *BOOK_TABLES):
        arrow_table = make_arrow_table(table, rows_by_table.get(table, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def populate_warehouse(
    warehouse: Warehouse, rows_by_table: dict[Table, list[tuple]]
) -> None:
    """Append rows to a warehouse's tables."""
    transaction = warehouse.begin()
    for table, rows in rows_by_table.items():
        transaction.append(
            table, make_dataframe(warehouse.spark, table, rows).coalesce(1)
        )
    transaction.commit()


def write_quote_file(
    folder: Path, symbol: str, timestamp: datetime, rate: float, name: str = ""
) -> Path:
    """Write one quote file, using the standard file name unless ``name`` is given."""
    path = folder / (
        name or f"{symbol.replace('/', '_')}_{timestamp:%Y%m%d%H%M%S%f}.json"
    )
    path.write_text(
        json.dumps({"symbol": symbol, "date": str(timestamp), "rate": rate})
    )
    return path


def answer(rate: str) -> str:
    """Build the rate service's JSON response body for ``rate``."""
    return json.dumps({"Realtime Currency Exchange Rate": {"5. Exchange Rate": rate}})


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in (*INPUT_TABLES, *BOOK_TABLES):
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def collect_sql_statements() -> dict[str, str]:
    """Map each query name to the same-named statement in its sibling ``*_sql`` module, if any."""
    statements = {}
    for name, query in QUERIES.items():
        if importlib.util.find_spec(module := f"{query.__module__}_sql"):
            statements[name] = getattr(
                importlib.import_module(module), name.upper(), None
            )
    return {name: sql for name, sql in statements.items() if sql}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_day_partitions(df: DataFrame, parent_dir: str) -> set[str]:
    """Return the day partitions that ``df`` scans under a directory named ``parent_dir``."""
    files = [file for file in df.inputFiles() if f"/{parent_dir}/" in file]
    return {file.partition("/day=")[2].partition("/")[0] for file in files}


@contextlib.contextmanager
def recording_writes() -> Iterator[list[tuple[Table, DataFrame]]]:
    """Capture the target table and DataFrame of each write made within the context."""
    original_write, writes = Transaction._write, []

    def record_write(transaction: Transaction, change):
        writes.append((change.table, change.rows))
        return original_write(transaction, change)

    with mock.patch.object(Transaction, "_write", record_write):
        yield writes


@contextlib.contextmanager
def recording_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of each checkpoint or warehouse write made within the context."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = Transaction._write
    original_checkpoint = dataframe_cls.checkpoint

    def record_write(transaction: Transaction, change):
        plans.append(get_physical_plan(change.rows))
        return original_write(transaction, change)

    def record_checkpoint(df: DataFrame):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    with mock.patch.object(Transaction, "_write", record_write):
        with mock.patch.object(dataframe_cls, "checkpoint", record_checkpoint):
            yield plans


@contextlib.contextmanager
def stopping_before_publishing(after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to succeed, then fail the next once its data files are written."""
    original_publish = FileSystem.publish_text
    call_counter = itertools.count()

    def publish_or_fail(*args) -> None:
        if next(call_counter) >= after:
            raise InterruptedError("stopped by the test")
        original_publish(*args)

    with mock.patch.object(FileSystem, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    normalized_columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in (table.select(columns) if columns else table).columns
    ]
    return sorted(
        zip(*(column.to_pylist() for column in normalized_columns)), key=_row_sort_key
    )


def group_by_first_column(result: DataFrame | pa.Table) -> dict[object, list[tuple]]:
    """Group rows by their first column, dropping that column from the grouped rows."""
    groups = itertools.groupby(collect_sorted_rows(result), key=lambda row: row[0])
    return {key: [row[1:] for row in rows] for key, rows in groups}


def _row_sort_key(row: tuple) -> list:
    """Sort nulls first and use floats only as tiebreakers, so rounding cannot reorder rows."""
    exact_keys = [(0, 0) if v is None or isinstance(v, float) else (1, v) for v in row]
    float_keys = [
        (1, v) if isinstance(v, float) and not math.isnan(v) else (0, 0) for v in row
    ]
    return exact_keys + float_keys


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | list[tuple]
) -> None:
    """Assert that rows match in any order: floats within 1e-9, all other values exactly."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
        expected = collect_sorted_rows(expected)
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_row_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
