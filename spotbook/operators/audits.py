"""Data quality checks for constraints that a relational database enforces but Parquet cannot."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from spotbook.conventions import (
    CURRENCY_CODE_LENGTH,
    MAX_NAME_LENGTH,
    MAX_POSITION_SYMBOL_LENGTH,
    MAX_SYMBOL_LENGTH,
)
from spotbook.operators.joins import skew_safe_lookup_join
from spotbook.operators.positions import IS_SPOT, join_fx_positions
from spotbook.operators.sizes import estimate_size_from_files
from spotbook.sources import tables
from spotbook.sources.tables import FOREIGN_KEYS, Table, TableSource

# Table constraints: unique keys, nullable columns and maximum string lengths.
UNIQUE_KEYS = {
    tables.RATES: ["symbol, quoted_at"],
    tables.INVESTORS: ["id", "full_name"],
    tables.POSITIONS: ["id"],
    tables.FX_POSITIONS: ["position_id"],
    tables.VALUATION_HEADERS: ["id", "investor_id, valuation_date"],
    tables.VALUATION_LINES: ["id", "portfolio_valuation_id, position_id"],
    tables.VALUATION_DETAILS: ["position_valuation_id"],
}
NULLABLE_COLUMNS = ("rate", "created_at", "updated_at")
MAX_STRING_LENGTHS = {
    tables.RATES: {"symbol": MAX_SYMBOL_LENGTH},
    tables.INVESTORS: {"full_name": MAX_NAME_LENGTH},
    tables.POSITIONS: {"symbol": MAX_POSITION_SYMBOL_LENGTH},
    tables.FX_POSITIONS: dict.fromkeys(
        ("base_currency", "quote_currency"), CURRENCY_CODE_LENGTH
    ),
}


def row_checks(table: Table) -> list[str]:
    """Return SQL predicates for a table's not-null, length, precision and asset type checks."""
    schema = StructType.fromDDL(table.schema)
    checks = [
        f"{name} IS NOT NULL" for name in schema.names if name not in NULLABLE_COLUMNS
    ]
    checks += [
        f"length({name}) <= {max_length}"
        for name, max_length in MAX_STRING_LENGTHS.get(table, {}).items()
    ]
    checks += [
        f"abs({field.name}) < {10 ** (field.dataType.precision - field.dataType.scale)}"
        for field in schema
        if isinstance(field.dataType, DecimalType) and table.wide_amounts
    ]
    return [*checks, IS_SPOT] if table == tables.POSITIONS else checks


def find_position_violations(
    positions: DataFrame, fx_positions: DataFrame
) -> DataFrame:
    """Return one row per stored position and violated rule."""
    invalid_code_template = "length({0}) <> {1} OR {0} <> upper({0})"
    rules = {
        "asset_type": f"NOT {IS_SPOT}",
        "no_fx_row": f"{IS_SPOT} AND base_currency IS NULL",
        "currency": " OR ".join(
            invalid_code_template.format(column, CURRENCY_CODE_LENGTH)
            for column in ("base_currency", "quote_currency")
        ),
        "symbol": "symbol <> base_currency || '/' || quote_currency",
    }
    violations_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    return (
        join_fx_positions(positions, fx_positions, "left")
        .selectExpr(
            "position_id",
            f"explode(array({violations_sql})) AS rule",
            "investor_id",
            "symbol",
        )
        .filter("rule IS NOT NULL")
    )


def find_orphan_rows(source: TableSource) -> DataFrame:
    """Return one row per child row and foreign key with no matching parent."""

    def find_orphans(child: Table, foreign_key: str, parent: Table) -> DataFrame:
        child_df = source.read(child)
        primary_key = child.id_column
        references = child_df.selectExpr(
            f"{primary_key} AS child_id", f"{foreign_key} AS missing_id"
        )
        parent_ids = estimate_size_from_files(
            source.read(parent).selectExpr("id AS missing_id")
        )
        if foreign_key == primary_key:
            orphans = references.join(parent_ids.rows, "missing_id", "anti")
        else:
            orphans = skew_safe_lookup_join(
                references, parent_ids, "missing_id", "anti", spread_by="child_id"
            )
        label_exprs = (
            f"'{child.name}' AS child_table",
            f"'{foreign_key}' AS child_column",
        )
        return orphans.selectExpr(*label_exprs, "child_id", "missing_id")

    return functools.reduce(
        DataFrame.union, (find_orphans(*key) for key in FOREIGN_KEYS)
    )


def constraint_report(source: TableSource) -> DataFrame:
    """Return row and violation counts for each unique key and row-level check.

    Every duplicate after the first occurrence violates a unique key, as does every row with a null
    key column. Among the row-level checks, a null violates only the not-null check.
    """

    def check_unique_key(table: Table, key: str) -> DataFrame:
        columns = key.split(", ")
        key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        counts = source.read(table).groupBy(*columns).count()
        return counts.selectExpr(
            f"'{table.name}' AS table_name",
            f"'UNIQUE ({key})' AS rule",
            "count AS checked",
            f"count - int({key_not_null}) AS broken",
        )

    def run_row_checks(table: Table, checks: list[str]) -> DataFrame:
        stack_args = ", ".join(
            f'"{check}", 1L, bigint(({check}) IS FALSE)' for check in checks
        )
        return source.read(table).selectExpr(
            f"'{table.name}'", f"stack({len(checks)}, {stack_args})"
        )

    reports = [
        check_unique_key(table, key)
        for table, keys in UNIQUE_KEYS.items()
        for key in keys
    ]
    reports += [run_row_checks(table, row_checks(table)) for table in UNIQUE_KEYS]
    return (
        functools.reduce(DataFrame.union, reports)
        .groupBy("table_name", "rule")
        .agg(
            F.sum("checked").alias("row_count"),
            F.sum("broken").alias("violation_count"),
        )
    )
