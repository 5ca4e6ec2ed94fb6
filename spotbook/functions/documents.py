"""Strict parsing of JSON documents in string columns."""

import json
import math
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotbook.functions import ColumnOrName

_NUMBER_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated per process so that an input document cannot spoof it.
_END_SENTINEL = secrets.token_hex(8)


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse exactly one complete JSON object into a struct of ``fields``; otherwise return null.

    Declare a field as ``variant`` to preserve its JSON type, or to distinguish a null value from a
    missing key. For duplicate keys the last value is used, but a variant that itself contains
    duplicate keys is null.

    Spark's parsers ignore anything after the object's closing brace, so the text is wrapped in an
    array with a final sentinel element that is only reached if there is no trailing content.
    """
    wrapped_json = F.concat(F.lit("["), text, F.lit(f',{{"_end":"{_END_SENTINEL}"}}]'))

    def extract_single_object(elements: Column) -> Column:
        def get_first_if_valid(parsed: Column) -> Column:
            return F.when(
                (F.size(parsed) == 2) & (F.get(parsed, 1)["_end"] == _END_SENTINEL),
                parsed[0],
            )

        # Bind the array to a lambda variable so it is parsed once, however often it is referenced.
        return F.transform(F.array(elements), get_first_if_valid)[0]

    # The variant parser needs only one pass but rejects duplicate keys, so fall back to from_json.
    schema = f"struct<{fields}, _end string>"
    fast_path = F.try_parse_json(wrapped_json).try_cast(f"array<{schema}>")
    is_complete = extract_single_object(
        F.from_json(wrapped_json, "array<struct<_end string>>", _STRICT_JSON_OPTIONS)
    ).isNotNull()
    return F.coalesce(
        extract_single_object(fast_path),
        F.when(is_complete, F.from_json(text, schema, _STRICT_JSON_OPTIONS)),
    )


def extract_json_string(variant_col: str) -> Column:
    """Return a variant's string value, or null for numbers, objects and all other JSON types."""
    return F.when(
        F.schema_of_variant(variant_col) == "STRING", F.col(variant_col).cast("string")
    )


def parse_finite_number(text: Column) -> Column:
    """Parse decimal or scientific notation; return null for digit separators, NaN and infinity."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def typed_literal(value: list | dict, kind: str) -> Column:
    """Build a nested literal of DDL type ``kind``, sent in a single JVM call (unlike ``lit``)."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown on them.

    The optimiser inlines a column's expression into every filter on it. Passing the values through
    a single-row generator prevents that, so each is evaluated once.
    """
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    parsed_df = rows.withColumn("_parsed", struct_col)
    return parsed_df.selectExpr("* EXCEPT (_parsed)", "inline(array(_parsed))")
