"""Test column functions against Python's arithmetic and date handling."""

import itertools
import json
import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from spotbook.days import (
    DAY,
    HOUR,
    merge_into_date_ranges,
    extend_over_weekends,
    weekdays_between,
)
from spotbook.functions import money, pairs, times
from spotbook.functions.documents import parse_finite_number, parse_json_object
from spotbook.operators.backfill import convert_units_to_usd
from spotbook.operators.quote_files import parse_quote_files
from tests.support import at, make_dataframe, collect_sorted_rows

SCALE_FACTOR = 10**8


def convert_exact(amount: int, price: int, leg_rate: int, inverted: bool) -> int:
    """Convert to USD exactly, then round half away from zero. Values are in units of 1e-8."""
    exact = Fraction(amount * price, SCALE_FACTOR) * (
        Fraction(SCALE_FACTOR, leg_rate)
        if inverted
        else Fraction(leg_rate, SCALE_FACTOR)
    )
    return (1 if exact > 0 else -1) * math.floor(abs(exact) + Fraction(1, 2))


def generate_conversion_cases(
    digits: int, largest: float
) -> list[tuple[int, int, int, bool]]:
    """Generate operands across magnitudes, plus exact rounding ties and their nearest neighbours."""
    rng = random.Random(1)

    def random_magnitude() -> int:
        return rng.randrange(1, 10 ** rng.randint(1, digits))

    cases = [
        (
            rng.choice([1, -1]) * random_magnitude(),
            rng.choice([1, -1]) * random_magnitude(),
            random_magnitude(),
            rng.random() < 0.5,
        )
        for _ in range(4000)
    ]
    for amount in (1, -1, 3, -3, 10**15 + 1, -(10**15) - 1):
        for offset in (-1, 0, 1):
            cases.append((amount, SCALE_FACTOR // 2, SCALE_FACTOR + offset, False))
            cases.append((amount, 3 * SCALE_FACTOR + offset, 6 * SCALE_FACTOR, True))
    return [
        case
        for case in cases
        if max(abs(convert_exact(*case)), abs(case[0] * case[1]) // SCALE_FACTOR)
        < largest * SCALE_FACTOR
    ]


def as_decimal(units: int) -> Decimal:
    return Decimal(f"{units}e-8")


def test_decimal_conversion_rounds_once(spark):
    cases = generate_conversion_cases(digits=20, largest=1e22)
    rows = [
        (index, *map(as_decimal, case[:3]), case[3]) for index, case in enumerate(cases)
    ]
    schema = "place int, a decimal(20,8), p decimal(21,8), l decimal(20,8), i boolean"
    result_df = make_dataframe(spark, schema, rows).select(
        "place", money.convert_to_usd("a", "p", "l", "i")
    )
    assert result_df.dtypes[1][1] == money.TOTAL_TYPE
    assert [row[1] for row in collect_sorted_rows(result_df)] == [
        as_decimal(convert_exact(*c)) for c in cases
    ]


def test_int64_conversion_rounds_once():
    cases = generate_conversion_cases(digits=17, largest=2e9)
    amount, price, leg_rate, inverted = map(np.array, zip(*cases))
    result = convert_units_to_usd(
        amount, price, np.where(inverted, -leg_rate, leg_rate)
    )
    assert result.tolist() == [convert_exact(*case) for case in cases]


def test_amount_and_percent_formatting_matches_python(spark):
    values = [
        "0",
        "-0.001",
        "0.005",
        "0.015",
        "-2.675",
        "1234567.125",
        "999.995",
        "80000",
        "3",
    ]
    rows = [(numerator, denominator) for numerator in values for denominator in values]
    formatted_df = make_dataframe(
        spark, "p decimal(20,8), w decimal(20,8)", rows
    ).select("p", "w", money.format_amount("p"), money.format_percent("p", "w"))
    for numerator, denominator, amount, percent in collect_sorted_rows(formatted_df):
        assert amount == f"{numerator:,.2f}"
        assert percent == (
            f"{100 * numerator / denominator + 0:,.2f}%" if denominator else "n/a"
        )


@pytest.mark.parametrize(
    "symbol", ["A/B", "A", "", "/", "A/", "/B", "A/B/C", "A//", "É/😀"]
)
def test_symbol_splits_on_slash_into_base_and_quote(spark, symbol):
    parts_df = make_dataframe(spark, "s string", [(symbol,)]).select(
        pairs.base_currency("s"), pairs.quote_currency("s"), pairs.is_pair("s")
    )
    assert collect_sorted_rows(parts_df) == [
        (*f"{symbol}/".split("/")[:2], symbol.count("/") == 1)
    ]


def test_timestamps_are_formatted_and_parsed_in_utc(spark):
    timestamps = [
        "1969-12-31 23:59:59.999999",
        "2025-03-09 02:30:00",
        "2025-03-09 05:30:00.120000",
    ]
    formatted_df = make_dataframe(spark, "t timestamp", zip(timestamps)).withColumn(
        "text", times.format_utc("t")
    )
    result_df = formatted_df.select(
        "t", times.parse_utc("text"), times.format_utc_digits("t"), times.utc_day("t")
    )
    assert collect_sorted_rows(result_df) == [
        (t, t, f"{t:%Y%m%d%H%M%S%f}", t.date()) for t in map(at, timestamps)
    ]


def test_weekday_count_matches_python(spark):
    days = [date(1969, 12, 20) + offset * DAY for offset in range(24)]
    ranges_df = make_dataframe(
        spark, "first date, last date", itertools.product(days, days)
    )
    for start_date, end_date, count in collect_sorted_rows(
        ranges_df.select("*", times.weekday_count("first", "last"))
    ):
        assert max(count, 0) == len(weekdays_between(start_date, end_date))


@pytest.mark.parametrize(
    ("moment", "hours"),
    [
        (datetime(2025, 3, 12, 8), 24),
        (datetime(2025, 3, 10, 8), 72),
        (datetime(2025, 3, 9, 12), 60),
        (datetime(2025, 3, 11), 72),
        (datetime(2025, 3, 11, 1, tzinfo=timezone(timedelta(hours=2))), 72),
    ],
)
def test_max_age_is_extended_over_weekends(moment, hours):
    assert extend_over_weekends(DAY, moment) == hours * HOUR


def test_parse_json_object_accepts_only_a_single_complete_object(spark):
    # Synthetic JSON, some of it intentionally malformed.
    valid = ['{"a": 1}', ' \n{"a": 1, "b": [{}]} ', "{}"]
    invalid = [
        "{} x",
        "{}{}",
        "{},{}",
        "[{}]",
        "{'a': 1}",
        '{"a": 1',
        '{"a": 1} x',
        "null",
        "",
    ]
    valid += ['{"a": 1, "a": 2}', '{"a": 1, "m": {"x": 1, "x": 2}}']
    invalid += [
        '{"a": 1},{"_end":true}] junk',
        '{"a": 1, "a": 2} x',
        '{"a": 1, "a": NaN}',
    ]
    invalid += ['{"b": "cut\n, "a": 1}', "[" * 5000]
    parsed_df = make_dataframe(spark, "t string", zip(valid + invalid)).select(
        "t", parse_json_object("t", "a int")
    )
    assert {
        text for text, document in parsed_df.collect() if document is not None
    } == set(valid)


def test_date_ranges_cover_all_days_and_merge_smallest_gaps_first():
    def get_day_ranges(days: list[int], **options) -> list[tuple[int, int]]:
        date_ranges = merge_into_date_ranges(
            (date(2025, 1, day) for day in days), **options
        )
        return [(start_date.day, end_date.day) for start_date, end_date in date_ranges]

    assert get_day_ranges([]) == []
    assert get_day_ranges([20, 1, 2, 2, 5, 9]) == [(1, 2), (5, 5), (9, 9), (20, 20)]
    assert get_day_ranges([20, 1, 2, 2, 5, 9], at_most=2) == [(1, 9), (20, 20)]


def test_non_finite_and_malformed_numbers_parse_to_null(spark):
    valid = {"1.5": 1.5, "-2e3": -2000.0, "+.5": 0.5, " 7 ": 7.0}
    invalid = dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1,5", "1.5d", "0x10", "1_0", ""]
    )
    result_df = make_dataframe(spark, "t string", zip(valid | invalid)).select(
        "t", parse_finite_number(F.col("t"))
    )
    assert dict(collect_sorted_rows(result_df)) == valid | invalid


def test_quote_file_fast_path_matches_json_parser(spark):
    # Synthetic files, some malformed. A leading space forces the fallback to the JSON parser.
    bodies = [
        f'{{"symbol":{space}{json.dumps(symbol)},{space}"date":{space}"{timestamp}",{space}"rate":{space}{rate}}}'
        for space in ("", " ")
        for symbol in ("AAA/USD", "", "ABCDEFGHIJ", "ABCDEFGHIJK", 'A"B', "12")
        for timestamp in (
            "2025-03-01 10:00:00",
            "2025-03-01 10:00:00.25",
            "2025-13-01 10:00:00",
            "",
        )
        for rate in (
            "1",
            "0.10",
            "01",
            "1.",
            "-1",
            "1e2",
            "0.12345678901234567891",
            "9" * 400,
        )
    ]

    def parse_with_prefix(prefix: str) -> list[tuple]:
        files = [(f"{index}.json", prefix + body) for index, body in enumerate(bodies)]
        parsed_df = parse_quote_files(
            make_dataframe(spark, "file_name string, body string", files)
        )
        return collect_sorted_rows(parsed_df.drop("body"))

    assert parse_with_prefix("") == parse_with_prefix(" ")
