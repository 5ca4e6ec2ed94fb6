"""Exact arithmetic on amounts and rates with 8 decimal places.

Spark reduces the scale when a result's precision would exceed 38: the product of three
``decimal(20,8)`` columns has a scale of only 6. These functions rescale their operands so that only
the final result is rounded, half away from zero. They are valid while an amount times a rate stays
under 1e22; beyond that Spark reports an overflow.

Arguments are column names or SQL expressions, as SQL gives each literal its exact decimal type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(20,8)"
TOTAL_TYPE = "decimal(38,8)"

_PLAIN_DECIMAL_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"
_AMOUNT_PATTERN = r"\A[+-]?0*\d{1,12}(\.\d+)?\z"
_EXCESS_DECIMALS_PATTERN = r"\.\d{8}0*[1-9]"


def _to_units_sql(value: str) -> str:
    """Build SQL that converts a scale-8 decimal to integer units of 1e-8."""
    return f"cast(({value}) * 100000000 AS decimal(21,0))"


def _divide_by_100_sql(value: str) -> str:
    """Build SQL that divides by 100, turning the scale of 6 that Spark always keeps into 8."""
    return f"cast({value} AS decimal(35,6)) * 0.01"


def product_units(amount: str, rate: str) -> Column:
    """Return ``amount * rate`` in integer units of 1e-16, which sum without precision loss."""
    return F.expr(f"{_to_units_sql(amount)} * {_to_units_sql(rate)}")


def from_product_units(units: str) -> Column:
    """Convert a sum of ``product_units`` to an amount, rounded to 8 decimal places."""
    return F.expr(_divide_by_100_sql(f"{units} * 0.00000000000001"))


def convert_to_usd(
    amount: str, price: str, usd_rate: str = "1", inverted: str = "false"
) -> Column:
    """Multiply ``amount * price`` by ``usd_rate`` (divide if ``inverted``), to 8 decimal places."""
    # Fast path: typical rates fit these narrower types, for which Spark's result has a scale of 8.
    quote_amount = f"{amount} * try_cast({price} AS decimal(17,8))"
    narrow_rate = f"try_cast({usd_rate} AS decimal(15,8))"
    fast_path = f"if({inverted}, {quote_amount} / {narrow_rate}, {quote_amount} * {narrow_rate})"

    product = f"{_to_units_sql(amount)} * {_to_units_sql(price)}"
    divided = f"{product} / cast({usd_rate} * 100000000000000 AS decimal(27,0))"
    multiplied = f"{product} * ({usd_rate} * 0.00000000000001)"
    fallback = _divide_by_100_sql(f"if({inverted}, {divided}, {multiplied})")
    return F.expr(f"coalesce({fast_path}, {fallback})")


def subtract_totals(minuend: str, subtrahend: str) -> Column:
    """Subtract totals, casting to precision 37 so that Spark keeps the eighth decimal place."""
    return F.expr(
        f"cast({minuend} AS decimal(37,8)) - cast({subtrahend} AS decimal(37,8))"
    )


def total(amount: str) -> Column:
    """Aggregate function: return the exact sum, or zero if there are no non-null values."""
    return F.expr(f"cast(coalesce(sum({amount}), 0) AS {TOTAL_TYPE})")


def percent(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator`` as a double, or null if the denominator is zero."""
    return F.expr(f"try_divide(100 * double({numerator}), double({denominator}))")


def is_valid_amount_string(text: str) -> Column:
    """Check for a plain decimal (digits, optional sign and fraction) under 1e12 in magnitude."""
    return F.expr(f"{text} RLIKE r'{_AMOUNT_PATTERN}'")


def has_excess_decimals(text: str) -> Column:
    """Check for a plain decimal that cannot be stored with 8 decimal places without rounding."""
    return F.expr(
        f"{text} RLIKE r'{_PLAIN_DECIMAL_PATTERN}' AND {text} RLIKE r'{_EXCESS_DECIMALS_PATTERN}'"
    )


def format_amount(amount: str, decimals: int = 2) -> Column:
    """Format an amount for reports, with half-even rounding and comma thousands separators."""
    return F.expr(
        f"if({amount} < 0, '-', '') || format_number(abs({amount}), {decimals})"
    )


def format_percent(numerator: str, denominator: str) -> Column:
    """Format ``100 * numerator / denominator`` like ``format_amount``, with a percent sign.

    Return ``n/a`` if the denominator is zero. Near a rounding tie, where floating-point error could
    change the result, the remainder of an exact decimal division decides the rounding.
    """
    dividend = f"(cast(abs({numerator}) AS decimal(30,8)) * 10000)"
    divisor = f"cast(abs({denominator}) AS decimal(30,8))"
    remainder = f"({dividend} % {divisor})"
    quotient = f"cast(({dividend} - {remainder}) / {divisor} AS decimal(32,0))"
    round_up = f"2 * {remainder} > {divisor} OR (2 * {remainder} = {divisor} AND {quotient} % 2 = 1)"
    approx_bps = f"abs(10000 * double({numerator}) / double({denominator}))"
    can_use_approx = (
        f"{approx_bps} < 1e9 AND abs({approx_bps} - rint({approx_bps})) < 0.499"
    )
    rounded_bps = f"if({can_use_approx}, bigint(rint({approx_bps})), {quotient} + if({round_up}, 1, 0))"
    digits = f"format_number({rounded_bps} * 0.01, 2)"
    sign = f"if(sign({numerator}) * sign({denominator}) < 0, '-', '')"
    return F.expr(f"if({denominator} = 0, 'n/a', {sign} || {digits} || '%')")
