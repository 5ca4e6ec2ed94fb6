"""Currency-pair symbols (``BASE/QUOTE``) and the file names derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotbook.functions import ColumnOrName
from spotbook.functions.times import format_utc_digits

# A standard quote file is named <symbol key>_<yyyyMMddHHmmssSSSSSS>.json.
_FILE_SUFFIX_PATTERN = r"_\d{20}\.json"
_FILE_SUFFIX_LENGTH = len("_yyyyMMddHHmmssSSSSSS.json")


def base_currency(symbol: ColumnOrName) -> Column:
    """Return the text before the first slash, or the whole symbol if there is no slash."""
    return F.substring_index(symbol, "/", 1)


def quote_currency(symbol: ColumnOrName) -> Column:
    """Return the second slash-delimited field, or an empty string if there is no slash."""
    base_and_quote = F.substring_index(F.concat(symbol, F.lit("/")), "/", 2)
    return F.substring_index(base_and_quote, "/", -1)


def is_pair(symbol: ColumnOrName) -> Column:
    """Check whether the symbol has exactly one slash."""
    return F.contains(symbol, F.lit("/")) & F.equal_null(
        F.substring_index(symbol, "/", 2), symbol
    )


def symbol_key(symbol: ColumnOrName) -> Column:
    """Replace the symbol's slashes with underscores for use in file names."""
    return F.replace(symbol, F.lit("/"), F.lit("_"))


def landing_file_name(symbol: ColumnOrName, quoted_at: ColumnOrName) -> Column:
    """Build the standard file name for a quote."""
    return F.concat(
        symbol_key(symbol), F.lit("_"), format_utc_digits(quoted_at), F.lit(".json")
    )


def extract_symbol_key(file_name: ColumnOrName) -> Column:
    """Extract the symbol key from a standard file name; return null for other names."""
    return F.when(
        _is_standard_file_name(file_name),
        F.left(file_name, F.length(file_name) - _FILE_SUFFIX_LENGTH),
    )


def extract_timestamp_digits(file_name: ColumnOrName) -> Column:
    """Extract the 20-digit timestamp from a standard file name; return null for other names."""
    return F.when(
        _is_standard_file_name(file_name),
        F.substring(file_name, 1 - _FILE_SUFFIX_LENGTH, 20),
    )


def _is_standard_file_name(file_name: ColumnOrName) -> Column:
    return F.right(file_name, F.lit(_FILE_SUFFIX_LENGTH)).rlike(_FILE_SUFFIX_PATTERN)
