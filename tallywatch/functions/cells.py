"""Parse numbers from manually entered cells and format them as strings."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tallywatch.schemas import DECIMAL_TYPE

_SMALL_INTEGER_PATTERN = r"\A\+?[0-9]{1,12}+\z"
# Exponents of six or more digits always overflow or underflow, and are very slow to expand.
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,5})?\s*+\z"
)
_BLANK_PATTERN = r"\A\p{IsWhite_Space}*+\z"


def is_blank(cell: Column) -> Column:
    """Return whether a cell is empty or only Unicode whitespace, including non-breaking spaces."""
    return cell.rlike(_BLANK_PATTERN)


def try_parse_number(cell: Column, ignore: str = "") -> Column:
    """Parse a cell as a decimal after removing the characters in ``ignore``; null if invalid."""
    text = cell
    for character in ignore:
        text = F.replace(text, F.lit(character))
    # Fast path: nearly all counts are small integers, which are much cheaper to parse as bigint.
    return F.when(
        text.rlike(_SMALL_INTEGER_PATTERN), text.try_cast("bigint").cast(DECIMAL_TYPE)
    ).when(text.rlike(_DECIMAL_PATTERN), text.try_cast(DECIMAL_TYPE))


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0).cast(DECIMAL_TYPE))


def total(number: Column | str) -> Column:
    """Sum a column, treating nulls as 0. Return null on overflow."""
    return F.try_sum(zero_if_null(number))


def sum_totals(subtotal: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum subtotals. Return 0 for no rows, or null if the sum or any subtotal overflowed."""
    aggregates = [F.try_sum(subtotal), F.count(subtotal), F.count("*")]
    grand_total, n_non_null, n_rows = (
        [agg.over(window) for agg in aggregates] if window else aggregates
    )
    return F.when(n_rows == 0, 0).when(n_non_null == n_rows, grand_total)


def read_count(cell: Column, ignore: str = "") -> Column:
    """Parse a cell as a number, defaulting to 0 if it is null, blank or invalid."""
    return zero_if_null(try_parse_number(cell, ignore))


def whole(number: Column) -> Column:
    """Truncate a number toward zero for display in messages; null outside the bigint range."""
    return number.try_cast("bigint")


def log_count(count: Column | str) -> Column:
    """Return ln(1 + count), clamping negative counts to 0."""
    return F.log1p(F.greatest(count, F.lit(0)).cast("double"))


def with_thousands(number: Column) -> Column:
    """Truncate a number of any size and add thousands separators: 1234.9 becomes ``1,234``."""
    return F.format_number(number - number % 1, 0)


def plain_decimal(number: Column) -> Column:
    """Format a number without separators, exponent or trailing zeros: ``1200``, ``-2``, ``0.5``."""
    return F.regexp_replace(number.cast(DECIMAL_TYPE).cast("string"), r"\.?0*\z", "")
