"""Parse numbers from free text.

Values are validated with a regex before casting. This rejects formats that the JVM would accept, such as ``1d`` or
``NaN``, and is much faster than letting a cast fail.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from propstar.functions import ColumnOrName, as_column

DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
SCIENTIFIC = rf"{DECIMAL}(?:[eE][+-]?[0-9]++)?"
LEADING_DECIMAL = rf"\A{DECIMAL}(?![0-9.])"


def is_finite(number: ColumnOrName) -> Column:
    """Check that the number is neither NaN nor infinite."""
    return F.abs(number) < float("inf")


def is_positive(number: ColumnOrName) -> Column:
    """Check that the number is finite and positive. Both predicates can be pushed down to a Parquet scan."""
    number = as_column(number)
    return (number > 0) & (number < float("inf"))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    # x % inf is x for finite values and NaN for infinite ones. A conditional would evaluate the expression twice.
    return F.nanvl(as_column(number) % float("inf"), F.lit(None))


def positive_or_null(number: ColumnOrName) -> Column:
    """Return the number if it is finite and positive, otherwise null."""
    return F.when(is_positive(number), as_column(number))


def extract_number(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first match of ``pattern`` as a double, or null if there is no match."""
    return F.regexp_substr(text, F.lit(pattern)).try_cast("double")


def parse_number(text: ColumnOrName) -> Column:
    """Parse the entire string as a finite double, ignoring leading and trailing ASCII whitespace."""
    is_numeric = F.rlike(text, F.lit(rf"\A\s*+[+-]?{SCIENTIFIC}\s*+\z"))
    return F.when(is_numeric, finite_or_null(as_column(text).try_cast("double")))


def parse_truncated_int(text: ColumnOrName) -> Column:
    """Parse the entire string as a number and truncate it toward zero. Return null on 32-bit overflow."""
    return parse_number(text).try_cast("int")


def parse_count(text: ColumnOrName) -> Column:
    """Parse the integer part of a plain, optionally signed decimal. Return null for ``2+``, ``1e1`` or ``two``."""
    return F.regexp_substr(
        text, F.lit(r"\A\s*+[+-]?[0-9]++(?=(?:\.[0-9]*+)?\s*+\z)")
    ).try_cast("int")


def extract_first_number(text: ColumnOrName) -> Column:
    """Parse the first run of digits and dots: 1066 for ``1066 sq.ft``, 1 for ``1,066`` and null for ``sq.ft 900``."""
    return extract_number(F.regexp_extract(text, "[0-9.]+", 0), LEADING_DECIMAL)


def extract_first_integer(text: ColumnOrName) -> Column:
    """Parse the first run of digits, e.g. 2 for ``2.5 BHK``. Return null if there is none or it overflows 32 bits."""
    return F.regexp_substr(text, F.lit("[0-9]+")).try_cast("int")


def scrubbed_number(text: ColumnOrName) -> Column:
    """Keep only digits and dots, then parse the result: 1750 for ``1,750 sq ft``, but 0.5 for ``Rs. 500``."""
    return extract_number(F.regexp_replace(text, "[^0-9.]+", ""), LEADING_DECIMAL)


def size_range(text: ColumnOrName) -> tuple[Column, Column]:
    """The two ends of ``1066 - 1999 sq.ft.``. A single size has no upper end."""
    bounds = F.split(F.regexp_replace(text, r"sq\.ft\.?", ""), "-")
    return parse_number(F.get(bounds, 0)), parse_number(F.get(bounds, 1))
