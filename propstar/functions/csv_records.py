"""Strict parsing of single CSV records. Spark's ``from_csv`` silently repairs bad quoting instead of rejecting it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from propstar.functions import ColumnOrName, as_column
from propstar.functions.text import null_if_empty

_UNCLOSED_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_UNCLOSED_QUOTED_FIELD}"|[^",\r\n]*+)'


def is_valid_record(text: ColumnOrName, num_fields: int) -> Column:
    """Check that the text has exactly ``num_fields`` CSV fields, each unquoted or quoted with inner quotes doubled."""
    return F.rlike(
        text, F.lit(rf"\A{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}\z")
    ).eqNullSafe(True)


def is_partial_record(text: ColumnOrName) -> Column:
    """Check whether the text is an otherwise valid record that ends inside an unclosed quoted field."""
    return F.rlike(text, F.lit(rf"\A(?:{_FIELD},)*+{_UNCLOSED_QUOTED_FIELD}\z"))


def split_record(text: ColumnOrName) -> Column:
    """Split a well-formed record into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({_FIELD})"), 1)


def unquote(field: ColumnOrName) -> Column:
    """Remove a field's enclosing quotes and unescape inner ones. An empty field, quoted or not, becomes null."""
    field = as_column(field)
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return null_if_empty(F.when(field.startswith('"'), unescaped).otherwise(field))
