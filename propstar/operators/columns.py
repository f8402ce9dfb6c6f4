"""Operators that select, cast and fill columns. None of them triggers a shuffle."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propstar.schemas import parsed


def transform_columns(
    df: DataFrame, columns: Iterable[str], func: Callable[[str], Column]
) -> DataFrame:
    """Replace each of the given columns with the result of calling ``func`` on its name."""
    return df.withColumns({name: func(name) for name in columns})


def trim_strings(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Trim spaces from all string columns except those in ``exclude``."""
    string_cols = {name for name, data_type in df.dtypes if data_type == "string"}
    return transform_columns(df, string_cols.difference(exclude), F.trim)


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls with a constant per column. Unlike ``fillna``, this preserves NaN."""
    return transform_columns(
        df, values, lambda name: F.coalesce(name, F.lit(values[name]))
    )


def select_by_header(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by lower-case name, ignoring case, surrounding whitespace and column order in the file header."""
    return df.toDF(*(name.strip().lower() for name in df.columns)).select(*columns)


def conform(
    df: DataFrame, schema: str, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select, order and cast columns to match ``schema``, like an ``INSERT`` with a column list.

    Values that cannot be cast become null. Missing columns are filled from ``defaults``; a missing column with no
    default raises an error.
    """
    existing_cols = set(df.columns)
    missing_cols = {
        name: F.lit(value)
        for name, value in (defaults or {}).items()
        if name not in existing_cols
    }
    casts = (
        f"try_cast(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in parsed(schema)
    )
    return df.withColumns(missing_cols).selectExpr(*casts)


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on expensive ``columns`` so they are evaluated once per row. Values are unchanged.

    Spark inlines a regular column's expression into every filter it pushes down, but does not inline generator output.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.selectExpr(*other_cols, f"inline(array(struct({', '.join(columns)})))")


def parse_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into the variant ``output_col``, which is null unless the text is exactly one JSON value.

    Objects with duplicate keys also yield null unless ``runtime.ALLOW_DUPLICATE_KEYS_CONF`` is enabled in the session.
    """
    # Spark's parser stops after the first value. Parsing "[text, sentinel]" forces it to validate the entire input.
    sentinel = F.xxhash64(input_col)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), input_col, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_valid = (F.size("_values") == 2) & (
        F.get("_values", 1).try_cast("bigint") == sentinel
    )
    with_values = df.withColumn("_values", wrapped.try_cast("array<variant>"))
    return with_values.withColumn(
        output_col, F.when(is_valid, F.get("_values", 0))
    ).drop("_values")
