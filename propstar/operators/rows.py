"""Operators that filter, deduplicate and union rows."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propstar.functions import ColumnOrName
from propstar.functions.text import folded
from propstar.operators.columns import transform_columns


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(1)
        .select(F.from_json(F.lit("{}"), schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return reduce(and_, map(F.isnotnull, columns))


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this keeps NaN."""
    return df.filter(all_not_null(*columns))


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows matching the condition. As with SQL ``DELETE``, rows where it is false or null are kept."""
    return df.filter(~condition.eqNullSafe(True))


def keep_valid_range(df: DataFrame, low: str, high: str) -> DataFrame:
    """Keep rows where both bounds are non-null and ``low <= high``."""
    return df.filter(F.col(low) <= F.col(high))


def drop_inverted_range(df: DataFrame, low: str, high: str) -> DataFrame:
    """Drop rows where ``low > high``. Rows with a null bound are kept."""
    return delete_where(df, F.col(low) > F.col(high))


def filter_any_equals(df: DataFrame, columns: Sequence[str], value: str) -> DataFrame:
    """Trim and lowercase the columns, and keep rows where any of them equals the normalized value."""
    normalized = folded(F.lit(value))
    return transform_columns(df, columns, folded).filter(
        reduce(or_, (F.col(name) == normalized for name in columns))
    )


def take_first(
    df: DataFrame, count: int, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first ``count`` rows with their ``position``. Each task emits at most ``count`` rows."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).withColumn("position", position)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key with their ``position``.

    Spark applies the limit within each task before the shuffle, so a hot key sends at most ``count`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= count)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Null is treated as a regular key value."""
    return top_per_key(df, keys, order_by, 1).drop("position")


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add ``fingerprint``, a SHA-256 hash of the whole row, to detect duplicates without shuffling long strings."""
    # Adding zero normalizes -0.0 to 0.0, so these equal values get the same hash.
    values = [
        f"`{name}` + 0 AS `{name}`" if dtype in ("double", "float") else f"`{name}`"
        for name, dtype in df.dtypes
    ]
    return df.withColumn(
        "fingerprint", F.expr(f"unhex(sha2(to_json(struct({', '.join(values)})), 256))")
    )
