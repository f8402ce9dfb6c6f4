"""Joins that handle skewed keys, and the dimension lookups built on them."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propstar.functions import ColumnOrName
from propstar.functions.labels import is_set
from propstar.functions.text import to_lookup_key, or_unknown
from propstar.operators.columns import transform_columns
from propstar.runtime import checkpoint

# Row count above which a key is hot. Only the largest keys are salted; any other holds under 0.1% of the table.
ROWS_PER_SHARD = 1_000_000
_MAX_SALTED_KEYS = 1_000

_MAX_BROADCAST_FLAGS = 16


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with one or a few rows per key, using null-safe equality.

    No broadcast is forced. Adaptive query execution broadcasts ``lookup_df`` if it is small at run time and otherwise
    splits the skewed partitions of ``df``. Both require a separate shuffle of ``lookup_df``, which a plain join would
    skip after a ``groupBy`` on the same columns. Null-safe join keys force that shuffle.
    """
    aliases = {name: f"_per_key_{name}" for name in on}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def null_safe_anti_join(
    candidates: DataFrame, existing: DataFrame | None, on: Sequence[str]
) -> DataFrame:
    """Return candidates with no null-safe match in ``existing`` on the join keys. ``candidates`` must be distinct."""
    if existing is None:
        return candidates
    if set(on) == set(candidates.columns):
        # Spark runs this as one aggregation over both tables, which saves a shuffle of the existing rows.
        return candidates.exceptAll(existing.select(*candidates.columns))
    return skew_safe_join(candidates, existing.select(*on).distinct(), on, "left_anti")


def filter_to_incoming_range(
    existing: DataFrame, incoming: DataFrame, column: str
) -> DataFrame:
    """Filter existing rows to the incoming min/max range of ``column``, so Parquet scans can skip files outside it."""
    return existing.filter(
        F.col(column).between(*incoming.agg(F.min(column), F.max(column)).first())
    )


def salted_left_join(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Left join parents to their children, salting keys that have more than ``rows_per_shard`` child rows.

    Spark can't split skewed partitions on the right side of a left join. The salt is returned in the ``shard`` column
    so downstream shuffles can keep hot keys distributed. Falls back to a plain join if there are no hot keys.
    """
    key_counts = children.filter(F.isnotnull(key)).groupBy(key).count()
    hot_keys = (
        key_counts.filter(F.col("count") > rows_per_shard)
        .orderBy(F.desc("count"))
        .take(_MAX_SALTED_KEYS)
    )
    if not hot_keys:
        return parents.join(children, key, "left").withColumn(
            "shard", F.lit(0).cast("bigint")
        )

    shards_per_key = [
        (row[key], math.ceil(row["count"] / rows_per_shard)) for row in hot_keys
    ]
    shards_df = F.broadcast(
        parents.sparkSession.createDataFrame(shards_per_key, key_counts.schema).toDF(
            key, "_shards"
        )
    )
    shard_count = F.coalesce("_shards", F.lit(1))
    replicated_parents = parents.join(shards_df, key, "left").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), shard_count - 1))
    )
    salted_children = children.join(shards_df, key, "left").withColumn(
        "shard", F.floor(F.rand() * shard_count)
    )
    # Checkpoint the non-deterministic salt; otherwise a task retry could drop or duplicate rows.
    salted_children = checkpoint(
        salted_children.drop("_shards").withColumn("_is_child", F.lit(True))
    )
    joined = replicated_parents.join(salted_children, [key, "shard"], "left")
    # Hot keys always have children, so drop the unmatched parent replicas produced by empty shards.
    return joined.filter(F.col("_is_child") | F.isnull("_shards")).drop(
        "_shards", "_is_child"
    )


def lookup_by_name(
    df: DataFrame,
    name_col: ColumnOrName,
    dim_df: DataFrame,
    dim_name_col: str,
    key: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add the smallest dimension ``key`` matching the name and that member's ``carry`` columns, or nulls if unmatched.

    Matching ignores case and surrounding spaces, and null names are looked up as ``Unknown``. The dimension is
    deduplicated by name first to prevent join fan-out.
    """
    lookup_df = dim_df.groupBy(to_lookup_key(dim_name_col).alias("_name")).agg(
        F.min(key).alias(key),
        *(F.min_by(column, key).alias(column) for column in carry),
    )
    return skew_safe_join(
        df.withColumn("_name", to_lookup_key(or_unknown(name_col))),
        lookup_df,
        ["_name"],
    ).drop("_name")


def lookup_in_hierarchy(
    df: DataFrame,
    name_col: ColumnOrName,
    parent_dim: DataFrame,
    dim_name_col: str,
    key: str,
) -> DataFrame:
    """Validate the parent ``key`` from a child lookup against a lookup by parent name, nulling it on mismatch."""
    renamed = df.withColumnRenamed(key, "_claimed")
    joined = lookup_by_name(renamed, name_col, parent_dim, dim_name_col, key)
    return joined.withColumn(
        key, F.when(F.col(key) == F.col("_claimed"), F.col(key))
    ).drop("_claimed")


def lookup_by_flags(
    df: DataFrame, dim_df: DataFrame, flags: Sequence[str], key: str
) -> DataFrame:
    """Replace the flag columns with the smallest dimension ``key`` matching all of them, treating nulls as false."""
    lookup_df = (
        transform_columns(dim_df, flags, is_set)
        .groupBy(*flags)
        .agg(F.min(key).alias(key))
    )
    # The lookup has at most one row per flag combination, so it is safe to broadcast when there are few flags.
    lookup_df = (
        F.broadcast(lookup_df) if len(flags) <= _MAX_BROADCAST_FLAGS else lookup_df
    )
    return (
        transform_columns(df, flags, is_set)
        .join(lookup_df, list(flags), "left")
        .drop(*flags)
    )
