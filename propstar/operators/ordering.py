"""Exact order-dependent operators that avoid sorting an entire group in one task.

A window function sends each group to a single task. These operators range-partition the rows instead, so a large group
spans many partitions. They compute within each partition and exchange only per-partition summary rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propstar.defaults import MISSING_KEY
from propstar.functions import ColumnOrName
from propstar.operators.joins import skew_safe_join
from propstar.runtime import checkpoint


def cluster_by_range(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort the rows. Once written, Parquet statistics let scans skip most files."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def _with_range_partition_ids(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``_slice``, the range partition id, and ``_row``, a row id that is consecutive within each partition.

    Range boundaries are resampled on each evaluation, so the result is checkpointed to keep them stable.
    """
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return checkpoint(cluster_by_range(df, order_by).withColumns(id_columns))


def _global_row_index(df: DataFrame) -> Column:
    """Return the zero-based global row index, computed from ``_slice`` and ``_row``."""
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions <= 1:
        return F.col("_row")
    offsets, rows_before = [0] * num_partitions, 0
    for partition_id, first_row, size in sorted(
        df.groupBy("_slice").agg(F.min("_row"), F.count("*")).collect()
    ):
        offsets[partition_id] = rows_before - first_row
        rows_before += size
    return F.expr(
        f"_row + array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    after: int = 0,
    is_small: bool = False,
) -> DataFrame:
    """Assign consecutive keys from ``after + 1`` in the given order, nulls last, skipping ``MISSING_KEY``.

    Set ``is_small`` for inputs that stay small at any data volume, to number them in a single task.
    """
    order = [F.asc_nulls_last(name) for name in order_by]
    rows = df if is_small else _with_range_partition_ids(df, order)
    key_value = (
        F.row_number().over(Window.orderBy(*order)).cast("bigint")
        if is_small
        else _global_row_index(rows) + 1
    ) + after
    if after < MISSING_KEY:
        key_value += (key_value >= MISSING_KEY).cast("bigint")
    return rows.select(key_value.alias(key), *df.columns)


def group_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return each group's non-null ``count`` and named quantiles. Quantile f is the value at rank ceil(f * count)."""
    value_counts = (
        df.filter(F.isnotnull(value))
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_weight"))
    )
    value_counts = _with_range_partition_ids(value_counts, [*keys, value]).drop("_row")

    window = Window.partitionBy(*keys)
    partitions = value_counts.groupBy(*keys, "_slice").agg(
        F.sum("_weight").alias("_size")
    )
    partitions = partitions.withColumns(
        {
            "_before": F.sum("_size").over(window.orderBy("_slice")) - F.col("_size"),
            "count": F.sum("_size").over(window),
        }
    )
    ranks = {
        name: F.ceil(F.col("count") * fraction) - F.col("_before")
        for name, fraction in fractions.items()
    }
    quantile_partitions = partitions.filter(
        F.exists(F.array(*ranks.values()), lambda rank: rank.between(1, F.col("_size")))
    )

    running_count = F.sum("_weight").over(
        Window.partitionBy(*keys, "_slice").orderBy(value)
    )
    candidates = skew_safe_join(
        value_counts, quantile_partitions, [*keys, "_slice"], "inner"
    ).withColumn("_reached", running_count)

    def value_at_rank(rank: Column) -> Column:
        return F.max(
            F.when(
                rank.between(F.expr("_reached - _weight + 1"), F.col("_reached")),
                F.col(value),
            )
        )

    return candidates.groupBy(*keys, "count").agg(
        *(value_at_rank(rank).alias(name) for name, rank in ranks.items())
    )


def group_median(
    df: DataFrame, keys: Sequence[str], value: str, name: str = "median"
) -> DataFrame:
    """Return the ``count`` and exact lower median of each group's non-null values."""
    return group_quantiles(df, keys, value, {name: 0.5})


def rank_within(df: DataFrame, keys: Sequence[str], score: str, name: str) -> DataFrame:
    """Add each row's rank within its group: 1 plus the number of rows with a higher score.

    The window covers only a group's distinct scores. Counts that sum to s have at most about sqrt(2s) distinct values.
    """
    score_counts = df.groupBy(*keys, score).count()
    higher_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(F.desc(score))
    ) - F.col("count")
    return skew_safe_join(
        df,
        score_counts.select(*keys, score, (higher_count + 1).cast("int").alias(name)),
        [*keys, score],
    )


def value_versions(
    df: DataFrame, key: str, value: str, time: str, tie_breaker: str
) -> DataFrame:
    """Build SCD Type 2 history: one row per run of equal values in a key's time-ordered records.

    The input columns must be non-null. Returns the key, ``version`` (starting at 1), the value, ``valid_from``,
    ``valid_to``, ``records`` and ``previous_value``.
    """
    records = _with_range_partition_ids(
        df.select(key, value, time, tie_breaker), [key, time, tie_breaker]
    )

    partition_window = Window.partitionBy(key, "_slice")
    row_window = partition_window.orderBy("_row")
    runs = (
        records.withColumns(
            {
                "_previous": F.lag(value).over(row_window),
                "_end": F.max("_row").over(partition_window) + 1,
            }
        )
        .filter(~F.col(value).eqNullSafe(F.col("_previous")))
        .withColumns(
            {
                "_run": F.row_number().over(row_window),
                "records": F.coalesce(F.lead("_row").over(row_window), "_end")
                - F.col("_row"),
            }
        )
    )

    # A partition's first run continues the previous partition's last run if their values are equal.
    key_window = Window.partitionBy(key).orderBy("_slice")
    partitions = runs.groupBy(key, "_slice").agg(
        F.count("*").alias("_runs"),
        F.min_by(value, "_run").alias("_first"),
        F.max_by(value, "_run").alias("_last"),
    )
    is_continuation = (
        F.lag("_last").over(key_window).eqNullSafe(F.col("_first")).cast("int")
    )
    offsets = partitions.withColumn(
        "_started", F.col("_runs") - is_continuation
    ).select(
        key,
        "_slice",
        (F.sum("_started").over(key_window) - F.col("_runs")).alias("_offset"),
    )

    # Replicate each run to set the previous version's valid_to and the next version's previous_value.
    step = F.col("_step")
    exploded_runs = runs.join(offsets, [key, "_slice"]).withColumn(
        "_step", F.explode(F.lit([-1, 0, 1]))
    )
    versions = exploded_runs.groupBy(
        key, (F.col("_offset") + F.col("_run") + step).cast("int").alias("version")
    ).agg(
        F.max(F.when(step == 0, F.col(value))).alias(value),
        F.min(F.when(step == 0, F.col(time))).alias("valid_from"),
        F.min(F.when(step == -1, F.col(time))).alias("valid_to"),
        F.sum(F.when(step == 0, F.col("records"))).alias("records"),
        F.max(F.when(step == 1, F.col(value))).alias("previous_value"),
    )
    return versions.filter(F.isnotnull("records"))
