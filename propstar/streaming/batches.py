"""Shared streaming helpers for starting queries and incrementally updating aggregates."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from propstar.operators.columns import transform_columns
from propstar.operators.joins import skew_safe_join, filter_to_incoming_range
from propstar.operators.ordering import cluster_by_range
from propstar.operators.rows import union_all
from propstar.runtime import checkpoint
from propstar.sources.files import find_files
from propstar.sources.loads import CompactedLog, VersionedTable

_BATCH_OUTPUT_GLOB = "{load,version,*/load}=[0-9]*"


def start_foreach_batch(
    stream: DataFrame,
    root: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    The query triggers every ``trigger_interval``. Without one, it processes all available data and stops.

    After a restart Spark replays the last batch with the same batch ID. Handlers key their writes by that ID, which
    makes them idempotent. Without its checkpoint a stream would restart at batch 0 and mistake new batches for
    replays, so existing output without a checkpoint raises an error.
    """
    spark = stream.sparkSession
    if find_files(spark, f"{root}/*/{_BATCH_OUTPUT_GLOB}") and not find_files(
        spark, f"{root}/checkpoint/offsets/*"
    ):
        raise RuntimeError(
            f"{root} holds tables but no stream checkpoint. Restore it, or use a new folder."
        )
    writer = stream.writeStream.foreachBatch(process_batch).outputMode("update")
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{root}/checkpoint").start()


def update_totals(
    totals: VersionedTable,
    group_keys: Sequence[str],
    added: DataFrame,
    retracted: DataFrame,
    batch_id: int,
) -> None:
    """Add the per-group sums in ``added`` to the totals and subtract those in ``retracted``.

    A group is dropped when its first measure reaches zero.
    """
    measures = [name for name in added.columns if name not in group_keys]
    dfs = (
        df
        for df in (
            added,
            transform_columns(retracted, measures, F.negative),
            totals.read(),
        )
        if df is not None
    )
    updated = (
        union_all(dfs)
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    totals.write(updated.filter(F.col(measures[0]) > 0), batch_id)


class RunningTotals:
    """Maintains totals under ``root`` over entities whose state can be updated by arbitrarily late records.

    Spark can't chain two aggregations without a watermark, which would drop late records. Instead, each batch is
    logged, and only the affected entities have their old contribution retracted and their new one added. Each batch
    scans the stored states between its minimum and maximum value of the first entity key, which should therefore be a
    date or timestamp.

    Args:
        entity_keys: Non-null columns that identify an entity.
        group_keys: Columns to group the totals by.
        reduce_fn: Reduces records to entity states. It must also accept its own output as input.
        aggregate_fn: Aggregates states into sums by ``group_keys``. The first sum must be a row count, and a group is
            dropped when it reaches zero.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        entity_keys: Sequence[str],
        group_keys: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ):
        self._entity = entity_keys
        self._groups = group_keys
        self._reduce = reduce_fn
        self._tally = aggregate_fn
        self._states = CompactedLog(
            spark,
            f"{root}/states",
            lambda states: cluster_by_range(states, entity_keys),
        )
        self.table = VersionedTable(spark, f"{root}/totals")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the totals."""
        if self.table.has(batch_id):
            return
        self._states.append(self._reduce(batch), batch_id)
        states = self._states.read()
        batch_keys = states.filter(F.col("load") == batch_id).select(*self._entity)
        states_in_range = filter_to_incoming_range(states, batch_keys, self._entity[0])
        affected_states = checkpoint(
            skew_safe_join(
                states_in_range, batch_keys.distinct(), self._entity, "left_semi"
            )
        )

        added = self._tally(self._reduce(affected_states))
        retracted = self._tally(
            self._reduce(affected_states.filter(F.col("load") < batch_id))
        )
        update_totals(self.table, self._groups, added, retracted, batch_id)
