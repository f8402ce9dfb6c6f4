"""Track the latest record per key in Spark's state store and emit the changes from each micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_record_changes(
    records: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return a change stream of the latest record per key.

    When a batch contains a newer record for a key, it is emitted with ``is_new`` true, and the record it replaces, if
    any, with ``is_new`` false.

    ``order_by`` must name non-null bigint columns. State is looked up only for keys in the batch, so the cost of a
    batch doesn't depend on the total number of keys. Records are never dropped for arriving late.
    """
    order_by = list(order_by)

    # Nested functions are serialized by value, so executors don't need this package installed.
    def deduplicate_batches(pdfs):
        """Keep the latest record per key in each pandas batch to reduce skew from hot keys before the shuffle."""
        return (
            pdf.sort_values(order_by).drop_duplicates(key, keep="last") for pdf in pdfs
        )

    def update_state(_, pdfs, state):
        import pandas as pd

        latest = max(
            row
            for pdf in pdfs
            for row in zip(*(pdf[name].tolist() for name in (*order_by, "record")))
        )
        previous = [tuple(state.get)] if state.exists else []
        if all(latest > row for row in previous):
            state.update(latest)
            yield pd.DataFrame(
                [(row[-1], row is latest) for row in (latest, *previous)],
                columns=["record", "is_new"],
            )

    serialized = records.select(
        key, *order_by, F.to_json(F.struct("*")).alias("record")
    )
    grouped = serialized.mapInPandas(deduplicate_batches, serialized.schema).groupBy(
        key
    )
    changes = grouped.applyInPandasWithState(
        update_state,
        "record STRING, is_new BOOLEAN",
        serialized.drop(key).schema,
        "update",
        "NoTimeout",
    )
    return changes.withColumn("record", F.from_json("record", records.schema)).select(
        "record.*", "is_new"
    )
