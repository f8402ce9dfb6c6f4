"""Publish the silver tables to a warehouse and apply deletes to stored tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propstar.operators.quality import row_counts
from propstar.operators.rows import delete_where
from propstar.plans.silver import Silver
from propstar.runtime import run_concurrently
from propstar.sources.loads import VersionedTable
from propstar.sources.stores import Store, save_tables

# Maps each silver table to its warehouse table name.
PUBLISHED_NAMES = {
    "properties": "properties",
    "configurations": "property_configurations",
    "status": "property_status",
    "amenities": "property_amenities",
    "nearby_places": "property_nearby_places",
}


class ReconciliationError(RuntimeError):
    """Raised when a published table's row count or columns don't match the source."""


def _shapes(tables: dict[str, DataFrame]) -> dict[str, tuple[int, list[str]]]:
    """Return each table's row count and column names, lowercased because many warehouses change identifier case."""
    counts = dict(row_counts(tables).collect())
    return {
        name: (counts[name], [column.lower() for column in table.columns])
        for name, table in tables.items()
    }


def publish(silver: Silver, target: Store) -> dict[str, DataFrame]:
    """Overwrite the five target tables, reconcile their row counts and columns, and return the stored tables.

    The writes are not atomic across tables. Any failure fails the job, and a rerun repairs the target.
    """
    source_tables = {
        PUBLISHED_NAMES[name]: table for name, table in silver._asdict().items()
    }
    save_tables(target, source_tables)
    published_tables = run_concurrently(
        target.spark, {name: partial(target.read, name) for name in source_tables}
    )
    expected = _shapes(source_tables)
    actual = _shapes(published_tables)
    mismatches = [
        f"{name}: sent {expected[name]}, found {actual[name]}"
        for name in source_tables
        if expected[name] != actual[name]
    ]
    if mismatches:
        raise ReconciliationError("; ".join(mismatches))
    return published_tables


def delete_city(properties: VersionedTable, city: str) -> None:
    """Delete listings that match ``city`` exactly. The current version stays readable until the next is complete."""
    listings = properties.read()
    in_city = F.col("city") == city
    if listings is not None and not listings.filter(in_city).isEmpty():
        properties.write(delete_where(listings, in_city))
