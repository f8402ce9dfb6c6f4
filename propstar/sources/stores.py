"""Storage backends for named tables. Writing a table overwrites it."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from propstar.runtime import run_concurrently, scratch_path


class Store(Protocol):
    """The storage interface for a layer's tables."""

    spark: SparkSession

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite the table."""

    def read(self, name: str) -> DataFrame:
        """Read the table from storage."""


@dataclass(frozen=True)
class FolderStore:
    """Stores each table in its own folder, ``<root>/<name>.<format>``. Input tables use the same layout."""

    spark: SparkSession
    root: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write(self, name: str, df: DataFrame) -> None:
        df.write.save(
            f"{self.root}/{name}.{self.format}",
            self.format,
            "overwrite",
            **self.options,
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(
            f"{self.root}/{name}.{self.format}", self.format, schema, **self.options
        )


@dataclass(frozen=True)
class CatalogStore:
    """Stores tables in an existing namespace of the session's catalog.

    Later sessions can overwrite them only if the catalog is persistent; Spark's default catalog is in-memory.
    """

    spark: SparkSession
    namespace: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write(self, name: str, df: DataFrame) -> None:
        df.write.saveAsTable(
            f"{self.namespace}.{name}", self.format, "overwrite", **self.options
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.table(f"{self.namespace}.{name}")


@dataclass(frozen=True)
class ConnectorStore:
    """Stores tables through a connector that takes the table name as an option, as JDBC and warehouse connectors do.

    The caller supplies the connection URL and credentials in ``options``, which is excluded from the ``repr``.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_option: str = "dbtable"
    table_prefix: str = ""

    def write(self, name: str, df: DataFrame) -> None:
        df.write.format(self.format).options(**self._options_for(name)).mode(
            "overwrite"
        ).save()

    def read(self, name: str) -> DataFrame:
        return (
            self.spark.read.format(self.format)
            .options(**self._options_for(name))
            .load()
        )

    def _options_for(self, name: str) -> dict[str, str]:
        return {**self.options, self.table_option: f"{self.table_prefix}{name}"}


def get_or_create_folder_store(spark: SparkSession, root: str | None) -> FolderStore:
    """Return the store at ``root``, or a new store in the shared scratch directory if no root is given."""
    return FolderStore(spark, root or scratch_path(spark, "output"))


def save(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Overwrite one table and read it back from the store."""
    store.write(name, df)
    # Parquet preserves the written schema, and passing it to the reader avoids a schema inference job.
    preserves_schema = isinstance(store, FolderStore) and store.format == "parquet"
    return store.read(name, df.schema) if preserves_schema else store.read(name)


def save_tables(store: Store, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Overwrite several tables concurrently and read them back from the store."""
    return run_concurrently(
        store.spark,
        {name: partial(save, store, name, df) for name, df in tables.items()},
    )
