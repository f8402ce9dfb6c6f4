"""Load the gold star schema by full rebuild or incremental refresh. Both modes share the same load functions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propstar.defaults import AS_OF
from propstar.operators.joins import skew_safe_join, null_safe_anti_join
from propstar.plans import dimensions as dims
from propstar.plans.facts import LISTING_FACT, PLACE_FACT, listing_facts, place_facts
from propstar.plans.silver import Silver
from propstar.runtime import run_concurrently
from propstar.sources.loads import AppendTable, VersionedFolder
from propstar.sources.stores import FolderStore, Store, save

GOLD_TABLES = (*(dimension.name for dimension in dims.ALL), LISTING_FACT, PLACE_FACT)


class StarLoad(Protocol):
    """Interface for reading existing rows and writing new rows during one star schema load."""

    spark: SparkSession

    def stored(self, name: str) -> DataFrame | None:
        """Return the table's existing rows that this load retains, if any."""

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Write this load's rows and return the full table."""


class FullRebuild:
    """A load that overwrites the tables in a store."""

    def __init__(self, store: Store):
        self.spark, self._store = store.spark, store

    def stored(self, name: str) -> None:
        return None

    def add(self, name: str, df: DataFrame) -> DataFrame:
        return save(self._store, name, df)


class IncrementalRefresh:
    """A load that appends to the star schema under ``root``. Every row is tagged with its ``load`` number.

    An interrupted load needs no cleanup: the next one appends any rows that are still missing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._tables = {
            name: AppendTable(spark, f"{root}/{name}") for name in GOLD_TABLES
        }
        self.number = max(table.next_load() for table in self._tables.values())

    def stored(self, name: str) -> DataFrame | None:
        return self._tables[name].read()

    def add(self, name: str, df: DataFrame) -> DataFrame:
        table = self._tables[name]
        if table.has(self.number):
            raise RuntimeError(
                f"Load {self.number} has already added to {name}; start a new Refresh."
            )
        table.append(df, self.number)
        return table.read()


@contextmanager
def loading(
    spark: SparkSession, root: str, incremental: bool = False
) -> Iterator[StarLoad]:
    """Yield the next load of the star schema under ``root``.

    A full rebuild assigns new surrogate keys, so old facts would reference the wrong dimension members. It therefore
    writes a new version of the tables, which is committed only when the ``with`` block completes.
    """
    if incremental:
        yield IncrementalRefresh(spark, root)
    else:
        with VersionedFolder(spark, root).next_version() as version_dir:
            yield FullRebuild(FolderStore(spark, version_dir))


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame | None]:
    """Read the ten tables of the last committed rebuild under ``root``, falling back to the incremental tables."""
    version_dir = VersionedFolder(spark, root).current()
    read_table = (
        FolderStore(spark, version_dir).read
        if version_dir
        else IncrementalRefresh(spark, root).stored
    )
    return {name: read_table(name) for name in GOLD_TABLES}


def load_dimension(
    load: StarLoad, dimension: dims.Dimension, members: DataFrame
) -> DataFrame:
    """Insert new members into the dimension and return the full table."""
    return load.add(
        dimension.name, dimension.missing_rows(members, load.stored(dimension.name))
    )


def load_locations(
    load: StarLoad, properties: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Load the city dimension and then the locality dimension, which references the stored city keys."""
    cities = load_dimension(load, dims.CITY, dims.city_members(properties))
    return cities, load_dimension(
        load, dims.LOCALITY, dims.locality_members(properties, cities)
    )


def load_dimensions(
    load: StarLoad, silver: Silver, calendar: dims.Calendar = dims.Calendar()
) -> dict[str, DataFrame]:
    """Load all eight dimensions and return them by name."""
    independent_dims = (
        (dims.DATE, dims.calendar_members(load.spark, calendar)),
        (dims.PROPERTY_TYPE, dims.property_type_members(load.spark)),
        (dims.CONFIGURATION, dims.configuration_members(silver.configurations)),
        (dims.STATUS, dims.status_members(silver.status)),
        (dims.BUILDER, dims.builder_members(silver.properties)),
        (dims.AMENITIES, dims.amenity_members(silver.amenities)),
    )
    tasks = {"locations": partial(load_locations, load, silver.properties)}
    tasks |= {
        dimension.name: partial(load_dimension, load, dimension, members)
        for dimension, members in independent_dims
    }
    dimensions = run_concurrently(load.spark, tasks)
    dimensions[dims.CITY.name], dimensions[dims.LOCALITY.name] = dimensions.pop(
        "locations"
    )
    return dimensions


def load_listing_facts(
    load: StarLoad,
    silver: Silver,
    dimensions: Mapping[str, DataFrame],
    as_of: date = AS_OF,
) -> DataFrame:
    """Insert fact rows for listings that have none yet, and return the full fact table."""
    existing_df = load.stored(LISTING_FACT)
    if existing_df is not None:
        loaded_ids = existing_df.select(F.col("property_id").alias("id")).distinct()
        silver = silver._replace(
            properties=silver.properties.join(loaded_ids, "id", "left_anti")
        )
    return load.add(
        LISTING_FACT,
        listing_facts(
            silver, dimensions, as_of, dims.max_key(existing_df, "listing_key")
        ),
    )


def load_place_facts(
    load: StarLoad, nearby_places: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Insert nearby places for listings that have none yet, and return the full bridge table."""
    new_df, existing_df = place_facts(nearby_places, ignore_case), load.stored(
        PLACE_FACT
    )
    if existing_df is not None:
        # A place with a null property_id can only be matched on its own attributes.
        fallback_key = F.when(
            F.isnull("property_id"), F.struct("place_type", "place_name", "distance_km")
        )
        new_df, existing_df = (
            df.withColumn("_place", fallback_key) for df in (new_df, existing_df)
        )
        new_df = null_safe_anti_join(
            new_df, existing_df, ["property_id", "_place"]
        ).drop("_place")
    return load.add(PLACE_FACT, new_df)


def load_star(
    load: StarLoad,
    silver: Silver,
    as_of: date = AS_OF,
    ignore_place_case: bool = False,
    calendar: dims.Calendar = dims.Calendar(),
) -> dict[str, DataFrame]:
    """Load the eight dimensions, then the two fact tables, and return all ten tables by name."""
    dimensions = load_dimensions(load, silver, calendar)
    fact_tasks = {
        LISTING_FACT: partial(load_listing_facts, load, silver, dimensions, as_of),
        PLACE_FACT: partial(
            load_place_facts, load, silver.nearby_places, ignore_place_case
        ),
    }
    return dimensions | run_concurrently(load.spark, fact_tasks)


def listing_lineage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each listing's row counts in both fact tables and the incremental loads that added it and its builder."""
    grouped_listings = tables[LISTING_FACT].groupBy("property_id", dims.BUILDER.key)
    listing_stats = grouped_listings.agg(
        F.min("load").alias("first_load"), F.count("*").alias("fact_rows")
    )
    builder_loads = tables[dims.BUILDER.name].select(
        dims.BUILDER.key, F.col("load").alias("builder_load")
    )
    place_counts = (
        tables[PLACE_FACT].groupBy("property_id").agg(F.count("*").alias("place_rows"))
    )
    lineage = (
        skew_safe_join(listing_stats, builder_loads, [dims.BUILDER.key])
        .join(place_counts, "property_id", "left")
        .fillna(0, "place_rows")
    )
    return lineage.select(
        "property_id",
        "first_load",
        "fact_rows",
        "place_rows",
        "builder_load",
        dims.BUILDER.key,
    )
