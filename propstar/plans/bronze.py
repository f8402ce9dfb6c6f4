"""The bronze layer: flat listings split into a parent table and four child tables, with every record kept."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from propstar.functions.numbers import parse_count
from propstar.functions.text import null_if_empty
from propstar.runtime import materialize
from propstar.sources.stores import Store, save_tables

logger = logging.getLogger(__name__)

# The scraped bathroom counts are unreliable, so override them with 2 for every listing.
PARENT_CONSTANTS = {"bathrooms": 2}

_NESTED_COLUMNS = ("configurations", "tags", "amenities", "nearby_places")
_ROOM_COUNTS = ("bedrooms", "bathrooms")


class Bronze(NamedTuple):
    """The five bronze tables, which share the join key ``id``."""

    properties: DataFrame
    configurations: DataFrame
    tags: DataFrame
    amenities: DataFrame
    places: DataFrame

    @classmethod
    def read(cls, store: Store) -> "Bronze":
        """Read the bronze tables from a store."""
        return cls(*(store.read(f"bronze_{name}") for name in cls._fields))

    def named(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by their table name in the store."""
        return {f"bronze_{name}": table for name, table in self._asdict().items()}


def split_listings(
    listings: DataFrame,
    constants: Mapping[str, object] = PARENT_CONSTANTS,
    keep: Sequence[str] = (),
) -> Bronze:
    """Split flat listings into the bronze tables.

    ``constants`` overrides parent columns. ``keep`` lists extra columns to include in the child tables.
    """

    def build_child_table(generator: Column, *aliases: str) -> DataFrame:
        return listings.select(*keep, "id", generator.alias(*aliases))

    return Bronze(
        properties=listings.drop(*_NESTED_COLUMNS).withColumns(
            {name: F.lit(value) for name, value in constants.items()}
        ),
        configurations=build_child_table(
            F.explode("configurations"), "config_type", "price_range"
        ).filter(F.isnotnull("price_range")),
        tags=build_child_table(F.explode("tags.all"), "tag"),
        amenities=build_child_table(
            F.explode("amenities.society_amenities"), "amenity"
        ),
        places=build_child_table(
            F.inline("nearby_places"),
            "place_type",
            "place_name",
            "distance_km",
            "travel_time_min",
        ),
    )


def load_bronze(
    listings: DataFrame,
    store: Store,
    constants: Mapping[str, object] = PARENT_CONSTANTS,
) -> Bronze:
    """Overwrite the five bronze tables and log their row counts.

    The landed JSON is parsed once and materialized in columnar form, so each table scans only the columns it needs.
    """
    tables = split_listings(materialize(listings, "flat-listings"), constants).named()
    observations = {name: Observation() for name in tables}
    observed = {
        name: df.observe(observations[name], F.count("*").alias("rows"))
        for name, df in tables.items()
    }
    tables = save_tables(store, observed)
    logger.info(
        "Bronze rows: %s",
        {
            name: observation.get.get("rows", 0)
            for name, observation in observations.items()
        },
    )
    return Bronze(*tables.values())


def split_by_room_counts(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into valid rows (room counts null or numeric) and invalid rows with their ``bad_fields``.

    Both outputs add integer ``bedrooms`` and ``bathrooms`` and keep the original text in ``property_information``.
    """
    parsed = documents.withColumns(
        {room: parse_count(f"property_information.{room}") for room in _ROOM_COUNTS}
    )
    failures = (
        F.when(F.isnotnull(f"property_information.{room}") & F.isnull(room), room)
        for room in _ROOM_COUNTS
    )
    validated = parsed.withColumn(
        "bad_fields", null_if_empty(F.concat_ws(",", *failures))
    )
    return validated.filter("bad_fields IS NULL").drop("bad_fields"), validated.filter(
        "bad_fields IS NOT NULL"
    )
