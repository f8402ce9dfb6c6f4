"""Gold fact tables: listings by unit type, the listing-to-nearby-place bridge, and historical offers."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propstar import schemas
from propstar.defaults import MISSING_KEY
from propstar.functions.dates import (
    age_in_days,
    date_key,
    resolve_relative_time,
    start_of_day,
    to_utc_date,
)
from propstar.functions.labels import (
    accessibility_score,
    asking_price,
    normalize_config_type,
    normalize_property_type,
)
from propstar.functions.numbers import scrubbed_number
from propstar.functions.text import null_if_empty, strip
from propstar.operators.columns import transform_columns, conform, fill_constants
from propstar.operators.joins import (
    salted_left_join,
    lookup_by_flags,
    lookup_by_name,
    lookup_in_hierarchy,
)
from propstar.operators.ordering import cluster_by_range
from propstar.operators.rows import drop_null_rows, with_fingerprint
from propstar.plans.dimensions import (
    AMENITIES,
    BUILDER,
    CONFIGURATION,
    LOCALITY,
    PROPERTY_TYPE,
    STATUS,
)
from propstar.plans.silver import Silver
from propstar.runtime import materialize

LISTING_FACT = "fact_property_listings"
PLACE_FACT = "fact_property_nearby_places"
HISTORY_FACT = "fact_property_history"

LOOKUP_DIMENSIONS = (LOCALITY, PROPERTY_TYPE, STATUS, BUILDER, CONFIGURATION, AMENITIES)

# Defaults for missing listing values, and the mapping from silver to fact column names.
_COLUMN_DEFAULTS = {
    "currency": "INR",
    "is_active_property": True,
    "is_most_contacted": False,
}
_COLUMN_RENAMES = {
    "id": "property_id",
    "url": "listing_url",
    "name": "property_name",
    "avg_price_per_sqft": "price_per_sqft",
}


def with_fact_row_count(properties: DataFrame, configurations: DataFrame) -> DataFrame:
    """Add ``fact_rows``, each listing's row count in the listing fact table, without building that table."""
    offer_counts = configurations.groupBy("id").agg(F.count("*").alias("fact_rows"))
    return properties.join(offer_counts, "id", "left").fillna(1, "fact_rows")


def _with_dimension_keys(
    silver: Silver, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    # Localities and builders are skewed and may be too large to broadcast, so select only ids and names before joining.
    lookup_df = silver.properties.select("id", "locality", "seller_name")
    lookup_df = lookup_by_name(
        lookup_df, "locality", dimensions[LOCALITY.name], "locality_name", LOCALITY.key
    )
    lookup_df = lookup_by_name(
        lookup_df, "seller_name", dimensions[BUILDER.name], "builder_name", BUILDER.key
    )

    listings = silver.properties
    for attributes_df in (
        lookup_df.drop("locality", "seller_name"),
        silver.status,
        silver.amenities,
    ):
        listings = listings.join(attributes_df, "id", "left")
    listings = lookup_by_flags(
        listings, dimensions[STATUS.name], schemas.STATUS_FLAGS, STATUS.key
    )
    listings = lookup_by_flags(
        listings, dimensions[AMENITIES.name], schemas.AMENITY_FLAGS, AMENITIES.key
    )

    units = salted_left_join(
        listings,
        silver.configurations.select("id", "config_type", "config_category"),
        "id",
    )
    type_dim = dimensions[PROPERTY_TYPE.name]
    config_dim = dimensions[CONFIGURATION.name]
    units = lookup_by_name(
        units,
        normalize_property_type("config_category"),
        type_dim,
        "property_type",
        PROPERTY_TYPE.key,
    )
    return lookup_by_name(
        units,
        normalize_config_type("config_type"),
        config_dim,
        "config_type",
        CONFIGURATION.key,
    )


def listing_facts(
    silver: Silver,
    dimensions: Mapping[str, DataFrame],
    as_of: date,
    key_offset: int = 0,
) -> DataFrame:
    """Build one fact row per listing and unit type, clustered by date and locality.

    A listing without unit types gets one row, and listing-level measures repeat on each row. The surrogate key
    ``listing_key`` is unique and greater than ``key_offset``. It is not consecutive, which avoids a second pass over
    the largest gold table.
    """
    fill_values = _COLUMN_DEFAULTS | {
        dimension.key: MISSING_KEY for dimension in LOOKUP_DIMENSIONS
    }
    posted_key = date_key(to_utc_date("posted_date"))
    derived_columns = {
        "date_key": F.coalesce(posted_key, date_key(F.lit(as_of))),
        "posted_date_key": posted_key,
        "possession_date_key": date_key("possession_date"),
        "days_on_market": age_in_days("posted_date", as_of),
        "avg_price": asking_price(),
    }
    df = fill_constants(
        _with_dimension_keys(silver, dimensions), fill_values
    ).withColumns(derived_columns)
    df, fact_columns = (
        df.withColumnsRenamed(_COLUMN_RENAMES),
        schemas.parsed(schemas.FACT_LISTINGS).names,
    )
    # Materialize so that the extra pass to compute range boundaries does not rerun the joins.
    df = materialize(
        df.select("shard", *(name for name in df.columns if name in fact_columns)),
        "facts",
    )
    # The columns after date and locality let range partitioning split a skewed date or locality.
    df = cluster_by_range(
        df,
        [
            "date_key",
            LOCALITY.key,
            "property_id",
            "shard",
            PROPERTY_TYPE.key,
            CONFIGURATION.key,
        ],
    )
    keyed_df = df.withColumn(
        "listing_key", F.monotonically_increasing_id() + (key_offset + 1)
    )
    audit_timestamps = dict.fromkeys(
        ("created_timestamp", "updated_timestamp"), start_of_day(as_of)
    )
    return conform(keyed_df, schemas.FACT_LISTINGS, audit_timestamps)


def place_facts(nearby_places: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Return the nearby places that have a non-null distance, with their accessibility scores."""
    score = accessibility_score("place_type", "distance_km", ignore_case)
    scored_df = drop_null_rows(nearby_places, "distance_km").withColumn(
        "accessibility_score", score
    )
    return conform(
        scored_df.withColumnRenamed("id", "property_id"), schemas.FACT_NEARBY_PLACES
    )


def history_facts(
    export_df: DataFrame, localities: DataFrame, builders: DataFrame, anchor: datetime
) -> DataFrame:
    """Build one fact row per distinct offer with a property id, clustered by date, locality and property.

    Relative posting times are resolved against ``anchor``, which is also the default for a missing posting time.
    Locality and builder keys are looked up by name; the dimensions are not modified.
    """
    measures = ("price", "size", "price_per_unit_area")
    posted_date = F.coalesce(
        resolve_relative_time("posted_on", anchor).cast("date"), F.lit(anchor.date())
    )
    offers = transform_columns(
        with_fingerprint(export_df.filter("property_id != ''")),
        measures,
        scrubbed_number,
    ).select(
        "fingerprint",
        "property_id",
        date_key(posted_date).alias("date_key"),
        "locality_name",
        "builder_name",
        *measures
    )
    locality = null_if_empty(strip("locality_name"))
    builder = null_if_empty("builder_name")
    keyed_df = lookup_by_name(
        offers.distinct(), locality, localities, "locality_name", LOCALITY.key
    )
    keyed_df = lookup_by_name(keyed_df, builder, builders, "builder_name", BUILDER.key)
    fact_df = conform(
        keyed_df.fillna(MISSING_KEY, [LOCALITY.key, BUILDER.key]), schemas.FACT_HISTORY
    )
    return cluster_by_range(
        materialize(fact_df, "facts"),
        ["date_key", LOCALITY.key, "property_id", *measures],
    )


def resolve_keys(
    properties: DataFrame, localities: DataFrame, cities: DataFrame, builders: DataFrame
) -> DataFrame:
    """Add locality, city and builder keys from existing dimensions, where one name may map to multiple keys.

    ``locality_found`` and ``builder_found`` distinguish an unmatched row from a member whose key is ``MISSING_KEY``.
    """
    keyed_df = lookup_by_name(
        properties,
        "locality",
        localities,
        "locality_name",
        "locality_key",
        carry=["city_key"],
    )
    keyed_df = lookup_in_hierarchy(keyed_df, "city", cities, "city_name", "city_key")
    keyed_df = lookup_by_name(
        keyed_df, "seller_name", builders, "builder_name", "builder_key"
    )
    match_flags = {
        "locality_found": F.isnotnull("locality_key"),
        "builder_found": F.isnotnull("builder_key"),
    }
    return keyed_df.withColumns(match_flags).fillna(
        MISSING_KEY, ["locality_key", "builder_key"]
    )
