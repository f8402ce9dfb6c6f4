"""Constraints for the silver and gold layers, and audits that count their violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propstar.functions.dates import to_utc_date
from propstar.functions.text import to_lookup_key
from propstar.operators.joins import skew_safe_join, lookup_by_name
from propstar.operators.quality import Constraints, count_violations, rows_where
from propstar.operators.rows import all_not_null
from propstar.plans import dimensions as dims
from propstar.plans.facts import (
    LISTING_FACT,
    LOOKUP_DIMENSIONS,
    PLACE_FACT,
    place_facts,
    with_fact_row_count,
)
from propstar.plans.silver import Silver
from propstar.schemas import AMENITY_FLAGS

_LISTING_FOREIGN_KEY = {"id": "silver_properties"}
_BRIDGE_KEY = ("property_id", "place_type", "place_name")

# The non-nullable attributes of each dimension.
_REQUIRED_COLUMNS = {
    dims.DATE.name: (
        *("full_date", "year", "quarter", "month", "month_name", "week"),
        *("day_of_month", "day_of_week", "day_name", "is_weekend"),
    ),
    dims.CITY.name: ("city_name", "state_name"),
    dims.LOCALITY.name: ("locality_name", "city_key"),
    dims.PROPERTY_TYPE.name: ("property_type", "property_category"),
    dims.CONFIGURATION.name: ("config_type",),
    dims.STATUS.name: ("status_name",),
    dims.BUILDER.name: ("builder_name",),
    dims.AMENITIES.name: (),
}

SILVER_CONSTRAINTS = {
    "silver_properties": Constraints(
        primary_key=("id",), not_null=("bathrooms", "bedrooms")
    ),
    "silver_configurations": Constraints(foreign_keys=_LISTING_FOREIGN_KEY),
    "silver_status": Constraints(foreign_keys=_LISTING_FOREIGN_KEY),
    "silver_amenities": Constraints(
        foreign_keys=_LISTING_FOREIGN_KEY, not_null=AMENITY_FLAGS
    ),
    "silver_nearby_places": Constraints(foreign_keys=_LISTING_FOREIGN_KEY),
}


def star_constraints() -> dict[str, Constraints]:
    """Return the primary key, foreign key and not-null constraints of the ten gold tables."""
    fact_fks = {
        dimension.key: dimension.name for dimension in (dims.DATE, *LOOKUP_DIMENSIONS)
    }
    dim_fks = {dims.LOCALITY.name: {dims.CITY.key: dims.CITY.name}}
    return {
        dim.name: Constraints(
            (dim.key,), dim_fks.get(dim.name, {}), _REQUIRED_COLUMNS[dim.name]
        )
        for dim in dims.ALL
    } | {
        LISTING_FACT: Constraints(
            ("listing_key",), fact_fks, (*fact_fks, "property_id")
        ),
        PLACE_FACT: Constraints(
            _BRIDGE_KEY, {"property_id": LISTING_FACT}, _BRIDGE_KEY
        ),
    }


def audit_listing_facts(
    silver: Silver, localities: DataFrame, builders: DataFrame
) -> DataFrame:
    """Count listing fact rows that would fall outside the calendar or fail the locality or builder lookup."""
    listings = with_fact_row_count(
        silver.properties, silver.configurations
    ).withColumnRenamed("fact_rows", "count")
    listings = lookup_by_name(
        listings, "locality", localities, "locality_name", "locality_key"
    )
    listings = lookup_by_name(
        listings, "seller_name", builders, "builder_name", "builder_key"
    )
    checks = {
        "date_outside_calendar": rows_where(
            ~to_utc_date("posted_date").between(*dims.Calendar())
        ),
        "locality_miss": rows_where(F.isnull("locality_key")),
        "builder_miss": rows_where(F.isnull("builder_key")),
    }
    return count_violations(listings, checks)


def audit_place_facts(silver: Silver) -> DataFrame:
    """Count bridge rows with a null key column, a duplicate key, no parent listing, or a distance overflow."""
    key_counts = place_facts(silver.nearby_places).groupBy(*_BRIDGE_KEY)
    key_counts = key_counts.agg(
        F.count("*").alias("count"),
        F.count_if(F.isnull("distance_km")).alias("overflowing"),
    )
    listing_counts = key_counts.groupBy("property_id").agg(
        F.sum("count").alias("count"),
        F.sum("overflowing").alias("overflowing"),
        F.sum(rows_where(~all_not_null(*_BRIDGE_KEY))).alias("incomplete"),
        F.sum(rows_where(F.col("count") > 1)).alias("repeated"),
    )
    joined = listing_counts.join(
        silver.properties.select("id"), F.col("property_id") == F.col("id"), "left"
    )
    checks = {
        "bridge_null_key": F.col("incomplete"),
        "bridge_repeated_key": F.col("repeated"),
        "bridge_orphan": rows_where(F.isnotnull("property_id") & F.isnull("id")),
        "distance_overflow": F.col("overflowing"),
    }
    return count_violations(joined, checks)


def shadowed_members(dimension: DataFrame, key: str, name: str) -> DataFrame:
    """Find members that a name lookup never returns because a member with a lower key has the same name.

    ``is_copy`` marks duplicates that match that member on all other attributes and can safely be merged into it. The
    rest, such as a same-named locality in another city, have their facts misattributed to it.
    """
    attributes = F.struct(
        *(column for column in dimension.columns if column not in (key, name))
    )
    members = dimension.select(
        F.col(key).alias("member_key"),
        to_lookup_key(name).alias("name"),
        attributes.alias("details"),
    )
    lookup_matches = members.groupBy("name").agg(
        F.min("member_key").alias("reached_key"),
        F.min_by("details", "member_key").alias("reached_details"),
    )
    shadowed = skew_safe_join(members, lookup_matches, ["name"]).filter(
        "member_key > reached_key"
    )
    return shadowed.selectExpr(
        "member_key", "name", "reached_key", "details = reached_details AS is_copy"
    )
