"""The eight gold dimensions: member extraction from silver and surrogate key assignment."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propstar import schemas
from propstar.defaults import MISSING_KEY
from propstar.functions.dates import date_key, fiscal_period
from propstar.functions.labels import count_flags, is_set, price_tier, status_name
from propstar.functions.text import or_unknown, title_case
from propstar.operators.columns import transform_columns, conform
from propstar.operators.joins import skew_safe_join, null_safe_anti_join
from propstar.operators.ordering import assign_surrogate_keys
from propstar.operators.rows import drop_null_rows
from propstar.schemas import AMENITY_FLAGS, STATUS_FLAGS


class Calendar(NamedTuple):
    """The inclusive range of the date dimension. Facts dated outside it have no matching dimension row."""

    first: date = date(2020, 1, 1)
    last: date = date(2029, 12, 31)


# The static property types: key, name, category and luxury flag.
_PROPERTY_TYPES = """
    VALUES (1, 'Apartment', 'Residential', false),
           (2, 'Villa', 'Residential', true),
           (3, 'Independent House', 'Residential', false),
           (4, 'Plot', 'Residential', false),
           (5, 'Office Space', 'Commercial', false),
           (6, 'Shop', 'Commercial', false),
           (7, 'Warehouse', 'Industrial', false),
           (8, 'Luxury Apartment', 'Residential', true),
           (9, 'Penthouse', 'Residential', true),
           (10, 'Studio Apartment', 'Residential', false)
    AS property_types(property_type_key, property_type, property_category, is_luxury)
"""


def max_key(table: DataFrame | None, key: str) -> int:
    """Return the table's highest key, or 0 if there is no table or it has no positive keys."""
    return 0 if table is None else max(table.agg(F.max(key)).first()[0] or 0, 0)


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition.

    ``identity`` lists the natural key columns, in the sort order used to assign surrogate keys. ``defaults`` fills
    the columns that silver does not provide. ``seeds`` builds the initial rows, including their keys.
    ``few`` marks low-cardinality dimensions of flag combinations, which have at most a few dozen members.
    """

    name: str
    schema: str
    identity: tuple[str, ...]
    defaults: Mapping[str, object] = field(default_factory=dict)
    seeds: Callable[[SparkSession], DataFrame] | None = None
    few: bool = False

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return schemas.parsed(self.schema).names[0]

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform the rows to the dimension's schema, applying its defaults."""
        return conform(df, self.schema, self.defaults)

    def missing_rows(self, members: DataFrame, existing: DataFrame | None) -> DataFrame:
        """Return the rows to append so the table contains all ``members``, which must be distinct.

        New surrogate keys continue from the highest existing key.
        """
        if existing is None and self.seeds:
            seeds = self.conform(self.seeds(members.sparkSession))
            return seeds.unionByName(self.missing_rows(members, seeds))

        missing = null_safe_anti_join(members, existing, self.identity)
        if self.key not in members.columns:
            non_sentinel = (
                existing.filter(F.col(self.key) != MISSING_KEY)
                if self.seeds
                else existing
            )
            missing = assign_surrogate_keys(
                missing,
                self.key,
                self.identity,
                max_key(non_sentinel, self.key),
                self.few,
            )
        return self.conform(missing)


def calendar_members(spark: SparkSession, calendar: Calendar = Calendar()) -> DataFrame:
    """Generate one row per day, with ISO weeks, Sunday as day 1 and fiscal years that start in April."""
    day = F.col("full_date")
    fiscal_year, fiscal_quarter = fiscal_period(day)
    offsets = spark.range((calendar.last - calendar.first).days + 1, numPartitions=1)
    days = offsets.select(
        F.date_add(F.lit(calendar.first), F.col("id").cast("int")).alias("full_date")
    )
    return days.withColumns(
        {
            "date_key": date_key(day),
            "year": F.year(day),
            "quarter": F.quarter(day),
            "month": F.month(day),
            "month_name": F.monthname(day),
            "week": F.weekofyear(day),
            "day_of_month": F.dayofmonth(day),
            "day_of_week": F.dayofweek(day),
            "day_name": F.dayname(day),
            "is_weekend": F.weekday(day) >= 5,
            "fiscal_year": fiscal_year,
            "fiscal_quarter": fiscal_quarter,
        }
    )


def city_members(properties: DataFrame) -> DataFrame:
    """Return the distinct combinations of city, state and region, excluding null cities."""
    cities = drop_null_rows(properties, "city").select(
        "city", or_unknown("state"), or_unknown("region")
    )
    return cities.toDF(*CITY.identity).distinct()


def locality_members(properties: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per locality, location and price tier for each city row matching the listing's city name.

    Locations are listing coordinates, so this dimension grows with the number of listings.
    """
    locations = drop_null_rows(properties, "locality").select(
        F.col("locality").alias("locality_name"),
        or_unknown("city").alias("city_name"),
        "latitude",
        "longitude",
        price_tier().alias("tier"),
    )
    return skew_safe_join(
        locations.distinct(),
        cities.select("city_name", "city_key"),
        ["city_name"],
        "inner",
    ).drop("city_name")


def property_type_members(spark: SparkSession) -> DataFrame:
    """Return the ten static property types."""
    return spark.sql(_PROPERTY_TYPES).coalesce(1)


def configuration_members(configurations: DataFrame) -> DataFrame:
    """Return the distinct combinations of unit configuration type and category."""
    complete = drop_null_rows(configurations, *CONFIGURATION.identity)
    normalized = complete.select(F.trim("config_type"), title_case("config_category"))
    return normalized.toDF(*CONFIGURATION.identity).distinct()


def builder_members(properties: DataFrame) -> DataFrame:
    """Return the distinct combinations of seller name, type, phone and paid flag, excluding null names."""
    with_seller = drop_null_rows(properties, "seller_name")
    sellers = with_seller.select(
        "seller_name",
        or_unknown("seller_type"),
        "seller_phone",
        is_set("seller_is_paid"),
    )
    return sellers.toDF(*BUILDER.identity).distinct()


def _flag_combinations(df: DataFrame, flags: tuple[str, ...]) -> DataFrame:
    return (
        transform_columns(df, flags, is_set)
        .select(*flags)
        .distinct()
        .withColumn("is_default", F.lit(False))
    )


def _default_flag_row(spark: SparkSession, flags: tuple[str, ...]) -> DataFrame:
    return spark.sql(
        f"SELECT {', '.join(f'false AS {flag}' for flag in flags)}, true AS is_default"
    )


def status_members(status: DataFrame) -> DataFrame:
    """Return the distinct status flag combinations with their status names."""
    return _flag_combinations(status, STATUS_FLAGS).withColumn(
        "status_name", status_name()
    )


def _status_seeds(spark: SparkSession) -> DataFrame:
    default_row = _default_flag_row(spark, STATUS_FLAGS).withColumn(
        "status_name", status_name()
    )
    return default_row.withColumn("status_key", F.explode(F.lit([1, MISSING_KEY])))


def amenity_members(amenities: DataFrame) -> DataFrame:
    """Return the distinct amenity flag combinations plus an all-false default row, scored by amenity count."""
    members = _flag_combinations(amenities, AMENITY_FLAGS).unionByName(
        _default_flag_row(amenities.sparkSession, AMENITY_FLAGS)
    )
    return members.withColumn("amenity_score", count_flags(AMENITY_FLAGS))


DATE = Dimension("dim_date", schemas.DIM_DATE, ("date_key",), {"is_holiday": False})
CITY = Dimension(
    "dim_city",
    schemas.DIM_CITY,
    ("city_name", "state_name", "region"),
    {"country": "India"},
)
LOCALITY = Dimension(
    "dim_locality",
    schemas.DIM_LOCALITY,
    ("locality_name", "city_key", "latitude", "longitude", "tier"),
    {"area_type": "Residential"},
)
PROPERTY_TYPE = Dimension(
    "dim_property_type", schemas.DIM_PROPERTY_TYPE, ("property_type",)
)
CONFIGURATION = Dimension(
    "dim_configuration", schemas.DIM_CONFIGURATION, ("config_type", "config_category")
)
STATUS = Dimension(
    "dim_property_status",
    schemas.DIM_PROPERTY_STATUS,
    ("status_name", *STATUS_FLAGS, "is_default"),
    seeds=_status_seeds,
    few=True,
)
BUILDER = Dimension(
    "dim_builder",
    schemas.DIM_BUILDER,
    ("builder_name", "builder_type", "phone", "is_paid_seller"),
    {"is_verified": False, "reputation_score": 3},
)
AMENITIES = Dimension(
    "dim_amenities",
    schemas.DIM_AMENITIES,
    ("is_default", *AMENITY_FLAGS, "amenity_score"),
    few=True,
)

ALL = (DATE, CITY, LOCALITY, PROPERTY_TYPE, CONFIGURATION, STATUS, BUILDER, AMENITIES)
