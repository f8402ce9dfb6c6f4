"""Silver layer: deduplicate, parse, validate and cast the bronze tables."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propstar import schemas
from propstar.defaults import AS_OF, UNKNOWN_COUNT
from propstar.functions.dates import (
    parse_iso_timestamp,
    parse_month,
    parse_possession_tag,
    start_of_day,
    to_utc_date,
)
from propstar.functions.labels import split_config_label
from propstar.functions.numbers import (
    extract_first_number,
    parse_number,
    parse_truncated_int,
    size_range,
)
from propstar.functions.prices import (
    amount,
    amount_range,
    lakh_range,
    rate,
    repaired_amount_range,
)
from propstar.functions.text import strip_html, title_case
from propstar.operators.columns import (
    transform_columns,
    conform,
    with_pushdown_barrier,
    fill_constants,
    trim_strings,
)
from propstar.operators.flags import flags_from_values
from propstar.operators.impute import impute_by_type, impute_medians, impute_range
from propstar.operators.quality import row_funnel
from propstar.operators.rows import (
    all_not_null,
    drop_inverted_range,
    first_per_key,
    keep_valid_range,
    drop_null_rows,
)
from propstar.plans.bronze import Bronze
from propstar.runtime import run_concurrently, materialize
from propstar.sources.stores import Store, save
from propstar.sources.tables import read_input

# The tag or amenity that sets each flag.
STATUS_TAGS = {
    "is_rera_approved": "RERA Approved",
    "is_new_booking": "New Booking",
    "is_under_construction": "Under Construction",
    "is_ready_to_move": "Ready to Move",
    "has_project_tag": "Project",
}
AMENITY_NAMES = {
    "has_gated_community": "Gated Community",
    "has_gym": "Gym",
    "has_lift": "Lift",
    "has_parking": "Parking",
    "has_pool": "Pool",
}

MEDIAN_IMPUTED_COLUMNS = (
    "avg_price_per_sqft",
    "property_price",
    "min_size",
    "max_size",
)
PRICE_BOUNDS = ("min_price_val", "max_price_val")

_COORDINATES = ("latitude", "longitude")
_REQUIRED_COLUMNS = ("id", *_COORDINATES)
_TITLE_CASE_COLUMNS = (
    "city",
    "locality",
    "region",
    "state",
    "seller_name",
    "seller_type",
)
_EMPTY_STRING_DEFAULTS = dict.fromkeys(
    ("brochure_url", "image_url", "description_clean"), ""
)


class Silver(NamedTuple):
    """The five silver tables, joinable on ``id``. Child tables may reference listings dropped from ``properties``."""

    properties: DataFrame
    configurations: DataFrame
    status: DataFrame
    amenities: DataFrame
    nearby_places: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Silver":
        """Read the silver tables from an input directory, such as the one written by the listings workflow."""
        return cls(
            *(read_input(spark, data_dir, f"silver_{name}") for name in cls._fields)
        )

    def named(self) -> dict[str, DataFrame]:
        """Return the tables keyed by their storage names."""
        return {f"silver_{name}": table for name, table in self._asdict().items()}


def get_latest_records(listings: DataFrame) -> DataFrame:
    """Return the latest record per id, comparing ``posted_date`` as a string and breaking ties by highest record id."""
    return first_per_key(
        listings, ["id"], [F.desc_nulls_last("posted_date"), F.desc("record_id")]
    )


def parse_prices(listings: DataFrame, repair_prices: bool = False) -> DataFrame:
    """Parse the displayed price range, the price and the price per square foot into rupees.

    With ``repair_prices``, single prices and ranges that share one unit are recovered instead of dropped or misparsed.
    """
    min_price, max_price, *_ = (
        repaired_amount_range if repair_prices else amount_range
    )("price_display_value")
    return listings.withColumns(
        {
            "min_price_val": min_price,
            "max_price_val": max_price,
            "property_price": amount("property_price"),
            "avg_price_per_sqft": rate("avg_price_per_sqft"),
        }
    )


def parse_sizes(listings: DataFrame) -> DataFrame:
    """Add numeric columns for the area and the size range, without converting units."""
    min_size, max_size = size_range("size_range")
    area = extract_first_number("property_area")
    return listings.withColumns(
        {"property_area_sqft": area, "min_size": min_size, "max_size": max_size}
    )


def parse_dates(listings: DataFrame) -> DataFrame:
    """Parse the posting time and possession month. Only a null source month falls back to the posting date."""
    parsed_df = listings.withColumn(
        "posted_date", parse_iso_timestamp(F.trim("posted_date"))
    )
    possession_month = parse_month(F.trim("possession_date"))
    possession_date = F.when(
        F.isnull("possession_date"), to_utc_date("posted_date")
    ).otherwise(possession_month)
    return parsed_df.withColumn("possession_date", possession_date)


def parse_coordinates(listings: DataFrame) -> DataFrame:
    """Parse latitude and longitude as numbers."""
    return transform_columns(listings, _COORDINATES, parse_number)


def parse_rooms(listings: DataFrame) -> DataFrame:
    """Parse the room counts as integers, using -1 for unknown values."""
    room_defaults = dict.fromkeys(("bedrooms", "bathrooms"), UNKNOWN_COUNT)
    return fill_constants(
        transform_columns(
            listings,
            room_defaults,
            lambda name: parse_truncated_int(F.col(name).cast("string")),
        ),
        room_defaults,
    )


def tidy_text(listings: DataFrame) -> DataFrame:
    """Trim strings except the join key ``id``, title-case locations and sellers, and strip HTML from descriptions."""
    trimmed_df = trim_strings(
        listings, exclude=["id", "description", *_TITLE_CASE_COLUMNS]
    )
    cleaned_df = transform_columns(
        trimmed_df, _TITLE_CASE_COLUMNS, title_case
    ).withColumn("description_clean", strip_html("description"))
    return fill_constants(cleaned_df, _EMPTY_STRING_DEFAULTS)


def parse_listings(records: DataFrame, repair_prices: bool = False) -> DataFrame:
    """Add or replace all silver listing columns without dropping any records."""
    listings = with_pushdown_barrier(
        parse_coordinates(parse_prices(records, repair_prices)),
        *PRICE_BOUNDS,
        *_COORDINATES,
    )
    for transform in (parse_sizes, parse_dates, parse_rooms, tidy_text):
        listings = transform(listings)
    return listings


def keep_valid_listings(listings: DataFrame) -> DataFrame:
    """Filter parsed listings to those with an id, coordinates and a valid price range (min <= max)."""
    return keep_valid_range(drop_null_rows(listings, *_REQUIRED_COLUMNS), *PRICE_BOUNDS)


def _latest_listings_with_coordinates(
    bronze_properties: DataFrame, repair_prices: bool
) -> DataFrame:
    """Return each listing's latest record in the silver schema if it has coordinates, with no fallback to older ones."""
    listings = parse_listings(get_latest_records(bronze_properties), repair_prices)
    return conform(
        drop_null_rows(listings, *_REQUIRED_COLUMNS), schemas.SILVER_PROPERTIES
    )


def clean_properties(
    bronze_properties: DataFrame, repair_prices: bool = False
) -> DataFrame:
    """Return listings with coordinates and a valid price range, imputing medians for missing rates, prices and sizes."""
    valid_df = keep_valid_listings(
        _latest_listings_with_coordinates(bronze_properties, repair_prices)
    )
    return impute_medians(materialize(valid_df, "listings"), MEDIAN_IMPUTED_COLUMNS)


def impute_missing_values(properties: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Impute missing values in silver listings by column type. Coordinates are never imputed."""
    df = properties.withColumn(
        "posted_date", F.coalesce("posted_date", start_of_day(as_of))
    )
    df = df.withColumn(
        "possession_date", F.coalesce("possession_date", to_utc_date("posted_date"))
    )
    return impute_by_type(df, exclude=_COORDINATES)


def clean_properties_leniently(
    bronze_properties: DataFrame, as_of: date = AS_OF, repair_prices: bool = False
) -> DataFrame:
    """Return listings with coordinates and no inverted price range, imputing missing bounds and other values."""
    min_col, max_col = PRICE_BOUNDS
    valid_df = materialize(
        drop_inverted_range(
            _latest_listings_with_coordinates(bronze_properties, repair_prices),
            min_col,
            max_col,
        ),
        "listings",
    )
    # Medians are computed separately for each bound, so an imputed bound may invert the range.
    clamped_bounds = {
        min_col: F.when(
            F.col(f"{min_col}_source") == "given", F.col(min_col)
        ).otherwise(F.least(min_col, max_col)),
        max_col: F.when(
            F.col(f"{max_col}_source") == "given", F.col(max_col)
        ).otherwise(F.greatest(min_col, max_col)),
    }
    imputed_df = impute_range(valid_df, min_col, max_col, "locality").withColumns(
        clamped_bounds
    )
    return impute_missing_values(conform(imputed_df, schemas.SILVER_PROPERTIES), as_of)


def cleaning_funnel(bronze_properties: DataFrame) -> DataFrame:
    """Count the rows remaining after each step of :func:`clean_properties`."""
    has_valid_price_range = F.col("min_price_val") <= F.col("max_price_val")
    step_counts = {
        "raw": bronze_properties.agg(F.count("*")).scalar(),
        "deduplicated": F.count("*"),
        "priced": F.count_if(has_valid_price_range),
        "located": F.count_if(has_valid_price_range & all_not_null(*_REQUIRED_COLUMNS)),
    }
    return row_funnel(
        parse_coordinates(parse_prices(get_latest_records(bronze_properties))),
        step_counts,
    )


def dropped_listings(bronze_properties: DataFrame) -> DataFrame:
    """Report the listings :func:`clean_properties` drops, the first ``reason``, and which modes would keep them."""
    listings = parse_coordinates(
        parse_prices(get_latest_records(drop_null_rows(bronze_properties, "id")))
    )
    checks = {
        "in_order": F.expr("min_price_val <= max_price_val"),
        "located": all_not_null(*_COORDINATES),
    }
    dropped_df = with_pushdown_barrier(listings.withColumns(checks), *checks).filter(
        "(in_order AND located) IS NOT TRUE"
    )
    repaired_range = repaired_amount_range("price_display_value")
    return dropped_df.withColumn(
        "repairable", repaired_range.low <= repaired_range.high
    ).selectExpr(
        "id",
        "record_id",
        "price_display_value",
        "if(in_order IS NULL, 'open_range', if(in_order, 'no_coordinates', 'inverted_range')) AS reason",
        "located AND repairable IS TRUE AS kept_by_repair",
        "located AND in_order IS NOT FALSE AS kept_by_lenient",
    )


def unparsed_price_texts(listings: DataFrame) -> DataFrame:
    """Count records and distinct listings for each displayed price where neither bound can be parsed."""
    min_price, max_price = amount_range("price_display_value")
    unparsed_df = listings.filter(
        F.isnotnull("price_display_value") & min_price.isNull() & max_price.isNull()
    )
    return unparsed_df.groupBy("price_display_value").agg(
        F.count("*").alias("records"), F.count_distinct("id").alias("listings")
    )


def clean_configurations(bronze_configurations: DataFrame) -> DataFrame:
    """Deduplicate offers on their raw values, then parse each one's size, category and prices in lakhs."""
    return parse_offers(bronze_configurations).drop("offer")


def parse_offers(bronze_configurations: DataFrame) -> DataFrame:
    """Return the rows of :func:`clean_configurations` with the raw scraped strings in an ``offer`` struct."""
    size, category = split_config_label("config_type")
    min_price, max_price = lakh_range("price_range")
    offers = bronze_configurations.select("id", "config_type", "price_range").distinct()
    return offers.select(
        "id",
        size.alias("config_type"),
        category.alias("config_category"),
        min_price.alias("min_price_lakhs"),
        max_price.alias("max_price_lakhs"),
        F.struct("config_type", "price_range").alias("offer"),
    )


def clean_status(bronze_tags: DataFrame) -> DataFrame:
    """Derive the status flags for each listing that has tags."""
    return flags_from_values(bronze_tags, "id", "tag", STATUS_TAGS)


def possession_from_tags(bronze_tags: DataFrame) -> DataFrame:
    """Return the latest possession month found in each listing's tags."""
    return bronze_tags.groupBy("id").agg(
        F.max(parse_possession_tag("tag")).alias("possession_date")
    )


def clean_amenities(bronze_amenities: DataFrame) -> DataFrame:
    """Derive the five amenity flags for each listing that has society amenities."""
    return flags_from_values(bronze_amenities, "id", "amenity", AMENITY_NAMES)


def clean_places(bronze_places: DataFrame) -> DataFrame:
    """Deduplicate by listing, place and distance rounded to two decimals, keeping the longest travel time."""
    grouped_places = bronze_places.groupBy(
        "id",
        F.lower(F.trim("place_type")).alias("place_type"),
        F.trim("place_name").alias("place_name"),
        F.round(parse_number("distance_km"), 2).alias("distance_km"),
    )
    travel_minutes = F.coalesce(
        parse_truncated_int("travel_time_min"), F.lit(UNKNOWN_COUNT)
    )
    return grouped_places.agg(F.max(travel_minutes).alias("travel_time_min"))


def load_silver(
    bronze: Bronze,
    store: Store,
    as_of: date = AS_OF,
    lenient: bool = False,
    repair_prices: bool = False,
) -> Silver:
    """Build and overwrite the five silver tables."""
    clean_parent = (
        partial(clean_properties_leniently, as_of=as_of)
        if lenient
        else clean_properties
    )
    transforms = {
        "properties": partial(
            clean_parent, bronze.properties, repair_prices=repair_prices
        ),
        "configurations": partial(clean_configurations, bronze.configurations),
        "status": partial(clean_status, bronze.tags),
        "amenities": partial(clean_amenities, bronze.amenities),
        "nearby_places": partial(clean_places, bronze.places),
    }

    def load_table(name: str) -> DataFrame:
        return save(store, f"silver_{name}", transforms[name]())

    return Silver(
        **run_concurrently(
            store.spark, {name: partial(load_table, name) for name in transforms}
        )
    )
