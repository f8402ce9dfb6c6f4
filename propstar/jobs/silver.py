"""Jobs that parse scraped values and build the silver tables.

The jobs read the raw documents without persisting the bronze layer, so each scans only the fields it needs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propstar.defaults import AS_OF
from propstar.functions.prices import repaired_amount_range
from propstar.functions.text import to_lookup_key
from propstar.operators.flags import flag_coverage, pivot_flags
from propstar.operators.impute import impute_range
from propstar.operators.quality import counts_by_key
from propstar.operators.rows import drop_inverted_range, drop_null_rows
from propstar.plans import silver
from propstar.plans.bronze import Bronze, split_listings
from propstar.plans.crawls import in_deliveries
from propstar.plans.flatten import flatten
from propstar.plans.silver_refresh import GrowingSilver
from propstar.runtime import checkpoint, materialize
from propstar.sources.stores import get_or_create_folder_store, save
from propstar.sources.tables import read_input


def _read_bronze(spark: SparkSession, data_dir: str) -> Bronze:
    return split_listings(flatten(read_input(spark, data_dir, "raw_listings")))


def parse_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's price range, price and price per square foot into rupees."""
    prices = silver.parse_prices(_read_bronze(spark, data_dir).properties)
    return prices.select(
        "record_id", *silver.PRICE_BOUNDS, "property_price", "avg_price_per_sqft"
    )


def repair_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's price range, repairing single prices and shared units, and report the repair applied."""
    raw_df = read_input(spark, data_dir, "raw_listings")
    repaired_df = raw_df.select(
        "record_id", *repaired_amount_range("price_display_value")
    )
    return repaired_df.toDF("record_id", *silver.PRICE_BOUNDS, "repair")


def keep_open_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that pass lenient price validation, which rejects only inverted ranges."""
    listings = silver.get_latest_records(
        drop_null_rows(_read_bronze(spark, data_dir).properties, "id")
    )
    valid_df = drop_inverted_range(silver.parse_prices(listings), *silver.PRICE_BOUNDS)
    return valid_df.select("id", "record_id", *silver.PRICE_BOUNDS)


def impute_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing bounds in each listing's displayed price range and report the source of each bound."""
    listings = silver.parse_prices(
        silver.get_latest_records(
            drop_null_rows(_read_bronze(spark, data_dir).properties, "id")
        )
    )
    ranges = materialize(
        listings.select(
            "id", to_lookup_key("locality").alias("locality"), *silver.PRICE_BOUNDS
        ),
        "ranges",
    )
    return impute_range(ranges, *silver.PRICE_BOUNDS, "locality").selectExpr(
        "id",
        *silver.PRICE_BOUNDS,
        "min_price_val_source AS min_source",
        "max_price_val_source AS max_source",
    )


def unparsed_price_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the displayed prices where neither bound parses, to identify unsupported formats."""
    return silver.unparsed_price_texts(read_input(spark, data_dir, "raw_listings"))


def parse_listing_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's area and size range into numbers."""
    sizes = silver.parse_sizes(_read_bronze(spark, data_dir).properties)
    return sizes.select("record_id", "property_area_sqft", "min_size", "max_size")


def parse_listing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's posting timestamp and possession month."""
    dates = silver.parse_dates(_read_bronze(spark, data_dir).properties)
    return dates.selectExpr("record_id", "posted_date AS posted_at", "possession_date")


def clean_listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup from each document's description and normalize its name and location fields."""
    cleaned_df = silver.tidy_text(_read_bronze(spark, data_dir).properties)
    return cleaned_df.select(
        "record_id", "description_clean", "name", "city", "locality", "region", "state"
    )


def extract_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's seller from either a JSON object or a JSON array."""
    cleaned_df = silver.tidy_text(_read_bronze(spark, data_dir).properties)
    return cleaned_df.select(
        "record_id", "seller_name", "seller_type", "seller_phone", "seller_is_paid"
    )


def possession_from_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the latest possession month from each listing's tags."""
    return silver.possession_from_tags(_read_bronze(spark, data_dir).tags)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings remaining after each cleaning step."""
    return silver.cleaning_funnel(_read_bronze(spark, data_dir).properties)


def dropped_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dropped listing, the reason, and whether price repair or the lenient build would keep it."""
    return silver.dropped_listings(_read_bronze(spark, data_dir).properties)


def clean_properties(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 37-column silver listing table and return its identifying and validated columns."""
    listings = silver.clean_properties(_read_bronze(spark, data_dir).properties)
    return save(
        get_or_create_folder_store(spark, output), "silver_properties", listings
    ).select(
        *(
            "id",
            "name",
            "city",
            "locality",
            "latitude",
            "longitude",
            *silver.PRICE_BOUNDS,
        ),
        *("posted_date", "bedrooms", "bathrooms", "brochure_url"),
    )


def clean_properties_lenient(
    spark: SparkSession, data_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write the silver listing table, imputing missing prices and other values instead of dropping listings."""
    listings = silver.clean_properties_leniently(
        _read_bronze(spark, data_dir).properties, as_of
    )
    return save(
        get_or_create_folder_store(spark, output), "silver_properties", listings
    )


def clean_configurations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the silver table of unit configurations."""
    configurations = silver.clean_configurations(
        _read_bronze(spark, data_dir).configurations
    )
    return save(
        get_or_create_folder_store(spark, output),
        "silver_configurations",
        configurations,
    )


def clean_status_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the silver table of status flags."""
    return save(
        get_or_create_folder_store(spark, output),
        "silver_status",
        silver.clean_status(_read_bronze(spark, data_dir).tags),
    )


def clean_amenity_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the silver table of amenity flags."""
    flags = silver.clean_amenities(_read_bronze(spark, data_dir).amenities)
    return save(get_or_create_folder_store(spark, output), "silver_amenities", flags)


def clean_nearby_places(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the silver table of places near each listing."""
    places = silver.clean_places(_read_bronze(spark, data_dir).places)
    return save(
        get_or_create_folder_store(spark, output), "silver_nearby_places", places
    )


def refresh_silver_incrementally(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Load the crawls into silver, oldest first, and return each listing's price range, flags and child row counts."""
    incremental_silver = GrowingSilver(
        spark, get_or_create_folder_store(spark, output).root
    )
    for batch in in_deliveries(read_input(spark, data_dir, "raw_listings"), deliveries):
        incremental_silver.apply(batch)

    tables = incremental_silver.read()
    counts = counts_by_key(
        {"config_rows": tables.configurations, "place_rows": tables.nearby_places}, "id"
    )
    listings = tables.properties.select("id", *silver.PRICE_BOUNDS)
    for child_df in (
        tables.status.select("id", "is_ready_to_move"),
        tables.amenities.select("id", "has_lift"),
        counts,
    ):
        listings = listings.join(child_df, "id", "left")
    return listings.fillna(False).fillna(0, ["config_rows", "place_rows"])


def pivot_all_amenities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a wide table with a flag for every amenity in the data and return listing counts per amenity."""
    listing_amenities = checkpoint(
        _read_bronze(spark, data_dir)
        .amenities.withColumn("amenity", F.trim("amenity"))
        .distinct()
    )
    pivoted_df = pivot_flags(
        listing_amenities,
        "id",
        "amenity",
        {label: flag for flag, label in silver.AMENITY_NAMES.items()},
    )
    saved_df = save(
        get_or_create_folder_store(spark, output), "all_amenities", pivoted_df
    )
    return flag_coverage(saved_df, "id").toDF(
        "amenity", "listings_with", "listings_without"
    )
