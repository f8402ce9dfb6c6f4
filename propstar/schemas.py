"""Explicit schemas as DDL strings. They avoid a schema inference pass and keep columns consistent across batches."""

from functools import cache

from pyspark.sql.types import StructType

STATUS_FLAGS = (
    "is_rera_approved",
    "is_new_booking",
    "is_under_construction",
    "is_ready_to_move",
    "has_project_tag",
)
AMENITY_FLAGS = (
    "has_gated_community",
    "has_gym",
    "has_lift",
    "has_parking",
    "has_pool",
)
HISTORY_FLAGS = (
    "is_furnished",
    "is_plot",
    "is_rera_registered",
    "is_apartment",
    "is_ready_to_move",
    "is_commercial_listing",
    "is_pentahouse",
    "is_studio",
)


@cache
def parsed(schema: str) -> StructType:
    """Parse a DDL string into a ``StructType``."""
    return StructType.fromDDL(schema)


def _columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


# Scraped documents

DOCUMENT = """
    id STRING, name STRING, subtitle STRING, description STRING, posted_date STRING,
    is_active_property BOOLEAN, is_most_contacted BOOLEAN, price_display_value STRING, emi STRING,
    from_url STRING, url STRING, image_url STRING, min_price DOUBLE, max_price DOUBLE, currency STRING,
    address STRUCT<address: STRING, longAddress: STRING>,
    polygons_hash STRUCT<
        city: STRUCT<name: STRING>, locality: STRUCT<name: STRING>,
        region: STRUCT<name: STRING>, state: STRUCT<name: STRING>>,
    coords ARRAY<STRING>,
    property_information STRUCT<area: STRING, price: STRING, bedrooms: STRING, bathrooms: STRING>,
    features ARRAY<STRUCT<label: STRING, description: STRING>>,
    property_tags ARRAY<STRING>,
    seller STRING,
    near_by_places ARRAY<STRUCT<establishmentType: STRING, name: STRING, distance: STRING, duration: STRING>>,
    details STRUCT<
        config: STRUCT<propertyConfig: ARRAY<STRUCT<label: STRING, range: STRING>>>,
        amenities: ARRAY<STRUCT<type: STRING, data: ARRAY<STRING>>>,
        images: ARRAY<STRUCT<type: STRING, images: ARRAY<STRUCT<src: STRING>>>>,
        brochure: STRUCT<pdf: STRING>>
"""
RAW_LISTINGS = f"record_id BIGINT, crawl_date DATE, scraped_at TIMESTAMP, {DOCUMENT}"
LISTING_FEED = (
    "feed_id BIGINT, file_name STRING, delivered_at TIMESTAMP, payload STRING"
)

FLAT_LISTING = """
    id STRING, name STRING, subtitle STRING, description STRING, posted_date STRING,
    is_active_property BOOLEAN, is_most_contacted BOOLEAN, price_display_value STRING, emi STRING, from_url STRING,
    address STRING, long_address STRING, city STRING, locality STRING, region STRING, state STRING,
    latitude STRING, longitude STRING, min_price BIGINT, max_price BIGINT, currency STRING,
    property_area STRING, property_price STRING, bedrooms STRING, bathrooms STRING,
    avg_price_per_sqft STRING, possession_date STRING, size_range STRING,
    seller_name STRING, seller_type STRING, seller_phone STRING, seller_is_paid BOOLEAN,
    brochure_url STRING, image_url STRING, url STRING,
    configurations MAP<STRING, STRING>, tags STRUCT<all: ARRAY<STRING>>, amenities MAP<STRING, ARRAY<STRING>>,
    nearby_places ARRAY<STRUCT<type: STRING, name: STRING, distance_km: STRING, travel_time_min: STRING>>
"""

# Historical export

HISTORY_EXPORT = f"""
    property_id STRING, locality_name STRING, latitude DOUBLE, longitude DOUBLE, price_per_unit_area STRING,
    posted_on STRING, property_type STRING, property_status STRING, size STRING, price STRING,
    builder_name STRING, city_name STRING, no_of_bhk STRING, {_columns_ddl(HISTORY_FLAGS, "STRING")}, remarks STRING
"""
_HISTORY = """
    property_id STRING, locality_name STRING, latitude DOUBLE, longitude DOUBLE, price_per_unit_area DOUBLE,
    posted_on {posted_on}, property_type STRING, property_status STRING, size DOUBLE, price DOUBLE,
    builder_name STRING, city_name STRING
"""
HISTORY_CSV = _HISTORY.format(posted_on="STRING")
HISTORY_TABLE = _HISTORY.format(posted_on="TIMESTAMP")
STAGED_RECORDS = "file_name STRING, record_no INT, staged_at TIMESTAMP, csv_text STRING"

# Silver

SILVER_PROPERTIES = """
    id STRING, address STRING, bathrooms INT, bedrooms INT, brochure_url STRING, city STRING, currency STRING,
    emi STRING, from_url STRING, image_url STRING, is_active_property BOOLEAN, is_most_contacted BOOLEAN,
    latitude DOUBLE, locality STRING, long_address STRING, longitude DOUBLE, max_price BIGINT, min_price BIGINT,
    name STRING, region STRING, seller_is_paid BOOLEAN, seller_name STRING, seller_phone STRING, seller_type STRING,
    state STRING, subtitle STRING, url STRING, description_clean STRING, avg_price_per_sqft DOUBLE,
    min_price_val DOUBLE, max_price_val DOUBLE, property_price DOUBLE, property_area_sqft DOUBLE,
    min_size DOUBLE, max_size DOUBLE, posted_date TIMESTAMP, possession_date DATE
"""
SILVER_CONFIGURATIONS = """
    id STRING, config_type STRING, config_category STRING, min_price_lakhs FLOAT, max_price_lakhs FLOAT
"""
SILVER_STATUS = f"id STRING, {_columns_ddl(STATUS_FLAGS, 'BOOLEAN')}"
SILVER_AMENITIES = f"id STRING, {_columns_ddl(AMENITY_FLAGS, 'BOOLEAN')}"
SILVER_NEARBY_PLACES = "id STRING, place_type STRING, place_name STRING, distance_km DOUBLE, travel_time_min INT"

# Gold. The first column of a dimension is its key.

DIM_DATE = """
    date_key INT, full_date DATE, year INT, quarter INT, month INT, month_name STRING, week INT, day_of_month INT,
    day_of_week INT, day_name STRING, is_weekend BOOLEAN, is_holiday BOOLEAN, fiscal_year INT, fiscal_quarter INT
"""
DIM_CITY = "city_key BIGINT, city_name STRING, state_name STRING, region STRING, country STRING"
DIM_LOCALITY = """
    locality_key BIGINT, locality_name STRING, city_key BIGINT, latitude DOUBLE, longitude DOUBLE,
    area_type STRING, tier STRING
"""
DIM_PROPERTY_TYPE = "property_type_key BIGINT, property_type STRING, property_category STRING, is_luxury BOOLEAN"
DIM_CONFIGURATION = "config_key BIGINT, config_type STRING, config_category STRING"
DIM_PROPERTY_STATUS = f"""
    status_key BIGINT, status_name STRING, {_columns_ddl(STATUS_FLAGS, "BOOLEAN")}, is_default BOOLEAN
"""
DIM_BUILDER = """
    builder_key BIGINT, builder_name STRING, builder_type STRING, is_verified BOOLEAN, phone STRING,
    is_paid_seller BOOLEAN, reputation_score INT
"""
DIM_AMENITIES = f"amenity_key BIGINT, {_columns_ddl(AMENITY_FLAGS, 'BOOLEAN')}, is_default BOOLEAN, amenity_score INT"

FACT_LISTINGS = """
    listing_key BIGINT, date_key INT, locality_key BIGINT, property_type_key BIGINT, status_key BIGINT,
    builder_key BIGINT, config_key BIGINT, amenity_key BIGINT, property_id STRING, listing_url STRING,
    image_url STRING, property_name STRING, currency STRING, is_active_property BOOLEAN, is_most_contacted BOOLEAN,
    min_price DECIMAL(15,2), max_price DECIMAL(15,2), avg_price DECIMAL(15,2), price_per_sqft DECIMAL(10,2),
    property_area_sqft DECIMAL(10,2), min_size DECIMAL(10,2), max_size DECIMAL(10,2), posted_date_key INT,
    possession_date_key INT, days_on_market INT, created_timestamp TIMESTAMP, updated_timestamp TIMESTAMP
"""
FACT_NEARBY_PLACES = """
    property_id STRING, place_type STRING, place_name STRING, distance_km DECIMAL(5,2), travel_time_min INT,
    accessibility_score INT
"""
FACT_HISTORY = """
    property_id STRING, date_key INT, locality_key BIGINT, builder_key BIGINT, price DECIMAL(15,2), size DECIMAL(10,2),
    price_per_unit_area DECIMAL(10,2)
"""

# Existing dimension members from previous warehouse loads

KNOWN_CITIES = "city_key BIGINT, city_name STRING"
KNOWN_LOCALITIES = "locality_key BIGINT, locality_name STRING, city_key BIGINT"
KNOWN_BUILDERS = "builder_key BIGINT, builder_name STRING, builder_type STRING, phone STRING, is_paid_seller BOOLEAN"
