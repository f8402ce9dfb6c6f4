"""Input tables, stored as one Parquet file or folder per table at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from propstar import schemas

INPUT_SCHEMAS = {
    "raw_listings": schemas.RAW_LISTINGS,
    "listing_feed": schemas.LISTING_FEED,
    "history_listings": schemas.HISTORY_EXPORT,
    "staged_history": schemas.STAGED_RECORDS,
    "silver_properties": schemas.SILVER_PROPERTIES,
    "silver_configurations": schemas.SILVER_CONFIGURATIONS,
    "silver_status": schemas.SILVER_STATUS,
    "silver_amenities": schemas.SILVER_AMENITIES,
    "silver_nearby_places": schemas.SILVER_NEARBY_PLACES,
    "known_cities": schemas.KNOWN_CITIES,
    "known_localities": schemas.KNOWN_LOCALITIES,
    "known_builders": schemas.KNOWN_BUILDERS,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
