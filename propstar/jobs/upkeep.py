"""Maintenance jobs that audit, impute, correct and publish the stored silver tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propstar.defaults import AS_OF
from propstar.functions.labels import count_flags
from propstar.operators import impute, quality
from propstar.plans import warehouse
from propstar.plans.audits import SILVER_CONSTRAINTS
from propstar.plans.silver import MEDIAN_IMPUTED_COLUMNS, Silver, impute_missing_values
from propstar.sources.loads import VersionedTable
from propstar.sources.stores import get_or_create_folder_store
from propstar.sources.tables import read_input


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls and empty strings for every column of the five silver tables."""
    return quality.null_profile(Silver.read(spark, data_dir).named())


def silver_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, foreign key and not-null constraint violations in the silver tables."""
    return quality.constraint_violations(
        Silver.read(spark, data_dir).named(), SILVER_CONSTRAINTS
    )


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing rates, prices and sizes with the median and report each listing's missing value count."""
    missing_count = count_flags(
        F.isnull(name) | F.isnan(name) for name in MEDIAN_IMPUTED_COLUMNS
    ).alias("missing_values")
    listings = read_input(spark, data_dir, "silver_properties").select(
        "id", *MEDIAN_IMPUTED_COLUMNS, missing_count
    )
    return impute.impute_medians(listings, MEDIAN_IMPUTED_COLUMNS)


def impute_by_type(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Impute missing values in all listing columns by data type and return a few columns of each type."""
    return impute_missing_values(
        read_input(spark, data_dir, "silver_properties"), as_of
    ).select(
        *(
            "id",
            "city",
            "locality",
            "seller_name",
            "currency",
            "is_active_property",
            "seller_is_paid",
        ),
        *(
            "posted_date",
            "possession_date",
            "avg_price_per_sqft",
            "property_area_sqft",
            "min_price",
        ),
    )


def delete_city_listings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    city: str = "Bangalore",
) -> DataFrame:
    """Delete a city's listings from the stored table, initialized from silver, and return the remaining rows."""
    table = VersionedTable(
        spark, f"{get_or_create_folder_store(spark, output).root}/properties"
    )
    if table.version() is None:
        table.write(read_input(spark, data_dir, "silver_properties"))
    warehouse.delete_city(table, city)
    return table.read().select("id", "city", "locality", "name", "max_price")


def publish_silver(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the silver tables to a folder and return each published table's row, distinct ID and column counts."""
    published_tables = warehouse.publish(
        Silver.read(spark, data_dir), get_or_create_folder_store(spark, output)
    )
    counts = quality.key_counts(published_tables, dict.fromkeys(published_tables, "id"))
    return counts.withColumnRenamed("distinct_keys", "distinct_ids")
