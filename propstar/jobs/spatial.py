"""Geospatial jobs based on listing coordinates."""

from pyspark.sql import DataFrame, SparkSession

from propstar.reports import spatial
from propstar.sources.tables import read_input


def misplaced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose coordinates are invalid or far from their city."""
    return spatial.misplaced_listings(read_input(spark, data_dir, "silver_properties"))


def map_grid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listing counts and price per unit area into heat map cells for both platforms."""
    history, properties = (
        read_input(spark, data_dir, name)
        for name in ("history_listings", "silver_properties")
    )
    return spatial.map_grid_prices(properties, history)


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five nearest neighbours with the same number of bedrooms."""
    return spatial.nearest_comparables(read_input(spark, data_dir, "silver_properties"))


def match_history_to_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match listings in the historical export to current projects."""
    history, properties = (
        read_input(spark, data_dir, name)
        for name in ("history_listings", "silver_properties")
    )
    return spatial.match_history_to_listings(history, properties)


def duplicate_project_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings that advertise the same project under different IDs."""
    return spatial.duplicate_project_groups(
        read_input(spark, data_dir, "silver_properties")
    )


def dense_micro_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high listing density in the historical export."""
    return spatial.dense_micro_markets(read_input(spark, data_dir, "history_listings"))
