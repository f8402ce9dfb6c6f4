"""Jobs that process the historical export and its staged CSV records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from propstar import schemas
from propstar.defaults import EXPORT_TIMESTAMP, HISTORY_CITY
from propstar.plans import history
from propstar.plans.staged import StagedLoader
from propstar.reports import history as reports
from propstar.sources.files import read_csv, write_csv
from propstar.sources.stores import get_or_create_folder_store
from propstar.sources.tables import read_input


def clean_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    city: str = HISTORY_CITY,
    anchor: datetime = EXPORT_TIMESTAMP,
) -> DataFrame:
    """Clean one city's historical listings, stage them as twelve-column CSV and return the staged rows."""
    cleaned = history.clean_history(
        read_input(spark, data_dir, "history_listings"), city, anchor
    )
    return read_csv(
        spark,
        write_csv(cleaned, get_or_create_folder_store(spark, output).root, "history"),
        schemas.HISTORY_CSV,
    )


def history_bedrooms_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's bedroom counts as integers and its yes/no fields as booleans."""
    return history.bedrooms_and_flags(read_input(spark, data_dir, "history_listings"))


def load_staged_history(
    spark: SparkSession, data_dir: str, output: str | None = None, pattern: str = ".*"
) -> DataFrame:
    """Bulk-load new staged records into the history table and return the updated table."""
    loader = StagedLoader(spark, get_or_create_folder_store(spark, output).root)
    loader.load(read_input(spark, data_dir, "staged_history"), pattern)
    return loader.history.read().drop("staged_at", "load")


def history_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each locality's monthly mean rate with month-over-month and year-over-year ratios."""
    return reports.history_monthly_trend(
        read_input(spark, data_dir, "history_listings")
    )


def locality_appreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each locality's median rate between the historical export and the current listings."""
    export, properties = (
        read_input(spark, data_dir, name)
        for name in ("history_listings", "silver_properties")
    )
    return reports.locality_appreciation(export, properties)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate rate quantiles per locality, per city and overall."""
    return reports.approx_rate_quantiles(
        read_input(spark, data_dir, "history_listings")
    )


def approx_distinct_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct property and builder counts by city and property type."""
    return reports.approx_distinct_supply(
        read_input(spark, data_dir, "history_listings")
    )
