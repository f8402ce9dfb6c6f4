"""Jobs that fit a model to the silver tables and apply it."""

from pyspark.sql import DataFrame, SparkSession

from propstar.models import demand, localities, price_index, valuation
from propstar.plans.silver import Silver
from propstar.sources.tables import read_input


def predict_listing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price per square foot for newer listings and those without a rate."""
    return valuation.predict_listing_rate(Silver.read(spark, data_dir))


def predict_most_contacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each newer or unlabelled listing is among the most contacted."""
    return demand.predict_most_contacted(Silver.read(spark, data_dir))


def infer_missing_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the locality from coordinates for newer listings and those without a locality."""
    return localities.infer_missing_locality(
        read_input(spark, data_dir, "silver_properties")
    )


def segment_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster localities into five market segments by price level, amenities and ready-to-move supply."""
    return localities.segment_localities(Silver.read(spark, data_dir))


def locality_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly price index that controls for changes in locality mix."""
    return price_index.locality_adjusted_price_index(
        read_input(spark, data_dir, "silver_properties")
    )
