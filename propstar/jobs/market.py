"""Market report jobs built on the silver tables and raw crawl data."""

from pyspark.sql import DataFrame, SparkSession

from propstar.plans.silver import Silver
from propstar.reports import crawls, places, pricing, supply
from propstar.sources.tables import read_input


def locality_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listing count and average price by locality and price tier."""
    return pricing.locality_price_tiers(
        read_input(spark, data_dir, "silver_properties")
    )


def locality_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's localities by median price per square foot."""
    return pricing.locality_rate_summary(
        read_input(spark, data_dir, "silver_properties")
    )


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose price per square foot is an outlier for their locality."""
    return pricing.rate_outliers(read_input(spark, data_dir, "silver_properties"))


def amenity_status_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price premium for each amenity and status flag by city."""
    silver = Silver.read(spark, data_dir)
    return pricing.amenity_status_premium(
        silver.properties, silver.status, silver.amenities
    )


def best_value_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each locality's five lowest-rate active, RERA-approved listings with an amenity score of 3 or more."""
    silver = Silver.read(spark, data_dir)
    return pricing.best_value_listings(
        silver.properties, silver.status, silver.amenities
    )


def configuration_price_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices by locality and unit configuration."""
    silver = Silver.read(spark, data_dir)
    return pricing.configuration_price_mix(silver.properties, silver.configurations)


def builder_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each builder's market share, locality count and rank per city."""
    silver = Silver.read(spark, data_dir)
    return supply.builder_market_share(silver.properties, silver.status)


def fiscal_supply_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up new supply by city, fiscal year and quarter, with subtotals."""
    silver = Silver.read(spark, data_dir)
    return supply.fiscal_supply_rollup(silver.properties, silver.configurations)


def possession_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count under-construction listings by locality and possession quarter."""
    silver = Silver.read(spark, data_dir)
    return supply.possession_schedule(silver.properties, silver.status)


def inventory_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days on market for active listings."""
    silver = Silver.read(spark, data_dir)
    return supply.inventory_ageing(silver.properties, silver.status)


def listing_accessibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each listing's accessibility based on its nearby places."""
    silver = Silver.read(spark, data_dir)
    return places.listing_accessibility(silver.properties, silver.nearby_places)


def landmark_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median rate of the listings that mention each landmark, by distance band."""
    silver = Silver.read(spark, data_dir)
    return places.landmark_price_profile(silver.properties, silver.nearby_places)


def frequent_nearby_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the landmarks that listings mention most often."""
    return places.frequent_nearby_places(
        read_input(spark, data_dir, "silver_nearby_places")
    )


def listing_price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listing's price history from its scraped records."""
    return crawls.listing_price_versions(read_input(spark, data_dir, "raw_listings"))


def crawl_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, retained, returning and removed listings in each crawl."""
    return crawls.crawl_turnover(read_input(spark, data_dir, "raw_listings"))
