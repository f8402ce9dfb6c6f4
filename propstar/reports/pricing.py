"""Reports on listing prices by locality, feature and unit configuration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propstar.functions.labels import asking_price, count_flags, is_set, price_tier
from propstar.functions.numbers import finite_or_null, positive_or_null
from propstar.functions.text import or_unknown
from propstar.operators.joins import skew_safe_join
from propstar.operators.ordering import group_median, group_quantiles, rank_within
from propstar.operators.rows import top_per_key
from propstar.reports.common import (
    LOCATION_KEYS,
    is_active,
    filter_valid_rate_and_location,
    fill_unknown_location,
)
from propstar.runtime import checkpoint
from propstar.schemas import AMENITY_FLAGS, STATUS_FLAGS


def locality_price_tiers(properties: DataFrame) -> DataFrame:
    """Compute the listing count, average price and share of listings for each price tier within a locality."""
    listings_by_tier = fill_unknown_location(properties).groupBy(
        *LOCATION_KEYS, price_tier().alias("tier")
    )
    tier_stats = listings_by_tier.agg(
        F.count("*").alias("listings"),
        F.avg(finite_or_null(asking_price())).alias("avg_price"),
    )
    return tier_stats.withColumn(
        "share",
        F.col("listings") / F.sum("listings").over(Window.partitionBy(*LOCATION_KEYS)),
    )


def locality_rate_summary(properties: DataFrame) -> DataFrame:
    """Compute each locality's mean and median rate, plus the median's rank in the city and ratio to the city median."""
    listings = filter_valid_rate_and_location(properties)
    # Duplicate each listing with a null locality, which represents the city-level group.
    exploded = listings.withColumn(
        "locality", F.explode(F.array("locality", F.lit(None)))
    )
    medians = checkpoint(group_median(exploded, LOCATION_KEYS, "rate", "median_rate"))
    city_medians = medians.filter("locality IS NULL").select(
        "city", F.col("median_rate").alias("city_rate")
    )
    ranked = rank_within(
        medians.filter("locality IS NOT NULL"), ["city"], "median_rate", "city_rank"
    )

    means = listings.groupBy(*LOCATION_KEYS).agg(
        F.count("*").alias("listings"), F.avg("rate").alias("mean_rate")
    )
    summary = skew_safe_join(means.join(ranked, LOCATION_KEYS), city_medians, ["city"])
    return summary.selectExpr(
        *LOCATION_KEYS,
        "listings",
        "mean_rate",
        "median_rate",
        "median_rate / city_rate AS city_ratio",
        "city_rank"
    )


def rate_outliers(
    properties: DataFrame, min_listings: int = 5, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return listings whose rate is more than ``iqr_multiplier`` IQRs below their locality's Q1 or above its Q3."""
    listings = filter_valid_rate_and_location(properties).select(
        "id", *LOCATION_KEYS, "rate"
    )
    quartiles = group_quantiles(
        listings, LOCATION_KEYS, "rate", {"q1": 0.25, "q3": 0.75}
    ).filter(F.col("count") >= min_listings)
    rate = F.col("rate")
    q1 = F.col("q1")
    q3 = F.col("q3")
    outlier_side = F.when(rate < q1 - iqr_multiplier * (q3 - q1), "low").when(
        rate > q3 + iqr_multiplier * (q3 - q1), "high"
    )
    return (
        skew_safe_join(listings, quartiles.drop("count"), LOCATION_KEYS, "inner")
        .withColumn("side", outlier_side)
        .filter("side IS NOT NULL")
    )


def amenity_status_premium(
    properties: DataFrame, status: DataFrame, amenities: DataFrame
) -> DataFrame:
    """Compare median rates per city for listings with and without each flag, normalized by the locality median."""
    listings = filter_valid_rate_and_location(properties).select(
        "id", *LOCATION_KEYS, "rate"
    )
    with_median = skew_safe_join(
        listings, group_median(listings, LOCATION_KEYS, "rate"), LOCATION_KEYS
    )
    relative_rates = with_median.selectExpr("id", "city", "rate / median AS relative")
    relative_rates = relative_rates.join(status, "id", "left").join(
        amenities, "id", "left"
    )
    features = relative_rates.unpivot(
        ["city", "relative"], [*STATUS_FLAGS, *AMENITY_FLAGS], "feature", "present"
    )
    feature_medians = group_median(
        features.withColumn("present", is_set("present")),
        ["city", "feature", "present"],
        "relative",
    )
    pivoted = feature_medians.groupBy("city", "feature").agg(
        F.expr("sum(if(present, count, 0)) AS listings_with"),
        F.expr("sum(if(present, 0, count)) AS listings_without"),
        F.expr("max(median) FILTER (WHERE present) AS relative_with"),
        F.expr("max(median) FILTER (WHERE NOT present) AS relative_without"),
    )
    return pivoted.withColumn(
        "premium", F.try_divide("relative_with", "relative_without")
    )


def best_value_listings(
    properties: DataFrame,
    status: DataFrame,
    amenities: DataFrame,
    top_n: int = 5,
    min_amenities: int = 3,
) -> DataFrame:
    """Return the ``top_n`` lowest-rate listings per locality, with each rate's ratio to the locality median.

    Only active, RERA-approved listings with at least ``min_amenities`` amenities qualify.
    """
    listings = filter_valid_rate_and_location(properties)
    amenity_scores = amenities.select(
        "id", count_flags(AMENITY_FLAGS).alias("amenity_score")
    )
    candidates = (
        listings.filter(is_active())
        .join(status.filter("is_rera_approved"), "id", "left_semi")
        .join(amenity_scores.filter(F.col("amenity_score") >= min_amenities), "id")
    )
    top_listings = top_per_key(candidates, LOCATION_KEYS, ["rate", "id"], top_n).join(
        group_median(listings, LOCATION_KEYS, "rate"), LOCATION_KEYS
    )
    return top_listings.selectExpr(
        *LOCATION_KEYS,
        "position",
        "id",
        "rate",
        "amenity_score",
        "rate / median AS median_ratio"
    )


def configuration_price_mix(
    properties: DataFrame, configurations: DataFrame, budget_lakhs: float = 100
) -> DataFrame:
    """Summarize offer counts, price ranges and listings starting within budget, per locality and configuration."""
    min_price, max_price = (
        positive_or_null(F.col(name).cast("double"))
        for name in ("min_price_lakhs", "max_price_lakhs")
    )
    grouped_offers = configurations.distinct().groupBy(
        "id", or_unknown("config_type").alias("config_type")
    )
    listing_stats = grouped_offers.agg(
        F.count("*").alias("offers"),
        F.min(min_price).alias("from_lakhs"),
        F.max(max_price).alias("to_lakhs"),
        F.sum(min_price).alias("start_sum"),
        F.count(min_price).alias("start_count"),
    )
    with_location = listing_stats.join(
        fill_unknown_location(properties).select("id", *LOCATION_KEYS), "id"
    )
    return with_location.groupBy(*LOCATION_KEYS, "config_type").agg(
        F.sum("offers").alias("offers"),
        F.count("*").alias("listings"),
        F.min("from_lakhs").alias("from_lakhs"),
        F.max("to_lakhs").alias("to_lakhs"),
        F.try_divide(F.sum("start_sum"), F.sum("start_count")).alias(
            "mean_start_lakhs"
        ),
        F.count_if(F.col("from_lakhs") <= budget_lakhs).alias("listings_in_budget"),
    )
