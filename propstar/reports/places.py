"""Reports on the places that listings advertise as nearby."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propstar.functions.labels import accessibility_score, first_matching_value
from propstar.functions.numbers import is_finite
from propstar.operators.ordering import group_median, rank_within
from propstar.operators.rows import drop_null_rows
from propstar.reports.common import LOCATION_KEYS, filter_valid_rate
from propstar.runtime import checkpoint

_LANDMARK = ["place_type", "place_name"]

# Inclusive upper bound in km for each distance band, and the place type for each nearest-distance column.
_DISTANCE_BANDS = {"walk": 1, "near": 5, "mid": 10}
_NEAREST_PLACE_TYPES = {
    "hospital_km": "hospital",
    "school_km": "school",
    "metro_km": "metro station",
}


def _min_distances(places: DataFrame) -> DataFrame:
    """Return the minimum valid distance for each listing and place."""
    valid_places = places.filter((F.col("distance_km") >= 0) & is_finite("distance_km"))
    return valid_places.groupBy("id", *_LANDMARK).agg(
        F.min("distance_km").alias("distance_km")
    )


def listing_accessibility(properties: DataFrame, places: DataFrame) -> DataFrame:
    """Compute each listing's accessibility score, locality rank, and nearest hospital, school and metro distances."""
    distances = _min_distances(places.withColumn("place_type", F.lower("place_type")))
    accessibility = distances.groupBy("id").agg(
        F.count("*").alias("places"),
        F.sum(accessibility_score("place_type", "distance_km", ignore_case=True)).alias(
            "total_score"
        ),
        *(
            F.min(
                F.when(F.col("place_type") == place_type, F.col("distance_km"))
            ).alias(output_col)
            for output_col, place_type in _NEAREST_PLACE_TYPES.items()
        ),
    )
    listings = properties.select("id", *LOCATION_KEYS).join(accessibility, "id", "left")
    listings = checkpoint(listings.fillna(0, ["places", "total_score"]))
    return rank_within(listings, LOCATION_KEYS, "total_score", "locality_rank").drop(
        *LOCATION_KEYS
    )


def landmark_price_profile(properties: DataFrame, places: DataFrame) -> DataFrame:
    """Return the listing count, median rate and closest listing per landmark and distance band."""
    band = first_matching_value(
        (
            (F.col("distance_km") <= max_km, name)
            for name, max_km in _DISTANCE_BANDS.items()
        ),
        "far",
    )
    rates = filter_valid_rate(properties).select("id", "rate")
    distances = _min_distances(drop_null_rows(places, *_LANDMARK))
    mentions = checkpoint(distances.join(rates, "id").withColumn("band", band))

    group_keys = [*_LANDMARK, "band"]
    closest_listings = mentions.groupBy(*group_keys).agg(
        F.min(F.struct("distance_km", "id"))["id"].alias("closest_id")
    )
    medians = group_median(
        mentions, group_keys, "rate", "median_rate"
    ).withColumnRenamed("count", "listings")
    return medians.join(closest_listings, group_keys)


def frequent_nearby_places(places: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return landmarks that account for at least ``min_share`` of all mentions.

    Partial aggregation before the shuffle makes exact counts about as cheap as a sketch.
    """
    valid_places = drop_null_rows(places, *_LANDMARK)
    counts = valid_places.groupBy(*_LANDMARK).agg(F.count("*").alias("mentions"))
    return counts.filter(
        F.col("mentions") / valid_places.agg(F.count("*")).scalar() >= min_share
    )
