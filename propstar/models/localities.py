"""Infer localities from listing coordinates and cluster localities into market segments."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propstar.defaults import TRAINING_CUTOFF
from propstar.functions.geo import cell_neighbourhood, grid_cell, has_valid_coordinates
from propstar.functions.labels import count_flags, is_set
from propstar.models.additive import posted_before
from propstar.operators.joins import skew_safe_join
from propstar.operators.ordering import group_median
from propstar.operators.rows import first_per_key
from propstar.plans.silver import Silver
from propstar.reports.common import LOCATION_KEYS, filter_valid_rate_and_location
from propstar.runtime import checkpoint, materialize
from propstar.schemas import AMENITY_FLAGS

# Grid resolutions in cells per degree, giving cell sizes from about 200 m to 14 km.
_RESOLUTIONS = (512, 256, 128, 32, 8)

# A listing's vote weight in its own cell, halved per grid step. Also the smoothing term in the confidence denominator.
_OWN_VOTES = 4

_SEGMENT_FEATURES = ["log_rate", "amenity_mean", "ready_share"]


def _with_grid_cells(listings: DataFrame) -> DataFrame:
    geolocated = listings.filter(has_valid_coordinates()).withColumn(
        "resolution", F.explode(F.lit(list(_RESOLUTIONS)))
    )
    return geolocated.withColumns(grid_cell(F.col("resolution")))


def infer_missing_locality(
    properties: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on listings posted before ``cutoff`` that have a locality, and predict the locality of all other listings.

    Training listings cast weighted votes in nearby grid cells at several resolutions. The prediction is the top-voted
    locality in the listing's highest-confidence cell, falling back to the city's mode and then to the global mode.
    """
    is_train = posted_before(cutoff) & F.isnotnull("locality")
    train_df = properties.filter(is_train)
    scoring_df = properties.filter(~is_train)

    cell_keys = ["resolution", "cell_y", "cell_x"]
    counts = _with_grid_cells(train_df).groupBy(*cell_keys, "locality").count()
    neighbours = counts.select(
        "resolution", "locality", "count", F.inline(cell_neighbourhood())
    ).groupBy(*cell_keys, "locality")
    votes = neighbours.agg(
        F.expr(f"sum(count * shiftright({_OWN_VOTES}, steps)) AS votes")
    )
    winners = votes.groupBy(*cell_keys).agg(
        F.max(F.struct("votes", "locality"))["locality"].alias("winner"),
        (F.max("votes") / (F.sum("votes") + _OWN_VOTES)).alias("confidence"),
    )
    candidates = skew_safe_join(
        _with_grid_cells(scoring_df).select("id", *cell_keys),
        materialize(winners, "winners"),
        cell_keys,
    ).groupBy("id")
    grid_predictions = candidates.agg(
        F.max(F.struct("confidence", "resolution", "winner"))["winner"].alias("by_map")
    )

    frequency_order = [F.desc("count"), "locality"]
    city_modes = first_per_key(
        train_df.groupBy(*LOCATION_KEYS).count(), ["city"], frequency_order
    )
    global_mode = (
        train_df.groupBy("locality")
        .count()
        .orderBy(*frequency_order)
        .limit(1)
        .select("locality")
        .scalar()
    )

    listings = scoring_df.select(
        "id", "city", F.col("locality").alias("actual_locality")
    ).join(grid_predictions, "id", "left")
    predicted = F.coalesce("by_map", "locality", global_mode).alias(
        "predicted_locality"
    )
    return skew_safe_join(listings, city_modes, ["city"]).select(
        "id", "actual_locality", predicted
    )


def locality_profiles(silver: Silver, min_listings: int = 3) -> DataFrame:
    """Compute the log median rate, mean amenity count and ready-to-move share of each locality with enough listings."""
    listings = filter_valid_rate_and_location(silver.properties)
    with_flags = listings.join(silver.status, "id", "left").join(
        silver.amenities, "id", "left"
    )
    means = with_flags.groupBy(*LOCATION_KEYS).agg(
        F.avg(count_flags(AMENITY_FLAGS)).alias("amenity_mean"),
        F.avg(is_set("is_ready_to_move").cast("int")).alias("ready_share"),
    )
    medians = group_median(listings, LOCATION_KEYS, "rate").filter(
        F.col("count") >= min_listings
    )
    return (
        medians.join(means, LOCATION_KEYS)
        .withColumn("log_rate", F.log("median"))
        .select(*LOCATION_KEYS, *_SEGMENT_FEATURES)
    )


def segment_localities(
    silver: Silver, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each locality profile a ``segment`` using k-means on features scaled to unit variance."""
    profiles = checkpoint(locality_profiles(silver))
    stddevs = (
        profiles.agg(*(F.stddev_pop(name).alias(name) for name in _SEGMENT_FEATURES))
        .first()
        .asDict()
    )
    scaled = {
        f"scaled_{name}": F.col(name) / stddev
        for name, stddev in stddevs.items()
        if (stddev or 0) > 1e-12
    }
    if not scaled:
        return profiles.withColumn("segment", F.lit(0))
    features_df = VectorAssembler(
        inputCols=list(scaled), outputCol="features"
    ).transform(profiles.withColumns(scaled))
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).select(*profiles.columns, "segment")
