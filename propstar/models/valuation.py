"""Estimate a fair price per square foot by modelling its log as the sum of location, seller and property effects."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propstar.defaults import TRAINING_CUTOFF
from propstar.functions.dates import age_in_days
from propstar.functions.numbers import positive_or_null
from propstar.functions.text import to_lookup_key
from propstar.models.additive import (
    add_group_effect,
    add_linear_part,
    flag_features,
    posted_before,
)
from propstar.plans.silver import Silver
from propstar.runtime import materialize
from propstar.schemas import AMENITY_FLAGS, STATUS_FLAGS

# Keywords identifying unit categories that are priced differently from flats.
_CATEGORIES = ("villa", "house", "penthouse", "plot", "office", "shop", "warehouse")

# Prior weight for each grouping level, as a pseudo-count of average listings.
_CITY_PRIOR = 2.0
_LOCALITY_PRIOR = 1.0
_BUILDER_PRIOR = 10.0

# Fraction of training rates in each tail that are treated as data entry errors and winsorised.
_TAIL_FRACTION = 0.02


def _clip(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _build_features(silver: Silver, cutoff: date) -> tuple[DataFrame, list[str]]:
    """Return the listings with non-null numeric features, none derived from price, and the feature column names."""
    indicators = {
        f"{word}_share": F.col("config_category").rlike(rf"(?i)\b{word}\b").cast("int")
        for word in _CATEGORIES
    }
    category_shares = silver.configurations.groupBy("id").agg(
        *(F.avg(flag).alias(name) for name, flag in indicators.items())
    )
    features = {
        **flag_features([*STATUS_FLAGS, *AMENITY_FLAGS, "seller_is_paid"]),
        **{name: F.coalesce(name, F.lit(0.0)) for name in indicators},
        "years_old": _clip(age_in_days("posted_date", cutoff) / 365.25, -2.0, 10.0),
        "rooms": _clip(F.coalesce("bedrooms", F.lit(0)), 0, 8),
        "log_size": _clip(
            F.log(F.coalesce(positive_or_null("min_size"), F.lit(1_200.0))), 5.0, 10.0
        ),
    }
    listings = silver.properties
    for attributes_df in (category_shares, silver.status, silver.amenities):
        listings = listings.join(attributes_df, "id", "left")
    return listings.withColumns(features), list(features)


def predict_listing_rate(silver: Silver, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Train on listings posted before ``cutoff`` with a positive rate, and return ``predicted_rate`` for the rest."""
    listings, feature_cols = _build_features(silver, cutoff)
    rate = positive_or_null("avg_price_per_sqft")
    label = F.when(posted_before(cutoff), F.log(rate))
    columns = {
        "builder": to_lookup_key("seller_name"),
        "actual_rate": rate,
        "label": label,
    }
    df = materialize(
        listings.withColumns(columns).select(
            "id", "city", "locality", *columns, *feature_cols
        ),
        "features",
    )

    quantiles = df.approxQuantile(
        "label", [_TAIL_FRACTION, 0.5, 1 - _TAIL_FRACTION], _TAIL_FRACTION / 20
    )
    if not quantiles:
        return df.select(
            "id", "actual_rate", F.lit(None).cast("double").alias("predicted_rate")
        )
    low, median, high = quantiles

    residual = F.col("label") - F.col("score")
    weight = F.lit(1.0)
    df = df.withColumns(
        {"label": _clip(F.col("label"), low, high), "score": F.lit(median)}
    )
    df = add_group_effect(df, ["city"], residual, weight, _CITY_PRIOR)
    df = add_group_effect(df, ["city", "locality"], residual, weight, _LOCALITY_PRIOR)
    df = add_linear_part(
        df, feature_cols, residual, LinearRegression(solver="normal", regParam=0.001)
    )
    df = add_group_effect(df, ["builder"], residual, weight, _BUILDER_PRIOR)

    predicted = F.exp(_clip(F.col("score"), low - 1, high + 1))
    return df.filter("label IS NULL").select(
        "id", "actual_rate", predicted.alias("predicted_rate")
    )
