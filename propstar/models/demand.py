"""Predict which listings buyers contact most, using logistic regression with per-seller effects."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propstar.defaults import TRAINING_CUTOFF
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

# Prior precision (inverse variance) of the seller effects on the log-odds scale.
_BUILDER_PRIOR = 2.0


def predict_most_contacted(silver: Silver, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Train on labelled listings posted before ``cutoff`` and predict a ``probability`` for all other listings."""
    features = flag_features([*STATUS_FLAGS, *AMENITY_FLAGS, "seller_is_paid"])
    columns = {
        "builder": to_lookup_key("seller_name"),
        "actual": F.col("is_most_contacted"),
        "label": F.when(
            posted_before(cutoff), F.col("is_most_contacted").cast("double")
        ),
        "score": F.lit(0.0),
        **features,
    }
    listings = silver.properties.join(silver.status, "id", "left").join(
        silver.amenities, "id", "left"
    )
    df = materialize(listings.withColumns(columns).select("id", *columns), "features")

    base_rate = df.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        probability = F.lit(base_rate).cast("double")
    else:
        probability = 1 / (1 + F.exp(-F.col("score")))
        df = add_linear_part(
            df,
            list(features),
            F.col("label"),
            LogisticRegression(regParam=0.01, tol=1e-4),
        )
        # Dividing the residual by the variance gives one Newton step for the seller's log-odds.
        residual = F.col("label") - probability
        variance = probability * (1 - probability)
        df = add_group_effect(df, ["builder"], residual, variance, _BUILDER_PRIOR)
    return df.filter("label IS NULL").select(
        "id", "actual", probability.alias("probability")
    )
