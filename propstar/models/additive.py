"""Building blocks for additive models: a Spark ML linear term plus regularised effects for high-cardinality categories.

Every step takes a single DataFrame of training and scoring rows and adds its contribution to ``score``. ``label`` is
null outside the training set, which prevents leakage from the scoring rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propstar.functions.dates import start_of_day
from propstar.functions.labels import is_set
from propstar.operators.joins import skew_safe_join
from propstar.operators.rows import drop_null_rows
from propstar.runtime import materialize


def posted_before(cutoff: date) -> Column:
    """Return whether the listing was posted before the UTC cutoff date, or false if its date is null."""
    return is_set(F.col("posted_date") < start_of_day(cutoff))


def flag_features(flags: Sequence[str]) -> dict[str, Column]:
    """Encode each flag as 1.0 or 0.0, imputing 0.5 for nulls."""
    return {flag: F.coalesce(F.col(flag).cast("double"), F.lit(0.5)) for flag in flags}


def add_linear_part(
    df: DataFrame, feature_cols: Sequence[str], target: Column, estimator: Estimator
) -> DataFrame:
    """Fit a linear estimator to ``target`` on the training rows and add its margin to every row's ``score``."""
    train_df = drop_null_rows(df, "label").withColumn("label", target)
    model = estimator.fit(
        VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(
            train_df
        )
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray(), strict=True)
    )
    return df.withColumn("score", sum(terms, F.col("score") + model.intercept))


def add_group_effect(
    df: DataFrame,
    keys: Sequence[str],
    residual: Column,
    weight: Column,
    prior_weight: float,
) -> DataFrame:
    """Add each group's mean training residual to ``score``, shrunk toward zero by the pseudo-count ``prior_weight``."""
    effect = F.sum(residual) / (F.sum(weight) + prior_weight)
    effects = (
        drop_null_rows(df, "label", *keys).groupBy(*keys).agg(effect.alias("effect"))
    )
    joined = skew_safe_join(df, materialize(effects, "effects"), keys)
    return joined.withColumn("score", F.expr("score + coalesce(effect, 0)")).drop(
        "effect"
    )
