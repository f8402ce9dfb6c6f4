"""Listing filters and column expressions shared across reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propstar.functions.labels import first_matching_value
from propstar.functions.numbers import is_positive
from propstar.functions.text import or_unknown
from propstar.operators.columns import transform_columns
from propstar.operators.rows import drop_null_rows

# Locality names are not unique across cities, so a location needs a composite key.
LOCATION_KEYS = ["city", "locality"]


def filter_valid_rate(properties: DataFrame) -> DataFrame:
    """Rename ``avg_price_per_sqft`` to ``rate`` and keep listings where it is finite and positive."""
    return properties.withColumnRenamed("avg_price_per_sqft", "rate").filter(
        is_positive("rate")
    )


def filter_valid_rate_and_location(properties: DataFrame) -> DataFrame:
    """Keep listings with a valid ``rate`` and a non-null city and locality."""
    return drop_null_rows(filter_valid_rate(properties), *LOCATION_KEYS)


def fill_unknown_location(properties: DataFrame) -> DataFrame:
    """Fill missing city and locality values with ``Unknown``."""
    return transform_columns(properties, LOCATION_KEYS, or_unknown)


def is_plausible_rate(rate_col: str = "rate") -> Column:
    """Check that the rate is in a plausible range. Data entry errors fall far outside it and would distort a mean."""
    return F.col(rate_col).between(100, 100_000)


def is_active() -> Column:
    """Check whether the listing is active, treating null as active."""
    return F.coalesce("is_active_property", F.lit(True))


def grouping_level(level_names: Mapping[int, str]) -> Column:
    """Return a ``level`` column that labels each rollup or cube row based on its grouping ID."""
    return first_matching_value(
        (
            (F.grouping_id() == grouping_id, name)
            for grouping_id, name in level_names.items()
        ),
        None,
    ).alias("level")
