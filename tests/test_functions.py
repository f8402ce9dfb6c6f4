"""Tests for column expressions against hand-computed results. All text is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from propstar.functions import dates, geo, labels, text
from tests.support import rows, create_df


def _format_relative_time(column):
    return dates.format_millis(
        dates.resolve_relative_time(column, datetime(2021, 3, 31))
    )


def test_price_tier_lower_bounds_are_exclusive(spark):
    listings_df = create_df(
        spark, "max_price BIGINT", [(10_000_001,), (10_000_000,), (5_000_000,), (None,)]
    )
    assert listings_df.select(labels.price_tier()).collect() == [
        ("Tier 1",),
        ("Tier 2",),
        ("Tier 3",),
        ("Tier 3",),
    ]


def test_accessibility_scores_with_and_without_case_sensitivity(spark):
    cases = [
        ("Hospital", 2.0, 10, 10),
        ("School", 5.0, 8, 8),
        ("Mall", 0.5, 7, 7),
        ("Park", 0.5, 9, 9),
        ("hospital", 2.0, 6, 10),
        ("Bank", 10.0, 4, 4),
        (None, 10.01, 2, 2),
    ]
    places_df = create_df(spark, "kind STRING, km DOUBLE", [case[:2] for case in cases])
    score_columns = (
        labels.accessibility_score("kind", "km", ignore_case)
        for ignore_case in (False, True)
    )
    assert places_df.select("*", *score_columns).collect() == cases


def test_distances_across_date_line_and_pole(spark):
    coordinate_pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (89.5, 0.0, 89.5, 180.0),
        (0.0, 0.0, 0.0, 180.0),
        (0.0, 0.0, None, 0.0),
    ]
    distance_metres = geo.distance_metres(("a", "b"), ("c", "d"))
    actual = (
        create_df(spark, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE", coordinate_pairs)
        .select(F.round(distance_metres))
        .collect()
    )
    assert actual == [(111_195,), (111_195,), (20_015_087,), (None,)]
