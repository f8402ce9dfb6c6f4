"""Geospatial reports based on coordinates rather than place names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propstar.functions.geo import (
    cell_neighbourhood,
    distance_metres,
    grid_cell,
    has_valid_coordinates,
)
from propstar.functions.text import folded, normalize_alphanumeric
from propstar.operators.components import label_components
from propstar.operators.joins import skew_safe_join
from propstar.operators.ordering import group_median
from propstar.operators.proximity import nearest, proximity_links
from propstar.operators.rows import drop_null_rows
from propstar.reports.common import is_plausible_rate, filter_valid_rate
from propstar.reports.history import distinct_offers
from propstar.runtime import materialize

_COORDINATES = ("latitude", "longitude")


def misplaced_listings(properties: DataFrame, max_km: float = 50) -> DataFrame:
    """Return listings whose coordinates are invalid or more than ``max_km`` from their city's median coordinates."""
    valid_listings = drop_null_rows(properties, "city").filter(has_valid_coordinates())
    medians = group_median(
        valid_listings.unpivot("city", _COORDINATES, "axis", "degrees"),
        ["city", "axis"],
        "degrees",
    )
    centres = medians.groupBy("city").agg(
        *(
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(
                f"centre_{axis}"
            )
            for axis in _COORDINATES
        )
    )
    centre_distance_km = (
        distance_metres(_COORDINATES, ("centre_latitude", "centre_longitude")) / 1000
    )
    with_distance = skew_safe_join(properties, centres, ["city"])
    with_distance = with_distance.withColumn(
        "distance_km", F.when(has_valid_coordinates(), centre_distance_km)
    )
    reason = (
        F.when(F.col("distance_km") > max_km, "far")
        .when(has_valid_coordinates(), None)
        .otherwise("invalid")
    )
    return with_distance.select(
        "id", "city", reason.alias("reason"), "distance_km"
    ).filter("reason IS NOT NULL")


def map_grid_prices(
    properties: DataFrame, export: DataFrame, cells_per_degree: int = 128
) -> DataFrame:
    """Compute the listing count, mean rate and 3x3 neighbourhood mean rate per source and grid cell."""
    current = filter_valid_rate(properties).select(
        *_COORDINATES, "rate", F.lit("current").alias("source")
    )
    historical = distinct_offers(export, *_COORDINATES, "rate").withColumn(
        "source", F.lit("past")
    )
    offers = current.unionByName(historical).filter(
        has_valid_coordinates() & is_plausible_rate()
    )

    group_keys = ["source", "cell_y", "cell_x"]
    offers_by_cell = offers.withColumns(grid_cell(cells_per_degree)).groupBy(
        *group_keys
    )
    cell_totals = offers_by_cell.agg(
        F.count("*").alias("listings"), F.sum("rate").alias("total")
    )
    neighbourhoods = cell_totals.select(
        "source", "listings", "total", F.inline(cell_neighbourhood())
    ).groupBy(*group_keys)
    return neighbourhoods.agg(
        F.expr("max(listings) FILTER (WHERE steps = 0) AS listings"),
        F.expr("max(total / listings) FILTER (WHERE steps = 0) AS mean_rate"),
        F.expr("sum(total) / sum(listings) AS smoothed_rate"),
    ).filter("mean_rate IS NOT NULL")


def nearest_comparables(
    properties: DataFrame, top_n: int = 5, max_metres: int = 2_000
) -> DataFrame:
    """Find each listing's nearest neighbours with the same bedroom count, and the ratio of its rate to theirs."""
    listings = filter_valid_rate(properties).filter(
        (F.col("bedrooms") >= 1) & has_valid_coordinates()
    )
    pairs = nearest(
        listings, listings, "bedrooms", top_n, max_metres, exclude_self=True
    )
    rates = listings.select("id", "rate")
    pairs_with_rates = pairs.join(rates, "id").join(
        rates.toDF("target_id", "target_rate"), "target_id"
    )
    return pairs_with_rates.selectExpr(
        "id",
        "position",
        "target_id AS comparable_id",
        "distance_m",
        "rate / target_rate AS rate_ratio",
    )


def match_history_to_listings(
    export: DataFrame, properties: DataFrame, max_metres: int = 300
) -> DataFrame:
    """Match each historical property to the same builder's nearest current listing within ``max_metres``, if any."""

    def select_builder_points(
        df: DataFrame, id_col: str, builder_col: str
    ) -> DataFrame:
        points = df.select(
            F.col(id_col).alias("id"),
            folded(builder_col).alias("builder"),
            *_COORDINATES,
        )
        return points.filter(
            F.isnotnull("id") & (F.col("builder") != "") & has_valid_coordinates()
        )

    offers = select_builder_points(export, "property_id", "builder_name")
    matches = nearest(
        offers,
        select_builder_points(properties, "id", "seller_name"),
        "builder",
        1,
        max_metres,
    )
    return matches.selectExpr("id AS property_id", "target_id AS id", "distance_m")


def duplicate_project_groups(properties: DataFrame, max_metres: int = 200) -> DataFrame:
    """Assign each listing to a duplicate group using connected components.

    Listings are linked if they share a brochure URL, or have the same normalized name and are within ``max_metres``.
    """
    with_brochure = properties.filter("brochure_url != ''").select("id", "brochure_url")
    min_id_per_brochure = with_brochure.groupBy("brochure_url").agg(
        F.min("id").alias("first_id")
    )
    brochure_edges = skew_safe_join(
        with_brochure, min_id_per_brochure, ["brochure_url"]
    ).select("id", "first_id")

    with_name = properties.withColumn("name", normalize_alphanumeric("name")).filter(
        "name != ''"
    )
    proximity_edges = proximity_links(
        with_name.filter(has_valid_coordinates()), "name", max_metres
    )

    components = label_components(
        properties.select("id"), "id", brochure_edges.union(proximity_edges)
    )
    return components.toDF("id", "group_id", "group_size")


def dense_micro_markets(
    export: DataFrame, cells_per_degree: int = 256, min_properties: int = 3
) -> DataFrame:
    """Find grid cells with at least ``min_properties`` distinct properties and cluster adjacent cells into markets."""
    valid_offers = drop_null_rows(export, "property_id").filter(has_valid_coordinates())
    offers_by_cell = valid_offers.withColumns(grid_cell(cells_per_degree)).groupBy(
        "cell_y", "cell_x"
    )
    cell_counts = offers_by_cell.agg(
        F.count_distinct("property_id").alias("property_count")
    )

    # Cell IDs are row-major. A padding column keeps the end of a row from being adjacent to the start of the next.
    min_y = -90 * cells_per_degree
    min_x = -180 * cells_per_degree
    width = 360 * cells_per_degree + 2
    cell_id = (F.col("cell_y").cast("bigint") - min_y) * width + F.col("cell_x") - min_x
    dense_cells = materialize(
        cell_counts.filter(F.col("property_count") >= min_properties).withColumn(
            "cell", cell_id
        ),
        "cells",
    )

    forward_neighbour = F.explode(
        F.array(
            *(F.col("cell") + offset for offset in (1, width - 1, width, width + 1))
        )
    )
    edges = dense_cells.select(
        F.col("cell").alias("behind"), forward_neighbour.alias("cell")
    ).join(dense_cells, "cell", "left_semi")
    return label_components(dense_cells, "cell", edges).selectExpr(
        *cell_counts.columns,
        f"int(component div {width} + {min_y}) AS market_y",
        f"int(component % {width} + {min_x}) AS market_x",
        "component_size AS market_cells",
    )
