"""Exact spatial searches whose cost scales with the number of points, regardless of their density.

Points are bucketed into cubic cells and neighbouring cells are paired. The bounding boxes of two cells bound the
distances between their points, which prunes most pairs. The remaining dense pairs are subdivided into cells of half the
size and pruned again. Points are compared only once pairs are small enough. This is the dual-tree search of Gray and
Moore, "'N-Body' Problems in Statistical Learning" (2001), run one level at a time with joins.

Every input needs an ``id`` and valid ``latitude`` and ``longitude``. Only points with the same non-null value in the
column ``on`` are compared. Distances are great-circle distances in whole metres.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propstar.functions.geo import squared_chord_to_metres, to_cartesian
from propstar.operators.joins import skew_safe_join
from propstar.operators.rows import drop_null_rows, top_per_key, union_all
from propstar.runtime import materialize

# Stop subdividing once the dense pairs need at most this many comparisons, as another level would cost more.
COMPARISON_BUDGET = 10_000_000

_AXES = ("x", "y", "z")
_SMALL_CELL_SIZE = 16
_MAX_DEPTH = 32

# Padding on the distance bounds, large enough to absorb floating-point error.
_TOLERANCE_M = 1e-6


def nearest(
    origins: DataFrame,
    targets: DataFrame,
    on: str,
    k: int,
    max_metres: int,
    exclude_self: bool = False,
    budget: int = COMPARISON_BUDGET,
) -> DataFrame:
    """Find the ``k`` nearest targets within ``max_metres`` of each origin.

    Returns ``id``, ``target_id``, ``distance_m`` and ``position``; ties go to the smaller target id. Target ids must
    be unique. Origin ids must also be unique unless ``k`` is 1, in which case an origin may have several locations.

    Origins are deduplicated by coordinates, so the search runs once per distinct location.
    """
    search_k = k + exclude_self
    origin_coords = _to_cartesian(origins, on).withColumn(
        "spot", F.concat_ws(" ", *_AXES, "kind")
    )
    origin_points = materialize(
        origin_coords.select(*_AXES, "kind", F.col("spot").alias("id")).distinct(),
        "spots",
    )
    # Targets at the same location tie on distance, so only those with the smallest ids can be selected.
    candidates = top_per_key(
        _to_cartesian(targets, on), [*_AXES, "kind"], ["id"], search_k
    )
    target_points = materialize(candidates.drop("position"), "targets")

    def prune(pairs: DataFrame) -> DataFrame:
        """Drop target cells that cannot contain any of the ``search_k`` nearest targets for an origin cell."""
        origin_window = Window.partitionBy("origin_cell")
        running_window = origin_window.orderBy("far", "target_first_id").rowsBetween(
            Window.unboundedPreceding, 0
        )
        ranked = pairs.withColumns(
            {
                "targets": F.sum("target_size").over(running_window),
                "cells": F.row_number().over(running_window),
            }
        )
        distance_bound = F.min(F.when(F.col("targets") >= search_k, F.col("far"))).over(
            origin_window
        )
        # Counting only each cell's minimum id gives a second bound, which also holds when distances tie.
        rank_bound = F.min(
            F.when(F.col("cells") == search_k, F.struct("far", "target_first_id"))
        ).over(origin_window)
        bounded = ranked.withColumns(
            {"reach": F.least("reach", distance_bound), "last_needed": rank_bound}
        )
        return bounded.filter(
            "near <= reach AND (last_needed IS NULL OR struct(near, target_first_id) <= last_needed)"
        )

    search = _CellPairSearch(
        origin_points,
        target_points,
        max_metres,
        max_metres + 1,
        max(_SMALL_CELL_SIZE, search_k),
        budget,
        prune,
    )
    top_k = top_per_key(
        search.close_points(), ["id"], ["distance_m", "target_id"], search_k
    )
    neighbours = skew_safe_join(
        origin_coords.select("id", "spot"),
        top_k.withColumnRenamed("id", "spot"),
        ["spot"],
        "inner",
    )
    neighbours = neighbours.select("id", "target_id", "distance_m")
    if exclude_self:
        neighbours = neighbours.filter("id != target_id")
    return top_per_key(neighbours, ["id"], ["distance_m", "target_id"], k)


def proximity_links(
    points: DataFrame, on: str, max_metres: int, budget: int = COMPARISON_BUDGET
) -> DataFrame:
    """Return a sparse edge list with the same connected components as the graph of all pairs within ``max_metres``.

    Cells are small enough that all points in a cell are within range of each other, so each is linked to the cell's
    minimum id. A single edge is then enough to connect two cells.
    """
    cell_side = max_metres / math.sqrt(3)
    bucketed = _to_cartesian(points, on).withColumn("cell", _cell_id(cell_side, 0))
    representatives = bucketed.groupBy("cell").agg(F.min("id").alias("head"))
    members = materialize(
        skew_safe_join(bucketed, representatives, ["cell"]).drop("cell"), "members"
    )
    locations = materialize(
        members.select(*_AXES, "kind", F.col("head").alias("id")).distinct(), "spots"
    )

    def prune(pairs: DataFrame) -> DataFrame:
        """Keep only one subcell pair per top-level cell pair once any is entirely within range."""
        pair_window = Window.partitionBy("origin_first_id", "target_first_id")
        ranked = pairs.filter("origin_first_id < target_first_id").withColumns(
            {
                "surest": F.min("far").over(pair_window),
                "rank": F.row_number().over(pair_window.orderBy("far")),
            }
        )
        return ranked.filter("surest > reach OR rank = 1")

    cross_cell_edges = _CellPairSearch(
        locations, locations, max_metres, cell_side, _SMALL_CELL_SIZE, budget, prune
    ).close_points()
    return members.select("id", "head").union(
        cross_cell_edges.select("id", "target_id")
    )


def _to_cartesian(df: DataFrame, on: str) -> DataFrame:
    coordinates = (
        value.alias(axis) for axis, value in zip(_AXES, to_cartesian(), strict=True)
    )
    return drop_null_rows(df, on).select(
        *coordinates, F.col(on).cast("string").alias("kind"), "id"
    )


def _cell_id(top_side: float, level: int) -> Column:
    """Return a point's cell id after halving the top-level cell side ``level`` times."""
    indices = ", ".join(f"floor({axis} / {top_side / 2**level}D)" for axis in _AXES)
    return F.expr(f"concat_ws(' ', {indices}, {level}, kind)")


def _surface_distance_metres(delta_sql: str, tolerance: float = 0.0) -> Column:
    """Return the great-circle distance in whole metres, given a SQL template for the difference along ``{axis}``."""
    squared_chord = " + ".join(
        f"({delta_sql}) * ({delta_sql})".format(axis=axis) for axis in _AXES
    )
    return F.floor(
        squared_chord_to_metres(F.expr(squared_chord)) + (0.5 + tolerance)
    ).cast("int")


@dataclass(frozen=True)
class _CellPairSearch:
    """A level-by-level dual-tree traversal of cell pairs.

    ``prune`` receives pairs with ``cell``, ``size`` and ``first_id`` columns prefixed by ``origin_`` and ``target_``,
    plus the lower and upper distance bounds ``near`` and ``far``. It drops pairs and may reduce ``reach``, the search
    radius.
    """

    origins: DataFrame
    targets: DataFrame
    max_metres: int
    top_side: float
    small_cell: int
    budget: int
    prune: Callable[[DataFrame], DataFrame]

    def close_points(self) -> DataFrame:
        """Return ``id``, ``target_id`` and ``distance_m`` for in-range points whose cell pairs were not pruned."""
        level, leaf_pairs = 0, []
        pairs = self._pruned(self._neighbouring_cells())
        while (
            level < _MAX_DEPTH
            and (pairs.agg(F.sum("crowding")).first()[0] or 0) > self.budget
        ):
            level += 1
            leaf_pairs.append(pairs.filter("crowding IS NULL"))
            pairs = self._pruned(
                self._halved(pairs.filter("crowding IS NOT NULL"), level)
            )
        return self._compare_points([*leaf_pairs, pairs])

    def _cells(
        self, points: DataFrame, role: str, level: int, *extra_keys: str
    ) -> DataFrame:
        """Return the non-empty cells with their point count, minimum id and bounding box."""
        bounding_box = (
            F.expr(f"{bound}({axis}) AS {role}_{bound}_{axis}")
            for axis in _AXES
            for bound in ("min", "max")
        )
        cells = points.groupBy(
            _cell_id(self.top_side, level).alias(f"{role}_cell"), *extra_keys
        )
        return cells.agg(
            F.count("*").alias(f"{role}_size"),
            F.min("id").alias(f"{role}_first_id"),
            *bounding_box,
        )

    def _neighbouring_cells(self) -> DataFrame:
        """Join top-level cells on coarser blocks, replicating each target to a few blocks instead of all neighbours."""
        margin = self.max_metres + 1
        block_side = 4 * margin
        origin_block = {
            axis: F.floor(F.col(f"origin_min_{axis}") / block_side) for axis in _AXES
        }
        origins = self._cells(self.origins, "origin", 0, "kind").withColumns(
            origin_block
        )
        targets = self._cells(self.targets, "target", 0, "kind")
        for axis in _AXES:
            first_block = F.floor(
                (F.col(f"target_min_{axis}") - margin - self.top_side) / block_side
            )
            last_block = F.floor((F.col(f"target_max_{axis}") + margin) / block_side)
            targets = targets.withColumn(
                axis, F.explode(F.sequence(first_block, last_block))
            )
        return origins.join(targets, [*_AXES, "kind"]).withColumn(
            "reach", F.lit(self.max_metres)
        )

    def _halved(self, pairs: DataFrame, level: int) -> DataFrame:
        """Subdivide each cell pair into the pairs of its non-empty child cells."""
        parents = children = pairs.selectExpr(
            "origin_cell AS origin_parent", "target_cell AS target_parent", "reach"
        )
        for role, points in (("origin", self.origins), ("target", self.targets)):
            parent_key = f"{role}_parent"
            parent_points = points.withColumn(
                parent_key, _cell_id(self.top_side, level - 1)
            )
            parent_points = skew_safe_join(
                parent_points,
                parents.select(parent_key).distinct(),
                [parent_key],
                "left_semi",
            )
            children = children.join(
                self._cells(parent_points, role, level, parent_key), parent_key
            )
        return children

    def _pruned(self, pairs: DataFrame) -> DataFrame:
        """Prune cell pairs and set ``crowding`` to the comparison count for those too dense to compare directly."""
        min_delta = "greatest(origin_min_{axis} - target_max_{axis}, target_min_{axis} - origin_max_{axis}, 0)"
        max_delta = "greatest(origin_max_{axis} - target_min_{axis}, target_max_{axis} - origin_min_{axis})"
        bounded = pairs.withColumns(
            {
                "near": _surface_distance_metres(min_delta, -_TOLERANCE_M),
                "far": _surface_distance_metres(max_delta, _TOLERANCE_M),
            }
        )
        comparisons = F.col("origin_size").cast("double") * F.col("target_size")
        is_dense = (F.col("target_size") > self.small_cell) & (
            comparisons > self.small_cell**2
        )
        candidates = self.prune(bounded.filter("near <= reach")).withColumn(
            "crowding", F.when(is_dense, comparisons)
        )
        return materialize(
            candidates.select("origin_cell", "target_cell", "reach", "crowding"),
            "cell-pairs",
        )

    def _compare_points(self, pairs_by_level: list[DataFrame]) -> DataFrame:
        """Compare each origin with its candidates in one task, so a top-k can drop most before the next shuffle.

        A cell with few targets is never subdivided, regardless of its origin count. Spark splits those origins
        across tasks.
        """

        def get_candidate_points(points: DataFrame, role: str) -> DataFrame:
            names = [f"{role}_{name}" for name in ("cell", "id", *_AXES)]
            return union_all(
                points.select(_cell_id(self.top_side, level), "id", *_AXES)
                .toDF(*names)
                .join(pairs, names[0], "left_semi")
                for level, pairs in enumerate(pairs_by_level)
            )

        candidates = union_all(pairs_by_level).join(
            get_candidate_points(self.targets, "target"), "target_cell"
        )
        point_pairs = skew_safe_join(
            get_candidate_points(self.origins, "origin"),
            candidates,
            ["origin_cell"],
            "inner",
        )
        distances = point_pairs.withColumn(
            "distance_m", _surface_distance_metres("origin_{axis} - target_{axis}")
        )
        return distances.filter("distance_m <= reach").selectExpr(
            "origin_id AS id", "target_id", "distance_m"
        )
