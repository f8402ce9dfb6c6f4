"""Quarterly price index adjusted for locality mix: a least-squares fit of log rate = locality effect + quarter effect.

Locality has high cardinality, so its fixed effects are absorbed by demeaning within each locality, which leaves one
equation per quarter. The conjugate gradient method solves this system with one Spark aggregation per iteration, and
only vectors with one value per quarter are collected to the driver.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propstar.functions.dates import to_utc_date
from propstar.operators.rows import drop_null_rows
from propstar.reports.common import (
    LOCATION_KEYS,
    is_plausible_rate,
    filter_valid_rate_and_location,
)
from propstar.runtime import checkpoint

# Maximum absolute error in a quarter's effect, and therefore the maximum relative error in its index.
_TOLERANCE = 1e-4

Operator = Callable[[np.ndarray], np.ndarray]


def _connected_mask(base_idx: int, num_quarters: int, matvec: Operator) -> np.ndarray:
    """Return a mask of the quarters reachable from the base quarter through shared localities."""
    reachable = np.arange(num_quarters) == base_idx
    while not reachable.all():
        expanded = reachable | (matvec(reachable.astype(float)) != 0)
        if (expanded == reachable).all():
            break
        reachable = expanded
    return reachable


def _solve_conjugate_gradient(
    matvec: Operator, rhs: np.ndarray, free_mask: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve for the effects in ``free_mask`` by preconditioned conjugate gradient, holding the others at zero."""
    effects = np.zeros(len(rhs))
    residual = rhs * free_mask
    direction = residual / weights
    # Error bound: the system is a graph Laplacian where each edge on a path of quarters at most doubles a residual.
    while 2 * free_mask.sum() * np.abs(residual).sum() > _TOLERANCE:
        product = matvec(direction) * free_mask
        residual_norm_sq = residual @ (residual / weights)
        step = residual_norm_sq / (direction @ product)
        effects = effects + step * direction
        residual = residual - step * product
        direction = (
            residual / weights
            + (residual @ (residual / weights)) / residual_norm_sq * direction
        )
    return effects


def locality_adjusted_price_index(properties: DataFrame) -> DataFrame:
    """Compute the listing count and price index per posting quarter, with the highest-volume quarter as base 100.

    The index is null for quarters that are not connected to the base quarter through shared localities.
    """
    listings = drop_null_rows(
        filter_valid_rate_and_location(properties), "posted_date"
    ).filter(is_plausible_rate())
    cells = listings.groupBy(
        *LOCATION_KEYS, F.trunc(to_utc_date("posted_date"), "quarter").alias("quarter")
    ).agg(F.count("*").alias("listings"), F.avg(F.log("rate")).alias("value"))
    # collect_list is bounded: each locality has at most one entry per calendar quarter.
    locality_series = cells.groupBy(*LOCATION_KEYS).agg(
        F.expr("collect_list(struct(quarter, listings, value)) AS cells")
    )
    locality_series = checkpoint(locality_series.select("cells"))

    totals = (
        locality_series.select(F.inline("cells"))
        .groupBy("quarter")
        .agg(F.sum("listings").alias("listings"))
    )
    quarter_counts = dict(
        sorted(totals.select(F.unix_date("quarter"), "listings").collect())
    )
    if not quarter_counts:
        return totals.withColumn("price_index", F.lit(None).cast("double"))

    def lookup_by_quarter(vector: np.ndarray, quarter: Column) -> Column:
        entries = ", ".join(
            f"{day}, double('{float(value)!r}')"
            for day, value in zip(quarter_counts, vector, strict=True)
        )
        return F.expr(f"map({entries})")[F.unix_date(quarter)]

    def sum_deviations(values: Column) -> np.ndarray:
        """Demean the cell values within each locality and sum them per quarter, weighted by listing count."""
        mean_sql = """aggregate(cells, 0D, (total, cell) -> total + cell.listings * cell.value)
                  / aggregate(cells, 0L, (total, cell) -> total + cell.listings)"""
        with_mean = locality_series.select(values.alias("cells")).withColumn(
            "mean", F.expr(mean_sql)
        )
        grouped = with_mean.select("mean", F.inline("cells")).groupBy(
            F.unix_date("quarter")
        )
        quarter_sums = dict(
            grouped.agg(F.expr("sum(listings * (value - mean))")).collect()
        )
        return np.array([quarter_sums[day] for day in quarter_counts])

    def matvec(vector: np.ndarray) -> np.ndarray:
        updated_cells = F.transform(
            "cells",
            lambda cell: cell.withField(
                "value", lookup_by_quarter(vector, cell["quarter"])
            ),
        )
        return sum_deviations(updated_cells)

    weights = np.array(list(quarter_counts.values()), dtype=float)
    base_idx = int(weights.argmax())
    connected = _connected_mask(base_idx, len(quarter_counts), matvec)
    effects = _solve_conjugate_gradient(
        matvec,
        sum_deviations(F.col("cells")),
        connected & (np.arange(len(quarter_counts)) != base_idx),
        weights,
    )
    price_index = lookup_by_quarter(
        np.where(connected, 100 * np.exp(effects), np.nan), F.col("quarter")
    )
    return totals.withColumn("price_index", F.when(~F.isnan(price_index), price_index))
