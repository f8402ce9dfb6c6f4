"""Reports on the historical export, across all cities."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propstar.defaults import EXPORT_TIMESTAMP
from propstar.functions.dates import relative_time_pattern, resolve_relative_time
from propstar.functions.numbers import is_positive, scrubbed_number
from propstar.functions.text import folded
from propstar.operators.columns import transform_columns, with_pushdown_barrier
from propstar.operators.ordering import group_median
from propstar.operators.rows import drop_null_rows, with_fingerprint
from propstar.reports.common import LOCATION_KEYS, grouping_level, filter_valid_rate

# Sketch sizes: about 0.15% rank error for KLL quantiles, and 0.8% standard error for HLL distinct counts.
_KLL_SIZE = 2_000
_HLL_BITS = 14


def offers_with_valid_rate(export: DataFrame) -> DataFrame:
    """Return export rows with a valid ``rate``, adding trimmed, lowercase ``city`` and ``locality`` columns."""
    with_rate = with_pushdown_barrier(
        export.withColumn("rate", scrubbed_number("price_per_unit_area")), "rate"
    )
    location_columns = {
        "city": folded("city_name"),
        "locality": folded("locality_name"),
    }
    return with_rate.filter(is_positive("rate")).withColumns(location_columns)


def distinct_offers(export: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from :func:`offers_with_valid_rate`, deduplicating on all of the export's columns."""
    return (
        offers_with_valid_rate(with_fingerprint(export))
        .select("fingerprint", *columns)
        .distinct()
        .drop("fingerprint")
    )


def history_monthly_trend(
    export: DataFrame, anchor: datetime = EXPORT_TIMESTAMP
) -> DataFrame:
    """Compute each locality's mean rate by posting month, with month-over-month and year-over-year ratios."""
    with_valid_date = export.filter(
        F.col("posted_on").rlike(relative_time_pattern(quantity="[0-9]{1,3}"))
    )
    month = F.trunc(resolve_relative_time("posted_on", anchor).cast("date"), "month")
    # posted_on has low cardinality, so pre-aggregate on the raw string before parsing it.
    postings = distinct_offers(
        with_valid_date, *LOCATION_KEYS, "posted_on", "rate"
    ).groupBy(*LOCATION_KEYS, "posted_on")
    monthly_rates = (
        postings.agg(F.count("*").alias("offers"), F.sum("rate").alias("total"))
        .groupBy(*LOCATION_KEYS, month.alias("month"))
        .agg(
            F.sum("offers").alias("offers"),
            (F.sum("total") / F.sum("offers")).alias("mean_rate"),
        )
    )
    month_window = Window.partitionBy(*LOCATION_KEYS).orderBy(
        F.year("month") * 12 + F.month("month")
    )

    def ratio_to_prior(months_back: int) -> Column:
        return F.col("mean_rate") / F.max("mean_rate").over(
            month_window.rangeBetween(-months_back, -months_back)
        )

    return monthly_rates.withColumns(
        {"month_ratio": ratio_to_prior(1), "year_ratio": ratio_to_prior(12)}
    )


def locality_appreciation(
    export: DataFrame, properties: DataFrame, years_apart: float = 4
) -> DataFrame:
    """Compute each locality's historical and current median rates, with total and annualized growth factors."""
    historical = distinct_offers(export, *LOCATION_KEYS, "rate").withColumn(
        "is_current", F.lit(False)
    )
    current = transform_columns(
        filter_valid_rate(properties), LOCATION_KEYS, folded
    ).selectExpr(*LOCATION_KEYS, "rate", "true AS is_current")
    combined = historical.unionByName(current).filter("city != '' AND locality != ''")
    medians_by_location = group_median(
        combined, [*LOCATION_KEYS, "is_current"], "rate"
    ).groupBy(*LOCATION_KEYS)
    pivoted = medians_by_location.agg(
        F.expr("sum(if(is_current, 0, count)) AS past_offers"),
        F.expr("sum(if(is_current, count, 0)) AS current_listings"),
        F.expr("max(median) FILTER (WHERE NOT is_current) AS past_rate"),
        F.expr("max(median) FILTER (WHERE is_current) AS current_rate"),
    )
    growth = F.col("current_rate") / F.col("past_rate")
    return pivoted.withColumns(
        {"growth": growth, "yearly_growth": F.pow(growth, 1 / years_apart)}
    )


def approx_rate_quantiles(export: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of the rate per locality, per city and overall.

    KLL sketches are built once per locality, then merged for the city and total levels.
    """
    offers_by_location = drop_null_rows(
        offers_with_valid_rate(export), *LOCATION_KEYS
    ).groupBy(*LOCATION_KEYS)
    locality_sketches = offers_by_location.agg(
        F.count("*").alias("offers"),
        F.kll_sketch_agg_double("rate", _KLL_SIZE).alias("sketch"),
    )
    quantiles = locality_sketches.rollup(*LOCATION_KEYS).agg(
        grouping_level({0b00: "locality", 0b01: "city", 0b11: "total"}),
        F.sum("offers").alias("offers"),
        F.kll_sketch_get_quantile_double(
            F.kll_merge_agg_double("sketch"), F.lit([0.1, 0.5, 0.9])
        ).alias("rates"),
    )
    return quantiles.selectExpr(
        "level",
        *LOCATION_KEYS,
        "offers",
        "rates[0] AS p10",
        "rates[1] AS p50",
        "rates[2] AS p90",
    )


def approx_distinct_supply(export: DataFrame) -> DataFrame:
    """Estimate distinct property and builder counts over a cube of city and property type.

    HLL sketches are built once at the finest grain, then merged for the coarser levels.
    """

    def build_hll_sketch(column: Column) -> Column:
        # HLL sketches ignore empty strings, so hash the values first to count them.
        return F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), _HLL_BITS
        )

    normalized = export.withColumn("city", folded("city_name")).fillna(
        "unknown", ["city", "property_type"]
    )
    base_sketches = normalized.groupBy("city", "property_type").agg(
        F.count("*").alias("rows"),
        build_hll_sketch(F.col("property_id")).alias("properties"),
        build_hll_sketch(folded("builder_name")).alias("builders"),
    )
    estimates = base_sketches.cube("city", "property_type").agg(
        grouping_level({0b00: "city_type", 0b01: "city", 0b10: "type", 0b11: "total"}),
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("properties")).alias("property_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("builders")).alias("builder_estimate"),
    )
    return estimates.select(
        "level",
        "city",
        "property_type",
        "row_count",
        "property_estimate",
        "builder_estimate",
    )


def history_totals(history: DataFrame) -> DataFrame:
    """Compute control totals for the loaded history table, by city and locality."""
    return history.groupBy("city_name", "locality_name").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("property_id").alias("distinct_properties"),
        F.count("price").alias("priced_rows"),
        F.sum("price").alias("total_price"),
        F.sum("size").alias("total_size"),
    )
