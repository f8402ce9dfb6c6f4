"""Supply reports: builder market share, new listings, possession schedules and inventory ageing."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propstar.defaults import AS_OF
from propstar.functions.dates import age_in_days, fiscal_period, to_utc_date
from propstar.functions.labels import status_name
from propstar.functions.text import to_lookup_key
from propstar.operators.joins import skew_safe_join
from propstar.operators.ordering import rank_within
from propstar.operators.rows import drop_null_rows
from propstar.plans.dimensions import Calendar
from propstar.plans.facts import with_fact_row_count
from propstar.reports.common import (
    LOCATION_KEYS,
    grouping_level,
    is_active,
    fill_unknown_location,
)
from propstar.runtime import checkpoint


def builder_market_share(properties: DataFrame, status: DataFrame) -> DataFrame:
    """Count listings, localities and RERA-approved listings per city and builder, with market share and city rank."""
    listings = drop_null_rows(properties, "city", "seller_name").join(
        status, "id", "left"
    )
    builder_stats = checkpoint(
        listings.groupBy("city", to_lookup_key("seller_name").alias("builder")).agg(
            F.count("*").alias("listings"),
            F.count_distinct("locality").alias("localities"),
            F.count_if("is_rera_approved").alias("approved_listings"),
        )
    )
    city_totals = builder_stats.groupBy("city").agg(
        F.sum("listings").alias("city_listings")
    )
    ranked = skew_safe_join(
        rank_within(builder_stats, ["city"], "listings", "city_rank"),
        city_totals,
        ["city"],
    )
    return ranked.selectExpr(
        *builder_stats.columns, "listings / city_listings AS share", "city_rank"
    )


def fiscal_supply_rollup(
    properties: DataFrame, configurations: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Roll up new listings by city, fiscal year and quarter. Each listing counts once, not once per configuration."""
    posted_date = F.coalesce(to_utc_date("posted_date"), F.lit(as_of))
    fiscal_year, fiscal_quarter = fiscal_period(posted_date)
    listings = with_fact_row_count(
        fill_unknown_location(properties).filter(posted_date.between(*Calendar())),
        configurations,
    )
    with_fiscal_period = listings.withColumns(
        {"fiscal_year": fiscal_year, "fiscal_quarter": fiscal_quarter}
    )
    totals = with_fiscal_period.rollup("city", "fiscal_year", "fiscal_quarter").agg(
        grouping_level(
            {0b000: "quarter", 0b001: "year", 0b011: "city", 0b111: "total"}
        ),
        F.count("*").alias("listings"),
        F.sum("fact_rows").alias("fact_rows"),
        F.avg("min_price").alias("mean_min_price"),
    )
    return totals.select(
        "level",
        "city",
        "fiscal_year",
        "fiscal_quarter",
        "listings",
        "fact_rows",
        "mean_min_price",
    )


def possession_schedule(
    properties: DataFrame, status: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Count projects under construction by locality and possession quarter, with a running total."""
    with_possession_date = drop_null_rows(
        fill_unknown_location(properties), "possession_date"
    )
    projects = with_possession_date.join(
        status.filter("is_under_construction"), "id", "left_semi"
    )
    quarterly_counts = projects.groupBy(
        *LOCATION_KEYS, F.trunc("possession_date", "quarter").alias("due_quarter")
    ).agg(
        F.count("*").alias("listings"),
        F.count_if(F.col("possession_date") < as_of).alias("overdue"),
    )
    cumulative_window = Window.partitionBy(*LOCATION_KEYS).orderBy("due_quarter")
    return quarterly_counts.withColumn(
        "running_listings", F.sum("listings").over(cumulative_window)
    )


def inventory_ageing(
    properties: DataFrame, status: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Summarize days on market for active listings, by locality and construction status."""
    age = age_in_days("posted_date", as_of)
    listings = (
        fill_unknown_location(properties).filter(is_active()).join(status, "id", "left")
    )
    return listings.groupBy(*LOCATION_KEYS, status_name().alias("status_name")).agg(
        F.count("*").alias("listings"),
        F.count_if(age <= 90).alias("up_to_90"),
        F.count_if(age.between(91, 365)).alias("up_to_365"),
        F.count_if(age > 365).alias("over_365"),
        F.avg(age).alias("mean_days"),
        F.max(age).alias("max_days"),
    )
