"""Reports on listing price changes and turnover across crawls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propstar.functions.numbers import is_positive
from propstar.operators.ordering import value_versions
from propstar.operators.rows import drop_null_rows


def price_observations(records: DataFrame) -> DataFrame:
    """Keep records with a listing ID, a scrape timestamp and a finite, positive ``min_price``."""
    return drop_null_rows(records, "id", "scraped_at").filter(is_positive("min_price"))


def listing_price_versions(records: DataFrame) -> DataFrame:
    """Return each listing's price history, with validity periods and the ratio to the previous price."""
    versions = value_versions(
        price_observations(records), "id", "min_price", "scraped_at", "record_id"
    )
    return versions.withColumn(
        "price_ratio", F.col("min_price") / F.col("previous_value")
    ).drop("previous_value")


def crawl_turnover(records: DataFrame) -> DataFrame:
    """Count listings per crawl that are new, retained from the previous crawl, returning after a gap, or removed.

    Both windows run over counts pre-aggregated to one row per crawl, so a listing with many records causes no skew.
    """
    record_counts = records.groupBy("id", "crawl_date").count()
    previous_seen_date = F.lag("crawl_date").over(
        Window.partitionBy("id").orderBy("crawl_date")
    )
    cohorts = (
        record_counts.withColumn("seen_before", previous_seen_date)
        .groupBy("crawl_date", "seen_before")
        .agg(F.sum("count").alias("records"), F.count("id").alias("listings"))
    )
    crawls = cohorts.groupBy("crawl_date").agg(
        F.sum("records").alias("records"),
        F.sum("listings").alias("listings"),
        F.expr("sum(if(seen_before IS NULL, listings, 0)) AS new_listings"),
        F.max(F.struct("seen_before", "listings")).alias("latest_cohort"),
    )

    crawl_window = Window.orderBy("crawl_date")
    is_consecutive = F.col("latest_cohort.seen_before") == F.lag("crawl_date").over(
        crawl_window
    )
    with_retention = crawls.withColumns(
        {
            "kept_listings": F.when(
                is_consecutive, F.col("latest_cohort.listings")
            ).otherwise(0),
            "listings_before": F.lag("listings", default=0).over(crawl_window),
        }
    )
    return with_retention.selectExpr(
        "crawl_date",
        "records",
        "listings",
        "new_listings",
        "kept_listings",
        "listings - new_listings - kept_listings AS returned_listings",
        "listings_before - kept_listings AS gone_listings",
    )
