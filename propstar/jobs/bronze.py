"""Jobs that ingest scraped documents into the bronze layer."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propstar.functions.numbers import parse_number
from propstar.operators.joins import skew_safe_join
from propstar.operators.quality import counts_by_key, row_counts
from propstar.operators.rows import take_first
from propstar.plans import bronze, documents, flatten
from propstar.plans.crawls import CurrentListings, in_deliveries
from propstar.sources.stores import (
    CatalogStore,
    get_or_create_folder_store,
    save_tables,
)
from propstar.sources.tables import read_input


def read_listing_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write feed documents to a typed table, quarantine malformed payloads and return each record's status."""
    accepted_df, rejected_df = documents.split_feed(
        documents.parse_feed(read_input(spark, data_dir, "listing_feed"))
    )
    tables = save_tables(
        get_or_create_folder_store(spark, output),
        {"documents": accepted_df, "quarantine": rejected_df},
    )
    summary_df = flatten.with_seller(tables["documents"]).select(
        "feed_id",
        F.lit(True).alias("accepted"),
        "id",
        "name",
        F.col("polygons_hash.city.name").alias("city"),
        parse_number(F.get("coords", 0)).alias("latitude"),
        "min_price",
        "is_active_property",
        "seller_name",
        F.array_size("near_by_places").alias("places"),
    )
    quarantined_df = tables["quarantine"].selectExpr("feed_id", "false AS accepted")
    return summary_df.unionByName(quarantined_df, allowMissingColumns=True)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and value types in the feed's documents, and when each appeared."""
    return documents.schema_drift(read_input(spark, data_dir, "listing_feed"))


def first_documents(spark: SparkSession, data_dir: str, count: int = 900) -> DataFrame:
    """Return the first documents in arrival order as a deterministic sample."""
    raw_df = read_input(spark, data_dir, "raw_listings").select(
        "record_id", "id", "name", "price_display_value"
    )
    return take_first(raw_df, count, ["record_id"]).select(
        "record_id", "position", "id", "name", "price_display_value"
    )


def pick_listing_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main image and floor plan URLs from each document."""
    media_df = flatten.with_media(read_input(spark, data_dir, "raw_listings"))
    return media_df.select("record_id", "id", "main_image_url", "floorplan_image_url")


def load_bronze(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the flattened listings, split them into the five bronze tables and return row counts per id."""
    store = get_or_create_folder_store(spark, output)
    flatten.land(
        flatten.flatten(read_input(spark, data_dir, "raw_listings")), store.root
    )
    tables = bronze.load_bronze(flatten.read_landed(spark, store.root), store)

    count_cols = (
        "property_rows",
        "config_rows",
        "tag_rows",
        "amenity_rows",
        "place_rows",
    )
    bathrooms_df = tables.properties.groupBy("id").agg(
        F.max("bathrooms").alias("bathrooms")
    )
    return skew_safe_join(
        counts_by_key(dict(zip(count_cols, tables, strict=True)), "id"),
        bathrooms_df,
        ["id"],
    )


def register_bronze_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Overwrite the five bronze tables in a catalog namespace for SQL access, and return their row counts.

    If the namespace doesn't exist, it is created with ``output`` as its location.
    """
    namespace = namespace or f"bronze_{uuid.uuid4().hex}"
    location = get_or_create_folder_store(spark, output).root
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER({name}) LOCATION {path}",
        name=namespace,
        path=location,
    )
    tables = bronze.split_listings(
        flatten.flatten(read_input(spark, data_dir, "raw_listings"))
    )
    return row_counts(save_tables(CatalogStore(spark, namespace), tables.named()))


def quarantine_bad_room_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid documents, quarantine those with non-numeric room counts and return each record's status."""
    valid_df, invalid_df = bronze.split_by_room_counts(
        read_input(spark, data_dir, "raw_listings")
    )
    tables = save_tables(
        get_or_create_folder_store(spark, output),
        {"passed": valid_df, "quarantine": invalid_df},
    )
    df = tables["passed"].unionByName(tables["quarantine"], allowMissingColumns=True)
    return df.selectExpr(
        "record_id",
        "bedrooms",
        "bathrooms",
        "bad_fields IS NOT NULL AS quarantined",
        "bad_fields",
    )


def upsert_crawls(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Upsert crawls into the current listings table in batches, oldest first. A run can resume after any batch."""
    listings = CurrentListings(spark, get_or_create_folder_store(spark, output).root)
    for batch_df in in_deliveries(
        read_input(spark, data_dir, "raw_listings"), deliveries
    ):
        listings.merge(batch_df)
    return listings.read()
