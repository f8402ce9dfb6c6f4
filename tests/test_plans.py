"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from propstar.jobs import bronze, gold, history, market, silver
from propstar.operators.joins import skew_safe_join
from propstar.plans.bronze import split_listings
from propstar.plans.documents import parse_feed
from propstar.plans.flatten import flatten
from propstar.plans.history import clean_history
from propstar.sources.tables import read_input
from tests.support import get_data_dir, logged_events, get_physical_plan, settings


@pytest.fixture
def folder():
    return get_data_dir("sf0.01")


@pytest.mark.parametrize(
    "job",
    [
        silver.parse_listing_prices,
        silver.parse_listing_dates,
        silver.clean_listing_text,
        silver.extract_sellers,
        history.history_bedrooms_and_flags,
        lambda spark, folder: clean_history(
            read_input(spark, folder, "history_listings")
        ),
    ],
)
def test_parsing_avoids_shuffles_and_python_udfs(spark, folder, job):
    assert not re.search("Exchange|Python", get_physical_plan(job(spark, folder)))


def test_child_table_scan_prunes_unused_nested_fields(spark, folder):
    bronze_tables = split_listings(flatten(read_input(spark, folder, "raw_listings")))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        (read_schema,) = re.findall(
            "ReadSchema: (.*)", get_physical_plan(bronze_tables.configurations)
        )
    assert "propertyConfig" in read_schema
    assert not re.search("description|seller|images|amenities", read_schema)


def test_filters_are_pushed_down_to_scan(spark, folder):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(is_under_construction,true)" in get_physical_plan(
            market.possession_schedule(spark, folder)
        )


def test_payload_is_parsed_once(spark, folder):
    accepted_df = parse_feed(read_input(spark, folder, "listing_feed")).filter(
        "accepted"
    )
    assert get_physical_plan(accepted_df).count("parseJson") == 1


@pytest.mark.parametrize(
    ("job", "source", "most_jobs"),
    [
        (bronze.read_listing_feed, "listing_feed", 10),
        (silver.clean_properties, "raw_listings", 10),
        (gold.listings_to_star, "raw_listings", 90),
    ],
)
def test_job_scans_source_once(spark, folder, tmp_path, job, source, most_jobs):
    def count_scans(plan):
        return (f"/{source}.parquet" in plan["metadata"].get("Location", "")) + sum(
            map(count_scans, plan["children"])
        )

    full_path_conf = {"spark.sql.maxMetadataStringLength": "1000"}
    with settings(spark, full_path_conf), logged_events(
        spark, tmp_path / "log"
    ) as events:
        job(spark, folder).collect()
    assert (
        sum(
            count_scans(e["sparkPlanInfo"])
            for e in events
            if e["Event"].endswith("SQLExecutionStart")
        )
        == 1
    )
    assert sum(e["Event"] == "SparkListenerJobStart" for e in events) <= most_jobs


def test_partial_deduplication_runs_before_shuffle(spark, folder):
    _, before_shuffle = get_physical_plan(
        silver.keep_open_price_ranges(spark, folder)
    ).split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_skewed_key_is_split_when_aggregate_is_too_large_to_broadcast(
    spark, as_if_large
):
    df = spark.range(0, 60_000, numPartitions=8).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
    }
    with settings(spark, skew_join_conf):
        joined_df = skew_safe_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_fact_files_are_range_partitioned_and_sorted_by_date_and_locality(
    spark, folder, tmp_path, as_if_large
):
    gold.fact_listings(spark, folder, str(tmp_path))
    parts = sorted(tmp_path.glob("version=1/fact_property_listings.parquet/part-*"))
    keys = [
        key
        for part in parts
        for key in spark.read.parquet(str(part))
        .select("date_key", "locality_key")
        .collect()
    ]
    assert len(parts) > 1
    assert keys == sorted(keys)
