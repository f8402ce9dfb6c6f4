"""Compare each SQL-expressible job with its reference query on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from propstar.jobs import (
    bronze,
    bronze_sql,
    gold,
    gold_sql,
    history,
    history_sql,
    market,
    market_sql,
    silver,
    silver_sql,
    spatial,
    spatial_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import assert_matches_sql, rows

REFERENCE_SQL_BY_JOB = {
    bronze.read_listing_feed: bronze_sql.FEED_OUTCOMES,
    bronze.feed_schema_drift: bronze_sql.FEED_FIELD_TYPES,
    bronze.first_documents: bronze_sql.FIRST_DOCUMENTS,
    bronze.pick_listing_media: bronze_sql.LISTING_MEDIA,
    bronze.load_bronze: bronze_sql.BRONZE_ROWS_PER_ID,
    bronze.register_bronze_tables: bronze_sql.BRONZE_TABLE_SIZES,
    bronze.quarantine_bad_room_counts: bronze_sql.ROOM_COUNT_OUTCOMES,
    bronze.upsert_crawls: bronze_sql.CURRENT_LISTINGS,
    silver.parse_listing_prices: silver_sql.LISTING_PRICES,
    silver.repair_price_ranges: silver_sql.REPAIRED_PRICE_RANGES,
    silver.keep_open_price_ranges: silver_sql.OPEN_PRICE_RANGES,
    silver.unparsed_price_texts: silver_sql.UNPARSED_PRICE_TEXTS,
    silver.parse_listing_sizes: silver_sql.LISTING_SIZES,
    silver.parse_listing_dates: silver_sql.LISTING_DATES,
    silver.clean_listing_text: silver_sql.LISTING_TEXTS,
    silver.extract_sellers: silver_sql.LISTING_SELLERS,
    silver.possession_from_tags: silver_sql.PROMISED_POSSESSION,
    silver.cleaning_funnel: silver_sql.CLEANING_FUNNEL,
    silver.dropped_listings: silver_sql.DROPPED_LISTINGS,
    silver.clean_properties: silver_sql.VALID_LISTINGS,
    silver.clean_configurations: silver_sql.UNIT_TYPES,
    silver.clean_status_flags: silver_sql.STATUS_FLAGS,
    silver.clean_amenity_flags: silver_sql.AMENITY_FLAGS,
    silver.clean_nearby_places: silver_sql.NEARBY_PLACES,
    silver.pivot_all_amenities: silver_sql.AMENITY_COVERAGE,
    silver.impute_price_bounds: silver_sql.FILLED_PRICE_BOUNDS,
    silver.refresh_silver_incrementally: silver_sql.LISTINGS_WITH_CHILDREN,
    upkeep.null_profile: upkeep_sql.NULL_PROFILE,
    upkeep.silver_constraint_audit: upkeep_sql.CONSTRAINT_VIOLATIONS,
    upkeep.delete_city_listings: upkeep_sql.REMAINING_LISTINGS,
    upkeep.publish_silver: upkeep_sql.PUBLISHED_TABLE_SIZES,
    gold.listings_to_star: gold_sql.FACT_ROWS_PER_LISTING,
    gold.load_dimensions: gold_sql.DIMENSION_SIZES,
    gold.dim_date: gold_sql.CALENDAR_WITH_POSTINGS,
    gold.dim_city: gold_sql.CITIES,
    gold.dim_locality: gold_sql.LOCALITIES,
    gold.dim_property_type: gold_sql.PROPERTY_TYPE_USAGE,
    gold.dim_property_status: gold_sql.STATUSES,
    gold.dim_builder: gold_sql.BUILDERS,
    gold.dim_amenities: gold_sql.AMENITY_SETS,
    gold.dim_configuration: gold_sql.CONFIGURATIONS,
    gold.append_new_builders: gold_sql.EXTENDED_BUILDERS,
    gold.fact_listing_members: gold_sql.LISTING_MEMBERS,
    gold.fact_nearby_places: gold_sql.SCORED_PLACES,
    gold.fact_property_history: history_sql.HISTORY_FACTS,
    gold.resolve_dimension_keys: gold_sql.RESOLVED_KEYS,
    gold.shadowed_dimension_members: gold_sql.SHADOWED_MEMBERS,
    gold.gold_constraint_audit: gold_sql.FACT_KEY_VIOLATIONS,
    history.clean_history: history_sql.CLEAN_CITY_HISTORY,
    history.history_bedrooms_and_flags: history_sql.BEDROOMS_AND_FLAGS,
    history.load_staged_history: history_sql.LOADED_RECORDS,
    history.history_monthly_trend: history_sql.MONTHLY_TREND,
    history.locality_appreciation: history_sql.LOCALITY_APPRECIATION,
    market.locality_price_tiers: market_sql.LOCALITY_PRICE_TIERS,
    market.locality_rate_summary: market_sql.LOCALITY_RATE_SUMMARY,
    market.rate_outliers: market_sql.RATE_OUTLIERS,
    market.amenity_status_premium: market_sql.FEATURE_PREMIUMS,
    market.best_value_listings: market_sql.BEST_VALUE_LISTINGS,
    market.configuration_price_mix: market_sql.CONFIGURATION_PRICE_MIX,
    market.builder_market_share: market_sql.BUILDER_MARKET_SHARES,
    market.fiscal_supply_rollup: market_sql.FISCAL_SUPPLY,
    market.possession_schedule: market_sql.POSSESSION_SCHEDULE,
    market.inventory_ageing: market_sql.INVENTORY_AGEING,
    market.listing_accessibility: market_sql.LISTING_ACCESSIBILITY,
    market.landmark_price_profile: market_sql.LANDMARK_PRICE_PROFILES,
    market.frequent_nearby_places: market_sql.FREQUENT_LANDMARKS,
    market.listing_price_versions: market_sql.PRICE_VERSIONS,
    market.crawl_turnover: market_sql.CRAWL_TURNOVER,
    spatial.misplaced_listings: spatial_sql.MISPLACED_LISTINGS,
    spatial.map_grid_prices: spatial_sql.GRID_PRICES,
    spatial.nearest_comparables: spatial_sql.NEAREST_COMPARABLES,
    spatial.match_history_to_listings: spatial_sql.HISTORY_MATCHES,
    spatial.duplicate_project_groups: spatial_sql.PROJECT_GROUPS,
    spatial.dense_micro_markets: spatial_sql.MICRO_MARKETS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, module_data_dir):
    """Run the selected jobs' comparisons concurrently, since a single small job leaves most cores idle."""

    def compare_with_sql(job):
        assert_matches_sql(
            job(spark, module_data_dir), REFERENCE_SQL_BY_JOB[job], module_data_dir
        )

    selected = {
        item.callspec.params["job"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            job: pool.submit(compare_with_sql, job)
            for job in REFERENCE_SQL_BY_JOB
            if job in selected
        }


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()


def test_listing_fact_has_expected_measures_and_unique_keys(spark, module_data_dir):
    fact_df = gold.fact_listings(spark, module_data_dir)
    assert_matches_sql(
        fact_df.drop("listing_key"), gold_sql.LISTING_MEASURES, module_data_dir
    )
    keys = [key for (key,) in rows(fact_df, "listing_key")]
    assert len(set(keys)) == len(keys)
    assert all(key > 0 for key in keys)
