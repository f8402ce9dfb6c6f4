"""DuckDB SQL equivalents of the jobs in :mod:`propstar.jobs.market`."""

from propstar.jobs import sql_terms as t
from propstar.schemas import AMENITY_FLAGS, STATUS_FLAGS

_LOCATION_COLUMNS = (
    "coalesce(city, 'Unknown') AS city, coalesce(locality, 'Unknown') AS locality"
)
_LOCALITY_WINDOW = "(PARTITION BY city, locality)"

LOCALITY_PRICE_TIERS = f"""
SELECT city, locality, tier, count(*) AS listings, avg(price) FILTER (isfinite(price)) AS avg_price,
       count(*) / sum(count(*)) OVER {_LOCALITY_WINDOW} AS share
FROM (SELECT {_LOCATION_COLUMNS}, {t.TIER} AS tier, coalesce(property_price, (min_price::HUGEINT + max_price) / 2) AS price
      FROM silver_properties)
GROUP BY city, locality, tier
"""

LOCALITY_RATE_SUMMARY = f"""
SELECT city, locality, count(*) AS listings, avg(rate) AS mean_rate, quantile_disc(rate, 0.5) AS median_rate,
       median_rate / any_value(city_rate) AS city_ratio,
       rank() OVER (PARTITION BY city ORDER BY median_rate DESC)::INT AS city_rank
FROM (SELECT *, quantile_disc(rate, 0.5) OVER (PARTITION BY city) AS city_rate FROM {t.LISTINGS_WITH_RATE_AND_LOCALITY})
GROUP BY city, locality
"""

RATE_OUTLIERS = f"""
SELECT id, city, locality, rate, q1, q3,
       CASE WHEN rate < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN rate > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM {t.LISTINGS_WITH_RATE_AND_LOCALITY}
JOIN (SELECT city, locality, quantile_disc(rate, 0.25) AS q1, quantile_disc(rate, 0.75) AS q3
      FROM {t.LISTINGS_WITH_RATE_AND_LOCALITY} GROUP BY ALL HAVING count(*) >= 5) USING (city, locality)
WHERE side IS NOT NULL
"""

FEATURE_PREMIUMS = f"""
WITH features AS (
    SELECT city, ratio, unnest({[*STATUS_FLAGS, *AMENITY_FLAGS]}) AS feature,
           unnest([{", ".join([*STATUS_FLAGS, *AMENITY_FLAGS])}]) IS TRUE AS present
    FROM (SELECT *, rate / quantile_disc(rate, 0.5) OVER {_LOCALITY_WINDOW} AS ratio FROM {t.LISTINGS_WITH_RATE_AND_LOCALITY})
    LEFT JOIN silver_status USING (id) LEFT JOIN silver_amenities USING (id))
SELECT city, feature, count(*) FILTER (present) AS listings_with, count(*) FILTER (NOT present) AS listings_without,
       quantile_disc(ratio, 0.5) FILTER (present) AS relative_with,
       quantile_disc(ratio, 0.5) FILTER (NOT present) AS relative_without, relative_with / relative_without AS premium
FROM features GROUP BY city, feature
"""

BEST_VALUE_LISTINGS = f"""
SELECT city, locality, row_number() OVER (PARTITION BY city, locality ORDER BY rate, id)::INT AS position, id, rate,
       {t.AMENITY_SCORE} AS amenity_score, rate / median_rate AS median_ratio
FROM (SELECT *, quantile_disc(rate, 0.5) OVER {_LOCALITY_WINDOW} AS median_rate FROM {t.LISTINGS_WITH_RATE_AND_LOCALITY})
JOIN silver_status USING (id) JOIN silver_amenities USING (id)
WHERE is_active_property IS NOT FALSE AND is_rera_approved AND amenity_score >= 3
QUALIFY position <= 5
"""

CONFIGURATION_PRICE_MIX = f"""
WITH offers AS (
    SELECT id, config_type,
           CASE WHEN isfinite(min_price_lakhs) AND min_price_lakhs > 0 THEN min_price_lakhs::DOUBLE END AS low,
           CASE WHEN isfinite(max_price_lakhs) AND max_price_lakhs > 0 THEN max_price_lakhs::DOUBLE END AS high
    FROM (SELECT DISTINCT * FROM silver_configurations))
SELECT {_LOCATION_COLUMNS}, coalesce(config_type, 'Unknown') AS config_type, count(*) AS offers,
       count(DISTINCT id) AS listings, min(low) AS from_lakhs, max(high) AS to_lakhs, avg(low) AS mean_start_lakhs,
       count(DISTINCT id) FILTER (low <= 100) AS listings_in_budget
FROM offers JOIN silver_properties USING (id) GROUP BY 1, 2, 3
"""

BUILDER_MARKET_SHARES = f"""
SELECT city, {t.to_lookup_key("seller_name")} AS builder, count(*) AS listings, count(DISTINCT locality) AS localities,
       count(*) FILTER (is_rera_approved) AS approved_listings,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS share,
       rank() OVER (PARTITION BY city ORDER BY count(*) DESC)::INT AS city_rank
FROM silver_properties LEFT JOIN silver_status USING (id)
WHERE city IS NOT NULL AND seller_name IS NOT NULL GROUP BY 1, 2
"""

FISCAL_SUPPLY = f"""
WITH listings AS (
    SELECT coalesce(city, 'Unknown') AS city, coalesce({t.POSTED_DAY}, {t.AS_OF}) AS day, min_price,
           (year(day) - (month(day) < 4)::INT)::INT AS fiscal_year, ((quarter(day) + 2) % 4 + 1)::INT AS fiscal_quarter,
           greatest(1, (SELECT count(*) FROM silver_configurations c WHERE c.id = p.id)) AS units
    FROM silver_properties p WHERE year(day) BETWEEN 2020 AND 2029)
SELECT CASE WHEN city IS NULL THEN 'total' WHEN fiscal_year IS NULL THEN 'city'
            WHEN fiscal_quarter IS NULL THEN 'year' ELSE 'quarter' END AS level,
       city, fiscal_year, fiscal_quarter, count(*) AS listings, sum(units)::BIGINT AS fact_rows,
       avg(min_price) AS mean_min_price
FROM listings GROUP BY ROLLUP (city, fiscal_year, fiscal_quarter) HAVING count(*) > 0
"""

POSSESSION_SCHEDULE = f"""
SELECT *, sum(listings) OVER (PARTITION BY city, locality ORDER BY due_quarter)::BIGINT AS running_listings
FROM (SELECT {_LOCATION_COLUMNS}, date_trunc('quarter', possession_date)::DATE AS due_quarter, count(*) AS listings,
             count(*) FILTER (possession_date < {t.AS_OF}) AS overdue
      FROM silver_properties JOIN silver_status USING (id)
      WHERE is_under_construction AND possession_date IS NOT NULL GROUP BY 1, 2, 3)
"""

INVENTORY_AGEING = f"""
SELECT {_LOCATION_COLUMNS}, {t.STATUS_NAME} AS status_name, count(*) AS listings, count(*) FILTER (age <= 90) AS up_to_90,
       count(*) FILTER (age > 90 AND age <= 365) AS up_to_365, count(*) FILTER (age > 365) AS over_365,
       avg(age) AS mean_days, max(age)::INT AS max_days
FROM (SELECT *, coalesce({t.AS_OF} - {t.POSTED_DAY}, 0) AS age FROM silver_properties)
LEFT JOIN silver_status USING (id) WHERE is_active_property IS NOT FALSE GROUP BY 1, 2, 3
"""

LISTING_ACCESSIBILITY = """
WITH reachable AS (
    SELECT id, lower(place_type) AS kind, place_name, min(distance_km) AS km FROM silver_nearby_places
    WHERE isfinite(distance_km) AND distance_km >= 0 GROUP BY ALL)
SELECT id, count(km) AS places,
       coalesce(sum(CASE WHEN km <= 5 AND kind IN ('hospital', 'school', 'metro station') THEN if(km <= 2, 10, 8)
                         WHEN km <= 3 AND kind IN ('mall', 'restaurant', 'bank') THEN 7
                         ELSE [9, 6, 4, 2][1 + (km > 1)::INT + (km > 5)::INT + (km > 10)::INT] END), 0)::BIGINT
           AS total_score,
       min(km) FILTER (kind = 'hospital') AS hospital_km, min(km) FILTER (kind = 'school') AS school_km,
       min(km) FILTER (kind = 'metro station') AS metro_km,
       rank() OVER (PARTITION BY city, locality ORDER BY total_score DESC)::INT AS locality_rank
FROM silver_properties LEFT JOIN reachable USING (id) GROUP BY id, city, locality
"""

LANDMARK_PRICE_PROFILES = f"""
WITH mentions AS (
    SELECT id, place_type, place_name, min(distance_km) AS km FROM silver_nearby_places
    WHERE place_type IS NOT NULL AND place_name IS NOT NULL AND isfinite(distance_km) AND distance_km >= 0 GROUP BY ALL)
SELECT place_type, place_name,
       CASE WHEN km <= 1 THEN 'walk' WHEN km <= 5 THEN 'near' WHEN km <= 10 THEN 'mid' ELSE 'far' END AS band,
       count(*) AS listings, quantile_disc({t.RATE}, 0.5) AS median_rate, first(id ORDER BY km, id) AS closest_id
FROM mentions JOIN silver_properties USING (id) WHERE {t.USABLE_RATE} GROUP BY ALL
"""

FREQUENT_LANDMARKS = """
SELECT place_type, place_name, count(*) AS mentions FROM silver_nearby_places
WHERE place_type IS NOT NULL AND place_name IS NOT NULL
GROUP BY place_type, place_name QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
"""

PRICE_VERSIONS = """
WITH changes AS (
    SELECT *, min_price IS DISTINCT FROM lag(min_price) OVER (PARTITION BY id ORDER BY scraped_at, record_id) AS changed
    FROM raw_listings WHERE id IS NOT NULL AND scraped_at IS NOT NULL AND isfinite(min_price) AND min_price > 0),
versions AS (
    SELECT id, version, min_price, timezone('UTC', min(scraped_at)) AS valid_from, count(*) AS records
    FROM (SELECT *, sum(changed::INT) OVER (PARTITION BY id ORDER BY scraped_at, record_id)::INT AS version
          FROM changes)
    GROUP BY ALL)
SELECT id, version, min_price, valid_from, lead(valid_from) OVER listing AS valid_to, records,
       min_price / lag(min_price) OVER listing AS price_ratio
FROM versions WINDOW listing AS (PARTITION BY id ORDER BY version)
"""

CRAWL_TURNOVER = """
WITH crawls AS (
    SELECT crawl_date, count(*) AS records, list_distinct(list(id)) AS ids,
           coalesce(lag(ids) OVER (ORDER BY crawl_date), []) AS previous,
           coalesce(flatten(list(ids) OVER (ORDER BY crawl_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), [])
               AS earlier
    FROM raw_listings GROUP BY crawl_date)
SELECT crawl_date, records, len(ids) AS listings, len(ids) - len(list_intersect(ids, earlier)) AS new_listings,
       len(list_intersect(ids, previous)) AS kept_listings,
       len(list_intersect(ids, earlier)) - kept_listings AS returned_listings,
       len(previous) - kept_listings AS gone_listings
FROM crawls
"""
