"""DuckDB SQL equivalents of the jobs in :mod:`propstar.jobs.gold`."""

from propstar.jobs import sql_terms as t
from propstar.schemas import AMENITY_FLAGS, STATUS_FLAGS


def _with_surrogate_keys(
    key_column: str, members_sql: str, order_by: str, after: str = "0"
) -> str:
    """Build SQL that assigns surrogate keys above ``after`` in the given order, skipping the reserved key 999."""
    return f"""
    SELECT (n + (n >= 999 AND {after} < 999)::INT)::BIGINT AS {key_column}, * EXCLUDE (n)
    FROM (SELECT {after} + row_number() OVER (ORDER BY {order_by}) AS n, * FROM ({members_sql}))
    """


FACT_ROWS_PER_LISTING = f"""
WITH offers AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT * FROM {t.CONFIGURATION_ENTRIES}) GROUP BY id),
kept AS (SELECT id, coalesce(({t.POSTED_AT})::DATE, {t.AS_OF}) AS day
         FROM {t.LATEST_RECORDS} WHERE {t.IS_PRICED} AND {t.IS_LOCATED})
SELECT id AS property_id, coalesce(n, 1) AS fact_rows, {t.date_key("day")} AS date_key,
       ({t.AS_OF} - day)::INT AS days_on_market
FROM kept LEFT JOIN offers USING (id)
"""

CALENDAR_WITH_POSTINGS = f"""
SELECT {t.date_key("d")} AS date_key, d AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter,
       month(d)::INT AS month, strftime(d, '%b') AS month_name, week(d)::INT AS week, day(d)::INT AS day_of_month,
       (dayofweek(d) + 1)::INT AS day_of_week, strftime(d, '%a') AS day_name, isodow(d) > 5 AS is_weekend,
       false AS is_holiday, (year(d) - (month(d) < 4)::INT)::INT AS fiscal_year,
       ((quarter(d) + 2) % 4 + 1)::INT AS fiscal_quarter, coalesce(n, 0) AS listings_posted
FROM (SELECT DATE '2020-01-01' + range::INT AS d FROM range(3653))
LEFT JOIN (SELECT {t.POSTED_DAY} AS d, count(*) AS n FROM silver_properties GROUP BY ALL) USING (d)
"""

CITIES = _with_surrogate_keys(
    "city_key",
    """SELECT DISTINCT city AS city_name, coalesce(state, 'Unknown') AS state_name,
                       coalesce(region, 'Unknown') AS region, 'India' AS country
       FROM silver_properties WHERE city IS NOT NULL""",
    "city_name, state_name, region",
)

LOCALITIES = _with_surrogate_keys(
    "locality_key",
    f"""SELECT DISTINCT locality AS locality_name, city_key, city_name, state_name, c.region, latitude, longitude,
                        'Residential' AS area_type, {t.TIER} AS tier
        FROM silver_properties JOIN ({CITIES}) c ON coalesce(city, 'Unknown') = city_name WHERE locality IS NOT NULL""",
    "locality_name, city_key, latitude, longitude, tier",
)

_PROPERTY_TYPES = """(
    SELECT n::BIGINT AS property_type_key, property_type,
           CASE WHEN n IN (5, 6) THEN 'Commercial' WHEN n = 7 THEN 'Industrial' ELSE 'Residential' END
               AS property_category,
           n IN (2, 8, 9) AS is_luxury
    FROM (SELECT unnest(range(1, 11)) AS n,
                 unnest(['Apartment', 'Villa', 'Independent House', 'Plot', 'Office Space', 'Shop', 'Warehouse',
                         'Luxury Apartment', 'Penthouse', 'Studio Apartment']) AS property_type))"""

_PROPERTY_TYPE_LOOKUP_KEY = f"""CASE WHEN lower(config_category) IN ('duplex', 'triplex', 'builder floor') THEN 'INDEPENDENT HOUSE'
                        WHEN lower(config_category) = 'villament' THEN 'LUXURY APARTMENT'
                        ELSE {t.to_lookup_key("config_category")} END"""

PROPERTY_TYPE_USAGE = f"""
SELECT *, (SELECT count(*) FROM silver_configurations WHERE {_PROPERTY_TYPE_LOOKUP_KEY} = upper(property_type)) AS configuration_rows
FROM {_PROPERTY_TYPES}
"""

STATUSES = (
    _with_surrogate_keys(
        "status_key",
        f"""SELECT DISTINCT {t.STATUS_NAME} AS status_name,
                   {", ".join(f"{flag} IS TRUE AS {flag}" for flag in STATUS_FLAGS)}, false AS is_default
            FROM silver_status""",
        ", ".join(["status_name", *STATUS_FLAGS]),
        after="1",
    )
    + "UNION ALL SELECT unnest([1, 999]), 'Unknown', false, false, false, false, false, true"
)

_SELLERS = """
    SELECT DISTINCT seller_name AS builder_name, coalesce(seller_type, 'Unknown') AS builder_type,
                    seller_phone AS phone, seller_is_paid IS TRUE AS is_paid_seller
    FROM silver_properties WHERE seller_name IS NOT NULL"""
_SELLER_COLUMNS = "builder_name, builder_type, phone, is_paid_seller"

BUILDERS = f"""
SELECT builder_key, builder_name, builder_type, false AS is_verified, phone, is_paid_seller, 3 AS reputation_score
FROM ({_with_surrogate_keys("builder_key", _SELLERS, _SELLER_COLUMNS)})
"""

_NEW_SELLERS = _with_surrogate_keys(
    "builder_key",
    f"{_SELLERS} EXCEPT SELECT {_SELLER_COLUMNS} FROM known_builders",
    _SELLER_COLUMNS,
    after="(SELECT greatest(max(builder_key), 0) FROM known_builders)",
)

EXTENDED_BUILDERS = f"""
SELECT builder_key, builder_key AS old_key, {_SELLER_COLUMNS}, false AS is_new FROM known_builders
UNION ALL SELECT builder_key, NULL, {_SELLER_COLUMNS}, true FROM ({_NEW_SELLERS})
"""

AMENITY_SETS = _with_surrogate_keys(
    "amenity_key",
    f"""SELECT DISTINCT * EXCLUDE (id), false AS is_default, {t.AMENITY_SCORE} AS amenity_score FROM silver_amenities
        UNION ALL SELECT false, false, false, false, false, true, 0""",
    ", ".join(["is_default", *AMENITY_FLAGS]),
)

CONFIGURATIONS = _with_surrogate_keys(
    "config_key",
    f"""SELECT DISTINCT trim(config_type, ' ') AS config_type, {t.normalize_name("config_category")} AS config_category
        FROM silver_configurations WHERE config_type IS NOT NULL AND config_category IS NOT NULL""",
    "config_type, config_category",
)

_DIMENSIONS = {
    "dim_date": CALENDAR_WITH_POSTINGS,
    "dim_city": CITIES,
    "dim_locality": LOCALITIES,
    "dim_property_type": PROPERTY_TYPE_USAGE,
    "dim_configuration": CONFIGURATIONS,
    "dim_property_status": STATUSES,
    "dim_builder": BUILDERS,
    "dim_amenities": AMENITY_SETS,
}

DIMENSION_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) AS distinct_keys FROM ({members_sql})"
    for name, members_sql in _DIMENSIONS.items()
)

# Excludes listing_key because its values depend on how the fact table is partitioned.
LISTING_MEASURES = f"""
SELECT {t.date_key(f"coalesce({t.POSTED_DAY}, {t.AS_OF})")} AS date_key,
       id AS property_id, url AS listing_url, image_url,
       name AS property_name, coalesce(currency, 'INR') AS currency,
       is_active_property IS NOT FALSE AS is_active_property, is_most_contacted IS TRUE AS is_most_contacted,
       {t.to_decimal("min_price", 15)} AS min_price, {t.to_decimal("max_price", 15)} AS max_price,
       {t.to_decimal("coalesce(property_price, (min_price::HUGEINT + max_price) / 2)", 15)} AS avg_price,
       {t.to_decimal(t.RATE, 10)} AS price_per_sqft, {t.to_decimal("property_area_sqft", 10)} AS property_area_sqft,
       {t.to_decimal("min_size", 10)} AS min_size, {t.to_decimal("max_size", 10)} AS max_size,
       {t.date_key(t.POSTED_DAY)} AS posted_date_key, {t.date_key("possession_date")} AS possession_date_key,
       coalesce({t.AS_OF} - {t.POSTED_DAY}, 0)::INT AS days_on_market
FROM silver_properties LEFT JOIN silver_configurations USING (id)
"""

LISTING_MEMBERS = rf"""
WITH sought AS (
    SELECT id, {t.to_lookup_key("locality")} AS place, {t.to_lookup_key("seller_name")} AS seller, {_PROPERTY_TYPE_LOOKUP_KEY} AS kind,
           CASE WHEN regexp_full_match(lower(config_type), '[0-9]+(\.[0-9]+)?\s*[-_]*bhk')
                THEN regexp_extract(config_type, '[0-9.]+') || ' BHK'
                WHEN config_type ILIKE '%studio%' THEN '1 BHK' ELSE {t.to_lookup_key("config_type")} END AS size
    FROM silver_properties LEFT JOIN silver_configurations USING (id))
SELECT id AS property_id,
       CASE WHEN place IN (SELECT {t.to_lookup_key("locality_name")} FROM ({LOCALITIES})) THEN place END AS locality_name,
       CASE WHEN seller IN (SELECT {t.to_lookup_key("builder_name")} FROM ({_SELLERS})) THEN seller END AS builder_name,
       CASE WHEN kind IN (SELECT upper(p.property_type) FROM {_PROPERTY_TYPES} p) THEN kind END AS property_type,
       CASE WHEN size IN (SELECT upper(c.config_type) FROM ({CONFIGURATIONS}) c) THEN size END AS config_type,
       {t.STATUS_NAME} AS status_name, coalesce({t.AMENITY_SCORE}, 0) AS amenity_score
FROM sought LEFT JOIN silver_status USING (id) LEFT JOIN silver_amenities USING (id)
"""

SCORED_PLACES = f"""
SELECT id AS property_id, place_type, place_name, {t.to_decimal("km", 5)} AS distance_km, travel_time_min,
       CASE WHEN km <= 5 AND place_type IN ('Hospital', 'School', 'Metro Station') THEN if(km <= 2, 10, 8)
            WHEN km <= 3 AND place_type IN ('Mall', 'Restaurant', 'Bank') THEN 7
            ELSE [9, 6, 4, 2][1 + (km > 1)::INT + (km > 5)::INT + (km > 10)::INT] END AS accessibility_score
FROM (SELECT * RENAME (distance_km AS km) FROM silver_nearby_places) WHERE km IS NOT NULL
"""

RESOLVED_KEYS = f"""
WITH localities AS (SELECT {t.to_lookup_key("locality_name")} AS sought, min(locality_key) AS key,
                           arg_min(city_key, locality_key) AS city_key FROM known_localities GROUP BY ALL),
cities AS (SELECT {t.to_lookup_key("city_name")} AS sought, min(city_key) AS key FROM known_cities GROUP BY ALL),
builders AS (SELECT {t.to_lookup_key("builder_name")} AS sought, min(builder_key) AS key FROM known_builders GROUP BY ALL)
SELECT id, coalesce(l.key, 999) AS locality_key, CASE WHEN c.key = l.city_key THEN c.key END AS city_key,
       coalesce(b.key, 999) AS builder_key, l.key IS NOT NULL AS locality_found, b.key IS NOT NULL AS builder_found
FROM silver_properties
LEFT JOIN localities l ON l.sought = {t.to_lookup_key("locality")}
LEFT JOIN cities c ON c.sought = {t.to_lookup_key("city")}
LEFT JOIN builders b ON b.sought = {t.to_lookup_key("seller_name")}
"""

SHADOWED_MEMBERS = f"""
WITH members(table_name, member_key, name, details) AS (
    SELECT 'known_localities', locality_key, {t.to_lookup_key("locality_name")}, json_array(city_key) FROM known_localities
    UNION ALL
    SELECT 'known_builders', builder_key, {t.to_lookup_key("builder_name")}, json_array(builder_type, phone, is_paid_seller)
    FROM known_builders)
SELECT table_name, member_key, name, first(member_key) OVER namesakes AS reached_key,
       details = first(details) OVER namesakes AS is_copy
FROM members WINDOW namesakes AS (PARTITION BY table_name, name ORDER BY member_key) QUALIFY member_key <> reached_key
"""

_FACT_CHECKS = (
    (
        "date_outside_calendar",
        "fact",
        f"year({t.POSTED_DAY}) NOT BETWEEN 2020 AND 2029",
    ),
    ("locality_miss", "fact", "NOT locality_found"),
    ("builder_miss", "fact", "NOT builder_found"),
    (
        "bridge_null_key",
        "bridge",
        "id IS NULL OR place_type IS NULL OR place_name IS NULL",
    ),
    ("bridge_repeated_key", "bridge", "copies > 1"),
    (
        "bridge_orphan",
        "bridge",
        "id IS NOT NULL AND id NOT IN (SELECT id FROM silver_properties)",
    ),
    ("distance_overflow", "bridge", f"{t.to_decimal('distance_km', 5)} IS NULL"),
)

FACT_KEY_VIOLATIONS = f"""
WITH fact AS (
    SELECT * FROM silver_properties JOIN ({RESOLVED_KEYS}) USING (id) LEFT JOIN silver_configurations USING (id)),
bridge AS (SELECT *, count(*) OVER (PARTITION BY id, place_type, place_name) AS copies
           FROM silver_nearby_places WHERE distance_km IS NOT NULL)
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS checked_rows, count(CASE WHEN {is_violation} THEN 1 END) AS violations"
    f" FROM {table}"
    for name, table, is_violation in _FACT_CHECKS
)
