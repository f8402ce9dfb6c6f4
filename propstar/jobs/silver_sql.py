"""DuckDB SQL equivalents of the jobs in :mod:`propstar.jobs.silver`."""

from propstar.jobs import sql_terms as t

_BOUNDS = f"{t.parse_price_bound(1)} AS min_price_val, {t.parse_price_bound(2)} AS max_price_val"

LISTING_PRICES = f"""
SELECT record_id, {_BOUNDS}, {t.parse_amount("property_information.price")} AS property_price,
       {t.parse_amount("string_split(rate_text, '/')[1]")} AS avg_price_per_sqft
FROM (SELECT *, {t.feature("Avg. Price")} AS rate_text FROM raw_listings)
"""

REPAIRED_PRICE_RANGES = f"""
WITH ends AS (
    SELECT record_id, len(pieces) AS pieces, {t.parse_amount("pieces[1]")} AS low, {t.parse_amount("pieces[2]")} AS high,
           {t.unit_multiplier("pieces[1]")} AS low_unit, {t.unit_multiplier("pieces[2]")} AS high_unit
    FROM (SELECT record_id, string_split(price_display_value, '-') AS pieces FROM raw_listings)),
judged AS (
    SELECT *, CASE WHEN pieces = 1 AND low IS NOT NULL THEN 'single_price'
                   WHEN pieces = 2 AND low < 1000 AND low_unit IS NULL AND high IS NOT NULL AND high_unit IS NOT NULL
                   THEN 'shared_unit' END AS repair
    FROM ends)
SELECT record_id,
       CASE WHEN repair = 'shared_unit' THEN low * high_unit WHEN pieces <= 2 THEN low END AS min_price_val,
       CASE pieces WHEN 1 THEN low WHEN 2 THEN high END AS max_price_val, repair
FROM judged
"""

OPEN_PRICE_RANGES = f"""
SELECT id, record_id, {_BOUNDS} FROM {t.LATEST_RECORDS}
WHERE id IS NOT NULL AND (min_price_val > max_price_val) IS NOT TRUE
"""

FILLED_PRICE_BOUNDS = f"""
WITH given AS (
    SELECT id, upper(trim(polygons_hash.locality.name, ' ')) AS locality,
           {t.parse_price_bound(1)} AS low, {t.parse_price_bound(2)} AS high
    FROM {t.LATEST_RECORDS} WHERE id IS NOT NULL),
choices AS (
    SELECT id, nullif(quantile_disc(high / nullif(low, 0), 0.5) OVER (), 0) AS ratio,
           [low, high / ratio, if(locality IS NULL, NULL, quantile_disc(low, 0.5) OVER (PARTITION BY locality)),
            quantile_disc(low, 0.5) OVER ()] AS lows,
           [high, low * ratio, if(locality IS NULL, NULL, quantile_disc(high, 0.5) OVER (PARTITION BY locality)),
            quantile_disc(high, 0.5) OVER ()] AS highs,
           ['given', 'ratio', 'locality', 'global'] AS sources
    FROM given)
SELECT id, list_any_value(lows) AS min_price_val, list_any_value(highs) AS max_price_val,
       if(min_price_val IS NULL, 'none', sources[list_position(lows, min_price_val)]) AS min_source,
       if(max_price_val IS NULL, 'none', sources[list_position(highs, max_price_val)]) AS max_source
FROM choices
"""

UNPARSED_PRICE_TEXTS = f"""
SELECT price_display_value, count(*) AS records, count(DISTINCT id) AS listings FROM raw_listings
WHERE price_display_value IS NOT NULL AND coalesce({t.parse_price_bound(1)}, {t.parse_price_bound(2)}) IS NULL
GROUP BY ALL
"""

LISTING_SIZES = rf"""
SELECT record_id, try_cast(regexp_extract(property_information.area, '[0-9.]+') AS DOUBLE) AS property_area_sqft,
       {t.number("sizes[1]")} AS min_size, {t.number("sizes[2]")} AS max_size
FROM (SELECT *, string_split(regexp_replace({t.feature("Sizes")}, 'sq\.ft\.?', '', 'g'), '-') AS sizes
      FROM raw_listings)
"""

LISTING_DATES = f"""
SELECT record_id, {t.POSTED_AT} AS posted_at,
       if(promised IS NULL, posted_at, {t.parse_timestamp_strict("promised", "%b, %Y")})::DATE AS possession_date
FROM (SELECT *, {t.normalize_name(t.feature("Possession Starts"))} AS promised FROM raw_listings)
"""

LISTING_TEXTS = rf"""
SELECT record_id,
       coalesce(trim(regexp_replace(regexp_replace(description, '<[^>\n\r\x85\x{{2028}}\x{{2029}}]*>', '', 'g'),
                                    '[\t-\r ]+', ' ', 'g'), ' '), '') AS description_clean,
       trim(name, ' ') AS name,
       {t.normalize_name("polygons_hash.city.name")} AS city, {t.normalize_name("polygons_hash.locality.name")} AS locality,
       {t.normalize_name("polygons_hash.region.name")} AS region, {t.normalize_name("polygons_hash.state.name")} AS state
FROM raw_listings
"""

LISTING_SELLERS = f"""
WITH sellers AS (
    SELECT record_id, CASE WHEN json_valid(seller) THEN coalesce(json_extract(seller, '$[0]'), seller::JSON) END AS s
    FROM raw_listings)
SELECT record_id, {t.normalize_name(t.json_text("s", "$.name"))} AS seller_name,
       {t.normalize_name(t.json_text("s", "$.type"))} AS seller_type,
       trim({t.json_text("s", "$.phone.partialValue")}, ' ') AS seller_phone,
       {t.json_boolean("s", "$.isPaid")} AS seller_is_paid
FROM sellers
"""

PROMISED_POSSESSION = rf"""
SELECT id, max({t.parse_timestamp_strict("promised", "%b %Y")})::DATE AS possession_date
FROM (SELECT id, {t.title_case(r"regexp_extract(tag, 'Possession: (\w+ [0-9]{4})', 1)")} AS promised
      FROM (SELECT id, unnest(property_tags) AS tag FROM raw_listings))
GROUP BY id
"""

CLEANING_FUNNEL = f"""
WITH steps(step_no, step, rows_left) AS (
    SELECT 1, 'raw', count(*) FROM raw_listings
    UNION ALL SELECT 2, 'deduplicated', count(*) FROM {t.LATEST_RECORDS}
    UNION ALL SELECT 3, 'priced', count(*) FROM {t.LATEST_RECORDS} WHERE {t.IS_PRICED}
    UNION ALL SELECT 4, 'located', count(*) FROM {t.LATEST_RECORDS} WHERE {t.IS_PRICED} AND {t.IS_LOCATED})
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY step_no) - rows_left, 0) AS rows_dropped FROM steps
"""

DROPPED_LISTINGS = f"""
WITH checked AS (SELECT *, {t.IS_PRICED} AS priced, {t.IS_LOCATED} AS located FROM {t.LATEST_RECORDS})
SELECT id, record_id, price_display_value,
       CASE WHEN priced THEN 'no_coordinates' WHEN NOT priced THEN 'inverted_range' ELSE 'open_range' END AS reason,
       coalesce(located AND min_price_val <= max_price_val, false) AS kept_by_repair,
       located AND record_id IN (SELECT record_id FROM ({OPEN_PRICE_RANGES})) AS kept_by_lenient
FROM checked JOIN ({REPAIRED_PRICE_RANGES}) USING (record_id)
WHERE id IS NOT NULL AND NOT coalesce(priced AND located, false)
"""

VALID_LISTINGS = f"""
SELECT id, trim(name, ' ') AS name,
       {t.normalize_name("polygons_hash.city.name")} AS city, {t.normalize_name("polygons_hash.locality.name")} AS locality,
       {t.number("coords[1]")} AS latitude, {t.number("coords[2]")} AS longitude, {_BOUNDS},
       {t.POSTED_AT} AS posted_date,
       coalesce(try_cast(trunc({t.number("property_information.bedrooms")}) AS INT), -1) AS bedrooms, 2 AS bathrooms,
       coalesce(trim(details.brochure.pdf, ' '), '') AS brochure_url
FROM {t.LATEST_RECORDS} WHERE {t.IS_PRICED} AND {t.IS_LOCATED}
"""


def _parse_lakhs(text: str) -> str:
    crores, lakhs = (
        t.number(t.strip(f"replace({text}, '{unit}', '')")) for unit in ("Cr", "L")
    )
    return f"if(contains({text}, 'Cr'), 100 * {crores}, if(contains({text}, 'L'), {lakhs}, NULL))::FLOAT"


UNIT_TYPES = f"""
WITH split AS (
    SELECT id, string_split(range, '-') AS ends,
           string_split(label, '_') AS tokens, list_position(tokens, 'bhk') AS bhk,
           CASE WHEN bhk = len(tokens) THEN ['unknown'] WHEN bhk > 0 THEN tokens[bhk + 1:]
                WHEN tokens[1] = 'studio' AND len(tokens) > 1 THEN tokens[2:] ELSE tokens END AS words
    FROM (SELECT DISTINCT * FROM {t.CONFIGURATION_ENTRIES}))
SELECT id,
       CASE WHEN bhk > 1 THEN tokens[bhk - 1] || ' BHK' WHEN tokens[1] = 'studio' THEN 'Studio' ELSE 'Other' END
           AS config_type,
       {t.title_case("array_to_string(words, ' ')")} AS config_category,
       {_parse_lakhs("ends[1]")} AS min_price_lakhs, {_parse_lakhs("coalesce(ends[2], ends[1])")} AS max_price_lakhs
FROM split
"""

STATUS_FLAGS = """
SELECT id, list_contains(tags, 'RERA Approved') AS is_rera_approved,
       list_contains(tags, 'New Booking') AS is_new_booking,
       list_contains(tags, 'Under Construction') AS is_under_construction,
       list_contains(tags, 'Ready to Move') AS is_ready_to_move, list_contains(tags, 'Project') AS has_project_tag
FROM (SELECT id, list(trim(tag, ' ')) AS tags FROM (SELECT id, unnest(property_tags) AS tag FROM raw_listings)
      GROUP BY id)
"""

AMENITY_FLAGS = f"""
SELECT id, list_contains(held, 'Gated Community') AS has_gated_community, list_contains(held, 'Gym') AS has_gym,
       list_contains(held, 'Lift') AS has_lift, list_contains(held, 'Parking') AS has_parking,
       list_contains(held, 'Pool') AS has_pool
FROM (SELECT id, list(amenity) AS held FROM {t.SOCIETY_AMENITIES} GROUP BY id)
"""

NEARBY_PLACES = f"""
SELECT id, lower(trim(place.establishmentType, ' ')) AS place_type, trim(place.name, ' ') AS place_name,
       coalesce({t.to_decimal("km", 38)}::DOUBLE, km) AS distance_km,
       max(coalesce(try_cast(trunc({t.number("place.duration")}) AS INT), -1)) AS travel_time_min
FROM (SELECT *, {t.number("place.distance")} AS km FROM (SELECT id, unnest(near_by_places) AS place FROM raw_listings))
GROUP BY ALL
"""

AMENITY_COVERAGE = f"""
WITH pairs AS (SELECT DISTINCT * FROM {t.SOCIETY_AMENITIES})
SELECT amenity, count(*) AS listings_with,
       (SELECT count(*) FROM (SELECT DISTINCT id FROM pairs)) - count(*) AS listings_without
FROM pairs WHERE amenity IS NOT NULL GROUP BY amenity
"""

LISTINGS_WITH_CHILDREN = f"""
SELECT id, min_price_val, max_price_val, is_ready_to_move IS TRUE AS is_ready_to_move, has_lift IS TRUE AS has_lift,
       coalesce(offers, 0) AS config_rows, coalesce(places, 0) AS place_rows
FROM ({VALID_LISTINGS}) LEFT JOIN ({STATUS_FLAGS}) USING (id) LEFT JOIN ({AMENITY_FLAGS}) USING (id)
LEFT JOIN (SELECT id, count(*) AS offers FROM ({UNIT_TYPES}) GROUP BY id) USING (id)
LEFT JOIN (SELECT id, count(*) AS places FROM ({NEARBY_PLACES}) GROUP BY id) USING (id)
"""
