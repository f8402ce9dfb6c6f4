"""DuckDB SQL equivalents of the jobs in :mod:`propstar.jobs.bronze`."""

from propstar.jobs import sql_terms as t

FEED_OUTCOMES = f"""
SELECT feed_id, document IS NOT NULL AS accepted,
       {t.json_text("document", "$.id", "'VARCHAR', 'BIGINT', 'UBIGINT'")} AS id,
       {t.json_text("document", "$.name")} AS name,
       {t.json_text("document", "$.polygons_hash.city.name")} AS city,
       {t.number("json_extract_string(document, '$.coords[0]')")} AS latitude,
       {t.number("json_extract_string(document, '$.min_price')")} AS min_price,
       {t.json_boolean("document", "$.is_active_property")} AS is_active_property,
       coalesce({t.json_text("document", "$.seller.name")}, {t.json_text("document", "$.seller[0].name")})
           AS seller_name,
       CASE WHEN json_type(document, '$.near_by_places') = 'ARRAY'
            THEN json_array_length(document, '$.near_by_places')::INT END AS places
FROM {t.FEED_DOCUMENTS}
"""

FEED_FIELD_TYPES = f"""
WITH objects AS (SELECT * FROM {t.FEED_DOCUMENTS} WHERE document IS NOT NULL)
SELECT entry.key AS field,
       CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS json_type,
       count(*) AS documents, count(*) / (SELECT count(*) FROM objects) AS share,
       timezone('UTC', min(delivered_at)) AS first_seen, timezone('UTC', max(delivered_at)) AS last_seen
FROM objects, json_each(document) AS entry
GROUP BY 1, 2
"""

FIRST_DOCUMENTS = """
SELECT record_id, row_number() OVER (ORDER BY record_id)::INT AS position, id, name, price_display_value
FROM raw_listings QUALIFY position <= 900
"""

LISTING_MEDIA = """
SELECT record_id, id,
       list_filter(details.images, lambda b: b.type = 'property' AND len(b.images) > 0)[-1].images[1].src
           AS main_image_url,
       list_filter(details.images, lambda b: b.type = 'floorPlan' AND len(b.images) > 0)[-1].images[1].src
           AS floorplan_image_url
FROM raw_listings
"""

BRONZE_ROWS_PER_ID = f"""
WITH parents AS (
    SELECT id, count(*) AS property_rows, coalesce(sum(len(property_tags)), 0)::BIGINT AS tag_rows,
           coalesce(sum(len(near_by_places)), 0)::BIGINT AS place_rows
    FROM raw_listings GROUP BY id),
configurations AS (SELECT id, count(*) AS n FROM {t.CONFIGURATION_ENTRIES} GROUP BY id),
amenities AS (SELECT id, count(*) AS n FROM {t.SOCIETY_AMENITIES} GROUP BY id)
SELECT p.id, property_rows, coalesce(c.n, 0) AS config_rows, tag_rows, coalesce(a.n, 0) AS amenity_rows, place_rows,
       2 AS bathrooms
FROM parents p
LEFT JOIN configurations c ON p.id IS NOT DISTINCT FROM c.id
LEFT JOIN amenities a ON p.id IS NOT DISTINCT FROM a.id
"""

BRONZE_TABLE_SIZES = f"""
SELECT 'bronze_properties' AS table_name, count(*) AS row_count FROM raw_listings
UNION ALL SELECT 'bronze_configurations', count(*) FROM {t.CONFIGURATION_ENTRIES}
UNION ALL SELECT 'bronze_tags', count(*) FROM (SELECT unnest(property_tags) FROM raw_listings)
UNION ALL SELECT 'bronze_amenities', count(*) FROM {t.SOCIETY_AMENITIES}
UNION ALL SELECT 'bronze_places', count(*) FROM (SELECT unnest(near_by_places) FROM raw_listings)
"""


def _room_count(field: str) -> str:
    column = f"property_information.{field}"
    return rf"try_cast(regexp_extract({column}, '^[\t-\r ]*([+-]?[0-9]+)(\.[0-9]*)?[\t-\r ]*$', 1) AS INT)"


ROOM_COUNT_OUTCOMES = f"""
WITH checked AS (
    SELECT record_id, {_room_count("bedrooms")} AS bedrooms, {_room_count("bathrooms")} AS bathrooms,
           nullif(concat_ws(',',
               CASE WHEN bedrooms IS NULL AND property_information.bedrooms IS NOT NULL THEN 'bedrooms' END,
               CASE WHEN bathrooms IS NULL AND property_information.bathrooms IS NOT NULL THEN 'bathrooms' END), '')
               AS bad_fields
    FROM raw_listings)
SELECT record_id, bedrooms, bathrooms, bad_fields IS NOT NULL AS quarantined, bad_fields FROM checked
"""

CURRENT_LISTINGS = """
SELECT id, record_id, timezone('UTC', scraped_at) AS scraped_at, name, price_display_value, is_active_property,
       min(crawl_date) OVER listing AS first_crawl, max(crawl_date) OVER listing AS last_crawl,
       count(*) OVER listing AS records
FROM raw_listings WHERE id IS NOT NULL
WINDOW listing AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC NULLS LAST, record_id DESC) = 1
"""
