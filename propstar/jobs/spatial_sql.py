"""DuckDB SQL equivalents of the jobs in :mod:`propstar.jobs.spatial`, using brute-force pairwise comparison."""

from propstar.jobs import sql_terms as t
from propstar.jobs.history_sql import OFFERS

_GEOLOCATED_LISTINGS = f"(SELECT * FROM silver_properties WHERE {t.VALID_COORDINATES})"

MISPLACED_LISTINGS = f"""
WITH centres AS (SELECT city, quantile_disc(latitude, 0.5) AS latitude, quantile_disc(longitude, 0.5) AS longitude
                 FROM {_GEOLOCATED_LISTINGS} GROUP BY city)
SELECT id, city, 'far' AS reason, {t.haversine_metres("p", "c")} / 1000 AS distance_km
FROM {_GEOLOCATED_LISTINGS} p JOIN centres c USING (city) WHERE distance_km > 50
UNION ALL SELECT id, city, 'invalid', NULL FROM silver_properties WHERE ({t.VALID_COORDINATES}) IS NOT TRUE
"""

GRID_PRICES = f"""
WITH offers AS (SELECT 'current' AS source, latitude, longitude, {t.RATE} AS rate FROM silver_properties
                UNION ALL SELECT 'past', latitude, longitude, rate FROM {OFFERS}),
cells AS (SELECT source, floor(latitude * 128)::INT AS cell_y, floor(longitude * 128)::INT AS cell_x,
                 count(*) AS listings, avg(rate) AS mean_rate
          FROM offers WHERE {t.VALID_COORDINATES} AND rate BETWEEN 100 AND 100000 GROUP BY ALL)
SELECT c.*, sum(n.mean_rate * n.listings) / sum(n.listings) AS smoothed_rate
FROM cells c JOIN cells n ON c.source = n.source AND abs(c.cell_y - n.cell_y) <= 1 AND abs(c.cell_x - n.cell_x) <= 1
GROUP BY ALL
"""

NEAREST_COMPARABLES = f"""
WITH listings AS (SELECT * FROM {_GEOLOCATED_LISTINGS} WHERE bedrooms >= 1 AND {t.USABLE_RATE}),
pairs AS (SELECT a.id, b.id AS comparable_id, round({t.haversine_metres("a", "b")})::INT AS distance_m,
                 a.{t.RATE} / b.{t.RATE} AS rate_ratio
          FROM listings a JOIN listings b ON a.bedrooms = b.bedrooms AND a.id <> b.id)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY distance_m, comparable_id)::INT AS position, * EXCLUDE (id)
FROM pairs WHERE distance_m <= 2000 QUALIFY position <= 5
"""

HISTORY_MATCHES = f"""
SELECT property_id, id, round({t.haversine_metres("h", "p")})::INT AS distance_m
FROM (SELECT * FROM history_listings WHERE property_id IS NOT NULL AND {t.VALID_COORDINATES}) h
JOIN {_GEOLOCATED_LISTINGS} p ON nullif({t.normalize_text("builder_name")}, '') = {t.normalize_text("seller_name")}
WHERE distance_m <= 300
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY distance_m, id) = 1
"""

PROJECT_GROUPS = rf"""
WITH RECURSIVE named AS (
    SELECT *, nullif(regexp_replace(lower(name), '[^\p{{L}}\p{{Nd}}]', '', 'g'), '') AS plain FROM {_GEOLOCATED_LISTINGS}),
links AS (
    SELECT a.id, b.id AS other FROM named a JOIN named b USING (plain) WHERE round({t.haversine_metres("a", "b")}) <= 200
    UNION SELECT a.id, b.id FROM silver_properties a JOIN silver_properties b USING (brochure_url)
    WHERE brochure_url <> ''),
reached(id, member) AS (
    SELECT id, id FROM silver_properties
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.member)
SELECT id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY id
"""

MICRO_MARKETS = f"""
WITH RECURSIVE cells AS (
    SELECT [floor(latitude * 256)::INT, floor(longitude * 256)::INT] AS cell,
           count(DISTINCT property_id) AS property_count
    FROM history_listings WHERE {t.VALID_COORDINATES} GROUP BY ALL HAVING property_count >= 3),
links AS (SELECT a.cell, b.cell AS other FROM cells a JOIN cells b
          ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1),
reached(cell, member) AS (
    SELECT cell, cell FROM cells
    UNION SELECT reached.cell, links.other FROM reached JOIN links ON links.cell = reached.member)
SELECT cell[1] AS cell_y, cell[2] AS cell_x, property_count, min(member)[1] AS market_y, min(member)[2] AS market_x,
       count(*) AS market_cells
FROM cells JOIN reached USING (cell) GROUP BY cell, property_count
"""
