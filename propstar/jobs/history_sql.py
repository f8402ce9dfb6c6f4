"""DuckDB SQL equivalents of the jobs in :mod:`propstar.jobs.history`."""

from propstar.jobs import sql_terms as t
from propstar.schemas import HISTORY_FLAGS

_EXPORT_TIMESTAMP = "TIMESTAMP '2021-06-12'"
_UNIT = "((?i:second|minute|hour|day|month|year))"
_FIELDS = (
    "property_id locality_name latitude longitude price_per_unit_area posted_on property_type property_status"
    " size price builder_name city_name"
).split()


def _posted_at(quantity_pattern: str) -> str:
    """Build SQL that parses a relative ``posted_on`` value, such as "3 days ago", into a timestamp.

    The result is null unless the text is a relative time whose quantity matches ``quantity_pattern``.
    """
    text = f"regexp_replace({t.strip('posted_on')}, '{t.SPACE}+', ' ', 'g')"
    count, unit = (
        f"regexp_extract({text}, '^({quantity_pattern}) {_UNIT}[^ ]* ago$', {group})"
        for group in (1, 2)
    )
    return (
        f"try({_EXPORT_TIMESTAMP} - (ltrim({count}, '+') || ' ' || {unit})::INTERVAL)"
    )


OFFERS = f"""(
    SELECT *, {t.normalize_text("city_name")} AS city, {t.normalize_text("locality_name")} AS locality,
           {t.clean_number("price_per_unit_area")} AS rate
    FROM (SELECT DISTINCT * FROM history_listings) WHERE rate > 0 AND isfinite(rate))"""

CLEAN_CITY_HISTORY = f"""
SELECT nullif(property_id, '') AS property_id, nullif({t.normalize_text("locality_name")}, '') AS locality_name,
       latitude, longitude, {t.clean_number("price_per_unit_area")} AS price_per_unit_area,
       CASE WHEN posted_on <> '' THEN strftime(
           CASE WHEN year(posted_at) BETWEEN 1 AND 9999 THEN posted_at ELSE {_EXPORT_TIMESTAMP} END, '%Y-%m-%d %H:%M:%S.%g')
       END AS posted_on,
       nullif(property_type, '') AS property_type, nullif(property_status, '') AS property_status,
       {t.clean_number("size")} AS size, {t.clean_number("price")} AS price, nullif(builder_name, '') AS builder_name,
       nullif({t.normalize_text("city_name")}, '') AS city_name
FROM (SELECT *, {_posted_at("[+-]?[0-9]+")} AS posted_at FROM history_listings
      WHERE 'hyderabad' IN ({t.normalize_text("city_name")}, {t.normalize_text("locality_name")}))
"""

_LOCALITY_LOOKUP_KEY = t.to_lookup_key(f"nullif({t.strip('locality_name')}, '')")

HISTORY_FACTS = f"""
WITH localities AS (
    SELECT {t.to_lookup_key("locality_name")} sought, min(locality_key) AS key FROM known_localities GROUP BY 1),
builders AS (SELECT {t.to_lookup_key("builder_name")} sought, min(builder_key) AS key FROM known_builders GROUP BY 1)
SELECT property_id, {t.date_key(f"if(year(posted_at) BETWEEN 1 AND 9999, posted_at, {_EXPORT_TIMESTAMP})")} AS date_key,
       coalesce(l.key, 999) AS locality_key, coalesce(b.key, 999) AS builder_key,
       {t.to_decimal(t.clean_number("price"), 15)} AS price, {t.to_decimal(t.clean_number("size"), 10)} AS size,
       {t.to_decimal(t.clean_number("price_per_unit_area"), 10)} AS price_per_unit_area
FROM (SELECT DISTINCT *, {_posted_at("[+-]?[0-9]+")} AS posted_at FROM history_listings WHERE property_id <> '')
LEFT JOIN localities l ON l.sought = {_LOCALITY_LOOKUP_KEY}
LEFT JOIN builders b ON b.sought = {t.to_lookup_key("nullif(builder_name, '')")}
"""

_YES_NO = ", ".join(
    f"""CASE WHEN {t.normalize_text(flag)} IN ('true', 'yes', '1') THEN true
             WHEN {t.normalize_text(flag)} IN ('false', 'no', '0') THEN false END AS {flag}"""
    for flag in HISTORY_FLAGS
)

BEDROOMS_AND_FLAGS = f"""
SELECT property_id, try_cast(regexp_extract(no_of_bhk, '[0-9]+') AS INT) AS bedrooms, {_YES_NO} FROM history_listings
"""

_UNQUOTED = ", ".join(
    f"""nullif(if(f.{name}[1] = '"', replace(f.{name}[2:-2], '""', '"'), f.{name}), '') AS {name}"""
    for name in _FIELDS
)

LOADED_RECORDS = f"""
WITH records AS (
    SELECT DISTINCT file_name, record_no, regexp_extract(csv_text, '^{t.CSV_RECORD}$', {_FIELDS}) AS f
    FROM staged_history WHERE record_no <> 1 AND regexp_full_match(csv_text, '{t.CSV_RECORD}'))
SELECT * REPLACE (
    {t.number("latitude")} AS latitude, {t.number("longitude")} AS longitude, {t.number("size")} AS size,
    {t.number("price")} AS price, {t.number("price_per_unit_area")} AS price_per_unit_area,
    {t.parse_timestamp_strict("posted_on", "%Y-%m-%d %H:%M:%S.%g")} AS posted_on)
FROM (SELECT file_name, record_no, {_UNQUOTED} FROM records)
"""

MONTHLY_TREND = f"""
WITH months AS (
    SELECT city, locality, date_trunc('month', {_posted_at("[0-9]{1,3}")})::DATE AS month, count(*) AS offers,
           avg(rate) AS mean_rate
    FROM {OFFERS} WHERE month IS NOT NULL GROUP BY ALL)
SELECT m.*, m.mean_rate / before.mean_rate AS month_ratio, m.mean_rate / last_year.mean_rate AS year_ratio
FROM months m
LEFT JOIN months before ON m.city IS NOT DISTINCT FROM before.city AND m.locality IS NOT DISTINCT FROM before.locality
    AND m.month = before.month + INTERVAL 1 MONTH
LEFT JOIN months last_year ON m.city IS NOT DISTINCT FROM last_year.city
    AND m.locality IS NOT DISTINCT FROM last_year.locality AND m.month = last_year.month + INTERVAL 1 YEAR
"""

LOCALITY_APPRECIATION = f"""
WITH past AS (SELECT city, locality, count(*) AS n, quantile_disc(rate, 0.5) AS rate FROM {OFFERS} GROUP BY ALL),
present AS (SELECT {t.normalize_text("city")} AS city, {t.normalize_text("locality")} AS locality, count(*) AS n,
                   quantile_disc(rate, 0.5) AS rate FROM {t.LISTINGS_WITH_RATE_AND_LOCALITY} GROUP BY 1, 2)
SELECT city, locality, coalesce(past.n, 0) AS past_offers, coalesce(present.n, 0) AS current_listings,
       past.rate AS past_rate, present.rate AS current_rate, present.rate / past.rate AS growth,
       sqrt(sqrt(growth)) AS yearly_growth
FROM past FULL JOIN present USING (city, locality) WHERE city <> '' AND locality <> ''
"""
