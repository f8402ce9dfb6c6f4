"""DuckDB SQL equivalents of the jobs in :mod:`propstar.jobs.upkeep`."""

from propstar.schemas import AMENITY_FLAGS

_CHILD_TABLES = ("configurations", "status", "amenities", "nearby_places")

NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT 'silver_{name}' AS table_name, column_name, counts[1] AS row_count, counts[2] AS null_count,
           counts[3] AS empty_count
    FROM (UNPIVOT (SELECT [count(*), count(*) - count(COLUMNS(*)), count(CASE COLUMNS(*)::VARCHAR WHEN '' THEN 1 END)]
                   FROM silver_{name})
          ON COLUMNS(*) INTO NAME column_name VALUE counts)
    """ for name in ("properties", *_CHILD_TABLES))

_RULES = (
    (
        "properties",
        "primary_key",
        "id",
        "id IS NULL OR id IN (SELECT id FROM listings WHERE n > 1)",
    ),
    *(
        (
            child,
            "foreign_key",
            "id",
            "id IS NOT NULL AND id NOT IN (SELECT id FROM listings)",
        )
        for child in _CHILD_TABLES
    ),
    *(
        ("properties", "not_null", column, f"{column} IS NULL")
        for column in ("bathrooms", "bedrooms")
    ),
    *(("amenities", "not_null", flag, f"{flag} IS NULL") for flag in AMENITY_FLAGS),
)

CONSTRAINT_VIOLATIONS = (
    "WITH listings AS (SELECT id, count(*) AS n FROM silver_properties WHERE id IS NOT NULL GROUP BY id)"
) + " UNION ALL ".join(
    f"""
    SELECT 'silver_{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, count(*) AS checked_rows,
           count(CASE WHEN {violation_condition} THEN 1 END) AS violations
    FROM silver_{table}
    """ for table, rule, column, violation_condition in _RULES
)

REMAINING_LISTINGS = """
SELECT id, city, locality, name, max_price FROM silver_properties WHERE city IS DISTINCT FROM 'Bangalore'
"""

PUBLISHED_TABLE_SIZES = " UNION ALL ".join(
    f"""
    SELECT '{published_name}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
           (SELECT count(*) FROM (DESCRIBE silver_{name}))::INT AS column_count
    FROM silver_{name}
    """
    for name, published_name in [
        ("properties", "properties"),
        *((child, f"property_{child}") for child in _CHILD_TABLES),
    ]
)
