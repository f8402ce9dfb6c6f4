"""DuckDB SQL fragments shared across jobs. Each function takes and returns SQL text."""

SPACE = r"[\p{Z}\t-\r\x85]"
RATE = "avg_price_per_sqft"
USABLE_RATE = f"isfinite({RATE}) AND {RATE} > 0"
VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180"
POSTED_DAY = "timezone('UTC', posted_date)::DATE"
AS_OF = "DATE '2025-07-01'"
TIER = "CASE WHEN max_price > 10000000 THEN 'Tier 1' WHEN max_price > 5000000 THEN 'Tier 2' ELSE 'Tier 3' END"
STATUS_NAME = (
    "CASE WHEN is_under_construction THEN 'Under Construction' WHEN is_ready_to_move THEN 'Ready to Move'"
    " ELSE 'Unknown' END"
)
AMENITY_SCORE = "(has_gated_community::INT + has_gym::INT + has_lift::INT + has_parking::INT + has_pool::INT)"

LISTINGS_WITH_RATE_AND_LOCALITY = f"""(
    SELECT *, {RATE} AS rate FROM silver_properties
    WHERE {USABLE_RATE} AND city IS NOT NULL AND locality IS NOT NULL)"""

LATEST_RECORDS = """(
    SELECT * FROM raw_listings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY posted_date DESC NULLS LAST, record_id DESC) = 1)"""

CONFIGURATION_ENTRIES = """(
    SELECT id, label, range FROM (
        SELECT record_id, id, replace(lower(entry.label), ' ', '_') AS label, entry.range AS range, n
        FROM (SELECT record_id, id, unnest(details.config.propertyConfig) AS entry,
                     generate_subscripts(details.config.propertyConfig, 1) AS n FROM raw_listings))
    QUALIFY n = max(n) OVER (PARTITION BY record_id, label) AND label IS NOT NULL AND range IS NOT NULL)"""

SOCIETY_AMENITIES = """(
    SELECT id, trim(unnest(list_filter(details.amenities,
        lambda block: replace(lower(block.type), ' ', '_') = 'society_amenities')[-1].data), ' ') AS amenity
    FROM raw_listings)"""


def strip(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def normalize_text(text: str) -> str:
    """Strip and lowercase the text."""
    return f"lower({strip(text)})"


def to_lookup_key(text: str) -> str:
    """Normalize the text into a dimension lookup key."""
    return f"upper(trim(coalesce({text}, 'Unknown'), ' '))"


def title_case(text: str) -> str:
    """Capitalize each space-separated word."""
    return f"array_to_string(list_transform(string_split({text}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"


def normalize_name(text: str) -> str:
    """Trim spaces and convert the text to title case."""
    return title_case(f"trim({text}, ' ')")


def number(text: str) -> str:
    """Parse the entire text as a finite number, or null if it isn't one."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) AND NOT contains({text}, '_') THEN {value} END"


def clean_number(text: str) -> str:
    """Remove everything except digits and dots, then parse the result as a number."""
    return f"try_cast(regexp_replace({text}, '[^0-9.]', '', 'g') AS DOUBLE)"


def to_decimal(value: str, precision: int) -> str:
    """Round the value's string representation half up to two decimal places, or null on overflow."""
    return f"try_cast(try_cast(({value})::VARCHAR AS DECIMAL(38, 2)) AS DECIMAL({precision}, 2))"


def clean_amount_text(text: str) -> str:
    """Remove the rupee sign, commas and surrounding whitespace."""
    return strip(f"replace(replace({text}, '₹', ''), ',', '')")


def unit_multiplier(text: str) -> str:
    """Return the rupee multiplier for an amount's unit (K, L or Cr), or null if it has no unit."""
    unit = f"lower(regexp_extract({clean_amount_text(text)}, '^[0-9.]+{SPACE}*([KkLl]|[Cc]r)', 1))"
    return f"CASE {unit} WHEN 'k' THEN 1e3 WHEN 'l' THEN 1e5 WHEN 'cr' THEN 1e7 END"


def parse_amount(text: str) -> str:
    """Parse an amount into rupees."""
    digits = f"regexp_extract({clean_amount_text(text)}, '^[0-9.]+|^-[0-9.]+([eE][+-]?[0-9]+)?$')"
    return f"(try_cast({digits} AS DOUBLE) * coalesce({unit_multiplier(text)}, 1))"


def parse_price_bound(position: int) -> str:
    """Parse the first (1) or second (2) amount of the displayed price range."""
    parts = "string_split(price_display_value, '-')"
    return f"CASE WHEN len({parts}) = 2 THEN {parse_amount(f'{parts}[{position}]')} END"


def feature(label: str) -> str:
    """Return the description of a document's first feature with the given label."""
    return f"list_filter(features, lambda f: f.label = '{label}')[1].description"


def parse_timestamp_strict(text: str, fmt: str) -> str:
    """Parse a timestamp, or return null unless the text exactly matches the ``strptime`` format."""
    parsed = f"try_strptime({text}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {text} AND year({parsed}) > 0 THEN {parsed} END"


def date_key(date_expr: str) -> str:
    """Convert a date to an integer ``yyyyMMdd`` key."""
    return f"strftime({date_expr}, '%Y%m%d')::INT"


def json_text(document: str, path: str, types: str = "'VARCHAR'") -> str:
    """Extract the value at the JSON path as text if its type is one of ``types``."""
    return f"CASE WHEN json_type({document}, '{path}') IN ({types}) THEN json_extract_string({document}, '{path}') END"


def json_boolean(document: str, path: str) -> str:
    """Extract the boolean at the JSON path, including booleans encoded as strings."""
    return f"CASE lower(json_extract_string({document}, '{path}')) WHEN 'true' THEN true WHEN 'false' THEN false END"


def haversine_metres(a: str, b: str) -> str:
    """Compute the haversine distance in metres between the rows aliased ``a`` and ``b``."""
    return f"""(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians({a}.latitude - {b}.latitude) / 2), 2) + cos(radians({a}.latitude))
        * cos(radians({b}.latitude)) * pow(sin(radians({a}.longitude - {b}.longitude) / 2), 2)))))"""


POSTED_AT = parse_timestamp_strict("trim(posted_date, ' ')", "%Y-%m-%dT%H:%M:%SZ")
IS_PRICED = f"{parse_price_bound(1)} <= {parse_price_bound(2)}"
IS_LOCATED = f"id IS NOT NULL AND {number('coords[1]')} IS NOT NULL AND {number('coords[2]')} IS NOT NULL"

FEED_DOCUMENTS = """(
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS document
    FROM listing_feed)"""

CSV_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*)'
CSV_RECORD = ",".join([CSV_FIELD] * 12)
