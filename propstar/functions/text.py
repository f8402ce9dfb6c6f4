"""Clean and normalise names, descriptions, boolean strings and URLs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from propstar.defaults import UNKNOWN
from propstar.functions import ColumnOrName, as_column

# Every character with the Unicode White_Space property.
_UNICODE_SPACE_CODE_POINTS = (
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = " \t\n\v\f\r\x85\xa0" + "".join(map(chr, _UNICODE_SPACE_CODE_POINTS))

# Matches an HTML tag from its opening '<'. A tag that is not closed on the same line is captured and restored by the
# replacement, which keeps the scan linear in the length of the text.
_TAG_START = r"<[^>\n\r\x85\x{2028}\x{2029}]*+"
_TAG = f"{_TAG_START}>|({_TAG_START})"


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def folded(text: ColumnOrName) -> Column:
    """Strip and lower-case the text for comparing names in the historical export."""
    return F.lower(strip(text))


def to_lookup_key(text: ColumnOrName) -> Column:
    """Trim spaces and upper-case the text to form a dimension lookup key."""
    return F.upper(F.trim(text))


def title_case(text: ColumnOrName) -> Column:
    """The text trimmed of spaces, each space-separated word capitalised: ``ZEN-TECH park`` is ``Zen-tech Park``."""
    return F.initcap(F.trim(text))


def snake_case(text: ColumnOrName) -> Column:
    """Lower-case the text and replace each space with an underscore."""
    return F.replace(F.lower(text), F.lit(" "), F.lit("_"))


def normalize_alphanumeric(text: ColumnOrName) -> Column:
    """Lower-case the text and keep only Unicode letters and digits."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", "")


def or_unknown(text: ColumnOrName) -> Column:
    """Replace null with ``Unknown``."""
    return F.coalesce(text, F.lit(UNKNOWN))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def strip_html(text: ColumnOrName) -> Column:
    """Remove HTML tags and collapse consecutive ASCII whitespace.

    Tags are removed without inserting a space. Entities, script content and multiline tags are preserved.
    """
    return F.trim(
        F.regexp_replace(F.regexp_replace(text, _TAG, "$1"), r"\s{2,}|[\t-\r]", " ")
    )


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false``, ignoring case. Return null for any other value."""
    lowercased = F.lower(text)
    return F.when(lowercased == "true", True).when(lowercased == "false", False)


def parse_yes_no(text: ColumnOrName) -> Column:
    """Parse ``true``/``false``, ``yes``/``no`` or ``1``/``0``, ignoring case and padding. Return null otherwise."""
    boolean_map = F.expr(
        "map('true', true, 'yes', true, '1', true, 'false', false, 'no', false, '0', false)"
    )
    return F.try_element_at(boolean_map, folded(text))


def rewrite_url(url: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Apply each literal replacement to all occurrences in the URL. An empty URL becomes null."""
    rewritten = null_if_empty(url)
    for old, new in replacements.items():
        rewritten = F.replace(rewritten, F.lit(old), F.lit(new))
    return rewritten


def absolute_url(url: ColumnOrName, origin: str) -> Column:
    """Prepend ``origin`` to a URL that starts with a slash."""
    url = as_column(url)
    return F.when(url.startswith("/"), F.concat(F.lit(origin), url)).otherwise(url)
