"""Business rules for classifying and scoring listings, unit types and nearby places."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from propstar.defaults import UNKNOWN
from propstar.functions import ColumnOrName, as_column

# Price thresholds in rupees. A listing gets the first tier whose threshold its maximum price exceeds.
TIER_FLOORS = {"Tier 1": 10_000_000, "Tier 2": 5_000_000}
LOWEST_TIER = "Tier 3"

# Maps each status flag to its label, in priority order.
STATUS_NAMES = {
    "is_under_construction": "Under Construction",
    "is_ready_to_move": "Ready to Move",
}

# Canonical property types and the unit categories that map to them.
TYPE_SYNONYMS = {
    "Independent House": ("duplex", "triplex", "builder floor"),
    "Luxury Apartment": ("villament",),
}

# Accessibility rules as (place types, max distance in km, score). Empty types match any place; the first match wins.
ESSENTIAL_PLACES = ("Hospital", "School", "Metro Station")
CONVENIENT_PLACES = ("Mall", "Restaurant", "Bank")
ACCESSIBILITY_RULES = (
    (ESSENTIAL_PLACES, 2, 10),
    (ESSENTIAL_PLACES, 5, 8),
    (CONVENIENT_PLACES, 3, 7),
    ((), 1, 9),
    ((), 5, 6),
    ((), 10, 4),
)
REMOTE_SCORE = 2


def first_matching_value(
    rules: Iterable[tuple[Column, object]], default: object
) -> Column:
    """Return the value of the first rule whose condition is true, or ``default`` if none matches."""
    (condition, value), *remaining_rules = rules
    result = F.when(condition, value)
    for condition, value in remaining_rules:
        result = result.when(condition, value)
    return result.otherwise(default)


def is_set(flag: ColumnOrName) -> Column:
    """Return the flag, treating null as false."""
    return F.coalesce(flag, F.lit(False))


def count_flags(flags: Iterable[ColumnOrName]) -> Column:
    """Count the flags that are true."""
    return sum(is_set(flag).cast("int") for flag in flags)


def price_tier(max_price: ColumnOrName = "max_price") -> Column:
    """Return the price tier, defaulting to the lowest tier when the price is null."""
    return first_matching_value(
        ((as_column(max_price) > floor, tier) for tier, floor in TIER_FLOORS.items()),
        LOWEST_TIER,
    )


def asking_price() -> Column:
    """Return ``property_price``, falling back to the midpoint of ``min_price`` and ``max_price``."""
    return F.coalesce(
        "property_price", (F.col("min_price").cast("double") + F.col("max_price")) / 2
    )


def status_name() -> Column:
    """Derive the construction status from a row's status flags."""
    return first_matching_value(
        ((F.col(flag), name) for flag, name in STATUS_NAMES.items()), UNKNOWN
    )


def split_config_label(label: ColumnOrName) -> tuple[Column, Column]:
    """The size and the category in a unit label: ``2.5 BHK`` and ``Builder Floor`` for ``2.5_bhk_builder_floor``.

    BHK stands for bedrooms, hall and kitchen. A label without it has the size ``Studio`` or ``Other``.
    """
    label = as_column(label)
    parts = F.split(F.concat(F.lit("_"), label), r"_bhk(?=_|\z)", 2)
    prefix, suffix = F.get(parts, 0), F.get(parts, 1)
    size = (
        F.when(
            suffix.isNotNull() & (prefix != ""),
            F.concat(F.substring_index(prefix, "_", -1), F.lit(" BHK")),
        )
        .when(F.substring_index(label, "_", 1) == "studio", "Studio")
        .otherwise("Other")
    )
    category = F.coalesce(
        F.substr(suffix, F.lit(2)), F.regexp_replace(label, r"\Astudio_", "")
    )
    return size, F.when(suffix == "", UNKNOWN).otherwise(
        F.initcap(F.translate(category, "_", " "))
    )


def normalize_property_type(category: ColumnOrName) -> Column:
    """Map a unit category to the canonical property type used for lookups."""
    rules = (
        (F.lower(category).isin(*synonyms), name)
        for name, synonyms in TYPE_SYNONYMS.items()
    )
    return first_matching_value(rules, as_column(category))


def normalize_config_type(config_type: ColumnOrName) -> Column:
    """Normalise a unit size for lookups: ``2bhk`` and ``2-BHK`` become ``2 BHK``, and any studio becomes ``1 BHK``."""
    normalized = F.regexp_replace(
        config_type, r"(?i)\A([0-9]+(?:\.[0-9]+)?)\s*[-_]*bhk\z", "$1 BHK"
    )
    return F.when(F.lower(config_type).contains("studio"), "1 BHK").otherwise(
        normalized
    )


def accessibility_score(
    place_type: ColumnOrName, distance_km: ColumnOrName, ignore_case: bool = False
) -> Column:
    """Score a nearby place from 2 to 10 based on its type and distance.

    Silver place types are lower-case, so the type-specific rules only match them when ``ignore_case`` is set.
    """
    type_col = F.lower(place_type) if ignore_case else as_column(place_type)

    def matches_rule(types: tuple[str, ...], max_km: int) -> Column:
        is_near = as_column(distance_km) <= max_km
        return (
            is_near
            & type_col.isin([name.lower() if ignore_case else name for name in types])
            if types
            else is_near
        )

    return first_matching_value(
        (
            (matches_rule(types, max_km), score)
            for types, max_km, score in ACCESSIBILITY_RULES
        ),
        REMOTE_SCORE,
    )
