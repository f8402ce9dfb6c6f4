"""Extract values from the arrays of structs in scraped documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from propstar.functions import ColumnOrName
from propstar.functions.text import snake_case


def coalesce_empty_array(elements: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(elements, F.array())


def first_description(features: ColumnOrName, label: str) -> Column:
    """Return the description of the first feature whose label matches exactly."""
    return F.get(F.filter(features, lambda feature: feature["label"] == label), 0)[
        "description"
    ]


def extract_primary_image(blocks: ColumnOrName, block_type: str) -> Column:
    """Return the URL of the first image in the last non-empty block of the given type."""
    matching_blocks = F.filter(
        blocks,
        lambda block: (block["type"] == block_type) & (F.size(block["images"]) > 0),
    )
    return F.get(F.try_element_at(matching_blocks, F.lit(-1))["images"], 0)["src"]


def entries_to_map(
    entries: ColumnOrName, key: str, value: str, value_type: str
) -> Column:
    """Build a map from each entry's snake-cased ``key`` field to its ``value`` field.

    Duplicate keys keep the last value, and entries with a null key are skipped.
    """
    valid = F.filter(
        coalesce_empty_array(entries), lambda entry: entry[key].isNotNull()
    )
    pairs = F.transform(
        valid,
        lambda entry: F.struct(
            snake_case(entry[key]).alias("k"), entry[value].alias("v")
        ),
    )

    def upsert_entry(acc: Column, pair: Column) -> Column:
        other_entries = F.map_filter(acc, lambda map_key, _: map_key != pair["k"])
        return F.map_concat(other_entries, F.create_map(pair["k"], pair["v"]))

    return F.aggregate(
        pairs, F.create_map().cast(f"map<string, {value_type}>"), upsert_entry
    )
