"""Flatten nested scraped documents into listings with 39 fields. This is a projection and requires no shuffle."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propstar import schemas
from propstar.functions.json_values import json_string
from propstar.functions.nested import (
    entries_to_map,
    first_description,
    extract_primary_image,
    coalesce_empty_array,
)
from propstar.functions.text import absolute_url, parse_boolean, rewrite_url
from propstar.operators.columns import parse_json
from propstar.sources.files import read_json, write_json


class Site(NamedTuple):
    """URL settings for the scraped site: the origin for relative URLs and the rewrites for full-size image URLs."""

    origin: str
    image_rewrites: Mapping[str, str]


DEFAULT_SITE = Site(
    "https://homes.example", {"img-a.example": "img-b.example", "/version/": "/fs/"}
)

# Output columns that are extracted unchanged, mapped to their paths in the document.
_FIELD_PATHS = {
    "address": "address.address",
    "long_address": "address.longAddress",
    "city": "polygons_hash.city.name",
    "locality": "polygons_hash.locality.name",
    "region": "polygons_hash.region.name",
    "state": "polygons_hash.state.name",
    "latitude": "get(coords, 0)",
    "longitude": "get(coords, 1)",
    "property_area": "property_information.area",
    "property_price": "property_information.price",
    "bedrooms": "property_information.bedrooms",
    "bathrooms": "property_information.bathrooms",
    "brochure_url": "details.brochure.pdf",
}

# Output columns that come from a feature's description, mapped to the feature's label.
_FEATURES = {
    "avg_price_per_sqft": "Avg. Price",
    "possession_date": "Possession Starts",
    "size_range": "Sizes",
}

_LANDED_NAME = "listings"


def with_seller(documents: DataFrame) -> DataFrame:
    """Add the four seller fields from the JSON string in ``seller``, using the first element if it is an array."""
    parsed_df = parse_json(documents, "seller", "_seller")
    seller_df = parsed_df.withColumn(
        "_seller",
        F.coalesce(F.try_variant_get("_seller", "$[0]", "variant"), "_seller"),
    )

    def get_seller_field(path: str) -> Column:
        return F.try_variant_get("_seller", f"$.{path}", "variant")

    seller_columns = {
        "seller_name": json_string(get_seller_field("name")),
        "seller_type": json_string(get_seller_field("type")),
        "seller_phone": json_string(get_seller_field("phone.partialValue")),
        "seller_is_paid": parse_boolean(get_seller_field("isPaid").try_cast("string")),
    }
    return seller_df.withColumns(seller_columns).drop("_seller")


def with_media(documents: DataFrame) -> DataFrame:
    """Add each document's ``main_image_url`` and ``floorplan_image_url``."""
    return documents.withColumns(
        {
            "main_image_url": extract_primary_image("details.images", "property"),
            "floorplan_image_url": extract_primary_image("details.images", "floorPlan"),
        }
    )


def flatten(
    documents: DataFrame,
    site: Site = DEFAULT_SITE,
    keep: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Return one flat listing per document, ``keep`` columns first. Nothing is trimmed, parsed or deduplicated."""
    schema = schemas.parsed(schemas.FLAT_LISTING)
    flat_columns = {
        **{name: F.expr(path) for name, path in _FIELD_PATHS.items()},
        **{
            name: first_description("features", label)
            for name, label in _FEATURES.items()
        },
        "min_price": F.col("min_price").try_cast("bigint"),
        "max_price": F.col("max_price").try_cast("bigint"),
        "image_url": rewrite_url("image_url", site.image_rewrites),
        "url": absolute_url("url", site.origin),
        "configurations": entries_to_map(
            "details.config.propertyConfig", "label", "range", "string"
        ),
        "amenities": entries_to_map(
            "details.amenities", "type", "data", "array<string>"
        ),
        "tags": F.struct(coalesce_empty_array("property_tags").alias("all")),
        # A cast renames a struct's fields by position.
        "nearby_places": coalesce_empty_array("near_by_places").cast(
            schema["nearby_places"].dataType
        ),
    }
    return with_seller(documents).withColumns(flat_columns).select(*keep, *schema.names)


def land(flat_df: DataFrame, root: str) -> str:
    """Overwrite the flat listings under ``<root>/json`` and return their path."""
    return write_json(flat_df, root, _LANDED_NAME)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Read the flat listings written by :func:`land`."""
    return read_json(
        spark,
        f"{root}/json/{_LANDED_NAME}",
        f"record_id BIGINT, {schemas.FLAT_LISTING}",
        layout="lines",
    )


def overview(flat_df: DataFrame) -> DataFrame:
    """Return each flat listing's extracted fields and URLs, with a summary of its nested fields."""
    return flat_df.selectExpr(
        *(
            "record_id",
            "id",
            "city",
            "locality",
            "latitude",
            "longitude",
            "property_price",
            "brochure_url",
            *_FEATURES,
        ),
        "array_sort(map_keys(configurations)) AS config_keys",
        "array_sort(map_keys(amenities)) AS amenity_keys",
        "tags.all AS tags",
        "size(nearby_places) AS places",
        "image_url",
        "url",
    )
