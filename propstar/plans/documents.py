"""Parse scraped JSON documents from files or a payload feed using the declared listing schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, VariantType

from propstar import schemas
from propstar.functions.json_values import (
    json_container,
    json_identifier,
    json_string_or_number,
    json_type,
    parse_leaf_fields,
    to_raw_json_type,
)
from propstar.operators.columns import with_pushdown_barrier, parse_json
from propstar.runtime import ALLOW_DUPLICATE_KEYS_CONF, checkpoint
from propstar.sources.files import JsonLayout, read_json

# String fields that the site also sends as JSON numbers. The seller has two possible schemas and is kept as JSON text.
_NUMERIC_TEXTS = (
    "coords",
    "area",
    "price",
    "bedrooms",
    "bathrooms",
    "distance",
    "duration",
)
_READERS = {
    "id": json_identifier,
    "seller": json_container,
    **dict.fromkeys(_NUMERIC_TEXTS, json_string_or_number),
}


def _typed_fields(document: Column) -> list[Column]:
    schema = schemas.parsed(schemas.DOCUMENT)
    return [
        parse_leaf_fields(document[f.name], f.dataType, _READERS, f.name).alias(f.name)
        for f in schema
    ]


def read_documents(
    spark: SparkSession, path: str, layout: JsonLayout = "any"
) -> DataFrame:
    """Read documents from files containing either a single JSON array or JSON Lines.

    ``record_id`` is the tie-breaker between documents for the same listing. It defaults to a content hash.
    """
    schema = schemas.parsed(schemas.DOCUMENT)
    variant_schema = StructType(
        [StructField(name, VariantType()) for name in ["record_id", *schema.names]]
    )
    cast_exprs = (
        f"try_cast({f.name} AS {to_raw_json_type(f.dataType).simpleString()}) AS {f.name}"
        for f in schema
    )
    documents = read_json(spark, path, variant_schema, layout).selectExpr(
        "try_cast(record_id AS BIGINT) AS record_id",
        f"struct({', '.join(cast_exprs)}) AS document",
    )
    typed = documents.select("record_id", *_typed_fields(F.col("document")))
    return typed.withColumn(
        "record_id", F.coalesce("record_id", F.xxhash64(*schema.names))
    )


def _parse_payloads(feed: DataFrame, data_type: DataType | str) -> DataFrame:
    """Add ``document``: the payload cast to ``data_type`` if it is exactly one JSON object, otherwise null.

    Duplicate keys resolve to the last value. Spark supports this only through a session config, which this enables.
    """
    feed.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    parsed = parse_json(feed, "payload", "document")
    return with_pushdown_barrier(
        parsed.withColumn("document", F.col("document").try_cast(data_type)), "document"
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add the parsed document fields and ``accepted``, which is true if ``payload`` is exactly one JSON object."""
    documents = _parse_payloads(
        feed, to_raw_json_type(schemas.parsed(schemas.DOCUMENT))
    )
    return documents.select(
        *feed.columns,
        F.isnotnull("document").alias("accepted"),
        *_typed_fields(F.col("document")),
    )


def split_feed(parsed_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into accepted documents and rejected payloads with their source metadata, scanning it once."""
    parsed_feed = checkpoint(
        parsed_feed.withColumn("payload", F.when(~F.col("accepted"), F.col("payload")))
    )
    accepted = parsed_feed.filter("accepted").drop("accepted", "payload")
    return accepted, parsed_feed.filter("NOT accepted").select(
        "feed_id", "file_name", "delivered_at", "payload"
    )


def schema_drift(feed: DataFrame) -> DataFrame:
    """Report the document count, share, and first and last delivery time per top-level field and JSON type."""
    objects = _parse_payloads(feed, "map<string, variant>").filter(
        "document IS NOT NULL"
    )
    types = F.map_entries(
        F.transform_values("document", lambda _, value: json_type(value))
    )
    # Append a null entry to each document so that the same aggregation also gives the total document count.
    entries = objects.select(
        "delivered_at",
        F.inline(F.array_append(types, F.lit(None))).alias("field", "json_type"),
    )
    field_stats = checkpoint(
        entries.groupBy("field", "json_type").agg(
            F.count("*").alias("documents"),
            F.min("delivered_at").alias("first_seen"),
            F.max("delivered_at").alias("last_seen"),
        )
    )
    share = (
        F.col("documents")
        / field_stats.filter("field IS NULL").select("documents").scalar()
    )
    return field_stats.filter("field IS NOT NULL").select(
        "field",
        "json_type",
        "documents",
        share.alias("share"),
        "first_seen",
        "last_seen",
    )
