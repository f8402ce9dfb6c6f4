"""Helpers for reading a corpus and joining lookup tables to it without shuffling the document text."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propstar.llm.expressions import bit_mask

# Default limit on the number of labelled documents used to fit a model.
MAX_EXAMPLES = 30_000

# Maximum size, in 64-bit words, of the bitmap that pre-filters a sparse join.
_FILTER_WORDS = 1 << 21


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. A single small file is repartitioned, as it may have only one row group."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    is_single_small_file = (
        df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) == 1
    )
    return df.repartition(parallelism) if is_single_small_file else df


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(F.isnotnull("doc_id"))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null text with the empty string."""
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return a deterministic sample of up to ``size`` rows, taking those with the smallest key hashes.

    A plain top-k would send ``size`` rows from every task to a single task. To avoid that, rows are first filtered to
    a hash range expected to contain a few times ``size`` keys.
    """
    [num_keys] = df.agg(F.approx_count_distinct(key)).first()
    fraction = min((2 * size + 100) / max(num_keys, 1), 1.0)
    key_hash = F.xxhash64(key)
    return (
        df.filter(key_hash <= hash_threshold(fraction))
        .orderBy(key_hash, key)
        .limit(size)
    )


def hash_threshold(fraction: float) -> int:
    """Return the inclusive upper bound of the lowest ``fraction`` of the signed 64-bit hash range."""
    return int(fraction * 2**64) - 2**63 - 1


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, size: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``size`` labelled documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    Labels other than 0 and 1 are ignored. Duplicate ids resolve to the maximum label and the maximum text.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    sampled_labels = sample_by_hash(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "doc_id", size
    )
    return (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def join_sparse(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Left or inner join on an integer key, where ``df`` has large rows and few match the materialized ``lookup_df``.

    A bounded-size bitmap of the hashed lookup keys is broadcast, and only rows that pass this filter are shuffled.
    Falls back to a regular join if the lookup table would saturate the bitmap, which takes tens of millions of rows.
    """
    lookup_key = temp_column_name()
    index_col = temp_column_name()
    bits_col = temp_column_name()

    def join_lookup(left_df: DataFrame) -> DataFrame:
        return left_df.join(
            lookup_df.withColumnRenamed(key, lookup_key),
            F.col(key) == F.col(lookup_key),
            how,
        ).drop(lookup_key)

    if lookup_df.count() > 32 * _FILTER_WORDS:
        return join_lookup(df)
    key_hash = F.xxhash64(F.col(key).cast("bigint"))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_FILTER_WORDS))
    bitmap = F.broadcast(
        lookup_df.groupBy(word_index.alias(index_col)).agg(
            F.bit_or(bit_mask(key_hash)).alias(bits_col)
        )
    )
    is_candidate = (word_index == F.col(index_col)) & (
        F.col(bits_col).bitwiseAND(bit_mask(key_hash)) != 0
    )

    joined_df = join_lookup(df.join(bitmap, is_candidate, "left_semi"))
    if how == "inner":
        return joined_df
    return df.join(bitmap, is_candidate, "left_anti").unionByName(
        joined_df, allowMissingColumns=True
    )
