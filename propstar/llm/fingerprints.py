"""Document fingerprints: bottom-k sketches of shingle hashes (Broder, 1997; Beyer et al., 2007).

A sketch holds the k smallest distinct hashes of a set in ascending order, which is a uniform sample of the set. A sketch
with fewer than k hashes contains the whole set, so its estimates are exact. Sketches must be built with the same k to
be compared or merged. Everything runs in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propstar.llm.corpus import text_or_empty, select_texts
from propstar.llm.expressions import let, shingle_hashes
from propstar.operators.columns import transform_columns, with_pushdown_barrier

SKETCH_SIZE = 128

_MAX_HASH = 2**63 - 1


def build_sketch(text: Column, k: int = SKETCH_SIZE, width: int = 5) -> Column:
    """Build a sketch from shingles of ``width`` lowercased words. Null or blank text yields an empty sketch."""
    return _bottom_k(
        F.array_distinct(shingle_hashes(F.coalesce(text, F.lit("")), width)), k
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches. The result is identical to a sketch built from the union of their sets."""
    return _bottom_k(F.array_union(left, right), k)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity as the fraction of the merged sketch found in both sets, or 1 if both are empty."""
    return _overlap_fraction(
        merge(left, right, k), F.array_intersect(left, right), F.lit(1.0)
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` contained in ``reference``, or 1 if ``query`` is empty.

    A full sketch only covers hashes up to its maximum. Returns null if ``query`` has no hashes in that range.
    """
    upper_bound = F.coalesce(F.get(reference, k - 1), F.lit(_MAX_HASH))
    hashes_in_range = let(
        upper_bound, lambda bound: F.filter(query, lambda value: value <= bound)
    )
    return _overlap_fraction(
        hashes_in_range, reference, F.when(F.size(query) == 0, 1.0)
    )


def estimate_distinct_count(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the cardinality of the set, with a relative standard error of about 1 / sqrt(k)."""
    estimate = F.try_divide(F.lit(float((k - 1) * _MAX_HASH)), F.get(sketch, k - 1))
    return F.coalesce(F.round(estimate), F.size(sketch)).cast("bigint")


def sketch_to_hex(sketch: Column) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.concat_ws(
            "", F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0"))
        )
    )


def sketch_from_hex(fingerprint: Column) -> Column:
    """Parse a sketch serialized by ``sketch_to_hex``."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda digits: F.conv(digits, 16, 10).cast("bigint"))


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``sketch`` and the estimated ``n_shingles`` for each row, without a shuffle.

    Identical texts and duplicate rows get identical sketches, and duplicate hashes count once. Null or empty text
    yields an empty sketch, and long text is not truncated. Rows with a null id are dropped, other columns are ignored,
    and empty input returns no rows.
    """
    sketches = with_pushdown_barrier(
        select_texts(docs).select(
            "doc_id", build_sketch(F.col("text"), k, width).alias("sketch")
        ),
        "sketch",
    )
    return sketches.withColumn(
        "n_shingles", estimate_distinct_count(F.col("sketch"), k)
    )


def compare_texts(
    df: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    k: int = SKETCH_SIZE,
    width: int = 5,
) -> DataFrame:
    """Compare ``text_col`` with ``other_cols`` within each row, e.g. a page with its revisions, without a shuffle.

    ``text_col`` is replaced by its sketch. Each of ``other_cols`` is replaced by a struct of its ``sketch``, the
    ``resemblance`` (Jaccard similarity) and the ``containment`` of ``text_col`` in it. Null text is treated as empty,
    and all remaining columns are preserved.
    """

    def build_similarity_struct(name: str) -> Column:
        query, other = F.col(text_col), F.col(name)
        metrics = estimate_jaccard(query, other, k).alias(
            "resemblance"
        ), estimate_containment(query, other, k).alias("containment")
        return F.struct(other.alias("sketch"), *metrics)

    return transform_columns(
        transform_columns(
            df,
            [text_col, *other_cols],
            lambda name: build_sketch(text_or_empty(name), k, width),
        ),
        other_cols,
        build_similarity_struct,
    )


def merge_sketches(df: DataFrame, key: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Merge the ``sketch`` column by ``key``, including null keys, e.g. to roll chapters up to books or pages to sites.

    Only distinct hashes are shuffled, and each task emits just its k smallest per key, so skewed keys are safe.
    """
    hashes = df.select(
        F.col(key).alias("key"), F.explode_outer("sketch").alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    smallest_hashes = hashes.withColumn("place", rank).filter(F.col("place") <= k)
    return (
        smallest_hashes.groupBy("key")
        .agg(F.sort_array(F.collect_list("hash")))
        .toDF(key, "sketch")
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, k)


def _overlap_fraction(sample: Column, hashes: Column, if_empty: Column) -> Column:
    fraction = let(
        sample,
        lambda values: F.try_divide(
            F.size(F.array_intersect(values, hashes)), F.size(values)
        ),
    )
    return F.coalesce(fraction, if_empty)
