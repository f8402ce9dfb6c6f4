"""Shared column expressions for text and arrays. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of at every use and for every element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]"), "")


def shingle_hashes(text: Column, width: int) -> Column:
    """Hash each shingle of ``width`` lowercased words into [0, 2^63). Shorter non-blank text yields one shingle."""

    def hash_shingles(tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(tokens) - (width - 1), F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(tokens, start, width)), 1
            ),
        )
        return F.when(F.size(tokens) > 0, hashes).otherwise(
            F.array().cast("array<bigint>")
        )

    return let(
        F.transform(split_words(F.lower(text)), lambda word: F.xxhash64(word)),
        hash_shingles,
    )


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Appending to an array copies it, so a fold would take quadratic time. This doubles the stride in each of log n steps.
    """

    def step(acc: Column, exponent: Column) -> Column:
        shift = F.least(F.pow(F.lit(2), exponent).cast("int"), F.size(acc))
        shifted = F.concat(
            F.array_repeat(F.lit(0), shift), F.slice(acc, 1, F.size(acc) - shift)
        )
        return F.zip_with(
            acc, shifted, lambda current, previous: combine(current, previous)
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1))), values, step
        )

    return let(numbers.cast("array<int>"), scan)
