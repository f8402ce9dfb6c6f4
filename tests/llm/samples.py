"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows, get_data_dir, create_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "score",
        "label",
        "tokens",
        "ids",
        "spans",
        "count",
        "size",
        "version",
        "sketch",
        "partition",
    ),
    *(
        "component_id",
        "n_words",
        "kept",
        "start",
        "block",
        "col",
        "payload",
        "with.dot",
    ),
)

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouäé"
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    ranks = (int(5_000 ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(random.Random(rank).choices(_SYLLABLES, k=1 + len(str(rank))))
        for rank in ranks
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two THREE four",
    "one two three four five",
    "  leading and trailing   \n\n",
    "ÀÉÎ àéî İstanbul ΣΊΣΥΦΟΣ straße 東京タワー 😀👩‍👩‍👧 𝔘𝔫𝔦 नमस्ते",
    "no break thin space line end\u0085next 　 ▁marker▁▁ � ﻿",
    "nul\x00byte \x01 \x1c\x1f\x7f tab\tbed\r\nwindows",
    "it's they'll I'M 3.14 1,000 a.b,c.\nNew\n\nlines \n x\n y",
    "before  <|endoftext|> after<|endoftext|><s> </s> <unk> <0x41>",
    "a" * 5_000,
    " " * 70 + "x" + "\n" * 9,
    "again " * 300,
    generate_text(1, 30_000),
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def get_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    """Return distinct ASCII-lowercased word shingles. Non-blank text under ``width`` words forms a single shingle."""
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def create_documents_df(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions."""
    return create_df(spark, "doc_id bigint, text string", records).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(F.lit("theirs").alias(name) for name in CLASHING_COLUMNS))


def get_edge_case_records() -> list[tuple[int, str | None]]:
    """Return the edge-case texts with widely spread IDs, plus a duplicate row and an ID with two different texts."""
    records = [((-7) ** i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *records,
        *[(2**63 - 1, generate_text(2, 60))] * 2,
        (-(2**63), generate_text(3, 60)),
        (-(2**63), generate_text(4, 70)),
    ]


def create_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with the edge-case records, a null-ID row and clashing column names."""
    return with_clashing_columns(
        create_documents_df(
            spark, [*get_edge_case_records(), (None, generate_text(5, 60))]
        )
    )


def assert_job_matches_sql(result_df: DataFrame, sql: str) -> None:
    """Assert that a job's output on the sf0.01 dataset matches the reference SQL on the columns the query returns."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_data_dir('sf0.01')}/{name}.parquet'"
            )
        expected = connection.execute(sql)
        assert_rows(
            result_df.select(*(name for name, *_ in expected.description)),
            expected.fetchall(),
        )
