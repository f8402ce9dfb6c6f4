"""Pipeline that turns raw documents into packed training sequences.

The stages filter out toxic documents, filter out low-quality documents, remove near duplicates, redact secrets, and
finally tokenise and pack the text. Each stage's output is materialised before the next stage reads it, so losing an
executor only requires recomputing part of one stage.

Each stage takes the session, the previous stage's documents, and the input table directory. Both models are trained on
that directory's ``documents`` table, because its ``labels`` refer to those documents. Every stage except the last
preserves its input columns, regardless of their names and including their nulls.

Every stage treats null text as empty, processes long text without truncation, drops rows without an id, and returns an
empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from propstar.llm import jobs
from propstar.llm.corpus import read_table
from propstar.llm.jaccard_join import drop_near_duplicates
from propstar.llm.quality_classifier import drop_low_quality
from propstar.llm.secret_scan import redact_secrets
from propstar.llm.toxicity import drop_toxic
from propstar.runtime import build_session, materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity probability below 0.7. Duplicate rows are all kept or all dropped."""
    return drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def without_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality probability of at least 0.5. Duplicate rows are all kept or all dropped."""
    return drop_low_quality(docs, jobs.train_quality_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Documents without words form singleton clusters."""
    return drop_near_duplicates(docs)


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact the secrets in every document and update ``n_chars`` to match."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the chunks with their ids and positions.

    Empty text produces only the end-of-document token.
    """
    # Earlier stages have filled the executor heaps, which leaves less memory for the tokenizer cache.
    return jobs.build_training_pieces(docs, known_words=200_000)


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("quality_classifier", without_low_quality),
    ("jaccard_join", without_near_duplicates),
    ("secret_scan", with_secrets_masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Materialised results are kept until the application exits."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the packed chunks to Parquet."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder with the tables documents and labels"
    )
    parser.add_argument(
        "--save", required=True, help="new Parquet folder for the pieces"
    )
    args = parser.parse_args(argv)
    run(build_session(), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
