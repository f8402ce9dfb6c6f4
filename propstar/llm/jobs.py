"""Jobs that run the corpus operators on a directory of tables with production settings.

``documents`` has ``doc_id`` and ``text``. ``labels`` has 0/1 ``quality`` and ``toxic`` labels for some documents. ``pages``
has ``page_id``, ``url`` and ``html``. The ``TOKENIZER_DIR`` environment variable points to the vocabulary files. Jobs
that write files put them in ``output``, or under ``spark.checkpoint.dir`` by default, and return what they read back.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propstar.llm import (
    fingerprints,
    packing,
    quality_rules,
    secret_scan,
    sentence_pieces,
    token_shards,
    warc,
)
from propstar.llm.corpus import join_sparse, read_table
from propstar.llm.jaccard_join import cluster_near_duplicates, find_similar_pairs
from propstar.llm.quality_classifier import (
    QUALITY_THRESHOLD,
    QualityModel,
    fit_quality,
    score_quality,
)
from propstar.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from propstar.llm.word_encoder import WORD_CACHE_SIZE
from propstar.runtime import scratch_path

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def vocabulary_path(name: str) -> str:
    """Return the path to the named vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, the third excluded from training and reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from ``labels``, excluding the holdout set."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the documents and training labels in ``data_dir``."""
    return fit_toxicity(
        read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "toxic"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the documents and training labels in ``data_dir``."""
    return fit_quality(
        read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "quality"),
    )


def build_training_pieces(
    docs: DataFrame, known_words: int = WORD_CACHE_SIZE
) -> DataFrame:
    """Pack documents into 1024-token sequences, ending each document with token id 0, and return their pieces."""
    settings = {"end_id": 0, "capacity": 1024, "known_words": known_words}
    return packing.unpack_pieces(
        packing.pack_documents(docs, vocabulary_path(BYTE_BPE), **settings)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document pairs that form the near-duplicate clusters, with their similarities."""
    return find_similar_pairs(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules. Positive training examples are the trusted corpus."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_training_labels(spark, data_dir, "quality")
    trusted_docs = join_sparse(
        docs, labels.filter("label = 1").select("doc_id").distinct(), "doc_id", "inner"
    )
    return quality_rules.apply_rules(
        docs, quality_rules.fit_log_ratios(docs, trusted_docs)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and the labelled neighbours it is based on."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scores.select(
        *_prediction_columns(TOXICITY_THRESHOLD),
        F.col("evidence.doc_id").alias("neighbour_ids"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scores.select(*_prediction_columns(QUALITY_THRESHOLD))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rules' matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def sharded_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to token shards, ending each document with token id 2, and return their locations."""
    output_dir = output or scratch_path(spark, "token-shards")
    token_shards.write_shards(
        read_table(spark, data_dir, "documents"),
        output_dir,
        vocabulary_path(BYTE_BPE),
        end_id=2,
    )
    return (
        token_shards.read_shards(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def sentence_piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return sentence_pieces.encode_documents(
        docs, vocabulary_path(PIECE_BPE), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and estimated number of distinct shingles."""
    sketches = fingerprints.fingerprint_documents(
        read_table(spark, data_dir, "documents")
    )
    return sketches.select(
        "doc_id",
        fingerprints.sketch_to_hex(F.col("sketch")).alias("fingerprint"),
        "n_shingles",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the pages as WARC files and return each page's record metadata."""
    output_dir = output or scratch_path(spark, "warc")
    warc.write_warc(
        read_table(spark, data_dir, "pages"), output_dir, captured_at=datetime.now(UTC)
    )
    captures = warc.read_warc(spark, output_dir)
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [F.col("doc_id"), is_held_out().alias("held_out"), F.col("score"), predicted]
