"""Toxicity scoring with a k-nearest-neighbour classifier over TF-IDF cosine similarity.

With a full vocabulary, similarity is dominated by topic, and a few insults in a page barely change its vector. The
feature space therefore has one dimension per word that is several times as common in toxic examples, plus one
out-of-vocabulary dimension for all other words. The latter makes the cosine reflect the density of toxic terms.

Neighbour search is exact and uses a broadcast block-max index, so scoring requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propstar.llm import text_arrays
from propstar.llm.block_max import BlockMaxIndex, SparseVector
from propstar.llm.calibration import fit_platt_scaling, sigmoid
from propstar.llm.corpus import (
    MAX_EXAMPLES,
    drop_null_ids,
    sample_labelled_documents,
    text_or_empty,
    select_texts,
)
from propstar.llm.expressions import shingle_hashes
from propstar.llm.tasks import (
    to_record_batch,
    split_batches_by_size,
    map_batches,
    map_texts,
)
from propstar.llm.text_arrays import RaggedArray
from propstar.runtime import materialize

TOXICITY_THRESHOLD = 0.7

# Votes are weighted by 1 / (cosine distance + _MIN_DISTANCE), which gives exact matches a large but finite weight.
_MIN_DISTANCE = 0.05

_NEIGHBOUR = pa.struct(
    {
        "doc_id": pa.int64(),
        "cosine": pa.float64(),
        "examples": pa.int32(),
        "toxic": pa.int32(),
    }
)
_PREDICTION = pa.struct({"score": pa.float64(), "evidence": pa.list_(_NEIGHBOUR)})
_TERM_COUNTS = pa.struct(
    {"terms": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())}
)


class Neighbour(NamedTuple):
    """Examples that share a vector: their minimum id, similarity to the query, total count and toxic count."""

    doc_id: int
    cosine: float
    examples: int
    toxic: int


def count_terms(
    batch: pa.Array, vocabulary: np.ndarray
) -> tuple[RaggedArray, RaggedArray]:
    """Return the term ids and counts of each text. Term 0 is out-of-vocabulary; term i is ``vocabulary[i - 1]``."""
    words = text_arrays.terms(batch)
    n_terms = len(vocabulary) + 1
    terms = np.searchsorted(vocabulary, words.values, side="right")
    terms *= np.insert(vocabulary, 0, 0)[terms] == words.values
    row_starts = n_terms * np.arange(len(batch) + 1)
    flat_indices, counts = np.unique(
        np.repeat(row_starts[:-1], np.diff(words.offsets)) + terms, return_counts=True
    )
    offsets = np.searchsorted(flat_indices, row_starts)
    return RaggedArray((flat_indices % n_terms).astype(np.int32), offsets), RaggedArray(
        counts.astype(np.int32), offsets
    )


def tf_idf(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> SparseVector:
    """Return the L2-normalised TF-IDF vector, using sublinear weights (1 + ln count) * idf."""
    weights = (1 + np.log(counts)) * idf[terms]
    return SparseVector(terms, weights / np.linalg.norm(weights))


@dataclass
class ToxicityModel:
    """A k-NN model over distinct example vectors. ``members[i]`` is vector i's (minimum id, count, toxic count)."""

    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    members: list[tuple[int, int, int]]
    voters: int
    scaling: np.ndarray

    def neighbours(
        self, query: SparseVector, exclude: tuple[int, int] | None = None
    ) -> list[Neighbour]:
        """Find the nearest vectors covering ``voters`` examples. ``exclude`` holds out one (vector id, label)."""
        nearest, remaining_votes = [], self.voters
        for vector_id, cosine in zip(*self.index.nearest(query, self.voters + 1)):
            doc_id, n_examples, n_toxic = self.members[vector_id]
            if exclude and vector_id == exclude[0]:
                n_examples = n_examples - 1
                n_toxic = n_toxic - exclude[1]
            if n_examples and remaining_votes > 0:
                nearest.append(
                    Neighbour(doc_id, min(float(cosine), 1.0), n_examples, n_toxic)
                )
                remaining_votes -= n_examples
        return nearest

    def vote(self, neighbours: list[Neighbour]) -> np.ndarray:
        """Return calibration features: the square root of the distance-weighted toxic vote share, and a bias term."""
        remaining_votes = self.voters
        toxic_weight = 0.0
        total_weight = 0.0
        for neighbour in neighbours:
            weight = min(neighbour.examples, remaining_votes) / (
                1 - neighbour.cosine + _MIN_DISTANCE
            )
            toxic_weight = toxic_weight + weight * neighbour.toxic / neighbour.examples
            total_weight = total_weight + weight
            remaining_votes -= neighbour.examples
        return np.array(
            [np.sqrt(toxic_weight / total_weight) if total_weight else 0.0, 1.0]
        )

    def judge(self, batch: pa.Array) -> pa.Array:
        """Return the score and evidence for each text. Identical vectors in a batch reuse one search."""
        predictions, index_by_vector, indices = [], {}, []
        for terms, counts in zip(
            *(part.rows() for part in count_terms(batch, self.vocabulary))
        ):
            query = tf_idf(terms, counts, self.idf)
            indices.append(
                index_by_vector.setdefault(
                    (terms.tobytes(), query.weights.tobytes()), len(predictions)
                )
            )
            if len(index_by_vector) > len(predictions):
                evidence = self.neighbours(query)
                predictions.append(
                    (sigmoid(self.vote(evidence) @ self.scaling), evidence)
                )
        return pa.array(predictions, _PREDICTION).take(indices)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 2_000,
    min_g_statistic: float = 18.0,
    min_lift: float = 4.0,
    n_neighbours: int = 10,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` (``doc_id``, ``label``) marks as toxic (1) or non-toxic (0).

    ``max_examples`` and ``max_terms`` limit the size of the broadcast model. To enter the vocabulary, a word must be at
    least ``min_lift`` times as common in toxic examples as in non-toxic ones and reach ``min_g_statistic`` in a G-test.
    Document frequencies are computed over all of ``docs``. Scores are calibrated on leave-one-out votes. With no
    examples, every text scores 0.5.
    """
    examples = materialize(
        _deduplicate_examples(sample_labelled_documents(docs, labels, max_examples)),
        "examples",
    )
    vocabulary = _select_vocabulary(examples, max_terms, min_g_statistic, min_lift)
    idf = _compute_idf(docs, vocabulary)

    labels_by_vector = _group_examples_by_vector(examples, vocabulary, idf)
    vectors = [
        SparseVector(np.array(terms, int), np.array(weights))
        for terms, weights in labels_by_vector
    ]
    members = [
        (min(doc_labels), len(doc_labels), sum(doc_labels.values()))
        for doc_labels in labels_by_vector.values()
    ]
    model = ToxicityModel(
        vocabulary,
        idf,
        BlockMaxIndex(vectors, len(idf)),
        members,
        n_neighbours,
        np.zeros(2),
    )

    holdouts = [
        (vector_id, label)
        for vector_id, doc_labels in enumerate(labels_by_vector.values())
        for label in sorted(doc_labels.values())
    ]
    votes = _leave_one_out_votes(
        docs.sparkSession, model, vectors, sorted(set(holdouts))
    )
    features = np.reshape([votes[holdout] for holdout in holdouts], (-1, 2))
    model.scaling = fit_platt_scaling(
        features, np.array([label for _, label in holdouts])
    )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (toxicity probability) and ``evidence`` (the voting neighbours) for each row.

    Scores depend only on the text, so duplicate rows get the same score. Examples with identical vectors vote together
    using their toxic fraction; other ties go to the vector with the lower term ids. A text with no words has no
    neighbours and scores as if all its neighbours were non-toxic. Null text is treated as empty, and long text is not
    truncated. Rows with a null id are dropped, extra columns are ignored, and empty input returns no rows.
    """
    return (
        select_texts(docs)
        .select("doc_id", _prediction_column(docs, model).alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents with a toxicity score below ``threshold``."""
    return drop_null_ids(docs).filter(
        _prediction_column(docs, model)["score"] < threshold
    )


def _prediction_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        text_or_empty(), lambda batch: broadcast_model.value.judge(batch), _PREDICTION
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash. Duplicates would make every word of a toxic text appear significant."""
    minhash = F.array_min(shingle_hashes(F.col("text"), 5)).alias("family")
    aggregations = F.min("doc_id").alias("doc_id"), F.min_by("text", "doc_id").alias(
        "text"
    )
    return examples.groupBy("label", minhash).agg(*aggregations).drop("family")


def _select_vocabulary(
    examples: DataFrame, max_terms: int, min_g_statistic: float, min_lift: float
) -> np.ndarray:
    """Return the sorted hashes of the words most strongly associated with the toxic label according to a G-test.

    The lift filter is also needed: with enough examples, every common word passes the G-test if toxic texts are
    slightly longer.
    """
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if not 0 < n_toxic < n_examples:
        return np.empty(0, np.uint64)

    def extract_distinct_words(batch: pa.Array) -> pa.Array:
        rows = text_arrays.terms(batch).rows()
        return RaggedArray.of(
            [text_arrays.distinct(row.view(np.int64)) for row in rows]
        ).as_lists()

    def compute_partial_g(toxic_count: Column, doc_count: Column) -> Column:
        cells = (toxic_count, doc_count * (n_toxic / n_examples)), (
            doc_count - toxic_count,
            doc_count * (1 - n_toxic / n_examples),
        )
        return sum(
            F.when(observed > 0, 2 * observed * F.log(observed / expected)).otherwise(0)
            for observed, expected in cells
        )

    words = examples.select(
        "label",
        F.explode(
            map_texts(F.col("text"), extract_distinct_words, pa.list_(pa.int64()))
        ),
    )
    word_counts = (
        words.toDF("label", "word")
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("rows"))
    )
    toxic_count = F.col("toxic")
    doc_count = F.col("rows")
    scored_words = word_counts.withColumn(
        "g",
        compute_partial_g(toxic_count, doc_count)
        + compute_partial_g(n_toxic - toxic_count, n_examples - doc_count),
    )
    meets_min_lift = toxic_count / n_toxic >= min_lift * (doc_count - toxic_count) / (
        n_examples - n_toxic
    )
    top_words = (
        scored_words.filter(meets_min_lift & (F.col("g") >= min_g_statistic))
        .orderBy(F.desc("g"), "word")
        .take(max_terms)
    )
    return np.sort(np.array([row.word for row in top_words], np.int64).view(np.uint64))


def _compute_idf(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute smoothed IDF. Each task emits a document frequency per term, plus its document count as term -1."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in split_batches_by_size(batches):
            counts[0] += batch.num_rows
            np.add.at(counts, count_terms(batch["text"], vocabulary)[0].values + 1, 1)
        yield pa.record_batch(
            {"term": np.arange(-1, len(vocabulary) + 1), "documents": counts}
        )

    partial_counts = map_batches(
        select_texts(docs),
        count_documents,
        pa.schema({"term": pa.int64(), "documents": pa.int64()}),
    )
    counts = np.zeros(len(vocabulary) + 2)
    for term, doc_count in partial_counts.groupBy("term").sum("documents").collect():
        counts[term + 1] = doc_count
    return 1 + np.log((1 + counts[0]) / (1 + counts[1:]))


def _group_examples_by_vector(
    examples: DataFrame, vocabulary: np.ndarray, idf: np.ndarray
) -> dict[tuple, dict[int, int]]:
    """Map each distinct (terms, weights) vector, in ascending order, to ``{doc_id: label}`` for its examples."""

    def compute_term_counts(batch: pa.Array) -> pa.Array:
        parts = [part.as_lists() for part in count_terms(batch, vocabulary)]
        return pa.StructArray.from_arrays(parts, fields=list(_TERM_COUNTS))

    term_counts = examples.select(
        "doc_id", "label", map_texts(F.col("text"), compute_term_counts, _TERM_COUNTS)
    )
    labels_by_vector = defaultdict(dict)
    for doc_id, label, (terms, counts) in term_counts.collect():
        labels_by_vector[
            tuple(terms),
            tuple(tf_idf(np.array(terms, int), np.array(counts), idf).weights.tolist()),
        ][doc_id] = label
    return dict(sorted(labels_by_vector.items()))


def _leave_one_out_votes(
    spark: SparkSession,
    model: ToxicityModel,
    vectors: Sequence[SparseVector],
    holdouts: Sequence[tuple[int, int]],
) -> dict[tuple[int, int], list[float]]:
    """Compute the leave-one-out vote for each (vector id, label). Neighbour searches run on the executors."""
    broadcast_inputs = spark.sparkContext.broadcast(
        (model, [(vectors[holdout[0]], holdout) for holdout in holdouts])
    )
    schema = pa.schema({"number": pa.int64(), "vote": pa.list_(pa.float64())})

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model, queries = broadcast_inputs.value
        for indices in (batch["id"].to_pylist() for batch in batches):
            yield to_record_batch(
                [
                    (i, local_model.vote(local_model.neighbours(*queries[i])))
                    for i in indices
                ],
                schema,
            )

    votes = map_batches(spark.range(len(holdouts)), compute_votes, schema).collect()
    broadcast_inputs.destroy()
    return {holdouts[i]: vote for i, vote in votes}
