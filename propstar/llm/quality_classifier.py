"""A quality classifier: random-indexing word vectors, pooled per document and fed to a two-layer network."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propstar.llm.corpus import (
    MAX_EXAMPLES,
    drop_null_ids,
    sample_labelled_documents,
    text_or_empty,
    select_texts,
)
from propstar.llm.network import Network, train_network
from propstar.llm.tasks import map_texts
from propstar.llm.text_arrays import RaggedArray
from propstar.llm.word_vectors import (
    learn_word_vectors,
    pool_word_vectors,
    pooled_width,
)

QUALITY_THRESHOLD = 0.5


class QualityModel(NamedTuple):
    """Trained word vectors and classifier network. The model size is independent of the corpus size."""

    word_vectors: np.ndarray
    network: Network

    def score(self, batch: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        return pa.array(
            self.network.probabilities(pool_word_vectors(self.word_vectors, batch))
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train word vectors on all ``docs``, and the network on at most ``max_examples`` labelled documents.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for high quality, 0 for low). With no training examples, every
    text scores 0.5.
    """
    word_vectors = learn_word_vectors(docs)
    vectors_bc = docs.sparkSession.sparkContext.broadcast(word_vectors)
    pooled = map_texts(
        F.col("text"),
        lambda batch: RaggedArray.of(
            pool_word_vectors(vectors_bc.value, batch)
        ).as_binary(),
        pa.binary(),
    )
    examples = sorted(
        sample_labelled_documents(docs, labels, max_examples)
        .select("doc_id", "label", pooled)
        .collect()
    )
    vectors_bc.destroy()

    features = np.frombuffer(b"".join(vector for _, _, vector in examples)).reshape(
        -1, pooled_width(word_vectors)
    )
    return QualityModel(
        word_vectors,
        train_network(features, np.array([label for _, label, _ in examples])),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is high quality, without a shuffle.

    The score depends only on the text, so duplicate rows get the same score. A text with no words is scored as the zero
    vector. Null text is treated as empty, and long texts are not truncated. Rows with a null id are dropped, other
    columns are ignored, and empty input yields no rows.
    """
    return select_texts(docs).select("doc_id", _score(docs, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the documents whose quality score is at least ``threshold``."""
    return drop_null_ids(docs).filter(_score(docs, model) >= threshold)


def _score(docs: DataFrame, model: QualityModel) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        text_or_empty(), lambda batch: model_bc.value.score(batch), pa.float64()
    )
