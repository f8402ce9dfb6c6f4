import numpy as np
import pyarrow as pa
import pytest

from propstar.llm import jobs, network, text_arrays, word_vectors
from propstar.llm.calibration import fit_platt_scaling, sigmoid
from propstar.llm.corpus import read_table
from propstar.llm.quality_classifier import drop_low_quality, fit_quality, score_quality
from propstar.llm.word_vectors import (
    add_contexts,
    learn_word_vectors,
    pool_word_vectors,
)
from tests.llm.samples import (
    create_documents_df,
    create_edge_case_documents_df,
    get_edge_case_records,
    generate_text,
)
from tests.support import assert_rows, get_data_dir, rows, create_df


def lookup_word_row(word, matrix):
    return matrix[
        text_arrays.terms(pa.array([word]), marks=True).values[0] % len(matrix)
    ]


def compute_context_sums(*texts):
    sums = np.zeros((4_096, 16), np.int64)
    add_contexts(sums, pa.array(texts))
    return sums


def test_context_vector_sums_index_vectors_of_neighbours_in_same_text():
    index_vectors = {
        word: lookup_word_row("probe", compute_context_sums(f"probe {word}"))
        for word in "abcde!"
    }
    sums = compute_context_sums("a B c! e", "", "d a")
    for word, neighbours in {
        "a": "bcd",
        "b": "ac!",
        "c": "ab!e",
        "e": "c!",
        "d": "a",
    }.items():
        assert np.array_equal(
            lookup_word_row(word, sums), sum(map(index_vectors.get, neighbours))
        )


def test_similar_contexts_produce_similar_vectors_regardless_of_partitioning(spark):
    texts = [
        f"{generate_text(n, 3)} {word} {generate_text(-n, 3)}"
        for n in range(1, 200)
        for word in ("tea", "coffee")
    ]
    docs = create_documents_df(
        spark, enumerate([*texts, *(f"x{n} y{n} granite z{n}" for n in range(99))])
    )
    embeddings = learn_word_vectors(docs)
    tea, coffee, granite = (
        lookup_word_row(word, embeddings) for word in ("tea", "coffee", "granite")
    )
    assert tea @ coffee > 0.95 and tea @ granite < 0.5
    assert np.array_equal(embeddings, learn_word_vectors(docs.coalesce(1)))


def test_long_texts_are_pooled_without_truncation(monkeypatch):
    monkeypatch.setattr(word_vectors, "_WORDS_AT_ONCE", 7)
    embeddings = np.random.default_rng(0).normal(size=(64, 5))
    text = generate_text(0, 50)
    vectors = np.array([lookup_word_row(word, embeddings) for word in text.split()])
    lagged_pairs = [(vectors[lag:], vectors[:-lag]) for lag in (1, 2)]
    similarities = [
        total / 50
        for a, b in lagged_pairs
        for total in ((a * b).sum(), (a == b).all(axis=1).sum())
    ]
    expected = [
        *vectors.mean(axis=0),
        *similarities,
        np.linalg.norm(vectors.mean(axis=0)),
    ]
    assert pool_word_vectors(embeddings, pa.array([text, None])) == pytest.approx(
        np.array([expected, np.zeros(10)])
    )


def test_network_learns_noisy_xor_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.choice([-1.0, 1.0], (6_000, 2)) + rng.normal(0, 0.1, (6_000, 2))
    true_labels = features.prod(axis=1) > 0
    model = network.train_network(
        features[:5_000], (true_labels ^ (rng.random(6_000) < 0.2))[:5_000].astype(int)
    )
    probabilities = model.probabilities(features[5_000:])
    assert (
        np.mean(np.abs(probabilities - np.where(true_labels[5_000:], 0.8, 0.2))) < 0.04
    )
    assert model.probabilities(features[5_003:5_004])[0] == probabilities[3]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert 1 / fit_platt_scaling(3 * logits[:, None], labels)[0] == pytest.approx(
        3, rel=0.05
    )


def test_edge_case_rows_are_scored_and_retained_without_usable_labels(spark):
    docs = create_edge_case_documents_df(spark)
    model = fit_quality(
        docs,
        create_df(
            spark, "doc_id bigint, label int", [(1, None), (None, 0), (12_345, 0)]
        ),
    )
    assert_rows(
        score_quality(docs, model),
        [(doc_id, 0.5) for doc_id, _ in get_edge_case_records()],
    )
    assert_rows(drop_low_quality(docs, model), rows(docs.filter("doc_id IS NOT NULL")))


def test_drops_unseen_low_quality_text_despite_edge_cases_in_training_data(spark):
    records = [
        (n, generate_text(n, 80) if n % 3 else f"{generate_text(n, 1)} " * 80)
        for n in range(100, 400)
    ]
    docs = create_edge_case_documents_df(spark).unionByName(
        create_documents_df(spark, records), allowMissingColumns=True
    )
    labels = [(n, int(n % 3 > 0)) for n in range(100, 300)] + [
        (doc_id, 0) for doc_id, _ in get_edge_case_records()[:6]
    ]
    result_df = drop_low_quality(
        docs, fit_quality(docs, create_df(spark, "doc_id bigint, label int", labels))
    )
    assert_rows(
        result_df.filter("doc_id BETWEEN 300 AND 399").select("doc_id"),
        [(n,) for n in range(300, 400) if n % 3],
    )


def test_empty_input_produces_no_scores(spark):
    docs = create_documents_df(spark, [])
    assert (
        rows(
            score_quality(
                docs,
                fit_quality(docs, create_df(spark, "doc_id bigint, label int", [])),
            )
        )
        == []
    )


def test_job_is_accurate_and_calibrated_on_held_out_labels(spark):
    scores = jobs.quality_scores(spark, get_data_dir("sf0.1")).filter("held_out")
    labelled_scores = scores.join(
        read_table(spark, get_data_dir("sf0.1"), "labels"), "doc_id"
    )
    score, predicted, label = np.array(
        rows(labelled_scores, "score", "predicted", "quality")
    ).T
    assert predicted[label == 1].mean() > 0.99 and predicted[label == 0].mean() < 0.03
    assert np.mean((score - label) ** 2) < 0.01
