import math
import random
from collections import Counter

import numpy as np
import pytest

from propstar.llm import jobs
from propstar.llm.block_max import BlockMaxIndex, SparseVector
from propstar.llm.corpus import read_table
from propstar.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.samples import (
    create_documents_df,
    create_edge_case_documents_df,
    get_edge_case_records,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, get_data_dir, rows, create_df

# These insults are made up for the test.
INSULTS = ("grobnik", "snarfle", "wazzock", "quelch", "xurb")


def sample_text(seed):
    insults = (
        random.Random(seed).choices(INSULTS, k=2 + seed % 3) if seed % 4 == 0 else []
    )
    return " ".join([generate_text(seed, 20 + seed % 70), *insults])


LABELLED = [(doc_id, sample_text(doc_id)) for doc_id in range(400)]
UNLABELLED = [(doc_id, sample_text(doc_id)) for doc_id in range(400, 500)]


def create_labels_df(spark, records):
    return create_df(spark, "doc_id bigint, label int", records)


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_labels_df(
        spark,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in LABELLED]
        + [(401, None), (None, 1)],
    )
    return fit_toxicity(
        with_clashing_columns(create_documents_df(spark, LABELLED + UNLABELLED)),
        labels_df,
    )


def sparse(dense):
    return SparseVector(np.flatnonzero(dense), dense[dense > 0])


@pytest.mark.parametrize("block_size", [1, 7, 1_000])
def test_search_matches_brute_force_and_breaks_ties_by_lowest_index(block_size):
    rng = np.random.default_rng(block_size)
    vectors = (
        rng.integers(1, 4, (600, 30))
        * (rng.random((600, 30)) < np.linspace(0.4, 0.002, 30))
        / 4
    )
    index = BlockMaxIndex(list(map(sparse, vectors[:500])), 30, block_size)
    for query in [*vectors[500:], np.zeros(30), np.eye(30)[-1]]:
        dot_products = vectors[:500] @ query
        top_indices = [
            i
            for i in np.argsort(-dot_products, kind="stable")[:6]
            if dot_products[i] > 0
        ]
        assert [part.tolist() for part in index.nearest(sparse(query), 6)] == [
            top_indices,
            dot_products[top_indices].tolist(),
        ]


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex([sparse(np.array([1.0 + i])) for i in range(10_000)], 1)
    scored_batches = []
    original_products = index._products
    monkeypatch.setattr(
        index,
        "_products",
        lambda *args: scored_batches.append(original_products(*args))
        or scored_batches[-1],
    )
    assert index.nearest(sparse(np.ones(1)), 3)[0].tolist() == [9_999, 9_998, 9_997]
    assert sum(len(vector_ids) for vector_ids, _ in scored_batches) < 100


def test_evidence_matches_nearest_neighbours_by_tf_idf_cosine(spark, model):
    term_counts = {
        n: Counter(word if word in INSULTS else "" for word in text.split())
        for n, text in LABELLED + UNLABELLED
    }
    doc_freqs = Counter(term for counts in term_counts.values() for term in counts)

    def compute_tf_idf(counts):
        weights = [
            counts[term]
            and (1 + math.log(counts[term]))
            * (1 + math.log(501 / (1 + doc_freqs[term])))
            for term in doc_freqs
        ]
        return np.array(weights) / np.linalg.norm(weights)

    assert len(model.vocabulary) == len(INSULTS)
    training_vectors = np.array(
        [compute_tf_idf(term_counts[example_id]) for example_id, _ in LABELLED]
    )
    for doc_id, score, evidence in score_toxicity(
        create_documents_df(spark, UNLABELLED), model
    ).collect():
        similarities = training_vectors @ compute_tf_idf(term_counts[doc_id])
        neighbours = [
            neighbour for neighbour in evidence for _ in range(neighbour.examples)
        ][:10]
        assert [neighbour.cosine for neighbour in neighbours] == pytest.approx(
            sorted(similarities, reverse=True)[:10]
        )
        assert [neighbour.cosine for neighbour in neighbours] == pytest.approx(
            [similarities[neighbour.doc_id] for neighbour in neighbours]
        )
        assert score == pytest.approx(int(doc_id % 4 == 0), abs=0.1)


def test_detects_insults_regardless_of_case_punctuation_or_position(spark, model):
    texts = [
        "you GROBNIK, you “Snarfle”—wazzock!",
        f"{generate_text(1, 50_000)} {' '.join(INSULTS * 4)}",
        "grobniks aside",
    ]
    assert_rows(
        drop_toxic(create_documents_df(spark, enumerate(texts)), model), [(2, texts[2])]
    )


def test_vocabulary_excludes_significant_terms_with_small_effect_size(spark):
    # Even IDs are toxic. "weather" appears in 80% of toxic examples and 60% of non-toxic examples.
    texts = [
        f"w{n} {'weather' * (n % 10 < 7)} {INSULTS[0] * (n % 2 == 0)}"
        for n in range(2_000)
    ]
    fitted_model = fit_toxicity(
        create_documents_df(spark, enumerate(texts)),
        create_labels_df(spark, [(n, 1 - n % 2) for n in range(2_000)]),
    )
    assert len(fitted_model.vocabulary) == 1


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    docs_df = create_edge_case_documents_df(spark)
    assert_rows(drop_toxic(docs_df, model), rows(docs_df.filter("doc_id IS NOT NULL")))


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (0, 0.0, 0.2), (1, 0.7, 1.0)]
)
def test_single_class_or_null_labels_give_same_prediction_for_all_documents(
    spark, label, low, high
):
    docs_df = create_edge_case_documents_df(spark)
    fitted_model = fit_toxicity(
        docs_df,
        create_labels_df(
            spark, [(doc_id, label) for doc_id, _ in get_edge_case_records()]
        ),
    )
    scores = rows(score_toxicity(docs_df, fitted_model), "score")
    assert len(scores) == len(get_edge_case_records()) and all(
        low <= score <= high for (score,) in scores
    )


def test_empty_input_returns_no_scores(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        rows(
            score_toxicity(
                docs_df, fit_toxicity(docs_df, create_labels_df(spark, [(1, 1)]))
            )
        )
        == []
    )


def test_job_is_accurate_and_calibrated_on_held_out_labels(spark):
    scores_df = jobs.toxicity_scores(spark, get_data_dir("sf0.1")).filter("held_out")
    labelled_scores_df = scores_df.join(
        read_table(spark, get_data_dir("sf0.1"), "labels"), "doc_id"
    )
    score, predicted, toxic = np.array(
        rows(labelled_scores_df, "score", "predicted", "toxic")
    ).T
    assert toxic[predicted == 1].mean() > 0.95 and predicted[toxic == 1].mean() > 0.85
    assert np.mean((score - toxic) ** 2) < 0.02 and score.mean() == pytest.approx(
        toxic.mean(), abs=0.02
    )
