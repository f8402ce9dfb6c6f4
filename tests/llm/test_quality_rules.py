import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from propstar.llm import jobs, jobs_sql
from propstar.llm.corpus import read_table
from propstar.llm.quality_rules import apply_rules, fit_log_ratios
from tests.llm.samples import (
    assert_job_matches_sql,
    create_documents_df,
    create_edge_case_documents_df,
    get_edge_case_records,
    generate_text,
    split_words,
)
from tests.support import assert_rows, get_data_dir, get_physical_plan, rows


def compute_expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_brute_force_and_only_base_rules_apply_without_trusted_text(
    spark,
):
    rng = random.Random(0)
    unique_words = [f"w{i}" for i in range(60)]
    fragments = ["a", "b", "A", "ab", "#<", "😀", " ", " ", "\n", "\r\n", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
    texts += [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words[:50],
            unique_words[:45] + unique_words[:15],
            "aaa",
            "aaaa",
        )
    ]
    records = [
        *enumerate(texts, 100),
        (99, " ".join(unique_words[:44] + unique_words[:15])),
    ]
    docs_df = create_edge_case_documents_df(spark).unionByName(
        create_documents_df(spark, records), allowMissingColumns=True
    )

    verdicts_df = apply_rules(
        docs_df, fit_log_ratios(docs_df, docs_df.limit(0)), threshold=0
    )
    expected_metrics = [
        (doc_id, *compute_expected_quality_metrics(text))
        for doc_id, text in [*get_edge_case_records(), *records]
    ]
    assert_rows(verdicts_df, [(*row, not row[-1], 0.0) for row in expected_metrics])
    assert not re.search("Python|ArrowEval|MapIn", get_physical_plan(verdicts_df))


def test_log_ratio_matches_unhashed_multinomial_reference(spark):
    texts = ["a b c, " * 40, "b a c " * 30, "x!! y!! a " * 50, "x", "c y"]

    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[,!]+", text)
        return [*tokens, *pairwise(["", *tokens])]

    raw_counts, target_counts = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts, texts[:2])
    )
    log_ratios = {
        ngram: math.log(
            (target_counts[ngram] + 2)
            / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 2)
        )
        for ngram in raw_counts
    }
    expected = {
        doc_id: sum(map(log_ratios.get, extract_ngrams(text)))
        / len(extract_ngrams(text))
        for doc_id, text in enumerate(texts)
    }

    docs_df = create_documents_df(spark, enumerate(texts))
    verdicts_df = apply_rules(
        docs_df, fit_log_ratios(docs_df, docs_df.filter("doc_id < 2"), smoothing=2)
    )
    assert dict(rows(verdicts_df, "doc_id", "log_ratio")) == pytest.approx(
        expected, abs=1e-3
    )


def test_rejects_text_dissimilar_to_trusted_corpus_regardless_of_length(spark):
    texts = [
        generate_text(n, 60 + 20 * n).replace(" ", " ~ " if n % 4 == 3 else " ")
        for n in range(60)
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    verdicts_df = apply_rules(
        docs_df, fit_log_ratios(docs_df, docs_df.filter("doc_id % 4 = 0"))
    )
    expected = [(n, n % 4 < 3, n % 4 == 3) for n in range(60)]
    assert_rows(verdicts_df.selectExpr("doc_id", "kept", "log_ratio < -1"), expected)


def test_empty_input_returns_no_verdicts(spark):
    docs_df = create_documents_df(spark, [])
    assert rows(apply_rules(docs_df, fit_log_ratios(docs_df, docs_df))) == []


def test_job_matches_reference_sql_and_agrees_with_held_out_labels(spark):
    verdicts_df = jobs.quality_verdicts(spark, get_data_dir("sf0.01"))
    assert_job_matches_sql(verdicts_df, jobs_sql.TEXT_COUNTS)
    labels_df = read_table(spark, get_data_dir("sf0.01"), "labels").filter(
        jobs.is_held_out()
    )
    labelled_verdicts = rows(
        verdicts_df.filter("NOT base_failed").join(labels_df, "doc_id"),
        "kept",
        "quality",
    )
    assert (
        sum(kept == quality for kept, quality in labelled_verdicts)
        >= 0.98 * len(labelled_verdicts)
        and (False, 0) in labelled_verdicts
    )
