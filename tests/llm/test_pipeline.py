import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from propstar.llm import jobs
from propstar.llm.secret_scan import MASK
from tests.llm.samples import create_edge_case_documents_df, generate_text
from tests.support import assert_rows, rows, write_parquet

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def sample_text(doc_id):
    # The toxic words are made up for the test.
    text = generate_text(doc_id, 100)
    return {0: f"{text} grobnik snarfle wazzock", 1: text.replace(" ", "### ")}.get(
        doc_id % 5, text
    )


def write_corpus(output_dir, texts, labelled_ids):
    labels = [
        {"doc_id": n, "quality": int(n % 5 != 1), "toxic": int(n % 5 == 0)}
        for n in labelled_ids
    ]
    write_parquet(
        output_dir / "documents.parquet",
        DOCUMENTS_SCHEMA,
        [{"doc_id": n, "text": text} for n, text in texts.items()],
    )
    write_parquet(output_dir / "labels.parquet", LABELS_SCHEMA, labels)
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    # The password is a dummy test value.
    injected_texts = {
        900: sample_text(2),
        901: f"{sample_text(3)} more",
        902: f"{generate_text(902, 999)} password=madeup123 end",
    }
    texts = {doc_id: sample_text(doc_id) for doc_id in range(300)} | injected_texts
    return write_corpus(tmp_path_factory.mktemp("corpus"), texts, range(200))


def test_packed_output_reflects_every_stage(spark, corpus, tmp_path):
    corpus_pipeline.main(["--data", corpus, "--save", f"{tmp_path}/pieces"])
    tokenizer = Tokenizer.from_file(jobs.vocabulary_path(jobs.BYTE_BPE))
    tokens_by_doc = {}
    for doc_id, _, piece in sorted(
        rows(spark.read.parquet(f"{tmp_path}/pieces"), "doc_id", "start", "ids")
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(piece, "<u4").tolist()
        )
    expected = {n: sample_text(n) for n in range(300) if n % 5 > 1} | {
        902: f"{generate_text(902, 999)} {MASK} end"
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    "name", [name for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]]
)
def test_stage_preserves_all_columns_of_edge_case_rows(spark, corpus, name):
    docs = create_edge_case_documents_df(spark).selectExpr(
        "string(null) AS lang", "*", "bigint(null) AS n_chars"
    )
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, docs, corpus)
    assert result_df.dtypes == docs.dtypes
    input_rows = rows(docs.filter("doc_id IS NOT NULL"))
    if name == "secret_scan":
        # The long run of "a" is masked because it is also a hexadecimal string.
        assert_rows(
            result_df,
            [
                (
                    (*row[:2], MASK, *row[3:-1], len(MASK))
                    if row[2] == "a" * 5_000
                    else row
                )
                for row in input_rows
            ],
        )
    else:
        assert set() < set(rows(result_df)) <= set(input_rows)


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(tmp_path, {}, []))) == []
