import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from propstar.llm import jobs
from propstar.llm.byte_bpe import ByteBpe
from propstar.llm.corpus import read_table
from propstar.llm.sentence_pieces import (
    BacktrackingEncoder,
    SentencePieceTokenizer,
    decode_documents,
    encode_documents,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
    get_edge_case_records,
    generate_text,
)
from tests.support import assert_rows, get_data_dir, rows, create_df

BYTE_BPE, PIECE_BPE = map(jobs.vocabulary_path, (jobs.BYTE_BPE, jobs.PIECE_BPE))

FRAGMENTS = (
    *" \n\t.,'=-é▁  \x01東😀7",
    "  ",
    "the",
    "ing",
    "A",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<s>",
)
TEXTS = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
)


def encode(encoder, texts, end_id=None):
    return [
        ids.tolist()
        for ids in encoder.encode(pa.array(texts, pa.string()), end_id).rows()
    ]


@pytest.fixture(scope="module")
def byte_pair():
    return ByteBpe(BYTE_BPE), Tokenizer.from_file(BYTE_BPE)


@pytest.fixture(scope="module")
def piece_pair():
    return SentencePieceTokenizer(PIECE_BPE), SentencePieceProcessor(
        model_file=PIECE_BPE
    )


@settings(deadline=None, database=None, max_examples=500)
@given(TEXTS)
def test_byte_bpe_matches_reference(byte_pair, texts):
    encoder, reference = byte_pair
    assert encode(encoder, texts, 9) == [
        [*reference.encode(text or "", add_special_tokens=False).ids, 9]
        for text in texts
    ]


@pytest.mark.parametrize("name", [jobs.BYTE_BPE, "word_bpe_49k.json"])
def test_edge_case_token_ids_match_reference_for_each_tokenizer(name):
    reference = Tokenizer.from_file(jobs.vocabulary_path(name))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert encode(ByteBpe(jobs.vocabulary_path(name)), EDGE_CASE_TEXTS) == expected


def test_word_cache_eviction_bounds_memory_without_changing_ids(byte_pair):
    encoder = ByteBpe(BYTE_BPE, known_words=200)
    reference = byte_pair[1]
    for text in (generate_text(seed, 150) for seed in range(10)):
        assert encode(encoder, [text]) == [reference.encode(text).ids]
        assert len(encoder._known) <= 200


@settings(deadline=None, database=None, max_examples=500)
@given(TEXTS)
def test_sentencepiece_matches_reference(piece_pair, texts):
    encoder, reference = piece_pair
    assert encode(encoder, texts) == [reference.encode(text or "") for text in texts]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=5), st.integers(-3, 0), max_size=40
    ),
    st.text("aabbcd"),
)
def test_backtracking_matches_merging_with_tied_scores_and_unknown_characters(
    scores, word
):
    encoder = BacktrackingEncoder(scores | {"a": -9, "b": -9})
    assert encoder.split(word) == encoder.merge(word)


def test_edge_case_encoding_and_decoding_match_reference(spark, piece_pair):
    reference = piece_pair[1]
    expected = [
        (doc_id, reference.encode(text or ""))
        for doc_id, text in get_edge_case_records()
    ]
    encoded_df = encode_documents(create_edge_case_documents_df(spark), PIECE_BPE)
    assert_rows(encoded_df, expected)
    assert_rows(
        decode_documents(encoded_df, PIECE_BPE),
        [(doc_id, reference.decode(ids)) for doc_id, ids in expected],
    )


def test_invalid_token_ids_decode_to_null(spark):
    encoded_df = create_df(
        spark,
        "doc_id int, ids array<bigint>",
        enumerate([None, [None], [-1], [32_000], [2**40], []]),
    )
    assert_rows(decode_documents(encoded_df, PIECE_BPE), enumerate([None] * 5 + [""]))


def test_empty_input_returns_no_token_ids(spark):
    assert (
        rows(
            encode_documents(
                create_documents_df(spark, []), PIECE_BPE, round_trip=True
            ),
            "ids",
            "decoded",
        )
        == []
    )


def test_job_hashes_of_ids_and_decoded_text_match_reference(spark, piece_pair):
    reference = piece_pair[1]
    input_dir = get_data_dir("sf0.01")
    expected = []
    for doc_id, text in rows(
        read_table(spark, input_dir, "documents"), "doc_id", "text"
    ):
        ids = reference.encode(text or "")
        hash_inputs = ",".join(map(str, ids)), reference.decode(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_rows(jobs.sentence_piece_round_trips(spark, input_dir), expected)
