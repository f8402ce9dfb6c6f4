import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from propstar.llm import jobs
from propstar.llm.corpus import read_table
from propstar.llm.packing import OpenWindows, Piece, pack, pack_documents, unpack_pieces
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
    get_edge_case_records,
    generate_text,
)
from tests.support import get_data_dir, get_physical_plan, rows, create_df

TOKENIZER_PATH = jobs.vocabulary_path(jobs.BYTE_BPE)


def make_pieces(sizes):
    return [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]


def assert_valid_packing(pieces, records, capacity):
    """Assert that all tokens are packed contiguously within capacity, and return each sequence's token count."""
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text or "").ids, 0], "<u4")
        for doc_id, text in records
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.length and piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 11), max_size=60))
def test_document_placement_minimizes_sum_of_squares(sizes):
    windows, levels = OpenWindows(12), Counter()
    for piece in make_pieces(sizes):
        size = piece.doc_tokens
        outcomes = {
            lvl: levels + Counter([lvl + size]) - Counter([lvl, 12])
            for lvl in {0, *levels}
            if lvl + size <= 12
        }
        best_level = min(
            outcomes,
            key=lambda lvl: (sum(count**2 for count in outcomes[lvl].values()), -lvl),
        )
        assert windows.best_level(size) == best_level
        assert len(list(windows.place(piece, best_level))) == (best_level + size == 12)
        levels = outcomes[best_level]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=60), st.integers(1, 9), st.booleans())
def test_packs_each_token_once_and_top_up_minimizes_window_count(
    sizes, max_open, top_up
):
    windows = list(pack(make_pieces(sizes), 16, max_open, top_up))
    tokens_by_doc = defaultdict(list)
    for piece in sorted(
        (piece for window in windows for piece in window), key=lambda piece: piece.start
    ):
        assert piece.ids[0] == piece.start
        tokens_by_doc[piece.doc_id] += piece.ids.tolist()
    assert tokens_by_doc == {
        doc_id: list(range(size)) for doc_id, size in enumerate(sizes)
    }
    assert all(sum(len(piece.ids) for piece in window) <= 16 for window in windows)
    if top_up:
        assert len(windows) == -(-sum(sizes) // 16)
    else:
        assert sum(map(len, windows)) == sum(-(-size // 16) for size in sizes)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    records = list(
        enumerate([*EDGE_CASE_TEXTS, *(" a" * count for count in range(30, 64))])
    )
    sequences = pack_documents(
        create_documents_df(spark, records),
        TOKENIZER_PATH,
        0,
        capacity=64,
        max_open=0,
        top_up=False,
    )
    lengths = {
        (n_tokens, len(ids) // 4)
        for n_tokens, ids in rows(sequences, "n_tokens", "ids")
    }
    assert {(1, 1), (31, 64), (32, 32), (33, 64), (64, 64)} <= lengths
    assert_valid_packing(unpack_pieces(sequences).collect(), records, 64)


def test_duplicate_rows_are_all_packed(spark):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    expected = Counter(
        doc_id
        for doc_id, text in get_edge_case_records()
        for _ in [*tokenizer.encode(text or "").ids, 0]
    )
    assert (
        dict(
            rows(
                jobs.build_training_pieces(create_edge_case_documents_df(spark))
                .groupBy("doc_id")
                .sum("length")
            )
        )
        == expected
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    docs = create_documents_df(
        spark, [(i // 2, generate_text(i, 7 * i)) for i in range(80)]
    ).coalesce(1)
    assert rows(jobs.build_training_pieces(docs)) == rows(
        jobs.build_training_pieces(create_documents_df(spark, rows(docs)).coalesce(1))
    )


def test_empty_input_produces_no_sequences_and_plan_has_no_shuffle(spark):
    pieces = jobs.build_training_pieces(
        create_df(spark, "doc_id bigint, text string", [])
    )
    assert rows(pieces) == [] and "Exchange" not in get_physical_plan(pieces)


def test_job_packs_all_documents_with_little_padding(spark):
    records = rows(
        read_table(spark, get_data_dir("sf0.01"), "documents"), "doc_id", "text"
    )
    pieces = jobs.packed_pieces(spark, get_data_dir("sf0.01")).coalesce(1).collect()
    lengths = assert_valid_packing(pieces, records, 1024)
    assert (
        sum(length < 1024 for length in lengths)
        <= spark.sparkContext.defaultParallelism
    )
