import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from propstar.llm import jobs
from propstar.llm.corpus import read_table
from propstar.llm.token_shards import (
    Shard,
    count_tokens,
    find_token,
    read_range,
    read_shards,
    write_shards,
)
from propstar.llm.wavelet import BLOCK_BITS, WaveletMatrix
from tests.llm.samples import (
    create_documents_df,
    create_edge_case_documents_df,
    get_edge_case_records,
)
from tests.support import assert_rows, get_data_dir, rows

TOKENIZER_PATH = jobs.vocabulary_path(jobs.BYTE_BPE)


def tokenize_with_offsets(records):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    offset = 0
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in records):
        ids = np.array([*tokenizer.encode(text).ids, 2], "<u4")
        yield doc_id, offset, ids
        offset += len(ids)


def serialize_shard(tokens):
    return Shard(
        np.array([5]), np.array([0, len(tokens)]), WaveletMatrix.of(tokens)
    ).to_bytes()


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [
        (0, 1),
        (1, 1),
        (70, 1),
        (65, 2),
        (5_000, 256),
        (5_000, 257),
        (BLOCK_BITS, 5),
        (4 * BLOCK_BITS + 9, 90_000),
    ],
)
def test_wavelet_matrix_queries_match_uncompressed_array(length, alphabet):
    rng = np.random.default_rng(length)
    tokens = (3 * rng.integers(alphabet, size=length)).astype("<u4")
    matrix = Shard.from_bytes(serialize_shard(tokens)).matrix
    positions = rng.permutation(length)[:500]
    start = length // 3
    end = 2 * length // 3
    assert np.array_equal(matrix.tokens(), tokens)
    assert np.array_equal(matrix.access(positions), tokens[positions])
    for token in [1, *tokens[:3], *tokens[-3:]]:
        assert np.array_equal(
            matrix.occurrences(token), np.flatnonzero(tokens == token)
        )
        assert matrix.frequency(token, start, end) == np.count_nonzero(
            tokens[start:end] == token
        )


def test_shard_compresses_skewed_tokens_and_detects_corruption():
    shard_bytes = serialize_shard(
        (np.random.default_rng(0).zipf(1.3, 400_000) % 50_000).astype("<u4")
    )
    assert len(shard_bytes) < 1.25 * 400_000
    # Deliberately corrupt the last byte.
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(
            shard_bytes[:-1] + bytes([shard_bytes[-1] ^ 1])
        ).matrix.tokens()
    with pytest.raises(ValueError, match="no token shard"):
        Shard.from_bytes(shard_bytes[1:])


def test_reads_counts_and_searches_edge_case_documents_across_shards(
    spark, as_if_large, tmp_path
):
    shard_dir = str(tmp_path / "with space")
    expected = list(tokenize_with_offsets(get_edge_case_records()))
    write_shards(
        create_edge_case_documents_df(spark),
        shard_dir,
        TOKENIZER_PATH,
        end_id=2,
        shard_tokens=20,
    )
    assert len(list(tmp_path.glob("*/*.wavelet"))) > 8
    # Simulate an orphan file from a failed task. It is not in the manifest, so it is never read.
    (tmp_path / "with space" / "tokens-stray.wavelet").write_bytes(
        serialize_shard(np.array([2], "<u4"))
    )

    assert_rows(
        read_shards(spark, shard_dir),
        [(doc_id, offset, len(ids), ids.tobytes()) for doc_id, offset, ids in expected],
    )
    token_stream = np.concatenate([ids for *_, ids in expected]).tolist()
    assert_rows(
        read_range(spark, shard_dir, 100, 900), list(enumerate(token_stream))[100:900]
    )
    top_token_counts = Counter(token_stream).most_common(5)
    assert_rows(
        count_tokens(spark, shard_dir, [99_999, *dict(top_token_counts)]),
        top_token_counts,
    )
    end_token_positions = [
        (doc_id, position, offset + position)
        for doc_id, offset, ids in expected
        for position in np.flatnonzero(ids == 2).tolist()
    ]
    assert_rows(find_token(spark, shard_dir, 2), end_token_positions)


def test_empty_input_writes_readable_output_that_cannot_be_overwritten(spark, tmp_path):
    write_shards(
        create_documents_df(spark, []), str(tmp_path), TOKENIZER_PATH, end_id=2
    )
    assert rows(read_shards(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_shards(
            create_documents_df(spark, [(1, "more")]),
            str(tmp_path),
            TOKENIZER_PATH,
            end_id=2,
        )
    assert not list(tmp_path.glob("*.wavelet"))


def test_job_reports_offset_length_and_checksum_per_document(spark):
    tokenized_docs = tokenize_with_offsets(
        rows(read_table(spark, get_data_dir("sf0.01"), "documents"), "doc_id", "text")
    )
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for doc_id, offset, ids in tokenized_docs
    ]
    assert_rows(jobs.sharded_tokens(spark, get_data_dir("sf0.01")), expected)
