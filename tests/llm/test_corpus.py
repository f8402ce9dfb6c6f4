import operator
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from propstar.llm import corpus, jobs, tasks
from propstar.llm.__main__ import main
from propstar.llm.corpus import join_sparse, sample_labelled_documents
from propstar.llm.expressions import prefix_scan
from tests.llm.samples import create_documents_df
from tests.support import assert_rows, get_data_dir, rows, create_df


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    "filter_words", [1, 4, 1 << 21], ids=["too small", "crowded", "roomy"]
)
def test_sparse_join_matches_regular_join_for_any_filter_size(
    spark, monkeypatch, how, filter_words
):
    monkeypatch.setattr(corpus, "_FILTER_WORDS", filter_words)
    docs = create_documents_df(
        spark,
        [
            (None, "x"),
            (0, "twice"),
            *((doc_id, str(doc_id)) for doc_id in range(-200, 200)),
        ],
    )
    facts = create_df(
        spark,
        "doc_id int, fact int",
        [(doc_id, 1) for doc_id in [None, *range(-99, 999, 9)]],
    )
    assert_rows(
        join_sparse(docs, facts, "doc_id", how), rows(docs.join(facts, "doc_id", how))
    )


def test_sample_is_bounded_deterministic_and_limited_to_existing_documents(spark):
    docs = create_documents_df(
        spark, [(doc_id, text) for doc_id in range(50) for text in ("a", "b")]
    )
    labels = create_df(
        spark,
        "doc_id bigint, label int",
        [(n, label) for n in range(999) for label in (0, 1, 7, None)],
    )
    sample = rows(
        sample_labelled_documents(docs, labels, 20), "doc_id", "label", "text"
    )
    assert len(set(sample)) == 20 and {row[1:] for row in sample} == {(1, "b")}
    assert sample == rows(
        sample_labelled_documents(docs.coalesce(1), labels.repartition(5), 20),
        "doc_id",
        "label",
        "text",
    )


@pytest.mark.parametrize("size", [1, 300, 99_999])
def test_sample_by_hash_matches_full_sort_and_limit(spark, size):
    df = spark.range(20_000)
    assert_rows(
        corpus.sample_by_hash(df, "id", size),
        rows(df.orderBy(F.xxhash64("id")).limit(size)),
    )


def test_training_labels_exclude_held_out_documents(spark):
    labels = rows(
        corpus.read_table(spark, get_data_dir("sf0.01"), "labels"), "doc_id", "toxic"
    )
    expected = [
        (doc_id, label)
        for doc_id, label in labels
        if zlib.crc32(str(doc_id).encode()) % 3 != 1
    ]
    assert_rows(
        jobs.read_training_labels(spark, get_data_dir("sf0.01"), "toxic"), expected
    )


def test_prefix_scan_computes_running_sum_and_max(spark):
    arrays = [[i * 7 % 11 for i in range(length)] for length in range(35)]
    df = create_df(spark, "values array<int>", [(array,) for array in arrays])
    values = F.col("values")
    expected = [
        (list(accumulate(array)), list(accumulate(array, max))) for array in arrays
    ]
    assert_rows(
        df.select(prefix_scan(values, operator.add), prefix_scan(values, F.greatest)),
        expected,
    )


def test_splits_batches_by_text_size_without_losing_rows(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 4)
    batch = pa.record_batch({"text": ["ab", None, "cd", "a long one", "", "e"]})
    assert [
        chunk.num_rows for chunk in tasks.split_batches_by_size([batch, batch[:0]])
    ] == [3, 1, 2]


@pytest.mark.parametrize(
    ("own", "expected"), [(None, str(4 * tasks.SLICE_BYTES)), ("9m", "9m")]
)
def test_limits_arrow_batch_size_unless_already_configured(spark, own, expected):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if own:
        session.conf.set(conf_key, own)
    tasks.map_batches(session.range(1), iter, pa.schema({"id": pa.int64()}))
    assert session.conf.get(conf_key) == expected


def test_cli_runs_job(spark, tmp_path):
    args = ["--data", get_data_dir("sf0.001"), "--output", str(tmp_path / "warc")]
    main(["archived_pages", *args, "--save", str(tmp_path / "report")])
    assert (
        list(tmp_path.glob("warc/*.warc.zst"))
        and not spark.read.parquet(str(tmp_path / "report")).isEmpty()
    )
    with pytest.raises(SystemExit):
        main(["near_duplicates", *args])
