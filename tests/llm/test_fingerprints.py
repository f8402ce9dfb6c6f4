import re

import pytest
from pyspark.sql import functions as F

from propstar.llm import fingerprints, jobs
from propstar.llm.corpus import read_table
from propstar.llm.fingerprints import (
    compare_texts,
    estimate_distinct_count,
    fingerprint_documents,
    merge_sketches,
    build_sketch,
)
from tests.llm.samples import (
    create_documents_df,
    create_edge_case_documents_df,
    get_edge_case_records,
    get_shingles,
    with_clashing_columns,
)
from tests.support import assert_rows, get_data_dir, get_physical_plan, rows, create_df


def make_number_text(start, end):
    return " ".join(map(str, range(start, end)))


def compute_estimates(spark, pairs, k):
    pairs_df = create_df(
        spark,
        "number int, a string, b string",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    similarity_df = compare_texts(
        with_clashing_columns(pairs_df), "a", ["b"], k, width=1
    )
    result_df = similarity_df.select(
        "number",
        "b.resemblance",
        "b.containment",
        estimate_distinct_count(F.col("a"), k),
    )
    return [tuple(row[1:]) for row in sorted(result_df.collect())]


def test_estimates_are_exact_for_sets_smaller_than_sketch(spark):
    pairs = [
        ("a b c d", "C D e"),
        ("a a a", "a"),
        ("a", "b"),
        ("", None),
        ("", "a"),
        ("a", " "),
    ]
    expected = [
        (0.4, 0.5, 4),
        (1.0, 1.0, 1),
        (0.0, 0.0, 1),
        (1.0, 1.0, 0),
        (0.0, 1.0, 0),
        (0.0, 0.0, 1),
    ]
    assert compute_estimates(spark, pairs, 8) == expected


def test_estimates_for_large_sets_are_within_tolerance(spark):
    spans = [
        (0, 10_000),
        (2_500, 12_500),
        (5_000, 30_000),
        (10_000, 20_000),
        (0, 2_000),
    ]
    estimates = compute_estimates(
        spark,
        [(make_number_text(0, 10_000), make_number_text(*span)) for span in spans],
        1_024,
    )
    for (start, end), (resemblance, containment, distinct_count) in zip(
        spans, estimates
    ):
        intersection_size = min(end, 10_000) - start
        assert resemblance == pytest.approx(
            intersection_size / max(end, 10_000), abs=0.05
        )
        assert containment == pytest.approx(intersection_size / 10_000, abs=0.08)
        assert distinct_count == pytest.approx(10_000, rel=0.1)


def test_containment_is_null_outside_hash_range_of_larger_sketch(spark):
    assert (
        compute_estimates(spark, [("7", make_number_text(0, 10_000))], 2)[0][1] is None
    )


def test_merged_partial_sketches_match_full_sketch(spark, as_if_large):
    partial = [
        ("big", make_number_text(start, start + 70)) for start in range(0, 3_000, 50)
    ] + [(None, "a b"), (None, "b c")]
    expected = [("big", make_number_text(0, 3_020)), (None, "a b c"), ("blank", "")]
    partial, expected = (
        create_df(spark, "hash string, text string", records).select(
            "hash", build_sketch(F.col("text"), 16, 1).alias("sketch")
        )
        for records in ([*partial, ("big", None), ("blank", None)], expected)
    )
    assert_rows(merge_sketches(partial.repartition(4), "hash", 16), rows(expected))

    left, right, full = (
        build_sketch(F.lit(make_number_text(*span)), 16)
        for span in ((0, 204), (200, 400), (0, 400))
    )
    assert rows(spark.range(1).select(fingerprints.merge(left, right, 16) == full)) == [
        (True,)
    ]


def test_edge_case_sketches_round_trip_through_hex(spark):
    sketches = fingerprint_documents(create_edge_case_documents_df(spark))
    expected = [
        (doc_id, min(len(get_shingles(text)), fingerprints.SKETCH_SIZE), True)
        for doc_id, text in get_edge_case_records()
    ]
    decoded = fingerprints.sketch_from_hex(fingerprints.sketch_to_hex(F.col("sketch")))
    assert_rows(
        sketches.select("doc_id", F.size("sketch"), decoded == F.col("sketch")),
        expected,
    )
    assert not re.search("Python|ArrowEval|MapIn", get_physical_plan(sketches))


def test_empty_input_produces_no_fingerprints(spark):
    assert rows(fingerprint_documents(create_documents_df(spark, []))) == []


def test_job_assigns_same_fingerprint_to_identical_texts(spark):
    docs = read_table(spark, get_data_dir("sf0.01"), "documents")
    actual = rows(
        jobs.document_fingerprints(spark, get_data_dir("sf0.01")).join(docs, "doc_id"),
        "text",
        "fingerprint",
    )
    assert len(actual) == docs.count() > len(set(actual)) == len(dict(actual))
