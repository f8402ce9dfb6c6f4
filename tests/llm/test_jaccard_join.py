import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propstar.llm import jaccard_join, jobs, jobs_sql, token_groups
from propstar.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from propstar.llm.text_arrays import shingle_sets
from propstar.llm.token_groups import Group, Member, form_groups, links_between
from tests.llm.samples import (
    assert_job_matches_sql,
    create_documents_df,
    create_edge_case_documents_df,
    get_edge_case_records,
    generate_text,
    get_shingles,
)
from tests.support import assert_rows, get_data_dir, rows


def brute_force_jaccard_join(records, threshold_pct=80, width=5):
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in records}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if (
            right_id not in clusters[left_id]
            and left
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            clusters |= dict.fromkeys(
                merged := clusters[left_id] | clusters[right_id], merged
            )
    return [
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in shingles
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return " ".join(words)


def test_clusters_match_brute_force_for_near_duplicates_chains_and_shared_passages(
    spark, as_if_large
):
    rng = random.Random(0)
    long_text = generate_text(10, 400).split()
    passage = generate_text(11, 80)
    base = generate_text(12, 90)
    unique_words = [f"w{i}" for i in range(104)]
    texts = [apply_random_edits(base, rng.randrange(6), rng) for _ in range(700)]
    texts += [" ".join(long_text[start : start + 100]) for start in range(0, 300, 9)]
    texts += [f"{passage} {generate_text(100 + i, 5 + i % 30)}" for i in range(300)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:84]),
        " ".join(unique_words[21:]),
    ]
    texts += [
        "Short Text",
        "short\ntext",
        "short text too",
        "É",
        "é",
        "",
        "",
        None,
        *(generate_text(n, 50) for n in range(20)),
    ]
    records = list(zip(rng.sample(range(-2_000, 2_000), len(texts)), texts))
    assert_rows(
        cluster_near_duplicates(create_documents_df(spark, records)),
        brute_force_jaccard_join(records),
    )


@pytest.mark.parametrize(
    ("percent", "vocabulary", "members"), [(50, 40, 256), (70, 16, 2)]
)
def test_custom_threshold_and_width_are_exact_on_small_vocabulary(
    spark, monkeypatch, percent, vocabulary, members
):
    monkeypatch.setattr(jaccard_join, "MAX_MEMBERS", members)
    rng = random.Random(1)
    records = [
        (n, " ".join(map(str, rng.sample(range(vocabulary), rng.randrange(1, 12)))))
        for n in range(500)
    ]
    assert_rows(
        cluster_near_duplicates(create_documents_df(spark, records), percent, 1),
        brute_force_jaccard_join(records, percent, 1),
    )


def test_finds_all_similar_pairs_of_distinct_sets_and_one_pair_per_duplicate(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "MAX_MEMBERS", 8)
    rng = random.Random(2)
    base = generate_text(13, 70)
    texts = [
        f"{apply_random_edits(base, rng.randrange(3), rng)} {generate_text(n, n % 16)}"
        for n in range(600)
    ]
    records = list(
        zip(rng.sample(range(9_999), 603), [*texts, "", None, generate_text(14, 70)])
    )
    canonical_ids, expected = {}, []
    for doc_id, text in sorted(record for record in records if record[1]):
        if (
            canonical_id := canonical_ids.setdefault(
                frozenset(get_shingles(text)), doc_id
            )
        ) != doc_id:
            expected.append((canonical_id, doc_id, 1.0))
    for (left, left_id), (right, right_id) in combinations(canonical_ids.items(), 2):
        if 100 * len(left & right) >= 80 * len(left | right):
            expected.append((left_id, right_id, len(left & right) / len(left | right)))
    assert_rows(find_similar_pairs(create_documents_df(spark, records)), expected)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of groups and of group pairs compared in each of the join's two passes."""
    counts, original_links = [], jaccard_join._links

    def links_spy(groups, pairs, percent):
        counts.append(
            (groups.count(), pairs.select("group", "other").distinct().count())
        )
        return original_links(groups, pairs, percent)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    return counts


def test_large_near_duplicate_cluster_avoids_pair_explosion(spark, compared):
    base = generate_text(20, 150).split()
    records = [
        (n, " ".join([*base[: n % 150], f"own{n}", *base[n % 150 + 1 :]]))
        for n in range(6_000)
    ]
    assert rows(
        cluster_near_duplicates(create_documents_df(spark, records))
        .select("component_id")
        .distinct()
    ) == [(0,)]
    (num_groups, first_pass_pairs), (_, second_pass_pairs) = compared
    assert (
        num_groups < 60
        and first_pass_pairs < 20 * num_groups
        and second_pass_pairs == 0
    )


def test_templated_pages_avoid_pair_explosion_when_only_some_match(spark, compared):
    # Each page has 80 template shingles and 8 to 17 unique ones. Two pages match if their unique ones total at most 20.
    template = [f"t{i}" for i in range(84)]
    records = [
        (n, " ".join([*template, *(f"{n}x{i}" for i in range(8 + n % 10))]))
        for n in range(16_000)
    ]
    clusters = cluster_near_duplicates(create_documents_df(spark, records))
    assert_rows(
        clusters.select("doc_id", "component_id"),
        [(n, 0 if n % 10 <= 4 else n) for n, _ in records],
    )
    assert all(
        num_pairs < 4 * num_groups for num_groups, num_pairs in compared
    ), compared


def test_deduplicating_edge_cases_preserves_schema_and_keeps_one_row_per_id(spark):
    docs = create_edge_case_documents_df(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df, "doc_id") == rows(
        docs.filter("doc_id IS NOT NULL").select("doc_id").distinct()
    )
    assert set(rows(deduplicated_df, "doc_id", "text")) < set(get_edge_case_records())


def test_empty_input_produces_no_clusters(spark):
    assert (
        rows(
            cluster_near_duplicates(create_documents_df(spark, [])),
            "doc_id",
            "n_shingles",
            "component_id",
        )
        == []
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        cluster_near_duplicates(create_documents_df(spark, []), 0)


def test_job_matches_reference_sql(spark):
    assert_job_matches_sql(
        jobs.near_duplicates(spark, get_data_dir("sf0.01")),
        jobs_sql.NEAR_DUPLICATE_CLASSES,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé\x00\x1c  \n", max_size=40), min_size=2, max_size=4
    ),
    st.integers(1, 3),
)
def test_hashing_shingles_preserves_intersection_sizes(texts, width):
    hashed = [
        set(hashes.tolist())
        for hashes in shingle_sets(pa.array(texts, pa.string()), width)
    ]
    unhashed = [get_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_low_overlap_sets_are_split_into_groups_of_bounded_size(monkeypatch):
    monkeypatch.setattr(token_groups, "_MAX_CELLS", 100)
    members = [Member(i, 10, i, np.arange(10) + 10 * (i // 2)) for i in range(16)]
    groups = [Group.from_bytes(group.to_bytes()) for _, group in form_groups(members)]
    assert all(group.holds.size <= 100 for group in groups)
    edges = {
        edge
        for left in groups
        for right in groups
        for edge in zip(*links_between(left, right, 80)[:2])
    }
    assert edges == {(i, i ^ 1) for i in range(16)}
