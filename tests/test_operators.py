"""Test the generic operators against plain Python results, using DataFrames with many partitions."""

import math
import random
from collections import Counter
from itertools import groupby

import pytest

from propstar.operators import columns, joins, ordering
from propstar.operators.rows import drop_null_rows, with_fingerprint
from tests.support import assert_rows, rows, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_group_quantiles_are_exact_across_partitions(spark):
    rng = random.Random(0)
    groups = {
        "hot": [rng.random() for _ in range(2_001)] + [0.5] * 500,
        "even": [1.0, 2.0, 3.0, 4.0],
        "one": [-math.inf],
        None: [7.0, 7.0, 8.0],
    }
    df = create_df(
        spark,
        "g STRING, v DOUBLE",
        [(g, v) for g, vs in groups.items() for v in [*vs, None]],
    )
    fractions = {"q1": 0.25, "q2": 0.5, "q4": 1.0}
    expected = [
        (
            g,
            len(vs),
            *(sorted(vs)[math.ceil(f * len(vs)) - 1] for f in fractions.values()),
        )
        for g, vs in groups.items()
    ]
    assert_rows(ordering.group_quantiles(df, ["g"], "v", fractions), expected)


@pytest.mark.parametrize("after", [0, 998, 999, 5_000])
def test_surrogate_keys_are_sequential_and_skip_reserved_key(spark, after):
    names = [f"{number:04}" for number in range(1_200)] + [None]
    keys = [key for key in range(after + 1, after + 1_300) if key != 999]
    members_df = create_df(
        spark, "name STRING", [(name,) for name in names]
    ).repartition(5)
    assert_rows(
        ordering.assign_surrogate_keys(members_df, "key", ["name"], after),
        zip(keys, names),
    )


def test_rank_within_assigns_same_rank_to_ties(spark):
    expected = [("a", 9, 1), ("a", 9, 1), ("a", 3, 3), (None, 3, 1), (None, 0, 2)]
    scores_df = create_df(spark, "g STRING, score INT", [row[:2] for row in expected])
    assert_rows(ordering.rank_within(scores_df, ["g"], "score", "rank"), expected)


def test_value_versions_merges_runs_across_partitions(spark):
    rng = random.Random(0)
    histories = {
        "hot": [1] * 700 + [rng.choice((1, 1, 2)) for _ in range(700)],
        "flat": [5] * 400,
        "back": [1, 2, 1],
    }
    expected = []
    for key, values in histories.items():
        runs = [
            (value, [n for n, _ in run])
            for value, run in groupby(enumerate(values), lambda pair: pair[1])
        ]
        for index, (value, positions) in enumerate(runs):
            valid_to = runs[index + 1][1][0] // 10 if index + 1 < len(runs) else None
            previous_value = runs[index - 1][0] if index else None
            expected.append(
                (
                    key,
                    index + 1,
                    value,
                    positions[0] // 10,
                    valid_to,
                    len(positions),
                    previous_value,
                )
            )

    records = [
        (key, value, n // 10, n)
        for key, values in histories.items()
        for n, value in enumerate(values)
    ]
    df = create_df(
        spark, "id STRING, price INT, at INT, n INT", rng.sample(records, len(records))
    )
    assert_rows(ordering.value_versions(df, "id", "price", "at", "n"), expected)


@pytest.mark.parametrize("rows_per_shard", [1, 50, 10_000])
def test_salted_join_matches_plain_left_join(spark, rows_per_shard):
    parent_df = create_df(
        spark,
        "id STRING, name STRING",
        [("hot", "h"), ("cold", "c"), ("childless", "x")],
    )
    child_df = create_df(
        spark,
        "id STRING, n INT",
        [("hot", 1)] * 400 + [("cold", 2), ("orphan", 3)] + [(None, 4)] * 90,
    )
    joined_df = joins.salted_left_join(parent_df, child_df, "id", rows_per_shard)
    assert_rows(joined_df.drop("shard"), rows(parent_df.join(child_df, "id", "left")))
    assert (
        max(Counter(rows(joined_df, "id", "shard")).values()) < 2 * rows_per_shard + 15
    )


def test_lookups_return_lowest_key_without_fan_out(spark):
    dimension_df = create_df(
        spark, "key BIGINT, name STRING", [(7, "acme"), (3, " ACME "), (9, "unknown")]
    )
    sellers_df = create_df(spark, "seller STRING", [("Acme",), (None,), ("acme\t",)])
    result_df = joins.lookup_by_name(sellers_df, "seller", dimension_df, "name", "key")
    assert_rows(result_df, [("Acme", 3), (None, 9), ("acme\t", None)])

    flag_sets_df = create_df(
        spark, "key BIGINT, a BOOLEAN", [(5, False), (2, False), (4, True)]
    )
    flagged_df = create_df(spark, "id INT, a BOOLEAN", [(1, None), (2, True)])
    assert_rows(
        joins.lookup_by_flags(flagged_df, flag_sets_df, ["a"], "key"), [(1, 2), (2, 4)]
    )


def test_null_safe_anti_join_matches_nulls_and_distinguishes_empty_strings(spark):
    existing_df = create_df(
        spark, "name STRING, phone STRING", [("a", None), ("a", None)]
    )
    candidates_df = create_df(
        spark, "name STRING, phone STRING", [("a", None), ("a", "")]
    )
    assert_rows(
        joins.null_safe_anti_join(candidates_df, existing_df, ["name", "phone"]),
        [("a", "")],
    )


def test_conform_casts_orders_and_fills_defaults(spark):
    df = create_df(spark, "extra INT, big DOUBLE, name STRING", [(1, 1e12, None)])
    result_df = columns.conform(
        df,
        "name STRING, big INT, country STRING",
        {"country": "India", "name": "unused"},
    )
    assert result_df.dtypes == [
        ("name", "string"),
        ("big", "int"),
        ("country", "string"),
    ]
    assert_rows(result_df, [(None, None, "India")])


def test_null_operators_do_not_treat_nan_as_null(spark):
    df = create_df(spark, "v DOUBLE", [(math.nan,), (None,)])
    assert_rows(drop_null_rows(df, "v"), [(math.nan,)])
    assert_rows(columns.fill_constants(df, {"v": -1}), [(math.nan,), (-1.0,)])


def test_fingerprints_match_if_and_only_if_rows_are_equal(spark):
    string_pairs = [("a", None), (None, "a"), ("a", ""), ("", "a")]
    distinct_rows = [
        (*pair, number) for pair in string_pairs for number in (0.0, math.nan, None)
    ]
    df = create_df(
        spark,
        "a STRING, b STRING, x DOUBLE",
        [*distinct_rows, *distinct_rows, ("a", None, -0.0)],
    )
    assert with_fingerprint(df).select("fingerprint").distinct().count() == len(
        distinct_rows
    )
