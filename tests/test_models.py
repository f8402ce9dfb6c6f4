"""Test the models for holdout accuracy, target leakage and edge-case handling."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from propstar import schemas
from propstar.defaults import TRAINING_CUTOFF
from propstar.jobs import models as jobs
from propstar.jobs import sql_terms as t
from propstar.models import demand, localities, price_index, valuation
from propstar.models.additive import posted_before
from propstar.plans.silver import Silver
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_data_dir,
    rows,
    run_sql,
    table,
    utc,
)

IS_OLDER = f"{t.POSTED_DAY} < DATE '2025-01-01'"


def _query_scalar(expression: str, condition: str, data_dir: str):
    return run_sql(
        f"SELECT {expression} FROM silver_properties WHERE {condition}", data_dir
    )[1][0][0]


def _update_newer_properties(silver: Silver, **values) -> Silver:
    updates = {
        name: F.when(posted_before(TRAINING_CUTOFF), F.col(name)).otherwise(val)
        for name, val in values.items()
    }
    return silver._replace(properties=silver.properties.withColumns(updates))


@pytest.mark.parametrize(("folder", "most"), [("sf0.01", 0.9), ("sf0.1", 0.75)])
def test_predicted_rates_outperform_training_median_baseline(spark, folder, most):
    predictions_df = jobs.predict_listing_rate(spark, get_data_dir(folder)).dropna()
    actual, predicted = np.array(
        rows(predictions_df, "actual_rate", "predicted_rate")
    ).T
    median = _query_scalar(
        f"median({t.RATE})", f"{IS_OLDER} AND {t.USABLE_RATE}", get_data_dir(folder)
    )
    assert np.median(abs(np.log(predicted / actual))) <= most * np.median(
        abs(np.log(median / actual))
    )


@pytest.mark.parametrize(("folder", "least"), [("sf0.01", 0.65), ("sf0.1", 0.72)])
def test_contact_scores_meet_minimum_auc(spark, folder, least):
    scored = rows(
        jobs.predict_most_contacted(spark, get_data_dir(folder)),
        "actual",
        "probability",
    )
    positives, negatives = (
        np.array([score for actual, score in scored if actual is label])
        for label in (True, False)
    )
    area_under_curve = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert area_under_curve >= least


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_locality_accuracy_is_at_least_triple_majority_class_baseline(spark, folder):
    inferred = rows(
        jobs.infer_missing_locality(spark, get_data_dir(folder)),
        "actual_locality",
        "predicted_locality",
    )
    most_frequent = _query_scalar("mode(locality)", IS_OLDER, get_data_dir(folder))
    assert (
        sum(a == b for a, b in inferred)
        >= 3 * sum(actual == most_frequent for actual, _ in inferred)
        > 0
    )


@pytest.mark.parametrize(
    ("job", "is_labelled", "is_valid"),
    [
        (jobs.predict_listing_rate, t.USABLE_RATE, lambda rate: 0 < rate < math.inf),
        (
            jobs.predict_most_contacted,
            "is_most_contacted IS NOT NULL",
            lambda probability: 0 <= probability <= 1,
        ),
        (
            jobs.infer_missing_locality,
            "locality IS NOT NULL",
            lambda locality: locality is not None,
        ),
    ],
    ids=["rate", "contact", "locality"],
)
def test_every_listing_outside_training_set_gets_a_prediction(
    spark, awkward_dir, job, is_labelled, is_valid
):
    predictions = rows(job(spark, awkward_dir))
    expected_ids = _query_scalar(
        "list(id)", f"({IS_OLDER} AND {is_labelled}) IS NOT TRUE", awkward_dir
    )
    assert sorted(listing_id for listing_id, _, _ in predictions) == sorted(
        expected_ids
    )
    assert all(is_valid(prediction) for _, _, prediction in predictions)


@pytest.mark.parametrize(
    ("model", "answers"),
    [
        (
            valuation.predict_listing_rate,
            {
                "avg_price_per_sqft": 9e6,
                "property_price": 1.0,
                "min_price": 1,
                "emi": "",
            },
        ),
        (demand.predict_most_contacted, {"is_most_contacted": True}),
        (
            lambda silver: localities.infer_missing_locality(silver.properties),
            {"locality": "Elsewhere"},
        ),
    ],
    ids=["rate", "contact", "locality"],
)
def test_predictions_have_no_target_leakage_and_require_training_data(
    spark, awkward_dir, model, answers
):
    def predict(silver):
        result_df = model(silver)
        return result_df.drop(result_df.columns[1])

    silver = Silver.read(spark, awkward_dir)
    assert_rows(
        predict(_update_newer_properties(silver, **answers)), rows(predict(silver))
    )

    holdout = {"id": "new", "latitude": 1.0, "longitude": 1.0}
    train = holdout | {"id": "old", "posted_date": utc(2020, 1, 1)} | answers
    holdout_df, full_df = (
        table(spark, schemas.SILVER_PROPERTIES, *data)
        for data in ([holdout], [holdout, train])
    )
    assert rows(predict(silver._replace(properties=holdout_df))) == [("new", None)]
    ((_, prediction),) = rows(predict(silver._replace(properties=full_df)))
    assert next(iter(answers.values())) in (prediction, pytest.approx(prediction))


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    segments_df = jobs.segment_localities(spark, data_dir)
    profiles_sql = f"""
        SELECT city, locality, ln(quantile_disc(rate, 0.5)) AS log_rate,
               avg(coalesce({t.AMENITY_SCORE}, 0)) AS amenity_mean, avg((is_ready_to_move IS TRUE)::INT) AS ready_share
        FROM {t.LISTINGS_WITH_RATE_AND_LOCALITY} LEFT JOIN silver_status USING (id) LEFT JOIN silver_amenities USING (id)
        GROUP BY ALL HAVING count(*) >= 3"""
    assert_matches_sql(segments_df.drop("segment"), profiles_sql, data_dir)

    actual = np.array(rows(segments_df.drop("city", "locality")))
    if len(actual):
        points = actual[:, :3] / actual[:, :3].std(axis=0)
        segments = actual[:, 3]
        inertia = sum(
            points[segments == label].var(axis=0).sum() * size
            for label, size in Counter(segments).items()
        )
        assert set(segments) <= set(range(5))
        assert inertia <= 0.6 * 3 * len(points)


def test_price_index_matches_least_squares_solution(spark):
    data_dir = get_data_dir("sf0.01")
    _, listings = run_sql(
        f"""SELECT city || '/' || locality, date_trunc('quarter', {t.POSTED_DAY})::DATE, ln(rate)
            FROM {t.LISTINGS_WITH_RATE_AND_LOCALITY}
            WHERE posted_date IS NOT NULL AND rate BETWEEN 100 AND 100000""",
        data_dir,
    )
    counts = Counter(sorted(quarter for _, quarter, _ in listings))
    terms = [*counts, *{locality for locality, _, _ in listings}]
    design_matrix = np.array(
        [[term in listing[:2] for term in terms] for listing in listings], dtype=float
    )
    effects = dict(
        zip(
            terms,
            np.linalg.lstsq(design_matrix, [log_rate for _, _, log_rate in listings])[
                0
            ],
        )
    )

    actual = rows(jobs.locality_adjusted_price_index(spark, data_dir))
    assert {quarter: count for quarter, count, _ in actual} == counts
    for quarter, _, index in actual:
        assert index == pytest.approx(
            100 * math.exp(effects[quarter] - effects[max(counts, key=counts.get)]),
            rel=1e-4,
        )


def test_price_index_covers_only_quarters_connected_by_shared_localities(
    spark, empty_dir
):
    connected = [
        ("a", 2020, 1e3),
        ("a", 2020, 1e3),
        ("a", 2021, 2e3),
        ("b", 2021, 5e3),
        ("b", 2022, 15e3),
    ]
    postings = [*connected, ("c", 2023, 1e3)]
    listings = (
        {
            "city": "x",
            "locality": locality,
            "posted_date": utc(year, 2, 1),
            "avg_price_per_sqft": rate,
        }
        for locality, year, rate in postings
    )
    assert_rows(
        price_index.locality_adjusted_price_index(
            table(spark, schemas.SILVER_PROPERTIES, *listings)
        ),
        zip(
            [date(year, 1, 1) for year in range(2020, 2024)],
            [2, 2, 1, 1],
            [100.0, 200.0, 600.0, None],
        ),
    )
    assert jobs.locality_adjusted_price_index(spark, empty_dir).isEmpty()
