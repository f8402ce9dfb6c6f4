"""Tests that approximate job results stay within their error bounds of the exact values."""

import math
from bisect import bisect_left, bisect_right

from propstar import schemas
from propstar.jobs import history, silver, silver_sql, upkeep
from propstar.jobs import sql_terms as t
from propstar.plans.silver import MEDIAN_IMPUTED_COLUMNS
from propstar.sources.tables import read_input
from tests.support import in_utc, rows, run_sql, utc


def assert_near_rank(value, values, quantile, relative_error):
    sorted_values = sorted(values)
    tolerance = relative_error * len(values) + 1
    assert value in sorted_values
    assert (
        bisect_left(sorted_values, value) + 1 - tolerance
        <= quantile * len(values)
        <= bisect_right(sorted_values, value) + tolerance
    )


def is_present(value):
    return value is not None and not math.isnan(value)


def collect_by_id(df):
    return {row[0]: dict(zip(df.columns, row)) for row in rows(df)}


def test_imputed_medians_are_within_one_percent_rank_error(spark, data_dir):
    input_rows = collect_by_id(read_input(spark, data_dir, "silver_properties"))
    imputed_rows = collect_by_id(upkeep.impute_medians(spark, data_dir))
    assert imputed_rows.keys() == input_rows.keys()
    for column in MEDIAN_IMPUTED_COLUMNS:
        observed_by_id = {
            key: row[column]
            for key, row in input_rows.items()
            if is_present(row[column])
        }
        assert all(
            imputed_rows[key][column] == value for key, value in observed_by_id.items()
        )
        fill_values = {
            row[column]
            for key, row in imputed_rows.items()
            if key not in observed_by_id
        }
        assert len(fill_values) <= 1
        for fill_value in fill_values:
            assert_near_rank(fill_value, observed_by_id.values(), 0.5, 0.01)
    for key, row in input_rows.items():
        assert imputed_rows[key]["missing_values"] == sum(
            not is_present(row[column]) for column in MEDIAN_IMPUTED_COLUMNS
        )


def test_impute_by_type_changes_only_nulls(spark, data_dir):
    input_rows = collect_by_id(read_input(spark, data_dir, "silver_properties"))
    imputed_rows = collect_by_id(upkeep.impute_by_type(spark, data_dir))
    assert imputed_rows.keys() == input_rows.keys()
    rates = [
        row["avg_price_per_sqft"]
        for row in input_rows.values()
        if is_present(row["avg_price_per_sqft"])
    ]
    for key, imputed_row in imputed_rows.items():
        fill_values = {
            "city": "Unknown",
            "seller_is_paid": False,
            "posted_date": utc(2025, 7, 1),
            "possession_date": imputed_row["posted_date"].date(),
            "min_price": None,
        }
        for column, value in imputed_row.items():
            if input_rows[key][column] is not None:
                assert repr(value) == repr(input_rows[key][column])
            elif column in fill_values:
                assert value == fill_values[column]
            elif column == "avg_price_per_sqft":
                assert_near_rank(value, rates, 0.5, 0.01)
            else:
                assert value is not None


def test_stored_listings_match_parsed_values_with_median_imputation(
    spark, data_dir, tmp_path
):
    silver.clean_properties(spark, data_dir, str(tmp_path))
    stored_rows = collect_by_id(
        spark.read.parquet(f"{tmp_path}/silver_properties.parquet")
    )
    steps = ("PRICES", "SIZES", "DATES", "TEXTS", "SELLERS")
    columns, records = run_sql(
        f"""SELECT * EXCLUDE (record_id) RENAME (posted_at AS posted_date)
            FROM (SELECT id, record_id FROM {t.LATEST_RECORDS} WHERE {t.IS_PRICED} AND {t.IS_LOCATED})"""
        + "".join(
            f" JOIN ({getattr(silver_sql, f'LISTING_{step}')}) USING (record_id)"
            for step in steps
        ),
        data_dir,
    )
    assert len(stored_rows) == len(records)
    for index, (column, _) in enumerate(columns):
        non_null_values = [
            record[index] for record in records if record[index] is not None
        ]
        for record in records:
            if record[index] is None and column in MEDIAN_IMPUTED_COLUMNS:
                assert_near_rank(
                    stored_rows[record[0]][column], non_null_values, 0.5, 0.01
                )
            else:
                assert stored_rows[record[0]][column] == in_utc(record[index])


def test_lenient_cleaning_keeps_open_price_ranges_and_imputes_nulls(spark, data_dir):
    cleaned_df = silver.clean_properties_lenient(spark, data_dir)
    assert cleaned_df.schema == schemas.parsed(schemas.SILVER_PROPERTIES)
    located_ids_sql = f"SELECT record_id FROM raw_listings WHERE {t.IS_LOCATED}"
    _, expected = run_sql(
        f"SELECT * FROM ({silver_sql.OPEN_PRICE_RANGES}) WHERE record_id IN ({located_ids_sql})",
        data_dir,
    )

    listings = collect_by_id(cleaned_df)
    assert cleaned_df.count() == len(expected)
    for key, _, min_price, max_price in expected:
        listing = listings[key]
        assert min_price in (None, listing["min_price_val"]) and max_price in (
            None,
            listing["max_price_val"],
        )
        assert listing["min_price_val"] <= listing["max_price_val"]
        assert {column for column, value in listing.items() if value is None} <= {
            "min_price",
            "max_price",
        }


def test_rate_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    _, groups = run_sql(
        f"""SELECT ['locality', 'city', NULL, 'total'][grouping(city, locality) + 1], city, locality, list(rate)
            FROM (SELECT {t.normalize_text("city_name")} AS city, {t.normalize_text("locality_name")} AS locality,
                         {t.clean_number("price_per_unit_area")} AS rate FROM history_listings)
            WHERE rate > 0 AND city || locality IS NOT NULL GROUP BY ROLLUP (city, locality) HAVING count(*) > 0""",
        data_dir,
    )
    actual = {
        row[:3]: row[3:] for row in rows(history.approx_rate_quantiles(spark, data_dir))
    }
    assert len(actual) == len(groups)
    for *key, rates in groups:
        offer_count, *estimates = actual[tuple(key)]
        assert offer_count == len(rates)
        for estimate, quantile in zip(estimates, (0.1, 0.5, 0.9), strict=True):
            assert_near_rank(estimate, rates, quantile, 0.01)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    _, groups = run_sql(
        f"""SELECT ['city_type', 'city', 'type', 'total'][grouping(city, kind) + 1], city, kind, count(*),
                   count(DISTINCT property_id), count(DISTINCT {t.normalize_text("builder_name")})
            FROM (SELECT *, coalesce({t.normalize_text("city_name")}, 'unknown') AS city,
                         coalesce(property_type, 'unknown') AS kind FROM history_listings)
            GROUP BY CUBE (city, kind) HAVING count(*) > 0""",
        data_dir,
    )
    actual = {
        row[:4]: row[4:]
        for row in rows(history.approx_distinct_supply(spark, data_dir))
    }
    assert len(actual) == len(groups)
    for group in groups:
        for estimate, exact in zip(actual[group[:4]], group[4:], strict=True):
            assert abs(estimate - exact) <= max(0.05 * exact, 2)
