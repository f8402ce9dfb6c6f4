"""End-to-end workflow tests, including failure recovery. All listings are synthetic."""

import json
import os
from datetime import date, datetime
from decimal import Decimal

import pytest

from propstar import schemas
from propstar.jobs.gold import star_constraint_audit
from propstar.jobs.silver import pivot_all_amenities
from propstar.plans import dimensions, listings, star
from propstar.plans.audits import star_constraints
from propstar.plans.bronze import split_listings
from propstar.plans.facts import LISTING_FACT, LOOKUP_DIMENSIONS, PLACE_FACT
from propstar.plans.flatten import flatten, read_landed
from propstar.plans.history import bulk_load, loaded_files, run_history
from propstar.plans.silver import AMENITY_NAMES, Silver, load_silver
from propstar.plans.staged import StagedLoader
from propstar.sources.loads import AppendTable
from tests.support import (
    Stopped,
    assert_rows,
    rows,
    inject_failure,
    table,
    create_df,
    utc,
    write_parquet,
)


def document(
    property_id,
    posted_date,
    price,
    max_price,
    locality,
    coords,
    seller=None,
    units=(),
    tags=(),
    amenities=(),
    places=(),
):
    location_names = {
        "city": "Town",
        "state": "South",
        "region": "East",
        "locality": locality,
    }
    return {
        "id": property_id,
        "posted_date": posted_date and f"{posted_date}T00:00:00Z",
        "price_display_value": price,
        "max_price": max_price,
        "polygons_hash": {
            level: {"name": name} for level, name in location_names.items()
        },
        "coords": coords,
        "seller": seller and json.dumps(seller),
        "property_information": {"bathrooms": "3"},
        "property_tags": list(tags),
        "near_by_places": [
            {"establishmentType": place_type, "name": place_type[0], "distance": km}
            for place_type, km in places
        ],
        "details": {
            "config": {
                "propertyConfig": [{"label": label, "range": "50 L"} for label in units]
            },
            "amenities": [{"type": "Society Amenities", "data": list(amenities)}],
        },
    }


FIRST_DOCUMENT = document(
    *(
        "1",
        "2019-08-13",
        "₹76.75 L - 1.44 Cr",
        14_400_000,
        "alpha",
        ["17.1", "78.1"],
        [{"name": "acme"}],
    ),
    units=["2 BHK Apartment", "3 BHK Duplex"],
    tags=["RERA Approved", "Under Construction"],
    amenities=["Gym", "Pool"],
    places=[("Hospital", "1.501"), ("Hospital", "1.504")],
) | {"features": [{"label": "Avg. Price", "description": "₹7.2 K/sq.ft"}]}
CORPUS = [
    FIRST_DOCUMENT,
    FIRST_DOCUMENT,
    document(
        *(
            "2",
            "2024-02-29",
            "₹40 L - 50 L",
            5_000_000,
            " ALPHA ",
            ["17.2", "78.2"],
            {"name": "ACME"},
        ),
        units=["Studio Apartment"],
        tags=["Ready to Move"],
        amenities=["Lift"],
        places=[("Mall", "0.5")],
    ),
    document(
        "3",
        None,
        "₹60 L - 90 L",
        9_000_000,
        None,
        ["17.3", "78.3"],
        places=[("Park", None)],
    ),
    document(
        *("4", "2024-01-01", "₹85 L", 8_500_000, "beta", ["17.4", "78.4"]),
        units=["Plot"],
        places=[("School", "12")],
    ),
    document("5", "2024-01-01", "₹1 Cr - 2 Cr", 20_000_000, "beta", None),
]


@pytest.fixture
def corpus(spark):
    return table(
        spark,
        schemas.RAW_LISTINGS,
        *(record | {"record_id": n} for n, record in enumerate(CORPUS)),
    )


def assert_star_schema_matches_corpus(gold):
    assert_rows(
        gold[LISTING_FACT].select(
            "property_id",
            "date_key",
            *(dim.key for dim in LOOKUP_DIMENSIONS),
            "days_on_market",
        ),
        [
            ("1", 20190813, 1, 1, 3, 1, 1, 2, 2149),
            ("1", 20190813, 1, 3, 3, 1, 2, 2, 2149),
            ("2", 20240229, 1, 1, 2, 1, 999, 1, 488),
            ("3", 20250701, 999, 999, 1, 999, 999, 3, 0),
        ],
    )
    assert_rows(
        gold[PLACE_FACT].select(
            "property_id", "place_type", "distance_km", "accessibility_score"
        ),
        [
            ("1", "hospital", Decimal("1.5"), 6),
            ("2", "mall", Decimal("0.5"), 9),
            ("4", "school", Decimal("12"), 2),
        ],
    )
    assert [gold[dimension.name].count() for dimension in dimensions.ALL] == [
        3653,
        1,
        2,
        10,
        4,
        4,
        1,
        3,
    ]


def test_listings_workflow_resumes_after_failure_and_builds_expected_star_schema(
    spark, corpus, tmp_path
):
    with inject_failure(listings, "load_silver"), pytest.raises(Stopped):
        listings.run_listings(corpus, str(tmp_path), run_id="nightly")
    assert not (tmp_path / "gold").exists()
    with inject_failure(listings, "load_bronze"):
        gold = listings.run_listings(corpus, str(tmp_path), run_id="nightly")

    assert_star_schema_matches_corpus(gold)
    assert gold[LISTING_FACT].schema == schemas.parsed(schemas.FACT_LISTINGS)
    assert set(
        rows(gold[LISTING_FACT], "price_per_sqft", "min_size", "created_timestamp")
    ) == {(Decimal(7200), None, utc(2025, 7, 1))}
    for name, silver_df in Silver.read(spark, f"{tmp_path}/silver").named().items():
        assert (
            spark.read.parquet(f"{tmp_path}/silver/{name}.parquet").schema
            == silver_df.schema
        )


def test_completed_run_is_not_resumed_and_failed_rebuild_preserves_star_schema(
    spark, corpus, tmp_path
):
    def read_property_builders():
        gold = star.read_star(spark, f"{tmp_path}/gold")
        return set(
            rows(
                gold[LISTING_FACT].join(gold["dim_builder"], "builder_key"),
                "property_id",
                "builder_name",
            )
        )

    new_listing = document(
        "6", "2024-01-01", "₹1 L - 2 L", 1, "beta", ["17", "78"], {"name": "Aaa"}
    ) | {"record_id": 9}
    extended_df = corpus.union(table(spark, schemas.RAW_LISTINGS, new_listing))
    listings.run_listings(corpus, str(tmp_path), run_id="nightly")
    with inject_failure(listings, "land"), pytest.raises(Stopped):
        listings.run_listings(corpus, str(tmp_path), run_id="nightly")

    with inject_failure(star, "load_listing_facts"), pytest.raises(Stopped):
        listings.run_listings(extended_df, str(tmp_path), run_id="nightly")
    assert read_property_builders() == {("1", "Acme"), ("2", "Acme")}
    listings.run_listings(extended_df, str(tmp_path), run_id="nightly")
    assert read_property_builders() == {("1", "Acme"), ("2", "Acme"), ("6", "Aaa")}


@pytest.mark.parametrize(
    ("kept", "options"),
    [("true", listings.Options(lenient=True)), ("id > 1", listings.Options())],
)
def test_failed_run_restarts_when_options_or_records_change(
    corpus, tmp_path, kept, options
):
    with inject_failure(listings, "load_bronze"), pytest.raises(Stopped):
        listings.run_listings(corpus, str(tmp_path), run_id="nightly")
    with inject_failure(listings, "land"), pytest.raises(Stopped):
        listings.run_listings(
            corpus.filter(kept), str(tmp_path), run_id="nightly", options=options
        )


@pytest.mark.parametrize("other_run_id", ["other", None])
def test_failed_run_restarts_after_intervening_run(corpus, tmp_path, other_run_id):
    for run_id, stage in (
        ("nightly", "load_bronze"),
        (other_run_id, "land"),
        ("nightly", "land"),
    ):
        with inject_failure(listings, stage), pytest.raises(Stopped):
            listings.run_listings(corpus, str(tmp_path), run_id=run_id)


def test_options_apply_corrections_and_new_run_overwrites_output(
    spark, corpus, tmp_path
):
    leap_year = dimensions.Calendar(date(2024, 1, 1), date(2024, 12, 31))
    options = listings.Options(
        calendar=leap_year,
        keep_bathrooms=True,
        repair_prices=True,
        ignore_place_case=True,
    )
    gold = listings.run_listings(corpus, str(tmp_path), options=options)
    assert gold["dim_date"].count() == 366
    assert read_landed(spark, str(tmp_path)).count() == len(CORPUS)
    assert rows(
        Silver.read(spark, f"{tmp_path}/silver").properties, "id", "bathrooms"
    ) == [(key, 3) for key in "1234"]
    assert dict(rows(gold[PLACE_FACT], "place_type", "accessibility_score")) == {
        "hospital": 10,
        "mall": 7,
        "school": 2,
    }
    assert_star_schema_matches_corpus(listings.run_listings(corpus, str(tmp_path)))


def test_pivot_writes_flag_columns_for_over_1000_amenities(spark, tmp_path):
    common = [f"Court {number}" for number in range(1_001)]
    rare = list(AMENITY_NAMES.values())
    amenities_by_id = {"1": common, "2": common, "3": rare}
    records = [
        document(key, None, None, None, None, None, amenities=names)
        for key, names in amenities_by_id.items()
    ]
    write_parquet(tmp_path / "raw_listings.parquet", schemas.RAW_LISTINGS, records)

    coverage_df = pivot_all_amenities(spark, str(tmp_path), str(tmp_path))
    assert_rows(
        coverage_df,
        [*((name, 2, 1) for name in common), *((name, 1, 2) for name in rare)],
    )
    pivoted_df = spark.read.parquet(f"{tmp_path}/all_amenities.parquet")
    assert len(pivoted_df.columns) == 1 + 1_006
    assert_rows(
        pivoted_df.select("id", *AMENITY_NAMES),
        [(key, *[key == "3"] * 5) for key in amenities_by_id],
    )


def test_incremental_refresh_preserves_keys_and_recovers_from_failure_before_fact_load(
    spark, awkward_dir, tmp_path
):
    silver = Silver.read(spark, awkward_dir)
    root = str(tmp_path)
    initial_silver = Silver(*(df.filter("id < '3' OR id IS NULL") for df in silver))
    initial_silver = initial_silver._replace(
        nearby_places=initial_silver.nearby_places.filter("id IS NOT NULL")
    )
    initial_gold = star.load_star(star.IncrementalRefresh(spark, root), initial_silver)
    with inject_failure(star, "load_listing_facts"), pytest.raises(Stopped):
        star.load_star(star.IncrementalRefresh(spark, root), silver)
    final_gold = star.load_star(star.IncrementalRefresh(spark, root), silver)

    for dimension in dimensions.ALL:
        assert_rows(
            final_gold[dimension.name].filter("load = 1"),
            rows(initial_gold[dimension.name]),
        )
        keys, load_ids = zip(
            *sorted(
                rows(
                    final_gold[dimension.name].filter(f"{dimension.key} != 999"),
                    dimension.key,
                    "load",
                )
            )
        )
        assert len(set(keys)) == len(keys)
        assert list(load_ids) == sorted(load_ids) and 3 not in load_ids
    fact_df = final_gold[LISTING_FACT]
    assert rows(fact_df, "property_id") == rows(
        silver.properties.join(silver.configurations, "id", "left"), "id"
    )
    assert fact_df.select("listing_key").distinct().count() == fact_df.count()
    assert (
        final_gold[PLACE_FACT].count()
        == silver.nearby_places.filter("distance_km IS NOT NULL").count()
    )


HEADER = (
    "City_name, Property_id ,Extra,Locality_Name,Latitude,Longitude,Price_per_unit_area,Posted_On,"
    "Property_type,Property_status,Size,Price,Builder_name\r\n"
)


@pytest.mark.parametrize("split", [False, True])
def test_history_workflow_reads_latin_1_by_header_and_loads_idempotently(
    spark, tmp_path, split
):
    matching_record = ' Pune\xa0,1,x,Café,17.5,n/a,"4,890",2 days ago,Villa,,"1,750 sq ft","85,50,000","A ""B"",\nC"\r\n'
    export_path = tmp_path / "export.csv"
    export_path.write_bytes(
        f"{HEADER}{matching_record}{matching_record}Other,2,x,Vale,,,,,,,,,\r\n".encode(
            "latin-1"
        )
    )

    def run():
        history_df = run_history(
            spark,
            str(export_path),
            f"{tmp_path}/out",
            "PUNE",
            datetime(2020, 3, 1),
            split=split,
        )
        return history_df.drop("load")

    with inject_failure(AppendTable, "append"), pytest.raises(Stopped):
        run()
    run()
    posted_at = utc(2020, 2, 28)
    expected_row = (
        "1",
        "café",
        17.5,
        None,
        4890.0,
        posted_at,
        "Villa",
        None,
        1750.0,
        8_550_000.0,
        'A "B",\nC',
        "pune",
    )
    assert_rows(run(), [expected_row] * 2)

    export_path.write_bytes(f"{HEADER}{matching_record}".encode("latin-1"))
    assert_rows(run(), [expected_row] * 3)


def test_new_files_load_exactly_once_despite_mtime_changes_and_failures(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in box"
    output_dir = f"{tmp_path}/out"
    input_dir.mkdir()

    def deliver(name, city="Pune", encoding="latin-1"):
        (input_dir / name).write_bytes(
            f"{HEADER}{city},{name[0]}é{',' * 11}\r\n".encode(encoding)
        )

    def run(run_id):
        history_df = run_history(
            spark,
            str(input_dir),
            output_dir,
            "pune",
            utf8_files="*.utf8.csv",
            run_id=run_id,
        )
        return "".join(
            key.removesuffix("é") for (key,) in rows(history_df, "property_id")
        )

    assert run("nothing yet") == ""
    deliver("a.csv")
    assert run("first") == "a"
    deliver("b [1]{x}.csv")
    deliver("c.utf8.csv", encoding="utf-8")
    assert run("second") == "abc"
    os.utime(input_dir / "a.csv", (0, 0))
    assert run("touched") == "abc"

    monkeypatch.setattr("propstar.plans.history.FILES_PER_LOAD", 2)
    deliver("f.csv")
    with inject_failure(AppendTable, "append"), pytest.raises(Stopped):
        run("stopped")
    deliver("d.csv")
    deliver("e.csv", city="Elsewhere")
    assert run("third") == run("fourth") == "abcdf"
    load_log = [
        (os.path.basename(path)[0], *load_info)
        for path, _, *load_info in rows(loaded_files(spark, output_dir))
    ]
    assert load_log == list(
        zip("abcdef", ["first", *["second"] * 2, *["third"] * 3], [1, 2, 2, 3, 3, 4])
    )


def test_bulk_load_reads_only_files_matching_pattern(spark, tmp_path):
    for name in ("a.csv", "b.txt"):
        (tmp_path / name).write_text(f"header\n{name}{',' * 11}\n")
    history = AppendTable(spark, f"{tmp_path}/_history")
    bulk_load(history, str(tmp_path), "first", pattern="*.csv")
    assert rows(history.read(), "property_id") == [("a.csv",)]


def test_staged_loader_resumes_failed_load_and_quarantines_with_file_and_record_number(
    spark, tmp_path
):
    valid_csv, timestamp = "," * 11, utc(2025, 5, 1)
    staged_rows = [
        ("a.csv", 1, timestamp, valid_csv),
        ("a.csv", 2, timestamp, valid_csv),
        ("a.csv", 3, timestamp, "short"),
        ("b.txt", 2, timestamp, valid_csv),
    ]
    staged_df = create_df(spark, schemas.STAGED_RECORDS, staged_rows * 2)
    loader = StagedLoader(spark, str(tmp_path))
    with inject_failure(loader.quarantine, "append"), pytest.raises(Stopped):
        loader.load(staged_df, r".*\.csv")
    assert rows(loader.history.read(), "file_name", "record_no") == [("a.csv", 2)]

    loader.load(staged_df)
    assert rows(loader.history.read(), "file_name", "record_no") == [
        ("a.csv", 2),
        ("b.txt", 2),
    ]
    assert rows(loader.quarantine.read(), "file_name", "record_no", "csv_text") == [
        ("a.csv", 3, "short")
    ]
