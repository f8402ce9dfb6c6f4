"""Test streaming jobs across micro-batches, including recovery from mid-batch failures. All test data is synthetic."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from propstar import schemas
from propstar.plans.silver import load_silver
from propstar.sources import loads
from propstar.sources.loads import CompactedLog
from propstar.sources.stores import FolderStore
from propstar.streaming.ingest import BronzeFeed, BuilderKeys, StagedHistoryFeed
from propstar.streaming.monitors import LocalityInventory, PriceDrops, ScrapeActivity
from tests.support import assert_rows, rows, inject_failure, table, utc, write_parquet


class StreamingJobHarness:
    """Write records to a streaming job's input directory and run the job until they are processed."""

    def __init__(self, spark, folder, schema, job):
        self.spark = spark
        self.folder = folder / "inbox"
        self.schema = schema
        self.job = job

    def _run(self):
        self.job.start(
            self.spark.readStream.schema(self.schema).parquet(str(self.folder))
        ).awaitTermination()

    def deliver(self, *records, stop_at=None):
        write_parquet(
            self.folder / f"{len(list(self.folder.glob('*')))}.parquet",
            self.schema,
            records,
        )
        if stop_at:
            with inject_failure(*stop_at), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                self._run()
        self._run()
        return self.job.read()


@pytest.fixture(params=[1, 50], ids=["folded", "logged"])
def either_way_of_keeping_states(request, monkeypatch):
    monkeypatch.setattr(CompactedLog, "LOADS_PER_FOLD", request.param)


def make_scrape_record(
    record_id,
    listing_id,
    scrape_day,
    price=None,
    locality="a",
    active=None,
    crawl_day=12,
):
    return {
        "record_id": record_id,
        "id": listing_id,
        "scraped_at": scrape_day and utc(2025, 5, scrape_day, 23),
        "crawl_date": date(2025, 5, crawl_day),
        "min_price": price,
        "is_active_property": active,
        "polygons_hash": {"city": {"name": " town"}, "locality": {"name": locality}},
    }


def test_feed_is_ingested_into_bronze_exactly_once(spark, tmp_path):
    job = BronzeFeed(spark, str(tmp_path))
    harness = StreamingJobHarness(spark, tmp_path, schemas.LISTING_FEED, job)
    details = {
        "config": {
            "propertyConfig": [
                {"label": "2 BHK", "range": "1 L"},
                {"label": "2 bhk", "range": "2 L"},
            ]
        },
        "amenities": [{"type": "Society Amenities", "data": ["Gym"]}],
    }
    valid_payload = json.dumps(
        {
            "id": 1,
            "property_tags": ["a", None],
            "near_by_places": [5],
            "details": details,
        }
    )
    assert job.read() is None

    harness.deliver(
        {"feed_id": 1, "file_name": "a", "payload": valid_payload},
        {"feed_id": 2, "file_name": "a", "payload": "{"},
    )
    report_df = harness.deliver(
        {"feed_id": 3, "file_name": "a", "payload": valid_payload},
        {"feed_id": 4, "file_name": "b", "payload": '{"property_tags": "x"}'},
        {"feed_id": 5, "file_name": "c"},
        stop_at=(job.tables["tags"], "append"),
    )
    assert_rows(report_df, [("a", 2, 1, 4, 2), ("b", 1, 0, 0, 0), ("c", 0, 1, 0, 0)])
    assert (
        rows(job.tables["configurations"].read().drop("load"))
        == [("a", "1", "2_bhk", "2 L")] * 2
    )
    assert rows(job.tables["amenities"].read(), "amenity") == [("Gym",)] * 2
    assert rows(job.tables["quarantine"].read(), "feed_id", "payload") == [
        (2, "{"),
        (5, None),
    ]

    silver = load_silver(job.bronze(), FolderStore(spark, f"{tmp_path}/silver"))
    assert rows(silver.configurations) == [("1", "2 BHK", "Unknown", 2.0, 2.0)]


def test_stream_rejects_existing_tables_without_checkpoint(spark, tmp_path):
    job = PriceDrops(spark, str(tmp_path))
    job.alerts.append(spark.range(1), 7)
    with pytest.raises(RuntimeError, match="checkpoint"):
        StreamingJobHarness(spark, tmp_path, schemas.RAW_LISTINGS, job).deliver(
            make_scrape_record(1, "x", 1, 5.0)
        )


def test_redelivered_staged_records_are_deduplicated(spark, tmp_path):
    def make_record(name, record_no, csv_text="," * 11):
        return {
            "file_name": name,
            "record_no": record_no,
            "staged_at": utc(2025, 5, 9 - record_no),
            "csv_text": csv_text,
        }

    job = StagedHistoryFeed(spark, str(tmp_path))
    harness = StreamingJobHarness(spark, tmp_path, schemas.STAGED_RECORDS, job)
    harness.deliver(make_record("a", 1), make_record("a", 2))
    report_df = harness.deliver(
        make_record("a", 2),
        make_record("a", 3),
        make_record("a", 4, None),
        make_record("b", 1),
        stop_at=(job.loader.history, "append"),
    )
    assert_rows(report_df, [("a", utc(2025, 5, 5), 2, 1), ("b", utc(2025, 5, 8), 0, 0)])
    assert rows(job.loader.history.read(), "record_no") == [(2,), (3,)]


def test_builder_keys_are_stable_across_batches(spark, tmp_path):
    def make_listings(**sellers_by_id):
        return [
            {"id": listing_id, "seller_name": name}
            for listing_id, name in sellers_by_id.items()
        ]

    job = BuilderKeys(spark, str(tmp_path))
    job.adopt(
        table(
            spark,
            schemas.KNOWN_BUILDERS,
            *({"builder_key": key, "builder_name": " old"} for key in (997, 4)),
        )
    )
    harness = StreamingJobHarness(spark, tmp_path, schemas.SILVER_PROPERTIES, job)
    harness.deliver(*make_listings(a="Old", b="New", c="new ", d=None))
    keyed_df = harness.deliver(
        *make_listings(e="NEW", f="Unknown", g=None), stop_at=(job.listings, "append")
    )
    assert_rows(
        keyed_df,
        [
            ("a", "OLD", 4, 4, False),
            *((listing_id, "NEW", None, 998, True) for listing_id in "bce"),
            *((listing_id, "UNKNOWN", None, 999, False) for listing_id in "dg"),
            ("f", "UNKNOWN", None, 1000, True),
        ],
    )
    assert sorted(rows(job.dimension.read(), "builder_key")) == [
        (4,),
        (997,),
        (998,),
        (1000,),
    ]


@pytest.mark.parametrize("unwritten", ["totals", "dashboard"])
def test_inventory_upserts_listing_state_and_drops_empty_localities(
    spark, tmp_path, unwritten
):
    job = LocalityInventory(spark, str(tmp_path))
    harness = StreamingJobHarness(spark, tmp_path, schemas.RAW_LISTINGS, job)
    dashboard_df = harness.deliver(
        make_scrape_record(1, "x", 5, 1e300),
        make_scrape_record(2, "y", 5, 10.0),
        make_scrape_record(3, "z", 5, locality="b"),
    )
    assert_rows(dashboard_df, [("TOWN", "A", 2, 5e299), ("TOWN", "B", 1, None)])

    dashboard_df = harness.deliver(
        make_scrape_record(4, "x", 6, 30.0),
        make_scrape_record(5, "y", 4, 99.0, locality="late"),
        make_scrape_record(6, "y", None, 99.0, locality="undated"),
        make_scrape_record(7, "z", 5, locality="b", active=False),
        stop_at=(getattr(job, unwritten), "write"),
    )
    assert_rows(dashboard_df, [("TOWN", "A", 2, 20.0)])


@pytest.mark.usefixtures("either_way_of_keeping_states")
def test_activity_updates_daily_totals_for_late_records(spark, tmp_path):
    job = ScrapeActivity(spark, str(tmp_path))
    harness = StreamingJobHarness(spark, tmp_path, schemas.RAW_LISTINGS, job)
    daily_df = harness.deliver(
        make_scrape_record(1, "x", 1),
        make_scrape_record(2, "x", 1),
        make_scrape_record(3, None, 1),
        make_scrape_record(4, "y", None),
    )
    assert_rows(daily_df, [(date(2025, 5, 1), "TOWN", 1, 1, 1)])

    daily_df = harness.deliver(
        make_scrape_record(5, "x", 1, crawl_day=8),
        make_scrape_record(6, "x", 1, crawl_day=8) | {"scraped_at": utc(2025, 5, 1)},
        make_scrape_record(7, "y", 2),
        stop_at=(job.totals.table, "write"),
    )
    assert_rows(
        daily_df,
        [(date(2025, 5, 1), "TOWN", 2, 1, 0), (date(2025, 5, 2), "TOWN", 1, 1, 1)],
    )


@pytest.mark.usefixtures("either_way_of_keeping_states")
def test_alerts_are_added_updated_and_retracted(spark, tmp_path):
    job = PriceDrops(spark, str(tmp_path))
    harness = StreamingJobHarness(spark, tmp_path, schemas.RAW_LISTINGS, job)
    daily_prices = ((2, 100.0), (3, 95.0))
    price_drops = [
        make_scrape_record(day, key, day, price)
        for key in ("recovers", "stays", "sinks")
        for day, price in daily_prices
    ]
    assert rows(
        harness.deliver(*price_drops, make_scrape_record(4, "late", 3, 50.0)), "id"
    ) == [("recovers",), ("sinks",), ("stays",)]

    alerts_df = harness.deliver(
        make_scrape_record(5, "recovers", 4, 96.0),
        make_scrape_record(6, "sinks", 4, 80.0),
        make_scrape_record(7, "late", 1, 100.0),
        stop_at=(job.alerts, "append"),
    )
    assert_rows(
        alerts_df.select("id", "peak_at", "price_ratio"),
        [
            ("stays", utc(2025, 5, 2, 23), 0.95),
            ("sinks", utc(2025, 5, 2, 23), 0.8),
            ("late", utc(2025, 5, 1, 23), 0.5),
        ],
    )


def make_sample_record(schema, index):
    if schema == schemas.STAGED_RECORDS:
        return {
            "file_name": str(index),
            "record_no": 2,
            "staged_at": utc(2025, 5, 1),
            "csv_text": "," * 11,
        }
    if schema == schemas.SILVER_PROPERTIES:
        return {"id": str(index), "seller_name": f"Builder {index}"}
    return make_scrape_record(
        index, str(index // 2), 1 + index % 2, 100.0 - 50 * (index % 2)
    )
