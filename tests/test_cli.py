"""Tests for the command-line interface. All listings are synthetic."""

import json

import pytest

from propstar import schemas
from propstar.cli import discover_jobs, main
from tests.support import rows, write_parquet


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert job_descriptions.keys() == discover_jobs().keys()
    assert "read_input" not in job_descriptions


def test_reports_run_on_silver_layer_written_by_workflow(spark, tmp_path):
    listing = {
        "id": 1,
        "price_display_value": "₹85 L",
        "max_price": 8.5e6,
        "coords": [17, 78],
        "url": "/p/1",
    }
    (tmp_path / "scraped.json").write_text(json.dumps([listing], indent=2))
    option_args = [
        "--repair-prices",
        "--incremental",
        "--origin",
        "https://other.example",
    ]
    path_args = ["--source", f"{tmp_path}/scraped.json", "--output", str(tmp_path)]
    main(["listings", *path_args, "--as-of", "2026-01-02", *option_args])
    fact_df = spark.read.parquet(f"{tmp_path}/gold/fact_property_listings")
    assert rows(fact_df, "date_key", "listing_url", "load") == [
        (20260102, "https://other.example/p/1", 1)
    ]

    main(
        [
            "run",
            "locality_price_tiers",
            "--data",
            f"{tmp_path}/silver",
            "--save",
            f"{tmp_path}/tiers",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/tiers")) == [
        ("Unknown", "Unknown", "Tier 2", 1, None, 1.0)
    ]


@pytest.mark.parametrize("content", [None, "", "[\n]"])
def test_workflow_rejects_source_without_documents(spark, tmp_path, content):
    if content is not None:
        (tmp_path / "nothing.json").write_text(content)
    with pytest.raises(SystemExit, match="no documents"):
        main(
            [
                "listings",
                "--source",
                str(tmp_path),
                "--output",
                f"{tmp_path}/lake",
                "--as-of",
                "2026-01-02",
            ]
        )
    assert not (tmp_path / "lake").exists()


def test_stream_processes_available_files_and_prints_result(spark, tmp_path, capsys):
    write_parquet(
        tmp_path / "inbox" / "1.parquet",
        schemas.SILVER_PROPERTIES,
        [{"id": "1", "seller_name": "Acme"}],
    )
    main(
        [
            "stream",
            "builder-keys",
            "--inbox",
            f"{tmp_path}/inbox",
            "--output",
            str(tmp_path),
        ]
    )
    assert "ACME" in capsys.readouterr().out


def test_rejects_output_option_for_job_that_writes_no_files():
    with pytest.raises(SystemExit, match="--save"):
        main(["run", "null_profile", "--data", "in", "--output", "out"])
