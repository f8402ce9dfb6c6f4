"""Test file I/O, stores and restart-safe tables. All test data is synthetic."""

import csv
import json
import random
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from propstar import runtime
from propstar.plans import warehouse
from propstar.plans.documents import parse_feed, read_documents, schema_drift
from propstar.plans.flatten import flatten
from propstar.plans.silver import Silver
from propstar.schemas import LISTING_FEED, RAW_LISTINGS
from propstar.sources import files
from propstar.sources.large_csv import read_large_csv
from propstar.sources.loads import AppendTable, CompactedLog, VersionedTable
from propstar.sources.stores import CatalogStore, ConnectorStore, FolderStore
from tests.support import assert_rows, rows, settings, table, create_df

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def test_csv_round_trip_preserves_quotes_whitespace_and_unicode(spark, tmp_path):
    texts = [
        "a,b",
        '"',
        'a""b',
        " x ",
        "a\nb",
        "a\r\nb",
        "\r",
        "back\\",
        '\\"',
        "#c",
        "é ₹",
        "\t",
        None,
    ]
    df = create_df(
        spark,
        "a STRING, n INT, b STRING",
        [(text, n, text) for n, text in enumerate(texts)],
    )
    files.write_csv(df.limit(1), str(tmp_path), "t")
    path = files.write_csv(df, str(tmp_path), "t")
    assert path == f"{tmp_path}/csv/t"
    assert_rows(files.read_csv(spark, path, "a STRING, n INT, b STRING"), rows(df))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_large_csv_preserves_records_across_split_boundaries(
    spark, tmp_path, as_if_large, line_end
):
    texts = [
        "plain",
        " é ",
        "",
        'a "b"',
        '"\n"',
        "a,b,c\nd,e,f\ng",
        "\r\n\r\n",
        "many\n" * 200,
    ]
    rng = random.Random(0)
    records = [
        [str(number), rng.choice(texts), rng.choice(texts)] for number in range(120)
    ]
    for name, file_records in (("one.csv", records[:80]), ("two.csv", records[80:])):
        with open(tmp_path / name, "w", encoding="latin-1", newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [["n", "a.b", "c"], *file_records]
            )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        result_df = read_large_csv(spark, str(tmp_path), "ISO-8859-1")
        assert result_df.columns == ["n", "a.b", "c"]
        assert_rows(
            result_df, [[text or None for text in record] for record in records]
        )


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        ('a,b\n5" pipe,1\nx,2\n', "stray quote"),
        ("a,b\n1,2,3\n", "MALFORMED_RECORD"),
        ("b,a\n1,2\n", "Another header"),
    ],
)
def test_read_large_csv_rejects_malformed_input(spark, tmp_path, content, problem):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    (tmp_path / "other.csv").write_text(content)
    with pytest.raises(SPARK_ERRORS, match=problem):
        read_large_csv(spark, str(tmp_path)).collect()


def test_write_json_preserves_nulls_and_unicode(spark, tmp_path):
    files.write_json(
        create_df(spark, "a STRING, b STRING", [("₹é", None)]), str(tmp_path), "t"
    )
    assert (
        "".join(part.read_text("utf-8") for part in tmp_path.glob("json/t/*.json"))
        == '{"a":"₹é","b":null}\n'
    )


def test_json_arrays_and_json_lines_produce_same_rows(spark, tmp_path):
    documents = [
        {
            "id": 1,
            "name": "Élan",
            "coords": [17.5, "78.5"],
            "seller": [{"name": "a"}],
            "min_price": 7.0,
        },
        {
            "id": "2",
            "features": [3, {"label": "Sizes", "description": "9"}],
            "address": "-",
            "seller": {"name": "b"},
        },
    ]
    (tmp_path / "an array.json").write_text(
        "\n" + json.dumps(documents, indent=2, ensure_ascii=False), "utf-8"
    )
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, documents)))
    (tmp_path / "array-per-line.json").write_text(
        "\n".join(json.dumps([document]) for document in documents)
    )
    array_df = read_documents(spark, f"{tmp_path}/an array.json")
    assert_rows(read_documents(spark, str(tmp_path)), rows(array_df) * 3)
    for name, layout in (
        ("an array.json", "arrays"),
        ("lines.json", "lines"),
        ("lines.json", "any"),
    ):
        assert_rows(read_documents(spark, f"{tmp_path}/{name}", layout), rows(array_df))
    assert_rows(
        flatten(array_df).select(
            "id", "name", "latitude", "seller_name", "min_price", "size_range"
        ),
        [("1", "Élan", "17.5", "a", 7, None), ("2", None, None, "b", None, "9")],
    )


def test_read_documents_rejects_malformed_json(spark, tmp_path):
    (tmp_path / "cut.json").write_text('{"id": 1}\n{"id": ')
    with pytest.raises(SPARK_ERRORS, match="cut.json"):
        read_documents(spark, str(tmp_path)).collect()
    (tmp_path / "array.json").write_text('[\n{"id": 2}\n]')
    with pytest.raises(SPARK_ERRORS, match="MALFORMED_RECORD"):
        read_documents(spark, str(tmp_path)).collect()


def test_parse_feed_keeps_last_duplicate_key_and_rejects_invalid_json(spark):
    duplicate_keys = (
        '{"id": "1", "id": 2, "polygons_hash": {"city": {"name": "a", "name": "b"}}}'
    )
    df = table(
        spark,
        LISTING_FEED,
        {"payload": duplicate_keys},
        {"payload": '{"id": NaN}'},
        {"payload": '{"id": 1,}'},
    )
    parsed_df = parse_feed(df).select("accepted", "id", "polygons_hash.city.name")
    assert_rows(parsed_df, [(True, "2", "b"), (False, None, None), (False, None, None)])
    assert rows(schema_drift(df), "field", "json_type") == [
        ("id", "number"),
        ("polygons_hash", "object"),
    ]


def test_flatten_preserves_session_config(spark):
    with settings(spark, {runtime.ALLOW_DUPLICATE_KEYS_CONF: "false"}):
        assert rows(
            flatten(table(spark, RAW_LISTINGS, {"seller": '{"name": "a"}'})),
            "seller_name",
        ) == [("a",)]
        assert spark.conf.get(runtime.ALLOW_DUPLICATE_KEYS_CONF) == "false"


def test_schema_evolution_supports_merge_and_replace_and_rejects_type_conflicts(
    spark, tmp_path
):
    path = f"{tmp_path}/t"
    files.write_with_schema_evolution(
        create_df(spark, "id INT, emi STRING", [(1, "x")]), path
    )
    files.write_with_schema_evolution(
        create_df(spark, "url STRING, id INT", [("u", 2)]), path
    )
    with pytest.raises(ValueError, match="emi"):
        files.write_with_schema_evolution(
            create_df(spark, "id INT, emi INT", [(3, 3)]), path
        )
    assert_rows(
        files.read_with_merged_schema(spark, path).select("id", "emi", "url"),
        [(1, "x", None), (2, None, "u")],
    )

    files.write_with_schema_evolution(
        create_df(spark, "emi INT", [(3,)]), path, "replace"
    )
    assert_rows(files.read_with_merged_schema(spark, path), [(3,)])


def test_append_table_is_idempotent_and_ignores_uncommitted_loads(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path))
    assert append_table.read() is None
    append_table.append(spark.range(1), 1)
    append_table.append(spark.range(5), 1)
    append_table.append(spark.range(10, 15), 2)
    (tmp_path / "load=2" / "_SUCCESS").unlink()
    assert_rows(append_table.read(), [(0, 1)])

    append_table.append(spark.range(10, 11), append_table.next_load())
    assert_rows(append_table.read(), [(0, 1), (10, 2)])
    with pytest.raises(ValueError, match="label"):
        append_table.append(spark.range(1), "../elsewhere")


def test_compacted_log_keeps_each_load_once_and_reads_only_snapshot_and_newer_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(CompactedLog, "LOADS_PER_FOLD", 3)
    log = CompactedLog(spark, str(tmp_path))
    assert log.read() is None
    for load_id in (0, 1, 1, 2, 2, 0, 5, 6, 7, 8):
        log.append(spark.range(load_id, load_id + 1), load_id)
    assert_rows(log.read(), [(load_id, load_id) for load_id in (0, 1, 2, 5, 6, 7, 8)])
    assert {path.split("/")[-2] for path in log.read().inputFiles()} == {
        "version=7",
        "load=8",
    }


def test_failed_write_preserves_current_version(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.write(spark.range(2))
    with pytest.raises(SPARK_ERRORS):
        versioned_table.write(
            versioned_table.read().filter(F.assert_true(F.col("id") < 1).isNull())
        )
    assert_rows(versioned_table.read(), [(0,), (1,)])
    versioned_table.write(versioned_table.read().filter("id = 1"))
    assert_rows(versioned_table.read(), [(1,)])


@pytest.mark.parametrize("kind", ["folder", "catalog", "connector"])
def test_publish_overwrites_target_with_source_schema_and_rows(
    spark, awkward_dir, tmp_path, kind
):
    target = {
        "folder": FolderStore(spark, str(tmp_path)),
        "catalog": CatalogStore(spark, "default"),
        "connector": ConnectorStore(
            spark, "parquet", table_option="path", table_prefix=f"{tmp_path}/"
        ),
    }[kind]
    target.write("properties", spark.range(3))
    silver = Silver.read(spark, awkward_dir)
    for source_df, published_df in zip(
        silver, warehouse.publish(silver, target).values(), strict=True
    ):
        assert published_df.dtypes == source_df.dtypes
        assert_rows(published_df, rows(source_df))


def test_publish_fails_reconciliation_on_missing_rows(spark, awkward_dir, tmp_path):
    class LossyStore(FolderStore):
        def write(self, name, df):
            super().write(name, df.limit(1) if name == "property_status" else df)

    with pytest.raises(warehouse.ReconciliationError, match="property_status"):
        warehouse.publish(
            Silver.read(spark, awkward_dir), LossyStore(spark, str(tmp_path))
        )


def test_delete_city_preserves_columns_and_is_idempotent(spark, awkward_dir, tmp_path):
    properties_df = Silver.read(spark, awkward_dir).properties
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.write(properties_df)
    warehouse.delete_city(versioned_table, "Bangalore")
    warehouse.delete_city(versioned_table, "Bangalore")
    assert versioned_table.version() == 2
    assert_rows(
        versioned_table.read(),
        rows(properties_df.filter("city IS DISTINCT FROM 'Bangalore'")),
    )


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(
                master="yarn", getCheckpointDir=lambda: conf.get("spark.checkpoint.dir")
            ),
        )

    assert runtime.scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.scratch_path(make_cluster_session({}), "x")
