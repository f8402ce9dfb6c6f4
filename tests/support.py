"""Helpers for building small DataFrames and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from propstar import schemas
from propstar.sources.tables import INPUT_SCHEMAS


def get_data_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def _to_arrow_table(schema: str, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schemas.parsed(schema)))


def table(spark: SparkSession, schema: str, *records: dict) -> DataFrame:
    """Create a DataFrame from dicts. Missing fields, including nested ones, are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, records), schemas.parsed(schema)
    )


def create_df(spark: SparkSession, schema: str, values: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples whose values follow the schema's column order."""
    return table(
        spark,
        schema,
        *(dict(zip(schemas.parsed(schema).names, row, strict=True)) for row in values),
    )


def write_parquet(path: Path, schema: str, records: Iterable[dict]) -> None:
    """Write the records to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, records), path)


def write_inputs(folder: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write each input table to ``<name>.parquet`` and return the directory path."""
    for name, records in tables.items():
        write_parquet(folder / f"{name}.parquet", INPUT_SCHEMAS[name], records)
    return str(folder)


def utc(*parts: int) -> datetime:
    """Create a timezone-aware UTC datetime."""
    return datetime(*parts, tzinfo=UTC)


def in_utc(value):
    """Convert a datetime to UTC, treating naive datetimes as UTC. Return other values unchanged."""
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _row_sort_key(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(
            *(
                [in_utc(value) for value in column.to_pylist()]
                for column in arrow_table.columns
            )
        ),
        key=_row_sort_key,
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows, in any order. Floats use a relative tolerance."""
    actual, expected = rows(df), sorted(
        (tuple(map(in_utc, row)) for row in expected), key=_row_sort_key
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; first found and expected: {mismatches[0]}"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the input tables and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(sql)
        duckdb_to_spark_types = {
            "varchar": "string",
            "integer": "int",
            "varchar[]": "array<string>",
        }
        column_types = [
            (name, str(dtype).lower()) for name, dtype, *_ in result.description
        ]
        return [
            (name, duckdb_to_spark_types.get(dtype, dtype))
            for name, dtype in column_types
        ], result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    columns, expected = run_sql(sql, data_dir)
    assert df.dtypes == columns
    assert_rows(df, expected)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Simulated failure that aborts a run."""


def inject_failure(target: object, attribute: str):
    """Return a context manager that patches the given function or method to raise ``Stopped``."""
    return mock.patch.object(target, attribute, side_effect=Stopped)


# Disable partition coalescing and automatic broadcast joins so that small tables execute like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action on ``df`` itself, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def logged_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated with the block's Spark events on exit. The log is written to a new ``folder``."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    folder.mkdir()
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield events
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / "log").read_bytes().splitlines())
