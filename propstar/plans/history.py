"""History workflow: filter another platform's CSV export to one city, then clean, stage and load it exactly once."""

from collections.abc import Sequence
from datetime import datetime
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propstar import schemas
from propstar.defaults import EXPORT_TIMESTAMP, HISTORY_CITY
from propstar.functions.dates import (
    format_millis,
    parse_millis_timestamp,
    resolve_relative_time,
)
from propstar.functions.numbers import (
    extract_first_integer,
    parse_number,
    scrubbed_number,
)
from propstar.functions.text import null_if_empty, parse_yes_no
from propstar.operators.columns import transform_columns, select_by_header
from propstar.operators.rows import filter_any_equals, empty_dataframe, union_all
from propstar.sources.files import escape_glob, read_csv, write_csv
from propstar.sources.large_csv import read_large_csv
from propstar.sources.loads import AppendTable

EXPORT_ENCODING = "ISO-8859-1"

# Maximum files per load, which bounds the size of the file list. A run performs as many loads as needed.
FILES_PER_LOAD = 10_000

_SOURCE_FILES = "path STRING, length BIGINT, run_id STRING"
_COORDINATES = ("latitude", "longitude")
_MEASURES = ("price_per_unit_area", "size", "price")


def clean_history(
    export_df: DataFrame, city: str = HISTORY_CITY, anchor: datetime = EXPORT_TIMESTAMP
) -> DataFrame:
    """Filter to rows whose city or locality is ``city`` and clean the twelve history columns.

    Relative posting times are resolved against ``anchor``, the export timestamp. Empty strings become null.
    Duplicates are kept, and no shuffle is required.
    """
    schema = schemas.parsed(schemas.HISTORY_CSV)
    df = filter_any_equals(
        export_df.select(*schema.names), ["city_name", "locality_name"], city
    )
    df = transform_columns(df, _MEASURES, scrubbed_number)
    df = transform_columns(
        df,
        [name for name, data_type in df.dtypes if data_type == "string"],
        null_if_empty,
    )
    resolved_df = df.withColumn("posted_on", resolve_relative_time("posted_on", anchor))
    return resolved_df.withColumn("posted_on", format_millis("posted_on"))


def bedrooms_and_flags(export_df: DataFrame) -> DataFrame:
    """Parse each row's bedroom count and eight yes/no fields, which the history table omits."""
    flags = (parse_yes_no(flag).alias(flag) for flag in schemas.HISTORY_FLAGS)
    return export_df.select(
        "property_id", extract_first_integer("no_of_bhk").alias("bedrooms"), *flags
    )


def type_staged_fields(staged_df: DataFrame) -> DataFrame:
    """Convert the twelve staged string columns to the history table's types. Unparseable values become null."""
    parsed_df = transform_columns(staged_df, (*_COORDINATES, *_MEASURES), parse_number)
    return parsed_df.withColumn("posted_on", parse_millis_timestamp("posted_on"))


def read_export(
    spark: SparkSession,
    path: str | list[str],
    encoding: str = EXPORT_ENCODING,
    split: bool = False,
) -> DataFrame:
    """Read the twelve history columns from a CSV export, selecting them by header name.

    Each file is read by one task. For an export with a few very large files, ``split`` divides each file across tasks.
    """
    raw_df = (read_large_csv if split else read_csv)(spark, path, encoding=encoding)
    return transform_columns(
        select_by_header(raw_df, schemas.parsed(schemas.HISTORY_CSV).names),
        _COORDINATES,
        parse_number,
    )


def bulk_load(
    table: AppendTable, staging_path: str, batch_id: int | str, pattern: str = "*"
) -> None:
    """Append the staged CSV files whose names match ``pattern``, unless ``batch_id`` has already been loaded."""
    string_schema = ", ".join(
        f"{name} STRING" for name in schemas.parsed(schemas.HISTORY_CSV).names
    )
    table.append(
        type_staged_fields(
            read_csv(table.spark, staging_path, string_schema, pattern=pattern)
        ),
        batch_id,
    )


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """Return the ``path``, ``length``, ``run_id`` and ``load`` of each file loaded into the history table."""
    next_load = AppendTable(spark, f"{target}/history").next_load()
    schema = f"{_SOURCE_FILES}, load INT"
    if next_load == 1:
        return empty_dataframe(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(f"{target}/files")
        .filter(F.col("load") < next_load)
    )


def run_history(
    spark: SparkSession,
    source: str,
    target: str,
    city: str = HISTORY_CITY,
    anchor: datetime = EXPORT_TIMESTAMP,
    encoding: str = EXPORT_ENCODING,
    utf8_files: str = "",
    split: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Clean the new files in ``source``, stage them under ``<target>/csv``, and append them to ``<target>/history``.

    Returns the history table. Files are identified by path and size, so a new modification time does not trigger a
    reload, and files must be complete when delivered. Paths matching the ``utf8_files`` glob are read as UTF-8 instead
    of ``encoding``. A load's file manifest is written before its rows but takes effect only once they are committed,
    so a failure at any point causes neither data loss nor duplicates.
    """
    table = AppendTable(spark, f"{target}/history")
    source_files = spark.read.format("binaryFile").load(source).select("path", "length")
    has_more = True
    while has_more:
        new_files = source_files.join(
            loaded_files(spark, target), source_files.columns, "left_anti"
        )
        batch_files = new_files.orderBy("path").limit(FILES_PER_LOAD)
        manifest = batch_files.withColumn(
            "run_id", F.lit(run_id).cast("string")
        ).toArrow()
        if manifest.num_rows:
            load_id = table.next_load()
            export_df = _read_exports(
                spark, manifest["path"].to_pylist(), encoding, utf8_files, split
            )
            spark.createDataFrame(manifest).coalesce(1).write.parquet(
                f"{target}/files/load={load_id}", mode="overwrite"
            )
            bulk_load(
                table,
                write_csv(
                    clean_history(export_df, city, anchor), target, f"load-{load_id}"
                ),
                load_id,
            )
        has_more = manifest.num_rows == FILES_PER_LOAD
    history_df = table.read()
    return (
        empty_dataframe(spark, f"{schemas.HISTORY_TABLE}, load INT")
        if history_df is None
        else history_df
    )


def _read_exports(
    spark: SparkSession,
    paths: Sequence[str],
    encoding: str,
    utf8_files: str,
    split: bool,
) -> DataFrame:
    paths_by_encoding = {}
    for path in paths:
        paths_by_encoding.setdefault(
            "UTF-8" if fnmatchcase(path, utf8_files) else encoding, []
        ).append(escape_glob(path))
    return union_all(
        read_export(spark, file_paths, charset, split)
        for charset, file_paths in paths_by_encoding.items()
    )
