"""Read and write JSON, CSV and Parquet files on any file system that Spark supports."""

import re
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from propstar.runtime import hadoop_path, materialize

JsonLayout = Literal["lines", "arrays", "any"]

# RFC 4180: quotes inside a field are doubled, and leading and trailing whitespace is part of the value.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def find_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, glob_path = hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or []
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a literal path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read non-blank lines with their source path (``file``) and input split offset (``split``)."""
    lines = spark.read.text(path).filter(F.col("value").rlike(r"\S"))
    return lines.selectExpr(
        "value", "_metadata.file_path AS file", "_metadata.file_block_start AS split"
    )


def _detect_layouts(spark: SparkSession, path: str) -> DataFrame:
    """Flag each ``file`` whose first line opens a JSON array without closing it. Reads only its first split."""
    opens_array = (
        F.col("value").rlike(r"\A\x{FEFF}?\s*\[")
        & F.json_array_length("value").isNull()
    )
    helper_columns = {"opens": opens_array, "n": F.monotonically_increasing_id()}
    lines = _read_lines(spark, path).filter("split = 0").withColumns(helper_columns)
    return lines.groupBy("file").agg(F.min_by("opens", "n").alias("is_array"))


def read_json(
    spark: SparkSession, path: str, schema: str | StructType, layout: JsonLayout = "any"
) -> DataFrame:
    """Read UTF-8 files that each contain either one JSON array or JSON Lines. Malformed JSON fails the job.

    Specifying ``layout`` skips the layout detection pass. Only JSON Lines files are splittable across tasks.
    """
    if layout != "any":
        return spark.read.json(
            path, schema, mode="FAILFAST", multiLine=layout == "arrays"
        )
    layouts = materialize(_detect_layouts(spark, path), "layouts")
    any_arrays, all_arrays = layouts.agg(
        F.bool_or("is_array"), F.bool_and("is_array")
    ).first()
    documents = read_json(spark, path, schema, "arrays" if any_arrays else "lines")
    if all_arrays or not any_arrays:
        return documents

    # Parse lines only after the anti join, since the individual lines of an array file are not valid JSON.
    array_files = layouts.filter("is_array").select("file")
    parsed = F.from_json("value", ArrayType(documents.schema), {"mode": "FAILFAST"})
    from_lines = (
        _read_lines(spark, path)
        .join(array_files, "file", "left_anti")
        .select(F.inline(parsed))
    )
    from_arrays = documents.select(
        F.struct("*").alias("document"), F.col("_metadata.file_path").alias("file")
    )
    return (
        from_arrays.join(array_files, "file", "left_semi")
        .select("document.*")
        .union(from_lines)
    )


def write_json(df: DataFrame, root: str, name: str) -> str:
    """Overwrite ``<root>/json/<name>`` with JSON Lines and return the path. Preserves nulls and non-ASCII text."""
    path = f"{root}/json/{name}"
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return path


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | None = None,
    encoding: str = "UTF-8",
    pattern: str = "*",
) -> DataFrame:
    """Read CSV files whose names match ``pattern``. Each must have a header; quoted fields may contain line breaks.

    With a schema, fields are read by position and unparseable values become null. Without one, all columns are strings
    named by the header, and mismatched headers fail the job.
    """
    reader = spark.read.options(
        **CSV_DIALECT, encoding=encoding, pathGlobFilter=pattern
    )
    # Read the header in single-line mode. In multi-line mode Spark would treat the file names as glob patterns.
    read_schema = schema or reader.csv(path).schema
    return reader.csv(
        path, read_schema, multiLine=True, enforceSchema=schema is not None
    )


def write_csv(
    df: DataFrame,
    root: str,
    name: str,
    encoding: str = "UTF-8",
    rows_per_file: int = 500_000,
) -> str:
    """Overwrite ``<root>/csv/<name>`` with CSV files, including headers, and return the path.

    Each file is read back by a single task, so files are capped at ``rows_per_file`` rows.
    """
    path = f"{root}/csv/{name}"
    df.write.options(
        **CSV_DIALECT, encoding=encoding, maxRecordsPerFile=rows_per_file
    ).csv(path, mode="overwrite")
    return path


def write_with_schema_evolution(
    df: DataFrame, path: str, schema_mode: Literal["merge", "replace"] = "merge"
) -> None:
    """Write a batch whose schema may differ from the target Parquet table's.

    ``merge`` appends the batch and adds its new columns to the table. Column type changes are rejected, since they
    would leave the table unreadable. ``replace`` overwrites both the data and the schema.
    """
    save_mode = {"merge": "append", "replace": "overwrite"}[schema_mode]
    if schema_mode == "merge" and find_files(df.sparkSession, f"{path}/_SUCCESS"):
        existing = {
            name.lower(): (name, dtype)
            for name, dtype in read_with_merged_schema(df.sparkSession, path).dtypes
        }
        conflicts = [
            column
            for column in df.dtypes
            if existing.get(column[0].lower(), column) != column
        ]
        if conflicts:
            raise ValueError(
                f"These columns differ in type or spelling from those of {path}: {conflicts}"
            )
    df.write.parquet(path, mode=save_mode)


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with schema merging. Columns missing from a file are null in its rows."""
    return spark.read.parquet(path, mergeSchema=True)
