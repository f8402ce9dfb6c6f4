"""Read large CSV files in parallel, even when quoted fields contain line breaks.

Spark reads a multi-line CSV file in a single task, because a task starting mid-file can't tell whether it is inside a
quoted field. Only a line with an odd number of quotes toggles that state, so counting those lines per input split gives
the quote state at the start of each split.
"""

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propstar.functions.csv_records import is_partial_record
from propstar.operators.columns import with_pushdown_barrier


def read_large_csv(
    spark: SparkSession, path: str | list[str], encoding: str = "UTF-8"
) -> DataFrame:
    """Read CSV files in an ASCII-compatible encoding as string columns named by their shared header. Costs one shuffle.

    Quoting must follow RFC 4180. A stray quote or a record with the wrong number of fields fails the job.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.decode(F.col("value").cast("binary"), encoding).alias("text"),
    )
    header = lines.filter("split = 0").first()
    if header is None:
        raise ValueError(f"There is no header in {path}")
    column_names = next(csv.reader([header.text]))

    numbered_lines = _count_quote_toggles(lines)
    is_header = F.expr("split = 0 AND line = 1")
    header_matches = F.when(F.col("text") == header.text, True).otherwise(
        _raise_parse_error("Another header")
    )
    records = _assemble_records(
        numbered_lines.filter(F.when(is_header, ~header_matches).otherwise(True))
    )

    schema = ", ".join(f"field_{index} STRING" for index in range(len(column_names)))
    parsed = records.select(
        F.from_csv("text", schema, {"escape": '"', "mode": "FAILFAST"}).alias("fields")
    )
    return (
        with_pushdown_barrier(parsed, "fields").select("fields.*").toDF(*column_names)
    )


def _raise_parse_error(reason: str) -> Column:
    return F.raise_error(F.format_string(f"{reason} in %s: %s", "file", "text"))


def _count_quote_toggles(lines: DataFrame) -> DataFrame:
    """Add the columns that track each line's position and quote state.

    ``line`` is the line number within the split, ``toggles`` is 1 if the line has an odd number of quotes, and
    ``before`` is the sum of ``toggles`` over all preceding lines in the file.
    """
    quote_count = F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))
    flagged = lines.withColumn("toggles", quote_count.bitwiseAND(1))
    split_totals = flagged.groupBy("file", "split").agg(
        F.sum("toggles").alias("toggles")
    )
    toggles_before_split = F.sum("toggles").over(
        Window.partitionBy("file").orderBy("split")
    ) - F.col("toggles")
    offsets = split_totals.select(
        "file", "split", toggles_before_split.alias("earlier")
    )

    split_window = (
        Window.partitionBy("file", "split")
        .orderBy("row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_toggles = F.sum("toggles").over(split_window) - F.col("toggles")
    joined = flagged.withColumn("row", F.monotonically_increasing_id()).join(
        offsets, ["file", "split"]
    )
    return joined.withColumns(
        {
            "line": F.row_number().over(split_window),
            "before": F.col("earlier") + local_toggles,
        }
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Return each record's ``file`` and ``text``. Multi-line records run from an opening quote toggle to the next."""
    starts_record = F.col("before").bitwiseAND(1) == 0
    is_single_line = starts_record & (F.col("toggles") == 0)
    # Without this check, a stray quote would merge all lines up to the next one into a single record.
    text = F.when(
        starts_record & ~is_partial_record("text"), _raise_parse_error("A stray quote")
    ).otherwise(F.col("text"))
    fragments = F.sort_array(
        F.collect_list(F.struct("split", "line", text.alias("text")))
    )
    multiline_groups = lines.filter(~is_single_line).groupBy(
        "file", F.expr("before div 2")
    )
    multiline_records = multiline_groups.agg(
        F.array_join(fragments["text"], "\n").alias("text")
    )

    records = (
        lines.filter(is_single_line)
        .select("file", "text")
        .unionByName(multiline_records.select("file", "text"))
    )
    return records.withColumn("text", F.rtrim("text", F.lit("\r"))).filter("text != ''")
