"""Bulk load staged CSV records into the history table and quarantine malformed records."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propstar import schemas
from propstar.functions.csv_records import is_valid_record, split_record, unquote
from propstar.operators.joins import skew_safe_join
from propstar.operators.rows import union_all
from propstar.plans.history import type_staged_fields
from propstar.runtime import checkpoint, run_concurrently
from propstar.sources.loads import AppendTable, CompactedLog

_RECORD_KEY = ["file_name", "record_no"]
_HEADER_RECORD_NO = 1


class StagedLoader:
    """Route staged records to the ``history``, ``quarantine`` or ``headers`` table under ``root``.

    A record is keyed by file name and record number, and is new until it exists in one of the three tables. Rerunning
    a partially written load therefore completes it. Each load logs its file names first, so later loads only need to
    scan the loads that contain a redelivered file.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._tables = {
            name: AppendTable(spark, f"{root}/{name}")
            for name in ("history", "quarantine", "headers")
        }
        self.history, self.quarantine = (
            self._tables["history"],
            self._tables["quarantine"],
        )
        self._files = CompactedLog(spark, f"{root}/files")

    def load(self, records: DataFrame, pattern: str = ".*") -> None:
        """Load new records from the files whose names fully match the regular expression ``pattern``."""
        matching_df = records.filter(
            F.col("file_name").rlike(rf"(?s)\A(?:{pattern})\z")
        )
        new_df = matching_df.dropDuplicates(_RECORD_KEY)
        files_df = matching_df.select("file_name").distinct()
        if (prior_load_ids := self._loads_with(files_df)) and (
            existing_df := self._stored_records(prior_load_ids)
        ) is not None:
            new_df = new_df.join(
                skew_safe_join(existing_df, files_df, ["file_name"], "left_semi"),
                _RECORD_KEY,
                "left_anti",
            )
        column_names = schemas.parsed(schemas.HISTORY_TABLE).names
        new_df = checkpoint(
            new_df.withColumn(
                "well_formed", is_valid_record("csv_text", len(column_names))
            )
        )
        if prior_load_ids and new_df.isEmpty():
            return

        lineage_columns = [*_RECORD_KEY, "staged_at"]
        is_header = F.col("record_no") == _HEADER_RECORD_NO
        valid_df = new_df.filter(~is_header & F.col("well_formed")).withColumn(
            "fields", split_record("csv_text")
        )
        fields = (
            unquote(F.get("fields", index)).alias(name)
            for index, name in enumerate(column_names)
        )
        rows_by_table = {
            "history": type_staged_fields(valid_df.select(*lineage_columns, *fields)),
            "quarantine": new_df.filter(~is_header & ~F.col("well_formed")).select(
                *lineage_columns, "csv_text"
            ),
            "headers": new_df.filter(is_header).select(*lineage_columns, "csv_text"),
        }
        load_id = self._files.next_load()
        self._files.append(new_df.select("file_name").distinct(), load_id)
        write_tasks = {
            name: partial(table.append, rows_by_table[name], load_id)
            for name, table in self._tables.items()
        }
        run_concurrently(records.sparkSession, write_tasks)

    def _loads_with(self, files_df: DataFrame) -> list[int]:
        if (file_log_df := self._files.read()) is None:
            return []
        return [
            load_id
            for (load_id,) in file_log_df.join(files_df, "file_name", "left_semi")
            .select("load")
            .distinct()
            .collect()
        ]

    def _stored_records(
        self, load_ids: Sequence[int] | None = None
    ) -> DataFrame | None:
        dfs = [
            df.select(*_RECORD_KEY, "staged_at", F.lit(name).alias("stored_in"))
            for name, table in self._tables.items()
            if (df := table.read(load_ids)) is not None
        ]
        return union_all(dfs) if dfs else None

    def report(self) -> DataFrame | None:
        """Return each file's earliest staging time and loaded and rejected counts, or None before the first load."""
        if (existing_df := self._stored_records()) is None:
            return None
        return existing_df.groupBy("file_name").agg(
            F.min("staged_at").alias("staged_at"),
            F.count_if(F.col("stored_in") == "history").alias("loaded_records"),
            F.count_if(F.col("stored_in") == "quarantine").alias("rejected_records"),
        )
