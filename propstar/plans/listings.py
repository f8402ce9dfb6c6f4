"""Listings workflow: load scraped documents through the flat, bronze and silver layers into the gold star schema."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propstar.defaults import AS_OF
from propstar.plans.bronze import PARENT_CONSTANTS, Bronze, load_bronze
from propstar.plans.dimensions import Calendar
from propstar.plans.flatten import DEFAULT_SITE, Site, flatten, land, read_landed
from propstar.plans.silver import Silver, load_silver
from propstar.plans.star import load_star, loading
from propstar.sources.loads import VersionedTable
from propstar.sources.stores import FolderStore

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Options:
    """Options for the listings workflow. All flags are off by default.

    Attributes:
        site: Settings for resolving and rewriting URLs.
        calendar: The date range of the calendar dimension.
        keep_bathrooms: Keep the scraped bathroom counts instead of overwriting them with two.
        repair_prices: Recover single prices and ranges whose bounds share one unit.
        lenient: Impute missing price bounds and all other missing values instead of dropping listings.
        ignore_place_case: Apply the type-aware accessibility scores to silver's lowercase place types.
        incremental: Append to the existing star schema, preserving its keys, instead of rebuilding it. Do not mix
            the two modes on one output path.
    """

    site: Site = DEFAULT_SITE
    calendar: Calendar = Calendar()
    keep_bathrooms: bool = False
    repair_prices: bool = False
    lenient: bool = False
    ignore_place_case: bool = False
    incremental: bool = False


def run_listings(
    documents: DataFrame,
    output: str,
    as_of: date = AS_OF,
    run_id: str | None = None,
    options: Options = Options(),
) -> dict[str, DataFrame]:
    """Write ``json/``, ``bronze/``, ``silver/`` and ``gold/`` under ``output``, and return the ten gold tables.

    If a stage fails, its error propagates and readers still see the previous star schema. Every stage is idempotent,
    so a restart is always safe. If the last run was interrupted, restarting with the same ``run_id``, records and
    options skips the completed layers upstream of gold.
    """
    spark = documents.sparkSession
    bronze_store, silver_store = (
        FolderStore(spark, f"{output}/{layer}") for layer in ("bronze", "silver")
    )
    constants = {} if options.keep_bathrooms else PARENT_CONSTANTS
    stages = {
        "json": lambda: land(flatten(documents, options.site), output),
        "bronze": lambda: load_bronze(
            read_landed(spark, output), bronze_store, constants
        ),
        "silver": lambda: load_silver(
            Bronze.read(bronze_store),
            silver_store,
            as_of,
            options.lenient,
            options.repair_prices,
        ),
    }
    input_fingerprint = run_id and tuple(
        documents.agg(F.count("*"), F.sum(F.hash("record_id"))).first()
    )
    run_key = run_id and repr((run_id, input_fingerprint, as_of, options))
    progress = _RunProgress(VersionedTable(spark, f"{output}/progress"), run_key)
    for name, run_stage in list(stages.items())[progress.finished :]:
        logger.info("Writing the %s layer", name)
        run_stage()
        progress.advance()

    with loading(spark, f"{output}/gold", options.incremental) as load:
        gold_tables = load_star(
            load,
            Silver.read(spark, silver_store.root),
            as_of,
            options.ignore_place_case,
            options.calendar,
        )
    progress.close()
    return gold_tables


class _RunProgress:
    """Track the number of ``finished`` stages. For a run with an id, it persists until the run ends or another starts."""

    def __init__(self, table: VersionedTable, run_key: str | None):
        self._table, self._run = table, run_key
        progress_df = table.read()
        last_run_key, self.finished = (
            (None, 0) if progress_df is None else progress_df.first()
        )
        if last_run_key != run_key:
            self.close()

    def advance(self) -> None:
        if self._run:
            self._note(self.finished + 1)

    def close(self) -> None:
        if self.finished:
            self._note(0)

    def _note(self, finished: int) -> None:
        self._table.write(
            self._table.spark.sql(
                "SELECT string(?) AS run, ? AS finished", args=[self._run, finished]
            )
        )
        self.finished = finished
