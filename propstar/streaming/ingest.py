"""Streaming ingestion jobs that load each record into tables exactly once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from propstar.defaults import MISSING_KEY
from propstar.functions.text import to_lookup_key, or_unknown
from propstar.operators.joins import lookup_by_name, null_safe_anti_join
from propstar.operators.ordering import assign_surrogate_keys
from propstar.operators.quality import counts_by_key
from propstar.operators.rows import first_per_key
from propstar.plans.bronze import Bronze, split_listings
from propstar.plans.dimensions import BUILDER, builder_members, max_key
from propstar.plans.documents import parse_feed, split_feed
from propstar.plans.flatten import DEFAULT_SITE, Site, flatten
from propstar.plans.staged import StagedLoader
from propstar.runtime import run_concurrently
from propstar.sources.loads import AppendTable, CompactedLog
from propstar.streaming.batches import start_foreach_batch


class BronzeFeed:
    """Flattens a stream of JSON payloads into the five bronze tables under ``root``, and quarantines invalid ones."""

    def __init__(self, spark: SparkSession, root: str, site: Site = DEFAULT_SITE):
        self.root, self.site = root, site
        self.tables = {
            name: AppendTable(spark, f"{root}/{name}")
            for name in (*Bronze._fields, "quarantine")
        }

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream."""
        flattened = flatten(
            parse_feed(feed), self.site, keep=[*feed.columns, "accepted"]
        )
        return start_foreach_batch(flattened, self.root, self._append, trigger_interval)

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = split_feed(batch)
        bronze = split_listings(
            accepted.withColumnRenamed("feed_id", "record_id"), keep=["file_name"]
        )
        outputs = {**bronze._asdict(), "quarantine": rejected}
        writes = {
            name: partial(table.append, outputs[name], batch_id)
            for name, table in self.tables.items()
        }
        run_concurrently(batch.sparkSession, writes)

    def bronze(self) -> Bronze:
        """Read the five bronze tables as input for the silver layer."""
        return Bronze(*(self.tables[name].read() for name in Bronze._fields))

    def read(self) -> DataFrame | None:
        """Return counts of accepted documents, rejected documents, tags and places per source file."""
        if not all(table.loads() for table in self.tables.values()):
            return None
        count_tables = {
            "property_rows": "properties",
            "rejected_rows": "quarantine",
            "tag_rows": "tags",
            "place_rows": "places",
        }
        return counts_by_key(
            {column: self.tables[name].read() for column, name in count_tables.items()},
            "file_name",
        )


class StagedHistoryFeed:
    """Loads a stream of staged CSV records into the history table under ``root``, skipping redelivered records."""

    def __init__(self, spark: SparkSession, root: str, pattern: str = ".*"):
        self.root, self.pattern = root, pattern
        self.loader = StagedLoader(spark, root)

    def start(
        self, records: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream."""
        return start_foreach_batch(
            records,
            self.root,
            lambda df, _: self.loader.load(df, self.pattern),
            trigger_interval,
        )

    def read(self) -> DataFrame | None:
        """Return the load report, with one row per file."""
        return self.loader.report()


class BuilderKeys:
    """Assigns builder keys to a stream of silver listings, inserting new builders into the dimension under ``root``.

    New members are deduplicated by name, ignoring case and leading and trailing spaces.
    """

    COLUMNS = ("id", "seller_name", "seller_type", "seller_phone", "seller_is_paid")
    _STARTING_LOAD = -1

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.dimension = CompactedLog(spark, f"{root}/{BUILDER.name}")
        self.listings = AppendTable(spark, f"{root}/listings")

    def adopt(self, known_builders: DataFrame) -> None:
        """Seed the dimension from an existing one, preserving its surrogate keys. Subsequent calls are no-ops."""
        existing = self.dimension.read()
        if existing is not None and (
            existing.agg(F.min("load")).first()[0] not in (None, self._STARTING_LOAD)
        ):
            raise ValueError(
                "The stream has given out keys already, which the known builders' keys could clash with."
            )
        self.dimension.append(BUILDER.conform(known_builders), self._STARTING_LOAD)

    def start(
        self, listings: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream."""
        return start_foreach_batch(
            listings.select(*self.COLUMNS), self.root, self._append, trigger_interval
        )

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        builders = self._with_unseen_builders(batch, batch_id)
        joined = lookup_by_name(
            batch, "seller_name", builders, "builder_name", BUILDER.key, ["load"]
        )
        is_seeded = F.col("load").eqNullSafe(self._STARTING_LOAD)
        is_new = ~is_seeded & F.isnotnull("seller_name")
        keyed_listings = joined.select(
            "id",
            to_lookup_key(or_unknown("seller_name")).alias("builder"),
            F.when(is_seeded, F.col(BUILDER.key)).alias("known_key"),
            F.when(is_seeded | is_new, F.col(BUILDER.key))
            .otherwise(MISSING_KEY)
            .alias(BUILDER.key),
            is_new.alias("is_new"),
        )
        self.listings.append(keyed_listings, batch_id)

    def _with_unseen_builders(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Insert the batch's new sellers and return the dimension. Skip the write if it exists and none are new."""
        existing = self.dimension.read()
        name = to_lookup_key("builder_name")
        sellers = first_per_key(
            builder_members(batch).withColumn("name", name), ["name"], BUILDER.identity
        )
        inserts = (
            sellers
            if existing is None
            else null_safe_anti_join(
                sellers, existing.withColumn("name", name), ["name"]
            )
        )
        new_members = assign_surrogate_keys(
            inserts, BUILDER.key, ["name"], after=max_key(existing, BUILDER.key)
        )
        if existing is not None and new_members.isEmpty():
            return existing
        self.dimension.append(BUILDER.conform(new_members), batch_id)
        return self.dimension.read()

    def read(self) -> DataFrame | None:
        """Return the listings with their builder keys."""
        return self.listings.read().drop("load") if self.listings.loads() else None
