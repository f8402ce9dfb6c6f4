"""Streaming monitors over scraped records. Results are independent of arrival order, lateness and batch size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from propstar.functions.dates import to_utc_date
from propstar.functions.numbers import positive_or_null
from propstar.functions.text import to_lookup_key, or_unknown
from propstar.operators.rows import first_per_key, drop_null_rows
from propstar.reports.common import LOCATION_KEYS, is_active
from propstar.reports.crawls import price_observations
from propstar.runtime import checkpoint
from propstar.sources.loads import CompactedLog, VersionedTable
from propstar.streaming.batches import RunningTotals, update_totals, start_foreach_batch
from propstar.streaming.newest import get_latest_record_changes

_MIN_ORDER_VALUE = -(2**63)


def _normalize_place_name(level: str) -> Column:
    return to_lookup_key(or_unknown(f"polygons_hash.{level}.name")).alias(level)


class LocalityInventory:
    """Tracks active listing counts and mean prices per locality under ``root``, using each listing's latest scrape."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.totals = VersionedTable(spark, f"{root}/totals")
        self.dashboard = VersionedTable(spark, f"{root}/dashboard")

    def start(
        self, records: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream. Spark's state store holds each listing's latest state."""
        states = drop_null_rows(records, "id").select(
            "id",
            F.coalesce(F.unix_micros("scraped_at"), F.lit(_MIN_ORDER_VALUE)).alias(
                "scraped_at"
            ),
            "record_id",
            "is_active_property",
            *map(_normalize_place_name, LOCATION_KEYS),
            positive_or_null("min_price").alias("price"),
        )
        changes = get_latest_record_changes(states, "id", ["scraped_at", "record_id"])
        return start_foreach_batch(changes, self.root, self._update, trigger_interval)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        # Materializing the batch commits its state, so it must run even if the totals are already written.
        changes = checkpoint(batch)
        added = self._tally(changes.filter("is_new"))
        retracted = self._tally(changes.filter("NOT is_new"))
        update_totals(
            self.totals, [*LOCATION_KEYS, "magnitude"], added, retracted, batch_id
        )
        localities = self.totals.read().groupBy(*LOCATION_KEYS)
        mean_price = F.try_divide(F.sum("price_sum"), F.sum("priced"))
        dashboard = localities.agg(
            F.sum("listings").alias("active_listings"),
            mean_price.alias("mean_min_price"),
        )
        self.dashboard.write(dashboard, batch_id)

    @staticmethod
    def _tally(states: DataFrame) -> DataFrame:
        # Sum prices per order of magnitude so that retracting an extreme outlier leaves no rounding error in the rest.
        groups = states.filter(is_active()).groupBy(
            *LOCATION_KEYS, F.floor(F.log10("price")).alias("magnitude")
        )
        return groups.agg(
            F.count("*").alias("listings"),
            F.count("price").alias("priced"),
            F.sum("price").alias("price_sum"),
        )

    def read(self) -> DataFrame | None:
        """Return the dashboard as of the last committed batch."""
        return self.dashboard.read()


class ScrapeActivity:
    """Tracks scrape counts per UTC day and city under ``root``. Late records update the day they were scraped."""

    def __init__(self, spark: SparkSession, root: str, late_after_days: int = 7):
        self.root = root
        self.late_after_days = late_after_days
        group_keys = ["day", "city"]
        self.totals = RunningTotals(
            spark,
            root,
            [*group_keys, "id"],
            group_keys,
            self._first_deliveries,
            self._tally,
        )

    def start(
        self, records: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream."""
        scrapes = drop_null_rows(records, "id", "scraped_at").select(
            to_utc_date("scraped_at").alias("day"),
            _normalize_place_name("city"),
            "id",
            "scraped_at",
            "crawl_date",
        )
        return start_foreach_batch(
            scrapes, self.root, self.totals.update, trigger_interval
        )

    @staticmethod
    def _first_deliveries(scrapes: DataFrame) -> DataFrame:
        return scrapes.groupBy("day", "city", "id", "scraped_at").agg(
            F.min("crawl_date").alias("crawl_date")
        )

    def _tally(self, scrapes: DataFrame) -> DataFrame:
        return scrapes.groupBy("day", "city").agg(
            F.count("*").alias("scrapes"),
            F.count_distinct("id").alias("listings"),
            F.count_if(F.datediff("crawl_date", "day") > self.late_after_days).alias(
                "late_scrapes"
            ),
        )

    def read(self) -> DataFrame | None:
        """Return the daily counts as of the last committed batch."""
        return self.totals.table.read()


class PriceDrops:
    """Maintains alerts under ``root`` for listings whose latest price is at most ``max_percent`` of their peak."""

    def __init__(self, spark: SparkSession, root: str, max_percent: float = 95):
        self.root, self.max_percent = root, max_percent
        self.alerts = CompactedLog(spark, f"{root}/alerts", self._standing)

    def start(
        self, records: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream. Spark's state store holds each listing's latest and peak prices."""
        latest_and_peak = (
            price_observations(records)
            .groupBy("id")
            .agg(
                F.max(F.struct("scraped_at", "record_id", "min_price")).alias("latest"),
                F.min(
                    F.struct(F.negative("min_price").alias("negated"), "scraped_at")
                ).alias("peak"),
            )
        )
        prices = latest_and_peak.selectExpr(
            "id",
            "latest.min_price AS latest_price",
            "latest.scraped_at AS latest_at",
            "-peak.negated AS peak_price",
            "peak.scraped_at AS peak_at",
            "latest_price / peak_price AS price_ratio",
        )
        return start_foreach_batch(prices, self.root, self._update, trigger_interval)

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        # Materializing the batch commits its state, so it must run even if the alerts are already written.
        is_alert = 100 * F.col("latest_price") <= self.max_percent * F.col("peak_price")
        self.alerts.append(checkpoint(batch).withColumn("is_alert", is_alert), batch_id)

    @staticmethod
    def _standing(changes: DataFrame) -> DataFrame:
        return first_per_key(changes, ["id"], [F.desc("load")]).filter("is_alert")

    def read(self) -> DataFrame | None:
        """Return the active alerts as of the last committed batch, based on each listing's latest change."""
        changes = self.alerts.read()
        return (
            None
            if changes is None
            else self._standing(changes).drop("is_alert", "load")
        )
