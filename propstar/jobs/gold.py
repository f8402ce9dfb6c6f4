"""Jobs that load and audit the gold star schema."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propstar.defaults import AS_OF, EXPORT_TIMESTAMP
from propstar.functions.dates import to_utc_date
from propstar.functions.labels import normalize_property_type
from propstar.functions.text import to_lookup_key
from propstar.operators.joins import skew_safe_join, lookup_by_name
from propstar.operators.quality import constraint_violations, key_counts
from propstar.operators.rows import union_all
from propstar.plans import audits, facts, star
from propstar.plans import dimensions as dims
from propstar.plans.listings import run_listings
from propstar.plans.silver import Silver
from propstar.sources.stores import get_or_create_folder_store, save
from propstar.sources.tables import read_input


def _rebuild(spark: SparkSession, output: str | None) -> star.FullRebuild:
    return star.FullRebuild(get_or_create_folder_store(spark, output))


def _dimensions_and_listing_fact(
    spark: SparkSession, data_dir: str, output: str | None, as_of: date
) -> tuple[dict[str, DataFrame], DataFrame]:
    silver = Silver.read(spark, data_dir)
    with star.loading(spark, get_or_create_folder_store(spark, output).root) as load:
        dimensions = star.load_dimensions(load, silver)
        return dimensions, star.load_listing_facts(load, silver, dimensions, as_of)


def listings_to_star(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = AS_OF,
    run_id: str | None = None,
) -> DataFrame:
    """Run the full listings pipeline and return each listing's fact row count, date key and days on market."""
    raw = read_input(spark, data_dir, "raw_listings")
    fact = run_listings(
        raw, get_or_create_folder_store(spark, output).root, as_of, run_id
    )[facts.LISTING_FACT]
    listings = fact.groupBy("property_id", "date_key", "days_on_market").agg(
        F.count("*").alias("fact_rows")
    )
    return listings.select("property_id", "fact_rows", "date_key", "days_on_market")


def load_dimensions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all eight dimensions and return their row and distinct key counts."""
    dimensions = star.load_dimensions(
        _rebuild(spark, output), Silver.read(spark, data_dir)
    )
    return key_counts(
        dimensions, {dimension.name: dimension.key for dimension in dims.ALL}
    ).drop("column_count")


def dim_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the date dimension and return it with the number of listings posted on each day."""
    calendar = star.load_dimension(
        _rebuild(spark, output), dims.DATE, dims.calendar_members(spark)
    )
    daily_counts = (
        read_input(spark, data_dir, "silver_properties")
        .groupBy(to_utc_date("posted_date").alias("full_date"))
        .count()
    )
    listings_posted = F.coalesce("count", F.lit(0)).alias("listings_posted")
    return calendar.join(daily_counts, "full_date", "left").select(
        *calendar.columns, listings_posted
    )


def dim_city(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the city dimension."""
    members = dims.city_members(read_input(spark, data_dir, "silver_properties"))
    return star.load_dimension(_rebuild(spark, output), dims.CITY, members)


def dim_locality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the city and locality dimensions and return each locality joined to its city."""
    cities, localities = star.load_locations(
        _rebuild(spark, output), read_input(spark, data_dir, "silver_properties")
    )
    return skew_safe_join(localities, cities, ["city_key"], "inner").select(
        "locality_key",
        "locality_name",
        "city_key",
        *dims.CITY.identity,
        "latitude",
        "longitude",
        "area_type",
        "tier",
    )


def dim_property_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ten property types and return each with its count of matching configuration rows."""
    key = dims.PROPERTY_TYPE.key
    types = star.load_dimension(
        _rebuild(spark, output), dims.PROPERTY_TYPE, dims.property_type_members(spark)
    )
    category_counts = (
        read_input(spark, data_dir, "silver_configurations")
        .groupBy("config_category")
        .count()
    )
    resolved = lookup_by_name(
        category_counts,
        normalize_property_type("config_category"),
        types,
        "property_type",
        key,
    )
    type_counts = resolved.groupBy(key).agg(F.sum("count").alias("configuration_rows"))
    return types.join(type_counts, key, "left").fillna(0, "configuration_rows")


def dim_property_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the status dimension."""
    members = dims.status_members(read_input(spark, data_dir, "silver_status"))
    return star.load_dimension(_rebuild(spark, output), dims.STATUS, members)


def dim_builder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the builder dimension."""
    members = dims.builder_members(read_input(spark, data_dir, "silver_properties"))
    return star.load_dimension(_rebuild(spark, output), dims.BUILDER, members)


def dim_amenities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the amenity dimension."""
    members = dims.amenity_members(read_input(spark, data_dir, "silver_amenities"))
    return star.load_dimension(_rebuild(spark, output), dims.AMENITIES, members)


def dim_configuration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new unit types to the configuration dimension and return the updated dimension."""
    members = dims.configuration_members(
        read_input(spark, data_dir, "silver_configurations")
    )
    load = star.IncrementalRefresh(
        spark, get_or_create_folder_store(spark, output).root
    )
    return star.load_dimension(load, dims.CONFIGURATION, members).drop("load")


def append_new_builders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new sellers to the builder dimension, seeded from the known builders, and flag the added rows."""
    root = get_or_create_folder_store(spark, output).root
    seed_load = star.IncrementalRefresh(spark, root)
    if seed_load.number == 1:
        seed_load.add(
            dims.BUILDER.name,
            dims.BUILDER.conform(read_input(spark, data_dir, "known_builders")),
        )

    members = dims.builder_members(read_input(spark, data_dir, "silver_properties"))
    builders = star.load_dimension(
        star.IncrementalRefresh(spark, root), dims.BUILDER, members
    )
    is_new = F.col("load") > 1
    old_key = F.when(~is_new, F.col("builder_key"))
    return builders.select(
        "builder_key",
        old_key.alias("old_key"),
        *dims.BUILDER.identity,
        is_new.alias("is_new"),
    )


def fact_listings(
    spark: SparkSession, data_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Load the dimensions and the listing fact table, and return the fact's dates and measures."""
    _, fact = _dimensions_and_listing_fact(spark, data_dir, output, as_of)
    return fact.drop(
        *(dimension.key for dimension in facts.LOOKUP_DIMENSIONS),
        "created_timestamp",
        "updated_timestamp",
    )


def fact_listing_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the dimensions and the listing fact table, and return each fact row's attributes from six dimensions."""
    dimensions, fact = _dimensions_and_listing_fact(spark, data_dir, output, AS_OF)
    dimension_attributes = (
        (dims.LOCALITY, to_lookup_key("locality_name").alias("locality_name")),
        (dims.BUILDER, to_lookup_key("builder_name").alias("builder_name")),
        (dims.PROPERTY_TYPE, to_lookup_key("property_type").alias("property_type")),
        (dims.CONFIGURATION, to_lookup_key("config_type").alias("config_type")),
        (dims.STATUS, F.col("status_name")),
        (dims.AMENITIES, F.col("amenity_score")),
    )
    result = fact.select("property_id", *(dim.key for dim, _ in dimension_attributes))
    for dim, attribute in dimension_attributes:
        result = skew_safe_join(
            result, dimensions[dim.name].select(dim.key, attribute), [dim.key]
        ).drop(dim.key)
    return result


def fact_nearby_places(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the bridge table between listings and nearby places."""
    return star.load_place_facts(
        _rebuild(spark, output), read_input(spark, data_dir, "silver_nearby_places")
    )


def fact_property_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    anchor: datetime = EXPORT_TIMESTAMP,
) -> DataFrame:
    """Load the historical export into a fact table that references the known locality and builder dimensions."""
    tables = (
        read_input(spark, data_dir, name)
        for name in ("history_listings", "known_localities", "known_builders")
    )
    return save(
        get_or_create_folder_store(spark, output),
        facts.HISTORY_FACT,
        facts.history_facts(*tables, anchor),
    )


def resolve_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each listing's locality, city and builder keys in the previously loaded dimensions."""
    table_names = (
        "silver_properties",
        "known_localities",
        "known_cities",
        "known_builders",
    )
    resolved = facts.resolve_keys(
        *(read_input(spark, data_dir, name) for name in table_names)
    )
    return resolved.select(
        "id",
        "locality_key",
        "city_key",
        "builder_key",
        "locality_found",
        "builder_found",
    )


def shadowed_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known localities and builders that lookups skip due to name collisions, and flag the duplicates."""
    return union_all(
        audits.shadowed_members(
            read_input(spark, data_dir, table), f"{prefix}_key", f"{prefix}_name"
        ).select(F.lit(table).alias("table_name"), "*")
        for table, prefix in (
            ("known_localities", "locality"),
            ("known_builders", "builder"),
        )
    )


def gold_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the constraint violations a fact load against the known dimensions would cause, without running it."""
    silver = Silver.read(spark, data_dir)
    localities, builders = (
        read_input(spark, data_dir, name)
        for name in ("known_localities", "known_builders")
    )
    return audits.audit_listing_facts(silver, localities, builders).unionByName(
        audits.audit_place_facts(silver)
    )


def star_constraint_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the full star schema and count the violations of each key and not-null constraint."""
    with star.loading(spark, get_or_create_folder_store(spark, output).root) as load:
        tables = star.load_star(load, Silver.read(spark, data_dir))
    return constraint_violations(tables, audits.star_constraints())
