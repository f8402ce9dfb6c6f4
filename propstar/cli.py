"""Run the property workflows, jobs and streams from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame

from propstar import defaults
from propstar.jobs import bronze, gold, history, market, models, silver, spatial, upkeep
from propstar.operators.quality import row_counts
from propstar.plans import star, warehouse
from propstar.plans.dimensions import Calendar
from propstar.plans.documents import read_documents
from propstar.plans.flatten import DEFAULT_SITE, Site
from propstar.plans.history import EXPORT_ENCODING, run_history
from propstar.plans.listings import Options, run_listings
from propstar.plans.silver import Silver
from propstar.plans.staged import StagedLoader
from propstar.reports.history import history_totals
from propstar.runtime import build_session
from propstar.sources.files import JsonLayout
from propstar.sources.stores import CatalogStore, ConnectorStore, FolderStore
from propstar.sources.tables import INPUT_SCHEMAS, read_input
from propstar.streaming import ingest, monitors

# Each stream, and the input table whose rows it expects.
_STREAMS = {
    "feed-to-bronze": (ingest.BronzeFeed, "listing_feed"),
    "staged-history": (ingest.StagedHistoryFeed, "staged_history"),
    "builder-keys": (ingest.BuilderKeys, "silver_properties"),
    "locality-inventory": (monitors.LocalityInventory, "raw_listings"),
    "scrape-activity": (monitors.ScrapeActivity, "raw_listings"),
    "price-drops": (monitors.PriceDrops, "raw_listings"),
}

_FLAG_HELP = {
    "keep_bathrooms": "keep the scraped bathroom counts",
    "repair_prices": "recover single prices and ranges that share one unit",
    "lenient": "fill gaps instead of dropping listings",
    "ignore_place_case": "apply the type-aware accessibility scores",
    "incremental": "add to the stored star instead of rebuilding it",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """All jobs by name."""
    return {
        name: job
        for module in (bronze, silver, upkeep, gold, history, market, spatial, models)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _jobs(_: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:31} {inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> DataFrame:
    """Run one job over a folder of input tables."""
    job = discover_jobs()[args.job]
    if args.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} takes no --output; use --save to keep its result."
        )
    return job(
        build_session(), args.data, **({"output": args.output} if args.output else {})
    )


def _listings(args: argparse.Namespace) -> DataFrame:
    """Take scraped JSON documents through bronze and silver to the gold star."""
    site = Site(args.origin, dict(args.rewrite_image or DEFAULT_SITE.image_rewrites))
    switches = {switch: getattr(args, switch) for switch in _FLAG_HELP}
    options = Options(site, Calendar(*args.calendar), **switches)
    documents = read_documents(build_session(), args.source, args.layout)
    if documents.isEmpty():
        raise SystemExit(
            f"There are no documents in {args.source}; building on that would empty all tables."
        )
    return row_counts(
        run_listings(documents, args.output, args.as_of, args.run_id, options)
    )


def _history(args: argparse.Namespace) -> DataFrame:
    """Clean one city of the CSV export's new files and add it to the history table."""
    options = {
        name: getattr(args, name)
        for name in ("city", "anchor", "encoding", "utf8_files", "split", "run_id")
    }
    return history_totals(
        run_history(build_session(), args.source, args.output, **options)
    )


def _staged(args: argparse.Namespace) -> DataFrame:
    """Load the staged CSV records that the history table hasn't seen."""
    spark = build_session()
    loader = StagedLoader(spark, args.output)
    loader.load(read_input(spark, args.data, "staged_history"), args.pattern)
    return loader.report()


def _star(args: argparse.Namespace) -> DataFrame:
    """Load the gold star from the silver tables."""
    spark = build_session()
    tables = Silver.read(spark, args.data)
    calendar = Calendar(*args.calendar)
    with star.loading(spark, args.output, args.incremental) as load:
        return row_counts(
            star.load_star(load, tables, args.as_of, args.ignore_place_case, calendar)
        )


def _publish(args: argparse.Namespace) -> DataFrame:
    """Replace the silver tables in a folder, a catalog namespace or a warehouse."""
    spark = build_session()
    options = json.loads(args.options.read_text()) if args.options else {}
    if args.folder:
        target = FolderStore(spark, args.folder, args.format, options)
    elif args.namespace:
        target = CatalogStore(spark, args.namespace, args.format, options)
    else:
        target = ConnectorStore(spark, args.connector, options)
    return row_counts(warehouse.publish(Silver.read(spark, args.data), target))


def _stream(args: argparse.Namespace) -> DataFrame | None:
    """Start or resume a stream over the Parquet files that arrive in a folder."""
    spark, (job_type, table) = build_session(), _STREAMS[args.stream]
    job = job_type(spark, args.output)
    if args.known_builders:
        if job_type is not ingest.BuilderKeys:
            raise SystemExit("Only builder-keys takes --known-builders.")
        job.adopt(spark.read.parquet(args.known_builders))
    arrivals = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "maxFilesPerTrigger", args.files_per_batch
    )
    job.start(arrivals.parquet(args.inbox), args.interval).awaitTermination()
    return job.read()


def _add_date_arguments(command: argparse.ArgumentParser) -> None:
    day = date.fromisoformat
    command.add_argument(
        "--as-of", type=day, required=True, help="the day on which ages are reckoned"
    )
    command.add_argument(
        "--calendar",
        type=day,
        nargs=2,
        default=Calendar(),
        help="first and last day of dim_date",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="propstar", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    paths = {
        "data": "folder of input tables",
        "source": "file, folder or glob to read",
        "inbox": "folder in which Parquet files arrive",
        "output": "folder for the tables that are written",
    }

    def command(
        handler: Callable, *required_paths: str, switches: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        sub.set_defaults(handler=handler)
        for name in required_paths:
            sub.add_argument(f"--{name}", required=True, help=paths[name])
        for name in switches:
            sub.add_argument(
                f"--{name.replace('_', '-')}",
                action="store_true",
                help=_FLAG_HELP[name],
            )
        if required_paths:
            sub.add_argument(
                "--save",
                help="write the whole result to this new Parquet folder instead of showing it",
            )
        return sub

    command(_jobs)

    sub = command(_run, "data")
    sub.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="one of the names that 'jobs' lists",
    )
    sub.add_argument("--output", help=paths["output"])

    sub = command(_listings, "source", "output", switches=list(_FLAG_HELP))
    _add_date_arguments(sub)
    sub.add_argument(
        "--layout",
        choices=get_args(JsonLayout),
        default="any",
        help="declaring it saves a pass",
    )
    sub.add_argument(
        "--run-id", help="repeat a stopped run's id to skip the layers that it finished"
    )
    sub.add_argument(
        "--origin",
        default=DEFAULT_SITE.origin,
        help="what relative links are prefixed with",
    )
    sub.add_argument(
        "--rewrite-image",
        nargs=2,
        action="append",
        metavar=("OLD", "NEW"),
        help="replace in image links",
    )

    sub = command(_history, "source", "output")
    sub.add_argument("--city", default=defaults.HISTORY_CITY, help="the city to keep")
    sub.add_argument(
        "--anchor",
        type=datetime.fromisoformat,
        default=defaults.EXPORT_TIMESTAMP,
        help="time of export",
    )
    sub.add_argument(
        "--encoding", default=EXPORT_ENCODING, help="character set of the export"
    )
    sub.add_argument(
        "--split",
        action="store_true",
        help="share huge files between tasks; needs strict quoting",
    )
    sub.add_argument(
        "--utf8-files",
        default="",
        help="pattern of the files that are UTF-8 instead, like '*.utf8.csv'",
    )
    sub.add_argument(
        "--run-id", help="a name that is recorded with the files that this run loads"
    )

    sub = command(_staged, "data", "output")
    sub.add_argument(
        "--pattern",
        default=".*",
        help="regular expression for the names of the files to load",
    )

    sub = command(
        _star, "data", "output", switches=["incremental", "ignore_place_case"]
    )
    _add_date_arguments(sub)

    sub = command(_publish, "data")
    target = sub.add_mutually_exclusive_group(required=True)
    target.add_argument("--folder", help="publish as folders under this path")
    target.add_argument(
        "--namespace",
        help="publish as tables in this namespace of a persistent catalog",
    )
    target.add_argument(
        "--connector", help="publish through this data source, such as jdbc"
    )
    sub.add_argument(
        "--format", default="parquet", help="format of folders and catalog tables"
    )
    sub.add_argument(
        "--options",
        type=Path,
        help="JSON file with the target's options, such as address and login",
    )

    sub = command(_stream, "inbox", "output")
    sub.add_argument("stream", choices=_STREAMS)
    sub.add_argument(
        "--interval",
        help="keep running with a batch this often, like '5 minutes'; else stop when done",
    )
    sub.add_argument(
        "--files-per-batch",
        type=int,
        default=10_000,
        help="the most files that one batch takes",
    )
    sub.add_argument(
        "--known-builders",
        help="Parquet table that the dimension of builder-keys starts from",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and show or save its result."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("propstar").setLevel(logging.INFO)
    result = args.handler(args)
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(truncate=40)
