"""Command-line interface with one subcommand per job. Exits with status 1 if the job fails."""

import argparse
import inspect
import json
import logging
import os
import uuid
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from marketmart.catalog import discover_queries
from marketmart.functions.dates import today
from marketmart.learning.sentiment import learn_news_sentiment
from marketmart.plans import (
    backlog,
    database_staging,
    elt,
    extract,
    maintenance,
    merging,
    publishing,
    retraction,
    setup,
    snapshot,
    transform,
)
from marketmart.runtime import build_session
from marketmart.schema import IMPORTED_TABLES, INPUT_TABLES, NEWS_LABELS
from marketmart.sources import web
from marketmart.sources.exports import open_tables
from marketmart.sources.jdbc import Database
from marketmart.sources.landing import MAX_BYTES_PER_TRIGGER, read_landed
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming import loading

log = logging.getLogger(__name__)

MAINTENANCE_JOBS = {
    "price-revisions": maintenance.upsert_price_revisions,
    "indicator-revisions": maintenance.upsert_indicator_revisions,
    "compact-staging": maintenance.compact_price_staging,
    "merge-folders": merging.merge_small_folders,
    "vintages": maintenance.record_vintages,
    "breadth": maintenance.refresh_breadth_history,
    "adjusted-close": maintenance.backfill_adjusted_close,
    "adjusted-close-inferring": partial(
        maintenance.backfill_adjusted_close, infer=True
    ),
}

_INPUT_TABLES_BY_NAME = {table.name: table for table in INPUT_TABLES}

_ARGUMENTS = {
    "warehouse": {"help": "the warehouse's root folder"},
    "landing": {"help": "the folder in which responses land"},
    "location": {"help": "a warehouse's root folder, or an export"},
    "table": {"choices": list(_INPUT_TABLES_BY_NAME)},
    "path": {"help": "a Parquet file or folder"},
    "services": {"type": Path, "help": "a JSON file that describes the feed providers"},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "see the list command",
    },
    "job": {"choices": list(MAINTENANCE_JOBS)},
    "batch": {"type": int, "help": "the batch id of a run"},
    "url": {"help": "a JDBC url"},
    "test_from": {
        "type": date.fromisoformat,
        "help": "the first day that is held out for testing",
    },
    "--schema": {
        "help": "the database schema; by default it is named like its tables' layer"
    },
    "--create": {
        "action": "store_true",
        "help": "create the schema and its tables first",
    },
    "--most-bytes": {
        "type": int,
        "default": MAX_BYTES_PER_TRIGGER,
        "help": "the size of a micro-batch",
    },
    "--every": {
        "type": float,
        "metavar": "MINUTES",
        "help": "go on refreshing at this interval",
    },
    "--import-from": {
        "metavar": "LOCATION",
        "help": "an export, a warehouse or a JDBC url",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the reporting day; today by default",
    },
    "--incremental": {
        "action": "store_true",
        "help": "ask only for days that are not stored",
    },
    "--landing-format": {
        "default": "parquet",
        "help": "the landed files' format, such as json",
    },
    "--retry": {"action": "store_true", "help": "ask only for what failed last time"},
    "--strict": {
        "action": "store_true",
        "help": "load nothing if any row is bad or in conflict",
    },
    "--dedupe-news": {
        "action": "store_true",
        "help": "load an article once per url and symbol",
    },
    "--conflicts": {
        "action": "store_true",
        "help": "also list rows that would lose a conflict",
    },
    "--minutes": {
        "type": float,
        "default": 5,
        "help": "the interval; 0 catches up and ends",
    },
    "--output": {
        "help": "a new folder for the result as Parquet; without it, show some rows"
    },
}


def _opened(spark: SparkSession, root: str) -> Warehouse:
    warehouse = Warehouse(spark, root)
    if not warehouse.exists():
        raise FileNotFoundError(f"there is no warehouse at {root}")
    return warehouse


def _make_clock(as_of: date | None) -> Callable[[], date]:
    return (lambda: as_of) if as_of else today


def _setup(spark: SparkSession, warehouse: str, *, import_from: str | None) -> None:
    """Create the warehouse tables and optionally import existing data into the empty ones."""
    wh = setup.create_warehouse(spark, warehouse)
    if import_from and import_from.startswith("jdbc:"):
        log.info("rows: %s", setup.import_database(wh, Database(import_from)))
    elif import_from:
        source = open_tables(spark, import_from)
        source_dfs = {table: source.read(table) for table in IMPORTED_TABLES}
        log.info("rows: %s", setup.import_tables(wh, source_dfs))


def _link(spark: SparkSession, table: str, path: str, warehouse: str) -> None:
    """Register externally managed Parquet files as a warehouse input table."""
    setup.register_external_table(
        _opened(spark, warehouse), _INPUT_TABLES_BY_NAME[table], path
    )


def _fetch(
    spark: SparkSession,
    services: Path,
    landing: str,
    warehouse: str,
    *,
    as_of: date | None,
    incremental: bool,
    retry: bool,
) -> None:
    """Fetch all feeds for the watchlist and write the responses as one landing batch."""
    providers = [
        web.Service(
            api_keys=os.environ[config.pop("api_keys_variable")].split(","), **config
        )
        for config in json.loads(services.read_text())
    ]
    wh = _opened(spark, warehouse)
    run_date = as_of or today()
    responses = extract.fetch_batch(
        wh, providers, landing, run_date, incremental=incremental, retry=retry
    )
    log.info("landed %d responses", responses.count())


def _run(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    *,
    landing_format: str,
    strict: bool,
    dedupe_news: bool,
) -> None:
    """Run the ELT pipeline: stage landed responses and load them into the star schema."""
    options = {
        "landing_format": landing_format,
        "strict": strict,
        "dedupe_news": dedupe_news,
    }
    elt.run_elt(spark, landing, warehouse, **options)


def _transform(
    spark: SparkSession, warehouse: str, *, strict: bool, dedupe_news: bool
) -> None:
    """Load all staged rows into the star schema in a single transaction."""
    wh = _opened(spark, warehouse)
    transform.transform_staging(wh, strict=strict, dedupe_news=dedupe_news)
    merging.compact_if_due(wh)


def _quarantine(spark: SparkSession, warehouse: str, *, conflicts: bool) -> None:
    """Record invalid staged rows as rejects so that a strict load skips them."""
    quarantined = transform.quarantine_staging_rows(
        _opened(spark, warehouse), conflicts=conflicts
    )
    log.info("newly listed: %s", quarantined)


def _backlog(spark: SparkSession, warehouse: str) -> None:
    """Load staged batches sequentially, resuming where any previous run stopped."""
    log.info("finished batches: %s", backlog.load_backlog(_opened(spark, warehouse)))


def _snapshot(
    spark: SparkSession, warehouse: str, *, as_of: date | None, every: float | None
) -> None:
    """Publish the overview page snapshot and print the folder containing its JSON records."""
    wh = _opened(spark, warehouse)
    for refresh in snapshot.refresh_on_timer(
        wh, timedelta(minutes=every or 0), _make_clock(as_of)
    ):
        if refresh.error and not every:
            raise refresh.error
        print(
            *snapshot.get_snapshot_warehouse(wh)
            .current()
            .folders_of(snapshot.SNAPSHOT_RECORDS)
        )
        if not every:
            break


def _stream(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    *,
    as_of: date | None,
    minutes: float,
    most_bytes: int,
) -> None:
    """Stream landed responses into the warehouse and keep the overview page snapshot up to date."""
    wh = setup.create_warehouse(spark, warehouse)
    interval = timedelta(minutes=minutes) or None
    options = {
        "clock": _make_clock(as_of),
        "interval": interval,
        "most_bytes": most_bytes,
    }
    loading.stream_snapshot(wh, landing, **options).awaitTermination()


def _retract(
    spark: SparkSession, batch: int, warehouse: str, *, dedupe_news: bool
) -> None:
    """Roll back a bad batch so that values from other batches can replace it."""
    retraction.retract_batch(_opened(spark, warehouse), batch, dedupe_news=dedupe_news)


def _mirror(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    url: str,
    *,
    schema: str | None,
    create: bool,
) -> None:
    """Stage landed responses in both the warehouse and a relational database."""
    database = Database(url)
    schema = schema or "staging"
    if create:
        database_staging.create_staging_tables(spark, database, schema)
    wh = setup.create_warehouse(spark, warehouse)
    responses = read_landed(spark, landing)
    database_staging.stage_into_database(wh, responses, database, schema)


def _publish(
    spark: SparkSession, warehouse: str, url: str, *, schema: str | None, create: bool
) -> None:
    """Insert missing dimension and fact rows into a relational database's star schema."""
    wh = _opened(spark, warehouse)
    database = Database(url)
    schema = schema or "analytics"
    if create:
        publishing.create_star_tables(spark, database, schema)
    log.info("added rows: %s", publishing.publish_to_database(wh, database, schema))


def _sentiment(spark: SparkSession, warehouse: str, test_from: date) -> None:
    """Train a sentiment model on the linked labels, then score stored news and future loads."""
    wh = _opened(spark, warehouse)
    model_path = f"{wh.root}/models/sentiment-{uuid.uuid4().hex}"
    learn_news_sentiment(wh, wh.read(NEWS_LABELS), model_path, test_from)


def _maintain(spark: SparkSession, job: str, warehouse: str) -> None:
    """Run a maintenance job: upsert revisions, compact staging or refresh a derived table."""
    MAINTENANCE_JOBS[job](_opened(spark, warehouse))


def _unused(spark: SparkSession, warehouse: str) -> None:
    """Print the folders and files that the latest version no longer uses. Nothing is deleted."""
    for path in maintenance.find_unused_paths(_opened(spark, warehouse)):
        print(path)


def _query(
    spark: SparkSession,
    name: str,
    location: str,
    *,
    as_of: date | None,
    output: str | None,
) -> None:
    """Run a named query without modifying the source tables."""
    query = discover_queries()[name]
    query_kwargs = (
        {"as_of": as_of or today()}
        if "as_of" in inspect.signature(query).parameters
        else {}
    )
    result = query(spark, location, **query_kwargs)
    if output:
        result.write.parquet(output)
    else:
        result.show()


_COMMANDS = (
    _setup,
    _link,
    _fetch,
    _run,
    _transform,
    _quarantine,
    _backlog,
    _snapshot,
    _stream,
    _retract,
    _mirror,
    _publish,
    _sentiment,
    _maintain,
    _unused,
    _query,
)


def _build_parser() -> argparse.ArgumentParser:
    """Build a subcommand per handler; keyword-only parameters become options, others arguments."""
    parser = argparse.ArgumentParser(
        prog="marketmart", description="A market-data warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for handler in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for name, parameter in list(inspect.signature(handler).parameters.items())[1:]:
            is_option = parameter.kind is parameter.KEYWORD_ONLY
            arg_name = f"--{name.replace('_', '-')}" if is_option else name
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    if command is None:
        for name, query in discover_queries().items():
            print(f"{name:28}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketmart").setLevel(logging.INFO)
    try:
        command(build_session(), **args)
    except Exception:
        log.exception("the job failed")
        return 1
    return 0
