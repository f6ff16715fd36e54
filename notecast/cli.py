"""Run release-note timeline and forecast jobs on Spark."""

import argparse
import datetime
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from notecast import schemas
from notecast.errors import DataFault, NotReady
from notecast.operators.changes import make_row_loss_audit, count_row_changes
from notecast.operators.charts import HELP_LINK
from notecast.plans import crawl as crawling
from notecast.plans import notes as loads
from notecast.plans.bucketing import BucketedNotes, bucket_notes
from notecast.plans.calibration import run_calibrated_forecast
from notecast.plans.forecast import run_forecast, run_timeline_then_forecast
from notecast.plans.rebuild import rebuild_outputs
from notecast.plans.timeline import run_timeline
from notecast.plans.training import model_table, retrain_changed_products
from notecast.queries.index import QUERIES
from notecast.session import build_session, repartition_small_input
from notecast.sources.editions import resolve_table_path
from notecast.sources.exports import FORMAT_OPTIONS, Export
from notecast.sources.page_notes import with_page_url, page_notes_table
from notecast.sources.requests import Manners
from notecast.sources.tables import read_parquet, read_table, stream_table
from notecast.sources.warehouse import Warehouse
from notecast.streaming import cadence, forecasts, handoffs, pages, triggers

# Incremental jobs that need only a stream and a state directory, each with its source table.
REFRESH_JOBS = {
    "pages": (pages.refresh_latest_pages, "page_snapshots"),
    "notes": (pages.refresh_notes, "page_snapshots"),
    "feed": (pages.refresh_note_feed, "page_snapshots"),
    "fetch-windows": (pages.refresh_fetch_windows, "page_snapshots"),
    "cadence": (cadence.refresh_cadence, "release_notes"),
    "next-release": (forecasts.refresh_next_release, "forecast_steps"),
    "handoffs": (handoffs.refresh_handoffs, "run_triggers"),
}

ARGUMENTS = {
    "--sources": dict(required=True, help="Parquet crawl list"),
    "--pages": dict(required=True, help="Parquet table of crawled pages"),
    "--raw": dict(
        required=True, help="Parquet table of pages with their bytes in 'body'"
    ),
    "--snapshots": dict(required=True, help="Parquet table of page snapshots"),
    "--notes": dict(required=True, help="Parquet table of notes"),
    "--catalog": dict(required=True, help="Parquet table of product names and colours"),
    "--saved": dict(required=True, help="folder of saved HTML pages"),
    "--manifest": dict(
        required=True, help="JSON lines naming each saved page's product and url"
    ),
    "--input": dict(
        required=True, help="folder of input tables, each named <table>.parquet"
    ),
    "--warehouse": dict(required=True, help="folder of the stored tables"),
    "--namespace": dict(
        default="notecast", help="catalog namespace of the stored tables"
    ),
    "--max-loss": dict(
        type=float, help="refuse new notes that lack over this share of the old"
    ),
    "--table": dict(required=True, help="folder of the table to update"),
    "--state": dict(
        required=True, help="folder of this job's tables, journal and checkpoint"
    ),
    "--export": dict(required=True, help="folder of the published data"),
    "--output": dict(help="folder to write a plain copy of the result to"),
    "--format": dict(
        default="json", choices=FORMAT_OPTIONS, help="format of what is published"
    ),
    "--today": dict(
        type=datetime.date.fromisoformat, help="day to work as of, as YYYY-MM-DD"
    ),
    "--run-id": dict(
        required=True, help="name of the crawl; reuse it to resume a stopped run"
    ),
    "--coverage": dict(
        type=float, default=0.8, help="share of releases that bounds should hold"
    ),
    "--buckets": dict(
        type=int, help="number of buckets; by default it follows that of the notes"
    ),
    "--product": dict(help="the one product to publish"),
    "--link": dict(default=HELP_LINK, help="where a click on a forecast point leads"),
    "--timeout": dict(
        type=float, default=Manners.timeout, help="seconds allowed per request"
    ),
    "--pause": dict(
        type=float, help="seconds between requests to a host: 1, or 0 with --mirror"
    ),
    "--attempts": dict(
        type=int, default=Manners.attempts, help="most requests for one url"
    ),
    "--backoff": dict(
        type=float, default=Manners.backoff, help="seconds before the first retry"
    ),
    "--resume": dict(
        help="new folder for this crawl's progress; name it again after a stop"
    ),
    "--mirror": dict(help="address of a mirror to fetch from instead of the web"),
    "--tasks": dict(
        type=int, help="how many tasks fetch, each from up to 16 hosts at once"
    ),
    "--strict": dict(
        action="store_true", help="fail on faulty input instead of setting it aside"
    ),
    "--keep-editions": dict(
        action="store_true", help="publish as editions, not at a fixed path"
    ),
    "--keep": dict(
        type=int, default=2, help="how many of the newest editions are still needed"
    ),
    "name": dict(help="name of a stored table, such as notes or models"),
    "edition": dict(type=int, help="number of an edition"),
    "job": dict(choices=REFRESH_JOBS),
    "query": dict(
        choices=QUERIES, metavar="query", help=f"one of: {', '.join(QUERIES)}"
    ),
}
WAREHOUSE_ARGS = ("--warehouse", "--namespace")
LOAD_ARGS = (*WAREHOUSE_ARGS, "--max-loss")
FETCH_ARGS = ("--mirror", "--timeout", "--pause", "--attempts", "--backoff", "--tasks")
PUBLISH_ARGS = ("--export", "--format", "--keep-editions")
OUTPUT_ARGS = ("--output", "--format")

Command = Callable[[SparkSession, argparse.Namespace], dict[str, DataFrame]]
COMMANDS: dict[Command, Sequence[str]] = {}


def command(*arg_names: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name. It returns its outputs keyed by name."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = arg_names
        return handler

    return register


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    max_loss = getattr(args, "max_loss", None)
    audits = (
        {} if max_loss is None else {loads.NOTES_TABLE: make_row_loss_audit(max_loss)}
    )
    return Warehouse(spark, args.namespace, args.warehouse, audits)


def _build_crawl_policy(args: argparse.Namespace) -> Manners:
    default_pause = 0 if args.mirror else Manners.pause
    limits = {
        name: getattr(args, name)
        for name in ("attempts", "backoff", "timeout", "tasks")
    }
    return Manners(default_pause if args.pause is None else args.pause, **limits)


def _build_export(args: argparse.Namespace, *subdirs: str) -> Export:
    return Export("/".join([args.export, *subdirs]), args.format, args.keep_editions)


def _build_chart_exports(args: argparse.Namespace) -> list[Export]:
    return [_build_export(args, chart) for chart in ("timeline", "forecast")]


def _write_optional_output(
    args: argparse.Namespace, name: str, df: DataFrame
) -> dict[str, DataFrame]:
    """Return ``df`` keyed by ``name``, writing it to ``<output>/<name>`` if ``--output`` is set."""
    if args.output is None:
        return {name: df}
    return {name: Export(args.output, args.format).publish(name, df)}


@command("--sources", *WAREHOUSE_ARGS, *FETCH_ARGS, "--resume")
def crawl(spark, args):
    """Fetch every listed page into the table 'pages', and log each request in 'requests'."""
    sources_df = read_parquet(spark, args.sources, schemas.SOURCES)
    warehouse = _build_warehouse(spark, args)
    outputs = crawling.run_crawl(
        sources_df, warehouse, _build_crawl_policy(args), args.mirror, args.resume
    )
    return outputs | {"failed fetches": outputs["pages"].dropna(subset="error")}


@command("--sources", *LOAD_ARGS, *FETCH_ARGS, "--strict")
def load_sources(spark, args):
    """Fetch every listed page and overwrite the notes table with the parsed notes."""
    sources_df = read_parquet(spark, args.sources, schemas.SOURCES)
    warehouse = _build_warehouse(spark, args)
    return crawling.load_sources(
        [sources_df], warehouse, args.strict, _build_crawl_policy(args), args.mirror
    )


@command("--raw", *WAREHOUSE_ARGS)
def decode(spark, args):
    """Decode raw page bytes into the table 'pages'."""
    raw_df = read_parquet(spark, args.raw, schemas.RAW_PAGES)
    return {"pages": crawling.decode_raw_pages(raw_df, _build_warehouse(spark, args))}


@command("--pages", *WAREHOUSE_ARGS, "--strict")
def validate(spark, args):
    """Validate crawled pages and quarantine the invalid ones."""
    pages_df = repartition_small_input(read_parquet(spark, args.pages, schemas.PAGES))
    report_df = crawling.validate_pages(
        pages_df, _build_warehouse(spark, args), args.strict
    )
    return {
        "page_report": report_df,
        "page_quarantine": report_df.filter("status != 'ok'"),
    }


@command("--saved", "--manifest", *LOAD_ARGS)
def load_pages(spark, args):
    """Overwrite the notes table from saved HTML files."""
    return {
        "files": loads.load_saved_pages(
            args.saved, args.manifest, _build_warehouse(spark, args)
        )
    }


@command("--notes", *LOAD_ARGS)
def load_notes(spark, args):
    """Overwrite the notes table with a full load of notes."""
    notes_df = spark.read.parquet(resolve_table_path(spark, args.notes))
    return {"notes": loads.replace_notes(notes_df, _build_warehouse(spark, args))}


@command("--pages", "--catalog", *LOAD_ARGS, *PUBLISH_ARGS, "--strict")
def timeline(spark, args):
    """Overwrite the notes table and the timeline chart data from a crawl."""
    warehouse = _build_warehouse(spark, args)
    export = _build_export(args)
    return run_timeline(args.pages, args.catalog, warehouse, export, args.strict)


@command("--catalog", *WAREHOUSE_ARGS, *PUBLISH_ARGS, "--today", "--link", "--strict")
def forecast(spark, args):
    """Retrain on the notes table and overwrite the forecast chart data."""
    warehouse = _build_warehouse(spark, args)
    export = _build_export(args)
    notes_table = warehouse.finished(loads.NOTES_TABLE, schemas.NOTES)
    return run_forecast(
        notes_table, args.catalog, warehouse, export, args.today, args.link, args.strict
    )


@command(
    "--catalog", *WAREHOUSE_ARGS, *PUBLISH_ARGS, "--today", "--coverage", "--strict"
)
def calibrate(spark, args):
    """Publish next-release forecasts with prediction intervals calibrated by backtesting."""
    warehouse = _build_warehouse(spark, args)
    storage_args = (
        warehouse.finished(loads.NOTES_TABLE, schemas.NOTES),
        args.catalog,
        warehouse,
    )
    return run_calibrated_forecast(
        *storage_args,
        _build_export(args),
        args.today,
        args.coverage,
        strict=args.strict,
    )


@command("--notes", "--catalog", *WAREHOUSE_ARGS, "--buckets")
def bucket(spark, args):
    """Write the notes and catalog as co-bucketed tables."""
    notes_df = read_parquet(spark, args.notes, schemas.NOTES)
    catalog_df = read_parquet(spark, args.catalog, schemas.CATALOG)
    return {
        "notes": bucket_notes(
            notes_df, catalog_df, _build_warehouse(spark, args), args.buckets
        ).scan()
    }


@command(*WAREHOUSE_ARGS, *PUBLISH_ARGS, "--product")
def points(spark, args):
    """Publish timeline points for one or all products from the tables written by 'bucket'."""
    bucketed_notes = BucketedNotes.open(_build_warehouse(spark, args))
    selected_notes = (
        bucketed_notes if args.product is None else bucketed_notes.only(args.product)
    )
    return {
        "points": _build_export(args).publish(
            "points", selected_notes.timeline_points()
        )
    }


@command(
    "--pages",
    "--catalog",
    *LOAD_ARGS,
    *PUBLISH_ARGS,
    "--run-id",
    "--today",
    "--link",
    "--strict",
)
def run(spark, args):
    """Run the timeline, then the forecast, publishing to <export>/timeline and <export>/forecast."""
    return run_timeline_then_forecast(
        args.pages,
        args.catalog,
        _build_warehouse(spark, args),
        *_build_chart_exports(args),
        args.run_id,
        args.today,
        args.link,
        args.strict,
    )


@command("--notes", "--catalog", *LOAD_ARGS, *PUBLISH_ARGS)
def rebuild(spark, args):
    """Rebuild the notes table, models and timeline points from an input table of notes."""
    notes_df = read_parquet(spark, args.notes, schemas.NOTES)
    catalog_df = read_parquet(spark, args.catalog, schemas.CATALOG)
    return rebuild_outputs(
        notes_df, catalog_df, _build_warehouse(spark, args), _build_export(args)
    )


@command("name", *WAREHOUSE_ARGS, "--keep")
def editions(spark, args):
    """List a table's editions and the directories that are no longer needed."""
    table_editions = _build_warehouse(spark, args).editions(args.name)
    for edition in table_editions.history():
        print(edition.number, edition.published_at, edition.path)
    for directory in table_editions.expendable(args.keep):
        print("expendable", directory)
    return {}


@command("name", "edition", *WAREHOUSE_ARGS)
def compare(spark, args):
    """Count the rows added to and removed from a table since a given edition."""
    warehouse = _build_warehouse(spark, args)
    count_row_changes(
        warehouse.read(args.name, args.edition), warehouse.read(args.name)
    ).show()
    return {}


@command("name", "edition", *WAREHOUSE_ARGS)
def restore(spark, args):
    """Restore a table to an earlier edition."""
    return {args.name: _build_warehouse(spark, args).restore(args.name, args.edition)}


@command("--snapshots", "--notes", "--table", *OUTPUT_ARGS)
def merge(spark, args):
    """Replace the notes of newly fetched pages in a table initialized from --notes."""
    table = page_notes_table(spark, args.table)
    if table.version() == 0:
        table.replace(with_page_url(read_parquet(spark, args.notes, schemas.NOTES)))
    snapshots_df = read_parquet(spark, args.snapshots, schemas.SNAPSHOTS)
    return _write_optional_output(
        args, "notes", loads.merge_page_updates(snapshots_df, table)
    )


@command("--notes", "--table", *OUTPUT_ARGS)
def retrain(spark, args):
    """Fit and upsert models that are missing or stale relative to their product's notes."""
    notes_df = read_parquet(spark, args.notes, schemas.NOTES)
    models_df = retrain_changed_products(notes_df, model_table(spark, args.table))
    return _write_optional_output(args, "models", models_df) | {
        "newly fitted": models_df.filter("action != 'kept'")
    }


@command("job", "--input", "--state", *OUTPUT_ARGS)
def refresh(spark, args):
    """Ingest new files into an incremental job's table."""
    job, source_table = REFRESH_JOBS[args.job]
    return _write_optional_output(
        args, args.job, job(stream_table(spark, args.input, source_table), args.state)
    )


@command("--input", "--state", *WAREHOUSE_ARGS, *PUBLISH_ARGS, "--today")
def refresh_forecast(spark, args):
    """Ingest new snapshots, retrain and republish the next-release forecasts."""
    snapshots_df = stream_table(spark, args.input, "page_snapshots")
    warehouse = _build_warehouse(spark, args)
    export = Export(args.export, args.format)
    published_df = forecasts.refresh_forecast(
        snapshots_df, args.state, warehouse, export, args.today
    )
    return {"next_releases": published_df}


def _run_publish_job(spark, args, job: Callable, df: DataFrame) -> dict[str, DataFrame]:
    catalog_df = read_parquet(spark, args.catalog, schemas.CATALOG)
    storage_args = (
        args.state,
        _build_warehouse(spark, args),
        *_build_chart_exports(args),
    )
    return job(
        df,
        catalog_df,
        *storage_args,
        today=args.today,
        link=args.link,
        strict=args.strict,
    )[1]


@command(
    "--input",
    "--catalog",
    "--state",
    *WAREHOUSE_ARGS,
    *PUBLISH_ARGS,
    "--today",
    "--link",
    "--strict",
)
def refresh_charts(spark, args):
    """Ingest new snapshots, retrain and republish the data for both charts."""
    snapshots_df = stream_table(spark, args.input, "page_snapshots")
    return _run_publish_job(spark, args, forecasts.refresh_charts, snapshots_df)


@command(
    "--table",
    "--catalog",
    "--state",
    *WAREHOUSE_ARGS,
    *PUBLISH_ARGS,
    "--today",
    "--link",
    "--strict",
)
def publish(spark, args):
    """Retrain and republish the data for both charts from a table maintained by 'merge'."""
    table = page_notes_table(spark, args.table)
    if table.version() == 0:
        raise NotReady(f"{args.table} holds no merged notes")
    return _run_publish_job(
        spark, args, forecasts.republish_charts, table.read().drop("url")
    )


@command("--input", "--state", *OUTPUT_ARGS)
def replay(spark, args):
    """Log a timeline run for each new trigger message."""
    messages_df = stream_table(spark, args.input, "run_triggers")
    snapshots_df = read_table(spark, args.input, "page_snapshots")
    return _write_optional_output(
        args, "run_log", triggers.refresh_run_log(messages_df, snapshots_df, args.state)
    )


@command("query", "--input", *OUTPUT_ARGS, "--today")
def report(spark, args):
    """Show the first rows of a predefined query, or write the full result to --output."""
    query = QUERIES[args.query]
    accepts_today = "today" in inspect.signature(query).parameters
    query_kwargs = (
        {"today": args.today or datetime.date.today()} if accepts_today else {}
    )
    result_df = query(spark, args.input, **query_kwargs)
    if args.output is not None:
        return _write_optional_output(args, args.query, result_df)
    result_df.show()
    return {}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = argparse.ArgumentParser(prog="notecast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    try:
        outputs = args.command(build_session(), args)
    except (DataFault, NotReady, AnalysisException) as exc:
        print(f"notecast: {exc}", file=sys.stderr)
        return 1
    for name, df in outputs.items():
        print(f"{name}: {df.count()} rows")
    return 0
