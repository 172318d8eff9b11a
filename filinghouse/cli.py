"""The command line: one subcommand per job."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from filinghouse.catalogue import QUERIES
from filinghouse.ingest import archive, loader, staging
from filinghouse.ingest.gate import Gate
from filinghouse.ingest.rollback import undo_delivery
from filinghouse.operators.sets import union_all
from filinghouse.plans import incremental, publishing
from filinghouse.plans.access import register_catalog_tables
from filinghouse.plans.refresh import control_totals, refresh_warehouse
from filinghouse.plans.star import check_referential_integrity, rebuild_star
from filinghouse.prediction.audit_model import score_open_year
from filinghouse.quality.deliveries import check_file_health
from filinghouse.session import get_or_create_session
from filinghouse.sources.dataset import Dataset
from filinghouse.sources.feeds import FEEDS, FINANCIAL, GENERAL, TAX, Feed
from filinghouse.sources.warehouse import Warehouse
from filinghouse.steps import RETRY_DELAY_SECONDS, InputError, retry_once
from filinghouse.streaming import jobs

_PATH_ERROR_CONDITIONS = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")
_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
_ROW_STREAMS = {
    "documents": (jobs.documents, [GENERAL]),
    "entities": (jobs.entities, [GENERAL, TAX]),
    "measures": (jobs.report_measures, [GENERAL, FINANCIAL]),
    "months": (jobs.monthly_filings, [GENERAL]),
    "alerts": (jobs.alerts, [TAX]),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("filinghouse").setLevel(logging.INFO)
    try:
        args.run(args)
    except (InputError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() not in _PATH_ERROR_CONDITIONS
        ):
            raise
        print(f"filinghouse: {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(args: Namespace) -> None:
    """The monthly job: load all feeds, export the snapshots, rebuild the star schema."""
    warehouse = _open_warehouse(args)
    refresh_warehouse(
        warehouse,
        args.landing,
        _build_load_options(args),
        args.source,
        args.retry_delay,
    )
    _show(control_totals(warehouse))


def _preview(args: Namespace) -> None:
    """Check the files that wait to be loaded, and make them available to the trial queries."""
    warehouse = _open_warehouse(args)
    loader.preview_delivery(warehouse, args.landing)
    lines = warehouse.snapshots.feed_lines
    files = union_all(
        check_file_health(warehouse.read_staged(feed), lines, feed) for feed in FEEDS
    )
    _show(files.orderBy(files["finding"] == "sound", "source_file"))


def _load(args: Namespace) -> None:
    """Load new and changed feed files into staging."""
    loader.load_feeds(
        _open_warehouse(args),
        args.landing,
        _select_feeds(args),
        _build_load_options(args),
    )


def _rebuild(args: Namespace) -> None:
    """Drop staging tables and load them again from their files."""
    for feed in _select_feeds(args):
        loader.rebuild_staging(
            _open_warehouse(args), args.landing, feed, _build_load_options(args)
        )


def _drop(args: Namespace) -> None:
    """Drop staging tables with their rows."""
    for feed in _select_feeds(args):
        loader.drop_staging(_open_warehouse(args), feed)


def _import(args: Namespace) -> None:
    """Fill staging from Parquet tables that were loaded elsewhere."""
    warehouse = _open_warehouse(args)
    staging.import_snapshots(
        warehouse, Dataset(warehouse.spark, args.data), _select_feeds(args)
    )


def _snapshot(args: Namespace) -> None:
    """Replace the Parquet snapshots of the staging tables."""
    staging.export_snapshots(_open_warehouse(args), _select_feeds(args))


def _archive(args: Namespace) -> None:
    """Archive the files that wait to be loaded, byte for byte, without loading them."""
    options = loader.LoadOptions(delivery_no=args.delivery)
    loader.Loader(
        _open_warehouse(args), args.landing, _select_feeds(args), options
    ).archive()


def _restore(args: Namespace) -> None:
    """Write archived files to a new landing folder, byte for byte, to replay a load."""
    archived = archive.read_archived_lines(
        _open_warehouse(args), _select_feeds(args), args.file, args.delivery
    )
    archive.restore_files(archived, args.landing)


def _undo(args: Namespace) -> None:
    """Take a delivery back: rebuild staging and the snapshots from the archive without it."""
    warehouse = _open_warehouse(args)
    undo_delivery(
        warehouse, args.delivery, loader.LoadOptions(detect_dialect=args.detect_dialect)
    )
    staging.export_snapshots(warehouse)


def _star(args: Namespace) -> None:
    """Rebuild the star schema and check its keys."""
    warehouse = _open_warehouse(args)
    rebuild_star(warehouse, args.source, args.ordered_ids)
    _show(check_referential_integrity(warehouse))


def _merge(args: Namespace) -> None:
    """Load a delivery and merge it into the current reports, entities and financial fact."""
    incremental.merge_delivery(_open_warehouse(args), args.landing)


def _publish(args: Namespace) -> None:
    """Export the audit counts as CSV and publish them as documents."""
    warehouse = _open_warehouse(args)
    publish = partial(publishing.publish_counts, warehouse, args.source)
    retry_once("publishing the counts", publish, args.retry_delay)
    if args.sink_format:
        publishing.copy_documents(warehouse, args.sink_format, dict(args.sink_option))
    _show(warehouse.documents.read())


def _score(args: Namespace) -> None:
    """Train and store an audit model, and score the unfinished year with it."""
    warehouse = _open_warehouse(args)
    tax, general = (warehouse.read_staged(feed, args.source) for feed in (TAX, GENERAL))
    _show(
        score_open_year(warehouse, tax, general).orderBy("probability", ascending=False)
    )


def _stream(args: Namespace) -> None:
    """Follow arriving CSV files (feeds) or arriving Parquet rows (the other streams)."""
    warehouse = _open_warehouse(args)
    if args.stream == "feeds":
        jobs.build_feed_load_job(warehouse, args.folder).start(
            args.every
        ).awaitTermination()
        return
    define, feeds = _ROW_STREAMS[args.stream]
    job = define(
        warehouse,
        *(jobs.read_feed_stream(warehouse.spark, args.folder, f) for f in feeds),
    )
    job.start(args.every).awaitTermination()
    _show(job.table.read())


def _query(args: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    if args.name not in QUERIES:
        raise InputError(f"there is no query {args.name!r}; see 'filinghouse list'")
    _output_result(QUERIES[args.name](get_or_create_session(), args.data), args)


def _sql(args: Namespace) -> None:
    """Run a Spark SQL statement on the tables of a warehouse."""
    warehouse = _open_warehouse(args)
    register_catalog_tables(warehouse)
    _output_result(warehouse.spark.sql(args.statement), args)


def _list(args: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:30} {query.__doc__.splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="filinghouse")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.lstrip("_")
        about = run.__doc__
        subparser = commands.add_parser(
            name, parents=shared, help=about, description=about
        )
        subparser.set_defaults(run=run)
        return subparser

    warehouse = _build_shared_option(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse.add_argument(
        "--suffix", default="", help="added to the names of its namespaces"
    )
    warehouse.add_argument(
        "--table-format", choices=("parquet", "orc"), default="parquet"
    )
    landing = _build_shared_option(
        "--landing", required=True, help="folder of delivered CSV files"
    )
    data = _build_shared_option(
        "--data", required=True, help="folder of <table>.parquet tables"
    )
    feeds = _build_shared_option(
        "--feed",
        action="append",
        choices=_FEEDS_BY_NAME,
        help="repeatable; default is all",
    )
    named_feeds = _build_shared_option(
        "--feed", action="append", choices=_FEEDS_BY_NAME, required=True
    )
    source = _build_shared_option(
        "--source", choices=("table", "snapshot"), default="table"
    )
    delivery = _build_shared_option(
        "--delivery", type=int, help="its number; default is the latest"
    )
    dialect = _build_shared_option(
        "--detect-dialect", action="store_true", help="infer each file's format"
    )
    loading = ArgumentParser(add_help=False, parents=[delivery, dialect])
    loading.add_argument(
        "--append", action="store_true", help="keep a re-sent file's earlier rows"
    )
    loading.add_argument(
        "--gate", action="store_true", help="hold back damaged or shrunken files"
    )
    loading.add_argument(
        "--max-malformed-percent", type=int, default=Gate.max_malformed_percent
    )
    loading.add_argument("--min-kept-percent", type=int, default=Gate.min_kept_percent)
    loading.add_argument(
        "--strict-names", action="store_true", help="fail on a misnamed file"
    )
    retry = _build_shared_option(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, help="seconds"
    )
    output = _build_shared_option(
        "--output", help="new folder for the result; without it, show a preview"
    )
    output.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )

    command(_refresh, warehouse, landing, loading, source, retry)
    command(_preview, warehouse, landing)
    command(_load, warehouse, landing, feeds, loading)
    command(_rebuild, warehouse, landing, named_feeds, loading)
    command(_drop, warehouse, named_feeds)
    command(_import, warehouse, data, feeds)
    command(_snapshot, warehouse, feeds)
    command(_archive, warehouse, landing, feeds, delivery)
    command(_undo, warehouse, dialect).add_argument(
        "--delivery", type=int, required=True
    )
    restore = command(_restore, warehouse, landing, feeds, delivery)
    restore.add_argument("--file", help="only the files with this base name")
    star = command(_star, warehouse, source)
    star.add_argument(
        "--ordered-ids", action="store_true", help="number entities by registry code"
    )
    command(_merge, warehouse, landing)
    publish = command(_publish, warehouse, source, retry)
    publish.add_argument(
        "--sink-format", help="Spark connector to send the documents to as well"
    )
    publish.add_argument(
        "--sink-option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    command(_score, warehouse, source)
    stream = command(_stream, warehouse)
    stream.add_argument("stream", choices=("feeds", *_ROW_STREAMS))
    stream.add_argument("--folder", required=True, help="has one subfolder per feed")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    command(_query, data, output).add_argument("name")
    command(_sql, warehouse, output).add_argument("statement")
    command(_list)
    return parser


def _build_shared_option(flag: str, **settings) -> ArgumentParser:
    """An option that several commands share."""
    shared = ArgumentParser(add_help=False)
    shared.add_argument(flag, **settings)
    return shared


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(
        get_or_create_session(), args.warehouse, args.suffix, args.table_format
    )


def _select_feeds(args: Namespace) -> list[Feed]:
    return [
        feed
        for name, feed in _FEEDS_BY_NAME.items()
        if not args.feed or name in args.feed
    ]


def _build_load_options(args: Namespace) -> loader.LoadOptions:
    gate = (
        Gate(args.max_malformed_percent, args.min_kept_percent) if args.gate else None
    )
    return loader.LoadOptions(
        args.append,
        args.detect_dialect,
        args.strict_names,
        delivery_no=args.delivery,
        gate=gate,
    )


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        options = publishing.LOSSLESS_CSV_OPTIONS if args.format == "csv" else {}
        result.write.save(args.output, args.format, **options)
    else:
        _show(result)


def _show(rows: DataFrame) -> None:
    rows.show(truncate=60)
