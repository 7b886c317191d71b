"""The command line: ``python -m pinpost <command>``, or the same through ``spark-submit``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pinpost import schemas
from pinpost.functions.csv_text import COMMAS, DECIMAL_MARKS, ENCODINGS, Dialect
from pinpost.functions.geo import UNITED_KINGDOM, Box
from pinpost.functions.outcomes import REQUEST_QUOTA
from pinpost.operators.chunking import CHUNK_COUNT
from pinpost.operators.cleaning import numeric_columns
from pinpost.operators.drift import measure_drift
from pinpost.operators.nearest import RADIUS_M
from pinpost.operators.reports import run_sql
from pinpost.plans import exploration, lookups, maintenance, reporting, retries
from pinpost.plans.enrichment import WAVE_COUNT, Chunking, JobFolder, enrich_files
from pinpost.queries.catalog import all_queries
from pinpost.sources.csv_files import read_csv, write_csv
from pinpost.sources.database import ConstrainedResults
from pinpost.sources.lines import CSV_FILES
from pinpost.sources.location import Location
from pinpost.sources.results import ResultsStore, ResultsTable
from pinpost.sources.service import PostcodeService, RequestPolicy
from pinpost.sources.table import Table
from pinpost.streaming.coordinates import FileIntake, StreamingEnrichment
from pinpost.streaming.errors import ErrorCounts
from pinpost.streaming.monitors import HealthMonitor, OutageMonitor, RecoveryMonitor
from pinpost.streaming.pieces import stream_files, stream_lines, stream_table
from pinpost.streaming.result_files import ResultFileLoader
from pinpost.streaming.results import BestResults, TopPostcodes

PASSWORD_VARIABLE = "PINPOST_DATABASE_PASSWORD"

Arguments = argparse.Namespace

# What ``follow`` can run: each streaming job, and how its input is read.
STREAMING_JOBS = {
    "deliveries": (FileIntake, partial(stream_lines, pattern=CSV_FILES)),
    "top-postcodes": (TopPostcodes, partial(stream_table, schema=schemas.STORED)),
    "best-results": (BestResults, partial(stream_table, schema=schemas.NEW_RESULTS)),
    "error-counts": (ErrorCounts, stream_lines),
    "health": (HealthMonitor, partial(stream_table, schema=schemas.SINGLE_REPLIES)),
    "outages": (OutageMonitor, partial(stream_table, schema=schemas.SINGLE_REPLIES)),
    "alerts": (RecoveryMonitor, partial(stream_table, schema=schemas.SINGLE_REPLIES)),
}


def run(spark: SparkSession, args: Arguments) -> None:
    """Enrich CSV files of coordinates and write the reports. After a stop, run it again."""
    lookup = _build_lookup(spark, args)
    job = _build_job_folder(spark, args)
    reports = reporting.enrich_and_report(
        args.input,
        lookup,
        job,
        Box(*args.box),
        _build_chunking(args),
        _build_dialect(args),
    )
    reports.top_postcodes.show(truncate=False)


def enrich(spark: SparkSession, args: Arguments) -> None:
    """Like run, but without the reports."""
    lookup = _build_lookup(spark, args)
    job = _build_job_folder(spark, args)
    enrich_files(
        args.input,
        lookup,
        job,
        Box(*args.box),
        _build_chunking(args),
        _build_dialect(args),
    )


def watch(spark: SparkSession, args: Arguments) -> None:
    """Enrich the CSV files that have arrived in a folder since the last time."""
    enrichment = StreamingEnrichment(
        _build_lookup(spark, args), _build_job_folder(spark, args), Box(*args.box)
    )
    dialect = _build_dialect(args)
    lines = stream_lines(spark, args.input, CSV_FILES, **dialect.text_options)
    enrichment.start_from_files(lines, args.every, dialect).awaitTermination()


def follow(spark: SparkSession, args: Arguments) -> None:
    """Bring a running report or a monitor up to date with the files that have arrived."""
    job, read = STREAMING_JOBS[args.stream]
    if job is FileIntake:
        dialect = _build_dialect(args)
        job = partial(job, dialect=dialect)
        read = partial(read, **dialect.text_options)
    job(spark, args.output).start(
        read(spark, args.input), args.every
    ).awaitTermination()


def receive(spark: SparkSession, args: Arguments) -> None:
    """Validate and load the CSV files of results that have arrived since the last time."""
    schema = schemas.ENRICHED | dict(args.type) if args.type else schemas.NEW_RESULTS
    loader = ResultFileLoader(
        spark,
        args.output,
        _build_results_store(spark, args),
        _build_dialect(args),
        schema,
    )
    loader.start(stream_files(spark, args.input), args.every).awaitTermination()


def retry(spark: SparkSession, args: Arguments) -> None:
    """Ask again about the logged failures that no stored result has made good."""
    job = JobFolder(spark, args.output, _get_existing_store(spark, args))
    retries.retry_failures(args.errors, _build_lookup(spark, args), job).groupBy(
        "outcome"
    ).count().show()


def report(spark: SparkSession, args: Arguments) -> None:
    """Write the consolidated rows, the quality report and the ten most common postcodes."""
    results = reporting.reportable(_get_existing_store(spark, args))
    if args.chunks:
        reports = reporting.report_on_chunks(spark, args.chunks, results, args.output)
    else:
        reports = reporting.report_on_results(results, args.output)
    reports.quality.show(truncate=False)


def profile(spark: SparkSession, args: Arguments) -> None:
    """Profile the numeric columns of a raw table before any cleaning."""
    rows = _read(spark, args.input, dict(args.type), _build_dialect(args))
    exploration.profile_table(rows, args.output, numeric_columns(rows)).show(
        truncate=False
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Append new results to the results table, and set aside those that break its constraints."""
    quarantine = Table(spark, args.rejected, maintenance.REJECTED)
    rows = _read(
        spark, args.input, schemas.NEW_RESULTS | dict(args.type), _build_dialect(args)
    )
    job = (
        maintenance.load_into_database
        if args.database_url
        else maintenance.load_results
    )
    job(rows, _build_results_store(spark, args), quarantine, args.name)


def drift(spark: SparkSession, args: Arguments) -> None:
    """Before a load, measure how far new results depart from the stored ones."""
    rows = _read(
        spark, args.input, schemas.NEW_RESULTS | dict(args.type), _build_dialect(args)
    )
    _write_or_show(
        measure_drift(_get_existing_store(spark, args).read(), rows), args.output
    )


def upsert(spark: SparkSession, args: Arguments) -> None:
    """Merge new results into the results table, leaving the best row of each point."""
    rows = _read(
        spark, args.input, schemas.NEW_RESULTS | dict(args.type), _build_dialect(args)
    )
    maintenance.upsert_results(rows, _build_results_store(spark, args))


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Give a postcode to stored rows that have none, or one that has left the directory."""
    table = _get_existing_store(spark, args)
    gazetteer = _read(spark, args.gazetteer, schemas.GAZETTEER)
    maintenance.backfill_results(table, gazetteer, args.radius, Box(*args.box))


def standardise(spark: SparkSession, args: Arguments) -> None:
    """Bring hand-edited postcodes, districts and regions of the results table to one format."""
    maintenance.standardise_results(_get_existing_store(spark, args))


def restore(spark: SparkSession, args: Arguments) -> None:
    """Append the results that reached the chunk files but not the results table."""
    skipped = Table(spark, args.skipped, schemas.LINES)
    maintenance.restore_results(args.chunks, _build_results_store(spark, args), skipped)


def repair(spark: SparkSession, args: Arguments) -> None:
    """Leave a database's results table with the best row of each stored or lost point."""
    if not args.database_url:
        raise ValueError(
            "repair needs --database-url; for Parquet, use restore and upsert"
        )
    skipped = Table(spark, args.skipped, schemas.LINES)
    maintenance.repair_results(args.chunks, _build_results_store(spark, args), skipped)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a read-only SQL query, in which the results table is called postcodes."""
    if args.in_database and not args.database_url:
        raise ValueError("--in-database needs --database-url")
    store = _get_existing_store(spark, args)
    answer = (
        store.query(args.text) if args.in_database else run_sql(store.read(), args.text)
    )
    _write_or_show(answer, args.output)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made job or report over a folder of Parquet tables."""
    _write_or_show(all_queries()[args.name](spark, args.data), args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pinpost").setLevel(logging.INFO)
    try:
        args.command(_get_spark_session(), args)
    except (FileNotFoundError, FileExistsError, ValueError) as problem:
        parser.exit(1, f"{parser.prog}: error: {problem}\n")


def _get_spark_session() -> SparkSession:
    if session := SparkSession.getActiveSession():
        return session
    builder = SparkSession.builder.appName("pinpost")
    # Under spark-submit the cluster's settings hold; started alone, this is one small machine.
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        builder = builder.config("spark.ui.enabled", "false")
        builder = builder.config("spark.sql.shuffle.partitions", os.cpu_count() or 8)
    return builder.getOrCreate()


def _read(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema | None = None,
    dialect: Dialect = COMMAS,
) -> DataFrame:
    """A table from Parquet if the path ends in ``.parquet``, and from headed CSV otherwise."""
    if not path.rstrip("/").endswith(".parquet"):
        return read_csv(spark, path, schema, dialect)
    rows = spark.read.parquet(str(Location(spark, path).must_exist()))
    return rows.select(*schema) if schema else rows


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        write_csv(result, output)
    else:
        result.show(truncate=False)


def _build_lookup(spark: SparkSession, args: Arguments) -> lookups.Lookup:
    if args.gazetteer:
        gazetteer = _read(spark, args.gazetteer, schemas.GAZETTEER)
        waves = getattr(args, "waves", 1)
        return lookups.gazetteer_lookup(gazetteer, args.radius, Box(*args.box), waves)
    if args.replies:
        replies = spark.read.parquet(str(Location(spark, args.replies).must_exist()))
        return (lookups.recorded_bulk_lookup if args.bulk else lookups.recorded_lookup)(
            replies
        )
    policy = RequestPolicy(requests_per_second=args.rate)
    service = PostcodeService(spark, args.service_url, f"{args.output}/replies", policy)
    return (
        lookups.bulk_service_lookup(service)
        if args.bulk
        else lookups.service_lookup(service)
    )


def _build_results_store(spark: SparkSession, args: Arguments) -> ResultsStore | None:
    if args.database_url:
        login = {
            "user": args.database_user,
            "password": os.environ.get(PASSWORD_VARIABLE),
        }
        options = {name: value for name, value in login.items() if value}
        return ConstrainedResults(
            spark, args.database_url, args.database_table, options=options
        )
    return ResultsTable(spark, args.results_table) if args.results_table else None


def _get_existing_store(spark: SparkSession, args: Arguments) -> ResultsStore:
    if args.results_table:
        Location(spark, args.results_table).must_exist()
    return _build_results_store(spark, args)


def _build_job_folder(spark: SparkSession, args: Arguments) -> JobFolder:
    return JobFolder(spark, args.output, _build_results_store(spark, args))


def _build_chunking(args: Arguments) -> Chunking:
    return Chunking(args.chunks, args.min_chunk_size, args.waves)


def _build_dialect(args: Arguments) -> Dialect:
    return Dialect(
        args.separator,
        args.encoding,
        args.decimal_mark,
        tuple(args.missing),
        args.lat_column,
        args.lon_column,
        time_format=args.time_format,
        headers=tuple(args.column),
    )


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_input_args(
    parser: argparse.ArgumentParser, what: str, typed: bool = True
) -> None:
    parser.add_argument("--input", required=True, help=what)
    parser.add_argument(
        "--separator", default=COMMAS.separator, help="between the input's fields"
    )
    parser.add_argument("--encoding", default=COMMAS.encoding, choices=ENCODINGS)
    parser.add_argument(
        "--decimal-mark", default=COMMAS.decimal_mark, choices=DECIMAL_MARKS
    )
    parser.add_argument(
        "--missing", nargs="*", default=COMMAS.missing, help="words for no value"
    )
    parser.add_argument(
        "--time-format", help='such as "dd/MM/yyyy HH:mm:ss" (default: ISO 8601)'
    )
    parser.add_argument("--lat-column", default=COMMAS.lat_column)
    parser.add_argument("--lon-column", default=COMMAS.lon_column)
    pairs = {"nargs": "+", "type": _assignment, "default": []}
    parser.add_argument(
        "--column", metavar="NAME=HEADER", help="the files' own names", **pairs
    )
    if typed:
        parser.add_argument(
            "--type", metavar="NAME=TYPE", help="declared Spark SQL types", **pairs
        )


def _add_area_args(parser: argparse.ArgumentParser) -> None:
    box = UNITED_KINGDOM
    parser.add_argument(
        "--box",
        type=float,
        nargs=4,
        default=[box.lat_min, box.lat_max, box.lon_min, box.lon_max],
        metavar=("SOUTH", "NORTH", "WEST", "EAST"),
        help="only points in this box are looked up (default: the United Kingdom)",
    )
    parser.add_argument(
        "--radius", type=float, default=RADIUS_M, help="in metres (default: 100)"
    )


def _add_store_args(parser: argparse.ArgumentParser, required: bool) -> None:
    store = parser.add_mutually_exclusive_group(required=required)
    store.add_argument("--results-table", help="the folder of a Parquet results table")
    store.add_argument(
        "--database-url", help=f"a JDBC URL; see also ${PASSWORD_VARIABLE}"
    )
    parser.add_argument("--database-table", default="postcodes")
    parser.add_argument("--database-user")


def _add_enrichment_args(parser: argparse.ArgumentParser) -> None:
    _add_input_args(parser, "a CSV file, or a folder of them", typed=False)
    _add_lookup_args(parser)
    _add_store_args(parser, required=False)


def _add_lookup_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="the job's folder")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--gazetteer", help="a postcode directory, as CSV or *.parquet")
    source.add_argument("--service-url", help="the base URL of the postcode service")
    source.add_argument("--replies", help="the service's recorded replies, as Parquet")
    parser.add_argument(
        "--bulk", action="store_true", help="ask about 100 points at a time"
    )
    parser.add_argument(
        "--rate",
        type=float,
        default=REQUEST_QUOTA,
        help="requests a second (default: 15)",
    )
    _add_area_args(parser)


def _format_query_list() -> str:
    purposes = {
        name: inspect.getdoc(function) for name, function in all_queries().items()
    }
    return "\n".join(
        f"{name}\n    {purpose}" for name, purpose in sorted(purposes.items())
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pinpost", description="Give coordinates their postcodes."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, **details) -> argparse.ArgumentParser:
        purpose = inspect.getdoc(command)
        own = commands.add_parser(
            command.__name__, help=purpose, description=purpose, **details
        )
        own.set_defaults(command=command)
        return own

    for own in (add(run), add(enrich)):
        _add_enrichment_args(own)
        own.add_argument(
            "--chunks", type=int, default=CHUNK_COUNT, help="how many to aim for"
        )
        own.add_argument("--min-chunk-size", type=int, default=1)
        own.add_argument(
            "--waves", type=int, default=WAVE_COUNT, help="how often to commit"
        )

    watching = add(watch)
    following = add(follow)
    receiving = add(receive)
    _add_enrichment_args(watching)
    following.add_argument("stream", choices=STREAMING_JOBS)
    _add_store_args(receiving, required=False)
    for own in (following, receiving):
        _add_input_args(own, "the folder in which files arrive", typed=own is receiving)
        own.add_argument("--output", required=True, help="the job's folder")
    for own in (watching, following, receiving):
        own.add_argument("--every", help='keep going at an interval such as "1 minute"')

    own = add(retry)
    own.add_argument("--errors", required=True, help="the folder of the error logs")
    _add_lookup_args(own)
    _add_store_args(own, required=True)

    own = add(report)
    _add_store_args(own, required=True)
    own.add_argument("--chunks", help="take the rows from this folder of chunk files")
    own.add_argument("--output", required=True)

    own = add(profile)
    _add_input_args(own, "headed CSV or *.parquet")
    own.add_argument("--output", required=True)

    loading = add(load)
    loading.add_argument(
        "--rejected", required=True, help="the table for rejected rows"
    )
    loading.add_argument("--name", help="a load that has a name happens only once")
    comparing, merging = add(drift), add(upsert)
    for own in (loading, comparing, merging):
        _add_input_args(own, "headed CSV or *.parquet")
        _add_store_args(own, required=True)

    filling = add(backfill)
    restoring = add(restore)
    repairing = add(repair)
    filling.add_argument("--gazetteer", required=True, help="headed CSV or *.parquet")
    _add_area_args(filling)
    for own in (restoring, repairing):
        own.add_argument("--chunks", required=True, help="the folder of chunk files")
        own.add_argument(
            "--skipped", required=True, help="the table for unreadable lines"
        )
    for own in (filling, restoring, repairing, add(standardise)):
        _add_store_args(own, required=True)

    asking = add(sql)
    asking.add_argument("text")
    asking.add_argument(
        "--in-database", action="store_true", help="let the database run the query"
    )
    _add_store_args(asking, required=True)

    listing = add(
        query,
        epilog=_format_query_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    listing.add_argument("name", choices=sorted(all_queries()), metavar="name")
    listing.add_argument("--data", required=True, help="the folder of the tables")
    for own in (comparing, asking, listing):
        own.add_argument(
            "--output", help="write all rows here as CSV, instead of showing a few"
        )
    return parser
