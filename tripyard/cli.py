"""Command-line interface: ``python -m tripyard --help``. Results are printed as JSON Lines."""

import argparse
import json
import posixpath
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from tripyard import schemas
from tripyard.operators import boxes, reports
from tripyard.plans import refresh, repairs
from tripyard.plans.compaction import compact_trips
from tripyard.plans.diagnosis import diagnose_requests
from tripyard.plans.ingestion import Ingestion, build_load_report, create_requests
from tripyard.plans.warehouse import LAYERS, MARTS, UnknownLoadError, Warehouse
from tripyard.session import build_session
from tripyard.sources.landing import LandingFolder
from tripyard.sources.tables import read_stream
from tripyard.streaming.files import watch_landing_folder, watch_requests

Result = DataFrame | Iterable[Row]

_USER_ERRORS = (
    UnknownLoadError,
    refresh.BehindWatermarkError,
    FileNotFoundError,
    AnalysisException,
)


class CommandError(Exception):
    """Raised with a user-facing message when a command fails."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    warehouse = Warehouse(spark or build_session(), args.warehouse)
    try:
        if args.needs_warehouse and warehouse.store.version() == 0:
            raise CommandError(f"no warehouse at {warehouse.store.path}")
        _output_result(args.run(warehouse, args), args.output)
    except (CommandError, *_USER_ERRORS) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _output_result(result: Result, output_path: str | None) -> None:
    if isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
        return
    for row in result.toLocalIterator() if isinstance(result, DataFrame) else result:
        print(json.dumps(row.asDict(recursive=True), default=_json_default), flush=True)


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Load files and report each outcome. Loads left open by an earlier run are finished too."""
    requests = create_requests(
        warehouse.spark, [_normalise_path(path) for path in args.files]
    )
    if args.requests:
        parquet_requests = warehouse.spark.read.schema(schemas.LOAD_REQUESTS).parquet(
            args.requests
        )
        requests = requests.unionByName(parquet_requests)
    Ingestion(warehouse, args.landing, strict=not args.lenient).run(requests)
    load_report = build_load_report(warehouse).join(
        requests, "ingestion_id", "left_semi"
    )
    _output_result(load_report, args.output)
    if failed_count := load_report.where("status = 'failed'").count():
        raise CommandError(f"failed loads: {failed_count}")
    return ()


def _watch(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Load every file that arrives in the landing folder, or only those that requests name."""
    strict = not args.lenient
    if args.requests:
        stream = read_stream(warehouse.spark, args.requests, schemas.LOAD_REQUESTS)
        query = watch_requests(
            stream, args.landing, args.warehouse, args.every, strict=strict
        )
    else:
        job = Ingestion(warehouse, args.landing, strict)
        query = watch_landing_folder(job, args.every, args.ignore_uploads)
    query.awaitTermination()
    return ()


def _retry(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Run all failed loads again, and report how each ended this time."""
    failed_loads = build_load_report(warehouse).where("status = 'failed'")
    Ingestion(warehouse, args.landing, strict=not args.lenient).retry_failed()
    return build_load_report(warehouse).join(failed_loads, "ingestion_id", "left_semi")


def _diagnose(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Name the record, column and value that keep each file from loading, without loading any."""
    requests = create_requests(
        warehouse.spark, [_normalise_path(path) for path in args.files]
    )
    return diagnose_requests(
        requests, LandingFolder(warehouse.spark, args.landing)
    ).drop("ingestion_id")


def _validate(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Check all files of the landing folder without loading any."""
    return LandingFolder(warehouse.spark, args.landing).validate()


def _status(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Show the ledger entry of a load."""
    return [warehouse.load_status(args.ingestion_id)]


def _follow(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Print the status events of a load as they come, until it ends."""
    return warehouse.follow(args.ingestion_id)


def _box_average(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Report the weekly average of the trips that start in a bounding box."""
    box = boxes.Box(args.min_lon, args.min_lat, args.max_lon, args.max_lat)
    return boxes.box_average(warehouse.table("staged"), box)


def _region_average(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Report the weekly average of a region's trips."""
    return reports.region_average(warehouse.table("weekly_trips"), args.region)


def _latest_datasource(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Report the datasource of the newest trip in the busiest regions."""
    return reports.get_latest_datasource(warehouse.table("staged"), args.regions)


def _regions(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """List the regions in which a datasource has appeared."""
    return reports.get_datasource_regions(warehouse.table("staged"), args.datasource)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Run Spark SQL over the layers of the warehouse."""
    return warehouse.sql(args.text)


def _import_trips(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Append a Parquet export of raw trips and refresh all layers."""
    trips = warehouse.spark.read.schema(schemas.RAW_TRIPS).parquet(args.path)
    refresh.append_trips(warehouse, trips)
    refresh.refresh(warehouse)
    return ()


def _correct(warehouse: Warehouse, args: argparse.Namespace) -> Result:
    """Merge a Parquet feed of corrected trips into the staged table and the marts."""
    updates = warehouse.spark.read.schema(schemas.TRIP_UPDATES).parquet(args.path)
    repairs.merge_corrections(warehouse, updates)
    return ()


def _roll_back(warehouse: Warehouse, _: argparse.Namespace) -> Result:
    """Remove the trips of all loads that the ledger lists as failed."""
    repairs.remove_failed_loads(warehouse)
    return ()


def _compact(warehouse: Warehouse, _: argparse.Namespace) -> Result:
    """Merge partials and small batches, then list the folders that are no longer needed."""
    for mart in MARTS:
        refresh.compact_partials(warehouse, mart, before=datetime.now(timezone.utc))
    compact_trips(warehouse)
    return (Row(unused_folder=folder) for folder in warehouse.store.unused_folders())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripyard", description="Load and query trips on Spark."
    )
    parser.add_argument(
        "--warehouse", default="warehouse", help="folder of the warehouse"
    )
    parser.add_argument(
        "--output", help="write a tabular result to this new Parquet folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    can_start_empty = (_ingest, _watch, _validate, _diagnose, _import_trips)

    def add_command(
        name: str, handler: Callable[..., Result]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(
            run=handler, needs_warehouse=handler not in can_start_empty
        )
        return subparser

    ingest = add_command("ingest", _ingest)
    watch = add_command("watch", _watch)
    retry = add_command("retry", _retry)
    diagnose = add_command("diagnose", _diagnose)
    for command_parser in (
        ingest,
        watch,
        retry,
        diagnose,
        add_command("validate", _validate),
    ):
        command_parser.add_argument(
            "--landing", required=True, help="folder that holds the CSV files"
        )
    for command_parser in (ingest, watch, retry):
        command_parser.add_argument(
            "--lenient",
            action="store_true",
            help="reject unstorable records instead of failing",
        )
    for command_parser in (ingest, diagnose):
        command_parser.add_argument(
            "files", nargs="*", help="absolute, or relative to the landing folder"
        )
    for command_parser in (ingest, watch):
        command_parser.add_argument(
            "--requests", help="Parquet with ingestion_id, file_path, requested_at"
        )
    watch.add_argument(
        "--ignore-uploads",
        action="store_true",
        help="pass over names that start with . or _",
    )
    watch.add_argument(
        "--every", help='such as "1 minute"; without it, stop when caught up'
    )

    add_command("status", _status).add_argument("ingestion_id")
    add_command("follow", _follow).add_argument("ingestion_id")
    box_average = add_command("box-average", _box_average)
    for bound in boxes.Box._fields:
        box_average.add_argument(bound, type=float)
    add_command("region-average", _region_average).add_argument("region")
    add_command("latest-datasource", _latest_datasource).add_argument(
        "--regions", type=int, default=2
    )
    add_command("regions", _regions).add_argument("datasource")
    add_command("sql", _sql).add_argument("text", help=f"may read {', '.join(LAYERS)}")
    add_command("import-trips", _import_trips).add_argument("path")
    add_command("correct", _correct).add_argument("path")
    add_command("roll-back", _roll_back)
    add_command("compact", _compact)
    return parser


def _normalise_path(path: str) -> str:
    return path if "://" in path else posixpath.normpath(path)


def _json_default(value: object) -> str:
    return (
        value.astimezone(timezone.utc).isoformat()
        if isinstance(value, datetime)
        else str(value)
    )
