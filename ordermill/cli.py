"""Run a job of an installation, or a ready-made query over a folder of tables.

A job ends with status 1 if a check or an output fails, so that any scheduler can retry or alert.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
import uuid
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import datetime, timedelta, timezone
from itertools import batched

from pyspark.sql import DataFrame

from ordermill import queries
from ordermill.installation import Installation
from ordermill.model.tables import BATCH_PROGRESS
from ordermill.operators.batch_health import compute_hourly_latency
from ordermill.operators.expectations import ChecksFailed
from ordermill.operators.lag import compute_throughput
from ordermill.operators.lake_audit import audit_data_files
from ordermill.operators.live import compute_minute_totals
from ordermill.plans import dashboard, drills, export, monitoring, publishing, recovery
from ordermill.plans.catch_up import CatchUpJob
from ordermill.plans.hourly import HourlyJob
from ordermill.plans.lag_monitor import LagMonitor
from ordermill.plans.traffic import Traffic, count_sends_by_variant
from ordermill.session import build_session
from ordermill.sources import listings
from ordermill.sources.filesystem import Folder
from ordermill.sources.folders import FolderStore
from ordermill.sources.lake import read_lake, read_latest_partition
from ordermill.sources.workspace import scratch_room
from ordermill.streaming.progress import HealthRecorder
from ordermill.streaming.runtime import OutputsFailed

logger = logging.getLogger(__name__)

# Printed rows are aligned, under their column names, in pages of this many.
PAGE_ROWS = 100

Arguments = argparse.Namespace


def _output_table(args: Arguments, title: str, rows: DataFrame) -> None:
    """Print a table, all of it unless ``--rows`` says otherwise, or save it in a subfolder of ``--output``."""
    if args.output:
        rows.write.parquet(
            args.output
            if args.command == "query"
            else f"{args.output}/{'_'.join(title.lower().split())}"
        )
        return
    print(f"\n{title}")
    texts = (rows.limit(args.rows) if args.rows else rows).selectExpr(
        *(f"string(`{name}`)" for name in rows.columns)
    )
    page = ()
    for page in batched(texts.toLocalIterator(), PAGE_ROWS):
        lines = [
            rows.columns,
            *(["NULL" if cell is None else cell for cell in row] for row in page),
        ]
        widths = [max(map(len, column)) for column in zip(*lines)]
        print(
            *("  ".join(map(str.ljust, line, widths)).rstrip() for line in lines),
            sep="\n",
        )
    if not page:
        print("No data yet.")


def publish(site: Installation, args: Arguments) -> None:
    """Publish the orders in CSV files to the order log."""
    lines = listings.read_csv_lines(site.spark, args.csv)
    publishing.publish_csv(
        lines,
        site.log("orders"),
        site.folders("refused"),
        args.as_of,
        site.gate().schemas[0],
    )


def republish(site: Installation, _: Arguments) -> None:
    """Publish all of bronze to the order log again."""
    bronze = read_lake(site.spark, site.places().bronze)
    publishing.republish_bronze(
        bronze, site.log("orders"), site.folders("refused"), site.gate().schemas[0]
    )


def send_drill(site: Installation, args: Arguments) -> None:
    """Publish the orders in CSV files as test traffic: some spoiled, each followed by a shipment."""
    delays = (timedelta(seconds=seconds) for seconds in args.delays)
    schemas = site.gate().schemas[0], site.shipment_schema()
    traffic = Traffic(
        args.as_of, args.rate, args.passes, args.fault_rate, *delays, *schemas
    )
    lines = listings.read_csv_lines(site.spark, args.csv)
    logs = (site.log("orders"), site.log("shipments"))
    _output_table(
        args,
        "Sent",
        count_sends_by_variant(
            traffic.send(lines, *logs, site.folders("refused"), uuid.uuid4().hex)
        ),
    )


def stream(site: Installation, args: Arguments) -> None:
    """Keep bronze, dead letters, the live table and fulfillment facts current from the logs."""
    job = site.job()
    health = HealthRecorder(site.folders("monitoring").table(BATCH_PROGRESS), site.site)
    if args.once:
        job.drain(health)
        return
    stop = threading.Event()
    for request in (signal.SIGINT, signal.SIGTERM):
        signal.signal(request, lambda *_: stop.set())
    job.run(stop, health)


def hourly(site: Installation, args: Arguments) -> None:
    """Validate the newest day of bronze, then rebuild, test and publish the marts."""
    places = site.places()
    stores = (site.store("serving"), site.folders("reports"))
    job = HourlyJob(
        site.spark, places.bronze, places.facts, *stores, site.compacted_bronze()
    )
    verdict = job.run(args.as_of)
    _output_table(args, "Marts", verdict.report)
    verdict.raise_if_failed()


def negative_control(site: Installation, args: Arguments) -> None:
    """Prove that validation notices two spoiled events in a copy of the newest day."""
    newest = read_latest_partition(site.spark, site.places().bronze)
    _output_table(
        args,
        "Rules that noticed",
        drills.run_negative_control(newest, site.folders("reports")),
    )


def export_marts(site: Installation, args: Arguments) -> None:
    """Export the marts to dated folders and load them into the warehouse."""
    export.export_marts(
        site.spark,
        site.store("serving"),
        site.root,
        site.store("warehouse"),
        args.as_of.date(),
    )


def sync_snapshot(site: Installation, args: Arguments) -> None:
    """Copy the marts and the last day of the live table to the snapshot store."""
    export.sync_snapshot(
        site.spark, site.store("serving"), site.store("snapshot"), args.as_of
    )
    _output_table(args, "Snapshot", export.compute_store_totals(site.store("snapshot")))


def show_dashboard(site: Installation, args: Arguments) -> None:
    """Print the dashboard's panels and the marts' tables from the serving store."""
    store = site.store("serving")
    views = (
        dashboard.build_live_panels(store, args.as_of)
        | dashboard.build_mart_panels(store)
        | dashboard.read_mart_tables(store)
    )
    for title, rows in views.items():
        _output_table(args, title, rows)


def report_offsets(site: Installation, args: Arguments) -> None:
    """Publish the streaming job's saved offsets to the monitoring tables, and print each output's lag."""
    store = site.folders("monitoring")
    if Folder(site.spark, f"{site.places().checkpoints}/*/offsets").matches_any():
        files = listings.read_checkpoint_files(
            site.spark, site.places().checkpoints, site.site
        )
        monitoring.publish_offsets(files, store.table(monitoring.COMMITTED_OFFSETS))
    monitor = LagMonitor(site.job(), store)
    monitor.measure(args.as_of)
    _output_table(args, "Lag", monitor.current_lag())


def show_throughput(site: Installation, args: Arguments) -> None:
    """Sample the ends of both logs, and print their messages per second for each minute."""
    samples = site.folders("monitoring").table(monitoring.LOG_SAMPLES)
    monitoring.sample_logs(
        site.spark, (site.log("orders"), site.log("shipments")), site.site, samples
    )
    _output_table(
        args,
        "Throughput",
        compute_throughput(samples.read()).orderBy(
            "minute_start", "topic", ascending=[False, True]
        ),
    )


def show_health(site: Installation, args: Arguments) -> None:
    """Print the streaming job's latency, speed, state and late drops per hour."""
    progress = site.folders("monitoring").table(BATCH_PROGRESS).read()
    _output_table(
        args,
        "Health",
        compute_hourly_latency(progress).orderBy(
            "hour_start", "query_name", ascending=[False, True]
        ),
    )


def audit_lake(site: Installation, args: Arguments) -> None:
    """Report the files of bronze that a crash left behind, cut short or lost."""
    lake = site.places().bronze
    files = listings.read_lake_files(site.spark, lake)
    commits = listings.read_commit_log(site.spark, lake)
    findings = audit_data_files(files, commits, Folder(site.spark, lake).file_system())
    _output_table(
        args, "Findings", site.folders("reports").save("lake_findings", findings)
    )


def compact(site: Installation, args: Arguments) -> None:
    """Copy the changed dates of bronze into few large files, from which the hourly job then reads them."""
    _output_table(args, "Files", site.compacted_bronze().refresh())


def backfill_live(site: Installation, _: Arguments) -> None:
    """Recount the whole live table from bronze, while the streaming job is stopped."""
    places = site.places()
    places.live.replace(compute_minute_totals(read_lake(site.spark, places.bronze)))


def rebuild(site: Installation, args: Arguments) -> None:
    """Rebuild a lake and its marts from the raw logs."""
    logs = (site.log("orders"), site.log("shipments"))
    target = FolderStore(site.spark, args.target)
    recovery.rebuild_from_logs(*logs, target, site.gate(), site.shipment_schema())
    _output_table(args, "Rebuilt", recovery.build_regional_summary(target))


def replay_dead_letters(site: Installation, args: Arguments) -> None:
    """Bring the dead letters that pass the configured gate into every table, while the streaming job is stopped."""
    catch_up = CatchUpJob(site.job(), site.store("serving"), site.folders("recovery"))
    verdict = catch_up.run(site.gate())
    _output_table(args, "Recovered", catch_up.summary())
    verdict.raise_if_failed()


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--rows",
        type=int,
        help="print only this many rows of each table (default: all)",
    )
    common.add_argument(
        "--output",
        help="save the tables as Parquet in this new folder instead of printing them",
    )
    common.add_argument(
        "--clean-up",
        action="store_true",
        help="remove this run's intermediate tables at its end",
    )

    def job(
        run: Callable[[Installation, Arguments], None], timed: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = _summary(run)
        command = commands.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        command.set_defaults(run=run)
        command.add_argument(
            "--config", required=True, help="the installation's TOML file"
        )
        if timed:
            now = datetime.now(timezone.utc)
            command.add_argument(
                "--as-of",
                type=_utc_time,
                default=now,
                help="ISO time of the run (default: now)",
            )
        return command

    job(publish, timed=True).add_argument("csv", help="a CSV file, or a folder of them")
    drill = job(send_drill, timed=True)
    drill.add_argument("csv", help="a CSV file, or a folder of them")
    drill.add_argument(
        "--fault-rate",
        type=float,
        default=Traffic.fault_rate,
        help="the share to spoil, from 0 to 1",
    )
    drill.add_argument(
        "--rate",
        type=float,
        default=Traffic.sends_per_second,
        help="orders per second and file",
    )
    drill.add_argument(
        "--passes", type=int, default=Traffic.passes, help="how often each file is sent"
    )
    delays = [delay.total_seconds() for delay in (Traffic.min_delay, Traffic.max_delay)]
    drill.add_argument(
        "--delays",
        type=float,
        nargs=2,
        default=delays,
        help="least and most seconds to a shipment",
    )
    job(stream).add_argument(
        "--once", action="store_true", help="stop when the backlog is done"
    )
    for run in (hourly, export_marts, sync_snapshot, show_dashboard, report_offsets):
        job(run, timed=True)
    for run in (show_health, show_throughput, audit_lake, negative_control):
        job(run)
    for run in (compact, backfill_live, replay_dead_letters, republish):
        job(run)
    job(rebuild).add_argument("target", help="the folder to write to")

    commands.add_parser("list", help="List the ready-made queries.")
    query = commands.add_parser(
        "query", parents=[common], help="Run a ready-made query."
    )
    query.add_argument("name", choices=queries.catalog(), metavar="name")
    query.add_argument("data", help="a folder with one <table>.parquet per input table")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in queries.catalog().items():
            print(f"{name:30} {_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    spark = build_session(f"ordermill {args.command}")
    try:
        with scratch_room(spark) if args.clean_up else nullcontext():
            if args.command == "query":
                _output_table(
                    args, args.name, queries.catalog()[args.name](spark, args.data)
                )
            else:
                args.run(Installation.load(spark, args.config), args)
    except (ChecksFailed, FileNotFoundError, OutputsFailed) as failure:
        logger.error("%s failed: %s", args.command, failure)
        return 1
    return 0
