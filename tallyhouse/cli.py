"""Load weekly retail sales into a warehouse with full history, maintain it, and report on it."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import JOBS, get_job_description, get_job_summary
from tallyhouse.dashboard import panels
from tallyhouse.dashboard.requests import serve_requests
from tallyhouse.dashboard.star import (
    ALL_WEEKS,
    HOLIDAYS_ONLY,
    NON_HOLIDAYS_ONLY,
    Filters,
    StoredStar,
)
from tallyhouse.functions.dates import as_utc, timestamp_literal
from tallyhouse.plans.fact import HistoryError
from tallyhouse.plans.refresh import backfill_load, import_history, refresh
from tallyhouse.plans.silver import DEFAULT_SOURCE_SYSTEM
from tallyhouse.plans.versions import as_amount_versions, select_measure_history
from tallyhouse.plans.warehouse import APPLIED, Warehouse
from tallyhouse.quality.deliveries import compute_upload_impact
from tallyhouse.quality.intervals import audit_intervals
from tallyhouse.quality.landed_files import find_invalid_fields_in_folder
from tallyhouse.schemas import DASHBOARD_REQUESTS, FACT_KEY
from tallyhouse.session import build_session
from tallyhouse.sources.compaction import TARGET_FILE_BYTES
from tallyhouse.sources.landing import SALES_FILE, list_landed_files
from tallyhouse.sources.loads import LoadBatch

SUCCESS, FAILURE = 0, 1

FOLDER_OPTION_HELP = {
    "landing": "folder with the CSV files of one upload",
    "warehouse": "folder of the warehouse's tables",
    "data": "folder with the typed loads and the line archive as Parquet tables",
    "requests": "Parquet table of dashboard requests",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code: 1 if the operation was rejected or a check failed."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        print(
            get_job_description(options.job)
            if options.job
            else "\n".join(f"{name:32}{get_job_summary(name)}" for name in JOBS)
        )
        return SUCCESS
    try:
        return (
            options.action(spark or build_session(options.master), options) or SUCCESS
        )
    except HistoryError as error:
        print(f"refused: {error}", file=sys.stderr)
        return FAILURE


def _refresh(spark: SparkSession, options: Namespace) -> int:
    """Process one upload through every layer. Rerun with the same run time to resume."""
    outcome = refresh(
        spark,
        options.landing,
        options.warehouse,
        options.run_time or datetime.now(UTC),
        source_system=options.source_system,
        database=options.database,
    )
    print(outcome)
    return SUCCESS if outcome.status == APPLIED else FAILURE


def _files(spark: SparkSession, options: Namespace) -> None:
    """List the files in the landing folder."""
    _write_or_show(list_landed_files(spark, options.landing), options)


def _check(spark: SparkSession, options: Namespace) -> int:
    """Show the invalid fields that would cause an upload to be rejected."""
    return _report_violations(
        find_invalid_fields_in_folder(spark, options.landing), options
    )


def _preview(spark: SparkSession, options: Namespace) -> None:
    """Preview how an upload's valid rows would change current sales, without loading them."""
    now = timestamp_literal(datetime.now(UTC))
    incoming_sales = SALES_FILE.read(spark, options.landing).where(~SALES_FILE.is_bad)
    current_sales = as_amount_versions(
        _open_warehouse(spark, options).fact.read()
    ).where("valid_to IS NULL")
    is_accepted = F.lit(find_invalid_fields_in_folder(spark, options.landing).isEmpty())
    upload = spark.range(1).select(
        now.alias("uploaded_at"), is_accepted.alias("upload_accepted")
    )
    _write_or_show(
        compute_upload_impact(
            incoming_sales.withColumn("uploaded_at", now),
            upload,
            current_sales.withColumn("loaded_at", now),
        ),
        options,
    )


def _import(spark: SparkSession, options: Namespace) -> None:
    """Import a history of typed loads into a warehouse."""
    loads = LoadBatch.read(spark, options.data, verify=True)
    warehouse = _open_warehouse(spark, options)
    import_history(warehouse, loads, options.source_system)
    warehouse.publish()


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the skipped load with the given timestamp into the history."""
    loads = LoadBatch.read(spark, options.data, verify=True)
    backfill_load(
        _open_warehouse(spark, options), loads, options.time, options.source_system
    )


def _rollback(spark: SparkSession, options: Namespace) -> None:
    """Roll back the versioned fact table to the given time and list the reverted changes."""
    _write_or_show(
        _open_warehouse(spark, options).fact.roll_back(options.time), options
    )


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Archive the fact versions that ended by the given time."""
    _open_warehouse(spark, options).fact.archive(options.time)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in the fact and dimension tables. Run 'unused' to list the folders this makes obsolete."""
    _open_warehouse(spark, options).compact(options.file_mb << 20)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Update the catalog entries for the fact view and both dimensions, or print their SQL."""
    warehouse = _open_warehouse(spark, options)
    if options.sql:
        print(*warehouse.view_statements(), sep=";\n")
    else:
        warehouse.publish()


def _serve(spark: SparkSession, options: Namespace) -> None:
    """Compute the KPIs and sales trend for a table of dashboard requests."""
    requests = spark.read.schema(DASHBOARD_REQUESTS).parquet(options.requests)
    _write_or_show(serve_requests(_open_warehouse(spark, options), requests), options)


def _audit(spark: SparkSession, options: Namespace) -> int:
    """Check the versioned fact table for overlaps, gaps and keys without exactly one open version."""
    versions = select_measure_history(_open_warehouse(spark, options).fact.read_tiers())
    return _report_violations(audit_intervals(versions, FACT_KEY), options)


def _runs(spark: SparkSession, options: Namespace) -> None:
    """List the outcome of each refresh."""
    for outcome in _open_warehouse(spark, options).outcomes():
        print(outcome)


def _monthly(spark: SparkSession, options: Namespace) -> None:
    """Sync the monthly store totals with the versioned fact table and show them."""
    warehouse = _open_warehouse(spark, options)
    warehouse.monthly_totals.follow(warehouse.fact)
    _write_or_show(warehouse.monthly_totals.read(), options)


def _unused(spark: SparkSession, options: Namespace) -> None:
    """List the data folders that the latest table versions no longer reference. Nothing is deleted."""
    warehouse = _open_warehouse(spark, options)
    for table in [
        *warehouse.tables.values(),
        warehouse.fact.archive_table,
        warehouse.monthly_totals.table,
    ]:
        for folder in table.unused_folders(options.keep_versions):
            print(folder)


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Query a warehouse for a dashboard panel or KPI breakdown."""
    star = StoredStar(_open_warehouse(spark, options))
    filters = Filters(
        **{field.name: getattr(options, field.name) for field in fields(Filters)}
    )
    result = (
        panels.compute_breakdown(star, filters, options.by)
        if options.by
        else panels.PANELS[options.panel](star, filters)
    )
    _write_or_show(result, options)


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a job on a data folder."""
    _write_or_show(JOBS[options.job](spark, options.data), options)


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.save(options.output, options.format, header=True, escape='"')
    else:
        df.show(options.show, truncate=False)


def _report_violations(violations: DataFrame, options: Namespace) -> int:
    if violations.isEmpty():
        print("no faults")
        return SUCCESS
    _write_or_show(violations, options)
    return FAILURE


def _parse_utc_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, folders: Sequence[str], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        for folder in folders:
            subparser.add_argument(folder, help=FOLDER_OPTION_HELP[folder])
        if "warehouse" in folders:
            subparser.add_argument(
                "--database",
                help="catalog database of the published names; default: the folder's name",
            )
        return subparser

    output_parser = _output_options()
    source_parser = ArgumentParser(add_help=False)
    time_parser = ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--source-system",
        default=DEFAULT_SOURCE_SYSTEM,
        help="label for the audit columns",
    )
    time_parser.add_argument(
        "--time",
        type=_parse_utc_time,
        required=True,
        help="ISO time, UTC unless it names a zone",
    )

    refresh_parser = add_command(
        "refresh", _refresh, ["landing", "warehouse"], source_parser
    )
    refresh_parser.add_argument(
        "--run-time",
        type=_parse_utc_time,
        help="ISO time that dates the run; default: now",
    )
    add_command("files", _files, ["landing"], output_parser)
    add_command("check", _check, ["landing"], output_parser)
    add_command("preview", _preview, ["landing", "warehouse"], output_parser)
    add_command("import", _import, ["data", "warehouse"], source_parser)
    add_command(
        "backfill", _backfill, ["data", "warehouse"], time_parser, source_parser
    )
    add_command("rollback", _rollback, ["warehouse"], time_parser, output_parser)
    add_command("archive", _archive, ["warehouse"], time_parser)
    add_command("compact", _compact, ["warehouse"]).add_argument(
        "--file-mb", type=int, default=TARGET_FILE_BYTES >> 20
    )
    add_command("publish", _publish, ["warehouse"]).add_argument(
        "--sql", action="store_true"
    )
    add_command("serve", _serve, ["requests", "warehouse"], output_parser)
    add_command("audit", _audit, ["warehouse"], output_parser)
    add_command("runs", _runs, ["warehouse"])
    add_command("monthly", _monthly, ["warehouse"], output_parser)
    add_command("unused", _unused, ["warehouse"]).add_argument(
        "--keep-versions", type=int, default=2
    )
    view_group = add_command(
        "dashboard", _dashboard, ["warehouse"], _filter_options(), output_parser
    ).add_mutually_exclusive_group()
    view_group.add_argument("--panel", choices=panels.PANELS, default="kpis")
    view_group.add_argument(
        "--by",
        nargs="+",
        choices=panels.GROUP_BY_COLUMNS,
        help="give the headline figures per group",
    )
    add_command("run", _run, ["data"], output_parser).add_argument(
        "job", choices=JOBS, metavar="job", help="see the jobs command"
    )
    jobs_parser = subparsers.add_parser("jobs", help="List the jobs, or describe one.")
    jobs_parser.add_argument("job", nargs="?", choices=JOBS, metavar="job")
    return parser


def _output_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--output",
        help="new folder to write the whole result to, instead of printing its start",
    )
    parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
    return parser


def _filter_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--from", dest="date_start", type=date.fromisoformat, default=date.min
    )
    parser.add_argument(
        "--to", dest="date_end", type=date.fromisoformat, default=date.max
    )
    parser.add_argument("--stores", dest="store_ids", type=int, nargs="+", default=())
    parser.add_argument("--depts", dest="dept_ids", type=int, nargs="+", default=())
    parser.add_argument(
        "--holiday",
        choices=[ALL_WEEKS, HOLIDAYS_ONLY, NON_HOLIDAYS_ONLY],
        default=ALL_WEEKS,
    )
    parser.add_argument(
        "--as-of", type=_parse_utc_time, help="show the fact as it stood at this time"
    )
    return parser
