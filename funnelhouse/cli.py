"""Command-line interface with one subcommand per job.

The exit code is 0 on success, 1 if the job ran but rejected a tenant, file or page, and 2 if the
arguments were invalid.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from inspect import signature

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions.times import parse_since
from funnelhouse.operators.csv_checks import LEADS_CSV, REASONS_CSV, STATUSES_CSV
from funnelhouse.operators.json_checks import exported_records, staged_records
from funnelhouse.operators.tenants import (
    select_tenant,
    tenant_context,
    resolve_tenant_id,
)
from funnelhouse.operators.versions import current_leads, history_intervals
from funnelhouse.plans import csv_loads, exports, maintenance
from funnelhouse.plans.backfill import backfill_leads
from funnelhouse.plans.complete_sync import sync_complete_extracts
from funnelhouse.plans.daily_report import write_reports
from funnelhouse.plans.file_chain import load_via_files
from funnelhouse.plans.lead_sync import SyncOptions
from funnelhouse.plans.offboarding import Offboarding
from funnelhouse.plans.refresh import STAGES_BY_MODE, refresh
from funnelhouse.queries.catalog import all_queries
from funnelhouse.reports.days import ReportDays
from funnelhouse.schemas import QUARANTINE
from funnelhouse.session import build_session
from funnelhouse.settings import (
    DEFAULT_OVERLAP_MINUTES,
    DEFAULT_RULES,
    DEFAULT_TIMEZONE,
    LeadRules,
)
from funnelhouse.sources.csv_files import read_csv_location
from funnelhouse.sources.json_files import (
    profile_fields,
    is_json_export,
    get_json_files,
    profile_json,
    read_json_export,
)
from funnelhouse.sources.landing import LandingZone
from funnelhouse.sources.lead_pages import read_page_files
from funnelhouse.sources.page_catalog import catalogued_pages
from funnelhouse.sources.snapshot import Snapshot
from funnelhouse.sources.tables import FactLog, TenantTable
from funnelhouse.sources.text_files import TextFiles
from funnelhouse.sources.warehouse import STORED_TABLES, Warehouse
from funnelhouse.streaming.edit_sessions import EditSessions
from funnelhouse.streaming.page_loader import PageLoader
from funnelhouse.streaming.state import CurrentLeads, ChangeDeduplicator, SyncState
from funnelhouse.streaming.totals import DailySales, InboundBySource

_MAX_DISPLAY_ROWS = 50
_CSV_KINDS = {"leads": LEADS_CSV, "statuses": STATUSES_CSV, "reasons": REASONS_CSV}
# Streaming jobs that only need a warehouse path, each with its source table.
_SIMPLE_STREAMS = {
    "current-leads": (CurrentLeads, "lead_facts"),
    "daily-sales": (DailySales, "lead_facts"),
    "edit-sessions": (EditSessions, "lead_facts"),
    "distinct-changes": (ChangeDeduplicator, "raw_leads"),
    "sync-state": (SyncState, "sync_runs"),
}
_SHARED_OPTIONS = {
    "--data": {"required": True, "help": "folder of the input tables"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--out": {"required": True, "help": "folder for the output"},
    "--tenant": {"metavar": "SLUG", "help": "work on this tenant only"},
    "--at": {
        "type": datetime.fromisoformat,
        "help": "the time of the run, UTC; default: now",
    },
    "--pages": {
        "metavar": "FOLDER",
        "help": "landed JSON pages to read in place of the table",
    },
    "--landing": {
        "metavar": "FOLDER",
        "help": "as --pages, but only the announced arrivals",
    },
    "--site-marker": {
        "default": DEFAULT_RULES.site_marker,
        "help": "domain of the web site",
    },
    "--tenant-rules": {
        "action": "store_true",
        "help": "use the table of tenants' own rules",
    },
    "--full-refresh": {"action": "store_true", "help": "ignore the cursors"},
    "--overlap-minutes": {"type": int, "default": DEFAULT_OVERLAP_MINUTES},
    "--findings": {
        "metavar": "FOLDER",
        "help": "append the job's whole report here, as JSON",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit code."""
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("funnelhouse").setLevel(logging.INFO)
    try:
        return args.run(build_session(), args) or 0
    except ValueError as error:
        parser.error(str(error))


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="funnelhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, shared_opts: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in shared_opts.split():
            subparser.add_argument(option, **_SHARED_OPTIONS[option])
        return subparser

    rule_opts = "--site-marker --tenant-rules"
    load_opts = f"--data --warehouse --tenant --at {rule_opts} --findings"
    add_command("init", _init, "--data --warehouse")
    add_command("reload", _reload, load_opts)
    add_command("compact", _compact, "--warehouse --out")

    cmd = add_command(
        "offboard", _offboard, "--data --warehouse --out --tenant --findings"
    )
    cmd.add_argument(
        "--archive", required=True, help="folder for the departing tenants' rows"
    )

    sync_opts = f"{load_opts} --pages --landing --full-refresh --overlap-minutes"
    add_command("refresh", _refresh, sync_opts).add_argument(
        "mode", choices=STAGES_BY_MODE
    )
    add_command("sync-complete", _sync_complete, sync_opts)

    cmd = add_command(
        "backfill", _backfill, f"{load_opts} --pages --landing --overlap-minutes"
    )
    cmd.add_argument("--since", help="only leads updated since this epoch or ISO time")
    cmd.add_argument(
        "--dry-run", action="store_true", help="list the versions, but load none"
    )
    cmd.set_defaults(full_refresh=False)

    cmd = add_command("load-csv", _load_csv, "--data --at --findings")
    cmd.add_argument("kind", choices=_CSV_KINDS)
    cmd.add_argument("slug", help="the tenant to load for")
    cmd.add_argument("csv", help="a file, or a folder of them")
    cmd.add_argument("--table", required=True, help="folder of the target table")
    cmd.add_argument(
        "--incremental", action="store_true", help="accept a lead file without rows"
    )
    cmd.add_argument("--dry-run", action="store_true", help="check, but write nothing")

    cmd = add_command(
        "export", _export, f"--data --out --tenant --at --pages {rule_opts} --findings"
    )
    cmd.add_argument(
        "what", choices=["pages", "quarantine", "flat-leads", "statuses", "reasons"]
    )
    cmd.add_argument(
        "--since", help="pages: only leads updated since this epoch or ISO time"
    )

    cmd = add_command(
        "convert-json", _convert_json, f"--data --out {rule_opts} --findings"
    )
    cmd.add_argument("to", choices=["stamped", "flat"])
    cmd.add_argument("slug", help="the tenant that the leads belong to")
    cmd.add_argument("json", help="a JSON document, a folder of them, or an export")

    cmd = add_command("inspect-json", _inspect_json, "--findings")
    cmd.add_argument("json", help="a JSON document, or a folder of them")
    cmd.add_argument(
        "--fields", action="store_true", help="count the keys of all records instead"
    )

    file_load_opts = f"--data --warehouse --out --at --pages {rule_opts} --findings"
    add_command("load-via-files", _load_via_files, file_load_opts)

    cmd = add_command("report", _report, "--data --warehouse --out --tenant --at")
    cmd.add_argument(
        "--all-days", action="store_true", help="also every day with activity"
    )
    cmd.add_argument(
        "--zone",
        default=DEFAULT_TIMEZONE,
        help="an IANA name, or 'own' for the tenant's",
    )
    cmd.add_argument(
        "--text-files", action="store_true", help="also write a file per report"
    )

    cmd = add_command("publish", _publish, "--data --warehouse --out")
    cmd.add_argument("table", choices=["current", "history", "mart"])

    cmd = add_command("stream", _stream, f"--data --warehouse --pages {rule_opts}")
    cmd.add_argument("name", choices=["pages", "inbound", *_SIMPLE_STREAMS])
    cmd.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    cmd = add_command("announce", _mark_pages_ready, "")
    cmd.add_argument("landing", help="the folder that the stream of pages follows")
    cmd.add_argument("arrival", help="the name of a folder of new pages inside it")

    cmd = add_command("query", _query, "--data")
    cmd.add_argument("name", choices=sorted(all_queries()), metavar="NAME")
    cmd.add_argument(
        "--at", type=datetime.fromisoformat, help="for a query that goes by a clock"
    )
    cmd.add_argument(
        "--out", help="write the result here as Parquet instead of showing it"
    )
    return parser


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create a warehouse from dumps of its four tables."""
    dumps = {name: Snapshot(spark, args.data)[name] for name in STORED_TABLES}
    Warehouse(spark, args.warehouse).seed(dumps)


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Load dimensions, leads or both from landed API responses."""
    warehouse = Warehouse(spark, args.warehouse)
    inputs = Snapshot(spark, args.data)
    options = _build_sync_options(spark, args)
    pages_df = _read_pages_to_sync(spark, args) if args.pages or args.landing else None
    report_df = refresh(warehouse, inputs, args.mode, options, pages_df)
    return _show_job_report(report_df, "outcome LIKE '%failed'", args)


def _sync_complete(spark: SparkSession, args: Namespace) -> int:
    """Sync leads for tenants whose extracts are all complete."""
    warehouse = Warehouse(spark, args.warehouse)
    options = _build_sync_options(spark, args)
    pages_df = _read_pages_to_sync(spark, args)
    result = sync_complete_extracts(warehouse, pages_df, _context(spark, args), options)
    _show_job_report(result.incomplete, "true", args)
    return _show_job_report(result.outcomes, "error IS NOT NULL", args)


def _backfill(spark: SparkSession, args: Namespace) -> int:
    """Backfill landed lead versions that are behind the cursors and missing from the fact log."""
    warehouse = Warehouse(spark, args.warehouse)
    options = _build_sync_options(spark, args)
    since = None if args.since is None else _parse_since(spark, args.since)
    sources = _read_pages_to_sync(spark, args), _context(spark, args)
    missing_df = backfill_leads(warehouse, *sources, options, since, args.dry_run)
    return _show_job_report(missing_df, "false", args)


def _reload(spark: SparkSession, args: Namespace) -> int:
    """Overwrite tenants' stored leads with the raw leads from a full extract."""
    table = Warehouse(spark, args.warehouse).lead_facts
    tenants_df = select_tenant(_context(spark, args), args.tenant)
    extract_df = Snapshot(spark, args.data)["raw_leads"]
    report_df = maintenance.reload_leads(
        table, extract_df, tenants_df, _get_run_time(args), _rules(spark, args)
    )
    return _show_job_report(report_df, "false", args)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the fact log with duplicate versions removed."""
    facts_df = Warehouse(spark, args.warehouse).lead_facts.read()
    maintenance.compact_log(facts_df, FactLog(spark, args.out))


def _offboard(spark: SparkSession, args: Namespace) -> int:
    """Archive one tenant, or all disabled tenants, and write a snapshot without their rows."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = {name: warehouse.table(name).read() for name in STORED_TABLES}
    job = Offboarding(
        Snapshot(spark, args.data).present() | tables, args.archive, args.tenant
    )
    return _show_job_report(job.run(args.out), "false", args)


def _load_csv(spark: SparkSession, args: Namespace) -> int:
    """Validate and load CSV files for one tenant."""
    kind = _CSV_KINDS[args.kind]
    context_df = _context(spark, args)
    now = _get_run_time(args)
    metadata = {"kind": kind.name, "slug": args.slug, "staged_at": now}
    # Lead files are additive, but a dimension's part files replace it all-or-nothing.
    metadata |= {"incremental": args.incremental, "as_one": kind is not LEADS_CSV}
    lines = read_csv_location(spark, args.csv, kind.columns, **metadata)
    if kind is LEADS_CSV:
        fact_log = FactLog(spark, args.table)
        report_df = csv_loads.load_leads_csv(
            fact_log, lines, context_df, now, args.dry_run
        )
    else:
        table = TenantTable(spark, args.table, kind.columns)
        report_df = csv_loads.load_dimension_csv(
            table, lines, kind, context_df, now, args.dry_run
        )
    return _show_job_report(report_df, f"action NOT IN ('skip', '{kind.action}')", args)


def _export(spark: SparkSession, args: Namespace) -> int:
    """Export landed data as per-tenant CSV or JSON files, or quarantine unloadable values."""
    inputs = Snapshot(spark, args.data)
    context_df = _context(spark, args)
    tenant_filter = _tenant_filter(_resolve_tenant_id(spark, args))
    if args.what == "flat-leads":
        leads_df = inputs["raw_leads"].where(tenant_filter)
        exports.export_flat_leads(
            leads_df, inputs["tenants"], args.out, _rules(spark, args)
        )
        return 0
    if args.what == "quarantine":
        pages_df = _read_pages(spark, args).where(tenant_filter)
        table = TenantTable(spark, args.out, QUARANTINE)
        return _show_job_report(
            exports.export_quarantine(pages_df, table), "true", args
        )
    if args.what == "pages":
        pages_df = _read_pages(spark, args).where(tenant_filter)
        updated_range = (
            None
            if args.since is None
            else (_parse_since(spark, args.since), _get_run_time(args))
        )
        invalid_df = exports.export_lead_pages(
            pages_df, context_df, args.out, updated_range
        )
        return _show_job_report(invalid_df, "true", args)
    export_fn = (
        exports.export_statuses
        if args.what == "statuses"
        else exports.export_loss_reasons
    )
    report_df = export_fn(
        inputs["dictionary_pages"], context_df.where(tenant_filter), args.out
    )
    return _show_job_report(report_df, "problem IS NOT NULL", args)


def _convert_json(spark: SparkSession, args: Namespace) -> int:
    """Convert a tenant's JSON documents or exported records to stamped JSON or flat CSV."""
    context_df = _context(spark, args)
    if is_json_export(spark, args.json):
        tenant_filter = _tenant_filter(resolve_tenant_id(context_df, args.slug))
        records = exported_records(
            read_json_export(spark, args.json).where(tenant_filter)
        )
    else:
        files = TextFiles.on_disk(spark, args.json)
        files = files.describe(
            lambda df: df.withColumn("client_slug", F.lit(args.slug))
        )
        records = staged_records(files, context_df, named_by="path")
    if args.to == "stamped":
        report_df = exports.export_stamped_json(records, args.out)
    else:
        report_df = exports.export_flattened_json(
            records, args.out, _rules(spark, args)
        )
    return _show_job_report(report_df, "verdict != 'ok'", args)


def _inspect_json(spark: SparkSession, args: Namespace) -> None:
    """Profile the structure of JSON documents."""
    files = TextFiles.on_disk(spark, args.json)
    profile_df = (
        profile_fields(files)
        if args.fields
        else profile_json(files, "path").drop("file_id")
    )
    if args.findings:
        profile_df.write.mode("append").json(args.findings)
    else:
        profile_df.orderBy(1).show(
            _MAX_DISPLAY_ROWS, truncate=False, vertical=not args.fields
        )


def _load_via_files(spark: SparkSession, args: Namespace) -> int:
    """Export, stamp, flatten and load landed pages and staged JSON, keeping intermediate files."""
    inputs = Snapshot(spark, args.data)
    table = Warehouse(spark, args.warehouse).lead_facts
    sources = (
        _read_pages(spark, args),
        get_json_files(inputs["staged_files"]),
        _context(spark, args),
    )
    report_df = load_via_files(
        table, *sources, args.out, _get_run_time(args), _rules(spark, args)
    )
    return _show_job_report(report_df, "problem IS NOT NULL", args)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write yesterday's report for each tenant, and print it if a single tenant is selected."""
    inputs = Snapshot(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    client_id = _resolve_tenant_id(spark, args)
    timezone = inputs["tenants"] if args.zone == "own" else args.zone
    report_days = ReportDays(_get_run_time(args), args.all_days, timezone)
    reports_df = write_reports(
        report_days.current_leads(warehouse.lead_facts.read(client_id)),
        inputs["report_funnels"].where(_tenant_filter(client_id)),
        warehouse.loss_reason_dim.read(client_id),
        report_days,
        args.out,
        args.text_files,
    )
    if client_id is not None and not args.all_days:
        for row in reports_df.take(1):
            print(row.report)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a table derived from the fact log: current leads, lead history or the BI mart."""
    warehouse = Warehouse(spark, args.warehouse)
    facts_df = warehouse.lead_facts.read()
    if args.table == "mart":
        dimensions = warehouse.status_dim.read(), warehouse.loss_reason_dim.read()
        tenants_df = Snapshot(spark, args.data)["tenants"]
        maintenance.publish_lead_mart(
            current_leads(facts_df), tenants_df, *dimensions, args.out
        )
    else:
        transform = current_leads if args.table == "current" else history_intervals
        maintenance.publish(transform(facts_df), args.out)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job that keeps a warehouse table up to date."""
    inputs = Snapshot(spark, args.data)
    rules = _rules(spark, args)
    landing = LandingZone(spark, args.pages) if args.pages else None
    if args.name == "pages":
        job = PageLoader(spark, args.warehouse, inputs, rules=rules, landing=landing)
        source_table = "lead_pages"
    elif args.name == "inbound":
        job = InboundBySource(spark, args.warehouse, rules)
        source_table = "raw_leads"
    else:
        job_class, source_table = _SIMPLE_STREAMS[args.name]
        job = job_class(spark, args.warehouse)
    if landing and source_table == "lead_pages":
        stream_df = landing.notices()
    elif source_table == "lead_facts":
        stream_df = Warehouse(spark, args.warehouse).lead_facts.stream()
    else:
        stream_df = inputs.stream(source_table)
    job.start(stream_df, args.every).awaitTermination()


def _mark_pages_ready(spark: SparkSession, args: Namespace) -> None:
    """Mark a directory of new pages as fully written and ready for the page stream."""
    LandingZone(spark, args.landing).announce(args.arrival)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a snapshot."""
    query = all_queries()[args.name]
    if args.at and "at" not in signature(query).parameters:
        raise ValueError(f"{args.name} takes no time")
    result_df = (
        query(spark, args.data, at=args.at) if args.at else query(spark, args.data)
    )
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)


def _show_job_report(
    report_df: DataFrame, failure_condition: str, args: Namespace
) -> int:
    """Show a job's report with failures first, and return the exit code."""
    if args.findings:
        report_df.write.mode("append").json(args.findings)
    report_df.orderBy(F.expr(failure_condition).desc()).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    return 0 if report_df.where(failure_condition).isEmpty() else 1


def _context(spark: SparkSession, args: Namespace) -> DataFrame:
    inputs = Snapshot(spark, args.data)
    return tenant_context(inputs["tenants"], inputs["integrations"])


def _read_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.pages:
        return read_page_files(spark, args.pages)
    return Snapshot(spark, args.data)["lead_pages"]


def _read_pages_to_sync(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.landing:
        return _read_pages(spark, args)
    if args.pages:
        raise ValueError("give --pages or --landing, not both")
    catalog = Warehouse(spark, args.warehouse).page_catalog
    return catalogued_pages(LandingZone(spark, args.landing), catalog)


def _resolve_tenant_id(spark: SparkSession, args: Namespace) -> int | None:
    return (
        None
        if args.tenant is None
        else resolve_tenant_id(_context(spark, args), args.tenant)
    )


def _tenant_filter(client_id: int | None) -> Column:
    return F.lit(True) if client_id is None else F.col("client_id") == client_id


def _parse_since(spark: SparkSession, text: str) -> datetime:
    (epoch_seconds,) = (
        spark.range(1).select(F.unix_seconds(parse_since(F.lit(text)))).first()
    )
    if epoch_seconds is None:
        raise ValueError(f"not a time: {text!r}")
    return datetime.fromtimestamp(epoch_seconds, UTC)


def _get_run_time(args: Namespace) -> datetime:
    return args.at or datetime.now(UTC)


def _build_sync_options(spark: SparkSession, args: Namespace) -> SyncOptions:
    rules = _rules(spark, args)
    return SyncOptions(
        _get_run_time(args), args.tenant, args.full_refresh, args.overlap_minutes, rules
    )


def _rules(spark: SparkSession, args: Namespace) -> LeadRules:
    tenant_rules_df = (
        Snapshot(spark, args.data)["tenant_rules"] if args.tenant_rules else None
    )
    return LeadRules(site_marker=args.site_marker, by_tenant=tenant_rules_df)
