"""Command-line interface with one command per job. Interrupted jobs resume when rerun."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedworks.frames import empty_frame
from feedworks.operators.optin import get_master_as_of
from feedworks.plans import (
    avro_staging,
    daily,
    dimension_load,
    event_load,
    fact_repair,
    optin,
    optin_cycle,
    priming,
)
from feedworks.plans.reseller_extract import (
    ResellerInputs,
    ResellerStore,
    send_extracts,
)
from feedworks.plans.shopping_feed import ShoppingStore, publish_days
from feedworks.session import build_session
from feedworks.sinks.tables import VersionedTable
from feedworks.sources.csv_files import read_strict_csv
from feedworks.sources.feeds import FEEDS
from feedworks.sources.files import stream_landing_folder
from feedworks.sources.lookups import read_lookup
from feedworks.sources.tables import (
    SCHEMAS,
    read_staged,
    read_table,
    staged_members,
    stream_table,
)
from feedworks.streaming.agencies import AgencyRefresh
from feedworks.streaming.dimensions import ContinuousHistory
from feedworks.streaming.events import (
    ContinuousFact,
    DayCompleteness,
    HourlyDelivery,
    WinningManifests,
)
from feedworks.streaming.landing import LandingLoad
from feedworks.streaming.optin import ContinuousVendorList
from feedworks.streaming.shopping import ContinuousMatches

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], None]

_OPTIONS: dict[str, dict[str, Any]] = {
    "input": {"required": True, "help": "folder of the input tables"},
    "output": {"required": True, "help": "folder of the warehouse"},
    "run-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "date of the run, yyyy-MM-dd",
    },
    "landing": {
        "help": "folder of manifests, Avro files and lookups, in place of their input tables"
    },
    "inbox": {
        "help": "folder of archives and markers, in place of the table bundle_files"
    },
    "unpacked-snapshots": {
        "action": "store_true",
        "help": "take snapshots from staged_files, not from archives",
    },
    "arrived-before": {
        "type": datetime.fromisoformat,
        "help": "ignore deliveries from this UTC time on",
    },
    "dates": {
        "required": True,
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "the dates to reload",
    },
    "since": {"type": date.fromisoformat, "help": "catch up from this run date"},
    "first-run": {
        "required": True,
        "type": date.fromisoformat,
        "help": "date of the very first daily run",
    },
    "reseller": {
        "required": True,
        "nargs": "+",
        "help": "exact names of the resellers",
    },
    "no-extract": {"action": "store_true", "help": "do not write the vendor extract"},
    "vendor-limit": {
        "type": int,
        "default": optin.OptinSettings.vendor_limit,
        "help": "most vendors per agency",
    },
    "history-days": {
        "type": int,
        "default": optin.OptinSettings.history_days,
        "help": "days of refresh history kept",
    },
    "first": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "first day of the period",
    },
    "last": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "last day of the period",
    },
    "redo": {"action": "store_true", "help": "publish finished days again"},
    "files": {"required": True, "help": "folder of the delivered files"},
    "delivery": {"required": True, "help": "name under which the delivery counts once"},
    "placements": {
        "help": "CSV of added placements: placement_id, publisher_name, page_cd, position"
    },
    "page-actions": {"help": "CSV of added page actions: page_cd, action_cd"},
    "job": {
        "required": True,
        "choices": [
            "manifests",
            "days",
            "fact",
            "delivery",
            "history",
            "optin",
            "agencies",
            "shopping",
        ],
    },
    "name": {
        "required": True,
        "help": "module and function in feedworks.queries, such as shopping.fare_index",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
}
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, ("output", *options)
        return handler

    return register


def _build_sources(spark: SparkSession, args: Arguments) -> daily.Sources:
    source_options = {
        field.name: getattr(args, field.name)
        for field in fields(daily.Sources)
        if field.name in args
    }
    return daily.Sources(spark, args.input, **source_options)


def _build_optin_settings(args: Arguments) -> optin.OptinSettings:
    return optin.OptinSettings(args.vendor_limit, args.history_days)


_DAILY_OPTIONS = (
    "input",
    "run-date",
    "reseller",
    "since",
    "landing",
    "inbox",
    "unpacked-snapshots",
    "arrived-before",
)
_OPTIN_OPTIONS = ("vendor-limit", "history-days")


@_register_command("daily", *_DAILY_OPTIONS, *_OPTIN_OPTIONS)
def _run_daily(spark: SparkSession, args: Arguments) -> None:
    """Run the six daily jobs."""
    sources = _build_sources(spark, args)
    settings = _build_optin_settings(args)
    daily.DailyRun(
        sources, args.output, args.run_date, args.reseller, args.since, settings
    ).run_all()


@_register_command("daily-ads", *_DAILY_OPTIONS)
def _run_daily_ads(spark: SparkSession, args: Arguments) -> None:
    """Load events and dimensions, and send reseller extracts for all pending dates."""
    daily.DailyRun(
        _build_sources(spark, args),
        args.output,
        args.run_date,
        args.reseller,
        args.since,
    ).run_ads()


@_register_command("findings", "run-date")
def _print_findings(spark: SparkSession, args: Arguments) -> None:
    """Print how often each check fired on a run date."""
    daily.summarize_findings(
        daily.build_findings_report(spark, args.output, args.run_date)
    ).show(100, truncate=False)


@_register_command("event-load", "input", "run-date", "landing", "arrived-before")
def _load_events(spark: SparkSession, args: Arguments) -> None:
    """Load new days into the daily fact table, restate days with late or resent files, and print the reconciliation."""
    store = event_load.FactStore(spark, args.output)
    event_load.load_events(_build_sources(spark, args).events(), store, args.run_date)
    report = store.reconciliation.read()
    report.filter(report.load_dt == args.run_date).orderBy(
        "report_dt", "days_back"
    ).show(3 * event_load.DAYS_PER_LOAD)


@_register_command("event-backfill", "input", "run-date", "dates", "landing")
def _backfill_events(spark: SparkSession, args: Arguments) -> None:
    """Backfill the daily fact table for the given dates."""
    store = event_load.FactStore(spark, args.output)
    event_load.backfill(
        _build_sources(spark, args).events(), store, args.run_date, args.dates
    )


@_register_command("day-control", "input", "run-date", "first-run", "landing")
def _update_day_control(spark: SparkSession, args: Arguments) -> None:
    """Update the day control table for all daily runs up to the run date."""
    store = event_load.FactStore(spark, args.output)
    event_load.catch_up_day_control(
        _build_sources(spark, args).landing_files(),
        store,
        args.first_run,
        args.run_date,
    )


@_register_command("fix-city-codes", "input", "run-date", "landing")
def _fix_city_codes(spark: SparkSession, args: Arguments) -> None:
    """Correct city codes in the fact table."""
    fixes = read_lookup(_build_sources(spark, args).landing_files(), "city_fixes")
    fact_repair.correct_city_codes(
        event_load.FactStore(spark, args.output), fixes, args.run_date
    )


@_register_command(
    "repair-lookups", "input", "run-date", "landing", "placements", "page-actions"
)
def _repair_lookups(spark: SparkSession, args: Arguments) -> None:
    """Add missing placements and page actions, recover the traffic dropped without them, and update the fact table."""
    files = (args.placements, SCHEMAS["placements"]), (
        args.page_actions,
        "page_cd string, action_cd string",
    )
    additions = (
        read_strict_csv(spark, path, schema) if path else empty_frame(spark, schema)
        for path, schema in files
    )
    store = event_load.FactStore(spark, args.output)
    fact_repair.repair_lookups(
        _build_sources(spark, args).events(), store, *additions, args.run_date
    )


@_register_command("follow-landing", "input", "files", "every")
def _watch_landing(spark: SparkSession, args: Arguments) -> None:
    """Update the ledger, day status, fact and audit tables as manifests and Avro files arrive in a landing folder."""
    LandingLoad(spark, args.output, args.files, args.input).start(
        args.every
    ).awaitTermination()


@_register_command("dimension-load", "input", "run-date", "inbox", "unpacked-snapshots")
def _load_dimensions(spark: SparkSession, args: Arguments) -> None:
    """Apply new snapshots to the eight history tables."""
    store = dimension_load.HistoryStore(spark, args.output)
    _build_sources(spark, args).load_dimensions(store, args.run_date)


@_register_command("purge-history", "run-date")
def _purge_history(spark: SparkSession, args: Arguments) -> None:
    """Delete dimension versions that were closed more than 37 months ago."""
    dimension_load.purge_closed_rows(
        dimension_load.HistoryStore(spark, args.output), args.run_date
    )


@_register_command("merge-campaign-history", "input")
def _merge_campaign_history(spark: SparkSession, args: Arguments) -> None:
    """Merge the latest unpacked snapshots into the campaign history."""
    target = VersionedTable(
        spark, f"{args.output}/dimensions/campaign_history", SCHEMAS["campaign_history"]
    )
    history_df = (
        current.read()
        if (current := target.current())
        else read_table(spark, args.input, "campaign_history")
    )
    dimension_load.merge_campaign_history(
        history_df, read_staged(spark, args.input, "snapshot"), target
    )


@_register_command(
    "optin-load", "input", "run-date", "inbox", "no-extract", *_OPTIN_OPTIONS
)
def _load_optin(spark: SparkSession, args: Arguments) -> None:
    """Validate and log new rule files, and publish the vendor list."""
    sources = _build_sources(spark, args)
    master = sources.delivered_master(args.run_date)
    store = sources.optin_store(args.output)
    inputs = sources.bundle_files(), sources.static_rows(store), master
    optin.load_rule_files(
        *inputs,
        store,
        args.run_date,
        _build_optin_settings(args),
        write_extract=not args.no_extract,
    )


@_register_command("optin-refresh", "input", "run-date", "no-extract", *_OPTIN_OPTIONS)
def _refresh_optin(spark: SparkSession, args: Arguments) -> None:
    """Bring the vendor list in line with the day's agency master."""
    sources = _build_sources(spark, args)
    settings = _build_optin_settings(args)
    master = sources.delivered_master(args.run_date)
    store = sources.optin_store(args.output)
    optin.refresh(
        store.accepted_rules(),
        master,
        store,
        args.run_date,
        settings,
        write_extract=not args.no_extract,
    )


@_register_command("optin-cycle", "input", "first", "last", "inbox", *_OPTIN_OPTIONS)
def _run_optin_cycle(spark: SparkSession, args: Arguments) -> None:
    """Load and refresh each pending day in a date range, and record when each vendor was listed and sent."""
    sources = _build_sources(spark, args)
    store = sources.optin_store(args.output)
    inputs = (
        sources.bundle_files(),
        sources.static_rows(store),
        sources.table("agency_master"),
    )
    optin_cycle.run_cycle(
        *inputs, store, args.first, args.last, _build_optin_settings(args)
    )


@_register_command("reseller-extract", "input", "run-date", "reseller", "since")
def _send_reseller_extracts(spark: SparkSession, args: Arguments) -> None:
    """Send reseller extracts built from the warehouse fact and dimension tables."""
    inputs = ResellerInputs.from_warehouse(spark, args.input, args.output)
    for reseller in args.reseller:
        send_extracts(
            inputs,
            ResellerStore(spark, args.output, reseller),
            args.run_date,
            args.since,
        )


@_register_command(
    "shopping-feed", "input", "run-date", "first", "last", "redo", "landing"
)
def _publish_shopping_feed(spark: SparkSession, args: Arguments) -> None:
    """Publish the shopping feeds and carrier extracts for days that are ready."""
    tables = (
        read_table(spark, args.input, name)
        for name in ("shop_requests", "shop_responses")
    )
    lookups = _build_sources(spark, args).shopping_lookups(args.output)
    store = ShoppingStore(spark, args.output)
    publish_days(
        *tables,
        lookups,
        store,
        args.run_date,
        first=args.first,
        last=args.last,
        redo=args.redo,
    )


@_register_command("prime-dimensions", "input", "run-date")
def _bootstrap_dimensions(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the history tables with a legacy system's history files."""
    store = dimension_load.HistoryStore(spark, args.output)
    priming.prime_dimensions(
        read_staged(spark, args.input, "history"), store, args.run_date
    )


@_register_command("load-static-tables", "input", "run-date")
def _load_static_tables(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the static tables of allowed regions, owner codes and vendor types per customer."""
    store = optin.OptinStore(spark, args.output)
    priming.load_static_tables(
        read_staged(spark, args.input, "static"), store, args.run_date
    )


@_register_command("prime-optin", "files")
def _bootstrap_optin(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the opt-in state with a legacy system's CSV files (one subfolder per table)."""
    priming.prime_optin_state(args.files, optin.OptinStore(spark, args.output))


@_register_command("prime-extract-audit", "input", "run-date", "landing")
def _bootstrap_extract_audit(spark: SparkSession, args: Arguments) -> None:
    """Append a legacy system's history of sent extracts to the extract audit table."""
    priming.append_audit_history(
        _build_sources(spark, args).landing_files(), args.output, args.run_date
    )


@_register_command("onboard-shopping", "input", "landing")
def _onboard_shopping(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the seven lookup tables of the shopping feed."""
    priming.onboard_shopping(_build_sources(spark, args).landing_files(), args.output)


@_register_command("stage-avro", "files")
def _stage_avro(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the staging tables from Avro files (one subfolder per feed)."""
    avro_staging.FeedStaging(spark, args.output).load(
        {feed: [f"{args.files}/{feed.name}"] for feed in FEEDS}
    )


@_register_command("append-avro", "files", "delivery")
def _append_avro(spark: SparkSession, args: Arguments) -> None:
    """Append Avro files to the transaction table using their embedded schema."""
    avro_staging.append_delivery(
        avro_staging.get_transaction_table(spark, args.output),
        [args.files],
        args.delivery,
    )


@_register_command("stream", "input", "job", "run-date", "every", "landing")
def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over the Parquet files that arrive in its input table's folder, or over a landing folder."""
    root = f"{args.output}/streams/{args.job}"

    def read_batch(name: str) -> DataFrame:
        return read_table(spark, args.input, name)

    def read_stream(name: str) -> DataFrame:
        if args.landing and name == "landing_files":
            return stream_landing_folder(spark, args.landing)
        return stream_table(spark, args.input, name)

    match args.job:
        case "manifests":
            query = WinningManifests(spark, root).start(
                read_stream("landing_files"), args.every
            )
        case "days":
            query = DayCompleteness(spark, root).start(
                read_stream("landing_files"), args.every
            )
        case "fact":
            fact_job = ContinuousFact(spark, root, _build_sources(spark, args).events)
            query = fact_job.start(read_stream("landing_files"), args.every)
        case "delivery":
            delivery_job = HourlyDelivery(
                spark, root, lambda: read_batch("landing_files")
            )
            query = delivery_job.start(read_stream("ad_events"), args.every)
        case "history":
            members = staged_members(read_stream("staged_files"), "snapshot")
            query = ContinuousHistory(spark, root).start(members, args.every)
        case "optin":
            optin_job = ContinuousVendorList(
                spark,
                root,
                get_master_as_of(read_batch("agency_master"), args.run_date),
            )
            query = optin_job.start(read_stream("optin_rules"), args.every)
        case "agencies":
            query = AgencyRefresh(spark, root, read_batch("optin_rules")).start(
                read_stream("agency_master"), args.every
            )
        case _:
            shopping_job = ContinuousMatches(spark, root)
            query = shopping_job.start(
                read_stream("shop_requests"), read_stream("shop_responses"), args.every
            )
    query.awaitTermination()


@_register_command("query", "input", "name")
def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query and write the result as Parquet to a new queries/<name> folder in the warehouse."""
    module_name, _, function_name = args.name.partition(".")
    query = getattr(import_module(f"feedworks.queries.{module_name}"), function_name)
    query(spark, args.input).write.parquet(f"{args.output}/queries/{args.name}")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv``, creating a SparkSession if none is provided."""
    parser = argparse.ArgumentParser(prog="feedworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.handler(spark or build_session(), args)
