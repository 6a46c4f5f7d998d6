"""Manifest ledger operators: deduplicate hourly deliveries, resolve their files and find the days ready to load.

A manifest is a JSON file ``manifests/<feed>-<account>-<yyyyMMddHH>-<stamp>.json`` that lists the data
files for one feed and hour. If an hour is resent, the manifest with the highest stamp supersedes the others.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions.evaluation import evaluate_once
from feedworks.functions.parsing import parse_compact_date
from feedworks.functions.text import translate_value, to_yn_flag
from feedworks.functions.times import at_time, timestamp_literal
from feedworks.operators.ordering import distinct_dates_array, scalar_max
from feedworks.sources.feeds import FEEDS
from feedworks.sources.files import DATA_FOLDER, MANIFEST_FOLDER

FEED_HOUR_KEY = ("feed", "transaction_dt", "transaction_hour")
LEDGER_COLUMNS = (
    "manifest_name",
    *FEED_HOUR_KEY,
    "stamp",
    "duplicate_manifest_ind",
    "processed_flag",
)

# Start time of the daily load, in UTC.
RUN_TIME = time(13, 0)

_FEED_NAMES = sorted(feed.name for feed in FEEDS)
# The feed-hours expected in a complete day. Bit n of a day's bitmask represents slot n.
_FEED_HOUR_SLOTS = [f"{feed}:{hour:02d}" for feed in _FEED_NAMES for hour in range(24)]
_MANIFEST_NAME_PATTERN = rf"\A({'|'.join(_FEED_NAMES)})-[0-9]+-([0-9]{{8}})([01][0-9]|2[0-3])-([0-9]{{14}})\.json\z"

# In priority order: a data file inherits the highest-priority disposition of the manifests that list it.
_DISPOSITIONS = ("due", "waiting", "superseded")


def arrived_before(landing: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the landing files visible to a run starting at ``cutoff``. Lookups are always visible."""
    is_delivery = F.col("path").startswith(MANIFEST_FOLDER) | F.col("path").startswith(
        DATA_FOLDER
    )
    return landing.filter(
        ~is_delivery
        | F.isnull("arrived_ts")
        | (F.col("arrived_ts") < timestamp_literal(cutoff))
    )


def parse_manifests(landing: DataFrame) -> DataFrame:
    """Parse the feed, date, hour and stamp from each manifest's name. All four are null for an invalid name."""
    name = F.substr("path", F.lit(len(MANIFEST_FOLDER) + 1))
    feed, day, hour, stamp = (
        F.regexp_extract(name, _MANIFEST_NAME_PATTERN, group) for group in (1, 2, 3, 4)
    )
    parsed = landing.filter(F.col("path").startswith(MANIFEST_FOLDER)).select(
        name.alias("manifest_name"),
        evaluate_once(feed=feed, day=day, hour=hour, stamp=stamp),
        "arrived_ts",
        "content",
    )
    is_valid = F.col("transaction_dt").isNotNull()
    return parsed.withColumn("transaction_dt", parse_compact_date(F.col("day"))).select(
        "manifest_name",
        F.when(is_valid, F.col("feed")).alias("feed"),
        "transaction_dt",
        F.when(is_valid, F.col("hour").try_cast("int")).alias("transaction_hour"),
        F.when(is_valid, F.col("stamp").try_cast("bigint")).alias("stamp"),
        "arrived_ts",
        "content",
    )


def parse_manifests_for_days(landing: DataFrame, days: Iterable[date]) -> DataFrame:
    """Parse the manifests for ``days``, filtering by path to avoid opening files for other days."""
    path_date = F.regexp_extract(
        F.substr("path", F.lit(len(MANIFEST_FOLDER) + 1)), _MANIFEST_NAME_PATTERN, 2
    )
    return parse_manifests(
        landing.filter(
            path_date.isin([day.isoformat().replace("-", "") for day in days])
        )
    )


def filter_valid_names(manifests: DataFrame) -> DataFrame:
    """Return the manifests whose names parsed successfully."""
    return manifests.filter(F.col("transaction_dt").isNotNull())


def _rank_in_feed_hour() -> Column:
    return F.row_number().over(
        Window.partitionBy(*FEED_HOUR_KEY).orderBy(F.desc("stamp"), "manifest_name")
    )


def get_latest_manifests(manifests: DataFrame) -> DataFrame:
    """Return the manifest with the highest stamp for each feed-hour, breaking ties by ascending name."""
    return (
        filter_valid_names(manifests)
        .withColumn("place", _rank_in_feed_hour())
        .filter(F.col("place") == 1)
        .drop("place")
    )


def flag_duplicates(manifests: DataFrame) -> DataFrame:
    """Add ``duplicate_manifest_ind``: 'N' for the latest manifest, 'Y' if superseded and null for an invalid name."""
    flag = F.when(
        F.col("transaction_dt").isNotNull(), to_yn_flag(_rank_in_feed_hour() > 1)
    )
    return manifests.withColumn("duplicate_manifest_ind", flag)


def manifest_ledger(
    manifests: DataFrame, is_processed: Column | None = None
) -> DataFrame:
    """Build one ledger row per manifest. Manifests are unprocessed unless ``is_processed`` is true."""
    processed_flag = F.lit("N") if is_processed is None else to_yn_flag(is_processed)
    flagged = flag_duplicates(manifests)
    return flagged.withColumn(
        "processed_flag", F.when(F.col("transaction_dt").isNotNull(), processed_flag)
    ).select(*LEDGER_COLUMNS)


def is_due(manifests: DataFrame) -> Column:
    """Return true if ``transaction_dt`` precedes the latest date in ``manifests``, which may still be incomplete."""
    return F.col("transaction_dt") < scalar_max(manifests, "transaction_dt")


def explode_file_paths(manifests: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per distinct ``file_path``, or a single null path if no files are listed."""
    folder = F.substr(F.get_json_object("content", "$.path"), F.lit(2))
    names_json = F.when(
        _is_json(F.col("content")), F.get_json_object("content", "$.files[*].name")
    )
    parsed = manifests.select("*", evaluate_once(folder=folder, names=names_json))
    # get_json_object omits the array brackets when only one name matches.
    names = F.from_json(
        F.expr("if(startswith(names, '['), names, '[' || names || ']')"),
        "array<string>",
    )
    paths = F.transform(names, lambda name: F.concat("folder", F.lit("/"), name))
    exploded = parsed.withColumn(
        "file_path", F.explode_outer(F.array_distinct(F.array_compact(paths)))
    )
    return exploded.drop("content", "folder", "names")


def _is_json(text: Column) -> Column:
    """Return true if ``text`` is exactly one JSON value. Spark's parsers ignore content after the first value.

    To detect it, parse the text in an array followed by its own hash, a sentinel that the input cannot forge.
    """
    sentinel = F.sha2(text, 256)
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        strict_options,
    )
    return F.get(values, 1) == sentinel


def data_files(manifests: DataFrame, landing: DataFrame) -> DataFrame:
    """Return the files listed in the latest manifests, flagging whether each is ``present`` in the landing store."""
    landed_files = landing.select(
        F.col("path").alias("file_path"), F.lit(True).alias("present")
    )
    return (
        explode_file_paths(get_latest_manifests(manifests))
        .join(landed_files, "file_path", "left")
        .select(
            "manifest_name",
            "file_path",
            "feed",
            "transaction_dt",
            F.isnotnull("present").alias("present"),
        )
    )


def select_input_files(files: DataFrame) -> DataFrame:
    """Select the present ``data_files`` for each ``delivery_dt`` on which both feeds have at least one."""
    present = files.filter("present").select(
        F.col("transaction_dt").alias("delivery_dt"), "feed", "file_path"
    )
    feed_counts = present.groupBy("delivery_dt").agg(
        F.size(F.collect_set("feed")).alias("feeds")
    )
    return present.join(
        feed_counts.filter(F.col("feeds") == len(FEEDS)), "delivery_dt", "left_semi"
    ).distinct()


def _delivered_hours_mask() -> Column:
    """Aggregate a day's manifests into a bitmask with one bit per feed-hour, so that resends count once."""
    feed_offset = translate_value(
        F.col("feed"), {feed: 24 * index for index, feed in enumerate(_FEED_NAMES)}
    )
    return F.bit_or(
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            feed_offset + F.col("transaction_hour"),
        )
    )


def summarize_delivered_hours(manifests: DataFrame) -> DataFrame:
    """Count ``feed_hours`` and ``superseded`` manifests and list ``missing`` feed-hours per day. Supports streaming."""
    by_day = filter_valid_names(manifests).groupBy("transaction_dt")
    missing = F.filter(
        F.split(F.lit(",".join(_FEED_HOUR_SLOTS)), ","),
        lambda _, slot: F.getbit("slots", slot) == 0,
    )
    return by_day.agg(
        _delivered_hours_mask().alias("slots"), F.count("*").alias("manifests")
    ).select(
        "transaction_dt",
        F.bit_count("slots").alias("feed_hours"),
        (F.col("manifests") - F.bit_count("slots")).alias("superseded"),
        F.array_join(missing, ",").alias("missing"),
    )


def day_status(is_latest: Column) -> Column:
    """Classify a day from ``summarize_delivered_hours`` as 'open', 'complete' or 'short'."""
    return (
        F.when(is_latest, "open")
        .when(F.col("missing") == "", "complete")
        .otherwise("short")
    )


def with_completeness_status(days: DataFrame) -> DataFrame:
    """Add ``status`` and ``load_order`` (due days ranked latest first) to ``summarize_delivered_hours`` output."""
    newer_day_count = (
        F.array_position(
            F.reverse(distinct_dates_array(days, "transaction_dt")),
            F.col("transaction_dt"),
        )
        - 1
    )
    ranked = days.withColumn(
        "load_order", F.nullif(newer_day_count.cast("int"), F.lit(0))
    )
    return ranked.select(
        *days.columns, day_status(F.isnull("load_order")).alias("status"), "load_order"
    )


def late_manifests(manifests: DataFrame) -> DataFrame:
    """Return the manifests that arrived more than one day after their transaction date, flagging resends."""
    first_arrival = F.min("arrived_ts").over(Window.partitionBy(*FEED_HOUR_KEY))
    arrived_dt = F.col("arrived_ts").cast("date")
    arrivals = flag_duplicates(filter_valid_names(manifests)).select(
        "manifest_name",
        "transaction_dt",
        arrived_dt.alias("arrived_dt"),
        F.datediff(arrived_dt, "transaction_dt").alias("days_late"),
        (F.col("arrived_ts") > first_arrival).alias("is_resend"),
        "duplicate_manifest_ind",
    )
    return arrivals.filter(F.col("days_late") > 1)


def classify_files(landing: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Assign a disposition to each manifest and data file, and count its rows in ``feed_rows``."""
    manifests = parse_manifests(landing)
    classified_manifests = flag_duplicates(manifests).select(
        F.concat(F.lit(MANIFEST_FOLDER), "manifest_name").alias("path"),
        F.when(F.isnull("transaction_dt"), "bad_name")
        .when(F.col("duplicate_manifest_ind") == "Y", "superseded")
        .when(is_due(manifests), "due")
        .otherwise("waiting")
        .alias("disposition"),
        "content",
    )
    disposition = F.coalesce(
        *(
            F.when(F.bool_or(F.col("disposition") == name), name)
            for name in _DISPOSITIONS
        )
    )
    listed_files = (
        explode_file_paths(classified_manifests)
        .groupBy(F.col("file_path").alias("path"))
        .agg(disposition.alias("disposition"))
    )
    delivered_files = (
        landing.filter(F.col("path").startswith(DATA_FOLDER))
        .join(listed_files, "path", "left")
        .select(
            "path", F.coalesce("disposition", F.lit("unlisted")).alias("disposition")
        )
    )
    row_counts = feed_rows.groupBy(F.col("file_path").alias("path")).agg(
        F.count("*").alias("row_count")
    )
    return (
        classified_manifests.drop("content")
        .unionByName(delivered_files)
        .join(row_counts, "path", "left")
        .fillna(0, "row_count")
    )


def plan_daily_loads(
    manifests: DataFrame, first_run: date, last_run: date, run_time: time = RUN_TIME
) -> DataFrame:
    """Return the dates each daily run loads, with their load order and status (complete, short or restatement).

    A run loads every pending date except the latest. Each manifest is therefore loaded by the first run
    that sees both it and a manifest for a later date, so the runs need not be simulated sequentially.
    """
    arrived_dt = F.col("arrived_ts").cast("date")
    next_run = F.when(
        F.col("arrived_ts") >= at_time(arrived_dt, run_time), arrived_dt + 1
    ).otherwise(arrived_dt)
    arrivals = (
        filter_valid_names(manifests)
        .groupBy(
            "transaction_dt", F.greatest(next_run, F.lit(first_run)).alias("seen_dt")
        )
        .agg(_delivered_hours_mask().alias("slots"))
        .filter(F.col("seen_dt") <= last_run)
    )
    latest_by_run = arrivals.groupBy("seen_dt").agg(
        F.max("transaction_dt").alias("newest_dt")
    )
    runs = latest_by_run.agg(
        F.sort_array(F.collect_list(F.struct("seen_dt", "newest_dt")))
    ).scalar()
    due_from = F.get(
        F.filter("runs", lambda run: run.newest_dt > F.col("transaction_dt")), 0
    ).seen_dt
    loads = (
        arrivals.withColumn("runs", runs)
        .withColumn("due_from", due_from)
        .filter(F.col("due_from").isNotNull())
        .groupBy(F.greatest("seen_dt", "due_from").alias("run_dt"), "transaction_dt")
        .agg(F.bit_count(F.bit_or("slots")).alias("feed_hours"))
    )
    is_reload = F.col("run_dt") > F.min("run_dt").over(
        Window.partitionBy("transaction_dt")
    )
    status = (
        F.when(F.col("feed_hours") == len(_FEED_HOUR_SLOTS), "complete")
        .when(is_reload, "restatement")
        .otherwise("short")
    )
    return loads.select(
        "run_dt",
        "transaction_dt",
        F.row_number()
        .over(Window.partitionBy("run_dt").orderBy(F.desc("transaction_dt")))
        .alias("turn"),
        "feed_hours",
        status.alias("status"),
    ).withColumn("historical_file_flag", to_yn_flag(F.col("status") == "restatement"))
