"""Daily jobs over folders laid out as ``dt=YYYY-MM-DD/...``.

Only files under a ``dt=`` folder directly below the input folder are read;
the day is the folder's date, whatever event times the lines hold. The path
filter is evaluated while listing, so other files are never opened.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.errors import OutputExistsError, ShortRecordError, reraise_job_errors
from keytally.fs import child_names, exists, has_success_marker
from keytally.functions.fields import has_min_fields, nth_field
from keytally.operators.records import RECORD_WIDTH, keyed_lines
from keytally.plans.counts import keyed_records
from keytally.plans.results import incremental_update
from keytally.reuse import keep, release
from keytally.sinks.kv_text import read_kv_text
from keytally.sinks.tables import replace_partitions
from keytally.sources.results import parse_result_line
from keytally.sources.text import WILDCARD, list_files, read_lines

DAY_FOLDER = r"^dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def folder_day(rel: Column) -> Column:
    """The date of the ``dt=`` folder a relative path sits in, or NULL."""
    return F.when(rel.rlike(DAY_FOLDER), F.try_to_date(F.substring(rel, 4, 10)))


def in_day_folder(rel: Column) -> Column:
    """Path filter: files under any ``dt=`` folder."""
    return rel.rlike(DAY_FOLDER)


@dataclass
class DayCounts:
    """Per-day counts, the days that failed validation, and days refused.

    ``existing_days`` are days whose output folder already existed; they are
    left untouched and not written again.
    """

    counts: DataFrame
    failed_days: list[dt.date]
    existing_days: list[dt.date] = field(default_factory=list)


def written_days(spark: SparkSession, output_path: str) -> list[dt.date]:
    """Days that already have a ``day=YYYY-MM-DD`` folder under ``output_path``."""
    found = []
    for name in child_names(spark, output_path):
        if name.startswith("day="):
            try:
                found.append(dt.date.fromisoformat(name[len("day="):]))
            except ValueError:
                continue
    return sorted(found)


def count_by_day(spark: SparkSession, input_path: str, output_path: str | None = None,
                 min_fields: int = RECORD_WIDTH) -> DayCounts:
    """``day, key, cnt`` per ``dt=`` folder; a short line fails only its own day.

    One aggregation on (day, key) also flags short lines: they form a NULL-key
    group, which marks their day as failed.
    The days that passed are written as one ``day=YYYY-MM-DD`` folder of
    ``key<TAB>cnt`` lines each, in key byte order. Into an existing output
    folder only days without a folder are added; existing day folders are
    refused and left untouched.
    """
    lines = read_lines(spark, input_path, path_filter=in_day_folder)
    wide = has_min_fields("value", ",", min_fields)
    key = F.when(wide, F.concat(nth_field("value", ",", 6), F.lit("*"), nth_field("value", ",", 7)))
    grouped = keep(lines.select(folder_day(F.col("file_path")).alias("day"), key.alias("key"),
                                (~wide).cast("int").alias("short"))
                   .where(F.col("day").isNotNull())
                   .groupBy("day", "key")
                   .agg(F.count(F.lit(1)).alias("cnt"), F.max("short").alias("short")))
    failed = sorted(r["day"] for r in grouped.where(F.col("short") == 1)
                    .select("day").distinct().collect())
    good = grouped.where(F.col("key").isNotNull())
    if failed:
        good = good.where(~F.col("day").isin(failed))
    good = good.select("day", "key", "cnt")
    existing: list[dt.date] = []
    if output_path is not None:
        existing = written_days(spark, output_path)
        if existing:
            good = good.where(~F.col("day").isin(existing))
        # Range-sorted by (day, key): each task writes a key-ordered run into
        # each day folder it covers, and part-file names follow task order.
        ordered = keep(good.orderBy("day", "key"), tag=output_path)
        lines = ordered.select(
            F.concat("key", F.lit("\t"), F.col("cnt").cast("string")).alias("value"), "day")
        # A new output folder must not exist; into an existing one only new
        # day folders are added (the existing days were filtered out above).
        mode = "append" if exists(spark, output_path) else "errorifexists"
        with reraise_job_errors():
            lines.write.mode(mode).partitionBy("day").text(output_path)
        release(grouped)
        good = ordered
    else:
        good = good.orderBy("day", "key")
    return DayCounts(good, failed, existing)


def read_day_outputs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``day=YYYY-MM-DD`` folders of ``key<TAB>cnt`` lines as ``day, key, cnt``."""
    lines = read_lines(spark, path)
    parsed = parse_result_line(F.col("value"))
    day = F.to_date(F.regexp_extract("file_path", r"(?:^|/)day=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1))
    return (lines.select(day.alias("day"), parsed["key"].alias("key"),
                         parsed["cnt"].alias("cnt")).orderBy("day", "key"))


def count_field_pairs_by_day(spark: SparkSession, input_path: str,
                             output_path: str | None = None) -> DataFrame:
    """Per-day counts, written per day when ``output_path`` is given.

    After writing every day it can, raises ``ShortRecordError`` naming days
    with short records, or ``OutputExistsError`` naming days whose output
    folder already existed.
    """
    result = count_by_day(spark, input_path, output_path)
    if result.failed_days or result.existing_days:
        release(result.counts)
    if result.failed_days:
        days = ", ".join(d.isoformat() for d in result.failed_days)
        raise ShortRecordError(f"short records in day folders: {days}")
    if result.existing_days:
        days = ", ".join(d.isoformat() for d in result.existing_days)
        raise OutputExistsError(f"PATH_ALREADY_EXISTS: day output folders exist: {days}")
    return result.counts


def cumulative_by_day(per_day: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Running totals: for each day and each key seen on or before it, counts so far.

    ``days`` lists the days to report in its column ``day``; left out, they are those with counts.

    One window per key gives the total after each of its days and the key's
    next day; the total then stands for all days in between. A window partition
    never holds more rows than there are days.
    """
    by_day = Window.partitionBy("key").orderBy("day")
    totals = per_day.select(
        "key", "day", F.lead("day").over(by_day).alias("next_day"),
        F.sum("cnt").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cnt"))
    # The list of days is bounded by the calendar: one per dt folder.
    days = per_day.select("day").distinct() if days is None else days.select("day").distinct()
    last_day = days.agg(F.max("day")).scalar()
    until = F.coalesce(F.date_sub("next_day", 1), F.greatest("day", last_day))
    standing = totals.select("key", "cnt", F.explode(F.sequence("day", until)).alias("day"))
    return (standing.join(F.broadcast(days), "day", "left_semi")
            .select("day", "key", "cnt").orderBy("day", "key"))


def cumulative_counts_by_day(spark: SparkSession, input_path: str) -> DataFrame:
    """Running totals for every day that has a ``dt=`` folder, one whose files are empty included."""
    folders = spark.createDataFrame([(day,) for day in day_folders(spark, input_path)], "day date")
    return cumulative_by_day(count_field_pairs_by_day(spark, input_path), folders)


def count_day(spark: SparkSession, input_path: str, day: dt.date) -> DataFrame:
    """``day, key, cnt`` of one ``dt=`` folder; a short line fails the job."""
    keyed = keyed_records(spark, input_path, subfolder=f"dt={day.isoformat()}")
    return (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.lit(day).alias("day"), "key", "cnt"))


def upsert_day(spark: SparkSession, input_path: str, table_path: str, day: dt.date) -> None:
    """Recount one day folder and replace exactly that day's rows in the table.

    The table is Parquet partitioned by day; dynamic partition overwrite swaps
    the day's partition at commit, so other days are untouched and a failed
    recount leaves the table as it was. Each day partition also holds one
    marker row (NULL key, count 0) recording that the day was counted, so the
    partition is replaced even when the recount finds no lines at all.
    """
    counts = count_day(spark, input_path, day)
    marker = spark.range(1).select(F.lit(day).alias("day"), F.lit(None).cast("string").alias("key"),
                                   F.lit(0).cast("bigint").alias("cnt"))
    replace_partitions(counts.unionByName(marker), table_path, "day")


def read_day_table(spark: SparkSession, table_path: str) -> DataFrame:
    """``day, key, cnt`` of a table written by ``upsert_day`` (marker rows left out)."""
    return (spark.read.parquet(table_path).where(F.col("key").isNotNull())
            .select(F.col("day").cast("date").alias("day"), "key", "cnt").orderBy("day", "key"))


def day_folders(spark: SparkSession, input_path: str) -> list[dt.date]:
    """Dates of the ``dt=`` folders with a visible entry, ascending, from names alone."""
    if WILDCARD.search(input_path) or not exists(spark, input_path):
        # Below a glob the folders follow from the files; a missing folder fails here.
        files = list_files(spark, input_path, path_filter=in_day_folder)
        days = files.select(folder_day(F.col("file_path")).alias("day")).where(
            F.col("day").isNotNull()).distinct()
        return sorted(r["day"] for r in days.collect())
    found = []
    for name in child_names(spark, input_path):
        if re.match(DAY_FOLDER, f"{name}/") and any(
                not entry.startswith(("_", ".")) for entry in child_names(spark, f"{input_path.rstrip('/')}/{name}")):
            try:
                found.append(dt.date.fromisoformat(name[len("dt="):]))
            except ValueError:
                continue
    return sorted(found)


def replay_daily_updates(spark: SparkSession, input_path: str, work_path: str) -> DataFrame:
    """Apply the incremental update once per day folder, in day order.

    Round ``d`` writes ``work_path/round=d`` from the previous round's folder
    and day ``d``'s lines. A round whose folder carries Spark's success marker
    is complete and is skipped, so a stopped replay resumes after its last
    completed round; earlier rounds' folders are never touched. A round that was
    killed while writing is written again beside what it left, as ``round=d.2``
    and so on.
    """
    previous = None
    for day in day_folders(spark, input_path):
        first = f"{work_path.rstrip('/')}/round={day.isoformat()}"
        target, attempt = first, 1
        while exists(spark, target) and not has_success_marker(spark, target):
            attempt += 1
            target = f"{first}.{attempt}"
        if not exists(spark, target):
            # The round's folder is the next round's input; its kept rows are
            # not needed in memory.
            release(incremental_update(spark, previous, input_path, target,
                                       subfolder=f"dt={day.isoformat()}"))
        previous = target
    if previous is None:
        return spark.createDataFrame([], "key string, cnt bigint")
    return read_kv_text(spark, previous)


# Event times come in three forms: "yyyy-MM-dd HH:mm:ss", ISO-8601 with a Z,
# and Unix epoch seconds. All are UTC.
_EVENT_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"
_EVENT_EPOCH = r"^[0-9]{9,11}\z"


def event_day(field: Column) -> Column:
    """The UTC date of an event-time field, or NULL when it has none of the forms."""
    from_text = F.try_to_date(F.substring(field, 1, 10), "yyyy-MM-dd")
    from_epoch = F.date_from_unix_date(
        F.floor(field.try_cast("bigint") / F.lit(86400)).cast("int"))
    return (F.when(field.rlike(_EVENT_DATE_TIME), from_text)
            .when(field.rlike(_EVENT_EPOCH), from_epoch))


def event_time(field: Column) -> Column:
    """The instant of an event-time field, or NULL when it is none; the session's time zone plays no part."""
    text = F.concat(F.substring(field, 1, 10), F.lit(" "), F.substring(field, 12, 8), F.lit("+00:00"))
    return (F.when(field.rlike(_EVENT_DATE_TIME), text.try_cast("timestamp"))
            .when(field.rlike(_EVENT_EPOCH), F.timestamp_seconds(field.try_cast("bigint"))))


def count_by_event_day(spark: SparkSession, input_path: str) -> DataFrame:
    """``event_day, key, cnt``: lines per event date (field 1) and key.

    Late lines land on their own event day, whichever folder holds them; a
    line whose event time has none of the known forms is counted under a NULL
    day, so the counts still add up to the number of read lines.
    """
    lines = read_lines(spark, input_path)
    keyed = keyed_lines(lines, keep=("value",))
    with_day = keyed.select(event_day(nth_field("value", ",", 1)).alias("event_day"), "key")
    return (with_day.groupBy("event_day", "key").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("event_day").asc_nulls_first(), "key"))
