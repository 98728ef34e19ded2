"""Log jobs: quarantine, archive, new-visitor flags and the topic split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.operators import logs as L
from martlane.session import run_dir
from martlane.sources import topics
from martlane.sources.tables import read_log


def staged_messages(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse and de-duplicate the log once and write the typed messages.

    Most log jobs have several consumers of the parsed log (the events, the
    per-device aggregate of the flag correction, the quarantine, the pages
    behind each statistic).  Catalyst prunes each branch to different columns,
    so the branches would not share one exchange and each would parse every
    line again.  Writing the typed messages once (columnar, much smaller than
    the JSON) makes every later branch a pruned Parquet read, and cuts the
    lineage.
    """
    out = output_dir or run_dir(spark, "messages")
    msgs = L.messages(read_log(spark, source_dir))
    topics.write_table(msgs, f"{out}/messages")
    return topics.read_table(spark, f"{out}/messages", msgs.schema)


def clean_from(msgs: DataFrame) -> DataFrame:
    return msgs.filter("is_clean").drop("is_clean", "dirty_line")


def clean_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_from(staged_messages(spark, source_dir))


def events_first_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean events with ``is_new`` corrected by first day (the default correction)."""
    return L.new_flag_first_day(clean_events(spark, source_dir))


def events_first_event(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.new_flag_first_event(clean_events(spark, source_dir))


def log_quarantine(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Classify every message as clean or dirty; dirty lines go to the quarantine table.

    The classification is written once; the quarantine table is then cut from
    the written classification, so each line is parsed once.
    """
    out = output_dir or run_dir(spark, "log_quarantine")
    result = L.quarantine(read_log(spark, source_dir))
    topics.write_table(result, f"{out}/messages")
    written = topics.read_table(spark, f"{out}/messages", result.schema)
    topics.write_table(
        written.filter("is_dirty").select("log_id", "line"), f"{out}/quarantine"
    )
    return written


def raw_log_archive(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Archive each message once, unchanged, into one folder per local arrival date."""
    out = output_dir or run_dir(spark, "raw_log_archive")
    rows = L.raw_archive_rows(read_log(spark, source_dir))
    topics.write_table(rows, f"{out}/archive", partition_by="dt")
    return topics.read_table(spark, f"{out}/archive", rows.schema)


def new_flag_first_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per device, only the first event claiming to be new keeps the claim."""
    return events_first_event(spark, source_dir).select("log_id", "mid", "ts", "claimed", "is_new")


def new_flag_first_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """A device counts as new only on the local date of its first event."""
    return events_first_day(spark, source_dir).select("log_id", "mid", "ts", "claimed", "is_new")


QUARANTINE_TOPIC = "quarantine"


def _split_job(spark, source_dir, correct, split, name, output_dir) -> DataFrame:
    """Quarantine and topic split from one parse of the log.

    Clean events and dirty lines come from the staged messages, and both
    outputs are written by one job: each topic and the quarantine is its own
    ``topic=`` folder.
    """
    out = output_dir or run_dir(spark, name)
    msgs = staged_messages(spark, source_dir, out)
    records = split(correct(clean_from(msgs)))
    dirty = msgs.filter(~F.col("is_clean")).select(
        F.lit(QUARANTINE_TOPIC).alias("topic"), "log_id", F.col("dirty_line").alias("line")
    )
    both = records.withColumn("line", F.lit(None).cast("string")).unionByName(dirty, allowMissingColumns=True)
    topics.write_topic(both, f"{out}/topics", partition_by="topic")
    written = topics.read_topic(spark, f"{out}/topics", both.schema)
    return written.filter(F.col("topic") != QUARANTINE_TOPIC).select(*records.columns)


def log_split_v1(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """First-generation log job: start, page and display topics, flags by first claim."""
    return _split_job(spark, source_dir, L.new_flag_first_event, L.split_v1, "log_split_v1", output_dir)


def log_split_v2(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Second-generation log job: error, start, page, display and action topics,
    flags by first day."""
    return _split_job(spark, source_dir, L.new_flag_first_day, L.split_v2, "log_split_v2", output_dir)


def display_exposures(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per product or activity exposure shown on a page, with the page's context."""
    return L.display_exposures(L.clean_events(read_log(spark, source_dir)))


def page_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per user action on a page, stamped with the page's time."""
    return L.page_actions(L.clean_events(read_log(spark, source_dir)))


def error_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every clean event that reports an app error, with device, page and error code."""
    return L.error_log(L.clean_events(read_log(spark, source_dir)))


def start_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """App launches with device, version, channel, area and launch timings."""
    return L.start_log(events_first_day(spark, source_dir))


# Jobs of this module, by name.
JOBS = [
    "log_quarantine",
    "raw_log_archive",
    "new_flag_first_event",
    "new_flag_first_day",
    "log_split_v1",
    "log_split_v2",
    "display_exposures",
    "page_actions",
    "error_log",
    "start_log",
]
