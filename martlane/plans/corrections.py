"""The daily traffic report, kept right while messages of earlier days still arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.functions.timefmt import local_date
from martlane.operators import corrections as CO
from martlane.operators import logs as L
from martlane.operators import stats as S
from martlane.operators import traffic as TR
from martlane.session import run_dir
from martlane.sources.tables import APP_LOG, read_table, read_written, spread

SHOP_CLOCK = dt.timezone(dt.timedelta(hours=8))
CORRECTION = ("change string, stt string, edt string, vc string, ch string, ar string, is_new string, uv_ct long, pv_ct long, "
              "sv_ct long, uj_ct long, dur_sum long, ts long")
_EVENT = ("log_id long, mid string, uid string, ts long, vc string, ch string, ar string, claimed string, has_start boolean, "
          "page_is_object boolean, page_id string, last_page_id string, item string, item_type string, during_time long, "
          "source_type string")


def corrections(spark: SparkSession, store: str) -> DataFrame:
    """All corrections published below ``store``, with the ``run_date`` of each."""
    return read_written(spark, f"{store}/corrections", f"{CORRECTION}, run_date date")


def correct_report(spark: SparkSession, source_dir: str, store: str, run_date: dt.date) -> None:
    """Take in the messages that arrived on ``run_date`` (shop clock) and publish what they change in the report.

    Only these messages are parsed, and only days that they touch are counted
    again, from the events that earlier runs left in ``store``.  Everything is
    written under the run's date and read up to it, so that a repeated run
    replaces its own rows and adds nothing.  Copies of a message arrive together.
    """
    start = dt.datetime.combine(run_date, dt.time(), SHOP_CLOCK)
    arrived = F.col("arrived_at")
    log = read_table(spark, source_dir, APP_LOG).where((arrived >= F.lit(start)) & (arrived < F.lit(start + dt.timedelta(days=1))))

    def kept(name: str, schema: str) -> DataFrame:
        return read_written(spark, f"{store}/{name}", f"{schema}, run_date date")

    def keep(rows: DataFrame, name: str, *partition_by: str) -> None:
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{store}/{name}/run_date={run_date}")

    columns = [c.split()[0] for c in _EVENT.split(", ")]
    keep(L.clean_events(spread(log)).select(*columns, CO.report_day("ts").alias("day")), "events", "day")
    events = kept("events", f"{_EVENT}, day date").where(F.col("run_date") <= F.lit(run_date))
    new = events.where(F.col("run_date") == F.lit(run_date))

    known = kept("firsts", CO.FIRST_EVENT).where(F.col("run_date") < F.lit(run_date))
    keep(CO.earlier_firsts(new, known), "firsts")
    firsts = kept("firsts", CO.FIRST_EVENT).where(F.col("run_date") <= F.lit(run_date))
    keep(CO.touched_days(new, firsts.where(F.col("run_date") == F.lit(run_date)), known), "touched")
    days = kept("touched", "day date, own boolean").where(F.col("run_date") == F.lit(run_date)).drop("run_date")

    pages = TR.page_log(L.flag_by_anchor(CO.needed_events(events, days), L.first_day_anchors(firsts)))
    own_days = days.where("own").select("day")
    of_own_days = lambda report: report.withColumn("day", CO.report_day("ts")).join(own_days, "day", "left_semi").drop("day")
    report = of_own_days(S.visitor_stats(pages, TR.unique_visits(pages), TR.bounces(pages), **S.daily()))
    published = of_own_days(CO.latest_report(corrections(spark, store).where(F.col("run_date") < F.lit(run_date))))
    keep(CO.report_changes(published, report), "corrections")


def late_data_corrections(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The daily traffic report run once per arrival day, oldest first: what each run added, changed or removed."""
    store = output_dir or run_dir(spark, "late_data_corrections")
    arrival = local_date(F.unix_millis("arrived_at")).alias("run_date")
    for row in read_table(spark, source_dir, APP_LOG).select(arrival).distinct().orderBy("run_date").collect():  # a row per day
        correct_report(spark, source_dir, store, row["run_date"])
    return corrections(spark, store).select("run_date", *[c.split()[0] for c in CORRECTION.split(", ")])


# Jobs of this module, by name.
JOBS = [
    "late_data_corrections",
]
