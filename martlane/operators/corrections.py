"""What messages that arrive late change in a report that is already published.

A message touches the local day of its page, and the day before if it comes so
soon after midnight that it may end a bounce there.  If it is older than all its
device has sent before, the device was new on another day than thought, and the
day that it was taken to be new on is touched too.  No other day can change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.functions.timefmt import DAY_MS, LOCAL_OFFSET_MS, local_date, plus
from martlane.operators.logs import first_day_anchors
from martlane.operators.traffic import BOUNCE_TIMEOUT_MS

REPORT_KEYS = ["stt", "edt", "vc", "ch", "ar", "is_new"]
FIRST_EVENT = "mid string, ts long, log_id long, claimed string"


def report_day(ts: Column | str) -> Column:
    """The local date that a page counts for; times beyond the calendar share the first day of all."""
    return F.coalesce(local_date(ts), F.lit("0001-01-01").cast("date"))


def earlier_firsts(events: DataFrame, known: DataFrame) -> DataFrame:
    """Each device's first event among ``events``, if none in ``known`` comes before it.  Columns as ``FIRST_EVENT``."""
    event = F.struct("ts", "log_id", "claimed")
    either = events.select("mid", event.alias("new")).unionByName(known.select("mid", event.alias("old")), allowMissingColumns=True)
    firsts = either.groupBy("mid").agg(F.min("new").alias("new"), F.min("old").alias("old"))
    return firsts.where("new is not null and (old is null or new < old)").select("mid", "new.*")


def touched_days(events: DataFrame, firsts: DataFrame, known: DataFrame) -> DataFrame:
    """``day, own``: the days whose report ``events`` may change, and (``own`` false) those read for what follows midnight.

    ``firsts`` are the devices' first events that ``events`` brought, ``known`` those from before.
    """
    reached = F.array(report_day("ts"), report_day(plus("ts", -BOUNCE_TIMEOUT_MS)))
    lost = first_day_anchors(known.join(firsts, "mid", "left_semi")).select(F.col("anchor").alias("day"))
    days = events.select(F.explode(reached).alias("day")).union(lost.where("day is not null")).distinct()
    return days.select(F.inline(F.array(
        F.struct("day", F.lit(True).alias("own")), F.struct(F.date_add("day", 1).alias("day"), F.lit(False).alias("own"))
    ))).groupBy("day").agg(F.max("own").alias("own"))


def needed_events(events: DataFrame, days: DataFrame) -> DataFrame:
    """The events (with ``day``) of the touched days, and those that follow so soon that they may end a bounce there."""
    after_midnight = F.pmod(plus("ts", LOCAL_OFFSET_MS), F.lit(DAY_MS))
    return events.join(days, "day").where(F.col("own") | (after_midnight < BOUNCE_TIMEOUT_MS)).drop("own")


def report_changes(published: DataFrame, report: DataFrame) -> DataFrame:
    """``change`` (added, changed or removed) and the row, for each report key whose row differs; null keys are equal.

    A removed row shows the values last published.
    """
    measures = [c for c in report.columns if c not in REPORT_KEYS]
    side = lambda rows, name: rows.select(*REPORT_KEYS, F.struct(*measures).alias(name))
    both = side(report, "new").unionByName(side(published, "old"), allowMissingColumns=True).groupBy(*REPORT_KEYS).agg(
        F.first("new", ignorenulls=True).alias("new"), F.first("old", ignorenulls=True).alias("old"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        change.alias("change"), *REPORT_KEYS, F.coalesce("new", "old").alias("row")).select("change", *REPORT_KEYS, "row.*")


def latest_report(corrections: DataFrame) -> DataFrame:
    """The report as the corrections (with their ``run_date``) leave it."""
    values = [c for c in corrections.columns if c not in REPORT_KEYS]
    last = corrections.groupBy(*REPORT_KEYS).agg(F.max_by(F.struct(*values), "run_date").alias("row"))
    return last.where("row.change <> 'removed'").select(*REPORT_KEYS, "row.*").drop("run_date", "change")
