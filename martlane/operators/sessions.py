"""Sessions of page views, and how far each gets towards a purchase.

A device's pages are ordered by ``(ts, log_id)``, and every entry page starts a
session.  A session's number is the count of entries up to it.  The device's
pages are cut into slices of time: entries are counted inside each slice, and
the totals of the slices before it are added.  So a busy device is spread over
as many groups as it has active slices, and no group spans its history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.timefmt import floor_div, local_date
from martlane.operators.traffic import is_entry

SLICE_MS = 3_600_000
SESSION_COLUMNS = ["session_id", "mid", "ch", "start_ts", "end_ts", "page_ct", "dur_sum", "landing_page", "exit_page"]
#: Pages that lead to a purchase, in order.
PURCHASE_STEPS = ("good_detail", "cart", "trade", "payment")


def number_sessions(pages: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """``pages`` with ``session_no``, counted from 0 for pages before the device's first entry, and their ``time_slice``."""
    first = -(2**63) // slice_ms - 1  # for times too early to be cut
    marked = pages.withColumn("time_slice", F.coalesce(floor_div("ts", slice_ms), F.lit(first))).withColumn(
        "_entry", F.when(is_entry("v1"), 1).otherwise(0))
    earlier = Window.partitionBy("mid").orderBy("time_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = marked.groupBy("mid", "time_slice").agg(F.sum("_entry").alias("_entries")).select(
        "mid", "time_slice", F.coalesce(F.sum("_entries").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("mid", "time_slice").orderBy("ts", "log_id").rowsBetween(Window.unboundedPreceding, 0)
    return marked.withColumn("_inside", F.sum("_entry").over(inside)).join(before, ["mid", "time_slice"]).withColumn(
        "session_no", F.col("_before") + F.col("_inside")).drop("_entry", "_before", "_inside")


def session_summary(pages: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """One row per session: its first and last page, their times, pages and dwell time."""
    page = F.struct("ts", "log_id", "ch", "page_id")
    sessions = number_sessions(pages, slice_ms).groupBy("mid", "session_no").agg(
        F.min(page).alias("first"), F.max(page).alias("last"), F.count("*").alias("page_ct"),
        F.coalesce(F.sum("during_time"), F.lit(0)).alias("dur_sum"))
    return sessions.select(
        F.col("first.log_id").alias("session_id"), "mid", F.col("first.ch").alias("ch"), F.col("first.ts").alias("start_ts"),
        F.col("last.ts").alias("end_ts"), "page_ct", "dur_sum", F.col("first.page_id").alias("landing_page"),
        F.col("last.page_id").alias("exit_page"))


def steps_after(pages: Column, n_steps: int) -> Column:
    """How many steps are reached after ``pages`` for every number reached before them.

    ``pages`` is an array of step numbers from 1, in order.  Such summaries of
    consecutive parts combine to that of the whole.
    """
    before = F.array(*[F.lit(k) for k in range(n_steps + 1)])
    return F.aggregate(pages, before, lambda reached, step: F.transform(reached, lambda r: F.when(step == r + 1, step).otherwise(r)))


def steps_reached(sessions: DataFrame, steps: tuple[str, ...] = PURCHASE_STEPS) -> DataFrame:
    """``mid, session_no, start_ts, ch, reached`` per session of ``number_sessions``: how many ``steps`` it reaches in order.

    Each further step counts from its first page after the page that reached
    the step before; other pages may lie between.
    """
    step = reduce(lambda found, k: found.when(F.col("page_id") == steps[k], k + 1), range(1, len(steps)),
                  F.when(F.col("page_id") == steps[0], 1))
    in_order = F.array_sort(F.collect_list(F.when(step.isNotNull(), F.struct("ts", "log_id", step.alias("step")))))
    first = F.min(F.struct("ts", "log_id", "ch"))
    parts = sessions.groupBy("mid", "session_no", "time_slice").agg(first.alias("first"), in_order.alias("pages")).withColumn(
        "after", steps_after(F.col("pages.step"), len(steps)))
    whole = parts.groupBy("mid", "session_no").agg(
        F.min("first").alias("first"), F.array_sort(F.collect_list(F.struct("time_slice", "after"))).alias("parts"))
    reached = F.aggregate("parts", F.lit(0), lambda r, part: F.get(part["after"], r))
    return whole.select("mid", "session_no", F.col("first.ts").alias("start_ts"), F.col("first.ch").alias("ch"), reached.alias("reached"))


def purchase_funnel(pages: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Sessions per local start date and channel, and how many of them get to each step of a purchase."""
    found = steps_reached(number_sessions(pages, slice_ms))
    names = ["detail_ct", "cart_ct", "trade_ct", "payment_ct"]
    return found.groupBy(local_date("start_ts").alias("stat_date"), "ch").agg(
        F.count("*").alias("session_ct"), *[F.count_if(F.col("reached") > k).alias(name) for k, name in enumerate(names)])


def device_retention(events: DataFrame) -> DataFrame:
    """Of the devices new on each day, how many are active on each later day.

    ``events`` must carry the corrected ``is_new``.  Each device counts once per
    day, however much it sends.
    """
    days = events.groupBy("mid", local_date("ts").alias("day")).agg(
        F.max(F.coalesce(F.col("is_new") == "1", F.lit(False))).alias("is_new")).where("day is not null")
    fresh = days.where("is_new").select("mid", F.col("day").alias("new_date"))
    active = days.join(fresh, "mid").groupBy("new_date", F.date_diff("day", "new_date").alias("day_no")).agg(
        F.count("*").alias("active_devices"))
    cohorts = active.where("day_no = 0").select("new_date", F.col("active_devices").alias("new_devices"))
    return active.where("day_no >= 0").join(cohorts, "new_date").select(
        "new_date", "day_no", "new_devices", "active_devices", (F.col("active_devices") / F.col("new_devices")).alias("retention"))
