"""The corrected daily report against reports over what had arrived by then; the messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from martlane.operators.corrections import latest_report
from martlane.plans import corrections as CO
from martlane.plans import traffic
from martlane.streaming.pipelines import APP_LOG_SCHEMA
from tests.frames import diff, spark_rows
from tests.shop import START, START_MS

HOUR = 3600


def page(mid: str, second: float, is_new: str = "1", last: str | None = None, ch: str | None = "a") -> str:
    common = {"mid": mid, "is_new": is_new, "vc": "1", "ar": "x"} | ({"ch": ch} if ch else {})
    return json.dumps({"common": common, "ts": START_MS + int(second * 1000),
                       "page": {"page_id": "home", "during_time": 7} | ({"last_page_id": last} if last else {})})


def write_log(spark, folder: str, lines: list[tuple[float, str]]) -> str:
    """Write ``(second of arrival, line)`` as a log."""
    rows = [(k, START + dt.timedelta(seconds=at), line) for k, (at, line) in enumerate(lines, 1)]
    spark.createDataFrame(rows + rows[:3], APP_LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/app_log.parquet")
    return folder


def test_a_late_page_changes_a_published_row(spark, scratch):
    source = write_log(spark, scratch, [(k, page("m", k, last="home")) for k in range(5)] + [(25 * HOUR, page("m", 9, last="home"))])
    rows = CO.late_data_corrections(spark, source).orderBy("run_date").collect()
    assert [(str(r.run_date), r.change, r.stt, r.pv_ct) for r in rows] == [
        ("2026-03-02", "added", "2026-03-02 00:00:00", 5), ("2026-03-03", "changed", "2026-03-02 00:00:00", 6)]


def test_an_older_first_visit_removes_the_claim_to_be_new(spark, scratch):
    """The device turns out to have been there the day before, so its row for new devices goes."""
    source = write_log(spark, scratch, [(30 * HOUR, page("m", 29 * HOUR)), (50 * HOUR, page("m", HOUR))])
    rows = CO.late_data_corrections(spark, source).collect()
    assert {(str(r.run_date), r.change, r.stt[:10], r.is_new, r.uv_ct) for r in rows} == {
        ("2026-03-03", "added", "2026-03-03", "1", 1), ("2026-03-04", "removed", "2026-03-03", "1", 1),
        ("2026-03-04", "added", "2026-03-03", "0", 1), ("2026-03-04", "added", "2026-03-02", "1", 1)}


def test_every_run_leaves_the_report_of_what_had_arrived(spark, scratch):
    rng, lines = random.Random(3), []
    for _ in range(600):
        day = rng.randint(0, 3)
        second = day * 24 * HOUR + rng.choice([rng.uniform(0, 24 * HOUR), rng.uniform(-8, 8)])
        late = rng.choice([0, 0, 0, 24 * HOUR, 48 * HOUR])
        lines.append((max(second, 0) + late, page(f"m{rng.randint(0, 25)}", second, rng.choice("01"), rng.choice([None, "home"]), rng.choice(["a", None]))))
    lines += [(5, "no message"), (70 * HOUR, json.dumps({"common": {"mid": "m1", "is_new": "1"}, "ts": 2**62, "page": {"page_id": "home"}}))]
    source, store = write_log(spark, f"{scratch}/in", lines), f"{scratch}/store"
    found = CO.late_data_corrections(spark, source, store)
    dates = [r.run_date for r in found.select("run_date").distinct().orderBy("run_date").collect()]
    assert len(dates) >= 5
    for k, date in enumerate(dates):
        until = START + dt.timedelta(days=(date - dt.date(2026, 3, 2)).days + 1)
        spark.read.parquet(f"{source}/app_log.parquet").where(F.col("arrived_at") < F.lit(until)).write.parquet(f"{scratch}/{k}/app_log.parquet")
        expected = traffic.visitor_stats_daily(spark, f"{scratch}/{k}")
        report = latest_report(found.where(F.col("run_date") <= F.lit(date))).select(*expected.columns)
        assert spark_rows(report) == spark_rows(expected), (date, diff(spark_rows(report), spark_rows(expected)))

    before = spark_rows(found)
    for date in (dates[-1], dates[1]):
        CO.correct_report(spark, source, store, date)
    assert spark_rows(CO.corrections(spark, store).select(*found.columns)) == before


def test_the_last_values_are_the_daily_report(spark, sf0001):
    expected = traffic.visitor_stats_daily(spark, sf0001)
    report = latest_report(CO.late_data_corrections(spark, sf0001)).select(*expected.columns)
    assert spark_rows(report) == spark_rows(expected), diff(spark_rows(report), spark_rows(expected))
