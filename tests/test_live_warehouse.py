"""The live warehouse: rows that arrive while it runs, stops at any point, and batches that are repeated."""

from __future__ import annotations

import os
from collections import Counter

from martlane.plans import changes, live, logs, traffic
from martlane.plans.streams import StreamRun
from martlane.streaming import pipelines as SP
from tests.frames import spark_rows


def forget_last_commit(root: str, query: str) -> None:
    """Leave the checkpoint as a stop between a sink's last write and its commit would."""
    folder = f"{root}/_checkpoints/{query}/commits"
    last = max(int(name) for name in os.listdir(folder) if name.isdigit())
    os.remove(f"{folder}/{last}")
    if os.path.exists(f"{folder}/.{last}.crc"):
        os.remove(f"{folder}/.{last}.crc")


def batch_counts(spark, source: str, scratch: str) -> dict[str, int]:
    """The same counts from the batch jobs."""
    counts = Counter(r.topic for r in logs.log_split_v2(spark, source, f"{scratch}/split").select("topic").collect())
    counts["quarantine"] = logs.log_quarantine(spark, source, f"{scratch}/q").where("is_dirty").count()
    counts["unique_visits"] = traffic.unique_visits(spark, source, f"{scratch}/u").count()
    routed = changes.change_route(spark, source, f"{scratch}/r").select("sink_kind", "sink_table", "data.id").collect()
    counts.update(r.sink_table for r in routed if r.sink_kind == "fact")
    counts["unmatched"] = sum(r.sink_kind == "unmatched" for r in routed)
    counts.update(table for table, _ in {(r.sink_table, r.id) for r in routed if r.sink_kind == "dim"})
    return {k: n for k, n in counts.items() if n}


def test_stops_and_repeated_batches_change_no_count(spark, sf0001, scratch):
    history = StreamRun(spark, sf0001, "history", f"{scratch}/history", 2)
    history.by_clock = True
    inbox, root = history.path("replay"), f"{scratch}/warehouse"

    def deliver(index: int) -> None:
        history.publish_log(index)
        history.publish_changes(index)

    deliver(0)
    rounds = []

    def stop() -> bool:
        """The second half arrives while the application runs."""
        rounds.append(len(rounds))
        if len(rounds) == 1:
            deliver(1)
        return len(rounds) == 2

    live.LiveWarehouse(spark, inbox, sf0001, root).run(stop, pause=0)
    expected = batch_counts(spark, sf0001, scratch)
    resumed = live.LiveWarehouse(spark, inbox, sf0001, root)
    assert {r.output: r.row_ct for r in resumed.record_counts().collect()} == expected
    # Stopped between a sink's write and its commit: the last batches are written again.
    for query in ("inputs/app_log", "events", "change_route", "topics", "unique_visit", "visitor_stats"):
        forget_last_commit(root, query)
    visitors = spark_rows(SP.read_store(spark, f"{root}/visitor_stats", ["stt", "vc", "ch", "ar", "is_new", "pv_ct"]))
    resumed.run(stop=lambda: True)
    assert {r.output: r.row_ct for r in resumed.record_counts().collect()} == expected
    assert visitors == spark_rows(SP.read_store(spark, f"{root}/visitor_stats", ["stt", "vc", "ch", "ar", "is_new", "pv_ct"]))
    for store in ("order_wide", "payment_wide", "bounce", "keyword_stats", "province_stats", "product_stats"):
        assert os.path.isdir(f"{root}/{store}")


def test_an_archive_batch_written_twice_is_kept_once(spark, sf0001, scratch):
    run = StreamRun(spark, sf0001, "archive", scratch, 2)
    archive = lambda: SP.run_to_end(SP.archive_sink(run.raw_log(), run.path("archive"), run.checkpoint("archive")))
    run.drive([archive], slices=range(0, 1))
    forget_last_commit(scratch, "archive")
    run.drive([archive], slices=range(1, 2))
    rows = spark.read.parquet(run.path("archive")).select("log_id").collect()
    ids = {r.log_id for r in spark.read.parquet(f"{sf0001}/app_log.parquet").select("log_id").collect()}
    assert len(rows) == len(ids) and {r.log_id for r in rows} == ids
