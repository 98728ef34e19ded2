"""The whole warehouse as one application that follows its growing inputs until it is told to stop.

Each round takes in what has arrived, then runs every query of the chain from
its checkpoint until it has consumed that, queries that don't need each other at
the same time.  A query only starts when those that it reads from have ended, so
it never meets a batch that may still be repeated.  The application can thus be
stopped or lost at any point: the next round goes on from the checkpoints, and
neither stops nor the portions in which rows arrive change the results.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.operators import stats as S
from martlane.plans.streams import StreamRun, change_route_query
from martlane.plans.traffic import dictionary
from martlane.session import run_dir
from martlane.sources import dimensions, replay
from martlane.sources.tables import read_written
from martlane.streaming import pipelines as SP


class LiveWarehouse(StreamRun):
    """A warehouse below ``root`` that follows the folders ``app_log`` and ``changes`` of ``inbox``.

    Parquet files that appear there are taken in once.  ``source_dir`` holds the
    routing rules, read anew for every batch, and the word list.
    """

    def __init__(self, spark: SparkSession, inbox: str, source_dir: str, root: str):
        super().__init__(spark, source_dir, "warehouse_live", root, slices=1)
        self.inbox = inbox

    def raw_log(self) -> DataFrame:
        return self.follow("inputs/app_log", SP.APP_LOG_SCHEMA)

    def raw_changes(self) -> DataFrame:
        return self.follow("inputs/changes", SP.CHANGE_SCHEMA)

    def take_in(self) -> bool:
        """Copy what has arrived, so that all queries of a round see the same rows; whether there was anything."""
        queries = []
        for name, schema in (("app_log", SP.APP_LOG_SCHEMA), ("changes", SP.CHANGE_SCHEMA)):
            arrived = SP.stream_folder(self.spark, f"{self.inbox}/{name}", schema, by_batch=True)
            queries.append(SP.file_sink(arrived, self.path(f"inputs/{name}"), self.checkpoint(f"inputs/{name}")))
        SP.run_together(*queries)
        return any(progress.numInputRows for query in queries for progress in query.recentProgress)

    def run_round(self) -> None:
        """Bring every output up to date with the rows taken in."""
        SP.run_together(self.start_quarantine(), self.start_events(), change_route_query(self))
        SP.run_together(self.start_split(), self.start_uniques(), self.start_bounces(), self.start_order_wide())
        SP.run_together(self.start_payment_wide(), self.start_visitor_stats(), self.start_province_stats(),
                        self.start_keyword_stats(dictionary(self.spark, self.source_dir)))
        self.run_product_stats()

    def run(self, stop: Callable[[], bool], pause: float = 1.0) -> None:
        """Work until ``stop()`` holds, which is asked after every round; wait ``pause`` seconds when nothing arrives."""
        behind = True  # the last round before a restart may not have ended
        while True:
            if self.take_in() or behind:
                self.run_round()
                behind = False
            else:
                time.sleep(pause)
            if stop():
                return

    def record_counts(self) -> DataFrame:
        """``output, row_ct`` for every output that late rows cannot change."""
        routed = SP.read_store(self.spark, self.path("routed"), ["sink_kind", "sink_table"])
        split = self.spark.read.schema("log_id long, topic string").json(self.path("topics"))
        outputs = [
            read_written(self.spark, self.path("quarantine"), "log_id long").select(F.lit("quarantine").alias("output")),
            split.select("topic"),
            self.spark.read.schema("log_id long").json(self.path("unique_visit")).select(F.lit("unique_visits")),
            routed.where("sink_kind = 'fact'").select("sink_table"),
            routed.where("sink_kind = 'unmatched'").select("sink_kind"),
            dimensions.current_values(self.spark, self.path("dims")).select("sink_table", "id").distinct().select("sink_table"),
        ]
        rows = outputs[0]
        for output in outputs[1:]:
            rows = rows.union(output)
        return rows.groupBy("output").agg(F.count("*").alias("row_ct"))


def warehouse_live(spark: SparkSession, source_dir: str, output_dir: str | None = None, portions: int = 2) -> DataFrame:
    """Run the live warehouse while the stored history arrives in ``portions``; returns the record count of each output.

    The application is stopped and started again after the first portion.
    """
    out = output_dir or run_dir(spark, "warehouse_live")
    history = StreamRun(spark, source_dir, "history", f"{out}/history", portions)
    history.by_clock = True
    arriving = iter(range(portions))

    def deliver() -> bool:
        """Let the next portion arrive; False after the last."""
        index = next(arriving, None)
        if index is not None:
            history.publish_log(index)
            history.publish_changes(index)
        return index is not None

    deliver()
    live = lambda: LiveWarehouse(spark, history.path("replay"), source_dir, f"{out}/warehouse")
    live().run(stop=lambda: True)
    warehouse = live()
    warehouse.run(stop=lambda: not deliver(), pause=0)
    return warehouse.record_counts()


# Jobs of this module, by name.
JOBS = [
    "warehouse_live",
]
