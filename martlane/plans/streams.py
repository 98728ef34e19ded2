"""Continuous jobs, run over replayed history.

Each job publishes the stored topic history (the log in ``log_id`` order, the
change feed in ``captured_at`` order) as ordered slices, runs its chain of
streaming queries until the available input is consumed, and returns what the
final query wrote.  The same queries run unchanged against a live source; only
the replay in front of them is specific to backfills.

``slices`` sets how many parts the replay is cut into.  The history is
published one slice at a time and, after each slice, every query of the chain
runs from its checkpoint until it has consumed what is new, as a pipeline that
keeps up with its input would.  Each stage therefore sees the same sequence of
micro-batches however often the chain is stopped and resumed, and a restart
between any two slices gives exactly the uninterrupted result.
"""

from __future__ import annotations

import datetime
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.operators import changes as C
from martlane.operators import logs as L
from martlane.operators import orders as O
from martlane.operators import prices as PR
from martlane.operators import products as P
from martlane.operators import stats as S
from martlane.operators import traffic as TR
from martlane.plans import changes as CH
from martlane.plans.traffic import dictionary
from martlane.session import run_dir
from martlane.sources import dimensions, replay
from martlane.sources.tables import APP_LOG, CATALOG_SNAPSHOT, DB_CHANGES, read_table
from martlane.streaming import pipelines as SP
from martlane.streaming import unpaid as UN

DEFAULT_SLICES = 4
#: 2100-01-01 08:00 on the shop clock.
END_OF_HISTORY_MS = 4_102_444_800_000
VISITOR_COLUMNS = S.VISITOR_STATS_COLUMNS
LOOKUP_SCHEMA = "id string, image map<string,string>, sink_table string"


class StreamRun:
    """Folders of one continuous run: replayed input, outputs and checkpoints."""

    def __init__(self, spark: SparkSession, source_dir: str, name: str, output_dir: str | None, slices: int):
        self.spark = spark
        self.source_dir = source_dir
        self.root = output_dir or run_dir(spark, name)
        self.slices = slices
        self._edges: dict[str, list] = {}
        self.by_clock = False

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    # -- replayed inputs

    def _publish(self, name: str, df: DataFrame, order_column: str, index: int) -> None:
        key = "clock" if self.by_clock else name
        if key not in self._edges:
            self._edges[key] = replay.kept_slices(df, order_column, self.slices, self.path(f"replay-edges/{key}"))
        replay.publish_slice(df, order_column, self._edges[key], index, self.path(f"replay/{name}"))

    def publish_log(self, index: int) -> None:
        """Publish slice ``index`` of the log history, in ``log_id`` order or cut by the clock."""
        order = "arrived_at" if self.by_clock else "log_id"
        self._publish("app_log", read_table(self.spark, self.source_dir, APP_LOG), order, index)

    def publish_changes(self, index: int) -> None:
        """Publish slice ``index`` of snapshot and feed, in ``captured_at`` order.

        The snapshot comes first, so it counts as captured before all time.
        """
        snapshot = read_table(self.spark, self.source_dir, CATALOG_SNAPSHOT).withColumn("captured_at", F.timestamp_millis(F.lit(0)))
        feed = snapshot.unionByName(read_table(self.spark, self.source_dir, DB_CHANGES))
        self._publish("changes", feed, "captured_at", index)

    def publish_end(self) -> None:
        """Publish rows of the far future on every input.

        They only move the watermarks, so that the windows of the whole history
        close; their own windows stay open and are never written.
        """
        captured = datetime.datetime(2100, 1, 1)
        page = {"common": {"mid": "end-of-history", "is_new": "0"}, "ts": END_OF_HISTORY_MS}
        pages = [{"page_id": "good_detail", "item": "0", "item_type": "sku_id"},
                 {"page_id": "good_list", "item": "end", "item_type": "keyword"}]
        lines = [(2**62 + k, captured, json.dumps(page | {"page": p})) for k, p in enumerate(pages)]
        image = {"id": "-1", "order_id": "-1", "sku_id": "0", "create_time": "2100-01-01 08:00:00"}
        changes = [(2**62 + k, captured, C.DEFAULT_DATABASES[0], table, "create", {}, image)
                   for k, table in enumerate(["order_info", "order_detail", "payment_info", "favor_info"])]
        for name, rows, schema in (("app_log", lines, SP.APP_LOG_SCHEMA), ("changes", changes, SP.CHANGE_SCHEMA)):
            self.spark.createDataFrame(rows, schema).write.parquet(self.path(f"replay/{name}/{replay.SLICE_PREFIX}end"))

    def raw_log(self) -> DataFrame:
        return replay.read_replay(self.spark, self.path("replay/app_log"), SP.APP_LOG_SCHEMA)

    def raw_changes(self) -> DataFrame:
        return replay.read_replay(self.spark, self.path("replay/changes"), SP.CHANGE_SCHEMA)

    def follow(self, name: str, schema, fmt: str = "parquet") -> DataFrame:
        """Stream the output folder of an earlier query."""
        return SP.stream_folder(self.spark, self.path(name), schema, fmt)

    def drive(self, steps, log: bool = True, changes: bool = False, slices: range | None = None,
              close: bool = False) -> None:
        """Publish the history slice by slice and run ``steps`` after each.

        Log and changes together are cut at the same clock times.  With
        ``close`` the windows still open after the last slice are closed.
        """
        self.by_clock = log and changes
        for i in slices if slices is not None else range(self.slices):
            if log:
                self.publish_log(i)
            if changes:
                self.publish_changes(i)
            for step in steps:
                step()
        if close:
            self.publish_end()
            for step in steps:
                step()

    # -- log chain

    def events_schema(self):
        return SP.event_stream(self.raw_log()).schema.add("is_new", "string")

    def start_quarantine(self):
        return SP.file_sink(SP.quarantine_stream(self.raw_log()), self.path("quarantine"),
                            self.checkpoint("quarantine"))

    def start_events(self):
        return SP.corrected_event_sink(SP.event_stream(self.raw_log()), self.path("events"), self.path("anchors"),
                                       self.checkpoint("events"))

    def run_quarantine(self) -> None:
        SP.run_to_end(self.start_quarantine())

    def run_events(self) -> None:
        SP.run_to_end(self.start_events())

    def run_quarantine_and_events(self) -> None:
        """Both read only the raw log, so they run concurrently."""
        SP.run_together(self.start_quarantine(), self.start_events())

    def events(self) -> DataFrame:
        return SP.stream_folder(self.spark, self.path("events"), self.events_schema(), by_batch=True)

    def pages(self) -> DataFrame:
        return TR.page_log(self.events())

    def start_split(self):
        return SP.file_sink(SP.split_stream(self.events()), self.path("topics"), self.checkpoint("topics"),
                            fmt="json", partition_by="topic")

    def run_split(self) -> None:
        SP.run_to_end(self.start_split())

    def start_uniques(self):
        return SP.first_entry_sink(self.pages(), self.path("unique_visit"), self.checkpoint("unique_visit"))

    def start_bounces(self):
        return SP.bounce_sink(self.pages(), self.path("bounce"), self.checkpoint("bounce"))

    def run_uniques(self) -> None:
        SP.run_to_end(self.start_uniques())

    def run_uniques_and_bounces(self) -> None:
        """Both read only the events, so they run concurrently."""
        SP.run_together(self.start_uniques(), self.start_bounces())

    def run_bounces(self) -> None:
        SP.run_to_end(self.start_bounces())

    def start_visitor_stats(self):
        uniques = self.follow("unique_visit", SP.UNIQUE_SCHEMA, "json")
        bounces = self.follow("bounce", SP.BOUNCE_SCHEMA, "json")
        stats = SP.visitor_stats_stream(self.pages(), uniques, bounces)
        return SP.batch_store_sink(stats, self.path("visitor_stats"), self.checkpoint("visitor_stats"))

    def run_visitor_stats(self) -> None:
        SP.run_to_end(self.start_visitor_stats())

    def start_keyword_stats(self, words: DataFrame, as_of_ms: int = S.DEFAULT_AS_OF_MS):
        return SP.batch_store_sink(
            SP.search_text_stream(self.pages()), self.path("keyword_stats"), self.checkpoint("keyword_stats"),
            transform=lambda batch: SP.keyword_batch(batch, words, as_of_ms))

    # -- change chain

    def changes(self) -> DataFrame:
        """Changes once each, de-duplicated under a capture-time watermark."""
        return SP.change_stream(self.raw_changes())

    def raw_facts(self) -> DataFrame:
        """Normalised changes for queries that watermark on event time."""
        return SP.normalised_changes(self.raw_changes())

    def run_dimensions(self) -> None:
        """Apply the new dimension changes, each batch to all dimensions at once; the rules are read for every batch."""

        def apply(batch: DataFrame, batch_id: int) -> None:
            routed = C.route(batch, CH.rules(self.spark, self.source_dir)).where(F.col("sink_kind") == "dim")
            CH.upsert_dimensions(self.spark, self.source_dir, routed, self.path("dims"), batch_id)

        SP.run_to_end(SP.start(
            self.spark, self.raw_facts().writeStream.foreachBatch(apply).option("checkpointLocation", self.checkpoint("dims"))))

    def lookups(self) -> dict[str, DataFrame]:
        """Users, provinces and described skus as they stand now, written once so that all joins of a step read the same values."""
        path = self.path(f"lookups/{uuid.uuid4().hex}")
        images = dimensions.current_values(self.spark, self.path("dims")).groupBy("sink_table", "id").agg(
            F.map_from_entries(F.collect_list(F.struct("col", "value"))).alias("image"))
        images.write.partitionBy("sink_table").parquet(f"{path}/images")
        dims = _dimension_frames(self.spark.read.schema(LOOKUP_SCHEMA).parquet(f"{path}/images"))
        dims["skus"].write.parquet(f"{path}/skus")
        return dims | {"skus": self.spark.read.schema(dims["skus"].schema).parquet(f"{path}/skus")}

    def start_order_wide(self, as_of: str = O.DEFAULT_AGE_AS_OF):
        """Order lines that find their order are described by the dimensions as they stand when the query starts."""
        wide = SP.order_wide_stream(self.raw_facts(), self.lookups(), as_of)
        return SP.file_sink(wide, self.path("order_wide"), self.checkpoint("order_wide"))

    def run_order_wide(self) -> None:
        SP.run_to_end(self.start_order_wide())

    def order_wide_schema(self):
        nothing = _dimension_frames(self.spark.createDataFrame([], LOOKUP_SCHEMA))
        return SP.order_wide_stream(self.raw_facts(), nothing, O.DEFAULT_AGE_AS_OF).schema

    def order_wide(self) -> DataFrame:
        return self.follow("order_wide", self.order_wide_schema())

    def start_payment_wide(self):
        pays = SP.payment_wide_stream(self.raw_facts(), self.order_wide())
        return SP.file_sink(pays, self.path("payment_wide"), self.checkpoint("payment_wide"))

    def run_payment_wide(self) -> None:
        SP.run_to_end(self.start_payment_wide())

    def payment_wide(self) -> DataFrame:
        schema = SP.payment_wide_stream(self.raw_facts(), self.order_wide()).schema
        return self.follow("payment_wide", schema)

    def start_province_stats(self, as_of_ms: int = S.DEFAULT_AS_OF_MS):
        stats = SP.province_stats_stream(self.order_wide(), as_of_ms)
        return SP.batch_store_sink(stats, self.path("province_stats"), self.checkpoint("province_stats"))

    def run_product_stats(self) -> None:
        """Product names and prices are those in force when each window is written."""
        events = self.events()
        traffic = P.traffic_measures(TR.page_log(events), L.display_exposures(events))
        changes = self.raw_facts()
        facts = P.change_fact_rows(changes, "favor_info", "favor", False)
        for table, kind, with_order in (("cart_info", "cart", False), ("order_refund_info", "refund", True),
                                        ("comment_info", "comment", True)):
            facts = facts.unionByName(P.change_fact_rows(changes, table, kind, with_order))
        measures = SP.product_measure_stream(traffic, facts, self.order_wide(), self.payment_wide())
        SP.run_to_end(SP.product_stats_sink(measures, self.path("product_stats"), self.checkpoint("product_stats"),
                                            lambda closed: SP.enrich_product_batch(closed, self.lookups()["skus"])))


def _dimension_frames(images: DataFrame) -> dict[str, DataFrame]:
    """The frames that facts look up, from the rows of all dimensions as maps."""
    dims = {
        role: images.where(F.col("sink_table") == table).select(*[F.col("image")[c].alias(c) for c in CH.DIMENSIONS[table]])
        for role, table in CH.DIMENSION_ROLES.items()
    }
    skus = O.describe_skus(dims["skus"], dims["spus"], dims["trademarks"], dims["categories"])
    return {"users": dims["users"], "provinces": dims["provinces"], "skus": skus}


def _read_file_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _read_json_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path).select(*schema.fieldNames())


# ---------------------------------------------------------------- log jobs


def raw_log_archive_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                           slices: int = DEFAULT_SLICES) -> DataFrame:
    """Continuously archive every message once into daily folders by arrival date.

    The archive query is stopped and resumed from its checkpoint after every slice.
    """
    run = StreamRun(spark, source_dir, "raw_log_archive_stream", output_dir, slices)
    run.drive([lambda: SP.run_to_end(SP.archive_sink(run.raw_log(), run.path("archive"), run.checkpoint("archive")))])
    return spark.read.schema(SP.ARCHIVE_SCHEMA).parquet(run.path("archive")).select("log_id", "dt", "line")


def _split_schema(run: StreamRun):
    return SP.split_stream(run.events()).schema


def log_split_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                     slices: int = DEFAULT_SLICES) -> DataFrame:
    """Continuous second-generation log job: quarantine plus five event topics."""
    run = StreamRun(spark, source_dir, "log_split_stream", output_dir, slices)
    run.drive([run.run_quarantine_and_events, run.run_split])
    return _read_json_sink(spark, run.path("topics"), _split_schema(run))


def stream_restart_log_split(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                             slices: int = DEFAULT_SLICES) -> DataFrame:
    """The continuous log job stopped after part of the history and resumed.

    The first run stops halfway; a second ``StreamRun`` over the same folders
    (as a restarted process would build) resumes every query from its
    checkpoint and per-device state.
    """
    root = output_dir or run_dir(spark, "stream_restart_log_split")
    half = max(1, slices // 2)
    first = StreamRun(spark, source_dir, "stream_restart_log_split", root, slices)
    first.drive([first.run_quarantine_and_events, first.run_split], slices=range(0, half))
    resumed = StreamRun(spark, source_dir, "stream_restart_log_split", root, slices)
    resumed.drive([resumed.run_quarantine_and_events, resumed.run_split], slices=range(half, slices))
    return _read_json_sink(spark, resumed.path("topics"), _split_schema(resumed))


def unique_visits_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                         slices: int = DEFAULT_SLICES) -> DataFrame:
    """Continuous daily unique visitors: the first-arriving entry per device and day."""
    run = StreamRun(spark, source_dir, "unique_visits_stream", output_dir, slices)
    run.drive([run.run_events, run.run_uniques])
    cols = ["visit_date", "mid", "log_id", "ts", "vc", "ch", "ar", "is_new"]
    return _read_json_sink(spark, run.path("unique_visit"), SP.UNIQUE_SCHEMA).select(*cols)


def bounce_detail_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                         slices: int = DEFAULT_SLICES) -> DataFrame:
    """Continuous bounce detection with a ten-second event-time timeout."""
    run = StreamRun(spark, source_dir, "bounce_detail_stream", output_dir, slices)
    run.drive([run.run_events, run.run_bounces])
    return _read_json_sink(spark, run.path("bounce"), SP.BOUNCE_SCHEMA)


def _visitor_steps(run: StreamRun) -> list:
    return [run.run_events, run.run_uniques_and_bounces, run.run_visitor_stats]


def visitor_stats_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                         slices: int = DEFAULT_SLICES) -> DataFrame:
    """Continuous ten-second visitor statistics, each closed window appended once."""
    run = StreamRun(spark, source_dir, "visitor_stats_stream", output_dir, slices)
    run.drive(_visitor_steps(run), close=True)
    return SP.read_store(spark, run.path("visitor_stats"), VISITOR_COLUMNS)


def stream_restart_stats(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                         slices: int = DEFAULT_SLICES) -> DataFrame:
    """The continuous visitor statistics stopped after part of the history and resumed."""
    root = output_dir or run_dir(spark, "stream_restart_stats")
    half = max(1, slices // 2)
    first = StreamRun(spark, source_dir, "stream_restart_stats", root, slices)
    first.drive(_visitor_steps(first), slices=range(0, half))
    resumed = StreamRun(spark, source_dir, "stream_restart_stats", root, slices)
    resumed.drive(_visitor_steps(resumed), slices=range(half, slices), close=True)
    return SP.read_store(spark, resumed.path("visitor_stats"), VISITOR_COLUMNS)


def keyword_stats_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                         slices: int = DEFAULT_SLICES, as_of_ms: int = S.DEFAULT_AS_OF_MS) -> DataFrame:
    """Continuous ten-second keyword counts, each closed window appended once."""
    run = StreamRun(spark, source_dir, "keyword_stats_stream", output_dir, slices)
    words = dictionary(spark, source_dir)
    run.drive([run.run_events, lambda: SP.run_to_end(run.start_keyword_stats(words, as_of_ms))], close=True)
    return SP.read_store(spark, run.path("keyword_stats"), S.KEYWORD_STATS_COLUMNS)


def late_log_rows(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                  slices: int = DEFAULT_SLICES) -> DataFrame:
    """Pages the continuous visitor statistics dropped because their window had closed.

    Columns: log_id, mid, ts, page_id and watermark_ms, the watermark they
    arrived behind.
    """
    run = StreamRun(spark, source_dir, "late_log_rows", output_dir, slices)

    def late() -> None:
        SP.run_to_end(SP.late_rows_sink(run.pages(), run.path("late_rows"), run.checkpoint("late_rows")))

    run.drive([run.run_events, late])
    return SP.read_store(spark, run.path("late_rows"), ["log_id", "mid", "ts", "page_id", "watermark_ms"])


# ---------------------------------------------------------------- change jobs


def change_route_query(run: StreamRun):
    """Start the continuous change routing.

    Rules are re-read for every batch, dimension upserts are committed before
    the batch's facts are published, and every write is keyed by batch id.
    """
    spark = run.spark

    def write(batch: DataFrame, batch_id: int) -> None:
        path = run.path(f"routed/batch_id={batch_id:010d}")
        C.route(batch, CH.rules(spark, run.source_dir)).write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        CH.upsert_dimensions(spark, run.source_dir, written.filter(F.col("sink_kind") == "dim"), run.path("dims"), batch_id)
        facts = written.filter(F.col("sink_kind") == "fact").select("sink_table", F.to_json("data").alias("value"))
        facts.write.mode("overwrite").partitionBy("sink_table").text(run.path(f"fact_topics/batch_id={batch_id:010d}"))

    return SP.start(
        spark, run.changes().writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint("change_route")))


def change_route_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                        slices: int = DEFAULT_SLICES) -> DataFrame:
    """Continuous change routing with the rule table re-read every batch."""
    run = StreamRun(spark, source_dir, "change_route_stream", output_dir, slices)
    run.drive([lambda: SP.run_to_end(change_route_query(run))], log=False, changes=True)
    return SP.read_store(spark, run.path("routed"), C.ROUTE_COLUMNS)


def dim_upsert_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                      slices: int = DEFAULT_SLICES) -> DataFrame:
    """All dimension tables kept current from the change stream, in long form.

    One row per table, key and rule column: ``sink_table, id, col, value``.
    """
    run = StreamRun(spark, source_dir, "dim_upsert_stream", output_dir, slices)
    run.drive([lambda: SP.run_to_end(change_route_query(run))], log=False, changes=True)
    return dimensions.current_values(spark, run.path("dims"))


ORDER_WIDE_STREAM_COLUMNS = [
    "order_id", "detail_id", "create_ts", "province_id", "user_id", "sku_id", "sku_num",
    "order_price", "total_amount", "split_total_amount", "province_name", "user_gender",
    "user_age", "sku_name", "spu_name", "tm_name", "category3_name",
]


def order_wide_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                      slices: int = DEFAULT_SLICES) -> DataFrame:
    """Continuous order-wide table from the change stream."""
    run = StreamRun(spark, source_dir, "order_wide_stream", output_dir, slices)
    run.drive([run.run_dimensions, run.run_order_wide], log=False, changes=True)
    return _read_file_sink(spark, run.path("order_wide"), run.order_wide_schema()).select(*ORDER_WIDE_STREAM_COLUMNS)


def order_price_check(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                      slices: int = DEFAULT_SLICES) -> DataFrame:
    """Each order line against the catalog price in force when it was captured, while the catalog keeps changing.

    A later catalog change never alters an earlier line, wherever the stream is
    cut.  Every batch writes the merged catalog for the next one beside its rows.
    """
    run = StreamRun(spark, source_dir, "order_price_check", output_dir, slices)

    def check(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        state = spark.read.schema(PR.STATE_SCHEMA).parquet(run.path(f"catalog/{batch_id - 1}")) if batch_id else \
            spark.createDataFrame([], PR.STATE_SCHEMA)
        routed = C.route(batch, CH.rules(spark, source_dir)).where(F.col("sink_table") == CH.DIMENSION_ROLES["skus"])
        catalog = PR.catalog_changes(routed.join(batch.select("change_id", "captured_at"), "change_id"))
        PR.check_prices(batch, state, catalog).write.mode("overwrite").parquet(run.path(f"prices/batch_id={batch_id:010d}"))
        PR.latest_catalog(state, catalog).write.mode("overwrite").parquet(run.path(f"catalog/{batch_id}"))
        batch.unpersist()

    def step() -> None:
        SP.run_to_end(SP.start(
            spark, run.changes().writeStream.foreachBatch(check).option("checkpointLocation", run.checkpoint("prices"))))

    run.drive([step], log=False, changes=True)
    return SP.read_store(spark, run.path("prices"), PR.PRICE_CHECK_COLUMNS)


def unpaid_orders_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                         slices: int = DEFAULT_SLICES) -> DataFrame:
    """Orders not paid before they expired, so that the shop can release their stock or remind the customer.

    The list is current after every batch: a payment captured late withdraws its
    order if it was made in time, and is shown beside it otherwise.
    """
    run = StreamRun(spark, source_dir, "unpaid_orders_stream", output_dir, slices)
    store = run.path("unpaid")

    def step() -> None:
        SP.run_to_end(SP.start(
            spark, UN.order_progress(run.raw_changes()).writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: UN.list_expired(batch, batch_id, store))
            .option("checkpointLocation", run.checkpoint("unpaid"))))

    run.drive([step], log=False, changes=True)
    return UN.unpaid_orders(spark, store)


def payment_wide_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                        slices: int = DEFAULT_SLICES) -> DataFrame:
    """Continuous payment-wide table: payments joined to the order-wide stream."""
    run = StreamRun(spark, source_dir, "payment_wide_stream", output_dir, slices)
    run.drive([run.run_dimensions, run.run_order_wide, run.run_payment_wide], log=False, changes=True)
    return _read_file_sink(spark, run.path("payment_wide"), run.payment_wide().schema)


def province_stats_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                          slices: int = DEFAULT_SLICES, as_of_ms: int = S.DEFAULT_AS_OF_MS) -> DataFrame:
    """Continuous ten-second province statistics from the order-wide stream."""
    run = StreamRun(spark, source_dir, "province_stats_stream", output_dir, slices)
    run.drive([run.run_dimensions, run.run_order_wide, lambda: SP.run_to_end(run.start_province_stats(as_of_ms))],
              log=False, changes=True, close=True)
    return SP.read_store(spark, run.path("province_stats"), S.PROVINCE_STATS_COLUMNS)


def product_stats_stream(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                         slices: int = DEFAULT_SLICES) -> DataFrame:
    """Continuous ten-second product statistics from the log and change streams."""
    run = StreamRun(spark, source_dir, "product_stats_stream", output_dir, slices)
    # The log side and the order side are independent until the statistics.
    run.drive(
        [run.run_dimensions, lambda: SP.run_together(run.start_events(), run.start_order_wide()),
         run.run_payment_wide, run.run_product_stats],
        log=True, changes=True, close=True,
    )
    return SP.read_store(spark, run.path("product_stats"), P.PRODUCT_STATS_COLUMNS)


# Jobs of this module, by name.
JOBS = [
    "raw_log_archive_stream",
    "log_split_stream",
    "stream_restart_log_split",
    "unique_visits_stream",
    "bounce_detail_stream",
    "visitor_stats_stream",
    "stream_restart_stats",
    "keyword_stats_stream",
    "late_log_rows",
    "change_route_stream",
    "dim_upsert_stream",
    "order_wide_stream",
    "order_price_check",
    "unpaid_orders_stream",
    "payment_wide_stream",
    "province_stats_stream",
    "product_stats_stream",
]
