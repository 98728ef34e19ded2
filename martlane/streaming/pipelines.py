"""Continuous versions of the warehouse jobs (Structured Streaming).

The jobs are chained through topics, as in production: each query reads the
output folder of the one before it with a file stream source and writes its
own output with an exactly-once sink (the file sink's commit log, or
``foreachBatch`` writes keyed by batch id, so a batch replayed after a restart
replaces its own output instead of appending it twice).  Every query keeps its
progress and state in its own checkpoint folder and resumes from it.

Event time is the message's ``ts``; watermarks follow the warehouse's delays:
2 s for bounces, keywords and products, 12 s for visitor statistics (which
wait for bounce decisions), 1 s for the order joins and province statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlane.functions.timefmt import TEN_SECONDS_MS, event_timestamp, local_date, local_text, window_start
from martlane.functions.tokens import with_tokens
from martlane.functions.values import MONEY
from martlane.operators import changes as C
from martlane.operators import logs as L
from martlane.operators import orders as O
from martlane.operators import products as P
from martlane.operators import traffic as TR
from martlane.session import state_settings
from martlane.sources.tables import read_written

BOUNCE_DELAY_MS = 2_000
BEFORE_ALL_TIME = -(2**62)
VISITOR_DELAY = "12 seconds"
KEYWORD_DELAY = "2 seconds"
PRODUCT_DELAY_MS = 2_000
ORDER_DELAY = "1 second"
WINDOW = "10 seconds"

APP_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])
CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("db_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("before", T.MapType(T.StringType(), T.StringType())),
    T.StructField("after", T.MapType(T.StringType(), T.StringType())),
])

# Event columns that the streams carry.
EVENT_COLUMNS = [
    "log_id", "arrived_at", "mid", "ts", "uid", "vc", "ch", "ar", "claimed", "has_start",
    "start_nonempty", "has_error", "page_is_object", "page_id", "last_page_id", "item",
    "item_type", "during_time", "displays", "actions",
]


def start(spark: SparkSession, writer):
    """Start a query over all input that is there, with the state settings of the warehouse."""
    with state_settings(spark):
        return writer.trigger(availableNow=True).start()


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def run_together(*queries) -> None:
    """Wait for several concurrently started ``availableNow`` queries."""
    failures = []
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            failures.append(str(query.exception()))
    if failures:
        raise RuntimeError("streaming query failed: " + "; ".join(failures))


def file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", partition_by: str | None = None):
    writer = (
        df.writeStream.format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return start(df.sparkSession, writer)


def batch_store_sink(df: DataFrame, store: str, checkpoint: str, transform=None):
    """Append each micro-batch to ``store`` under its batch id, idempotently.

    A batch replayed after a restart overwrites its own folder, so the store
    holds every window exactly once.  ``transform`` may read its batch several times.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch.persist()) if transform else batch
        out.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id:010d}")
        batch.unpersist()

    return start(df.sparkSession, df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode("append"))


def read_store(spark: SparkSession, store: str, columns: list[str]) -> DataFrame:
    return spark.read.option("basePath", store).parquet(f"{store}/batch_id=*").select(*columns)


def stream_folder(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                  by_batch: bool = False) -> DataFrame:
    """Follow a folder of files, or of one folder per batch."""
    reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", "false")
    return reader.option("recursiveFileLookup", str(by_batch).lower()).load(path)


# ------------------------------------------------------------------ log side


def quarantine_stream(raw: DataFrame) -> DataFrame:
    """Dirty messages, once each, as they arrive."""
    return (
        L.parse_messages(raw)
        .filter(~F.col("is_clean"))
        .select("log_id", "arrived_at", "line")
        .dropDuplicates(["log_id"])
    )


def archive_sink(raw: DataFrame, path: str, checkpoint: str):
    """Write every message once, unchanged, into one folder per local arrival date.

    Copies of a message share its arrival time, so they are looked for in the
    folders of the batch's own dates.  That also makes a repeated batch harmless,
    and no ids need to be remembered.
    """
    spark = raw.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = L.raw_archive_rows(batch).persist()
        dates = [r.dt for r in rows.select("dt").distinct().collect()]
        there = read_written(spark, path, ARCHIVE_SCHEMA).where(F.col("dt").isin(dates)).select("log_id")
        rows.join(there, "log_id", "left_anti").write.mode("append").partitionBy("dt").parquet(path)
        rows.unpersist()

    return start(spark, raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


ARCHIVE_SCHEMA = "log_id long, dt date, line string"


def event_stream(raw: DataFrame) -> DataFrame:
    """Clean events, once each, with the new-visitor flag as sent."""
    parsed = L.parse_messages(raw).filter("is_clean")
    return L.extract_events(parsed).select(*EVENT_COLUMNS).dropDuplicates(["log_id"])


ANCHOR_SCHEMA = "mid string, anchor date, batch_id long"


def corrected_event_sink(events: DataFrame, path: str, anchors_path: str, checkpoint: str):
    """Write ``events`` with ``is_new`` corrected by first day in arrival order.

    The table of anchor dates gains the devices that each batch brings.  Events
    are joined with it, so a busy device's events are dealt out like any others.
    A batch that was cut short reads the anchors of the batches before it again
    and replaces its own output.  One that was finished is not written again, as
    other queries may have read it.
    """
    spark = events.sparkSession
    finished = f"{checkpoint}/finished"

    def write(batch: DataFrame, batch_id: int) -> None:
        if not read_written(spark, f"{finished}/{batch_id}", "batch_id long").isEmpty():
            batch.write.format("noop").mode("overwrite").save()  # the ids seen are still to be remembered
            return
        batch.persist()
        before = read_written(spark, anchors_path, ANCHOR_SCHEMA).where(F.col("batch_id") < batch_id).select("mid", "anchor")
        own = f"{anchors_path}/batch_id={batch_id}"
        L.first_day_anchors(batch, ("log_id",)).join(before, "mid", "left_anti").write.mode("overwrite").parquet(own)
        anchors = before.unionByName(spark.read.schema("mid string, anchor date").parquet(own))
        L.flag_by_anchor(batch, anchors).select(*EVENT_COLUMNS, "is_new").write.mode("overwrite").parquet(
            f"{path}/{batch_id:010d}")
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(f"{finished}/{batch_id}")
        batch.unpersist()

    return start(spark, events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def split_stream(events: DataFrame) -> DataFrame:
    """The five event topics from corrected events."""
    return L.split_v2(events)


def _append_missing(rows: DataFrame, path: str, key: dict[str, str]) -> None:
    """Append the ``rows`` to a JSON topic whose ``key`` (types by column) is not there, so that a repeated batch adds nothing."""
    written = read_written(rows.sparkSession, path, ", ".join(f"{c} {dtype}" for c, dtype in key.items()), "json").alias("written")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"written.{c}")) for c in key]
    rows.alias("new").join(written, same, "left_anti").write.mode("append").json(path)


BOUNCE_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("mid", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.StringType()),
    T.StructField("ch", T.StringType()),
    T.StructField("ar", T.StringType()),
    T.StructField("is_new", T.StringType()),
])
UNIQUE_SCHEMA = T.StructType([T.StructField("visit_date", T.DateType()), *BOUNCE_SCHEMA.fields])


def first_entry_sink(pages: DataFrame, path: str, checkpoint: str):
    """Append each (device, local day)'s first-arriving session entry, once, however late it arrives.

    The topic itself tells which devices were there on which days.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("mid", "visit_date").agg(F.min(F.struct(*TR.VISIT_COLUMNS)).alias("first"))
        rows = first.select("visit_date", "first.*")
        _append_missing(rows, path, {"mid": "string", "visit_date": "date"})

    entries = pages.filter(TR.is_entry("v1")).select(local_date("ts").alias("visit_date"), *TR.VISIT_COLUMNS)
    return start(pages.sparkSession, entries.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def bounce_sink(pages: DataFrame, path: str, checkpoint: str, timeout_ms: int = TR.BOUNCE_TIMEOUT_MS):
    """Append bounces once event time has decided them.

    An entry is decided when the watermark, ``BOUNCE_DELAY_MS`` behind the
    latest page, has passed its device's next page or the timeout.  Each batch
    keeps the entries still open, and the pages that one may yet precede, for
    the next batch.  Pages behind the watermark of earlier batches are dropped.
    """
    spark = pages.sparkSession
    columns = [*TR.VISIT_COLUMNS, "last_page_id"]
    schema = pages.select(*columns).schema

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = read_written(spark, f"{checkpoint}/watermarks/{batch_id - 1}", "watermark long").collect()
        before = earlier[0].watermark if earlier else BEFORE_ALL_TIME
        held = read_written(spark, f"{checkpoint}/held/{batch_id - 1}", schema)
        known = batch.where(F.col("ts") > before).unionByName(held).persist()
        latest = known.agg(F.max(F.unix_millis(event_timestamp("ts")))).collect()[0][0]
        watermark = before if latest is None else max(before, latest - BOUNCE_DELAY_MS)

        entries = TR.followed_entries(known, timeout_ms)
        decided = (F.col("ts") <= watermark - timeout_ms) | F.coalesce(F.col("next_ts") <= watermark, F.lit(False))
        _append_missing(entries.where(decided & TR.is_bounce(timeout_ms)).select(*TR.VISIT_COLUMNS), path, {"log_id": "long"})
        still_open = entries.where(~decided & (F.col("ts") <= watermark)).select(*columns)
        known.where(F.col("ts") > watermark).unionByName(still_open).write.mode("overwrite").parquet(f"{checkpoint}/held/{batch_id}")
        spark.createDataFrame([(watermark,)], "watermark long").write.mode("overwrite").parquet(f"{checkpoint}/watermarks/{batch_id}")
        known.unpersist()

    return start(spark, pages.select(*columns).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def _window_bounds(window_col: str = "window"):
    start = F.unix_millis(F.col(f"{window_col}.start"))
    end = F.unix_millis(F.col(f"{window_col}.end"))
    return local_text(start).alias("stt"), local_text(end).alias("edt")


def visitor_stats_stream(pages: DataFrame, uniques: DataFrame, bounces: DataFrame) -> DataFrame:
    keys = ["vc", "ch", "ar", "is_new"]
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    pv = pages.select(*keys, "ts", zero.alias("uv"), one.alias("pv"),
                      F.when(TR.is_entry("v1"), one).otherwise(zero).alias("sv"),
                      zero.alias("uj"), F.coalesce(F.col("during_time"), zero).alias("dur"))
    uv = uniques.select(*keys, "ts", one.alias("uv"), zero.alias("pv"), zero.alias("sv"),
                        zero.alias("uj"), zero.alias("dur"))
    uj = bounces.select(*keys, "ts", zero.alias("uv"), zero.alias("pv"), zero.alias("sv"),
                        one.alias("uj"), zero.alias("dur"))
    measures = pv.unionByName(uv).unionByName(uj).withColumn("event_time", event_timestamp("ts"))
    agg = (
        measures.withWatermark("event_time", VISITOR_DELAY)
        .groupBy(F.window("event_time", WINDOW), *keys)
        .agg(
            F.sum("uv").alias("uv_ct"), F.sum("pv").alias("pv_ct"), F.sum("sv").alias("sv_ct"),
            F.sum("uj").alias("uj_ct"), F.sum("dur").alias("dur_sum"), F.min("ts").alias("ts"),
        )
    )
    return agg.select(*_window_bounds(), *keys, "uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum", "ts")


def search_text_stream(pages: DataFrame) -> DataFrame:
    """How often each search text was typed per window."""
    agg = (
        TR.search_terms(pages).withColumn("event_time", event_timestamp("ts"))
        .withWatermark("event_time", KEYWORD_DELAY)
        .groupBy(F.window("event_time", WINDOW), "fullword")
        .agg(F.count(F.lit(1)).alias("ct"))
    )
    return agg.select("fullword", "ct", *_window_bounds())


def keyword_batch(batch: DataFrame, words: DataFrame, as_of_ms: int) -> DataFrame:
    """Keyword counts of the windows that one batch of search texts closes; a window closes in one batch."""
    toks = with_tokens(batch, words, "fullword").select("stt", "edt", "ct", F.explode("tokens").alias("keyword"))
    return toks.groupBy("keyword", "stt", "edt").agg(F.sum("ct").alias("ct")).select(
        "keyword", "ct", F.lit("SEARCH").alias("source"), "stt", "edt", F.lit(as_of_ms).cast("long").alias("ts"))


def late_rows_sink(pages: DataFrame, store: str, checkpoint: str, delay_ms: int = 12_000,
                   window_ms: int = 10_000):
    """Record pages whose window had closed when they arrived.

    The watermark is the largest event time of earlier batches minus
    ``delay_ms``; a page is dropped by the windowed statistics when its window
    ends at or before it.  The running maximum (one number per batch) is kept
    beside the checkpoint, so the report is the same across restarts.
    """
    spark = pages.sparkSession
    progress_path = f"{checkpoint}/watermarks"

    def write(batch: DataFrame, batch_id: int) -> None:
        # Each batch keeps the largest time up to it, so only the last one before is read.
        before = read_written(spark, f"{progress_path}/{batch_id - 1}", "max_ts long").collect()
        earlier = [r.max_ts for r in before if r.max_ts is not None]
        watermark = (max(earlier) - delay_ms) if earlier else None
        if watermark is None:
            late = batch.limit(0)
        else:
            end = F.col("ts") - F.pmod(F.col("ts"), F.lit(window_ms)) + F.lit(window_ms)
            late = batch.filter(end <= F.lit(watermark))
        late.select("log_id", "mid", "ts", "page_id", F.lit(watermark).cast("long").alias("watermark_ms"),
                    F.lit(batch_id).cast("long").alias("batch_id")).drop("batch_id").write.mode(
            "overwrite").parquet(f"{store}/batch_id={batch_id:010d}")
        mx = batch.agg(F.max("ts")).collect()[0][0]
        top = max([v for v in [mx, *earlier] if v is not None], default=None)
        spark.createDataFrame([(top,)], "max_ts long").write.mode("overwrite").parquet(f"{progress_path}/{batch_id}")

    return start(spark, pages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


# ------------------------------------------------------------------ change side


def normalised_changes(raw: DataFrame, databases=C.DEFAULT_DATABASES) -> DataFrame:
    """Normalised change envelope; redelivered copies are still present.

    Queries that watermark on an event time remove copies under that
    watermark (a query has a single watermark definition per input).
    """
    return raw.filter(F.col("db_name").isin(list(databases))).select(
        "change_id", "captured_at", "db_name", "table_name", F.lower("op").alias("type"),
        F.coalesce("before", C.empty_image()).alias("before"),
        F.coalesce("after", C.empty_image()).alias("after"),
    )


def change_stream(raw: DataFrame, databases=C.DEFAULT_DATABASES) -> DataFrame:
    """Normalised change envelope, one row per ``change_id``."""
    return (
        normalised_changes(raw, databases)
        .dropDuplicates(["change_id"])
    )


def order_wide_stream(changes: DataFrame, dims: dict[str, DataFrame], as_of: str) -> DataFrame:
    """Stream-stream join of orders and lines within five seconds, then lookups.

    Each side is watermarked one second behind its largest create time, so the
    join state is dropped once both watermarks pass the interval.
    """
    orders = (
        O.prepare_orders(changes).filter(F.col("create_ts").isNotNull())
        .withColumn("o_time", event_timestamp("create_ts"))
        .withWatermark("o_time", ORDER_DELAY)
        .dropDuplicatesWithinWatermark(["order_id"])
    )
    lines = (
        O.prepare_lines(changes).filter(F.col("line_ts").isNotNull())
        .withColumn("d_time", event_timestamp("line_ts"))
        .withWatermark("d_time", ORDER_DELAY)
        .dropDuplicatesWithinWatermark(["detail_id"])
    )
    o = orders.alias("o")
    d = lines.alias("d")
    cond = (
        (F.col("o.order_id") == F.col("d.order_id"))
        & (F.col("d.d_time") >= F.col("o.o_time") - F.expr("INTERVAL 5 SECONDS"))
        & (F.col("d.d_time") <= F.col("o.o_time") + F.expr("INTERVAL 5 SECONDS"))
    )
    joined = o.join(d, cond, "inner").select(
        *[F.col(f"o.{c}") for c in O.ORDER_COLUMNS], *[F.col(f"d.{c}") for c in O.LINE_COLUMNS]
    )
    return O.describe_order_lines(joined, **dims, as_of=as_of)


def payment_wide_stream(changes: DataFrame, order_wide: DataFrame) -> DataFrame:
    pays = (
        O.prepare_payments(changes)
        .withColumn("p_time", event_timestamp("payment_ts"))
        .withWatermark("p_time", ORDER_DELAY)
        .dropDuplicatesWithinWatermark(["payment_id"])
    )
    wide = order_wide.withColumn("w_time", event_timestamp("create_ts")).withWatermark("w_time", ORDER_DELAY)
    p = pays.alias("p")
    w = wide.alias("w")
    cond = (
        (F.col("p.order_id") == F.col("w.order_id"))
        & (F.col("w.w_time") >= F.col("p.p_time") - F.expr("INTERVAL 15 MINUTES"))
        & (F.col("w.w_time") <= F.col("p.p_time") + F.expr("INTERVAL 5 SECONDS"))
    )
    return p.join(w, cond, "inner").select(
        "p.payment_id", "w.detail_id", "w.order_id", "p.payment_ts", "w.create_ts", "p.user_id",
        "p.total_amount", "w.sku_id", "w.order_price", "p.payment_type",
    )


def province_stats_stream(order_wide: DataFrame, as_of_ms: int) -> DataFrame:
    attrs = ["province_name", "province_area_code", "province_iso_code", "province_3166_2_code"]
    agg = (
        order_wide.withColumn("event_time", event_timestamp("create_ts"))
        .withWatermark("event_time", ORDER_DELAY)
        .groupBy(F.window("event_time", WINDOW), "province_id")
        .agg(
            *[F.first(a, ignorenulls=True).alias(a) for a in attrs],
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("order_amount"),
            F.size(F.collect_set("order_id")).cast("long").alias("order_count"),
        )
    )
    return agg.select(*_window_bounds(), "province_id", *attrs, "order_amount", "order_count",
                      F.lit(as_of_ms).cast("long").alias("ts"))


def product_measure_stream(traffic: DataFrame, facts: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Measure rows of the four streams; ``source`` tells which one, and copies of a row share ``rid`` and time."""
    null_long = F.lit(None).cast("long")

    def rid(*cols):
        return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])

    t = traffic.select("kind", "sku_id", null_long.alias("order_id"), null_long.alias("sku_num"),
                       F.lit(None).cast(MONEY).alias("amount"), F.lit(None).cast("boolean").alias("good"),
                       F.col("ts").alias("event_ts"), rid("kind", "log_id", "ord").alias("rid"))
    f = facts.select("kind", "sku_id", "order_id", "sku_num", "amount", "good", "event_ts",
                     rid("kind", "src_id").alias("rid"))
    o = orders.select(F.lit("order").alias("kind"), "sku_id", "order_id", "sku_num",
                      F.col("order_price").alias("amount"), F.lit(None).cast("boolean").alias("good"),
                      F.col("create_ts").alias("event_ts"),
                      F.concat_ws("/", F.lit("order"), F.col("detail_id").cast("string")).alias("rid"))
    p = payments.select(F.lit("payment").alias("kind"), "sku_id", "order_id", null_long.alias("sku_num"),
                        F.col("order_price").alias("amount"), F.lit(None).cast("boolean").alias("good"),
                        F.col("payment_ts").alias("event_ts"),
                        F.concat_ws("/", F.lit("payment"), F.col("payment_id").cast("string"),
                                    F.col("detail_id").cast("string")).alias("rid"))

    rows = [side.withColumn("source", F.lit(source)) for source, side in enumerate((t, f, o, p))]
    return reduce(DataFrame.unionByName, rows).filter(F.col("sku_id").isNotNull() & event_timestamp("event_ts").isNotNull())


def product_stats_sink(rows: DataFrame, store: str, checkpoint: str, describe, sources: int = 4):
    """Append the statistics of each window to ``store`` once every source has passed its end.

    The watermark is ``PRODUCT_DELAY_MS`` behind the latest row of the slowest
    source.  Each batch keeps the rows of windows still open for the next one,
    and rows behind the watermark of earlier batches are dropped.  ``describe``
    adds the catalog to the measures of the windows that a batch closes.
    """
    spark, schema = rows.sparkSession, rows.schema

    def watermark(latest: dict[int, int]) -> int:
        return min(latest.values()) - PRODUCT_DELAY_MS if len(latest) == sources else BEFORE_ALL_TIME

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = read_written(spark, f"{checkpoint}/latest/{batch_id - 1}", "source int, ts long")
        before = watermark({r.source: r.ts for r in earlier.collect()})
        held = read_written(spark, f"{checkpoint}/held/{batch_id - 1}", schema)
        batch.persist()
        latest = batch.groupBy("source").agg(F.max("event_ts").alias("ts")).unionByName(earlier).groupBy("source").agg(
            F.max("ts").alias("ts")).collect()
        spark.createDataFrame(latest, "source int, ts long").write.mode("overwrite").parquet(f"{checkpoint}/latest/{batch_id}")
        now = watermark({r.source: r.ts for r in latest})

        known = batch.where(F.col("event_ts") > before).unionByName(held)
        closed = window_start("event_ts", TEN_SECONDS_MS) + TEN_SECONDS_MS <= now
        known.where(~closed).write.mode("overwrite").parquet(f"{checkpoint}/held/{batch_id}")
        measures = P.window_measures(known.where(closed).dropDuplicates(["rid"]))
        describe(measures.withColumn("we", F.col("ws") + TEN_SECONDS_MS)).write.mode("overwrite").parquet(
            f"{store}/batch_id={batch_id:010d}")
        batch.unpersist()

    return start(spark, rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def enrich_product_batch(batch: DataFrame, skus: DataFrame) -> DataFrame:
    """Add catalog attributes to one batch of product measures."""
    df = O.lookup(batch, skus, "sku_id", {
        "sku_name": "sku_name", "price": "_price", "spu_id": "_spu_id", "tm_id": "_tm_id",
        "category3_id": "_c3_id", "spu_name": "spu_name", "tm_name": "tm_name", "category3_name": "category3_name",
    })
    df = df.select(
        "*", local_text(F.col("ws")).alias("stt"), local_text(F.col("we")).alias("edt"),
        O.as_money(F.col("_price")).alias("sku_price"), O.as_long(F.col("_spu_id")).alias("spu_id"),
        O.as_long(F.col("_tm_id")).alias("tm_id"), O.as_long(F.col("_c3_id")).alias("category3_id"),
    )
    return df.select(*P.PRODUCT_STATS_COLUMNS)

