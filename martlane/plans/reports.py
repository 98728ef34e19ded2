"""Reports over the warehouse: sessions, purchases and what led to them, retention, keywords, history and missing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.functions.tokens import with_tokens
from martlane.operators import changes as C
from martlane.operators import gaps as G
from martlane.operators import history as H
from martlane.operators import sales as SA
from martlane.operators import sessions as SE
from martlane.operators import stats as S
from martlane.operators import traffic as TR
from martlane.plans import changes as CH
from martlane.plans import orders as PO
from martlane.plans.logs import clean_events, events_first_day
from martlane.plans.traffic import dictionary, page_log
from martlane.session import run_dir
from martlane.sources import topics


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each device's page views cut into sessions: length, dwell time, landing page and exit page."""
    return SE.session_summary(page_log(spark, source_dir))


def purchase_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions per local day and channel that get from a product page to cart, checkout and payment."""
    return SE.purchase_funnel(page_log(spark, source_dir))


def device_retention_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the devices first seen on a day, how many come back on each later day."""
    return SE.device_retention(events_first_day(spark, source_dir))


def visitor_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Devices and accounts linked into visitors, so that a person with several devices can be counted once."""
    return TR.visitor_identities(clean_events(spark, source_dir))


def wide_table_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and payments that never reach the wide tables, with the first reason that applies."""
    orders = PO.orders(spark, source_dir)
    lines, payments = PO.order_lines(spark, source_dir), PO.payment_prepare(spark, source_dir)
    return G.line_gaps(orders, lines).unionByName(G.payment_gaps(orders, PO.order_detail_join(spark, source_dir), payments))


def sales_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line with the product page view that led to it, to compare traffic sources by sales."""
    return SA.attribute_sales(PO.order_detail_join(spark, source_dir), SA.product_clicks(clean_events(spark, source_dir)))


def sku_bought_together(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """For each sku the ``top`` others most closely tied to it by common orders."""
    return SA.bought_together(PO.order_detail_join(spark, source_dir), top)


def dim_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every dimension row, so that old facts can be described by the values of their time."""
    captured, rules = CH.captured(spark, source_dir), CH.rules(spark, source_dir)
    specs = C.dimension_specs(rules).select(F.explode("columns").alias("col")).distinct().collect()  # a row per column
    changes = C.route(captured, rules).where(F.col("sink_kind") == "dim").join(captured.select("change_id", "captured_at"), "change_id")
    return H.dimension_history(changes, sorted({"id", *(r.col for r in specs)}))


#: Keyword source and the product measure that it counts.
PRODUCT_KEYWORD_SOURCES = {"CLICK": "click_ct", "CART": "cart_ct", "ORDER": "order_ct"}


def product_keyword_stats_daily(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                                as_of_ms: int = S.DEFAULT_AS_OF_MS) -> DataFrame:
    """Keywords in the names of clicked, carted and ordered products per local day, appended to the keyword store.

    A keyword that a name repeats counts once.
    """
    out = output_dir or run_dir(spark, "product_keyword_stats_daily")
    counts = list(PRODUCT_KEYWORD_SOURCES.values())
    # Each name is cut into keywords once per day, however many products share it.
    names = PO.product_stats_daily(spark, source_dir).where("sku_name is not null").groupBy("stt", "edt", "sku_name").agg(
        *[F.sum(c).alias(c) for c in counts])
    words = with_tokens(names, dictionary(spark, source_dir), "sku_name").select(
        "stt", "edt", *counts, F.explode(F.array_distinct("tokens")).alias("keyword"))
    by_source = F.inline(F.array(*[
        F.struct(F.lit(source).alias("source"), F.col(c).alias("n")) for source, c in PRODUCT_KEYWORD_SOURCES.items()]))
    rows = words.select("stt", "edt", "keyword", by_source).groupBy("keyword", "source", "stt", "edt").agg(
        F.sum("n").alias("ct")).where("ct > 0").withColumn("ts", F.lit(as_of_ms).cast("long")).select(*S.KEYWORD_STATS_COLUMNS)
    topics.append_store(rows, f"{out}/keyword_stats")
    return topics.read_table(spark, f"{out}/keyword_stats", rows.schema)


# Jobs of this module, by name.
JOBS = [
    "session_summary",
    "purchase_funnel_daily",
    "device_retention_daily",
    "visitor_identities",
    "wide_table_gaps",
    "sales_attribution",
    "sku_bought_together",
    "dim_history",
    "product_keyword_stats_daily",
]
