"""Product statistics: per-sku measure rows and their windowed aggregate.

Traffic measures come from pages (clicks on detail pages, exposures in display
lists); fact measures from favourites, carts, refunds and comments in the
change feed and from the order and payment wide tables.  Both become one row
shape, are unioned and aggregated per (window, sku) in two combinable steps,
the first of which also makes the distinct order counts exact.  Catalog names
are looked up after aggregation, on the (much smaller) result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.functions.timefmt import (
    TEN_SECONDS_MS,
    local_date,
    local_text,
    parse_local_time,
    plus,
    window_start,
)
from martlane.functions.values import MONEY
from martlane.operators.orders import as_long, as_money, creates, lookup

# Comment appraisal code of a good comment.
GOOD_APPRAISE = "1201"

FACT_COLUMNS = ["kind", "src_id", "detail_id", "sku_id", "order_id", "sku_num", "amount", "good", "event_ts"]
PRODUCT_STATS_COLUMNS = [
    "stt", "edt", "sku_id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id", "tm_name",
    "category3_id", "category3_name", "display_ct", "click_ct", "favor_ct", "cart_ct",
    "order_sku_num", "order_amount", "order_ct", "payment_amount", "paid_order_ct",
    "refund_order_ct", "refund_amount", "comment_ct", "good_comment_ct", "ts",
]


def traffic_measures(pages: DataFrame, exposures: DataFrame) -> DataFrame:
    """Click rows (detail pages of a sku) and display rows (sku exposures).

    Items that are not integers give no row.
    """
    clicks = pages.filter(
        (F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id")
    ).select(
        "log_id", F.lit(None).cast("int").alias("ord"), F.lit("click").alias("kind"),
        as_long(F.col("item")).alias("sku_id"), "ts",
    )
    displays = exposures.filter(F.col("item_type") == "sku_id").select(
        "log_id", "ord", F.lit("display").alias("kind"), as_long(F.col("item")).alias("sku_id"), "ts"
    )
    return clicks.unionByName(displays).filter(F.col("sku_id").isNotNull())


def change_fact_rows(changes: DataFrame, table: str, kind: str, with_order: bool) -> DataFrame:
    a = F.col("after")
    null_long = F.lit(None).cast("long")
    amount = as_money(a["refund_amount"]) if kind == "refund" else F.lit(None).cast(MONEY)
    good = (a["appraise"] == GOOD_APPRAISE) if kind == "comment" else F.lit(None).cast("boolean")
    return creates(changes, table).select(
        F.lit(kind).alias("kind"),
        as_long(a["id"]).alias("src_id"),
        null_long.alias("detail_id"),
        as_long(a["sku_id"]).alias("sku_id"),
        (as_long(a["order_id"]) if with_order else null_long).alias("order_id"),
        null_long.alias("sku_num"),
        amount.alias("amount"),
        good.alias("good"),
        parse_local_time(a["create_time"]).alias("event_ts"),
    )


def fact_measures(changes: DataFrame, order_wide: DataFrame, payment_wide: DataFrame) -> DataFrame:
    """Favour, cart, order, payment, refund and comment rows with their event time.

    Refunds and comments count under their ``sku_id``; rows whose time does
    not parse are dropped.
    """
    null_long = F.lit(None).cast("long")
    orders = order_wide.select(
        F.lit("order").alias("kind"), F.col("detail_id").alias("src_id"), "detail_id", "sku_id",
        "order_id", "sku_num", F.col("order_price").alias("amount"),
        F.lit(None).cast("boolean").alias("good"), F.col("create_ts").alias("event_ts"),
    )
    payments = payment_wide.select(
        F.lit("payment").alias("kind"), F.col("payment_id").alias("src_id"), "detail_id", "sku_id",
        "order_id", null_long.alias("sku_num"), F.col("order_price").alias("amount"),
        F.lit(None).cast("boolean").alias("good"), F.col("payment_ts").alias("event_ts"),
    )
    parts = [
        change_fact_rows(changes, "favor_info", "favor", False),
        change_fact_rows(changes, "cart_info", "cart", False),
        orders,
        payments,
        change_fact_rows(changes, "order_refund_info", "refund", True),
        change_fact_rows(changes, "comment_info", "comment", True),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("event_ts").isNotNull()).select(*FACT_COLUMNS)


def window_measures(rows: DataFrame, window_ms: int = TEN_SECONDS_MS, offset_ms: int = 0) -> DataFrame:
    """Per window (its start ``ws``) and sku: counts, quantities, amounts and distinct orders."""
    distinct_kinds = ["order", "payment", "refund"]
    order_key = F.when(F.col("kind").isin(distinct_kinds), F.col("order_id"))
    # Step 1: one row per (window, sku, kind, order) -- exact distinct orders.
    step1 = rows.groupBy(
        window_start("event_ts", window_ms, offset_ms).alias("ws"), "sku_id", "kind",
        order_key.alias("oid"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("sku_num").alias("sku_num"),
        F.sum("amount").alias("amount"),
        F.count(F.when(F.col("good"), 1)).alias("good_n"),
        F.min("event_ts").alias("ts"),
    )
    k = F.col("kind")

    def count_of(kind: str):
        return F.coalesce(F.sum(F.when(k == kind, F.col("n"))), F.lit(0)).cast("long")

    def amount_of(kind: str):
        return F.coalesce(F.sum(F.when(k == kind, F.col("amount"))), F.lit(0)).cast(MONEY)

    def orders_of(kind: str):
        return F.count(F.when((k == kind) & F.col("oid").isNotNull(), F.col("oid")))

    return step1.groupBy("ws", "sku_id").agg(
        count_of("display").alias("display_ct"),
        count_of("click").alias("click_ct"),
        count_of("favor").alias("favor_ct"),
        count_of("cart").alias("cart_ct"),
        F.coalesce(F.sum(F.when(k == "order", F.col("sku_num"))), F.lit(0)).cast("long").alias("order_sku_num"),
        amount_of("order").alias("order_amount"),
        orders_of("order").alias("order_ct"),
        amount_of("payment").alias("payment_amount"),
        orders_of("payment").alias("paid_order_ct"),
        orders_of("refund").alias("refund_order_ct"),
        amount_of("refund").alias("refund_amount"),
        count_of("comment").alias("comment_ct"),
        F.coalesce(F.sum(F.when(k == "comment", F.col("good_n"))), F.lit(0)).cast("long").alias("good_comment_ct"),
        F.min("ts").alias("ts"),
    )


def product_stats(
    traffic: DataFrame,
    facts: DataFrame,
    skus: DataFrame,
    spus: DataFrame,
    trademarks: DataFrame,
    categories: DataFrame,
    window_ms: int = TEN_SECONDS_MS,
    offset_ms: int = 0,
) -> DataFrame:
    """Measures per window and sku, then catalog attributes by sku, spu, brand and category."""
    null_long = F.lit(None).cast("long")
    t = traffic.select(
        "kind", "sku_id", null_long.alias("order_id"), null_long.alias("sku_num"),
        F.lit(None).cast(MONEY).alias("amount"), F.lit(None).cast("boolean").alias("good"),
        F.col("ts").alias("event_ts"),
    )
    f = facts.select("kind", "sku_id", "order_id", "sku_num", "amount", "good", "event_ts")
    rows = t.unionByName(f).filter(F.col("sku_id").isNotNull())
    agg = window_measures(rows, window_ms, offset_ms)
    df = lookup(agg, skus, "sku_id", {
        "sku_name": "sku_name", "price": "_price", "spu_id": "_spu_id", "tm_id": "_tm_id",
        "category3_id": "_c3_id",
    })
    df = lookup(df, spus, "_spu_id", {"spu_name": "spu_name"})
    df = lookup(df, trademarks, "_tm_id", {"tm_name": "tm_name"})
    df = lookup(df, categories, "_c3_id", {"name": "category3_name"})
    df = df.select(
        "*",
        local_text(F.col("ws")).alias("stt"),
        local_text(plus("ws", window_ms)).alias("edt"),
        as_money(F.col("_price")).alias("sku_price"),
        as_long(F.col("_spu_id")).alias("spu_id"),
        as_long(F.col("_tm_id")).alias("tm_id"),
        as_long(F.col("_c3_id")).alias("category3_id"),
    )
    return df.select(*PRODUCT_STATS_COLUMNS)


def approx_daily_orders(order_wide: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per local day and sku (HyperLogLog++)."""
    return (
        order_wide.filter(F.col("create_ts").isNotNull())
        .groupBy(local_date("create_ts").alias("order_date"), "sku_id")
        .agg(F.approx_count_distinct("order_id", rsd).cast("double").alias("orders"))
    )
