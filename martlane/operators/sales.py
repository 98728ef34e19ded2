"""What led to a sale, and what is sold together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.timefmt import floor_div
from martlane.operators.orders import as_long
from martlane.operators.running import running_max

ATTRIBUTION_COLUMNS = ["detail_id", "order_id", "user_id", "sku_id", "create_ts", "amount",
                       "click_log_id", "click_ts", "ch", "source_type"]


def product_clicks(events: DataFrame) -> DataFrame:
    """Views of a sku's own page by signed-in users: who, which sku, when, and where they came from."""
    return events.where(
        ~F.col("has_start") & F.col("page_is_object") & (F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id")
    ).select(as_long(F.col("uid")).alias("user_id"), as_long(F.col("item")).alias("sku_id"), "ts", "log_id", "ch", "source_type")


def attribute_sales(lines: DataFrame, clicks: DataFrame, slice_ms: int = 3_600_000) -> DataFrame:
    """Each order line with its user's last view of the sku at or before the order; later views change nothing.

    Of views at the same time the one with the larger ``log_id`` wins.
    """
    keys = ["user_id", "sku_id"]
    known = F.col("user_id").isNotNull() & F.col("sku_id").isNotNull() & F.col("at").isNotNull()
    seen = clicks.select(*keys, F.col("ts").alias("at"), F.lit(0).alias("is_line"), F.struct("ts", "log_id", "ch", "source_type").alias("click"))
    sold = lines.select(*keys, F.col("create_ts").alias("at"), F.lit(1).alias("is_line"),
                        F.struct("detail_id", "order_id", F.col("split_total_amount").alias("amount")).alias("line"))
    both = seen.unionByName(sold, allowMissingColumns=True)
    latest = running_max(both.where(known), keys, ["at", "is_line"], floor_div("at", slice_ms), ["click"])
    rows = latest.unionByName(both.where(~known)).where("is_line = 1")
    return rows.select(
        "line.detail_id", "line.order_id", *keys, F.col("at").alias("create_ts"), "line.amount",
        F.col("click.log_id").alias("click_log_id"), F.col("click.ts").alias("click_ts"), "click.ch", "click.source_type")


def bought_together(lines: DataFrame, top: int = 10) -> DataFrame:
    """For each sku the ``top`` others by the share of orders with either that hold both; equal ones by the smaller id."""
    baskets = lines.where("order_id is not null and sku_id is not null").select("order_id", "sku_id").distinct()
    orders_with = baskets.groupBy("sku_id").agg(F.count("*").alias("orders"))
    others = baskets.select("order_id", F.col("sku_id").alias("other_sku_id"))
    pairs = baskets.join(others, "order_id").where("sku_id < other_sku_id").groupBy("sku_id", "other_sku_id").agg(
        F.count("*").alias("order_ct"))
    either = F.col("orders") + F.col("other_orders") - F.col("order_ct")
    known = pairs.join(orders_with, "sku_id").join(
        orders_with.select(F.col("sku_id").alias("other_sku_id"), F.col("orders").alias("other_orders")), "other_sku_id"
    ).withColumn("similarity", F.col("order_ct") / either)
    sides = F.explode(F.array(F.struct("sku_id", "other_sku_id"), F.struct(
        F.col("other_sku_id").alias("sku_id"), F.col("sku_id").alias("other_sku_id"))))
    best = Window.partitionBy("sku_id").orderBy(F.desc("similarity"), "other_sku_id")
    return known.select(sides.alias("s"), "order_ct", "similarity").select("s.*", "order_ct", "similarity").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "sku_id", "rank", "other_sku_id", "order_ct", "similarity")
