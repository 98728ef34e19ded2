"""Order lines and payments that never reach the wide tables, with the reason.

A row is missing exactly if the join of the wide table finds no partner for it,
so the joins' own conditions are used, as anti-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.operators import orders as O

GAP_COLUMNS = ["kind", "src_id", "order_id", "amount", "reason"]


def _within(ts: Column, of: Column, lower_ms: int, upper_ms: int) -> Column:
    return ts.between(of + F.lit(lower_ms), of + F.lit(upper_ms))


def line_gaps(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines that join no order: its row is missing, a time is missing, or the times lie too far apart."""
    o, d = orders.select("order_id", "create_ts").alias("o"), lines.alias("d")
    meets = (F.col("d.order_id") == F.col("o.order_id")) & _within(
        F.col("d.line_ts"), F.col("o.create_ts"), O.ORDER_JOIN_LOWER_MS, O.ORDER_JOIN_UPPER_MS)
    reason = (
        F.when(F.col("found").isNull(), "no_order")
        .when(F.col("create_ts").isNull() | F.col("line_ts").isNull(), "no_time").otherwise("out_of_range")
    )
    return d.join(o, meets, "left_anti").join(_known(orders), "order_id", "left").select(
        F.lit("line").alias("kind"), F.col("detail_id").alias("src_id"), "order_id",
        F.col("split_total_amount").alias("amount"), reason.alias("reason"))


def payment_gaps(orders: DataFrame, joined: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments that join no wide line: as for lines, or the order is in range but none of its lines is in ``joined``."""
    p, w = payments.alias("p"), joined.select("order_id", "create_ts").alias("w")
    in_range = lambda ts: _within(ts, F.col("p.payment_ts"), O.PAYMENT_JOIN_LOWER_MS, O.PAYMENT_JOIN_UPPER_MS)
    missing = p.join(w, (F.col("p.order_id") == F.col("w.order_id")) & in_range(F.col("w.create_ts")), "left_anti")
    reason = (
        F.when(F.col("found").isNull(), "no_order").when(F.col("create_ts").isNull(), "no_time")
        .when(in_range(F.col("create_ts")), "no_lines").otherwise("out_of_range")
    )
    return missing.join(_known(orders), "order_id", "left").select(
        F.lit("payment").alias("kind"), F.col("payment_id").alias("src_id"), "order_id",
        F.col("total_amount").alias("amount"), reason.alias("reason"))


def _known(orders: DataFrame) -> DataFrame:
    """Every order once, with its time if it has one."""
    return orders.where("order_id is not null").groupBy("order_id").agg(
        F.max("create_ts").alias("create_ts"), F.lit(True).alias("found"))
