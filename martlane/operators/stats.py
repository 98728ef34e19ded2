"""Windowed statistics: visitors, search keywords, products and provinces.

Every statistic is a ``groupBy`` on (window start, keys) with combinable
aggregates, so Spark aggregates map-side before the shuffle and a hot key (a
busy device, a popular sku) costs one partial row per task, not one task.
Windows are computed arithmetically on epoch milliseconds: ``window_ms`` long,
aligned to the epoch shifted by ``offset_ms`` (10-second windows use offset 0;
calendar days on the shop's clock use one day and the local offset).

Exact distinct order counts are computed in two combinable steps: first one
row per (window, key, kind, order), then a count of those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.functions.timefmt import (
    DAY_MS,
    LOCAL_OFFSET_MS,
    TEN_SECONDS_MS,
    local_text,
    plus,
    window_start,
)
from martlane.functions.values import MONEY
from martlane.operators.traffic import is_entry

# Default stamp of statistics whose ts is the run's as-of time (2026-03-05 00:00 UTC+8).
DEFAULT_AS_OF_MS = 1772640000000
SEARCH_SOURCE = "SEARCH"

VISITOR_STATS_COLUMNS = [
    "stt", "edt", "vc", "ch", "ar", "is_new",
    "uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum", "ts",
]
KEYWORD_STATS_COLUMNS = ["keyword", "ct", "source", "stt", "edt", "ts"]
PROVINCE_STATS_COLUMNS = [
    "stt", "edt", "province_id", "province_name", "province_area_code",
    "province_iso_code", "province_3166_2_code", "order_amount", "order_count", "ts",
]


def daily() -> dict:
    """Window arguments for local calendar days."""
    return {"window_ms": DAY_MS, "offset_ms": LOCAL_OFFSET_MS}


def _bounds(ws: str, window_ms: int):
    return local_text(F.col(ws)).alias("stt"), local_text(plus(ws, window_ms)).alias("edt")


def visitor_stats(
    pages: DataFrame,
    uniques: DataFrame,
    bounce_rows: DataFrame,
    window_ms: int = TEN_SECONDS_MS,
    offset_ms: int = 0,
) -> DataFrame:
    """Page views, unique visitors, sessions, bounces and dwell time per window
    and (vc, ch, ar, is_new)."""
    keys = ["vc", "ch", "ar", "is_new"]
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    pv = pages.select(
        *keys, "ts",
        zero.alias("uv"), one.alias("pv"),
        F.when(is_entry("v1"), one).otherwise(zero).alias("sv"),
        zero.alias("uj"),
        F.coalesce(F.col("during_time"), zero).alias("dur"),
    )
    uv = uniques.select(*keys, "ts", one.alias("uv"), zero.alias("pv"), zero.alias("sv"),
                        zero.alias("uj"), zero.alias("dur"))
    uj = bounce_rows.select(*keys, "ts", zero.alias("uv"), zero.alias("pv"), zero.alias("sv"),
                            one.alias("uj"), zero.alias("dur"))
    measures = pv.unionByName(uv).unionByName(uj)
    agg = measures.groupBy(window_start("ts", window_ms, offset_ms).alias("ws"), *keys).agg(
        F.sum("uv").alias("uv_ct"),
        F.sum("pv").alias("pv_ct"),
        F.sum("sv").alias("sv_ct"),
        F.sum("uj").alias("uj_ct"),
        F.sum("dur").alias("dur_sum"),
        F.min("ts").alias("ts"),
    )
    return agg.select(*_bounds("ws", window_ms), *keys,
                      "uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum", "ts")


def keyword_stats(
    tokens: DataFrame,
    window_ms: int = TEN_SECONDS_MS,
    offset_ms: int = 0,
    as_of_ms: int = DEFAULT_AS_OF_MS,
) -> DataFrame:
    """Occurrences of each keyword per window; ``tokens`` has ``keyword, ts``."""
    agg = tokens.groupBy(window_start("ts", window_ms, offset_ms).alias("ws"), "keyword").agg(
        F.count(F.lit(1)).alias("ct")
    )
    return agg.select(
        "keyword", "ct", F.lit(SEARCH_SOURCE).alias("source"),
        *_bounds("ws", window_ms), F.lit(as_of_ms).cast("long").alias("ts"),
    )


def province_stats(
    order_wide: DataFrame,
    window_ms: int = TEN_SECONDS_MS,
    offset_ms: int = 0,
    as_of_ms: int = DEFAULT_AS_OF_MS,
    amount_col: str = "total_amount",
) -> DataFrame:
    """Distinct orders and order amount per window and province.

    ``order_amount`` sums ``amount_col`` over the window's wide rows; with the
    default (the order total) an order with two lines adds its total twice.
    Pass ``split_total_amount`` for the line share instead.
    """
    attrs = ["province_name", "province_area_code", "province_iso_code", "province_3166_2_code"]
    ws = window_start("create_ts", window_ms, offset_ms)
    rows = order_wide.filter(F.col("create_ts").isNotNull()).select(
        ws.alias("ws"), "province_id", *attrs, "order_id", F.col(amount_col).alias("amount")
    )
    per_order = rows.groupBy("ws", "province_id", "order_id").agg(
        F.sum("amount").alias("amount"), *[F.first(a, ignorenulls=True).alias(a) for a in attrs]
    )
    agg = per_order.groupBy("ws", "province_id").agg(
        *[F.first(a, ignorenulls=True).alias(a) for a in attrs],
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("order_amount"),
        F.count("order_id").alias("order_count"),
    )
    return agg.select(
        *_bounds("ws", window_ms), "province_id", *attrs, "order_amount", "order_count",
        F.lit(as_of_ms).cast("long").alias("ts"),
    )
