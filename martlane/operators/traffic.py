"""Page traffic: page views, session entries, daily unique visits and bounces.

All per-device logic is written so that no device, however busy, is gathered
into one task:

* daily unique visits are a ``min`` per (device, date), combined map-side;
* bounces need each entry's next page on the same device.  Pages are cut into
  (device, time bucket) groups whose bucket length equals the bounce timeout,
  so a page more than one bucket ahead can never decide an entry.  Each group
  borrows the first page of the following bucket, and a window ``lead`` inside
  the group finds every entry's successor.  A busy device is spread over as
  many groups as it has active buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.timefmt import event_timestamp, floor_div, local_date
from martlane.operators.components import connected_components

PAGE_LOG_COLUMNS = [
    "log_id",
    "mid",
    "uid",
    "vc",
    "ch",
    "ar",
    "is_new",
    "page_id",
    "last_page_id",
    "item",
    "item_type",
    "during_time",
    "ts",
    "event_time",
]

VISIT_COLUMNS = ["log_id", "mid", "ts", "vc", "ch", "ar", "is_new"]
ENTRY_RULES = ("v1", "v2")
BOUNCE_TIMEOUT_MS = 10_000


def page_log(events: DataFrame) -> DataFrame:
    """Typed page views: clean events without start whose page has a ``page_id``.

    ``events`` must carry the corrected ``is_new``.
    """
    pages = events.filter(
        ~F.col("has_start") & F.col("page_is_object") & F.col("page_id").isNotNull()
    )
    return pages.select(
        *PAGE_LOG_COLUMNS[:-1], event_timestamp("ts").alias("event_time")
    )


def is_entry(rule: str = "v1"):
    """Session-entry test on ``last_page_id``.

    v1: null or the empty string; v2: null only.  White space is not empty.
    """
    if rule not in ENTRY_RULES:
        raise ValueError(f"unknown entry rule {rule!r}; expected one of {ENTRY_RULES}")
    last = F.col("last_page_id")
    if rule == "v1":
        return last.isNull() | (last == "")
    return last.isNull()


def session_entries(pages: DataFrame, rule: str = "v1") -> DataFrame:
    return pages.filter(is_entry(rule)).select(
        "log_id", "mid", "ts", "page_id", "vc", "ch", "ar", "is_new"
    )


def unique_visits(pages: DataFrame, rule: str = "v1") -> DataFrame:
    """Each device's first session entry of each local calendar day.

    Order is ``(ts, log_id)``; arrival order plays no part.
    """
    # Pages often arrive partitioned by device; dealing them out by device and day spreads a busy one.
    entries = session_entries(pages, rule).withColumn("visit_date", local_date("ts")).repartition("mid", "visit_date")
    first = entries.groupBy("mid", "visit_date").agg(
        F.min(F.struct("ts", "log_id", "vc", "ch", "ar", "is_new")).alias("f")
    )
    return first.select(
        "visit_date",
        "mid",
        F.col("f.log_id").alias("log_id"),
        F.col("f.ts").alias("ts"),
        F.col("f.vc").alias("vc"),
        F.col("f.ch").alias("ch"),
        F.col("f.ar").alias("ar"),
        F.col("f.is_new").alias("is_new"),
    )


def followed_entries(pages: DataFrame, timeout_ms: int = BOUNCE_TIMEOUT_MS) -> DataFrame:
    """Session entries (rule v1) with ``next_ts`` and ``next_entry`` of their device's next page.

    Both are null if that page comes after the timeout, but may also be given then.
    """
    if timeout_ms <= 0:
        raise ValueError("timeout_ms must be positive")
    marked = pages.select(
        *VISIT_COLUMNS,
        "last_page_id",
        is_entry("v1").alias("entry"),
        floor_div("ts", timeout_ms).alias("bucket"),
    )
    # First page of every (device, bucket), offered to the previous bucket.
    heads = (
        marked.groupBy("mid", "bucket")
        .agg(F.min(F.struct("ts", "log_id", "entry")).alias("h"))
        .select(
            "mid",
            (F.col("bucket") - 1).alias("bucket"),
            F.col("h.ts").alias("ts"),
            F.col("h.log_id").alias("log_id"),
            F.col("h.entry").alias("entry"),
            F.lit(True).alias("borrowed"),
        )
    )
    own = marked.withColumn("borrowed", F.lit(False))
    w = Window.partitionBy("mid", "bucket").orderBy("ts", "log_id")
    return (
        own.unionByName(heads, allowMissingColumns=True)
        .withColumn("next_ts", F.lead("ts").over(w))
        .withColumn("next_entry", F.lead("entry").over(w))
        .filter(~F.col("borrowed") & F.col("entry"))
        .select(*VISIT_COLUMNS, "last_page_id", "next_ts", "next_entry")
    )


def is_bounce(timeout_ms: int = BOUNCE_TIMEOUT_MS) -> Column:
    """Whether one of ``followed_entries`` shows no page within the timeout after it, or an entry as the next one."""
    return (
        F.col("next_ts").isNull()
        | F.coalesce(F.try_subtract(F.col("next_ts"), F.col("ts")) >= F.lit(timeout_ms), F.lit(True))
        | F.col("next_entry")
    )


def bounces(pages: DataFrame, timeout_ms: int = BOUNCE_TIMEOUT_MS) -> DataFrame:
    """Session entries (rule v1) whose device shows no page within the timeout
    after them, or whose next page is itself an entry.

    Pages of a device are ordered by ``(ts, log_id)``; a gap of exactly the
    timeout is a bounce.
    """
    return followed_entries(pages, timeout_ms).filter(is_bounce(timeout_ms)).select(*VISIT_COLUMNS)


def search_terms(pages: DataFrame) -> DataFrame:
    """Search texts: ``item`` of product-list pages, unchanged."""
    return pages.filter((F.col("page_id") == "good_list") & F.col("item").isNotNull()).select(
        "log_id", "mid", F.col("item").alias("fullword"), "ts"
    )


def visitor_identities(events: DataFrame) -> DataFrame:
    """``kind, id, visitor_id``: devices and accounts that were used together, directly or through others, as one visitor.

    A visitor is named after its smallest device.  A device that no account was
    used on is a visitor of its own.
    """
    # Devices sort before accounts, so the smallest node of every group is a device.
    device, account = F.concat(F.lit("0"), "mid"), F.concat(F.lit("1"), F.nullif("uid", F.lit("")))
    links = events.select(device.alias("a"), account.alias("b")).distinct()
    groups = connected_components(links.where("b is not null"))
    alone = links.select(F.col("a").alias("node")).distinct().join(groups, "node", "left_anti").select("node", F.col("node").alias("component"))
    return groups.unionByName(alone).select(
        F.when(F.col("node").startswith("0"), "device").otherwise("account").alias("kind"),
        F.substring("node", 2, 2**31 - 1).alias("id"), F.substring("component", 2, 2**31 - 1).alias("visitor_id"))
