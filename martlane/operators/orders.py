"""Orders, order lines and payments: typing, interval joins and dimension lookups.

Facts come from create changes of the captured feed.  Ids, counts and money
arrive as text and are converted exactly (money as DECIMAL(16,2)); a value
that does not convert becomes null, never an error.

Interval joins are equi-joins on ``order_id`` with a range condition, so Spark
plans them as sort-merge (or, when AQE sees a small side, broadcast) joins on
the order key; order ids are unique, so no key is hot.  Dimension lookups are
left joins on the dimension key: a missing dimension row keeps the fact with
null attributes.  AQE turns lookups into broadcast joins when the dimension is
small at run time and splits skewed keys (a busy user) otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.timefmt import completed_years, local_text, parse_local_time
from martlane.functions.values import MONEY

INTEGER_RE = r"\A[+-]?[0-9]+\z"

ORDER_JOIN_LOWER_MS = -5_000
ORDER_JOIN_UPPER_MS = 5_000
PAYMENT_JOIN_LOWER_MS = -15 * 60 * 1000
PAYMENT_JOIN_UPPER_MS = 5_000
DEFAULT_AGE_AS_OF = "2026-03-05"

ORDER_COLUMNS = [
    "order_id", "province_id", "user_id", "total_amount", "activity_reduce_amount",
    "coupon_reduce_amount", "original_total_amount", "feight_fee", "order_status",
    "create_time", "expire_time", "operate_time", "create_ts", "create_date", "create_hour",
]
LINE_COLUMNS = [
    "detail_id", "sku_id", "sku_name", "sku_num", "order_price",
    "split_total_amount", "split_activity_amount", "split_coupon_amount",
]
ORDER_DETAIL_JOIN_COLUMNS = [
    "order_id", "province_id", "user_id", "total_amount", "order_status", "create_time",
    "create_ts", "create_date", "create_hour", *LINE_COLUMNS,
]
ORDER_WIDE_COLUMNS = [
    "order_id", "province_id", "user_id", "order_status", "total_amount",
    "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount", "feight_fee",
    "split_feight_fee", "expire_time", "operate_time", "create_time", "create_date",
    "create_hour", "create_ts", "detail_id", "sku_id", "sku_name", "sku_num", "order_price",
    "split_total_amount", "split_activity_amount", "split_coupon_amount", "province_name",
    "province_area_code", "province_iso_code", "province_3166_2_code", "user_age",
    "user_gender", "spu_id", "spu_name", "tm_id", "tm_name", "category3_id", "category3_name",
]
PAYMENT_COLUMNS = [
    "payment_id", "order_id", "user_id", "total_amount", "subject", "payment_type",
    "create_time", "callback_time", "payment_ts",
]
PAYMENT_WIDE_COLUMNS = [
    "payment_id", "subject", "payment_type", "payment_create_time", "callback_time",
    "payment_ts", "order_id", "province_id", "user_id", "order_status", "total_amount",
    "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount", "feight_fee",
    "split_feight_fee", "order_create_time", "create_ts", "detail_id", "sku_id", "sku_name",
    "sku_num", "order_price", "split_total_amount", "split_activity_amount",
    "split_coupon_amount", "province_name", "province_area_code", "province_iso_code",
    "province_3166_2_code", "user_age", "user_gender", "spu_id", "spu_name", "tm_id",
    "tm_name", "category3_id", "category3_name",
]


def as_long(text: Column) -> Column:
    """A decimal integer text as a 64-bit integer; anything else is null."""
    return F.when(text.rlike(INTEGER_RE), text.try_cast("bigint"))


def as_money(text: Column) -> Column:
    return text.try_cast(MONEY)


def creates(changes: DataFrame, table: str) -> DataFrame:
    """Create changes of one table (``changes`` already has one row per change_id)."""
    return changes.filter((F.col("table_name") == table) & (F.col("type") == "create"))


def prepare_orders(changes: DataFrame) -> DataFrame:
    a = F.col("after")
    ts = parse_local_time(a["create_time"])
    stamp = local_text(ts)
    return creates(changes, "order_info").select(
        as_long(a["id"]).alias("order_id"),
        as_long(a["province_id"]).alias("province_id"),
        as_long(a["user_id"]).alias("user_id"),
        as_money(a["total_amount"]).alias("total_amount"),
        as_money(a["activity_reduce_amount"]).alias("activity_reduce_amount"),
        as_money(a["coupon_reduce_amount"]).alias("coupon_reduce_amount"),
        as_money(a["original_total_amount"]).alias("original_total_amount"),
        as_money(a["feight_fee"]).alias("feight_fee"),
        a["order_status"].alias("order_status"),
        a["create_time"].alias("create_time"),
        a["expire_time"].alias("expire_time"),
        a["operate_time"].alias("operate_time"),
        ts.alias("create_ts"),
        F.substring(stamp, 1, 10).alias("create_date"),
        F.substring(stamp, 12, 2).alias("create_hour"),
    )


def prepare_lines(changes: DataFrame) -> DataFrame:
    a = F.col("after")
    return creates(changes, "order_detail").select(
        as_long(a["id"]).alias("detail_id"),
        as_long(a["order_id"]).alias("order_id"),
        as_long(a["sku_id"]).alias("sku_id"),
        a["sku_name"].alias("sku_name"),
        as_long(a["sku_num"]).alias("sku_num"),
        as_money(a["order_price"]).alias("order_price"),
        as_money(a["split_total_amount"]).alias("split_total_amount"),
        as_money(a["split_activity_amount"]).alias("split_activity_amount"),
        as_money(a["split_coupon_amount"]).alias("split_coupon_amount"),
        parse_local_time(a["create_time"]).alias("line_ts"),
    )


def prepare_payments(changes: DataFrame) -> DataFrame:
    """Typed payments; ``payment_ts`` falls back to the capture time when
    ``create_time`` does not parse."""
    a = F.col("after")
    return creates(changes, "payment_info").select(
        as_long(a["id"]).alias("payment_id"),
        as_long(a["order_id"]).alias("order_id"),
        as_long(a["user_id"]).alias("user_id"),
        as_money(a["total_amount"]).alias("total_amount"),
        a["subject"].alias("subject"),
        a["payment_type"].alias("payment_type"),
        a["create_time"].alias("create_time"),
        a["callback_time"].alias("callback_time"),
        F.coalesce(parse_local_time(a["create_time"]), F.unix_millis("captured_at")).alias("payment_ts"),
    )


def join_lines(
    orders: DataFrame,
    lines: DataFrame,
    lower_ms: int = ORDER_JOIN_LOWER_MS,
    upper_ms: int = ORDER_JOIN_UPPER_MS,
) -> DataFrame:
    """Orders joined to lines stamped within ``[create_ts + lower, create_ts + upper]``.

    Keeps every order column and the line columns; the order's time is kept.
    """
    o = orders.alias("o")
    d = lines.alias("d")
    cond = (F.col("o.order_id") == F.col("d.order_id")) & F.col("d.line_ts").between(
        F.col("o.create_ts") + F.lit(lower_ms), F.col("o.create_ts") + F.lit(upper_ms)
    )
    return o.join(d, cond, "inner").select(
        *[F.col(f"o.{c}") for c in ORDER_COLUMNS], *[F.col(f"d.{c}") for c in LINE_COLUMNS]
    )


def lookup(facts: DataFrame, dim: DataFrame, fact_key: str, columns: dict[str, str]) -> DataFrame:
    """Left join of a dimension (string ``id``) on ``fact_key`` matched exactly as text.

    ``columns`` maps dimension columns to output names.  A whole-number key is
    compared as a number, which takes far less memory in a broadcast: only ids
    written exactly as that number is are kept, so the matches are the same.
    """
    tag = f"_dim_{fact_key}"
    key = F.col("id")
    if facts.schema[fact_key].dataType.typeName() == "long":
        number = key.try_cast("long")
        key = F.when(number.cast("string") == key, number)
    d = dim.select(key.alias(tag), *[F.col(k).alias(v) for k, v in columns.items()])
    return facts.join(d, facts[fact_key] == d[tag], "left").drop(tag)


def describe_skus(skus: DataFrame, spus: DataFrame, trademarks: DataFrame, categories: DataFrame) -> DataFrame:
    """The sku dimension with the names of its spu, brand and category, so that facts need a single lookup.

    Never broadcast, as text keys take at least a memory page each time.
    """
    df = lookup(skus, spus.hint("merge"), "spu_id", {"spu_name": "spu_name"})
    df = lookup(df, trademarks.hint("merge"), "tm_id", {"tm_name": "tm_name"})
    return lookup(df, categories.hint("merge"), "category3_id", {"name": "category3_name"})


def enrich_order_lines(
    joined: DataFrame,
    users: DataFrame,
    provinces: DataFrame,
    skus: DataFrame,
    spus: DataFrame,
    trademarks: DataFrame,
    categories: DataFrame,
    as_of: str = DEFAULT_AGE_AS_OF,
) -> DataFrame:
    """The order-wide table: joined lines plus user, province, sku, spu, brand
    and category attributes from the current dimensions."""
    return describe_order_lines(joined, users, provinces, describe_skus(skus, spus, trademarks, categories), as_of)


def describe_order_lines(joined: DataFrame, users: DataFrame, provinces: DataFrame, skus: DataFrame,
                         as_of: str = DEFAULT_AGE_AS_OF) -> DataFrame:
    """The order-wide table from skus as ``describe_skus`` gives them."""
    df = lookup(joined, users, "user_id", {"gender": "user_gender", "birthday": "_birthday"})
    df = lookup(df, provinces, "province_id", {
        "name": "province_name",
        "area_code": "province_area_code",
        "iso_code": "province_iso_code",
        "iso_3166_2": "province_3166_2_code",
    })
    df = df.drop("sku_name")
    df = lookup(df, skus, "sku_id", {
        "sku_name": "sku_name", "spu_id": "_spu_id", "tm_id": "_tm_id", "category3_id": "_c3_id",
        "spu_name": "spu_name", "tm_name": "tm_name", "category3_name": "category3_name",
    })
    df = (
        df.withColumn("spu_id", as_long(F.col("_spu_id")))
        .withColumn("tm_id", as_long(F.col("_tm_id")))
        .withColumn("category3_id", as_long(F.col("_c3_id")))
    )
    return df.select(
        *[
            completed_years(F.col("_birthday"), as_of).alias(c) if c == "user_age"
            else F.lit(None).cast(MONEY).alias(c) if c == "split_feight_fee"
            else F.col(c)
            for c in ORDER_WIDE_COLUMNS
        ]
    )


def join_payments(
    payments: DataFrame,
    order_wide: DataFrame,
    lower_ms: int = PAYMENT_JOIN_LOWER_MS,
    upper_ms: int = PAYMENT_JOIN_UPPER_MS,
) -> DataFrame:
    """Payments joined to wide lines of orders created within
    ``[payment_ts + lower, payment_ts + upper]``; user and total are the payment's."""
    p = payments.alias("p")
    w = order_wide.alias("w")
    cond = (F.col("p.order_id") == F.col("w.order_id")) & F.col("w.create_ts").between(
        F.col("p.payment_ts") + F.lit(lower_ms), F.col("p.payment_ts") + F.lit(upper_ms)
    )
    taken_from_payment = {"user_id", "total_amount"}
    renamed = {
        "payment_create_time": F.col("p.create_time"),
        "order_create_time": F.col("w.create_time"),
    }
    out = []
    for c in PAYMENT_WIDE_COLUMNS:
        if c in renamed:
            out.append(renamed[c].alias(c))
        elif c in PAYMENT_COLUMNS and (c in taken_from_payment or c not in ORDER_WIDE_COLUMNS):
            out.append(F.col(f"p.{c}").alias(c))
        else:
            out.append(F.col(f"w.{c}").alias(c))
    return p.join(w, cond, "inner").select(*out)


def to_json_messages(order_wide: DataFrame, key: str = "detail_id") -> DataFrame:
    """``key, value``: each row as a JSON object with null columns omitted."""
    return order_wide.select(
        F.col(key), F.to_json(F.struct(*order_wide.columns), {"ignoreNullFields": "true"}).alias("value")
    )


def status_changes(changes: DataFrame) -> DataFrame:
    """Status transitions of each order, in commit order.

    One row per change of ``order_info`` that sets a status different from
    the order's previous one (the create sets the first status): order_id,
    change_id, from_status (null for the first), to_status, changed_ts (the
    change's ``operate_time``, or ``create_time`` for the create, read at
    UTC+8) and ms_in_previous (time since the previous transition).  Orders
    have a handful of changes each, so the per-order window is never large.
    """
    a = F.col("after")
    rows = changes.filter(
        (F.col("table_name") == "order_info") & F.col("type").isin("create", "update", "read")
    ).select(
        as_long(a["id"]).alias("order_id"),
        "change_id",
        a["order_status"].alias("status"),
        parse_local_time(F.coalesce(a["operate_time"], a["create_time"])).alias("changed_ts"),
    ).filter(F.col("order_id").isNotNull() & F.col("status").isNotNull())
    w = Window.partitionBy("order_id").orderBy("change_id")
    marked = rows.withColumn("from_status", F.lag("status").over(w))
    transitions = marked.filter(F.col("from_status").isNull() | (F.col("from_status") != F.col("status")))
    w2 = Window.partitionBy("order_id").orderBy("change_id")
    return transitions.select(
        "order_id",
        "change_id",
        "from_status",
        F.col("status").alias("to_status"),
        "changed_ts",
        F.try_subtract(F.col("changed_ts"), F.lag("changed_ts").over(w2)).alias("ms_in_previous"),
    )
