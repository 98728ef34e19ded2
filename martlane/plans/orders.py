"""Order jobs: typed facts, wide tables, and province and product statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlane.functions.timefmt import TEN_SECONDS_MS, local_date
from martlane.functions.values import MONEY
from martlane.operators import logs as L
from martlane.operators import orders as O
from martlane.operators import products as P
from martlane.operators import stats as S
from martlane.plans.changes import DIMENSION_ROLES, captured, current_dimensions
from martlane.operators import traffic as TR
from martlane.plans.logs import clean_events
from martlane.session import run_dir
from martlane.sources import topics

FACT_TABLES = ["favor_info", "cart_info", "order_refund_info", "comment_info"]
ORDER_TABLES = ["order_info", "order_detail", "payment_info"]


def fact_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captured changes of every fact table the order and product jobs read.

    Orders, lines, payments and the product facts all filter this one plan,
    so Spark scans and de-duplicates the fact changes once per job.
    """
    return captured(spark, source_dir, ORDER_TABLES + FACT_TABLES)


def orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.prepare_orders(fact_changes(spark, source_dir))


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return O.prepare_lines(fact_changes(spark, source_dir))


def order_prepare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed orders with event time, date and hour."""
    return orders(spark, source_dir)


def order_detail_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders joined to lines stamped within five seconds of the order."""
    return O.join_lines(orders(spark, source_dir), order_lines(spark, source_dir)).select(
        *O.ORDER_DETAIL_JOIN_COLUMNS
    )


def catalog(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The current dimensions the lookups read (see ``current_dimensions``)."""
    dims = current_dimensions(spark, source_dir, list(DIMENSION_ROLES.values()))
    return {role: dims[table] for role, table in DIMENSION_ROLES.items()}


def order_wide_frame(
    spark: SparkSession,
    source_dir: str,
    as_of: str = O.DEFAULT_AGE_AS_OF,
    dims: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """The order-wide rows (lazy); pass ``dims`` to share one catalog across a job."""
    joined = O.join_lines(orders(spark, source_dir), order_lines(spark, source_dir))
    return O.enrich_order_lines(joined, **(dims or catalog(spark, source_dir)), as_of=as_of)


def order_wide(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, as_of: str = O.DEFAULT_AGE_AS_OF
) -> DataFrame:
    """The order-line wide table, written to the order-wide topic."""
    out = output_dir or run_dir(spark, "order_wide")
    rows = order_wide_frame(spark, source_dir, as_of)
    topics.write_topic(rows, f"{out}/dwm_order_wide")
    return topics.read_topic(spark, f"{out}/dwm_order_wide", rows.schema)


def order_wide_json(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Order-wide rows as JSON messages, one per line, in the order-wide topic."""
    out = output_dir or run_dir(spark, "order_wide_json")
    msgs = O.to_json_messages(order_wide_frame(spark, source_dir))
    topics.write_table(msgs, f"{out}/dwm_order_wide")
    return topics.read_table(spark, f"{out}/dwm_order_wide", msgs.schema)


def payment_prepare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed payments; the capture time stands in for an unparseable payment time."""
    return O.prepare_payments(fact_changes(spark, source_dir))


def payment_wide_frame(spark: SparkSession, source_dir: str, wide: DataFrame | None = None) -> DataFrame:
    wide = wide if wide is not None else order_wide_frame(spark, source_dir)
    return O.join_payments(payment_prepare(spark, source_dir), wide)


def payment_wide(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Payments joined to wide order lines, written to the payment-wide topic."""
    out = output_dir or run_dir(spark, "payment_wide")
    rows = payment_wide_frame(spark, source_dir)
    topics.write_topic(rows, f"{out}/dwm_payment_wide")
    return topics.read_topic(spark, f"{out}/dwm_payment_wide", rows.schema)


def province_stats(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, as_of_ms: int = S.DEFAULT_AS_OF_MS
) -> DataFrame:
    """Ten-second province order statistics appended to the province statistics store."""
    out = output_dir or run_dir(spark, "province_stats")
    rows = S.province_stats(order_wide_frame(spark, source_dir), as_of_ms=as_of_ms)
    topics.append_store(rows, f"{out}/province_stats")
    return topics.read_table(spark, f"{out}/province_stats", rows.schema)


def product_traffic_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Click and exposure rows per sku from pages."""
    events = clean_events(spark, source_dir)
    return P.traffic_measures(TR.page_log(L.new_flag_first_day(events)), L.display_exposures(events))


def product_fact_measures(spark: SparkSession, source_dir: str, wide: DataFrame | None = None) -> DataFrame:
    """Favour, cart, order, payment, refund and comment rows per sku."""
    wide = wide if wide is not None else order_wide_frame(spark, source_dir)
    return P.fact_measures(
        fact_changes(spark, source_dir), wide, payment_wide_frame(spark, source_dir, wide)
    )


def product_stats_frame(
    spark: SparkSession, source_dir: str, window_ms: int = TEN_SECONDS_MS, offset_ms: int = 0
) -> DataFrame:
    dims = catalog(spark, source_dir)
    wide = order_wide_frame(spark, source_dir, dims=dims)
    return P.product_stats(
        product_traffic_measures(spark, source_dir),
        product_fact_measures(spark, source_dir, wide),
        dims["skus"], dims["spus"], dims["trademarks"], dims["categories"],
        window_ms, offset_ms,
    )


def product_stats(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ten-second product statistics appended to the product statistics store."""
    out = output_dir or run_dir(spark, "product_stats")
    rows = product_stats_frame(spark, source_dir)
    topics.append_store(rows, f"{out}/product_stats")
    return topics.read_table(spark, f"{out}/product_stats", rows.schema)


def product_stats_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product statistics over local calendar days."""
    return product_stats_frame(spark, source_dir, **S.daily())


def approx_sku_daily_orders(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per sku and local day (HyperLogLog++)."""
    return P.approx_daily_orders(order_wide_frame(spark, source_dir), rsd)


def order_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status transitions per order (unpaid, paid and later states) with time in each."""
    return O.status_changes(fact_changes(spark, source_dir))


def refund_rate_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refunded amount and orders per sku and local day, against the amount ordered that day.

    Refunds count on their own day, so a rate may exceed 1; it is null where
    nothing was ordered.
    """
    kind = F.col("kind")
    rows = product_fact_measures(spark, source_dir).where(kind.isin("refund", "order")).select(
        local_date("event_ts").alias("stat_date"), "sku_id", "kind", "order_id",
        F.when(kind == "order", F.col("amount") * F.col("sku_num")).otherwise(F.col("amount")).alias("value"),
    )
    by_order = rows.groupBy("stat_date", "sku_id", "kind", "order_id").agg(F.sum("value").alias("value"))

    def amount(of: str):
        return F.coalesce(F.sum(F.when(kind == of, F.col("value"))), F.lit(0)).cast(MONEY)

    def orders(of: str):
        return F.count(F.when(kind == of, F.col("order_id"))).cast("long")

    days = by_order.groupBy("stat_date", "sku_id").agg(
        amount("refund").alias("refund_amount"), orders("refund").alias("refund_order_ct"),
        amount("order").alias("ordered_amount"), orders("order").alias("order_ct"),
    )
    ordered = F.col("ordered_amount").cast("double")
    return days.withColumn("refund_rate", F.when(ordered != 0, F.col("refund_amount").cast("double") / ordered))


def sales_ranking_daily(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` brands, categories and product families by order amount, per local day.

    Ids with a sum above 0 are ranked from the largest; equal sums go to the smaller id.
    """
    levels = [("trademark", "tm_id", "tm_name"), ("category3", "category3_id", "category3_name"),
              ("spu", "spu_id", "spu_name")]
    level = F.explode(F.array(*[
        F.struct(F.lit(name).alias("level"), F.col(key).alias("id"), F.col(label).alias("name"))
        for name, key, label in levels
    ]))
    rows = product_stats_daily(spark, source_dir).select(
        F.to_date(F.substring("stt", 1, 10)).alias("stat_date"), "order_amount", level.alias("l"))
    sums = rows.where("l.id is not null").groupBy("stat_date", "l.level", "l.id").agg(
        F.max("l.name").alias("name"), F.sum("order_amount").cast(MONEY).alias("order_amount")).where("order_amount > 0")
    order = Window.partitionBy("stat_date", "level").orderBy(F.desc("order_amount"), "id")
    return sums.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "stat_date", "level", "rank", "id", "name", "order_amount")


# Jobs of this module, by name.
JOBS = [
    "refund_rate_daily",
    "sales_ranking_daily",
    "order_prepare",
    "order_detail_join",
    "order_wide",
    "order_wide_json",
    "payment_prepare",
    "payment_wide",
    "province_stats",
    "product_traffic_measures",
    "product_fact_measures",
    "product_stats",
    "product_stats_daily",
    "approx_sku_daily_orders",
    "order_status_changes",
]
