"""Rebuild the whole warehouse from raw history in one batch.

Shared intermediates are written once and every later step reads the written
copy, so each raw line is parsed once and each join is computed once, however
many outputs depend on it:

1. clean events with corrected flags (``dwd/events``) and the quarantine table;
2. the five event topics, unique visits and bounces, from the events;
3. routed changes, fact topics and the dimension tables;
4. the order-wide and payment-wide tables, looked up against those dimensions;
5. the four statistics: visitors, keywords, provinces and products.

Returns one row per output with its row count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.functions.tokens import with_tokens
from martlane.operators import logs as L
from martlane.operators import orders as O
from martlane.operators import products as P
from martlane.operators import stats as S
from martlane.operators import traffic as TR
from martlane.plans import changes as CH
from martlane.plans.logs import clean_from, staged_messages
from martlane.plans.traffic import dictionary
from martlane.session import run_dir
from martlane.sources import dimensions, topics


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    topics.write_table(df, path)
    return topics.read_table(spark, path, df.schema)


def warehouse_backfill(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                       as_of: str = O.DEFAULT_AGE_AS_OF, as_of_ms: int = S.DEFAULT_AS_OF_MS) -> DataFrame:
    """Rebuild every warehouse output from raw history in one batch; returns row counts per output."""
    out = output_dir or run_dir(spark, "warehouse_backfill")
    written: dict[str, DataFrame] = {}

    # 1. Log cleaning: one parse of the log feeds the quarantine and the events.
    msgs = staged_messages(spark, source_dir, f"{out}/ods")
    quarantine = msgs.filter(~F.col("is_clean")).select("log_id", F.col("dirty_line").alias("line"))
    written["quarantine"] = _materialise(spark, quarantine, f"{out}/ods/quarantine")
    events = _materialise(spark, L.new_flag_first_day(clean_from(msgs)), f"{out}/dwd/events")

    # 2. Event topics and derived traffic detail.
    split = L.split_v2(events)
    topics.write_topic(split, f"{out}/dwd/topics", partition_by="topic")
    written["event_topics"] = topics.read_topic(spark, f"{out}/dwd/topics", split.schema)
    pages = TR.page_log(events)
    uniques = _materialise(spark, TR.unique_visits(pages), f"{out}/dwm/unique_visit")
    bounces = _materialise(spark, TR.bounces(pages), f"{out}/dwm/bounce")
    written["unique_visit"], written["bounce"] = uniques, bounces

    # 3. Change routing and dimensions.
    routed = CH.change_route(spark, source_dir, f"{out}/routing")
    written["routed_changes"] = routed
    dims = {role: dimensions.current(spark, f"{out}/routing/dims", table, CH.DIMENSIONS[table])
            for role, table in CH.DIMENSION_ROLES.items()}

    # 4. Wide tables.
    captured = CH.captured(spark, source_dir, ["order_info", "order_detail", "payment_info",
                                               "favor_info", "cart_info", "order_refund_info",
                                               "comment_info"])
    captured = _materialise(spark, captured, f"{out}/ods/changes")
    joined = O.join_lines(O.prepare_orders(captured), O.prepare_lines(captured))
    wide = _materialise(spark, O.enrich_order_lines(joined, **dims, as_of=as_of), f"{out}/dwm/order_wide")
    pay = _materialise(spark, O.join_payments(O.prepare_payments(captured), wide), f"{out}/dwm/payment_wide")
    written["order_wide"], written["payment_wide"] = wide, pay

    # 5. Statistics.
    visitor = S.visitor_stats(pages, uniques, bounces)
    topics.append_store(visitor, f"{out}/dws/visitor_stats")
    written["visitor_stats"] = spark.read.parquet(f"{out}/dws/visitor_stats")

    terms = with_tokens(TR.search_terms(pages).select("ts", "fullword"), dictionary(spark, source_dir), "fullword")
    toks = terms.select("ts", F.explode("tokens").alias("keyword"))
    topics.append_store(S.keyword_stats(toks, as_of_ms=as_of_ms), f"{out}/dws/keyword_stats")
    written["keyword_stats"] = spark.read.parquet(f"{out}/dws/keyword_stats")

    topics.append_store(S.province_stats(wide, as_of_ms=as_of_ms), f"{out}/dws/province_stats")
    written["province_stats"] = spark.read.parquet(f"{out}/dws/province_stats")

    traffic = P.traffic_measures(pages, L.display_exposures(events))
    facts = P.fact_measures(captured, wide, pay)
    product = P.product_stats(traffic, facts, dims["skus"], dims["spus"], dims["trademarks"], dims["categories"])
    topics.append_store(product, f"{out}/dws/product_stats")
    written["product_stats"] = spark.read.parquet(f"{out}/dws/product_stats")

    counts = [df.select(F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows"))
              for name, df in written.items()]
    return reduce(DataFrame.unionByName, counts)


# Jobs of this module, by name.
JOBS = [
    "warehouse_backfill",
]
