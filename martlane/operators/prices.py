"""Order prices against the catalog prices in force when each line was captured.

Changes and lines have a place in the stream: capture time, then ``change_id``.
The catalog row of a sku at a place merges all its changes placed before, each
column from the change with the largest ``change_id`` that carries it.  Between
two batches only that merged row is kept, so the state is as large as the
catalog, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.operators.orders import as_long, as_money, creates

#: Catalog columns that a price check shows.
CATALOG_COLUMNS = ["sku_name", "price"]
PRICE_CHECK_COLUMNS = ["detail_id", "order_id", "sku_id", "sku_name", "order_price", "catalog_price", "price_diff"]
#: One row per sku: for each column the change that set it, and its value.
STATE_SCHEMA = "id string, " + ", ".join(f"{c} struct<change_id: bigint, value: string>" for c in CATALOG_COLUMNS)


def _place() -> Column:
    return F.struct(F.unix_micros("captured_at").alias("at"), F.col("change_id").alias("change_id"))


def catalog_changes(routed: DataFrame) -> DataFrame:
    """``id``, ``place`` and the columns each routed sku change carries, with its ``change_id``."""
    data = F.col("data")
    set_by = lambda c: F.when(F.map_contains_key(data, c), F.struct("change_id", data[c].alias("value")))
    return routed.select(data["id"].alias("id"), _place().alias("place"), *[set_by(c).alias(c) for c in CATALOG_COLUMNS]).where(
        "id is not null")


def latest_catalog(state: DataFrame, changes: DataFrame) -> DataFrame:
    """The merged row of every sku after ``changes``."""
    rows = state.unionByName(changes.drop("place"))
    return rows.groupBy("id").agg(*[F.max(c).alias(c) for c in CATALOG_COLUMNS])


def check_prices(changes: DataFrame, state: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each order line of ``changes`` with its sku's name and price at its place in the stream.

    ``state`` holds the merged catalog before these changes, and ``catalog`` the
    catalog changes among them.  Name and price are null for an unknown sku.
    """
    start = F.struct(F.lit(-(2**63)).alias("at"), F.lit(-(2**63)).alias("change_id"))
    in_order = Window.partitionBy("id").orderBy("place")
    versions = state.withColumn("place", start).unionByName(catalog).select(
        F.col("id").alias("_sku"), F.col("place").alias("since"), F.lead("place").over(in_order).alias("until"),
        *[F.max(c).over(in_order)["value"].alias(f"_{c}") for c in CATALOG_COLUMNS])
    after = F.col("after")
    lines = creates(changes, "order_detail").select(
        as_long(after["id"]).alias("detail_id"), as_long(after["order_id"]).alias("order_id"),
        as_long(after["sku_id"]).alias("sku_id"), as_money(after["order_price"]).alias("order_price"), _place().alias("place"))
    holds = (F.col("since") < F.col("place")) & (F.col("until").isNull() | (F.col("place") < F.col("until")))
    price = as_money(F.col("_price"))
    return lines.join(versions, (F.col("sku_id").cast("string") == F.col("_sku")) & holds, "left").select(
        "detail_id", "order_id", "sku_id", F.col("_sku_name").alias("sku_name"), "order_price", price.alias("catalog_price"),
        F.try_subtract("order_price", price).cast("decimal(16,2)").alias("price_diff"))
