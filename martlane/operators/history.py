"""Every version of every dimension row.

A row's values after a change are those of the latest changes that carried each
column.  The first change, and every later one after which some value differs,
starts a version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.timefmt import floor_div
from martlane.operators.running import running_max

HISTORY_COLUMNS = ["sink_table", "id", "version", "from_change_id", "to_change_id", "captured_at", "image"]


def dimension_history(changes: DataFrame, columns: list[str], pk: str = "id", slice_size: int = 100_000) -> DataFrame:
    """Versions of the rows that ``changes`` (``sink_table, change_id, captured_at, data``) write, in ``change_id`` order.

    ``columns`` are all columns that any table has.  A cleared column and one
    never written are the same, and ``image`` leaves both out.
    """
    keys, names = ["sink_table", "id"], {f"_c{k}": c for k, c in enumerate(columns)}
    carried = {
        name: F.when(F.map_contains_key("data", c), F.struct("change_id", F.col("data")[c].alias("value")))
        for name, c in names.items()
    }
    rows = changes.withColumn("id", F.col("data")[pk]).where("id is not null").select(
        *keys, "change_id", "captured_at", *[value.alias(name) for name, value in carried.items()])
    merged = running_max(rows, keys, ["change_id"], floor_div("change_id", slice_size), list(names))
    entries = F.array(*[F.struct(F.lit(c).alias("key"), F.col(name)["value"].alias("value")) for name, c in names.items()])
    values = merged.select(*keys, "change_id", "captured_at", F.filter(entries, lambda e: e["value"].isNotNull()).alias("values"))
    in_order = Window.partitionBy(*keys).orderBy("change_id")
    starts = values.withColumn("before", F.lag("values").over(in_order)).where(~F.col("values").eqNullSafe(F.col("before")))
    return starts.select(
        *keys, F.row_number().over(in_order).alias("version"), F.col("change_id").alias("from_change_id"),
        F.lead("change_id").over(in_order).alias("to_change_id"), "captured_at", F.map_from_entries("values").alias("image"))
