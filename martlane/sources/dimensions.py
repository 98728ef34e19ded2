"""Dimension tables, kept as the changes that wrote them.

All dimensions share one Parquet table of changes (``sink_table``,
``change_id``, ``data``), to which every batch is appended in one write.  A
batch counts once its number is in the one-row-per-batch table of finished
batches, so it changes all dimensions or none, and repeating it changes nothing.

A column's current value comes from the change with the largest ``change_id``
that carries it: an explicit null clears it, and a change captured late never
overwrites a newer value, whatever the batches.  Rows are never deleted, and
all columns are strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.operators.changes import merge_columns
from martlane.sources.tables import read_written

_TABLE = "sink_table string, pk string, columns array<string>, extend string"
_CHANGE = "change_id long, data map<string,string>, batch_id long, sink_table string"


def tables(spark: SparkSession, root: str) -> DataFrame:
    """The declared dimension tables: ``sink_table, pk, columns, extend``."""
    return read_written(spark, f"{root}/tables", _TABLE)


def create_tables(specs: DataFrame, root: str) -> None:
    """Declare the tables of ``specs`` that are missing; existing ones are never altered."""
    missing = specs.join(tables(specs.sparkSession, root).hint("merge"), "sink_table", "left_anti")
    if not missing.isEmpty():
        missing.select("sink_table", F.coalesce("pk", F.lit("id")).alias("pk"), "columns", "extend").coalesce(1).write.mode(
            "append").parquet(f"{root}/tables")


def append_batch(changes: DataFrame, root: str, batch_id: int = 0) -> None:
    """Apply one batch of changes (``sink_table, change_id, data``) to all dimensions at once."""
    spark = changes.sparkSession
    if not _finished(spark, root).where(F.col("batch_id") == batch_id).isEmpty():
        return
    changes.select("sink_table", "change_id", "data").write.mode("overwrite").partitionBy("sink_table").parquet(
        f"{root}/changes/batch_id={batch_id}")
    spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1).write.mode("append").parquet(f"{root}/finished")


def _finished(spark: SparkSession, root: str) -> DataFrame:
    return read_written(spark, f"{root}/finished", "batch_id long")


def all_changes(spark: SparkSession, root: str) -> DataFrame:
    """The changes of all finished batches."""
    return read_written(spark, f"{root}/changes", _CHANGE).join(_finished(spark, root).distinct(), "batch_id", "left_semi")


def current(spark: SparkSession, root: str, table: str, columns: list[str], pk: str = "id") -> DataFrame:
    """One dimension's rows with their current values in ``columns``."""
    rows = all_changes(spark, root).where(F.col("sink_table") == table)
    return merge_columns(rows, columns, pk).select(*[f"`{c}`" for c in columns])


def current_values(spark: SparkSession, root: str) -> DataFrame:
    """``sink_table, id, col, value`` for every declared column of every row of every dimension."""
    declared = tables(spark, root).where("sink_table is not null and columns is not null").collect()  # a row per dimension table
    if not declared:
        return spark.createDataFrame([], "sink_table string, id string, col string, value string")
    pk = F.create_map(*[F.lit(v) for table, key in {t.sink_table: t.pk for t in declared}.items() for v in (table, key)])
    wanted = F.create_map(*[v for table, columns in {t.sink_table: [t.pk, *t.columns] for t in declared}.items()
                            for v in (F.lit(table), F.array(*[F.lit(c) for c in dict.fromkeys(columns)]))])
    table = F.col("sink_table")
    values = all_changes(spark, root).select(
        "sink_table", F.col("data")[pk[table]].alias("id"), "change_id", "data", F.explode(wanted[table]).alias("col"))
    carried = F.when(F.map_contains_key("data", F.col("col")), F.col("change_id"))
    return values.where("id is not null").groupBy("sink_table", "id", "col").agg(
        F.max_by(F.col("data")[F.col("col")], carried).alias("value"))
