"""Topics, quarantine tables and statistics stores as folders of files.

A topic is a folder of JSON-lines files, one JSON object per record, with null
fields omitted, which is how the warehouse's consumers read it.  Jobs that fan
out to several topics write once, partitioned by ``topic``, so each topic is
its own sub-folder.  Statistics stores and archives are Parquet.

Writers return nothing; ``read_back`` reopens what was written with the
producing DataFrame's schema, so a job can hand its written output on without
recomputing it (and with its lineage cut).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martlane.session import settings

# Timestamps in topics keep microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: Topics that a task writes at once; for one with more, Spark sorts its rows by topic in memory.
OPEN_TOPICS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def write_topic(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("errorifexists").option("timestampFormat", TIMESTAMP_FORMAT)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    with settings(df.sparkSession, OPEN_TOPICS):
        writer.json(path)


def read_topic(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
        .select(*schema.fieldNames())
    )


def register_topic_view(
    spark: SparkSession, path: str, schema: StructType, name: str, event_time: str | None = None
) -> DataFrame:
    """Expose a JSON topic as a typed SQL view, optionally with an event-time column.

    ``event_time`` is a SQL expression over the topic's columns (for example
    ``timestamp_millis(ts)``); it becomes the column ``rowtime``.
    """
    df = read_topic(spark, path, schema)
    if event_time:
        df = df.selectExpr("*", f"{event_time} AS rowtime")
    df.createOrReplaceTempView(name)
    return df


def write_table(df: DataFrame, path: str, partition_by: str | None = None, mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def append_store(df: DataFrame, path: str) -> None:
    """Append rows to a statistics store (a Parquet folder)."""
    df.write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
