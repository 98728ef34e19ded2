"""Replaying a stored table as an ordered stream.

Backfills and tests feed the streaming jobs from stored history: the table is
published as a sequence of slices in a chosen order (the order in which the
topic delivered it), and a file stream source reads them oldest first.

Slices are cut at approximate quantiles of the order key, so each slice is a
contiguous key range of roughly equal size.  Few parts of a table that is stored
in order hold a slice, so it is written as many small files, which a reader can
deal out to all cores.  One micro-batch takes a whole slice when it is published
between two runs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_PREFIX = "slice-"
ROWS_PER_FILE = 10_000


def _order_key(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType.typeName()
    if dtype in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(F.col(column))
    return F.col(column).cast("double")


def plan_slices(df: DataFrame, order_column: str, slices: int, relative_error: float = 1e-4) -> list:
    """Cut points of ``slices`` contiguous ranges of the order key (computed once)."""
    if slices < 1:
        raise ValueError("slices must be at least 1")
    key = _order_key(df, order_column)
    probs = [i / slices for i in range(1, slices)]
    cuts = df.select(key.alias("_k")).approxQuantile("_k", probs, relative_error) if probs else []
    return [None, *cuts, None]


def kept_slices(df: DataFrame, order_column: str, slices: int, path: str) -> list:
    """Cut points as ``plan_slices`` gives them, planned once and kept at ``path`` for later runs."""
    spark = df.sparkSession
    try:
        rows = spark.read.parquet(path).orderBy("place").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        edges = plan_slices(df, order_column, slices)
        spark.createDataFrame(list(enumerate(edges)), "place int, edge double").write.parquet(path)
        return edges
    return [row["edge"] for row in rows]


def publish_slice(df: DataFrame, order_column: str, edges: list, index: int, folder: str) -> None:
    """Write slice ``index``: the rows with key in ``[edges[i], edges[i+1])``."""
    key = _order_key(df, order_column)
    lo, hi = edges[index], edges[index + 1]
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (key >= F.lit(lo))
    if hi is not None:
        cond = cond & (key < F.lit(hi))
    df.filter(cond).write.mode("errorifexists").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(f"{folder}/{SLICE_PREFIX}{index:05d}")


def publish_in_order(df: DataFrame, order_column: str, folder: str, slices: int = 4) -> None:
    """Write all slices of ``df`` in order, oldest first."""
    edges = plan_slices(df, order_column, slices)
    for i in range(slices):
        publish_slice(df, order_column, edges, i, folder)


def read_replay(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream the published slices oldest first, all that are new in one micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("latestFirst", "false")
        .parquet(f"{folder}/{SLICE_PREFIX}*")
    )
