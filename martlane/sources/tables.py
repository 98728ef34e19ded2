"""Reading the raw input tables.

Each input is one Parquet table per name under a source folder: the behaviour
log ``app_log``, the change feed ``db_changes``, the initial
``catalog_snapshot``, the rule history ``sink_rules`` and the segmentation word
list ``search_words``.  Reads stay lazy so Catalyst can prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

APP_LOG = "app_log"
DB_CHANGES = "db_changes"
CATALOG_SNAPSHOT = "catalog_snapshot"
SINK_RULES = "sink_rules"
SEARCH_WORDS = "search_words"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def read_written(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, empty if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy scan at least one partition per core.

    A large input already arrives in many file splits and is left alone; a
    small one (a few files or row groups) is spread round-robin so parsing
    uses every core instead of a handful.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw behaviour log, spread for parsing."""
    return spread(read_table(spark, source_dir, APP_LOG))
