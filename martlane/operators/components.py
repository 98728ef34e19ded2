"""Connected components of a large graph by alternating star contractions.

Each pass points every node's larger neighbours (then its smaller ones) at the
smallest neighbour it knows.  A few passes leave one star per component, with
the smallest node as its centre.  Every pass is a grouped minimum and a join,
and is written to the shared folder, so no plan grows and no executor's loss
costs more than one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.session import run_dir


def _point_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _point_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them (here always ``a > b``)."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionAll(smallest.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a``, ``b``).

    ``component`` is the smallest node reachable.  Self-links, repeated links
    and both directions of a link are allowed; nodes without a link to another
    node are not returned, and an empty graph gives no rows.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")

    def written(frame: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        frame.distinct().write.parquet(f"{folder}/{step}")
        back = spark.read.parquet(f"{folder}/{step}")
        state = back.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        return back, tuple(state)

    now, state = written(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0
    )
    step = 1
    while state[0]:
        now, new_state = written(_point_smaller(_point_larger(now).distinct()), step)
        if new_state == state:
            break
        state, step = new_state, step + 1
    centres = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(centres)
