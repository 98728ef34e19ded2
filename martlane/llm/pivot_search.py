"""Exact top-k inner-product search with a table of distances to pivots.

The inner product of a query ``q`` and a vector ``x`` is ``(|q|^2 + |x|^2 -
d(q, x)^2) / 2``.  By the triangle inequality ``d(q, x)`` is at least ``|d(q, p)
- d(x, p)|`` for every pivot ``p``, so distances to many pivots, computed once,
bound every product from above.  Vectors are evaluated from the highest bound
down, until no bound reaches the k-th best product found.

The same bound holds for whole groups.  Vectors are grouped by their nearest
pivot, and each group's range of distances to every pivot is known.  A query
searches its own group first and is then sent only to the groups whose bound
reaches its k-th best product, so vectors that cannot be a result are not moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.session import run_dir

_FOUND = "query_id long, vec_id long, score long"


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector, finite), F.lit(False))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Integer vectors as rows; missing trailing components count as zero."""
    x = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(x, vectors):
        row[:len(vector)] = vector
    return x


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` rows that lie far from each other, each the farthest from those before it."""
    if not len(sample):
        return sample.astype(float)
    sample = sample.astype(float)
    chosen, nearest = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(n, len(sample)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int, step: int = 512
) -> Iterator[tuple[int, int, int]]:
    """The ``k`` best rows of ``x`` for each query, itself left out, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    x, ids = x[order], ids[order]
    distances = lambda rows: np.stack([np.linalg.norm(rows - p, axis=1) for p in pivots], 1).astype(np.float32)
    table, asked = distances(x), distances(queries)
    squares, own = (x.astype(float) ** 2).sum(1), (queries.astype(float) ** 2).sum(1)
    # Products are exact in floating point as long as they are below 2**53.
    exact = x.astype(float) if max(squares.max(), own.max()) < 2**52 else x
    for q, query_id, to_pivots, square in zip(queries.astype(exact.dtype), query_ids, asked, own):
        gap = np.abs(table - to_pivots).max(1).astype(float)
        gap = np.maximum(0, gap - 1e-5 * (gap + to_pivots.max()) - 1e-3)  # rounding must not lower a bound
        bound = (square + squares - gap**2) / 2 * (1 + 1e-12) + 1
        ranked = np.argsort(-bound)
        best = np.empty((0, 2), np.int64)
        for start in range(0, len(ranked), step):
            if len(best) == k and bound[ranked[start]] < best[-1, 0]:
                break
            rows = ranked[start:start + step]
            rows = rows[ids[rows] != query_id]
            best = np.concatenate([best, np.column_stack([(exact[rows] @ q).astype(np.int64), ids[rows]])])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))][:k]
        yield from ((int(query_id), int(vec_id), int(score)) for score, vec_id in best)


def place_vectors(rows: DataFrame, pivots: np.ndarray, width: int) -> DataFrame:
    """``rows`` with ``home``, the nearest pivot, ``away``, the distances to all pivots, and ``square``, the squared norm."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["x"], width).astype(float)
            away = np.stack([np.linalg.norm(x - p, axis=1) for p in pivots], 1)
            yield batch.assign(home=away.argmin(1).astype(np.int32), away=list(away), square=(x**2).sum(1))

    return rows.mapInPandas(place, "vec_id long, x array<long>, asks boolean, home int, away array<double>, square double")


def group_ranges(rows: DataFrame, n_pivots: int) -> dict[str, np.ndarray]:
    """For each group, by its pivot: rows, queries, largest squared norm, least and greatest distance to every pivot."""
    ends = [end(F.get("away", F.lit(p))) for end in (F.min, F.max) for p in range(n_pivots)]
    known = {r[0]: r[1:] for r in rows.groupBy("home").agg(  # a row per pivot
        F.count("*"), F.count_if("asks"), F.max("square"), *ends).collect()}
    table = np.array([known.get(p, [0, 0, 0] + [np.inf] * n_pivots + [-np.inf] * n_pivots) for p in range(n_pivots)], float)
    table = table.reshape(n_pivots, 3 + 2 * n_pivots)
    return {"n": table[:, 0], "asking": table[:, 1], "square": table[:, 2],
            "low": table[:, 3:3 + n_pivots], "high": table[:, 3 + n_pivots:]}


def reachable_groups(away: np.ndarray, square: float, least: float, groups: dict[str, np.ndarray]) -> np.ndarray:
    """The groups that may hold a product of ``least`` or more with a query at distances ``away`` from the pivots."""
    gap = np.maximum(groups["low"] - away, away - groups["high"]).max(1, initial=0)
    gap = np.maximum(0, gap - 1e-9 * (gap + away.max()) - 1e-6)  # rounding must not lower a bound
    bound = (square + groups["square"] - gap**2) / 2
    return np.flatnonzero((groups["n"] > 0) & (bound + 1e-9 * (square + groups["square"]) + 1 >= least))


def groups_to_search(queries: DataFrame, groups: dict[str, np.ndarray]) -> DataFrame:
    """A row for each query and group ``to`` other than its own that may reach its product ``least`` (null: any may)."""

    @F.pandas_udf("array<int>")
    def reachable(away: pd.Series, square: pd.Series, least: pd.Series, home: pd.Series) -> pd.Series:
        least = least.astype(float).fillna(-np.inf)
        found = [reachable_groups(*row, groups) for row in zip(away, square, least)]
        return pd.Series([g[g != own].astype(np.int32) for g, own in zip(found, home)])

    return queries.withColumn("to", F.explode(reachable("away", "square", "least", "home")))


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, n_pivots: int = 24, sampled: int = 2048,
    query_block: int = 1024, block: int = 16_384, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` other rows with the highest products for each query.

    Components are scaled and rounded down to integers first.  Vectors that are
    null or hold a null or non-finite component take no part; shorter ones are
    padded with zeros.  Rows with a query's id are never its results.  Pivots
    come from a sample of ``sampled`` vectors.  Groups of any size are searched in
    blocks of vectors and of queries.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    folder = run_dir(spark, "vectors")
    vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), whole.alias("x"), is_query.alias("asks")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sampled).select("x").toPandas()
    pivots = choose_pivots(_matrix(sample["x"], width), n_pivots)
    place_vectors(rows, pivots, width).write.parquet(f"{folder}-placed")
    rows = spark.read.parquet(f"{folder}-placed")
    groups = group_ranges(rows, len(pivots))

    def search(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        best = []
        if len(queries) and len(found):
            best = search_block(_matrix(queries["x"], width), queries["vec_id"].to_numpy(),
                                _matrix(found["x"], width), found["vec_id"].to_numpy(), pivots, k)
        return pd.DataFrame(best, columns=["query_id", "vec_id", "score"], dtype="int64")

    def parts(name: str, group: str, size: int) -> Column:
        """How many blocks of ``size`` the rows of a group are dealt out to."""
        return F.element_at(F.array(F.lit(1), *[F.lit(int(n) // size + 1) for n in groups[name]]), F.col(group) + 2)

    # A block of queries has one home, so that its queries need much the same groups.
    queries = rows.where("asks").withColumn("q", F.pmod(F.xxhash64("vec_id"), parts("asking", "home", query_block)))
    asked = rows.select("vec_id", "x", F.col("home").alias("to")).withColumn("b", F.pmod(F.xxhash64("vec_id"), parts("n", "to", block)))

    def search_groups(queries: DataFrame) -> DataFrame:
        """The best rows of every block of the group ``to`` for each query; a vector moves once per block of queries that needs it."""
        keys = ["home", "q", "to", "b"]
        blocks = F.explode(F.sequence(F.lit(0).cast("long"), (parts("n", "to", block) - 1).cast("long"))).alias("b")
        asking = queries.select("vec_id", "x", "home", "q", "to", blocks)
        needed = asked.join(queries.select("home", "q", "to").distinct(), "to")
        apart = needed.select(*[F.col(c).alias(c) for c in ["vec_id", "x", *keys]])  # both sides come from the same table
        return asking.groupBy(*keys).cogroup(apart.groupBy(*keys)).applyInPandas(search, _FOUND)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ranked(search_groups(queries.withColumn("to", F.col("home")))).write.parquet(f"{folder}-home")
    home = spark.read.parquet(f"{folder}-home")
    least = home.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    others = groups_to_search(queries.join(least, "vec_id", "left"), groups)
    return ranked(home.drop("rank").unionByName(search_groups(others))).select("query_id", "rank", "vec_id", "score")
