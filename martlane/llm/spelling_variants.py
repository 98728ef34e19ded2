"""Spelling variants: words one edit apart, and the common word that each most likely stands for.

Two words one edit apart share all but a few of their bigrams.  Each word gets
two pivots: rare bigrams that don't overlap, so that one edit leaves at least
one of them whole.  The word whose rarest bigrams end earlier in the order of
rarity then has a pivot among the other word's rarest bigrams, moved by at most
one place.  Pivots are joined with those rarest bigrams on the bigram, its
place and the length of the word, and the few pairs found are verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.llm.samples import slices
from martlane.session import run_dir

#: Letters of Western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"


def words(text: Column) -> Column:
    """The runs of letters in a text, with A-Z lower-cased; a null text has none."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(F.coalesce(lower, F.lit("")), F.lit(LETTERS), F.lit(0))


def count_words(occurrences: DataFrame, min_length: int = 6, min_count: int = 5, word_col: str = "word") -> DataFrame:
    """``(word, n)`` of the words with at least so many characters and occurrences (one per row)."""
    long_enough = occurrences.select(F.col(word_col).alias("word")).where(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def choose_pivots(places: list[int], costs: list[int], n: int = 2, width: int = 2) -> list[int]:
    """Indices of ``n`` grams of ``width`` letters that don't overlap, with the lowest total cost.

    ``places`` ascend.  The cheapest choice of ``k`` grams up to a place either
    leaves its gram out or adds it to the cheapest ``k - 1`` that end before it.
    """
    best: list[list[tuple[float, tuple[int, ...]]]] = [[(0, ())] * (len(places) + 1)]
    for _ in range(n):
        row: list[tuple[float, tuple[int, ...]]] = [(math.inf, ())]
        for i, place in enumerate(places):
            before = next((j + 1 for j in range(i - 1, -1, -1) if places[j] + width <= place), 0)
            cost, taken = best[-1][before]
            row.append(min(row[-1], (cost + costs[i], (*taken, i))))
        best.append(row)
    return list(best[-1][-1][1])


def _rare_grams(counted: DataFrame) -> DataFrame:
    """Each word's three rarest bigrams and all that are as rare as the third, in order of place."""
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1),
                        lambda i: F.struct(i.alias("place"), F.substring(F.col("word"), i, F.lit(2)).alias("gram")))
    rows = counted.select("word", "n", F.inline(grams))
    folder = run_dir(counted.sparkSession, "gram-counts")
    rows.groupBy("gram").agg(F.count("*").alias("cost")).write.parquet(folder)
    # The counts are read back with a known size, so that words stay where they are if there are few grams.
    known = rows.join(counted.sparkSession.read.parquet(folder), "gram")
    ranked = known.groupBy("word", "n").agg(F.sort_array(F.collect_list(F.struct("cost", "gram", "place"))).alias("g"))
    third = F.struct(F.col("g")[2]["cost"], F.col("g")[2]["gram"])
    rare = F.filter("g", lambda g: F.struct(g["cost"], g["gram"]) <= third)
    return ranked.select("word", "n", F.array_sort(F.transform(rare, lambda g: F.struct(g["place"].alias("place"), g["gram"].alias("gram"), g["cost"].alias("cost")))).alias("rare"))


def _with_pivots(rare: DataFrame) -> DataFrame:
    """Adds ``pivots``: the indices of two disjoint bigrams among the rare ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            chosen = [choose_pivots([g["place"] for g in grams], [g["cost"] for g in grams])
                      for grams in batch.column("rare").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "pivots"])

    return rare.mapInArrow(run, f"word string, n long, rare {rare.schema['rare'].dataType.simpleString()}, pivots array<int>")


def near_words(counted: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)``: every two words of ``counted`` that differ by one edit, in both orders.

    An edit inserts, deletes or replaces a character.  Words need at least four
    characters and must be distinct.
    """
    folder = run_dir(counted.sparkSession, "rare-grams")
    _with_pivots(_rare_grams(counted.where("length(word) > 3"))).write.parquet(folder)
    rows = counted.sparkSession.read.parquet(folder)
    # How the lengths of the words and the places of a shared bigram may differ.
    moves = F.array(*[F.struct(F.lit(grown).alias("grown"), F.lit(moved).alias("moved"))
                      for grown, moved in ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))])
    pivots = rows.select("word", "n", F.explode(F.transform("pivots", lambda i: F.get("rare", i))).alias("g"))
    pivots = pivots.select("word", "n", "g", F.explode(moves).alias("m")).select(
        "word", "n", F.col("g.gram").alias("gram"), (F.col("g.place") + F.col("m.moved")).alias("place"),
        (F.length("word") + F.col("m.grown")).alias("length"))
    others = rows.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.inline("rare")).select(
        "other", "other_n", "gram", "place", F.length("other").alias("length"))
    found = pivots.join(others, ["gram", "place", "length"]).where(F.levenshtein("word", "other", 1) == 1)
    sides = ["word", "n", "other", "other_n"]
    turned = F.explode(F.array(F.struct(*sides), F.struct(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return found.select(turned.alias("pair")).select("pair.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of forms that starts at each word ends.

    Each pass doubles the steps taken, so a chain of n forms takes log n passes.
    """
    spark, folder, step = forms.sparkSession, run_dir(forms.sparkSession, "forms"), 0
    forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{folder}/0")
    now = spark.read.parquet(f"{folder}/0")
    while not now.where("moved").isEmpty():
        step += 1
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"),
        ).write.parquet(f"{folder}/{step}")
        now = spark.read.parquet(f"{folder}/{step}")
    return now.select("word", "root")


def group_variants(counted: DataFrame, ratio: int = 5) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for every word of ``counted`` (``word``, ``n``).

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of
    them (of equals, the first in code-point order) if it occurs at least
    ``ratio`` times as often as the word, else null.  ``root`` is where the chain
    of forms ends, the word itself without one.  An empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could run in circles")
    folder = run_dir(counted.sparkSession, "variants")
    counted.select("word", "n").write.parquet(f"{folder}/words")
    counted = counted.sparkSession.read.parquet(f"{folder}/words")
    best = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("b"))
    known = counted.join(best, "word", "left")
    strong = -F.col("b.less") >= ratio * F.col("n")
    known.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(strong, F.col("b.form")).alias("form"),
                 F.when(strong, -F.col("b.less")).alias("form_n")).write.parquet(f"{folder}/forms")
    known = counted.sparkSession.read.parquet(f"{folder}/forms")
    return known.join(_roots(known.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
