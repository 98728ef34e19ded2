"""Search keyword tokenizer.

Rules: the text is normalised to Unicode NFC and lower-cased; tokens are
maximal runs of letters and digits; a run is cut where it changes between Han
and non-Han characters; a Han part is segmented left to right, each time taking
the longest dictionary word that starts there, or one character when none does.
Repeats are kept.

Unicode normalisation and the walk along a run have no built-in Spark
expression, so they run as Arrow-batched pandas UDFs.  ``with_tokens`` finds the
dictionary words by a join, so the word list may have any size.  The SQL
function ships the list its caller holds to every task; it suits small lists.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Python workers; ship them by value so
# executors need only pyspark, pandas and regex, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Runs of Han letters, and runs of other letters and digits; Han-script
# symbols (radicals, strokes) are neither and separate tokens.
_RUN = regex.compile(r"[\p{Han}&&[\p{L}\p{N}]]+|[[\p{L}\p{N}]--\p{Han}]+", regex.V1)
_HAN_START = regex.compile(r"\p{Han}")


def _segment_han(run: str, words: frozenset[str], longest: int) -> list[str]:
    out = []
    i = 0
    n = len(run)
    while i < n:
        step = 1
        for size in range(min(longest, n - i), 1, -1):
            if run[i : i + size] in words:
                step = size
                break
        out.append(run[i : i + step])
        i += step
    return out


def tokenize(text: str | None, words: frozenset[str], longest: int) -> list[str]:
    """Tokens of one text (see the module docstring)."""
    if not text:
        return []
    norm = unicodedata.normalize("NFC", text).lower()
    tokens: list[str] = []
    for m in _RUN.finditer(norm):
        run = m.group(0)
        if _HAN_START.match(run):
            tokens.extend(_segment_han(run, words, longest))
        else:
            tokens.append(run)
    return tokens


def prepare_dictionary(words: list[str]) -> tuple[frozenset[str], int]:
    normed = frozenset(unicodedata.normalize("NFC", w).lower() for w in words if w)
    longest = max((len(w) for w in normed), default=1)
    return normed, longest


def _runs(text: Column, han: bool) -> Column:
    """The runs of ``text`` by place; with ``han`` those of several Han characters, else all others."""

    def split(text: str | None) -> dict[int, str]:
        runs = _RUN.findall(unicodedata.normalize("NFC", text or "").lower())
        return {k: run for k, run in enumerate(runs) if (len(run) > 1 and bool(_HAN_START.match(run))) == han}

    @F.pandas_udf(T.MapType(T.IntegerType(), T.StringType()))
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(split)

    return found(text)


@F.pandas_udf(T.StringType())
def _normal(words: pd.Series) -> pd.Series:
    return words.map(lambda w: unicodedata.normalize("NFC", w or "").lower())


def cut_run(run: str, starts: list[int] | None, sizes: list[int] | None) -> list[str]:
    """Cut a run from left to right, given the longest word at each start (from 1) that has one."""
    longest = {} if starts is None else dict(zip(starts, sizes))
    parts, at = [], 0
    while at < len(run):
        size = longest.get(at + 1, 1)
        parts.append(run[at:at + size])
        at += size
    return parts


@F.pandas_udf(T.ArrayType(T.StringType()))
def _cut(runs: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.Series:
    return pd.Series([cut_run(*row) for row in zip(runs, starts, sizes)], dtype=object)


def with_tokens(texts: DataFrame, words: DataFrame, text_col: str) -> DataFrame:
    """``texts`` with an array ``tokens`` of the tokens of ``text_col``; ``words`` holds the dictionary as ``word``.

    Each distinct text is segmented once.  The substrings of its Han runs, of
    the lengths that dictionary words have, are joined to the dictionary; the
    longest match per start decides the cuts.  A null text has no tokens.
    """
    known = words.select(_normal("word").alias("word")).where(F.length("word") > 1).distinct()
    sizes = [r[0] for r in known.select(F.length("word")).distinct().collect()]  # one number per word length
    distinct = texts.select(F.col(text_col).alias("text")).where("text is not null").distinct()
    han = distinct.select("text", F.explode(_runs(F.col("text"), True)).alias("nth", "run"))
    others = distinct.select("text", F.explode(_runs(F.col("text"), False)).alias("nth", "run"))

    runs = han.select("run").distinct()
    starts = runs.select("run", F.explode(F.sequence(F.lit(1), F.length("run") - 1)).alias("start"))
    spans = starts.select("*", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("size")).where(
        F.col("start") + F.col("size") <= F.length("run") + 1)
    matches = (
        spans.withColumn("word", F.col("run").substr(F.col("start"), F.col("size"))).join(known, "word")
        .groupBy("run", "start").agg(F.max("size").alias("size"))
        .groupBy("run").agg(F.collect_list(F.struct("start", "size")).alias("m"))  # at most one per character
    )
    cut = runs.join(matches, "run", "left").select(
        "run", _cut("run", F.col("m.start"), F.col("m.size")).alias("parts"))
    parts = han.join(cut, "run").select("text", "nth", "parts").unionAll(
        others.select("text", "nth", F.array("run").alias("parts")))
    tokens = parts.groupBy("text").agg(F.array_sort(F.collect_list(F.struct("nth", "parts"))).alias("all")).select(
        F.col("text").alias(text_col), F.flatten("all.parts").alias("tokens"))
    return texts.join(tokens, text_col, "left").withColumn(
        "tokens", F.coalesce("tokens", F.array().cast("array<string>")))


def register_sql_function(spark, words: list[str], name: str = "keyword_tokens") -> None:
    """Register the tokenizer for SQL: ``LATERAL VIEW explode(keyword_tokens(text))``."""
    dictionary, longest = prepare_dictionary(words)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def _tokens(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: tokenize(t, dictionary, longest))

    spark.udf.register(name, _tokens)
