"""Quality rules that compare a text's histograms with its language's own.

Prose of one language uses kinds of characters and common words in steady
shares.  A text whose histogram of either lies far from that of its language,
by Jensen-Shannon distance, is a table, a list of codes, shouting or another
kind of non-prose.  Words that are not common have a bin too, so a text without
any common word lies far away.  Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.session import run_dir

_SPACE = r"[\x20\x09-\x0D]"
_BLANKS = " \t\n\x0b\x0c\r"
#: Kinds of characters, as what to count; letters without case and all else are the rest.
KINDS = {
    "upper": r"\p{Lu}", "digit": r"\p{N}", "stop": r"[.,]", "mark": r"[!?;:'\"()-]", "symbol": r"[#*$%&|<>]",
}
#: Farthest distances from the language's histograms that prose keeps to.
MOST_KIND_DISTANCE, MOST_WORD_DISTANCE = 0.25, 0.355
#: Fewest words for a comparison; shorter texts have noisy histograms.
LEAST_WORDS = 50
#: Common words of a language, and how many of them have a bin of their own.  The others share
#: one: single rare words come and go by chance, but prose always has some of them.
COMMON, OWN_BINS = 32, 12


def _words(text: Column) -> Column:
    """The words of a text, parted by ASCII white space."""
    trimmed = F.btrim(text, F.lit(_BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE + "+"))


def _repeated_words(windows: Column) -> Column:
    """How many words lie in three-word windows that the text has twice or more.

    ``windows`` holds a hash per window.  Each is packed with its place into one
    long, so that sorting brings equal windows together and keeps their places.
    """
    def covered(places: Column) -> Column:
        spans = F.transform(places, lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(places, i + 1) - x, F.lit(3))))
        return F.aggregate(spans, F.lit(0).cast("long"), lambda total, x: total + x)

    def counted(windows: Column, low: Column, high: Column) -> Column:
        packed = F.sort_array(F.transform(windows, lambda x, i: x.bitwiseAND(high).bitwiseOR(i.cast("long"))))

        def places(packed: Column) -> Column:
            same = lambda x, y: F.coalesce(x.bitwiseXOR(y).bitwiseAND(high) == 0, F.lit(False))
            twice = F.filter(packed, lambda x, i: same(x, F.get(packed, i + 1)) | same(x, F.get(packed, i - 1)))
            return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(low)))

        return _let(packed, lambda p: _let(places(p), covered))

    def of(windows: Column) -> Column:
        bits = F.ceil(F.log2(F.size(windows) + 1)).cast("int")
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        sorted_out = _let(low, lambda low: _let(F.bitwise_not(low), lambda high: counted(windows, low, high)))
        # Most texts repeat no window and need no sorting.
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(sorted_out)

    return _let(windows, of)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def measures(docs: DataFrame) -> DataFrame:
    """Plain measures, ``kinds`` (a histogram) and ``words`` of every row, null texts counted as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang"), text.alias("text"), _words(text).alias("words"))
    chars = F.char_length(F.translate("text", _BLANKS, "")).cast("long")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = [F.regexp_count("text", F.lit(pattern)).cast("double") for pattern in KINDS.values()]
    windows = F.when(F.size("words") >= 3, F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get("words", i + 1), F.get("words", i + 2)),
    )).otherwise(F.array().cast("array<bigint>"))
    return rows.select(
        "doc_id", "lang", "words", F.size("words").cast("long").alias("n_words"), chars.alias("word_chars"),
        F.array(*counts).alias("kinds"),
        _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        _repeated_words(windows).alias("n_repeat_words"),
    ).withColumn("n_symbols", F.get("kinds", F.lit(list(KINDS).index("symbol"))).cast("long"))


def common_words(docs: DataFrame, most: int = COMMON, tracked: int = 4096) -> DataFrame:
    """The ``most`` commonest words of each ``lang``, from a frequent-items sketch over all texts."""
    words = docs.select("lang", F.explode(_words(F.col("text"))).alias("word"))
    top = F.call_function("approx_top_k", F.col("word"), F.lit(most), F.lit(tracked))
    return words.groupBy("lang").agg(F.transform(top, lambda x: x["item"]).alias("common"))


def _distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) between two histograms of the same bins."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    def between(pair: Column) -> Column:
        p, q = pair["p"], pair["q"]
        return part(p, (p + q) / 2) / 2 + part(q, (p + q) / 2) / 2

    pairs = lambda sums: F.zip_with(
        counts, reference, lambda x, y: F.struct((x / sums["p"]).alias("p"), (y / sums["q"]).alias("q")))
    sums = F.struct(F.greatest(total(counts), F.lit(1e-9)).alias("p"), F.greatest(total(reference), F.lit(1e-9)).alias("q"))
    return F.sqrt(F.greatest(F.lit(0.0), _let(sums, lambda s: total(F.transform(pairs(s), between)))))


def judge(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every row: ``base_failed``, ``kept`` and both distances.

    ``base_failed`` marks fewer than 50 words, or more than half of them in
    repeated three-word windows.  ``kept`` is false for those and for texts too
    far from the histograms of all rows with the same ``lang`` (null is a
    language of its own) that pass the plain rules.  Repeated rows are each
    judged, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "common-words")
    common_words(docs).select(F.col("lang").alias("of"), "common").write.parquet(folder)
    top = spark.read.parquet(folder)  # a row per language
    anywhere = [row["word"] for row in top.select(F.explode("common").alias("word")).distinct().collect()]
    rows = measures(docs).join(F.broadcast(top), F.col("lang").eqNullSafe(F.col("of")), "left")
    common = F.coalesce("common", F.array().cast("array<string>"))
    # Most words are common in no language, which one look into a hash set tells.
    likely = F.filter("words", lambda w: w.isin(anywhere))
    found = F.filter(F.transform(likely, lambda w: F.array_position(common, w)), lambda k: k > 0)
    own = F.array(*[F.lit(k).cast("long") for k in range(1, OWN_BINS + 1)])

    def word_bins(found: Column) -> Column:
        """How often a text has each of the commonest words, of the other common words, and of all other words."""
        counts = F.transform(own, lambda k: (F.size(found) - F.size(F.array_remove(found, k))).cast("double"))
        shared = F.size(F.filter(found, lambda k: k > OWN_BINS)).cast("double")
        return F.concat(counts, F.array(shared, (F.col("n_words") - F.size(found)).cast("double")))

    per_word = _let(found, word_bins)
    letters = F.col("word_chars") - F.aggregate("kinds", F.lit(0.0), lambda a, b: a + b)
    folder = run_dir(spark, "histograms")
    rows.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.concat("kinds", F.array(F.greatest(letters, F.lit(0.0)))).alias("kinds"), per_word.alias("per_word"),
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
    ).write.parquet(folder)
    rows = spark.read.parquet(folder)

    total = {name: F.aggregate(name, F.lit(0.0), lambda a, b: a + b) for name in ("kinds", "per_word")}
    sizes = {"kinds": len(KINDS) + 1, "per_word": OWN_BINS + 2}

    def mean(name: str) -> Column:
        """The mean histogram, every text weighing the same."""
        shares = F.when(total[name] > 0, F.transform(name, lambda x: x / total[name]))
        return F.array(*[F.coalesce(F.avg(F.get(shares, F.lit(i))), F.lit(0.0)) for i in range(sizes[name])])

    references = rows.where(~F.col("base_failed")).groupBy(F.col("lang").alias("of")).agg(
        mean("kinds").alias("kinds_reference"), mean("per_word").alias("words_reference"))
    judged = rows.join(F.broadcast(references), F.col("lang").eqNullSafe(F.col("of")), "left")  # a row per language
    far_kinds = F.when(
        (F.col("n_words") >= LEAST_WORDS) & F.col("kinds_reference").isNotNull(),
        _distance(F.col("kinds"), F.col("kinds_reference")))
    far_words = F.when(
        (F.col("n_words") >= LEAST_WORDS) & F.col("words_reference").isNotNull(),
        _distance(F.col("per_word"), F.col("words_reference")))
    judged = judged.withColumn("kind_distance", far_kinds).withColumn("word_distance", far_words)
    close = (F.coalesce("kind_distance", F.lit(0.0)) <= MOST_KIND_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MOST_WORD_DISTANCE)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & close).alias("kept"), "kind_distance", "word_distance",
    )
