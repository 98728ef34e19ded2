"""Traffic jobs: page log, entries, unique visits, bounces, visitor and keyword statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.functions.timefmt import TEN_SECONDS_MS, local_date
from martlane.functions.tokens import with_tokens
from martlane.operators import stats as S
from martlane.operators import traffic as TR
from martlane.plans.logs import events_first_day
from martlane.session import run_dir
from martlane.sources import topics
from martlane.sources.tables import SEARCH_WORDS, read_table


def page_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed page views with corrected new-visitor flags: input of all traffic statistics."""
    return TR.page_log(events_first_day(spark, source_dir))


def session_entries(spark: SparkSession, source_dir: str, rule: str = "v1") -> DataFrame:
    """Pages that start a session (rule v1: no or empty previous page; v2: none)."""
    return TR.session_entries(page_log(spark, source_dir), rule)


def _unique_visits_job(spark, source_dir, rule, name, output_dir) -> DataFrame:
    out = output_dir or run_dir(spark, name)
    rows = TR.unique_visits(page_log(spark, source_dir), rule)
    topics.write_topic(rows, f"{out}/unique_visit")
    return topics.read_topic(spark, f"{out}/unique_visit", rows.schema)


def unique_visits(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each device's first session entry per local day, written to the unique-visit topic."""
    return _unique_visits_job(spark, source_dir, "v1", "unique_visits", output_dir)


def unique_visits_v2(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """As ``unique_visits`` with entries by rule v2 (no previous page at all)."""
    return _unique_visits_job(spark, source_dir, "v2", "unique_visits_v2", output_dir)


def bounce_detail(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    timeout_ms: int = TR.BOUNCE_TIMEOUT_MS,
) -> DataFrame:
    """Bounces written to the bounce topic."""
    out = output_dir or run_dir(spark, "bounce_detail")
    rows = TR.bounces(page_log(spark, source_dir), timeout_ms)
    topics.write_topic(rows, f"{out}/bounce")
    return topics.read_topic(spark, f"{out}/bounce", rows.schema)


def visitor_stats_frame(
    spark: SparkSession,
    source_dir: str,
    window_ms: int = TEN_SECONDS_MS,
    offset_ms: int = 0,
    timeout_ms: int = TR.BOUNCE_TIMEOUT_MS,
) -> DataFrame:
    pages = page_log(spark, source_dir)
    return S.visitor_stats(
        pages, TR.unique_visits(pages), TR.bounces(pages, timeout_ms), window_ms, offset_ms
    )


def visitor_stats(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    window_ms: int = TEN_SECONDS_MS,
) -> DataFrame:
    """Ten-second visitor statistics appended to the visitor statistics store."""
    out = output_dir or run_dir(spark, "visitor_stats")
    rows = visitor_stats_frame(spark, source_dir, window_ms)
    topics.append_store(rows, f"{out}/visitor_stats")
    return topics.read_table(spark, f"{out}/visitor_stats", rows.schema)


def visitor_stats_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitor statistics over local calendar days (bounce timeout stays 10 s)."""
    return visitor_stats_frame(spark, source_dir, **S.daily())


def search_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search texts typed on product-list pages."""
    return TR.search_terms(page_log(spark, source_dir))


def dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The segmentation word list."""
    return read_table(spark, source_dir, SEARCH_WORDS).select("word")


def keyword_occurrences(spark: SparkSession, source_dir: str) -> DataFrame:
    """``log_id, pos, keyword, ts``: one row per token of each search text."""
    terms = search_terms(spark, source_dir)
    toks = with_tokens(terms.select("log_id", "ts", "fullword"), dictionary(spark, source_dir), "fullword")
    return toks.select("log_id", "ts", F.posexplode("tokens").alias("pos", "keyword")).select(
        "log_id", (F.col("pos") + 1).cast("int").alias("pos"), "keyword", "ts"
    )


def keyword_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keywords of each search text, one row per occurrence."""
    return keyword_occurrences(spark, source_dir).select("log_id", "pos", "keyword")


def keyword_stats(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of_ms: int = S.DEFAULT_AS_OF_MS,
) -> DataFrame:
    """Ten-second keyword counts appended to the keyword statistics store."""
    out = output_dir or run_dir(spark, "keyword_stats")
    rows = S.keyword_stats(keyword_occurrences(spark, source_dir), as_of_ms=as_of_ms)
    topics.append_store(rows, f"{out}/keyword_stats")
    return topics.read_table(spark, f"{out}/keyword_stats", rows.schema)


def keyword_stats_daily(spark: SparkSession, source_dir: str, as_of_ms: int = S.DEFAULT_AS_OF_MS) -> DataFrame:
    """Keyword counts per local calendar day."""
    return S.keyword_stats(keyword_occurrences(spark, source_dir), as_of_ms=as_of_ms, **S.daily())


def approx_daily_visitors(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per local day and channel (HyperLogLog++).

    ``rsd`` is the relative standard deviation of each estimate; 0.01 keeps
    estimates well inside 5% while the sketch stays a few kilobytes per group.
    """
    pages = page_log(spark, source_dir)
    return pages.groupBy(local_date("ts").alias("visit_date"), "ch").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("devices")
    )


# Jobs of this module, by name.
JOBS = [
    "page_log",
    "session_entries",
    "unique_visits",
    "unique_visits_v2",
    "bounce_detail",
    "visitor_stats",
    "visitor_stats_daily",
    "search_terms",
    "keyword_tokens",
    "keyword_stats",
    "keyword_stats_daily",
    "approx_daily_visitors",
]
