"""A small made-up shop, written as the tables that the jobs read."""

from __future__ import annotations

import datetime as dt

from martlane.plans.changes import DIMENSIONS
from martlane.streaming.pipelines import APP_LOG_SCHEMA, CHANGE_SCHEMA

#: 2026-03-02 00:00 on the shop's clock.
START_MS = 1772380800000
START = dt.datetime(2026, 3, 1, 16, tzinfo=dt.timezone.utc)
RULES = ("rule_seq long, op string, changed_at timestamp, source_table string, operate_type string, sink_type string, "
         "sink_table string, sink_columns string, sink_pk string, sink_extend string")


def rule_rows(facts: dict[str, str] | None = None) -> list[tuple]:
    """Rules for every dimension, and for fact tables (created rows) with their columns."""
    rows = [(table.removeprefix("dim_"), op, "hbase", table, ",".join(columns))
            for table, columns in DIMENSIONS.items() for op in ("read", "create", "update")]
    rows += [(table, "create", "kafka", f"dwd_{table}", columns) for table, columns in (facts or {}).items()]
    return [(k, "create", START, *row, None, None) for k, row in enumerate(rows)]


def clock(second: float) -> str:
    """The text of a time on the shop's clock, so many seconds after the start."""
    return (dt.datetime(2026, 3, 2) + dt.timedelta(seconds=second)).strftime("%Y-%m-%d %H:%M:%S")


def write_shop(spark, folder: str, snapshot: list[tuple], feed: list[tuple], facts: dict[str, str] | None = None,
               lines: list[str] = ()) -> str:
    """Write the tables below ``folder``; a change is ``(change_id, second, table, op, image)``."""
    tables = {"sink_rules": (rule_rows(facts), RULES), "search_words": ([(1, "蓝牙")], "word_id long, word string"),
              "app_log": ([(k, START, line) for k, line in enumerate(lines, 1)], APP_LOG_SCHEMA)}
    for name, rows in (("catalog_snapshot", snapshot), ("db_changes", feed)):
        tables[name] = [(i, START + dt.timedelta(seconds=at), "shopdb", table, op, {}, image)
                        for i, at, table, op, image in rows], CHANGE_SCHEMA
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
