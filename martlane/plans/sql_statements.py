"""DuckDB statements that state the result of jobs expressible as plain SQL.

They read the raw input tables as views named after them (``app_log``,
``db_changes``, ``catalog_snapshot``, ``sink_rules``, ``search_words``) and
serve as an independent check of the Spark jobs: they use ordinary window
functions over each device where the jobs use skew-safe aggregates and joins.
"""

from __future__ import annotations

from importlib import resources

from martlane.functions.timefmt import DAY_MS, LOCAL_OFFSET_MS, TEN_SECONDS_MS


def _read(name: str) -> str:
    return resources.files("martlane.plans").joinpath("sql", f"{name}.sql").read_text()


def _traffic(body: str) -> str:
    return _read("clean_events") + body


def _visitor_stats(window_ms: int, offset_ms: int) -> str:
    body = _read("visitor_measures")
    body = body.replace("WINDOW_MS", str(window_ms)).replace("OFFSET_MS", str(offset_ms))
    return _read("clean_events") + body


def statements() -> dict[str, str]:
    traffic = ["page_log", "new_flag_first_day", "session_entries", "unique_visits",
               "bounce_detail", "search_terms"]
    out = {name: _traffic(_read(name)) for name in traffic}
    out["visitor_stats"] = _visitor_stats(TEN_SECONDS_MS, 0)
    out["visitor_stats_daily"] = _visitor_stats(DAY_MS, LOCAL_OFFSET_MS)
    for name in ["display_exposures", "page_actions", "log_split_v2"]:
        out[name] = _read("clean_events") + _read("array_elements") + _read(name)
    for name in ["error_log", "start_log"]:
        out[name] = _traffic(_read(name))
    for name in ["order_prepare", "order_detail_join", "payment_prepare"]:
        out[name] = _read("fact_changes") + _read(name)
    for name in ["active_rules", "table_current_state", "log_quarantine", "changelog_retract"]:
        out[name] = _read(name)
    return out
