"""Registry of the warehouse jobs by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martlane.plans import backfill, changes, corrections, live, logs, orders, reports, streams, traffic

Job = Callable[..., DataFrame]


def registry() -> dict[str, Job]:
    """Every job, each a function of ``(spark, source_dir, **options)``."""
    out: dict[str, Job] = {}
    for module in (logs, traffic, changes, orders, reports, corrections, streams, live, backfill):
        for name in getattr(module, "JOBS", ()):
            out[name] = getattr(module, name)
    return out
