"""Physical plan checks: pruning, pushdown and no unbounded per-key work."""

from __future__ import annotations

from martlane.operators.traffic import bounces
from martlane.plans import changes, orders, traffic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_change_scan_pushes_table_filter(spark, sf001):
    plan = _plan(changes.table_current_state(spark, sf001))
    assert "PushedFilters" in plan and "table_name" in plan


def test_visitor_stats_has_no_cartesian_or_python(spark, sf001):
    plan = _plan(traffic.visitor_stats_frame(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_bounce_window_is_split_by_time_bucket(spark, sf001):
    plan = _plan(bounces(traffic.page_log(spark, sf001)))
    assert "Window" in plan
    assert "bucket" in plan


def test_log_reads_are_pruned(spark, sf001):
    # Parsing reads only the id, arrival time and line of the raw log.
    from martlane.operators.logs import messages
    from martlane.sources.tables import read_log

    raw_plan = _plan(messages(read_log(spark, sf001)))
    assert "ReadSchema: struct<log_id:bigint,arrived_at:timestamp,line:string>" in raw_plan
    # Pages read the staged messages without their arrays or raw lines.
    page_plan = _plan(traffic.page_log(spark, sf001))
    read_schemas = [line for line in page_plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("displays" not in r and "dirty_line" not in r for r in read_schemas)


def test_order_wide_has_no_cartesian(spark, sf001):
    plan = _plan(orders.order_wide_frame(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_registry_lists_callable_jobs():
    import inspect

    from martlane.jobs import registry

    jobs = registry()
    assert len(jobs) >= 60
    for name, job in jobs.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "source_dir"], name


def test_command_line_runner(spark, sf0001, capsys):
    import json

    from martlane.__main__ import main

    main(["active_rules", sf0001])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["job"] == "active_rules" and report["rows"] > 0
