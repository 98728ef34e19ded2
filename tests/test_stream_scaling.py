"""Work that is dealt out to all cores or bounded in memory, and streams that keep what they need between batches."""

from __future__ import annotations

import glob

from martlane.operators import logs as L
from martlane.sources import replay, topics
from martlane.streaming import pipelines as SP

PAGE = "log_id long, mid string, ts long, vc string, ch string, ar string, is_new string, last_page_id string"


def test_filters_on_messages_do_not_parse_them_again(spark):
    lines = spark.createDataFrame([(1, None, "{}")], "log_id long, arrived_at timestamp, line string")
    plan = L.parse_messages(lines).where("is_clean")._jdf.queryExecution().optimizedPlan().toString()
    assert "parseJson" in plan
    assert not [step for step in plan.splitlines() if "Filter" in step and "parseJson" in step]


def test_event_fields_are_taken_from_a_message_at_once(spark):
    # Messages made up for the test, with values of unexpected types.
    sent = [
        '{"common":{"mid":"a","vc":{"x":1},"ar":3},"ts":1,"page":"home","start":"","displays":{}}',
        '{"common":{"mid":"a"},"ts":1,"page":{"page_id":5,"during_time":"7"},"start":{"entry":"icon","loading_time":9},'
        '"error":{"error_code":1.5,"msg":[1]},"displays":[null,{"item":4,"pos_id":3},{"pos_id":"1"}],"actions":[{"ts":5}]}',
        '{"common":{"mid":"a"},"ts":1,"page":null,"start":null,"error":null,"actions":[]}',
    ]
    lines = spark.createDataFrame([(i, None, line) for i, line in enumerate(sent)], "log_id long, arrived_at timestamp, line string")
    events = L.extract_events(L.parse_messages(lines).where("is_clean"))
    odd, full, bare = events.orderBy("log_id").collect()
    assert (odd.vc, odd.ar, odd.page_is_object, odd.has_start, odd.start_nonempty, odd.displays) == ('{"x":1}', "3", False, True, False, None)
    assert (full.page_id, full.during_time, full.entry, full.loading_time, full.start_nonempty) == ("5", None, "icon", 9, True)
    assert (full.has_error, full.error_code, full.msg) == (True, None, "[1]")
    assert [tuple(d) for d in full.displays] == [(None,) * 4, (None, "4", None, 3), (None,) * 4]
    assert [tuple(a) for a in full.actions] == [(None, None, None, 5)]
    assert (bare.page_is_object, bare.has_start, bare.has_error, bare.actions) == (False, False, False, [])
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$.common") <= 4  # these only judge the device id


def test_a_slice_from_one_part_of_a_table_is_many_files(spark, scratch):
    rows = spark.range(0, 3 * replay.ROWS_PER_FILE, 1, 1)
    replay.publish_slice(rows, "id", [None, None], 0, scratch)
    assert len(glob.glob(f"{scratch}/*/*.parquet")) == 3
    assert spark.read.parquet(f"{scratch}/*").distinct().count() == rows.count()


def test_topics_are_written_without_sorting(spark, scratch):
    topics.write_topic(spark.range(10).selectExpr("id", "concat('t', id % 3) as topic"), f"{scratch}/t", "topic")
    plan = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.read.json(f"{scratch}/t").count() == 10


def test_visits_and_bounces_are_decided_across_batches(spark, scratch):
    def page(log_id, mid, seconds, entry):
        return log_id, mid, 1_700_000_000_000 + 1000 * seconds, "v", "c", "1", "0", None if entry else "home"

    batches = [
        [page(1, "a", 0, True), page(2, "b", 1, True), page(3, "c", 2, True), page(4, "a", 4, False)],
        # The page of b comes in time, c is silent, d enters twice, and the last page of a is late.
        [page(5, "b", 5, False), page(6, "d", 20, True), page(7, "d", 23, True), page(8, "e", 30, False)],
        [page(9, "a", 9, True), page(10, "e", 60, False), page(11, "b", 61, True)],
    ]
    states = []
    for rows in batches:
        spark.createDataFrame(rows, PAGE).coalesce(1).write.mode("append").parquet(f"{scratch}/pages")
        pages = spark.readStream.schema(PAGE).parquet(f"{scratch}/pages")
        for sink, name in ((SP.bounce_sink, "bounce"), (SP.first_entry_sink, "unique")):
            query = sink(pages, f"{scratch}/{name}", f"{scratch}/checkpoint-{name}")
            SP.run_to_end(query)
            states += [operator for progress in query.recentProgress for operator in progress.stateOperators]
    ids = lambda name: sorted(r.log_id for r in spark.read.json(f"{scratch}/{name}").collect())
    assert ids("bounce") == [3, 6, 7]
    assert ids("unique") == [1, 2, 3, 6]
    assert not states  # no function is called for every device


def test_product_windows_close_behind_the_slowest_source(spark, scratch):
    schema = ("kind string, sku_id long, order_id long, sku_num long, amount decimal(16,2), good boolean, "
              "event_ts long, rid string, source int")

    def row(source, seconds, rid, kind="click", order=None):
        return kind, 1, order, order and 2, None, None, 1_700_000_000_000 + 1000 * seconds, rid, source

    batches = [
        [row(0, 1, "a"), row(0, 1, "a"), row(1, 3, "o", "order", 7), row(0, 40, "b")],  # the second source is behind
        [row(0, 1, "a"), row(1, 4, "p", "order", 7), row(1, 25, "q", "order", 8)],  # closes two windows
        [row(0, 2, "late"), row(0, 60, "c"), row(1, 60, "r", "order", 9)],
    ]
    describe = lambda closed: closed.select("ws", "click_ct", "order_ct", "order_sku_num")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/rows")
        query = SP.product_stats_sink(spark.readStream.schema(schema).parquet(f"{scratch}/rows"), f"{scratch}/stats",
                                      f"{scratch}/checkpoint", describe, sources=2)
        SP.run_to_end(query)
        assert not [operator for progress in query.recentProgress for operator in progress.stateOperators]
    found = SP.read_store(spark, f"{scratch}/stats", ["ws", "click_ct", "order_ct", "order_sku_num"]).orderBy("ws").collect()
    assert [((r.ws - 1_700_000_000_000) // 1000, *r[1:]) for r in found] == [(0, 1, 1, 4), (20, 0, 1, 2), (40, 1, 0, 0)]
