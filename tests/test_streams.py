"""Continuous jobs against their batch definitions, and across restarts."""

from __future__ import annotations

from martlane.plans import changes, logs, orders, streams, traffic
from tests.frames import diff, spark_rows

SPLIT_KEYS = ["topic", "log_id", "ord", "mid", "ts", "page_id", "item", "item_type", "action_id"]


def test_log_split_stream_matches_batch_records(spark, sf0001, scratch):
    got = streams.log_split_stream(spark, sf0001, f"{scratch}/s", slices=3).select(*SPLIT_KEYS)
    want = logs.log_split_v2(spark, sf0001, f"{scratch}/b").select(*SPLIT_KEYS)
    a, b = spark_rows(got), spark_rows(want)
    assert a == b, diff(a, b)


def test_restart_gives_the_uninterrupted_statistics(spark, sf0001, scratch):
    whole = spark_rows(streams.visitor_stats_stream(spark, sf0001, f"{scratch}/a", slices=4))
    resumed = spark_rows(streams.stream_restart_stats(spark, sf0001, f"{scratch}/b", slices=4))
    assert whole == resumed, diff(whole, resumed)
    batch = spark_rows(traffic.visitor_stats(spark, sf0001, f"{scratch}/c"))
    # Only windows touched by late or re-ordered rows may differ from batch.
    assert len(set(whole) & set(batch)) >= 0.95 * len(batch)


def test_archive_stream_writes_each_message_once(spark, sf0001, scratch):
    got = spark_rows(streams.raw_log_archive_stream(spark, sf0001, f"{scratch}/s", slices=3))
    want = spark_rows(logs.raw_log_archive(spark, sf0001, f"{scratch}/b"))
    assert got == want, diff(got, want)


def test_change_route_stream_matches_batch(spark, sf0001, scratch):
    got = spark_rows(streams.change_route_stream(spark, sf0001, f"{scratch}/s", slices=3))
    want = spark_rows(changes.change_route(spark, sf0001, f"{scratch}/b"))
    assert got == want, diff(got, want)


def test_stream_dimensions_equal_batch_merge(spark, sf0001, scratch):
    long_form = streams.dim_upsert_stream(spark, sf0001, f"{scratch}/s", slices=3)
    users = long_form.filter("sink_table = 'dim_user_info'").groupBy("id").pivot(
        "col", changes.DIMENSIONS["dim_user_info"][1:]).agg({"value": "first"})
    got = spark_rows(users.select(*changes.DIMENSIONS["dim_user_info"]))
    want = spark_rows(changes.dim_user_current(spark, sf0001, f"{scratch}/b"))
    assert got == want, diff(got, want)


def test_order_wide_stream_is_within_batch(spark, sf0001, scratch):
    got = streams.order_wide_stream(spark, sf0001, f"{scratch}/s", slices=3).select("detail_id", "order_id", "create_ts")
    want = orders.order_wide(spark, sf0001, f"{scratch}/b").select("detail_id", "order_id", "create_ts")
    a, b = spark_rows(got), spark_rows(want)
    assert len(a) == len(set(a))
    assert set(a) <= set(b)
    assert len(a) >= 0.9 * len(b)


def test_unique_visit_stream_has_the_batch_keys(spark, sf0001, scratch):
    got = {(r.mid, r.visit_date) for r in streams.unique_visits_stream(spark, sf0001, f"{scratch}/s", slices=3).collect()}
    want = {(r.mid, r.visit_date) for r in traffic.unique_visits(spark, sf0001, f"{scratch}/b").collect()}
    assert got == want


def test_bounce_stream_differs_only_near_late_pages(spark, sf0001, scratch):
    got = {r.log_id for r in streams.bounce_detail_stream(spark, sf0001, f"{scratch}/s", slices=3).collect()}
    want = {r.log_id for r in traffic.bounce_detail(spark, sf0001, f"{scratch}/b").collect()}
    pages = sorted((r.log_id, r.mid, r.ts) for r in traffic.page_log(spark, sf0001).collect())
    late, top = [], None
    for log_id, mid, ts in pages:
        if top is not None and ts < top - 2000:
            late.append((mid, ts))
        top = ts if top is None else max(top, ts)
    by_id = {log_id: (mid, ts) for log_id, mid, ts in pages}
    for log_id in got ^ want:
        mid, ts = by_id[log_id]
        assert any(m == mid and abs(t - ts) <= 10_000 for m, t in late), log_id


def test_product_stream_equals_batch_but_for_late_traffic(spark, sf0001, scratch):
    measures = ["stt", "sku_id", "display_ct", "click_ct", "favor_ct", "cart_ct", "order_ct", "order_amount",
                "paid_order_ct", "refund_order_ct", "comment_ct"]
    got = streams.product_stats_stream(spark, sf0001, f"{scratch}/s", slices=2).select(measures).collect()
    want = orders.product_stats(spark, sf0001, f"{scratch}/b").select(measures).collect()
    facts = lambda rows: sorted(tuple(r)[:2] + tuple(r)[4:] for r in rows if any(tuple(r)[4:]))
    assert facts(got) == facts(want)  # no fact of these tables is late in its slice
    key = {(r.stt, r.sku_id): r for r in want}
    assert all((r.stt, r.sku_id) in key and r.click_ct <= key[r.stt, r.sku_id].click_ct for r in got)


def test_keyword_stream_closes_every_window(spark, sf0001, scratch):
    got = spark_rows(streams.keyword_stats_stream(spark, sf0001, f"{scratch}/s", slices=2))
    want = spark_rows(traffic.keyword_stats(spark, sf0001, f"{scratch}/b"))
    assert got == want, diff(got, want)
