"""Every value that the jobs look up, route or measure, for a made-up shop with two orders."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from martlane.plans import changes, logs, orders, streams, traffic
from tests.shop import START_MS, clock, write_shop

SNAPSHOT = [
    (1, 0, "base_province", "read", {"id": "1", "name": "North", "region_id": "9", "area_code": "110", "iso_code": "CN-1", "iso_3166_2": "CN-N"}),
    (2, 0, "sku_info", "read", {"id": "5", "spu_id": "7", "price": "10.50", "sku_name": "Red ring ", "tm_id": "3", "category3_id": "4"}),
    (3, 0, "spu_info", "read", {"id": "7", "spu_name": "Rings", "category3_id": "4", "tm_id": "3"}),
    (4, 0, "base_trademark", "read", {"id": "3", "tm_name": "Gold"}),
    (5, 0, "base_category3", "read", {"id": "4", "name": "Jewels"}),
]
FEED = [
    (10, 1, "user_info", "create", {"id": "2", "gender": "F", "birthday": "2000-03-06", "phone_num": "1"}),
    (11, 1, "user_info", "create", {"id": "3", "gender": "M", "birthday": "2000-03-05"}),
    (12, 101, "order_info", "create", {"id": "1", "user_id": "2", "province_id": "1", "total_amount": "31.50", "create_time": clock(100)}),
    (13, 101, "order_detail", "create", {"id": "11", "order_id": "1", "sku_id": "5", "sku_name": "old name", "sku_num": "2",
                                         "order_price": "10.50", "split_total_amount": "21.00", "create_time": clock(103)}),
    (14, 101, "order_detail", "create", {"id": "12", "order_id": "1", "sku_id": "6", "sku_num": "1", "order_price": "10.50", "create_time": clock(95)}),
    (15, 102, "order_info", "create", {"id": "4", "user_id": "3", "province_id": "8", "total_amount": "1.00", "create_time": clock(101)}),
    (16, 102, "order_detail", "create", {"id": "13", "order_id": "4", "sku_id": "5", "sku_num": "1", "order_price": "1.00", "create_time": clock(101)}),
    (17, 160, "payment_info", "create", {"id": "21", "order_id": "1", "user_id": "3", "total_amount": "31.00", "payment_type": "1102",
                                         "subject": "ring", "create_time": clock(160), "callback_time": clock(161)}),
    (18, 105, "favor_info", "create", {"id": "31", "sku_id": "5", "create_time": clock(105)}),
    (19, 105, "cart_info", "create", {"id": "32", "sku_id": "5", "create_time": clock(105)}),
    (20, 106, "order_refund_info", "create", {"id": "33", "sku_id": "5", "order_id": "1", "refund_amount": "5.25", "create_time": clock(106)}),
    (21, 106, "comment_info", "create", {"id": "34", "sku_id": "5", "order_id": "1", "appraise": "1201", "create_time": clock(106)}),
    (22, 106, "comment_info", "create", {"id": "35", "sku_id": "5", "order_id": "1", "appraise": "1202", "create_time": clock(106)}),
    (23, 107, "base_trademark", "delete", {}),
    (24, 107, "sku_info", "UPDATE", {"id": "9", "price": "2", "secret": "x"}),
]


def message(second: float, **extra) -> str:
    return json.dumps({"common": {"mid": "m", "is_new": "1", "vc": "v", "ch": "c", "ar": "1"}, "ts": START_MS + int(1000 * second), **extra})


LINES = [
    message(1, start={"entry": "icon"}),
    message(100, page={"page_id": "home"}, displays=[{"item": "5", "item_type": "sku_id"}, {"item": "8", "item_type": "activity_id"}],
            actions=[{"action_id": "cart_add", "item": "5"}]),
    message(10, page={"page_id": "good_detail", "item": "5", "item_type": "sku_id"}),
    message(95, page={"page_id": "home", "last_page_id": "cart"}),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    facts = {"order_info": "id,total_amount", "payment_info": "id"}
    return write_shop(spark, str(tmp_path_factory.mktemp("shop")), SNAPSHOT, FEED, facts, LINES)


def values(row, *names: str) -> tuple:
    return tuple(row[name] for name in names)


LOOKED_UP = ["province_name", "province_area_code", "province_iso_code", "province_3166_2_code", "user_age", "user_gender",
             "sku_name", "spu_id", "spu_name", "tm_id", "tm_name", "category3_id", "category3_name"]
CATALOG = ("Red ring ", 7, "Rings", 3, "Gold", 4, "Jewels")


def test_order_lines_take_their_names_from_the_dimensions(spark, shop, scratch):
    rows = {r.detail_id: r for r in orders.order_wide(spark, shop, scratch).collect()}
    assert {k: values(r, *LOOKED_UP) for k, r in rows.items()} == {
        11: ("North", "110", "CN-1", "CN-N", 25, "F", *CATALOG),
        12: ("North", "110", "CN-1", "CN-N", 25, "F", *[None] * 7),
        13: (None, None, None, None, 26, "M", *CATALOG)}
    messages = {r.detail_id: json.loads(r.value) for r in orders.order_wide_json(spark, shop, f"{scratch}/json").collect()}
    assert messages[11]["tm_name"] == "Gold" and messages[11]["sku_num"] == 2 and "tm_name" not in messages[12]


def test_streamed_order_lines_take_them_too(spark, shop, scratch):
    rows = {r.detail_id: r for r in streams.order_wide_stream(spark, shop, scratch, slices=1).collect()}
    assert values(rows[11], "province_name", "user_age", "sku_name", "spu_name", "tm_name") == ("North", 25, "Red ring ", "Rings", "Gold")
    paid = streams.payment_wide_stream(spark, shop, f"{scratch}/p", slices=1).collect()
    assert {values(r, "payment_id", "detail_id", "user_id", "total_amount") for r in paid} == {
        (21, 11, 3, Decimal("31.00")), (21, 12, 3, Decimal("31.00"))}


def test_payments_keep_their_own_user_and_amount(spark, shop, scratch):
    rows = orders.payment_wide(spark, shop, scratch).collect()
    names = ["payment_id", "detail_id", "user_id", "total_amount", "payment_create_time", "order_create_time", "tm_name", "payment_type"]
    assert {values(r, *names) for r in rows} == {
        (21, 11, 3, Decimal("31.00"), clock(160), clock(100), "Gold", "1102"), (21, 12, 3, Decimal("31.00"), clock(160), clock(100), None, "1102")}


def test_measures_and_statistics_of_a_product(spark, shop):
    at = lambda second: START_MS + 1000 * second
    rows = orders.product_fact_measures(spark, shop).where("sku_id = 5").collect()
    assert {values(r, "kind", "src_id", "order_id", "sku_num", "amount", "good", "event_ts") for r in rows} == {
        ("favor", 31, None, None, None, None, at(105)), ("cart", 32, None, None, None, None, at(105)),
        ("refund", 33, 1, None, Decimal("5.25"), None, at(106)), ("comment", 34, 1, None, None, True, at(106)),
        ("comment", 35, 1, None, None, False, at(106)), ("order", 11, 1, 2, Decimal("10.50"), None, at(100)),
        ("order", 13, 4, 1, Decimal("1.00"), None, at(101)), ("payment", 21, 1, None, Decimal("10.50"), None, at(160))}
    traffic_rows = {values(r, "log_id", "ord", "kind", "sku_id") for r in orders.product_traffic_measures(spark, shop).collect()}
    assert traffic_rows == {(2, 1, "display", 5), (3, None, "click", 5)}
    (day,) = orders.product_stats_daily(spark, shop).where("sku_id = 5").collect()
    assert values(day, "sku_name", "spu_id", "spu_name", "tm_id", "tm_name", "category3_id", "category3_name") == CATALOG
    assert values(day, "sku_price", "display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num", "order_amount", "order_ct",
                  "payment_amount", "paid_order_ct", "refund_order_ct", "refund_amount", "comment_ct", "good_comment_ct") == (
        Decimal("10.50"), 1, 1, 1, 1, 3, Decimal("11.50"), 2, Decimal("10.50"), 1, 1, Decimal("5.25"), 2, 1)
    assert [tuple(r)[-1] for r in orders.approx_sku_daily_orders(spark, shop).where("sku_id = 5").collect()] == [2]


def test_reports_on_sales(spark, shop):
    (refund,) = orders.refund_rate_daily(spark, shop).where("sku_id = 5").collect()
    assert values(refund, "refund_amount", "refund_order_ct", "ordered_amount", "order_ct") == (Decimal("5.25"), 1, Decimal("22.00"), 2)
    assert refund.refund_rate == 5.25 / 22
    ranks = {values(r, "level", "rank", "id", "name") for r in orders.sales_ranking_daily(spark, shop).collect()}
    assert ranks == {("trademark", 1, 3, "Gold"), ("category3", 1, 4, "Jewels"), ("spu", 1, 7, "Rings")}


def test_facts_reach_their_topics_trimmed(spark, shop, scratch):
    changes.change_route(spark, shop, scratch)
    topics = {(r.sink_table, r.value) for r in spark.read.text(f"{scratch}/topics").select("sink_table", "value").collect()}
    assert {(table, tuple(json.loads(value).items())) for table, value in topics} == {
        ("dwd_order_info", (("id", "1"), ("total_amount", "31.50"))), ("dwd_order_info", (("id", "4"), ("total_amount", "1.00"))),
        ("dwd_payment_info", (("id", "21"),))}


def test_dimensions_routed_by_table(spark, shop, scratch):
    rows = {r.change_id: r for r in changes.dim_route_v2(spark, shop, scratch).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 10, 11, 24}
    assert values(rows[24], "type", "sink_table", "data") == ("update", "dim_sku_info", {"id": "9", "price": "2"})
    assert rows[10].data == {"id": "2", "gender": "F", "birthday": "2000-03-06"}
    current = lambda job: {tuple(r)[:3] for r in job(spark, shop).collect()}
    assert current(changes.dim_spu_current) == {("7", "Rings", "4")}
    assert current(changes.dim_trademark_current) == {("3", "Gold")} and current(changes.dim_category3_current) == {("4", "Jewels")}
    assert current(changes.dim_province_current) == {("1", "North", "9")}
    tables = {r.sink_table: r.columns for r in changes.dim_table_create(spark, shop).collect()}
    assert tables == changes.DIMENSIONS


def test_first_generation_log_topics(spark, shop, scratch):
    rows = {values(r, "topic", "log_id", "ord", "is_new", "page_id", "item") for r in logs.log_split_v1(spark, shop, scratch).collect()}
    assert rows == {("start", 1, None, "1", None, None), ("page", 2, None, "0", "home", None), ("display", 2, 1, "0", "home", "5"),
                    ("display", 2, 2, "0", "home", "8"), ("page", 3, None, "0", "good_detail", "5"), ("page", 4, None, "0", "home", None)}


def test_pages_behind_the_watermark_are_reported(spark, shop, scratch):
    """After the page at 100 s comes one whose window closed long ago, and one whose window is still open."""
    rows = streams.late_log_rows(spark, shop, scratch, slices=4).collect()
    assert [values(r, "log_id", "watermark_ms") for r in rows] == [(3, START_MS + 88_000)]


def test_visits_by_the_second_entry_rule(spark, shop, scratch):
    assert [r.log_id for r in traffic.unique_visits_v2(spark, shop, scratch).collect()] == [3]
