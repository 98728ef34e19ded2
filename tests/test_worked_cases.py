"""Boundary cases on small hand-built inputs.

All devices, messages, orders and rules below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlane.functions.tokens import prepare_dictionary, tokenize
from martlane.operators import changes as C
from martlane.operators import logs as L
from martlane.operators import orders as O
from martlane.operators import products as P
from martlane.operators import stats as S
from martlane.operators import traffic as TR
from martlane.sources import dimensions

# 2026-03-02 00:00:00 at UTC+8, in epoch ms.
DAY0 = 1772380800000
SEC = 1000
ARRIVED = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def app_log(spark, lines):
    rows = [(i + 1, ARRIVED, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "log_id long, arrived_at timestamp, line string")


def page(mid, ts, last=None, is_new="0", page_id="home", during=100, item=None, item_type=None, **extra):
    p = {"page_id": page_id, "during_time": during}
    if last is not None:
        p["last_page_id"] = last
    if item is not None:
        p["item"] = item
        p["item_type"] = item_type
    msg = {"common": {"mid": mid, "vc": "v1", "ch": "web", "ar": "3", "is_new": is_new}, "page": p, "ts": ts}
    msg.update(extra)
    return json.dumps(msg, ensure_ascii=False)


def events_of(spark, lines):
    return L.new_flag_first_day(L.clean_events(app_log(spark, lines)))


# ------------------------------------------------------------------ cleaning


def test_dirty_lines_are_quarantined(spark):
    lines = [
        "{bad", "[1]", "null", "", None, "{}",
        '{"common":{"vc":"v1"},"ts":1}',                 # no mid
        '{"common":{"mid":""},"ts":1}',                  # empty mid
        '{"common":{"mid":5},"ts":1}',                   # mid not a string
        '{"common":{"mid":"m"},"ts":1.5}',               # ts not an integer
        '{"common":{"mid":"m"},"ts":"12a"}',             # ts text not digits
        '{"common":{"mid":"m"}}',                        # no ts
        '{"page":{"page_id":"home"},"ts":1}',            # no common
        '{"common":{"mid":"m"},"ts":"1772380800000"}',   # digits as text: clean
        '{"common":{"mid":"m","zz":1},"ts":7,"extra":[1]}',  # unknown fields: clean
        '{"common":{"mid":"m"},"ts":1} garbage',         # text after the object
        '{"common":{"mid":"m"},"ts":1}{"a":1}',          # two objects
        '{"common":{"mid":"m"},"ts":1},{"a":1}',
        '{"common":{"mid":"m"},"ts":1}],["end"',
        '{"common":{"mid":"m"},"ts":"12\\n"}',            # digits, then a newline
        '{"common":{"mid":"m"},"ts":8} \n',              # white space at the end: clean
    ]
    rows = {r.log_id: r for r in L.quarantine(app_log(spark, lines)).collect()}
    assert [rows[i].is_dirty for i in range(1, 14)] == [True] * 13
    assert rows[14].is_dirty is False and rows[14].ts == 1772380800000 and rows[14].mid == "m"
    assert rows[15].is_dirty is False and rows[15].ts == 7
    assert [rows[i].is_dirty for i in range(16, 21)] == [True] * 5
    assert rows[21].is_dirty is False and rows[21].ts == 8
    assert rows[1].line == "{bad" and rows[5].line is None


def test_copies_count_once_but_equal_lines_do_not(spark):
    line = page("m1", DAY0 + SEC)
    df = spark.createDataFrame(
        [(1, ARRIVED, line), (1, ARRIVED, line), (2, ARRIVED, line)],
        "log_id long, arrived_at timestamp, line string",
    )
    assert L.clean_events(df).count() == 2


def test_split_v2_sample_line(spark):
    # A made-up page with an error, two displays and one action.
    line = json.dumps({
        "common": {"mid": "m1", "vc": "v1", "ch": "web", "ar": "3", "is_new": "1"},
        "page": {"page_id": "good_detail", "item": "7", "item_type": "sku_id", "during_time": 4200},
        "displays": [{"item": "8", "item_type": "sku_id"}, {"item": "2", "item_type": "activity_id"}],
        "actions": [{"action_id": "cart_add", "item": "7", "ts": 1704067202000}],
        "error": {"code": 500},
        "ts": 1704067201000,
    })
    recs = L.split_v2(events_of(spark, [line])).collect()
    by_topic = {}
    for r in recs:
        by_topic.setdefault(r.topic, []).append(r)
    assert sorted((t, len(v)) for t, v in by_topic.items()) == [
        ("action", 1), ("display", 2), ("error", 1), ("page", 1)
    ]
    assert by_topic["action"][0].ts == 1704067201000
    assert sorted(r.ord for r in by_topic["display"]) == [1, 2]
    traffic = P.traffic_measures(TR.page_log(events_of(spark, [line])),
                                 L.display_exposures(events_of(spark, [line]))).collect()
    assert sorted((r.kind, r.sku_id) for r in traffic) == [("click", 7), ("display", 8)]


# ------------------------------------------------------------------ flags


def _flags(spark, claims, correction):
    lines = [page("m1", ts, is_new=c) for ts, c in claims]
    ev = correction(L.clean_events(app_log(spark, lines)))
    return [r.is_new for r in ev.orderBy("ts").collect()]


def test_new_flag_corrections(spark):
    claims = [(DAY0 + SEC, "1"), (DAY0 + 2 * SEC, "1"), (DAY0 + 86_400_000 + SEC, "1")]
    assert _flags(spark, claims, L.new_flag_first_event) == ["1", "0", "0"]
    assert _flags(spark, claims, L.new_flag_first_day) == ["1", "1", "0"]
    claims = [(DAY0 + SEC, "0"), (DAY0 + 2 * SEC, "1")]
    assert _flags(spark, claims, L.new_flag_first_event) == ["0", "1"]
    assert _flags(spark, claims, L.new_flag_first_day) == ["0", "0"]


# ------------------------------------------------------------------ traffic


def test_session_entry_rules(spark):
    lines = [page("m1", DAY0 + SEC), page("m1", DAY0 + 2 * SEC, last=""),
             page("m1", DAY0 + 3 * SEC, last=" "), page("m1", DAY0 + 4 * SEC, last="home")]
    pages = TR.page_log(events_of(spark, lines))
    assert TR.session_entries(pages, "v1").count() == 2
    assert TR.session_entries(pages, "v2").count() == 1


def test_unique_visits_by_local_day(spark):
    lines = [page("m1", DAY0 + 1 * SEC, last="home"), page("m1", DAY0 + 2 * SEC),
             page("m1", DAY0 + 86_399 * SEC), page("m1", DAY0 + 86_400 * SEC)]
    rows = TR.unique_visits(TR.page_log(events_of(spark, lines))).collect()
    assert sorted((r.ts - DAY0) // SEC for r in rows) == [2, 86_400]


@pytest.mark.parametrize(
    "pages, expected",
    [
        ([("E", 0), ("N", 3000)], []),
        ([("E", 0), ("E", 3000), ("N", 5000)], [0]),
        ([("E", 0), ("E", 3000), ("E", 6000)], [0, 3000, 6000]),
        ([("E", 0), ("N", 9999)], []),
        ([("E", 0), ("N", 10_000)], [0]),
        ([("E", 9_999), ("N", 10_001)], []),        # successor in the next bucket
        ([("E", 9_999), ("N", 25_000)], [9_999]),   # successor two buckets away
    ],
)
def test_bounce_cases(spark, pages, expected):
    lines = [page("m1", DAY0 + t, last=None if kind == "E" else "home") for kind, t in pages]
    rows = TR.bounces(TR.page_log(events_of(spark, lines))).collect()
    assert sorted(r.ts - DAY0 for r in rows) == expected


def test_visitor_stats_example(spark):
    lines = [page("m1", DAY0 + 1 * SEC, during=100), page("m1", DAY0 + 4 * SEC, last="home", during=200)]
    pages = TR.page_log(events_of(spark, lines))
    rows = S.visitor_stats(pages, TR.unique_visits(pages), TR.bounces(pages)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.pv_ct, r.uv_ct, r.sv_ct, r.uj_ct, r.dur_sum) == (2, 1, 1, 0, 300)
    assert (r.stt, r.edt) == ("2026-03-02 00:00:00", "2026-03-02 00:00:10")


# ------------------------------------------------------------------ keywords


def test_tokenizer_rules():
    words, longest = prepare_dictionary(["小米", "盒子", "蓝牙", "蓝牙耳机", "耳机"])
    assert tokenize("Red red ring", words, longest) == ["red", "red", "ring"]
    assert tokenize("蓝牙耳机", words, longest) == ["蓝牙耳机"]
    assert tokenize("usb-c", words, longest) == ["usb", "c"]
    assert tokenize("小米盒子", words, longest) == ["小米", "盒子"]
    assert tokenize("", words, longest) == []
    assert tokenize("小米phone　X", words, longest) == ["小米", "phone", "x"]
    assert tokenize("Café", words, longest) == ["café"]
    assert tokenize("猫耳", words, longest) == ["猫", "耳"]


def test_keyword_stats_example(spark):
    toks = spark.createDataFrame([("red", DAY0 + SEC), ("red", DAY0 + SEC), ("ring", DAY0 + SEC)],
                                 "keyword string, ts long")
    rows = {r.keyword: r.ct for r in S.keyword_stats(toks).collect()}
    assert rows == {"red": 2, "ring": 1}


# ------------------------------------------------------------------ orders


def _change(cid, table, op, after, before=None, captured=ARRIVED):
    return (cid, captured, "shopdb", table, op, before or {}, after)


CHANGE_SCHEMA = ("change_id long, captured_at timestamp, db_name string, table_name string, op string, "
                 "before map<string,string>, after map<string,string>")


def _local(ts_ms):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts_ms + 8 * 3600 * 1000)).strftime(
        "%Y-%m-%d %H:%M:%S")


def test_order_line_join_bounds(spark):
    t0 = DAY0 + 100 * SEC
    rows = [_change(1, "order_info", "create", {"id": "1", "create_time": _local(t0), "total_amount": "30.00"})]
    for i, off in enumerate([-6, -5, 5, 6]):
        rows.append(_change(10 + i, "order_detail", "create", {
            "id": str(100 + i), "order_id": "1", "sku_id": "9", "sku_num": "1", "order_price": "10.00",
            "create_time": _local(t0 + off * SEC)}))
    ch = C.capture(None, spark.createDataFrame(rows, CHANGE_SCHEMA))
    joined = O.join_lines(O.prepare_orders(ch), O.prepare_lines(ch)).collect()
    assert sorted(r.detail_id for r in joined) == [101, 102]
    assert joined[0].create_hour == "00" and joined[0].create_date == "2026-03-02"


def test_payment_join_bounds(spark):
    pay_ts = DAY0 + 1000 * SEC
    wide = spark.createDataFrame(
        [(i, 1, DAY0 + s * SEC) for i, s in enumerate([99, 100, 1005, 1006])],
        "detail_id long, order_id long, create_ts long",
    )
    for c in O.ORDER_WIDE_COLUMNS:
        if c not in wide.columns:
            wide = wide.withColumn(c, F.lit(None).cast("string"))
    rows = [_change(1, "payment_info", "create", {"id": "5", "order_id": "1", "create_time": _local(pay_ts)})]
    pays = O.prepare_payments(C.capture(None, spark.createDataFrame(rows, CHANGE_SCHEMA)))
    got = sorted(r.create_ts - DAY0 for r in O.join_payments(pays, wide.select(*O.ORDER_WIDE_COLUMNS)).collect())
    # Orders from 15 minutes before to 5 seconds after the payment.
    assert got == [100 * SEC, 1005 * SEC]


def test_payment_time_falls_back_to_capture(spark):
    rows = [_change(1, "payment_info", "create", {"id": "5", "order_id": "1", "create_time": "N/A"})]
    pays = O.prepare_payments(C.capture(None, spark.createDataFrame(rows, CHANGE_SCHEMA))).collect()
    assert pays[0].payment_ts == int(ARRIVED.timestamp() * 1000)


def test_time_parsing(spark):
    df = spark.createDataFrame([("2026-03-02 00:00:01",), ("2026-03-02",), ("2026/03/02",), ("N/A",),
                                ("2026-02-30 00:00:00",)], "t string")
    from martlane.functions.timefmt import parse_local_time

    got = [r[0] for r in df.select(parse_local_time("t")).collect()]
    assert got == [DAY0 + SEC, DAY0, None, None, None]


def test_product_and_province_examples(spark):
    t0 = DAY0 + 5 * SEC
    wide = spark.createDataFrame(
        [(1, 11, 7, 1, Decimal("10.00"), Decimal("30.00"), t0), (1, 12, 7, 2, Decimal("10.00"), Decimal("30.00"), t0)],
        "order_id long, detail_id long, sku_id long, sku_num long, order_price decimal(16,2), "
        "total_amount decimal(16,2), create_ts long",
    ).withColumn("province_id", F.lit(3).cast("long"))
    for c in ["province_name", "province_area_code", "province_iso_code", "province_3166_2_code"]:
        wide = wide.withColumn(c, F.lit(None).cast("string"))
    prov = S.province_stats(wide).collect()[0]
    assert (prov.order_count, prov.order_amount) == (1, Decimal("60.00"))
    empty_dim = spark.createDataFrame([], "id string, sku_name string, price string, spu_id string, "
                                          "tm_id string, category3_id string, spu_name string, tm_name string, name string")
    no_pay = wide.limit(0).withColumn("payment_id", F.lit(1).cast("long")).withColumn("payment_ts", F.lit(1).cast("long"))
    facts = P.fact_measures(C.capture(None, spark.createDataFrame([], CHANGE_SCHEMA)), wide, no_pay)
    traffic = spark.createDataFrame([], "log_id long, ord int, kind string, sku_id long, ts long")
    prod = P.product_stats(traffic, facts, empty_dim, empty_dim, empty_dim, empty_dim).collect()[0]
    assert (prod.order_ct, prod.order_sku_num, prod.order_amount) == (1, 3, Decimal("20.00"))
    assert prod.sku_name is None and prod.display_ct == 0 and prod.payment_amount == Decimal("0.00")


# ------------------------------------------------------------------ change data


def test_route_trims_and_keeps_unmatched(spark):
    rules = spark.createDataFrame(
        [(1, "create", ARRIVED, "t", "create", "kafka", "dwd_t", "id,a", None, None)],
        "rule_seq long, op string, changed_at timestamp, source_table string, operate_type string, "
        "sink_type string, sink_table string, sink_columns string, sink_pk string, sink_extend string",
    )
    feed = spark.createDataFrame([
        _change(1, "t", "create", {"id": "1", "a": "x", "b": "y"}),
        _change(2, "t", "UPDATE", {"id": "1", "a": "z", "b": "y"}),
        _change(3, "t", "Delete", {}, {"id": "1"}),
    ], CHANGE_SCHEMA)
    routed = {r.change_id: r for r in C.route(C.capture(None, feed), C.rule_versions(rules)).collect()}
    assert set(routed) == {1, 2}
    assert routed[1].sink_kind == "fact" and routed[1].data == {"id": "1", "a": "x"}
    assert routed[2].sink_kind == "unmatched" and routed[2].sink_table is None and routed[2].data["b"] == "y"


def test_dimension_merge_and_store(spark, scratch):
    feed = spark.createDataFrame([
        ("1", {"id": "1", "a": "x", "b": "y"}, 1),
        ("1", {"id": "1", "a": "z"}, 3),
        ("1", {"id": "1", "b": None}, 2),
    ], "k string, data map<string,string>, change_id long")
    merged = C.merge_columns(feed, ["id", "a", "b"]).collect()[0]
    assert (merged.a, merged.b) == ("z", None)


def _dim_change(change_id, data, table="dim_t"):
    return table, change_id, data


DIM_SCHEMA = "sink_table string, change_id long, data map<string,string>"


def test_dimensions_keep_the_newest_value_of_each_column(spark, scratch):
    batches = [[_dim_change(3, {"id": "1", "a": "z"})], [_dim_change(1, {"id": "1", "a": "x", "b": "y"}), _dim_change(2, {"id": "2", "b": None})]]
    specs = spark.createDataFrame([("dim_t", None, ["id", "a", " b"], None)], "sink_table string, pk string, columns array<string>, extend string")
    dimensions.create_tables(specs, scratch)
    dimensions.create_tables(specs.withColumn("columns", F.array(F.lit("other"))), scratch)  # an existing table stays as it is
    for batch_id in (0, 1, 1, 0):  # a newer change is captured first, and batches are repeated
        dimensions.append_batch(spark.createDataFrame(batches[batch_id], DIM_SCHEMA), scratch, batch_id)
    rows = dimensions.current(spark, scratch, "dim_t", ["id", "a", "b"]).collect()
    assert {tuple(r) for r in rows} == {("1", "z", "y"), ("2", None, None)}
    values = dimensions.current_values(spark, scratch).collect()
    assert {tuple(r)[1:] for r in values} == {("1", "id", "1"), ("1", "a", "z"), ("1", " b", None), ("2", "id", "2"), ("2", "a", None), ("2", " b", None)}


def test_a_batch_that_fails_halfway_changes_no_dimension(spark, scratch):
    changes = spark.createDataFrame([_dim_change(1, {"id": "1", "a": "x"}), _dim_change(2, {"id": "7", "a": "y"}, "dim_u")], DIM_SCHEMA)
    dimensions.append_batch(changes.where("change_id = 1"), scratch, 0)
    # The second batch stopped after it had written one of its tables.
    changes.where("change_id = 2").write.partitionBy("sink_table").parquet(f"{scratch}/changes/batch_id=1")
    assert dimensions.current(spark, scratch, "dim_u", ["id", "a"]).count() == 0
    dimensions.append_batch(changes, scratch, 1)
    assert [tuple(r) for r in dimensions.current(spark, scratch, "dim_u", ["id", "a"]).collect()] == [("7", "y")]


def test_changelog_and_current_state(spark):
    feed = spark.createDataFrame([
        _change(1, "user_info", "create", {"id": "1", "v": "a"}),
        _change(2, "user_info", "update", {"id": "1", "v": "b"}, {"id": "1", "v": "a"}),
        _change(3, "user_info", "delete", {}, {"id": "1", "v": "b"}),
        _change(3, "user_info", "delete", {}, {"id": "1", "v": "b"}),
    ], CHANGE_SCHEMA)
    ch = C.capture(None, feed)
    log = [(r.is_add, r.image["v"]) for r in C.changelog(ch, "user_info").orderBy("change_id", "step").collect()]
    assert log == [(True, "a"), (False, "a"), (True, "b"), (False, "b")]
    assert C.current_state(ch, "user_info").count() == 0


def test_second_envelope_form_is_normalised(spark):
    rows = [(1, ARRIVED, "sku_info", "bootstrap-insert", {"id": "1"}),
            (2, ARRIVED, "sku_info", "insert", {"id": "2"}),
            (3, ARRIVED, "sku_info", "truncate", {})]
    df = spark.createDataFrame(rows, "change_id long, captured_at timestamp, table string, type string, "
                                     "data map<string,string>")
    got = {r.change_id: r.type for r in C.capture(None, C.from_form_b(df)).collect()}
    assert got == {1: "read", 2: "create"}


def test_tokenizer_in_sql(spark):
    from martlane.functions.tokens import register_sql_function

    register_sql_function(spark, ["蓝牙", "耳机"])
    rows = spark.sql("SELECT explode(keyword_tokens('蓝牙耳机 USB-c')) AS k").collect()
    assert [r.k for r in rows] == ["蓝牙", "耳机", "usb", "c"]


def test_topic_view_with_event_time(spark, scratch):
    from martlane.sources import topics

    df = spark.createDataFrame([(1, DAY0 + SEC, "x")], "log_id long, ts long, fullword string")
    topics.write_topic(df, f"{scratch}/t")
    topics.register_topic_view(spark, f"{scratch}/t", df.schema, "search_topic", "timestamp_millis(ts)")
    row = spark.sql("SELECT fullword, unix_millis(rowtime) AS t FROM search_topic").collect()[0]
    assert (row.fullword, row.t) == ("x", DAY0 + SEC)


def test_extreme_timestamps_do_not_fail_the_job(spark):
    # Made-up clean messages whose ts is at the edge of a 64-bit integer.
    lines = [page("m1", 9223372036854775807), page("m1", -9223372036854775807), page("m1", DAY0 + SEC)]
    pages = TR.page_log(events_of(spark, lines))
    rows = S.visitor_stats(pages, TR.unique_visits(pages), TR.bounces(pages)).collect()
    assert sum(r.pv_ct for r in rows) == 3
    assert sorted(r.event_time is None for r in pages.collect()) == [False, True, True]


def test_order_status_transitions(spark):
    t = _local(DAY0 + 60 * SEC)
    feed = spark.createDataFrame([
        _change(1, "order_info", "create", {"id": "9", "order_status": "1001", "create_time": _local(DAY0)}),
        _change(2, "order_info", "update", {"id": "9", "order_status": "1001", "operate_time": _local(DAY0 + SEC)}),
        _change(3, "order_info", "update", {"id": "9", "order_status": "1002", "operate_time": t}),
    ], CHANGE_SCHEMA)
    rows = O.status_changes(C.capture(None, feed)).orderBy("change_id").collect()
    assert [(r.from_status, r.to_status, r.ms_in_previous) for r in rows] == [
        (None, "1001", None), ("1001", "1002", 60 * SEC)
    ]


def test_long_word_lists_segment_like_the_sequential_walk(spark):
    from martlane.functions.tokens import with_tokens

    made = spark.range(300_000).select(F.concat(
        F.lit("猫"), F.expr("char(19968 + id % 5000)"), F.lit("耳"), F.col("id").cast("string")).alias("word"))
    short = ["小米", "盒子", "蓝牙", "蓝牙耳机", "耳机", "Cafe\u0301", "猫耳", None, ""]
    words = made.unionAll(spark.createDataFrame([(w,) for w in short], "word string"))
    texts = ["Red red ring", "蓝牙耳机蓝牙 盒", "小米phone　X", "Cafe\u0301", "猫耳猫", "", None, "猫", "耳机耳" * 700, "猫耳猫"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r.id: r.tokens for r in with_tokens(rows, words, "text").collect()}
    known, longest = prepare_dictionary([w for w in short if w])
    assert found == {k: tokenize(text, known, longest) for k, text in enumerate(texts)}


def test_lookup_matches_ids_exactly_as_text_with_small_keys(spark):
    facts = spark.createDataFrame([(7,), (8,), (None,)], "sku_id long")
    skus = spark.createDataFrame([("7", "a"), ("08", "b"), (" 8", "c"), ("x", "d"), (None, "e")], "id string, sku_name string")
    found = O.lookup(facts, skus, "sku_id", {"sku_name": "name"})
    assert {(r.sku_id, r.name) for r in found.collect()} == {(7, "a"), (8, None), (None, None)}
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Join" in line]
    assert joins and not any("cast(sku_id" in line for line in joins)  # compared as numbers


def test_described_skus_carry_the_names_of_their_spu_brand_and_category(spark):
    skus = spark.createDataFrame([("1", "5", "6", "7"), ("2", "05", None, "9")], "id string, spu_id string, tm_id string, category3_id string")
    spus = spark.createDataFrame([("5", "phone")], "id string, spu_name string")
    brands = spark.createDataFrame([("6", "acme")], "id string, tm_name string")
    categories = spark.createDataFrame([("7", "mobile")], "id string, name string")
    got = O.describe_skus(skus, spus, brands, categories).select("id", "spu_name", "tm_name", "category3_name")
    assert {tuple(r) for r in got.collect()} == {("1", "phone", "acme", "mobile"), ("2", None, None, None)}
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
