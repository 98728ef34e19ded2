"""Reports against plain walks through the same rows; devices, orders and names are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martlane.operators import gaps as G
from martlane.operators import history as H
from martlane.operators import sales as SA
from martlane.operators import sessions as SE
from martlane.operators import traffic as TR
from martlane.plans import changes, orders, reports, traffic

DAY0 = 1772380800000  # 2026-03-02 00:00 on the shop's clock
HOUR = 3_600_000
PAGES = "log_id long, mid string, ch string, ts long, page_id string, last_page_id string, during_time long"


def made_up_pages(devices: int = 40) -> list[tuple]:
    """Pages of a few devices, the first one far busier than the rest."""
    rng, rows = random.Random(6), []
    for d in range(devices):
        ts = DAY0 + rng.randint(-HOUR, HOUR)
        for _ in range(1500 if d == 0 else rng.randint(1, 25)):
            ts += rng.choice([0, 1000, HOUR // 2, HOUR, 5 * HOUR if d else 0])
            page = rng.choice(["home", "good_detail", "cart", "trade", "payment", "good_detail"])
            last = rng.choice([None, "", "home", "home", "cart", "home", "home", " "])
            rows.append((len(rows) + 1, f"m{d}", rng.choice(["a", None]), ts, page, last, rng.choice([None, 5])))
    rng.shuffle(rows)
    return rows


def walk_sessions(rows: list[tuple]) -> list[list[tuple]]:
    devices = defaultdict(list)
    for row in rows:
        devices[row[1]].append(row)
    found = []
    for pages in devices.values():
        current = []
        for page in sorted(pages, key=lambda r: (r[3], r[0])):
            if current and not page[5]:
                found.append(current)
                current = []
            current.append(page)
        found.append(current)
    return found


@pytest.mark.parametrize("slice_ms", [SE.SLICE_MS, 1000, 10**12])
def test_sessions_equal_a_walk_along_each_device(spark, slice_ms):
    rows = made_up_pages()
    found = {tuple(r) for r in SE.session_summary(spark.createDataFrame(rows, PAGES), slice_ms).collect()}
    assert found == {
        (s[0][0], s[0][1], s[0][2], s[0][3], s[-1][3], len(s), sum(p[6] or 0 for p in s), s[0][4], s[-1][4]) for s in walk_sessions(rows)}


@pytest.mark.parametrize("slice_ms", [SE.SLICE_MS, 1000])
def test_funnel_equals_a_walk_along_each_session(spark, slice_ms):
    rows, expected = made_up_pages(), defaultdict(Counter)
    for session in walk_sessions(rows):
        reached = 0
        for page in session:
            reached += reached < 4 and page[4] == SE.PURCHASE_STEPS[reached]
        day = (session[0][3] + 8 * HOUR) // (24 * HOUR)
        expected[day, session[0][2]].update([0, *range(1, reached + 1)])
    found = SE.purchase_funnel(spark.createDataFrame(rows, PAGES), slice_ms).select(F.unix_date("stat_date"), "*").collect()
    assert {(r[0], r.ch): tuple(r)[3:] for r in found} == {key: tuple(counts[k] for k in range(5)) for key, counts in expected.items()}


def test_summaries_of_parts_combine_to_that_of_the_whole(spark):
    rng = random.Random(2)
    rows = [([rng.randint(1, 4) for _ in range(rng.randint(0, 9))], [rng.randint(1, 4) for _ in range(rng.randint(0, 9))]) for _ in range(300)]
    df = spark.createDataFrame(rows, "a array<int>, b array<int>")
    found = df.select(SE.steps_after(F.concat("a", "b"), 4).alias("whole"), SE.steps_after(F.col("a"), 4).alias("a"),
                      SE.steps_after(F.col("b"), 4).alias("b")).collect()
    assert all(r.whole == [r.b[k] for k in r.a] for r in found) and len({tuple(r.whole) for r in found}) > 5


def test_sessions_cover_all_pages_of_the_log(spark, sf0001):
    sessions = reports.session_summary(spark, sf0001).collect()
    assert sum(s.page_ct for s in sessions) == traffic.page_log(spark, sf0001).count()
    starts = {r.log_id for r in traffic.session_entries(spark, sf0001).collect()}
    assert starts <= {s.session_id for s in sessions}
    funnel = reports.purchase_funnel_daily(spark, sf0001).collect()
    assert sum(r.session_ct for r in funnel) == len(sessions)


def test_retention_of_new_devices(spark):
    day = lambda n: DAY0 + n * 24 * HOUR + HOUR
    rows = [("a", day(0), "1"), ("a", day(0), "1"), ("a", day(2), "0"), ("a", day(2), None), ("b", day(0), "1"), ("c", day(0), "0"), ("d", day(1), "1")]
    found = SE.device_retention(spark.createDataFrame(rows * 2, "mid string, ts long, is_new string")).orderBy("new_date", "day_no")
    assert [tuple(r)[1:] for r in found.collect()] == [(0, 2, 2, 1.0), (2, 2, 1, 0.5), (0, 1, 1, 1.0)]


def test_reasons_of_missing_rows(spark):
    order_rows = [(1, 100_000), (2, None), (3, 100_000), (4, 100_000), (None, 100_000)]
    line_rows = [(11, 1, 106_000), (12, 2, 100_000), (13, 3, 105_000), (14, 9, 100_000), (15, 4, None), (16, None, 100_000), (17, 3, 94_999)]
    payment_rows = [(21, 1, 160_000), (22, 3, 160_000), (23, 2, 160_000), (24, 9, 160_000), (25, 3, 100_000 + 15 * 60_000 + 1), (26, 3, 95_000)]
    made = spark.createDataFrame(order_rows, "order_id long, create_ts long")
    lines = spark.createDataFrame(line_rows, "detail_id long, order_id long, line_ts long").withColumn("split_total_amount", F.lit(1))
    payments = spark.createDataFrame(payment_rows, "payment_id long, order_id long, payment_ts long").withColumn("total_amount", F.lit(1))
    found = {r.src_id: r.reason for r in G.line_gaps(made, lines).collect()}
    assert found == {11: "out_of_range", 12: "no_time", 14: "no_order", 15: "no_time", 16: "no_order", 17: "out_of_range"}
    found = {r.src_id: r.reason for r in G.payment_gaps(made, made.where("order_id = 3"), payments).collect()}
    assert found == {21: "no_lines", 23: "no_time", 24: "no_order", 25: "out_of_range"}


def test_every_line_is_joined_or_missing(spark, sf001):
    gaps = reports.wide_table_gaps(spark, sf001).collect()
    missing = [r.src_id for r in gaps if r.kind == "line"]
    joined = [r.detail_id for r in orders.order_detail_join(spark, sf001).select("detail_id").collect()]
    lines = [r.detail_id for r in orders.order_lines(spark, sf001).select("detail_id").collect()]
    assert missing and sorted(missing + joined) == sorted(lines)
    paid = {r.payment_id for r in orders.payment_wide(spark, sf001).select("payment_id").collect()}
    unjoined = [r.src_id for r in gaps if r.kind == "payment"]
    assert sorted([*unjoined, *paid]) == sorted(r.payment_id for r in orders.payment_prepare(spark, sf001).collect())


def test_keywords_of_product_names(spark, monkeypatch, scratch):
    rows = [("d1", "d2", 1, "Red ring red", 3, 0, 1), ("d1", "d2", 2, "RED cup", 2, 0, 0), ("d1", "d2", 3, None, 9, 9, 9)]
    stats = spark.createDataFrame(rows, "stt string, edt string, sku_id long, sku_name string, click_ct long, cart_ct long, order_ct long")
    monkeypatch.setattr(reports.PO, "product_stats_daily", lambda *_: stats)
    monkeypatch.setattr(reports, "dictionary", lambda *_: spark.createDataFrame([("蓝牙",)], "word string"))
    found = reports.product_keyword_stats_daily(spark, "", scratch, as_of_ms=7).collect()
    assert {tuple(r) for r in found} == {
        (word, n, source, "d1", "d2", 7) for source, word, n in [
            ("CLICK", "red", 5), ("CLICK", "ring", 3), ("CLICK", "cup", 2), ("ORDER", "red", 1), ("ORDER", "ring", 1)]}


@pytest.mark.parametrize("slice_ms", [7, 10**9])
def test_sales_go_to_the_last_view_before_the_order(spark, slice_ms):
    rng = random.Random(3)
    pick = lambda *values: rng.choice(values)
    clicks = [(pick(1, 1, 1, 2, None), pick(5, 6, None), rng.randint(0, 60), k, "c", f"s{k}") for k in range(300)]
    lines = [(k, 1, pick(1, 2, 3, None), pick(5, 6, 7), pick(None, *range(60)), k) for k in range(200)]
    expected = {}
    for detail_id, _, user, sku, at, _ in lines:
        seen = [(c[2], c[3]) for c in clicks if None not in (user, at) and c[:2] == (user, sku) and c[2] <= at]
        expected[detail_id] = max(seen, default=(None, None))
    found = SA.attribute_sales(
        spark.createDataFrame(lines, "detail_id long, order_id long, user_id long, sku_id long, create_ts long, split_total_amount long"),
        spark.createDataFrame(clicks, "user_id long, sku_id long, ts long, log_id long, ch string, source_type string"), slice_ms).collect()
    assert len(found) == len(lines) and {r.detail_id: (r.click_ts, r.click_log_id) for r in found} == expected
    assert all(r.source_type == (None if r.click_log_id is None else f"s{r.click_log_id}") and r.amount == r.detail_id for r in found)


def test_skus_bought_together(spark):
    rows = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (3, None), (None, 1), (None, 2), (4, 9)]
    found = SA.bought_together(spark.createDataFrame(rows, "order_id long, sku_id long"))
    assert {tuple(r) for r in found.collect()} == {
        (1, 1, 2, 2, 2 / 3), (1, 2, 3, 1, 1 / 3), (2, 1, 1, 2, 2 / 3), (2, 2, 3, 1, 1 / 2), (3, 1, 2, 1, 1 / 2), (3, 2, 1, 1, 1 / 3)}


@pytest.mark.parametrize("slice_size", [3, 100_000])
def test_versions_equal_a_walk_through_the_changes(spark, slice_size):
    rng = random.Random(9)
    rows = [(rng.choice("tu"), k, {"id": str(rng.randint(1, 3)), **rng.choice([{"a": "x"}, {"a": "y"}, {"b": "x"}, {"a": None}, {}, {"b": None}])})
            for k in range(1, 200)]
    current, expected = {}, []
    for table, change_id, data in rows:
        row = current.setdefault((table, data["id"]), {})
        before = dict(row)
        row.update(data)
        image = lambda r: {k: v for k, v in r.items() if v is not None}
        if image(row) != image(before):
            expected.append((table, data["id"], change_id, tuple(sorted(image(row).items()))))
    rng.shuffle(rows)
    changes = spark.createDataFrame(rows, "sink_table string, change_id long, data map<string,string>").withColumn("captured_at", F.current_timestamp())
    found = H.dimension_history(changes, ["a", "b", "id"], slice_size=slice_size).orderBy("sink_table", "id", "version").collect()
    assert sorted((r.sink_table, r.id, r.from_change_id, tuple(sorted(r.image.items()))) for r in found) == sorted(expected)
    for one, following in zip(found, found[1:]):
        same = (one.sink_table, one.id) == (following.sink_table, following.id)
        assert one.to_change_id == (following.from_change_id if same else None) and following.version == (one.version + 1 if same else 1)


def test_last_versions_are_the_current_dimensions(spark, sf0001, scratch):
    last = {r.id: r.image for r in reports.dim_history(spark, sf0001).where("to_change_id is null and sink_table = 'dim_sku_info'").collect()}
    now = changes.dim_sku_current(spark, sf0001, scratch).collect()
    assert {r.id: {k: v for k, v in r.asDict().items() if v is not None} for r in now} == last


def test_every_joined_line_is_attributed_once(spark, sf0001):
    found = reports.sales_attribution(spark, sf0001)
    assert found.columns == SA.ATTRIBUTION_COLUMNS
    assert found.count() == found.select("detail_id").distinct().count() == orders.order_detail_join(spark, sf0001).count()


def test_visitors_equal_the_groups_found_by_merging(spark):
    rng = random.Random(7)
    rows = [(f"m{rng.randint(0, 60)}", rng.choice([None, "", f"u{rng.randint(0, 45)}", f"u{rng.randint(0, 45)}"])) for _ in range(90)]
    rows += [(f"chain{k}", f"c{k + d}") for k in range(30) for d in (0, 1)] + [("A", "same"), ("a", "Same"), ("same", None), ("é", "same")]
    groups = {("device", mid): {("device", mid)} for mid, _ in rows} | {("account", uid): {("account", uid)} for _, uid in rows if uid}
    for mid, uid in rows:
        if uid:
            merged = groups["device", mid] | groups["account", uid]
            groups.update(dict.fromkeys(merged, merged))
    found = TR.visitor_identities(spark.createDataFrame(rows * 2, "mid string, uid string"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(
        (*node, min(name for kind, name in group if kind == "device")) for node, group in groups.items())


def test_every_device_is_a_visitor(spark, sf0001):
    found = reports.visitor_identities(spark, sf0001).collect()
    devices = {r.mid for r in traffic.events_first_day(spark, sf0001).select("mid").distinct().collect()}
    assert sorted(r.id for r in found if r.kind == "device") == sorted(devices)
