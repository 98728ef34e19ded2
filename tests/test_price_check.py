"""Order prices against the catalog while it changes; the shop's changes are made up for the test."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from martlane.plans import streams
from tests.frames import diff, spark_rows
from tests.shop import write_shop

def test_a_price_changed_between_two_lines(spark, scratch):
    line = lambda i: {"id": str(i), "order_id": "1", "sku_id": "5", "order_price": "10.00"}
    source = write_shop(spark, f"{scratch}/in", [(1, 900, "sku_info", "read", {"id": "5", "sku_name": " ring", "price": "10"})], [
        (10, 1, "order_detail", "create", line(1)), (11, 2, "sku_info", "update", {"id": "5", "price": "8"}),
        (12, 3, "order_detail", "create", line(2)), (13, 4, "order_detail", "create", {**line(3), "sku_id": "6", "order_price": "?"})])
    rows = streams.order_price_check(spark, source, slices=1).orderBy("detail_id").collect()
    ten, eight = Decimal("10.00"), Decimal("8.00")
    assert [tuple(r) for r in rows] == [
        (1, 1, 5, " ring", ten, ten, Decimal("0.00")), (2, 1, 5, " ring", ten, eight, Decimal("2.00")), (3, 1, 6, None, None, None, None)]


@pytest.fixture(scope="module")
def busy_shop(spark, tmp_path_factory):
    """A few skus that change often, some changes captured late and some twice, and the result of a plain walk."""
    rng = random.Random(4)
    snapshot = [(k, 0, "sku_info", "read", {"id": str(k), "sku_name": f"s{k}", "price": "5"}) for k in range(3)]
    feed = []
    for change_id in range(10, 400):
        at = change_id + rng.choice([0, 0, 0, 40])
        sku = str(rng.randint(0, 4))
        if rng.random() < 0.5:
            image = {"id": str(change_id), "order_id": "1", "sku_id": sku, "order_price": "7.5"}
            feed.append((change_id, at, "order_detail", "create", image))
        else:
            image = {"id": sku, **rng.choice([{"price": str(change_id)}, {"sku_name": f"n{change_id}"}, {"price": None}])}
            feed.append((change_id, at, "sku_info", rng.choice(["UPDATE", "create", "update"]), image))
    feed += rng.sample(feed, 30)
    catalog, expected = {}, {}
    for change_id, _, table, _, image in snapshot + sorted(set((*c[:4], tuple(c[4].items())) for c in feed), key=lambda c: (c[1], c[0])):
        image = dict(image)
        if table == "sku_info":
            row = catalog.setdefault(image["id"], {})
            for key, value in image.items():
                if change_id > row.get(key, (-1,))[0]:
                    row[key] = (change_id, value)
        else:
            row = catalog.get(image["sku_id"], {})
            price = row.get("price", (0, None))[1]
            expected[change_id] = (row.get("sku_name", (0, None))[1], price and Decimal(price).quantize(Decimal("0.01")))
    rng.shuffle(feed)
    return write_shop(spark, str(tmp_path_factory.mktemp("shop")), snapshot, feed), expected


@pytest.mark.parametrize("slices", [1, 2, 7])
def test_prices_equal_a_walk_through_the_stream(spark, busy_shop, slices):
    source, expected = busy_shop
    rows = streams.order_price_check(spark, source, slices=slices).collect()
    assert len(rows) == len(expected)
    assert {r.detail_id: (r.sku_name, r.catalog_price) for r in rows} == expected


def test_real_lines_are_each_checked_once(spark, sf0001):
    whole, parts = (spark_rows(streams.order_price_check(spark, sf0001, slices=n)) for n in (1, 3))
    assert whole == parts, diff(whole, parts)
    assert len({row[0] for row in whole}) == len(whole) > 0
