"""Unpaid orders against a plain look at all changes; the shop's orders are made up for the tests."""

from __future__ import annotations

import random

import pytest

from martlane.plans import streams
from tests.shop import START_MS, clock, write_shop


def order(i: int, expires: float | None) -> dict:
    return {"id": str(i), "user_id": "7", "total_amount": "5.5", "create_time": clock(0), "expire_time": "soon" if expires is None else clock(expires)}


def payment(i: int, order_id: int, at: float) -> dict:
    return {"id": str(i), "order_id": str(order_id), "create_time": clock(at)}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Orders paid in time, late or never, with payments captured late and some changes captured twice."""
    rng = random.Random(8)
    feed = [(1, 0, "order_info", "create", order(1, 900)), (2, 900, "payment_info", "create", payment(1, 1, 900)),
            (3, 0, "order_info", "create", order(2, 900)), (4, 902, "payment_info", "create", payment(2, 2, 901)),
            (5, 0, "order_info", "create", order(3, None)), (6, 5000, "comment_info", "create", {"id": "1"}),
            (7, 10, "order_info", "create", order(4, 5000)), (8, 10, "order_info", "create", order(5, 5001))]
    for i in range(10, 200):
        made, expires = rng.randint(0, 3000), rng.randint(100, 6000)
        feed.append((10 * i, made, "order_info", "Create", order(i, expires)))
        for k in range(rng.choice([0, 1, 1, 2])):
            at = min(expires + rng.choice([-50, 0, 1, 400]), 4900)
            feed.append((10 * i + k + 1, min(at + rng.choice([0, 3000]), 4999), "payment_info", "create", payment(10 * i + k, i, at)))
    paid = {}
    for change in feed:
        if change[2] == "payment_info":
            paid.setdefault(int(change[4]["order_id"]), []).append(change[4]["create_time"])
    expected = {}
    for change in feed:
        if change[2] == "order_info" and change[4]["expire_time"] != "soon" and change[4]["expire_time"] <= clock(5000):
            first = min(paid.get(int(change[4]["id"]), []), default=None)
            if first is None or first > change[4]["expire_time"]:
                expected[int(change[4]["id"])] = (change[4]["expire_time"], first)
    feed += rng.sample(feed, 40)
    rng.shuffle(feed)
    return write_shop(spark, str(tmp_path_factory.mktemp("shop")), [(0, 0, "sku_info", "read", {"id": "1"})], feed), expected


@pytest.mark.parametrize("slices", [1, 5])
def test_the_list_holds_what_was_not_paid_in_time(spark, shop, slices):
    source, expected = shop
    rows = streams.unpaid_orders_stream(spark, source, slices=slices).collect()
    text = lambda ms: None if ms is None else clock((ms - START_MS) / 1000)
    assert len(rows) == len(expected)
    assert {r.order_id: (text(r.expire_ts), text(r.paid_ts)) for r in rows} == expected
    assert 1 not in expected and expected[2] == (clock(900), clock(901)) and 4 in expected and 5 not in expected
    assert {(r.user_id, str(r.total_amount)) for r in rows} == {(7, "5.50")}
