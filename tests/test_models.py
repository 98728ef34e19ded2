"""Per-device operators against brute-force sequential models on random pages.

The pages are made up: a few hundred devices, one of them far busier than the
rest, with gaps chosen to land on both sides of the bounce timeout and of the
time buckets the job uses.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from martlane.operators import traffic as TR

DAY0 = 1772380800000
TIMEOUT = 10_000


def _random_pages(seed: int = 7, devices: int = 300):
    rng = random.Random(seed)
    rows = []
    log_id = 0
    for d in range(devices):
        n = 400 if d == 0 else rng.randint(1, 12)
        ts = DAY0 + rng.randint(0, 3 * 86_400_000)
        for _ in range(n):
            ts += rng.choice([0, 1, 9_999, 10_000, 10_001, rng.randint(0, 30_000), rng.randint(0, 90_000_000)])
            last = rng.choice([None, "", "home", " "])
            log_id += 1
            rows.append((log_id, f"m{d}", ts, last))
    rng.shuffle(rows)
    return rows


def _pages_df(spark, rows):
    df = spark.createDataFrame(rows, "log_id long, mid string, ts long, last_page_id string")
    return df.selectExpr("log_id", "mid", "ts", "last_page_id", "'home' as page_id", "'v' as vc", "'c' as ch", "'a' as ar",
                         "'0' as is_new", "cast(null as long) as during_time")


def _model_bounces(rows):
    by_dev = defaultdict(list)
    for log_id, mid, ts, last in rows:
        by_dev[mid].append((ts, log_id, last is None or last == ""))
    out = set()
    for seq in by_dev.values():
        seq.sort()
        for i, (ts, log_id, entry) in enumerate(seq):
            if not entry:
                continue
            nxt = seq[i + 1] if i + 1 < len(seq) else None
            if nxt is None or nxt[0] - ts >= TIMEOUT or nxt[2]:
                out.add(log_id)
    return out


def _model_uniques(rows):
    best = {}
    for log_id, mid, ts, last in rows:
        if not (last is None or last == ""):
            continue
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts + 8 * 3600 * 1000)).date()
        key = (mid, day)
        if key not in best or (ts, log_id) < best[key]:
            best[key] = (ts, log_id)
    return {v[1] for v in best.values()}


def test_bounces_match_sequential_model(spark):
    rows = _random_pages()
    got = {r.log_id for r in TR.bounces(_pages_df(spark, rows), TIMEOUT).collect()}
    assert got == _model_bounces(rows)


def test_unique_visits_match_sequential_model(spark):
    rows = _random_pages(seed=11)
    got = {r.log_id for r in TR.unique_visits(_pages_df(spark, rows)).collect()}
    assert got == _model_uniques(rows)


def _random_claims(seed: int = 5, devices: int = 200):
    rng = random.Random(seed)
    rows = []
    log_id = 0
    for d in range(devices):
        ts = DAY0 + rng.randint(-86_400_000, 3 * 86_400_000)
        for _ in range(300 if d == 0 else rng.randint(1, 8)):
            ts += rng.choice([0, 1, 3_600_000, 86_400_000, rng.randint(0, 40_000_000)])
            log_id += 1
            rows.append((log_id, f"m{d}", ts, rng.choice(["1", "0", None, "1"])))
    rng.shuffle(rows)
    return rows


def _local_day(ts):
    return (ts + 8 * 3600 * 1000) // 86_400_000


def _model_flags(rows, first_day: bool):
    by_dev = defaultdict(list)
    for log_id, mid, ts, claimed in rows:
        by_dev[mid].append((ts, log_id, claimed))
    out = {}
    for seq in by_dev.values():
        seq.sort()
        first = seq[0]
        anchor = _local_day(first[0]) if first[2] == "1" else _local_day(first[0]) - 1
        seen_claim = False
        for ts, log_id, claimed in seq:
            if claimed != "1":
                out[log_id] = claimed
            elif first_day:
                out[log_id] = "1" if _local_day(ts) == anchor else "0"
            else:
                out[log_id] = "0" if seen_claim else "1"
                seen_claim = True
    return out


def test_flag_corrections_match_sequential_model(spark):
    from martlane.operators.logs import new_flag_first_day, new_flag_first_event

    rows = _random_claims()
    df = spark.createDataFrame(rows, "log_id long, mid string, ts long, claimed string")
    day = {r.log_id: r.is_new for r in new_flag_first_day(df).collect()}
    event = {r.log_id: r.is_new for r in new_flag_first_event(df).collect()}
    assert day == _model_flags(rows, first_day=True)
    assert event == _model_flags(rows, first_day=False)
