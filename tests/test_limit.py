import random

import pytest
from helpers import epoch, ts

import model
from ratelane.operators import limit as lim
from ratelane.operators.limit import LimiterParams


def facts_frame(spark, facts):
    rows = [(f["ref"], f["customer_number"], f["seq"], ts(f["event_ts"])) for f in facts]
    return spark.createDataFrame(rows, "ref string, customer_number bigint, seq bigint, event_ts timestamp")


def test_burst_five_windows(spark):
    facts = [dict(ref=f"f{i}", customer_number=1, seq=i, event_ts=600 + i) for i in range(12)]
    routed = lim.route_facts(facts_frame(spark, facts), LimiterParams()).collect()
    assert sum(r["route"] == "accepted" for r in routed) == 50
    assert sum(r["route"] == "discarded" for r in routed) == 10




@pytest.mark.parametrize("order,expected", [
    ("arrival", {0: ["a"], 60: ["a"], 120: ["b"]}),
    ("event_time", {0: ["a"], 60: ["a"], 120: ["c"]}),
])
def test_overlapping_windows_rank_independently(spark, order, expected):
    facts = [dict(ref="a", customer_number=1, seq=1, event_ts=70), dict(ref="b", customer_number=1, seq=2, event_ts=130),
             dict(ref="c", customer_number=1, seq=3, event_ts=125)]
    params = LimiterParams(size=120, slide=60, limit=1)
    rows = lim.route_facts(facts_frame(spark, facts), params, order=order).collect()
    accepted = {}
    for r in rows:
        if r["route"] == "accepted":
            accepted.setdefault(int(epoch(r["window_start"])), []).append(r["ref"])
    assert accepted == expected


def test_lateness_on_the_boundaries(spark):
    facts = [dict(ref="1", customer_number=1, seq=1, event_ts=10), dict(ref="2", customer_number=1, seq=2, event_ts=20),
             dict(ref="3", customer_number=2, seq=3, event_ts=90), dict(ref="4", customer_number=1, seq=4, event_ts=30),
             dict(ref="5", customer_number=2, seq=5, event_ts=150), dict(ref="6", customer_number=1, seq=6, event_ts=40)]
    params = LimiterParams(size=60, slide=60, limit=2, out_of_orderness=30, lateness=60)
    wm = lim.with_watermark(facts_frame(spark, facts), params.out_of_orderness)
    got = sorted((r["ref"], int(epoch(r["window_start"])), r["firing"], r["route"])
                 for r in lim.late_refire(wm, params).collect())
    assert got == sorted([("1", 0, 0, "accepted"), ("2", 0, 0, "accepted"),
                          ("1", 0, 1, "accepted"), ("2", 0, 1, "accepted"), ("4", 0, 1, "discarded"),
                          ("3", 60, 0, "accepted"), ("5", 120, 0, "accepted")])
    assert [r["ref"] for r in lim.late_dropped(wm, params).collect()] == ["6"]


def test_negative_limit_rejected_before_work():
    with pytest.raises(ValueError):
        LimiterParams(limit=-1).check()


def random_facts(seed, n=250):
    rnd = random.Random(seed)
    t = 10_000
    out = []
    for i in range(1, n + 1):
        t += rnd.choice([0, 1, 2, 5, 30])
        late = rnd.random() < 0.1
        out.append(dict(ref=f"f{i}", customer_number=rnd.choice([1, 1, 1, 2, 3]), seq=i,
                        event_ts=t - (rnd.choice([45, 100, 400]) if late else 0)))
    return out


@pytest.mark.parametrize("chunk", [1 << 20, 9])
def test_random_limiter_matches_model(spark, chunk):
    facts = random_facts(3)
    params = LimiterParams(size=120, slide=30, limit=3, out_of_orderness=10, lateness=60)
    df = facts_frame(spark, facts)
    got = sorted((r["ref"], int(epoch(r["window_start"])), r["rank"], r["route"])
                 for r in lim.route_facts(df, params, chunk=chunk).collect())
    want = sorted((r["ref"], r["window_start"], r["rank"], r["route"])
                  for r in model.limiter(facts, 120, 30, 3))
    assert got == want
    wm = lim.with_watermark(df, params.out_of_orderness, chunk=chunk)
    got = sorted((r["ref"], int(epoch(r["window_start"])), r["firing"], r["rank"], r["route"])
                 for r in lim.late_refire(wm, params, chunk=chunk).collect())
    rows, dropped = model.late_refire(facts, 120, 30, 3, 10, 60)
    assert got == sorted((r["ref"], r["window_start"], r["firing"], r["rank"], r["route"]) for r in rows)
    assert sorted(r["ref"] for r in lim.late_dropped(wm, params).collect()) == sorted(dropped)
    fir = lim.firings(wm, params, chunk=chunk).collect()
    assert sum(r["accepted"] for r in fir) == sum(r["route"] == "accepted" for r in rows)
    assert sum(r["discarded"] for r in fir) == sum(r["route"] == "discarded" for r in rows)


def test_window_counts_law(spark):
    facts = random_facts(8)
    counts = lim.window_counts(facts_frame(spark, facts), LimiterParams(limit=2)).collect()
    assert all(r["accepted"] + r["discarded"] == r["total"] for r in counts)
    assert sum(r["total"] for r in counts) == sum(len(model.windows_of(f["event_ts"], 300, 60)) for f in facts)
