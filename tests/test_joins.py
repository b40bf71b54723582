import random

import pytest
from helpers import changes_frame

import model
from ratelane.operators import enrich

# The golden sequence of joiner behaviour: phones before their address stay
# hidden, one address per fact, owner changes are not retracted.
GOLDEN = [
    ("phone", None, 1000), ("address", 10000, 1000), ("customer", 10000, None), ("phone", None, 1000),
    ("address", 10000, 1001), ("customer", 10000, None), ("customer", 10001, None), ("address", 10001, 1001),
    ("customer", 10000, None), ("phone", None, 1000), ("address", 10002, 1002), ("phone", None, 1099),
]


def golden_changes():
    return [dict(seq=i, entity=e, ref=f"m{i}", event_ts=100 + i, customer_number=c, address_id=a)
            for i, (e, c, a) in enumerate(GOLDEN, 1)]


def random_changes(seed, n=300, customers=4, addresses=6):
    rnd = random.Random(seed)
    out = []
    for i in range(1, n + 1):
        e = rnd.choice(["customer", "customer", "address", "phone", "phone"])
        c = 10000 + rnd.randrange(customers)
        a = 1000 + rnd.randrange(addresses)
        out.append(dict(seq=i, entity=e, ref=f"r{i}", event_ts=1000 + i,
                        customer_number=None if e == "phone" else c, address_id=None if e == "customer" else a))
    # Repeated refs are distinct messages; odd rows: same event time, burst on one customer.
    for j in range(n + 1, n + 40):
        out.append(dict(seq=j, entity="customer", ref=f"r{j}", event_ts=1000 + n, customer_number=10000,
                        address_id=None))
    return out


def spark_joins(spark, changes, chunk):
    f = changes_frame(spark, changes)
    joined = enrich.address_phones(f["address"], f["phone"], chunk=chunk)
    facts = enrich.customer_facts(f["customer"], joined, chunk=chunk)
    # Small chunks come with small blocks of phones, so that lists span several.
    return f, *(enrich.with_phone_refs(rows, f["phone"], block=min(chunk, enrich.PHONE_BLOCK)) for rows in (joined, facts))


def fact_rows(df):
    return sorted((r["ref"], r["customer_number"], r["customer_ref"], r["address_id"], r["address_ref"],
                   tuple(r["phone_refs"])) for r in df.collect())


def model_fact_rows(rows):
    return sorted((r["ref"], r["customer_number"], r["customer_ref"], r["address_id"], r["address_ref"],
                   tuple(r["phone_refs"])) for r in rows)


def test_golden_default_facts(spark):
    _, joined, facts = spark_joins(spark, golden_changes(), chunk=1 << 20)
    got = {r["ref"]: (r["customer_ref"], r["address_ref"], list(r["phone_refs"])) for r in facts.collect()}
    assert got == {
        "m3": ("m3", "m2", []),
        "m4": ("m3", "m2", ["m1", "m4"]),
        "m5": ("m3", "m5", []),
        "m6": ("m6", "m5", []),
        "m8": ("m7", "m8", []),
        "m9": ("m9", "m5", []),
        "m10": ("m9", "m2", ["m1", "m4", "m10"]),
    }


def test_golden_all_addresses(spark):
    f = changes_frame(spark, golden_changes())
    joined = enrich.address_phones(f["address"], f["phone"])
    got = {(r["ref"], r["customer_number"]): [(a["address_ref"], list(a["phone_refs"])) for a in r["addresses"]]
           for r in enrich.customer_facts_all_addresses(f["customer"], joined, f["phone"]).collect()}
    assert got == {
        ("m3", 10000): [("m2", [])],
        ("m4", 10000): [("m2", ["m1", "m4"])],
        ("m5", 10000): [("m2", ["m1", "m4"]), ("m5", [])],
        ("m6", 10000): [("m2", ["m1", "m4"]), ("m5", [])],
        ("m8", 10001): [("m8", [])],
        ("m8", 10000): [("m2", ["m1", "m4"])],
        ("m9", 10000): [("m2", ["m1", "m4"])],
        ("m10", 10000): [("m2", ["m1", "m4", "m10"])],
    }


def test_orphans_and_hidden_phones(spark):
    f = changes_frame(spark, golden_changes())
    orphans = {r["ref"]: r["address_seen_later"] for r in enrich.orphan_phones(f["address"], f["phone"]).collect()}
    assert orphans == {"m1": True, "m12": False}
    hidden = {r["ref"]: r["hidden_count"] for r in enrich.hidden_phones(f["address"], f["phone"]).collect()}
    assert hidden == {"m2": 1}


@pytest.mark.parametrize("chunk", [1 << 20, 7])
def test_random_facts_match_model(spark, chunk):
    changes = random_changes(11)
    expected = model.joins(changes)
    f, joined, facts = spark_joins(spark, changes, chunk)
    assert fact_rows(facts) == model_fact_rows(expected["customer_facts"])
    got_ap = sorted((r["ref"], r["address_ref"], tuple(r["phone_refs"])) for r in joined.collect())
    assert got_ap == sorted((r["ref"], r["address_ref"], tuple(r["phone_refs"])) for r in expected["address_phones"])
    got_pl = sorted((r["ref"], tuple(r["phone_refs"])) for r in enrich.phone_lists(f["phone"], chunk, block=min(chunk, 1024)).collect())
    assert got_pl == sorted((r["ref"], tuple(r["phone_refs"])) for r in expected["phone_lists"])


@pytest.mark.parametrize("chunk", [1 << 20, 5])
def test_random_all_address_facts_match_model(spark, chunk):
    changes = random_changes(5, n=200)
    f = changes_frame(spark, changes)
    joined = enrich.address_phones(f["address"], f["phone"])
    got = sorted((r["ref"], r["customer_number"], r["customer_ref"],
                  tuple((a["address_id"], a["address_ref"], tuple(a["phone_refs"])) for a in r["addresses"]))
                 for r in enrich.customer_facts_all_addresses(f["customer"], joined, f["phone"], chunk=chunk).collect())
    want = sorted((r["ref"], r["customer_number"], r["customer_ref"],
                   tuple((a, ar, tuple(p)) for a, ar, p in r["addresses"]))
                  for r in model.all_address_facts(changes))
    assert got == want


@pytest.mark.parametrize("chunk", [1 << 20, 3])
def test_owner_changes_match_previous_version(spark, chunk):
    changes = random_changes(21, n=200)
    f = changes_frame(spark, changes)
    got = sorted((r["ref"], r["old_customer_number"], r["new_customer_number"])
                 for r in enrich.owner_changes(f["address"], chunk=chunk).collect())
    last, want = {}, []
    for c in sorted((c for c in changes if c["entity"] == "address"), key=lambda c: c["seq"]):
        prev = last.get(c["address_id"])
        if prev is not None and prev != c["customer_number"]:
            want.append((c["ref"], prev, c["customer_number"]))
        last[c["address_id"]] = c["customer_number"]
    assert got == sorted(want)


@pytest.mark.parametrize("chunk", [1 << 20, 4])
def test_hidden_phones_match_model(spark, chunk):
    changes = random_changes(31, n=250)
    f = changes_frame(spark, changes)
    got = sorted((r["ref"], r["hidden_count"]) for r in enrich.hidden_phones(f["address"], f["phone"], chunk).collect())
    seen, want, phones_before = {}, [], {}
    for c in sorted(changes, key=lambda c: c["seq"]):
        if c["entity"] == "phone":
            phones_before[c["address_id"]] = phones_before.get(c["address_id"], 0) + 1
        seen[c["ref"]] = phones_before.get(c["address_id"], 0)
    for ap in model.joins(changes)["address_phones"]:
        if not ap["phone_refs"] and seen[ap["ref"]] > 0:
            want.append((ap["ref"], seen[ap["ref"]]))
    assert got == sorted(want)


def test_lists_of_owned_addresses_are_not_gathered_again_for_each_fact(spark):
    # Changes made up for the test.
    frames = changes_frame(spark, [
        {"ref": "p1", "entity": "phone", "seq": 1, "event_ts": 1, "address_id": 1},
        {"ref": "a1", "entity": "address", "seq": 2, "event_ts": 2, "address_id": 1, "customer_number": 10},
        {"ref": "p2", "entity": "phone", "seq": 3, "event_ts": 3, "address_id": 1},
        {"ref": "c1", "entity": "customer", "seq": 4, "event_ts": 4, "customer_number": 10}])
    addresses, phones = frames["address"], frames["phone"].drop("customer_number")
    found = enrich.customer_facts_all_addresses(
        frames["customer"].drop("address_id"), enrich.address_phones(addresses, phones), phones)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "phone_refs" in line]
    assert [(r["ref"], [(a["address_ref"], a["phone_refs"]) for a in r["addresses"]]) for r in found.collect()] == [("c1", [("a1", ["p1", "p2"])])]
