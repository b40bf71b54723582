"""Histories and field changes against plain Python; message outcomes against the limiter's own rows."""

import json

import pytest
from helpers import ts

from ratelane.functions.schemas import FIELDS, spark_type
from ratelane.operators import audit, snapshots
from ratelane.plans import batch


def versions(spark, entity, rows):
    """Decoded changes made up for the test: (key, seq, event seconds, values of the fields after the key)."""
    fields = [f.lower() for f in FIELDS[entity]]
    schema = "ref string, seq bigint, event_ts timestamp, " + ", ".join(
        f"{f} {spark_type(f.upper()).simpleString()}" for f in fields)
    return spark.createDataFrame([(f"{entity[0]}{s}", s, ts(t), k, *v, *[None] * (len(fields) - 1 - len(v)))
                                  for k, s, t, v in rows], schema)


CUSTOMERS = [(1, 1, 100, ["a"]), (1, 2, 9000, ["b"]), (1, 3, 5000, ["a"]), (1, 4, 9000, ["c"]), (1, 5, 9500, ["c"]),
             (1, 6, 20000, ["a"]), (2, 7, 50, [None]), (2, 8, 60, [""]), (2, 9, 70, [None])]


@pytest.mark.parametrize("seconds", [3600, 10])
def test_history_orders_versions_by_event_time(spark, seconds):
    got = snapshots.customer_history(versions(spark, "customer", CUSTOMERS), seconds).collect()
    rows = sorted((r["customer_number"], r["valid_from"].timestamp(), r["valid_to"] and r["valid_to"].timestamp(), r["ref"],
                   r["customer_name"]) for r in got)
    assert rows == [(1, 100, 9000, "c1", "a"), (1, 9000, 20000, "c4", "c"), (1, 20000, None, "c6", "a"),
                    (2, 50, 60, "c7", None), (2, 60, 70, "c8", ""), (2, 70, None, "c9", None)]


@pytest.mark.parametrize("chunk", [1 << 20, 2])
def test_field_changes_name_old_and_new_values(spark, chunk):
    addresses = versions(spark, "address", [(1, 10, 0, [7, "x"]), (1, 11, 0, [8, "x "]), (1, 12, 0, [8, "x "])])
    got = audit.field_changes(versions(spark, "customer", CUSTOMERS), addresses, chunk).collect()
    assert sorted((r["seq"], r["entity"], r["entity_id"], r["field"], r["old_value"], r["new_value"]) for r in got) == [
        (2, "customer", 1, "CUSTOMER_NAME", "a", "b"), (3, "customer", 1, "CUSTOMER_NAME", "b", "a"),
        (4, "customer", 1, "CUSTOMER_NAME", "a", "c"), (6, "customer", 1, "CUSTOMER_NAME", "c", "a"),
        (8, "customer", 2, "CUSTOMER_NAME", None, ""), (9, "customer", 2, "CUSTOMER_NAME", "", None),
        (11, "address", 1, "ADDRESS1", "x", "x "), (11, "address", 1, "CUSTOMER_NUMBER", "7", "8")]


def test_every_message_has_an_outcome_and_held_back_facts_are_resent(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    fired, per_fact = batch.late_refire(spark, base).collect(), {}
    for r in fired:
        per_fact.setdefault(r["ref"], [0, 0])[r["route"] == "discarded"] += 1
    traced = {r["ref"]: r for r in batch.trace_messages(spark, base).collect()}
    assert len(traced) == batch.read_changes(spark, base).count()
    assert {k: [r["accepted"], r["discarded"]] for k, r in traced.items() if r["accepted"] + r["discarded"]} == per_fact
    late = {r["ref"] for r in batch.late_dropped(spark, base).collect()}
    assert {k for k, r in traced.items() if r["outcome"] == "late"} == late
    assert {r["outcome"] for r in traced.values()} <= {"rejected", "orphan", "unjoined", "late", "accepted", "discarded"}

    customers = {}
    for r in sorted(batch.customer_facts(spark, base).collect(), key=lambda r: r["seq"]):
        customers.setdefault(r["customer_number"], []).append(r["ref"])
    want = {}
    for number, refs in customers.items():
        passed = [i for i, ref in enumerate(refs) if per_fact.get(ref, [0])[0]]
        if not passed or passed[-1] < len(refs) - 1:
            want[number] = (refs[-1], "discarded" if refs[-1] in per_fact else "late", refs[passed[-1]] if passed else None,
                            len(refs) - 1 - (passed[-1] if passed else -1))
    out = str(tmp_path / "resent")
    sent = batch.resend_suppressed_facts(spark, base, out).collect()
    assert want and {r["customer_number"]: (r["ref"], r["cause"], r["delivered_ref"], r["missed"]) for r in sent} == want
    assert sorted(r["value"] for r in spark.read.parquet(out).collect()) == sorted(r["payload"] for r in sent)
    assert all(json.loads(r["payload"])["customer"]["after"]["CUSTOMER_NUMBER"] == r["customer_number"] for r in sent)


def test_backlog_preview_takes_the_latest_list_of_each_owner(spark):
    joined = spark.createDataFrame([(1, 5, 10, "a1", 0), (1, 9, 11, "a2", 2), (2, 7, 10, "a3", 1)],
                                   "customer_number bigint, seq bigint, address_id bigint, address_ref string, phone_count int")
    known = spark.createDataFrame([(1,), (1,)], "customer_number bigint")
    backlog = spark.createDataFrame([("e1", (1,)), ("e1", (1,)), (None, (2,)), ("e3", (3,)), ("e4", None), ("e5", (None,))],
                                    "event_id string, after struct<CUSTOMER_NUMBER:bigint>")
    got = sorted(map(tuple, audit.preview_backlog_facts(backlog, known, joined).collect()), key=str)
    assert got == [("e1", 1, False, 11, "a2", 2)] * 2 + [(None, 2, True, 10, "a3", 1)]
