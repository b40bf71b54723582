"""Jobs over the stored test tables, checked against DuckDB statements and the model."""

import duckdb
import pytest

import model
from ratelane.plans import batch, oracles
from ratelane.plans.changes import ChangeLog


def duck(base):
    con = duckdb.connect()
    for t in ("customer_msgs", "address_msgs", "phone_msgs", "customer_backlog"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_read_changes_matches_sql(spark, base):
    got = sorted((r["ref"], r["seq"], r["value"]) for r in batch.read_changes(spark, base).collect())
    want = sorted((r[0], r[7], r[4]) for r in duck(base).sql(oracles.READ_CHANGES_SQL).fetchall())
    assert got == want
    assert [s for _, s, _ in sorted(got, key=lambda x: x[1])] == list(range(1, len(got) + 1))


def test_ingest_lag_matches_sql(spark, base):
    got = sorted((r["topic"], r["hour_start"].timestamp(), r["messages"], r["late"], r["max_lag_ms"])
                 for r in batch.ingest_lag(spark, base).collect())
    want = sorted((r[0], r[1].timestamp(), r[2], r[3], r[4]) for r in duck(base).sql(oracles.INGEST_LAG_SQL).fetchall())
    assert got == want


def test_validate_backlog_matches_sql(spark, base):
    got = sorted(tuple(r) for r in batch.validate_backlog(spark, base).collect())
    want = sorted(tuple(r) for r in duck(base).sql(oracles.VALIDATE_BACKLOG_SQL).fetchall())
    assert got == want


def test_facts_and_limiter_match_model(spark, base):
    log = ChangeLog(spark, base)
    keys = {}
    for entity in ("customer", "address", "phone"):
        for r in log.keys(entity).collect():
            keys[r["ref"]] = dict(seq=r["seq"], entity=entity, ref=r["ref"], event_ts=r["event_ts"].timestamp(),
                                  customer_number=r["customer_number"] if entity != "phone" else None,
                                  address_id=r["address_id"] if entity != "customer" else None)
    expected = model.joins(list(keys.values()))
    facts = batch.customer_facts(spark, base)
    got = sorted((r["ref"], r["customer_ref"], r["address_ref"], tuple(r["phone_refs"])) for r in facts.collect())
    assert got == sorted((r["ref"], r["customer_ref"], r["address_ref"], tuple(r["phone_refs"]))
                         for r in expected["customer_facts"])
    rows, dropped = model.late_refire([dict(r, event_ts=r["event_ts"]) for r in expected["customer_facts"]],
                                      300, 60, 10, 30, 60)
    got = batch.late_refire(spark, base).groupBy("route").count().collect()
    assert {r["route"]: r["count"] for r in got} == {
        k: sum(1 for x in rows if x["route"] == k) for k in ("accepted", "discarded") if any(
            x["route"] == k for x in rows)}
    assert sorted(r["ref"] for r in batch.late_dropped(spark, base).collect()) == sorted(dropped)


def test_latest_customers_equals_sliced_snapshot(spark, base):
    latest = sorted(tuple(r) for r in batch.latest_customers(spark, base).collect())
    sliced = sorted(tuple(r) for r in batch.upsert_customer_snapshot(spark, base, slice_hours=7).collect())
    assert latest == sliced


def test_enrich_and_limit_fails_on_rejected_by_default(spark, base):
    with pytest.raises(ValueError):
        batch.enrich_and_limit(spark, base)
