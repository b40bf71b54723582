from helpers import ts
from pyspark.sql import functions as F

from ratelane.operators import snapshots
from ratelane.plans import batch

COLS = "customer_number bigint, ref string, seq bigint, event_ts timestamp, customer_name string, " \
       "customer_tier_code string, district int, sales_route int, delivery_instr string"


def changes(spark, rows):
    return spark.createDataFrame(
        [(c, f"m{s}", s, ts(1000 + s), name, None, None, None, None) for c, s, name in rows], COLS)


def table(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_slices_equals_latest_and_rerun_is_idempotent(spark):
    # Two slices in arrival order; customer 1 changes in both, the hot customer 2 repeatedly.
    first = [(1, 1, "a"), (2, 2, "x"), (2, 3, None), (3, 4, "c")]
    second = [(2, 5, "y"), (1, 6, None), (2, 7, "z"), (4, 8, "d")]
    snap = snapshots.merge_customer_snapshot(None, changes(spark, first))
    snap = snapshots.merge_customer_snapshot(snap, changes(spark, second))
    want = table(snapshots.latest_customers(changes(spark, first + second)))
    assert table(snap) == want
    again = snapshots.merge_customer_snapshot(snap, changes(spark, second))
    assert table(again) == want
    older = snapshots.merge_customer_snapshot(snap, changes(spark, first))
    assert table(older) == want


def test_latest_version_keeps_null_fields(spark):
    latest = {r["customer_number"]: r for r in snapshots.latest_customers(
        changes(spark, [(1, 1, "a"), (1, 2, None)])).collect()}
    assert latest[1]["customer_name"] is None and latest[1]["versions"] == 2 and latest[1]["ref"] == "m2"


def test_later_facts_are_merged_into_the_stored_table(spark, data_dir, tmp_path):
    base, early = f"{data_dir}/sf0.001", f"{tmp_path}/early"
    half = spark.read.parquet(f"{base}/customer_msgs.parquet").agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    for name in ("customer_msgs", "address_msgs", "phone_msgs"):
        spark.read.parquet(f"{base}/{name}.parquet").filter(F.col("ingested_at") <= half).write.parquet(f"{early}/{name}.parquet")
    whole = set(map(str, batch.current_customer_facts(spark, base).collect()))
    first = set(map(str, batch.current_customer_facts(spark, early, f"{tmp_path}/first").collect()))
    merged = set(map(str, batch.current_customer_facts(spark, base, f"{tmp_path}/second", f"{tmp_path}/first").collect()))
    again = set(map(str, batch.current_customer_facts(spark, base, f"{tmp_path}/third", f"{tmp_path}/second").collect()))
    assert merged == again == whole and first and first != whole


def test_slices_of_any_length_give_the_latest_customers(spark, data_dir):
    columns = [*batch.latest_customers(spark, f"{data_dir}/odd").columns]
    rows = lambda df: set(map(str, df.select(*columns).collect()))
    want = rows(batch.latest_customers(spark, f"{data_dir}/odd"))
    assert want and rows(batch.upsert_customer_snapshot(spark, f"{data_dir}/odd", slice_hours=24 * 30)) == want
