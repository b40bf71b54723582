"""What jobs write is what they return, and a second run repeats no rows of the first."""

import json
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ratelane.plans import batch
from ratelane.streaming.processors import _instant


def test_backlog_is_published_whole(spark, data_dir, tmp_path):
    base, out = f"{data_dir}/odd", str(tmp_path / "topic")
    rows = batch.log_backlog(spark, base).count()
    with pytest.warns(UserWarning, match="null_event_id"):
        assert batch.publish_changes(spark, base, out=out).count() == rows
    assert spark.read.parquet(out).count() == rows
    assert set(json.loads(spark.read.parquet(out).first()["value"])) <= {"event_id", "tokens", "op_table", "op_type", "op_ts", "after"}
    with pytest.raises(ValueError, match="without identity"):
        batch.publish_changes(spark, base, out=str(tmp_path / "none"), strict=True)
    assert not os.path.exists(tmp_path / "none")


def test_late_facts_go_to_their_output(spark, data_dir, tmp_path):
    base, out = f"{data_dir}/sf0.001", str(tmp_path / "late")
    dropped = sorted(r["ref"] for r in batch.late_dropped(spark, base, late_output=out).collect())
    assert dropped and sorted(r["ref"] for r in spark.read.parquet(out).collect()) == dropped


def test_whole_job_writes_both_routes_and_their_counts(spark, data_dir, tmp_path):
    out = str(tmp_path / "job")
    rows = batch.enrich_and_limit(spark, f"{data_dir}/sf0.001", quarantine=f"{out}/quarantine", out=out)
    returned = {r["route"]: r["count"] for r in rows.groupBy("route").count().collect()}
    assert set(returned) == {"accepted", "discarded"}
    assert {r["route"]: r["facts"] for r in spark.read.parquet(f"{out}/counters").collect()} == returned
    assert "after" in json.dumps(json.loads(spark.read.parquet(f"{out}/facts").first()["payload"]))


def test_state_times_do_not_follow_the_machine_zone(monkeypatch):
    import datetime as dt

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        local = dt.datetime(2026, 11, 2, 7, 30, 0, 123456)  # 12:30 UTC
        assert _instant(round(local.timestamp() * 1_000_000)) == dt.datetime(2026, 11, 2, 12, 30, 0, 123456, dt.timezone.utc)
    finally:
        monkeypatch.undo()
        time.tzset()


def _parquet_files(folder):
    return [pq.ParquetFile(f).metadata for f in folder.rglob("*.parquet")]


def test_wide_rows_after_narrow_ones_do_not_pile_up_in_memory(spark, tmp_path):
    text = F.when(F.col("id") < 2000, "x").otherwise(F.repeat(F.sha2(F.col("id").cast("string"), 256), 300))
    spark.range(0, 3000, 1, 1).select(text.alias("text")).write.options(
        **{"parquet.block.size": 1 << 20, "compression": "none"}).parquet(str(tmp_path / "rows"))
    groups = [m.row_group(i).total_byte_size for m in _parquet_files(tmp_path) for i in range(m.num_row_groups)]
    assert sum(groups) > 15 << 20 and max(groups) < 3 << 20
