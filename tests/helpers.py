"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

UTC = dt.timezone.utc


def ts(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC)


def changes_frame(spark, changes):
    """Slim changes (dicts with seq, entity, ref, event_ts seconds, customer_number, address_id)."""
    rows = [(c["ref"], c["entity"], c["seq"], ts(c["event_ts"]), c.get("customer_number"), c.get("address_id"))
            for c in changes]
    df = spark.createDataFrame(rows, "ref string, entity string, seq bigint, event_ts timestamp, "
                                     "customer_number bigint, address_id bigint")
    return {e: df.filter(F.col("entity") == e).drop("entity") for e in ("customer", "address", "phone")}


def epoch(value) -> float | None:
    return None if value is None else value.timestamp()
