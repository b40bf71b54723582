"""Batch jobs over stored topic history, one function per job.

Every function takes a session and the folder holding the topic archives
(``customer_msgs``, ``address_msgs``, ``phone_msgs`` and ``customer_backlog``
parquet tables) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelane.functions.schemas import BACKLOG_SCHEMA
from ratelane.operators import audit, enrich, monitor, snapshots
from ratelane.operators import limit as lim
from ratelane.operators.limit import LimiterParams
from ratelane.operators.payload import fact_documents
from ratelane.plans.changes import ChangeLog
from ratelane.session import materialize, scratch_folder
from ratelane.sources.outputs import Output


def _log(spark: SparkSession, base: str) -> ChangeLog:
    """The change log for jobs that read keys and times several times (joins, limiter): materialized once."""
    return ChangeLog(spark, base, fields=False)


def _log_with_fields(spark: SparkSession, base: str) -> ChangeLog:
    """The materialized change log for jobs that also return decoded fields or documents."""
    return ChangeLog(spark, base)


def _log_once(spark: SparkSession, base: str) -> ChangeLog:
    """The change log for single-pass reports: not materialized, Spark prunes what is unused."""
    return ChangeLog(spark, base, materialized=False)


# ------------------------------------------------------------ reading, decoding


def read_changes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct messages of the three topics in arrival order, bodies as text."""
    return _log_once(spark, base).messages()


def validate_changes(spark: SparkSession, base: str) -> DataFrame:
    """Messages the job cannot decode or key, with the first reason that applies."""
    return _log_once(spark, base).rejected()


def decode_customers(spark: SparkSession, base: str) -> DataFrame:
    return _log_once(spark, base).decoded("customer")


def decode_addresses(spark: SparkSession, base: str) -> DataFrame:
    return _log_once(spark, base).decoded("address")


def decode_phones(spark: SparkSession, base: str) -> DataFrame:
    return _log_once(spark, base).decoded("phone")


# ------------------------------------------------------------ joins


def merge_changes(spark: SparkSession, base: str) -> DataFrame:
    log = _log(spark, base)
    return enrich.merge_changes(log.keys("customer"), log.keys("address"), log.keys("phone"))


def phone_lists(spark: SparkSession, base: str) -> DataFrame:
    return enrich.phone_lists(_log_once(spark, base).keys("phone"))


def address_phones(spark: SparkSession, base: str) -> DataFrame:
    return _listed_addresses(_log(spark, base)).drop("phone_count")


def _joined(log: ChangeLog) -> DataFrame:
    return enrich.address_phones(log.keys("address"), log.keys("phone"))


def _listed_addresses(log: ChangeLog) -> DataFrame:
    return enrich.with_phone_refs(_joined(log), log.keys("phone"))


def orphan_phones(spark: SparkSession, base: str) -> DataFrame:
    log = _log(spark, base)
    return enrich.orphan_phones(log.keys("address"), log.keys("phone"))


def address_lists(spark: SparkSession, base: str) -> DataFrame:
    return enrich.address_lists(_listed_addresses(_log(spark, base)))


def facts_of(log: ChangeLog) -> DataFrame:
    """Slim customer facts (refs and the number of phones), materialized once per log: the limiter reads them several times."""
    if log.facts is None:
        log.facts = materialize(enrich.customer_facts(log.keys("customer"), _joined(log)))
    return log.facts


def customer_facts(spark: SparkSession, base: str) -> DataFrame:
    log = _log(spark, base)
    return enrich.with_phone_refs(facts_of(log), log.keys("phone")).drop("phone_count")


def customer_facts_all_addresses(spark: SparkSession, base: str) -> DataFrame:
    log = _log(spark, base)
    return enrich.customer_facts_all_addresses(log.keys("customer"), materialize(_joined(log)), log.keys("phone"))


def encode_facts(spark: SparkSession, base: str) -> DataFrame:
    """Each fact as the nested JSON document the output topics carry."""
    log = _log_with_fields(spark, base)
    return fact_documents(facts_of(log), log.envelopes("customer"), log.envelopes("address"),
                          log.envelopes("phone"))


# ------------------------------------------------------------ limiter

_FACT = ["ref", "customer_number", "seq", "event_ts"]
_PAIR = [*_FACT, "window_start", "window_end"]


def sliding_windows(spark: SparkSession, base: str, params: LimiterParams = LimiterParams()) -> DataFrame:
    params.check()
    facts = facts_of(_log(spark, base)).select(*_FACT)
    return lim.sliding_windows(facts, params.size, params.slide)


def window_counts(spark: SparkSession, base: str, params: LimiterParams = LimiterParams()) -> DataFrame:
    params.check()
    return lim.window_counts(facts_of(_log(spark, base)).select(*_FACT), params)


def route_facts(spark: SparkSession, base: str, params: LimiterParams = LimiterParams(),
                order: str = "arrival") -> DataFrame:
    """Every fact and window pair, ranked by arrival; rank <= N accepted, the rest discarded."""
    params.check()
    facts = facts_of(_log(spark, base)).select(*_FACT)
    return lim.route_facts(facts, params, order).select(*_PAIR, "rank", "route")


def limit_accepted(spark: SparkSession, base: str, params: LimiterParams = LimiterParams()) -> DataFrame:
    return route_facts(spark, base, params).filter(F.col("route") == "accepted").drop("route")


def limit_discarded(spark: SparkSession, base: str, params: LimiterParams = LimiterParams()) -> DataFrame:
    return route_facts(spark, base, params).filter(F.col("route") == "discarded").drop("route")


def limit_by_event_time(spark: SparkSession, base: str, params: LimiterParams = LimiterParams()) -> DataFrame:
    """The limiter with facts ranked by event time (ties by arrival) instead of arrival."""
    return route_facts(spark, base, params, order="event_time")


def tumbling_limit(spark: SparkSession, base: str, params: LimiterParams = LimiterParams(size=300, slide=300)
                   ) -> DataFrame:
    """One limit decision per fact: tumbling windows (slide equal to size)."""
    return route_facts(spark, base, params)


def facts_with_watermark(log: ChangeLog, params: LimiterParams) -> DataFrame:
    return materialize(lim.with_watermark(facts_of(log).select(*_FACT), params.out_of_orderness))


def watermark(spark: SparkSession, base: str, params: LimiterParams = LimiterParams()) -> DataFrame:
    params.check()
    return facts_with_watermark(_log(spark, base), params).select("ref", "seq", "event_ts", "watermark")


def late_refire(spark: SparkSession, base: str, params: LimiterParams = LimiterParams()) -> DataFrame:
    params.check()
    facts = facts_with_watermark(_log(spark, base), params)
    return lim.late_refire(facts, params).select(*_PAIR, "firing", "rank", "route")


def late_dropped(spark: SparkSession, base: str, params: LimiterParams = LimiterParams(),
                 late_output: str | None = None) -> DataFrame:
    """Facts whose windows have all expired; with ``late_output`` they are also written there."""
    params.check()
    dropped = lim.late_dropped(facts_with_watermark(_log(spark, base), params), params)
    return dropped if late_output is None else _written(dropped, late_output)


def _written(rows: DataFrame, path: str, *by: str) -> DataFrame:
    """Append ``rows`` to ``path`` and return what this run wrote, in a folder of its own."""
    out = f"{path.rstrip('/')}/run={uuid.uuid4().hex}"
    rows.write.partitionBy(*by).parquet(out)
    return rows.sparkSession.read.schema(rows.schema).parquet(out).select(*rows.columns)


def limiter_firings(spark: SparkSession, base: str, params: LimiterParams = LimiterParams()) -> DataFrame:
    """One row per window firing with its firing time and accepted and discarded counts."""
    params.check()
    return lim.firings(facts_with_watermark(_log(spark, base), params), params)


# ------------------------------------------------------------ whole job and outputs


def enforce_valid(log: ChangeLog, quarantine: str | None = None) -> None:
    """Fail on rejected messages, or with ``quarantine`` append them to that table and go on."""
    rejected = log.rejected()
    if quarantine is None:
        first = rejected.orderBy("seq").limit(1).collect()
        if first:
            r = first[0]
            raise ValueError(f"rejected message {r['ref']} ({r['reason']}); run with a quarantine table "
                             "to set such messages aside")
        return
    rejected.write.mode("append").parquet(quarantine)


def enrich_and_limit(spark: SparkSession, base: str, params: LimiterParams = LimiterParams(),
                     quarantine: str | None = None, out: str | None = None) -> DataFrame:
    """The whole job over stored history: limiter rows with re-firings, each with its fact document.

    Parameters are checked before anything is read. Rejected messages fail
    the run unless a ``quarantine`` table is given. With ``out``, accepted and
    discarded facts are written to ``out/facts`` by route and their numbers to
    ``out/counters``.
    """
    result = _rows_with_documents(_limited_documents(spark, base, params, quarantine))
    if out is None:
        return result
    result = _written(result, f"{out}/facts", "route")
    _written(result.groupBy("route").agg(F.count("*").alias("facts")), f"{out}/counters")
    return result


def _limited_documents(spark: SparkSession, base: str, params: LimiterParams, quarantine: str | None) -> DataFrame:
    """One row per fact that the limiter emits: ``ref``, its limiter rows as an array ``rows`` and its document ``json``."""
    params.check()
    log = _log_with_fields(spark, base)
    enforce_valid(log, quarantine)
    rows = lim.late_refire(facts_with_watermark(log, params), params).groupBy("ref").agg(
        F.collect_list(F.struct(*_PAIR[1:], "firing", "rank", "route")).alias("rows"))
    return fact_documents(facts_of(log).join(rows, "ref"), log.envelopes("customer"), log.envelopes("address"),
                          log.envelopes("phone"), keep=["rows"])


def _rows_with_documents(documents: DataFrame) -> DataFrame:
    return documents.select("ref", F.inline("rows"), F.col("json").alias("payload"))


def write_routes(spark: SparkSession, base: str, accepted: Output, discarded: Output, params: LimiterParams = LimiterParams(),
                 quarantine: str | None = None) -> DataFrame:
    """Send accepted and discarded fact documents to their outputs as value-only messages.

    The limiter runs once: each fact's document is materialized once, with its limiter
    rows, and both outputs read them. Files are replaced, so running again does not
    repeat rows. Returns the number of messages per route.
    """
    rows = _rows_with_documents(materialize(_limited_documents(spark, base, params, quarantine)))
    for route, output in (("accepted", accepted), ("discarded", discarded)):
        output.write(rows.filter(F.col("route") == route), "payload")
    counts = rows.groupBy("route").agg(F.count(F.lit(1)).alias("messages"))
    routes = spark.createDataFrame([("accepted",), ("discarded",)], "route string")
    return routes.join(counts, "route", "left").select("route", F.coalesce("messages", F.lit(0)).alias("messages"))


def enrich_and_limit_quarantined(spark: SparkSession, base: str,
                                 params: LimiterParams = LimiterParams()) -> DataFrame:
    """``enrich_and_limit`` into new job-owned folders, rejected messages quarantined."""
    out = scratch_folder(spark, "limited")
    return enrich_and_limit(spark, base, params, quarantine=f"{out}/quarantine", out=out)


def write_routes_to_scratch(spark: SparkSession, base: str, params: LimiterParams = LimiterParams()) -> DataFrame:
    """``write_routes`` into new job-owned folders, rejected messages quarantined."""
    out = scratch_folder(spark, "routes")
    return write_routes(spark, base, Output(f"{out}/accepted"), Output(f"{out}/discarded"), params, quarantine=f"{out}/quarantine")


def publish_changes(spark: SparkSession, base: str, topic: str = "cdc-customer-01",
                    out: str | None = None, strict: bool = False) -> DataFrame:
    """The typed customer backlog as customer-topic messages (key: event id, value: row JSON).

    With ``out`` every row is written there. Rows without an event id or customer
    number are reported first; with ``strict`` they stop the run before it writes.
    """
    msgs = audit.backlog_messages(log_backlog(spark, base), topic)
    if out is None:
        return msgs
    found = {r["reason"]: r["rows"] for r in validate_backlog(spark, base).collect()}  # one row per problem
    if bad := {k: found[k] for k in ("null_event_id", "null_key") if found.get(k)}:
        if strict:
            raise ValueError(f"backlog rows without identity: {bad}")
        warnings.warn(f"publishing backlog rows without identity: {bad}", stacklevel=2)
    return _written(msgs, out)


def publish_changes_to_scratch(spark: SparkSession, base: str) -> DataFrame:
    """``publish_changes`` into a new job-owned folder."""
    return publish_changes(spark, base, out=scratch_folder(spark, "published"))


def log_backlog(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(BACKLOG_SCHEMA).parquet(f"{base}/customer_backlog.parquet")


def validate_backlog(spark: SparkSession, base: str) -> DataFrame:
    return audit.validate_backlog(log_backlog(spark, base))


# ------------------------------------------------------------ monitoring


def limiter_counters(spark: SparkSession, base: str, params: LimiterParams = LimiterParams()) -> DataFrame:
    return monitor.limiter_counters(limiter_firings(spark, base, params))


def update_rates(spark: SparkSession, base: str, params: LimiterParams = LimiterParams()) -> DataFrame:
    return monitor.update_rates(limiter_firings(spark, base, params))


def discard_pct(spark: SparkSession, base: str, params: LimiterParams = LimiterParams()) -> DataFrame:
    return monitor.discard_pct(limiter_firings(spark, base, params))


def partition_load(spark: SparkSession, base: str, params: LimiterParams = LimiterParams()) -> DataFrame:
    return monitor.partition_load(limiter_firings(spark, base, params))


def trailing_discards(spark: SparkSession, base: str, params: LimiterParams = LimiterParams()) -> DataFrame:
    return monitor.trailing_discards(limiter_firings(spark, base, params))


def hot_customers(spark: SparkSession, base: str, params: LimiterParams = LimiterParams()) -> DataFrame:
    return monitor.hot_customers(limiter_firings(spark, base, params))


def window_fill_histogram(spark: SparkSession, base: str, params: LimiterParams = LimiterParams()) -> DataFrame:
    return monitor.window_fill_histogram(window_counts(spark, base, params))


def approx_active_customers(spark: SparkSession, base: str) -> DataFrame:
    return monitor.approx_active_customers(facts_of(_log(spark, base)))


def enrichment_sizes(spark: SparkSession, base: str) -> DataFrame:
    return monitor.enrichment_sizes(_joined(_log(spark, base)))


def lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return monitor.lag_quantiles(_log_once(spark, base).arrivals())


def ingest_lag(spark: SparkSession, base: str) -> DataFrame:
    return monitor.ingest_lag(_log_once(spark, base).arrivals())


# ------------------------------------------------------------ fact route views


def _route_counts(spark: SparkSession, base: str) -> DataFrame:
    return route_facts(spark, base).groupBy("ref", "customer_number", "seq", "event_ts").agg(
        F.count_if(F.col("route") == "accepted").cast("int").alias("accepted_windows"),
        F.count_if(F.col("route") == "discarded").cast("int").alias("discarded_windows"))


def mixed_route_facts(spark: SparkSession, base: str) -> DataFrame:
    return _route_counts(spark, base).filter(
        (F.col("accepted_windows") > 0) & (F.col("discarded_windows") > 0)).select(
        "ref", "customer_number", "accepted_windows", "discarded_windows")


def accepted_facts(spark: SparkSession, base: str) -> DataFrame:
    return _route_counts(spark, base).filter(F.col("accepted_windows") > 0).select(
        "ref", "customer_number", "seq", "event_ts", "accepted_windows")


def never_accepted_facts(spark: SparkSession, base: str) -> DataFrame:
    return _route_counts(spark, base).filter(F.col("accepted_windows") == 0).select(
        "ref", "customer_number", "seq", "event_ts",
        (F.col("accepted_windows") + F.col("discarded_windows")).alias("windows"))


# ------------------------------------------------------------ follow-up of single messages


def _emitted(log: ChangeLog, params: LimiterParams) -> DataFrame:
    return lim.emissions(facts_with_watermark(log, params), params)


def trace_messages(spark: SparkSession, base: str, params: LimiterParams = LimiterParams()) -> DataFrame:
    """Every message with its outcome, so that no update goes missing unnoticed."""
    params.check()
    log = _log(spark, base)
    return audit.trace_messages(log.log.select("ref", "topic", "seq", "reason"),
                                enrich.orphan_phones(log.keys("address"), log.keys("phone")), facts_of(log),
                                _emitted(log, params))


def resend_suppressed_facts(spark: SparkSession, base: str, out: str,
                            params: LimiterParams = LimiterParams()) -> DataFrame:
    """Resend the latest fact of every customer whose latest update was discarded or dropped as late.

    Each document is written to ``out`` as a value-only message, in a folder of this run.
    """
    params.check()
    log = _log_with_fields(spark, base)
    held = materialize(audit.suppressed_customers(facts_of(log), _emitted(log, params)))
    docs = fact_documents(held, log.envelopes("customer"), log.envelopes("address"), log.envelopes("phone"))
    rows = materialize(held.join(docs.withColumnRenamed("json", "payload"), "ref").select(
        "customer_number", "ref", "seq", "event_ts", "cause", "delivered_ref", "missed", "payload"))
    _written(rows.select(F.lit(None).cast("binary").alias("key"), F.col("payload").alias("value")), out)
    return rows


def resend_suppressed_facts_to_scratch(spark: SparkSession, base: str) -> DataFrame:
    """``resend_suppressed_facts`` into a new job-owned folder."""
    return resend_suppressed_facts(spark, base, scratch_folder(spark, "resent"))


def preview_backlog_facts(spark: SparkSession, base: str) -> DataFrame:
    """The facts that publishing the customer backlog would add; nothing is published."""
    log = _log(spark, base)
    found = audit.preview_backlog_facts(log_backlog(spark, base), log.keys("customer"), _joined(log))
    return enrich.with_phone_refs(found, log.keys("phone")).drop("phone_count")


# ------------------------------------------------------------ audits and keyed tables


def customer_history(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.customer_history(_log_with_fields(spark, base).decoded("customer"))


def field_changes(spark: SparkSession, base: str) -> DataFrame:
    log = _log_with_fields(spark, base)
    return audit.field_changes(log.decoded("customer"), log.decoded("address"))


def changes_by_op_type(spark: SparkSession, base: str) -> DataFrame:
    return audit.changes_by_op_type(_log_once(spark, base).valid())


def quarantine_counts(spark: SparkSession, base: str) -> DataFrame:
    log = _log(spark, base)
    return audit.quarantine_counts(log.rejected(), log.arrivals())


def token_spellings(spark: SparkSession, base: str) -> DataFrame:
    return audit.token_spellings(_log_once(spark, base).valid())


def producer_resends(spark: SparkSession, base: str) -> DataFrame:
    return audit.producer_resends(_log_once(spark, base).valid())


def hidden_phones(spark: SparkSession, base: str) -> DataFrame:
    log = _log(spark, base)
    return enrich.hidden_phones(log.keys("address"), log.keys("phone"))


def owner_changes(spark: SparkSession, base: str) -> DataFrame:
    log = _log_once(spark, base)
    return enrich.owner_changes(log.decoded("address"))


def latest_customers(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.latest_customers(_log_once(spark, base).decoded("customer"))


def latest_addresses(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.latest_addresses(_log_once(spark, base).decoded("address"))


def current_phone_lists(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.current_phone_lists(_log_once(spark, base).keys("phone"))


def current_customer_facts(spark: SparkSession, base: str, table: str | None = None, stored: str | None = None) -> DataFrame:
    """The latest fact of every customer, kept as a table keyed by customer_number.

    Facts are merged into the table that an earlier call wrote to ``stored`` (none
    on the first call), and the result is written to ``table``, a new folder (by
    default one under the session's checkpoint folder). The stored table stays as it
    is, so a call that failed can be repeated. Phone lists are added when it is read.
    """
    log = _log(spark, base)
    facts, table = facts_of(log), table or scratch_folder(spark, "current_facts")
    latest = snapshots.merge_current_facts(spark.read.parquet(stored), facts) if stored else snapshots.current_customer_facts(facts)
    latest.write.parquet(table)
    return enrich.with_phone_refs(spark.read.schema(latest.schema).parquet(table), log.keys("phone")).drop("phone_count")


def stale_address_facts(spark: SparkSession, base: str) -> DataFrame:
    log = _log_with_fields(spark, base)
    return snapshots.stale_address_facts(snapshots.current_customer_facts(facts_of(log)),
                                         snapshots.latest_addresses(log.decoded("address")))


def upsert_customer_snapshot(spark: SparkSession, base: str, table: str | None = None,
                             slice_hours: int = 24) -> DataFrame:
    """Merge customer changes slice by slice of arrival time into a keyed snapshot table.

    Each slice's merge is written to ``table`` (a folder; by default one under
    the session's checkpoint folder) before the next slice is merged, as a
    scheduled job would do. The result after all slices equals
    ``latest_customers``; merging a slice again changes nothing.
    """
    log = _log_with_fields(spark, base)
    changes = log.valid().filter(F.col("entity") == "customer").select(
        "ref", "seq", "event_ts", "ingested_at", *[F.col(c).alias(c.lower()) for c in (
            "CUSTOMER_NUMBER", "CUSTOMER_NAME", "CUSTOMER_TIER_CODE", "DISTRICT", "SALES_ROUTE", "DELIVERY_INSTR")])
    slice_us = slice_hours * 3600 * 1_000_000
    changes = changes.withColumn("_slice", F.floor(F.unix_micros("ingested_at") / F.lit(slice_us)).cast("long"))
    # One folder per slice, so that each merge reads its own changes only.
    sliced = scratch_folder(spark, "customer_slices")
    changes.hint("rebalance", "_slice").write.partitionBy("_slice").parquet(sliced)
    changes = spark.read.schema(changes.schema).parquet(sliced)
    slices = [r["_slice"] for r in changes.select("_slice").distinct().orderBy("_slice").collect()]
    table = table or scratch_folder(spark, "customer_snapshot")
    snapshot = None
    for i, s in enumerate(slices):
        merged = snapshots.merge_customer_snapshot(snapshot, changes.filter(F.col("_slice") == s).drop("_slice"))
        path = f"{table}/v{i:05d}"
        merged.write.mode("overwrite").parquet(path)
        snapshot = spark.read.parquet(path)
    if snapshot is None:
        return snapshots.latest_customers(changes.drop("_slice"))
    return snapshot
