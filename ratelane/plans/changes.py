"""The validated, arrival-ordered change log every job starts from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelane.functions.codec import decoded_select, inspect_changes
from ratelane.functions.schemas import FIELDS
from ratelane.session import apply_job_conf, materialize
from ratelane.sources.topics import SLICE_MS, messages_text, order_changes, read_archives, read_changes

# Columns of the decoded change rows of each entity (besides the image fields).
_HEAD = ("ref", "seq", "event_ts")
# What joins, limiter and reports on arrivals read of a message.
_KEYS = ("ref", "entity", "topic", "partition", "offset", "event_ts", "ingested_at", "seq", "reason",
         "CUSTOMER_NUMBER", "ADDRESS_ID")


class ChangeLog:
    """Distinct messages of the three topics with ``seq``, reject reason and typed fields.

    The log is materialized once (see ``session.materialize``): every join,
    limiter and report reads it instead of re-parsing the topic archives. With
    ``fields=False`` it holds only what these need (keys, times and reject
    reason), for jobs that return no decoded fields.
    """

    def __init__(self, spark: SparkSession, base: str, slice_ms: int = SLICE_MS,
                 materialized: bool = True, fields: bool = True):
        apply_job_conf(spark)
        self.spark = spark
        self.base = base
        self.slice_ms = slice_ms
        self.materialized = materialized
        self.fields = fields
        # Derived tables a job may materialize once and share between its steps.
        self.facts: DataFrame | None = None

    @cached_property
    def log(self) -> DataFrame:
        """Built on first use, so that reports on arrivals alone never plan the decoding of bodies.

        Messages are put in arrival order first. Bodies are parsed after that
        shuffle, so that copies are never parsed and a topic stored in few
        large files is parsed by as many tasks as the shuffle has.
        """
        raw = read_archives(self.spark, self.base)
        log = inspect_changes(order_changes(messages_text(raw), self.slice_ms, keys=raw), keys_only=not self.fields).drop("value")
        if not self.fields:
            log = log.select(*_KEYS)
        return materialize(log) if self.materialized else log

    def messages(self) -> DataFrame:
        """All distinct messages, valid or not, with their text bodies."""
        return read_changes(self.spark, self.base, self.slice_ms).select(
            "ref", "topic", "partition", "offset", "value", "event_ts", "ingested_at", "seq")

    def arrivals(self) -> DataFrame:
        """All distinct messages without bodies: topic, times and arrival position.

        Taken from the materialized log when there is one; otherwise ordered
        straight from the archives without parsing any body.
        """
        cols = ("ref", "topic", "partition", "offset", "event_ts", "ingested_at", "seq")
        if self.materialized:
            return self.log.select(*cols)
        return read_changes(self.spark, self.base, self.slice_ms).select(*cols)

    def rejected(self) -> DataFrame:
        return self.log.filter(F.col("reason").isNotNull()).select(
            "ref", "topic", "partition", "offset", "seq", "reason")

    def valid(self) -> DataFrame:
        return self.log.filter(F.col("reason").isNull())

    def decoded(self, entity: str) -> DataFrame:
        """Typed change rows of one entity; lower-case image columns."""
        return self.valid().filter(F.col("entity") == entity).select(*_HEAD, *decoded_select(entity))

    def envelopes(self, entity: str) -> DataFrame:
        """Decoded rows of one entity plus ``tokens_present``, for rendering envelopes."""
        return self.valid().filter(F.col("entity") == entity).select(
            *_HEAD, *decoded_select(entity), F.col("token_keys").isNotNull().alias("tokens_present"))

    def keys(self, entity: str) -> DataFrame:
        """Slim valid changes of one entity: ref, seq, event_ts and the join keys."""
        cols = {"customer": ["customer_number"], "address": ["address_id", "customer_number"],
                "phone": ["address_id"]}[entity]
        return self.valid().filter(F.col("entity") == entity).select(
            *_HEAD, *[F.col(c.upper()).alias(c) for c in cols])


def image_columns(entity: str) -> list[str]:
    return [f.lower() for f in FIELDS[entity]]
