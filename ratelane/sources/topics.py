"""Reading the change topics.

A topic archive holds the columns a message-topic reader returns plus the time
the broker accepted each message. The job reads each topic from its earliest
offset with a fixed schema. Archive rows equal in (topic, partition, offset)
are copies of one message and count once.

Every message gets ``seq``, its 1-based arrival position over all three topics
together: ascending ``ingested_at``, then topic (customer, address, phone),
partition and offset. All order-dependent operators order by ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelane.functions.schemas import ENTITIES, ENTITY_RANK, MESSAGE_SCHEMA
from ratelane.operators.ordering import dense_positions

# Arrival time that one task numbers; a second's burst is spread over many.
SLICE_MS = 10
ARRIVAL_ORDER = ("ingested_at", "entity_rank", "partition", "offset")


def archive_path(base: str, entity: str) -> str:
    return f"{base}/{entity}_msgs.parquet"


def read_archive(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """One topic archive with the fixed transport schema and its entity tag."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields]
    return (
        spark.read.parquet(path)
        .select(*cols)
        .withColumn("entity", F.lit(entity))
        .withColumn("entity_rank", F.lit(ENTITY_RANK[entity]))
    )


def read_archives(spark: SparkSession, base: str) -> DataFrame:
    """The three topic archives under ``base``, unioned, copies included.

    Bodies are parsed split by split where they are read, at any size.
    """
    customer, *others = (read_archive(spark, archive_path(base, e), e) for e in ENTITIES)
    for frame in others:
        customer = customer.unionByName(frame)
    return customer


def messages_text(raw: DataFrame) -> DataFrame:
    """Messages with the body as UTF-8 text (null if null or not UTF-8); copies kept."""
    return raw.select(
        F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("ref"),
        "entity", "entity_rank", "topic", "partition", "offset",
        F.try_validate_utf8(F.col("value").cast("string")).alias("value"),
        F.col("timestamp").alias("event_ts"),
        "ingested_at",
    )


def order_changes(messages: DataFrame, slice_ms: int = SLICE_MS, keys: DataFrame | None = None) -> DataFrame:
    """Drop archive copies and attach the dense arrival position ``seq``.

    Messages are numbered within slices of ``slice_ms`` milliseconds of arrival time;
    copies of a message share its arrival time and are adjacent in arrival
    order, so they are removed in the same pass. ``keys`` may give the same
    messages with only their arrival columns, to count slices cheaply.
    """
    chunk = F.floor(F.unix_micros("ingested_at") / F.lit(slice_ms * 1000)).cast("long")
    return dense_positions(messages, ARRIVAL_ORDER, chunk, "seq",
                           distinct_on=("entity_rank", "partition", "offset"), counts_from=keys)


def read_changes(spark: SparkSession, base: str, slice_ms: int = SLICE_MS) -> DataFrame:
    """The arrival-ordered message log of the three topics under ``base``.

    Columns: ref, entity, entity_rank, topic, partition, offset, value,
    event_ts, ingested_at, seq.
    """
    return order_changes(messages_text(read_archives(spark, base)), slice_ms)


def read_backlog(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/customer_backlog.parquet")
