"""Record layouts of the three change topics and of the customer backlog.

Every field is nullable. Integer fields are named in ``INT_FIELDS`` and
``BIGINT_FIELDS``; every other field of an image is text. Dates are text
and are never parsed.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENTITIES = ("customer", "address", "phone")

# Arrival tie-break between topics: customer before address before phone.
ENTITY_RANK = {"customer": 0, "address": 1, "phone": 2}

# Default topic names of the change topics.
DEFAULT_TOPICS = {
    "customer": "cdc-customer-01",
    "address": "cdc-address-01",
    "phone": "cdc-phone-01",
}

# Fields of the row image ("after") of each entity, in record order.
CUSTOMER_FIELDS = (
    "CUSTOMER_NUMBER", "CUSTOMER_NAME", "CUSTOMER_ADD_DATE", "TYPE_OF_CUSTOMER",
    "CUSTOMER_TIER_CODE", "DISTRICT", "SALES_ROUTE", "DEPT_IND", "CUTOFF_ID",
    "CUSTOMER_PRODUCT_LIST_ID", "DELIVERY_INSTR", "PRICE_BASIS", "ORDER_ENTRY_FORMAT",
)
ADDRESS_FIELDS = (
    "ADDRESS_ID", "CUSTOMER_NUMBER", "ADDRESS1", "ADDRESS2", "CITY", "STATE", "ZIP",
    "LOCATION_NUMBER",
)
PHONE_FIELDS = ("ADDRESS_ID", "CONTACT_NAME", "TELEPHONE_NUMBER", "TELEPHONE_TYPE")

FIELDS = {"customer": CUSTOMER_FIELDS, "address": ADDRESS_FIELDS, "phone": PHONE_FIELDS}

# 64-bit and 32-bit integer fields of the images; all others are text.
BIGINT_FIELDS = frozenset({"CUSTOMER_NUMBER", "ADDRESS_ID", "ZIP"})
INT_FIELDS = frozenset({"DISTRICT", "SALES_ROUTE", "CUTOFF_ID", "LOCATION_NUMBER"})

# Fields that key the joins; a change without them cannot be routed.
KEY_FIELDS = {
    "customer": ("CUSTOMER_NUMBER",),
    "address": ("ADDRESS_ID", "CUSTOMER_NUMBER"),
    "phone": ("ADDRESS_ID",),
}

# Text fields of the envelope around every image.
ENVELOPE_TEXT_FIELDS = ("event_id", "op_table", "op_type", "op_ts")

# Trail token names: as producers write them and as the job's records name them.
PRODUCER_TOKEN_KEYS = ("LAST_UPD_DATE", "SOURCE_SYS")
JOB_TOKEN_KEYS = ("ggsLastUpdDate", "sourceSys")


def spark_type(field: str) -> T.DataType:
    if field in BIGINT_FIELDS:
        return T.LongType()
    if field in INT_FIELDS:
        return T.IntegerType()
    return T.StringType()


def image_schema(entity: str) -> T.StructType:
    """Typed row image of one entity, upper-case names as on the wire."""
    return T.StructType([T.StructField(f, spark_type(f)) for f in FIELDS[entity]])


def decoded_columns(entity: str) -> list[tuple[str, T.DataType]]:
    """Lower-case image columns of a decoded change row."""
    return [(f.lower(), spark_type(f)) for f in FIELDS[entity]]


# Transport row of a message topic (and of the file archives standing in for it).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TOKENS_SCHEMA = T.StructType([
    T.StructField("LAST_UPD_DATE", T.StringType()),
    T.StructField("SOURCE_SYS", T.StringType()),
])

# Typed customer changes waiting to be published, in the producers' layout.
BACKLOG_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("tokens", TOKENS_SCHEMA),
    T.StructField("op_table", T.StringType()),
    T.StructField("op_type", T.StringType()),
    T.StructField("op_ts", T.StringType()),
    T.StructField("after", image_schema("customer")),
])

# Reasons a message is rejected, in the order they are tested.
REJECT_REASONS = ("malformed", "missing_after", "unknown_field", "bad_type", "null_key")
