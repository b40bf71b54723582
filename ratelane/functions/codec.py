"""JSON codec of change messages: validation, typed decoding and fact encoding.

Message bodies are parsed once into Spark's VARIANT type and every check or
field extraction then navigates the binary variant, so the whole codec runs
as JVM expressions; no Python touches a row.

Validation assigns each message the first reason that applies:

* ``malformed``: body null, empty, not UTF-8, not JSON or not a JSON object;
* ``missing_after``: no row image, or a null one;
* ``unknown_field``: the image has a key outside its entity's fields (names
  are case-sensitive);
* ``bad_type``: the image is not an object, ``tokens`` is neither an object
  nor null, an envelope text field holds an object or array, or an image field
  has the wrong type. Integer fields take JSON numbers (truncated toward zero)
  and strings of an optional sign and digits, within 32 or 64 bits; text
  fields take strings, numbers and booleans;
* ``null_key``: a field the joins key on is absent or null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelane.functions.schemas import (
    BIGINT_FIELDS,
    ENTITIES,
    ENVELOPE_TEXT_FIELDS,
    FIELDS,
    INT_FIELDS,
    JOB_TOKEN_KEYS,
    KEY_FIELDS,
    PRODUCER_TOKEN_KEYS,
    spark_type,
)

# Every image field of any entity, first-seen order.
ALL_FIELDS = tuple(dict.fromkeys(f for e in ENTITIES for f in FIELDS[e]))

_NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_DIGITS = r"^[+-]?[0-9]+\z"
# A member up to the number it holds: of an object in the body, and of the body itself.
# Texts and other members are stepped over whole.
_TEXT = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r'"%s"\s*:\s*(-?[0-9][0-9.eE+-]*)'
_MEMBER_NUMBER = r'"%s"\s*:\s*\{(?:[^"{}]++|' + _TEXT + ")*?" + _NUMBER
_BODY_NUMBER = r'^\s*\{(?:[^"{}]++|' + _TEXT + r'|\{(?:[^"{}]++|' + _TEXT + r")*+\})*?" + _NUMBER


def _kind(v: Column) -> Column:
    """JSON kind of a variant value: 'VOID' for JSON null, null when absent."""
    return F.schema_of_variant(v)


def _kind_at(body: Column, path: str) -> Column:
    """``_kind`` of what lies at ``path``; of an object only 'OBJECT', without the kinds of its members."""
    return F.when(F.try_variant_get(body, path, "map<string,variant>").isNotNull(), "OBJECT").otherwise(
        _kind(F.try_variant_get(body, path, "variant")))


def _is_container(kind: Column) -> Column:
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")


def _text_value(text: Column, kind: Column, pattern: Column) -> Column:
    """Text of a variant value. Variants normalize fractions, exponents and -0; the text keeps a number as it was sent."""
    changed = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT") | (_is_number(kind) & (text == "0"))
    return F.when(changed, F.coalesce(F.nullif(F.call_function("regexp_extract", F.col("value"), pattern, F.lit(1)), F.lit("")), text)).otherwise(text)


def _for_entity(values: dict[str, Column], otherwise: Column | None = None) -> Column:
    """CASE over the row's entity."""
    out = None
    for entity, value in values.items():
        cond = F.col("entity") == F.lit(entity)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out if otherwise is None else out.otherwise(otherwise)


def _members(entries: Column, pattern: Callable[[Column], Column], integers: bool = False, texts: bool = True) -> Column:
    """Typed members of an object, by name: ``text``, ``number`` (integer fields only), ``container`` and ``fits``.

    ``entries`` holds names and variants. One small function reads every member in
    turn; an expression for each field would outgrow what the JVM compiles. Without ``texts``
    all texts are null, and only texts that must hold an integer are read.
    """
    read = F.transform(entries, lambda e: F.struct(
        e["key"].alias("key"), e["value"].alias("raw"), _kind(e["value"]).alias("kind"),
        *([e["value"].try_cast("string").alias("text")] if texts else [])))

    def typed(e: Column) -> Column:
        key, kind = e["key"], e["kind"]
        text = e["text"] if texts else e["raw"].try_cast("string")
        container = F.coalesce(_is_container(kind), F.lit(False))
        shown = F.when(~container, _text_value(text, kind, pattern(key))) if texts else F.lit(None).cast("string")
        if not integers:
            return F.struct(key.alias("key"), F.struct(shown.alias("text"), container.alias("container")).alias("value"))

        def number(target: str) -> Column:
            return (F.when(_is_number(kind), e["raw"].try_cast(target))
                    .when((kind == "STRING") & text.rlike(_DIGITS), text.try_cast(target)).cast("bigint"))

        whole = F.when(key.isin(*BIGINT_FIELDS), number("bigint")).when(key.isin(*INT_FIELDS), number("int"))
        absent = kind.isNull() | (kind == "VOID")
        fits = absent | F.when(key.isin(*BIGINT_FIELDS, *INT_FIELDS), whole.isNotNull()).otherwise(~container)
        return F.struct(key.alias("key"), F.struct(shown.alias("text"), whole.alias("number"), fits.alias("fits")).alias("value"))

    return F.map_from_entries(F.transform(read, typed))


def _number_in(member: str) -> Callable[[Column], Column]:
    """The pattern of a number that the object ``member`` holds under a name."""
    before, after = (_MEMBER_NUMBER % (member, "\0")).split("\0")
    return lambda name: F.concat(F.lit(before), name, F.lit(after))


def _number_in_body(name: Column) -> Column:
    before, after = (_BODY_NUMBER % "\0").split("\0")
    return F.concat(F.lit(before), name, F.lit(after))


def inspect_changes(changes: DataFrame, keys_only: bool = False) -> DataFrame:
    """Parse every message body and attach its reject reason and typed fields.

    ``changes`` needs ``entity`` and ``value`` (UTF-8 text or null). Adds
    ``reason`` (null for a valid message), the envelope columns, the two token
    values under either spelling, ``token_keys`` and one upper-case column per
    image field of any entity (null where the entity has no such field).

    The members of the body, its image and its tokens are read once per row into
    three small maps; reason and columns are looked up there. With ``keys_only`` the
    message is checked in the same way, but only ``reason`` and the fields that the joins
    key on are added, and no text is decoded.
    """
    value = F.col("value")
    # The parser skips what follows a complete value. Inside an array that ends with
    # a hash of the body, trailing content changes the second element or breaks the syntax.
    mark = F.xxhash64(value)
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), mark.cast("string"), F.lit("]")))
    parsed = changes.withColumn("_pair", pair).withColumn("_body", F.when(
        F.try_variant_get("_pair", "$[1]", "long") == mark, F.try_variant_get("_pair", "$[0]", "variant"))).drop("_pair")
    body = F.col("_body")
    envelope = F.array(*[F.struct(F.lit(n).alias("key"), F.try_variant_get(body, f"$.{n}", "variant").alias("value"))
                         for n in ENVELOPE_TEXT_FIELDS])
    read = fence(parsed.select(
        *changes.columns,
        _kind_at(body, "$").alias("_body_kind"),
        _kind_at(body, "$.after").alias("_after_kind"),
        _kind_at(body, "$.tokens").alias("_tokens_kind"),
        _members(F.map_entries(F.try_variant_get(body, "$.after", "map<string,variant>")), _number_in("after"), integers=True,
                 texts=not keys_only).alias("_image"),
        *([] if keys_only else [_members(F.map_entries(F.try_variant_get(body, "$.tokens", "map<string,variant>")), _number_in("tokens")).alias("_tokens")]),
        _members(envelope, _number_in_body, texts=not keys_only).alias("_envelope"),
    ))
    image, tokens = F.col("_image"), F.col("_tokens")

    def typed(field: str) -> Column:
        if field in BIGINT_FIELDS or field in INT_FIELDS:
            return image.getItem(field)["number"].cast(spark_type(field))
        return image.getItem(field)["text"]

    known = _for_entity({e: F.array(*[F.lit(f) for f in FIELDS[e]]) for e in ENTITIES})
    unknown = F.size(F.array_except(F.map_keys(image), known)) > 0
    # No other fields than the entity's are left where this counts.
    fields_bad = F.coalesce(F.exists(F.map_values(image), lambda m: ~m["fits"]), F.lit(False))
    env_bad = F.exists(F.map_values("_envelope"), lambda m: m["container"])
    key_null = _for_entity({e: _any_true([typed(f).isNull() for f in KEY_FIELDS[e]]) for e in ENTITIES})
    after_kind = F.col("_after_kind")
    tokens_kind = F.col("_tokens_kind")
    tokens_ok = tokens_kind.isNull() | (tokens_kind == "VOID") | tokens_kind.startswith("OBJECT")
    reason = (
        F.when(F.col("_body_kind").isNull() | ~F.col("_body_kind").startswith("OBJECT"), "malformed")
        .when(after_kind.isNull() | (after_kind == "VOID"), "missing_after")
        .when(after_kind.startswith("OBJECT") & unknown, "unknown_field")
        .when(~after_kind.startswith("OBJECT") | ~tokens_ok | env_bad | fields_bad, "bad_type")
        .when(key_null, "null_key")
    )
    if keys_only:
        keys = dict.fromkeys(f for e in ENTITIES for f in KEY_FIELDS[e])
        return read.select(*changes.columns, reason.alias("reason"), *[typed(f).alias(f) for f in keys])
    return read.select(
        *changes.columns,
        reason.alias("reason"),
        *[F.col("_envelope").getItem(n)["text"].alias(n) for n in ENVELOPE_TEXT_FIELDS],
        *[F.coalesce(tokens.getItem(job)["text"], tokens.getItem(producer)["text"]).alias(name)
          for name, job, producer in zip(("last_upd_date", "source_sys"), JOB_TOKEN_KEYS, PRODUCER_TOKEN_KEYS)],
        F.map_keys(tokens).alias("token_keys"),
        *[typed(f).alias(f) for f in ALL_FIELDS],
    )


def fence(df: DataFrame) -> DataFrame:
    """Stop predicate push-down at this point of the plan.

    Catalyst pushes filters through projections by substituting each alias
    with its expression; above a large projection that repeats the JSON parse
    in the predicate. A one-element ``inline`` is a Generate node, which a
    filter on its outputs cannot pass, so the parse happens once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _any_true(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def decoded_select(entity: str) -> list[Column]:
    """Columns of a decoded change row of one entity, after ``inspect_changes``."""
    return [
        F.col("event_id"), F.col("last_upd_date"), F.col("source_sys"),
        F.col("op_table"), F.col("op_type"), F.col("op_ts"),
        *[F.col(f).alias(f.lower()) for f in FIELDS[entity]],
    ]


# ---------------------------------------------------------------- encoding


def envelope_struct(entity: str, prefix: str = "") -> Column:
    """The job's envelope of a decoded change as a struct, upper-case image fields.

    Tokens are written under the job's names; values come from either input
    spelling (already merged when decoding). A message without a tokens
    object (column ``tokens_present`` false) gets ``tokens: null``.
    """
    p = prefix
    tokens = F.struct(
        F.col(f"{p}last_upd_date").alias(JOB_TOKEN_KEYS[0]),
        F.col(f"{p}source_sys").alias(JOB_TOKEN_KEYS[1]),
    )
    return F.struct(
        F.col(f"{p}event_id").alias("event_id"),
        F.when(F.col(f"{p}tokens_present"), tokens).alias("tokens"),
        F.col(f"{p}op_table").alias("op_table"),
        F.col(f"{p}op_type").alias("op_type"),
        F.col(f"{p}op_ts").alias("op_ts"),
        F.struct(*[F.col(f"{p}{f.lower()}").alias(f) for f in FIELDS[entity]]).alias("after"),
    )


def to_json_keep_nulls(col: Column) -> Column:
    """JSON text of a struct with null fields written as null."""
    return F.to_json(col, {"ignoreNullFields": "false"})
