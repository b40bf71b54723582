import json

import pytest
from pyspark.sql import functions as F

from ratelane.functions.codec import decoded_select, inspect_changes

# Message bodies below are made up for the test.
PHONE_CASES = [
    ('{"after":{"ADDRESS_ID":1000}}', None),
    ('{"before":{},"after":{"ADDRESS_ID":1000}}', None),
    ('{"after":{"ADDRESS_ID":"1000"}}', None),
    ('{"op_type":"DELETE","after":{"ADDRESS_ID":1000}}', None),
    ('{"tokens":{"SOURCE_SYS":"abc"},"after":{"ADDRESS_ID":1000}}', None),
    ('{"tokens":null,"after":{"ADDRESS_ID":-12.9,"TELEPHONE_NUMBER":5550112884}}', None),
    ('{"after":{"ADDRESS_ID":1000,"EXT":"1"}}', "unknown_field"),
    ('{"after":{"ADDRESS_ID":1000,"address_id":1}}', "unknown_field"),
    ('{"after":{"ADDRESS_ID":"abc"}}', "bad_type"),
    ('{"after":{"ADDRESS_ID":"02139-4307"}}', "bad_type"),
    ('{"after":{"ADDRESS_ID":""}}', "bad_type"),
    ('{"after":{"ADDRESS_ID":true}}', "bad_type"),
    ('{"after":{"ADDRESS_ID":1e30}}', "bad_type"),
    ('{"after":{"ADDRESS_ID":1,"CONTACT_NAME":{"a":1}}}', "bad_type"),
    ('{"tokens":"x","after":{"ADDRESS_ID":1}}', "bad_type"),
    ('{"op_ts":[1],"after":{"ADDRESS_ID":1}}', "bad_type"),
    ('{"after":[1]}', "bad_type"),
    ('{"after":{}}', "null_key"),
    ('{"after":{"ADDRESS_ID":null}}', "null_key"),
    ('{"after":null}', "missing_after"),
    ('{"event_id":"x"}', "missing_after"),
    ("{oops", "malformed"),
    ("", "malformed"),
    (None, "malformed"),
    ("[1,2]", "malformed"),
    ('{"after":{"ADDRESS_ID":1}} trailing', "malformed"),
]


def inspect(spark, entity, bodies):
    rows = [(f"r{i}", entity, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "ref string, entity string, value string")
    return {r["ref"]: r for r in inspect_changes(df).collect()}


def test_phone_reasons(spark):
    got = inspect(spark, "phone", [b for b, _ in PHONE_CASES])
    assert [got[f"r{i}"]["reason"] for i in range(len(PHONE_CASES))] == [r for _, r in PHONE_CASES]


def test_decoded_values(spark):
    got = inspect(spark, "phone", [b for b, _ in PHONE_CASES])
    assert got["r2"]["ADDRESS_ID"] == 1000
    assert got["r4"]["source_sys"] == "abc"
    assert got["r5"]["ADDRESS_ID"] == -12
    assert got["r5"]["TELEPHONE_NUMBER"] == "5550112884"


def test_customer_tokens_and_text_kept(spark):
    body = {"event_id": "e1", "tokens": {"ggsLastUpdDate": None, "LAST_UPD_DATE": "d", "sourceSys": "S",
                                         "SOURCE_SYS": "T", "TRAIL_SEQ": 5},
            "after": {"CUSTOMER_NUMBER": "+42", "CUSTOMER_NAME": "  Ünïcode 商会 ", "DISTRICT": 7.9,
                      "SALES_ROUTE": "2147483648", "DEPT_IND": True}}
    r = inspect(spark, "customer", [json.dumps(body)])["r0"]
    assert r["reason"] == "bad_type"  # SALES_ROUTE is beyond 32 bits
    body["after"]["SALES_ROUTE"] = "-2147483648"
    r = inspect(spark, "customer", [json.dumps(body)])["r0"]
    assert r["reason"] is None
    assert (r["last_upd_date"], r["source_sys"]) == ("d", "S")
    assert r["CUSTOMER_NUMBER"] == 42 and r["DISTRICT"] == 7 and r["SALES_ROUTE"] == -2147483648
    assert r["CUSTOMER_NAME"] == "  Ünïcode 商会 " and r["DEPT_IND"] == "true"


def test_decoded_select_names(spark):
    df = spark.createDataFrame([("r", "address", '{"after":{"ADDRESS_ID":1,"CUSTOMER_NUMBER":2,"ZIP":"02139"}}')],
                               "ref string, entity string, value string")
    row = inspect_changes(df).select(*decoded_select("address")).first()
    assert row["address_id"] == 1 and row["customer_number"] == 2 and row["zip"] == 2139


@pytest.mark.parametrize("bad", [b"\xff\xfe{\x00", b"\xc3\x28"])
def test_invalid_utf8_is_malformed(spark, bad):
    from ratelane.sources.topics import messages_text

    df = spark.createDataFrame([(bad, "t", 0, 1)], "value binary, topic string, partition int, offset bigint")
    df = df.select("*", F.lit("phone").alias("entity"), F.lit(2).alias("entity_rank"),
                   F.current_timestamp().alias("timestamp"), F.current_timestamp().alias("ingested_at"))
    text = messages_text(df)
    assert text.first()["value"] is None
    assert inspect_changes(text).first()["reason"] == "malformed"


def test_envelope_json_keeps_nulls_and_missing_tokens(spark):
    from ratelane.functions.codec import envelope_struct, to_json_keep_nulls

    bodies = ['{"event_id":"e1","after":{"ADDRESS_ID":7}}',
              '{"event_id":"e2","tokens":{"SOURCE_SYS":"S"},"after":{"ADDRESS_ID":8,"CONTACT_NAME":"  A "}}']
    df = spark.createDataFrame([(f"r{i}", "phone", b) for i, b in enumerate(bodies)],
                               "ref string, entity string, value string")
    rows = (inspect_changes(df)
            .select("ref", *decoded_select("phone"), F.col("token_keys").isNotNull().alias("tokens_present"))
            .select("ref", to_json_keep_nulls(envelope_struct("phone")).alias("json")).orderBy("ref").collect())
    first, second = (json.loads(r["json"]) for r in rows)
    assert first["tokens"] is None and first["op_type"] is None
    assert first["after"] == {"ADDRESS_ID": 7, "CONTACT_NAME": None, "TELEPHONE_NUMBER": None, "TELEPHONE_TYPE": None}
    assert second["tokens"] == {"ggsLastUpdDate": None, "sourceSys": "S"}
    assert second["after"]["CONTACT_NAME"] == "  A "


def test_bodies_with_trailing_content_or_loose_numbers_are_rejected(spark):
    # Bodies made up for this test.
    good = '{"event_id": "e", "after": {"CUSTOMER_NUMBER": 1}}'
    bodies = [good, good + "  \n", good + "{}", good + " }", good + ' x {"a":1}', good + "," + good, good + ",1]",
              good.replace("1}}", '"12\\n"}}'), good.replace("1}}", '"12"}}')]
    rows = spark.createDataFrame([(i, "customer", b) for i, b in enumerate(bodies)], "n int, entity string, value string")
    got = {r["n"]: r["reason"] for r in inspect_changes(rows).select("n", "reason").collect()}
    assert [got[i] for i in range(9)] == [None, None, *["malformed"] * 5, "bad_type", None]


def test_numbers_in_text_fields_keep_the_text_that_was_sent(spark):
    # Values made up for this test; the earlier image must not be mistaken for the new one.
    body = ('{"before": {"CUSTOMER_NAME": 9.90}, "after": {"DELIVERY_INSTR": "a } \\" \\"CUSTOMER_NAME\\": 7.70", '
            '"CUSTOMER_NUMBER": 1, "CUSTOMER_NAME": %s}}')
    sent = ["1.50", "1e3", "100.0", "-2.5E-3", "12", "true", '"x"']
    rows = spark.createDataFrame([(i, "customer", body % x) for i, x in enumerate(sent)], "n int, entity string, value string")
    got = {r["n"]: r["CUSTOMER_NAME"] for r in inspect_changes(rows).select("n", "CUSTOMER_NAME").collect()}
    assert [got[i] for i in range(7)] == [*sent[:6], "x"]


def test_numbers_in_envelope_texts_and_tokens_keep_the_text_that_was_sent(spark):
    # Made-up bodies; the members before the number hold the same names as texts or inside other objects.
    sent = ["1.50", "1e3", "-0", "0", "12", "null"]
    bodies = ['{"op_table":"\\"op_ts\\": 7.70", "before":{"op_ts":8.80,"event_id":9.90}, "tokens":{"LAST_UPD_DATE":%s,"sourceSys":%s},'
              '"after":{"ADDRESS_ID":1,"CONTACT_NAME":%s}, "event_id": %s, "op_ts":%s}' % (x, x, x, x, x) for x in sent]
    rows = inspect_changes(spark.createDataFrame([("phone", b) for b in bodies], "entity string, value string")).collect()
    for x, r in zip(sent, rows):
        want = None if x == "null" else x
        assert r["reason"] is None and [r[c] for c in ("event_id", "op_ts", "last_upd_date", "source_sys", "CONTACT_NAME")] == [want] * 5
        assert r["op_table"] == '"op_ts": 7.70'


def test_keys_alone_are_checked_like_whole_messages(spark):
    # Made-up bodies: those above and some with odd keys and tokens.
    bodies = [b for b, _ in PHONE_CASES] + ['{"tokens":[1],"after":{"ADDRESS_ID":"7"}}', '{"op_ts":1.50,"after":{"ADDRESS_ID":"+0012","CONTACT_NAME":-0}}']
    rows = spark.createDataFrame([(i, "phone", b) for i, b in enumerate(bodies)], "n int, entity string, value string")
    columns, slim = ["n", "reason", "CUSTOMER_NUMBER", "ADDRESS_ID"], inspect_changes(rows, keys_only=True)
    assert slim.columns == ["n", "entity", "value", *columns[1:]]
    assert sorted(slim.select(columns).collect()) == sorted(inspect_changes(rows).select(columns).collect())
