"""DuckDB statements of query results, used to check the Spark jobs.

Each statement runs over the topic archives registered as views under their
table names (customer_msgs, address_msgs, phone_msgs, customer_backlog). The
statements share a chain of common table expressions: distinct messages in
arrival order, their JSON bodies checked with DuckDB's JSON functions, and the
decoded valid changes.
"""

from __future__ import annotations

from ratelane.functions.schemas import BIGINT_FIELDS, FIELDS, INT_FIELDS, KEY_FIELDS

# Distinct messages in arrival order with their dense position.
READ_CHANGES_SQL = """
WITH msgs AS (
  SELECT *, 0 AS entity_rank FROM customer_msgs
  UNION ALL SELECT *, 1 FROM address_msgs
  UNION ALL SELECT *, 2 FROM phone_msgs
), distinct_msgs AS (
  SELECT * FROM msgs
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY ingested_at) = 1
)
SELECT topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS ref,
       topic, "partition", "offset",
       try(decode(value)) AS value,
       "timestamp" AS event_ts, ingested_at,
       row_number() OVER (ORDER BY ingested_at, entity_rank, "partition", "offset") AS seq
FROM distinct_msgs
"""


def _sql_list(items) -> str:
    return "[" + ", ".join(f"'{i}'" for i in items) + "]"


def _int_ok(path: str, bits: int) -> str:
    target = "BIGINT" if bits == 64 else "INTEGER"
    t = f"json_type(body, '{path}')"
    s = f"json_extract_string(body, '{path}')"
    return (f"({t} IS NULL OR {t} = 'NULL'"
            f" OR ({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(trunc(TRY_CAST({s} AS DECIMAL(38, 6)))"
            f" AS {target}) IS NOT NULL)"
            f" OR ({t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+') AND TRY_CAST({s} AS {target}) IS NOT NULL))")


def _int_value(path: str, bits: int) -> str:
    target = "BIGINT" if bits == 64 else "INTEGER"
    t = f"json_type(body, '{path}')"
    s = f"json_extract_string(body, '{path}')"
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(trunc(TRY_CAST({s} AS DECIMAL(38, 6)))"
            f" AS {target}) WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS {target})"
            f" END")


def _text_ok(path: str) -> str:
    t = f"json_type(body, '{path}')"
    return f"({t} IS NULL OR {t} NOT IN ('OBJECT', 'ARRAY'))"


def _entity_case(per_entity: dict[str, str]) -> str:
    return "CASE entity " + " ".join(f"WHEN '{e}' THEN {v}" for e, v in per_entity.items()) + " END"


def _field_ok(field: str) -> str:
    path = f"$.after.{field}"
    if field in BIGINT_FIELDS:
        return _int_ok(path, 64)
    if field in INT_FIELDS:
        return _int_ok(path, 32)
    return _text_ok(path)


def _field_value(field: str) -> str:
    path = f"$.after.{field}"
    if field in BIGINT_FIELDS:
        return _int_value(path, 64)
    if field in INT_FIELDS:
        return _int_value(path, 32)
    return f"CASE WHEN {_text_ok(path)} THEN json_extract_string(body, '{path}') END"


def _checked() -> str:
    fields_ok = _entity_case({e: " AND ".join(_field_ok(f) for f in FIELDS[e]) for e in FIELDS})
    unknown = _entity_case({
        e: f"len(list_filter(json_keys(body, '$.after'), lambda k: NOT list_contains({_sql_list(FIELDS[e])}, k))) > 0"
        for e in FIELDS})
    key_null = _entity_case({e: " OR ".join(f"({_field_value(k)}) IS NULL" for k in KEY_FIELDS[e]) for e in FIELDS})
    env_bad = " OR ".join(f"coalesce(json_type(body, '$.{n}') IN ('OBJECT', 'ARRAY'), false)"
                          for n in ("event_id", "op_table", "op_type", "op_ts"))
    all_fields = list(dict.fromkeys(f for e in FIELDS for f in FIELDS[e]))
    values = ",\n       ".join(f"{_field_value(f)} AS {f.lower()}" for f in all_fields)
    return f"""
changes AS ({READ_CHANGES_SQL.replace('FROM distinct_msgs', ', CASE entity_rank WHEN 0 THEN $$customer$$ WHEN 1 '
                                                           'THEN $$address$$ ELSE $$phone$$ END AS entity FROM distinct_msgs')}),
parsed AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
                 THEN value::JSON END AS body
  FROM changes
),
checked AS (
  SELECT *,
    CASE WHEN body IS NULL THEN 'malformed'
         WHEN json_type(body, '$.after') IS NULL OR json_type(body, '$.after') = 'NULL' THEN 'missing_after'
         WHEN json_type(body, '$.after') = 'OBJECT' AND {unknown} THEN 'unknown_field'
         WHEN json_type(body, '$.after') <> 'OBJECT'
              OR coalesce(json_type(body, '$.tokens') NOT IN ('OBJECT', 'NULL'), false)
              OR {env_bad} OR NOT ({fields_ok}) THEN 'bad_type'
         WHEN {key_null} THEN 'null_key'
    END AS reason
  FROM parsed
),
decoded AS (
  SELECT ref, entity, topic, seq, event_ts,
       json_extract_string(body, '$.event_id') AS event_id,
       coalesce(json_extract_string(body, '$.tokens.ggsLastUpdDate'),
                json_extract_string(body, '$.tokens.LAST_UPD_DATE')) AS last_upd_date,
       coalesce(json_extract_string(body, '$.tokens.sourceSys'),
                json_extract_string(body, '$.tokens.SOURCE_SYS')) AS source_sys,
       json_extract_string(body, '$.op_table') AS op_table,
       json_extract_string(body, '$.op_type') AS op_type,
       json_extract_string(body, '$.op_ts') AS op_ts,
       json_keys(body, '$.tokens') AS token_keys,
       {values}
  FROM checked WHERE reason IS NULL
)"""


_BASE = "WITH" + _checked().replace("$$", "'")

# Messages the job cannot decode or key, with the first reason that applies.
VALIDATE_CHANGES_SQL = _BASE + """
SELECT ref, topic, "partition", "offset", seq, reason FROM checked WHERE reason IS NOT NULL
"""


def _decode_sql(entity: str) -> str:
    cols = ", ".join(f.lower() for f in FIELDS[entity])
    return _BASE + f"""
SELECT ref, seq, event_ts, event_id, last_upd_date, source_sys, op_table, op_type, op_ts, {cols}
FROM decoded WHERE entity = '{entity}'
"""


DECODE_CUSTOMERS_SQL = _decode_sql("customer")
DECODE_ADDRESSES_SQL = _decode_sql("address")
DECODE_PHONES_SQL = _decode_sql("phone")

# Valid changes per topic and operation type, with distinct keys.
CHANGES_BY_OP_TYPE_SQL = _BASE + """
SELECT topic, op_type, count(*) AS changes,
       count(DISTINCT CASE WHEN entity = 'customer' THEN customer_number ELSE address_id END) AS customers_or_addresses
FROM decoded GROUP BY topic, op_type
"""

# Valid messages per topic by the spelling of their token keys.
TOKEN_SPELLINGS_SQL = _BASE + """
SELECT topic, spelling, count(*) AS messages FROM (
  SELECT topic,
    CASE WHEN p AND j THEN 'both' WHEN p THEN 'producer' WHEN j THEN 'job' ELSE 'none' END AS spelling
  FROM (SELECT topic,
               coalesce(list_contains(token_keys, 'LAST_UPD_DATE') OR list_contains(token_keys, 'SOURCE_SYS'), false) AS p,
               coalesce(list_contains(token_keys, 'ggsLastUpdDate') OR list_contains(token_keys, 'sourceSys'), false) AS j
        FROM decoded))
GROUP BY topic, spelling
"""

# Change ids in two or more distinct messages of a topic.
PRODUCER_RESENDS_SQL = _BASE + """
SELECT topic, event_id, count(*) AS messages, arg_min(ref, seq) AS first_ref, arg_max(ref, seq) AS last_ref
FROM decoded WHERE event_id IS NOT NULL GROUP BY topic, event_id HAVING count(*) >= 2
"""

# Rejected messages per topic and reason with their share of the topic.
QUARANTINE_COUNTS_SQL = _BASE + """
SELECT c.topic, c.reason, count(*) AS messages,
       count(*) * 100.0 / any_value(t.n) AS share_pct
FROM checked c JOIN (SELECT topic, count(*) AS n FROM checked GROUP BY topic) t USING (topic)
WHERE c.reason IS NOT NULL GROUP BY c.topic, c.reason
"""

# Latest valid version of each customer.
LATEST_CUSTOMERS_SQL = _BASE + """
SELECT customer_number, arg_max_null(ref, seq) AS ref, max(seq) AS seq, arg_max_null(event_ts, seq) AS event_ts,
       count(*) AS versions, arg_max_null(customer_name, seq) AS customer_name,
       arg_max_null(customer_tier_code, seq) AS customer_tier_code, arg_max_null(district, seq) AS district,
       arg_max_null(sales_route, seq) AS sales_route, arg_max_null(delivery_instr, seq) AS delivery_instr
FROM decoded WHERE entity = 'customer' GROUP BY customer_number
"""

# Latest valid version of each address with its owner history.
LATEST_ADDRESSES_SQL = _BASE + """
SELECT address_id, arg_max_null(ref, seq) AS ref, max(seq) AS seq, arg_max_null(customer_number, seq) AS customer_number,
       arg_max_null(city, seq) AS city, count(*) AS versions, count(DISTINCT customer_number) AS owners
FROM decoded WHERE entity = 'address' GROUP BY address_id
"""

# Address changes that move an address to another owner.
OWNER_CHANGES_SQL = _BASE + """
SELECT ref, address_id, seq, event_ts, old_customer_number, customer_number AS new_customer_number FROM (
  SELECT *, lag(customer_number) OVER (PARTITION BY address_id ORDER BY seq) AS old_customer_number
  FROM decoded WHERE entity = 'address')
WHERE old_customer_number IS NOT NULL AND old_customer_number <> customer_number
"""

# Running phone list of every phone change.
PHONE_LISTS_SQL = _BASE + """
SELECT ref, address_id, seq, event_ts, phone_refs, len(phone_refs) AS phone_count FROM (
  SELECT ref, address_id, seq, event_ts,
         list(ref) OVER (PARTITION BY address_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS phone_refs
  FROM decoded WHERE entity = 'phone')
"""

# Address versions joined with the phone list the joiner holds, then customer facts.
_JOINS = _BASE + """,
ap_union AS (
  SELECT ref, address_id, seq, event_ts, customer_number AS owner, ref AS addr_ref, NULL AS phone_ref
  FROM decoded WHERE entity = 'address'
  UNION ALL
  SELECT ref, address_id, seq, event_ts, NULL, NULL, ref FROM decoded WHERE entity = 'phone'
),
ap_run AS (
  SELECT *,
    last_value(addr_ref IGNORE NULLS) OVER w AS address_ref,
    last_value(owner IGNORE NULLS) OVER w AS customer_number,
    min(CASE WHEN addr_ref IS NOT NULL THEN seq END) OVER w AS first_addr,
    max(CASE WHEN phone_ref IS NOT NULL THEN seq END) OVER w AS last_phone,
    list(phone_ref) FILTER (WHERE phone_ref IS NOT NULL) OVER w AS phones
  FROM ap_union
  WINDOW w AS (PARTITION BY address_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
address_phones AS (
  SELECT ref, address_id, customer_number, seq, event_ts, address_ref,
         CASE WHEN last_phone > first_addr THEN phones ELSE []::VARCHAR[] END AS phone_refs
  FROM ap_run WHERE first_addr IS NOT NULL
),
fact_union AS (
  SELECT ref, customer_number, seq, event_ts, ref AS cust_ref, NULL::BIGINT AS address_id,
         NULL AS address_ref, NULL::VARCHAR[] AS phone_refs
  FROM decoded WHERE entity = 'customer'
  UNION ALL
  SELECT ref, customer_number, seq, event_ts, NULL, address_id, address_ref, phone_refs FROM address_phones
),
fact_run AS (
  SELECT ref, customer_number, seq, event_ts,
    last_value(cust_ref IGNORE NULLS) OVER w AS customer_ref,
    last_value(CASE WHEN address_ref IS NOT NULL THEN {'address_id': address_id, 'address_ref': address_ref,
                                                       'phone_refs': phone_refs} END IGNORE NULLS) OVER w AS a
  FROM fact_union
  WINDOW w AS (PARTITION BY customer_number ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
facts AS (
  SELECT ref, customer_number, seq, event_ts, customer_ref, a.address_id AS address_id,
         a.address_ref AS address_ref, a.phone_refs AS phone_refs
  FROM fact_run WHERE customer_ref IS NOT NULL AND a IS NOT NULL
)"""

ADDRESS_PHONES_SQL = _JOINS + """
SELECT ref, address_id, customer_number, seq, event_ts, address_ref, phone_refs FROM address_phones
"""

CUSTOMER_FACTS_SQL = _JOINS + """
SELECT ref, customer_number, seq, event_ts, customer_ref, address_id, address_ref, phone_refs FROM facts
"""

def _pairs(size: int, slide: int) -> str:
    """Fact and window pairs for windows of ``size`` seconds sliding by ``slide``."""
    return f""",
pairs AS (
  SELECT f.ref, f.customer_number, f.seq, f.event_ts,
         make_timestamp(s * 1000000) AS window_start, make_timestamp((s + {size}) * 1000000) AS window_end
  FROM facts f, LATERAL (
    SELECT unnest(range(((epoch_ms(f.event_ts) // 1000 - {size - 1} + {slide - 1}) // {slide}) * {slide},
                        (epoch_ms(f.event_ts) // 1000) // {slide} * {slide} + 1, {slide})) AS s)
)"""


def _routed(size: int, slide: int, order: str) -> str:
    return _JOINS + _pairs(size, slide) + f"""
SELECT ref, customer_number, seq, event_ts, window_start, window_end, CAST(rank AS INTEGER) AS rank,
       CASE WHEN rank <= 10 THEN 'accepted' ELSE 'discarded' END AS route
FROM (SELECT *, row_number() OVER (PARTITION BY customer_number, window_start ORDER BY {order}) AS rank
      FROM pairs)
"""


# Every fact and sliding window pair, ranked by arrival (size 300 s, slide 60 s, N = 10).
ROUTE_FACTS_SQL = _routed(300, 60, "seq")
# The same ranked by event time, ties by arrival.
LIMIT_BY_EVENT_TIME_SQL = _routed(300, 60, "event_ts, seq")
# One decision per fact: tumbling five-minute windows.
TUMBLING_LIMIT_SQL = _routed(300, 300, "seq")

SLIDING_WINDOWS_SQL = _JOINS + _pairs(300, 60) + """
SELECT ref, customer_number, seq, event_ts, window_start, window_end FROM pairs
"""

WINDOW_COUNTS_SQL = _JOINS + _pairs(300, 60) + """
SELECT customer_number, window_start, window_end, count(*) AS total, least(count(*), 10) AS accepted,
       count(*) - least(count(*), 10) AS discarded
FROM pairs GROUP BY customer_number, window_start, window_end
"""

WINDOW_FILL_HISTOGRAM_SQL = _JOINS + _pairs(300, 60) + """
SELECT total, count(*) AS windows FROM (
  SELECT count(*) AS total FROM pairs GROUP BY customer_number, window_start) GROUP BY total
"""

# Per fact: the highest event time of all earlier facts minus 30 s.
_WATERMARKED = _JOINS + """,
wm AS (
  SELECT *, max(event_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 30 SECOND AS watermark
  FROM facts
)"""

WATERMARK_SQL = _WATERMARKED + """
SELECT ref, seq, event_ts, watermark FROM wm
"""

# Facts whose every window has expired (allowed lateness 60 s).
LATE_DROPPED_SQL = _WATERMARKED + """
SELECT ref, customer_number, seq, event_ts, watermark FROM wm
WHERE watermark >= make_timestamp(((epoch_ms(event_ts) // 1000) // 60 * 60 + 300 + 60) * 1000000)
"""

# Limiter rows with late re-firings (size 300 s, slide 60 s, N = 10, lateness 60 s).
_REFIRE = _WATERMARKED + """,
wpairs AS (
  SELECT w.ref, w.customer_number, w.seq, w.event_ts, w.watermark,
         make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 300) * 1000000) AS window_end
  FROM wm w, LATERAL (
    SELECT unnest(range(((epoch_ms(w.event_ts) // 1000 - 299 + 59) // 60) * 60,
                        (epoch_ms(w.event_ts) // 1000) // 60 * 60 + 1, 60)) AS s)
),
classified AS (
  SELECT *, CASE WHEN watermark IS NULL OR watermark < window_end THEN 'on_time'
                 WHEN watermark < window_end + INTERVAL 60 SECOND THEN 'late' ELSE 'expired' END AS lateness
  FROM wpairs
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_number, window_start ORDER BY seq) AS rank,
         count(*) FILTER (WHERE lateness = 'on_time') OVER (PARTITION BY customer_number, window_start) AS n_on_time,
         count(*) FILTER (WHERE lateness = 'late') OVER (PARTITION BY customer_number, window_start) AS n_late
  FROM classified WHERE lateness <> 'expired'
),
refire AS (
  SELECT ranked.*, firing, CASE WHEN rank <= 10 THEN 'accepted' ELSE 'discarded' END AS route
  FROM ranked, LATERAL (
    SELECT unnest(range(CASE WHEN lateness = 'on_time' THEN 0 ELSE rank - n_on_time END, n_late + 1)) AS firing)
),
fired AS (
  SELECT r.customer_number, r.route,
         CASE WHEN r.firing = 0 THEN r.window_end ELSE t.watermark END AS fired_at
  FROM refire r LEFT JOIN ranked t
    ON r.firing > 0 AND t.customer_number = r.customer_number AND t.window_start = r.window_start
       AND t.rank = t.n_on_time + r.firing
)"""

LATE_REFIRE_SQL = _REFIRE + """
SELECT ref, customer_number, seq, event_ts, window_start, window_end, CAST(firing AS INTEGER) AS firing,
       CAST(rank AS INTEGER) AS rank, route
FROM refire
"""

_MINUTE = "make_timestamp((epoch_ms(fired_at) // 60000) * 60000000)"

UPDATE_RATES_SQL = _REFIRE + f"""
SELECT {_MINUTE} AS interval_start,
       count(*) FILTER (WHERE route = 'accepted') / 60.0 AS accepted_per_s,
       count(*) FILTER (WHERE route = 'discarded') / 60.0 AS discarded_per_s
FROM fired GROUP BY 1
"""

DISCARD_PCT_SQL = _REFIRE + f"""
SELECT interval_start, pct AS discard_pct,
       CASE WHEN pct >= 100 THEN 'red' WHEN pct >= 80 THEN 'yellow' ELSE 'green' END AS band
FROM (SELECT {_MINUTE} AS interval_start,
             100.0 * count(*) FILTER (WHERE route = 'discarded') / count(*) AS pct
      FROM fired GROUP BY 1)
"""

PARTITION_LOAD_SQL = _REFIRE + f"""
SELECT {_MINUTE} AS interval_start, CAST(((customer_number % 8) + 8) % 8 AS INTEGER) AS bucket,
       count(*) / 60.0 AS accepted_per_s
FROM fired WHERE route = 'accepted' GROUP BY 1, 2
"""

HOT_CUSTOMERS_SQL = _REFIRE + """
SELECT CAST(row_number() OVER (ORDER BY discarded DESC, customer_number) AS INTEGER) AS rank,
       customer_number, discarded, accepted
FROM (SELECT customer_number, count(*) FILTER (WHERE route = 'discarded') AS discarded,
             count(*) FILTER (WHERE route = 'accepted') AS accepted
      FROM fired GROUP BY customer_number HAVING count(*) FILTER (WHERE route = 'discarded') > 0)
ORDER BY discarded DESC, customer_number LIMIT 20
"""

TRAILING_DISCARDS_SQL = _REFIRE + """
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 300) * 1000000) AS window_end,
       count(*) AS discarded
FROM fired, LATERAL (
  SELECT unnest(range(((epoch_ms(fired_at) // 1000 - 299 + 59) // 60) * 60,
                      (epoch_ms(fired_at) // 1000) // 60 * 60 + 1, 60)) AS s)
WHERE route = 'discarded' GROUP BY s
"""

ENRICHMENT_SIZES_SQL = _JOINS + """
SELECT ref, customer_number, 1 AS address_count, CAST(len(phone_refs) AS INTEGER) AS phone_count FROM address_phones
"""

HIDDEN_PHONES_SQL = _JOINS + """
SELECT a.ref, a.address_id, a.seq, CAST(count(p.ref) AS INTEGER) AS hidden_count
FROM address_phones a JOIN decoded p ON p.entity = 'phone' AND p.address_id = a.address_id AND p.seq < a.seq
WHERE len(a.phone_refs) = 0 GROUP BY a.ref, a.address_id, a.seq
"""

STALE_ADDRESS_FACTS_SQL = _JOINS + """
SELECT f.customer_number, f.ref, f.address_id, l.owner AS current_owner
FROM (SELECT * FROM facts QUALIFY row_number() OVER (PARTITION BY customer_number ORDER BY seq DESC) = 1) f
JOIN (SELECT address_id, arg_max(customer_number, seq) AS owner FROM decoded WHERE entity = 'address'
      GROUP BY address_id) l USING (address_id)
WHERE l.owner <> f.customer_number
"""

LIMITER_COUNTERS_SQL = "SELECT count(*) FILTER (WHERE route = 'accepted') AS records_emitted, " \
    "count(*) FILTER (WHERE route = 'discarded') AS records_discarded FROM (" + LATE_REFIRE_SQL + ")"

_ROUTE_COUNTS = """
SELECT ref, customer_number, seq, event_ts,
       CAST(count(*) FILTER (WHERE route = 'accepted') AS INTEGER) AS accepted_windows,
       CAST(count(*) FILTER (WHERE route = 'discarded') AS INTEGER) AS discarded_windows
FROM ({}) GROUP BY ref, customer_number, seq, event_ts
"""

MIXED_ROUTE_FACTS_SQL = ("SELECT ref, customer_number, accepted_windows, discarded_windows FROM ("
                         + _ROUTE_COUNTS.format(ROUTE_FACTS_SQL) + ") WHERE accepted_windows > 0 AND discarded_windows > 0")
ACCEPTED_FACTS_SQL = ("SELECT ref, customer_number, seq, event_ts, accepted_windows FROM ("
                      + _ROUTE_COUNTS.format(ROUTE_FACTS_SQL) + ") WHERE accepted_windows > 0")
NEVER_ACCEPTED_FACTS_SQL = ("SELECT ref, customer_number, seq, event_ts, accepted_windows + discarded_windows AS windows "
                            "FROM (" + _ROUTE_COUNTS.format(ROUTE_FACTS_SQL) + ") WHERE accepted_windows = 0")

ORPHAN_PHONES_SQL = _BASE + """
SELECT p.ref, p.address_id, p.seq, p.event_ts, a.first_seq IS NOT NULL AS address_seen_later
FROM decoded p LEFT JOIN (SELECT address_id, min(seq) AS first_seq FROM decoded WHERE entity = 'address'
                          GROUP BY address_id) a USING (address_id)
WHERE p.entity = 'phone' AND (a.first_seq IS NULL OR a.first_seq > p.seq)
"""

CURRENT_PHONE_LISTS_SQL = _BASE + """
SELECT address_id, list(ref ORDER BY seq) AS phone_refs, count(*) AS phone_count
FROM decoded WHERE entity = 'phone' GROUP BY address_id
"""

CURRENT_CUSTOMER_FACTS_SQL = _JOINS + """
SELECT customer_number, ref, seq, event_ts, customer_ref, address_id, address_ref, phone_refs
FROM facts QUALIFY row_number() OVER (PARTITION BY customer_number ORDER BY seq DESC) = 1
"""

MERGE_CHANGES_SQL = _BASE + """
SELECT ref, entity, seq, event_ts, CASE WHEN entity <> 'phone' THEN customer_number END AS customer_number,
       CASE WHEN entity <> 'customer' THEN address_id END AS address_id
FROM decoded
"""

# Per topic and hour of arrival: messages, late arrivals (over 30 s) and the worst delay.
INGEST_LAG_SQL = """
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", ingested_at FROM (
    SELECT * FROM customer_msgs UNION ALL SELECT * FROM address_msgs UNION ALL SELECT * FROM phone_msgs)
), lagged AS (
  SELECT topic, ingested_at, (epoch_us(ingested_at) - epoch_us("timestamp")) // 1000 AS lag_ms FROM msgs
)
SELECT topic, time_bucket(INTERVAL 1 HOUR, ingested_at) AS hour_start, count(*) AS messages,
       count(*) FILTER (WHERE lag_ms > 30000) AS late, max(lag_ms) AS max_lag_ms
FROM lagged GROUP BY ALL
"""

# Backlog rows per problem; a row counts under every problem it has.
VALIDATE_BACKLOG_SQL = """
WITH ids AS (
  SELECT event_id, count(*) AS n FROM customer_backlog WHERE event_id IS NOT NULL GROUP BY event_id
), counts AS (
  SELECT 'null_event_id' AS reason, count(*) AS rows FROM customer_backlog WHERE event_id IS NULL
  UNION ALL SELECT 'null_after', count(*) FROM customer_backlog WHERE after IS NULL
  UNION ALL SELECT 'null_key', count(*) FROM customer_backlog
            WHERE after IS NOT NULL AND after.CUSTOMER_NUMBER IS NULL
  UNION ALL SELECT 'duplicate_event_id', coalesce(sum(n), 0) FROM ids WHERE n >= 2
)
SELECT reason, rows FROM counts WHERE rows > 0
"""

ORACLE_SQL = {
    "read_changes": READ_CHANGES_SQL,
    "validate_changes": VALIDATE_CHANGES_SQL,
    "decode_customers": DECODE_CUSTOMERS_SQL,
    "decode_addresses": DECODE_ADDRESSES_SQL,
    "decode_phones": DECODE_PHONES_SQL,
    "changes_by_op_type": CHANGES_BY_OP_TYPE_SQL,
    "token_spellings": TOKEN_SPELLINGS_SQL,
    "producer_resends": PRODUCER_RESENDS_SQL,
    "quarantine_counts": QUARANTINE_COUNTS_SQL,
    "latest_customers": LATEST_CUSTOMERS_SQL,
    "latest_addresses": LATEST_ADDRESSES_SQL,
    "owner_changes": OWNER_CHANGES_SQL,
    "phone_lists": PHONE_LISTS_SQL,
    "address_phones": ADDRESS_PHONES_SQL,
    "customer_facts": CUSTOMER_FACTS_SQL,
    "route_facts": ROUTE_FACTS_SQL,
    "limit_by_event_time": LIMIT_BY_EVENT_TIME_SQL,
    "tumbling_limit": TUMBLING_LIMIT_SQL,
    "sliding_windows": SLIDING_WINDOWS_SQL,
    "window_counts": WINDOW_COUNTS_SQL,
    "window_fill_histogram": WINDOW_FILL_HISTOGRAM_SQL,
    "watermark": WATERMARK_SQL,
    "late_dropped": LATE_DROPPED_SQL,
    "late_refire": LATE_REFIRE_SQL,
    "limiter_counters": LIMITER_COUNTERS_SQL,
    "update_rates": UPDATE_RATES_SQL,
    "discard_pct": DISCARD_PCT_SQL,
    "partition_load": PARTITION_LOAD_SQL,
    "hot_customers": HOT_CUSTOMERS_SQL,
    "trailing_discards": TRAILING_DISCARDS_SQL,
    "enrichment_sizes": ENRICHMENT_SIZES_SQL,
    "hidden_phones": HIDDEN_PHONES_SQL,
    "stale_address_facts": STALE_ADDRESS_FACTS_SQL,
    "mixed_route_facts": MIXED_ROUTE_FACTS_SQL,
    "accepted_facts": ACCEPTED_FACTS_SQL,
    "never_accepted_facts": NEVER_ACCEPTED_FACTS_SQL,
    "orphan_phones": ORPHAN_PHONES_SQL,
    "current_phone_lists": CURRENT_PHONE_LISTS_SQL,
    "current_customer_facts": CURRENT_CUSTOMER_FACTS_SQL,
    "merge_changes": MERGE_CHANGES_SQL,
    "ingest_lag": INGEST_LAG_SQL,
    "validate_backlog": VALIDATE_BACKLOG_SQL,
}
