"""Latest-value joins that turn change streams into nested customer facts.

Both joins are symmetric as-of joins on arrival order: every change of either
side emits a new version carrying the latest value of the other side so far.
A plain equi-join would pair every version with every other, so they are
built as running windows over the union of both sides instead.

* ``phone_lists``: for each phone change, all phones of its address so far.
* ``address_phones``: left-outer join of address versions with phone lists.
  A phone list is only held once its address is known, so phones that arrive
  before the first address version stay hidden until the next phone.
* ``address_lists``: each joined address re-keyed to its owner as a
  one-element list (later versions of one customer replace the list).
* ``customer_facts``: inner join of customer versions with address lists.
* ``customer_facts_all_addresses``: facts listing every address a customer
  currently owns, with owner changes reported to the old owner too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelane.operators.ordering import DEFAULT_CHUNK, chunk_of, group_rank, running_last

ADDRESS_ITEM = "struct<address_id:bigint,address_ref:string,phone_refs:array<string>>"
ADDRESS_STATE = "struct<address_id:bigint,address_ref:string,phone_count:int>"
# Phones of an address that are gathered into a piece of its list. The rows of a busy address are spread over
# tasks by their last piece, so pieces are small.
PHONE_BLOCK = 64
# Facts of a customer that share one copy of the phones of all its addresses.
FACT_SHARE = 1 << 16


def merge_changes(customers: DataFrame, addresses: DataFrame, phones: DataFrame) -> DataFrame:
    """One arrival-ordered change log of all valid changes, keyed for the joins."""
    return (
        customers.select("ref", F.lit("customer").alias("entity"), "seq", "event_ts", "customer_number",
                         F.lit(None).cast("bigint").alias("address_id"))
        .unionByName(addresses.select("ref", F.lit("address").alias("entity"), "seq", "event_ts",
                                      "customer_number", "address_id"))
        .unionByName(phones.select("ref", F.lit("phone").alias("entity"), "seq", "event_ts",
                                   F.lit(None).cast("bigint").alias("customer_number"), "address_id"))
    )


def numbered_phones(phones: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every phone change with ``phone_count``, the number of phones of its address so far.

    A list of phones is always the first so many of its address, so joins carry
    this number and ``with_phone_refs`` adds the list where a job returns it.
    """
    return group_rank(phones, ["address_id"], ["seq"], chunk_of("seq", chunk), name="phone_count")


def first_phones(rows: DataFrame, numbered: DataFrame, item: Column, name: str, block: int = PHONE_BLOCK,
                 separator: str | None = None) -> DataFrame:
    """Add ``name``: ``item`` of the first ``phone_count`` phones of the row's ``address_id``, in arrival order.

    ``numbered`` holds the phones with ``phone_count`` (see ``numbered_phones``). They are gathered in
    blocks of ``block``. A row takes the start of its last block and, at an address with more phones than
    one block, the blocks before it; rows with their lists are never shuffled. Rows without phones get an empty list.
    With a ``separator``, ``name`` is the text of the items with it in between; earlier blocks are joined once, not for every row.
    """
    def block_of(count: Column) -> Column:
        return F.floor((F.greatest(count, F.lit(1)) - 1) / block).cast("int")

    blocks = numbered.groupBy("address_id", block_of(F.col("phone_count")).alias("_block")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("phone_count").alias("n"), item.alias("item")))).alias("_listed"))
    blocks = blocks.select("address_id", "_block", F.transform("_listed", lambda p: p["item"]).alias("_listed"))
    none = F.array().cast(blocks.schema["_listed"].dataType)

    def joined(items: Column) -> Column:
        return items if separator is None else F.array_join(items, separator)

    later = blocks.filter("_block > 0").select("address_id", F.col("_block").alias("_of"), F.explode(F.sequence(F.lit(0), F.col("_block") - 1)).alias("_block"))
    before = later.join(blocks, ["address_id", "_block"]).groupBy("address_id", F.col("_of").alias("_block")).agg(
        F.array_sort(F.collect_list(F.struct("_block", "_listed"))).alias("_pieces"))
    before = before.select("address_id", "_block", joined(F.flatten(F.transform("_pieces", lambda p: p["_listed"]))).alias("_before"))
    covered = F.least(F.lit(block), F.col("phone_count") - F.col("_block") * block)
    found = rows.withColumn("_block", block_of(F.col("phone_count"))).join(
        blocks.join(before, ["address_id", "_block"], "left"), ["address_id", "_block"], "left")
    last = joined(F.coalesce(F.slice("_listed", F.lit(1), covered), none))
    return found.select(*rows.columns, (
        F.concat(F.coalesce("_before", none), last) if separator is None else F.concat_ws(separator, "_before", last)).alias(name))


def with_phone_refs(rows: DataFrame, phones: DataFrame, block: int = PHONE_BLOCK) -> DataFrame:
    """Add ``phone_refs``: the first ``phone_count`` phones of the row's ``address_id``."""
    return first_phones(rows, numbered_phones(phones), F.col("ref"), "phone_refs", block)


def phone_lists(phones: DataFrame, chunk: int = DEFAULT_CHUNK, block: int = PHONE_BLOCK) -> DataFrame:
    """For every phone change: refs of all phones of its address so far, in arrival order."""
    numbered = numbered_phones(phones, chunk).select("ref", "address_id", "seq", "event_ts", "phone_count")
    return first_phones(numbered, numbered, F.col("ref"), "phone_refs", block).select(
        "ref", "address_id", "seq", "event_ts", "phone_refs", "phone_count")


def address_phones(addresses: DataFrame, phones: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Address versions joined with the number of phones the joiner holds.

    One row per address change and per phone change after the first version
    of its address. ``phone_count`` counts every phone so far when the latest
    phone arrived after the first address version, otherwise it is 0.
    """
    first = addresses.groupBy("address_id").agg(F.min("seq").alias("_first_addr"))
    shown = numbered_phones(phones, chunk).join(first, "address_id").filter(F.col("seq") > F.col("_first_addr"))
    sides = (
        addresses.select("ref", "address_id", "seq", "event_ts", F.struct("ref", "customer_number").alias("_addr"),
                         F.lit(None).cast("int").alias("_shown"))
        .unionByName(shown.select("ref", "address_id", "seq", "event_ts",
                                  F.lit(None).cast("struct<ref:string,customer_number:bigint>").alias("_addr"),
                                  F.col("phone_count").alias("_shown")))
    )
    return running_last(sides, ["address_id"], "seq", ["_addr", "_shown"], chunk=chunk).select(
        "ref", "address_id", F.col("_addr_last.customer_number").alias("customer_number"), "seq", "event_ts",
        F.col("_addr_last.ref").alias("address_ref"), F.coalesce("_shown_last", F.lit(0)).alias("phone_count"))


def orphan_phones(addresses: DataFrame, phones: DataFrame) -> DataFrame:
    """Phone changes with no earlier version of their address."""
    first = addresses.groupBy("address_id").agg(F.min("seq").alias("_first_addr"))
    return (
        phones.join(first, "address_id", "left")
        .filter(F.col("_first_addr").isNull() | (F.col("_first_addr") > F.col("seq")))
        .select("ref", "address_id", "seq", "event_ts",
                F.col("_first_addr").isNotNull().alias("address_seen_later"))
    )


def address_lists(joined: DataFrame) -> DataFrame:
    """Each address-phone row, with its ``phone_refs``, as a one-element address list for its owner."""
    return joined.select(
        "ref", "customer_number", "seq", "event_ts",
        F.array(F.struct("address_id", "address_ref", "phone_refs")).alias("addresses"),
        F.lit(1).alias("address_count"), "phone_count")


def customer_facts(customers: DataFrame, joined: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Inner latest-value join of customer versions with the rows of ``address_phones``.

    A fact is emitted on every change once both sides are known for the
    customer; each change replaces its own side. Hot customers are scanned in
    chunks of arrival order (see ``ordering.running_last``).
    """
    sides = (
        customers.select("ref", "customer_number", "seq", "event_ts",
                         F.col("ref").alias("_cust"),
                         F.lit(None).cast(ADDRESS_STATE).alias("_addr"))
        .unionByName(joined.select("ref", "customer_number", "seq", "event_ts",
                                   F.lit(None).cast("string").alias("_cust"),
                                   F.struct("address_id", "address_ref", "phone_count").alias("_addr")))
    )
    scanned = running_last(sides, ["customer_number"], "seq", ["_cust", "_addr"], chunk=chunk)
    return scanned.filter(F.col("_cust_last").isNotNull() & F.col("_addr_last").isNotNull()).select(
        "ref", "customer_number", "seq", "event_ts",
        F.col("_cust_last").alias("customer_ref"),
        F.col("_addr_last.address_id").alias("address_id"),
        F.col("_addr_last.address_ref").alias("address_ref"),
        F.col("_addr_last.phone_count").alias("phone_count"),
    )


def customer_facts_all_addresses(customers: DataFrame, joined: DataFrame, phones: DataFrame,
                                 chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Facts listing every address the customer owns at that moment (see ``owned_address_facts``)."""
    return owned_address_facts(customers, joined, numbered_phones(phones, chunk), chunk)


def owned_address_facts(customers: DataFrame, joined: DataFrame, numbered: DataFrame, chunk: int = DEFAULT_CHUNK,
                        since: int | None = None, owners: DataFrame | None = None) -> DataFrame:
    """Facts listing every address the customer owns at that moment, sorted by address id.

    ``joined`` is the output of ``address_phones``. Triggers for customer c are
    its own changes and every address-phone row whose address is owned by c
    after it or was owned by c just before it, so an owner change also
    reports the old owner's smaller list. A fact needs a customer version and
    at least one address ever owned. The address list at a trigger holds the
    addresses whose period of ownership by c contains it, each with its latest
    address-phone row at or before the trigger (an as-of lookup per address,
    chunked like the other scans). ``numbered`` holds the phones (see ``numbered_phones``).

    To go on from earlier facts, give the latest earlier rows of every customer and address along with the new
    ones, the first new position as ``since`` and every earlier owner of an address as ``owners``.
    """
    rows = running_last(joined.withColumn("_owner", F.col("customer_number")), ["address_id"], "seq", ["_owner"],
                        chunk=chunk, include_current=False).withColumnRenamed("_owner_last", "_prev_owner")

    new_owner = rows.select("ref", "customer_number", "seq", "event_ts",
                            F.lit(None).cast("string").alias("_cust"), F.lit(True).alias("_owns"))
    old_owner = rows.filter(F.col("_prev_owner").isNotNull()
                            & (F.col("_prev_owner") != F.col("customer_number"))).select(
        "ref", F.col("_prev_owner").alias("customer_number"), "seq", "event_ts",
        F.lit(None).cast("string").alias("_cust"), F.lit(None).cast("boolean").alias("_owns"))
    own = customers.select("ref", "customer_number", "seq", "event_ts", F.col("ref").alias("_cust"),
                           F.lit(None).cast("boolean").alias("_owns"))
    if owners is not None:
        own = own.unionByName(owners.select("customer_number", F.lit(0).cast("bigint").alias("seq"), F.lit(True).alias("_owns")), allowMissingColumns=True)
    triggers = running_last(own.unionByName(new_owner).unionByName(old_owner), ["customer_number"], "seq",
                            ["_cust", "_owns"], chunk=chunk)
    triggers = triggers.filter(F.col("_cust_last").isNotNull() & F.col("_owns_last").isNotNull()).select(
        "ref", "customer_number", "seq", "event_ts", F.col("_cust_last").alias("customer_ref"))
    if owners is not None:
        triggers = triggers.filter(F.col("seq") >= F.lit(since))

    # An owner's period of an address lasts until the address names another owner.
    taken = rows.filter(~F.col("_prev_owner").eqNullSafe(F.col("customer_number"))).select(
        "customer_number", "address_id", F.col("seq").alias("_from"),
        F.lead("seq").over(Window.partitionBy("address_id").orderBy("seq")).alias("_until"))
    during = (F.col("seq") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("seq") < F.col("_until")))
    probes = triggers.withColumnRenamed("customer_number", "_for").join(
        taken, (F.col("_for") == F.col("customer_number")) & during).select(
        "address_id", (F.col("seq") * 2 + 1).alias("_pos"), F.col("ref").alias("_trigger"), "_for",
        F.lit(None).cast("struct<address_ref:string,phone_count:int>").alias("_state"))
    states = joined.select(
        "address_id", (F.col("seq") * 2).alias("_pos"),
        F.lit(None).cast("string").alias("_trigger"), F.lit(None).cast("bigint").alias("_for"),
        F.struct("address_ref", "phone_count").alias("_state"))
    looked_up = running_last(probes.unionByName(states), ["address_id"], "_pos", ["_state"], chunk=2 * chunk)
    shown = looked_up.filter(F.col("_trigger").isNotNull()).select(
        F.col("_trigger").alias("ref"), F.col("_for").alias("customer_number"), "address_id", "_state_last.*")
    owned = shown.groupBy("ref", "customer_number").agg(
        F.array_sort(F.collect_list(F.struct("address_id", "address_ref", "phone_count"))).alias("_owned"))
    return _with_owned_phones(triggers.join(owned, ["ref", "customer_number"], "left"), shown, numbered).select(
        "ref", "customer_number", "seq", "event_ts", "customer_ref", "addresses")


def _with_owned_phones(facts: DataFrame, shown: DataFrame, numbered: DataFrame, share: int = FACT_SHARE) -> DataFrame:
    """Add ``addresses``: the fact's ``_owned`` addresses with their phones.

    A customer's phones are gathered once, not once a fact, and every fact takes its part of them, so that
    finished lists are never shuffled. Customers with more than ``share`` facts are spread over several tasks.
    """
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("customer_number")) / share)
    facts = facts.withColumn("_parts", parts).withColumn("_part", F.pmod(F.xxhash64("ref"), "_parts"))
    pairs = shown.groupBy("customer_number", "address_id").agg(F.max("phone_count").alias("_most"))
    phones = pairs.join(numbered.select("address_id", "phone_count", F.col("ref").alias("_phone")), "address_id").filter(
        F.col("phone_count") <= F.col("_most")).groupBy("customer_number", "address_id").agg(
        F.array_sort(F.collect_list(F.struct("phone_count", "_phone"))).alias("_listed"))
    phones = phones.groupBy("customer_number").agg(F.map_from_entries(F.collect_list(
        F.struct("address_id", F.col("_listed._phone").alias("_refs")))).alias("_phones"))
    phones = phones.join(facts.select("customer_number", "_part").distinct(), "customer_number")
    none = F.array().cast("array<string>")
    items = F.transform("_owned", lambda a: F.struct(
        a["address_id"].alias("address_id"), a["address_ref"].alias("address_ref"),
        F.coalesce(F.slice(F.try_element_at("_phones", a["address_id"]), F.lit(1), a["phone_count"]), none).alias("phone_refs")))
    return facts.join(phones, ["customer_number", "_part"], "left").withColumn(
        "addresses", F.coalesce(items, F.array().cast(f"array<{ADDRESS_ITEM}>")))


def hidden_phones(addresses: DataFrame, phones: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Address-phone rows emitted with no phones although phones of the address were received.

    An address version shows no phones exactly when no phone arrived between
    the address's first version and it; the phones it hides are then the
    ones that arrived before the first version. Both counts are per-address
    aggregates; the latest phone before each address version comes from a
    chunked scan, so a hot address is split like any other key.
    """
    first = addresses.groupBy("address_id").agg(F.min("seq").alias("_first_addr"))
    early = (phones.join(first, "address_id")
             .filter(F.col("seq") < F.col("_first_addr"))
             .groupBy("address_id").agg(F.count(F.lit(1)).cast("int").alias("hidden_count")))
    union = (addresses.select("ref", "address_id", "seq", F.lit(True).alias("_is_address"),
                              F.lit(None).cast("bigint").alias("_phone_seq"))
             .unionByName(phones.select("ref", "address_id", "seq", F.lit(False).alias("_is_address"),
                                        F.col("seq").alias("_phone_seq"))))
    scanned = running_last(union, ["address_id"], "seq", ["_phone_seq"], chunk=chunk)
    return (
        scanned.filter(F.col("_is_address"))
        .join(first, "address_id").join(early, "address_id")
        .filter(F.col("_phone_seq_last") < F.col("_first_addr"))
        .select("ref", "address_id", "seq", "hidden_count")
    )


def owner_changes(addresses: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Address changes naming another owner than the address's previous version."""
    previous = running_last(addresses.withColumn("_owner", F.col("customer_number")), ["address_id"], "seq",
                            ["_owner"], chunk=chunk, include_current=False)
    return (
        previous.withColumnRenamed("_owner_last", "old_customer_number")
        .filter(F.col("old_customer_number").isNotNull()
                & (F.col("old_customer_number") != F.col("customer_number")))
        .select("ref", "address_id", "seq", "event_ts", "old_customer_number",
                F.col("customer_number").alias("new_customer_number"))
    )
