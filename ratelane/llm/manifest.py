"""A dataset manifest: one hash tree per group of rows, joined under a single root.

A leaf is the hash of a row's fields. The leaves of a group ascend by ``order``;
runs of ``arity`` neighbours are hashed together until one node, the group's
subroot, remains. The subroots, ordered by group, form the same kind of tree and
give the root. Whoever holds the root can check one row with its ``path``, the
siblings of every node above it, without reading any other row.

Every level is a table of its own. Its nodes meet their siblings in equijoins on
computed places (place XOR 1 in a binary tree, offsets within the run otherwise)
and the first node of each run emits the parent, so a level costs one shuffle of
short rows however large a group is. Paths are put together from the top down,
each node adding its siblings to its parent's path.

A null field, null group and null order each have a defined place (fields as
``-``, the others first). Rows that share an order value follow by their hash.
A group of one row has its leaf as subroot. No rows give no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ratelane.llm.tables import saved

STEP = "struct<before:binary,after:binary>"
# A row's number in its partition takes the low bits of monotonically_increasing_id.
ROW_BITS = 33


def row_digest(*fields: Column) -> Column:
    """Lower-case hex SHA-256 of the fields, each as its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _joined(before: Column, digest: Column, after: Column) -> Column:
    """Digest, as hex text, of a whole run of siblings."""
    return F.sha2(F.concat(_text(before), digest, _text(after)), 256)


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``tree`` (the place of the group's first row among all rows), ``place`` in the group and ``size`` of the group.

    Rows are dealt by ranges of (group, order), so a group may fill any number
    of partitions; places follow from the partitions' row counts.
    """
    ranged = saved(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .withColumn("_id", F.monotonically_increasing_id()), "manifest-order")
    part = F.shiftright("_id", ROW_BITS).alias("_part")
    # One row per partition.
    sizes = ranged.groupBy(part).agg(F.count("*").alias("_n"))
    before = sizes.select("_part", (F.expr("sum(_n) over (order by _part)") - F.col("_n")).alias("_before"))
    placed = (ranged.withColumn("_part", part).join(F.broadcast(before), "_part")
              .withColumn("_at", F.col("_before") + F.col("_id").bitwiseAND((1 << ROW_BITS) - 1)))
    groups = saved(placed.groupBy(F.col(group).alias("_of")).agg(F.min("_at").alias("tree"), F.count("*").alias("size")), "manifest-groups")
    return placed.join(groups, F.col(group).eqNullSafe(F.col("_of"))).select(
        *rows.columns, "tree", (F.col("_at") - F.col("tree")).alias("place"), "size")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``before`` and ``after``: the digests of the siblings on each side, in order."""
    none, place, slot = F.lit(b""), F.col("place"), F.expr(f"place % {arity}")
    found, later = nodes, []
    for shift in range(1, arity):
        # Each node is offered to the one that stands ``shift`` slots before it, around the end of the run.
        towards = place.bitwiseXOR(1) if arity == 2 else place - slot + (slot + arity - shift) % arity
        offered = nodes.select(F.col("tree").alias("_tree"), towards.alias("_place"), F.col("digest").alias(f"_sibling{shift}"))
        found = found.join(offered, (F.col("tree") == F.col("_tree")) & (place == F.col("_place")), "left").drop("_tree", "_place")
        later.append((slot + shift < arity, F.coalesce(F.col(f"_sibling{shift}"), none)))
    return found.select(
        *nodes.columns, F.concat(*(F.when(~after, s).otherwise(none) for after, s in later)).alias("before"),
        F.concat(*(F.when(after, s).otherwise(none) for after, s in later)).alias("after"))


def _trees(leaves: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """The leaves with their ``path``, and ``tree`` and ``digest`` of every root.

    ``leaves`` has ``tree``, ``place``, ``size`` of the tree, binary ``digest``
    and any other columns, which stay.
    """
    levels, nodes = [], leaves
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        levels.append(saved(_with_siblings(nodes, arity), "manifest-level"))
        if largest <= 1:
            break
        nodes = levels[-1].filter(f"size > 1 and place % {arity} = 0").select(
            "tree", F.expr(f"place div {arity}").alias("place"), F.expr(f"(size + {arity - 1}) div {arity}").alias("size"),
            F.unhex(_joined(F.lit(b""), _text(F.col("digest")), F.col("after"))).alias("digest"))
        largest = -(-largest // arity)
    roots = levels[0].filter("size = 1").select("tree", "digest")
    for level in levels[1:]:
        roots = roots.unionAll(level.filter("size = 1").select("tree", "digest"))
    no_steps, above = F.array().cast(f"array<{STEP}>"), None
    for level in reversed(levels):
        own = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(no_steps)
        if above is None:
            above = level.withColumn("path", own)
            continue
        parents = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("path").alias("_above"))
        above = level.join(parents, (F.col("tree") == F.col("_tree")) & (F.expr(f"place div {arity}") == F.col("_place"))
                           & (F.col("size") > 1), "left").withColumn("path", F.concat(own, F.coalesce("_above", no_steps)))
    return above.select(*leaves.columns, "path"), roots


def manifest(rows: DataFrame, leaf: str, group: str, order: str, arity: int = 2) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``; their column ``leaf`` holds the hex digest of each row.

    Other columns of ``rows`` travel through every step of the lowest level, so
    pass those alone that the result needs.
    """
    packed = saved(rows.select(F.struct(*rows.columns).alias("row"), F.col(group).alias("group"), F.col(order).alias("order"),
                               F.unhex(leaf).alias("digest")), "manifest-leaves")
    leaves, subroots = _trees(numbered(packed, "group", ["order", "digest"]), arity)
    # Trees are named by the place of their first leaf, which follows the order of the groups.
    tops = subroots.select(F.lit(0).alias("all"), F.col("tree").alias("of"), "digest")
    tops, root = _trees(numbered(tops, "all", ["of"]), arity)
    tops = saved(tops.select("of", F.col("digest").alias("subroot"), F.col("path").alias("_top")).crossJoin(
        F.broadcast(root.select(F.col("digest").alias("root")))), "manifest-subroots")
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    return leaves.join(tops, F.col("tree") == F.col("of")).select(
        *(F.col("row")[c].alias(c) for c in kept), _text(F.col("subroot")).alias("subroot"), _text(F.col("root")).alias("root"),
        F.concat("path", "_top").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and the siblings on its path."""
    return F.aggregate(path, leaf, lambda digest, step: _joined(step["before"], digest, step["after"]))


def proof_digest(path: Column) -> Column:
    """Lower-case hex SHA-256 of all siblings on a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(_text(s["before"]), _text(s["after"]))), ""), 256)
