"""Document fingerprints: a hash tree over pieces, paragraphs and the whole document.

A paragraph is a line; its pieces are runs of two words at most, which end at a
sentence end. Words longer than ``LONGEST`` characters are cut, so that texts
without blanks have pieces, too. Short texts thus have several pieces, and an
edit leaves those before it as they are. Paragraph digests hash the digests of their pieces and the root
hashes those of the paragraphs. A fingerprint string is
``root:paragraph digests:piece sketch``:

* equal texts have equal strings, and roots alone test equality;
* paragraph digests that differ locate an edit (``changed_paragraphs``);
* the sketch, the smallest ``SKETCH`` distinct piece digests, estimates which
  share of pieces two documents have in common (``likeness``).

A null text is an empty one. Two empty texts are alike (1.0); an empty and a
filled one are not (0.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

LONGEST = 16
WORD = r"[^\s.!?]{1,%d}" % LONGEST
PIECE = rf"\s*{WORD}(?:\s+{WORD})?[.!?]*|\s+|[.!?]+"
SKETCH = 128
# Documents are compared with their neighbour by id inside ranges of 2**RANGE_BITS ids;
# range ends are linked inside groups of 2**GROUP_BITS ranges.
RANGE_BITS = 8
GROUP_BITS = 16
LEAST = -(1 << 63)


def fingerprint(text: Column) -> Column:
    pieces = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n", -1),
        lambda line: F.transform(F.regexp_extract_all(line, F.lit(PIECE), F.lit(0)), F.md5))
    # Each step is the argument of the next one, so that no digest is computed twice.
    built = F.transform(F.array(pieces), lambda p: F.struct(
        F.transform(p, lambda line: F.md5(F.concat_ws("", line))).alias("paragraphs"),
        F.slice(F.array_sort(F.array_distinct(F.transform(F.flatten(p), lambda d: F.substring(d, 1, 8)))), 1, SKETCH).alias("sketch")))
    return F.transform(built, lambda b: F.concat_ws(
        ":", F.sha2(F.concat_ws("", b["paragraphs"]), 256),
        F.concat_ws("", F.transform(b["paragraphs"], lambda d: F.substring(d, 1, 8))),
        F.concat_ws(",", b["sketch"])))[0]


def root(print_: Column) -> Column:
    return F.substring_index(print_, ":", 1)


def paragraph_digests(print_: Column) -> Column:
    return F.regexp_extract_all(F.split(print_, ":")[1], F.lit("(.{8})"), F.lit(1))


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Numbers (from 0) of the new document's paragraphs that the old one lacks."""
    known = paragraph_digests(old)
    marked = F.transform(paragraph_digests(new), lambda d, i: F.when(~F.array_contains(known, d), i))
    return F.filter(marked, lambda i: i.isNotNull())


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of pieces (0 to 1) that two fingerprints have in common."""
    sides = F.array(F.struct(*(F.filter(F.split(F.split(x, ":")[2], ","), lambda d: d != "").alias(n)
                               for x, n in ((a, "a"), (b, "b")))))
    lowest = F.transform(sides, lambda s: F.struct(
        F.slice(F.array_sort(F.array_union(s["a"], s["b"])), 1, SKETCH).alias("union"),
        F.array_intersect(s["a"], s["b"]).alias("both")))
    jaccard = F.transform(lowest, lambda s: F.when(F.size(s["union"]) == 0, 1.0).otherwise(
        F.size(F.array_intersect(s["union"], s["both"])) / F.size(s["union"])))[0]
    return F.when(root(a) == root(b), F.lit(1.0)).otherwise(2 * jaccard / (1 + jaccard))


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the next document by descending doc_id.

    After the last document comes the first; a null doc_id is the smallest one,
    and documents that share an id follow by the hash of their text. Documents
    meet in ranges of ids. Each range borrows a copy of the document that
    follows its last one, found from the ends of the ranges alone.
    """
    from pyspark.sql import Window

    keyed = docs.withColumn("_id", F.coalesce("doc_id", F.lit(LEAST))).withColumn("_range", F.shiftright("_id", RANGE_BITS))
    tops = keyed.groupBy("_range").agg(F.max("_id").alias("top")).withColumn("_group", F.shiftright("_range", GROUP_BITS))
    groups = tops.groupBy("_group").agg(F.max("top").alias("top"))
    linked = groups.select("_group", F.coalesce(F.lag("top").over(Window.orderBy("_group")), F.max("top").over(
        Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("before"))
    borrow = tops.join(linked, "_group").select(
        F.col("_range").alias("_to"),
        F.coalesce(F.lag("top").over(Window.partitionBy("_group").orderBy("_range")), "before").alias("_id"))
    copies = keyed.join(borrow, "_id").withColumn("_range", F.col("_to")).drop("_to").select(*keyed.columns)
    both = keyed.withColumn("_borrowed", F.lit(False)).unionByName(copies.withColumn("_borrowed", F.lit(True)))
    order = Window.partitionBy("_range").orderBy("_borrowed", F.desc("_id"), F.xxhash64("text"))
    return (both.repartition("_range")
            .withColumn("next", F.lead(F.struct(*columns)).over(order))
            .filter(~F.col("_borrowed")).drop("_id", "_range", "_borrowed"))


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and an edit of it, whose last half is taken from the next document."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next.text"), F.lit(1), half))
    pairs = with_next_document(docs, ["text"]).select("doc_id", "text", F.col("next.text").alias("next"), edited.alias("edited"))
    prints = pairs.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.transform(F.array("text", "edited", "next"), fingerprint).alias("prints"))
    p = F.col("prints")
    return prints.select("doc_id", "n_chars", "edited_sha256", p[0].alias("fingerprint"), p[1].alias("edited_fingerprint"),
                         likeness(p[0], p[1]).alias("near_edited"), likeness(p[0], p[2]).alias("near_next"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    return edit_likeness(spark.read.parquet(f"{sf_dir}/documents.parquet"))
