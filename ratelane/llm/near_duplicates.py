"""Near-duplicate documents: MinHash candidates with sequential Bayesian verification.

A document's set holds its distinct runs of ``WORDS`` words. Documents with
100 * intersection >= ``percent`` * union are linked; linked documents form groups.

1. Documents with equal sets become one node, so exact copies cost nothing more.
2. Nodes that agree in a band of their signatures are candidates. There are so
   many bands that two nodes at the threshold share none of them with a
   probability of ``UNSEEN`` at most. Connected candidates form a neighbourhood.
3. A neighbourhood is ordered by set size and cut into blocks of ``BLOCK``
   nodes. Pairs of blocks whose sizes allow a link are compared in parallel.
   Signatures are compared in batches; after each batch a pair is dropped when
   the posterior probability that it reaches the threshold is below ``MISS``.
   Survivors are verified on their full sets, the most similar first, unless
   other links of the block already connect them.
4. Components of the verified links are the groups.

Null and empty texts have an empty set and are linked with nothing. A null
doc_id can be linked; a group's id is its smallest id that isn't null.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ratelane.llm import textblocks as tb
from ratelane.llm.components import components
from ratelane.llm.tables import saved

WORDS = 5
PERCENT = 85
ROWS = 5
UNSEEN = 1e-6
BATCH = 24
MISS = 1e-5
BLOCK = 256


def band_count(percent: int) -> int:
    """The fewest bands of ``ROWS`` hashes of which two sets at the threshold share one, but for ``UNSEEN``."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    apart, n = 1 - (percent / 100) ** ROWS, 1
    while apart ** n > UNSEEN:
        n += 1
    return n


def shingle_sets(block: tb.Block) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each row: runs of WORDS words, or all words of a shorter text."""
    words = tb.Words(block, tb.SPACED_WORDS)
    runs = tb.grams(words.hashes, WORDS)
    out = []
    for first, last in zip(words.first[:-1], words.first[1:]):
        if last - first >= WORDS:
            out.append(np.unique(runs[first: last - WORDS + 1]))
        else:
            out.append(tb.grams(words.hashes[first:last], last - first) if last > first else np.zeros(0, np.uint64))
    return out


def hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and summands of n hash functions."""
    seeds = tb.mix(np.arange(1, n + 1, dtype=np.uint64))
    return (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1), seeds.astype(np.uint32)


def signature(shingles: np.ndarray, multiply: np.ndarray, add: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set that isn't empty."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(multiply), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 1 << 12):
        values = low[at: at + (1 << 12), None] * multiply + add
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        np.minimum(out, values.min(0), out=out)
    return out


def node_of(shingles: np.ndarray) -> int:
    """A hash of the whole set."""
    total = tb.mix(np.array([shingles.sum() + np.uint64(len(shingles)), np.bitwise_xor.reduce(shingles)], np.uint64))
    return int((total[0] ^ (total[1] << np.uint64(1))).view(np.int64))


def _sketch(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        functions = hash_functions(band_count(percent) * ROWS)
        for batch, block in tb.blocks(batches):
            sets = shingle_sets(block)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([signature(s, *functions).view(np.int32) if len(s) else None for s in sets], pa.list_(pa.int32()))],
                names=["doc_id", "text_key", "n_shingles", "node", "signature"])
    return run


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, block in tb.blocks(batches):
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([s.tobytes() for s in shingle_sets(block)], pa.binary())],
                                         names=["node", "shingles"])


def fewest_matches(percent: int = PERCENT, miss: float = MISS) -> list[tuple[int, int]]:
    """(hashes compared, matches needed): with fewer matches, the similarity reaches the threshold
    with a posterior probability below ``miss``, from a uniform prior."""
    t, out = percent / 100, []
    for k in range(BATCH, band_count(percent) * ROWS + 1, BATCH):
        below, m = 0.0, 0
        # P(J >= t | m of k match) = P(Binomial(k + 1, t) <= m)
        while (below := below + comb(k + 1, m) * t ** m * (1 - t) ** (k + 1 - m)) < miss:
            m += 1
        out.append((k, m))
    return out


class Forest:
    def __init__(self, n: int):
        self.up = list(range(n))

    def find(self, x: int) -> int:
        while self.up[x] != x:
            self.up[x] = self.up[self.up[x]]
            x = self.up[x]
        return x

    def join(self, a: int, b: int) -> None:
        self.up[self.find(a)] = self.find(b)


def block_links(percent: int):
    """Links that connect the nodes of two blocks as all their links would."""
    def run(table: pa.Table) -> pa.Table:
        nodes, sizes = table["node"].to_pylist(), table["n_shingles"].to_numpy()
        marks = np.array(table["signature"].to_pylist(), np.int32)
        left, right = np.triu_indices(len(nodes), 1)
        fits = 100 * np.minimum(sizes[left], sizes[right]) >= percent * np.maximum(sizes[left], sizes[right])
        left, right = left[fits], right[fits]
        matches, done = np.zeros(len(left), np.int64), 0
        for k, needed in fewest_matches(percent):
            for at in range(done, k):
                column = marks[:, at]
                matches += column[left] == column[right]
            alive = matches >= needed
            left, right, matches, done = left[alive], right[alive], matches[alive], k
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        forest, found = Forest(len(nodes)), []
        for i in np.argsort(-matches, kind="stable"):
            a, b = int(left[i]), int(right[i])
            if forest.find(a) != forest.find(b):
                both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    forest.join(a, b)
                    found.append((nodes[a], nodes[b]))
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})
    return run


def candidate_neighbourhoods(nodes: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root`` of all nodes that share a band with another one."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(band_count(percent) - 1)), lambda i: F.xxhash64(i, F.slice("signature", i * ROWS + 1, ROWS)))
    members = nodes.select("node", F.explode(bands).alias("band"))
    leaders = members.groupBy("band").agg(F.min("node").alias("lead"), F.count("*").alias("n")).filter("n > 1")
    return components(members.join(leaders, "band"), "node", "lead")


def block_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Which pairs of blocks each node takes part in: ``node``, ``root``, ``low``, ``high``."""
    number = F.row_number().over(Window.partitionBy("root").orderBy("n_shingles", "node")) - 1
    placed = saved(groups.withColumn("block", F.floor(number / BLOCK)), "blocks")
    spans = placed.groupBy("root", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    a, b = spans.alias("a"), spans.alias("b")
    pairs = a.join(b, (F.col("a.root") == F.col("b.root")) & (F.col("a.block") <= F.col("b.block")) & (
        100 * F.col("a.most") >= percent * F.col("b.least"))).select("a.root", F.col("a.block").alias("low"), F.col("b.block").alias("high"))
    # A block that has other partners is compared with itself there, too.
    sides = pairs.select("root", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    return placed.join(sides, ["root", "block"]).select("node", "root", "low", "high")


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text), ``n_shingles``, ``component_id`` and ``kept`` of each row of documents.

    One id and text of each group is ``kept``, that with the smallest id; so are all documents without words.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = saved(texts.mapInArrow(
        _sketch(percent), f"doc_id {id_type}, text_key long, n_shingles long, node long, signature array<int>"), "sketches")
    nodes = rows.filter("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key")).alias("from"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    groups = saved(candidate_neighbourhoods(nodes, percent).join(nodes, "node"), "candidates")
    sources = groups.select("node", F.col("from.doc_id").alias("_id"), F.col("from.text_key").alias("_key"))
    chosen = texts.join(sources, (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    sets = chosen.select("node", "text").mapInArrow(_full_sets, "node long, shingles binary").dropDuplicates(["node"])
    sets = saved(sets.join(groups.select("node", "n_shingles", "signature"), "node"), "sets")
    links = block_pairs(groups.select("node", "root", "n_shingles"), percent).join(sets, "node").groupBy(
        "root", "low", "high").applyInArrow(block_links(percent), "a long, b long")
    found = components(links)
    member = rows.select("doc_id", "text_key", "n_shingles", "node").join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    own = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")
    first = member.filter("root is not null").groupBy("root").agg(F.min(own).alias("first"))
    return member.join(first, "root", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        (F.col("first").isNull() | F.col("first").eqNullSafe(own)).alias("kept"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates of every document; the document with the smallest id is kept."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text_key")


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group; a row that repeats id and text goes, too."""
    kept = near_duplicate_groups(docs, percent).filter("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_kept")).distinct()
    keyed = docs.withColumn("_key", F.xxhash64("text"))
    found = keyed.join(kept, (F.col("_key") == F.col("_kept")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return found.dropDuplicates(["doc_id", "_key"]).select(*docs.columns)
