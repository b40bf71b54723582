"""Personal data in texts: fixed formats, and identifiers that stand where known ones do.

1. ``base_spans`` finds e-mail addresses, IP addresses, card and phone numbers by
   their format, ``secret_spans`` random-looking values assigned to a name such as
   token or password. They are the seeds.
2. Each value with a digit or an @ stands in patterns, one of each form: the two words
   before it, the word before it if that begins a line, and the word before it
   anywhere. The start of a document counts as a word. Patterns that introduce at
   least ``SUPPORT`` different values are looked up in all texts, with all that follows them.
3. Patterns and the values that follow them form a graph. A pattern is trusted by the
   share of its mentions that are trusted values, once it introduces ``SUPPORT``
   of these; a value by the patterns that introduce it and are more often right than
   wrong. Trust spreads from the seeds for ``ROUNDS`` rounds, so values learned in one
   round raise patterns in the next that no seed follows. Forms describe the same
   mentions, so the form that speaks most for a value counts.
4. Values that follow a pattern trusted by ``TRUST`` or more are reported with the
   most frequent kind of the first such form. A value is a word, or a number with the
   groups of digits that follow it on its line. Secrets found as seeds are reported too.

Texts in which nothing introduces personal data gain no spans in this way.
Null texts are empty and have no spans. Spans are code points, end exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ratelane.llm import textblocks as tb
from ratelane.llm.tables import packed, saved, unpacked

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
SUPPORT = 5
ROUNDS = 3
TRUST = 0.8
LIKELY = 0.5
PATTERN_BLOCK = 1_000_000
SHORTEST = 5

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never begins inside a run of digits, as it would have begun with the run.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A word that ends in digits and has no small letters may be the first group of a longer number.
# The longest numbers written in groups, those of bank accounts, have nine.
GROUPED = re.compile(r"[^a-z@]*[0-9]\)?")
GROUPS = re.compile(r"(?:[ \t]+(?:[-/][ \t]+)?\(?[0-9]+\)?(?:[-./]?[0-9]+)*(?![^\s.,;:!?)\]}<>\"'|])){1,8}")
# A name of a secret, an assignment and the value.
ASSIGNED = re.compile(r"(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key|private[_-]?key|credential)[\w-]{0,40}[\"']?"
                      r"[ \t]{0,4}[:=][ \t]{0,4}[\"']?([a-z0-9_+/~-]++(?:\.[a-z0-9_+/~-]++)*+={0,2})", re.ASCII | re.IGNORECASE)
SHORTEST_SECRET = 16
MARKS = np.zeros(256, bool)
MARKS[[*range(48, 58), 64]] = True
EDGES = " \t\r\n.,;:!?()[]{}<>\"'|"
SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
ARROW_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(int("0246813579"[int(d)]) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind and start; per kind the leftmost matches that don't overlap."""
    found = []
    end, after, at = 0, 0, text.find("@")
    while at >= 0:
        start = max(end, after)
        start += len(text[start:at].rstrip(LOCAL))
        if start < at and (m := DOMAIN.match(text, at + 1)):
            end = m.end()
            found.append(("email", start, end))
        after, at = at + 1, text.find("@", at + 1)
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(n := p.lstrip("0")) < 4 and int(n or 0) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of assigned secrets, which mix letters and digits."""
    return [(SECRET, *m.span(1)) for m in ASSIGNED.finditer(text)
            if m.end(1) - m.start(1) >= SHORTEST_SECRET and re.search("[0-9]", m[1]) and re.search("[A-Za-z]", m[1])]


class Page:
    """One document's words and their places in code points."""

    def __init__(self, block: tb.Block, words: tb.Words, row: int):
        self.row, self.text = row, block.text(row).decode()
        begin = block.offsets[row]
        chars = np.cumsum((block.data[begin: block.offsets[row + 1]] & 0xC0) != 0x80)
        own = slice(words.first[row], words.first[row + 1])
        self.first = own.start
        self.starts = chars[words.starts[own] - begin] - 1
        self.ends = chars[words.ends[own] - 1 - begin]

    def word_at(self, char: int) -> int:
        return int(np.searchsorted(self.starts, char, "right")) - 1

    def value_at(self, i: int) -> tuple[str, int, int] | None:
        """The value that begins with word i of the block, without outer punctuation, if it could name someone or something."""
        start, end = int(self.starts[i - self.first]), int(self.ends[i - self.first])
        if GROUPED.fullmatch(self.text, start, end) and (more := GROUPS.match(self.text, end)):
            end = more.end()
        word = self.text[start:end]
        start += len(word) - len(word.lstrip(EDGES))
        word = word.strip(EDGES)
        if word.count(")") > word.count("(") and self.text[start - 1: start] == "(":
            start, word = start - 1, "(" + word
        return (word, start, start + len(word)) if len(word) >= SHORTEST and re.search("[0-9@]", word) else None

    def known_values(self) -> dict[int, tuple[str, int, int, str]]:
        """Seeds (value, start, end, kind) by the word of the block in which they begin."""
        found = {}
        for kind, start, end in reversed(base_spans(self.text) + secret_spans(self.text)):
            word = self.word_at(start)
            # A secret in one word with its name doesn't stand behind the word before.
            if kind != SECRET or not self.text[self.starts[word]: start].strip(EDGES):
                found[self.first + word] = (self.text[start:end], start, end, kind)
        return found


def _marked_rows(block: tb.Block) -> np.ndarray:
    """Rows with a digit or an @; others hold no identifier."""
    places = np.flatnonzero(MARKS[block.data])
    return np.flatnonzero(np.diff(np.searchsorted(places, block.offsets)))


def _contexts(block: tb.Block, words: tb.Words) -> list[np.ndarray]:
    """For each word of the block a hash of what stands before it, in each of the forms; 0 where a form doesn't apply."""
    n, heads = len(words.hashes), words.first[:-1][np.diff(words.first) > 0]
    last, second = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    last[1:] = words.hashes[:-1]
    last[heads] = 0
    second[1:] = last[:-1]
    second[heads] = 0
    line = np.searchsorted(np.flatnonzero(block.data == 10), words.starts)
    begins = np.ones(n, bool)
    begins[1:] = line[1:] != line[:-1]
    begins[heads] = True
    labelled = np.zeros(n, bool)
    labelled[1:] = begins[:-1]
    pair = tb.mix(tb.mix(second + np.uint64(1)) + last)
    return [pair, np.where(labelled & (last != 0), tb.mix(last + np.uint64(2)), np.uint64(0)),
            np.where(last != 0, tb.mix(last + np.uint64(3)), np.uint64(0))]


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each value that could be an identifier with the patterns before it; the kind is null unless it is a seed."""
    for _, block in tb.blocks(batches):
        words, out = tb.Words(block, tb.SPACED_WORDS), set()
        contexts, row_of = _contexts(block, words), words.rows()
        places = np.flatnonzero(MARKS[block.data])
        page, known, end = None, {}, 0
        for word in np.unique(np.searchsorted(words.starts, places, "right") - 1).tolist():
            if page is None or row_of[word] != page.row:
                page, end = Page(block, words, row_of[word]), 0
                known = page.known_values()
            if word not in known and page.starts[word - page.first] < end:
                continue
            if value := known.get(word) or page.value_at(word):
                end = value[2]
                out.update((int(form[word]), value[0], value[3] if word in known else None) for form in contexts if form[word])
        rows = list(out)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.array([x[0] for x in rows], np.uint64).view(np.int64)), pa.array([x[1] for x in rows], pa.string()),
            pa.array([x[2] for x in rows], pa.string())], names=["pattern", "value", "kind"])


def _instances(patterns):
    """What follows the patterns: values that look like identifiers one by one, other words as a count (null value)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = tb.Lookup(patterns.value)
        for _, block in tb.blocks(batches):
            words, counts = tb.Words(block, tb.SPACED_WORDS), Counter()
            row_of, marked = words.rows(), np.zeros(block.rows, bool)
            marked[_marked_rows(block)] = True
            found = [(form, hits, contexts[hits].view(np.int64)) for form, contexts in enumerate(_contexts(block, words))
                     if len(hits := lookup.find(contexts))]
            values, page, known = {}, None, {}
            for word in np.unique(np.concatenate([hits[marked[row_of[hits]]] for _, hits, _ in found] or [[]])).astype(int).tolist():
                if page is None or row_of[word] != page.row:
                    page = Page(block, words, row_of[word])
                    known = page.known_values()
                if value := known.get(word) or page.value_at(word):
                    values[word] = value[0]
            for form, hits, contexts in found:
                counts.update((context, form, values.get(word)) for word, context in zip(hits.tolist(), contexts.tolist()))
            yield pa.RecordBatch.from_arrays([
                pa.array([k[0] for k in counts], pa.int64()), pa.array([k[1] for k in counts], pa.int32()),
                pa.array([k[2] for k in counts], pa.string()), pa.array(list(counts.values()), pa.int64())],
                names=["pattern", "form", "value", "n"])
    return run


def trusted_patterns(docs: DataFrame, support: int = SUPPORT, trust: float = TRUST) -> DataFrame:
    """Patterns that reliably introduce personal data: ``pattern``, ``kind``, ``trust``."""
    texts, spark = docs.select("text"), docs.sparkSession
    mentions = saved(texts.mapInArrow(_mentions, "pattern long, value string, kind string").distinct(), "mentions")
    seeds = saved(mentions.filter("kind is not null").groupBy("value").agg(F.min("kind").alias("seed")), "seeds")
    candidates = saved(mentions.groupBy("pattern").agg(F.countDistinct("value").alias("n")).filter(F.col("n") >= support), "patterns")
    edges = spark.createDataFrame([], "pattern long, form int, value string, n long")
    rows = candidates.select("pattern").toLocalIterator()
    while block := [r[0] for r in islice(rows, PATTERN_BLOCK)]:
        keys = spark.sparkContext.broadcast(np.sort(np.array(block, np.int64).view(np.uint64)))
        edges = edges.unionAll(saved(texts.mapInArrow(_instances(keys), edges.schema)
                                     .groupBy("pattern", "form", "value").agg(F.sum("n").alias("n")), "instances"))
    values = edges.filter("value is not null")
    others = edges.filter("value is null").select("pattern", "n", F.lit(None).cast("string").alias("kind"), F.lit(0.0).alias("belief"))
    beliefs = seeds.select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("belief"))
    for _ in range(ROUNDS):
        found = values.join(beliefs, "value", "left").select("pattern", "n", "kind", F.coalesce("belief", F.lit(0.0)).alias("belief"))
        kinds = found.unionAll(others).groupBy("pattern", "kind").agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.col("belief")).alias("right"), F.count_if(F.col("belief") >= LIKELY).alias("values"))
        patterns = saved(kinds.groupBy("pattern").agg(
            F.max_by("kind", F.struct("values", "kind")).alias("kind"), F.sum("values").alias("values"),
            (F.sum("right") / F.sum("n")).alias("trust")).filter((F.col("values") >= support) & (F.col("trust") >= LIKELY)), "trust")
        learned = values.join(patterns.select("pattern", "kind", "trust"), "pattern").groupBy("value", "form").agg(
            (1 - F.exp(F.sum(F.log1p(-F.least("trust", F.lit(0.99)))))).alias("learned"),
            F.max_by("kind", F.struct("trust", "kind")).alias("kind")).groupBy("value").agg(
            F.max("learned").alias("learned"), F.max_by("kind", F.struct("learned", "kind")).alias("kind"))
        beliefs = learned.join(seeds, "value", "full").select(
            "value", F.coalesce("seed", "kind").alias("kind"), F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.col("learned")).alias("belief"))
    return patterns.filter(F.col("trust") >= trust).select("pattern", "kind", "trust")


def _report(patterns, passed: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, kinds = patterns.value
        lookup = tb.Lookup(keys)
        for batch, block in tb.blocks(batches, "_text"):
            words = tb.Words(block, tb.SPACED_WORDS)
            base, more = [[] for _ in range(block.rows)], [[] for _ in range(block.rows)]
            contexts = _contexts(block, words) if len(keys) else None
            for row in _marked_rows(block):
                text = block.text(row).decode()
                found, secrets = base_spans(text), secret_spans(text)
                base[row], more[row] = ([dict(zip(("kind", "start", "end"), x)) for x in spans] for spans in (found, secrets))
                if contexts is None:
                    continue
                own, hits = slice(words.first[row], words.first[row + 1]), {}
                for form in contexts:
                    for i in lookup.find(form[own]).tolist():
                        hits.setdefault(own.start + i, form[own.start + i])
                if hits:
                    page, end = Page(block, words, row), 0
                    taken = sorted((s, e) for _, s, e in found + secrets)
                    for i in sorted(hits):
                        value = page.value_at(i)
                        if value and value[1] >= end and not overlaps(taken, value[1], value[2]):
                            end = value[2]
                            more[row].append({"kind": kinds[np.searchsorted(keys, hits[i])], "start": value[1], "end": end})
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in passed), pa.array(base, pa.list_(ARROW_SPAN)),
                                              pa.array(more, pa.list_(ARROW_SPAN))], names=[*passed, "formats", "learned"])
    return run


def overlaps(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether any of the sorted spans shares a character with start:end; a span of each kind may reach over the next."""
    stop = bisect_left(spans, (end,))
    return any(e > start for _, e in spans[max(0, stop - len(KINDS) - 1): stop])


def find_personal_data(docs: DataFrame, text: str = "text", support: int = SUPPORT, trust: float = TRUST) -> DataFrame:
    """``docs`` with the spans found by format in ``formats``, secrets and those found by context in ``learned``.

    Columns of these names are replaced.
    """
    rows = trusted_patterns(docs.select(F.col(text).alias("text")), support, trust).select("pattern", "kind").collect()
    keys = np.array([r["pattern"] for r in rows], np.int64).view(np.uint64)
    order = np.argsort(keys)
    found = docs.sparkSession.sparkContext.broadcast((keys[order], [rows[i]["kind"] for i in order]))
    texts = packed(docs, _text=F.col(text))
    schema = StructType([texts.schema["row"], StructField("formats", ArrayType(SPAN)), StructField("learned", ArrayType(SPAN))])
    return unpacked(texts.mapInArrow(_report(found, ["row"]), schema), docs.columns, "formats", "learned")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    rank = F.array(*map(F.lit, (*KINDS, SECRET)))
    ordered = F.array_sort(F.transform(F.concat("formats", "learned"), lambda x: F.struct(
        F.array_position(rank, x["kind"]).alias("rank"), x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    name = lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(formats, x -> x.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.array_join(F.transform("formats", name), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform(ordered, name), ",").alias("spans"), F.size("learned").cast("long").alias("n_learned"))
