"""Byte-pair encoding of whole texts with a public tokenizer file, and back.

The words that the corpus has most often are compiled, with their token ids, into
a minimal acyclic transducer (``lexicon``), a file that Spark hands to every
executor and that its Python processes map into memory. A block of texts is
split into words at once and each distinct word is looked up once. Words that the lexicon
lacks are merged exactly, pair by pair in the order of the merge rules, so the
lexicon's size changes the speed and never a result.

The file must describe a BPE model with word ends over lower-cased words without
white space: composed characters, contractions, runs of letters, single digits and
runs of other characters. Special tokens standing in a text become their ids.

A null or empty text has no tokens and decodes to an empty text. Repeated rows are
each encoded.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import tempfile
import unicodedata
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

from ratelane.llm import textblocks as tb
from ratelane.llm.lexicon import Lexicon, compiled
from ratelane.llm.tables import packed, saved, unpacked

TOKENIZER_FILE = "word_bpe_49k.json"
# Words of the lexicon. The rest is merged, and remembered by each process up to so many words.
LEXICON_WORDS = 1 << 18
REMEMBERED = 1 << 16
LONG_WORD = 256
NO_RULE = (1 << 62, 0)
WORD_END = "</w>"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE, LETTER, NUMBER, OTHER = 1, 2, 3, 4


def byte_names() -> list[str]:
    """The character that stands for each byte in the file: itself where it is printable, else one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Rules:
    """What workers need of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        model = file["model"]
        steps = [n["type"] for n in file["normalizer"]["normalizers"]]
        split = file["pre_tokenizer"]["pretokenizers"][0]["pattern"].get("Regex")
        if model["end_of_word_suffix"] != WORD_END or steps != ["NFC", "Replace", "Lowercase"] or split != PATTERN or any(
                t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in file["added_tokens"]):
            raise ValueError(f"{path} splits texts in another way than this encoder")
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.names = {i: n.encode() for n, i in (vocabulary | self.special).items()}
        self.inner, self.last = ([vocabulary[c + end] for c in byte_names()] for end in ("", WORD_END))
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        # The file's own splitting rules without its vocabulary.
        self.splitting = json.dumps(file | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []})

    def merged(self, word: bytes) -> list[int]:
        """Token ids of one word: of all neighbours that a rule joins, the earliest rule's leftmost pair is joined first."""
        ids = [*(self.inner[b] for b in word[:-1]), self.last[word[-1]]]
        if len(ids) > LONG_WORD:
            return self._merged_long(ids)
        rule = self.merges.get
        rules = [rule(pair, NO_RULE) for pair in zip(ids, ids[1:])]
        while rules and (first := min(rules)) is not NO_RULE:
            i = rules.index(first)
            ids[i: i + 2] = [first[1]]
            del rules[i]
            if i:
                rules[i - 1] = rule((ids[i - 1], ids[i]), NO_RULE)
            if i < len(rules):
                rules[i] = rule((ids[i], ids[i + 1]), NO_RULE)
        return ids

    def _merged_long(self, ids: list) -> list[int]:
        """The same with a queue of pairs, whose work grows little faster than the word."""
        n = len(ids)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = []

        def offer(i: int) -> None:
            if i >= 0 and right[i] < n and (rule := self.merges.get((ids[i], ids[right[i]]))):
                heapq.heappush(queue, (rule[0], i, rule[1]))

        for i in range(n - 1):
            offer(i)
        while queue:
            rank, i, joined = heapq.heappop(queue)
            if ids[i] is None or right[i] >= n or self.merges.get((ids[i], ids[right[i]])) != (rank, joined):
                continue
            gone = right[i]
            ids[i], ids[gone], right[i] = joined, None, right[gone]
            if right[i] < n:
                left[right[i]] = i
            offer(left[i])
            offer(i)
        return [i for i in ids if i is not None]


class Splitter:
    """Splits many texts into words at once. Character classes are asked of the tokenizer, once for each character."""

    def __init__(self, rules: Rules):
        self.rules = Tokenizer.from_str(rules.splitting)
        self.kinds = np.zeros(0x110000, np.uint8)
        self.known: set[str] = set()
        self.met: set[str] = set()
        # Characters newer than Python's tables: texts with them are normalized by the tokenizer.
        self.newer: set[str] = set()
        self._learn({" "})

    def _learn(self, characters: set[str]) -> None:
        for c in characters:
            if not self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(c)):
                kind = SPACE
            else:
                # "a" and the character twice: a letter joins both, numbers stand alone.
                kind = {1: LETTER, 2: OTHER, 3: NUMBER}[len(self.rules.pre_tokenizer.pre_tokenize_str(f"a{c}{c}"))]
            self.kinds[ord(c)] = kind
        self.known |= characters

    def normalized(self, text: str) -> str:
        characters = set(text) - self.met
        self.met |= characters
        self.newer |= {c for c in characters if unicodedata.category(c) == "Cn"}
        if self.newer and not self.newer.isdisjoint(text):
            low = self.rules.normalizer.normalize_str(text)
        else:
            # Python ends Greek words with another small sigma; the tokenizer doesn't.
            low = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        self._learn(set(low) - self.known)
        return low

    def words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, and where each text's words begin and end."""
        texts = [self.normalized(t) for t in texts]
        whole = " ".join([*texts, ""])
        chars = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        kinds = self.kinds[chars]
        begins = kinds != SPACE
        begins[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
        quotes = np.flatnonzero(begins & (chars == ord("'")))
        # The text ends with a space, and two more characters are looked at.
        ahead = np.append(chars, [32, 32, 32])
        one, two = ahead[quotes + 1], ahead[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        begins[quotes[short | long] + 1] = False
        after = np.concatenate([quotes[short] + 2, quotes[long] + 3])
        begins[after[kinds[after] == LETTER]] = True
        cuts = np.flatnonzero(begins | (kinds == SPACE))
        wide = np.ones(len(chars), np.uint8)
        for limit in (0x80, 0x800, 0x10000):
            wide += chars >= limit
        offsets = np.append(0, np.cumsum(wide, dtype=np.int64))
        bounds = np.append(offsets[cuts], offsets[-1])
        spans = pa.Array.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(bounds), pa.py_buffer(whole.encode())])
        ends = np.cumsum([len(t) + 1 for t in texts])
        is_word = begins[cuts]
        return spans.filter(pa.array(is_word)), np.searchsorted(cuts[is_word], np.append(0, ends))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch, _ in tb.blocks(batches, "text"):
        yield batch, [t or "" for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]


def _count(rules):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, special = Splitter(rules.value), _special(rules.value)
        for _, texts in _texts(batches):
            words, _ = splitter.words([" ".join(special.split(t)[::2]) for t in texts])
            counts = words.value_counts()
            yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.binary()), counts.field("counts")], names=["word", "n"])
    return run


def _special(rules: Rules) -> re.Pattern:
    """Splits a text at special tokens; every second part is one."""
    return re.compile("(" + "|".join(re.escape(s) for s in sorted(rules.special, key=len, reverse=True)) + ")")


def _merge(rules):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([rules.value.merged(w) for w in words], pa.list_(pa.int32()))],
                                             names=["word", "ids"])
    return run


class Encoder:
    """A corpus's lexicon and a tokenizer's rules, ready to be used by tasks."""

    def __init__(self, texts: DataFrame, tokenizer: str, words: int = LEXICON_WORDS):
        """Compile the most frequent words of the column ``text``, ``words`` at most; equally frequent ones go in or stay out together."""
        context = texts.sparkSession.sparkContext
        self.rules = context.broadcast(Rules(tokenizer))
        counts = saved(texts.select("text").mapInArrow(_count(self.rules), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
        # One row for each distinct frequency tells the least one that still fits.
        ranked = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("upto", F.expr("sum(words) over (order by n desc)"))
        least = ranked.filter(F.col("upto") <= words).agg(F.min("n")).first()[0]
        chosen = counts.filter(F.col("n") >= F.lit(least)).select("word")
        entries = sorted((bytes(r["word"]), r["ids"]) for r in chosen.mapInArrow(_merge(self.rules), "word binary, ids array<int>").collect())
        self.name = f"lexicon-{uuid.uuid4().hex}"
        path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), self.name)
        self.lengths = Lexicon.write(compiled(entries), path)
        context.addFile(path)

    def encode(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with ``ids``, the token ids as little-endian unsigned 32-bit integers."""
        rows = packed(docs, text=F.col(text))
        schema = StructType([rows.schema["row"], StructField("ids", BinaryType())])
        return unpacked(rows.mapInArrow(_encode(self.rules, self.name, self.lengths), schema), docs.columns, "ids")

    def decode(self, docs: DataFrame, ids: str = "ids") -> DataFrame:
        """``docs`` with ``decoded``, the names of all tokens joined by spaces; ids without a name are left out."""
        rows = packed(docs, ids=F.col(ids))
        schema = StructType([rows.schema["row"], StructField("decoded", StringType())])
        return unpacked(rows.mapInArrow(_decode(self.rules), schema), docs.columns, "decoded")


class Words:
    """Token ids, as bytes, of distinct words: from the lexicon, or merged and remembered."""

    def __init__(self, rules: Rules, lexicon: Lexicon):
        self.rules, self.lexicon, self.merged = rules, lexicon, {}

    def ids(self, words: pa.Array) -> list[bytes]:
        if not len(words):
            return []
        _, offsets, data = words.buffers()
        bounds = np.frombuffer(offsets, np.int64)[words.offset: words.offset + len(words) + 1]
        ranks = self.lexicon.find(np.frombuffer(data, np.uint8), bounds[:-1], bounds[1:])
        first, stored = self.lexicon.first, memoryview(self.lexicon.ids)
        found = [b""] * len(words)
        seen = np.flatnonzero(ranks >= 0)
        for i, a, b in zip(seen.tolist(), first[ranks[seen]].tolist(), first[ranks[seen] + 1].tolist()):
            found[i] = bytes(stored[a:b])
        for i in np.flatnonzero(ranks < 0).tolist():
            word = words[i].as_py()
            if word not in self.merged:
                if len(self.merged) >= REMEMBERED:
                    self.merged.clear()
                self.merged[word] = np.array(self.rules.merged(word), "<u4").tobytes()
            found[i] = self.merged[word]
        return found


def _encode(rules, name: str, lengths: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, special = Splitter(rules.value), _special(rules.value)
        known = Words(rules.value, Lexicon.mapped(SparkFiles.get(name), lengths))
        codes = {s: np.array([i], "<u4").tobytes() for s, i in rules.value.special.items()}
        for batch, texts in _texts(batches):
            parts = [special.split(t) for t in texts]
            words, bounds = splitter.words([piece for p in parts for piece in p[::2]])
            distinct = words.dictionary_encode()
            ids = known.ids(distinct.dictionary)
            places, row, out = distinct.indices.to_numpy(), 0, []
            for p in parts:
                own = []
                for k in range(0, len(p), 2):
                    own.extend(map(ids.__getitem__, places[bounds[row]: bounds[row + 1]].tolist()))
                    own.extend(codes[s] for s in p[k + 1: k + 2])
                    row += 1
                out.append(b"".join(own))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, pa.binary())], names=["row", "ids"])
    return run


def _decode(rules):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = rules.value.names
        for batch, _ in tb.blocks(batches, "ids"):
            out = [b" ".join(filter(None, map(names.get, np.frombuffer(ids or b"", "<u4").tolist()))).decode()
                   for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, pa.string())], names=["row", "decoded"])
    return run


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text they decode to.

    ``tokenizer`` is the path of a tokenizer file; by default it lies in the folder ``TOKENIZER_DIR``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoder = Encoder(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    found = encoder.decode(encoder.encode(docs).select("doc_id", "ids"))
    return found.select(
        "doc_id", F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
