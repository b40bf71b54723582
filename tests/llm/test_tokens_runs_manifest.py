"""Token ids, periodic runs and dataset manifests against the tokenizers library, brute force and plain hashing. Rows are made up."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratelane.llm import bpe, lexicon, manifest, runs

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
CLASHING = "doc_id long, text string, ids string, decoded string, runs string, n_words string, row string, path string, root string, digest string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, *["mine"] * 8) for i, t in enumerate(texts)], CLASHING)


# ------------------------------------------------------------ tokens


@pytest.mark.parametrize("words", [0, 30, 100_000])
def test_token_ids_equal_the_library_whatever_the_lexicon_holds(spark, words):
    bits = ["'", "'s", "'LL", "'re", "L", "s", "é", "é", "ΑΣ", "İ", "1", "२", "½", " ", "\t", "\xa0", "\x1f", "<|endoftext|>", "<|", "̸",
            ">", "😀", "ß", "你好", "Ᲊ", "‍", "\0", "''", "the", "ing"]
    pick = random.Random(1)
    texts = [None, "", " \n", "a" * 3000, "'" * 500, *("".join(pick.choices(bits, k=pick.randrange(15))) for _ in range(1500))]
    docs, library = table(spark, texts), Tokenizer.from_file(TOKENIZER)
    encoder = bpe.Encoder(docs, TOKENIZER, words)
    rows = {r["doc_id"]: r for r in encoder.decode(encoder.encode(docs)).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == want, text
        assert rows[i]["decoded"] == library.decode(want, skip_special_tokens=False)
        assert rows[i]["runs"] == "mine"


def test_no_rows_have_no_tokens(spark):
    docs = table(spark, ["a"]).limit(0)
    encoder = bpe.Encoder(docs, TOKENIZER)
    assert encoder.decode(encoder.encode(docs)).collect() == []


def test_lexicon_finds_its_words_alone_and_shares_endings():
    words = sorted({f"{a}{b}ing".encode() for a in "abcdefgh" for b in "xyz"} | {b"", b"a", b"axing2"} - {b""})
    arrays = lexicon.compiled((w, [i, i + 1]) for i, w in enumerate(words))
    # Three letters follow each first letter in the same way.
    assert len(arrays["final"]) < 15
    found = lexicon.Lexicon(arrays)
    asked = [*words, b"ax", b"zxing", b"axing3", b""]
    ends = np.cumsum([len(w) for w in asked])
    ranks = found.find(np.frombuffer(b"".join(asked), np.uint8), ends - [len(w) for w in asked], ends)
    assert ranks.tolist() == [*range(len(words)), -1, -1, -1, -1]
    with pytest.raises(ValueError):
        lexicon.compiled([(b"b", []), (b"a", [])])


# ------------------------------------------------------------ runs


def plain_runs(words):
    """All runs by comparing every pair of words for every period."""
    found, seen = [], set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q) and (start, i + q) not in seen:
                seen.add((start, i + q))
                found.append((start, i + q - start, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(400):
        texts = [np.concatenate([np.zeros(0, int), *(np.tile(rng.integers(0, rng.integers(2, 6), rng.integers(1, 9)), rng.integers(1, 9))
                                                     for _ in range(rng.integers(0, 6)))]) for _ in range(rng.integers(1, 5))]
        counts = np.array([len(t) for t in texts])
        found = list(zip(*(a.tolist() for a in runs.find_runs(np.concatenate(texts).astype(np.int64), counts))))
        begins = np.cumsum(counts) - counts
        assert found == [(s + b, n, q) for t, b in zip(texts, begins.tolist()) for s, n, q in plain_runs(t.tolist())]


def test_places_are_tested_in_any_number_of_blocks(monkeypatch):
    words, counts = np.tile(np.arange(7), 40).astype(np.int64), np.array([0, 280, 0])
    for size in (3, 50, 1 << 21):
        monkeypatch.setattr(runs, "PLACES", size)
        assert [a.tolist() for a in runs.find_runs(words, counts)] == [[0], [280], [7]]


def test_marked_runs_and_collapsed_texts(spark):
    texts = [None, "", "one", "so " * 6, "start " + "la di  da\n" * 5 + "end", "a b c " * 3, "x " * 50_000]
    got = {r["doc_id"]: r for r in runs.mark_runs(table(spark, texts)).collect()}
    assert [[tuple(x) for x in got[i]["runs"]] for i in range(7)] == [[], [], [], [(0, 6, 1)], [(1, 15, 3)], [], [(0, 50_000, 1)]]
    assert [got[i]["collapsed"] for i in range(7)] == ["", "", "one", "so", "start la di da end", "a b c a b c a b c", "x"]
    assert got[4]["n_words"] == 17 and got[4]["ids"] == "mine"


# ------------------------------------------------------------ manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(leaves, arity):
    while len(leaves) > 1:
        leaves = [digest("".join(leaves[i: i + arity])) for i in range(0, len(leaves), arity)]
    return leaves[0]


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_roots_and_proofs(spark, arity):
    groups = ["b"] * 11 + [None] * 4 + ["a"] + ["ä"] * 2
    rows = [(None if i == 3 else 100 - i, g, f"text {i}", "mine", "mine") for i, g in enumerate(groups)]
    docs = spark.createDataFrame([*rows, rows[0]], "id long, lang string, text string, path string, digest string")
    leaves = docs.withColumn("leaf", manifest.row_digest(F.col("id"), F.col("lang"), F.col("text")))
    found = manifest.manifest(leaves, "leaf", "lang", "id", arity)
    got = found.withColumn("folded", manifest.folded(F.col("leaf"), F.col("path"))).withColumn(
        "changed", manifest.folded(manifest.row_digest(F.col("text")), F.col("path"))).collect()

    def leaf(r):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:3]))

    by_group = {}
    for r in sorted([*rows, rows[0]], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        by_group.setdefault(r[1], []).append(leaf(r))
    subroots = {g: plain_root(x, arity) for g, x in by_group.items()}
    root = plain_root([subroots[g] for g in (None, "a", "b", "ä")], arity)
    assert len(got) == 19 and {r["root"] for r in got} == {root}
    assert all(r["subroot"] == subroots[r["lang"]] and r["folded"] == root != r["changed"] and r["digest"] == "mine" for r in got)


def test_no_rows_have_no_manifest(spark):
    docs = spark.createDataFrame([], "id long, lang string, leaf string")
    assert manifest.manifest(docs, "leaf", "lang", "id").collect() == []
