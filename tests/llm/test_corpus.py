"""Small rows, made up for these tests, against brute force, exact round trips and known answers."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratelane.llm import (decontaminate, fingerprints, labelled, languages, lines, mixing, near_duplicates, personal_data, quality,
                          repeats, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, _n string"


def table(spark, texts, ids=None, sources=None):
    """Documents with two columns whose names operators also use."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", sources[k] if sources else f"s{k % 3}", len(t or ""), "mine", "mine") for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


def words(seed, n, vocabulary=5000):
    random = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in random.integers(0, vocabulary, n))


ODD = [None, "", " \n\t ", "é", "a b", "x" * 5000, words(1, 20000)]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_near_duplicates_match_brute_force(spark):
    base = words(2, 120).split()
    texts = [*ODD, *[" ".join(base[:120 - k] + [f"new{k}{j}" for j in range(k)]) for k in range(0, 24, 3)], " ".join(base), "A B", words(3, 50)]
    got = by_id(near_duplicates.near_duplicate_groups(table(spark, texts)))
    sets = []
    for t in texts:
        w = re.findall("[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 5, 0) + 1)} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]
    repeated = table(spark, ["one two three four five six"] * 3, ids=[None, 7, 7])
    assert [r["doc_id"] for r in near_duplicates.drop_near_duplicates(repeated).collect()] == [7]


def test_pipeline_keeps_one_of_copies_that_share_four_fifths(spark):
    base = words(7, 124).split()
    texts = [" ".join(base), " ".join([*base[:112], *(f"new{k}" for k in range(12))]), " ".join([*base[:98], *(f"other{k}" for k in range(26))])]
    docs = table(spark, texts)
    assert sorted(r["doc_id"] for r in near_duplicates.drop_near_duplicates(docs, 85).collect()) == [0, 1, 2]
    assert sorted(r["doc_id"] for r in corpus_pipeline.one_of_each(spark, docs, "").collect()) == [0, 2]
    assert [near_duplicates.band_count(p) for p in (80, 85, 100)] == [35, 24, 1]


def test_more_copies_than_a_block_form_one_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = words(4, 200).split()
    texts = [" ".join([*base[:k], f"edit{k}", *base[k + 1:]]) for k in range(0, 200, 10)]
    assert {r["component_id"] for r in near_duplicates.near_duplicate_groups(table(spark, texts)).collect()} == {0}


def test_decontamination_marks_whole_windows_in_any_number_of_blocks(spark):
    item, short = words(5, 14), "tiny item"
    texts = [*ODD, f"before {item.upper()} after", " ".join(item.split()[:9]), "a Tiny, item!", "tiny big item"]
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "")], "item_id long, text string")
    for block in (1, 100):
        got = by_id(decontaminate.contamination(table(spark, texts), benchmark, ["doc_id", "score"], block_items=block))
        assert {i: (r["hits"], r["items"]) for i, r in got.items() if r["hits"]} == {7: (list(range(1, 15)), ["1"]), 9: ([1, 2], ["2"])}
        assert got[7]["n_words"] == 16 and got[0]["n_words"] == 0


def test_passages_that_stand_earlier_go(spark):
    passage = words(6, 60)
    texts = [*ODD, "start " + passage + " end", passage, "é" + passage[:150] + "ü" + passage[100:], words(1, 20000), "ab" * 200]
    got = by_id(repeats.remove_repeats(table(spark, texts)))
    seen = set()
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            run = data[k:k + 100]
            gone[k:k + 100] |= run in seen
            seen.add(run)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (got[i]["n_removed"], got[i]["kept"], got[i]["kept_sha256"]) == (gone.sum(), kept, hashlib.sha256(kept).hexdigest())
    twice = repeats.remove_repeats(table(spark, [passage, passage], ids=[1, 1])).collect()
    assert [r["n_removed"] for r in twice] == [0, 0]


def test_learned_contexts_find_identifiers_without_a_known_format(spark):
    known = [f"{words(i, 8)} contact address: user{i}@mail.example.com thanks" for i in range(8)]
    texts = [*known, "my contact address: user9(at)example thanks", "the contact sport: 12345678 points", *ODD]
    got = by_id(personal_data.find_personal_data(table(spark, texts)))
    assert {i for i, r in got.items() if r["learned"]} == {8}
    found = got[8]["learned"][0]
    assert found["kind"] == "email" and texts[8][found["start"]:found["end"]] == "user9(at)example"
    assert all(len(got[i]["formats"]) == 1 for i in range(8)) and got[0]["_n"] == "mine"


def test_labels_find_numbers_written_in_groups(spark):
    # All numbers are made up for this test.
    known = [f"{words(i, 8)}\nPhone: +1 (555) 010-99{i:02}\n{words(50 + i, 8)}" for i in range(12)]
    numbers = ["(555) 010-9999", "555 123 4567", "12345 67890", "555-0100"]
    texts = [*known, *(f"{words(80 + i, 5)}\nPhone: {x}, {words(90 + i, 3)}" for i, x in enumerate(numbers)), "Phone: 555 123 4568"]
    got = by_id(personal_data.find_personal_data(table(spark, texts)))
    found = [[(x["kind"], texts[i][x["start"]:x["end"]]) for x in got[i]["learned"]] for i in range(len(texts))]
    assert found == [[]] * 12 + [[("phone", x)] for x in [*numbers, "555 123 4568"]]


def test_learned_values_raise_patterns_that_no_seed_follows(spark):
    # All tokens and numbers are made up for this test.
    code = lambda i: hashlib.sha256(str(i).encode()).hexdigest()[:32]
    texts = [f'{words(i, 6)} token = "{code(i)}" {words(40 + i, 6)}' for i in range(12)]
    texts += [f"{words(80 + i, 6)} token = badge-{i}77 {words(90 + i, 6)}" for i in range(6)]
    texts += [f"{words(120 + i, 6)} holder wears badge-{i}77 today" for i in range(6)] + ["the holder wears badge-9911 today", "commit " + code(99)]
    got = by_id(personal_data.find_personal_data(table(spark, texts)))
    found = [[(x["kind"], texts[i][x["start"]:x["end"]]) for x in got[i]["learned"]] for i in range(len(texts))]
    assert found == [[("secret", code(i))] for i in range(12)] + [[("secret", f"badge-{i}77")] for i in range(6)] * 2 + [[("secret", "badge-9911")], []]


@pytest.mark.parametrize("text, values", [
    ("API_KEY=abcd1234efgh5678, next", ["abcd1234efgh5678"]), ('"password": "a1.b2.c3.d4.e5.f6."', ["a1.b2.c3.d4.e5.f6"]),
    ("token: abcdefghijklmnopqrstuvwxyz", []), ("token = 12345", []), ("token" * 2000, []), ("token=" + "a1." * 9000 + "!", ["a1." * 8999 + "a1"])])
def test_assigned_secrets(text, values):
    # All values are made up for this test.
    assert [text[start:end] for _, start, end in personal_data.secret_spans(text)] == values


def test_the_end_of_a_long_text_can_decide_its_label(spark):
    long = [words(i, 4000, 300) for i in range(40)]
    rows = [(i, t + (" vile vile vile" if i % 2 else " kind kind kind")) for i, t in enumerate(long)]
    docs = spark.createDataFrame([*rows, (1, ""), (77, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (77, 1), (3, None)], "doc_id long, toxic int")
    learned = labelled.training_rows(docs, labels, "toxic")
    assert learned == [(t, i % 2) for i, t in rows]
    got = by_id(toxicity.tag_toxicity(table(spark, [long[0] + " vile vile vile", long[1]]), learned))
    assert got[0]["score"] > 0.7 > 0.3 > got[1]["score"]
    size = len(rows[0][1])
    assert 0 < len(labelled.training_rows(docs, labels, "toxic", chars=size * 21)) <= 22
    assert labelled.training_rows(docs, labels, "toxic", chars=size) == []


@pytest.mark.parametrize("text, spans", [
    ("a@b.c@d.e x@y", [("email", 0, 5)]), ("1.2.3.4.5.6.7.8 1.2.3.999", [("ip", 0, 7), ("ip", 8, 15)]),
    ("4111 1111-1111 1111", [("card", 0, 19)]), ("4111111111111112", []), ("+1 (555) 010-9999.", [("phone", 0, 17)])])
def test_fixed_formats(text, spans):
    assert personal_data.base_spans(text) == spans


def test_boilerplate_goes_and_copies_of_a_page_stay(spark):
    pages = [f"{words(i, 9)}\nAll rights  reserved\n\n{words(100 + i, 9)}" for i in range(30)] + [words(500, 9) + "\n" + words(501, 9)] * 20
    got = by_id(lines.drop_boilerplate(table(spark, [*pages, *ODD], sources=["site"] * 50 + [None] * len(ODD))))
    assert all(got[i]["text"] == pages[i].replace("All rights  reserved\n", "") for i in range(30))
    assert all(got[i]["text"] == pages[i] and got[i]["dropped_lines"] == 0 for i in range(30, 50))
    assert [got[50 + i]["text"] for i in range(len(ODD))] == ODD


def test_pages_that_share_their_lines_count_each(spark):
    shared = [f"shared line {i}" for i in range(20)]
    pages = ["\n".join([*shared, f"own line {i}"]) for i in range(8)]
    got = by_id(lines.drop_boilerplate(table(spark, pages, sources=["site"] * 8)))
    assert [got[i]["text"] for i in range(8)] == [f"own line {i}" for i in range(8)]


def test_mix_stays_within_one_block_of_its_targets(spark):
    sources = ["big"] * 600 + ["mid"] * 300 + [None] * 100
    docs = table(spark, ["t"] * 1000, sources=sources)
    shares = spark.createDataFrame([("big", 5), ("mid", 3), (None, 2)], "source string, share long")
    rows = mixing.interleave(docs, shares, block=5).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(1000))
    slots = sorted({(r["slot"], r["source"]) for r in rows if r["on_target"]}, key=lambda x: x[0])
    assert [s for s, _ in slots] == list(range(len(slots))) and len(slots) == 100
    for name, share in (("big", 5), ("mid", 3), (None, 2)):
        had = np.cumsum([s == name for _, s in slots])
        assert (np.abs(had - np.arange(1, len(slots) + 1) * share / 10) < 1).all()


def test_mix_returns_whole_documents(spark, tmp_path):
    docs = table(spark, ["first text", "second text", None])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    mixed = mixing.mixed_documents(spark, str(tmp_path))
    assert mixed.columns == [*docs.columns, "slot", "place", "on_target"]
    assert sorted(mixed.select(*docs.columns).collect()) == sorted(docs.collect())


def test_fingerprints_test_equality_and_locate_edits(spark):
    old = "\n".join(words(i, 12) for i in range(6))
    new = old.replace(old.split("\n")[3], "another line")
    row = spark.createDataFrame([(old, new, None, "")], "a string, b string, c string, d string").select(
        *(fingerprints.fingerprint(F.col(c)).alias(c) for c in "abcd")).select(
        fingerprints.changed_paragraphs(F.col("a"), F.col("b")), fingerprints.likeness(F.col("a"), F.col("b")),
        F.col("c") == F.col("d"), fingerprints.likeness(F.col("a"), F.col("d")), fingerprints.likeness(F.col("c"), F.col("d"))).first()
    assert row[0] == [3] and 0.5 < row[1] < 1 and row[2] and row[3] == 0 and row[4] == 1


def test_a_short_text_is_like_its_edit(spark):
    row = spark.createDataFrame([("the old mill by the river", "the old mill burnt down today", "nobody saw any other boat")], "a string, b string, c string").select(
        *(fingerprints.fingerprint(F.col(c)).alias(c) for c in "abc")).select(
        fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.likeness(F.col("a"), F.col("c"))).first()
    assert 0 < row[0] < 1 and row[1] == 0


def test_edits_take_the_next_document(spark):
    ids = [5, 900, 901, 100000, None]
    texts = ["five!", "nine", "abcdef", "ÄÖÜäöü", None]
    got = {r["doc_id"]: r for r in fingerprints.edit_likeness(table(spark, texts, ids=ids)).collect()}
    order = [100000, 901, 900, 5, None]
    by = dict(zip(ids, texts))
    for i, doc in enumerate(order):
        text, following = by[doc] or "", by[order[(i + 1) % 5]] or ""
        half = len(text) // 2
        assert got[doc]["edited_sha256"] == hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()


def test_classifiers_learn_and_score_odd_texts(spark):
    clean, bad = [words(i, 40, 300) for i in range(60)], [words(i, 40, 300) + " vile4 vile9 vile2" for i in range(60, 90)]
    rows = [(t, 0) for t in clean[:50]] + [(t, 1) for t in bad[:25]]
    rows = [(t.replace("vile4", "awful").replace("vile9", "awful").replace("vile2", "awfully"), y) for t, y in rows]
    test = [*clean[50:], *(t.replace("vile4", "awful").replace("vile9", "awfulness") for t in bad[25:]), *ODD]
    got = by_id(toxicity.tag_toxicity(table(spark, test), rows))
    assert [got[i]["score"] >= 0.7 for i in range(15)] == [False] * 10 + [True] * 5
    span = got[12]["toxic_spans"][0]
    assert test[12][span["start"]:span["end"]].startswith("awful") and all(got[i]["score"] < 0.5 for i in range(15, len(test)))
    junk = [" | ".join(words(i, 30).split()) for i in range(60)]
    got = by_id(quality.score_quality(table(spark, [clean[50], junk[50], *ODD]), [(t, 1) for t in clean[:50]] + [(t, 0) for t in junk[:50]]))
    assert got[0]["score"] > 0.7 > 0.3 > got[1]["score"] and all(0 <= r["score"] <= 1 for r in got.values())
    speech = {"fr": "le la maison des amis question pour nous avons souris dans une est", "en": "the house of friends question for we have mouse in are and"}
    rows = [(" ".join(np.random.default_rng(i).choice(w.split(), 30)), name) for name, w in speech.items() for i in range(20)]
    got = by_id(languages.identify(table(spark, ["la maison des amis", "the house of the friends", None, "123 !"]), rows))
    assert [got[i]["lang_pred"] for i in range(4)] == ["fr", "en", "und", "und"]


def test_empty_tables_pass_every_stage_and_operator(spark, tmp_path):
    docs = table(spark, ["x"]).select("doc_id", "text", "lang", "source", "n_chars").limit(0)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
    for result in (repeats.remove_repeats(docs), personal_data.find_personal_data(docs), fingerprints.edit_likeness(docs),
                   toxicity.tag_toxicity(docs, []), quality.score_quality(docs, [])):
        assert result.count() == 0


def test_pipeline_keeps_clean_documents(spark, data_dir):
    rows = corpus_pipeline.run(spark, f"{data_dir}/sf0.001").collect()
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
    assert 0.7 * docs < len(rows) <= docs and len({r["doc_id"] for r in rows}) == len(rows)
