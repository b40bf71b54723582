"""Documents whose other columns have the names that operators use inside. Rows are made up."""

from ratelane.llm import decontaminate, languages, mixing, personal_data, quality, toxicity

NAMES = ["hits", "items", "share", "total", "nth", "slot", "_text", "row", "part", "key", "number"]


def test_other_columns_pass_unchanged(spark):
    docs = spark.createDataFrame([(i, t, "s", *NAMES) for i, t in enumerate(["one two three", "vier funf sechs", None])],
                                 "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in NAMES))
    rows = sorted(docs.collect(), key=lambda r: r["doc_id"])
    items = spark.createDataFrame([(1, "Vier, funf")], "item_id long, text string")
    clean = decontaminate.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and sorted(r["doc_id"] for r in clean.collect()) == [0, 2]
    named = languages.identify(docs, [("one two", "en"), ("vier funf", "de")])
    assert sorted(named.select(*docs.columns).collect(), key=lambda r: r["doc_id"]) == rows
    for found in (personal_data.find_personal_data(docs), quality.score_quality(docs, []), toxicity.tag_toxicity(docs, [])):
        assert sorted(found.select(*docs.columns).collect(), key=lambda r: r["doc_id"]) == rows
    mixed = mixing.interleave(docs, mixing.root_shares(docs))
    assert mixed.columns == [*(c for c in docs.columns if c != "slot"), "slot", "place", "on_target"]
    assert {(r["hits"], r["share"], r["_text"]) for r in mixed.collect()} == {("hits", "share", "_text")}


def test_address_parts_may_have_thousands_of_zeros():
    text = f"{'0' * 5000}10.0.0.1 and {'0' * 5000}.0.0.256"
    assert personal_data.base_spans(text) == [("ip", 0, 5008)]
