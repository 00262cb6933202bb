"""Corpus operators on small tables with nulls, repeated rows, long texts and clashing columns."""

from __future__ import annotations

import hashlib
import os

import pytest

from furlong.llm import components, decontamination, exact_dedup, language_id, license_scan, main_text, packing, personal_data, shingle_join, tables, toxicity, warc

WORDS = [f"word{i}" for i in range(400)]
TEXTS = [
    (1, " ".join(WORDS[:100])),
    (2, "  ".join(WORDS[:100])),
    (3, " ".join(WORDS[:99] + ["changed"])),
    (4, None),
    (5, ""),
    (6, "short"),
    (7, " ".join(WORDS * 300)),
    (8, " ".join(WORDS[200:300])),
    (8, " ".join(WORDS[200:300])),
    (None, "no id"),
]
SCHEMA = "doc_id long, text string, id string, block int, component string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "x", 1, None) for row in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, none):
    rows = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert (rows[1]["keep_id"], rows[2]["keep_id"], rows[1]["group_size"]) == (2, 2, 2)
    assert rows[2]["kept"] and not rows[1]["kept"]
    assert (rows[5]["keep_id"], rows[4]["keep_id"]) == (4, 4)
    assert rows[8]["group_size"] == 2 and rows[3]["group_size"] == 1
    assert rows[6]["text_sha256"] == hashlib.sha256(b"short").hexdigest()
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_copies_without_ids_give_way(spark):
    rows = [(None, "same   text"), (7, "same text"), (9, "same  text"), (None, "alone"), (None, "a lone")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in found) == [
        (0, 0, 2, True), (0, 0, 2, True), (0, 9, 3, False), (7, 9, 3, False), (9, 9, 3, True)
    ]


def test_similar_documents(docs, none):
    rows = {r["doc_id"]: r for r in shingle_join.similar_documents(docs, 3, 90).collect()}
    assert [rows[i]["component_id"] for i in (1, 2, 3, 4, 5, 6, 7, 8)] == [1, 1, 1, 4, 5, 6, 7, 8]
    assert [rows[i]["n_shingles"] for i in (1, 4, 5, 6, 7)] == [98, 0, 0, 1, 400]
    assert [rows[i]["n_links"] for i in (1, 3, 6)] == [2, 2, 0] and rows[None]["component_id"] is None
    assert shingle_join.similar_documents(none).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(50, 3), (3, 3), (50, 51), (None, 4)]
    found = {r["id"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, 3: 3, 50: 3, 51: 3}


def test_listed_rows(docs, spark):
    listed = spark.createDataFrame([(1,), (8,), (99,)], "doc_id long")
    assert sorted(r["doc_id"] for r in tables.keep_listed(docs, listed, "doc_id").collect()) == [1, 8, 8]
    assert sorted(r["doc_id"] or 0 for r in tables.drop_listed(docs, listed, "doc_id").collect()) == [0, 2, 3, 4, 5, 6, 7]


def test_packing(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, capacity=64).toPandas()
    assert (pieces["offset"] + pieces["length"] <= 64).all()
    assert (pieces["ids"].str.len() == 4 * pieces["length"]).all()
    assert pieces[pieces["doc_id"].isin([4, 5])]["doc_tokens"].tolist() == [1, 1]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["length"].cumsum() - sequence["length"] == sequence["offset"]).all()
    assert packing.pack_documents(none, path).count() == 0


def test_archives(spark):
    long = "é" * 60
    pages = [(3, "http://a/\r\nx", long), (1, None, long), (2, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "u", "<p>\r\n\r\nWARC/1.1\r\n" * 20)]
    path = tables.scratch_path(spark, "archive-test")
    warc.write_archives(spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int"), path)
    rows = {r["page_id"]: r for r in warc.resolve_revisits(warc.read_archives(spark, path)).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in rows.items()} == {3: ("revisit", 1), **{i: ("response", None) for i in (1, 2, 4, 5, 6)}}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (rows[page_id]["payload_bytes"], rows[page_id]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())


def test_archives_of_repeated_ids(spark):
    a, b, c = "a" * 150, "b" * 160, "c" * 170
    pages = [(1, a), (2, b), (3, a), (3, b), (3, c), (3, None), (2, b), (None, a)]
    path = tables.scratch_path(spark, "archive-test")
    warc.write_archives(spark.createDataFrame([(i, "u", html) for i, html in pages], "page_id long, url string, html string"), path)
    found = warc.resolve_revisits(warc.read_archives(spark, path)).collect()
    assert sorted((r["page_id"] or 0, r["payload_bytes"], r["record_type"], r["refers_to"] or 0) for r in found) == [
        (0, 150, "response", 0), (1, 150, "response", 0), (2, 160, "response", 0), (2, 160, "response", 0),
        (3, 0, "response", 0), (3, 150, "revisit", 1), (3, 160, "revisit", 2), (3, 170, "response", 0),
    ]
    assert {r["payload_digest"] for r in found} == {hashlib.sha256(t.encode()).hexdigest() for t in (a, b, c, "")}
    empty = tables.scratch_path(spark, "archive-test")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.resolve_revisits(warc.read_archives(spark, empty)).count() == 0


def test_languages(spark, docs):
    rows = [("en", "the house and the garden of the town")] * 5 + [("de", "das haus und der garten der stadt")] * 5 + [(None, "x"), ("en", None)]
    trees = language_id.learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    texts = [(1, "the town and the house"), (2, "die stadt und das haus"), (3, None), (4, "12 !?"), (5, "")]
    found = language_id.predict_language(spark.createDataFrame(texts, "doc_id long, text string"), trees).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert language_id.learn_languages(spark.createDataFrame([], "lang string, text string")) is None
    assert {r["lang_pred"] for r in language_id.predict_language(docs, None).collect()} == {"und"}


def test_toxicity(spark):
    texts = [(i, f"a plain text about {WORDS[i]} {'with an awful word' if i % 4 == 0 else ''}") for i in range(200)]
    docs = spark.createDataFrame([*texts, (500, None), (501, "it is @wfu1 again")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(7000, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert min(scores[i] for i in range(152, 200, 4)) > 0.7 > 0.3 > max(scores[i] for i in range(151, 200, 4))
    assert scores[501] > 0.7 and scores[500] < 0.3
    assert toxicity.learn_toxicity(docs, labels.filter("toxic = 0")) is None


def test_searches_on_odd_rows(spark, docs, none):
    items = spark.createDataFrame([(1, " ".join(WORDS[210:240])), (2, None), (3, "too short")], "item_id long, text string")
    hits = decontamination.find_benchmark_items(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["n_edits"]) for r in hits) == [(7, 1, 0), (8, 1, 0), (8, 1, 0)]
    assert license_scan.find_licenses(docs).count() == 0
    assert personal_data.find_personal_data(docs).filter("spans = ''").count() == len(TEXTS)
    for found in (decontamination.find_benchmark_items(none, items), decontamination.find_benchmark_items(docs, items.limit(0)), personal_data.find_personal_data(none), license_scan.find_licenses(none)):
        assert found.count() == 0
    pages = spark.createDataFrame([(1, None, None), (None, "u", "<article>x</article>")], "page_id long, url string, html string")
    assert {r["page_id"]: r["n_chars"] for r in main_text.extract_main_text(pages).collect()} == {1: 0, None: 1}
