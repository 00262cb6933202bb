"""Stages of the corpus pipeline on rows without labels, with repeated ids and without ids."""

from __future__ import annotations

from pathlib import Path

import corpus_pipeline
from furlong.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, text, None, "x", len(text or "")) for i, text in rows], SCHEMA).repartition(3)


def test_documents_stay_when_no_language_can_be_learned(spark):
    docs = table(spark, [(1, "plain words"), (2, None), (3, "12 !?"), (4, "простые слова"), (5, "")])
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_languages(spark, docs, "").collect()) == [1, 4]


def test_missing_languages_are_filled_and_unwanted_ones_go(spark):
    english, german = "the house and the garden of the town", "das haus und der garten der stadt"
    rows = [(i, f"{t} {i}", lang, "x", 0) for i, (t, lang) in enumerate([(english, "en"), (german, "de")] * 6)]
    rows += [(50, "the town and the house", None, "x", 0), (51, "die stadt und das haus", None, "x", 0), (52, "12 !?", "en", "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.keep_languages(spark, docs, "")
    assert kept.columns[: len(docs.columns)] == docs.columns
    assert {r["doc_id"]: r["lang"] for r in kept.collect()} == {**{i: l for i, _, l, *_ in rows[:12]}, 50: "en", 51: "de"}
    german_only = corpus_pipeline.keep_languages(spark, docs, "", wanted={"de"})
    assert {r["doc_id"] for r in german_only.collect()} == {1, 3, 5, 7, 9, 11, 51}


def test_repeated_rows_and_missing_ids_pass_all_stages_once(spark, tmp_path):
    words = [" ".join(f"{name}{i}" for i in range(60)) for name in ("amber", "birch", "cedar", "delta", "ember")]
    item = " ".join(f"question{i}" for i in range(12))
    rows = [
        (1, words[0]), (1, words[0]),  # delivered twice
        (None, words[1]), (None, words[1]), (None, words[1] + " more"),  # copies and a near copy without ids
        (2, words[2]), (2, f"{words[3]} {item}"), (2, "12 !?"),  # one id, three texts: one clean, one with the item, one without letters
        (None, f"{words[4]} {item}"), (None, None),
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        left.append(docs.count())
    assert left == [8, 6, 5, 3]
    assert {(r["doc_id"], r["text"].split()[0]) for r in docs.collect()} == {(1, "amber0"), (None, "birch0"), (2, "cedar0")}
    scratch = Path(checkpoint_root(spark).removeprefix("file:")) / "furlong"
    before = set(scratch.iterdir())
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.name.rpartition("-")[0] for p in set(scratch.iterdir()) - before} == {f"pipeline-{name.replace(' ', '-')}" for name, _ in corpus_pipeline.STAGES}
    assert sorted(r["doc_id"] or 0 for r in pieces if r["start"] == 0) == [0, 1, 2]
