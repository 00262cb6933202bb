"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), where ``docs`` has the columns of ``documents``,
and returns what it keeps; the last returns packed pieces. ``run`` writes every stage's
result as Parquet in the shared scratch folder and reads it again for the next; what else a
stage stored on its way is deleted then.

Ids may repeat or be missing, so the stages decide by a number of their own for each row,
``row_number``, which the first stage adds.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm import decontamination, exact_dedup, language_id, packing, shingle_join
from furlong.llm.tables import drop_listed, read_table, stored
from furlong.session import scratch_path, temporary_tables

ROW = "row_number"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number for each row, in the order of their ids; rows without an id come last.

    The numbers are stored, as they could differ each time they are computed.
    """
    if ROW in docs.columns:
        return docs
    # Where a row stands in its table spreads rows with the same id, or none, over the ranges.
    placed = docs.withColumn("__place", F.monotonically_increasing_id())
    ordered = placed.orderBy(F.col("doc_id").asc_nulls_last(), "__place").drop("__place")
    return stored(ordered.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def without(docs: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows whose numbers ``found`` has as ``doc_id``."""
    return drop_listed(docs, stored(found.select(F.col("doc_id").alias(ROW)), name), ROW)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str, wanted: Collection[str] | None = None) -> DataFrame:
    """Drop documents without text in any language, and state the language of those that lack it in ``lang``.

    Text in no language is a null text, or one without a letter. With ``wanted``, documents whose
    text is in another language go too. Without labelled texts to learn from, no language is
    known, and every text with a letter stays.
    """
    docs = numbered(docs)
    trees = language_id.learn_languages(docs)
    found = language_id.add_language(docs, trees).filter("has_letter")
    if wanted is not None and trees is not None:
        found = found.filter(F.col("lang_pred").isin(*wanted))
    known = F.when(F.col("lang_pred") != "und", F.col("lang_pred"))
    return found.withColumn("lang", F.coalesce("lang", known)).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that is equal but for white space."""
    docs = numbered(docs)
    return without(docs, exact_dedup.exact_duplicates(docs, id_col=ROW).filter("not kept"), "copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles."""
    docs = numbered(docs)
    return without(docs, shingle_join.similar_documents(docs, id_col=ROW).filter("doc_id != component_id"), "near-copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the table ``benchmark``."""
    docs = numbered(docs)
    leaks = decontamination.find_benchmark_items(docs, read_table(spark, folder, "benchmark"), id_col=ROW)
    return without(docs, leaks, "benchmark-leaks")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name.replace(' ', '-')}")
        with temporary_tables(spark):
            stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
