"""The operators of this package applied to a folder of tables.

Each job takes a session and the folder that holds ``documents``, ``pages``, ``labels`` and
``benchmark`` as ``<name>.parquet``, and works on all their rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm import (
    decontamination,
    exact_dedup,
    language_id,
    license_scan,
    main_text,
    packing,
    personal_data,
    ranked_search,
    shingle_join,
    token_alignment,
    token_counts,
    toxicity,
    warc,
)
from furlong.llm.tables import read_table
from furlong.session import scratch_path


def fold_of(folds: int) -> Column:
    """A document's fold for held-out tests: the CRC-32 of its id, as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents")
    trees = language_id.learn_languages(docs.filter(fold_of(5) != 0))
    return language_id.predict_language(docs, trees).select("doc_id", (fold_of(5) == 0).alias("held_out"), "lang_pred", "score")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Path of a tokenizer file in ``tokenizer_dir``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def packed_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document's tokens lies in training sequences of 2048 tokens."""
    path = tokenizer_path or tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page, without menus, adverts, comments and the like."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives that store repeated payloads once, and list what these hold."""
    path = scratch_path(spark, "web-archive")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.resolve_revisits(warc.read_archives(spark, path))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; a third of the documents is held out from learning labels."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.learn_toxicity(docs, read_table(spark, folder, "labels").filter(fold_of(3) != 1))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold_of(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by sharing 90 % of their three-word shingles, with their components."""
    return shingle_join.similar_documents(read_table(spark, folder, "documents"), words=3, percent=90)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are equal without white space, and which of each group stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in documents."""
    return license_scan.find_licenses(read_table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with up to a fifth of their words edited."""
    return decontamination.find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the pattern matches, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in each document, and how common their links are."""
    aligned = token_alignment.align_tokens(
        read_table(spark, folder, "documents"),
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
        tokenizer_file("piece_bpe_32k.model", tokenizer_dir),
    )
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    counted = token_alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a training sequence of 2048 tokens."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return ranked_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
