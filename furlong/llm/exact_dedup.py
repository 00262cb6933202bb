"""Exact duplicates by an exchange of compressed fingerprints.

Blocks of documents send their sorted fingerprints, Golomb-coded, to the owners of
fingerprint ranges. Owners answer with a bitmap of those that other blocks sent too.
Only documents with such a fingerprint are shuffled with their texts and compared
byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.tables import keep_listed, prepare_workers, stored

SPACES = " \t\n\x0b\x0c\r"
FINGERPRINT_BITS = 48
BLOCK_ROWS = 1 << 17  # a block is one group in memory
OWNER_ROWS = 1 << 22  # fingerprints that one owner holds, about


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted whole numbers as Golomb-coded gaps, with the parameter a power of two."""
    gaps = np.diff(values, prepend=0)
    k = int(np.log2(max(1.0, gaps.mean() * np.log(2)))) if len(gaps) else 0
    quotients = gaps >> k
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    rest = ((gaps[:, None] >> np.arange(k)) & 1).astype(np.uint8)
    head = np.array([len(gaps), k, len(unary)], "<i8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def golomb_decode(data: bytes) -> np.ndarray:
    """The numbers that ``golomb_encode`` was given."""
    n, k, bits = (int(x) for x in np.frombuffer(data, "<i8", 3))
    split = 24 + (bits + 7) // 8
    unary = np.unpackbits(np.frombuffer(data[24:split], np.uint8), count=bits)
    quotients = np.diff(np.flatnonzero(unary), prepend=-1) - 1
    rest = np.unpackbits(np.frombuffer(data[split:], np.uint8), count=n * k).reshape(n, k)
    return np.cumsum((quotients << k) + rest.astype(np.int64) @ (1 << np.arange(k, dtype=np.int64)))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first, seen = TaskContext.get().partitionId() << 24, 0
    drop = SPACES.encode()
    for batch in batches:
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        digests = [hashlib.sha256((t or b"").translate(None, drop)).digest() for t in texts]
        heads = np.frombuffer(b"".join(d[:8] for d in digests), ">u8") >> np.uint64(64 - FINGERPRINT_BITS)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(first + (seen + np.arange(len(texts))) // BLOCK_ROWS),
                batch.column(0),
                pc.cast(pc.fill_null(pc.utf8_length(batch.column(1)), 0), pa.int64()),
                pa.array([d.hex() for d in digests], pa.string()),
                pa.array(heads.astype(np.int64)),
            ],
            ["block", "id", "n_chars", "digest", "fingerprint"],
        )
        seen += len(texts)


def _send(owners: int):
    def send(block: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(block["fingerprint"].to_numpy())
        owner = (values * owners) >> FINGERPRINT_BITS
        ids, starts = np.unique(owner, return_index=True)
        parts = [golomb_encode(v) for v in np.split(values, starts[1:])]
        return pd.DataFrame({"owner": ids, "block": block["block"].iloc[0], "message": parts})

    return send


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """Per message, a bit for each fingerprint: does another block have it too?"""
    sent = [golomb_decode(m) for m in messages["message"]]
    values, counts = np.unique(np.concatenate(sent), return_counts=True)
    repeated = values[counts > 1]
    answers = [np.packbits(np.isin(v, repeated, assume_unique=True)).tobytes() for v in sent]
    return pd.DataFrame({"block": messages["block"], "owner": messages["owner"], "size": [len(v) for v in sent], "bitmap": answers})


def _suspects(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """The block's rows, with ``suspect``: its fingerprint occurs in another row too."""
    values, places, counts = np.unique(block["fingerprint"].to_numpy(), return_inverse=True, return_counts=True)
    answers = answers.sort_values("owner")
    bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(answers["bitmap"], answers["size"])]
    suspect = (np.concatenate(bits) == 1) | (counts > 1)
    return block.assign(suspect=suspect[places])[["id", "n_chars", "digest", "suspect"]]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal without white space; one row per row of ``docs``.

    Columns: ``doc_id``, ``keep_id`` (the row that stays: most code points in the
    original text, then smallest id), ``group_size``, ``kept``, ``text_sha256``.
    A null text counts as empty, so all empty texts form one group. Rows that repeat
    an id with the same text count in the group size and share the same ``kept``;
    a row without an id stays only if its whole group has none, and ``keep_id`` is
    then null. Other columns of ``docs`` are not read. Should one SHA-256 digest
    belong to two different texts, the job stops.
    """
    prepare_workers(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(
        source.mapInArrow(_digests, "block long, id long, n_chars long, digest string, fingerprint long"),
        "text-digests",
    )
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owners = min(1 << 15, max(partitions, rows.count() // OWNER_ROWS))
    answers = (
        rows.select("block", "fingerprint")
        .groupBy("block")
        .applyInPandas(_send(owners), "owner long, block long, message binary")
        .groupBy("owner")
        .applyInPandas(_answer, "block long, owner long, size long, bitmap binary")
    )
    flagged = stored(
        rows.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(_suspects, "id long, n_chars long, digest string, suspect boolean"),
        "duplicate-suspects",
    )
    suspects = flagged.filter("suspect")

    bare = F.translate(F.coalesce("text", F.lit("")), SPACES, "")
    same_bytes = (
        keep_listed(source, suspects.filter("id is not null"), "id")
        .unionByName(source.filter("id is null"))
        .select(F.sha2(bare.cast("binary"), 256).alias("digest"), bare.alias("bare"))
        .groupBy("digest", "bare")
        .count()
        .groupBy("digest")
        .agg(F.count("*").alias("texts"), F.sum("count").alias("group_size"))
        .withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size")).otherwise(F.raise_error(F.lit("two texts share a SHA-256 digest")).cast("long")))
    )
    best = suspects.groupBy("digest").agg(F.max(F.struct(F.col("id").isNotNull().alias("has_id"), "n_chars", (-F.col("id")).alias("minus_id"))).alias("best"))
    best = best.select("digest", (-F.col("best.minus_id")).alias("keep_id"))
    grouped = suspects.join(best.join(same_bytes, "digest"), "digest").select("id", "keep_id", "group_size", "digest")
    alone = flagged.filter("not suspect").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    return grouped.unionByName(alone).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )
