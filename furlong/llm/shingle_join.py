"""Similarity join of documents on word shingles, through a token-group matrix.

Documents that may be similar are first brought into groups: bands of MinHash values
put two documents that link into one group but for a chance of 1 in 10^9. Groups are
opened in blocks of bounded size. There, a matrix holds the union of the shingles of
each few similar documents. It bounds how much a document can share with any of them,
and only where this bound allows a link are shingle sets compared, exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.components import connected_components
from furlong.llm.tables import keep_listed, prepare_workers, stored

BAND_ROWS = 4
MISSED = 1e-9  # chance that a pair just at the threshold shares no band
BLOCK = 256  # documents compared with as many others at a time
UNION = 16  # documents under one row of the matrix
COLUMNS = 8192  # shingles of the matrix held at a time
ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """64-bit hashes of the ``size``-word shingles of a text, in order; fewer words are one shingle."""
    from xxhash import xxh3_64_intdigest

    if len(words) < size:
        return np.array([xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.array([xxh3_64_intdigest(w) for w in words], np.uint64)
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(out)]
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct shingles of a UTF-8 text; A-Z count as a-z, ASCII white space separates words."""
    return np.unique(shingle_hashes((text or b"").translate(ASCII_LOWER).split(), words))


def band_count(percent: int) -> int:
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def _signatures(words: int, bands: int) -> Callable:
    factors = np.random.default_rng(7).integers(0, 1 << 63, bands * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)

    def band_keys(shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(shingles), 512):
            np.minimum(least, (shingles[at : at + 512, None] * factors).min(0), out=least)
        key = np.arange(bands, dtype=np.uint64)
        for row in least.reshape(BAND_ROWS, bands):
            key = (key ^ (key >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + row
        return key.astype(np.int64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            sizes, names, keys = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                names.append(xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                keys.append(band_keys(shingles) if len(shingles) else np.zeros(0, np.int64))
            offsets = pa.array(np.cumsum([0, *map(len, keys)]).astype(np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*keys, np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), lists], ["id", "n_shingles", "set_key", "bands"]
            )

    return sign


def linked(sets: list[np.ndarray], queries: np.ndarray, members: np.ndarray, percent: int) -> np.ndarray:
    """Which query (row) links to which member (column); both number the ``sets``.

    A pair links when its shared shingles are at least ``percent`` of all that it has.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1  # others add to no overlap
    owner, token = owner[shared[token]], (np.cumsum(shared) - 1)[token[shared[token]]]
    by_token = np.argsort(token, kind="stable")
    owner, token = owner[by_token], token[by_token]
    width = int(shared.sum())
    members = members[np.argsort([sets[m][0] for m in members], kind="stable")]  # similar ones side by side
    unions = np.arange(0, len(members), UNION)

    def slices() -> Iterator[np.ndarray]:
        for first in range(0, width, COLUMNS):
            a, b = np.searchsorted(token, [first, first + COLUMNS])
            part = np.zeros((len(sets), min(COLUMNS, width - first)), np.float32)
            part[owner[a:b], token[a:b] - first] = 1
            yield part

    bound = np.zeros((len(queries), len(unions)))
    for part in slices():
        bound += part[queries] @ np.maximum.reduceat(part[members], unions, axis=0).T
    may_link = 100 * bound >= percent * sizes[queries][:, None]
    opened = [(np.flatnonzero(may_link[:, g]), members[at : at + UNION]) for g, at in enumerate(unions)]
    overlap = np.zeros((len(queries), len(members)))
    for part in slices():
        for (asking, group), at in zip(opened, unions):
            if len(asking):
                overlap[asking, at : at + UNION] += part[queries[asking]] @ part[group].T
    total = sizes[queries][:, None] + sizes[members][None, :] - overlap
    out = np.zeros((len(queries), len(sets)), bool)
    out[:, members] = 100 * overlap >= percent * total
    return out


def _compare(words: int, percent: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Each document with the smallest one that it reaches here, and its number of links."""
        rows = rows.sort_values("id", ignore_index=True)
        sets = [shingle_set(t.encode(), words) for t in rows["text"]]
        blocks = rows["block"].to_numpy()
        queries, members = np.flatnonzero(blocks == blocks.min()), np.flatnonzero(blocks == blocks.max())
        links = linked(sets, queries, members, percent)
        links[np.arange(len(queries)), queries] = False
        copies = rows["copies"].to_numpy()
        n_links = np.zeros(len(rows), np.int64)
        n_links[queries] = links @ copies
        if blocks.min() != blocks.max():
            n_links += copies[queries] @ links
        root = np.arange(len(rows))
        before = None
        while before is None or (root != before).any():
            before = root.copy()
            best = np.where(links, root[None, :], len(rows)).min(1)
            root[queries] = np.minimum(root[queries], best)
            back = np.where(links, root[queries][:, None], len(rows)).min(0)
            root = np.minimum(root, back)
            root = root[root]
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids, "root": ids[root], "n_links": n_links})

    return compare


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of documents that share enough shingles; one row per row of ``docs``.

    Two documents link when their sets of distinct ``words``-word shingles share at least
    ``percent`` of their union. Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable by links, itself included) and ``n_links`` (documents linked to
    it directly). A shorter text is one shingle. A text without words, or null, has none
    and links with nothing. Rows without an id are returned without a component. A repeated
    row counts as a further document. Other columns of ``docs`` are not read.
    """
    prepare_workers(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(
        source.mapInArrow(_signatures(words, band_count(percent)), "id long, n_shingles long, set_key binary, bands array<long>"),
        "shingle-signatures",
    )
    # Documents with equal sets are one class, compared once through its smallest id.
    classes = stored(
        signed.filter("set_key is not null and id is not null").groupBy("set_key").agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("bands").alias("bands")),
        "shingle-classes",
    )
    keys = classes.select(F.explode("bands").alias("band"), "rep")
    heads = keys.groupBy("band").agg(F.min("rep").alias("head"), F.max("rep").alias("last")).filter("head != last").drop("last")
    groups = connected_components(keys.join(heads, "band").select(F.col("head").alias("a"), F.col("rep").alias("b")))
    groups = stored(groups.withColumnRenamed("component", "group"), "similar-groups")

    n_blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    members = (
        groups.join(n_blocks, "group")
        .join(classes.select(F.col("rep").alias("id"), "copies"), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int"))
    )
    pairs = (
        keep_listed(source, groups, "id")
        .dropDuplicates(["id"])
        .join(members, "id")
        .withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
        .select("id", "text", "copies", "group", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    found = stored(pairs.groupBy("group", "low", "high").applyInPandas(_compare(words, percent), "id long, root long, n_links long"), "shingle-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links")).join(components, "id", "left")
    by_set = classes.join(links.withColumnRenamed("id", "rep"), "rep", "left").select(
        "set_key", F.coalesce("component", "rep").alias("component"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    return signed.join(by_set, "set_key", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
    )
