"""Language identification by prediction by partial matching.

For each language, counts of byte sequences form a context tree: after up to three
bytes, which byte follows how often. A text's code length in a language is the number
of bits that this tree, with frozen counts, needs for it. Where a context has not seen
the next byte, the code pays for an escape and goes on with a context shorter by one.
The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furlong.llm.tables import prepare_workers

ORDER = 4  # longest counted sequence: three bytes of context and the byte that follows
PAD = b" " * (ORDER - 1)
CHUNK = 1 << 18  # code lengths held at a time
LETTERS = bytes(c if chr(c).isalpha() or c >= 128 else 32 for c in range(256))


def prepare(text: str | None) -> bytes:
    """Lower-case UTF-8 bytes with each run of ASCII non-letters as one space."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(LETTERS).split())


def sequences(data: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` bytes that end at each position from ``ORDER`` - 1 on, as one number."""
    out = np.zeros(len(data) - ORDER + 1, np.uint32)
    for back in range(length - 1, -1, -1):
        out = (out << np.uint32(8)) | data[ORDER - 1 - back : len(data) - back]
    return out


class Table:
    """Rows of numbers by sequence: a few hash tables, each with what collided in the one before."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray):
        self.rows = rows.astype(np.float32)
        self.levels = []
        left = np.arange(len(keys))
        bits = max(4, int(np.ceil(np.log2(4 * len(keys) + 1))))
        factor = 2654435761
        while len(left):
            slots = self._slot(keys[left], factor, bits)
            _, first = np.unique(slots, return_index=True)
            table_keys, table_rows = np.zeros(1 << bits, np.uint32), np.full(1 << bits, -1, np.int32)
            table_keys[slots[first]], table_rows[slots[first]] = keys[left][first], left[first]
            self.levels.append((factor, bits, table_keys, table_rows))
            left = np.delete(left, first)
            factor = (factor * 40503 + 2) % (1 << 32) | 1

    @staticmethod
    def _slot(keys: np.ndarray, factor: int, bits: int) -> np.ndarray:
        return (keys * np.uint32(factor)) >> np.uint32(32 - bits)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row number of each key, or -1."""
        found = np.full(len(keys), -1, np.int32)
        left = None
        for factor, bits, table_keys, table_rows in self.levels:
            part = keys if left is None else keys[left]
            slots = self._slot(part, factor, bits)
            rows = np.where(table_keys[slots] == part, table_rows[slots], -1)
            if left is None:
                found = rows
            else:
                found[left] = rows
            left = np.flatnonzero(found < 0)
            if not len(left):
                break
        return found


class ContextTrees:
    """Code lengths of texts under each language's counts.

    ``counts`` has a row for each language, length 1..ORDER and sequence, with its count ``n``.
    """

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        number = {name: i for i, name in enumerate(self.languages)}
        width = len(self.languages)
        self.bits: list[Table] = []
        self.escapes: list[Table] = []
        for length in range(1, ORDER + 1):
            part = counts[counts["length"] == length]
            keys, at = np.unique(part["sequence"].to_numpy(np.int64), return_inverse=True)
            n = np.zeros((len(keys), width))
            np.add.at(n, (at, part["lang"].map(number).to_numpy()), part["n"].to_numpy())
            contexts, to = np.unique(keys >> 8, return_inverse=True)
            total, distinct = np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
            np.add.at(total, to, n)
            np.add.at(distinct, to, n > 0)
            escape = np.log2(np.maximum(total + distinct, 1) / np.maximum(distinct, 1))
            shorter = self._shorter(keys, length)
            own = np.log2(np.maximum(total + distinct, 1)[to] / np.maximum(n, 1))
            bits = np.where(n > 0, own, escape[to] + shorter)
            self.escapes.append(Table(contexts.astype(np.uint32), escape))
            self.bits.append(Table(keys.astype(np.uint32), bits))

    def _shorter(self, keys: np.ndarray, length: int) -> np.ndarray:
        """Bits of the last byte of each sequence with a context shorter by one."""
        if length == 1:
            return np.full((len(keys), len(self.languages)), 8.0)
        mask = (1 << 8 * (length - 1)) - 1
        return self._lengths((keys & mask).astype(np.uint32), length - 1)

    def _lengths(self, keys: np.ndarray, length: int) -> np.ndarray:
        table = self.bits[length - 1]
        at = table.find(keys)
        out = table.rows[at]
        missing = np.flatnonzero(at < 0)
        if len(missing):
            escapes = self.escapes[length - 1]
            context = escapes.find(keys[missing] >> np.uint32(8))
            escape = np.where(context[:, None] >= 0, escapes.rows[context], 0)
            out[missing] = escape + self._shorter(keys[missing], length)
        return out

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text takes in each language, as rows of texts."""
        out = np.zeros((len(texts), len(self.languages)))
        chunk = max(1 << 12, CHUNK // len(self.languages))
        parts: list[tuple[int, bytes]] = []
        held = 0

        def score() -> None:
            data = np.frombuffer(b"".join(part for _, part in parts), np.uint8)
            sizes = np.array([len(part) for _, part in parts])
            bits = self._lengths(sequences(data, ORDER), ORDER)
            starts = np.cumsum(sizes) - sizes
            for (doc, _), start, size in zip(parts, starts.tolist(), (sizes - ORDER + 1).tolist()):
                out[doc] += bits[start : start + size].sum(0, dtype=np.float64)

        for doc, text in enumerate(texts):
            padded = PAD + text
            for start in range(0, len(text), chunk):
                parts.append((doc, padded[start : start + chunk + ORDER - 1]))
                held += len(parts[-1][1])
                if held >= chunk:
                    score()
                    parts, held = [], 0
        if parts:
            score()
        return out


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: dict[str, list[bytes]] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            held.setdefault(lang, []).append(PAD + prepare(text))
    for lang, texts in held.items():
        for length in range(1, ORDER + 1):
            counted = [np.unique(sequences(np.frombuffer(b"".join(texts[at : at + 500]), np.uint8), length), return_counts=True) for at in range(0, len(texts), 500)]
            keys, at = np.unique(np.concatenate([k for k, _ in counted]), return_inverse=True)
            n = np.bincount(at, np.concatenate([c for _, c in counted]))
            yield pd.DataFrame({"lang": lang, "length": length, "sequence": keys.astype(np.int64), "n": n.astype(np.int64)})


def learn_languages(labelled: DataFrame, sample_rows: int = 3000) -> ContextTrees | None:
    """Context trees from the columns lang and text; rows without either are left out.

    About ``sample_rows`` whole texts of each language are counted, chosen by a hash of the
    text, which also bounds the size of the trees. None if there is nothing to learn from.
    """
    prepare_workers(labelled.sparkSession)
    labelled = labelled.select("lang", "text").filter("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return None
    shares = labelled.sparkSession.createDataFrame([(r["lang"], sample_rows / r["count"]) for r in sizes], "lang string, share double")
    sample = labelled.join(F.broadcast(shares), "lang").filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    counts = (
        sample.select("lang", "text")
        .mapInPandas(_count, "lang string, length int, sequence long, n long")
        .groupBy("lang", "length", "sequence")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    return ContextTrees(counts) if len(counts) else None


def _judge(known: ContextTrees | None, texts: list[str | None]) -> list[pa.Array]:
    """Language, score and whether there is a letter, for each text."""
    has_letter = np.array([bool(t) and (t.isalpha() or any(map(str.isalpha, t))) for t in texts], bool)
    names, scores = ["und"] * len(texts), np.zeros(len(texts))
    if known is not None and has_letter.any():
        rows = np.flatnonzero(has_letter)
        data = [prepare(texts[i]) for i in rows]
        bits = known.code_lengths(data)
        best = bits.argmin(1)
        # Bytes are far from independent: a sixteenth of the difference in bits counts.
        odds = np.exp2(-(bits - bits.min(1, keepdims=True)) / 16)
        scores[rows] = 1 / odds.sum(1)
        for row, lang in zip(rows.tolist(), best.tolist()):
            names[row] = known.languages[lang]
    return [pa.array(names, pa.string()), pa.array(scores), pa.array(has_letter)]


FOUND = ["lang_pred", "score", "has_letter"]


def _classify(trees, text_at: int, kept: list[int]):
    """Judge the texts in column ``text_at``; the columns ``kept`` are passed on."""

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _judge(trees.value, batch.column(text_at).to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *found], [*(batch.schema.names[i] for i in kept), *FOUND])

    return classify


def predict_language(docs: DataFrame, trees: ContextTrees | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``has_letter``.

    A null text, or one without a letter, is ``und`` with score 0, as is every text if
    ``trees`` is None; ``has_letter`` tells these apart. Of equally short codes, the first language by name wins. Repeated
    rows and rows without an id are scored like others; other columns are not read.
    """
    prepare_workers(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(trees)
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        _classify(model, 1, [0]), "doc_id long, lang_pred string, score double, has_letter boolean"
    )


def add_language(docs: DataFrame, trees: ContextTrees | None, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns of :func:`predict_language` beside their own, in one pass without a join.

    Columns of ``docs`` that already have the names ``lang_pred``, ``score`` or ``has_letter`` are replaced.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.drop(*FOUND)
    model = docs.sparkSession.sparkContext.broadcast(trees)
    schema = T.StructType(list(docs.schema.fields)).add("lang_pred", "string").add("score", "double").add("has_letter", "boolean")
    return docs.mapInArrow(_classify(model, docs.columns.index(text_col), list(range(len(docs.columns)))), schema)
