"""Toxicity scores of texts after undoing disguised spelling.

Disguised words (digits and signs for letters, letters set apart, repeated letters) are
noisy-channel output: each character opens a few readings, and Viterbi picks the reading
that is likeliest under a character language model of the whole collection. The restored
words are then scored by how much more often they, or their beginnings, stand in toxic
documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.tables import prepare_workers

# Letters that a digit or sign may stand for.
LOOKS_LIKE = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
BETWEEN = set(".-_*~'`,/\\· ")
DISGUISE, SKIP, REPEAT = 1.0, 0.1, 2.0  # costs, in nats, of a sign for a letter, a separator and a repeated letter

SPACED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")
SIGNS_AFTER = re.compile(r"([$@+])\1\1+$")
TRIPLE = re.compile(r"(.)\1\1")
ODD = re.compile(r"[\W\d_]")
CACHED = 300_000


def _fold(c: str) -> int:
    """1 to 26 for Latin letters, accents dropped; 0 for anything else."""
    base = unicodedata.normalize("NFKD", c)[:1].lower()
    return ord(base) - 96 if "a" <= base <= "z" else 0


FOLD = np.array([_fold(chr(c)) for c in range(256)], np.int16)


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(27**3, np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            codes = FOLD[np.frombuffer(f"  {text or ''}  ".encode("latin-1", "replace"), np.uint8)]
            counts += np.bincount(codes[:-2] * 729 + codes[1:-1] * 27 + codes[2:], minlength=27**3)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["triple", "n"])


def learn_characters(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Cost in nats of each letter after the two before it, counted over all texts."""
    prepare_workers(docs.sparkSession)
    rows = docs.select(text_col).mapInArrow(_count_triples, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).collect()
    counts = np.full(27**3, 0.05)
    for row in rows:
        counts[row["triple"]] += row["n"]
    counts = counts.reshape(27, 27, 27)
    return -np.log(counts / counts.sum(2, keepdims=True))


class Restorer:
    """Undoes disguises, word by word."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs.tolist()
        self.known: dict[str, str] = {}

    def decode(self, word: str) -> str:
        """The likeliest plain reading of a disguised word."""
        states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for c in word:
            letters = [(x, DISGUISE) for x in LOOKS_LIKE.get(c, "")] or ([(c, 0.0)] if c.isalpha() else [])
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, path) in states.items():
                for letter, extra in letters:
                    code = _fold(letter)
                    new = cost + extra + self.costs[a][b][code]
                    if (b, code) not in after or new < after[b, code][0]:
                        after[b, code] = (new, (letter, path))
                    if code == b and code:
                        new = cost + extra + REPEAT
                        if (a, b) not in after or new < after[a, b][0]:
                            after[a, b] = (new, path)
                if not letters:
                    new = cost + SKIP
                    if (a, b) not in after or new < after[a, b][0]:
                        after[a, b] = (new, path)
            states = after
        _, _, path = min((cost + self.costs[a][b][0], i, path) for i, ((a, b), (cost, path)) in enumerate(states.items()))
        out = []
        while path:
            out.append(path[0])
            path = path[1]
        return "".join(reversed(out))

    def plain(self, word: str) -> str:
        """``word`` without signs around it, restored if it is disguised."""
        if word in self.known:
            return self.known[word]
        core = word if word.isalpha() else SIGNS_AFTER.sub("", word.strip("\"'.,;:?!()[]{}<>*&%#=~^-_|/\\"))
        if any(map(str.isalpha, core)) and (TRIPLE.search(core) or ODD.search(core)):
            core = self.decode(core)
        if len(self.known) >= CACHED:
            self.known.clear()
        self.known[word] = core
        return core

    def words(self, text: str | None) -> set[str]:
        """The distinct plain words of a text, with runs of single letters also read as one word."""
        text = (text or "").lower()
        return {self.plain(w) for w in set(text.split())} | self.spaced_words(text)

    def spaced_words(self, text: str) -> set[str]:
        """Runs of single letters as words, with and without the first, which may be a word such as "a"."""
        runs = [run for run in SPACED.findall(text) if any(map(str.isalpha, run))]
        return {self.decode(run) for whole in runs for run in (whole, whole[2:])}


def features(word: str) -> list[str]:
    """A word and its beginnings of four to six letters."""
    return [f"{word} ", *(word[:n] for n in range(4, min(7, len(word) + 1)))]


def _count_features(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(shared.value)
        counts = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[label].update(set(chain.from_iterable(map(features, restorer.words(text)))))
        for label, found in enumerate(counts):
            n, none = pa.array(found.values(), pa.int64()), pa.array([0] * len(found), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), none if label else n, n if label else none], ["feature", "clean", "toxic"])

    return count


class ToxicWords:
    """Log-odds of features that are more frequent in toxic documents, and a calibrated score.

    ``counts`` holds each such feature with the sampled documents of both kinds that have it.
    """

    LIFT = 2.0  # least log-odds of a toxic word
    PRIOR = 10  # documents with the usual share of toxic ones that are added to each feature's counts

    def __init__(self, costs: np.ndarray, counts: pd.DataFrame, n_clean: int, n_toxic: int):
        self.costs = costs
        self.share = n_toxic / (n_clean + n_toxic)
        self.counts = {f: (c, t) for f, c, t in zip(counts["feature"], counts["clean"].tolist(), counts["toxic"].tolist())}
        for longer in list(self.counts):
            for end in range(4, len(longer)):
                if longer[:end] in self.counts and self._explains(longer, longer[:end]):
                    del self.counts[longer[:end]]
        self.slopes = np.array([0.5, 0.5, -3.0])  # for a text's strongest word, all its words, and 1
        self.marks: dict[str, tuple[str, tuple[tuple[int, int], ...]] | None] = {}

    def _explains(self, longer: str, shorter: str) -> bool:
        """Whether a beginning owes its toxic documents to one longer feature that is a clearer sign."""
        if longer not in self.counts:
            return False
        (c, t), (clean, toxic) = self.counts[longer], self.counts[shorter]
        return t >= 0.9 * toxic and self.log_odds(c, t, self.share) > self.log_odds(clean, toxic, self.share) + 0.3

    @classmethod
    def log_odds(cls, clean, toxic, share: float, log=math.log):
        return log((toxic + cls.PRIOR * share) / (clean + cls.PRIOR * (1 - share)) * ((1 - share) / share))

    def _marked(self, plain: str) -> tuple[str, tuple[tuple[int, int], ...]] | None:
        found = tuple(self.counts[f] for f in features(plain) if f in self.counts)
        return (plain, found) if found else None

    def evidence(self, text: str | None, restorer: Restorer, label: int | None = None) -> tuple[float, float]:
        """Largest and summed log-odds of a text's toxic words; ``label`` takes a counted document out of the counts."""
        text = (text or "").lower()
        words = set(text.split())
        marks = self.marks
        if len(marks) > CACHED:
            marks.clear()
        for word in [w for w in words if w not in marks]:
            marks[word] = self._marked(restorer.plain(word))
        found = {marks[w] for w in words} | {self._marked(w) for w in restorer.spaced_words(text)}
        found.discard(None)
        own_clean, own_toxic = int(label == 0), int(label == 1)
        odds = [max(self.log_odds(c - own_clean, t - own_toxic, self.share) for c, t in counts) for _, counts in found]
        odds = [x for x in odds if x >= self.LIFT]
        return max(odds, default=0.0), sum(odds)

    @staticmethod
    def _inputs(evidence: np.ndarray) -> np.ndarray:
        return np.stack([evidence[:, 0], np.log1p(evidence[:, 1]), np.ones(len(evidence))], 1)

    def calibrate(self, evidence: np.ndarray, labels: np.ndarray) -> None:
        """Fit the score by logistic regression; ``evidence`` has a row for each label."""
        x, w = self._inputs(evidence), self.slopes
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ w))
            gradient = x.T @ (labels - p) - 0.01 * w
            w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), gradient).clip(-1, 1)
        self.slopes = w

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._inputs(evidence) @ self.slopes))


def _weigh(shared):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        restorer = Restorer(model.costs)
        for batch in batches:
            evidence = [model.evidence(t, restorer, y) for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            largest, total = zip(*evidence) if evidence else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(largest, pa.float64()), pa.array(total, pa.float64())], ["label", "largest", "total"])

    return weigh


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> ToxicWords | None:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    The character model counts every text of ``docs``. Words are counted in about ``sample_rows``
    labelled documents, chosen by a hash of their id; this also bounds the size of the result.
    Null labels are left out; None if no document of either kind is left.
    """
    spark = docs.sparkSession
    costs = learn_characters(docs)
    usable = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("label")).dropDuplicates(["doc_id"])
    share = sample_rows / max(1, usable.count())
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    sizes = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    shared = spark.sparkContext.broadcast(costs)
    counts = (
        sample.mapInArrow(_count_features(shared), "feature string, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter("toxic > 0")
        .filter(ToxicWords.log_odds(F.greatest(F.col("clean") - 1, F.lit(0)), F.col("toxic"), sizes[1] / (sizes[0] + sizes[1]), F.log) >= ToxicWords.LIFT)
        .toPandas()
    )
    model = ToxicWords(costs, counts, sizes[0], sizes[1])
    weighed = sample.mapInArrow(_weigh(spark.sparkContext.broadcast(model)), "label int, largest double, total double").toPandas()
    model.calibrate(weighed[["largest", "total"]].to_numpy(), weighed["label"].to_numpy())
    return model


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        restorer = Restorer(model.costs) if model else None
        for batch in batches:
            texts = batch.column(1).to_pylist()
            scores = model.score(np.array([model.evidence(t, restorer) for t in texts], float).reshape(-1, 2)) if model else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicWords | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chance that each whole text is toxic: ``doc_id`` and ``score``, one row per row of ``docs``.

    A null or empty text gets the score of a text without toxic words; without a model, all
    scores are 0. Repeated rows and rows without an id are scored like others; other columns
    are not read.
    """
    prepare_workers(docs.sparkSession)
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        _score(docs.sparkSession.sparkContext.broadcast(model)), "doc_id long, score double"
    )
