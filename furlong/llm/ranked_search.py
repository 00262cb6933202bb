"""Best-matching documents for each of many queries, through max-sketches of term impacts.

A term's impact in a document grows with its occurrences and shrinks with the document's
length. Each document folds its terms' impacts into a short array, the sketch: a term's hash
names a place, which keeps the greatest impact put there. What a sketch holds at the places of
a query's terms is never below their true impacts, so one lookup for all queries bounds all
scores. Documents are then scored exactly in the order of their bounds, until no bound reaches
the lowest score that still counts.

Sketches live in the task that reads the texts, and each task passes on its best documents only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from heapq import heappush, heappushpop
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.tables import prepare_workers
from furlong.operators.scoring import top_picks_per_group

PLACES = 8192  # of a sketch
SKETCHED_DOCUMENTS = 512  # held at once
LOOKUPS = 1 << 22  # sketch values read at once
QUERY_CHARACTERS = 1 << 23  # query texts that go to the workers at once; more queries take further passes
LENGTH_WEIGHT = 75  # percent by which a document's length counts

# Lower-cases A-Z and turns every ASCII byte other than letters and digits into a space.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    return (text or "").encode().translate(_TERM_BYTES).split()


@dataclass
class Collection:
    """Documents with a term, all their terms, and how many documents hold each query term."""

    documents: int = 0
    terms: int = 0
    holding: dict[bytes, int] = field(default_factory=dict)

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding.get(term, 0) + 1)))

    def length_factor(self, n_terms: int) -> int:
        return 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * n_terms * self.documents // self.terms


def impact(occurrences, length_factor):
    """Works on integers and on arrays alike."""
    return 1_000_000_000 * occurrences // (1000 * occurrences + 8 * length_factor)


class Ranking:
    """The ``k`` best documents of a query, its terms with their weights times their repeats."""

    def __init__(self, weights: dict[bytes, int], k: int):
        self.weights, self.k = list(weights.items()), k
        self.best: list[tuple] = []

    @property
    def least(self) -> int:
        """The lowest score that can still enter."""
        return self.best[0][0] if len(self.best) == self.k else 1

    def offer(self, doc_id: int | None, frequencies: Counter, length_factor: int) -> None:
        score = sum(weight * impact(frequencies[term], length_factor) for term, weight in self.weights if term in frequencies)
        if score >= self.least:
            entry = (score, math.inf if doc_id is None else -doc_id)
            (heappush if len(self.best) < self.k else heappushpop)(self.best, entry)


class SketchSearch:
    """Ranks documents for a list of queries, block by block."""

    def __init__(self, queries: list[Counter], collection: Collection, k: int):
        self.collection = collection
        self.rankings = [Ranking({t: n * collection.weight(t) for t, n in q.items()}, k) for q in queries]
        self.places = np.array([hash(t) % PLACES for r in self.rankings for t, _ in r.weights], np.int64)
        self.weights = np.array([w for r in self.rankings for _, w in r.weights], np.int64)
        self.starts = np.cumsum([0, *(len(r.weights) for r in self.rankings)])

    def bounds(self, frequencies: list[Counter], length_factors: np.ndarray) -> np.ndarray:
        """Documents x queries: no score is above its bound."""
        rows = np.repeat(np.arange(len(frequencies)), [len(f) for f in frequencies])
        places = np.fromiter(map(hash, chain.from_iterable(frequencies)), np.int64, len(rows)) % PLACES
        occurrences = np.fromiter(chain.from_iterable(f.values() for f in frequencies), np.int64, len(rows))
        sketches = np.zeros((len(frequencies), PLACES), np.int64)
        np.maximum.at(sketches, (rows, places), impact(occurrences, length_factors[rows]))
        at_once = max(1, LOOKUPS // len(self.places))
        parts = [
            np.add.reduceat(sketches[i : i + at_once, self.places] * self.weights, self.starts[:-1], axis=1)
            for i in range(0, len(frequencies), at_once)
        ]
        return np.concatenate(parts)

    def add(self, doc_ids: list[int | None], frequencies: list[Counter]) -> None:
        length_factors = np.array([self.collection.length_factor(f.total()) for f in frequencies], np.int64)
        bounds = self.bounds(frequencies, length_factors)
        hopeful = bounds >= np.array([r.least for r in self.rankings])
        for query in np.flatnonzero(hopeful.any(axis=0)).tolist():
            ranking, bound = self.rankings[query], bounds[:, query]
            rows = np.flatnonzero(hopeful[:, query])
            for row in rows[np.argsort(-bound[rows])].tolist():
                if bound[row] < ranking.least:
                    break
                ranking.offer(doc_ids[row], frequencies[row], int(length_factors[row]))


def _counting(queried: Broadcast):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, terms, holding = 0, 0, Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = terms_of(text)
                documents += bool(found)
                terms += len(found)
                holding.update(queried.value.intersection(found))
        names = pa.array([None, *holding], pa.binary())
        yield pa.RecordBatch.from_arrays([names, pa.array([documents, *holding.values()]), pa.array([terms] + [0] * len(holding))], ["term", "documents", "terms"])

    return count


def describe_collection(docs: DataFrame, queried: set[bytes]) -> Collection:
    """Counts over all texts (a column ``text``) that the scores for ``queried`` terms need."""
    shared = docs.sparkSession.sparkContext.broadcast(queried)
    counted = docs.select("text").mapInArrow(_counting(shared), "term binary, documents long, terms long")
    rows = counted.groupBy("term").agg(F.sum("documents"), F.sum("terms")).collect()  # a row for each queried term at most
    total = next((r for r in rows if r[0] is None), (None, 0, 0))
    return Collection(total[1], total[2], {bytes(r[0]): r[1] for r in rows if r[0] is not None})


def _searching(queries: Broadcast, collection: Collection, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = SketchSearch(queries.value, collection, k)
        for batch in batches:
            for at in range(0, batch.num_rows, SKETCHED_DOCUMENTS):
                part = batch.slice(at, SKETCHED_DOCUMENTS)
                found = [(i, Counter(terms_of(t))) for i, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
                found = [(i, f) for i, f in found if f]
                if found:
                    search.add(*map(list, zip(*found)))
        best = [(number, None if i == math.inf else -i, score) for number, r in enumerate(search.rankings) for score, i in r.best]
        numbers, doc_ids, scores = zip(*best) if best else [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (numbers, doc_ids, scores)], ["number", "doc_id", "score"])

    return search


def _query_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """(id, term counts) of the items that have terms, in blocks of ``QUERY_CHARACTERS``."""
    block, size = [], 0
    for item_id, text in items.select(id_col, text_col).toLocalIterator():
        terms = Counter(terms_of(text))
        if terms:
            block.append((item_id, terms))
            size += len(text)
        if size >= QUERY_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    A score adds up the impacts of the item's terms, repeats included, each times a weight that
    is higher for rarer terms. Only scores above 0 count; equal scores go by ascending document
    id, rows without an id first. Items without terms, null texts among them, have no rows, and
    documents without terms are never found. Repeated rows of ``docs`` are ranked one by one; items
    need unique ids. Other columns are not read.

    All texts are read twice, for counts and for scores, and again for every further
    ``QUERY_CHARACTERS`` of items.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    id_type = items.schema[item_id_col].dataType.simpleString()
    found = [spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")]
    for block in _query_blocks(items, item_id_col, item_text_col):
        queries = [terms for _, terms in block]
        collection = describe_collection(texts, set().union(*queries))
        if not collection.documents:
            break
        best = texts.mapInArrow(_searching(spark.sparkContext.broadcast(queries), collection, k), "number long, doc_id long, score long")
        ranked = top_picks_per_group(best, "number", k, "score", "doc_id")
        ids = spark.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(block)], f"number long, item_id {id_type}")
        found.append(ranked.join(F.broadcast(ids), "number").select("item_id", F.col("pick").alias("rank"), "doc_id", "score"))
    return reduce(DataFrame.unionByName, found)
