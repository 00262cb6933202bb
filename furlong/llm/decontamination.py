"""Benchmark items inside documents, allowing for a few edits.

Each item may differ in a fifth of its words. It is split into one piece more than it has
edits to spend, so wherever it occurs, one piece occurs unchanged. An automaton finds the
pieces of all items in one pass over a text. Around each hit, a bit-parallel edit distance
over words decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.tables import prepare_workers

EDITED_WORDS = 5  # shorter items are searched without edits
ITEMS_AT_ONCE = 5000  # items whose pieces are broadcast and searched together
# Letters, marks and digits of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = (
    "\u0e01-\u0e3a\u0e40-\u0e4e\u0e50-\u0e59\u0e81-\u0edf\u1000-\u1049\u1050-\u109d\ua9e0-\ua9fe\uaa60-\uaa7f\u1780-\u17d3\u17d7\u17dc-\u17e9"
    "\u3005-\u3007\u3041-\u309a\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\uff66-\uff9f"
    "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U000323af"
)
SPACED_WORDS = re.compile(r"[^\W_]+")
WORDS = re.compile(rf"[{UNSPACED}]|[^\W_{UNSPACED}]+")
ANY_UNSPACED = re.compile(f"[{UNSPACED}]")


def words_of(text: str | None) -> list[str]:
    """Runs of letters and digits in lower case; in scripts without spaces between words, each character."""
    text = (text or "").lower()
    return (SPACED_WORDS if text.isascii() or not ANY_UNSPACED.search(text) else WORDS).findall(text)


def closest(pattern: list[str], text: list[str]) -> int:
    """Fewest word edits that turn ``pattern`` into some stretch of ``text`` (Myers' algorithm)."""
    places: dict[str, int] = {}
    for i, word in enumerate(pattern):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = full, 0, len(pattern)
    best = score
    for word in text:
        match = places.get(word, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        score += bool(rise & last) - bool(fall & last)
        best = min(best, score)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~((match | down) | rise) & full, rise & (match | down)
    return best


class PieceFinder:
    """Items by their pieces. ``items`` holds (item_id, words)."""

    def __init__(self, items: list[tuple[int, list[str]]], edit_share: float):
        import ahocorasick

        self.items = items
        self.budgets = [int(edit_share * len(words)) if len(words) >= EDITED_WORDS else 0 for _, words in items]
        pieces: dict[str, list[tuple[int, int, int]]] = {}
        for number, (_, words) in enumerate(items):
            cuts = np.linspace(0, len(words), self.budgets[number] + 2).astype(int).tolist()
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(f" {' '.join(words[start:end])} ", []).append((number, start, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """Edits by item number, for the items that occur in ``text``."""
        found: dict[int, int] = {}
        words = words_of(text)
        starts = None
        tried: dict[int, int] = {}
        if not self.items:
            return found
        for last, places in self.automaton.iter(f" {' '.join(words)} "):
            if starts is None:
                starts = np.cumsum([1, *(len(w) + 1 for w in words)])
            after = int(np.searchsorted(starts, last + 1))  # the number of the word after the hit
            for number, _, end in places:
                pattern, budget = self.items[number][1], self.budgets[number]
                begin = after - end - budget
                if found.get(number) == 0 or tried.get(number) == begin:
                    continue
                tried[number] = begin
                edits = closest(pattern, words[max(0, begin) : begin + len(pattern) + 2 * budget])
                if edits <= min(budget, found.get(number, budget)):
                    found[number] = edits
        return found


def _search(shared, edit_share: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PieceFinder(shared.value, edit_share)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows += [(doc_id, finder.items[n][0], edits, len(finder.items[n][1])) for n, edits in finder.find(text).items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "item_id", "n_edits", "n_words"])

    return search


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with each benchmark item that it contains: ``doc_id``, ``item_id``, ``n_edits``, ``n_words``.

    An item (``item_id``, ``text``) is contained if some stretch of the document differs from it
    in at most ``edit_share`` of the item's words, rounded down; ``n_edits`` is the fewest found.
    Case and everything between words do not matter. In scripts without spaces between words,
    such as Chinese, Japanese and Thai, each character counts as a word. Items under five words
    are found without edits only. Items without words are not searched; with no items left the
    result is empty. Null texts contain nothing. A
    repeated document or item repeats its rows. Other columns are not read. Benchmarks of any
    size are searched in blocks of items.
    """
    prepare_workers(docs.sparkSession)
    blocks = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    source = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    found = None
    for block in range(blocks):
        part = benchmark.select(F.col("item_id").cast("long"), "text").filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        items = [(r["item_id"], w) for r in part.collect() if (w := words_of(r["text"]))]
        shared = docs.sparkSession.sparkContext.broadcast(items)
        hits = source.mapInArrow(_search(shared, edit_share), "doc_id long, item_id long, n_edits long, n_words long")
        found = hits if found is None else found.unionByName(hits)
    return found
