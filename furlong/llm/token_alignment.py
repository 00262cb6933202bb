"""Which tokens of two tokenizers cover the same text, and how often over all documents.

Both tokenizers' tokens end at byte offsets of the text. Offsets where tokens of both end
cut the text into groups; every token of one tokenizer is linked to every token of the other
in its group. Tokens never run on over a space that follows a word, so groups are found for
each distinct word and put together for each text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.pretokens import WordModel, byte_characters
from furlong.llm.tables import prepare_workers, stored

KEPT_WORDS = 250_000  # in each of two generations
LONGEST_KEPT = 64  # longer stretches without a space are aligned anew each time
LISTED_LINKS = 64  # links of larger groups are counted by pair of ids, as a long group has their product
TEXTS_AT_ONCE = 256
BROADCAST_PAIRS = 1_000_000  # linked id pairs sent to all workers at most, some 50 MB
# White space before a space, and spaces that end a text, where words take more care than a split at spaces.
_ODD_SPACE = re.compile(r"\s | \Z")
# Where a word's spaces begin, after another word. Spaces that end a text stay with the word before them.
_BEFORE_WORD = re.compile(r"(?<=\S)(?= +[^ ])")
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, a_ids array<int>, b_ids array<int>, times array<long>"
)


class ByteTokens:
    """Ids and bytes of a byte-level BPE tokenizer; special tokens in a text are plain text."""

    def __init__(self, tokenizer_json: str):
        self.model = WordModel(tokenizer_json)
        self.model.parts.limit = KEPT_WORDS
        self.model.tokenizer.encode_special_tokens = True
        as_byte = {c: b for b, c in byte_characters().items()}
        self.bytes = {i: bytes(map(as_byte.__getitem__, t)) for t, i in self.model.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.ends_at_spaces = self.model.pretokens(" ab.\n cd") == self.model.pretokens(" ab.\n") + self.model.pretokens(" cd")

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words with a space put before each, one word after another, and each word's number of tokens."""
        found = [self.model.ids(" " + word) for word in words]
        return np.frombuffer(b"".join(found), "<u4").astype(np.int64), np.array([len(ids) // 4 for ids in found])


class PieceTokens:
    """Ids and bytes of a ``sentencepiece`` model, which puts a space before each text."""

    def __init__(self, sentencepiece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_proto=sentencepiece_model)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = {
            i: bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)
        }
        self.ends_at_spaces = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As for :class:`ByteTokens`; the model puts the spaces."""
        found = self.model.encode(words, add_bos=False, add_eos=False, num_threads=1)
        sizes = np.array([len(ids) for ids in found])
        return np.fromiter(chain.from_iterable(found), np.int64, sizes.sum()), sizes


def common_groups(a_ends: list[int], b_ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each of two lists lie before each offset where tokens of both end."""
    a_index = dict(zip(a_ends, range(1, len(a_ends) + 1)))
    b_index = dict(zip(b_ends, range(1, len(b_ends) + 1)))
    common = sorted(a_index.keys() & b_index.keys())
    return np.array([a_index[end] for end in common], np.int64), np.array([b_index[end] for end in common], np.int64)


def ids_as_text(size: int, last: str) -> np.ndarray:
    """Each id with a comma after it, then each id with ``last`` after it, which ends a group."""
    return np.array([f"{i}{end}" for end in (",", last) for i in range(size)], object)


class Aligner:
    """Groups and links of texts, from those of their words."""

    def __init__(self, a: ByteTokens, b: PieceTokens):
        self.a, self.b = a, b
        self.a_size, self.b_size = (np.array([len(t.bytes.get(i, b"")) for i in range(max(t.bytes) + 1)]) for t in (a, b))
        self.a_text, self.b_text = ids_as_text(len(self.a_size), "|"), ids_as_text(len(self.b_size), ";")
        self.words: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def split(self, text: str) -> list[str]:
        """Words without the space before each, one of which is put before the text."""
        if not (self.a.ends_at_spaces and self.b.ends_at_spaces):
            return [text]
        if text[0] != " " and not _ODD_SPACE.search(text):
            return text.split(" ")
        return [word[1:] for word in _BEFORE_WORD.split(" " + text)]

    def spelled(self, word: str) -> bool:
        (a_ids, _), (b_ids, _) = self.a.ids([word]), self.b.ids([word])
        return b"".join(map(self.a.bytes.get, a_ids.tolist())) == b"".join(map(self.b.bytes.get, b_ids.tolist())) == f" {word}".encode()

    def align_words(self, words: list[str]) -> Iterator[tuple[int, int, str, bytes, tuple]]:
        """Numbers of tokens, groups as text, and links of words that their tokens spell.

        Links are id pairs, as a * 2**32 + b, repeats included. Those of large groups are given
        once each with their number. The words are aligned as one text: each ends a group.
        """
        (a_ids, n_a), (b_ids, n_b) = self.a.ids(words), self.b.ids(words)
        a_end, b_end = common_groups(np.cumsum(self.a_size[a_ids]).tolist(), np.cumsum(self.b_size[b_ids]).tolist())
        a_start, b_start = np.append(0, a_end[:-1]), np.append(0, b_end[:-1])
        in_a, in_b = a_end - a_start, b_end - b_start

        # A group's text is its a-ids, then its b-ids.
        text = np.empty(len(a_ids) + len(b_ids), object)
        a_last, b_last = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
        a_last[a_end - 1], b_last[b_end - 1] = len(self.a_size), len(self.b_size)
        text[np.arange(len(a_ids)) + np.repeat(b_start, in_a)] = self.a_text[a_ids + a_last]
        text[np.arange(len(b_ids)) + np.repeat(a_end, in_b)] = self.b_text[b_ids + b_last]
        text, text_ends = text.tolist(), np.cumsum(n_a + n_b).tolist()

        listed = np.where(in_a * in_b <= LISTED_LINKS, in_a * in_b, 0)
        group, link_ends = np.repeat(np.arange(len(listed)), listed), np.cumsum(listed)
        nth = np.arange(len(group)) - np.repeat(link_ends - listed, listed)
        links = a_ids[a_start[group] + nth // in_b[group]] << 32 | b_ids[b_start[group] + nth % in_b[group]]
        word_of_group = np.searchsorted(np.cumsum(n_a), a_end)
        word_ends = link_ends[np.searchsorted(word_of_group, np.arange(len(words)), "right") - 1].tolist()
        many: dict[int, tuple] = {}
        for g in np.flatnonzero(listed == 0).tolist():
            counts = Counter(a_ids[a_start[g] : a_end[g]].tolist()), Counter(b_ids[b_start[g] : b_end[g]].tolist())
            pairs = tuple((a << 32 | b, n * m) for (a, n), (b, m) in product(*(c.items() for c in counts)))
            many[int(word_of_group[g])] = many.get(int(word_of_group[g]), ()) + pairs

        text_start = link_start = 0
        for word, (a, b, text_end, link_end) in enumerate(zip(n_a.tolist(), n_b.tolist(), text_ends, word_ends)):
            yield a, b, "".join(text[text_start:text_end]), links[link_start:link_end].tobytes(), many.get(word, ())
            text_start, link_start = text_end, link_end

    def learn(self, words: set[str]) -> None:
        """Have all ``words`` in ``self.words``, None for those that their tokens do not spell."""
        if len(self.words) > KEPT_WORDS:
            self.words, self.older = {}, self.words
        new = [w for w in words if w not in self.words]
        self.words.update((w, self.older[w]) for w in new if w in self.older)
        new = [w for w in new if w not in self.older]
        spelled = b"".join(map(self.b.bytes.get, self.b.ids(new)[0].tolist())) == "".join(f" {w}" for w in new).encode()
        good = new if spelled else [w for w in new if self.spelled(w)]
        self.words.update(dict.fromkeys(new))
        if good:
            self.words.update(zip(good, self.align_words(good)))

    def align(self, texts: list[str]) -> list[tuple[int, int, str, np.ndarray, np.ndarray]]:
        """For each text its numbers of tokens, groups as text, linked id pairs and their numbers of links.

        All is empty for a text that the tokens do not spell.
        """
        split = [self.split(t) if t else [] for t in texts]
        distinct = set(chain.from_iterable(split))
        self.learn(distinct)
        found = [self.join([*map(self.words.__getitem__, words)]) for words in split]
        for word in distinct:
            if len(word) > LONGEST_KEPT:
                del self.words[word]
        return found

    @staticmethod
    def join(words: list[tuple | None]) -> tuple[int, int, str, np.ndarray, np.ndarray]:
        if not words or None in words:
            return 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        n_a, n_b, groups, links, many = zip(*words)
        pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
        if any(many):
            total = Counter(dict(zip(pairs.tolist(), times.tolist())))
            for pair, n in chain.from_iterable(many):
                total[pair] += n
            pairs, times = np.array([*total], np.int64), np.array([*total.values()], np.int64)
        return sum(n_a), sum(n_b), "".join(groups)[:-1], pairs, times


_aligners: dict[int, Aligner] = {}


def _aligning(files: Broadcast):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = hash(files.value)
        if key not in _aligners:
            _aligners[key] = Aligner(ByteTokens(files.value[0]), PieceTokens(files.value[1]))
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            found = _aligners[key].align(batch.column(1).to_pylist())
            n_a, n_b, groups, pairs, times = zip(*found)
            ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            ids = np.concatenate(pairs)
            linked = np.concatenate(times)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n_a, pa.int64()),
                    pa.array(n_b, pa.int64()),
                    pa.array([g.count(";") + 1 if g else 0 for g in groups], pa.int64()),
                    pa.array([int(t.sum()) for t in times], pa.int64()),
                    pa.array(groups, pa.string()),
                    pa.ListArray.from_arrays(ends, pa.array((ids >> 32).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array((ids & 0xFFFFFFFF).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(linked)),
                ],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "a_ids", "b_ids", "times"],
            )

    return align


def align_tokens(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of each text, a space put before it, under two tokenizers.

    ``a_path`` names a byte-level BPE file of the ``tokenizers`` library and ``b_path`` a
    ``sentencepiece`` model, both on the machine that starts the job. One row per row of
    ``docs``: ``doc_id``; the numbers of tokens, groups and links ``n_a``, ``n_b``, ``n_groups``
    and ``n_links``; ``groups`` as text, "a1,a2|b1;a3|b2,b3" for token ids a and b in order; and
    each linked pair of ids once, in ``a_ids`` and ``b_ids``, with its number of links in
    ``times``. A text that is null, empty, or not spelled exactly by the tokens of both has no
    tokens: zeros and empty values. Repeated rows and rows without an id are aligned like
    others. Other columns are not read.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(_aligning(files), ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """Add to each row of :func:`align_tokens` how common its links are over all rows.

    A pair's count is the number of rows that link it. ``n_best`` counts the row's links whose
    pair has the highest count of all pairs with its a-id, ties included; ``count_sum`` adds up
    the counts of the row's links. Both are 0 without links. The columns ``a_ids``, ``b_ids``
    and ``times`` are dropped, others stay.

    Up to ``BROADCAST_PAIRS`` counted pairs go to every worker. More are joined by key, which
    shuffles each row's links.
    """
    rows = stored(aligned.withColumn("__row", F.monotonically_increasing_id()), "aligned-tokens")
    links = rows.select("__row", F.inline(F.arrays_zip("a_ids", "b_ids", "times")))
    counts = stored(links.groupBy("a_ids", "b_ids").agg(F.count(F.lit(1)).alias("count")), "link-counts")
    highest = counts.groupBy("a_ids").agg(F.max("count").alias("highest"))
    judged = stored(counts.join(highest, "a_ids").select("a_ids", "b_ids", "count", (F.col("count") == F.col("highest")).alias("best")), "judged-links")
    few = judged.count() <= BROADCAST_PAIRS
    sums = (
        links.join(F.broadcast(judged) if few else judged.hint("merge"), ["a_ids", "b_ids"])
        .groupBy("__row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("count") * F.col("times")).alias("count_sum"))
    )
    return (
        rows.drop("a_ids", "b_ids", "times").join(sums, "__row", "left").drop("__row").fillna(0, ["n_best", "count_sum"])
    )
