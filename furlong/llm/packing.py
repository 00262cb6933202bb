"""Token sequences of a fixed length, packed by best-fit decreasing.

Documents longer than a window are first cut into full windows. The remaining pieces,
longest first, each go to the open window with the least room that still holds them. A
segment tree over the room left finds that window. Each partition is packed where it
is read, so no text or token is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from furlong.llm.pretokens import Remembered, WordModel
from furlong.llm.tables import prepare_workers

PACKED_TOKENS = 1 << 22  # pieces held in memory and packed together, in tokens

_encoders: dict[int, WordEncoder] = {}


class OpenWindows:
    """Windows by the room left in them, in a segment tree over 0..capacity."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)  # does a window lie below this node?
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        node = self.leaves + room
        while node and not self.filled[node]:
            self.filled[node] = 1
            node //= 2

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of ``need`` or more."""
        node = self.leaves + need
        while not self.filled[node]:
            while node & 1:  # a right child, or the root: go up to where a right sibling follows
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.windows[room].pop()
        while node and not self.windows[room] and not (node < self.leaves and (self.filled[2 * node] or self.filled[2 * node + 1])):
            self.filled[node] = 0
            node //= 2
        return room, window


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window and offset of each piece; every length is from 1 to ``capacity``."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_windows, used = OpenWindows(capacity), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room, at = open_windows.take_tightest(length) or (capacity, used)
        used += at == used
        window[piece], offset[piece] = at, capacity - room
        if room > length:
            open_windows.add(room - length, at)
    return window, offset


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit bytes, encoding each distinct word once.

    For tokenizers whose ids never depend on what stands beyond white space. Texts that
    hold a separator on which Python and the tokenizer disagree, or the start of a special
    token, are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self.model = WordModel(tokenizer_json)
        self.words = Remembered(self.model.ids)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            if self.model.is_special(text):
                yield self.model.text_ids(text)
            else:
                yield b"".join(map(self.words.__getitem__, text.split()))


def _packer(tokenizer_json, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = zlib.crc32(tokenizer_json.value.encode())
        encoder = _encoders.get(key) or _encoders.setdefault(key, WordEncoder(tokenizer_json.value))
        next_id = TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []
        held = 0

        def place() -> Iterator[pa.RecordBatch]:
            nonlocal next_id, pieces, held
            lengths = np.array([p[2] for p in pieces], np.int64)
            window, offset = best_fit_decreasing(lengths, capacity)
            for at in range(0, len(pieces), 4096):
                part = list(zip(*pieces[at : at + 4096]))
                arrays = [pa.array(part[i], pa.binary() if i == 3 else pa.int64()) for i in range(5)]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(window[at : at + 4096] + next_id), pa.array(offset[at : at + 4096])], names)
            next_id += int(window.max()) + 1
            pieces, held = [], 0

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for doc_id, ids in zip(doc_ids, encoder.encode([t or "" for t in batch.column(1).to_pylist()])):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    pieces.append((doc_id, start, len(piece) // 4, piece, total))
                held += total
                if held >= PACKED_TOKENS:
                    yield from place()
        if pieces:
            yield from place()

    return pack


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack every document's tokens, followed by ``end_id``, into sequences of ``capacity`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.
    A null or empty text is ``end_id`` alone. Repeated rows, and rows without an id, are
    packed like others. Other columns are not read. ``tokenizer_path`` names a tokenizer
    file on the machine that starts the job. A partition leaves its last sequences partly
    empty, so merge very small partitions first.
    """
    prepare_workers(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(f.read())
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        _packer(tokenizer_json, capacity, end_id),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
