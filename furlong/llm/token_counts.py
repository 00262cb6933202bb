"""Number of tokens of each text, from the number of pieces of its pre-tokens.

A pre-token is a stretch of text that a tokenizer cuts off before it looks for pieces. Its
pieces are counted once, when a worker first meets it; a document then needs only how often
it has each pre-token. Counts are joined to these frequencies where the text is read: a
join across the cluster would shuffle every word of every document to save workers from
counting the same words again.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from operator import mul

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from furlong.llm.pretokens import Remembered, WordModel
from furlong.llm.tables import prepare_workers

# A word with the spaces before it, and those that end the text.
_SPACED_WORD = re.compile(r" +(?:[^ ]+(?: +\Z)?|\Z)")


class PieceCounter:
    """Token counts of texts, without begin, end or other added tokens."""

    def __init__(self, pretokens: Callable[[str], list[str]], count: Callable[[str], int], whole: Callable[[str], int | None]):
        self.pretokens = pretokens
        self.pieces = Remembered(count)
        self.whole = whole  # counts the texts that pre-tokens alone do not decide, and passes on the others

    def __call__(self, text: str) -> int:
        counted = self.whole(text)
        if counted is not None:
            return counted
        frequencies = Counter(self.pretokens(text))
        return sum(map(mul, map(self.pieces.__getitem__, frequencies), frequencies.values()))


def word_counter(tokenizer_json: str) -> PieceCounter:
    """Counter for a file of the ``tokenizers`` library.

    Pre-tokens are words where the tokenizer drops white space, else what its own
    pre-tokenizer cuts. Texts with special tokens are encoded whole.
    """
    model = WordModel(tokenizer_json)

    def whole(text: str) -> int | None:
        return len(model.text_ids(text)) // 4 if model.is_special(text) else None

    if model.drops_white_space():
        return PieceCounter(str.split, lambda word: len(model.ids(word)) // 4, whole)
    return PieceCounter(model.pretokens, lambda part: len(model.tokenizer.model.tokenize(part)), whole)


def piece_counter(sentencepiece_model: bytes) -> PieceCounter:
    """Counter for a ``sentencepiece`` model.

    Pre-tokens are words with the spaces before them. A model with pieces that go on after
    a space counts whole texts.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=sentencepiece_model)
    spaced = any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size()))

    def count(text: str) -> int:
        return len(model.encode(text, add_bos=False, add_eos=False))

    # The model puts a space before every text it gets, in place of the one cut off here.
    return PieceCounter(lambda text: _SPACED_WORD.findall(" " + text), lambda part: count(part[1:]), count if spaced else lambda text: None)


_counters: dict[int, PieceCounter] = {}


def _counting(tokenizer: Broadcast):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        file = tokenizer.value
        key = hash(file)
        if key not in _counters:
            _counters[key] = word_counter(file) if isinstance(file, str) else piece_counter(file)
        counter = _counters[key]
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(map(counter, texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Length of every text in bytes and in tokens: ``doc_id``, ``n_bytes``, ``n_tokens``.

    ``tokenizer_path`` names a ``.json`` file of the ``tokenizers`` library or a ``.model``
    file of ``sentencepiece`` on the machine that starts the job. Counts equal those of the
    library for whole texts, without added tokens; the strings of special tokens inside a text
    count as the library takes them. One row per row of ``docs``, also for repeated rows and
    rows without an id. A null or empty text has no tokens. Other columns are not read.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    with open(tokenizer_path, "rb") as f:
        file = f.read()
    tokenizer = spark.sparkContext.broadcast(file if tokenizer_path.endswith(".model") else file.decode())
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        _counting(tokenizer), "doc_id long, n_bytes long, n_tokens long"
    )
