"""Tokens of single words, each distinct word encoded once.

Most tokenizers never join what stands on either side of a space, so a text's tokens are
those of its words in turn. A worker keeps the words it has seen: the cost of a text is then
a lookup for each word, and the tokenizer only sees new ones.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable
from functools import cache

# Words held in each of two generations.
KEPT_WORDS = 500_000

# Latin letters, perhaps after a space, then ASCII marks other than the apostrophe, which starts English contractions.
_PLAIN_WORD = re.compile(r"""((?: ?[A-Za-zÀ-ÖØ-öø-ɏ]+)?)([!"#-&(-/:-@\[-`{-~]*)""")
_MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")


class Remembered(dict):
    """Values made on first use and kept for the keys in use.

    When ``limit`` keys have come since the last time, all others go: a key that is used
    again and again stays, however many rare ones pass.
    """

    def __init__(self, make: Callable, limit: int = KEPT_WORDS):
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


@cache
def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, take the
    characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def as_byte_characters(text: str) -> str:
    """``text``, without control characters, as byte-level vocabularies spell it."""
    if text.isascii():
        return text.replace(" ", byte_characters()[32])
    return text.encode().decode("latin-1").translate(byte_characters())


def as_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordModel:
    """Token ids of words under a tokenizer file, as little-endian 32-bit bytes.

    Byte-level BPE tokenizers that part letters from marks get a short cut: the merge table is
    asked directly, once for "word" and "word,". Whether a tokenizer is of this kind is tried
    on all characters that take the short cut.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Whole texts are encoded where these occur: special tokens, and characters that only Python takes for white space.
        self.special = {t.content[:2] for t in self.tokenizer.get_added_tokens_decoder().values()} | set("\x1c\x1d\x1e\x1f")
        self.parts = Remembered(self._part_ids)
        self.fold = str.lower if self.pretokens("A") == ["a"] else str
        self.plain = self._parts_letters_from_marks()

    def pretokens(self, text: str) -> list[str]:
        """What the tokenizer cuts a text into before it looks for pieces."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [t for t, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

    def drops_white_space(self) -> bool:
        """Are the tokens of a text those of its words, wherever these stand?"""
        words = ["ab", "c3", "...", "É", "字"]
        return self.pretokens("  " + " \n".join(words) + "\t") == [t for w in words for t in self.pretokens(w)]

    def _parts_letters_from_marks(self) -> bool:
        letters = "".join(c for c in map(chr, range(65, 0x250)) if (m := _PLAIN_WORD.fullmatch(self.fold(c))) and m[1])
        start = "" if self.drops_white_space() else " "
        return self.pretokens(start + letters + _MARKS) == [as_byte_characters(start + self.fold(letters)), _MARKS]

    def _part_ids(self, part: str) -> bytes:
        return as_bytes([t.id for t in self.tokenizer.model.tokenize(as_byte_characters(part))])

    def text_ids(self, text: str) -> bytes:
        """Token ids of a whole text."""
        return as_bytes(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def ids(self, word: str) -> bytes:
        """Token ids of a word without special tokens; white space may only stand before it."""
        folded = self.fold(word)
        if self.plain and folded.isascii() and folded[1:].isalpha() and (folded[0] == " " or folded[0].isalpha()):
            return self.parts[folded]
        match = _PLAIN_WORD.fullmatch(folded) if self.plain else None
        if not match:
            return self.text_ids(word)
        letters, marks = match.groups()
        if not marks:
            return self.parts[letters]
        return self.parts[letters] + self.parts[marks] if letters else self.parts[marks]

    def is_special(self, text: str) -> bool:
        return any(s in text for s in self.special)
