"""Personal data in texts: fixed patterns, and a conditional random field for other formats.

E-mail addresses, IP addresses, payment cards and international phone numbers follow
patterns. Local phone numbers, national ids and bank accounts vary more. A linear-chain
conditional random field over the shapes of words marks these; it is trained from a
small labelled table and decoded by Viterbi for many lines at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from furlong.llm.tables import prepare_workers

# Made-up sentences; [kind:...] marks what the field should find.
LABELLED = """
call me on [local_phone:(212) 555-0143] after six
her number is [local_phone:(415) 555-0199] and she works late
phone [local_phone:555-0134] or come by
tel [local_phone:212-555-0178] ext 4
reach the desk at [local_phone:646-555-0112] today
office: [local_phone:(030) 555-0167] mornings only
mobile [local_phone:0170 555 0123] at weekends
fax [local_phone:212.555.0155] for orders
social security number [national_id:078-05-1120] on file
her ssn is [national_id:219-09-9999] as stated
id [national_id:123-45-6789] belongs to the tenant
the form lists [national_id:457-55-5462] twice
account [bank_account:DE89 3704 0044 0532 0130 00] was closed
iban: [bank_account:GB29 NWBK 6016 1331 9268 19] for the rent
pay to [bank_account:FR14 2004 1010 0505 0001 3M02 606] by friday
transfer to [bank_account:DE89370400440532013000] please
the iban [bank_account:GB29NWBK60161331926819] is new
in 1998 the town had 4500 people and 12 schools
version 2.0 was released on 2021-03-04 with 15 fixes
chapter 12, page 345, line 6
it cost 1,250 dollars or 1.100 euros in 2019
from 10:30 to 12:45 on 3 May 2020
the score was 3-2 after 90 minutes
rooms 101-104 are on floor 1
licensed under CC BY-NC 4.0. see section 3
order 48213 shipped in 2 boxes of 40 kg
key AKIAD62HKU6VBLCCCCE was revoked
password=e3b3ed3cc8548923d6 must change
token = "0641917ea4e9feb9cda83477b57ac2654884f485" expired
see pages 12-15 and 120-134 for 1914-1918
write to ann.42@mail8.example.com by 5 pm
host 42.144.35.254 answered in 30 ms
call +1 (988) 555-2485 or +49 30 5550123 abroad
card 4041 8949 7460 8795 was declined on 04/05
about 3000 4000 5000 and 6000 units
on 12 12 2012 at 12 sharp
"""

LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The look-behind skips starts inside a run of digits, which never match where the run's start fails.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
WORD = re.compile(r"\S+")
BASE = ["email", "ip", "card", "phone"]


def luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Matches of the address pattern, found from each @ outwards in linear time."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each fixed pattern, by kind and then start."""
    spans = [("email", *s) for s in emails(text)]
    if not DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return spans


def shape(word: str) -> str:
    """Capitals as A, other letters as a, digits as 9, each run with its length up to 5."""
    kinds = ["9" if c in "0123456789" else "A" if c.isupper() else "a" if c.isalpha() else c for c in word.rstrip(".,;:!?\"'")[:40]]
    out, at = [], 0
    while at < len(kinds):
        end = at
        while end < len(kinds) and kinds[end] == kinds[at]:
            end += 1
        out.append(kinds[at] + (str(min(end - at, 5)) if kinds[at] == "9" else "+" if end - at > 1 else ""))
        at = end
    return "".join(out) + ("~" if len(word) > 40 else "")


class ShapeField:
    """A linear-chain conditional random field; its features are a word's shape and its neighbours'."""

    def __init__(self, labelled: str = LABELLED, rounds: int = 400, rate: float = 0.5, decay: float = 0.002):
        lines = [self._read(line) for line in labelled.strip().splitlines()]
        self.labels = ["", *sorted({label for _, labels in lines for label in labels} - {""})]
        shapes = sorted({shape(w) for words, _ in lines for w in words})
        self.shapes = {s: i + 1 for i, s in enumerate(shapes)}  # 0: a shape not seen in training
        n, width = len(shapes) + 2, len(self.labels)  # the last stands for a line's end
        self.weights = np.zeros((3, n, width))
        self.moves = np.zeros((width, width))
        x, allowed, size = self._features([words for words, _ in lines])
        y = np.zeros(x.shape[1:], int)
        for i, (_, labels) in enumerate(lines):
            y[i, : len(labels)] = [self.labels.index(label) for label in labels]
        inside = np.arange(y.shape[1]) < size[:, None]
        gold = np.eye(width)[y] * inside[..., None]
        gold_moves = np.einsum("ita,itb->ab", gold[:, :-1], gold[:, 1:])
        for _ in range(rounds):
            marginal, moves = self._expect(x, allowed, inside)
            step = np.zeros_like(self.weights)
            for f in range(3):
                np.add.at(step[f], x[f], gold - marginal)
            self.weights += rate * (step / 4 - decay * self.weights)
            self.moves += rate * ((gold_moves - moves) / 16 - decay * self.moves)

    @staticmethod
    def _read(line: str) -> tuple[list[str], list[str]]:
        words, labels = [], []
        for m in re.finditer(r"\[(\w+):([^\]]+)\]|(\S+)", line):
            part = (m[2] or m[3]).split()
            words += part
            labels += [f"{'I' if i else 'B'}-{m[1]}" for i in range(len(part))] if m[1] else [""]
        return words, labels

    def _features(self, lines: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the previous, own and next shape of each word; which words may have a label; sizes."""
        size = np.array([len(words) for words in lines])
        own = np.full((len(lines), size.max() + 2), len(self.shapes) + 1)
        allowed = np.zeros((len(lines), size.max()), bool)
        for i, words in enumerate(lines):
            own[i, 1 : len(words) + 1] = [self.shapes.get(shape(w), 0) for w in words]
            allowed[i, : len(words)] = [bool(DIGIT.search(w)) or w.isupper() for w in words]
        return np.stack([own[:, :-2], own[:, 1:-1], own[:, 2:]]), allowed, size

    def _scores(self, x: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        scores = sum(self.weights[f][x[f]] for f in range(3))
        scores[..., 1:] = np.where(allowed[..., None], scores[..., 1:], -1e3)
        return scores

    def _expect(self, x: np.ndarray, allowed: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected labels of each word, and expected moves between labels, by forward-backward."""
        emit = np.exp(self._scores(x, allowed))
        move = np.exp(self.moves)
        steps = emit.shape[1]
        forward, backward = np.zeros_like(emit), np.ones_like(emit)
        now = emit[:, 0]
        forward[:, 0] = now / now.sum(1, keepdims=True)
        for t in range(1, steps):
            now = (forward[:, t - 1] @ move) * emit[:, t]
            forward[:, t] = now / now.sum(1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            now = (backward[:, t + 1] * emit[:, t + 1]) @ move.T
            backward[:, t] = np.where(inside[:, t + 1, None], now / now.sum(1, keepdims=True), 1)
        marginal = forward * backward
        marginal *= inside[..., None] / marginal.sum(2, keepdims=True)
        pairs = forward[:, :-1, :, None] * move * (emit * backward)[:, 1:, None, :]
        pairs *= inside[:, 1:, None, None] / pairs.sum((2, 3), keepdims=True)
        return marginal, pairs.sum((0, 1))

    def decode(self, lines: list[list[str]]) -> list[list[str]]:
        """The likeliest labels of each line's words, by Viterbi over all lines at once."""
        x, allowed, size = self._features(lines)
        scores = self._scores(x, allowed)
        scores[np.arange(scores.shape[1]) >= size[:, None]] = 0
        came = np.zeros(scores.shape, np.int8)
        best = scores[:, 0]
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.moves * (t < size)[:, None, None] - 1e6 * (t >= size)[:, None, None] * (1 - np.eye(len(self.labels)))
            came[:, t] = ways.argmax(1)
            best = ways.max(1) + scores[:, t]
        at, rows = best.argmax(1), np.arange(len(lines))
        path = np.zeros(scores.shape[:2], int)
        for t in range(scores.shape[1] - 1, -1, -1):
            path[:, t] = at
            at = came[rows, t, at]
        return [[self.labels[label] for label in path[i, :n]] for i, n in enumerate(size)]


def field_spans(field: ShapeField, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """What the field finds in each text. A line without a digit holds nothing that it marks."""
    lines = []
    for doc, text in enumerate(texts):
        if not DIGIT.search(text):
            continue
        start = 0
        for line in text.split("\n"):
            if DIGIT.search(line):
                lines.append((doc, [(start + m.start(), start + m.end(), m[0]) for m in WORD.finditer(line)]))
            start += len(line) + 1
    lines.sort(key=lambda x: len(x[1]))
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    at = 0
    while at < len(lines):
        end = at + 1
        while end < len(lines) and (end - at) * len(lines[end][1]) < 50_000:
            end += 1
        for (doc, words), labels in zip(lines[at:end], field.decode([[w for _, _, w in words] for _, words in lines[at:end]])):
            for (start, stop, word), label in zip(words, labels):
                stop -= len(word) - len(word.rstrip(".,;:!?\"'"))
                if label.startswith("B-"):
                    found[doc].append((label[2:], start, stop))
                elif label.startswith("I-") and found[doc] and found[doc][-1][0] == label[2:]:
                    found[doc][-1] = (label[2:], found[doc][-1][1], stop)
        at = end
    return found


def _join(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _find(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows = []
            for text, more in zip(texts, field_spans(shared.value, texts)):
                base = pattern_spans(text)
                more = [s for s in more if all(s[2] <= b[1] or s[1] >= b[2] for b in base)]
                counts = [sum(kind == b[0] for b in base) for kind in BASE]
                rows.append((*counts, _join(base), _join([*base, *sorted(more)])))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])],
                ["doc_id", *(f"n_{kind}" for kind in BASE), "base_spans", "spans"],
            )

    return find


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", labelled: str = LABELLED) -> DataFrame:
    """Spans of personal data in every whole text; one row per row of ``docs``.

    Columns: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` (matches of the fixed
    patterns), ``base_spans`` (these as kind:start:end, comma-joined by kind and start, in
    code points with the end excluded) and ``spans`` (these, then what the random field adds;
    of it, whatever overlaps a pattern is left out). A null text is empty. Repeated rows and
    rows without an id are searched like others; other columns are not read.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ShapeField(labelled))
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInArrow(
        _find(shared), "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string"
    )


