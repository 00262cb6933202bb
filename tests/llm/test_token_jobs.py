"""Token counts, token alignment and ranked search against direct computations on whole texts."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from furlong.llm import ranked_search, token_alignment, token_counts
from furlong.llm.pretokens import Remembered

# Texts made up to be awkward for tokenizers.
TEXTS = [
    "The cat sat on the mat, and the cat's hat sat too.",
    "a  b   c",
    "tab\t  then\n y \n z\r\n",
    "  leads and trails  ",
    "trail ",
    "\n",
    " ",
    "",
    None,
    "▁marks like the piece tokenizer's own sign",
    "é <|endoftext|> <|startoftext|> </s> <unk> <0x41>",
    "字漢字 カナ🙂🙂 Привет, мир! ΣΑΣ İstanbul ǅ ½ ﬁ",
    "a\x1cb\x85c\xa0d",
    "a" * 5001,
    "word " * 20_000,
    "don't STOP!!! it's 12,5% (#tag) $$$ &&&",
]


def rows_of(spark, texts):
    """One row a text, with names that operators use themselves, plus a repeated row and one without an id."""
    rows = [(i, t, 7, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", 7, "x", "y")], "doc_id long, text string, n_tokens int, groups string, term string").repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_are_those_of_whole_texts(spark, name):
    if name.endswith(".json"):
        library = Tokenizer.from_file(tokenizer(name))
        expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    else:
        expected = [len(SentencePieceProcessor(model_file=tokenizer(name)).encode(t or "")) for t in TEXTS]
    rows = token_counts.count_tokens(rows_of(spark, TEXTS), tokenizer(name)).collect()
    assert len(rows) == len(TEXTS) + 2
    assert {r.doc_id: r.n_tokens for r in rows if r.doc_id is not None} == dict(enumerate(expected))
    assert {r.doc_id: r.n_bytes for r in rows}[11] == len(TEXTS[11].encode())


def test_token_counts_of_no_rows(spark):
    assert token_counts.count_tokens(rows_of(spark, TEXTS).limit(0), tokenizer("word_bpe_49k.json")).count() == 0


def test_remembered_values_stay_while_used():
    made = []
    kept = Remembered(lambda key: made.append(key) or key * 2, limit=3)
    for i in range(30):
        assert kept[0] == 0 and kept[i] == 2 * i
    assert made == list(range(30)) and len(kept) + len(kept.older) <= 6


def aligned_directly(a, b, text):
    """Tokens, groups and linked pairs from offsets found in whole texts."""
    if not text:
        return 0, 0, "", Counter()
    a_tokens = a.encode(" " + text, add_special_tokens=False)
    decoded = token_alignment.ByteTokens(a.to_str()).bytes
    pieces = [(i, bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    if b"".join(p for _, p in pieces) != (" " + text).encode():
        return 0, 0, "", Counter()
    groups, links, left, right, a_size, b_size = [], Counter(), [], [], 0, 0
    rest = iter(pieces)
    for token in a_tokens.ids:
        left.append(token)
        a_size += len(decoded[token])
        while b_size < a_size:
            piece, spelled = next(rest)
            right.append(piece)
            b_size += len(spelled)
        if a_size == b_size:
            groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
            counts = Counter(left), Counter(right)
            links.update({(x, y): n * m for x, n in counts[0].items() for y, m in counts[1].items()})
            left, right = [], []
    return len(a_tokens.ids), len(pieces), ";".join(groups), links


@pytest.mark.parametrize("broadcast_pairs", [0, 1_000_000])
def test_alignment_and_link_counts(spark, monkeypatch, broadcast_pairs):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast_pairs)
    a, b = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    texts = [*TEXTS, "no id here", TEXTS[0]]  # every row counts, the repeated one and the one without an id too
    direct = [aligned_directly(a, b, t) for t in texts]
    assert direct[9][:3] == (0, 0, "") and direct[10][0] > 0
    holding = Counter(pair for d in direct for pair in d[3])
    highest = {}
    for (x, _), n in holding.items():
        highest[x] = max(n, highest.get(x, 0))
    aligned = token_alignment.align_tokens(rows_of(spark, TEXTS), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    rows = token_alignment.count_links(aligned).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_a, n_b, groups, links = direct[len(TEXTS) if r.doc_id is None else r.doc_id]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, sum(links.values()))
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.count_sum == sum(n * holding[pair] for pair, n in links.items())
        assert r.n_best == sum(n for pair, n in links.items() if holding[pair] == highest[pair[0]])


def test_alignment_of_no_rows(spark):
    aligned = token_alignment.align_tokens(rows_of(spark, TEXTS).limit(0), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    assert token_alignment.count_links(aligned).count() == 0


def test_links_of_a_group_without_common_ends():
    # Made-up token lengths: ends meet only at the last byte.
    assert [e.tolist() for e in token_alignment.common_groups([1, 3, 5, 6], [2, 4, 6])] == [[4], [3]]
    assert [e.tolist() for e in token_alignment.common_groups([2, 4, 4], [4])] == [[3], [1]]


def ranked_directly(texts, items, k):
    """Every document scored for every item."""
    terms = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    n, total = sum(map(bool, terms)), sum(map(len, terms))
    found = {}
    for item, text in items.items():
        query = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for d in terms) + 1))) for t in query}
        scores = []
        for doc, words in enumerate(terms):
            m = 25 + 75 * len(words) * n // total
            score = sum(weights[t] * (10**9 * words.count(t) // (1000 * words.count(t) + 8 * m)) for t in query)
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, rank): (doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_ranked_search_equals_scoring_all(spark):
    words = [f"w{i * i % 97}" for i in range(3000)]
    texts = [" ".join(words[i * 7 : i * 7 + 5 + i % 60]) for i in range(400)] + [t for t in TEXTS if t is None or len(t) < 200] + ["W1 w4 ÉTÉ"] * 15
    items = {1: "w1 w4 w4 w9 w16", 2: "THE cat, ÉTÉ", 3: None, 4: "", 5: "absent words", 6: texts[200], 7: "..."}
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double").repartition(5)
    queries = spark.createDataFrame(list(items.items()), "item_id long, text string")
    rows = ranked_search.search_documents(docs, queries).collect()
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in rows} == ranked_directly(texts, items, 10)
    assert len(rows) == len({(r.item_id, r.rank) for r in rows})


def test_ranked_search_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_CHARACTERS", 1)
    monkeypatch.setattr(ranked_search, "SKETCHED_DOCUMENTS", 2)
    texts = ["a b c", "a a", None, "", "b", "c c c c d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    queries = spark.createDataFrame([("x", "a b"), ("y", "c")], "item_id string, text string")
    rows = ranked_search.search_documents(docs, queries, k=2).collect()
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in rows} == ranked_directly(texts, {"x": "a b", "y": "c"}, 2)
    assert ranked_search.search_documents(docs.limit(0), queries).count() == 0
    assert ranked_search.search_documents(docs, queries.limit(0)).count() == 0
