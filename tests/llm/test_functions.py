"""Local parts of the corpus operators against brute force and round trips."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pandas as pd
import pytest

from furlong.llm import decontamination, exact_dedup, language_id, license_scan, main_text, packing, personal_data, shingle_join, toxicity, warc


@pytest.mark.parametrize("n", [0, 1, 5, 3000])
def test_golomb_round_trip(n):
    values = np.unique(np.random.default_rng(n).integers(0, 1 << 48, n))
    assert exact_dedup.golomb_decode(exact_dedup.golomb_encode(values)).tolist() == values.tolist()


def test_best_fit_takes_the_tightest_window():
    lengths = np.random.default_rng(1).integers(1, 65, 800)
    window, offset = packing.best_fit_decreasing(lengths, 64)
    rooms: list[int] = []
    for piece in np.argsort(-lengths, kind="stable"):
        fits = [r for r in rooms if r >= lengths[piece]]
        if not fits:
            rooms.append(64)
        at = window[piece]
        assert rooms[at] == min(fits or [64]) and offset[piece] == 64 - rooms[at]
        rooms[at] -= lengths[piece]
    assert min(rooms) >= 0


def test_words_encode_like_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    texts = ["It's a test, don't!  12.5", "", " \n", "<|endoftext|> x", "a\x1cb c", "İ é éa 中文 ½²", "ΑΣ. Σ!"]
    expected = [np.array(encoder.model.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert list(encoder.encode(texts)) == expected


def fewest_edits(pattern: list[str], text: list[str]) -> int:
    row = [0] * (len(text) + 1)
    for i, word in enumerate(pattern):
        new = [i + 1]
        for j, other in enumerate(text):
            new.append(min(new[-1] + 1, row[j + 1] + 1, row[j] + (word != other)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    r = random.Random(3)
    for _ in range(300):
        pattern = [r.choice("abcd") for _ in range(r.randint(1, 12))]
        text = [r.choice("abcd") for _ in range(r.randint(0, 20))]
        assert decontamination.closest(pattern, text) == fewest_edits(pattern, text)


def test_every_item_within_its_budget_is_found():
    r = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    items = [(i, [r.choice(words) for _ in range(30)]) for i in range(20)]
    finder = decontamination.PieceFinder(items, 0.2)
    for number, (_, item) in enumerate(items):
        edited = list(item)
        for at in r.sample(range(30), 6):
            edited[at] = "other"
        text = " ".join([r.choice(words) for _ in range(50)] + edited + [r.choice(words) for _ in range(50)])
        assert number in finder.find(text.upper())
    assert finder.find(None) == {} and finder.find("") == {}


def test_short_items_and_items_without_spaces_are_found():
    texts = ["水的沸点是多少摄氏度？", "ประเทศไทยมีกี่จังหวัด", "富士山の高さは何メートルですか。", "Who wrote Hamlet?"]
    finder = decontamination.PieceFinder([(i, decontamination.words_of(t)) for i, t in enumerate(texts)], 0.2)
    assert finder.find(f"问题：{texts[0]}答案是一百。") == {0: 0}
    assert finder.find(texts[0].replace("多少", "几")) == {0: 2}
    assert finder.find(f"คำถาม{texts[1]}ครับ") == {1: 0} and finder.find(f"次の問い「{texts[2]}」に答える") == {2: 0}
    assert finder.find("So, who wrote 'Hamlet'? He did.") == {3: 0} and finder.find("Who wrote Macbeth?") == {}


def test_links_equal_brute_force():
    r = np.random.default_rng(8)
    base = r.integers(0, 1 << 60, 60).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[r.random(60) < 0.96], r.integers(0, 1 << 60, r.integers(0, 5)).astype(np.uint64)])) for _ in range(70)]
    everyone = np.arange(70)
    links = shingle_join.linked(sets, everyone, everyone, 90)
    for i in range(70):
        for j in set(range(70)) - {i}:
            both = len(np.intersect1d(sets[i], sets[j]))
            assert links[i, j] == (100 * both >= 90 * (len(sets[i]) + len(sets[j]) - both))


def test_code_length_without_escapes_and_with():
    sample = [("xx", "abab abab"), ("yy", "cdcd cdcd")]
    counts = pd.concat(language_id._count(iter([pd.DataFrame(sample, columns=["lang", "text"])])))
    trees = language_id.ContextTrees(counts)
    bits = trees.code_lengths([b"abab", b"cdcd", b"", "żó".encode()])
    assert bits[0].argmin() == 0 and bits[1].argmin() == 1
    assert (bits[2] == 0).all() and np.isfinite(bits).all() and (bits[3] > 8).all()


def test_patterns_equal_regular_expressions():
    # Made-up strings in the shape of addresses and numbers.
    text = "a.b@c.de x@@y.z.w, @q.r p@q 1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004, 4111 1111-1111 1111 +1 (988) 555-2485. +12"
    spans = personal_data.pattern_spans(text)
    mail = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    assert [s[1:] for s in spans if s[0] == "email"] == [m.span() for m in mail]
    assert [text[a:b] for k, a, b in spans if k == "ip"] == ["1.2.3.4", "5.6.7.8", "001.002.003.004"]
    assert [text[a:b] for k, a, b in spans if k == "card"] == ["4111 1111-1111 1111"]
    assert [text[a:b] for k, a, b in spans if k == "phone"] == ["+1 (988) 555-2485"]


def test_field_finds_new_numbers_of_known_shapes():
    field = personal_data.ShapeField()
    # Made-up numbers.
    text = "nothing here\ncall (718) 555-0188 or 347-555-0102, id 321-54-9876.\nin 2004 we had 17 rooms"
    found = personal_data.field_spans(field, [text, ""])
    assert [(k, text[a:b]) for k, a, b in found[0]] == [("local_phone", "(718) 555-0188"), ("local_phone", "347-555-0102"), ("national_id", "321-54-9876")]
    assert found[1] == []


def test_notices_are_found_when_edited():
    finder = license_scan.NoticeFinder(license_scan.NOTICES, 0.8)
    filler = " ".join(f"word{i}" for i in range(300))
    notice = license_scan.NOTICES["MIT (grant)"].replace("sublicense", "relicense").upper()
    assert [n for n, _, _ in finder.find(f"{filler} {notice} {filler}".encode())] == ["MIT (grant)"]
    assert finder.find(filler.encode()) == [] and finder.find(None) == []


def test_similar_licenses_and_versions_are_told_apart():
    finder = license_scan.NoticeFinder(license_scan.NOTICES, 0.8)
    filler = " ".join(f"word{i}" for i in range(300))
    gnu = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as"
        " published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    texts = {
        gnu.format("General", "2"): "GPL-2.0 (header)",
        gnu.format("General", "3"): "GPL-3.0 (header)",
        gnu.format("Lesser General", "2.1"): "LGPL-2.1 (header)",
        gnu.format("Lesser General", "3"): "LGPL-3.0 (header)",
        gnu.format("Affero General", "3"): "AGPL-3.0 (header)",
        "It is licensed under the GNU General Public License version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Distributed under the BSD 2-Clause License.": "BSD-2-Clause",
        "Licensed under the ISC License": "ISC",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0 (header)",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "The author has waived all copyright and related or neighboring rights to this work.": "CC0-1.0",
    }
    for text, name in texts.items():
        assert [n for n, _, _ in finder.find(f"{filler} {text} {filler}".encode())] == [name]
    assert finder.find(gnu.format("General", "1").encode()) == []


def test_main_text():
    page = """<body><nav><a href=/>Home</a></nav><div class="ad">Buy the best of all of the things that we have for you today.</div>
    <article><h1>A &amp; B</h1><p>One<br>two&nbsp; three<p>Four <script>"</p>"</script>five</p><div class="comments"><p>I like it</p></div></article><footer>(c)</footer>"""
    assert main_text.main_text(page) == "A & B\nOne two three\nFour five"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<!-- never closed <p>x") == ""


@pytest.mark.parametrize(
    "text",
    [
        "Вчера в городе открылась новая библиотека, и жители смогли впервые увидеть её просторные залы.",
        "Wczoraj w mieście otwarto nową bibliotekę, a mieszkańcy mogli po raz pierwszy zobaczyć jej przestronne sale.",
        "Dün şehirde yeni bir kütüphane açıldı ve halk ilk kez geniş salonlarını görme fırsatı buldu.",
        "昨天市里新开了一座图书馆，居民们第一次看到了宽敞明亮的阅览大厅。",
        "Boiling points: ethanol 78 C, methanol 65 C, acetone 56 C, benzene 80 C, toluene 111 C, hexane 69 C.",
    ],
)
def test_main_text_without_article_or_known_stop_words(text):
    page = f"<body><div class=menu>Menu</div><div><h1>1</h1><p>{text}</p><p>{text}</p></div><p><a href=/>{text}</a></p><footer>{text}</footer></body>"
    assert main_text.main_text(page) == f"1\n{text}\n{text}"


def test_dense_block_between_prose_is_kept():
    prose = "This is what we have to say about it, and it is as long as the other one that you can read on this page."
    table = "Ethanol 78 C, methanol 65 C, acetone 56 C, benzene 80 C, toluene 111 C, hexane 69 C."
    assert main_text.main_text(f"<div><p>{prose}</p><p>{table}</p><p>{prose}</p></div>") == f"{prose}\n{table}\n{prose}"


@pytest.mark.parametrize("name", ["post category-social-media", "tag-search", "tag-login", "comments-open"])
def test_names_of_an_article_do_not_hide_it(name):
    assert main_text.main_text(f"<body><article class='{name}'><p>One</p><div class='{name.replace('comments-open', 'x')}'>Two</div></article></body>") == "One\nTwo"


def test_names_of_wrappers_do_not_hide_the_article():
    comments = f"<div id=comments><article class=comment><p>{'I like it. ' * 50}</p></article></div>"
    for inner in ("<article><p>{}</p></article>", "<article><p>{} <span class=share>Share</span></p></article>", "<main><p>{}</p></main>", "<main><div class=has-sidebar><article><p>{}</p></article></div></main>"):
        text = ("The text of the page. " * 15).strip()
        page = f"<div class=layout-sidebar-right>{inner.format(text)}<div class=sidebar><p>More</p></div>{comments}</div>"
        found = main_text.main_text(page)
        assert found.startswith(text) and "More" not in found and "Share" not in found
        assert "<article" not in inner or found == text


def test_disguised_words_are_restored():
    counts = np.full((27, 27, 27), 0.05)
    for word in ["window", "green", "letter"] * 50:
        codes = [0, 0, *(ord(c) - 96 for c in word), 0]
        for a, b, c in zip(codes, codes[1:], codes[2:]):
            counts[a, b, c] += 1
    restorer = toxicity.Restorer(-np.log(counts / counts.sum(2, keepdims=True)))
    assert [restorer.plain(w) for w in ["w1nd0w", "greeeeen", "l.e.t.t.e.r", "window!!"]] == ["window", "green", "letter", "window"]
    assert "window" in restorer.words("a w i n d o w here")


def test_records_parse_by_length():
    record = lambda body: f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n"
    bodies = ["x\r\n\r\nWARC/1.1\r\n\r\ny", "", "z"]
    assert [b.decode() for _, b in warc.parse_records("".join(map(record, bodies)).encode())] == bodies


PROSE = "The town council met on Monday and voted for the new bridge, which is to open in the spring. "


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (f'<article><h1>T</h1><div class="long-form"><p>{PROSE}</p></div></article>', f"T\n{PROSE.strip()}"),
        (f'<article><div class="content-social-media"><p>{PROSE}</p><p>{PROSE}</p></div></article>', f"{PROSE.strip()}\n{PROSE.strip()}"),
        (f'<article><p>{PROSE * 3}</p><div class="social-share">Share this</div></article>', (PROSE * 3).strip()),
        (f'<article><p>{PROSE}</p><div class="comments"><p>{PROSE * 5}</p></div></article>', PROSE.strip()),
        (f"<article><p>{PROSE}So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>", f"{PROSE}So x=2 holds."),
        (f"<body><p>The © sign is as old as the law on it. {PROSE * 3}</p><p>© 2020 The Example</p></body>", f"The © sign is as old as the law on it. {PROSE * 3}".strip()),
        ("<article><p>" + PROSE * 5000 + "</p></article>", (PROSE * 5000).strip()),
    ],
)
def test_main_text_keeps_all_of_the_article(html, expected):
    assert main_text.main_text(html) == expected
