"""The main text of web pages, by two passes over their blocks.

The first pass decides blocks by where they stand, and by length, link density and the
share of stop words. Short blocks, and those between the limits, stay open. The second pass
gives these the label of their nearest decided neighbours. A page that has few known stop
words as a whole is in another language, or dense throughout: there, length and links decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from furlong.llm.tables import prepare_workers

# Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    """
    a about after all also an and are as at be been but by can for from had has have he her his i if in into is it its more my
    no not of on one or our she so than that the their them there they this to was we were what when which who will with you your
    als am auch auf aus bei bis das dass dem den der des die durch ein eine einem einen einer er es für hat ich ihr im ist kann
    man mit nach nicht noch nur oder sich sie sind über um und uns von vor war wenn werden wie wir wird zu zum zur
    au aux avec ce ces cette comme dans de du elle en est et il ils je la le les leur lui mais ne nous on ont ou où par pas
    plus pour qu que qui sa se ses son sont sur un une vous y
    al como con cuando del dos el ella entre era esta este fue ha hay las lo los me muy más o para pero por porque sin sobre su sus también una uno ya yo
    che chi da dal della delle di gli ho io lei loro ma nel nella non più quando questa questo sono tra uno
    ao com da das do dos ela ele em eu foi isso mas na nas no nos não os pela pelo quando quem seu sua são tem um uma você
    aan dat deze dit door een geen haar het hij hoe ik jij maar meer naar niet nog ook op te tot uit van voor waar wat wel werd ze zijn zo
    """.split()
)
SKIPPED = {"script", "style", "noscript", "template", "textarea", "iframe", "title", "svg", "object", "select", "button", "annotation", "annotation-xml", "xmp", "noembed", "noframes"}
AROUND = {"nav", "footer", "aside", "form", "dialog", "menu", "header", "head", "fieldset"}
INLINE = {
    *"a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter output picture progress q rp rt ruby s".split(),
    *"samp small source span strike strong sub sup time track tt u var wbr link meta base".split(),
    *"math semantics mfrac mi mn mo mover mrow mspace msqrt mstyle msub msubsup msup mtext munder".split(),
}
EMPTY = {*"area base br col embed hr img input link meta param source track wbr".split()}
MAIN = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Names of classes, ids and roles that mark what is not the article. Names of topics, as in category-social-media, do not.
NOISE = re.compile(
    r"(?!(?:has|with|no|category|tag|topic)-)(?:.*[-_])?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|nav|navbar|navigation|menu|breadcrumbs?|footer|masthead|"
    r"comments?|replies|disqus|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|social|"
    r"related|recommended|pagination|pager|widget|copyright|complementary|contentinfo|form|dialog)(?:[-_].*)?",
    re.I,
)
REMARKS = re.compile(r"(?:.*[-_])?(?:comments?|replies|disqus)(?:[-_].*)?", re.I)
HEADER_NAME = re.compile(r"(?!(?:category|tag|topic)-)(?:.*[-_])?header(?:[-_].*)?", re.I)
TAG = re.compile(r"""<(?:!--(?:.*?--!?>|.*\Z)|(/?)([a-zA-Z][^\s/>]*+)([^'">]*+(?:"[^"]*+"[^'">]*+|'[^']*+'[^'">]*+)*+)>|[!?/][^>]*+>)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
LETTERS = re.compile(r"[^\W\d_]+")
WIDE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")  # Japanese, Chinese and Korean: one character says as much as three letters

LONG, SHORT = 200, 70  # characters
FEW_STOPS, MANY_STOPS = 0.15, 0.25
LINKED = 0.35


class Block:
    """``around`` numbers the elements around the block whose names mark noise."""

    __slots__ = ("parts", "linked", "tag", "main", "noise", "around", "article")

    def __init__(self, tag: str, main: bool, noise: bool, around: tuple[int, ...], article: int):
        self.parts: list[str] = []
        self.linked = 0
        self.tag, self.main, self.noise, self.around, self.article = tag, main, noise, around, article


def wrappers(articles: list[tuple[int, ...]], mains: list[tuple[int, ...]], blocks: list[tuple[str, float, Block]]) -> set[int]:
    """Elements with names of noise that only wrap the page's article or <main>.

    Comments and teasers can be articles too, so the first one of some length counts, or else the longest.
    """
    sizes = [0] * len(articles)
    for text, _, block in blocks:
        if block.article >= 0 and not block.noise:
            sizes[block.article] += len(text)
    found = {n for around in mains for n in around}
    if articles:
        found.update(articles[next((i for i, size in enumerate(sizes) if size >= LONG), sizes.index(max(sizes)))])
    return found


def bodies(remarks: set[int], blocks: list[tuple[str, float, Block]]) -> set[int]:
    """Elements inside an article or <main> with names of noise that hold most of its text.

    A long-form article is no form. Comments stay comments, however long.
    """
    total, inside = 0, Counter()
    for text, _, block in blocks:
        if block.main and not block.noise and remarks.isdisjoint(block.around):
            total += len(text)
            inside.update(dict.fromkeys(block.around, len(text)))
    return {n for n, size in inside.items() if 2 * size > total}


def blocks_of(html: str) -> list[tuple[str, float, Block]]:
    """Text, share of it inside links, and place of each block that has text."""
    # Tag, inside the article, inside noise, elements around with names of noise, number of the outermost <article>.
    open_tags: list[tuple[str, bool, bool, tuple[int, ...], int]] = [("", False, False, (), -1)]
    block = Block("", False, False, (), -1)
    blocks = [block]
    articles: list[tuple[int, ...]] = []
    mains: list[tuple[int, ...]] = []
    remarks: set[int] = set()
    named = 0
    links = 0
    at = 0

    def put(text: str) -> None:
        if text:
            block.parts.append(text)
            if links:
                block.linked += len("".join(unescape(text).split()))

    while m := TAG.search(html, at):
        put(html[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag, closing = m[2].lower(), bool(m[1])
        if tag in SKIPPED and not closing:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag == "br" or tag == "img":
            block.parts.append(" ")
        if tag in INLINE and not (m[3] and not closing and tag not in EMPTY and NAMES.search(m[3])):
            if not closing or all(tag != t[0] for t in open_tags):
                continue
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            if depth:
                del open_tags[depth:]
        else:
            if open_tags[-1][0] == "p" and tag not in INLINE:
                open_tags.pop()
            _, main, noise, around, article = open_tags[-1]
            main = main or tag in MAIN
            if tag == "main":
                mains.append(around)
            outermost = tag == "article" and article < 0
            if outermost:
                article = len(articles)
                articles.append(around)
            if tag not in ("html", "body", "main"):
                names = [n for found in NAMES.findall(m[3]) for n in found.strip("\"'").split()] if m[3] else []
                noise = noise or (tag in AROUND and not (tag == "header" and main)) or bool(m[3] and HIDDEN.search(m[3]))
                if not outermost and (any(map(NOISE.fullmatch, names)) or (not main and any(map(HEADER_NAME.fullmatch, names)))):
                    named += 1
                    around = (*around, named)
                    if any(map(REMARKS.fullmatch, names)):
                        remarks.add(named)
            if tag not in EMPTY:
                open_tags.append((tag, main, noise, around, article))
        _, main, noise, around, article = open_tags[-1]
        if tag not in INLINE or (noise, around) != (block.noise, block.around):
            block = Block("" if closing else tag, main, noise, around, article)
            blocks.append(block)
    put(html[at:])
    out = []
    for b in blocks:
        text = " ".join(unescape("".join(b.parts)).split()) if b.parts else ""
        if text:
            out.append((text, b.linked / max(1, len(text.replace(" ", ""))), b))
    harmless = wrappers(articles, mains, out) | bodies(remarks, out)
    for _, _, b in out:
        b.noise = b.noise or not harmless.issuperset(b.around)
    return out


def stop_share(text: str) -> float:
    words = LETTERS.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def dense_label(blocks: list[tuple[str, float, Block]]) -> bool | None:
    """The label of a page's long blocks with few stop words outside <article> and <main>.

    They do not belong to a page that marks its article. Elsewhere they do if the whole page
    has few stop words, and stay open if it has many.
    """
    plain = [(text, block) for text, linked, block in blocks if not block.noise and linked <= LINKED]
    if any(block.main for _, block in plain):
        return False
    return True if stop_share(" ".join(text for text, _ in plain)) < FEW_STOPS else None


def first_label(text: str, linked: float, block: Block, dense: bool | None) -> bool | None:
    """Whether a block belongs to the main text, or None while that is open."""
    if block.noise:
        return False
    if block.main:
        return True if linked <= LINKED else None
    if linked > LINKED or ("©" in text and len(text) < LONG):
        return False
    if len(text) < SHORT and (not dense or len(text) + 2 * len(WIDE.findall(text)) < SHORT):
        return None
    stops = stop_share(text)
    if stops >= MANY_STOPS or (stops >= FEW_STOPS and len(text) >= LONG):
        return True
    return None if stops >= FEW_STOPS and not dense else dense


def main_text(html: str | None) -> str:
    """The blocks of the main text in page order, joined by line ends."""
    blocks = blocks_of(html or "")
    dense = dense_label(blocks)
    labels = [first_label(*b, dense) for b in blocks]
    if dense is None and True not in labels:  # only short notes around the main text hold stop words
        labels = [first_label(*b, True) for b in blocks]
    before, last = [], (len(blocks) + 1, False)
    for i, label in enumerate(labels):
        last = (i, label) if label is not None else last
        before.append((i - last[0] if last[0] <= i else len(blocks) + 1, last[1]))
    after, last = [None] * len(blocks), (-1, False)
    for i in range(len(labels) - 1, -1, -1):
        last = (i, labels[i]) if labels[i] is not None else last
        after[i] = (last[0] - i if last[0] >= i else len(blocks) + 1, last[1])
    kept = []
    for (text, _, block), label, (left, was), (right, will) in zip(blocks, labels, before, after):
        if label is None:
            label = will if block.tag in HEADINGS or right < left else was if left < right else was and will
        if label:
            kept.append(text)
    return "\n".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"]
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html): ``page_id``, ``url``, ``text``, ``n_chars``.

    Character references are decoded and white space within a block becomes one space. A null or
    empty html, or a page without main text, gives an empty text. Broken markup is read as far as
    it goes: a comment or script that never ends takes the rest of the page. Repeated rows and
    null ids are handled like others; other columns are not read.
    """
    prepare_workers(pages.sparkSession)
    source = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].alias("url"), pages["html"].alias("html"))
    return source.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
