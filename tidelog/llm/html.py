"""The main text of web pages, found by the ratios of text and punctuation per tag path.

The text blocks of a page are grouped by the path of tags from the root down to them.
Article paragraphs share a path with much text and punctuation per block; menus and notices
don't. The two ratios are smoothed along the page, multiplied and compared with a threshold,
and the element that holds all selected paths is taken as the article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidelog.llm.tables import map_batches, read_corpus

#: Elements whose content is never text of the page.
_UNSEEN = "script|style|noscript|template|svg|math|head|iframe|object|canvas|audio|video|select|textarea|button"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_UNSEEN})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?:/>|>.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*(?:>|\Z)|<(?=[a-z/!?])[^<>]*\Z|[^<]+|<",
    re.S | re.I,
)
#: Elements that don't begin a block of their own.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and words in class or id that mark what isn't part of an article.
_ASIDE = frozenset("nav header footer aside form menu dialog fieldset".split())
_ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|nav|navigation|navbar|menu|breadcrumbs?|sidebar|side|footer|header"
    r"|masthead|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|comments?|replies|reply|respond|disqus"
    r"|related|recommended|share|sharing|social|widget|toolbar|pagination|pager|copyright|legal)(?:$|[\s_-])",
    re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Marked elements that hold no article whatever their size.
_NEVER_TEXT = frozenset("nav header footer aside menu dialog".split())
_ARTICLE = ("article", "main")
#: Fewer characters than this beside an element are no article.
_LITTLE_TEXT = 200
_HEADING = re.compile(r"h[1-6]$")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？]")


def _closes(tag: str, opened: str) -> bool:
    """Whether the start of ``tag`` ends an open element that may go without an end tag."""
    if opened == "p":
        return True
    groups = ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"})
    return any(tag in g and opened in g for g in groups)


class Element(NamedTuple):
    """An open element. ``number`` counts the elements of a page; ``aside`` is whether its tag or names mark it as no article."""

    tag: str
    names: str
    number: int
    aside: bool


class Block(NamedTuple):
    """A text with the elements around it, outermost first, and how many of its characters are in links."""

    around: tuple[Element, ...]
    linked: int
    text: str

    @property
    def size(self) -> int:
        return max(0, len(self.text) - self.linked)


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order."""
    found, words, linked = [], [], 0
    stack: list[Element] = []
    anchors = number = 0

    def flush():
        nonlocal linked
        if text := " ".join("".join(words).split()):
            found.append(Block(tuple(stack), linked, text))
        words.clear()
        linked = 0

    for match in _TOKEN.finditer(html):
        unseen, end, tag, attributes = match.groups()
        if tag is None:
            part = match[0]
            if unseen:
                if unseen.lower() != "button":
                    words.append(" ")
            elif part[0] != "<" or part == "<":
                part = unescape(part)
                words.append(part)
                linked += len(part.strip()) if anchors else 0
            continue
        tag = tag.lower()
        if tag == "a":
            anchors = 0 if end else 1
        if tag in _INLINE:
            continue
        if tag == "br":
            words.append(" ")
            continue
        flush()
        if tag in _VOID:
            continue
        if end:
            if any(tag == e.tag for e in stack):
                while stack.pop().tag != tag:
                    pass
            continue
        while stack and _closes(tag, stack[-1].tag):
            stack.pop()
        names = " ".join(filter(None, (x for n in _NAMES.findall(attributes) for x in n)))
        aside = tag not in ("html", "body", *_ARTICLE) and (tag in _ASIDE or bool(names and _ASIDE_NAME.search(names)))
        number += 1
        stack.append(Element(tag, names, number, aside))
    flush()
    return found


def _marks(block: Block) -> set[int]:
    """The elements around a block that are marked as no article."""
    around = block.around
    marked = {e.number for e in around if e.aside}
    if len(around) > 1 and _HEADING.match(around[-1].tag) and around[-2].tag == "header" and any(e.tag in _ARTICLE for e in around):
        marked -= {around[-1].number, around[-2].number}  # an article's own title
    return marked


def article_blocks(page: list[Block]) -> list[Block]:
    """The blocks that no mark sets aside.

    Marks of elements around the page's content, such as a form around everything or a layout
    with a sidebar, don't count: those that hold ``main``, and those beside which little text is
    left. Beside an article that has text, such as one with long comments, marks always count.
    """
    marks = [_marks(b) for b in page]
    if not any(marks):
        return page
    inside, elements, holds_main, holds_article, in_article = defaultdict(int), {}, set(), set(), set()
    for block, marked in zip(page, marks):
        hard = False
        for e in reversed(block.around):
            if e.tag == "main":
                holds_main |= {o.number for o in block.around if o.number < e.number}
            if e.tag == "article" and not _ASIDE_NAME.search(e.names):
                holds_article |= {o.number for o in block.around if o.number < e.number}
            if e.number in marked:
                elements[e.number] = e
                hard = hard or e.tag in _NEVER_TEXT
                inside[e.number] += 0 if hard else block.size
                if any(o.tag in _ARTICLE and o.number < e.number for o in block.around):
                    in_article.add(e.number)
    void = holds_main & elements.keys()
    kept = [b for b, marked in zip(page, marks) if marked <= void]
    for number in sorted(elements.keys() - void, key=lambda n: (-inside[n], n)):
        if number not in in_article and any(b.size and e.tag in _ARTICLE for b in kept for e in b.around):
            continue
        most = elements[number].tag in ("form", "fieldset") or number in holds_article
        if sum(b.size for b in kept) < (inside[number] if most else min(_LITTLE_TEXT, inside[number] / 4)):
            void.add(number)
            kept = [b for b, marked in zip(page, marks) if marked <= void]
    return kept


def main_text(html: str | None) -> str:
    """The article of one page: its blocks joined by blank lines; empty if there is none."""
    page = article_blocks(blocks(html or ""))
    if not page:
        return ""
    paths = defaultdict(list)
    for i, block in enumerate(page):
        # Names tell articles apart, but not the sections within one.
        paths[tuple((e.tag, e.names if e.tag in _ARTICLE else "") for e in block.around)].append(i)
    size = np.array([b.size for b in page], dtype=float)
    marks = np.array([len(_PUNCTUATION.findall(b.text)) for b in page], dtype=float)
    text_ratio, mark_ratio = np.zeros(len(page)), np.zeros(len(page))
    for members in paths.values():
        text_ratio[members], mark_ratio[members] = size[members].mean(), marks[members].mean()

    def smooth(ratio):
        return np.convolve(np.pad(ratio, 1, mode="edge"), [0.25, 0.5, 0.25], mode="valid")

    fused = smooth(text_ratio) * (1 + smooth(mark_ratio))
    score = {path: fused[members].mean() * size[members].sum() for path, members in paths.items()}
    threshold = 0.1 * max(score.values())
    if threshold <= 0:
        return ""
    chosen = [page[i].around for path, members in paths.items() if score[path] >= threshold for i in members]
    # What stands beside the selected paragraphs, such as headings and lists, is in the same element.
    holders, loose = set(), []
    for around in chosen:
        if article := next((e.number for e in around if e.tag in _ARTICLE), None):
            holders.add(article)
        else:
            loose.append([e.number for e in around[:-1] or around])
    if loose:
        # Without an article element, the article is what holds all selected paragraphs.
        ends = loose if holders else [commonprefix(loose)]
        if not all(ends):
            return "\n\n".join(b.text for b in page)
        holders |= {numbers[-1] for numbers in ends}
    return "\n\n".join(b.text for b in page if any(e.number in holders for e in b.around))


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every row of ``pages`` from its whole ``html``.

    Null, empty and textless pages give an empty text. A page that breaks off is read as far
    as it goes. Repeated rows stay repeated, nulls in ``page_id`` and ``url`` stay null, and
    other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kind = dict(pages.dtypes)["page_id"]
    return map_batches(pages.select("page_id", "url", "html"), run, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every one of ``pages``."""
    return main_texts(read_corpus(spark, folder, "pages"))
