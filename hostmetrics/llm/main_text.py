"""Main text of web pages: block rules in two passes.

A page is cut into blocks at its block-level tags.  The first pass judges each block by its own measures: page furniture
and blocks made of links are dropped; long blocks with many stop words are text.  Short blocks, and long ones with few
stop words such as tables, stay undecided.  The second pass gives them the label of the nearest decided blocks.

The stop words cover seven languages.  Where a whole page hardly uses them, it is in another language, and length and
links alone tell what is text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.batches import text_slices

#: Frequent short words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    """a an and are as at be by for from has he in is it of on or that the this to was were will with not but you they
    aber als auch auf aus bei das dem den der des die ein eine einer er es für im ist mit nicht sich sie und von war wie zu zum zur
    au aux avec ce ces dans de du elle en est et il ils la le les leur mais ne ou par pas plus pour que qui sa se son sur un une
    al como con del el ella ellos era esta este fue las lo los más mi no para pero por su sus te una y ya
    che di gli i per più sono nel della ao com da do e em mais não na o os se uma het een van ik je niet op te zijn""".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2
    h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
#: Their content is never text of the page.
SKIPPED_TAGS = frozenset("script style noscript template head title iframe object svg canvas select textarea button audio video math".split())
FURNITURE_TAGS = frozenset("nav footer aside form menu dialog".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar".split())
FURNITURE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal nav
    navbar navigation newsletter notice pagination pager popup promo promotion related respond share sharing sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)
#: Words that stand beside the above in names of page furniture, as in ``share-buttons``; ``social-history`` is a topic.
LAYOUT_NAMES = frozenset(
    """area bar block body bottom box btn button buttons center col column container content fixed form group header icon icons inner item
    items label left link links list main menu outer panel posts right row section signup slot the thread title top unit wrap wrapper""".split()
)
#: Blocks that can be text of an article although most of them is a link.
PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote figcaption caption".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that end an open one of the same kind.
ENDS_ITSELF = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}

SHORT_CHARS = 70
LINK_SHARE = 0.3
STOP_WORD_SHARE = 0.2
#: A page with a smaller share than this is in a language without listed stop words.
LISTED_LANGUAGE_SHARE = 0.08
#: Characters of scripts that write a word in one or two of them.
DENSE_SCRIPT = re.compile("[\u2e80-\u9fff\uac00-\ud7af\uf900-\ufaff]")
SPACE = re.compile(r"\s+")
#: A tag that the end of a page cuts off.
CUT_TAG = re.compile(r"<[/!?a-zA-Z][^<>]*\Z")


class Block(NamedTuple):
    text: str
    link_chars: int
    furniture: bool
    article: int  # number of the article around it, or 0
    prose: bool  # the links of an article's paragraph or heading, not a link around whole blocks


class _Blocks(HTMLParser):
    """Collects the blocks of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, int]] = []  # tag, skipped, furniture, article
        self.parts: list[str] = []
        self.link_chars = 0
        self.link_depth: int | None = None  # open elements around the current link
        self.link_around = False  # the link began before the block
        self.articles = 0

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            tag, _, furniture, article = self.open[-1] if self.open else ("", False, False, 0)
            prose = article > 0 and tag in PROSE_TAGS and not self.link_around
            self.blocks.append(Block(text, self.link_chars, furniture, article, prose))
        self.parts, self.link_chars, self.link_around = [], 0, self.link_depth is not None

    def leave_link(self) -> None:
        """Links end with the element that they are in, closed or not."""
        if self.link_depth is not None and len(self.open) < self.link_depth:
            self.link_depth, self.link_around = None, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag == "br":
            self.parts.append("\n")
        if tag in VOID_TAGS:
            return
        if tag != "a" and tag not in BLOCK_TAGS and tag not in SKIPPED_TAGS:
            return  # other inline tags change nothing
        while self.open and tag in ENDS_ITSELF and self.open[-1][0] in ENDS_ITSELF[tag]:
            self.open.pop()
            self.leave_link()
        _, skipped, furniture, article = self.open[-1] if self.open else ("", False, False, 0)
        if tag == "a":
            self.link_depth = len(self.open)
            return
        if tag in ("article", "main") and not article and not furniture and not self._is_furniture(tag, attrs, article):
            self.articles += 1
            article = self.articles
        self.open.append((tag, skipped or tag in SKIPPED_TAGS, furniture or self._is_furniture(tag, attrs, article), article))

    @staticmethod
    def _is_furniture(tag: str, attrs: list[tuple[str, str | None]], article: int) -> bool:
        if tag in ("html", "body"):
            return False
        if tag in FURNITURE_TAGS or tag == "header" and not article:
            return True
        for name, value in attrs:
            value = (value or "").lower()
            if name == "hidden" or name == "style" and "display:none" in value.replace(" ", ""):
                return True
            if name == "role" and value in FURNITURE_ROLES:
                return True
            if name in ("class", "id"):
                for word in value.split():
                    names = re.split(r"[-_]+", word)
                    if names[0] in ("has", "no", "with") or FURNITURE_NAMES.isdisjoint(names):
                        continue
                    if not article or all(n in FURNITURE_NAMES or n in LAYOUT_NAMES or not n.isalpha() for n in names):
                        return True
        return False

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = None
        elif tag in BLOCK_TAGS or tag in SKIPPED_TAGS:
            if tag in BLOCK_TAGS:
                self.end_block()
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] == tag:
                    del self.open[at:]
                    self.leave_link()
                    break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][1]:
            return
        self.parts.append(data)
        if self.link_depth is not None:
            self.link_chars += len(data.strip())


def stop_word_share(text: str) -> float:
    words = text.lower().split()
    return sum(word in STOP_WORDS for word in words) / max(len(words), 1)


def first_pass(block: Block, listed_language: bool = True) -> bool | None:
    """True for text, False for what is not, None if the block itself does not tell."""
    if block.furniture:
        return False
    if block.link_chars > LINK_SHARE * len(block.text):
        return None if block.prose else False
    if len(block.text) + len(DENSE_SCRIPT.findall(block.text)) < SHORT_CHARS:
        return None
    return True if not listed_language or stop_word_share(block.text) >= STOP_WORD_SHARE else None


def second_pass(labels: list[bool | None]) -> list[bool]:
    """Undecided blocks take the label of the nearest decided one, text if both are as near, and text if there is none."""
    ahead: list[tuple[int, bool] | None] = [None] * len(labels)
    near: tuple[int, bool] | None = None
    for at in range(len(labels) - 1, -1, -1):
        near = (at, labels[at]) if labels[at] is not None else near
        ahead[at] = near
    decided, near = [], None
    for at, label in enumerate(labels):
        near = (at, label) if label is not None else near
        sides = [(abs(side[0] - at), not side[1]) for side in (near, ahead[at]) if side]
        decided.append(not min(sides)[1] if sides else True)
    return decided


def extract_text(html: str | None) -> str:
    """Main text of a page, blocks joined by an empty line; pages with an article are judged within it."""
    parser = _Blocks()
    parser.feed(CUT_TAG.sub("", html or ""))
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    in_article = any(block.article and not block.furniture for block in blocks)
    if in_article:
        # what is marked as furniture in an article tells nothing about the text around it
        blocks = [block for block in blocks if block.article and not block.furniture]
    own_words = " ".join(block.text for block in blocks if not block.furniture and not block.link_chars)
    listed_language = stop_word_share(own_words) >= LISTED_LANGUAGE_SHARE
    labels = [first_pass(block, listed_language) for block in blocks]
    if in_article and True not in labels:
        kept = [label is None for label in labels]  # an article of short blocks only
    else:
        kept = second_pass(labels)
    return "\n\n".join(block.text for block, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row; a null or empty page has an empty text.

    Pages may be cut off anywhere and leave tags open.  Columns other than ``page_id``, ``url``, ``html`` are not read.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = [extract_text(html) for html in part.column("html").to_pylist()]
                sizes = pa.array(map(len, texts), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    columns = pages.select(F.col("page_id").cast("long"), "url", "html")
    return columns.mapInArrow(apply, "page_id long, url string, text string, n_chars long")
