"""The main text of web pages, found in two passes over their blocks.

The first pass looks at each block alone: where it stands, how much of it is
links, how long it is, and how many of its words are stop words, which running
text is full of and menus are not.  On pages in other languages than those of the stop words
only length and links count.  Short blocks often stay undecided; the second
pass gives them the label of the nearest decided blocks before and after them.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradecast.llm.text import map_texts

#: Frequent small words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they
this to was we were which will with you
aber als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist mit nicht sich sie
sind so und von war wie wird zu zum zur
au aux avec ce cette dans de du elle en est et il ils je la le les leur mais ne nous ou où par pas plus pour qui
que sa se ses son sont sur un une vous
al como con del donde el ella ellos eran esta este fue ha las lo los más muy no para pero por se ser si sin sobre
su sus también una y ya
""".split())

SKIPPED = frozenset("script style noscript template svg math iframe object canvas textarea select button title".split())
FURNITURE = frozenset("nav footer aside form dialog menu".split())
ARTICLE = frozenset("article main".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Words in a class, id or role that mark menus, notices, adverts and comments.
HINT = re.compile(r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|respond|disqus\w*|consent|cookies?|gdpr|footer|"
                  r"menu|nav\w*|newsletter|notice|pagination|popup|modal|promo\w*|related|recommended|share|sharing|"
                  r"sidebar|social|sponsor\w*|subscribe|toolbar|widgets?|complementary|contentinfo)(?![a-z])", re.I)
#: Names that tell what a layout has beside its text, such as has-sidebar or no-nav.
LAYOUT = re.compile(r"(?<![a-z])(has|no|with|without)[-_][\w-]+", re.I)

#: Characters of Chinese, Japanese and Korean; one says about as much as three letters.
DENSE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\uf900-\ufaff]")

SHORT, LONG = 70, 200
MANY_LINKS = 0.33
FEW_STOPS, MANY_STOPS = 0.2, 0.3


class Block(NamedTuple):
    """A block's text, its linked characters, and what it stands in.

    ``hints`` counts the elements around it whose names hint at furniture.
    """

    text: str
    linked: int
    furniture: bool
    article: bool
    hints: int = 0


class _Reader(HTMLParser):
    """Cuts a page into blocks; unclosed and wrongly nested elements are tolerated."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0
        self.open: list[tuple[str, bool, bool, bool, bool]] = []
        self.link = False

    def _at(self, i: int) -> bool:
        return any(e[i] for e in self.open)

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            # What stands around a main element says nothing about the text in it.
            main = max((i for i, e in enumerate(self.open) if e[0] == "main"), default=0)
            inside = self.open[main:]
            self.blocks.append(Block(text, self.linked, any(e[2] for e in inside), self._at(3), sum(e[4] for e in inside)))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.link = True
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            if tag == "hr":
                self.flush()
            return
        marked = any(k in ("class", "id", "role") and v and HINT.search(LAYOUT.sub("", v)) for k, v in attrs)
        hidden = any(k == "hidden" for k, _ in attrs)
        if tag in INLINE and not marked and not hidden:
            return
        self.flush()
        if tag in ("p", "li", "html", "body") and not marked and not hidden:
            return
        header = tag == "header" and not self._at(3)
        if tag not in ("html", "body", "head"):
            self.open.append((tag, tag in SKIPPED or hidden, tag in FURNITURE or header, tag in ARTICLE,
                              marked and tag != "main"))

    def handle_endtag(self, tag):
        if tag == "a":
            self.link = False
        if tag in INLINE and all(e[0] != tag for e in self.open):
            return
        self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        if not self._at(1):
            self.parts.append(data)
            if self.link:
                self.linked += len(data.strip())


def blocks_of(html: str) -> list[Block]:
    """The text blocks of a page in order, white space collapsed."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader.blocks


def is_short(text: str) -> bool:
    """Whether a text is too short to tell running text from a menu entry."""
    return len(text) < SHORT and len(text) + 2 * len(DENSE.findall(text)) < SHORT


def stop_words_of(text: str) -> tuple[int, int]:
    """How many words of a text are stop words, and how many it has."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words), len(words)


def in_listed_language(blocks: list[Block]) -> bool:
    """Whether the longer blocks of a page have the stop words that running text has."""
    counts = [stop_words_of(b.text) for b in blocks
              if not b.furniture and not b.hints and b.linked <= MANY_LINKS * len(b.text) and not is_short(b.text)]
    return sum(stops for stops, _ in counts) >= FEW_STOPS * sum(words for _, words in counts)


def first_label(block: Block, has_article: bool, listed: bool) -> bool | None:
    """True for main text, False for other text, None where the block alone doesn't tell.

    On a page that marks its article, text outside of it must be long and clearly
    running text to count.  ``listed`` says whether stop words can be expected in
    the page's language.
    """
    if block.furniture or block.linked > MANY_LINKS * len(block.text):
        return False
    stops, words = stop_words_of(block.text)
    if has_article and not block.article:
        return listed and len(block.text) >= LONG and stops >= MANY_STOPS * words
    if is_short(block.text):
        return None
    if not listed or stops >= MANY_STOPS * words or stops >= FEW_STOPS * words and len(block.text) >= LONG:
        return True
    return None


def without_layout_hints(blocks: list[Block]) -> list[Block]:
    """The blocks with their hints settled: hinted ones become furniture.

    Hints around every article of a page name its layout, so they don't count,
    unless the page has running text outside of them: then the articles are comments
    or teasers.
    """
    layout = min((b.hints for b in blocks if b.article and not b.furniture), default=0)
    if layout and any(not b.hints and first_label(b, False, in_listed_language(blocks)) for b in blocks):
        layout = 0
    return [b._replace(furniture=b.furniture or b.hints > layout, hints=0) for b in blocks]


def main_text(html: str) -> str:
    """The main text of a page, blocks joined by an empty line; empty if there is none.

    An undecided block between two that differ follows the nearer one, and the main
    text where both are equally near.  Menus, adverts and the like are no neighbours:
    they say nothing about the text beside them.  Where no block can be decided, all
    undecided ones count.
    """
    blocks = [b for b in without_layout_hints(blocks_of(html)) if not b.furniture]
    has_article, listed = any(b.article for b in blocks), in_listed_language(blocks)
    labels = [first_label(b, has_article, listed) for b in blocks]
    decided = [i for i, label in enumerate(labels) if label is not None]
    kept, after = [], 0
    for i, block in enumerate(blocks):
        while after < len(decided) and decided[after] < i:
            after += 1
        label = labels[i]
        if label is None:
            near = decided[max(0, after - 1):after + 1]
            label = max(((-abs(j - i), labels[j]) for j in near), default=(0, True))[1]
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """One row per page: its id and ``text``; NULL and empty pages give an empty text."""
    return map_texts(pages, lambda: lambda texts: [[main_text(t) for t in texts]],
                     [T.StructField("text", T.StringType())], id_column, html_column)
