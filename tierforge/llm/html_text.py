"""Main text of web pages by composite text density.

A page becomes a tree of block elements.  Inline markup belongs to the text of
its block.  Scripts, styles and the like are passed over.  Blocks that never hold an
article (navigation, footers, forms, adverts, reader comments and so on) are marked
while reading and dropped once the tree stands, when every left-out end tag has had its
effect.  A form or navigation with more than half of the page's text outside links stays:
it wraps the page, or was never closed.

Each block has a density: its characters per tag, adjusted by how much of the
text is links.  The block whose children's densities have the largest sum is
the centre of the page, and the lowest density between it and the body is the
threshold.  Every part of the body at or above the threshold gives its own
largest-sum subtree to the text, in page order.  A heading right before a
chosen block belongs to it.

A null or empty page, or one without text, gives an empty string.  Time and memory grow
in proportion to the page, however long it is.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose text continues the block they stand in.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements passed over with all they hold.
SKIPPED = frozenset("button canvas dialog head iframe noscript object script select style svg template textarea title".split())
#: Elements that are no part of the article.
BESIDE = frozenset("aside footer form menu nav".split())
#: Those of them that stay if they hold most of the page.
WRAPPERS = frozenset(("form", "nav"))
#: Words in class, id or role that mark a block as no part of the article.
SKIPPED_WORDS = re.compile(r"(?:^|[\s_-])(?:ads?|advert|advertisement|advertising|banner|breadcrumbs?|comments?|consent|cookies?|"
                           r"disqus|footer|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sidebar|social|"
                           r"sponsored?|subscribe|widget)(?:$|[\s_-])", re.I)
#: The only words that mark an article element, whose id is often made from its title.
COMMENT_WORDS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus)(?:$|[\s_-])", re.I)
#: Words that make a class tell of a block's state, topic or neighbours ("has-sidebar"), not of what it is.
MODIFIERS = re.compile(r"(?:^|[_-])(?:has|no|not|with|without|hide|show|category|tag|open|opened|closed|enabled|disabled)(?:$|[_-])", re.I)
#: Elements that leave an open head open; any other ends it.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: Elements that an open paragraph can't hold, so that they end it.
ENDS_PARAGRAPH = frozenset("address article blockquote center details div dl fieldset figure h1 h2 h3 h4 h5 h6 header hr main ol p "
                           "pre section table ul".split())
#: Elements that end an open one of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


class Block:
    __slots__ = ("chars", "density", "inner", "link_chars", "links", "marked", "parent", "parts", "sum", "tag", "tags")

    def __init__(self, tag: str, parent: Block | None, marked: bool = False):
        self.tag, self.parent, self.marked = tag, parent, marked
        self.parts: list[Block | str] = []
        self.chars = self.link_chars = self.tags = self.links = 0
        self.density = self.sum = 0.0


def _marked(words: str) -> bool:
    """Whether a class, id or role names a block that is no part of the article; "--" begins a modifier."""
    return bool(SKIPPED_WORDS.search(words)) and any(
        SKIPPED_WORDS.search(name) and not MODIFIERS.search(name) for name in (w.split("--")[0] for w in words.split()))


class PageTree(HTMLParser):
    """Builds the tree of blocks; ``links`` counts link texts as they are read."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Block("body", None)
        self.skip: list[str] = []
        self.in_link = False

    def handle_starttag(self, tag, attrs):
        if self.skip and self.skip[0] == "head" and (tag == "body" or len(self.skip) == 1 and tag not in IN_HEAD):
            self.skip = []
        if self.skip:
            if tag not in VOID:
                self.skip.append(tag)
            return
        if tag in ("html", "body"):
            return
        if tag in INLINE:
            self.in_link = tag == "a" or self.in_link
            self.at.links += tag == "a"
            if tag == "br":
                self.at.parts.append(" ")
            return
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, {"div", "td", "th", "li", "article", "section"})
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag], {"ul", "ol", "dl", "table", "select"})
        if tag in SKIPPED:
            self.skip.append(tag)
            return
        words = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        marked = tag in BESIDE or (tag != "main" and _marked(words) and (tag != "article" or bool(COMMENT_WORDS.search(words)))) or (
            tag == "header" and not self._within("article", "main"))
        if tag == "main" and not self._within(*BESIDE):
            self._unmark()
        self.in_link = False
        block = Block(tag, self.at, marked)
        self.at.parts.append(block)
        if tag not in VOID:
            self.at = block

    def handle_endtag(self, tag):
        if self.skip:
            if tag in self.skip:
                while self.skip.pop() != tag:
                    pass
        elif tag == "a":
            self.in_link = False
        elif tag not in INLINE:
            self._close({tag}, set())

    def handle_data(self, data):
        if self.skip == ["head"] and data.strip():
            self.skip = []
        if not self.skip:
            self.at.parts.append(data)
            if self.in_link:
                self.at.link_chars += len(data.strip())

    def updatepos(self, i, j):
        """Line numbers, which the base class would count here, are not used."""
        return j

    def _unmark(self) -> None:
        """The open blocks hold the page's main part."""
        block = self.at
        while block:
            block.marked, block = False, block.parent

    def _within(self, *tags: str) -> bool:
        block = self.at
        while block:
            if block.tag in tags:
                return True
            block = block.parent
        return False

    def _close(self, tags: set[str], scope: set[str]) -> None:
        """End the nearest open block of ``tags``, unless one of ``scope`` stands before it."""
        block = self.at
        while block.parent:
            if block.tag in tags:
                self.at = block.parent
                return
            if block.tag in scope:
                return
            block = block.parent


def _walk(root: Block) -> list[Block]:
    """All blocks, parents before children, in page order."""
    out, todo = [], [root]
    while todo:
        block = todo.pop()
        out.append(block)
        todo.extend(p for p in reversed(block.parts) if isinstance(p, Block))
    return out


def _drop_marked(root: Block) -> None:
    """Take marked blocks out of the tree, but for those that hold most of its text."""
    blocks, plain = _walk(root), {}
    for b in reversed(blocks):
        own = sum(len(p.strip()) for p in b.parts if isinstance(p, str)) - b.link_chars
        plain[id(b)] = own + sum(plain[id(p)] for p in b.parts if isinstance(p, Block))
    for b in blocks:
        if b.marked and b.tag in WRAPPERS and 2 * plain[id(b)] > plain[id(root)]:
            b.marked = False
    for b in blocks:
        b.parts = [p for p in b.parts if isinstance(p, str) or not p.marked]


def _density(b: Block, body: Block) -> float:
    plain = b.chars / max(b.tags, 1)
    if not b.chars or not body.link_chars:
        return plain
    base = math.log(b.chars / max(b.chars - b.link_chars, 1) * b.link_chars + body.link_chars / body.chars * b.chars + math.e)
    ratio = b.chars / max(b.link_chars, 1) * max(b.tags, 1) / max(b.links, 1)
    return plain * max(math.log(ratio) / math.log(base), 0.0) if base > 1 and ratio > 0 else 0.0


def _measure(blocks: list[Block]) -> None:
    for b in reversed(blocks):
        own = len("".join(p for p in b.parts if isinstance(p, str)).strip())
        b.chars += own
        if b.parent:
            for name in ("chars", "link_chars", "links"):
                setattr(b.parent, name, getattr(b.parent, name) + getattr(b, name))
            b.parent.tags += b.tags + 1
    for b in reversed(blocks):
        b.density = _density(b, blocks[0])
        children = [p for p in b.parts if isinstance(p, Block)]
        b.sum += b.density if not children else 0.0
        loose = b.chars - sum(c.chars for c in children)
        b.sum += loose if children else 0.0
        if b.parent:
            b.parent.sum += b.density


def _chosen(blocks: list[Block]) -> set[int]:
    """Ids of the blocks whose whole subtree is article text."""
    best: dict[int, Block] = {}
    for b in reversed(blocks):  # deepest first: on a tie the deeper block stays
        own = max([best[id(p)] for p in b.parts if isinstance(p, Block)], key=lambda x: x.sum, default=b)
        best[id(b)] = b if b.sum > own.sum else own
    centre = at = best[id(blocks[0])]
    threshold = centre.density
    while at:
        threshold, at = min(threshold, at.density), at.parent
    return {id(best[id(b)]) for b in blocks if b.chars and b.density >= threshold}


def main_text(html: str | None) -> str:
    """The article's blocks, white space collapsed, joined by an empty line."""
    if not html:
        return ""
    page = PageTree()
    page.feed(html)
    page.close()
    _drop_marked(page.root)
    blocks = _walk(page.root)
    _measure(blocks)
    if not page.root.chars:
        return ""
    chosen, texts = _chosen(blocks), []
    todo: list[tuple[Block | str, bool]] = [(page.root, False)]
    while todo:
        part, inside = todo.pop()
        if isinstance(part, str):
            texts.append(" ".join(part.split()))
            continue
        inside = inside or id(part) in chosen
        run, after = [], None
        for p in reversed(part.parts):  # the last part is put down first, to be taken up last
            if isinstance(p, str):
                run.append(p)
                continue
            if inside:
                todo.append(("".join(reversed(run)), True))
            todo.append((p, inside or (p.tag in HEADINGS and after is not None and id(after) in chosen)))
            run, after = [], p
        if inside:
            todo.append(("".join(reversed(run)), True))
    return "\n\n".join(t for t in texts if t)


def extract_text(html: Column) -> Column:
    """``main_text`` of a column of pages."""
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)
    return texts(html)
