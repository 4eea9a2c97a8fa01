"""The main text of web pages by tag-path ratios.

A page's text nodes are grouped by tag path, the names of the elements around them from the root
on. Content paths carry much text and punctuation per node, menus and link lists little. The two
ratios of each path are fused and smoothed along the page. The threshold lies between the ratio
that most of the text has and the one that most of the nodes have, so that neither a long menu nor
a long article moves it past the other. Nodes above it mark the content, and all that lies in the
innermost element around them is the article.

Elements that are never part of an article (menus, footers, forms, reader comments) are left out
before. A class name that hints at a sidebar, notice or advert removes an element unless the page's
article element lies in it or, on pages without one, most of the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A tag ends before the next one begins, and nothing is tried twice: unclosed tags cost no more than others.
_TAG = re.compile(r"""<(?:!--.*?(?:-->|$)|[!?][^<>]*+>|(/?)([a-zA-Z][\w:-]*+)((?:"[^"]*+"|'[^']*+'|[^'"<>])*+)>)""", re.DOTALL)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
#: Elements whose text isn't page text; it ends at the closing tag whatever it holds.
UNSEEN = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object"}
#: Elements that aren't part of an article.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"}
#: Words of class names, ids and roles that mark what isn't part of an article.
ASIDE_WORDS = re.compile(
    r"(?:^|[^a-z])(?:ad|ads|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookie\w*|consent|notice|alert|popup|modal|newsletter"
    r"|subscri\w*|sidebar|navigation|navbar|nav|menu|breadcrumbs?|footer|comments?|replies|disqus|related|share|social)(?:$|[^a-z])")
#: Class names and ids that begin so hold what readers wrote, however much that is.
READER_WORDS = re.compile(r"""(?:^|[\s"'])(?:comments?|replies|disqus)(?:$|[^a-z])""")
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html",
    "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
    "th", "thead", "tr", "ul",
}
#: Elements that end by themselves when another one of their set begins beside them.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_CONTAINERS = {"ul", "ol", "dl", "table", "select", "menu"}
_VOID = {"hr"}
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")


class _Block:
    __slots__ = ("name", "parent", "path", "paths", "number", "depth", "article", "aside", "hinted", "size", "holds")

    def __init__(self, name: str, parent: _Block | None, number: int = 0, aside: bool = False, hinted: bool = False):
        self.name, self.parent, self.number = name, parent, number
        # Equal paths share a number, given when the first one appears.
        self.paths = parent.paths if parent else {}
        self.path = self.paths.setdefault((parent.path if parent else -1, name), len(self.paths))
        self.depth = parent.depth + 1 if parent else 0
        self.article = name in ("article", "main") or bool(parent and parent.article)
        self.aside, self.hinted, self.size, self.holds = aside, hinted, 0, name in ("article", "main")


def blocks(page: str) -> tuple[list[_Block], list[tuple[_Block, str]]]:
    """All block elements, and (innermost one, text) of every stretch of text between their borders."""
    here = _Block("", None)
    every, opened = [here], Counter()
    found, parts, at = [], [], 0

    def border() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((here, text))

    while tag := _TAG.search(page, at):
        parts.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in UNSEEN and not tag[1]:
            if not tag[3].endswith("/"):
                end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            border()
            if tag[1]:
                while opened[name] and here.name != name:
                    opened[here.name] -= 1
                    here = here.parent
                if opened[name]:
                    opened[name] -= 1
                    here = here.parent
                continue
            if name in _SIBLINGS:
                above = here
                while above.parent and above.name not in _SIBLINGS[name] and above.name not in _CONTAINERS:
                    above = above.parent
                if above.name in _SIBLINGS[name]:
                    while here is not above.parent:
                        opened[here.name] -= 1
                        here = here.parent
            elif here.name == "p":
                opened["p"] -= 1
                here = here.parent
            if name not in _VOID:
                words = " ".join(_NAMED.findall(tag[3])).lower() if tag[3] and name not in ("html", "body", "article", "main") else ""
                aside = name in ASIDE or name == "header" and not here.article or bool(READER_WORDS.search(words))
                here = _Block(name, here, len(every), aside, bool(ASIDE_WORDS.search(words)))
                every.append(here)
                opened[name] += 1
    parts.append(page[at:])
    border()
    return every, found


def page_nodes(page: str) -> list[tuple[_Block, str]]:
    """The text nodes outside elements that aren't part of an article."""
    every, nodes = blocks(page)
    for block in every:
        block.aside = block.aside or bool(block.parent and block.parent.aside)
    for block, text in nodes:
        block.size += 0 if block.aside else len(text)
    for block in reversed(every[1:]):
        block.parent.size += block.size
        block.parent.holds |= block.holds and not block.aside
    for block in every:
        # What an article element doesn't tell, the size does.
        wrapper = block.holds if every[0].holds else 2 * block.size > every[0].size
        block.aside = block.aside or bool(block.parent and block.parent.aside) or block.hinted and not wrapper
    return [(block, text) for block, text in nodes if not block.aside]


def content_nodes(nodes: list[tuple[_Block, str]]) -> np.ndarray:
    """Whether each node is content by its path's ratios: text length per node times punctuation per
    node, by square root, alone and smoothed over neighbouring nodes."""
    _, path = np.unique([block.path for block, _ in nodes], return_inverse=True)
    size = np.array([len(text) for _, text in nodes], float)
    marks = np.array([len(_PUNCTUATION.findall(text)) for _, text in nodes], float)
    per_path = lambda x: np.bincount(path, x)[path]
    ratio = np.sqrt(per_path(size) * (per_path(marks) + 0.1)) / per_path(np.ones(len(nodes)))
    smooth = np.convolve(np.pad(ratio, 1, mode="edge"), [0.25, 0.5, 0.25], "valid")
    between = np.exp((np.log(np.average(ratio, weights=size)) + np.log(ratio).mean()) / 2)
    # Where nearly all nodes are alike, the two are close: no node that is near them falls out.
    return (smooth >= between / 2) & (ratio >= between / 2)


def main_text(page: str) -> str:
    """The article's blocks in page order, one per line; "" if there is none."""
    nodes = page_nodes(page)
    if not nodes:
        return ""
    chosen = [block for (block, _), content in zip(nodes, content_nodes(nodes), strict=True) if content]
    # Elements are numbered from the root on: the first and the last one lead to the root of all.
    root, last = min(chosen, key=lambda b: b.number), max(chosen, key=lambda b: b.number)
    if root is last and root.parent:
        root = last = root.parent
    while root is not last:
        if root.depth >= last.depth:
            root = root.parent
        else:
            last = last.parent
    inside = {root.number: True}
    return "\n".join(text for block, text in nodes if _within(block, inside))


def _within(block: _Block, inside: dict[int, bool]) -> bool:
    """Whether a block lies in the root; `inside` holds what is known and learns the blocks on the way."""
    way = []
    while block and block.number not in inside:
        way.append(block.number)
        block = block.parent
    known = bool(block) and inside[block.number]
    inside.update(dict.fromkeys(way, known))
    return known


def extracted(page: Column) -> Column:
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return extract(F.coalesce(page, F.lit("")))


def extract_pages(pages: DataFrame, page: str = "html", output: str = "text") -> DataFrame:
    """`pages` with the main text of `page` in column `output`, which replaces one of that name.

    Every row is read by itself, repeated ones alike. NULL and empty pages and pages without an
    article give an empty text, an empty table an empty result.
    """
    return pages.withColumn(output, extracted(F.col(page)))
