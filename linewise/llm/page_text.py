"""The main text of web pages, found by the text that their tag paths hold.

All texts at one path of tags, such as ``html/body/div/p``, are judged
together: articles repeat one path with much text and punctuation, menus and
adverts repeat others with little.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary table tbody td
    tfoot th thead tr ul""".split())
#: Elements that never hold the main text.
ASIDE = frozenset("""aside button canvas datalist dialog fieldset footer form head iframe menu nav noscript object script select
    style svg template textarea title""".split())
#: Words in class, id and role that name such an element.
ASIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies discussion disqus footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice notification overlay pager pagination popup promo promotion recommended related replies reply respond search
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Words that name the main text, whatever stands beside them.
MAIN_NAMES = frozenset("article body content entry main page post story text wrap wrapper".split())
#: What an element's start closes when it is still open: paragraphs, and its own kind.
CLOSES = {**{tag: ("p",) for tag in BLOCKS}, "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"),
          "td": ("td", "th", "p"), "th": ("td", "th", "p"), "option": ("option",)}
#: Elements beyond which nothing inside them closes an element.
SCOPES = frozenset("article aside body div html main section table td th ul ol dl".split())
#: Elements nested deeper become neighbours.
DEEPEST = 500
PUNCTUATION = re.compile(r"[.,;:!?…、。！，：；？]")


#: Markup: elements whose content is no markup, comments, end tags, start tags with their attributes, and declarations.
#: What is still open at the end of a page reaches to the end.
MARKUP = re.compile(r"""<(?:(script|style|title|textarea|iframe|noscript|noembed|noframes|xmp)\b.*?(?:</\1\b[^>]*+(?:>|\Z)|\Z)
    |!--.*?(?:--!?>|\Z)|/([a-z][^\s/>]*+)[^>]*+(?:>|\Z)
    |([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)|[!?/][^>]*+(?:>|\Z))""", re.S | re.I | re.X)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]++)))?""")


class _Page:
    """The elements of a page and the texts in them, in page order."""

    def __init__(self, html: str) -> None:
        self.tags, self.parents, self.aside = ["#page"], [-1], [False]
        self.paths, self.known = [0], {}  # number of each element's tag path; paths by the one above and the last tag
        self.open, self.block = [0], 0
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        at = 0
        for markup in MARKUP.finditer(html):
            if markup.start() > at:
                self._text(html[at:markup.start()])
            at = markup.end()
            _, end, start, attributes = markup.groups()
            if start:
                self._start(start.lower(), attributes)
            elif end:
                self._end(end.lower())
        self._text(html[at:])

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCKS
        if is_block or tag in CLOSES:
            closed = CLOSES[tag]
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.tags[self.open[depth]]
                if name in closed:
                    del self.open[depth:]
                elif name in SCOPES:
                    break
            self.block += is_block
        if tag in VOID:
            if tag == "br":
                self._text(" ")
            return
        above = self.open[-1]
        label, aside = tag, self.aside[above] or tag in ASIDE
        if len(attributes) > 5 or tag == "header":
            known = {name.lower(): unescape(a or b or c) for name, a, b, c in ATTRIBUTE.findall(attributes)}
            named = " ".join(known.get(name, "") for name in ("class", "id", "role"))
            words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", named).lower())
            label = ".".join((tag, *words[:2]))
            aside = aside or self._set_aside(tag, words, known)
        self.aside.append(aside)
        self.paths.append(self.known.setdefault((self.paths[above], label), len(self.known) + 1))
        self.tags.append(tag)
        self.parents.append(above)
        if len(self.open) == DEEPEST:
            self.open.pop()
        self.open.append(len(self.tags) - 1)

    def _set_aside(self, tag: str, words: list[str], attributes: dict[str, str]) -> bool:
        if ("hidden" in attributes or attributes.get("aria-hidden") == "true"
                or "display:none" in attributes.get("style", "").replace(" ", "")):
            return True
        if tag in ("html", "body", "main"):
            return False
        if tag == "header" or "header" in words:  # of the page; an article's own has its title
            return not any(self.tags[i] in ("article", "main") for i in self.open) and "article" not in words
        return not ASIDE_NAMES.isdisjoint(words) and MAIN_NAMES.isdisjoint(words)

    def _end(self, tag: str) -> None:
        is_block = tag in BLOCKS
        self.block += is_block
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[depth]]
            if name == tag:
                del self.open[depth:]
                break
            if name in SCOPES and not is_block:
                break

    def _text(self, text: str) -> None:
        if text and not self.aside[self.open[-1]]:
            self.texts.append((self.open[-1], self.block, unescape(text)))

    def within(self, tags: tuple[str, ...]) -> list[bool]:
        """For each element, whether it is or lies in one of these."""
        found: list[bool] = []
        for tag, parent in zip(self.tags, self.parents):
            found.append(tag in tags or parent >= 0 and found[parent])
        return found


def path_ratios(paths: list[int], texts: list[str], reach: int = 2) -> np.ndarray:
    """A score for each text: the mean length times the mean punctuation of
    the texts at its path, both smoothed over the texts around it."""
    kind = np.array(paths)
    count = np.maximum(np.bincount(kind), 1)
    near = np.exp(-0.5 * np.arange(-reach, reach + 1) ** 2)
    around = np.convolve(np.ones(len(texts)), near)[reach:-reach]
    fused = np.ones(len(texts))
    for measured in ([len(text) for text in texts], [1 + len(PUNCTUATION.findall(text)) for text in texts]):
        ratio = (np.bincount(kind, measured) / count)[kind]
        fused *= np.convolve(ratio, near)[reach:-reach] / around
    return fused


def main_text(html: str) -> str:
    """The main text of a page: blocks in page order, one to a line.

    Character references are decoded and white space within a block is one
    space.  Texts whose path scores above the page's mean less half a
    deviation show where the content is: in the innermost element that holds
    nearly all of their score, or the article around it.  All that it holds
    is kept, short paragraphs too, without menus, forms, adverts, comments
    and the like, and with the page's title if that stands before it.
    """
    page = _Page(html)
    filled = [(element, block, text) for element, block, text in page.texts if text.strip()]
    if not filled:
        return ""
    texts = [text.strip() for *_, text in filled]
    score = path_ratios([page.paths[element] for element, *_ in filled], texts)
    score[score < score.mean() - score.std() / 2] = 0
    held = np.bincount([element for element, *_ in filled], score, len(page.tags)).tolist()
    for element in range(len(held) - 1, 0, -1):
        held[page.parents[element]] += held[element]
    main = max(e for e, value in enumerate(held) if value >= 0.8 * held[0] and (page.tags[e] in SCOPES or not e))
    around = main
    while around > 0 and page.tags[around] not in ("article", "main"):
        around = page.parents[around]
    main = around if around > 0 else main

    inside = [False] * main + [True]
    for parent in page.parents[main + 1:]:
        inside.append(parent >= main and inside[parent])
    linked, heading, listed = page.within(("a",)), page.within(("h1",)), page.within(("li",))
    # A list of links alone is a menu.
    plain = {page.paths[page.parents[e]] for e, *_ in filled if not linked[e]} | {page.paths[e] for e, *_ in filled if not linked[e]}
    menu = [a and item and page.paths[parent] not in plain for a, item, parent in zip(linked, listed, page.parents)]
    titled = any(heading[e] and inside[e] for e, *_ in filled)
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.texts:
        if inside[element] and not menu[element] or heading[element] and not titled and element < main:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def with_main_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """``pages`` with a column ``name``: the main text of its whole ``html``.

    Null and empty pages, and those without text, have an empty one.  A
    column that already has the name is replaced; every row stays.
    """
    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return pages.withColumn(name, extracted(F.coalesce(pages["html"], F.lit(""))))
