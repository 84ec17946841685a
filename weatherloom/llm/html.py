"""Main text of web pages: flat text blocks, each judged by a decision tree.

A page is cut into text blocks at its block elements.  A block is described by
its number of words and the share of them in links, the same for the blocks
before and after it, and where it stands: in an article, in page furniture
(navigation, adverts, comments ...), or in neither, where its words and links
decide.  A form or a furniture word in a class does not make furniture of an
element around the page's main article or, without one, around most of its text.
The tree is grown from the labelled blocks in ``html_blocks.csv``.
"""

from __future__ import annotations

import csv
import re
from functools import lru_cache
from html import unescape
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.tree import Node, decide, grow

PLACES = ("article", "boilerplate", "outside", "bare")
#: Elements that do not break a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr output q ruby rt s samp"
    " small span strike strong sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when the next of their kind begins.
SIBLINGS = frozenset("li option td tr dt dd".split())
ARTICLE = frozenset(("article", "main"))
FURNITURE = frozenset("nav header footer aside form menu dialog button select".split())
#: Words in a class, id or role that mark page furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie"
    " cookies copyright disclaimer discussion disqus footer header login masthead menu modal nav navbar navigation newsletter"
    " notice notices notification pager pagination popup promo promotion reader-comments related replies reply respond search"
    " share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: With these before it, "header" means the headline of a text, as in "entry-header".
STORY_WORDS = frozenset("article entry post story".split())
#: Elements that hold one piece of text: their names tell what it is about, as in "share-price", unless all words mark furniture.
TEXT_ELEMENTS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre span strong em".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|svg|iframe)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+|[^>]*)>"
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)
_PART = re.compile(r"[a-z]+|[A-Z][a-z]*")


@lru_cache(maxsize=1)
def block_tree() -> Node:
    """The tree grown from the labelled blocks."""
    with (Path(__file__).parent / "html_blocks.csv").open() as lines:
        table = list(csv.DictReader(lines))
    labels = np.array([int(r["main"]) for r in table])
    sizes = [[float(r[c]) for c in ("words", "links", "words_before", "links_before", "words_after", "links_after")] for r in table]
    return grow(np.array([(*s, *_place(r["place"])) for s, r in zip(sizes, table)]), labels, depth=8)


def _place(place: str) -> tuple[float, ...]:
    return tuple(float(place == p) for p in PLACES)


def _furniture(tag: str, more: str) -> str:
    """``sure`` or ``likely`` if the element is page furniture, else empty; what it holds may speak against ``likely``."""
    if tag in FURNITURE and tag != "form" or tag not in ("body", "html") and _HIDDEN.search(more):
        return "sure"
    if tag == "form":
        return "likely"
    if not more or tag in ("body", "html"):
        return ""
    for name in re.split(r"[\s\"']+", " ".join(_MARK.findall(more))):
        words = [w.lower() for w in _PART.findall(name)]
        if tag in ARTICLE:  # its class often tells what goes with it, as in "comments-open": only whole names count
            words = [name.lower()]
        marks = [w in FURNITURE_WORDS and not (w == "header" and k and words[k - 1] in STORY_WORDS) for k, w in enumerate(words)]
        if any(marks) and (tag not in TEXT_ELEMENTS or all(marks)):
            return "likely"
    return ""


def _inline(tag: str) -> bool:
    """Whether the element leaves a line of text whole; custom elements do, like unknown ones."""
    return tag in INLINE or "-" in tag


def _real_furniture(marked: list[tuple[int, str]], articles: list[int], blocks: list[tuple[str, int, float, int, int]]) -> list[bool]:
    """For each marked element whether it, or one around it, is furniture in view of the unlinked words it holds."""
    inside, own, total = [0.0] * len(marked), [0.0] * len(articles), 0.0
    for _, words, share, within, article in blocks:
        plain, around = words * (1 - share), []
        while within >= 0:
            around.append(within)
            within = marked[within][0]
        if any(marked[k][1] == "sure" for k in around):
            continue
        total += plain
        for k in around:
            inside[k] += plain
        if article >= 0:
            own[article] += plain
    holds: set[int] = set()
    main = max(range(len(own)), key=own.__getitem__, default=-1)
    if main >= 0 and own[main] >= total / 10:
        k = articles[main]
        while k >= 0:
            holds.add(k)
            k = marked[k][0]
    else:
        holds = {k for k, plain in enumerate(inside) if plain > total / 2}
    real: list[bool] = []
    for k, (parent, kind) in enumerate(marked):
        real.append(parent >= 0 and real[parent] or kind == "sure" or k not in holds)
    return real


def text_blocks(html: str) -> list[tuple[str, int, float, str]]:
    """``(text, words, share of words in links, place)`` of every non-empty block in page order.

    Elements left open end with the element around them; an end tag without a start is ignored.
    """
    blocks: list[tuple[str, int, float, int, int]] = []
    marked: list[tuple[int, str]] = []  # elements that may be furniture: the one around it, and how sure it is
    articles: list[int] = []  # the marked element around each outermost article
    stack: list[tuple[str, int, int, bool]] = []  # tag, the marked element and the article it is in (or -1), whether in a link
    pieces: list[str] = []
    linked: list[str] = []
    furniture, article, link = -1, -1, False

    def close_block() -> None:
        words = unescape("".join(pieces)).split()
        if words:
            share = len(unescape("".join(linked)).split()) / len(words)
            blocks.append((" ".join(words), len(words), min(1.0, share), furniture, article))
        pieces.clear()
        linked.clear()

    def end_implied(tag: str) -> None:
        """End what a new ``tag`` ends without an end tag: a paragraph, a list item before the next, a link in a link."""
        top = len(stack)
        while top and _inline(stack[top - 1][0]):
            top -= 1
        if _inline(tag):
            if tag == "a" and (open_links := [k for k in range(top, len(stack)) if stack[k][0] == "a"]):
                del stack[open_links[0] :]
        elif top and (stack[top - 1][0] == "p" or stack[top - 1][0] == tag and tag in SIBLINGS):
            del stack[top - 1 :]

    for token in _TOKEN.finditer(html):
        if (text := token["text"]) is not None:
            pieces.append(text)
            if link:
                linked.append(text + " ")
            continue
        if (tag := token["tag"]) is None:
            continue
        tag = tag.lower()
        if not _inline(tag):
            close_block()
        elif tag == "br":
            pieces.append(" ")
        if token["end"]:
            level = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if level is None:
                continue
            del stack[level:]
        elif tag in VOID or token["more"].endswith("/") and tag not in ("a", "p", "div"):
            continue
        else:
            end_implied(tag)
            _, within, story, link = stack[-1] if stack else ("", -1, -1, False)
            if own := _furniture(tag, token["more"]):
                marked.append((within, own))
                within = len(marked) - 1
            if tag in ARTICLE and story < 0 and not own:
                articles.append(within)
                story = len(articles) - 1
            stack.append((tag, within, story, link or tag == "a"))
        inside = stack[-1][1:] if stack else (-1, -1, False)
        if inside[0] != furniture:
            close_block()
        furniture, article, link = inside
    close_block()
    real = _real_furniture(marked, articles, blocks)
    found = [(*b[:3], "boilerplate" if b[3] >= 0 and real[b[3]] else "article" if b[4] >= 0 else "bare") for b in blocks]
    plain = {place: sum(words * (1 - share) for _, words, share, p in found if p == place) for place in PLACES}
    if plain["article"] < plain["bare"]:  # such articles are teasers beside the story
        found = [(*b[:3], "bare" if b[3] == "article" else b[3]) for b in found]
    return found


def main_text(html: str | None) -> str:
    """The blocks that the tree takes for main text, joined by line breaks; empty if there are none."""
    blocks = text_blocks(html or "")
    around = [(0, 0.0), *(b[1:3] for b in blocks), (0, 0.0)]
    tree = block_tree()
    return "\n".join(
        text
        for k, (text, words, links, place) in enumerate(blocks)
        if decide(tree, (words, links, *around[k], *around[k + 2], *_place(place)))
    )


def extract_main_text(pages: DataFrame, *, html: str = "html", column: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in ``column``; empty for null and for pages without any.

    A column of that name is replaced.
    """

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array([main_text(s.as_py()) for s in sources], pa.string())

    return pages.withColumn(column, extract(F.coalesce(F.col(html), F.lit(""))))
