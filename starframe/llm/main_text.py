"""Main text of web pages by tag-path ratios.

The text nodes of a page are grouped by their root-to-leaf tag path. A path
that carries much text and punctuation per node is prose, a menu's path is
not. The ratios are smoothed over neighbouring nodes, fused, and compared with
their mean; the closest element around all nodes above it is the article,
whose blocks are returned in full, short ones included. Elements that by
name, role or class hold no article text are left out before that, unless the
article itself stands in them: layouts name wrappers after what is beside it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.S)
#: Elements whose content is not markup: everything up to the end tag belongs to them.
RAW = {tag: re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I) for tag in ("script", "style", "textarea", "title", "noscript", "iframe")}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "br", "caption", "center", "dd", "details", "dialog", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head",
          "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody",
          "td", "tfoot", "th", "thead", "tr", "ul"}
#: Elements that hold no article text.
FURNITURE = {"aside", "button", "dialog", "footer", "head", "iframe", "menu", "nav", "noscript", "script", "select",
             "style", "svg", "template", "textarea", "title"}
#: Forms hold none either, nor do elements with these roles, ids or classes, unless they wrap the article; names are compared in parts, so that "ad-top" counts and "headline" doesn't.
FURNITURE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                   "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead",
                   "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo",
                   "related", "replies", "search", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe",
                   "toolbar", "widget"}
#: Of these, the ones that can hold more text than the article.
READERS_NAMES = {"comment", "comments", "disqus", "related", "replies"}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: A start tag that closes an open element of the same kind.
CLOSES_OWN = {"li", "option", "td", "th", "tr", "dd", "dt"}
PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？]")
SMOOTHED_OVER = 5


class Elements:
    """The elements of a page in page order, each after the one around it; 0 stands around all."""

    def __init__(self) -> None:
        self.around = [0]
        self.tag = [""]
        #: Elements with the same tags from the root down have the same path.
        self.path = [0]
        #: Whether an element is, or stands in, an article or the main part; in a title.
        self.in_article = [False]
        self.in_title = [False]
        self._paths: dict[tuple[int, str], int] = {}

    def add(self, tag: str, around: int) -> int:
        self.around.append(around)
        self.tag.append(tag)
        self.path.append(self._paths.setdefault((self.path[around], tag), len(self._paths) + 1))
        self.in_article.append(self.in_article[around] or tag in ("article", "main"))
        self.in_title.append(self.in_title[around] or tag == "h1" and around > 0)
        return len(self.tag) - 1

    def sums(self, own: dict[int, int]) -> list[int]:
        """For every element the values of itself and of all that stands in it."""
        sums = [own.get(i, 0) for i in range(len(self.tag))]
        for i in range(len(sums) - 1, 0, -1):
            sums[self.around[i]] += sums[i]
        return sums

    def within(self, chosen: set[int]) -> list[bool]:
        """For every element whether it is, or stands in, a chosen one."""
        inside = [0 in chosen]
        for i in range(1, len(self.tag)):
            inside.append(inside[self.around[i]] or i in chosen)
        return inside


#: Text outside furniture: the element it stands in, its block and the text.
Node = tuple[int, int, str]


def main_text(page: str | None) -> str:
    """The article of an HTML page: one line per block, white space collapsed; empty for null or no text.

    Time and memory grow with the page's length, however deep its elements are nested.
    """
    elements, nodes = _text_nodes(page or "")
    if not nodes:
        return ""
    inside = elements.within({_article(elements, nodes)})
    blocks: dict[int, list[str]] = {}
    for element, block, text in nodes:
        if inside[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def main_text_column(page: Column) -> Column:
    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None)

    return of(page)


def _text_nodes(page: str) -> tuple[Elements, list[Node]]:
    """The page's elements and its text outside furniture."""
    elements, nodes, at, block, hidden_at = Elements(), [], 0, 0, None
    # The open elements, and for each tag where in that list its elements are.
    opened, places = [0], {}
    doubtful: dict[int, bool] = {}
    marks: dict[str, dict[int, int]] = {"article": {}, "main": {}, "h1": {}}

    def text(until: int) -> None:
        if until > at and hidden_at is None:
            said = html.unescape(page[at:until])
            if said:
                nodes.append((opened[-1], block, said))

    def close(tag: str) -> None:
        """Close the innermost open element of a tag, with all in it."""
        nonlocal hidden_at
        depth = places[tag][-1]
        for element in opened[depth:]:
            places[elements.tag[element]].pop()
        del opened[depth:]
        if hidden_at is not None and depth <= hidden_at:
            hidden_at = None

    while found := MARKUP.search(page, at):
        text(found.start())
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag in BLOCKS:
            block += 1
        if not tag:
            continue
        if found["end"]:
            if places.get(tag):
                close(tag)
            continue
        if tag in RAW:
            end = RAW[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            continue
        if tag in BLOCKS and places.get("p"):
            close("p")
        elif tag in CLOSES_OWN and elements.tag[opened[-1]] == tag:
            close(tag)
        around = opened[-1]
        element = elements.add(tag, around)
        if hidden_at is None:
            if tag in FURNITURE or tag == "header" and not elements.in_article[around]:
                hidden_at = len(opened)
            elif tag in marks:
                marks[tag][element] = 1
            elif names := _furniture_names(tag, found["attrs"]):
                doubtful[element] = bool(names & READERS_NAMES)
        places.setdefault(tag, []).append(len(opened))
        opened.append(element)
    text(len(page))
    return elements, _without_furniture(elements, nodes, doubtful, marks) if doubtful else nodes


def _furniture_names(tag: str, attributes: str) -> set[str]:
    """What speaks against an element that may still wrap the article."""
    if tag in ("html", "body"):
        return set()
    parts = {part for names in NAMES.findall(attributes) for part in re.split(r"[^a-z0-9]+", names.lower())}
    return parts & FURNITURE_NAMES | ({tag} & {"form"})


def _without_furniture(elements: Elements, nodes: list[Node], doubtful: dict[int, bool],
                       marks: dict[str, dict[int, int]]) -> list[Node]:
    """Text outside the doubtful elements (with what they hold), and inside those that wrap the article.

    An element wraps it if it holds <main>, or else most of the text or a titled
    <article> while no article stands outside. Readers' comments and related
    pages, for which ``doubtful`` is true, are often longer than the article, so
    there a title is needed too.
    """
    articles, mains, titles = (elements.sums(marks[tag]) for tag in ("article", "main", "h1"))
    hidden = elements.within({i for i, readers in doubtful.items() if readers and not mains[i] and not titles[i]})
    nodes = [node for node in nodes if not hidden[node[0]]]
    own: dict[int, int] = {}
    for element, _, text in nodes:
        own[element] = own.get(element, 0) + len(text.strip())
    sizes, in_doubt = elements.sums(own), elements.within(set(doubtful))
    article_outside = any(size and elements.in_article[i] and not in_doubt[i] for i, size in own.items())
    hidden = elements.within({i for i in doubtful if not (
        mains[i] or 2 * sizes[i] > sizes[0] and (elements.in_article[elements.around[i]] or not article_outside)
        or articles[i] and titles[i] and not article_outside)})
    return [node for node in nodes if not hidden[node[0]]]


def _article(elements: Elements, nodes: list[Node]) -> int:
    """The article: the closest element around all nodes of content paths, or a better known one around that."""
    sums: dict[int, list[int]] = {}
    for element, _, text in nodes:
        total = sums.setdefault(elements.path[element], [0, 0, 0])
        total[0] += len(text.strip())
        total[1] += len(PUNCTUATION.findall(text))
        total[2] += 1
    ratios = np.array([[total[0] / total[2], total[1] / total[2]] for total in (sums[elements.path[i]] for i, _, _ in nodes)])
    ones = np.ones(min(SMOOTHED_OVER, len(nodes)))
    weight = np.convolve(np.ones(len(nodes)), ones, "same")
    smooth = np.stack([np.convolve(column, ones, "same") / weight for column in ratios.T])
    fused = np.sqrt(smooth[0] * (1 + smooth[1])) * (ratios[:, 0] > 0)
    chosen, least = {}, fused.mean() * (1 - 1e-9)
    for (element, _, _), score in zip(nodes, fused):
        if score >= least:
            chosen[element] = chosen.get(element, 0) + 1
    held = elements.sums(chosen)
    # Elements around all chosen nodes lie in each other; the last one is the innermost.
    common = max(i for i, n in enumerate(held) if n == held[0])
    line = [common]
    while line[-1]:
        line.append(elements.around[line[-1]])
    for outer in ("article", "main"):
        if known := [i for i in line if elements.tag[i] == outer]:
            return known[-1]
    text = next((i for i in line if elements.tag[i] in ("div", "section", "body", "td")), 0)
    # A title beside the text belongs to the article.
    if text and elements.tag[text] != "body":
        beside = elements.within({elements.around[text]})
        if any(beside[i] and elements.in_title[i] for i, _, _ in nodes):
            return elements.around[text]
    return text
