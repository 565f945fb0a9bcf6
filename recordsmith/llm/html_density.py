"""Main text of web pages by composite text density.

For every element the characters per tag are computed and scaled down by the share of
linked text and link tags. Each element is judged by the sum of its children's densities;
the element with the largest sum lies in the article. The lowest density on the way from
there up to the body is the threshold that text beside it must reach to belong to the
article too.

Menus, forms, adverts and the like are left out by their tags and names. As page builders
give such names to the frame of a whole page too, they only lower the density at first:
where the densest text lies inside such elements nevertheless, these are part of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.llm.rows import python_ready, text_or_empty
from recordsmith.session import load

#: A comment, a declaration or a tag; quoted attribute values may hold ">".
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)""", re.S)

NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that start a new line of text.
BLOCKS = frozenset("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements whose content is not markup and not text of the page.
RAW = frozenset("script style title textarea noscript template iframe svg".split())

#: Elements that do not belong to an article, unless it lies inside of them.
ASIDE = frozenset("nav footer aside form button select dialog menu head".split())

#: Words in class, id or role that mark menus, headers, notices, adverts, forms and reader comments.
ASIDE_NAMES = frozenset("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                        "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification pagination popup "
                        "promo promoted related reply replies search share sharing sidebar signup social sponsor sponsored subscribe "
                        "complementary contentinfo toolbar widget".split())

#: Of these, the ones whose text cannot be an article by its density alone.
NEVER = ASIDE - {"aside", "form"}

#: What text inside of an element with such a tag or name counts for in the search for the densest text.
DOUBT = 0.1

#: An element that a new one of the same kind ends, and the elements that this does not reach through.
ENDS = {"li": ("li", {"ul", "ol", "menu"}), "dt": ("dt dd", {"dl"}), "dd": ("dt dd", {"dl"}), "tr": ("tr td th", {"table"}),
        "td": ("td th", {"tr", "table"}), "th": ("td th", {"tr", "table"}), "option": ("option", {"select"})}
ENDS = {tag: (frozenset(ended.split()), until) for tag, (ended, until) in ENDS.items()}


def _doubtful(names: Iterable[str], cleared: Iterable[str] = ()) -> list[str]:
    """The ``names`` that hold a word of menus, adverts and the like beyond a ``cleared`` name that they begin with."""
    beyond = lambda name: max((len(c) for c in cleared if name == c or name.startswith((c + "-", c + "_"))), default=0)
    return [name for name in names if not ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", name[beyond(name):]))]


class Page:
    """Elements of a page in document order with their own text, and the lines that the text falls into."""

    def __init__(self, html: str) -> None:
        self.tags, self.parents, self.ends = ["html"], [-1], [0]
        self.aside: list[bool] = [False]  # by its tag
        self.names: list[list[str]] = [[]]  # those that speak against an element
        self.texts: list[tuple[int, int, str]] = []  # element, line, text
        self._open, self._count, self._line = [0], {"html": 1}, 0
        at = 0
        while found := MARKUP.search(html, at):
            self._text(html[at:found.start()])
            at = found.end()
            closing, tag, rest = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
            if not tag:
                continue
            tag = tag.lower()
            if tag in BLOCKS:
                self._line += 1
            elif tag == "br":
                self._text(" ")
            if closing:
                self._close({tag}, frozenset())
            elif tag in RAW:
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif tag not in VOID:
                self._start(tag, rest)
        self._text(html[at:])
        self._close({"html"}, frozenset())
        self.weights = self._weights()

    def _text(self, text: str) -> None:
        if text:
            self.texts.append((self._open[-1] if self._open else 0, self._line, text))

    def _start(self, tag: str, rest: str) -> None:
        if tag in ("html", "body") and self._count.get(tag):
            return
        if tag in ENDS:
            self._close(*ENDS[tag])
        elif tag in BLOCKS:
            self._close({"p"}, {"table", "td", "th", "li", "div", "article", "section"})
        parent = self._open[-1] if self._open else 0
        names = _doubtful(" ".join(a or b or c for a, b, c in NAMES.findall(rest)).lower().split()) if "=" in rest else []
        if tag == "article":
            names = [n for n in names if not {"comment", "comments", "reply"}.isdisjoint(re.split(r"[^a-z]+", n))]
        inside = self._count.get("article") or self._count.get("main")
        self.aside.append(tag in ASIDE or (tag == "header" and not inside))
        self.names.append([] if tag in ("html", "body", "main") else names)
        self._open.append(len(self.tags))
        self._count[tag] = self._count.get(tag, 0) + 1
        self.tags.append(tag)
        self.parents.append(parent)
        self.ends.append(0)

    def _close(self, tags: set[str] | frozenset[str], until: set[str] | frozenset[str]) -> None:
        """End the innermost open element of ``tags`` and all inside of it, unless one of ``until`` lies between."""
        if not any(self._count.get(t) for t in tags):
            return
        for depth in range(len(self._open) - 1, -1, -1):
            tag = self.tags[self._open[depth]]
            if tag in tags:
                for node in self._open[depth:]:
                    self.ends[node] = len(self.tags)
                    self._count[self.tags[node]] -= 1
                del self._open[depth:]
                return
            if tag in until:
                return

    def _way(self, node: int) -> list[int]:
        """The element and all around it, innermost first."""
        way = [node]
        while way[-1]:
            way.append(self.parents[way[-1]])
        return way

    def _weights(self) -> list[float]:
        """One for each element that may belong to the article, zero for those outside."""
        n = len(self.tags)
        if not any(self.aside) and not any(self.names):
            return [1.0] * n
        doubts = [a or bool(names) for a, names in zip(self.aside, self.names)]
        clean = [True] * n
        for i in range(1, n):
            clean[i] = clean[self.parents[i]] and not doubts[i]
        marked = [i for i in range(1, n) if self.tags[i] in ("article", "main") and not doubts[i]]
        trusted = set() if any(clean[i] for i in marked) else set(marked)
        weights = [1.0] * n
        for i in range(1, n):
            lowered = 0.0 if self.tags[i] in NEVER else DOUBT if doubts[i] else 1.0
            weights[i] = 1.0 if i in trusted else weights[self.parents[i]] * lowered
        density, linked = self._densities(weights)
        way = set(self._way(self._densest(density, weights)))
        cleared = {name for i in way for name in self.names[i]}
        inside = [1.0] * n
        for i in range(1, n):
            names = self.names[i] if linked[i] > 0.5 else _doubtful(self.names[i], cleared)
            inside[i] = inside[self.parents[i]] * (i in way or not (self.aside[i] or names))
        return inside

    def _densest(self, density: list[float], weights: list[float]) -> int:
        """The element whose children have the largest sum of densities."""
        sums = [0.0] * len(self.tags)
        for i in range(1, len(self.tags)):
            if weights[i]:
                sums[self.parents[i]] += density[i]
        return max(range(len(sums)), key=sums.__getitem__)

    def _densities(self, weights: list[float]) -> tuple[list[float], list[float]]:
        """Density and share of linked text of each element, its characters weighted."""
        n = len(self.tags)
        chars, tags, linked, links = [0.0] * n, [1] * n, [0.0] * n, [int(t == "a") for t in self.tags]
        in_link = [False] * n
        for i in range(1, n):
            in_link[i] = self.tags[i] == "a" or in_link[self.parents[i]]
        for node, _, text in self.texts:
            if weights[node]:
                size = len(text.strip()) * weights[node]
                chars[node] += size
                linked[node] += size * in_link[node]
        for i in range(n - 1, 0, -1):
            if weights[i] or chars[i]:
                for counts in (chars, tags, linked, links):
                    counts[self.parents[i]] += counts[i]
        shares = [lc / c if c else 0.0 for c, lc in zip(chars, linked)]
        return [c / t * (1 - share) * (1 - min(lt, t - 1) / t) for c, t, share, lt in zip(chars, tags, shares, links)], shares

    def article(self) -> int:
        """The element that holds the article."""
        density, _ = self._densities(self.weights)
        best = self._densest(density, self.weights)
        way = self._way(best)
        named = [i for i in way if self.tags[i] in ("article", "main")]
        if named:
            return named[-1]
        threshold = min(density[i] for i in way)
        dense = {}
        for i in range(1, len(self.tags)):
            if density[i] >= threshold and self.weights[i] and density[i]:
                dense[self.parents[i]] = dense.get(self.parents[i], 0) + 1
        return next((i for i in reversed(way) if dense.get(i, 0) > 1), best)

    def text(self) -> str:
        """The article's lines, white space inside of them as single spaces."""
        top = self.article()
        lines: dict[int, list[str]] = {}
        for node, line, text in self.texts:
            if top <= node < self.ends[top] and self.weights[node]:
                lines.setdefault(line, []).append(text)
        return "\n".join(line for parts in lines.values() if (line := " ".join(unescape("".join(parts)).split())))


def main_text(html: Column) -> Column:
    """The article's text of a column of pages."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([Page(page).text() for page in pages.to_pylist()], pa.string())

    return texts(html)


def extract_articles(df: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """``df`` with the main text of its pages in the column ``into`` (which it replaces); empty where a page has none or is null."""
    return python_ready(df).withColumn(into, main_text(text_or_empty(html_col)))


def article_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored page and its length in code points."""
    pages = load(spark, folder, "pages").select("page_id", "url", "html")
    return extract_articles(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
