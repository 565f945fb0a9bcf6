"""Record extraction from a table of stored HTML pages.

Spark's ``xpath`` functions need well-formed XML and fail on real pages (unclosed
``li``/``td`` tags, cut-off documents), so extraction parses each page with the
standard library's ``html.parser`` inside ``mapInArrow``. A Python worker decodes
and parses one page at a time and hands its records on in small batches, so its
memory does not grow with the number of pages; everything downstream (name
cleaning, measures, filters, joins) is native column work.

Pages are prefiltered with a cheap ``contains`` test on the raw text before the
Python step, and only the columns the parser needs are shipped to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from recordsmith.session import ship_package

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Tags that end an open paragraph when they start.
_CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
    "nav ol p pre section table ul".split()
)
# For a starting tag: tags it closes implicitly, and the tags that bound that search.
_IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
    "tr": ({"tr", "td", "th"}, {"table", "thead", "tbody", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
}


#: Records that a Python worker gathers before it hands them on.
RECORDS_PER_BATCH = 1000


class Node:
    """An element: tag, attributes (first occurrence wins) and children (nodes or text).

    Nodes do not point back at their parent: without such cycles a page's tree is freed as soon
    as its records are read.
    """

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []

    def elements(self) -> Iterator[Node]:
        """Descendant elements in document order (not including ``self``)."""
        stack = [c for c in reversed(self.children) if isinstance(c, Node)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def child_elements(self, tag: str) -> Iterator[Node]:
        return (c for c in self.children if isinstance(c, Node) and c.tag == tag)

    def texts(self) -> Iterator[str]:
        """Direct text children, as XPath ``text()`` gives them."""
        return (c for c in self.children if isinstance(c, str))

    def first_text(self) -> str | None:
        return next(self.texts(), None)

    def has_class(self, value: str) -> bool:
        return self.attrs.get("class") == value


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def _close_implied(self, tag: str) -> None:
        rule = _IMPLIED_END.get(tag)
        if rule is not None:
            closes, bounds = rule
            for i in range(len(self.stack) - 1, 0, -1):
                open_tag = self.stack[i].tag
                if open_tag in bounds:
                    break
                if open_tag in closes:
                    del self.stack[i:]
                    break
        if tag in _CLOSES_P:
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i].tag == "p":
                    del self.stack[i:]
                    break

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        values: dict[str, str] = {}
        for name, value in attrs:
            values.setdefault(name, "" if value is None else value)
        node = Node(tag, values)
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def spread(pages: DataFrame) -> DataFrame:
    """Give the Python parse every core.

    A table with at least as many splits as cores is parsed where it is read. One with fewer
    (a few large files), or a stream, is hash-partitioned on ``page_id`` first: ids are unique, so
    pages spread evenly, and a retried task gets the same pages again.
    """
    ship_package(pages.sparkSession)
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if not pages.isStreaming and pages.rdd.getNumPartitions() >= cores:
        return pages
    return pages.repartition(cores, "page_id")


def record_batches(pages: Iterable[pa.RecordBatch], records: Callable[..., Iterable[dict]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The records of one page after the other, handed on whenever ``RECORDS_PER_BATCH`` are found."""
    found: list[dict] = []
    for batch in pages:
        for values in zip(*batch.columns):
            found.extend(records(**{name: value.as_py() for name, value in zip(batch.schema.names, values)}))
            if len(found) >= RECORDS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
    yield pa.RecordBatch.from_pylist(found, schema)


def records_of_pages(pages: DataFrame, records: Callable[..., Iterable[dict]], schema: T.StructType) -> DataFrame:
    """The records that ``records`` finds in each page, called with the page's columns by name."""
    arrow_schema = to_arrow_schema(schema)
    return spread(pages).mapInArrow(lambda batches: record_batches(batches, records, arrow_schema), schema)


def parse_html(html: str) -> Node:
    """Parse a page leniently; unclosed and cut-off markup keeps what was read."""
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except (AssertionError, ValueError):
        pass
    return builder.root


# ---------------------------------------------------------------- releases

def _first_attr(row: Node, name: str) -> str | None:
    if name in row.attrs:
        return row.attrs[name]
    return next((e.attrs[name] for e in row.elements() if name in e.attrs), None)


def _first_text_of(nodes: Iterator[Node]) -> str | None:
    for node in nodes:
        text = node.first_text()
        if text is not None:
            return text
    return None


def release_fields(row: Node) -> dict:
    """Raw fields of one calendar row; each is the first match, untrimmed, or null."""
    cells = [e for e in row.elements() if e.tag == "td"]
    country = next(
        (s.attrs["title"] for td in cells for s in td.child_elements("span") if "title" in s.attrs), None
    )
    importance = next(
        (td.attrs["data-img_key"] for td in cells
         if td.has_class("left textNum sentiment noWrap") and "data-img_key" in td.attrs),
        None,
    )

    def by_id(part: str) -> list[Node]:
        return [td for td in cells if part in td.attrs.get("id", "")]

    return {
        "schedule_text": _first_attr(row, "data-event-datetime"),
        "country": country,
        "importance": importance,
        "event_text": _first_text_of(a for td in cells if td.has_class("left event") for a in td.child_elements("a")),
        "actual_text": _first_text_of(iter(by_id("eventActual"))),
        "previous_text": _first_text_of(s for td in by_id("eventPrevious") for s in td.child_elements("span")),
        "forecast_text": _first_text_of(iter(by_id("eventForecast"))),
    }


def release_rows(html: str) -> list[dict]:
    """The release rows of one page, each with its 0-based position."""
    root = parse_html(html)
    rows = [e for e in root.elements() if e.tag == "tr" and "eventRowId" in e.attrs.get("id", "")]
    return [dict(row_pos=i, **release_fields(r)) for i, r in enumerate(rows)]


RELEASE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_us", T.LongType()),
        T.StructField("row_pos", T.IntegerType()),
        *[T.StructField(n, T.StringType()) for n in
          ["schedule_text", "country", "importance", "event_text", "actual_text", "previous_text", "forecast_text"]],
    ]
)


def _releases_of_page(page_id: int, fetched_us: int, html: str) -> Iterator[dict]:
    return ({"page_id": page_id, "fetched_us": fetched_us, **rec} for rec in release_rows(html))


def extract_release_rows(pages: DataFrame) -> DataFrame:
    """One raw record per ``tr`` whose id contains ``eventRowId``.

    Columns: page_id, fetched_ts, row_pos (0-based among such rows of the page),
    schedule_text, country, importance, event_text, actual_text, previous_text,
    forecast_text.
    """
    prepared = pages.where(F.col("html").isNotNull() & F.col("html").contains("eventRowId")).select(
        "page_id", F.unix_micros("fetched_ts").alias("fetched_us"), "html"
    )
    rows = records_of_pages(prepared, _releases_of_page, RELEASE_ROW_SCHEMA)
    return rows.select(
        "page_id",
        F.timestamp_micros("fetched_us").alias("fetched_ts"),
        "row_pos",
        "schedule_text", "country", "importance", "event_text", "actual_text", "previous_text", "forecast_text",
    )


# ---------------------------------------------------------------- quotes

def quote_blocks(html: str) -> list[dict]:
    """Quote blocks of a page: ``div`` with class exactly ``quote``."""
    return _quote_blocks_of(parse_html(html))


def _quote_blocks_of(root: Node) -> list[dict]:
    out = []
    blocks = [e for e in root.elements() if e.tag == "div" and e.has_class("quote")]
    for position, block in enumerate(blocks):
        spans = list(block.child_elements("span"))
        author = _first_text_of(
            small for span in spans for small in span.elements() if small.tag == "small" and small.has_class("author")
        )
        text = _first_text_of(span for span in spans if span.has_class("text"))
        tags = [
            t
            for div in block.child_elements("div") if div.has_class("tags")
            for a in div.elements() if a.tag == "a" and a.has_class("tag")
            for t in a.texts()
        ]
        out.append({"position": position, "author": author, "raw_quote": text, "tags": tags})
    return out


def _detail_links_of(root: Node, url: str) -> list[str]:
    """Addresses of the links directly inside a span of a quote block, made absolute; malformed ones are left out."""
    hrefs = [a.attrs.get("href") for block in root.elements() if block.tag == "div" and block.has_class("quote")
             for span in block.child_elements("span") for a in span.child_elements("a")]
    return [link for link in (resolve(url, href) for href in hrefs) if link is not None]


QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("author", T.StringType()),
        T.StructField("raw_quote", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)


def _quotes_of_page(page_id: int, html: str) -> Iterator[dict]:
    return ({"page_id": page_id, **rec} for rec in quote_blocks(html))


def extract_quote_blocks(pages: DataFrame) -> DataFrame:
    """page_id, position, author, raw_quote (as on the page) and tags of every quote block."""
    prepared = pages.where(F.col("html").isNotNull() & F.col("html").contains("quote")).select("page_id", "html")
    return records_of_pages(prepared, _quotes_of_page, QUOTE_SCHEMA)


# ---------------------------------------------------------------- links

def _next_link_of(root: Node) -> str | None:
    for e in root.elements():
        if e.tag == "li" and e.has_class("next"):
            for a in e.child_elements("a"):
                if "href" in a.attrs:
                    return a.attrs["href"]
    return None


def next_link(html: str) -> str | None:
    """``href`` of the first ``a`` directly in an ``li`` with class exactly ``next``."""
    return _next_link_of(parse_html(html))


def resolve(base: str, href: str | None) -> str | None:
    """``href`` made absolute against ``base`` by standard relative-reference rules."""
    if href is None:
        return None
    try:
        return urljoin(base, href.strip())
    except ValueError:  # no address at all, such as one with an open bracket
        return None


def host_of(url: str | None) -> str | None:
    """The host name of a URL, None for a malformed one."""
    try:
        return None if url is None else urlsplit(url).hostname
    except ValueError:
        return None


LINK_SCHEMA = T.StructType(
    [
        T.StructField("src_page_id", T.LongType()),
        T.StructField("src_url", T.StringType()),
        T.StructField("dst_url", T.StringType()),
        T.StructField("dst_host", T.StringType()),
    ]
)


def _link_of_page(page_id: int, url: str | None, html: str) -> Iterator[dict]:
    dst = resolve(url, next_link(html))
    if dst is not None:
        yield {"src_page_id": page_id, "src_url": url, "dst_url": dst, "dst_host": host_of(dst)}


def extract_next_links(pages: DataFrame) -> DataFrame:
    """src_page_id, src_url, dst_url (absolute) and dst_host of each page's next link."""
    prepared = pages.where(F.col("html").isNotNull() & F.col("html").contains("next")).select("page_id", "url", "html")
    return records_of_pages(prepared, _link_of_page, LINK_SCHEMA)


# ---------------------------------------------------------------- quote pages (one parse, both records)

QUOTE_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("dst_url", T.StringType()),
        T.StructField("dst_host", T.StringType()),
        T.StructField("quotes", T.ArrayType(T.StructType([f for f in QUOTE_SCHEMA.fields if f.name != "page_id"]))),
        T.StructField("details", T.ArrayType(T.StructType([T.StructField("url", T.StringType()), T.StructField("host", T.StringType())]))),
    ]
)


def _quote_page(page_id: int, url: str | None, html: str) -> Iterator[dict]:
    root = parse_html(html)
    dst = resolve(url, _next_link_of(root))
    yield {"page_id": page_id, "url": url, "dst_url": dst, "dst_host": host_of(dst),
           "quotes": _quote_blocks_of(root),
           "details": [{"url": link, "host": host_of(link)} for link in _detail_links_of(root, url)]}


def extract_quote_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, the absolute next link (dst_url, dst_host), all quote blocks and their detail links, in one parse."""
    prepared = pages.where(F.col("html").isNotNull()).select("page_id", "url", "html")
    return records_of_pages(prepared, _quote_page, QUOTE_PAGE_SCHEMA)
