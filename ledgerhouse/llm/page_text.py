"""The main text of web pages, found by comparing pages with their neighbours.

Each page is compared with the page of the same host whose URL is nearest in path order.
Their lines are aligned by longest common subsequence; what both share is the
site's, not the page's.  Markup then has the last word where it is plain: lines
in menus, footers, adverts, forms and the like always go, and lines inside
an ``article`` or ``main`` element always stay, since pages may well quote or mirror one another.
"""

import hashlib
import re
from bisect import bisect_left
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhouse.sources.scratch import stored
from ledgerhouse.sources.tables import read_table

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_MAIN = frozenset(["article", "main"])
_NEVER = frozenset("head script style noscript template iframe object svg canvas nav footer aside form button select textarea dialog menu".split())
#: Whole class names, ids and roles, apart from a number at their end, that mark an element as no part of the article.
_MARKED = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies footer masthead menu nav navbar"
    " navigation newsletter notice popup promo related search share sharing sidebar social sponsor sponsored toolbar"
    " site-header site-footer site-nav main-menu comment-list comments-area cookie-banner cookie-notice share-buttons related-posts ad-container".split()
)
#: Standings of a line: in an article, in one that a class calls something else, open, in a part marked by its class, and in one marked by its element.
_ARTICLE, _DOUBTFUL, _OPEN, _MARKED_PART, _NO_TEXT = 2, 1, 0, -1, -2
#: Elements that a new one of the same kind closes, inside the nearest of the given elements.
_ITEMS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}


class _Lines(HTMLParser):
    """Blocks of text with their standing."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines, self.text, self.open = [], [], []  # open: (tag, standing) of each element around

    def _standing(self):
        return self.open[-1][1] if self.open else 0

    def _end_line(self):
        if line := " ".join("".join(self.text).split()):
            self.lines.append((line, self._standing()))
        self.text = []

    def _close(self, tag, inside=frozenset()):
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if self.open[k][0] in inside:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            if tag == "hr":
                self._end_line()
            return
        if tag not in _INLINE:
            self._end_line()
            self._close("p", _MAIN | _NEVER | {"div", "section", "td", "li", "body"})
            if tag in _ITEMS:
                self._close(tag, _ITEMS[tag])
        around = self._standing()
        names = (re.sub(r"[-_]?\d+$", "", name) for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split())
        marked = not _MARKED.isdisjoint(names)
        if tag in _NEVER or any(k == "hidden" for k, _ in attrs) or (tag == "header" and around == _OPEN):
            around = _NO_TEXT
        elif tag in _MAIN and around != _NO_TEXT:
            # Reader comments may be articles too, so one that a class calls something else only counts if there is no other.
            around = _DOUBTFUL if marked or around in (_MARKED_PART, _DOUBTFUL) else _ARTICLE
        elif marked and around != _NO_TEXT and tag not in ("html", "body"):
            around = _MARKED_PART
        if tag in _INLINE and around != self._standing():
            self._end_line()
        self.open.append((tag, around))

    def handle_endtag(self, tag):
        if tag in _VOID:
            return
        before = self._standing()
        # A stray end tag inside an article does not end the article.
        inside = _MAIN | _NEVER if tag not in _MAIN | _NEVER and tag not in ("html", "body") else frozenset()
        here = len(self.open)
        while here and self.open[here - 1][0] != tag and self.open[here - 1][0] not in inside:
            here -= 1
        if here and self.open[here - 1][0] == tag:
            if tag not in _INLINE or (self.open[here - 2][1] if here > 1 else 0) != before:
                self._end_line()
            if tag in _INLINE:
                del self.open[here - 1]
            else:
                del self.open[here - 1 :]
        elif tag not in _INLINE:
            self._end_line()

    def handle_data(self, data):
        self.text.append(data)

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)


def page_lines(html):
    """[(text, standing)] of a page's blocks, in order."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser._end_line()
    return parser.lines


def common_lines(a, b):
    """Places in ``a`` of a longest common subsequence with ``b``."""
    where = {}
    for j, x in enumerate(b):
        where.setdefault(x, []).append(j)
    tops, ends, chain = [], [], []
    for i, x in enumerate(a):
        for j in reversed(where.get(x, ())):
            at = bisect_left(tops, j)
            chain.append((i, ends[at - 1] if at else -1))
            tops[at : at + 1], ends[at : at + 1] = [j], [len(chain) - 1]
    found, k = [], ends[-1] if ends else -1
    while k >= 0:
        i, k = chain[k]
        found.append(i)
    return found[::-1]


def main_text(lines, shared):
    """The page's own blocks, joined by blank lines."""
    best, shared = max((standing for _, standing in lines), default=_OPEN), set(shared or ())
    return "\n\n".join(t for i, (t, standing) in enumerate(lines) if standing == best and (best > _OPEN or (best == _OPEN and i not in shared)))


def _hashed(batches):
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            some = batch.slice(i, 256)
            lines = [[int.from_bytes(hashlib.blake2b(t.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True) for t, _ in page_lines(h)] for h in some.column("html").to_pylist()]
            yield pa.record_batch({"page_id": some.column("page_id"), "host": some.column("host"), "path": some.column("path"), "lines": pa.array(lines, pa.list_(pa.int64()))})


def _compared(batches):
    """Line numbers that a page shares with the nearer of its neighbours; with a mirror page it shares nothing."""

    def near(path, other):
        a, b = path.split("/"), other.split("/")
        return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    for batch in batches:
        shared = []
        for row in batch.to_pylist():
            others = [o for o in (row["before"], row["after"]) if o and o["host"] == row["host"] and o["lines"] != row["lines"]]
            others.sort(key=lambda o: -near(row["path"], o["path"]))
            shared.append(common_lines(row["lines"], others[0]["lines"]) if others else [])
        yield pa.record_batch({"page_id": batch.column("page_id"), "shared": pa.array(shared, pa.list_(pa.int32()))})


def _texts(batches):
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            some = batch.slice(i, 256)
            texts = [main_text(page_lines(h), s) for h, s in zip(some.column("html").to_pylist(), some.column("shared").to_pylist())]
            yield pa.record_batch({"page_id": some.column("page_id"), "url": some.column("url"), "text": pa.array(texts, pa.string())})


def neighbours(rows: DataFrame, order, columns) -> DataFrame:
    """``rows`` with structs ``before`` and ``after``: the rows next to each in the order of unique ``order`` columns.

    Rows are sorted over all tasks, so no group of them ends up in one; only
    the rows at each partition's ends are looked up across its border.
    """
    part = F.spark_partition_id()
    dealt = stored(rows.repartitionByRange(*order).withColumn("part", part))
    row, inside = F.struct(*columns), Window.partitionBy("part").orderBy(*order)
    ends = dealt.groupBy("part").agg(F.min(F.struct(*order, row.alias("row"))).alias("first"), F.max(F.struct(*order, row.alias("row"))).alias("last"))
    along = Window.orderBy("part")  # one row per partition
    ends = ends.select("part", F.lag("last.row").over(along).alias("end_before"), F.lead("first.row").over(along).alias("start_after"))
    beside = dealt.withColumns({"before": F.lag(row).over(inside), "after": F.lead(row).over(inside)}).join(ends, "part")
    return beside.withColumns({"before": F.coalesce("before", "end_before"), "after": F.coalesce("after", "start_after")}).drop("end_before", "start_after", "part")


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every page; ``text`` is empty if there is none.

    Needs a unique ``page_id``, a ``url`` and ``html``.  White space inside a block becomes one
    space and blocks are joined by a blank line.  A page without a URL, or
    alone on its host, is judged by its markup; a NULL html is an empty page.
    """
    site = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)", 2)
    placed = pages.select("page_id", F.lower(site).alias("host"), path.alias("path"), "html")
    # Stored, because dealing rows out by range reads them twice.
    lines = stored(placed.mapInArrow(_hashed, "page_id long, host string, path string, lines array<long>").where("host <> ''"))
    beside = neighbours(lines, ["host", "path", "page_id"], ["host", "path", "lines"])
    shared = stored(beside.mapInArrow(_compared, "page_id long, shared array<int>").where(F.size("shared") > 0))
    joined = pages.select("page_id", "url", "html").join(shared.hint("merge"), "page_id", "left")
    return joined.mapInArrow(_texts, "page_id long, url string, text string")


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of the whole ``pages`` table."""
    texts = extracted(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
