"""Main text of web pages: markup decides where it is clear, differencing similar pages elsewhere.

A page is cut into lines of text, each from the article, from a part that is never main text
(menus, footers, adverts, forms, comments and the like), or open.  Pages are put in the order
of host, URL path and query, so each stands beside the page with the nearest URL.  Their lines are
aligned by longest common subsequence, and lines that both pages share outside the article
are template text and go.  What is left is the article or, on a page that marks none, the
open lines.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ENCLOSED lines are from an article inside an element that is usually beside the main text.
ARTICLE, ENCLOSED, OPEN = 2, 1, 0

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|title|svg|iframe|textarea)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
#: Elements that end a line of text.
_BLOCKS = frozenset("""address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2
h3 h4 h5 h6 head header hr html li main nav ol p pre section table tbody td tfoot th thead tr ul""".split())
#: Elements that hold no main text.
_ASIDE = frozenset("nav footer aside form button select dialog head menu".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_NAMED = re.compile(r"(?:class|id|role|aria-label)\s*=\s*[\"']?([^\"'>]*)", re.I)
#: Names in an element's class, id or role that mark it as something beside the main text.
_BESIDE_WORD = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|menu|modal"
                r"|nav\w*|newsletter|notice|popup|promo\w*|related|replies|search|share|sidebar|social|sponsor\w*|subscribe|widget)")
#: A whole name counts, not a part: "comment-list" does, "with-comments" and "no-sidebar" do not.
_BESIDE = re.compile(rf"(?:^|\s){_BESIDE_WORD}(?:[_-]+(?:{_BESIDE_WORD}|area|bar|body|box|form|items?|links?|list|posts?|section|\d+))*(?=$|\s)", re.I)
_SPACE = re.compile(r"\s+")


def page_lines(page: str | None) -> list[tuple[int, str]]:
    """The lines of text of a page outside menus and the like, each with ARTICLE, ENCLOSED or OPEN."""
    lines: list[tuple[int, str]] = []
    held: list[str] = []
    stack: list[tuple[str, bool, int]] = []  # element, beside the main text, kind of its lines
    beside, article = False, OPEN

    def end_line() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(held))).strip()
        held.clear()
        if text:
            lines.append((article, text))

    at, page = 0, page or ""
    for found in _MARKUP.finditer(page):
        if not beside:
            held.append(page[at:found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if name == "br":
            held.append(" ")
        if name in _BLOCKS or name in _ASIDE:
            end_line()
        if found[2]:
            if any(x[0] == name for x in stack):
                while stack.pop()[0] != name:
                    pass
                _, beside, article = stack[-1] if stack else ("", False, OPEN)
        elif name not in _VOID and not found[4].endswith("/"):
            if name in ("p", "li") and stack and stack[-1][0] == name:
                stack.pop()  # the end tag may be left out
                _, beside, article = stack[-1] if stack else ("", False, OPEN)
            named = " ".join(_NAMED.findall(found[4]))
            beside = beside or name in _ASIDE or (name == "header" and not article) or (
                name not in ("html", "body", "main", "article") and bool(_BESIDE.search(named)))
            if name in ("article", "main") and not (beside and _BESIDE.search(named)):
                article = ENCLOSED if beside or article == ENCLOSED else ARTICLE
                beside = False
            stack.append((name, beside, article))
    if not beside:
        held.append(page[at:])
    end_line()
    return lines


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of both lists."""
    places = defaultdict(list)
    for j in range(len(b) - 1, -1, -1):
        places[b[j]].append(j)
    ends: list[int] = []
    chains: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(a):
        for j in places.get(line, ()):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            else:
                ends[k], chains[k] = j, chain
    shared, chain = set(), chains[-1] if chains else None
    while chain:
        shared.add(chain[0])
        chain = chain[1]
    return shared


def main_text(lines: list[tuple[int, str]], neighbour: list[tuple[int, str]] | None) -> str:
    """The page's main text, given the lines of the page with the nearest URL."""
    shared = shared_lines([t for _, t in lines], [t for _, t in neighbour]) if neighbour else ()
    own = [(kind, text) for i, (kind, text) in enumerate(lines) if kind != OPEN or i not in shared]
    best = max((kind for kind, _ in own), default=OPEN)
    return " ".join(text for kind, text in own if kind == best)


def _common(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "_part", "_host", "_path", "_own", "_html")))

    def results() -> Iterator[tuple]:
        before, copies = None, []
        for row in rows():
            here = (*row[:6], page_lines(row[6]))
            if copies and here[2:5] != copies[0][2:5]:
                yield from finished(before, copies, here)
                before, copies = copies[0], []
            copies.append(here)
        if copies:
            yield from finished(before, copies, None)

    def finished(before: tuple | None, copies: list[tuple], after: tuple | None) -> Iterator[tuple]:
        near = [x for x in (before, after) if x and x[2:4] == copies[0][2:4]]
        nearest = max(near, key=lambda x: _common(x[4], copies[0][4]), default=None)
        for page_id, url, *_, own, lines in copies:
            if own:
                text = main_text(lines, nearest and nearest[6])
                yield page_id, url, text, len(text)

    def batch_of(part: list[tuple]) -> pa.RecordBatch:
        types = pa.int64(), pa.string(), pa.string(), pa.int64()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names=["page_id", "url", "text", "n_chars"])

    part: list[tuple] = []
    for result in results():
        part.append(result)
        if len(part) == 500:
            yield batch_of(part)
            part = []
    if part:
        yield batch_of(part)


def _in_parts(keyed: DataFrame) -> DataFrame:
    """The pages in parts by host, path and id; each part also has the pages next to it, which are not its own."""
    parts = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ["_host", "_path", "_id"]
    keys = keyed.select(key)
    sample = sorted(tuple(r) for r in keys.orderBy(F.xxhash64(*key), *key).limit(30 * parts).collect())
    bounds = sorted(set(sample[::max(1, -(-len(sample) // parts))][1:]))
    urls = sorted({b[:2] for b in bounds})
    # Even slots lie between the URLs at which parts begin, odd ones hold such a URL.
    slot = F.udf(lambda host, path: bisect_left(urls, (host, path)) + bisect_right(urls, (host, path)), "int")
    first = keys.groupBy("_host", "_path").agg(F.min("_id").alias("_id"))
    ends = first.groupBy(slot("_host", "_path").alias("slot")).agg(F.min(F.struct(*key)).alias("low"), F.max(F.struct(*key)).alias("high"))
    around = sorted({tuple(page) for r in ends.collect() for page in (r.low, r.high)})
    beside = set()
    for part, bound in enumerate(bounds, 1):
        at = bisect_left(around, bound[:2])
        beside.update((*page, part) for page in around[max(at - 1, 0):at + 1])
        beside.update((*page, part - 1) for page in around[at:at + 2])
    part = F.udf(lambda *page: bisect_right(bounds, page), "int")
    own = keyed.withColumn("_part", part(*key)).withColumn("_own", F.lit(True))
    if beside:
        others = keyed.sparkSession.createDataFrame(sorted(beside), "_host string, _path string, _id long, _part int")
        own = own.unionByName(keyed.join(F.broadcast(others), key).withColumn("_own", F.lit(False)))
    return own.repartitionById(len(bounds) + 1, "_part").sortWithinPartitions("_part", *key, "_own")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: page_id, url, text and n_chars (its code points).

    White space within a line becomes one space, and lines are joined by one space.  A null
    or empty page has an empty text.  Copies of a URL, and pages without one, are not
    paired with each other, so they lose nothing to each other.  Other columns are ignored.
    """
    url = F.coalesce(F.lower(url_col), F.lit(""))
    host = F.regexp_replace(F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1), r"^(www|m)\.", "")
    path = F.regexp_extract(url, r"^(?:(?:[a-z][a-z0-9+.-]*:)?//[^/?#]*)?([^#]*)", 1)
    keyed = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         host.alias("_host"), path.alias("_path"), F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("_id"),
                         F.col(html_col).alias("_html"))
    return _in_parts(keyed).mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
