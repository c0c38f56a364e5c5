"""Extract the main text of web pages by comparing each page with a neighbour of its site.

A page's lines are its blocks of text.  The page with the nearest URL path on the same host usually
has the same template, so lines that both share, aligned by their longest common subsequence, are
template and go.  A marked article is the author's own text and stays even where another page
repeats it; what the markup names as menu, advert, comment and the like goes even where it is unique.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, field
from html import unescape
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# A tag, comment or quoted value that is never closed takes the rest of the page, as in browsers.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|canvas)\b[^>]*+>.*?(?:</\1\s*>|\Z)|<!\[CDATA\[|<[!?][^>]*+(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+(?:"|\Z)|=\s*+'[^']*+(?:'|\Z)|[^>])*+)(?:>|\Z)|([^<]+|<)""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""(class|id|role|style|hidden|itemprop)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = frozenset("nav footer aside form button select textarea dialog menu head title".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog form menu menubar".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe "
    "subscription signup login sidebar widget widgets related recommended share sharing social breadcrumb breadcrumbs menu nav navbar navigation footer masthead "
    "pagination pager comments comment commentlist respond disqus toolbar".split()
)
MAIN_NAMES = re.compile(r"\b(?:articleBody|article-body|article-content|post-content|entry-content|post-body|main-content)\b")
#: Whether a line is in a marked article, elsewhere on the page, or in something that isn't text of its own.
ARTICLE, PAGE, OTHER = 2, 1, 0


def role_of(tag: str, attributes: str, in_article: bool) -> int | None:
    """What an element's markup says of its text; None if nothing."""
    if tag in ("article", "main"):
        return ARTICLE
    if tag in ASIDE or tag == "header" and not in_article:
        return OTHER
    if not attributes.strip():
        return None
    named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    role, names = named.get("role", "").lower(), f"{named.get('class', '')} {named.get('id', '')}"
    if "hidden" in named or re.search(r"display\s*:\s*none", named.get("style", "")) or role in ASIDE_ROLES:
        return OTHER
    if role == "main" or MAIN_NAMES.search(names + " " + named.get("itemprop", "")):
        return ARTICLE
    return OTHER if tag != "body" and not ASIDE_NAMES.isdisjoint(re.split(r"[\s_-]+", names.lower())) else None


def page_lines(html: str) -> tuple[list[str], list[int]]:
    """The blocks of text of a page, white space made single, and the role of each."""
    lines, roles, parts = [], [], []
    open_roles: list[tuple[str, int]] = [("", PAGE)]  # elements that set a role
    depth: dict[str, int] = defaultdict(int)  # unclosed elements of a name inside the last of those

    def end_line() -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            lines.append(text)
            roles.append(open_roles[-1][1])
        parts.clear()

    for token in TOKEN.finditer(html):
        closing, tag, attributes, text = token[2], token[3], token[4], token[5]
        if text:
            parts.append(text)
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            end_line()
        if tag in EMPTY:
            continue
        if closing:
            if tag == open_roles[-1][0] and not depth[tag]:
                end_line()
                open_roles.pop()
                depth.clear()
            elif tag in ("article", "main", "body") and any(tag == t for t, _ in open_roles):
                while open_roles.pop()[0] != tag:  # what it holds was never closed
                    pass
                depth.clear()
            elif depth[tag]:
                depth[tag] -= 1
            continue
        role, now = role_of(tag, attributes, open_roles[-1][1] == ARTICLE), open_roles[-1][1]
        if tag in ("article", "main") and now == OTHER and open_roles[-1][0] not in ("aside", "div", "section"):
            open_roles = open_roles[:1]  # a menu that was never closed ends here
            now = PAGE
        if role is not None and role != now and now != OTHER:
            end_line()
            open_roles.append((tag, role))
            depth.clear()
        elif tag == open_roles[-1][0]:
            depth[tag] += 1
    end_line()
    return lines, roles


def common_lines(a: Sequence[Hashable], b: Sequence[Hashable]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    Works on the pairs of equal lines only (Hunt and Szymanski), which are few for two pages.
    """
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    ends: list[int] = []  # the smallest end in b of a common subsequence of each length
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                chains.append(chain)
            elif j < ends[k]:
                ends[k], chains[k] = j, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


@dataclass
class Page:
    """A distinct list of lines of a host, and the rows that have it one after another."""

    host: str
    path: str
    lines: list[str]
    roles: list[int]
    rows: list[tuple] = field(default_factory=list)


def nearest(page: Page, before: Page | None, after: Page | None) -> list[str]:
    """The lines of the neighbour on the same host whose path begins most like the page's."""
    shared = lambda other: len(commonprefix([page.path, other.path]))
    near = [other for other in (before, after) if other and other.host == page.host]
    return max(near, key=shared).lines if near else []


def main_lines(page: Page, other: list[str]) -> tuple[str, int]:
    """The page's main text, and how many lines it shares with the other page and loses."""
    gone = {i for i in common_lines(page.lines, other) if page.roles[i] != ARTICLE}
    main = ARTICLE if ARTICLE in page.roles else PAGE
    return " ".join(line for i, line in enumerate(page.lines) if i not in gone and page.roles[i] == main), len(gone)


def main_text(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``id, url, text, n_chars, n_shared_lines`` for every row of ``pages``.

    ``text`` joins the lines that remain by blanks and is empty for a null or empty page;
    ``n_shared_lines`` counts lines shared with the neighbour and deleted.  If a page marks an
    article, its text is the main text.  Pages without a URL are each other's neighbours.  Repeated
    pages are no help to each other: neighbours with the same lines throughout are passed over.

    All pages are sorted by host and path once, over as many tasks as it takes; each task then holds
    three pages at a time.  Where a large host is cut between tasks, the pages on both sides of the
    cut have a neighbour on their own side only.
    """
    host = F.coalesce(F.lower(F.regexp_extract(f"`{url}`", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    path = F.coalesce(F.regexp_replace(f"`{url}`", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//[^/?#]*", ""), F.lit(""))
    rows = pages.select(F.col(f"`{id}`").alias("id"), F.col(f"`{url}`").alias("url"), F.col(f"`{html}`").alias("html"), host.alias("host"), path.alias("path"))
    schema = StructType([*rows.schema.fields[:2], *StructType.fromDDL("text string, n_shared_lines long")])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Page | None]:
        """Pages in order, those with the same lines together; None at the end."""
        page = None
        for batch in batches:
            for row in zip(*batch.columns):
                key, url, html, host, path = (x.as_py() for x in row)
                lines, roles = page_lines(html or "")
                if page is None or (page.host, page.lines, page.roles) != (host, lines, roles):
                    if page:
                        yield page
                    page = Page(host, path, lines, roles)
                page.rows.append((key, url))
        if page:
            yield page
            yield None

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = page = None
        for after in runs(batches):
            if page:
                text, shared = main_lines(page, nearest(page, before, after))
                for a in range(0, len(page.rows), 1000):
                    some = zip(*((*row, text, shared) for row in page.rows[a : a + 1000]))
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(some, kinds)], schema.names)
            before, page = page, after

    kinds = [to_arrow_type(f.dataType) for f in schema.fields]
    out = rows.repartitionByRange("host", "path", "id").sortWithinPartitions("host", "path", "id").mapInArrow(compare, schema)
    return out.select(F.col("id").alias(id), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"), "n_shared_lines")
