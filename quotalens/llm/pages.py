"""Extract the main text of web pages by comparing each with its nearest neighbours.

A page becomes a sequence of text blocks. Pages are sorted by host and URL, and each is compared
with the ones before and after it on its host: blocks that two pages have in the same order (their
longest common subsequence) belong to the site's template and are deleted. Blocks inside a page's
article are protected, since articles may repeat each other's sentences. What markup names as
menus, notices, adverts, forms or comments never becomes a block.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quotalens.llm.text import slices

#: Elements whose content is never main text.
SKIPPED = frozenset("nav header footer aside form script style noscript template button select textarea iframe svg canvas object dialog menu head".split())
RAW = r"script|style|noscript|template|textarea|iframe|svg"
#: Words in a class, id or role that mark boilerplate.
MARKED = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|sidebar|side|"
                    r"menu|nav\w*|breadcrumbs?|header|footer|masthead|comments?|respond|reply|replies|related|recommended|share|social|login|search|"
                    r"complementary|contentinfo|disqus\w*|toolbar|widget)(?:$|[\s_-])", re.I)
MAIN = re.compile(r"(?:^|[\s_-])(?:article|main|content|post|story|entry)(?:$|[\s_-])", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time "
                   "tt u var wbr".split())
TOKEN = re.compile(rf"<!--.*?(?:-->|$)|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|$)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>",
                   re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Bits of the table from which a common subsequence is read; longer pages are halved first.
TABLE_BITS = 1 << 26


def blocks(source: str) -> list[tuple[str, bool]]:
    """(text, inside an article) of each block outside boilerplate, in page order."""
    found, text, open_tags = [], [], []
    skipped = main = 0

    def close_block() -> None:
        if text:
            line = " ".join(html.unescape("".join(text)).split())
            if line:
                found.append((line, main > 0))
            text.clear()

    def leave(k: int) -> None:
        nonlocal skipped, main
        for _, skip, inside in open_tags[k:]:
            skipped, main = skipped - skip, main - inside
        del open_tags[k:]

    at = 0
    for token in TOKEN.finditer(source):
        if not skipped and token.start() > at:
            text.append(source[at: token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close_block()
        elif tag == "br":
            text.append(" ")
        if tag in VOID or token["attrs"].endswith("/"):
            continue
        if token["end"]:
            place = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag), None)
            if place is not None:
                leave(place)
            continue
        names = " ".join(a or b or c for a, b, c in NAMES.findall(token["attrs"]))
        inside = tag in ("article", "main") or tag in ("div", "section") and bool(MAIN.search(names))
        skip = tag in SKIPPED or tag not in ("html", "body", "article", "main") and bool(MARKED.search(names))
        if skip:
            close_block()
        open_tags.append((tag, skip, inside))
        skipped, main = skipped + skip, main + inside
    if not skipped and at < len(source):
        text.append(source[at:])
    close_block()
    return found


def _rows(a: list[str], b: list[str]) -> Iterator[int]:
    """For each beginning of b, a number whose zeros among the lowest i bits count the lines that
    a[:i] has in common with it."""
    places: dict[str, int] = {}
    for i, line in enumerate(a):
        places[line] = places.get(line, 0) | 1 << i
    every = row = (1 << len(a)) - 1
    for line in b:
        hit = row & places.get(line, 0)
        row = ((row + hit) | (row - hit)) & every
        yield row


def _zeros(row: int, n: int) -> list[int]:
    """How many of the lowest i bits are zero, for i from 0 to n."""
    return list(accumulate((bit == "0" for bit in reversed(f"{row:0{n}b}")), initial=0)) if n else [0]


def common_places(a: list[str], b: list[str]) -> set[int]:
    """Places in a of a longest common subsequence of a and b."""
    in_a, in_b = set(a), set(b)
    at, b = [i for i, line in enumerate(a) if line in in_b], [line for line in b if line in in_a]
    a = [a[i] for i in at]
    if not a:
        return set()
    if len(a) * len(b) > TABLE_BITS and len(b) > 1:
        half = len(b) // 2
        *_, head = _rows(a, b[:half])
        *_, tail = _rows(a[::-1], b[half:][::-1])
        sums = [x + y for x, y in zip(_zeros(head, len(a)), reversed(_zeros(tail, len(a))))]
        cut = sums.index(max(sums))
        found = common_places(a[:cut], b[:half]) | {cut + i for i in common_places(a[cut:], b[half:])}
        return {at[i] for i in found}
    rows, found = [(1 << len(a)) - 1, *_rows(a, b)], set()
    i, j = len(a) - 1, len(b)
    while i >= 0 and j > 0:
        if rows[j] >> i & 1:
            i -= 1
        else:
            j -= 1
            if rows[j] >> i & 1:
                found.add(at[i])
                i -= 1
    return found


def own_text(page: list[tuple[str, bool]], neighbours: list[list[tuple[str, bool]]]) -> str:
    """The page's text without the template it shares with its neighbours."""
    lines = [line for line, _ in page]
    template = set()
    for neighbour in neighbours:
        shared = common_places(lines, [line for line, _ in neighbour])
        if len(shared) < len(lines):        # else it is the same page under another URL
            template |= shared
    return "\n".join(line for k, (line, inside) in enumerate(page) if inside or k not in template)


def neighbouring_pages(pages: DataFrame, parts: int) -> DataFrame:
    """Sort pages by host, path, rest of the URL and page_id: (part, guest, host, key, page_id, url, html).

    Pages go to ranges of that order, however many of them a host has. The first and the last page of
    a range are also sent, as guests, to the range before and after it, so every page has its
    neighbours in its own range.
    """
    piece = lambda k: F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)(.*)", k)
    keyed = (pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
             .withColumn("host", F.lower(piece(1)))
             .withColumn("key", F.concat_ws("\0", "host", piece(2), piece(3), F.lpad(F.coalesce(F.col("page_id").cast("string"), F.lit("")), 20, " "))))
    # One row for each range.
    ranges = (keyed.select("key").repartitionByRange(parts, "key").select("key", F.spark_partition_id().alias("part"))
              .groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("first").collect())
    first, last = (F.array(*[F.lit(r[c]) for r in ranges]).cast("array<string>") for c in ("first", "last"))
    part = F.col("part")
    place = lambda to, guest: F.struct(to.alias("part"), F.lit(guest).alias("guest"))
    places = F.array(place(part, False), F.when((F.get(first, part - 1) == F.col("key")) & (part > 1), place(part - 1, True)),
                     F.when((F.get(last, part - 1) == F.col("key")) & (part < len(ranges)), place(part + 1, True)))
    return (keyed.withColumn("part", F.size(F.filter(first, lambda low: low <= F.col("key"))))
            .select("host", "key", "page_id", "url", "html", F.explode(F.array_compact(places)).alias("at"))
            .select("at.part", "at.guest", "host", "key", "page_id", "url", "html")
            .repartition("part").sortWithinPartitions("part", "key"))


def extract_pages(pages: DataFrame, parts: int | None = None) -> DataFrame:
    """The main text of every page: (page_id, url, text).

    pages: page_id, url and html; other columns are ignored. Character references are decoded,
    white space inside a block becomes one blank, and blocks are joined by a line feed. Null and empty
    pages have an empty text. Pages without a URL form a host of their own; repeated rows each
    get a row. A page alone on its host keeps all its blocks, and every page keeps its whole article.
    """
    parts = parts or 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])
        group, before, waiting = None, [], None     # a page waits for the one after it

        def rows(page: tuple, neighbours: list) -> list[dict]:
            page_id, url, found, guest = page
            return [] if guest else [{"page_id": page_id, "url": url, "text": own_text(found, neighbours)}]

        for batch in batches:
            for some in slices(batch, "html"):
                out = []
                for page_id, url, source, guest, *here in zip(*(some.column(c).to_pylist() for c in ("page_id", "url", "html", "guest", "part", "host"))):
                    page = (page_id, url, blocks(source or ""), guest)
                    if waiting:
                        out += rows(waiting, before + ([page[2]] if here == group else []))
                    before = [waiting[2]] if waiting and here == group else []
                    group, waiting = here, page
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
        if waiting:
            yield pa.RecordBatch.from_pylist(rows(waiting, before), schema=schema)

    return (neighbouring_pages(pages, parts).select("page_id", "url", "html", "guest", "part", "host")
            .mapInArrow(compare, "page_id long, url string, text string"))
