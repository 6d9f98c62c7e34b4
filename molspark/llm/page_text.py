"""The main text of web pages.

A page is read as lines: the text of each block element, with character references decoded and white space made single.
Lines in menus, page headers, footers, sidebars, notices, adverts, forms and comments are left out by their elements. Each
page is then compared with the nearest different addresses on its host, before and after its own: their lines are aligned by
longest common subsequence, and what they share is the site's frame and is deleted. Where a page marks its articles, only
their lines are compared, and an article is deleted as a whole, where both neighbours repeat it: inside its own article a page
may share lines with others.

Pages are dealt into ranges of addresses and read in that order, so a host of any size is spread over tasks. The pages at the
borders of a range go to the next one too, so neighbours are the same however many ranges there are.
"""

from __future__ import annotations

import html
import pickle
import re
import tempfile
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKENS = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|svg|textarea|title)\b.*?(?:</\1\s*>|$)|</?[a-zA-Z][^<>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^<>\"']*)*>|<[!?][^>]*>", re.S | re.I)
NAME = re.compile(r"</?([a-zA-Z][a-zA-Z0-9]*)")
MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that close when another of their kind opens.
LOOSE = set("p li dt dd tr td th option".split())
FRAME = set("nav footer aside form button select dialog menu iframe head".split())
ARTICLE = set("article main".split())
#: Words of class, id or role names that mark the frame of a page.
FRAME_WORDS = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs sidebar footer "
    "cookie cookies consent notice notices popup modal newsletter subscribe share sharing social comment comments respond related contentinfo complementary search".split()
)
WORD = re.compile(r"[a-z]+").findall


#: Elements whose ids and classes say nothing about what they hold: the page's own, and headings, which are named for their text.
UNNAMED = {"html", "body", "article", "main", "h1", "h2", "h3", "h4", "h5", "h6"}
COMMENTS = {"comment", "comments"}
SITE = itemgetter("part", "host")
ADDRESS = itemgetter("part", "host", "path")
#: Bytes of pages of one address that wait in memory.
WAITING = 32_000_000


def page_lines(page: str) -> tuple[list[str], bool]:
    """The lines of a page outside its frame, and whether they are those of a marked article."""
    lines, _, marked = article_lines(page)
    return lines, marked


def article_lines(page: str) -> tuple[list[str], list[int], bool]:
    """The lines of a page outside its frame, the number of the article that holds each, and whether any is marked."""
    lines: dict[bool, list[tuple[str, int]]] = {True: [], False: []}
    text: list[str] = []
    open_tags: list[tuple[str, bool, int]] = []  # name, in the frame, number of the article or 0
    frame = marked = False
    article = articles = 0

    def end_line() -> None:
        if text and (line := " ".join(html.unescape("".join(text)).split())) and not frame:
            lines[article > 0].append((line, article))
        text.clear()

    at = 0
    for token in TOKENS.finditer(page):
        text.append(page[at : token.start()])
        at = token.end()
        tag = token[0]
        if not (name := NAME.match(tag)) or token[1]:
            continue
        name = name[1].lower()
        if name == "br":
            text.append(" ")
        if name not in INLINE:
            end_line()
        if name in VOID or tag.endswith("/>") and name not in ("p", "div"):
            continue
        if tag[1] == "/" or name in LOOSE and open_tags and open_tags[-1][0] == name:
            place = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            # An inline element's end closes no block that was opened inside it.
            if place is not None and (name not in INLINE or all(x[0] in INLINE for x in open_tags[place:])):
                if open_tags[place][1] != frame or open_tags[place][2] != article:
                    end_line()
                del open_tags[place:]
                _, frame, article = open_tags[-1] if open_tags else ("", False, 0)
        if tag[1] != "/":
            words = {word for mark in MARK.findall(tag) for word in WORD(mark.lower())} if "=" in tag else set()
            inside = frame or name in FRAME or name == "header" and not article or name not in UNNAMED and bool(words & FRAME_WORDS) or name == "article" and bool(words & COMMENTS)
            if inside != frame:
                end_line()
            if name in ARTICLE:
                articles += 1
                article = articles
            frame = inside
            marked = marked or article > 0 and not frame
            open_tags.append((name, frame, article))
    text.append(page[at:])
    end_line()
    return [line for line, _ in lines[marked]], [number for _, number in lines[marked]], marked


def common_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in `own` of a longest common subsequence with `other`; one bit for each own line."""
    places: dict[str, int] = {}
    for i, line in enumerate(own):
        places[line] = places.get(line, 0) | 1 << i
    free = full = (1 << len(own)) - 1
    steps = [free]
    for line in other:
        at = places.get(line, 0) & free
        free = (free + at | free & ~at) & full
        steps.append(free)
    found, i, j = set(), len(own) - 1, len(other)
    while i >= 0 and j > 0:
        if steps[j] >> i & 1:
            i -= 1
        elif not steps[j - 1] >> i & 1:
            j -= 1
        else:
            found.add(i)
            i, j = i - 1, j - 1
    return found


@F.pandas_udf(T.StructType().add("lines", T.ArrayType(T.StringType())).add("articles", T.ArrayType(T.IntegerType())).add("marked", T.BooleanType()))
def read_page(pages: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([article_lines(page) for page in pages], columns=["lines", "articles", "marked"])


def frame_lines(page: dict, others: list[dict]) -> set[int]:
    """Places of the lines that a page shares with its neighbours as the frame of their site."""
    found = [common_lines(page["lines"], other["lines"]) for other in others]
    # A page that shares all of its lines is a copy, which says nothing about the frame.
    found = [places for places in found if len(places) < len(page["lines"])]
    if not page["marked"]:
        return set().union(*found)
    if len(found) < 2:
        return set()
    shared = set.intersection(*found)
    own = {article for i, article in enumerate(page["articles"]) if i not in shared}
    return {i for i, article in enumerate(page["articles"]) if article not in own}


def loaded(copies) -> Iterator[dict]:
    copies.seek(0)
    while True:
        try:
            yield pickle.load(copies)
        except EOFError:
            return


def own_texts(pages: Iterable[dict]) -> Iterator[tuple]:
    """(id, url, text) of pages that arrive in the order of their addresses."""
    before = first = copies = None

    def settled(after: dict | None) -> Iterator[tuple]:
        others = [other for other in (before, after) if other and first["host"] and SITE(other) == SITE(first)]
        for page in chain([first], loaded(copies)):
            if page["own"]:
                frame = frame_lines(page, others)
                yield page["id"], page["url"], "\n\n".join(line for i, line in enumerate(page["lines"]) if i not in frame)

    for _, same in groupby(pages, ADDRESS):
        after = next(same)
        if first:
            yield from settled(after)
        before, first = first, after
        # An address may have been fetched any number of times; its pages wait for the next address on disk.
        copies = tempfile.SpooledTemporaryFile(WAITING)
        for page in same:
            pickle.dump(page, copies)
    if first:
        yield from settled(None)


def without_frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of pages that arrive in the order of their addresses."""
    kinds = {"id": pa.int64(), "url": pa.string(), "text": pa.string()}
    for rows in batched(own_texts(page for batch in batches for page in batch.to_pylist()), 256):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], [*kinds])


def in_ranges(pages: DataFrame, addresses: DataFrame, ranges: int) -> DataFrame:
    """Pages with the number of their range of addresses as `part`; those at its borders also, not as its `own`, with the next one's."""
    ordered = addresses.select("host", "path", "id").repartitionByRange(ranges, "host", "path")
    # Of the pages of the last address, the one with the smallest id stands for it, as it does where pages are read in order.
    borders = ordered.groupBy(F.spark_partition_id()).agg(F.min(F.struct("host", "path", "id")).alias("first"), F.max(F.struct("host", "path", F.bitwise_not("id").alias("id"))).alias("last")).collect()
    borders = sorted(borders, key=lambda row: row["first"][:2])
    known = pages.sparkSession.createDataFrame(
        [([row["first"][:2] for row in borders], [tuple(row["first"]) for row in borders], [tuple(row["last"]) for row in borders])],
        "starts array<struct<host:string,path:string>>, firsts array<struct<host:string,path:string,id:long>>, lasts array<struct<host:string,path:string,id:long>>",
    )
    part = F.size(F.filter("starts", lambda start: start <= F.struct("host", "path")))
    first = F.array_contains("firsts", F.struct("host", "path", "id"))
    last = F.array_contains("lasts", F.struct("host", "path", F.bitwise_not("id").alias("id")))
    places = [F.struct(part.alias("part"), F.lit(True).alias("own"))]
    places += [F.when(border, F.struct((part + step).alias("part"), F.lit(False).alias("own"))) for border, step in ((first, -1), (last, 1))]
    return pages.crossJoin(F.broadcast(known)).select(*pages.columns, F.inline(F.array_compact(F.array(*places))))


def main_text(df: DataFrame, id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(id, url, text) for each row: the main text, its blocks joined by two line breaks; empty for null and empty pages."""
    address = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)://([^#]*)", 1)
    host = F.lower(F.regexp_extract(address, r"^[^/?]*", 0))
    number = F.col(id).cast("long")
    # Pages without a host have no neighbours, so they may be dealt by their ids.
    path = F.when(host == "", F.coalesce(number.cast("string"), F.lit(""))).otherwise(F.regexp_extract(address, r"(?s)^[^/?]*(.*)", 1))
    place = number.alias("id"), host.alias("host"), path.alias("path")
    pages = df.select(*place, F.col(url).alias("url"), read_page(F.coalesce(F.col(page), F.lit(""))).alias("page")).select("id", "url", "host", "path", "page.*")
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = in_ranges(pages, df.select(*place), ranges).repartitionById(ranges, "part")
    ordered = dealt.sortWithinPartitions("part", "host", "path", "id")
    return ordered.mapInArrow(without_frame, "id long, url string, text string").select(F.col("id").alias(id), F.col("url").alias(url), "text")
