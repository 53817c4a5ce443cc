"""Main text of web pages: their markup's own regions, less what a host repeats on most of its pages."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from railsight.llm.batches import read_table, small_batches, texts
from railsight.llm.near_duplicates import WordHashes
from railsight.llm.urls import url_host

#: Words that the shortest repeated passage has, a power of two.
PASSAGE_WORDS = 8
#: A passage is boilerplate if it stands on so many distinct pages of the host at least, and on more than half of them.
LEAST_PAGES = 3
#: A page of which boilerplate would take more than this share is a copy of other pages, and keeps its text.
COPIED_SHARE = 0.75
#: Pages of a host that are compared with each other; a larger host is dealt out by its pages' content.
HOST_PAGES = 2000
#: Hosts that are dealt out at most, the largest first.
LARGE_HOSTS = 20_000
#: Characters of one host's text that a task compares at once, or one batch if that is longer.
HOST_CHARACTERS = 16_000_000

#: Every alternative also ends where the page does, so that no character is looked at twice.
_ATTRIBUTES = r"(?:=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?|[^>=])*+(?:>|\Z)"
_MARKUP = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(script|style|noscript|template|iframe|textarea)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    rf"|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>"']++)""", re.I)

#: Elements within a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr img br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end at the next one of their kind.
UNCLOSED = frozenset("p li dt dd tr td th option".split())
#: Elements that a head holds; any other ends it.
HEAD = frozenset("head title base link meta".split())
ASIDE = frozenset("head title nav header footer aside menu dialog button select svg object".split())
MAIN = frozenset("article main".split())
#: Elements whose names and roles describe the whole page or its main text, never something beside it.
WHOLE = MAIN | {"html", "body"}
#: Words in the class, id or role of elements that hold no main text.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|sidebar|menu|nav|navbar|navigation|breadcrumbs?|header|footer|"
    r"masthead|notices?|cookies?|consent|gdpr|popup|modal|newsletter|subscribe|share|social|related|comments?|"
    r"replies|disqus|complementary|contentinfo|search|login)(?:$|[\s_-])", re.I)


def _region(name: str, attributes: str, above: str) -> str:
    """What an element holds: "main", "aside", "form", or "" where the markup doesn't say.

    Some pages lie in a form as a whole, so a form ends at an article within.
    """
    if above == "aside" or name in ASIDE:
        return "aside"
    if name in MAIN:
        return "main"
    if name not in WHOLE and "=" in attributes and any(ASIDE_NAMES.search(n.strip("\"'")) for n in _NAMES.findall(attributes)):
        return "aside"
    return "form" if name == "form" else above


def marked_text(page: str) -> str:
    """The blocks of text that the markup leaves as main text, each on a line of its own.

    These are the blocks of article and main elements, or without such
    elements all that don't stand aside. References are decoded, and white
    space within a block is one space.
    """
    blocks: list[tuple[str, str]] = []
    parts: list[tuple[str, str]] = []  # texts of the open block and their regions
    open_: list[tuple[str, str]] = [("", "")]  # elements and their regions

    def end_block() -> None:
        own = [p for p in parts if p[1] not in ("aside", "form")]
        text = " ".join(html.unescape("".join(p[0] for p in own)).split())
        if text:
            blocks.append((text, own[0][1]))
        parts.clear()

    def end_element(fits, through_blocks: bool) -> None:
        for k in range(len(open_) - 1, 0, -1):
            if fits(open_[k][0]):
                del open_[k:]
                return
            if open_[k][0] not in INLINE and not through_blocks:
                return

    at = 0
    for tag in _MARKUP.finditer(page):
        if tag.start() > at:
            parts.append((page[at:tag.start()], open_[-1][1]))
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            parts.append((" ", open_[-1][1]))
        elif name and name not in INLINE:
            end_block()
        if not name or name in VOID:
            continue
        if tag[2]:
            end_element(name.__eq__, name not in INLINE)
            continue
        if len(open_) > 1 and name not in HEAD and "head" in (e[0] for e in open_[1:3]):
            end_element("head".__eq__, True)
        if name not in INLINE:  # a paragraph ends where another block begins
            end_element(lambda e: e == "p" or e == name and e in UNCLOSED, False)
        open_.append((name, _region(name, tag[4], open_[-1][1])))
    parts.append((page[at:], open_[-1][1]))
    end_block()
    marked = any(region == "main" for _, region in blocks)
    return "\n".join(text for text, region in blocks if region == "main" or not marked)


def common_passages(words: np.ndarray, page: np.ndarray, pages: int) -> np.ndarray:
    """Where passages begin that most pages hold, given their joined words and the page of each.

    Suffixes are sorted by their first word, then by the first two, four and
    eight; those that begin alike stand together, and only the ones that most
    pages share are sorted on.
    """
    at, rank, width = np.arange(len(words)), words, 1
    while len(at):
        order = np.argsort(rank, kind="stable")
        at, rank = at[order], rank[order]
        new = np.append(True, rank[1:] != rank[:-1])
        group = np.cumsum(new) - 1
        holders = np.bincount(group[new | np.append(True, page[at[1:]] != page[at[:-1]])])
        common = ((holders >= LEAST_PAGES) & (2 * holders > pages))[group]
        at, group = at[common], group[common]
        if width == PASSAGE_WORDS:
            return np.sort(at)
        own = np.full(len(words) + width, -1)
        own[at] = group
        at = np.sort(at)
        at = at[(own[at + width] >= 0)]
        at = at[page[at] == page[np.minimum(at + 2 * width, len(words)) - 1]]
        rank = own[at] * (len(words) + 1) + own[at + width]
        width *= 2
    return at


def without_boilerplate(pages: list[str], hashes: dict[bytes, int]) -> list[str]:
    """The texts of one host's pages without lines of which more than half is boilerplate.

    Equal texts count as one page.
    """
    number = {text: k for k, text in enumerate(dict.fromkeys(pages)) if text}
    if len(number) < LEAST_PAGES:
        return pages
    lines = [[line.encode().split() for line in text.split("\n")] for text in number]
    counts = np.array([len(line) for own in lines for line in own])
    words = np.fromiter((hashes[w] for own in lines for line in own for w in line), np.uint64, counts.sum())
    sizes = np.array([sum(map(len, own)) for own in lines])
    found = common_passages(words, np.repeat(np.arange(len(lines)), sizes), len(lines))
    if not len(found):
        return pages
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, found, 1)
    np.add.at(change, found + PASSAGE_WORDS, -1)
    before = np.append(0, np.cumsum(np.cumsum(change[:-1]) > 0))
    repeated = 2 * np.diff(before[np.append(0, np.cumsum(counts))]) > counts
    starts = np.cumsum([0, *map(len, lines)])[:-1]
    copied = np.add.reduceat(counts * repeated, starts) > COPIED_SHARE * sizes
    cleaned = {text: text if copy else "\n".join(line for line, r in zip(text.split("\n"), own) if not r)
               for text, copy, own in zip(number, copied, np.split(repeated, starts[1:]))}
    return [cleaned.get(text, text) for text in pages]


def extract_main_text(df: DataFrame, column: str = "html", url: str = "url", into: str = "text") -> DataFrame:
    """``df`` without its html, with the main ``text`` of each page; the empty text for null or empty html.

    Main text is what the markup leaves, without the lines that most pages of
    the host repeat within it. Equal and nearly equal pages keep their text,
    and so do pages of hosts that have only one or two. Pages without a host
    are compared with each other; a large host's pages are dealt out by their
    content, and each of its parts is compared by itself. Repeated rows and
    other columns are kept; a column named ``into`` is replaced.
    """
    names = [c for c in df.columns if c not in (column, into)]
    kept = [f for f in df.schema.fields if f.name in names]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        rows: list[pa.RecordBatch] = []
        found: list[str] = []
        hosts: list[tuple[int, int]] = []

        def finished(end: int) -> Iterator[pa.RecordBatch]:
            """The first ``end`` rows, which hold all that is compared with them."""
            own: list[str] = []
            starts = [k for k in range(end) if not k or hosts[k] != hosts[k - 1]]
            for start, stop in zip(starts, [*starts[1:], end]):
                own += without_boilerplate(found[start:stop], hashes)
            table = pa.Table.from_batches(rows)
            yield from table.slice(0, end).append_column(into, pa.array(own, pa.string())).to_batches()
            rows[:] = table.slice(end).to_batches()
            del found[:end], hosts[:end]

        for batch in small_batches(batches, "__html"):
            rows.append(batch.select(names))
            found += [marked_text(t) for t in texts(batch, "__html")]
            hosts += zip(batch.column("__host").to_pylist(), batch.column("__part").to_pylist())
            last = hosts.index(hosts[-1])
            if sum(map(len, found[last:])) > HOST_CHARACTERS:
                last = len(hosts)
            if last:
                yield from finished(last)
        if rows:
            yield from finished(len(hosts))

    host = F.xxhash64(url_host(F.col(url)))
    large = (df.groupBy(host.alias("__host")).agg(F.ceil(F.count("*") / HOST_PAGES).alias("__parts"))
             .where("__parts > 1").orderBy(F.desc("__parts"), "__host").limit(LARGE_HOSTS))
    part = F.pmod(F.xxhash64("__html"), F.coalesce("__parts", F.lit(1)))
    return (df.select(*names, F.col(column).alias("__html"), host.alias("__host")).join(F.broadcast(large), "__host", "left")
            .withColumn("__part", part).repartition("__host", "__part").sortWithinPartitions("__host", "__part")
            .mapInArrow(extract, T.StructType([*kept, T.StructField(into, T.StringType())])))


def page_texts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = read_table(spark, dataset_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
