"""Main text of pages, and the whole pipeline; pages are made up."""

from __future__ import annotations

import os
import random
import time
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from railsight.llm import html
from railsight.llm.html import extract_main_text

ARTICLE = """<html><head><title>T</title><style>p{}</style></head><body><nav>Home</nav><header>Site</header>
<article><h1>A &amp; B</h1><p>One  <b>two</b>
three&nbsp;&#233;</p><script>x()</script><p>Second<!-- not this --> block</p></article>
<div class="comments"><p>Nice!</p></div><footer>2024</footer></body></html>"""
MENU = "<div><p>Read all our other news of the day in this place now</p></div>"


def test_main_text_of_odd_pages(table):
    pages = [ARTICLE, None, "", "<p>open", *(f"{MENU}<p>Page number {k} tells its very own story {k * 7}</p>" for k in range(4))]
    df = table([(k, "http://h.com/" if k > 3 else None, p, "kept") for k, p in enumerate(pages)],
               "page_id bigint, url string, html string, host string")
    rows = extract_main_text(df).orderBy("page_id").collect()
    assert [r.text for r in rows] == ["A & B\nOne two three é\nSecond block", "", "", "open",
                                      *(f"Page number {k} tells its very own story {k * 7}" for k in range(4))]
    assert {r.host for r in rows} == {"kept"}
    assert extract_main_text(df.limit(0)).count() == 0


def story(k: int, words: int = 40) -> str:
    return " ".join(f"w{k}x{n}" for n in range(words))


def texts_of(table, pages: list[str]) -> list[str]:
    df = table([(k, f"http://h.com/{k}", p) for k, p in enumerate(pages)], "page_id bigint, url string, html string")
    return [r.text for r in extract_main_text(df).orderBy("page_id").collect()]


def test_repeated_text_goes_from_within_articles_too(table):
    assert texts_of(table, [f"<article>{MENU}<p>{story(k)}</p></article>" for k in range(3)]) == [story(k) for k in range(3)]


def test_short_blocks_are_repeated_together(table):
    menu = "".join(f"<li>{w}</li>" for w in "Home News Sport Weather Travel Science Music Films Contact".split())
    assert texts_of(table, [f"<ul>{menu}</ul><p>{story(k)}</p>" for k in range(3)]) == [story(k) for k in range(3)]


def test_text_that_few_pages_of_a_host_share_stays(table):
    shared = story(99)
    pages = [f"{story(k)}\n{shared}" if k < 6 else story(k) for k in range(14)]
    aside = f"<footer>{shared}</footer><div class='ad'>{shared}</div>"
    tagged = ["".join(f"<p>{line}</p>" for line in p.split("\n")) for p in pages]
    assert texts_of(table, [f"<article>{t}</article>{aside}" for t in tagged]) == pages


@pytest.mark.parametrize("limit, value", [("HOST_PAGES", 40), ("HOST_CHARACTERS", 9000)])
def test_pages_of_a_large_host_are_compared_in_parts(table, monkeypatch, limit, value):
    monkeypatch.setattr(html, limit, value)
    pages = [f"<article>{MENU}<p>{story(k)}</p></article>" for k in range(200)]
    assert texts_of(table, pages) == [story(k) for k in range(200)]


def test_a_host_full_of_near_copies_keeps_their_text(table):
    near = [" ".join(f"changed{k}" if n % 25 == k else w for n, w in enumerate(story(1, 200).split())) for k in range(12)]
    assert texts_of(table, [f"<article><p>{p}</p></article>" for p in near]) == near


@pytest.mark.parametrize("page, text", [
    ('<body class="home has-sidebar menu"><nav>Menu</nav><article><p>Own</p></article></body>', "Own"),
    ('<article class="post search-result"><p>Own</p></article>', "Own"),
    ("<html><head><title>T</title><body><p>Own</p></body></html>", "Own"),
    ("<html><head><title>T</title><link rel=x><p>Own</p></html>", "Own"),
    ('<article><p title="5" tall">Own</p></article>', "Own"),
    ("<article><p title=a\"b>Own</p><p>1 < 2 &lt; 3</p></article>", "Own\n1 < 2 < 3"),
    ("<form><header>Site</header><article><p>Own</p></article><input></form>", "Own"),
    ("<div><form><p>Name</p></form><p>Own</p></div>", "Own"),
    ("<article>Own<!-- a > b --><script>if (a</b) '</p>'</script > text</article>", "Own text"),
    ("<article><p>Own</p><section id='comments'><p>Nice</p></section></article>", "Own"),
    ("<article><p>Own", "Own"), ("<p>Own<!-- open", "Own"), ("Own <a href='x", "Own"), ("<", "<"),
])
def test_markup_that_pages_have(page, text):
    assert html.marked_text(page) == text


@pytest.mark.parametrize("piece", ["<a ", "<a b='", "<!--", "<script>", "</", "<p =", "<div><b>", "< ", "<p title=\""])
def test_long_pages_of_broken_markup_take_little_time(piece):
    start = time.monotonic()
    html.marked_text(piece * 60_000)
    assert time.monotonic() - start < 10


def passages_by_counting(pages: list[list[str]]) -> set[tuple[int, int]]:
    """Where passages of eight words begin that stand on more than half of the pages, and on three or more."""
    held = Counter(passage for page in pages for passage in {tuple(page[k:k + 8]) for k in range(len(page) - 7)})
    return {(n, k) for n, page in enumerate(pages) for k in range(len(page) - 7)
            if held[tuple(page[k:k + 8])] >= 3 and 2 * held[tuple(page[k:k + 8])] > len(pages)}


@pytest.mark.parametrize("seed", range(20))
def test_common_passages_match_counted_ones(seed):
    own = random.Random(seed)
    shared = [[own.choice("abcd") for _ in range(own.randrange(5, 30))] for _ in range(3)]
    pages = [sum((own.choice([*shared, [own.choice("abcde")]]) for _ in range(own.randrange(12))), []) for _ in range(own.randrange(1, 9))]
    words = np.array([ord(w) for page in pages for w in page], np.uint64)
    number = np.array([n for n, page in enumerate(pages) for _ in page], np.int64)
    first = np.cumsum([0, *map(len, pages)])
    found = html.common_passages(words, number, len(pages)) if len(words) else []
    assert {(int(number[at]), int(at - first[number[at]])) for at in found} == passages_by_counting(pages)


def test_copies_and_near_copies_keep_their_text(table):
    near = " ".join(f"changed{n}" if n % 20 == 10 else w for n, w in enumerate(story(1, 200).split()))
    pages = [story(0), story(0), story(1, 200), near, story(2)]
    assert texts_of(table, [f"{MENU}<p>{p}</p>" for p in pages]) == pages


def test_pipeline_keeps_columns_and_fills_sequences(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0.5 * docs.count() < kept.count() <= docs.count()
    pieces = corpus_pipeline.run(spark, folder)
    lengths = [r[1] for r in pieces.groupBy("sequence_id").agg({"length": "sum"}).collect()]
    assert lengths and all(n & (n - 1) == 0 and n <= 2048 for n in lengths)
