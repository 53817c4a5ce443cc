"""Line deduplication and URL filtering; lines and urls are made up."""

from __future__ import annotations

import random

from railsight.llm.lines import remove_repeated_lines
from railsight.llm.urls import judge_urls


def expected_lines(texts: list[str | None]) -> list[str | None]:
    """Each text without lines in windows of three that stood in an earlier place."""
    seen, left = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        own = [k for k, line in enumerate(lines) if line.strip(" \t\x0b\x0c\r")]
        removed = set()
        for three in zip(own, own[1:], own[2:]):
            window = tuple(lines[k] for k in three)
            removed.update(three if window in seen else ())
            seen.add(window)
        left.append(None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in removed))
    return left


def test_lines_equal_a_walk_over_all_documents(table):
    rng = random.Random(2)
    texts = ["\n".join(rng.choices(["a", "b", "c", " ", "", "long line"], k=rng.randrange(1, 14))) for _ in range(60)]
    texts += [None, "", "\n\n\n", "x\ny", "x\ny", "p\nq\nr", "p\nq\nr", "same\n" * 50]
    df = table([(k, t, "kept") for k, t in enumerate(texts)], "doc_id bigint, text string, hash string")
    rows = remove_repeated_lines(df).orderBy("doc_id").collect()
    assert [r.text for r in rows] == expected_lines(texts)
    assert {r.hash for r in rows} == {"kept"}
    assert remove_repeated_lines(df.limit(0)).count() == 0


def test_rules_decide_and_the_model_judges_the_rest(table):
    cases = {
        "http://Example.com/en/x": ("example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://a.www.example.com/en/1?q": ("a.www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://example.com?/en/": ("example.com", "", None, None),
        "ftp://shop.com/a#b": ("shop.com", "/a", "com/", "allow"),
        "http://telecom/": ("telecom", "/", None, None),
        "http://x.net/es/1": ("x.net", "/es/1", "net/es/", "block"),
        "no scheme.net/fr/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "http://": ("", "", None, None), "http://x.org/\n/y": ("x.org", "/\n/y", None, None)}
    df = table([(k, u, "extra") for k, u in enumerate(cases)], "page_id bigint, url string, suffix string")
    for row, (host, path, rule, verdict) in zip(judge_urls(df).orderBy("page_id").collect(), cases.values(), strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")
    assert judge_urls(df.limit(0)).count() == 0


def test_the_model_learns_from_urls_that_rules_cover(table):
    rng = random.Random(4)
    bad = lambda host: f"http://{host}/es/{rng.randrange(10**12)}?a=1&b={rng.randrange(10**9)}&c=3"
    good = lambda host: f"http://{host}/about/our-{rng.choice(['team', 'work', 'story'])}"
    rows = [(bad("w.net"), None) for _ in range(150)] + [(good("w.com"), None) for _ in range(150)]
    rows += [(bad("w.org"), "block") for _ in range(40)] + [(good("w.org"), "allow") for _ in range(40)]
    judged = judge_urls(table(rows, "url string, wanted string")).where("wanted is not null").collect()
    assert sum(r.verdict == r.wanted for r in judged) >= 0.9 * len(judged)


def test_suffixes_without_rules_are_judged_by_the_rest_of_the_url(table):
    rng = random.Random(5)
    # Made up so that the suffix alone tells every labelled url, and long numbers nine in ten.
    bad = lambda host: f"http://{host}/es/{rng.randrange(10**14, 10**15)}"
    good = lambda host: f"http://{host}/es/{'-'.join(rng.sample(['our', 'latest', 'work', 'team', 'about', 'story', 'visit', 'help'], 3))}"
    rows = [((bad if (k % 10 > 0) == (end == "net") else good)(f"w.{end}"), None) for k in range(200) for end in ("net", "com")]
    rows += [(bad("w.org"), "block") for _ in range(30)] + [(good("w.org"), "allow") for _ in range(30)]
    judged = judge_urls(table(rows, "url string, wanted string")).where("wanted is not null").collect()
    assert sum(r.verdict == r.wanted for r in judged) >= 0.9 * len(judged)
