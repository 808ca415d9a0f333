"""URL rules and vocabulary: hand-worked cases, and a large vocabulary against a regex search."""

import random
import re

import pytest

from postscape.llm.jobs import SITE_RULES
from postscape.llm.url_filter import SiteRule, build_automaton, count_terms, judge_urls, read_terms, split_url

RULES = (SiteRule("com", "/", "allow"), SiteRule("example.com", "/en/", "block"),
         SiteRule("www.example.com", "/en/", "allow"))


@pytest.mark.parametrize("url, host, path", [
    ("HTTPS://WWW.Example.com/En/x?q=/y#z", "www.example.com", "/En/x"),
    ("http://a.b?q=1/2", "a.b", ""), ("http://a.b#f", "a.b", ""), ("a.b/c", "", ""), (None, "", ""), ("", "", ""),
    ("x://É.com/a://b", "É.com", "/a://b"), ("://", "", ""),
])
def test_split_url(url, host, path):
    assert split_url(url) == (host, path)


def test_terms_need_free_boundaries():
    automaton = build_automaton(("xxx",), ("sex", "cam"))
    assert count_terms("http://xxx.com", automaton) == (1, 0)
    assert count_terms("http://essex.com/xxxl/cam1", automaton) == (0, 0)
    assert count_terms("http://sex-cam.com/sex", automaton) == (0, 2)
    assert count_terms("", build_automaton((), ())) == (0, 0)


def test_rules_and_vocabulary_together(spark):
    urls = ["https://www.example.com/en/1", "https://m.example.com/en/1", "https://example.com/xxx",
            "https://site.org/xxx", "https://site.org/sex/cam", "https://site.org/sex", "https://notexample.org/en/",
            "https://x.com", None, "https://x.com"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(pages, RULES).collect()}
    assert got == {0: ("www.example.com/en/", "allow"), 1: ("example.com/en/", "block"), 2: ("com/", "allow"),
                   3: (None, "block"), 4: (None, "block"), 5: (None, "allow"), 6: (None, "allow"),
                   7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow")}
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_site_rules_of_the_job(spark):
    urls = {"http://a.net/es/x": "net/es/", "http://net/fr/": "net/fr/", "http://a.net/es": None, "http://a.net/de/": None,
            "http://b.example.com/en/": "example.com/en/", "http://planet/es/": None, "http://x.com/" + "a/" * 500_000: "com/"}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r["url"]: r["rule"] for r in judge_urls(pages, SITE_RULES).collect()} == urls


def test_vocabulary_table_equals_search_for_each_term(spark):
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("abc-1", k=rng.randint(1, 6))) for _ in range(6000)})
    rows = [(w.upper() if rng.random() < 0.3 else w, rng.choice([True, False, False, None])) for w in words]
    listed = rows + rows[:50] + [(None, True), ("", True), ("both", True), ("both", False)]
    strict, soft = read_terms(spark.createDataFrame(listed, "term string, strict boolean"))
    assert set(strict) == {w.lower() for w, s in rows if s} | {"both"}
    assert set(soft) == {w.lower() for w, s in rows if not s}
    urls = ["http://" + "".join(rng.choices("abcABC-1/._", k=rng.randint(0, 30))) for _ in range(60)]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r["url"]: (r["strict_hits"], r["soft_hits"]) for r in judge_urls(pages, (), strict, soft).collect()}
    patterns = {t: re.compile(f"(?<![a-z0-9]){re.escape(t)}(?![a-z0-9])") for t in (*strict, *soft)}
    assert got == {u: tuple(sum(patterns[t].search(u.lower()) is not None for t in terms) for terms in (strict, soft))
                   for u in urls}
    with pytest.raises(ValueError):
        read_terms(spark.createDataFrame(listed, "term string, strict boolean"), max_terms=100)
