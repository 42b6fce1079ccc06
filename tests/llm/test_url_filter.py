import random
from urllib.parse import urljoin

from claimspark.llm.url_filter import SITE_RULES, Rule, judge_pages, page_links

COLUMNS = "page_id long, url string, html string"


def judged(spark, rows, rules=SITE_RULES, redirects=None):
    return sorted(
        ((r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_pages(spark.createDataFrame(rows, COLUMNS), rules, redirects).collect()),
        key=str)


def test_longest_fitting_rule_decides(spark):
    rows = [
        (1, "http://A.Example.NET/en/x?q=/de/", None),
        (2, "https://b.net", ""),
        (3, "https://b.net/x#y", ""),
        (4, None, "<html>"),
        (5, "b.net/x", ""),
        (6, "http://notexample.com/de/", ""),
        (7, "http://example.com/de/1", ""),
        (8, "http://x.org/fr/", ""),
        (8, "http://x.org/fr/", ""),
    ]
    assert judged(spark, rows) == [
        (1, "a.example.net", "/en/x", "example.net/en/", "allow"),
        (2, "b.net", "", None, "allow"),
        (3, "b.net", "/x", "net/", "block"),
        (4, "", "", None, "allow"),
        (5, "", "", None, "allow"),
        (6, "notexample.com", "/de/", None, "allow"),
        (7, "example.com", "/de/1", "example.com/de/", "block"),
        (8, "x.org", "/fr/", "org/fr/", "allow"),
        (8, "x.org", "/fr/", "org/fr/", "allow"),
    ]


def test_aliases_follow_a_block_unless_one_of_them_is_allowed(spark):
    rules = (Rule("bad.test", "/", False), Rule("good.test", "/", True))
    canonical = '<link href="{}" rel="canonical">'.format
    rows = [
        (1, "http://a.test/1", canonical("http://b.test/1")),
        (2, "http://b.test/1", canonical("https://bad.test/1")),     # not among the pages itself
        (3, "http://c.test/", canonical("http://bad.test/2")),
        (4, "http://d.test/", '<meta http-equiv="refresh" content="0; url=http://c.test">'),
        (5, "http://e.test/", "<a href='http://bad.test/1'>"),       # an ordinary link joins nothing
        (6, "http://bad.test/2", ""),
    ]
    redirects = spark.createDataFrame([("http://good.test/x", "http://d.test/"), (None, "http://e.test")], "from_url string, to_url string")
    verdicts = {row[0]: row[4] for row in judged(spark, rows, rules, redirects)}
    assert verdicts == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block"}


def test_aliases_by_relative_targets(spark):
    rules = (Rule("bad.test", "/", False), Rule("a.test", "/x/closed", False))
    canonical = '<link rel="canonical" href="{}">'.format
    refresh = '<meta http-equiv="refresh" content="0; url={}">'.format
    rows = [
        (1, "http://a.test/x/1", canonical("closed.html")),
        (2, "http://a.test/x/2", refresh("//bad.test/2")),
        (3, "http://a.test/y/3", canonical("../x/./closed.html")),
        (4, "http://a.test/y/4", canonical("closed.html")),
        (5, "http://a.test/y/5", '<base href="/x/">' + refresh("closed.html")),
        (6, "http://a.test/y/6", canonical("go?to=http://bad.test/")),
        (7, None, canonical("//bad.test/2")),
        (8, "http://a.test/y/8", canonical("mailto:me@bad.test?see=http://bad.test/")),
    ]
    verdicts = {row[0]: row[4] for row in judged(spark, rows, rules)}
    assert verdicts == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "block", 6: "allow", 7: "allow", 8: "allow"}


def test_targets_resolve_as_in_a_browser(spark):
    draw = random.Random(5)
    bases = ["http://a.test", "https://a.test/", "http://a.test/b/c?q=/x/y#z", "http://a.test/b/c/"]
    targets = ["/", "/d", "//e.test", "//e.test/f/g", "?q=1", "http://h.test/i", ".", "..", "./", "../"]
    targets += ["/".join(draw.choice(["..", ".", "j", "k.html"]) for _ in range(draw.randint(1, 5))) for _ in range(40)]
    rows = [(1, base, f'<link rel=canonical href="{to}">') for base in bases for to in targets]
    plain = lambda url: url.rstrip("/")
    found = sorted((r.from_url, plain(r.to_url)) for r in page_links(spark.createDataFrame(rows, COLUMNS)).collect())
    assert found == sorted((base, plain(urljoin(base, to))) for base in bases for to in targets)


def test_empty_table(spark):
    assert judged(spark, []) == []


def test_pages_behind_one_path_are_told_apart_by_their_queries(spark):
    rules = (Rule("bad.test", "/", False),)
    canonical = '<link rel="canonical" href="{}">'.format
    rows = [(1, "http://a.test/p?id=1", canonical("http://bad.test/")), (2, "http://a.test/p?id=2", ""), (3, "http://a.test/p", ""),
            (4, "http://b.test/", canonical("http://a.test/p?b=2&a=1#top")), (5, "http://c.test/", canonical("https://www.a.test/p?a=1&b=2")),
            (6, "http://a.test/p?a=1&b=2", canonical("http://bad.test/x"))]
    assert {row[0]: row[4] for row in judged(spark, rows, rules)} == {1: "block", 2: "allow", 3: "allow", 4: "block", 5: "block", 6: "block"}


def test_verdicts_on_random_link_graphs(spark):
    draw = random.Random(8)
    rules = (Rule("bad.test", "/", False), Rule("good.test", "/", True))
    site = lambda i: "bad.test" if i % 19 == 0 else "good.test" if i % 23 == 0 else "plain.test"
    urls = {i: f"http://{site(i)}/{i}" for i in range(300)}
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)]
    group = {i: {i} for i in urls}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for member in group[b]:
                group[member] = group[a]
    sites = {i: {site(k) for k in group[i]} for i in urls}
    own = {"bad.test": "block", "good.test": "allow"}
    expected = {i: own.get(site(i)) or ("block" if "bad.test" in sites[i] and "good.test" not in sites[i] else "allow") for i in urls}
    redirects = spark.createDataFrame([(urls[a], urls[b]) for a, b in links], "from_url string, to_url string")
    assert {row[0]: row[4] for row in judged(spark, [(i, u, None) for i, u in urls.items()], rules, redirects)} == expected
