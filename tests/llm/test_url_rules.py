"""Verdicts for small page tables whose links are made up."""

from __future__ import annotations

import random
from urllib.parse import urldefrag, urljoin

from sheetcraft.llm import url_rules
from sheetcraft.llm.url_rules import RULES, judge, page_links

PAGES = [
    (1, "http://a.de/x", '<link rel="canonical" href="http://bad.net/y">', "block"),
    (2, "http://c.de/1", '<META http-equiv=refresh content="0; url=http://a.de/x">', "block"),
    (3, "http://q.de", "", "allow"),
    (4, None, None, "allow"),
    (5, "http://EXAMPLE.net/en/z", "<link href=/en/k rel=canonical>", "allow"),
    (6, "http://www.c.de/1#part", None, "block"),
    (7, "http://d.de/1", '<link rel="canonical" href="http://x.net/1">', "allow"),
    (8, "http://sub.x.org/fr/2", '<link rel="canonical" href="http://d.de/1">', "allow"),
    (9, "no scheme", "", "allow"),
    (9, "http://b.example.com/de/1?x", "", "block"),
]


def test_blocks_spread_to_aliases_but_not_over_an_explicit_allow(spark):
    pages = spark.createDataFrame([p[:3] for p in PAGES], "page_id int, url string, html string")
    found = url_rules.judge(pages, url_rules.page_links(pages), url_rules.RULES).collect()
    assert sorted((r.id, r.verdict) for r in found) == sorted((p[0], p[3]) for p in PAGES)
    rules = {r.host: r.rule for r in found}
    assert rules["example.net"] == "example.net/en/" and rules["sub.x.org"] == "org/fr/" and rules["a.de"] is None
    assert url_rules.judge(pages.limit(0), url_rules.page_links(pages.limit(0)), url_rules.RULES).count() == 0


def plain_rule(url: str | None) -> tuple[str, str] | None:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    address = rest.split("#")[0].split("?")[0]
    host, slash, path = address.partition("/")
    fitting = [(len(name + start), verdict, name + start) for verdict, name, start in RULES
               if f".{host.lower()}".endswith(f".{name}") and (slash + path).startswith(start)]
    return max(fitting)[1:] if fitting else None


def plain_verdicts(pages: list[tuple], links: list[tuple[str, str]]) -> dict:
    """Verdict of each page id; urls are compared without scheme, fragment, ``www.`` and closing slash."""
    parent: dict = {}

    def page(url: str) -> str:
        rest, query = (urldefrag(url)[0].split("://", 1)[1].split("?", 1) + [""])[:2]
        return rest.removeprefix("www.").rstrip("/") + "?" + query

    def root(node: str) -> str:
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for url, target in links:
        parent[root(page(url))] = root(page(target))
    known: dict = {}
    for url in [url for _, url, *_ in pages] + [target for _, target in links]:
        if rule := plain_rule(url):
            known.setdefault(root(page(url)), set()).add(rule[0])
    return {name: (plain_rule(url) or [min(known.get(root(page(url)), {"allow"})) if url and "://" in url else "allow"])[0]
            for name, url, *_ in pages}


def test_verdicts_spread_as_in_a_union_find(spark):
    rng = random.Random(3)
    targets = ["x", "../x", "./y?a=1&amp;b=2", "/y/../x", "?a=1&amp;b=2", "//www.a.net/x", "https://example.com/de/q", "#top",
               "y?a=1&b=2", "mailto:ann@example.com"]
    hosts = ["a.com", "www.a.com", "a.net", "b.io", "c.io", "d.io", "e.io", "example.net"]
    pages, links = [], []
    for k in range(300):
        url = f"http://{rng.choice(hosts)}/{rng.choice(['', 'en/', 'u/v/'])}{rng.choice(['x', 'y?a=1&b=2', f'p{k}'])}"
        target = rng.choice(targets) if rng.random() < 0.3 else None
        pages.append((k, url, f"<link rel='canonical' href='{target}'>" if target else None, "clash"))
        if target and not target.startswith("mailto"):
            links.append((url, urljoin(url, target.replace("&amp;", "&"))))
    # Unlinked texts that are no addresses, one of them with a link to a blocked page; and repeated rows.
    pages += [(300, "abc", "<link rel='canonical' href='http://a.net/x'>", "clash"), (301, "xyz", None, "clash"), *pages[:20]]
    frame = spark.createDataFrame(pages, "page_id int, url string, html string, node string")
    found = judge(frame, page_links(frame), RULES)
    assert found.count() == len(pages)
    verdicts = {row.id: row.verdict for row in found.collect()}
    assert verdicts == plain_verdicts(pages, links)
    assert verdicts[301] == "allow" and set(verdicts.values()) == {"allow", "block"}
