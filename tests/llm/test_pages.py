"""Web page operators and connected components on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import random
from html import escape, unescape
from urllib.parse import urljoin, urlsplit, urlunsplit

import pytest
from pyspark.sql import functions as F

from merchrank.llm import url_filter, warc
from merchrank.llm.components import connected_components

SCHEMA = "page_id long, url string, html string, host int"


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [
        (7, 7), (None, 3), (200, 201), (201, 200), (200, 201)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {k: 100 for k in range(100, 160)} | {200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


@pytest.mark.parametrize("url,host,path,rule,verdict", [
    ("http://A.Example.com/en/1?x#y", "a.example.com", "/en/1", "example.com/en/", "block"),
    ("http://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://x.net/fr/", "x.net", "/fr/", "net/fr/", "block"),
    ("http://x.net", "x.net", "", None, "allow"),
    ("no address", "", "", None, "allow"), (None, "", "", None, "allow")])
def test_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    none = spark.createDataFrame([], "url string, other string")
    r = url_filter.judge(pages, none).first()
    assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_blocks_reach_aliases_unless_one_is_allowed(spark, tmp_path):
    def canonical(url):
        return f'<link rel="canonical" href="{url}">'

    pages = [(1, "http://a.org/x", canonical("http://x.net/fr/1"), 0), (2, "http://b.org/x",
             '<meta http-equiv="refresh" content="0; url=http://a.org/x">', 0),
             (3, "http://c.org/x", canonical("http://x.net/fr/2"), 0),
             (4, "http://C.org/x#part", canonical("http://x.com/ok"), 0), (5, "http://d.org", None, 0)]
    spark.createDataFrame(pages, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r.verdict for r in url_filter.page_verdicts(spark, str(tmp_path)).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


@pytest.mark.parametrize("page", ["http://a.org/x/y/z?q#f", "https://A.org", "http://a.org/x/"])
@pytest.mark.parametrize("link", [
    "http://b.org/p?a=1&amp;b=2", "/fr/1", "//b.org/q", "?k=1&#38;l=2", "p.html", "../up", "./p/../q/.",
    "../../../r/..", "/a/./b/../c#part", "p?x=../y", "HTTP://B.org/P"])
def test_links_are_completed_as_browsers_do(spark, page, link):
    got = spark.range(1).select(url_filter.address_key(
        url_filter.linked_address(F.lit(page), F.lit(link)))).first()[0]
    assert got == spelling(urljoin(page, unescape(link)))


def spelling(url: str) -> str:
    parts = urlsplit(url)
    return urlunsplit((parts.scheme, parts.netloc.lower(), parts.path or "/", parts.query, ""))


def ruled(url: str) -> str | None:
    host, path = urlsplit(url).netloc.lower(), urlsplit(url).path
    fits = [(len(h + p), v) for v, h, p in url_filter.RULES
            if ("." + host).endswith("." + h) and path.startswith(p)]
    return max(fits)[1] if fits else None


def test_random_links_against_brute_force(spark, tmp_path):
    rng = random.Random(3)
    hosts = ["a.org", "B.org", "x.net", "ok.com", "c.de"]
    urls = [f"http://{rng.choice(hosts)}/{rng.choice(['fr', 'de', 'x'])}/{i}{rng.choice(['', '?k=1&r=2', '#p'])}"
            for i in range(150)] + ["http://x.net/fr", "http://x.net/fr?ref=7", "http://www.x.net/de/"]
    pages, group = [], {spelling(u): {spelling(u)} for u in urls}
    for i, url in enumerate(urls):
        other = rng.choice(urls[:150])
        same_host = urlsplit(other).netloc == urlsplit(url).netloc
        link = other[other.index("/", 8):] if same_host else other
        html = rng.choice([None, "<p>", f'<link href="{escape(link)}" rel="canonical">',
                           f"<META content='0; URL={escape(link)}' http-equiv='Refresh'>"])
        pages.append((i, url, html, 0))
        if html and html != "<p>":
            whole = group[spelling(url)] | group[spelling(other)]
            group |= dict.fromkeys(whole, whole)
    spark.createDataFrame(pages, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    want = {}
    for i, url, *_ in pages:
        near = {ruled(u) for u in group[spelling(url)]}
        want[i] = ruled(url) or ("block" if "block" in near and "allow" not in near else "allow")
    assert {r.page_id: r.verdict for r in url_filter.page_verdicts(spark, str(tmp_path)).collect()} == want
    assert {want[i] for i, url, *_ in pages if not ruled(url)} == {"allow", "block"}


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(i, f"http://h{i % 3}.org/{i}", html, 0) for i, html in enumerate(
        ["<p>é</p>", None, "", "same", "same", "WARC/1.1\r\n\r\n", "same", "x\r\n\r\ny" * 5000])]
    pages += [(9, None, "last", 0), (10, "http://a\r\nb", "last", 0)]
    spark.createDataFrame(pages, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    keeper = {html or "": i for i, _, html, _ in pages}
    got = {r[0]: tuple(r[1:]) for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert got == {i: (
        len(data := (html or "").encode()), base64.b32encode(hashlib.sha1(data).digest()).decode(),
        "response" if keeper[html or ""] == i else "revisit",
        None if keeper[html or ""] == i else keeper[html or ""]) for i, _, html, _ in pages}


def test_large_pages_have_small_archives(spark, tmp_path):
    sizes = [10, 10, 70_000, 70_000, 5_000_000, 5_000_000, 6_000_000]
    pages = spark.createDataFrame([(i, f"http://h.org/{i}", f"{i}" + "é" * (n // 2), 0)
                                   for i, n in enumerate(sizes)], SCHEMA).coalesce(1)
    warc.write_archives(pages, f"{tmp_path}/archives")
    found = warc.read_index(spark, f"{tmp_path}/archives").collect()
    assert {r.page_id: r.payload_bytes for r in found} == {i: n + 1 for i, n in enumerate(sizes)}
    together = {}
    for r in found:
        together.setdefault(r.file, set()).add(r.page_id)
    assert sorted(map(sorted, together.values())) == [[0, 1], [2, 3], [4], [5], [6]]


def test_histories_are_in_one_order(spark, small_dir, scratch_dir):
    warc.write_archives(spark.read.parquet(f"{small_dir}/pages.parquet").repartition(5),
                        f"{scratch_dir}/archives")
    rows = warc.capture_histories(warc.read_index(spark, f"{scratch_dir}/archives")).collect()
    order = [(r.url_key, r.captured_at, r.page_id) for r in rows]
    assert len(rows) > 0 and order == sorted(order)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert url_filter.page_verdicts(spark, str(tmp_path)).collect() == []
    assert warc.archived_pages(spark, str(tmp_path)).collect() == []


def test_loser_tree():
    runs = [[1, 4, 9], [], [2, 2, 8], [0]]
    assert [*warc.merged(runs, lambda x: x)] == [0, 1, 2, 2, 4, 8, 9]
    assert [*warc.merged([], lambda x: x)] == []


def test_only_long_pages_are_dealt_again_for_large_records(spark):
    long = "x" * 100_000
    pages = spark.createDataFrame([(1, "http://a.b/", "short"), (2, "http://a.b/", long),
                                   (3, None, long), (4, "http://a.b/" + "\n" * 30_000, None)],
                                  "page_id long, url string, html string")
    whole = warc.records(pages).where("octet_length(value) > 65536").collect()
    found = warc.records(pages, over=65536).collect()
    assert len(found) == 3 and {r.value[:60] for r in whole} <= {r.value[:60] for r in found}
    assert sum("WARC-Type: revisit" in r.value for r in found) == 1
