"""URL rules and the web archive against plain Python."""

import hashlib
import re

import pytest

from ledgerlake.llm.url_rules import LANGUAGE_RULES, judge_urls
from ledgerlake.llm.web_archive import archived_pages, read_archive, write_archive
from ledgerlake.session import fresh_dir

URLS = [None, "", "no scheme", "http://", "http://org", "http://org/", "https://a.example.org/es/x", "https://EXAMPLE.org/es/", "https://example.org/es",
        "https://example.org/ES/", "https://example.org/en/12?q=/es/", "https://example.org/en/2", "http://notexample.org/es/1", "http://x.com/fr/", "http://x.com/de/a/b#c",
        "http://com/de/", "http://x.com?/de/", "http://x.com/frx", "http://borg/es/", "http://x.com.evil/de/", "ftp://u://x.com/de/", "http://x.com/de/\nnew", "http://\u00c9.org/a\u00e9"]


def judged(url, rules):
    rest = re.split(r"[?#]", url.split("://", 1)[1])[0] if url and "://" in url else ""
    host, slash, path = rest.partition("/")
    host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path
    fits = [(-len(r), r, v) for r, v in rules if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return host, path, *(min(fits)[1:] if fits else (None, "allow"))


def test_rules_match_plain_python(spark, data_root):
    odd = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS + URLS)], "page_id long, url string, token string, verdict string")
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(LANGUAGE_RULES, "rule string, verdict string")
    for table in (odd, pages, odd.limit(0)):
        want = {r.page_id: judged(r.url, LANGUAGE_RULES) for r in table.collect()}
        got = judge_urls(table, rules).collect()
        assert len(got) == table.count()
        assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == want


def test_no_python_on_the_workers(spark, data_root):
    rules = spark.createDataFrame(LANGUAGE_RULES, "rule string, verdict string")
    plan = judge_urls(spark.read.parquet(f"{data_root}/sf0.001/pages.parquet"), rules)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_archive_round_trip(spark, tmp_path):
    long = "<p>made-up page</p>" * 10
    html = [long, long, None, "", "tiny", "tiny", "\u00e9" * 50, "\u00e9" * 50, "\u00e9" * 49 + "x", "\u00e9" * 49 + "x", long + "\r\n\r\nWARC-Type: response\r\n", long]
    pages = [(50 - i, "http://a/\r\nWARC-Type: revisit" if i == 3 else None, t, "d") for i, t in enumerate(html)]
    spark.createDataFrame(pages, "page_id long, url string, html string, digest string").write.parquet(str(tmp_path / "pages.parquet"))
    want = {}
    for page_id, _, text, _ in pages:
        data = (text or "").encode()
        first = min(p for p, _, t, _ in pages if (t or "").encode() == data)
        revisit = len(data) >= 100 and first != page_id
        want[page_id] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None)
    got = archived_pages(spark, str(tmp_path)).collect()
    assert len(got) == len(pages) and all(r.verified for r in got)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want


def test_archive_is_never_overwritten(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    path = fresh_dir(spark, "archive-test")
    write_archive(pages, path)
    assert read_archive(spark, path).count() == 0
    with pytest.raises(Exception, match="(?i)exist"):
        write_archive(pages, path)
