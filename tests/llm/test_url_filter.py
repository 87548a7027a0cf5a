import re

from pyspark.sql import functions as F

from marketlake.llm import url_filter as U

URLS = [
    "https://WWW.Example.com/en/1?x=/a", "http://example.com/en/", "http://shop.example.com/en/x", "http://example.com/EN/x", "ftp://a.net/es/1#t", "x.net/es/1", None, "", "http://net/fr/",
    "http://É.com/", "http://a.b.net/fr", "see http://a.com/p://q", "http://com", "http://.com/", "http://example.com?x=/en/",
]


def _judge(url):
    m = re.search(r"(?s)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, block) for h, p, block in U.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, False)))


def test_rules_match_plain_comparison(spark):
    rows = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    found = {r.page_id: (r.host, r.path, r.rule, r.blocked) for r in U.judge(rows).collect()}
    assert found == {i: _judge(u) for i, u in enumerate(URLS)}
    assert U.judge(rows.limit(0)).count() == 0


def test_large_list_and_other_verdict(spark):
    rules = [(f"h{i}.org", f"/{i % 10}/", i % 2 == 0) for i in range(20000)]
    urls = spark.range(0, 20000, 7).select(F.format_string("http://www.h%d.org/%d/page", "id", F.col("id") % 10).alias("url"), "id")
    assert U.judge(urls, rules=rules).where("rule is null or blocked <> (id % 2 = 0)").count() == 0
    assert U.judge(urls, rules=[], block_others=True).where("not blocked or rule is not null").count() == 0


def test_stored_strings_settle_equal_hashes(tmp_path, monkeypatch):
    monkeypatch.setattr(U.xxhash, "xxh64_intdigest", lambda s: len(s))
    U.DigestArray.write(str(tmp_path / "rules"), [("ab", "/", True), ("cd", "/", False), ("e", "/", True)])
    held = U.DigestArray(str(tmp_path / "rules"))
    found = held.find([b"cd/", b"ab/", b"xx/", b"e/", b""])
    assert found[2] == found[4] == -1
    assert [int(held.blocks[i]) for i in found[[0, 1, 3]]] == [0, 1, 1]


def test_hosts_of_many_labels(spark):
    urls = spark.createDataFrame([("http://" + "a." * 20_000 + "example.com/en/x",)] * 50, "url string")
    assert {(r.rule, r.n) for r in U.judge(urls).select("rule", F.length("host").alias("n")).collect()} == {("example.com/en/", 40_011)}
