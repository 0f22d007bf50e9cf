"""Urls judged by rules and listed hosts, against a plain reading of both."""

from pyspark.sql import functions as F

from formledger.llm.url_filter import Rule, build_cascade, judge_urls, listed_in, unwanted_host

RULES = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("com", "/de/", "block")]

#: url, host, path, rule, verdict
CASES = [
    ("https://Example.ORG/es/Page?q=1", "example.org", "/es/Page", "example.org/es/", "block"),
    ("https://sub.example.org/es/", "sub.example.org", "/es/", "example.org/es/", "block"),
    ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("https://casino.org/x#frag", "casino.org", "/x", "org/", "allow"),
    ("https://casino.net/x#frag", "casino.net", "/x", None, "block"),
    ("https://my-casino.net?x=/y", "my-casino.net", "", None, "block"),
    ("https://casinos.net/", "casinos.net", "/", None, "allow"),
    ("https://example.org", "example.org", "", None, "allow"),
    ("a://b://c/d", "b:", "//c/d", None, "allow"),
    ("line\nbreak://host.com/de/\nrest", "host.com", "/de/\nrest", "com/de/", "block"),
    ("https://ÉCOLE.com/de/", "École.com", "/de/", "com/de/", "block"),
    ("no scheme", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules_and_listed_hosts(spark):
    rows = [(i, c[0], "other", "other", "other") for i, c in enumerate([*CASES, CASES[0]])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, key string, listed string")
    found = judge_urls(pages, RULES, unwanted_host(F.col("host"))).orderBy("page_id").collect()
    for row, case in zip(found, [*CASES, CASES[0]], strict=True):
        assert tuple(row)[1:] == case[1:]
    assert judge_urls(pages.limit(0), RULES, unwanted_host(F.col("host"))).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    for listed in (0, 1, 7, 400, 3000):
        universe = spark.range(3000).select(F.xxhash64("id").alias("key"), (F.col("id") < listed).alias("listed"))
        levels = build_cascade(universe)
        assert universe.where(listed_in(F.col("key"), levels) != F.col("listed")).count() == 0
