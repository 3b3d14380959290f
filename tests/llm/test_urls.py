"""URL parts, rules and the trained classifier; every URL is made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.llm import urls

RULES = (urls.Rule("org", "/", "allow"), urls.Rule("shop.org", "/es/", "block"), urls.Rule("com", "/de/", "block"))
CASES = [
    ("https://Www.Shop.ORG/es/1?x=/de/", "www.shop.org", "/es/1", "shop.org/es/", "block"),
    ("http://shop.org/ES/1", "shop.org", "/ES/1", "org/", "allow"),
    ("http://notshop.org/es/", "notshop.org", "/es/", "org/", "allow"),
    ("ftp://a.com/de/x#y", "a.com", "/de/x", "com/de/", "block"),
    ("http://a.org", "a.org", "", None, "allow"),
    ("http://a.com?q=http://b.com/de/", "a.com", "", None, "allow"),
    ("no scheme/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_rules_and_parts(spark):
    rows = [(i, c[0], "clash") for i, c in enumerate(CASES)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    judged = urls.judge_urls(pages, RULES, urls.UrlClassifier(None, None, 0.0))
    assert [tuple(r)[1:] for r in judged.orderBy("page_id").collect()] == [c[1:] for c in CASES]


def test_classifier_on_held_out_urls(spark):
    n = F.col("id")
    bad = n % 4 == 0
    url = F.when(bad, F.concat(F.lit("http://win-"), n % 90, F.lit("-now.net/a/b/?id="), n * 7919, F.lit("&r="), n)).otherwise(
        F.concat(F.lit("http://site.net/"), F.translate(n.cast("string"), "0123456789", "abcdefghij"))
    )
    rows = spark.range(1200).select(n.alias("page_id"), url.alias("url"), bad.alias("bad"))
    model = urls.train_url_classifier(rows.filter("page_id % 3 > 0"), trees=3, depth=2)
    judged = urls.judge_urls(rows.filter("page_id % 3 = 0"), (), model).join(rows, "page_id")
    right = judged.agg(F.avg(((F.col("verdict") == "block") == F.col("bad")).cast("int"))).first()[0]
    assert right > 0.97


def test_suffix_rates_come_from_all_labelled_urls(spark):
    # 300 hosts that look alike, every third one bad, and one of which a tenth is bad.
    n = F.col("id")
    site = F.lpad((n % 300).cast("string"), 3, "0")
    many = spark.range(3000).select(
        n.alias("page_id"), F.concat(F.lit("http://www.s"), site, F.lit(".net/"), n + 10000).alias("url"),
        (n % 3 == 0).alias("bad"),
    )
    mixed = spark.range(3000, 3500).select(
        n.alias("page_id"), F.concat(F.lit("http://www.mixed.net/"), n + 10000).alias("url"), (n % 10 == 0).alias("bad")
    )
    rows = many.unionAll(mixed)
    model = urls.train_url_classifier(rows, max_rows_per_label=60, trees=3, depth=2)
    rates = {r["suffix"]: r["suffix_bad_rate"] for r in model.suffix_rates.collect()}
    assert len(rates) == 301 and abs(rates["www.mixed.net"] - 0.1) < 0.01
    judged = urls.judge_urls(many, (), model).join(many, "page_id")
    assert judged.filter((F.col("verdict") == "block") != F.col("bad")).isEmpty()


def test_labels_of_single_hosts_do_not_replace_other_features(spark):
    # Every URL has a host of its own, so only its parameters tell a bad one, with two exceptions in thirty.
    n = F.col("id")
    listed = (n % 2 == 0) != (n % 30 < 2)
    url = F.concat(F.lit("http://www.h"), n + 10000, F.lit(".net/a"), F.when(listed, "?a=1&b=2&c=3").otherwise("bcdefghijklm"))
    rows = spark.range(900).select(n.alias("page_id"), url.alias("url"), (n % 2 == 0).alias("bad"))
    model = urls.train_url_classifier(rows.filter("page_id < 600"), trees=3, depth=2)
    judged = urls.judge_urls(rows.filter("page_id >= 600"), (), model).join(rows, "page_id")
    assert judged.agg(F.avg(((F.col("verdict") == "block") == F.col("bad")).cast("int"))).first()[0] > 0.9


@pytest.mark.parametrize("labels", ["false", "bad"])
def test_nothing_to_learn_allows(spark, labels):
    rows = spark.createDataFrame([(1, "http://a.net/", True)], "page_id long, url string, bad boolean")
    model = urls.train_url_classifier(rows.filter(labels))
    assert urls.judge_urls(rows, (), model).first()["verdict"] == "allow"
