import itertools
import math

import pytest
from pyspark.sql import functions as F

from lakeload.llm import urls
from lakeload.llm.common import prepare
from lakeload.llm.jobs import URL_RULES


def test_best_split_equals_trying_all():
    counts = {"spam": 9, "farm": 5, "far": 40, "m": 2, "spa": 30, "mfarm": 1, "a": 50}
    total = sum(counts.values())

    def cost(w):
        return math.log(total + 1) - math.log(counts[w]) if w in counts else math.log(total + 1) + len(w) * math.log(10)

    for name in ["spamfarm", "farma", "qqspam", "x", "amspa"]:
        splits = []
        for cuts in itertools.product([0, 1], repeat=len(name) - 1):
            at = [0, *(k + 1 for k, c in enumerate(cuts) if c), len(name)]
            splits.append([name[a:b] for a, b in zip(at, at[1:])])
        best = min(sum(map(cost, s)) for s in splits)
        assert sum(map(cost, urls.best_split(name, counts, total))) == pytest.approx(best)
    assert urls.best_split("spamfarm", {"spam": 9, "farm": 5}, 14) == ["spam", "farm"]


def test_parts_rules_and_words(spark):
    prepare(spark)
    rows = [
        ("http://WWW.Example.com/en/1?q=/x", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        ("https://example.com/fr/a#b/c", "example.com", "/fr/a", "com/", "allow"),
        ("http://a.NET/es/9", "a.net", "/es/9", "net/es/", "block"),
        ("http://a.net/ES/9", "a.net", "/ES/9", None, None),
        ("http://telecom/x", "telecom", "/x", None, None),
        ("http://x.com", "x.com", "", None, None),
        ("see http://b.com?u=http://c.net/fr/", "b.com", "", None, None),
        ("http://spamcasino.org/a", "spamcasino.org", "/a", None, "block"),
        ("http://É.org/", "É.org", "/", None, None),
        ("no address", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://" + "long" * 300 + ".org/", "long" * 300 + ".org", "/", None, None),
    ]
    plain = [(100 + n, f"http://shop{n}.com/fr/garden", "x") for n in range(400)]
    df = spark.createDataFrame([(n, r[0], "x") for n, r in enumerate(rows)] + [(0, rows[0][0], "x"), *plain], "page_id long, url string, host string")
    got = sorted(urls.judge(df, URL_RULES).collect(), key=lambda r: r.page_id)
    assert len(got) == len(rows) + 401 and got[0] == got[1]
    for r, (_, host, path, rule, verdict) in zip(got[1:], rows):
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict in ((verdict,) if verdict else ("allow", "block")), r
        assert (r.score is None) == (rule is not None)
    assert urls.judge(df.where("false"), URL_RULES).count() == 0


def test_words_that_rules_test_are_not_learned(spark):
    prepare(spark)
    # Made-up sites: a rule blocks most English pages, which says nothing of others.
    made = spark.range(3000).selectExpr("id page_id", "concat('http://a', id % 7, '.example.', if(id % 10 = 0, 'org', 'com'), '/', if(id % 3 = 0, 'de', 'en'), '/', id) url")
    got = {(r.decided, r.verdict): r.n for r in urls.judge(made, URL_RULES).groupBy(F.col("rule").isNotNull().alias("decided"), "verdict").agg(F.count("*").alias("n")).collect()}
    assert got[False, "allow"] == 300 and got[True, "block"] == 1800


def test_names_are_cut_beside_many_other_words(spark):
    prepare(spark)
    asked = ["spamcasino", "essex", "gardenpoker", "ththen"]
    # Made-up sites: many pages with words and codes in their paths.
    plain = spark.range(20_000).selectExpr("id + 100 page_id", "concat('http://shop', id % 50, '.com/en/garden/w', id % 997 + 100, '/', id) url")
    df = plain.unionByName(spark.createDataFrame([(k, f"http://{name}.org/a") for k, name in enumerate(asked)], plain.schema))
    got = {r.page_id: r.verdict for r in urls.judge(df, URL_RULES).where("page_id < 100").collect()}
    assert got[0] == got[2] == "block" and got[1] == got[3] == "allow"
    counts = urls.word_counts(spark.createDataFrame([("garden", 9), ("en", 5000), ("0", 5000)], "word string, pages long"), urls.UNWANTED)
    names = spark.createDataFrame([(a,) for a in asked], "name string")
    got = {r.name: r.words for r in urls.split_names(names, counts).collect()}
    assert got == {"spamcasino": ["spam", "casino"], "essex": ["essex"], "gardenpoker": ["garden", "poker"], "ththen": ["ththen"]}
