"""Judge web addresses by rules, and by the words in them where no rule fits.

Host names run words together.  Their names are cut into words by a unigram
model (the most probable split under the counts of words in paths; whole names
aren't evidence of words), and a multinomial naive
Bayes model, learned from the addresses that rules decide, weighs the words of
host and path.  Rules for a part of a site, such as a language edition, say
nothing of other sites, so they aren't learned from.  Host names, words and weights stay distributed tables; a host
with most of the pages is split once.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import table
from lakeload.llm.exact_dedup import lower_ascii
from lakeload.session import cut

#: Words that mark unwanted sites by themselves.
UNWANTED = ["adult", "betting", "casino", "escort", "gambling", "lottery", "phishing", "pills", "poker", "porn", "sex", "spam", "warez", "xxx"]
#: Blocked pages that each of them is worth when words are weighed, as a share
#: of all pages.
SHARE_OF_PAGES = 0.01
#: Share of all path words that each of them counts for when names are cut.  One
#: of three letters is then cut out only beside other known words ("essex").
SHARE_OF_WORDS = 0.0005
LONGEST_WORD = 20


class Rule(NamedTuple):
    host: str  # holds for its subdomains too
    path: str  # beginning of the path
    verdict: str


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(text, pattern, 1)), F.regexp_extract(text, pattern, 2)


def apply_rules(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as host and path, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), host).endswith(f".{r.host}") & path.startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    return rule, verdict


def best_split(name: str, counts: dict[str, float], total: int) -> list[str]:
    """Most probable words whose concatenation is ``name``.  A word that isn't
    counted costs ten times more for each of its letters."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            word = name[start:end]
            cost = math.log(total + 1) - math.log(counts[word]) if word in counts else math.log(total + 1) + len(word) * math.log(10)
            options.append((best[start][0] + cost, start))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _splitter(total: int):
    schema = pa.schema([("name", pa.string()), ("words", pa.list_(pa.string()))])

    def split(batches):
        for batch in batches:
            names = batch.column("name").to_pylist()
            known = [{w["word"]: w["n"] for w in ws} for ws in batch.column("known").to_pylist()]
            yield table(schema, names, [best_split(n, k, total) for n, k in zip(names, known)])

    return split


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) for distinct names, by word counts (word, n).  Only words
    that occur in a name reach it, so the counts are never gathered."""
    total = int(counts.agg(F.sum("n")).first()[0] or 0)
    size = F.length("name")
    starts = F.sequence(F.lit(1), size)
    cuts = F.transform(starts, lambda s: F.transform(F.sequence(F.lit(1), F.least(size - s + 1, F.lit(LONGEST_WORD))), lambda n: F.substring("name", s, n)))
    pieces = names.where("name != ''").select("name", F.explode(F.array_distinct(F.flatten(cuts))).alias("word"))
    known = pieces.join(counts, "word", "left").groupBy("name")
    held = F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n")))
    return known.agg(held.alias("known")).mapInArrow(_splitter(total), "name string, words array<string>")


def word_counts(said: DataFrame, unwanted: list[str]) -> DataFrame:
    """(word, n) for cutting names, from the words of paths (word, pages).
    Numbers and codes of one or two letters ("en") are left out: they are so
    common in paths that they would be cut out of any name."""
    said = cut(said.where(F.length("word") > 2).groupBy("word").agg(F.sum("pages").cast("double").alias("n")))
    share = SHARE_OF_WORDS * ((said.agg(F.sum("n")).first()[0] or 0) + 1)
    marked = said.sparkSession.createDataFrame([(w, share) for w in unwanted], "word string, n double")
    return said.unionByName(marked).groupBy("word").agg(F.sum("n").alias("n"))


def _tokens(text: Column) -> Column:
    """Words of an address part between signs; numbers count as one word."""
    found = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(found, lambda w: w != ""), lambda w: F.when(w.rlike(r"^\p{N}+$"), "0").otherwise(w))


def _telling(word: Column, rule: Column, rules: list[Rule]) -> Column:
    """Whether a word of a decided address tells of other sites: its rule judges
    whole sites, not a part of them, and doesn't look for the word itself."""
    telling = F.lit(False)
    for r in rules:
        if not r.path.strip("/"):
            telling = telling | (rule == r.host + r.path) & ~word.isin(re.split(r"[\W_]+", r.host.lower()))
    return telling


def judge(pages: DataFrame, rules: list[Rule], unwanted: list[str] = UNWANTED) -> DataFrame:
    """page_id, host, path, rule, verdict and score of every page address.

    The score is the log-odds of ``block``, starting from the odds among the
    pages learned from; it is null where a rule decides, and a page is blocked above zero.  An address
    without words is allowed.  Repeated rows are judged alike.
    """
    host, path = parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = apply_rules(F.col("host"), F.col("path"), rules)
    rows = cut(rows.withColumns({"rule": rule, "decided": verdict}))
    # Equal addresses are weighed once.  The top-level domain isn't a word.
    seen = cut(rows.groupBy("host", "path", "rule", "decided").agg(F.count("*").alias("pages")))
    hosts = seen.select("host").distinct().withColumn("name", F.explode(F.array_distinct(_tokens(F.regexp_replace("host", r"\.?[^.]*$", "")))))
    said = seen.select(F.explode(_tokens(F.col("path"))).alias("word"), "pages")
    names = split_names(hosts.select("name").distinct(), cut(word_counts(said, unwanted)))
    of_host = cut(hosts.join(names, "name").select("host", F.explode("words").alias("word")))
    about = ["host", "path", "rule", "decided", "pages"]
    words = seen.join(of_host, "host").select(*about, "word")
    words = cut(words.unionByName(seen.select(*about, F.explode(_tokens(F.col("path"))).alias("word"))))

    total, allowed = seen.agg(F.sum("pages"), F.sum(F.when(F.col("decided") == "allow", F.col("pages")))).first()
    sightings = SHARE_OF_PAGES * (total or 0)
    seeds = pages.sparkSession.createDataFrame([(w, sightings, "block") for w in unwanted], "word string, pages double, decided string")
    learned = words.where(_telling(F.col("word"), F.col("rule"), rules)).select("word", "pages", "decided").unionByName(seeds)
    # The pages that unwanted words stand for are otherwise like allowed ones.
    alike = len(unwanted) * sightings / (allowed or 1)
    of_verdict = lambda verdict: F.sum(F.when(F.col("decided") == verdict, F.col("pages")).otherwise(0))
    learned = learned.groupBy("word").agg(of_verdict("block").alias("b"), of_verdict("allow").alias("a"))
    learned = cut(learned.withColumn("b", F.col("b") + alike * F.col("a")))
    b, a, v = (float(x or 0) for x in learned.agg(F.sum("b"), F.sum("a"), F.count("*")).first())
    weight = F.log((F.col("b") + 1) / (b + v + 1)) - F.log((F.col("a") + 1) / (a + v + 1))
    weights = learned.select("word", weight.alias("weight"))
    scores = words.where("decided is null").join(weights, "word").groupBy("host", "path").agg(F.sum("weight").alias("score"))
    judged = rows.join(scores, ["host", "path"], "left")
    start = math.log(alike) if allowed and alike else 0.0
    score = F.when(F.col("decided").isNull(), F.coalesce(F.col("score") + start, F.lit(0.0)))
    verdict = F.coalesce("decided", F.when(score > 0, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), score.alias("score"))
