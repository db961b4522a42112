"""Find documents with equal text by comparing lists of chunk identifiers.

Texts are cut where their content says so, so equal texts give equal chunks.
Each distinct chunk travels once, to verify that its 64-bit identifier stands
for one text only; identifiers that don't are told apart by a number.  After
that documents are compared by their ordered identifier lists, which are about
a hundredth of the text.  Only DataFrame functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.common import text_of
from lakeload.session import cut

#: A chunk ends after a vowel and white space once it has 400 characters, at
#: the end of the text, or else at 4000 characters.
CHUNKS = r"(?s).{400,3998}?(?:[aeiou]\s|\z)|.{1,4000}"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, everything else as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _ambiguous(chunks: DataFrame) -> DataFrame | None:
    """Chunks whose identifier also stands for another text, numbered; None
    when every identifier is unique, so that chunks travel only once."""
    distinct = chunks.select("id", "chunk").distinct()
    shared = cut(distinct.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id"))
    if shared.isEmpty():
        return None
    texts = distinct.join(shared, "id").groupBy("id").agg(F.sort_array(F.collect_list("chunk")).alias("texts"))
    return cut(texts.select("id", F.posexplode("texts").alias("variant", "chunk")))


def equal_texts(docs: DataFrame, identify: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: the id that stays of its group of equal texts
    (the largest), the group's size, whether the document is that one, and the
    SHA-256 of the text.  Case of A-Z is ignored and null counts as empty.

    Rows that repeat an id with an equal text share one answer, and a null id
    stays only in a group without any other.
    """
    texts = text_of(docs).select("doc_id", lower_ascii(F.col("text")).alias("text"))
    split = texts.select("doc_id", "text", F.regexp_extract_all("text", F.lit(CHUNKS), F.lit(0)).alias("chunks"))
    recipes = cut(
        split.select(
            "doc_id",
            F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
            F.transform("chunks", lambda chunk: identify(chunk)).alias("recipe"),
        )
    )
    pieces = split.select("doc_id", "text", F.posexplode("chunks").alias("pos", "chunk"))
    pieces = pieces.withColumn("id", identify(F.col("chunk")))
    ambiguous = _ambiguous(pieces)
    if ambiguous is None:
        recipes = recipes.withColumn("variants", F.lit(""))
    else:
        sha = F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")
        found = pieces.join(ambiguous, ["id", "chunk"]).select(sha, "pos", "variant").distinct()
        found = found.groupBy("text_sha256").agg(F.sort_array(F.collect_list(F.struct("pos", "variant"))).cast("string").alias("variants"))
        recipes = recipes.join(found, "text_sha256", "left").fillna("", ["variants"])
    groups = recipes.groupBy("recipe", "variants").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    joined = recipes.join(groups, ["recipe", "variants"])
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return joined.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
