"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), works on all that the stage before
kept, and returns documents with their columns; the last returns the place of
every piece of text in the training sequences.  Rows that share an id are one
document and go together; rows without an id are never taken for copies.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import contamination, exact_dedup, jobs, simhash, toxicity
from lakeload.llm.common import prepare, read_table
from lakeload.session import cut


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity below 0.7."""
    model = jobs.toxicity_model(prepare(spark), folder, docs)
    return docs.where(toxicity.toxicity(docs["text"], model)["score"] < 0.7)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    copies = exact_dedup.equal_texts(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each component of near-duplicates."""
    near = simhash.near_duplicates(docs, shingle=3, distance=3)
    copies = near.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with less than a twentieth of their words in benchmark items."""
    blocks = contamination.write_index(read_table(prepare(spark), folder, "benchmark"), size=13)
    found = f"found_{uuid.uuid4().hex}"
    marked = docs.withColumn(found, contamination.contamination(docs["text"], blocks))
    return marked.where(~contamination.is_contaminated(F.col(found))).drop(found)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 4096 tokens with little padding."""
    prepare(spark)
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written and read again."""
    docs = read_table(prepare(spark), folder, "documents")
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, folder))
    return docs
