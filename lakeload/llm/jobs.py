"""The corpus operators applied to the tables of a corpus folder.

Every job takes (spark, folder) and reads whole tables.  Tokenizer files come
from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import alignment, contamination, exact_dedup, language_model, line_labels, packing, passages, records, resampling, simhash, token_counts, toxicity, urls
from lakeload.llm.common import id_fold, prepare, read_table
from lakeload.session import cut


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a 4096-token context."""
    docs = read_table(prepare(spark), folder, "documents")
    return token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))


def _digest(doc_id, start, ids):
    return doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as record files of token ids, read them back and
    give each record's place and checksum."""
    docs = read_table(prepare(spark), folder, "documents")
    written = records.write_records(docs, tokenizer_file("byte_bpe_50k.json").decode(), end_id=0)
    return records.map_records(spark, written, _digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences of 4096 tokens."""
    return pack_documents(read_table(prepare(spark), folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Place of every piece of the documents in sequences of 4096 tokens."""
    pieces = packing.tokenise(docs, tokenizer_file("word_bpe_49k.json").decode(), end_id=1)
    slim = pieces.select("doc_id", "row", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(slim).drop("row")


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text, and which one of each stays."""
    return exact_dedup.equal_texts(read_table(prepare(spark), folder, "documents"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose SimHash fingerprints are within 3 bits."""
    return simhash.near_duplicates(read_table(prepare(spark), folder, "documents"), shingle=3, distance=3)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is in windows of 13 words of benchmark items."""
    blocks = contamination.write_index(read_table(prepare(spark), folder, "benchmark"), size=13)
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", contamination.contamination(docs["text"], blocks).alias("found"))
    c = F.col("found")
    return found.select(
        "doc_id",
        c["n_words"].alias("n_words"),
        contamination.hit_words(c).alias("n_hit"),
        F.size(c["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(c["items"], ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated(c).alias("contaminated"),
    )


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> toxicity.Model:
    """Learned from two thirds of the labels; the rest measures it."""
    docs = docs or read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(id_fold(F.col("doc_id"), 3) != 1)
    return toxicity.fit(docs, labels.select("doc_id", F.col("toxic").alias("label")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with its toxic passages."""
    docs = read_table(prepare(spark), folder, "documents")
    found = docs.select("doc_id", toxicity.toxicity(docs["text"], toxicity_model(spark, folder)).alias("t"))
    return found.select(
        "doc_id",
        (id_fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        F.col("t.score").alias("score"),
        (F.col("t.score") >= 0.7).cast("int").alias("predicted"),
        F.col("t.passages").alias("passages"),
    )


#: Which language editions of the example sites are wanted.
URL_RULES = [
    urls.Rule("com", "/", "allow"),
    urls.Rule("example.com", "/en/", "block"),
    urls.Rule("www.example.com", "/en/", "allow"),
    urls.Rule("net", "/es/", "block"),
    urls.Rule("net", "/fr/", "block"),
]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is wanted, by rule or by its words."""
    return urls.judge(read_table(prepare(spark), folder, "pages"), URL_RULES)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of six sevenths of them."""
    docs = read_table(prepare(spark), folder, "documents")
    held_out = id_fold(F.col("doc_id"), 7) == 2
    model = language_model.train(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), language_model.score(docs["text"], model).alias("s"))
    s = F.col("s")
    return scored.select(
        "doc_id",
        "held_out",
        s["n_tokens"].alias("n_tokens"),
        s["n_known"].alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        s["base_score"].alias("base_score"),
        s["score"].alias("score"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several documents share, and which occurrence stays."""
    return passages.repeated_passages(read_table(prepare(spark), folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, weighted towards the benchmark's words."""
    docs, target = (read_table(prepare(spark), folder, name) for name in ("documents", "benchmark"))
    drawn = resampling.resample(docs, target.select(F.col("item_id").alias("doc_id"), "text"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece tokenizer correspond in
    every document."""
    docs = read_table(prepare(spark), folder, "documents")
    found = alignment.align(docs, tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))
    written = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = cut(found.select("doc_id", "n_a", "n_b", "n_links", "pairs", written.alias("groups_sha256")))
    s = alignment.link_scores(F.col("pairs"), alignment.pair_counts(found))
    scored = found.withColumn("s", s)
    return scored.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", F.col("s.n_best").alias("n_best"), F.col("s.count_sum").alias("count_sum"), "groups_sha256"
    )


def quality_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are mostly content, learned from two thirds of the
    quality labels; the rest measures it."""
    docs = read_table(prepare(spark), folder, "documents")
    labels = read_table(spark, folder, "labels").where(id_fold(F.col("doc_id"), 3) != 1)
    field = line_labels.fit(docs, labels.select("doc_id", F.col("quality").alias("label")))
    judged = line_labels.judge(docs, field)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_words")
