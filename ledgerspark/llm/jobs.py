"""The corpus operations as jobs over a folder of tables.

Each job takes the session and the folder that holds ``documents``, ``embeddings`` or
``pages`` as ``<table>.parquet``, and works on every row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import (
    alignment,
    byte_pairs,
    html_text,
    language_id,
    mixing,
    pieces,
    ranked_search,
    repeated_bytes,
    sentence_spans,
    simhash,
    top_k,
    url_rules,
    vector_duplicates,
)
from ledgerspark.llm.workers import small_batches
from ledgerspark.session import fresh_dir

#: Host, path and verdict of the crawl rules in force.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{location}/{table}.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_model() -> str:
    """The vocabulary of 32,000 pieces."""
    return vocabulary("piece_bpe_32k.model")


def encode_corpus(spark: SparkSession, location: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return pieces.encode_documents(read(spark, location, "documents"), piece_model())


def group_near_copies(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read(spark, location, "documents"), shingle_words=4, radius=4)


def drop_repeated_bytes(spark: SparkSession, location: str) -> DataFrame:
    """What every document keeps without the 50-byte strings of earlier ones: sizes and a digest."""
    kept = repeated_bytes.remove_repeated_bytes(read(spark, location, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate group of every embedding among those of its label."""
    return vector_duplicates.near_duplicate_vectors(read(spark, location, "embeddings"), least=0.93)


def extract_pages(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(read(spark, location, "pages"), keep=("url",))


def identify_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document and page.

    The text model learns from the documents' labels.  A document's source stands for its
    host.  Rows carry ``doc_id`` or ``page_id``.
    """
    docs, pages = read(spark, location, "documents"), read(spark, location, "pages")
    none, host = F.lit(None).cast("string"), url_rules.url_host(F.col("url"))
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.lit(None).cast("long").alias("page_id")).alias("id")
    texts = docs.select(
        key, "text", F.lit(False).alias("markup"), none.alias("declared"), none.alias("suffix"), F.col("source").alias("host"), none.alias("domain")
    )
    key = F.struct(F.lit(None).cast("long").alias("doc_id"), F.col("page_id").cast("long").alias("page_id")).alias("id")
    markup = pages.select(
        key,
        F.col("html").alias("text"),
        F.lit(True).alias("markup"),
        language_id.markup_language(F.col("html")).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"),
        host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"),
    )
    found = language_id.identify(texts.unionByName(markup), language_id.train(docs), markup=F.col("markup"))
    return found.select("id.doc_id", "id.page_id", "language", "probability", "accepted")


def judge_pages(spark: SparkSession, location: str) -> DataFrame:
    """Rule and verdict of the crawl rules for every page's url."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(read(spark, location, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def search_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding by whole-number inner product."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = read(spark, location, "embeddings").where(finite).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = top_k.top_k(vectors, vectors.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def drop_repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return sentence_spans.remove_repeated_passages(read(spark, location, "documents"))


def plan_source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words the mix takes of every document."""
    plan = mixing.plan_mix(read(spark, location, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def rank_documents(spark: SparkSession, location: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.best_documents(read(spark, location, "documents"), read(spark, location, "benchmark"), 50)


def align_vocabularies(spark: SparkSession, location: str) -> DataFrame:
    """Which byte-level tokens and pieces stand for the same bytes in every document, and how common their links are."""
    files, table = (vocabulary("byte_bpe_50k.json"), piece_model()), fresh_dir(spark, "alignment")
    aligned = alignment.align_documents(read(spark, location, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), digest.alias("groups_sha256"), "links").write.parquet(table)
    return alignment.weigh_links(spark.read.parquet(table), *files)


def encode_words(spark: SparkSession, location: str) -> DataFrame:
    """Ids of every document in a lower-cased word vocabulary, and what they decode to, as digests."""
    found = byte_pairs.encode_documents(read(spark, location, "documents"), vocabulary("word_bpe_49k.json"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
