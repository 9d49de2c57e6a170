"""From raw documents to token ids: the corpus pipeline.

Each stage gets the documents that the one before it kept, and all but the last return
the same columns.  ``run`` applies them in turn and stores every stage's result in the
session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import jobs, language_id, mixing, pieces, sentence_spans, simhash
from ledgerspark.llm.workers import small_batches
from ledgerspark.session import fresh_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents in one of the corpus' languages, with ``lang`` set to what was found.

    Each row is judged by its own text, label and source, also if it has no id or shares it.
    """
    small_batches(spark)
    none = F.lit(None).cast("string")
    # rows that agree in all of this get the same answer
    key = F.struct("doc_id", "lang", "source", F.md5(F.col("text").cast("binary")).alias("digest"))
    texts = docs.select(key.alias("id"), "text", F.col("lang").alias("declared"), none.alias("suffix"), F.col("source").alias("host"), none.alias("domain"))
    found = language_id.identify(texts, language_id.train(docs)).where("accepted").select(F.col("id").alias("row_key"), "language").dropDuplicates(["row_key"])
    kept = docs.withColumn("row_key", key).join(found, "row_key")
    return kept.select(*[F.col("language").alias("lang") if c == "lang" else c for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of every near-duplicate group, also of rows that were delivered twice."""
    small_batches(spark)
    return simhash.one_per_group(docs, shingle_words=4, radius=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those with no text left go.

    Documents without an id have no place in the order and stay whole.
    """
    small_batches(spark)
    left = sentence_spans.remove_repeated_passages(docs).where(F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents repeated or left out so that every source comes near its target."""
    return mixing.mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2.0)


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """SentencePiece ids of every document."""
    small_batches(spark)
    return pieces.encode_documents(docs, jobs.piece_model())


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_to_weights),
    ("token_ids", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs, root = jobs.read(spark, location, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, location).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
