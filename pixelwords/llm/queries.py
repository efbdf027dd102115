"""The text operators applied to a folder of tables.

Each function takes ``(spark, folder)`` and returns a DataFrame over all rows of
its tables. Digest columns are derived from the operators' own outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelwords.llm import (
    alignment,
    codes,
    exact,
    forest,
    language,
    minhash,
    mixing,
    packing,
    phrases,
    simhash,
    toxicity,
    warc,
)
from pixelwords.llm.tokens import vocabulary_path
from pixelwords.sources.tables import read_table


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under tempered source, language and topic shares, the draw, and what rare levels lack."""
    mixed = mixing.mix_documents(read_table(spark, folder, "documents"), keep=0.75)
    return mixed.select(
        F.col("row.doc_id").alias("doc_id"), "source", "lang", "topic", "tokens", "probability", "sampled", "shortfall", "deviation"
    )


def token_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as read back from token files: place among all tokens, length and checksum."""
    blocks = codes.write_tokens(read_table(spark, folder, "documents"), vocabulary_path())
    return codes.read_tokens(blocks).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels"))
    scored = docs.select(
        "doc_id",
        toxicity.is_held_out("doc_id").alias("held_out"),
        toxicity.toxicity_score(docs, model).alias("score"),
        toxicity.threshold_of(model, "lang").alias("lang_threshold"),
    )
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "lang_threshold")


def pack_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), vocabulary_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents, and the row of each that stays."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose fingerprints differ in at most two bits."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages as read back from web archives: payload size and digest, and what revisits refer to."""
    records = warc.read_archives(warc.write_archives(read_table(spark, folder, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors found for every fiftieth vector."""
    return forest.search_nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page, by a text model learnt from documents with a known language."""
    return language.identify_languages(read_table(spark, folder, "pages"), read_table(spark, folder, "documents"))


def phrases_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return phrases.phrases(read_table(spark, folder, "documents"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies correspond in every document."""
    left, right = vocabulary_path(name=alignment.LEFT), vocabulary_path(name=alignment.RIGHT)
    return alignment.align_tokenizers(read_table(spark, folder, "documents"), left, right)


def minhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 percent of their three-word sequences."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"))
