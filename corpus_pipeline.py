"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept, and the folder of tables, and returns what it keeps; all
but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelwords.llm import exact, mixing, packing, simhash, toxicity
from pixelwords.llm.tokens import vocabulary_path
from pixelwords.session import new_run_dir
from pixelwords.sources.tables import read_table, save_stage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold of their language. The model learns from the labels in ``folder``."""
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.filter(toxicity.toxicity_score(docs, model) < toxicity.threshold_of(model, "lang"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each component of near copies."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample of three quarters of all tokens whose sources, languages and topics have their target shares."""
    return mixing.mix_documents(docs, keep=0.75).filter("sampled").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: pieces of documents with their token ids."""
    return packing.pack_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each is saved and read back before the next."""
    base = new_run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = save_stage(stage(spark, docs, folder), f"{base}/{number}")
    return docs
