"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns the documents it
keeps; the last returns the place of every token.  Between stages, documents are written
to the shared checkpoint folder, so that a lost executor costs only the work of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import packing, toxicity
from logweave.llm.exact_duplicates import exact_duplicates
from logweave.llm.near_duplicates import near_duplicates
from logweave.llm.repeated_passages import remove_repeated_passages
from logweave.llm.tables import corpus_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, does not reject."""
    model = toxicity.fit_toxicity(docs, corpus_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity_score(model, F.col("text")) < 0.5)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(stored(dropped.select("doc_id"), "dropped"), "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    return _without(docs, exact_duplicates(docs, keep="largest").filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return _without(docs, near_duplicates(docs).filter("doc_id <> component_id"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds already."""
    cleaned = remove_repeated_passages(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 1,024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table of ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
