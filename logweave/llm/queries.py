"""Corpus queries over the tables of a folder: ``(spark, folder)`` to a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import exact_duplicates as exact
from logweave.llm import near_duplicates as near
from logweave.llm import (
    collocations,
    language_model,
    licenses,
    main_text,
    overlapping_texts,
    packing,
    repeated_passages,
    spelling_variants,
    subwords,
    toxicity,
    vector_search,
)
from logweave.llm.tables import corpus_table, held_out


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out of learning."""
    docs = corpus_table(spark, folder, "documents")
    labels = corpus_table(spark, folder, "labels").filter(~held_out("doc_id", 5))
    model = toxicity.fit_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out("doc_id", 5).alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and the removed spans."""
    docs = corpus_table(spark, folder, "documents")
    return repeated_passages.remove_repeated_passages(docs).select("doc_id", "text", "removed")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with exactly equal texts: the one with the largest id."""
    return exact.exact_duplicates(corpus_table(spark, folder, "documents"), keep="largest")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 1,024 tokens."""
    return packing.pack_documents(corpus_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by steps of two bits or fewer."""
    return near.near_duplicates(corpus_table(spark, folder, "documents"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word runs."""
    return overlapping_texts.overlapping_texts(corpus_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return collocations.collocations(corpus_table(spark, folder, "documents"))


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The form that every frequent word of the documents is most likely a variant of."""
    return spelling_variants.spelling_variants(spelling_variants.word_counts(corpus_table(spark, folder, "documents")))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names, in fixed phrases and by longer notices."""
    scanned = licenses.license_spans(corpus_table(spark, folder, "documents"))
    fixed = F.filter("notices", lambda n: n["phrase"].isin(list(licenses.PHRASES)))

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    starts = F.transform("fixed", lambda n: n["first"])
    return scanned.withColumn("fixed", fixed).select(
        "doc_id",
        "n_words",
        F.size("fixed").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.col("fixed")).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"),
        "notices",
    )


def most_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the highest inner product in units of 1/1024."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = corpus_table(spark, folder, "embeddings").filter(finite).select("vec_id", whole.alias("vector"))
    return vector_search.top_inner_products(vectors, vectors.filter("vec_id % 100 = 0"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a tenth of the documents is held out of learning."""
    docs = corpus_table(spark, folder, "documents")
    scored = language_model.document_probabilities(docs, ~held_out("doc_id", 10))
    return scored.withColumn("held_out", held_out("doc_id", 10))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without menus, adverts, footers and the like."""
    pages = corpus_table(spark, folder, "pages")
    text = main_text.main_text(main_text.fit_trees(pages), F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def subword_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, with their number."""
    encoded = subwords.encode_documents(corpus_table(spark, folder, "documents"))
    return encoded.withColumn("n_ids", F.size("ids").cast("long"))
