"""Subword ids against the SentencePiece library, on odd texts made up for the test and on the documents."""

import os

import sentencepiece
from pyspark.sql import functions as F

from logweave.llm.pieces import model_path
from logweave.llm.subwords import decode, encode_documents
from logweave.llm.tables import corpus_table

ODD = [None, "", " ", "a", "  two  spaces   ", "line\n\nbreak\tTab", "漢字 🙂 é ß \x01", "x" * 3000, "hellohello" * 4, "the the", "</s> <0x0A>", "aaaaaaaaaaaaaaaa", "🙂🙂"]


def test_ids_equal_the_library_and_decode_to_the_text(spark, data_dir):
    odd = spark.createDataFrame([*enumerate(ODD, 10**6), (5 * 10**6, "twice"), (5 * 10**6, "twice"), (None, "no id")], "doc_id long, text string")
    docs = corpus_table(spark, os.path.join(data_dir, "sf0.001"), "documents").select("doc_id", "text").unionByName(odd).withColumn("word", F.lit(1))
    model = sentencepiece.SentencePieceProcessor(model_file=model_path())
    expected = sorted((r["doc_id"] or -1, model.encode(r["text"] or ""), r["text"] or "") for r in docs.collect())
    encoded = encode_documents(docs)
    got = sorted((r[0] or -1, r[1], r[2]) for r in encoded.select("doc_id", "ids", decode(F.col("ids"))).collect())
    assert len(got) == len(expected)
    for have, want in zip(got, expected, strict=True):
        assert have == want
    assert encode_documents(docs.limit(0)).count() == 0


def test_texts_are_encoded_where_they_are_read(spark):
    folder = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(folder))
    encoded = encode_documents(spark.range(3).selectExpr("id AS doc_id", "'some words' AS text"))
    assert encoded.count() == 3
    assert set(os.listdir(folder)) == before
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
