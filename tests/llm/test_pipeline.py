"""The whole preparation of a small corpus.  All texts are made up for the test."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from keyline.llm import suffix_dedup

COMMON = [f"{a}{b}" for a in ("mar", "tel", "sor", "bin", "lud", "kar") for b in ("en", "ot", "ila", "um", "est", "ano", "ir")]
RUDE = ["grumblefool", "snotwaffle", "dimwhistle"]


def _text(rng, n=80):
    return " ".join(rng.choice(COMMON) for _ in range(n))


def test_rejected_and_repeated_documents_go_and_all_others_are_packed(spark, scratch):
    rng = random.Random(21)
    texts = {i: _text(rng) for i in range(240)}
    toxic = set(range(0, 240, 4))
    for i in toxic:
        words = texts[i].split()
        words[30:36] = rng.choices(RUDE, k=6)
        texts[i] = " ".join(words)
    texts[300] = texts[1]
    texts[301] = texts[2] + " ending"
    texts[302], texts[303] = None, ""
    rows = [(i, text, "en", i % 3) for i, text in texts.items()]
    # ``n_copies`` is also the name of a column that one of the stages makes.
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_copies int")
    documents.write.parquet(os.path.join(scratch, "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(240)], "doc_id long, toxic int")
    labels.write.parquet(os.path.join(scratch, "labels.parquet"))

    pieces = corpus_pipeline.run(spark, scratch)
    clean = set(range(240)) - toxic
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == clean | {302, 303}
    longest = pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens")).agg(F.max("tokens")).first()[0]
    assert longest <= 1024


def test_mixing_keeps_the_columns_of_the_documents(spark):
    rows = [(i, _text(random.Random(i)), "en", 7) for i in range(20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_copies int")
    mixed = corpus_pipeline.mix_languages(spark, documents, "")
    assert mixed.columns == documents.columns
    assert {r.n_copies for r in mixed.collect()} == {7}


def test_texts_too_short_for_a_passage_stay_as_they_are(spark):
    rows = [(1, "short"), (2, "short"), (3, ""), (4, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text or "" for r in suffix_dedup.cleaned(documents).collect()} == {i: t or "" for i, t in rows}
