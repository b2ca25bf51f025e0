"""Prepare a document table for training: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame.  ``folder``
holds the tables beside the documents (``labels``).  The stages before the last
return the columns of ``docs``; the last returns one row for each packed piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import minhash_forest, mixing, packing, suffix_dedup, toxicity
from keyline.llm.tables import bounded_sample, table
from keyline.llm.token_counts import default_tokenizer
from keyline.session import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    model = toxicity.trained_on(docs, table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(model, "text") < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    surplus = minhash_forest.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier one has too."""
    return suffix_dedup.cleaned(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of rarer languages partly repeated to flatten the shares of the tokens."""
    sample = bounded_sample(docs, "doc_id", "lang", mixing.LABELLED_PER_DOMAIN)
    copies = mixing.mix(docs, sample, highest_rate=float("inf")).where("n_copies <> 1").select("doc_id", "n_copies")
    repeated = F.explode(F.array_repeat(F.lit(1), F.coalesce("n_copies", F.lit(1))))
    # A column of the documents may have any name, also that of the copies.
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    return rows.join(copies, "doc_id", "left").select("row", repeated).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their place in sequences of at most 1024 tokens."""
    return packing.pack(packing.token_pieces(docs, default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the ``documents`` of ``folder``.

    Each stage's result is written as Parquet below the session's checkpoint
    folder and read again, so a lost executor never reaches back into an earlier
    stage.
    """
    docs = table(spark, folder, "documents")
    out = new_run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = os.path.join(out, f"{number}_{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
