"""Scoring texts with a hashed maximum-entropy language model.

The probability of a token is factored into the probability of its class, given
the tokens before it, and its share of the class.  The class is a softmax over
n-gram and skip features: the previous word, pairs of classes, and single
classes up to four tokens back, each hashed to a row of weights.  Classes follow
from a word's last letters, so unseen words have one too.

Weights are trained by distributed gradient updates on all training texts.  In each
of a few rounds every task descends from the common weights over its own texts of
that round, and the results are averaged.  Shares within classes come from counts of
all tokens of the training texts.  The most frequent word of each hash slot travels
with the model (a table of fixed size); counts of other words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.tables import in_fold, table
from keyline.llm.words import bounded_slices, mixed, text_bytes, words

_CLASSES = 32
_END_CLASS = _CLASSES - 1
_END = np.uint64(0x1F3D5B79)
_WORD_ROWS = 1 << 13
_ROWS = _WORD_ROWS + _CLASSES**2 + 4 * _CLASSES
_SLOT_BITS = 18
_BLOCK = 1 << 15
_SLICE = 4 << 20
_PARTS = 16
_ROUNDS = 3
_MINIBATCH = 256
_STEPS = 60
_RATE = 0.05
_LAST = np.random.default_rng(29).integers(0, 1 << 31, (2, 256))
_LAST[:, 65:91] = _LAST[:, 97:123]


class Tokens(NamedTuple):
    """Words of some texts and one end after each text."""

    hashes: np.ndarray
    classes: np.ndarray
    counts: np.ndarray


def tokens(texts: pa.Array) -> Tokens:
    """Tokens of a text column; null is empty and has its end only."""
    data, offsets = text_bytes(texts)
    found = words(data, offsets)
    counts = np.diff(found.offsets)
    at = np.arange(len(found.hashes)) + np.repeat(np.arange(len(counts)), counts)
    hashes = np.full(len(found.hashes) + len(counts), _END)
    classes = np.full(len(hashes), _END_CLASS, np.int32)
    hashes[at] = found.hashes
    if len(at):
        last = data[found.ends - 1]
        before = np.where(found.ends - found.starts > 1, data[np.maximum(found.ends - 2, 0)], 0)
        classes[at] = (_LAST[0][last] + _LAST[1][before]) % _END_CLASS
    return Tokens(hashes, classes, counts + 1)


def _features(found: Tokens) -> np.ndarray:
    """Rows of weights for every token, by what stands before it in its text."""
    n = len(found.hashes)
    place = np.arange(n) - np.repeat(np.cumsum(found.counts) - found.counts, found.counts)
    back = []
    for step in range(1, 5):
        # Before a text stand ends.
        classes = np.full(n, _END_CLASS, np.int32)
        classes[step:] = np.where(place[step:] >= step, found.classes[:-step], _END_CLASS)
        back.append(classes)
    word = np.zeros(n, np.int32)
    word[1:] = np.where(place[1:] >= 1, (found.hashes[:-1] >> np.uint64(51)).astype(np.int32), 0)
    pairs = _WORD_ROWS + back[0] * _CLASSES + back[1]
    single = _WORD_ROWS + _CLASSES**2
    return np.stack([word, pairs, *(single + i * _CLASSES + c for i, c in enumerate(back))], axis=1)


def _log_classes(weights: np.ndarray, prior: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log-probabilities of all classes for each token; the prior's where all weights are 0."""
    logits = weights[rows[:, 0]] + prior
    for i in range(1, rows.shape[1]):
        logits += weights[rows[:, i]]
    logits -= logits.max(1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(1, keepdims=True))


def _subtract(weights: np.ndarray, rows: np.ndarray, error: np.ndarray) -> None:
    """Take each token's error from all its rows of weights; a row may occur many times."""
    # Few rows stand for single classes, and each occurs often: a product sums them up.
    single = _WORD_ROWS + _CLASSES**2
    present = np.zeros((len(rows), _ROWS - single), np.float32)
    present[np.arange(len(rows))[:, None], rows[:, 2:] - single] = 1
    weights[single:] -= present.T @ error
    for column in (rows[:, 0], rows[:, 1]):
        order = np.argsort(column.astype(np.int16), kind="stable")
        column = column[order]
        new = np.append(True, column[1:] != column[:-1])
        # Most of the others occur once.
        weights[column[new]] -= error[order[new]]
        np.subtract.at(weights, column[~new], error[order[~new]])


def train(
    texts: DataFrame, prior: np.ndarray, *, text_col: str = "text", id_col: str = "doc_id"
) -> np.ndarray:
    """Weights of the class softmax, learned from every text in one of the rounds.

    ``prior`` holds the log shares of the classes, from which training starts.
    """

    def average(rows: pa.Table) -> pa.Table:
        found = sorted(zip(rows["seen"].to_pylist(), rows["weights"].to_pylist(), strict=True))
        total = sum(seen for seen, _ in found)
        mean = sum(np.frombuffer(w, np.float32) * np.float32(seen / total) for seen, w in found)
        return pa.table({"part": rows["part"][:1], "weights": pa.array([mean.tobytes()], pa.binary())})

    weights = np.zeros((_ROWS, _CLASSES), np.float32)
    for done in range(_ROUNDS):

        def descend(batches: Iterator[pa.RecordBatch], start=weights, rate=_RATE / (1 + done) ** 2):
            own, seen = start.copy(), 0
            for batch in bounded_slices(batches, 0, _SLICE):
                found = tokens(batch.column(0))
                rows = _features(found)
                # A small part is gone over several times.
                passes = 1 if seen else max(1, _STEPS * _MINIBATCH // max(1, len(rows)))
                seen += len(rows)
                for at in list(range(0, len(rows), _MINIBATCH)) * min(passes, _STEPS):
                    block, target = rows[at : at + _MINIBATCH], found.classes[at : at + _MINIBATCH]
                    error = np.exp(_log_classes(own, prior, block))
                    error[np.arange(len(block)), target] -= 1
                    error *= rate
                    _subtract(own, block, error)
            if seen:
                parts = [part.tobytes() for part in np.array_split(own, _PARTS)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(_PARTS), pa.int32()), pa.array([seen] * _PARTS), pa.array(parts, pa.binary())],
                    ["part", "seen", "weights"],
                )

        own_round = F.pmod(F.xxhash64(id_col), F.lit(_ROUNDS)) == done
        found = (
            texts.where(own_round).select(text_col)
            .mapInArrow(descend, "part int, seen long, weights binary")
            .groupBy("part").applyInArrow(average, "part int, weights binary")
            .collect()
        )
        if found:
            whole = b"".join(r.weights for r in sorted(found))
            weights = np.frombuffer(whole, np.float32).reshape(weights.shape)
    return weights


def token_counts(texts: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``(token, class, n)`` for every distinct token, by its hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, 0, _SLICE):
            found = tokens(batch.column(0))
            distinct, first, n = np.unique(found.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.view(np.int64)), pa.array(found.classes[first]), pa.array(n)],
                ["token", "class", "n"],
            )

    found = texts.select(text_col).mapInArrow(count, "token long, class int, n long")
    return found.groupBy("token").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


def score(documents: DataFrame, training: DataFrame, examples: DataFrame) -> DataFrame:
    """Log10 probability of every text under the model and under token counts alone.

    All three need ``doc_id`` and ``text``.  ``training`` gives the counts,
    ``examples``, mostly the same texts, the weights.  Null texts are empty: they
    hold an end only.  Rows that repeat an id are scored together, as one
    document.

    Columns: ``doc_id``, ``n_tokens``, ``n_known`` (in the training texts),
    ``train_tokens``, ``base_score``, ``score``.
    """
    counts = token_counts(training).checkpoint()
    share = np.full(_CLASSES, 1.0)
    total = distinct = 0
    for r in counts.groupBy("class").agg(F.count("*").alias("v"), F.sum("n").alias("n")).collect():
        share[r["class"]] = r.n + 0.5 * (r.v + 1)
        total, distinct = total + r.n, distinct + r.v
    everything = total + 0.5 * (distinct + 1)
    prior = np.log(share / share.sum()).astype(np.float32)
    weights = train(examples, prior)
    slot = F.shiftrightunsigned("token", 64 - _SLOT_BITS)
    common = counts.groupBy(slot.alias("slot")).agg(F.max(F.struct("n", "token")).alias("top"))
    common = common.select("slot", "top.token", "top.n").toArrow()
    slots = np.zeros(1 << _SLOT_BITS, np.uint64)
    logs = np.zeros(1 << _SLOT_BITS)
    at = common["slot"].to_numpy()
    slots[at] = common["token"].to_numpy().view(np.uint64)
    logs[at] = np.log10(common["n"].to_numpy() + 0.5)
    class_logs = np.log10(share)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text with what is known here, and one per text and other token."""
        for batch in bounded_slices(batches, 1, _SLICE):
            found = tokens(batch.column(1))
            n = len(found.counts)
            rows = _features(found)
            gain = np.empty(len(rows))
            for a in range(0, len(rows), _BLOCK):
                own = found.classes[a : a + _BLOCK]
                chosen = _log_classes(weights, prior, rows[a : a + _BLOCK])[np.arange(len(own)), own]
                gain[a : a + _BLOCK] = chosen / np.log(10) - class_logs[own]
            place = (found.hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
            here = slots[place] == found.hashes
            starts = np.cumsum(found.counts) - found.counts
            text = np.repeat(np.arange(n), found.counts)
            other = np.flatnonzero(~here)
            ids = batch.column(0)
            add = lambda x: np.add.reduceat(x, starts) if n else np.empty(0)
            columns = {
                "doc_id": pa.concat_arrays([ids, ids.take(pa.array(text[other]))]),
                "token": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(found.hashes[other].view(np.int64))]),
                "n_tokens": np.concatenate([found.counts, np.zeros(len(other), np.int64)]),
                "n_known": np.concatenate([add(here.astype(np.int64)), np.zeros(len(other), np.int64)]).astype(np.int64),
                "logs": np.concatenate([add(np.where(here, logs[place], 0)), np.zeros(len(other))]),
                "gain": np.concatenate([add(gain), np.zeros(len(other))]),
            }
            yield pa.RecordBatch.from_pydict(columns)

    kinds = "doc_id long, token long, n_tokens long, n_known long, logs double, gain double"
    parts = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(local, kinds)
    # Texts' own rows have no token; the join leaves them as they are.
    known = parts.join(counts.select("token", "n"), "token", "left")
    is_token = F.col("token").isNotNull()
    sums = known.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n").isNotNull(), 1).otherwise(0)).alias("n_known"),
        F.sum(F.col("logs") + F.when(is_token, F.log10(F.coalesce("n", F.lit(0)) + 0.5)).otherwise(0.0)).alias("logs"),
        F.sum("gain").alias("gain"),
    )
    return sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(everything))).alias("base_score"),
        (F.col("logs") + F.col("gain")).alias("score"),
    )


def score_query(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of four of five folds of ids.

    ``held_out`` tells the documents that the model has not seen.
    """
    documents = table(spark, folder, "documents")
    training = documents.where(~in_fold("doc_id", 5, 1))
    scored = score(documents, training, training)
    return scored.withColumn("held_out", in_fold("doc_id", 5, 1))
