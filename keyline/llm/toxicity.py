"""Toxicity scores from averaged subword embeddings and a linear softmax.

A window of a few words is the average of the embeddings of its character 3- to
5-grams; a linear softmax on that average gives the probability that the window
is toxic.  Misspelled words share most n-grams with the words seen in training,
so they score alike.  A text scores as its most toxic window: one insult in a
long text counts in full.

Embeddings and softmax are trained together, with numpy, on a bounded sample of
labelled texts.  Labels belong to texts, not windows, so every training pass
takes the window of each text that scores highest so far.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.tables import bounded_sample, in_fold, table
from keyline.llm.words import powers

TEXTS_PER_CLASS = 1500
THRESHOLD = 0.7
WINDOW = 5
_SIZES = (3, 4, 5)
_BITS = 17
_WIDTH = 8
_PASSES = 4
_STEPS = 40
_PRIOR = 20.0
_DECAY = 3e-6
_RATE = 0.1
_BLOCK = 1 << 18
_OVERLAP = 1 << 10

# Letters in lower case, digits and all bytes of non-ASCII characters; anything else is a gap.
_SYMBOL = np.full(256, 32, np.uint8)
_SYMBOL[48:58] = np.arange(48, 58)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(97, 123)
_SYMBOL[128:] = np.arange(128, 256)
_VALUE = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)[_SYMBOL]


class ToxicityModel(NamedTuple):
    """Log-odds per n-gram bucket, which is embedding times softmax, and the bias."""

    shares: np.ndarray
    bias: float


class _Block:
    """N-grams and words of some pieces of text, joined by gaps."""

    def __init__(self, pieces: list[bytes]) -> None:
        raw = np.frombuffer(b" " + b" ".join(pieces) + b" ", np.uint8)
        n = self.n = len(raw)
        gap = _SYMBOL[raw] == 32
        gaps = np.flatnonzero(gap)
        up, down = powers(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUE[raw] * up[:n], out=sums[1:])
        room = np.append(gaps, n)[np.cumsum(gap)] - np.arange(n)
        self.grams = []
        for size in _SIZES:
            last = max(0, n - size)
            h = (sums[size : size + last] - sums[:last]) * down[:last]
            h = (h ^ (h >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            inside = room[:last] >= size - 1
            self.grams.append(((h >> np.uint64(64 - _BITS)).astype(np.int32), inside))
        # Words, from the gap before each to the gap after it, and each piece's first word.
        filled = np.flatnonzero(np.diff(gaps) > 1)
        self.starts, self.ends = gaps[filled], gaps[filled + 1]
        self.bounds = np.cumsum([0, *(len(p) + 1 for p in pieces)])
        self.first = np.searchsorted(self.starts, self.bounds)

    def best_windows(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and mean share of each piece's best window; -1 and minus infinity without words."""
        total, count = np.zeros(self.n + 1), np.zeros(self.n + 1, np.int32)
        for buckets, inside in self.grams:
            total[1 : len(buckets) + 1] += shares[buckets] * inside
            count[1 : len(buckets) + 1] += inside
        total, count = np.cumsum(total), np.cumsum(count)
        per_piece = np.diff(self.first)
        best, value = np.full(len(per_piece), -1), np.full(len(per_piece), -np.inf)
        some = np.flatnonzero(per_piece)
        if not len(some):
            return best, value
        at = np.arange(len(self.starts))
        stop = np.minimum(at + WINDOW, np.repeat(self.first[1:][some], per_piece[some]))
        begin, end = self.starts, self.ends[stop - 1]
        mean = (total[end] - total[begin]) / np.maximum(count[end] - count[begin], 1)
        full = stop - at == WINDOW
        full[self.first[:-1][some]] = True
        mean[~full] = -np.inf
        value[some] = np.maximum.reduceat(mean, self.first[:-1][some])
        hits = np.flatnonzero(mean == np.repeat(value[some], per_piece[some]))
        owner, where = np.unique(np.searchsorted(self.first[1:], hits, "right"), return_index=True)
        best[owner] = hits[where]
        return best, value

    def window_grams(self, piece: int, word: int) -> np.ndarray:
        """Buckets of the window of ``piece`` that begins with ``word``."""
        begin = self.starts[word]
        end = self.ends[min(word + WINDOW, self.first[piece + 1]) - 1]
        return np.concatenate([b[begin:end][i[begin:end]] for b, i in self.grams])


def _blocks(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, _Block]]:
    """Blocks, each with the number of the text that a piece is from; long texts in pieces."""
    pieces, owners, size = [], [], 0
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace")
        for at in range(0, max(len(raw), 1), _BLOCK):
            piece = raw[max(0, at - _OVERLAP) : at + _BLOCK]
            if pieces and size + len(piece) > _BLOCK:
                yield np.array(owners), _Block(pieces)
                pieces, owners, size = [], [], 0
            pieces.append(piece)
            owners.append(i)
            size += len(piece)
    if pieces:
        yield np.array(owners), _Block(pieces)


def _log_odds(texts: list[str | None], toxic: np.ndarray) -> np.ndarray:
    """Smoothed log-odds of the texts that hold each bucket: where training first looks."""
    seen = np.full((2, 1 << _BITS), _PRIOR)
    for owners, block in _blocks(texts):
        piece = np.repeat(np.arange(len(owners)), np.diff(block.bounds))
        for buckets, inside in block.grams:
            inside = np.flatnonzero(inside[: len(piece)])
            keys = np.unique((piece[inside] << _BITS) | buckets[inside])
            label = toxic[owners[keys >> _BITS]]
            for c in (0, 1):
                seen[c] += np.bincount(keys[label == c] % (1 << _BITS), minlength=1 << _BITS)
    share = seen / (_PRIOR + np.array([[(toxic == 0).sum()], [(toxic == 1).sum()]]))
    return np.log(share[1]) - np.log(share[0])


def fit(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """Train on texts marked 1 (toxic) or 0.  Without both marks every text scores alike."""
    toxic = np.asarray(toxic, np.int64)
    rate = (toxic.sum() + 1) / (len(toxic) + 2)
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << _BITS, np.float32), float(np.log(rate / (1 - rate))))
    rng = np.random.default_rng(5)
    embeddings = np.zeros((1 << _BITS, _WIDTH), np.float32)
    softmax = rng.normal(0, 1, (_WIDTH, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    shares = _log_odds(texts, toxic)
    clean: list[np.ndarray] = []
    for _ in range(_PASSES):
        bags, labels = list(clean), [0] * len(clean)
        for owners, block in _blocks(texts):
            best, _ = block.best_windows(shares)
            for piece in np.flatnonzero(best >= 0):
                grams = block.window_grams(piece, best[piece])
                if not len(grams):
                    continue
                if toxic[owners[piece]]:
                    bags.append(grams)
                    labels.append(1)
                else:
                    other = rng.integers(block.first[piece], block.first[piece + 1])
                    for g in (grams, block.window_grams(piece, other)):
                        if len(g):
                            bags.append(g)
                            labels.append(0)
                            clean.append(g)
        _descend(embeddings, softmax, bias, bags, np.array(labels))
        shares = embeddings @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(shares.astype(np.float32), float(bias[1] - bias[0]))


def _descend(embeddings, softmax, bias, bags: list[np.ndarray], labels: np.ndarray) -> None:
    """Adam steps on the cross-entropy of all bags, for embeddings, softmax and bias at once."""
    lengths = np.array([len(b) for b in bags])
    used, slots = np.unique(np.concatenate(bags), return_inverse=True)
    starts = np.cumsum(lengths) - lengths
    bag_of = np.repeat(np.arange(len(bags)), lengths)
    order = np.argsort(slots, kind="stable")
    slot_starts = np.searchsorted(slots[order], np.arange(len(used)))
    weight = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    target = np.eye(2, dtype=np.float32)[labels]
    values = [embeddings[used], softmax, bias]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, _STEPS + 1):
        vectors = values[0]
        means = np.add.reduceat(vectors[slots], starts, axis=0) / lengths[:, None]
        logits = means @ values[1] + values[2]
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = (odds / odds.sum(1, keepdims=True) - target) * weight[:, None]
        back = ((error @ values[1].T) / lengths[:, None]).astype(np.float32)
        grads = [
            np.add.reduceat(back[bag_of[order]], slot_starts, axis=0) + _DECAY * vectors,
            means.T @ error,
            error.sum(0),
        ]
        for value, grad, (first, second) in zip(values, grads, moments, strict=True):
            first += 0.1 * (grad - first)
            second += 0.01 * (grad * grad - second)
            scaled = (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            value -= (_RATE * scaled).astype(np.float32)
    embeddings[used] = values[0]


def fit_sample(labelled: DataFrame, *, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on all rows of a bounded sample; rows with other labels than 0 and 1 are ignored."""
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(text_col, label_col).toPandas()
    rows = rows.sort_values([label_col, text_col], na_position="first")
    return fit(rows[text_col].tolist(), rows[label_col].to_numpy())


def toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """Probability (0..1) that a text is toxic; 0 for null and texts without words."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            best = np.full(len(texts), -np.inf)
            for owners, block in _blocks(texts.to_pylist()):
                np.maximum.at(best, owners, block.best_windows(model.shares)[1])
            yield pa.array(1 / (1 + np.exp(-(best + model.bias).clip(-50, 50))))

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double")(text)


def trained_on(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Model from the labels whose ids are not in the held-out fold of three."""
    sample = bounded_sample(
        labels.where(~in_fold("doc_id", 3, 1)), "doc_id", "toxic", TEXTS_PER_CLASS
    )
    # An id and a label for each sampled text: small enough to send to the texts.
    chosen = F.broadcast(sample.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"))
    return fit_sample(documents.select("doc_id", "text").join(chosen, "doc_id"))


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from ``labels`` of two of three folds of ids.

    Columns: ``doc_id``, ``held_out`` (in the fold that training never reads),
    ``score``, ``predicted`` (1 from a score of 0.7).
    """
    documents = table(spark, folder, "documents")
    model = trained_on(documents, table(spark, folder, "labels"))
    scored = documents.select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), toxicity(model, "text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
