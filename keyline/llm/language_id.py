"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three symbols is
*bound* into one vector: the letters' vectors, permuted by their position, are
multiplied.  A text's profile is the *bundle* (sum) of the vectors of all its
runs, a language's prototype the bundle of the normed profiles of labelled
texts.  A text gets the language whose prototype has the greatest cosine with
its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.tables import bounded_sample, in_fold, table

DIMENSIONS = 1024
TEXTS_PER_LANGUAGE = 1500
UNDETERMINED = "und"
_BLOCK = 1 << 19
_SYMBOLS = 127
_SCALE = 1 << 24


class LanguageModel(NamedTuple):
    """Languages and one unit prototype vector for each."""

    languages: list[str]
    prototypes: np.ndarray


class _Profiles:
    """Profiles of texts; keeps the vectors of runs it has met."""

    def __init__(self) -> None:
        rng = np.random.default_rng(11)
        self.letters = rng.choice(np.array([-1, 1], np.int8), (_SYMBOLS + 1, DIMENSIONS))
        self.slots = np.full(1 << 21, -1, np.int32)
        self.vectors = np.empty((0, DIMENSIONS), np.int8)
        points = np.arange(0x110000)
        alpha = np.fromiter(map(str.isalpha, map(chr, points)), bool, len(points))
        # a-z have a symbol each; other letters share 100 by code point; the rest is a gap.
        symbols = np.where(alpha, 27 + points % 100, 0)
        symbols[97:123] = np.arange(1, 27)
        self.symbols = symbols.astype(np.int32)

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        """One row for each text; all zero where it has no letter."""
        out = np.zeros((len(texts), DIMENSIONS), np.float32)
        block, owners, size = [], [], 0
        for i, text in enumerate(texts):
            text = text or ""
            for at in range(0, len(text), _BLOCK):
                # Two characters of overlap: runs at a cut belong to the later piece.
                piece = text[max(0, at - 2) : at + _BLOCK]
                if size + len(piece) > _BLOCK and block:
                    self._add(block, owners, out)
                    block, owners, size = [], [], 0
                block.append(piece)
                owners.append(i)
                size += len(piece)
        if block:
            self._add(block, owners, out)
        return out

    def _add(self, block: list[str], owners: list[int], out: np.ndarray) -> None:
        joined = ("\0" + "\0".join(block) + "\0").lower()
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.symbols[codes]
        piece = np.cumsum(codes == 0) - 1 if "\0" not in "".join(block) else self._pieces(block)
        keep = np.ones(len(symbols), bool)
        keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
        symbols, piece = symbols[keep], piece[keep]
        middle = np.flatnonzero(symbols[1:-1]) + 1
        if not len(middle):
            return
        keys = (symbols[middle - 1] << 14) | (symbols[middle] << 7) | symbols[middle + 1]
        slots = self.slots[keys]
        if slots.min() < 0:
            self._learn(np.unique(keys[slots < 0]))
            slots = self.slots[keys]
        used = np.flatnonzero(np.bincount(slots, minlength=len(self.vectors)))
        column = np.zeros(len(self.vectors), np.int64)
        column[used] = np.arange(len(used))
        cells = np.bincount(
            piece[middle] * len(used) + column[slots], minlength=len(block) * len(used)
        )
        counts = cells.reshape(len(block), len(used)).astype(np.float32)
        np.add.at(out, owners, counts @ self.vectors[used].astype(np.float32))

    @staticmethod
    def _pieces(block: list[str]) -> np.ndarray:
        """Piece of every character where texts hold the separator themselves."""
        lengths = [len(x.lower()) + 1 for x in block]
        return np.concatenate([[0], np.repeat(np.arange(len(block)), lengths)])

    def _learn(self, keys: np.ndarray) -> None:
        first, second, third = keys >> 14, (keys >> 7) & 127, keys & 127
        bound = np.roll(self.letters, 2, 1)[first] * np.roll(self.letters, 1, 1)[second]
        self.slots[keys] = len(self.vectors) + np.arange(len(keys))
        self.vectors = np.concatenate([self.vectors, bound * self.letters[third]])


_profiles: _Profiles | None = None


def profiles(texts: list[str | None]) -> np.ndarray:
    """Unit profiles of texts; a text without letters has the zero vector."""
    global _profiles
    if _profiles is None:
        _profiles = _Profiles()
    found = _profiles(texts)
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def fit(labelled: DataFrame, *, text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Bundle the prototypes of all labels from labelled texts.

    Rows with a null label are ignored.  Every executor sends one vector for
    each language and batch; the sums are integers, so their order is of no
    effect.  Without labelled texts the model has no languages.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch.column(0).to_pylist(), object)
            vectors = np.rint(profiles(batch.column(1).to_pylist()) * _SCALE).astype(np.int64)
            for label in sorted(set(labels)):
                total = vectors[labels == label].sum(0)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([label] * DIMENSIONS, pa.string()),
                        pa.array(np.arange(DIMENSIONS, dtype=np.int32)),
                        pa.array(total),
                    ],
                    ["label", "dimension", "total"],
                )

    rows = (
        labelled.where(F.col(label_col).isNotNull())
        .select(F.col(label_col).cast("string"), text_col)
        .mapInArrow(bundle, "label string, dimension int, total long")
        .groupBy("label", "dimension")
        .agg(F.sum("total").alias("total"))
        .collect()
    )
    languages = sorted({r.label for r in rows})
    prototypes = np.zeros((len(languages), DIMENSIONS))
    for r in rows:
        prototypes[languages.index(r.label), r.dimension] = r.total
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    return LanguageModel(languages, prototypes.astype(np.float32))


def language(model: LanguageModel, text: Column | str) -> Column:
    """Struct ``(lang_pred, score)`` of a text column.

    ``score`` is the cosine with the chosen prototype, cut to 0..1.  A null
    text, one without letters, and every text under a model without languages
    get ``und`` and 0.  Ties go to the language that sorts first.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for texts in batches:
            found = profiles(texts.to_pylist())
            cosines = found @ model.prototypes.T
            cosines = np.concatenate([cosines, np.zeros((len(found), 1), np.float32)], axis=1)
            best = cosines[:, :-1].argmax(1) if model.languages else np.zeros(len(found), int)
            best[~found.any(1)] = len(model.languages)
            score = np.clip(cosines[np.arange(len(found)), best], 0, 1).astype(np.float64)
            yield pa.StructArray.from_arrays(
                [pa.array(names[best].tolist(), pa.string()), pa.array(score)],
                ["lang_pred", "score"],
            )

    predict.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(predict, "lang_pred string, score double")(text)


def language_query(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds of ids.

    Columns: ``doc_id``, ``held_out`` (in the fold that training never reads),
    ``lang_pred``, ``score``.
    """
    documents = table(spark, folder, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = fit(bounded_sample(documents.where(~held_out), "doc_id", "lang", TEXTS_PER_LANGUAGE))
    found = documents.select(
        "doc_id", held_out.alias("held_out"), language(model, "text").alias("found")
    )
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
