"""Tokens of texts of any length by a public byte-level tokenizer.

Huge texts are encoded in overlapping chunks.  Two neighbouring chunks are
spliced at a *stable boundary* that both of them show inside their overlap: the
place between a visible character and white space.  The tokenizer never joins
the two, and what it does from there on depends on nothing before it, so the
spliced ids are those of the whole text.  When an overlap holds no such
boundary, it is widened.

What lies between two stable boundaries (white space and a word) recurs all the
time: the library encodes each such piece once per worker, and a bounded memo,
keyed by 64-bit hashes, gives the ids of the rest.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.tables import table
from keyline.llm.words import prefix_sums, span_hashes, text_bytes, word_bounds

CHUNK = 1 << 16
OVERLAP = 1 << 8
LIMIT = 512
TOKENIZER = "byte_bpe_50k.json"
_GROUP = 1 << 20
_MEMO = 1_500_000
_VALUE = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64)
# White space other than ASCII's six: texts that hold any are encoded whole.
_RARE_SPACE = re.compile(
    rb"[\x00-\x08\x0e-\x1f\x7f]|\xc2[\x80-\xa0]|\xe1\x9a\x80|\xe1\xa0\x8e"
    rb"|\xe2\x80[\x80-\x8f\xa8-\xaf]|\xe2\x81[\x9f-\xaf]|\xe3\x80\x80|\xef\xbb\xbf"
)


def chunk_cuts(data: np.ndarray, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[int]:
    """Where the overlapping chunks of one text are spliced, from 0 to its length."""
    cuts, size = [0], chunk
    while cuts[-1] + size < len(data):
        at, end, shared = cuts[-1], cuts[-1] + size, overlap
        while True:
            follow = max(at, end - shared)
            ours = word_bounds(data[follow:end], np.empty(0, np.int64))[1][:-1] + follow
            ahead = data[follow : min(len(data), end + shared)]
            theirs = word_bounds(ahead, np.empty(0, np.int64))[1][:-1] + follow
            common = np.intersect1d(ours, theirs)
            common = common[common > at]
            if len(common) or follow == at:
                break
            shared *= 2
        if len(common):
            cuts.append(int(common[-1]))
            size = chunk
        else:
            size *= 2
    return [*cuts, len(data)]


class TextEncoder:
    """Ids as the tokenizer file gives them, without added special tokens."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The same for a single word of letters, which needs no splitting.
        self.single = Tokenizer.from_str(self.tokenizer.to_str())
        self.single.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.at = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)
        self.pool = np.empty(0, np.uint32)

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of the texts of a column, in groups: all ids, and how many each text has."""
        data, offsets = text_bytes(column)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _GROUP, "right")) - 1)
            part = data[offsets[first] : offsets[last]]
            yield self._group(part, offsets[first : last + 1] - offsets[first])
            first = last

    def _group(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        rare = {int(np.searchsorted(offsets, m.start(), "right")) - 1 for m in _RARE_SPACE.finditer(raw)}
        ids, counts = [], np.zeros(len(offsets) - 1, np.int64)
        begin = 0
        for text in [*sorted(rare), len(counts)]:
            if text > begin:
                spans = offsets[begin : text + 1]
                if spans[-1] - spans[0] > 2 * _GROUP:
                    cuts = np.array(chunk_cuts(data[spans[0] : spans[-1]], _GROUP)) + spans[0]
                else:
                    cuts = spans[[0, -1]]
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    # Chunks of a huge text come alone; otherwise one range of whole texts.
                    bounds = spans - a if len(cuts) == 2 else np.array([0, b - a])
                    found, each = self._pieces(data[a:b], raw[a:b], bounds)
                    ids.append(found)
                    if len(cuts) == 2:
                        counts[begin:text] = each
                    else:
                        counts[begin] += each[0]
            if text < len(counts):
                whole = raw[offsets[text] : offsets[text + 1]].decode("utf-8", "replace")
                ids.append(np.array(self.tokenizer.encode(whole, add_special_tokens=False).ids, np.uint32))
                counts[text] = len(ids[-1])
            begin = text + 1
        return np.concatenate(ids) if ids else np.empty(0, np.uint32), counts

    def _pieces(self, data: np.ndarray, raw: bytes, offsets: np.ndarray):
        """Ids of texts without rare white space, through the memo."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        cuts = np.flatnonzero(self._cuts(data, offsets))
        starts, ends = cuts[:-1], cuts[1:]
        hashes = span_hashes(prefix_sums(_VALUE[data]), starts, ends)
        distinct, sample, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        found = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        if len(self.keys):
            known = self.keys[np.minimum(found, len(self.keys) - 1)] == distinct
        if not known.all():
            if len(self.keys) > _MEMO:
                self._forget()
                known[:] = False
            new = sample[~known]
            self._learn(distinct[~known], [raw[a:b] for a, b in zip(starts[new], ends[new], strict=True)])
            found = np.searchsorted(self.keys, distinct)
        lengths = self.lengths[found][inverse]
        total = np.concatenate([[0], np.cumsum(lengths)])
        place = np.arange(total[-1]) + np.repeat(self.at[found][inverse] - total[:-1], lengths)
        per_text = total[np.searchsorted(starts, offsets[1:])] - total[np.searchsorted(starts, offsets[:-1])]
        return self.pool[place], per_text

    @staticmethod
    def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Stable boundaries of joined texts, finer than words so that pieces recur.

        Besides the ends of words, a token must end between a letter and a comma
        or stop, and on either side of a line break between two visible characters.
        """
        visible = (data != 32) & ((data - np.uint8(9)) >= 5)
        letter = ((data | 32) - np.uint8(97)) < 26
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = visible[:-1] & ~visible[1:]
        cut[1:-1] |= letter[:-1] & ((data[1:] == 44) | (data[1:] == 46))
        cut[2:-1] |= visible[:-2] & (data[1:-1] == 10) & visible[2:]
        cut[offsets] = True
        return cut

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        texts = [p.decode("utf-8", "replace") for p in pieces]
        plain = [t.lstrip(" ").isalpha() and t[1:2] != " " and max(t) < "\u0530" for t in texts]
        ids: list[list[int]] = [[]] * len(texts)
        for kind, tokenizer in ((True, self.single), (False, self.tokenizer)):
            chosen = [i for i, p in enumerate(plain) if p is kind]
            coded = tokenizer.encode_batch_fast([texts[i] for i in chosen], add_special_tokens=False)
            for i, code in zip(chosen, coded, strict=True):
                ids[i] = code.ids
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        at = len(self.pool) + np.cumsum(lengths) - lengths
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))
        self.pool = np.concatenate([self.pool, flat])
        keys = np.concatenate([self.keys, hashes])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.at = np.concatenate([self.at, at])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, one for each worker process."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def token_count(text: Column | str, tokenizer_path: str) -> Column:
    """Number of tokens of each text; 0 for null and empty texts."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = [n for _, n in encoder(tokenizer_path).encode(texts)]
            yield pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

    count.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(count, "long")(text)


def default_tokenizer() -> str:
    """Path of the byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is over 512 tokens."""
    counted = table(spark, folder, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", default_tokenizer()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
