"""Drawing the documents that resemble a target corpus, by importance resampling.

Documents and target texts are described by hashed features: runs of words, each
put into a bucket by its CRC-32.  A bucket that is more frequent in the target
than in the documents has a positive gain.  A document's weight is the mean gain
of its features.  Seeded Gumbel noise is added to the weights, and the documents
with the greatest sums are drawn; that is sampling without replacement in
proportion to the exponential weights.

The documents are read twice, once to count buckets over all of them and once to
weigh them.  What the driver receives is one count for each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.llm.checksums import crc32_of_spans
from keyline.llm.tables import table
from keyline.llm.words import text_bytes

BUCKETS = 10_000
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024
_GROUP = 1 << 19
# Letters, digits and all bytes beyond ASCII make words; capital letters are lowered.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket and text of every feature, and the word count of every text, in groups of texts.

    Features are all runs of 1 to ``longest`` words of a text, joined by one
    space.  Null texts have none.
    """
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _GROUP, "right")) - 1)
        part = _LOWER[data[offsets[first] : offsets[last]]]
        bounds = offsets[first : last + 1] - offsets[first]
        first = last
        inside = _IN_WORD[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        # A word at the start of a text begins there, whatever stands before.
        heads = bounds[:-1][bounds[:-1] < bounds[1:]]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        lengths = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else starts
        owner = np.searchsorted(bounds, starts, "right") - 1
        # The words of the group, each followed by one space.
        joined = np.full(int(lengths.sum()) + len(starts), 32, np.uint8)
        joined[np.arange(lengths.sum()) + np.repeat(np.arange(len(starts)), lengths)] = part[inside]
        ends = np.cumsum(lengths + 1) - 1
        found, owners = [], []
        for n in range(1, longest + 1):
            whole = np.flatnonzero(owner[: len(owner) - n + 1] == owner[n - 1 :])
            found.append(crc32_of_spans(joined, (ends - lengths)[whole], ends[whole + n - 1]) % np.uint32(buckets))
            owners.append(owner[whole])
        yield np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(bounds) - 1)


def bucket_counts(texts: DataFrame, *, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Every task adds up its own texts and sends one row for each bucket at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found, _, _ in features(batch.column(0), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["bucket", "n"])

    rows = (
        texts.select(F.col(text_col).cast("string"))
        .mapInArrow(count, "bucket int, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of smoothed bucket shares in target and documents, floored."""
    s, t = documents.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weights(text: Column | str, gain: np.ndarray, *, longest: int = 1) -> Column:
    """Struct ``(n_features, n_words, weight)``; the weight is the floored mean gain, 0 without features."""

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns = [[np.empty(0, np.int64)] for _ in range(3)]
            for found, owner, n_words in features(texts, longest, len(gain)):
                n = np.bincount(owner, minlength=len(n_words))
                total = np.zeros(len(n), np.int64)
                np.add.at(total, owner, gain[found])
                for column, values in zip(columns, (n, n_words, total // np.maximum(n, 1)), strict=True):
                    column.append(values)
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(c)) for c in columns], ["n_features", "n_words", "weight"]
            )

    weigh.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(weigh, "n_features long, n_words long, weight long")(text)


def _noise(id_col: str, seed: int) -> Column:
    """Thousandths of Gumbel noise, drawn from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def _ranks(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Rank the ``percent`` best of the rows with enough words.

    Scores are whole numbers of a narrow range.  Counting rows by score tells which
    scores are drawn and where each one's ranks begin; only rows that share a score
    are then ordered among themselves.
    """
    fit = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    quota = scored.where(fit).count() * percent // 100
    better = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = (
        scored.where(fit)
        .groupBy("score")
        .count()
        .select("score", F.coalesce(F.sum("count").over(better), F.lit(0)).alias("_ahead"))
        .where(F.col("_ahead") < quota)
    )
    placed = scored.join(ahead, "score", "left").withColumn("_ahead", F.when(fit, F.col("_ahead")))
    place = F.col("_ahead") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    drawn = placed.where("_ahead is not null").withColumn("rank", place)
    rest = placed.where("_ahead is null").withColumn("rank", F.lit(None).cast("long"))
    return drawn.withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank"))).unionByName(rest)


def resample(
    documents: DataFrame,
    target: DataFrame,
    *,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those that resemble ``target``.

    ``documents`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored.  Columns: ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (from 1 for the greatest score, null if not drawn).

    Documents with fewer than ``least_words`` words, null texts among them, are
    never drawn and do not count towards the percentage; neither are rows with a
    null id, whose score is null.  Equal scores go to the smaller id; rows that
    repeat an id are drawn separately.  An empty target leaves all gains to the
    documents' own frequencies.
    """
    gain = gains(
        bucket_counts(documents, longest=longest, buckets=buckets),
        bucket_counts(target, longest=longest, buckets=buckets),
    )
    found = documents.select(
        F.col("doc_id"), weights(F.col("text").cast("string"), gain, longest=longest).alias("found")
    )
    scored = found.select(
        "doc_id",
        "found.n_features",
        "found.n_words",
        "found.weight",
        (F.col("found.weight") + _noise("doc_id", seed)).alias("score"),
    ).checkpoint()
    return _ranks(scored, percent, least_words).select("doc_id", "n_features", "weight", "score", "rank")


def resampling_query(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of all documents, drawn by their likeness to the ``benchmark`` texts."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
