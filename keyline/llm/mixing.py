"""Mixing documents so that domains reach target weights, with soft membership.

A naive Bayes classifier, learned as a table of word scores from labelled
documents, gives every document a probability for each domain.  Then every
document gets a rate: how often it should appear on average.  The rates are
fitted by projected gradient steps on the least-squares gap between the expected
tokens of each domain and its target.

A step changes a document's rate by an amount that depends on its probabilities
alone.  These are kept in hundredths, so documents are summed to one row per
*profile* of probabilities first, and all steps run on that small table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.tables import bounded_sample, table

LABELLED_PER_DOMAIN = 2000
VOCABULARY = 4096
FLATTENING = 0.9
_WORD_CHARS = 40  # longer words are left out of the vocabulary, which bounds its size
_EVIDENCE = 20.0  # words of a text depend on each other; they count as so many at most
_STEPS = 40
_CLOSE = 1e-3
_SLACK = 0.99  # of the greatest total, at which whole domains would stick to the highest rate


def _words(text: str) -> Column:
    return F.explode_outer(F.split(F.lower(text), " "))


def word_scores(labelled: DataFrame, domains: list[str], *, domain_col: str, text_col: str) -> DataFrame:
    """``(word, s0, s1, ...)``: log-likelihoods of the most frequent words under each domain."""
    counted = labelled.select(F.col(domain_col).cast("string").alias("domain"), _words(text_col).alias("word"))
    each = [
        F.sum(F.when(F.col("domain") == d, 1).otherwise(0)).alias(f"c{i}") for i, d in enumerate(domains)
    ]
    top = (
        counted.where((F.length("word") > 0) & (F.length("word") <= _WORD_CHARS))
        .groupBy("word")
        .agg(F.count("*").alias("n"), *each)
        .orderBy(F.desc("n"), "word")
        .limit(VOCABULARY)
        .checkpoint()
    )
    totals = top.agg(*(F.sum(f"c{i}").alias(f"c{i}") for i in range(len(domains)))).first()
    scores = [
        F.log((F.col(f"c{i}") + 1) / F.lit(float((totals[i] or 0) + VOCABULARY))).alias(f"s{i}")
        for i in range(len(domains))
    ]
    return top.select("word", *scores)


def memberships(
    documents: DataFrame, scores: DataFrame, n_domains: int, *, text_col: str = "text"
) -> DataFrame:
    """``(doc_id, n_tokens, p0, p1, ...)``: words of each document and its domain probabilities.

    A document without a known word belongs to all domains alike.  Rows that
    repeat an id count as one document.
    """
    sums = [F.coalesce(F.sum(f"s{i}"), F.lit(0.0)).alias(f"s{i}") for i in range(n_domains)]
    scored = (
        documents.select("doc_id", _words(text_col).alias("word"))
        .join(F.broadcast(scores), "word", "left")  # at most VOCABULARY short rows
        .groupBy("doc_id")
        .agg(F.count(F.when(F.length("word") > 0, 1)).alias("n_tokens"), F.count("s0").alias("n"), *sums)
    )
    best = F.greatest(*(F.col(f"s{i}") for i in range(n_domains)), F.lit(float("-inf")))
    tempered = F.least(F.lit(1.0), F.lit(_EVIDENCE) / F.greatest("n", F.lit(1)))
    odds = scored.select(
        "doc_id", "n_tokens", *(F.exp((F.col(f"s{i}") - best) * tempered).alias(f"e{i}") for i in range(n_domains))
    )
    total = reduce(Column.__add__, (F.col(f"e{i}") for i in range(n_domains)))
    rounded = odds.select(
        "doc_id", "n_tokens", *(F.round(F.col(f"e{i}") / total, 2).alias(f"q{i}") for i in range(n_domains))
    )
    whole = reduce(Column.__add__, (F.col(f"q{i}") for i in range(n_domains)))
    return rounded.select(
        "doc_id", "n_tokens", *((F.col(f"q{i}") / whole).alias(f"p{i}") for i in range(n_domains))
    )


def _rate(steps: list[list[float]], highest: float) -> Column:
    """The rate after all steps from 1, each projected to 0..``highest``."""
    if not steps:
        return F.lit(1.0)

    def step(rate: Column, gaps: Column) -> Column:
        change = reduce(Column.__add__, (F.col(f"p{i}") * gaps[i] for i in range(len(steps[0]))))
        return F.greatest(F.lit(0.0), F.least(F.lit(highest), rate - change))

    return F.aggregate(F.array(*(F.array(*map(F.lit, s)) for s in steps)), F.lit(1.0), step)


def fit_steps(members: DataFrame, weights: list[float] | None, highest: float) -> list[list[float]]:
    """Gradient steps that bring expected domain tokens to the weights.

    Without weights, the domains' own shares are flattened a little.  The total
    is just above the least that needs no average rate under 1, so that documents
    are repeated instead of dropped, or just below the greatest that needs none
    over ``highest``, if that is less.
    """
    domains = range(len(members.columns) - 2)
    profile = [f"p{i}" for i in domains]
    profiles = members.groupBy(*profile).agg(F.sum("n_tokens").alias("tokens")).checkpoint()

    def expected(rate: Column) -> list[float]:
        sums = (F.sum(F.col("tokens") * F.col(p) * rate) for p in profile)
        return [float(x or 0) for x in profiles.agg(*sums).first()]

    have = expected(F.lit(1.0))
    if weights is None:
        weights = [h**FLATTENING for h in have]
    weights = [w if h > 0 else 0.0 for w, h in zip(weights, have, strict=True)]
    if not sum(weights):
        return []
    shares = [w / sum(weights) for w in weights]
    whole = [h / s for h, s in zip(have, shares, strict=True) if s]
    total = min(_SLACK * highest * min(whole), max(whole) / _SLACK)
    steps: list[list[float]] = []
    now = have
    while len(steps) < _STEPS:
        gaps = [n - s * total for n, s in zip(now, shares, strict=True)]
        if max(map(abs, gaps)) <= _CLOSE * total:
            break
        steps.append([g / h if h else 0.0 for g, h in zip(gaps, have, strict=True)])
        now = expected(_rate(steps, highest))
    return steps


def mix(
    documents: DataFrame,
    labelled: DataFrame,
    *,
    domain_col: str = "lang",
    text_col: str = "text",
    weights: dict[str, float] | None = None,
    highest_rate: float = 1.0,
) -> DataFrame:
    """Rate and number of copies of every document.

    ``labelled`` rows, with ``domain_col``, teach the classifier; ``weights``
    are the wanted shares of tokens by domain (default: the present shares,
    flattened).  ``n_copies`` is the rate, rounded up or down by a hash of the
    id, so a rate of 0.3 keeps three documents in ten.  Null and empty texts
    have no tokens and belong to all domains alike.  Without labelled rows every
    rate is 1.

    Columns: ``doc_id``, ``n_tokens``, ``domain`` (the likeliest), ``rate``,
    ``n_copies``.
    """
    labels = labelled.where(F.col(domain_col).isNotNull())
    domains = sorted(str(r[0]) for r in labels.select(domain_col).distinct().collect())
    if not domains:
        return documents.groupBy("doc_id").agg(
            F.sum(F.coalesce(F.size(F.split(text_col, " ")), F.lit(0))).cast("long").alias("n_tokens"),
            F.lit(None).cast("string").alias("domain"),
            F.lit(1.0).alias("rate"),
            F.lit(1).alias("n_copies"),
        )
    scores = word_scores(labels, domains, domain_col=domain_col, text_col=text_col)
    members = memberships(documents, scores, len(domains), text_col=text_col).checkpoint()
    wanted = None if weights is None else [float(weights.get(d, 0)) for d in domains]
    steps = fit_steps(members, wanted, highest_rate)
    likeliest = F.array_max(
        F.array(*(F.struct(F.col(f"p{i}").alias("p"), F.lit(d).alias("d")) for i, d in enumerate(domains)))
    )
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    return members.select(
        "doc_id",
        "n_tokens",
        likeliest["d"].alias("domain"),
        _rate(steps, highest_rate).alias("rate"),
    ).withColumn(
        "n_copies",
        (F.floor("rate") + F.when(chance < F.col("rate") - F.floor("rate"), 1).otherwise(0)).cast("int"),
    )


def mixing_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that bring the languages of all documents to flattened shares of the tokens."""
    documents = table(spark, folder, "documents")
    return mix(documents, bounded_sample(documents, "doc_id", "lang", LABELLED_PER_DOMAIN))
