"""Each operator against a brute-force version, an exact round trip or held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyline.llm import (
    embedding_duplicates,
    impact_search,
    language_id,
    language_model,
    minhash_forest,
    mixing,
    packing,
    suffix_dedup,
    token_counts,
    toxicity,
)
from keyline.llm.graph import connected_components

VOCABULARY = {
    "en": "the house and water with these thing where other right world".split(),
    "de": "der haus und wasser mit diesen ding schön andere recht straße".split(),
}
ODD = [None, "", " \n\t ", "ü", "one two", "x" * 3000, "a " * 3000, "Ein  wort　<|endoftext|> don't  stop\n\n"]


def _text(rng, lang, n=60):
    return " ".join(rng.choice(VOCABULARY[lang]) + rng.choice(["", "s", "en", ","]) for _ in range(n))


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def corpus():
    """Ids and texts: prose, exact and near copies, shared passages and odd rows."""
    rng = random.Random(1)
    texts = [" ".join(str(rng.randrange(400)) for _ in range(rng.randrange(8, 120))) for _ in range(60)]
    texts += texts[:10]
    for text in texts[10:25]:
        words = text.split()
        words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words).upper())
    passage = "é this passage stands in more than one of the documents that we have here é"
    texts += [f"{t} {passage} {t[::-1]}" for t in texts[30:40]]
    return list(enumerate(texts + ODD + ODD))


@pytest.fixture(scope="module")
def documents(spark, corpus):
    return spark.createDataFrame(corpus, "doc_id long, text string").withColumn("score", F.lit("clash"))


def test_components(spark):
    links = [(5, 3), (3, 9), (9, 5), (7, 8), (8, 8), *((100, i) for i in range(101, 160)), *((i, i + 1) for i in range(200, 260))]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == _roots({x for link in links for x in link}, links)


def test_near_duplicates_match_all_pairs(documents, corpus):
    sets = {}
    for i, text in corpus:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    roots = _roots(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash_forest.near_duplicates(documents).collect()}
    assert got == {i: (len(s), roots[i], roots[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("copies", [100, 1000])
def test_independently_edited_copies_stay_with_their_original(spark, copies):
    rng = random.Random(13)
    original = [str(rng.randrange(10**6)) for _ in range(300)]
    rows = [(500, " ".join(original))]
    for i in range(copies):
        words = list(original)
        for at in rng.sample(range(0, 300, 6), 6):
            words[at] = f"edit{rng.randrange(10**6)}"
        rows.append((1000 + i, " ".join(words)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = minhash_forest.near_duplicates(documents).groupBy("component_id").count().collect()
    assert [tuple(r) for r in got] == [(500, copies + 1)]


def _edited(rng, words, edits):
    """The words with some changed, each in a different shingle."""
    words = list(words)
    for at in rng.sample(range(2, len(words), 6), edits):
        words[at] = f"edit{rng.randrange(10**6)}"
    return words


def test_pairs_within_a_crowd_that_looks_alike_are_found(spark):
    rng = random.Random(14)
    original = [str(rng.randrange(10**6)) for _ in range(300)]
    rows = []
    for i in range(0, 3000, 2):
        # Two such texts share 0.6 of their shingles, and a text and its copy 0.79.
        text = _edited(rng, original, 8)
        rows += [(i, " ".join(text)), (i + 1, " ".join(_edited(rng, text, 7)))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in minhash_forest.near_duplicates(documents).collect()}
    assert got == {i: i // 2 * 2 for i, _ in rows}


def test_parts_of_a_large_group_meet(spark):
    rows = spark.range(60).select("id", (F.col("id") % 2).alias("kind"))
    dealt = minhash_forest._dealt(rows.where("kind = 0 or id < 9"), ["kind"], F.lit(1), 8, F.col("id"))
    regions = collections.defaultdict(set)
    for r in dealt.collect():
        regions[r.region].add(r.id)
    met = {pair for own in regions.values() for pair in itertools.combinations(sorted(own), 2)}
    whole = [range(0, 60, 2), range(1, 9, 2)]
    assert met == {pair for own in whole for pair in itertools.combinations(own, 2)}
    assert max(map(len, regions.values())) < 20


def without_strings_of_earlier_texts(corpus):
    """By id: remaining bytes, removed bytes and removed runs, from all strings of 50 bytes."""
    seen, expected = set(), {}
    for i, text in corpus:
        raw = (text or "").encode()
        gone, own = set(), set()
        for k in range(len(raw) - 49):
            own.add(raw[k : k + 50])
            if raw[k : k + 50] in seen:
                gone.update(range(k, k + 50))
        seen |= own
        kept = bytes(x for k, x in enumerate(raw) if k not in gone)
        expected[i] = (None if text is None else kept, len(gone), sum(k - 1 not in gone for k in gone))
    return expected


def test_suffix_dedup_matches_all_strings(documents, corpus):
    expected = without_strings_of_earlier_texts(corpus)
    rows = suffix_dedup.without_repeats(documents).collect()
    assert {r.doc_id: (None if r.kept is None else bytes(r.kept), r.n_removed, r.n_spans) for r in rows} == expected
    assert suffix_dedup.cleaned(documents).schema == documents.schema


def test_line_in_many_surroundings_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_CROWD", 20)
    rng = np.random.default_rng(4)
    letters = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    line = letters(54)
    # Texts made up for the test: one line, of which some texts have only a part.
    rows = [(i, letters(40) + line[i % 3 * 4 :] + letters(40)) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = suffix_dedup.without_repeats(documents).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found} == without_strings_of_earlier_texts(rows)


def test_suffixes_of_a_crowded_anchor_are_dealt_out():
    rng = np.random.default_rng(5)
    texts = ["".join(map(chr, x)) for x in rng.integers(97, 123, (200, 80))]
    packed = lambda value, kind: pa.array([np.array([value], kind).tobytes()] * len(texts), pa.binary())
    columns = {
        "doc_id": pa.array(range(len(texts))),
        "text": pa.array(texts),
        "keys": packed(64 << 40 | 7, np.uint64),
        "starts": packed(0, np.uint32),
        "sizes": packed(80, np.uint8),
    }
    (dealt,) = suffix_dedup._fetch(8)([pa.RecordBatch.from_pydict(columns)])
    sizes = [len(x) // 50 for x in dealt["bytes"].to_pylist()]
    assert sum(sizes) == 31 * len(texts)
    assert max(sizes) < sum(sizes) / 3


def test_cleaned_texts_pass_python_once(documents):
    plan = suffix_dedup.cleaned(documents)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_suffix_sort_orders_suffixes():
    rng = np.random.default_rng(2)
    data = rng.integers(97, 99, 2000).astype(np.uint8)
    data[1000:1300] = data[:300]
    at = rng.permutation(1900)
    groups = np.sort(rng.integers(0, 3, len(at)))
    order, same = suffix_dedup.sort_suffixes(data, at, groups)
    cut = [(g, data[a : a + 50].tobytes()) for g, a in zip(groups[order], at[order], strict=True)]
    assert cut == sorted(cut)
    assert same.tolist() == [False] + [a == b for a, b in itertools.pairwise(cut)]


def test_token_ids_equal_the_library(corpus):
    encoder = token_counts.TextEncoder(token_counts.default_tokenizer())
    rng = random.Random(3)
    parts = ["a", " ", "  ", "\n", "é,", "1", "'s", "<|endoftext|>", "x.", "\x1c", "　", "中", ",a", "\t"]
    texts = [t for _, t in corpus] + ["".join(rng.choices(parts, k=20)) for _ in range(2000)] + ["word  and\n" * 300_000]
    import pyarrow as pa

    groups = list(encoder.encode(pa.array(texts)))
    ids, ends = np.concatenate([g for g, _ in groups]), np.cumsum(np.concatenate([n for _, n in groups]))
    for text, got in zip(texts, np.split(ids, ends[:-1]), strict=True):
        assert got.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_chunks_are_cut_between_words():
    text = np.frombuffer(b"some words " * 500 + b"y" * 900 + b" end " * 90, np.uint8)
    cuts = token_counts.chunk_cuts(text, 256, 16)
    assert cuts[0] == 0 and cuts[-1] == len(text) and cuts == sorted(set(cuts))
    assert all(text[c] == 32 and text[c - 1] != 32 for c in cuts[1:-1])


def test_packing_is_whole_and_tight(documents, corpus):
    rows = packing.pack(packing.token_pieces(documents, token_counts.default_tokenizer(), 64), 64).collect()
    tokenizer = token_counts.encoder(token_counts.default_tokenizer()).tokenizer
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [0, *itertools.accumulate(n for _, n in own[:-1])] and sum(n for _, n in own) <= 64
    for i, text in corpus:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *itertools.accumulate(r.length for r in own[:-1])]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 64 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 64) * 1.05 + 1


def test_plan_reaches_the_least_number_of_sequences():
    assert 1 + max(r.sequence + r.count - 1 for r in packing.plan({6: 3, 4: 3, 5: 2, 3: 2, 7: 2}, 10)) == 6


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(size=12).tolist()) for i in range(300)]
    vectors += [(400, vectors[0][1]), (420, None), (440, [None] * 12), (460, [float("nan")] * 12), (480, [0.0] * 12)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in impact_search.top_matches(df, F.col("vec_id") % 20 == 0, top=7).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(np.array(v) * 64) for i, v in vectors if i not in (420, 440, 460)}
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        assert got[q] == [(i, -s) for s, i in scores]
    assert set(got) == {i for i in whole if i % 20 == 0}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    rows = [(i, (base[i % 40] + rng.normal(size=16) * (0.02 if i < 160 else 2)).tolist(), i % 2) for i in range(400)]
    rows += [(900, [0.0] * 16, 1), (901, None, 1), (902, rows[0][1], None), (903, [1e300] * 16, 0), (904, [1e299] * 16, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    units = {i: np.array(v) / max(np.abs(v)) for i, v, lab in rows if lab is not None and v and any(v)}
    labels = {i: lab for i, _, lab in rows}
    links = [
        (a, b) for a, b in itertools.combinations(units, 2)
        if labels[a] == labels[b] and units[a] @ units[b] / np.linalg.norm(units[a]) / np.linalg.norm(units[b]) >= 0.93
    ]
    n = collections.Counter(itertools.chain.from_iterable(links))
    roots = _roots([r[0] for r in rows], links)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates.near_duplicate_vectors(df).collect()}
    assert sum(got[i] == (n[i], roots[i]) for i in roots) >= 0.98 * len(rows) and len(got) == len(rows)
    assert got[903] == (1, 903)


def _beside(rng, vectors, cosine):
    """Random vectors at ``cosine`` to the given unit vectors."""
    other = rng.normal(size=vectors.shape)
    other -= (other * vectors).sum(1, keepdims=True) * vectors
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * other


def test_single_links_among_many_vectors_are_found(spark):
    rng = np.random.default_rng(10)
    units = rng.normal(size=(6000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    units[5600:] = _beside(rng, units[:400], 0.94)
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(units)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates.near_duplicate_vectors(df).collect()}
    assert sum(got[5600 + i] == (1, i) for i in range(400)) >= 396
    assert all(got[i] == (0, i) for i in range(400, 5600))


def test_links_between_large_groups_of_copies_are_found(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(8, 64))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    centres[4:] = _beside(rng, centres[:4], 0.96)
    copies = _beside(rng, np.repeat(centres, 400, axis=0), 0.995)
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(copies)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates.near_duplicate_vectors(df).collect()}
    n_links = (copies @ copies.T >= 0.93).sum(1) - 1
    assert got == {i: (n, i // 400 % 4 * 400) for i, n in enumerate(n_links.tolist())}


def test_audit_weighs_vectors_alike(spark):
    # One group of 30 copies that is whole, and 15 pairs whose links are missing.
    units = np.eye(16)[[0] * 30 + [1 + i // 2 for i in range(30)]].tolist()
    rows = [(i, "16 1", v, 0 if i < 30 else i) for i, v in enumerate(units)]
    df = spark.createDataFrame(rows, "vec_id long, space string, embedding array<double>, component_id long")
    assert embedding_duplicates._recall(df, 0.93) == pytest.approx(0.5)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(6)
    rows = [(i, _text(rng, lang), lang) for i, lang in enumerate(["en", "de"] * 60)]
    df = spark.createDataFrame(rows, "id int, text string, lang string")
    model = language_id.fit(df.where("id < 60"))
    unseen = df.where("id >= 60").select("lang", language_id.language(model, "text").alias("p")).collect()
    assert sum(r.lang == r.p.lang_pred for r in unseen) >= 58
    odd = spark.createDataFrame([(t,) for t in ODD], "text string").select("text", language_id.language(model, "text").alias("p"))
    assert all((r.p.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) and 0 <= r.p.score <= 1 for r in odd.collect())


def test_toxicity_of_unseen_texts_and_misspellings(spark):
    rng = random.Random(7)
    texts, marks = [], []
    for i in range(400):
        words = _text(rng, "en", 80).split()
        if i % 2:
            words.insert(rng.randrange(80), rng.choice(["nastyword", "vileperson"]))
        texts.append(" ".join(words))
        marks.append(i % 2)
    model = toxicity.fit(texts[:300], np.array(marks[:300]))
    rows = [(t, m) for t, m in zip(texts[300:], marks[300:], strict=True)] + [("the nastywrd and", 1), *((t, 0) for t in ODD[:3])]
    got = spark.createDataFrame(rows, "text string, toxic int").select("toxic", toxicity.toxicity(model, "text").alias("p"))
    assert sum((r.p >= 0.7) == (r.toxic == 1) for r in got.collect()) >= len(rows) - 2


def test_language_model_counts_and_order(spark, documents, corpus):
    rng = random.Random(8)
    rows = [(1000 + i, _text(rng, lang)) for i, lang in enumerate(["en", "de"] * 50)]
    training = spark.createDataFrame(rows, "doc_id long, text string")
    scored = {r.doc_id: r for r in language_model.score(training.union(documents.select("doc_id", "text")), training, training).collect()}
    counts = collections.Counter(w for _, t in rows for w in [*t.lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in rows + corpus:
        words = [w.decode("utf-8", "replace") for w in (text or "").encode().lower().split()] + [None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert scored[i].n_tokens == len(words) and scored[i].n_known == sum(counts[w] > 0 for w in words)
        assert scored[i].base_score == pytest.approx(base) and scored[i].train_tokens == total
    assert sum(scored[i].score > scored[i].base_score for i, _ in rows) > 80


def test_language_model_learns_from_every_text_of_its_folds(spark, scratch, monkeypatch):
    rows = [(i, f"short text {i % 7}") for i in range(5000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    seen, train = [], language_model.train
    monkeypatch.setattr(language_model, "train", lambda texts, *a: seen.append(texts.count()) or train(texts, *a))
    held_out = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 == 1}
    got = language_model.score_query(spark, scratch).where("held_out").select("doc_id").collect()
    assert {r.doc_id for r in got} == held_out and seen == [len(rows) - len(held_out)]


def test_errors_are_taken_from_all_rows_of_weights():
    rng = np.random.default_rng(15)
    texts = [_text(rng=random.Random(i), lang="en") for i in range(5)]
    import pyarrow as pa

    rows = language_model._features(language_model.tokens(pa.array(texts)))
    error = rng.normal(size=(len(rows), 32)).astype(np.float32)
    got = np.zeros((language_model._ROWS, 32), np.float32)
    expected = got.copy()
    language_model._subtract(got, rows, error)
    for column in rows.T:
        np.subtract.at(expected, column, error)
    assert got == pytest.approx(expected, abs=1e-3)


def test_mixing_reaches_the_weights(spark):
    rng = random.Random(9)
    rows = [(i, _text(rng, "en" if i % 4 else "de"), "en" if i % 4 else "de") for i in range(400)] + [(900, None, None), (901, "", "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = mixing.mix(df, df, weights={"en": 1, "de": 1}).collect()
    tokens = collections.Counter()
    for r in got:
        tokens[r.domain] += r.n_tokens * r.rate
    assert tokens["en"] == pytest.approx(tokens["de"], rel=0.05) and len(got) == len(rows)
    assert all(0 <= r.rate <= 1 and r.n_copies in (0, 1) for r in got)


def test_a_rare_language_leaves_all_documents_of_others(spark):
    rng = random.Random(12)
    langs = ["de" if i % 100 == 0 else "en" for i in range(1000)]
    rows = [(i, _text(rng, lang), lang) for i, lang in enumerate(langs)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    n = collections.Counter(r.doc_id for r in corpus_pipeline.mix_languages(spark, df, "").collect())
    assert sum(n[i] > 0 for i in range(1000)) == 1000
    assert sum(n[i] for i in range(1000) if langs[i] == "de") > 10


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    results = [
        minhash_forest.near_duplicates(docs),
        suffix_dedup.cleaned(docs),
        packing.pack(packing.token_pieces(docs, token_counts.default_tokenizer())),
        mixing.mix(docs, docs),
        language_model.score(docs, docs, docs),
        docs.select(language_id.language(language_id.fit(docs), "text")),
        impact_search.top_matches(vectors, F.lit(True)),
        embedding_duplicates.near_duplicate_vectors(vectors),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_kept_text_has_the_checksum_of_its_bytes():
    kept, runs = suffix_dedup._cut(b"0123456789", np.array([1, 3, 7]), np.array([3, 2, 1]))
    assert (kept, runs) == (b"05689", 2) and hashlib.sha256(kept).hexdigest()
