"""Whitening, the exact-duplicate index and ranked search against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from storagewatt.llm import exact_index, lexical_search, whitening


def brute_digest(text: str | None) -> bytes:
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).digest()


@pytest.fixture(scope="module")
def texts():
    """Copies that differ in white space or case, nulls, empty texts and a long text, all made up."""
    rng = random.Random(4)
    words = ["the", "The", "été", "x1", "日本", "river", "stone", "a", "lantern", "bridge-house"]
    rows = [" ".join(rng.choices(words, weights=[40, 9, 3, 3, 3, 2, 2, 20, 1, 1], k=rng.randint(1, 60))) for _ in range(300)]
    rows += ["same  text", "same text", "same\n\ttext", " same text", "same text", None, "", " ", None, "word " * 30_000]
    rows += ["copy"] * 120 + rows[:40]
    return [(i * 3, t, "extra") for i, t in enumerate(rows)]


@pytest.mark.parametrize("size", [1, 2, 7, 64])
def test_leading_components_equal_the_full_decomposition(size):
    x = np.random.default_rng(size).normal(size=(4 * size + 3, size)) * np.linspace(1, 3, size)
    matrix = np.cov(x.T, bias=True).reshape(size, size)
    values, vectors = whitening.leading_components(matrix, 16)
    all_values, all_vectors = np.linalg.eigh(matrix)
    k = min(16, size)
    assert np.allclose(values, all_values[::-1][:k], rtol=1e-12)
    assert np.allclose(np.abs((vectors * all_vectors[:, ::-1][:, :k]).sum(axis=0)), 1, atol=1e-10)


@pytest.mark.parametrize("diagonal", [[0, 0, 0], [2, 2, 2, 1], [5, 5 + 1e-13, 1, 1]])
def test_equal_eigenvalues_get_perpendicular_vectors(diagonal):
    values, vectors = whitening.leading_components(np.diag(np.array(diagonal, float)), 16)
    assert np.allclose(values, sorted(diagonal, reverse=True))
    assert np.allclose(vectors.T @ vectors, np.eye(len(diagonal)), atol=1e-12)


def test_whitening_equals_a_direct_computation(spark):
    rng = np.random.default_rng(3)
    vectors = [list(map(float, v)) for v in rng.normal(size=(200, 6)) * [3, 2, 1, 1, 0.5, 0]]
    vectors += [vectors[0]] * 100 + [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, x int")
    rows = whitening.quantised(df)
    model = whitening.fit_whitening(rows, components=16)
    got = {r["vec_id"]: r for r in whitening.whiten(rows, model).collect()}
    assert set(got) == set(range(300))

    x = np.floor(64 * np.array(vectors[:300])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    want = (x - sums / n) @ axes / np.sqrt(values)
    have = np.array([got[i]["whitened"] for i in range(300)])
    assert (model.n, have.shape) == (n, (300, 5)) and model.identity_error < 1e-9
    assert np.allclose(np.abs(have), np.abs(want), atol=1e-7)
    assert np.allclose(model.explained, values / np.cov(fit.T, bias=True).trace())
    assert [got[i]["deviation"] for i in range(300)] == [sum(int(n * a - s) ** 2 for a, s in zip(v, sums)) for v in x]


def test_deviations_are_exact_or_missing_beyond_64_bits():
    x = np.array([[10**6], [10**6 + 3], [10**6 + 4_000_000_000]], np.int64)
    assert whitening.deviations(x, 2, np.array([2 * 10**6], np.int64)) == [0, 36, None]


def test_no_usable_vectors_give_no_model(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")
    assert whitening.fit_whitening(whitening.quantised(df)) is None


def test_cuckoo_filter_keeps_what_is_live_through_overflow_and_deletion():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    marks = exact_index.CuckooFilter.holding(digests, 64)
    assert marks.mask + 1 > 64 and all(d in marks for d in digests)
    for d in digests[::2]:
        marks.remove(d)
    assert all(d in marks for d in digests[1::2])
    assert sum(d in marks for d in digests[::2]) < 25


def test_exact_duplicates_equal_grouping_by_text(spark, texts):
    df = spark.createDataFrame(texts, "doc_id long, text string, digest string").repartition(5)
    members = defaultdict(list)
    for doc_id, text, _ in texts:
        members[brute_digest(text)].append(doc_id)
    want = {(i, bytes(d), min(ids), len(ids)) for d, ids in members.items() for i in ids}
    got = exact_index.exact_duplicates(df).select("doc_id", "digest", "keep_id", "group_size").collect()
    assert len(got) == len(texts) and {(a, bytes(d), k, n) for a, d, k, n in got} == want
    assert exact_index.exact_duplicates(df.limit(0)).count() == 0


def test_index_finds_repeats_of_live_texts_only(spark, texts):
    df = spark.createDataFrame(texts, "doc_id long, text string, digest string")
    whole = exact_index.ExactIndex.empty(spark, 3 * exact_index.SHARD_BYTES).insert(exact_index.merged_texts(df))
    emptied = whole.delete(exact_index.merged_texts(df.where("doc_id < 900")))
    again = emptied.insert(exact_index.merged_texts(df.where("doc_id % 2 = 0")))
    live = {brute_digest(t) for i, t, _ in texts if i >= 900}
    times = Counter(brute_digest(t) for i, t, _ in texts if i % 2 == 0)
    want = {d for d, n in times.items() if d in live or n > 1}
    assert {bytes(r["digest"]) for r in again.repeated().collect()} == want


def brute_search(docs, items, k):
    word = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counted = [(i, Counter(word.findall((t or "").translate(lower)))) for i, t, _ in docs]
    n_docs = sum(bool(c) for _, c in counted)
    n_words = sum(c.total() for _, c in counted)
    holders = Counter(w for _, c in counted for w in c)
    for item, text in items:
        scores = []
        for doc_id, c in counted:
            size = 75 + 25 * c.total() * n_docs // n_words
            score = 0
            for w in word.findall((text or "").translate(lower)):
                if c[w]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
                    score += weight * (10**9 * c[w] // (1000 * c[w] + 12 * size))
            if score > 0:
                scores.append((-score, doc_id))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("owners", [1, 4])
def test_search_equals_scoring_every_document(spark, texts, owners):
    items = [(1, "The river, the STONE"), (2, "été 日本 x1-x1 lantern"), (3, None), (4, "absent"), (5, "copy same"), (6, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, item_id string").repartition(3)
    got = lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string"), k=20, owners=owners)
    assert sorted(map(tuple, got.select("item_id", "rank", "doc_id", "score").collect())) == list(brute_search(texts, items, 20))
    assert lexical_search.search(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert lexical_search.search(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
