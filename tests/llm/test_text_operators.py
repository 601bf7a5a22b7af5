"""The text operators against brute-force versions, on small tables with nulls, repeats and odd texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storagewatt.llm import contamination, neighbours, prefix_bpe, quality, secret_scan, sentence_spans, shingle_join, suffix_dedup, tables, token_counts, toxicity

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = "river stone garden window market silver thunder basket candle mirror forest bridge harbour meadow lantern copper".split()
SCHEMA = "doc_id long, text string, source string, secrets string, n_removed int"


def sentence(rng: random.Random, words: int = 12) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(words)).capitalize() + "."


def passage(seed: int, sentences: int = 8) -> str:
    rng = random.Random(seed)
    return " ".join(sentence(rng) for _ in range(sentences))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, nulls, empty texts, a long text and repeated rows, all made up."""
    base = passage(1)
    near = [base.replace(base.split()[k], "changed", 1) for k in (5, 40, 70)]
    shared = passage(2, 5)
    rows = [base, base, *near, passage(3) + "\n" + shared, passage(4) + "\n" + shared + "\n" + passage(5), None, "", " \n ", "one", "ONE", "é" * 60, "é" * 61, passage(6, 900)]
    rows = [(i, t, f"s{i % 4}", "x", 1) for i, t in enumerate(rows)]
    return rows + [rows[3], rows[7], (None, shared, None, None, None), (2, passage(7), "s1", "x", 1)]


def pairs(rows) -> list[tuple[int, str]]:
    return [(-1 if r[0] is None else r[0], r[1] or "") for r in rows]


def test_token_counts_equal_the_tokenizer(spark, texts):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["'s 'S's It's", "ΑΣ İstanbul", "a<|endoftext|>b", "日本語 text", "é x", "🙂🙂", "x" * 3000]
    rows = texts + [(100 + i, t, "s", "x", 1) for i, t in enumerate(odd)]
    got = token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA), path, limit=100).collect()
    want = [(i, len(t.encode()), n := len(library.encode(t, add_special_tokens=False).ids), n > 100) for i, t in pairs(rows)]
    assert Counter((-1 if r[0] is None else r[0], *r[1:]) for r in got) == Counter(want)


def test_prefix_encoder_equals_the_library_after_appends_and_edits():
    with open(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = prefix_bpe.parse_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=prefix_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, rng = prefix_bpe.PrefixEncoder(ranks), random.Random(3)
    for _ in range(300):
        piece, more = ("".join(rng.choice("abtheions") for _ in range(rng.randint(1, 20))).encode() for _ in range(2))
        last = encoder.extend(piece)
        assert encoder.ids(piece, last) == library.encode_ordinary(piece.decode())
        assert encoder.extend(piece + more, last) == encoder.extend(piece + more)
        cut = rng.randint(0, len(piece))
        changed, table = encoder.edit(piece, last, cut, min(len(piece), cut + 2), more)
        assert encoder.ids(changed, table) == library.encode_ordinary(changed.decode())


def test_encoding_round_trip(spark, texts):
    rows = prefix_bpe.round_trip_digests(spark.createDataFrame(texts, SCHEMA), os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")).collect()
    assert Counter(r.decoded_sha256 for r in rows) == Counter(hashlib.sha256(t.encode()).hexdigest() for _, t in pairs(texts))


def test_document_groups_equal_all_pairs(spark, texts):
    def shingles(text: str) -> frozenset:
        words = text.lower().split()
        return frozenset(tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))) if words else frozenset()

    rows = [(i, shingles(t)) for i, t in pairs(texts)]
    group = list(range(len(rows)))
    for a, (_, x) in enumerate(rows):
        for b, (_, y) in enumerate(rows[:a]):
            if x and 100 * len(x & y) >= 85 * len(x | y) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    want = []
    for k, (i, x) in enumerate(rows):
        ids = [rows[m][0] for m in range(len(rows)) if group[m] == group[k] and rows[m][0] >= 0]
        want.append((i, len(x), min(ids, default=None)))
    got = shingle_join.similar_documents(spark.createDataFrame(texts, SCHEMA), width=4, percent=85).collect()
    assert Counter((-1 if r[0] is None else r[0], *r[1:]) for r in got) == Counter(want)


def byte_scan(texts) -> Counter:
    rows = sorted(((i, t.encode()) for i, t in pairs(texts)), key=lambda r: r[0])
    first: dict[bytes, int] = {}
    for i, data in rows:
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], i)
    want = []
    for i, data in rows:
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < i:
                gone[p : p + 50] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        want.append((i, len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return Counter(want)


def test_repeated_strings_equal_a_byte_scan(spark, texts):
    got = suffix_dedup.remove_repeated_strings(spark.createDataFrame(texts, SCHEMA)).collect()
    assert Counter((-1 if r[0] is None else r[0], *r[1:]) for r in got) == byte_scan(texts)


def test_a_phrase_in_most_documents_fills_no_task(spark, texts, monkeypatch):
    """No task sorts all tuples of a very common k-gram, and the result stays that of the byte scan."""
    rng, sort = random.Random(9), suffix_dedup.repeated_before

    def bounded(around, *rest):
        assert len(around) < 300
        return sort(around, *rest)

    monkeypatch.setattr(suffix_dedup, "SHARD_TUPLES", 50)
    monkeypatch.setattr(suffix_dedup, "repeated_before", bounded)
    phrase = " all rights to this made-up text are reserved by its authors and their heirs "
    rows = texts + [(100 + i, sentence(rng) + phrase[: 78 - i % 3] + sentence(rng), "s", "x", 1) for i in range(400)]
    rows += [(600 + i, *rows[-1 - i][1:]) for i in range(20)]
    got = suffix_dedup.remove_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((-1 if r[0] is None else r[0], *r[1:]) for r in got) == byte_scan(rows)


def test_bytes_around_samples_are_written_without_a_shuffle(spark, texts, monkeypatch):
    """Only the first text that holds a tuple writes its bytes, so copies need not be brought together with them."""
    plans, stored = [], suffix_dedup.stored

    def watched(df, label):
        if label == "distinct-tuples":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, label)

    monkeypatch.setattr(suffix_dedup, "stored", watched)
    suffix_dedup.remove_repeated_strings(spark.createDataFrame(texts, SCHEMA))
    assert len(plans) == 1 and "Exchange" not in plans[0].partition("MapInArrow")[0]


def test_repeated_passage_stays_in_the_first_document_only(spark, texts):
    shared = passage(2, 5)
    rows = [r for r in texts if r[0] is not None]
    found = {(r.doc_id, r.source): r for r in sentence_spans.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert shared in found[5, "s1"].text and found[5, "s1"].n_removed == 0
    assert found[6, "s2"].text.split() == (passage(4) + " " + passage(5)).split()
    assert found[1, "s1"].text == "" and found[7, "s3"].text is None and found[14, "s2"].n_removed == 0


def test_repeated_passages_of_short_lines_go_whole(spark):
    """Lists and verse of one-word sentences, alone, inside other texts and after a long sentence."""
    rng = random.Random(8)
    lines = [f"{rng.choice(WORDS)}{k}" for k in range(60)]
    verse, end = "\n".join(lines), sentence(rng, 14) + " " + ". ".join(lines[:9]) + "."
    rows = [(1, verse), (2, verse), (3, passage(20) + "\n" + verse + "\n" + passage(21)), (4, passage(22) + " " + end), (5, end + "\n" + passage(23)), (6, "\n".join(lines[:11]))]
    found = {r.doc_id: r for r in sentence_spans.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == verse and found[4].text == rows[3][1] and found[6].text == rows[5][1]
    assert found[2].text == "" and found[2].n_removed == 60
    assert found[3].text.split() == (passage(20) + " " + passage(21)).split()
    assert found[5].text == passage(23)


def test_secrets_of_one_owner_are_live_and_masked(spark):
    # These credentials are made up for the test.
    own, example = "Zx81kQ0pLm", "AKIA" + "EXAMPLE0" * 2
    rows = [(1, f'é token = "{own}" end', "a")] + [(k, f"key {example} password: abc", f"o{k}") for k in range(2, 6)] + [(7, None, "a"), (8, "", None)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    listed = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.secrets] for r in found.collect()}
    assert listed[1] == [("assign", 2, 21, True)] and listed[2] == [("access", 4, 24, False)] and listed[7] == listed[8] == []
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(found).collect()}
    assert masked[1] == 'é [SECRET]" end' and example in masked[2] and masked[7] is None


def test_benchmark_items_are_found_inside_long_texts(spark):
    items = [(k, passage(100 + k, 3)) for k in range(6)] + [(6, None), (7, "too short")]
    rows = [(1, passage(50, 300) + " " + items[2][1].upper() + " " + passage(51)), (2, passage(52)), (3, None), (4, items[4][1][: len(items[4][1]) // 2]), (None, items[0][1])]
    found = contamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.containment) for r in found.collect()} == {(1, 2, 1.0), (None, 0, 1.0)}


def test_benchmark_items_of_few_words_are_found(spark):
    items = [(1, "Who built Rome?"), (2, "水为什么会结冰"), (3, "什么"), (4, "?!"), (5, "Rome"), (6, passage(110, 2))]
    rows = [(1, passage(60) + " who BUILT rome " + passage(61)), (2, "请问水为什么会结冰呢"), (3, "who rome built"), (4, "built Rome"), (5, items[5][1]), (6, "")]
    found = contamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (1, 5), (2, 2), (2, 3), (3, 5), (4, 5), (5, 6)}


def test_neighbours_reach_brute_force_recall(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[7] = x[6]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (3, x[3].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for q, group in found.groupby("query_id"):
        scores = x.astype(float) @ x[q].astype(float)
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores, kind="stable")[:10]) & set(group["vec_id"]))
        assert len(group) == 10 and np.allclose(group.sort_values("rank")["score"], scores[group.sort_values("rank")["vec_id"]])
    assert hits >= 0.9 * 75 * 10


def test_hashing_finds_neighbours_in_a_crowded_cluster(spark):
    """Hashes fitted on a small sample, a third of the vectors close together, and buckets split into pieces."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(60, 16))
    x = centres[np.where(np.arange(6000) % 3 == 0, 0, rng.integers(0, 60, 6000))] + rng.normal(size=(6000, 16)) * 0.4
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10, sample_rows=256, bucket_rows=64, piece_rows=500).toPandas()
    hits = 0
    for q, group in found.groupby("query_id"):
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores, kind="stable")[:10]) & set(group["vec_id"]))
        assert sorted(group["rank"]) == list(range(1, 11))
    assert hits >= 0.9 * 300 * 10


def test_a_query_visits_no_more_buckets_in_a_larger_table(spark, monkeypatch):
    """Made-up vectors without any structure, whose neighbours are hardly nearer than others."""
    x = np.random.default_rng(4).normal(size=(8000, 32))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    kept = {}
    monkeypatch.setattr(neighbours, "stored", lambda rows, label: kept.setdefault(label, tables.stored(rows, label)))
    visits = []
    for n in (1000, 8000):
        kept.clear()
        neighbours.nearest_neighbours(df.where(F.col("vec_id") < n), F.col("vec_id") % 20 == 0)
        visits.append(kept["query-visits"].agg(F.avg(F.size("buckets"))).first()[0])
    assert visits[1] < 1.5 * visits[0]


def test_equal_vectors_are_ranked_by_id_across_pieces(spark):
    rows = [(i, [1.0, 2.0]) for i in range(300)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, k=5, piece_rows=50).collect()
    want = {0: [1, 2, 3, 4, 5], 100: [0, 1, 2, 3, 4], 200: [0, 1, 2, 3, 4]}
    assert {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in want} == want


def test_few_vectors_are_all_found(spark):
    df = spark.createDataFrame([(i, [float(i + 1), (-1.0) ** i * 50]) for i in range(6)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") < 2, k=20).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(q, v) for q in (0, 1) for v in range(6) if v != q}


def test_passages_go_from_tables_with_any_column_names(spark):
    shared = passage(9, 6)
    df = spark.createDataFrame([(1, shared, "a", 7, "b"), (2, shared, "c", 8, "d")], "doc_id long, text string, key string, later_key int, repeated string")
    found = {r.doc_id: r for r in sentence_spans.remove_repeated_passages(df).collect()}
    assert (found[1].text, found[1].key, found[1].repeated) == (shared, "a", "b")
    assert (found[2].text, found[2].key, found[2].later_key, found[2].repeated) == ("", "c", 8, "d")


def test_contamination_equals_comparing_every_pair(spark):
    rng = random.Random(3)
    phrase = passage(200, 1)
    items = [(k // 2, phrase + " " + passage(210 + k, rng.randint(1, 4))) for k in range(12)]
    rows = []
    for d in range(40):
        words = items[rng.randrange(12)][1].split()
        at = rng.randrange(len(words))
        rows.append((d, " ".join([passage(300 + d, 2), *words[: at + 15], passage(400 + d, 1), *words[at + 15 :]])))

    def shingles(text: str) -> set:
        words = text.lower().replace(".", " ").split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    want = {(d, i) for d, text in rows for i, item in items if len(shingles(text) & shingles(item)) >= 0.8 * len(shingles(item))}
    found = contamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and want


def test_classifiers_tell_held_out_documents(spark, tables_dir):
    """Accuracy on documents whose labels were not learnt."""
    folder = tables_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs.where(~held), labels.where(~held)))
    right = scored.where(held).join(labels, "doc_id").select(F.avg(((F.col("toxicity") >= 0.5).cast("int") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.95
    stats = quality.document_statistics(docs)
    scored = quality.score_quality(stats, quality.train_quality(stats.where(~held), labels.where(~held)))
    right = scored.where(held).join(labels, "doc_id").select(F.avg(((F.col("score") >= 0.7).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_empty_tables_give_empty_results(spark, texts):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    stats = quality.document_statistics(none)
    results = [
        shingle_join.similar_documents(none),
        suffix_dedup.remove_repeated_strings(none),
        sentence_spans.remove_repeated_passages(none),
        secret_scan.find_secrets(none),
        contamination.find_contamination(none, items),
        contamination.find_contamination(spark.createDataFrame(texts, SCHEMA), items),
        neighbours.nearest_neighbours(vectors, F.lit(True)),
        toxicity.score_toxicity(none, toxicity.train_toxicity(none, labels)),
        quality.score_quality(stats, quality.train_quality(stats, labels)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
