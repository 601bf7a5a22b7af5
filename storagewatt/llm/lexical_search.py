"""Ranked search of documents by words, for a set of query items, with scores in whole numbers.

Words are dealt to owners by how common they are. Items travel in a bundle from owner to
owner, once per block of documents, and carry what each document has scored so far. Every
owner adds what its words contribute. The rarest words come first, so the bundle stays
sparse until the last owner, which also picks the highest scores of its block.

Words are told apart by 64-bit hashes and by their length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storagewatt.llm.tables import stored
from storagewatt.llm.texts import LOWER, RangeHasher, text_bytes, text_slices, word_bounds

#: ASCII characters other than letters and digits part words; all other characters belong to them.
NOT_IN_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Most items, and about the most distinct words of items, in one bundle.
BUNDLE_ITEMS, BUNDLE_TERMS = 1024, 250_000
SCORED = "block long, item array<int>, doc array<int>, score array<long>"
#: Saturation and length settings of the scores, as whole numbers.
SATURATION, LENGTH_SHARE = 12, 25


def hashed_words(batch: pa.RecordBatch, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, with A-Z in lower case, and each row's bounds among them."""
    data, offsets = text_bytes(batch, column)
    starts, ends = word_bounds(data, offsets, NOT_IN_WORDS)
    hashes = RangeHasher.of_bytes(LOWER[data]).ranges(starts, ends)
    return hashes ^ (ends - starts).astype(np.uint64), np.searchsorted(starts, offsets)


def _runs(rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, term) pairs, ordered by term, then row, and how often each occurs."""
    order = np.lexsort((rows, terms))
    rows, terms = rows[order], terms[order]
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1]))) if len(rows) else np.zeros(0, int)
    return rows[first], terms[first], np.diff(np.append(first, len(rows)))


def _item_terms(items: DataFrame) -> DataFrame:
    """item_id, text, and the item's distinct words with how often it has each."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, edges = hashed_words(batch)
            pairs = [np.unique(words[a:b].view(np.int64), return_counts=True) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            terms, times = ([p[k] for p in pairs] for k in (0, 1))
            columns = [batch.column("item_id"), pa.array(terms, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "terms", "times"])

    rows = items.select(F.col("item_id").cast("long"), "text").distinct()
    return stored(rows.mapInArrow(split, "item_id long, terms array<long>, times array<long>"), "search-items")


def _postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """One row per block of documents: their ids and lengths, and where ``terms`` (sorted) occur, ordered by term."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            lengths, parts, at = [], [(np.zeros(0, int),) * 3], 0
            for texts in text_slices(batch):
                words, edges = hashed_words(texts)
                words = words.view(np.int64)
                rows = np.repeat(np.arange(texts.num_rows), np.diff(edges)) + at
                term = np.minimum(np.searchsorted(wanted, words), len(wanted) - 1)
                hit = wanted[term] == words if len(wanted) else np.zeros(len(words), bool)
                parts.append(_runs(rows[hit], term[hit]))
                lengths.append(np.diff(edges))
                at += texts.num_rows
            doc, term, times = (np.concatenate(p) for p in zip(*parts, strict=True))
            order = np.argsort(term, kind="stable")
            if batch.num_rows:
                row = {"ids": batch.column("doc_id").to_pylist(), "lengths": np.concatenate(lengths), "term": term[order], "doc": doc[order], "times": times[order]}
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), kinds, strict=True)], list(row))

    kinds = [pa.list_(pa.int64())] * 2 + [pa.list_(pa.int32())] * 3
    blocks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, "ids array<long>, lengths array<long>, term array<int>, doc array<int>, times array<int>")
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "postings")


def _values(table: pa.Table, column: str) -> np.ndarray:
    """All numbers in a column of lists."""
    return table.column(column).combine_chunks().flatten().to_numpy()


def _dealt(postings: DataFrame, weights: np.ndarray, owner_of: np.ndarray, texts: int, words: int) -> DataFrame:
    """The postings of each block per owner, with what each adds to a score. The last owner also gets the ids."""
    shared = postings.sparkSession.sparkContext.broadcast((weights, owner_of))
    last = int(owner_of.max(initial=0))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights_, owners = shared.value
        for batch in batches:
            for n in range(batch.num_rows):
                row = pa.Table.from_batches([batch.slice(n, 1)])
                term, doc, times = (_values(row, c).astype(np.int64) for c in ("term", "doc", "times"))
                size = 100 - LENGTH_SHARE + LENGTH_SHARE * _values(row, "lengths") * texts // max(words, 1)
                gain = weights_[term] * (1_000_000_000 * times // (1000 * times + SATURATION * size[doc]))
                for owner in range(last + 1):
                    mine = owners[term] == owner
                    yield pa.RecordBatch.from_arrays(
                        [
                            row.column("block").combine_chunks(),
                            pa.array([owner], pa.int32()),
                            pa.array([len(size)], pa.int32()),
                            row.column("ids").combine_chunks() if owner == last else pa.array([[]], pa.list_(pa.int64())),
                            pa.array([term[mine]], pa.list_(pa.int32())),
                            pa.array([doc[mine]], pa.list_(pa.int32())),
                            pa.array([gain[mine]], pa.list_(pa.int64())),
                        ],
                        ["block", "owner", "docs", "ids", "term", "doc", "gain"],
                    )

    return stored(postings.mapInArrow(deal, "block long, owner int, docs int, ids array<long>, term array<int>, doc array<int>, gain array<long>"), "owned-postings")


def _step(items, last: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What one owner does to a block: scores carried so far and its postings in, new scores out."""

    def step(carried: pa.Table, postings: pa.Table) -> pa.Table:
        of_term, of_item, multiple, n_items = items.value
        scores = np.zeros((n_items, postings.column("docs")[0].as_py()), np.int64)
        scores[_values(carried, "item"), _values(carried, "doc")] = _values(carried, "score")
        term, doc, gain = (_values(postings, c) for c in ("term", "doc", "gain"))
        edges = np.append(np.flatnonzero(np.diff(term, prepend=-1)), len(term))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            x, y = np.searchsorted(of_term, [term[a], term[a] + 1])
            scores[of_item[x:y, None], doc[a:b]] += multiple[x:y, None] * gain[a:b]
        if not last:
            item, at = np.nonzero(scores)
            columns = [pa.array([v], pa.list_(t)) for v, t in ((item, pa.int32()), (at, pa.int32()), (scores[item, at], pa.int64()))]
            return pa.table([postings.column("block"), *columns], ["block", "item", "doc", "score"])
        listed = postings.column("ids").combine_chunks().flatten()
        known, ids = listed.is_valid().to_numpy(zero_copy_only=False), listed.fill_null(0).to_numpy()
        best = [(np.zeros(0, int),) * 3]
        for item in range(n_items):
            at = np.flatnonzero((scores[item] > 0) & known)
            if len(at) > k:
                at = at[scores[item, at] >= np.partition(scores[item, at], -k)[-k]]
            at = at[np.lexsort((ids[at], -scores[item, at]))][:k]
            best.append((np.full(len(at), item), ids[at], scores[item, at]))
        item, found, score = (np.concatenate(b) for b in zip(*best, strict=True))
        return pa.table([pa.array(item, pa.int32()), pa.array(found, pa.int64()), pa.array(score, pa.int64())], ["item", "doc_id", "score"])

    return step


def search(docs: DataFrame, items: DataFrame, k: int = 20, owners: int = 4) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` documents that score highest for each item.

    ``docs`` has doc_id and text, ``items`` has item_id and text. Only documents with a score above 0
    are given. Equal scores go by doc_id. Null and empty texts have no words. Documents without an
    id count for the statistics but are not returned. Documents that repeat an id each take a rank.
    Items with equal ids but other texts are ranked separately; equal rows count once. Each
    bundle of items reads the documents once.
    """
    item_terms = _item_terms(items)
    size = item_terms.agg(F.count("*").alias("items"), F.sum(F.size("terms")).alias("terms")).first()
    bundles = max(1, ceil(size["items"] / BUNDLE_ITEMS), ceil((size["terms"] or 0) / BUNDLE_TERMS))
    found = [_search_bundle(docs, item_terms.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(bundles)) == b), k, owners) for b in range(bundles)]
    return reduce(DataFrame.unionByName, found)


def _search_bundle(docs: DataFrame, bundle: DataFrame, k: int, owners: int) -> DataFrame:
    """``search`` for items few enough that their words fit in every task."""
    spark = docs.sparkSession
    rows = bundle.orderBy("item_id", "terms").toArrow()
    terms, of_term = np.unique(_values(rows, "terms"), return_inverse=True)
    of_item = np.repeat(np.arange(rows.num_rows), pc.list_value_length(rows.column("terms")).to_numpy())
    order = np.argsort(of_term, kind="stable")
    shared = spark.sparkContext.broadcast((of_term[order], of_item[order], _values(rows, "times")[order], rows.num_rows))

    postings = _postings(docs, terms)
    totals = postings.agg(
        F.coalesce(F.sum(F.size(F.filter("lengths", lambda n: n > 0))), F.lit(0)),
        F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, n: s + n)), F.lit(0)),
    )
    texts, words = map(int, totals.first())
    holders = np.zeros(len(terms), np.int64)
    held = postings.select(F.explode("term").alias("term")).groupBy("term").count().toArrow()
    holders[held.column("term").to_numpy()] = held.column("count").to_numpy()
    weights = np.array([floor(1000 * log((2 * texts + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    # Each owner gets about the same number of postings, from the rarest words to the most common.
    rarest = np.argsort(holders, kind="stable")
    owner_of = np.zeros(len(terms), np.int64)
    owner_of[rarest] = np.cumsum(holders[rarest]) * owners // (holders.sum() + 1)

    dealt = _dealt(postings, weights, owner_of, texts, words)
    last = int(owner_of.max(initial=0))
    carried = spark.createDataFrame([], SCORED)
    for owner in range(last + 1):
        step = _step(shared, owner == last, k)
        shape = "item int, doc_id long, score long" if owner == last else SCORED
        carried = carried.groupBy("block").cogroup(dealt.where(F.col("owner") == owner).groupBy("block")).applyInArrow(step, shape)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = carried.withColumn("rank", rank).where(F.col("rank") <= k)
    ids = spark.createDataFrame(list(enumerate(rows.column("item_id").to_pylist())), "item int, item_id long")
    return best.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")
