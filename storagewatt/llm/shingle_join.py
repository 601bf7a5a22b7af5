"""Documents whose word n-gram sets are alike, counted over vertical slices of the n-grams.

All n-grams have one global order, by hash. It is cut into fragments, each document's set is
stored in these fragments, the overlap of a pair is counted in each on its own, and the counts
are summed per pair. So no row grows with a document's whole set.

Pairs to count come from an exact filter. Alike sets share several of their first n-grams in
the global order, so a document most of whose first n-grams are its own has no partner. From
the rest, each document's commonest shared first n-grams can be left out as well, which keeps
boilerplate from pairing documents.

Only connections matter, not every pair inside a group of copies. Documents are first compared
with one leader per n-gram, the one with the fewest n-grams of its own: copies edited in different
places are all closest to the original. Then the pairs that are still unconnected are compared,
all but those that cannot be alike. Each fragment deals its n-grams over some bits and keeps
whether each bit got an odd number of them. Where the bits of two sets differ, at least one n-gram
belongs to one of them alone, so the differing bits count what a pair does not share, at least.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storagewatt.llm.components import connected_components
from storagewatt.llm.tables import stored
from storagewatt.llm.texts import text_bytes, text_slices, word_shingles

FRAGMENTS = 8
#: Words of 64 parity bits for each fragment.
PARITY_WORDS = 2


class Likeness:
    """The sizes that follow from ``percent * union <= 100 * intersection``, for numpy arrays and Spark columns alike."""

    def __init__(self, percent: int):
        self.percent = percent

    def least_shared(self, n):
        """How many n-grams a set of ``n`` shares with any partner, at least: percent of n, rounded up."""
        return self._floor(n * self.percent + 99, 100)

    def surely_first(self, n):
        """How many shared n-grams must show among the first ones."""
        return self._floor(n, 12) + 1

    def first(self, n):
        """How many of the first n-grams are looked at. The other ones cannot hold all but ``surely_first`` of what is shared."""
        return self._smaller(n, n - self.least_shared(n) + self.surely_first(n))

    def needed(self, n):
        """How many of the first n-grams a partner shares, whatever its size."""
        return self._smaller(self.least_shared(n), self.surely_first(self.least_shared(n)))

    @staticmethod
    def _floor(a, b: int):
        return F.floor(a / b).cast("int") if isinstance(a, Column) else a // b

    @staticmethod
    def _smaller(a, b):
        return F.least(a, b) if isinstance(a, Column) else np.minimum(a, b)


def _sets(rows: DataFrame, width: int, fields: str, emit) -> DataFrame:
    """One pass over (key, text): ``emit(keys, shingles)`` gives the columns for a slice of texts."""
    names = [f.split()[0] for f in fields.split(", ")]

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = list(word_shingles(*text_bytes(part), width))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in emit(part.column("key").to_numpy(), sets)], names)

    return rows.select("key", "text").mapInArrow(shingled, fields)


def _linked(pairs: DataFrame, slices: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are alike enough: overlaps counted per fragment and summed."""
    left = slices.select(F.col("key").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("shingles").alias("of_a"))
    right = slices.select(F.col("key").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("shingles").alias("of_b"))
    met = pairs.join(left, "a").join(right, ["b", "fragment"])
    parts = met.select("a", "b", "n_a", "n_b", "fragment", F.size(F.array_intersect("of_a", "of_b")).alias("shared"))
    sums = parts.groupBy("a", "b", "fragment", "n_a", "n_b").agg(F.max("shared").alias("shared")).groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    return sums.where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Two documents are linked when their sets of ``width``-word shingles share ``percent`` of
    their union or more. ``component_id`` is the smallest doc_id reachable over links. Null
    texts and texts without words have no shingles and are linked with nothing, not even
    each other. Texts of fewer words are one shingle. Equal texts count as one set, so copies
    are never paired with each other. Repeated rows keep a row each; null ids are never
    the smallest.
    """
    like = Likeness(percent)
    keyed = docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
    sizes = _sets(keyed.where("text is not null"), width, "key long, n int", lambda keys, sets: (keys, np.array([len(s) for s in sets], np.int32)))
    sizes = stored(sizes.distinct(), "set-sizes")

    def first_ones(keys: np.ndarray, sets: list[np.ndarray]) -> tuple:
        heads = [s[: like.first(len(s))] for s in sets]
        return np.concatenate(heads).view(np.int64), np.repeat(keys, [len(h) for h in heads])

    heads = _sets(keyed.where("text is not null"), width, "shingle long, key long", first_ones)
    own = heads.groupBy("shingle").agg(F.min("key").alias("key"), F.max("key").alias("other")).where("key = other").groupBy("key").agg(F.count("*").alias("own"))
    n = F.col("n")
    partners = sizes.where("n > 0").join(own, "key", "left").where(like.first(n) - F.coalesce("own", F.lit(0)) >= like.needed(n))

    fragment_bits, parity_bits = FRAGMENTS.bit_length() - 1, 64 * PARITY_WORDS

    def parities(shingles: np.ndarray) -> np.ndarray:
        """Per fragment, which of its bits an odd number of n-grams falls on."""
        bit = (shingles >> np.uint64(64 - fragment_bits)) * np.uint64(parity_bits) + shingles % np.uint64(parity_bits)
        odd = np.bincount(bit.astype(np.int64), minlength=FRAGMENTS * parity_bits) % 2
        return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(FRAGMENTS, PARITY_WORDS)

    def fragments(keys: np.ndarray, sets: list[np.ndarray]) -> tuple:
        parity = [p for s in sets for p in parities(s)]
        cuts = [np.searchsorted(s, np.arange(1, FRAGMENTS, dtype=np.uint64) << np.uint64(64 - fragment_bits)) for s in sets]
        parts = [p.view(np.int64) for s, c in zip(sets, cuts, strict=True) for p in np.split(s, c)]
        before = [b for c in cuts for b in (0, *c)]
        n = np.repeat(np.array([len(s) for s in sets], np.int32), FRAGMENTS)
        return np.repeat(keys, FRAGMENTS), n, np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(sets)), np.array(before, np.int32), pa.array(parity, pa.list_(pa.int64())), pa.array(parts, pa.list_(pa.int64()))

    texts = keyed.where("text is not null").select("key", "text").dropDuplicates(["key"])
    slices = _sets(texts.join(partners.select("key"), "key", "left_semi"), width, "key long, n int, fragment int, before int, parity array<long>, shingles array<long>", fragments)
    slices = stored(slices, "set-fragments")

    each = slices.select("key", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.min("key").alias("key"), F.max("key").alias("other"))
    alone = each.where("key = other").groupBy("key").agg(F.count("*").alias("alone"))
    profiles = slices.groupBy("key", "n").agg(F.flatten(F.sort_array(F.collect_set(F.struct("fragment", "parity")))["parity"]).alias("parity"))
    profiles = profiles.join(alone, "key", "left").withColumn("shared", n - F.coalesce("alone", F.lit(0))).drop("alone")
    profiles = stored(profiles.where(100 * F.col("shared") >= percent * n), "set-profiles")

    shown = F.slice("shingles", F.lit(1), F.greatest(F.lit(0), like.first(n) - F.col("before")))
    heads = slices.select("key", F.explode(shown).alias("shingle")).distinct().join(profiles.drop("parity"), "key")
    common = heads.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    of_key = Window.partitionBy("key")
    ranked = heads.join(common, "shingle").select(
        "key", "n", "shared", "shingle", F.row_number().over(of_key.orderBy("holders", "shingle")).alias("place"), F.count("*").over(of_key).alias("all")
    )
    postings = ranked.where(F.col("place") <= F.col("all") - like.needed(n) + 1)
    postings = stored(postings.select("shingle", F.struct((n - F.col("shared")).alias("alone"), "key", "n", "shared").alias("set")), "postings")

    leaders = postings.groupBy("shingle").agg(F.min("set").alias("lead"))
    most = F.least("lead.shared", "set.shared")
    tried = postings.join(leaders, "shingle").where((F.col("lead.key") != F.col("set.key")) & (100 * most >= percent * (F.col("lead.n") + F.col("set.n") - most)))
    tried = stored(tried.select(F.least("lead.key", "set.key").alias("a"), F.greatest("lead.key", "set.key").alias("b")).distinct(), "leader-pairs")
    links = stored(_linked(tried, slices, percent), "leader-links")
    labels = connected_components(links)

    placed = postings.withColumn("key", F.col("set.key")).join(labels, "key", "left")
    placed = stored(placed.select("shingle", "set", F.coalesce("component", "key").alias("component")), "placed-postings")
    groups = placed.groupBy("shingle", "component").agg(F.count("*").alias("members")).groupBy("shingle")
    groups = groups.agg(F.max_by("component", "members").alias("main"), F.count("*").alias("groups")).where("groups > 1")
    # Alike sets differ in size by one step at most. Plain columns keep the comparison in compiled code.
    step = F.floor(F.log("n") / (log(100 / percent) + 1e-6))
    words = [f"parity_{i}" for i in range(FRAGMENTS * PARITY_WORDS)]
    bits = profiles.select("key", *(F.get("parity", F.lit(i)).alias(w) for i, w in enumerate(words)))
    open_ = placed.join(groups.select("shingle", "main"), "shingle").select("shingle", "component", "main", "set.key", "set.n", "set.shared", step.alias("step"))
    open_ = stored(open_.join(bits, "key"), "open-postings")
    apart = open_.where("component != main").withColumn("step", F.explode(F.array(*(F.col("step") + d for d in (-1, 0, 1)))))
    apart = apart.select("shingle", "step", *(F.col(c).alias(f"its_{c}") for c in ("component", "key", "n", "shared", *words)))
    differing = sum((F.bit_count(F.col(f"its_{w}").bitwiseXOR(F.col(w))) for w in words), F.lit(0))
    # Two sets share half of what their sizes add up to beyond what they do not share.
    most = F.least("its_shared", "shared", (F.col("its_n") + n - differing) / 2)
    rest = apart.join(open_.drop("main"), ["shingle", "step"]).where((F.col("its_component") != F.col("component")) & (100 * most >= percent * (F.col("its_n") + n - most)))
    rest = rest.select(F.least("its_key", "key").alias("a"), F.greatest("its_key", "key").alias("b")).distinct()
    more = stored(_linked(stored(rest, "open-pairs"), slices, percent), "open-links")
    if more.limit(1).count():
        labels = connected_components(links.unionByName(more))

    members = keyed.select("doc_id", "key").join(sizes, "key", "left").join(labels, "key", "left")
    members = stored(members.select("doc_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component", "key").alias("component")), "members")
    smallest = members.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = members.where("n_shingles > 0").join(smallest, "component").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(members.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
