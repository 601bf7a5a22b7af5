"""Exact removal of byte strings that an earlier document already holds, by induced suffix sorting.

Sorting every suffix of a corpus would move many times its size. Here only sampled suffixes are
moved, and the order of all others follows from theirs:

1. Sampling. In every string of ``length`` bytes, the k-gram with the smallest hash marks a
   sample. Equal strings have equal samples at the same place, so samples whose k-gram occurs
   in one document only can go. Spark's shuffle does the matching, on disk where needed.
2. Sorting. A suffix tuple is the bytes around a sample. Equal tuples are told by a hash, and
   only their smallest document writes the bytes. Shards of tuples are sorted by what follows
   the sample, with the length of the common prefix of each two neighbours.
3. Induction. The order of the suffixes that start one byte earlier is a stable sort of the
   known order by that byte, and their common prefixes are those known plus one. Repeated for
   every place the sample can have in a string, this visits all strings of ``length`` bytes.
   Runs of neighbours with so long a common prefix are the repeated strings.

A phrase in many documents with different text around it gives one k-gram more tuples than a
task should sort. The strings around such samples are written out and matched by Spark's shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storagewatt.llm.tables import stored
from storagewatt.llm.texts import BASE, RangeHasher, mix64, text_bytes, text_slices

GRAM = 20
#: Tuples in a usual shard, and the most that one k-gram may bring into it.
SHARD_TUPLES = 20_000


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values, by doubling."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def samples(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, text and k-gram hash of the samples: the smallest k-grams of all strings of ``length`` bytes."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none
    grams = RangeHasher.of_bytes(data).windows(GRAM)
    width = length - GRAM + 1
    least = _sliding(grams, width, np.minimum)
    starts = np.arange(len(least))
    text = np.searchsorted(offsets, starts, side="right") - 1
    least[starts + length > offsets[text + 1]] = 0
    pad = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([pad, least, pad]), width, np.maximum)[: len(grams)] == grams)
    return at, np.searchsorted(offsets, at, side="right") - 1, grams[at].view(np.int64)


def repeated_before(around: np.ndarray, before: np.ndarray, after: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """For each suffix tuple, a bit i for the string that starts i bytes before the sample, if a tuple of a smaller document has it.

    ``around`` holds ``length - GRAM`` bytes before the sample and ``length`` from it on, of
    which ``before`` and ``after`` bytes are real.
    """
    back = length - GRAM
    follows = around[:, back:]
    order = np.lexsort(follows.T[::-1])
    same = follows[order][1:] == follows[order][:-1]
    common = np.where(same.all(axis=1), length, same.argmin(axis=1)) if len(order) > 1 else np.zeros(0, np.int64)
    common = np.concatenate([[0], np.minimum(common, np.minimum(after[order][1:], after[order][:-1]))])
    found = np.zeros(len(order), np.int64)
    for i in range(back + 1):
        if i:
            levels = [common]
            while 2 ** len(levels) <= len(common):
                step = 2 ** (len(levels) - 1)
                levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
            letter = around[order, back - i]
            kept = np.argsort(letter, kind="stable")
            kept = kept[before[order[kept]] >= i]
            if not len(kept):
                break
            low, high = kept[:-1] + 1, kept[1:]
            equal = letter[kept][1:] == letter[kept][:-1]
            # The common prefix of two suffixes is the least one between them in the old order.
            span = np.where(equal, high - low + 1, 1)
            level = np.frexp(span)[1] - 1
            shared = np.zeros(len(span), np.int64)
            for k in np.unique(level[equal]):
                use = equal & (level == k)
                shared[use] = np.minimum(levels[k][low[use]], levels[k][high[use] - 2**k + 1]) + 1
            common = np.concatenate([[0], shared])
            order = order[kept]
        runs = np.flatnonzero(common < length)
        smallest = np.repeat(np.minimum.reduceat(first[order], runs), np.diff(np.append(runs, len(order))))
        whole = after[order] >= length - i
        found[order[whole & (smallest < first[order])]] |= 1 << i
    return found


def matched_strings(tuples: DataFrame, length: int) -> DataFrame:
    """same, first and earlier (the bits of ``repeated_before``) of the tuples that repeat, without sorting them in one task.

    ``tuples`` must hold all tuples of each of its k-grams.
    """
    back = length - GRAM
    # A sample lies in at least one whole string, so the sequence is never empty.
    places = F.sequence(F.greatest(F.lit(0), F.lit(length) - F.col("after")), F.col("before"))
    strings = tuples.select("same", "first", "around", F.explode(places).alias("i"))
    strings = strings.select("same", "first", "i", F.substring("around", F.lit(back + 1) - F.col("i"), F.lit(length)).alias("string"))
    least = strings.groupBy("string").agg(F.min("first").alias("least"), F.max("first").alias("most")).where("least < most")
    # Read back from files, this side lets Spark split the join where one string has very many rows.
    least = stored(least.drop("most"), "crowded-strings")
    repeated = strings.join(least, "string").where("least < first").select("same", "first", F.expr("shiftleft(1L, i)").alias("earlier"))
    copied = tuples.where("copied").select("same", "first", F.lit(0).cast("long").alias("earlier"))
    return repeated.unionByName(copied).groupBy("same", "first").agg(F.bit_or("earlier").alias("earlier"))


def remove_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 for every row of ``docs`` (doc_id, text).

    A byte goes if a string of ``length`` UTF-8 bytes covers it that also starts in a document
    with a smaller id. Strings are judged on the texts as given and never cross texts. ``n_spans``
    counts the removed runs; the digest is over the remaining bytes. A null text is empty, a
    null id is the smallest, and rows with equal ids remove nothing from each other.
    ``length`` is from 20 to 80.
    """
    back = length - GRAM
    key: Column = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    texts = docs.select("doc_id", key.alias("doc"), F.xxhash64("text").alias("version"), "text")

    def placed(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """All bytes of the texts and their offsets; then for each sample its place, text and k-gram, how many bytes around it are real, and their hash."""
        data, offsets = text_bytes(part)
        at, text, gram = samples(data, offsets, length)
        before = np.minimum(at - offsets[text], back)
        after = np.minimum(offsets[text + 1] - at, length)
        same = mix64(RangeHasher.of_bytes(data).ranges(at - before, at + after) + (before * 128 + after).astype(np.uint64))
        return data, offsets, at, text, gram, before, after, same

    def sampled(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                _, _, _, text, gram, _, _, same = placed(part)
                columns = {"gram": pa.array(gram), "doc": pa.array(part.column("doc").to_numpy()[text])}
                if whole:
                    columns["same"] = pa.array(same.view(np.int64))
                yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    grams = texts.select("doc", "text")
    common = grams.mapInArrow(lambda batches: sampled(batches, False), "gram long, doc long").groupBy("gram")
    common = common.agg(F.min("doc").alias("doc"), F.max("doc").alias("last")).where("doc < last").select("gram")
    common = stored(common, "common-grams")
    # The rows lie together by k-gram after the join, so the equal tuples among them need no further shuffle.
    equal = Window.partitionBy("gram", "same")
    held = grams.mapInArrow(lambda batches: sampled(batches, True), "gram long, doc long, same long").join(common.hint("shuffle_hash"), "gram")
    held = held.select("doc", "same", (F.min("doc").over(equal) == F.col("doc")).alias("first"), (F.min("doc").over(equal) < F.max("doc").over(equal)).alias("copied"))
    held = stored(held.groupBy("doc").agg(F.collect_set(F.struct("same", "first", "copied")).alias("held")), "tuples-held")

    def tuples(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
        """The bytes around the samples for which a text is the first to hold them, or the places of all its samples."""
        for batch in batches:
            for part in text_slices(batch):
                data, offsets, at, text, _, before, after, same = placed(part)
                listed = part.column("held")
                known, first, copied = (c.to_numpy(zero_copy_only=False) for c in listed.flatten().flatten())
                owner = np.repeat(np.arange(len(listed)), np.diff(listed.offsets.to_numpy()))
                # A text and a tuple together; equal ones within a text are written once.
                keys = same + text.astype(np.uint64) * BASE
                known = known.view(np.uint64) + owner.astype(np.uint64) * BASE
                if whole:
                    keys, once = np.unique(keys, return_index=True)
                    _, kept, found = np.intersect1d(keys, known[first], assume_unique=True, return_indices=True)
                    kept = once[kept]
                else:
                    kept = np.flatnonzero(np.isin(keys, known))
                at, text, before, after = at[kept], text[kept], before[kept], after[kept]
                columns = {
                    "doc": pa.array(part.column("doc").to_numpy()[text]),
                    "same": pa.array(same[kept].view(np.int64)),
                    "before": pa.array(before.astype(np.int32)),
                    "after": pa.array(after.astype(np.int32)),
                }
                if whole:
                    steps = np.arange(-back, length)
                    around = data[np.clip(at[:, None] + steps, 0, max(0, len(data) - 1))] if len(at) else np.zeros((0, back + length), np.uint8)
                    around[(steps < -before[:, None]) | (steps >= after[:, None])] = 0
                    columns["copied"] = pa.array(copied[first][found])
                    columns["around"] = pa.FixedSizeBinaryArray.from_buffers(pa.binary(back + length), len(at), [None, pa.py_buffer(around.tobytes())]).cast(pa.binary())
                else:
                    columns |= {"version": pa.array(part.column("version").to_numpy()[text]), "at": pa.array(at - offsets[text])}
                yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    # The bytes around a sample are many times its place, so only one text writes them.
    # The places are found again from the texts, which costs less than storing the bytes with each.
    sources = texts.join(held, "doc").select("doc", "version", "text", "held")
    shape = "doc long, same long, before int, after int"
    owners = sources.mapInArrow(lambda batches: tuples(batches, True), f"{shape}, copied boolean, around binary")
    owners = stored(owners.withColumnRenamed("doc", "first"), "distinct-tuples")
    shards = ceil(owners.count() / SHARD_TUPLES) or 1

    def induced(rows: pd.DataFrame) -> pd.DataFrame:
        # Rows with equal ids may each have written a tuple.
        rows = rows.drop_duplicates("same")
        around = np.frombuffer(b"".join(rows["around"]), np.uint8).reshape(len(rows), -1)
        numbers = [rows[c].to_numpy() for c in ("before", "after", "first")]
        return pd.DataFrame({"same": rows["same"], "first": rows["first"], "copied": rows["copied"], "earlier": repeated_before(around, *numbers, length)})

    # With 16 parts to a shard, only a part with a very common k-gram can outgrow a shard.
    part = F.pmod(F.xxhash64(F.substring("around", back + 1, GRAM)), F.lit(16 * shards))
    owners = owners.withColumn("part", part)
    crowded = stored(owners.groupBy("part").count().where(F.col("count") > SHARD_TUPLES).select("part"), "crowded-parts")
    sortable = owners.join(crowded, "part", "left_anti").groupBy(F.col("part") % shards)
    found = sortable.applyInPandas(induced, "same long, first long, copied boolean, earlier long").where("earlier != 0 or copied").drop("copied")
    found = stored(found.unionByName(matched_strings(owners.join(crowded, "part", "left_semi"), length)), "repeated-tuples")

    every = F.lit((1 << (back + 1)) - 1)
    places = sources.mapInArrow(lambda batches: tuples(batches, False), f"{shape}, version long, at long")
    hits = places.join(found, "same")
    hits = hits.withColumn("starts", F.when(F.col("doc") > F.col("first"), every).otherwise(F.col("earlier"))).where("starts != 0")
    hits = hits.groupBy("doc", "version").agg(F.collect_set(F.struct("at", "before", "after", "starts")).alias("hits"))
    hits = stored(hits, "repeated-places")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = text_bytes(part)
                listed = part.column("hits")
                sizes = np.where(listed.is_null().to_numpy(zero_copy_only=False), 0, np.diff(listed.offsets.to_numpy()))
                at, before, after, starts = (c.to_numpy() for c in listed.flatten().flatten())
                at = at + np.repeat(offsets[:-1], sizes)
                marks = np.zeros(len(data) + 1, np.int64)
                for i in range(back + 1):
                    begin = at[(starts >> i & 1 == 1) & (before >= i) & (after >= length - i)] - i
                    np.add.at(marks, begin, 1)
                    np.add.at(marks, begin + length, -1)
                gone = np.cumsum(marks[:-1]) > 0
                rows = []
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    g = gone[a:b]
                    spans = int(np.count_nonzero(g[1:] & ~g[:-1]) + (b > a and g[0]))
                    rows.append((b - a, int(g.sum()), spans, hashlib.sha256((data[a:b][~g] if spans else data[a:b]).tobytes()).hexdigest()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, zip(*rows, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    whole = texts.join(hits, ["doc", "version"], "left").select("doc_id", "text", "hits")
    return whole.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
