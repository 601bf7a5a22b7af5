"""Exact duplicates of texts, found through an index of live texts that can grow and shrink.

The index is dealt over shards by the texts' digests. A shard holds a cuckoo filter and the
texts behind it. The filter answers for most new texts that nothing like them is known.
What it does find is looked up among the shard's texts and compared with them as a whole.
A filter that overflows is built anew, larger, from the shard's digests.

Texts are equal when they are identical after replacing each run of ASCII white space by
one space. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storagewatt.llm.tables import stored

#: About the bytes of text in one shard, and the most that a task holds back to merge equal texts.
SHARD_BYTES, MERGE_BYTES = 32 << 20, 16 << 20
STATE = "shard long, marks binary, digest binary, text string, n long, repeated boolean"


class CuckooFilter:
    """16-bit marks of digests. Each mark lies in one of two buckets of four, and moves between them to make room."""

    SLOTS = 4
    MOVES = 500

    def __init__(self, marks: bytes | None = None, buckets: int = 64):
        self.marks = memoryview(bytearray(marks or buckets * self.SLOTS * 2)).cast("H")
        self.mask = len(self.marks) // self.SLOTS - 1

    @classmethod
    def holding(cls, digests: Iterable[bytes], buckets: int) -> CuckooFilter:
        """A new filter with all of ``digests``, of ``buckets`` (a power of two) or as many more as they need."""
        new = cls(buckets=buckets)
        while not all(new.add(d) for d in digests):
            buckets *= 2
            new = cls(buckets=buckets)
        return new

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = 1 + int.from_bytes(digest[:4], "little") % 0xFFFF
        first = int.from_bytes(digest[4:12], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def _find(self, bucket: int, mark: int) -> int:
        """The slot of ``bucket`` that holds ``mark`` (0: a free one), or -1."""
        for slot in range(bucket * self.SLOTS, bucket * self.SLOTS + self.SLOTS):
            if self.marks[slot] == mark:
                return slot
        return -1

    def __contains__(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        return self._find(first, mark) >= 0 or self._find(second, mark) >= 0

    def add(self, digest: bytes) -> bool:
        """Enters the digest. False on overflow: then a mark was lost, and the filter must be built anew."""
        mark, first, second = self._places(digest)
        bucket = first if self._find(first, 0) >= 0 else second
        for move in range(self.MOVES):
            slot = self._find(bucket, 0)
            if slot >= 0:
                self.marks[slot] = mark
                return True
            slot = bucket * self.SLOTS + move % self.SLOTS
            self.marks[slot], mark = mark, self.marks[slot]
            bucket = self._other(bucket, mark)
        return False

    def remove(self, digest: bytes) -> None:
        """Takes out one mark of a digest that was entered before."""
        mark, first, second = self._places(digest)
        self.marks[max(self._find(first, mark), self._find(second, mark))] = 0


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def merged_texts(docs: DataFrame) -> DataFrame:
    """digest, text, ids and bytes of the normalised texts, with equal texts of one task mostly merged.

    So a text that a third of all documents share travels on as a few rows. ``digest`` is the
    SHA-256 of the text in UTF-8.
    """

    def rows(held: dict[bytes, tuple[str, list]]) -> pa.RecordBatch:
        texts = [text for text, _ in held.values()]
        columns = [pa.array(list(held), pa.binary()), pa.array(texts, pa.string()), pa.array([i for _, i in held.values()], pa.list_(pa.int64())), pc.binary_length(pa.array(texts, pa.large_string()))]
        return pa.RecordBatch.from_arrays(columns, ["digest", "text", "ids", "bytes"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[str, list]] = {}
        size = 0
        for batch in batches:
            for n, digest in enumerate(batch.column("digest").to_pylist()):
                if digest not in held:
                    text = batch.column("text")[n].as_py()
                    held[digest] = (text, [])
                    size += len(text)
                held[digest][1].append(batch.column("doc_id")[n].as_py())
                if size > MERGE_BYTES:
                    yield rows(held)
                    held, size = {}, 0
        if held:
            yield rows(held)

    texts = docs.select(F.col("doc_id").cast("long"), normalised(F.col("text")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    return texts.mapInArrow(merged, "digest binary, text string, ids array<long>, bytes long")


def _changed(state: pa.Table, changes: pa.Table) -> pa.Table:
    """A shard's new rows: one per live text, and one with the filter's marks.

    ``repeated`` marks the texts that were live when another row brought them.
    """
    shard = (state if state.num_rows else changes).column("shard")[0].as_py()
    marks = CuckooFilter(next((m for m in state.column("marks").to_pylist() if m), None))
    state = state.filter(pc.is_valid(state.column("digest")))
    rows = pa.concat_tables([state.select(["digest", "text", "n"]), changes.select(["digest", "text", "n"])])
    texts = rows.column("text")
    live: dict[bytes, list[int]] = {}  # where a text lies in ``rows``, and how many documents hold it
    repeated = set()
    for at, (digest, n) in enumerate(zip(rows.column("digest").to_pylist(), rows.column("n").to_pylist(), strict=True)):
        if at < state.num_rows:
            live[digest] = [at, n]
            continue
        known = digest in marks and digest in live
        if known and texts[at] != texts[live[digest][0]]:
            raise ValueError("two different texts have one SHA-256 digest")
        if known:
            live[digest][1] += n
        elif n > 0:
            live[digest] = [at, n]
            if not marks.add(digest):
                marks = CuckooFilter.holding(live, 2 * (marks.mask + 1))
        if n > 1 or known and n > 0:
            repeated.add(digest)
        if known and live[digest][1] <= 0:
            del live[digest]
            marks.remove(digest)
    kept = rows.take(pa.array([at for at, _ in live.values()], pa.int64()))
    columns = {
        "shard": pa.array([shard] * (len(live) + 1), pa.int64()),
        "marks": pa.array([None] * len(live) + [bytes(marks.marks)], pa.binary()),
        "digest": pa.chunked_array([*kept.column("digest").chunks, pa.nulls(1, pa.binary())]),
        "text": pa.chunked_array([*kept.column("text").chunks, pa.nulls(1, pa.string())]),
        "n": pa.array([n for _, n in live.values()] + [None], pa.int64()),
        "repeated": pa.array([digest in repeated for digest in live] + [None], pa.bool_()),
    }
    return pa.table(columns)


@dataclass(frozen=True)
class ExactIndex:
    """Live texts of a collection. Each change gives a new index; the old one stays as it was.

    The number of shards is fixed, so build a new index when the collection has grown tenfold.
    """

    state: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_bytes: int) -> ExactIndex:
        return cls(spark.createDataFrame([], STATE), max(1, ceil(expected_bytes / SHARD_BYTES)))

    def _with(self, texts: DataFrame, sign: int) -> ExactIndex:
        shard = F.pmod(F.xxhash64("digest"), F.lit(self.shards))
        changes = texts.select(shard.alias("shard"), "digest", "text", (F.size("ids") * sign).cast("long").alias("n"))
        state = self.state.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(_changed, STATE)
        return ExactIndex(stored(state, "text-index"), self.shards)

    def insert(self, texts: DataFrame) -> ExactIndex:
        """The index with all ``merged_texts`` rows entered."""
        return self._with(texts, 1)

    def delete(self, texts: DataFrame) -> ExactIndex:
        """The index without the ``merged_texts`` rows; those that are not live change nothing."""
        return self._with(texts, -1)

    def repeated(self) -> DataFrame:
        """Digests of the texts that were live already when the last insertion brought them."""
        return self.state.where("repeated").select("digest")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, digest, keep_id (the smallest doc_id with an equal text) and group_size of every row.

    Rows that repeat an id stay repeated. Rows without an id count in ``group_size``, and
    ``keep_id`` is null if no row of the group has one.
    """
    texts = stored(merged_texts(docs.select("doc_id", "text")), "merged-texts")
    size = texts.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    repeated = ExactIndex.empty(docs.sparkSession, size).insert(texts).repeated()
    members = texts.select("digest", "ids")
    groups = members.join(repeated, "digest", "left_semi").groupBy("digest")
    groups = groups.agg(F.min(F.array_min("ids")).alias("keep_id"), F.sum(F.size("ids")).alias("group_size"))
    return members.join(groups, "digest", "left").select(
        F.explode("ids").alias("doc_id"),
        "digest",
        F.when(F.col("group_size").isNull(), F.array_min("ids")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
