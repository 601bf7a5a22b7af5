"""Nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Each table cuts a few random projections of a vector into slots of a set width; the slots
together are its bucket. From a query's own projections follows how likely a near vector lies
in each bucket. A query visits buckets in that order, its own and then those with one or more
slots changed, until a near vector is likely enough to be among them. The candidates of all
tables are merged and ranked by their exact inner products.

Rows and queries are shuffled by bucket, so a query meets only what it visits. A bucket holds
about as many vectors as one task compares at once: matrix products make that cheap, and a
query then has few buckets to visit, however large the table is. Buckets with more vectors or
visitors than that are split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, erf

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storagewatt.llm.tables import stored
from storagewatt.llm.texts import BASE, mix64

#: Width of a slot in deviations of the projected vectors. One hash then tells about one bit.
SLOT_WIDTH = 2.0
#: Fewest hashes in a table, so that small tables also give work to many tasks.
LEAST_HASHES = 3
#: Queries and vectors compared at a time.
QUERY_ROWS, BLOCK_ROWS = 128, 16384
_normal = np.vectorize(lambda x: 0.5 * (1 + erf(x / 2**0.5)), otypes=[float])


@dataclass(frozen=True)
class HashTables:
    """Projections (tables x dimensions x hashes), how far slots are shifted and how wide they are, and a usual vector's length."""

    directions: np.ndarray
    shifts: np.ndarray
    widths: np.ndarray
    length: float

    @classmethod
    def fit(cls, sample: np.ndarray, tables: int, hashes: int, seed: int = 11) -> HashTables:
        """Random directions and shifts, with slots as wide as the sample's projections call for."""
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(tables, sample.shape[1], hashes))
        length = float(np.sqrt((sample**2).sum(axis=1).mean()))
        # Where all vectors are nearly equal, slots much narrower than a vector's length would never end.
        widths = SLOT_WIDTH * np.maximum((sample @ directions).std(axis=1), 0.01 * length)
        return cls(directions, rng.uniform(size=widths.shape) * widths, widths, length)

    @staticmethod
    def _numbers(table: int, slots: np.ndarray) -> np.ndarray:
        """One number for each row of slots in a table."""
        number = np.full(len(slots), table + 1, np.uint64)
        for column in slots.T:
            number = mix64(number * BASE + column.astype(np.int64).view(np.uint64))
        return number.view(np.int64)

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """The bucket of every row in every table (rows x tables)."""
        slots = np.floor((x @ self.directions + self.shifts[:, None]) / self.widths[:, None])
        return np.stack([self._numbers(t, s) for t, s in enumerate(slots)], axis=1)

    def visits(self, query: np.ndarray, likeness: float, success: float) -> np.ndarray:
        """The buckets to visit in all tables, likeliest first in each, until they hold a near vector with chance ``success``.

        ``likeness`` is the cosine expected between the query and its neighbours.
        """
        out = []
        pointing = query / np.linalg.norm(query) * likeness * self.length
        # A near vector is the query's direction, as far as they are alike, and a random rest.
        spread = self.length * np.sqrt(1 - likeness**2)
        for table, (directions, shifts, widths) in enumerate(zip(self.directions, self.shifts, self.widths, strict=True)):
            chance, slots = np.ones(1), np.zeros((1, 0))
            for middle, shift, width in zip(pointing @ directions, shifts, widths, strict=True):
                near = np.arange(np.floor((middle - 4 * spread + shift) / width), np.floor((middle + 4 * spread + shift) / width) + 1)
                below = _normal((np.append(near, near[-1] + 1) * width - shift - middle) / spread)
                slots = np.column_stack([np.repeat(slots, len(near), axis=0), np.tile(near, len(chance))])
                chance = np.outer(chance, np.diff(below)).ravel()
                # What is left out here is too unlikely to be visited in the end.
                order = np.argsort(-chance, kind="stable")
                order = order[: int(np.searchsorted(np.cumsum(chance[order]), 1 - (1 - success) / 4)) + 1]
                chance, slots = chance[order], slots[order]
            out.append(self._numbers(table, slots[: int(np.searchsorted(np.cumsum(chance), success)) + 1]))
        return np.concatenate(out)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column without nulls, one per row."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _least_copies(x: np.ndarray, vec_ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the rows of ``x`` in order of their ids, with only the first ``most`` of equal vectors."""
    order = np.argsort(vec_ids, kind="stable")
    whole = pd.Series([row.tobytes() for row in x[order]], dtype=object)
    return order[(whole.groupby(whole).cumcount() < most).to_numpy()]


def _best(q: np.ndarray, query_ids: np.ndarray, x: np.ndarray, vec_ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query id, row id and score of each query's ``k`` best rows of ``x``, ties to the smaller id, itself left out."""
    for at in range(0, len(q), QUERY_ROWS):
        some, ids = q[at : at + QUERY_ROWS], query_ids[at : at + QUERY_ROWS]
        least = np.full(len(some), -np.inf)
        i, j, exact = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for start in range(0, len(x), BLOCK_ROWS):
            block = x[start : start + BLOCK_ROWS]
            scores = some @ block.T
            scores[ids[:, None] == vec_ids[None, start : start + BLOCK_ROWS]] = -np.inf
            if len(block) > k and not start:
                least = np.partition(scores, len(block) - k, axis=1)[:, len(block) - k]
            # Equal vectors may differ in the last bits here, so near ties stay until they are scored once more.
            slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
            new_i, new_j = np.nonzero((scores >= (least - slack)[:, None]) & np.isfinite(scores))
            new = [(some[new_i[n : n + 65536]] * block[new_j[n : n + 65536]]).sum(axis=1) for n in range(0, len(new_i), 65536)]
            i, j, exact = np.append(i, new_i), np.append(j, new_j + start), np.concatenate([exact, *new])
            order = np.lexsort((vec_ids[j], -exact, i))
            place = np.arange(len(order)) - np.searchsorted(i[order], i[order])
            order, last = order[place < k], order[place == k - 1]
            least[i[last]] = exact[last]
            i, j, exact = i[order], j[order], exact[order]
        yield ids[i], vec_ids[j], exact


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    tables: int = 2,
    success: float = 0.86,
    bucket_rows: int = 65536,
    sample_rows: int = 4096,
    piece_rows: int = 65536,
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (inner product) of each query's ``k`` nearest rows found.

    ``vectors`` has vec_id and embedding; ``is_query`` marks the queries. Slot widths and the
    expected likeness come from at most ``sample_rows`` rows; every row is indexed. At most
    about ``piece_rows`` queries and as many rows are compared in one group. Vectors
    that are null, all zero, or hold null, NaN or infinite numbers take no part, nor do those
    of another length than most. Repeated rows count once, ties go to the smaller vec_id, and a
    row is never its own neighbour. A query whose buckets hold fewer than ``k`` others is
    compared with all rows. A table without usable vectors gives no rows.
    """
    v = F.col("embedding")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & usable).select("vec_id", v.cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("is_query")).distinct()
    rows = stored(rows, "vectors")
    result = "query_id long, vec_id long, score double"
    size = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    if size is None:
        return vectors.sparkSession.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    rows = rows.where(F.size("embedding") == size["size"])
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vec_id", "embedding").toPandas()
    sample_ids, sample = picked["vec_id"].to_numpy(), np.array(picked["embedding"].tolist(), np.float64)
    hashes = HashTables.fit(sample, tables, max(LEAST_HASHES, ceil(np.log2(size["n"] / bucket_rows))))
    share = min(len(sample), max(1, ceil(k * len(sample) / size["n"])))
    shared = vectors.sparkSession.sparkContext.broadcast((hashes, sample_ids, sample))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = shared.value[0].buckets(_matrix(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.int64()))], [*batch.schema.names, "buckets"])

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The buckets to visit. How alike a query's neighbours are is read off the sample."""
        hashes_, ids, some = shared.value
        lengths = np.linalg.norm(some, axis=1)
        for batch in batches:
            visits = []
            for one, q in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist(), strict=True):
                cosines = -np.sort(-np.where(ids == one, -1, some @ np.array(q) / lengths / np.linalg.norm(q)))
                visits.append(hashes_.visits(np.array(q), float(np.clip(cosines[share - 1], 0, 0.999)), success))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(visits, pa.list_(pa.int64()))], [*batch.schema.names, "buckets"])

    def near(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and rows.num_rows:
            x, ids = _matrix(rows["embedding"]), rows["vec_id"].to_numpy()
            # A query's nearest are never more than k of equal vectors, and one may be the query.
            kept = _least_copies(x, ids, k + 1)
            found = list(_best(_matrix(queries["embedding"]), queries["vec_id"].to_numpy(), x[kept], ids[kept], k))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns, strict=True)))

    def met(queries: DataFrame, index: DataFrame) -> DataFrame:
        """Each query's ``k`` best rows among those in its buckets; both sides have vec_id, embedding and bucket."""

        def parts(side: DataFrame, name: str) -> DataFrame:
            return side.groupBy("bucket").agg(F.ceil(F.count("*") / piece_rows).alias(name)).where(F.col(name) > 1)

        # Each side is dealt over its own parts, and every part of one side meets every part of the other.
        crowded = stored(parts(queries, "query_parts").join(parts(index, "row_parts"), "bucket", "full"), "crowded-buckets")
        sides = []
        for side, own, other in ((queries, "query_parts", "row_parts"), (index, "row_parts", "query_parts")):
            dealt = F.pmod(F.xxhash64("vec_id"), F.coalesce(own, F.lit(1).cast("long"))).alias(own)
            every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(other, F.lit(1).cast("long")) - 1)).alias(other)
            sides.append(side.join(crowded, "bucket", "left").select("vec_id", "embedding", "bucket", dealt, every).groupBy("bucket", "query_parts", "row_parts"))
        found = sides[0].cogroup(sides[1]).applyInArrow(near, result).distinct()
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    shape = "vec_id long, embedding array<double>, buckets array<long>"
    index = stored(rows.select("vec_id", "embedding").mapInArrow(indexed, shape), "vector-buckets")
    queries = stored(rows.where("is_query").select("vec_id", "embedding").mapInArrow(planned, shape), "query-visits")
    found = stored(met(*(side.select("vec_id", "embedding", F.explode("buckets").alias("bucket")) for side in (queries, index))), "neighbours-found")

    enough = found.where(F.col("rank") == min(k, size["n"] - 1)).select(F.col("query_id").alias("vec_id"))
    short = stored(queries.select("vec_id", "embedding").join(enough, "vec_id", "left_anti"), "short-queries")
    if short.limit(1).count():
        whole = met(*(side.select("vec_id", "embedding", F.lit(0).cast("long").alias("bucket")) for side in (short, rows)))
        found = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(whole)
    return found.select("query_id", "rank", "vec_id", "score")
