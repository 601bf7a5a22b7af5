"""Quality scores from document statistics: random Fourier features, ridge regression, calibration.

Cosines of random projections approximate a Gaussian kernel over the statistics, so a
linear fit on them is smooth but not linear in the statistics. The fit needs only sums over
rows. Each partition adds up its own, and Spark adds those, so no row leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storagewatt.llm.tables import stored
from storagewatt.llm.texts import text_bytes, text_slices, word_hashes

#: Kinds of bytes whose shares are statistics: lower case, upper case, digits, spaces, line ends, sentence ends, other marks.
BYTE_KINDS = [
    (np.arange(256) >= ord("a")) & (np.arange(256) <= ord("z")),
    (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z")),
    (np.arange(256) >= ord("0")) & (np.arange(256) <= ord("9")),
    np.isin(np.arange(256), list(b" \t")),
    np.isin(np.arange(256), list(b"\n\r")),
    np.isin(np.arange(256), list(b".?")),
    np.isin(np.arange(256), list(b"!\"#$%&'()*+/:;<=>@[\\]^_`{|}~")),
    np.arange(256) >= 128,
]
CALIBRATION_BINS = 1000


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers per text: sizes, shares of byte kinds, and how much words repeat."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    columns = [np.log1p(sizes)]
    for kind in BYTE_KINDS:
        sums = np.concatenate([[0], np.cumsum(kind[data])])
        columns.append((sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(sizes, 1))
    words, edges = word_hashes(data, offsets)
    counts = np.diff(edges)
    text = np.repeat(np.arange(n), counts)
    order = np.lexsort((words, text))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])
    runs = np.diff(np.append(np.flatnonzero(new), len(words)))
    most = np.zeros(n)
    np.maximum.at(most, text[order][new], runs)
    distinct = np.bincount(text[order][new], minlength=n)
    repeats = np.zeros(len(words), bool)
    repeats[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    per_word = np.maximum(counts, 1)
    columns += [np.log1p(counts), sizes / per_word / 10, distinct / per_word, most / per_word, np.bincount(text[repeats], minlength=n) / per_word]
    return np.column_stack(columns)


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``stats`` (array of double) per row; a null text has the statistics of an empty one."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = pa.array(list(statistics(*text_bytes(part))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), rows], ["doc_id", "stats"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measured, f"doc_id {kind}, stats array<double>")


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.centre) / self.scale, -8, 8)
        z = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([z, np.ones((len(x), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def scores(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated scores from 0 to 1."""
        return np.interp(self.raw(stats), self.steps, self.levels)


def _rows(batch: pa.RecordBatch, column: str = "stats") -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def _added(sums: DataFrame) -> np.ndarray:
    """The sum of equally long arrays in ``part``, over tasks first and then over their results."""
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"slot": [0], "part": [np.sum(np.stack(rows["part"].to_numpy()), axis=0)]})

    some = sums.groupBy("slot").applyInPandas(add, "slot int, part array<double>")
    return np.sum([r.part for r in some.toLocalIterator()], axis=0)


def isotonic(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` by weighted squares (pooling neighbours that fall)."""
    blocks: list[list[float]] = []
    for value, count in zip(values, counts, strict=True):
        blocks.append([value, count, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (v1, c1, n1), (v2, c2, n2) = blocks[-2:]
            blocks[-2:] = [[(v1 * c1 + v2 * c2) / (c1 + c2), c1 + c2, n1 + n2]]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def train_quality(stats: DataFrame, labels: DataFrame, size: int = 256, width: float = 0.35, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """A model from ``document_statistics`` and ``labels`` (doc_id, quality 0/1), over all labelled rows.

    Null labels, and labels without a document, are ignored. Without labels every score is 0.5.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    rows = stored(stats.join(known, "doc_id").select("stats", "quality"), "labelled-statistics")
    dims = statistics(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]
    moments = rows.agg(F.count("*"), *(f(F.col("stats")[k]) for k in range(dims) for f in (F.avg, F.stddev_pop))).first()
    rng = np.random.default_rng(seed)
    directions, phases = rng.normal(0, width, (dims, size)), rng.uniform(0, 2 * np.pi, size)
    if not moments[0]:
        flat = np.array([0.0, 1.0])
        return QualityModel(np.zeros(dims), np.ones(dims), directions, phases, np.zeros(size + 1), flat, np.array([0.5, 0.5]))
    centre, scale = np.array(moments[1::2]), np.maximum(np.array(moments[2::2]), 1e-6)
    model = QualityModel(centre, scale, directions, phases, np.zeros(size + 1), np.zeros(1), np.zeros(1))

    def normal_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 2))
        for batch in batches:
            if batch.num_rows:
                z = model.features(_rows(batch))
                total += z.T @ np.column_stack([z, batch.column("quality").to_numpy()])
        # A task that runs again after a loss must add to the same slot.
        slot = TaskContext.get().partitionId() % 16
        yield pa.RecordBatch.from_arrays([pa.array([slot], pa.int32()), pa.array([total.ravel()], pa.list_(pa.float64()))], ["slot", "part"])

    total = _added(rows.mapInArrow(normal_sums, "slot int, part array<double>")).reshape(size + 1, size + 2)
    weights = np.linalg.solve(total[:, :-1] + ridge * moments[0] / size * np.eye(size + 1), total[:, -1])
    model = QualityModel(centre, scale, directions, phases, weights, np.zeros(1), np.zeros(1))

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bins = np.floor(np.clip(model.raw(_rows(batch)), -0.5, 1.5) * CALIBRATION_BINS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column("quality")], ["bin", "quality"])

    # At most 2,001 bins reach the driver, however many rows there are.
    bins = rows.mapInArrow(binned, "bin long, quality double").groupBy("bin").agg(F.avg("quality"), F.count("*")).orderBy("bin").collect()
    place, mean, count = (np.array(c, float) for c in zip(*bins, strict=True))
    return QualityModel(centre, scale, directions, phases, weights, (place + 0.5) / CALIBRATION_BINS, isotonic(mean, count))


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1) for every row of ``document_statistics``."""
    shared = stats.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.scores(_rows(batch)))], ["doc_id", "score"])

    kind = stats.schema["doc_id"].dataType.simpleString()
    return stats.mapInArrow(scored, f"doc_id {kind}, score double")
