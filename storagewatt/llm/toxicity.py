"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Only toxic examples are taken as sure. All other text is unlabelled: mostly clean, with
toxic texts among it at a known rate. The classifier minimises the risk corrected for that
rate, and the part that stands for clean text is kept from going below zero, which would
reward fitting the unlabelled toxic texts as clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from storagewatt.llm.texts import NOT_LETTERS, text_bytes, text_slices, word_hashes


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words, by sorted word hash, and the score's offset."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A score from 0 to 1 for each text, by which of the model's words it holds."""
        n = len(offsets) - 1
        logits = np.full(n, self.bias)
        if len(self.words):
            hashes, edges = word_hashes(data, offsets, NOT_LETTERS)
            place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            hit = np.flatnonzero(self.words[place] == hashes)
            text = np.searchsorted(edges, hit, side="right") - 1
            held = np.unique(text * len(self.words) + place[hit])
            logits += np.bincount(held // len(self.words), self.weights[held % len(self.words)], n)
        return 1 / (1 + np.exp(-logits))


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic weights and bias under the non-negative positive-unlabelled risk, by Adam on whole batches."""
    w = np.zeros(positive.shape[1] + 1)
    w[-1] = np.log(prior / (1 - prior))
    xp, xu = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (positive, unlabelled))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        sp, su = (1 / (1 + np.exp(-(x @ w))) for x in (xp, xu))
        clean_risk = np.logaddexp(0, xu @ w).mean() - prior * np.logaddexp(0, xp @ w).mean()
        toxic = prior * (xp.T @ (sp - 1)) / len(xp)
        clean = (xu.T @ su) / len(xu) - prior * (xp.T @ sp) / len(xp)
        slope = (toxic + clean if clean_risk >= 0 else -clean) + decay * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            hashes, edges = word_hashes(*text_bytes(part), NOT_LETTERS)
            sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(sets, pa.list_(pa.int64()))], ["toxic", "words"])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_positive: int = 4_000,
    max_unlabelled: int = 8_000,
    max_words: int = 512,
    min_surplus: float = 4.0,
) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1).

    The class prior is the toxic share of all labelled rows. Training reads at most
    ``max_positive`` toxic texts and ``max_unlabelled`` others, chosen by a hash of their
    ids. It keeps up to ``max_words`` words that toxic texts hold more often than others, by
    ``min_surplus`` standard errors at least. Labels that are
    null or name no document are ignored. Without any toxic example every text scores 0.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total, toxic = known.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -50.0)
    prior = min(toxic / total, 0.9)
    by_hash = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(by_hash, "doc_id").limit(max_positive).select("doc_id", F.lit(True).alias("toxic"))
    others = docs.where("doc_id is not null").select("doc_id").orderBy(by_hash, "doc_id").limit(max_unlabelled)
    chosen = chosen.unionByName(others.select("doc_id", F.lit(False).alias("toxic")))
    # The chosen ids are bounded by the two limits, so they can go to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    rows = sample.mapInArrow(_word_sets, "toxic boolean, words array<long>").toArrow()
    toxic_row = rows.column("toxic").to_numpy()
    if not toxic_row.any() or toxic_row.all():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -50.0)
    sets = rows.column("words").combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    row = np.repeat(np.arange(len(sizes)), sizes)
    words, column = np.unique(sets.flatten().to_numpy().view(np.uint64), return_inverse=True)
    held = [np.bincount(column[toxic_row[row] == t], minlength=len(words)) for t in (True, False)]
    n = [toxic_row.sum(), (~toxic_row).sum()]
    share = (held[0] + held[1] + 1) / (n[0] + n[1] + 2)
    surplus = (held[0] / n[0] - held[1] / n[1]) / np.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]))
    typical = np.argsort(-surplus, kind="stable")[:max_words]
    typical = np.sort(typical[(surplus[typical] >= min_surplus) & (held[0][typical] >= 3)])
    place = np.full(len(words), -1)
    place[typical] = np.arange(len(typical))
    kept = place[column] >= 0
    x = np.zeros((len(sizes), len(typical)), np.float32)
    x[row[kept], place[column[kept]]] = 1
    weights, bias = fit_non_negative(x[toxic_row], x[~toxic_row], prior)
    return ToxicityModel(words[typical], weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with the double ``column`` (0 to 1) added; a null or empty text scores the model's offset."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                scores = shared.value.scores(*text_bytes(part))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, column])

    base = docs.drop(column)
    return base.mapInArrow(scored, StructType([*base.schema.fields]).add(column, DoubleType()))
