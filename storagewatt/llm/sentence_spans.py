"""Removal of passages that repeat across texts, found as runs of consecutive sentences.

Every run of a few sentences gets a hash. Runs that occur in several documents are kept in the
document with the smallest id, and the sentences they cover are removed from all others. A
passage shifted inside another text still shares all its inner runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from storagewatt.llm.tables import free_name, stored
from storagewatt.llm.texts import LOWER, RangeHasher, text_bytes, text_slices, word_bounds

#: Runs that are compared: how many sentences, and how many words they need together. Shorter ones repeat by chance.
#: Where the most sentences named here hold too few words, as in lists and verse, runs go on until they have enough.
SPANS = ((3, 12), (2, 24), (1, 40))
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?"))


class Sentences:
    """The sentences of some texts: where they start, which text holds them, and hashes of their runs.

    A sentence ends after a word that ends in ``.``, ``!`` or ``?``, and at a line's end. Case
    and white space do not count.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends = word_bounds(data, offsets)
        lines = np.concatenate([[0], np.cumsum(data == ord("\n"))])
        edges = np.searchsorted(starts, offsets)
        last = SENTENCE_ENDS[data[ends - 1]]
        last[:-1] |= lines[starts[1:]] > lines[ends[:-1]]
        filled = edges[1:] > edges[:-1]
        last[edges[1:][filled] - 1] = True
        self.after = np.flatnonzero(last) + 1
        self.first = np.concatenate([[0], self.after[:-1]]) if len(self.after) else self.after
        self.begin = starts[self.first]
        self.text = np.searchsorted(edges, self.first, side="right") - 1
        self.hasher = RangeHasher(RangeHasher.of_bytes(LOWER[data]).ranges(starts, ends))

    def runs(self, spans: tuple[tuple[int, int], ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first sentence and end of each run to compare, by first sentence. No run crosses a text's border.

        These are the runs of ``spans``. The longest span's words can also take more sentences:
        then the shortest such run from each sentence on counts, and the shortest up to each
        sentence. Together they cover all of a shared passage that has the words, to its last line.
        """
        n = len(self.first)
        each = np.arange(n)
        pairs = [(each[: max(0, n - length + 1)], each[length - 1 :], words) for length, words in spans]
        most, words = max(spans)
        until = np.searchsorted(self.after, self.first + words)
        since = np.searchsorted(self.first, self.after - words, side="right") - 1
        for i, j in ((each, until), (since, each)):
            longer = (i >= 0) & (j < n) & (j - i >= most)
            pairs.append((i[longer], j[longer], words))
        found = []
        for i, j, words in pairs:
            whole = (self.text[i] == self.text[j]) & (self.after[j] - self.first[i] >= words)
            found.append(i[whole] * (n + 1) + j[whole] + 1)
        i, end = np.divmod(np.unique(np.concatenate(found)), n + 1)
        return self.hasher.ranges(self.first[i], self.after[end - 1]).view(np.int64), i, end


def _key(docs: DataFrame):
    """The document id, with null as the smallest."""
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(-(1 << 63)))


def remove_repeated_passages(docs: DataFrame, spans: tuple[tuple[int, int], ...] = SPANS) -> DataFrame:
    """``docs`` without the sentences covered by a repeated run other than its first occurrence.

    Adds n_sentences and n_removed (long). The first occurrence is the one in the smallest
    doc_id (null first), and in that text the earliest. Rows with one id count as one document.
    Columns that already have those names are replaced. A null text stays null. Empty texts, and texts with nothing repeated, stay as they are.
    """
    docs = docs.drop("n_sentences", "n_removed")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("key").to_numpy(zero_copy_only=False)
            done = 0
            for part in text_slices(batch):
                sentences = Sentences(*text_bytes(part))
                run, i, _ = sentences.runs(spans)
                yield pa.RecordBatch.from_arrays([pa.array(run), pa.array(ids[done:][sentences.text[i]])], ["run", "key"])
                done += part.num_rows

    keyed = docs.select(_key(docs).alias("key"), "text")
    runs = keyed.mapInArrow(hashed, "run long, key long")
    firsts = runs.groupBy("run").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last").select("run", "first")
    firsts = stored(firsts, "repeated-runs")
    later = runs.join(firsts, "run").where("key > first").groupBy("key").agg(F.collect_set("run").alias("repeated"))
    later = stored(later, "later-runs")

    names = docs.columns
    key, listing = free_name(docs, "key"), free_name(docs, "repeated")
    joined = docs.withColumn(key, _key(docs)).join(later.toDF(key, listing), key, "left").select(*(docs[c] for c in names), listing)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = text_bytes(part)
                s = Sentences(data, offsets)
                repeated = part.column(listing)
                owner = np.repeat(np.arange(part.num_rows), np.diff(repeated.offsets.to_numpy()) if repeated.null_count < len(repeated) else 0)
                listed = repeated.flatten().to_numpy().view(np.int64)
                gone = np.zeros(len(s.first) + 1, np.int64)
                run, i, end = s.runs(spans)
                text = s.text[i]
                pairs = np.concatenate([np.stack([owner, listed], 1), np.stack([text, run], 1)])
                _, code = np.unique(pairs, axis=0, return_inverse=True)
                code = code.ravel()
                known, own = code[: len(listed)], code[len(listed) :]
                again = np.ones(len(own), bool)
                again[np.unique(own, return_index=True)[1]] = False
                hit = np.isin(own, known) | again
                np.add.at(gone, i[hit], 1)
                np.add.at(gone, end[hit], -1)
                removed = np.cumsum(gone[:-1]) > 0
                keep = np.ones(len(data), bool)
                ends = np.append(s.begin[1:], len(data))
                closing = np.minimum(ends, offsets[s.text + 1]) if len(s.text) else ends[:0]
                marks = np.zeros(len(data) + 1, np.int64)
                np.add.at(marks, s.begin[removed], 1)
                np.add.at(marks, closing[removed], -1)
                keep = np.cumsum(marks[:-1]) == 0
                sizes = np.concatenate([[0], np.cumsum(keep)])[offsets]
                kept = pa.LargeStringArray.from_buffers(part.num_rows, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[keep].tobytes())).cast(pa.string())
                empty = part.column("text").is_null().to_numpy(zero_copy_only=False)
                kept = pa.array([None if e else t for e, t in zip(empty, kept.to_pylist(), strict=True)], pa.string()) if empty.any() else kept
                counts = [np.bincount(s.text, minlength=part.num_rows), np.bincount(s.text[removed], minlength=part.num_rows)]
                columns = [kept if c == "text" else part.column(c) for c in names]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c.astype(np.int64)) for c in counts)], [*names, "n_sentences", "n_removed"])

    schema = StructType([*docs.schema.fields]).add("n_sentences", LongType()).add("n_removed", LongType())
    return joined.mapInArrow(cleaned, schema)
