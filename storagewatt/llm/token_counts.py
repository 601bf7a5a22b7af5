"""Token counts of whole texts, with a shortcut for words that are one token.

Most words of a text stand in the vocabulary as they are. ``whole_tokens`` asks the
tokenizer once which vocabulary strings really encode alone as a single token. Those count
one each by a lookup, and only the remaining words go through the merges.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from storagewatt.llm.texts import text_list, text_slices

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
#: Letters and marks beyond this range leave the split to the tokenizer, whose Unicode tables may differ.
UNUSUAL = regex.compile(r"[^\x00-ɏͰ-ԯ‐-‧€]")
KNOWN_LIMIT = 2_000_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies, as letter -> byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The words that ``tokenizer`` encodes as exactly one token, each proven by encoding it."""
    letters = _byte_letters()
    words = []
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        if entry.endswith(WORD_END) and set(entry.removesuffix(WORD_END)) <= letters.keys():
            try:
                words.append(bytes(letters[c] for c in entry.removesuffix(WORD_END)).decode())
            except UnicodeDecodeError:
                continue
    words = [w for w in words if WORDS.fullmatch(w)]
    found = tokenizer.encode_batch(words, add_special_tokens=False)
    return frozenset(w for w, e in zip(words, found, strict=True) if len(e.ids) == 1)


class TokenCounter:
    """Counts tokens of texts for a lower-casing word-end BPE vocabulary (a ``tokenizers`` JSON text)."""

    def __init__(self, vocabulary: str, singles: frozenset[str]):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.singles = singles
        self.known = dict.fromkeys(singles, 1)
        added = [t["content"] for t in json.loads(vocabulary)["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for entry, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.ends[i] = entry.endswith(WORD_END)

    def _merge(self, words: list[str]) -> None:
        """Encode unknown words together, apart by spaces, and note each one's token count."""
        for k in range(0, len(words), 20_000):
            part = words[k : k + 20_000]
            ids = self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids
            last = np.flatnonzero(self.ends[ids])
            self.known.update(zip(part, np.diff(last, prepend=-1).tolist(), strict=True))

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, as the tokenizer counts them without added begin or end tokens."""
        totals = np.zeros(len(texts), np.int64)
        words: list[str] = []
        sizes = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if UNUSUAL.search(text):
                totals[i] = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
                continue
            parts = [text]
            if self.special and "<|" in text:
                parts = self.special.split(text)
                totals[i] = len(parts) - 1
            before = len(words)
            for part in parts:
                words += WORDS.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
            sizes[i] = len(words) - before
        if len(self.known) > KNOWN_LIMIT:
            self.known = dict.fromkeys(self.singles, 1)
        self._merge(list({w for w in words if w not in self.known}))
        counts = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        sums = np.concatenate([[0], np.cumsum(counts)])
        ends = np.cumsum(sizes)
        return totals + sums[ends] - sums[ends - sizes]


@lru_cache(maxsize=1)
def _worker_counter(vocabulary: str, singles: frozenset[str]) -> TokenCounter:
    """One counter for all tasks of a worker process, so that later tasks know the words of earlier ones."""
    return TokenCounter(vocabulary, singles)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_bytes (UTF-8), n_tokens and whether n_tokens exceeds ``limit``.

    A null text counts as empty and has no tokens. Repeated ids keep a row each, a null id
    stays null, and other columns are not read.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    singles = whole_tokens(Tokenizer.from_str(vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, singles))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _worker_counter(*shared.value)
        for batch in batches:
            for part in text_slices(batch):
                texts = text_list(part)
                n = counter.count(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(n), pa.array(n > limit)],
                    ["id", "n_bytes", "n_tokens", "over_limit"],
                )

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id_column)
