"""Byte-level BPE by dynamic programming over prefixes, and the way back from ids to bytes.

Every prefix of a piece has exactly one valid encoding, and its last token says where the
encoding of the shorter prefix ends. So one token per byte position describes the encodings
of all prefixes at once. Appending bytes continues the table, and an edit keeps the table
up to the edited place.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from storagewatt.llm.texts import text_list, text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries of each table of known results in a worker, and the longest piece kept there. Together they bound its memory.
KNOWN_LIMIT = 250_000
KEPT_LENGTH = 32


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes -> id from the contents of a rank file (one base64 token and its rank per line)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class PrefixEncoder:
    """Encodes single pieces of bytes with merge ranks, one table entry per prefix."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.reachable: dict[bytes, int] = {}
        self.joins: dict[tuple[int, int], bool] = {}
        for token, i in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) == 1:
                self.reachable[token] = i
                continue
            for k in range(1, len(token)):
                left, right = self.reachable.get(token[:k]), self.reachable.get(token[k:])
                if left is not None and right is not None and max(left, right) < i and self._adjacent(left, right, i):
                    self.parts[i] = (left, right)
                    self.reachable[token] = i
                    break
        #: Every ending of a token -> the token it is itself, or -1.
        self.endings = {token[k:]: -1 for token in self.reachable for k in range(len(token))} | self.reachable

    def _adjacent(self, left: int, right: int, before: int) -> bool:
        """Whether no merge ranked under ``before`` joins bytes across the border of two tokens.

        The merges that built both tokens are taken back, latest first. At each state, a
        merge of the two tokens at the border would have come first if it ranks lower
        than what was taken back. Of equal merges the left one comes first.
        """
        left_limit = before
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < left_limit:
                return False
            undo_left = left in self.parts and (right not in self.parts or left > right)
            if undo_left:
                left_limit = left
                left = self.parts[left][1]
            elif right in self.parts:
                left_limit = right + 1
                right = self.parts[right][0]
            else:
                return True

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens, side by side, are the encoding of their joined bytes."""
        key = (left, right)
        known = self.joins.get(key)
        if known is None:
            if len(self.joins) > KNOWN_LIMIT:
                self.joins.clear()
            known = self.joins[key] = self._adjacent(left, right, 1 << 62)
        return known

    def extend(self, piece: bytes, last: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``piece``; ``last`` holds those of a shorter prefix already known."""
        last = list(last or ())
        endings, joins = self.endings, self.joins
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(end - 1, -1, -1):
                token = endings[piece[start:end]]
                if token < 0:
                    continue
                if start == 0 or joins.get((last[start - 1], token)) or self.fits(last[start - 1], token):
                    last.append(token)
                    break
        return last

    def edit(self, piece: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """``piece`` with bytes ``start:end`` replaced by ``new``, and its table; prefixes before ``start`` are kept."""
        changed = piece[:start] + new + piece[end:]
        return changed, self.extend(changed, last[:start])

    def ids(self, piece: bytes, last: list[int]) -> list[int]:
        """The encoding that a table describes. A piece that is itself a token is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        out, end = [], len(piece)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return out[::-1]

    def encode(self, piece: bytes) -> list[int]:
        return [self.ranks[piece]] if piece in self.ranks else self.ids(piece, self.extend(piece))


class TextEncoder:
    """Encodes whole texts piece by piece, keeping the ids of pieces seen before."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.encoder = PrefixEncoder(ranks)
        self.pieces = regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > KNOWN_LIMIT:
            self.known.clear()
        pieces, known = self.pieces.findall(text), self.known
        new = {p for p in pieces if p not in known}
        for piece in new:
            known[piece] = np.array(self.encoder.encode(piece.encode()), "<u4").tobytes()
        ids = b"".join(map(known.__getitem__, pieces))
        for piece in new:
            if len(piece) > KEPT_LENGTH:
                del known[piece]
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.encoder.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _worker_encoder(lines: bytes) -> TextEncoder:
    """One encoder for all tasks of a worker process, so that later tasks find the pieces of earlier ones."""
    return TextEncoder(parse_ranks(lines))


def _mapped(docs: DataFrame, ranks_path: str, id_column: str, text_column: str, fields: str, row) -> DataFrame:
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    names = [f.split()[0] for f in fields.split(", ")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(shared.value)
        for batch in batches:
            for part in text_slices(batch):
                columns = zip(*(row(encoder, text) for text in text_list(part)), strict=True)
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, columns)], ["id", *names])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"id {kind}, {fields}").withColumnRenamed("id", id_column)


def encode_texts(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_tokens and token_ids (array of int).

    A null or empty text has no tokens. Repeated ids keep a row each; other columns are not read.
    """

    def row(encoder: TextEncoder, text: str) -> tuple:
        ids = np.frombuffer(encoder.encode(text), "<u4").astype(np.int32)
        return len(ids), ids

    return _mapped(docs, ranks_path, id_column, text_column, "n_tokens long, token_ids array<int>", row)


def round_trip_digests(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes every text, decodes the ids, and returns id, n_tokens and SHA-256 digests of both.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers, ``decoded_sha256``
    over the decoded bytes, which equal the text's. A null text counts as empty.
    """

    def row(encoder: TextEncoder, text: str) -> tuple:
        ids = encoder.encode(text)
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()

    return _mapped(docs, ranks_path, id_column, text_column, "n_tokens long, ids_sha256 string, decoded_sha256 string", row)
