"""Byte-pair encoding of whole texts to token ids, and back.

A text is cut into pre-tokens (a word with its leading space, a number, a run
of signs or of white space); each starts as a doubly linked list of byte
symbols.  A priority queue holds the mergeable neighbours by merge rank and
place.  The lowest entry is taken, skipped if one of its two symbols has since
changed, and otherwise merged, which may queue the pairs with the new
neighbours.  That costs ``O(n log n)`` even for a pre-token of megabytes.
Decoding concatenates the vocabulary's byte strings.

The vocabulary is read once on the driver and broadcast; its file is the proven
bound of that broadcast.  Pre-tokens repeat, so each worker keeps a bounded
table of those it has encoded.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.llm.text import text_runs

#: How byte-level vocabularies cut a text before any merge.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""



def plain_pattern() -> re.Pattern:
    """:data:`PRE_TOKENS` for texts without characters above U+FFFF, for the faster standard engine.

    Its character classes are spelled out from the properties the full pattern names.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    letters, numbers, spaces = (
        "".join(f"{re.escape(m[0])}-{re.escape(m[-1])}" for m in regex.findall(kind + "+", characters))
        for kind in (r"\p{L}", r"\p{N}", r"\s")
    )
    signs = f"[^{spaces}{letters}{numbers}]"
    pattern = PRE_TOKENS.replace(r"[^\s\p{L}\p{N}]", signs).replace(r"(?!\S)", f"(?![^{spaces}])")
    return re.compile(pattern.replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{numbers}]").replace(r"\s", f"[{spaces}]"))


#: Pre-tokens kept per worker, and the longest that is kept.
REMEMBERED = 1 << 19
REMEMBERED_CHARS = 64


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes, in order,
    for the characters from U+0100.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairVocabulary(dict):
    """Ranked merges over byte strings; as a mapping, the ids of a pre-token as packed 32-bit integers.

    ``pieces`` holds the byte string of every id, ``merges`` maps a pair of ids
    to ``(rank, merged id)``, and ``special`` maps the text of each added token,
    which is never split or merged, to its id.
    """

    def __init__(self, pieces: list[bytes], merges: dict[tuple[int, int], tuple[int, int]], special: dict[str, int]):
        super().__init__()
        self.pieces, self.merges, self.special = pieces, merges, special
        self.symbols = {p[0]: i for i, p in reversed(list(enumerate(pieces))) if len(p) == 1}
        self.cut, self.cut_plain = regex.compile(PRE_TOKENS), plain_pattern()
        self.added = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def __reduce__(self):
        return BytePairVocabulary, (self.pieces, self.merges, self.special)

    @classmethod
    def load(cls, path: str) -> BytePairVocabulary:
        """Reads a tokenizer description in JSON: a byte-level vocabulary, its merges in rank order, added tokens."""
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        ids, byte = described["model"]["vocab"], printable_bytes()
        special = {t["content"]: t["id"] for t in described.get("added_tokens", [])}
        pieces = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in ids.items():
            if token not in special:
                pieces[i] = bytes(byte[c] for c in token)
        for token, i in special.items():
            pieces[i] = token.encode()
        merges = {}
        for rank, pair in enumerate(described["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merges[ids[left], ids[right]] = rank, ids[left + right]
        return cls(pieces, merges, special)

    def __missing__(self, pre_token: str) -> bytes:
        packed = np.array(self.merge(pre_token.encode()), np.int32).tobytes()
        if len(pre_token) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[pre_token] = packed
        return packed

    def merge(self, data: bytes) -> list[int]:
        """Ids of one pre-token after all merges."""
        n, find = len(data), self.merges.get
        # A closing symbol that merges with nothing ends the list on both sides.
        symbol = [*map(self.symbols.__getitem__, data), -1]
        before, after = list(range(-1, n)), list(range(1, n + 2))
        # Entries are rank * n + place: the lowest rank first, then the leftmost.
        queue = [m[0] * n + i for i, m in enumerate(map(find, zip(symbol, symbol[1:]))) if m]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            at = entry % n
            right = after[at]
            found = find((symbol[at], symbol[right]))
            if not found or found[0] != entry // n:
                continue  # stale: one of the two has been merged since
            merged = symbol[at] = found[1]
            symbol[right] = -1
            right = after[at] = after[right]
            before[right] = at
            left = before[at]
            if found := find((merged, symbol[right])):
                heapq.heappush(queue, found[0] * n + at)
            if found := find((symbol[left], merged)):
                heapq.heappush(queue, found[0] * n + left)
        return [s for s in symbol if s >= 0]

    def encode(self, text: str) -> bytes:
        """The text's ids as packed 32-bit integers."""
        # Characters above U+FFFF take two units in UTF-16.
        plain = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
        cut = self.cut_plain if plain else self.cut
        parts = self.added.split(text) if self.added else [text]
        if len(parts) == 1:
            return b"".join(map(self.__getitem__, cut.findall(text)))
        # Every second part is an added token.
        return b"".join(
            np.int32(self.special[part]).tobytes() if i % 2 else b"".join(map(self.__getitem__, cut.findall(part)))
            for i, part in enumerate(parts)
        )

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


def _with(batch: pa.RecordBatch, first: int, end: int, replaced: str, name: str, column: pa.Array) -> pa.RecordBatch:
    part = batch.slice(first, end - first)
    kept = [i for i, n in enumerate(part.schema.names) if n != replaced]
    return pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), column], [*(part.schema.names[i] for i in kept), name])


def encode(docs: DataFrame, vocabulary: BytePairVocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replaces the text column by its token ids, ``array<int>``; a null or empty text has none.

    Every row is encoded by itself and keeps its other columns; a column already
    named ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for first, end, data, offsets in text_runs(batch, text):
                raw = data.tobytes()
                packed = [encoder.encode(raw[a:b].decode()) for a, b in zip(offsets[:-1], offsets[1:])]
                places = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
                column = pa.ListArray.from_arrays(places, np.frombuffer(b"".join(packed), np.int32))
                yield _with(batch, first, end, text, ids, column)

    docs = docs.drop(ids) if ids != text else docs
    schema = docs.drop(text).withColumn(ids, F.lit(None).cast("array<int>")).schema
    return docs.mapInArrow(run, schema)


def decode(tokens: DataFrame, vocabulary: BytePairVocabulary, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Replaces the token ids by the text they stand for; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = shared.value
        for batch in batches:
            lists = batch.column(ids)
            sizes = lists.value_lengths().fill_null(0).to_numpy()
            ends, values = np.cumsum(sizes), lists.flatten().to_numpy()
            texts = [decoder.decode(values[e - n : e].tolist()) for e, n in zip(ends, sizes)]
            yield _with(batch, 0, len(lists), ids, text, pa.array(texts, pa.string()))

    tokens = tokens.drop(text) if text != ids else tokens
    return tokens.mapInArrow(run, tokens.drop(ids).withColumn(text, F.lit(None).cast("string")).schema)
