"""Packs documents into training sequences of one length by harmonic classes.

A piece of a document belongs to the class ``k`` of lengths of which ``k`` fit
into a sequence but ``k + 1`` don't: above ``capacity / (k + 1)``, up to
``capacity / k``.  A sequence of class ``k`` always holds ``k`` pieces, so it is
filled by counting and never searched for, and every task fills its own.  There
are fewer than ``2 * sqrt(capacity)`` classes, which bounds what a task holds.

Documents may be cut.  Whole sequences are cut off first; the rest stays whole if
it nearly fills its share of a sequence, else the largest full share is cut off
and what remains is treated alike.  The sequences still open at the end of a task
are joined and cut anew, the last one into full sequences of powers of two, so no
task leaves a half-empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cograph.llm.bpe import PRE_TOKENS, BytePairVocabulary
from cograph.llm.text import text_runs

CAPACITY = 2048
#: A piece stays whole if at most this part of its length is padding.
PADDING = 1 / 64
#: Token ids per Arrow batch of results.
BATCH_IDS = 1 << 20

Piece = tuple[int, int, np.ndarray]


class TextEncoder:
    """Token ids of whole texts, by the ranks of a byte-pair vocabulary."""

    def __init__(self, vocabulary: BytePairVocabulary):
        self.vocabulary = vocabulary
        added = set(vocabulary.special.values())
        ranks = {piece: i for i, piece in enumerate(vocabulary.pieces) if i not in added}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=vocabulary.special)

    def __reduce__(self):
        return TextEncoder, (self.vocabulary,)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # A run of white space too long for its pattern engine.
            return np.frombuffer(self.vocabulary.encode(text), np.uint32)


def cut_lengths(length: int, capacity: int = CAPACITY, padding: float = PADDING) -> list[int]:
    """Lengths of the pieces that a document of ``length`` tokens is cut into, in order."""
    whole, rest = divmod(length, capacity)
    pieces = [capacity] * whole
    while rest:
        fitting = capacity // rest
        unused = capacity // fitting - rest
        piece = rest if unused <= rest * padding else capacity // (fitting + 1)
        pieces.append(piece)
        rest -= piece
    return pieces


class Packer:
    """Fills the sequences of one task; pieces are ``(document, start, ids)``."""

    def __init__(self, capacity: int = CAPACITY):
        self.capacity = capacity
        self.open: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> list[Piece] | None:
        """Puts a piece into its class's open sequence; returns that sequence once it has all its pieces."""
        fitting = self.capacity // len(piece[2])
        pieces = self.open.setdefault(fitting, [])
        pieces.append(piece)
        return self.open.pop(fitting) if len(pieces) == fitting else None

    def rest(self) -> Iterator[list[Piece]]:
        """The open sequences' pieces as full sequences, the last ones as long as powers of two."""
        pieces = [piece for opened in self.open.values() for piece in opened]
        left = sum(len(ids) for _, _, ids in pieces)
        self.open = {}
        sequence, room = [], 0
        for document, start, ids in pieces:
            while len(ids):
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << left.bit_length() - 1
                part = ids[:room]
                sequence.append((document, start, part))
                start, ids = start + len(part), ids[room:]
                room, left = room - len(part), left - len(part)
                if not room:
                    yield sequence
                    sequence = []


def pack(
    docs: DataFrame, vocabulary: BytePairVocabulary, end_id: int, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Token ids of all documents in sequences of at most ``capacity``, one row per piece.

    Returns ``key``, ``start`` (the document's ids before the piece), ``ids`` (packed
    unsigned 32-bit integers, the lowest byte first), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.  Every document ends with ``end_id``; a null or
    empty text is that id alone.  Rows that repeat a key or a text are documents of
    their own, and other columns are left out.  No rows give no sequences.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TextEncoder(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = shared.value, Packer(capacity)
        next_id = TaskContext.get().partitionId() << 33
        rows, held = [], 0

        def table() -> pa.RecordBatch:
            keys, *columns = zip(*rows)
            types = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            arrays = [pa.array(keys, key_type), *map(pa.array, columns, types)]
            return pa.RecordBatch.from_arrays(arrays, [key, "start", "ids", "doc_tokens", "sequence_id", "offset"])

        def write(sequence: list[Piece]) -> None:
            nonlocal next_id, held
            offset = 0
            for (name, tokens), start, ids in sequence:
                rows.append((name, start, ids.tobytes(), tokens, next_id, offset))
                offset += len(ids)
            next_id, held = next_id + 1, held + offset

        for batch in batches:
            key_type = batch.schema.field(key).type
            names = batch.column(key).to_pylist()
            for first, end, data, offsets in text_runs(batch, text):
                raw = data.tobytes()
                for i, name in enumerate(names[first:end]):
                    ids = np.append(encoder.encode(raw[offsets[i] : offsets[i + 1]].decode()), end_id).astype("<u4")
                    start = 0
                    for length in cut_lengths(len(ids), capacity):
                        # A copy, so that an open sequence doesn't hold whole documents.
                        full = packer.add(((name, len(ids)), start, ids[start : start + length].copy()))
                        start += length
                        if full:
                            write(full)
                    if held >= BATCH_IDS:
                        yield table()
                        rows, held = [], 0
        for sequence in packer.rest():
            write(sequence)
        if rows:
            yield table()

    narrow = docs.select(key, text)
    key_ddl = f"`{key}` {docs.schema[key].dataType.simpleString()}"
    return narrow.mapInArrow(run, f"{key_ddl}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
