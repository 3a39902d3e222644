"""Counts the greedy word pieces of texts without building the pieces.

Greedy longest-match splitting normally backs up whenever a longer piece fails.
Here the vocabulary is a trie whose nodes also say where to go on when no child
fits: to the node of what is left after the longest pieces are taken off, along
with how many pieces that takes.  One walk over the bytes of a word then adds up
its pieces in linear time.

Pieces that start a word begin with a space, as byte-level vocabularies write
them; all others continue one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cograph.llm.text import text_runs

#: Words whose counts a worker keeps, and the longest that is kept.
REMEMBERED = 1 << 19
REMEMBERED_BYTES = 64


class PieceCounter(dict):
    """A longest-match automaton; as a mapping, the number of pieces of a word.

    A word that the vocabulary can't spell counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self.pieces = sorted({p for p in pieces if p})
        self.child: dict[int, int] = {}
        whole, parents, depth = [False], [(0, 0)], [0]
        for piece in self.pieces:
            node = 0
            for byte in piece:
                after = self.child.get(node << 8 | byte)
                if after is None:
                    after = self.child[node << 8 | byte] = len(whole)
                    whole.append(False)
                    parents.append((node, byte))
                    depth.append(depth[node] + 1)
                node = after
            whole[node] = True
        #: Where to go on from a node, -1 for nowhere, and the pieces taken off on the way.
        self.rest, self.taken = [-1] * len(whole), [0] * len(whole)
        for node in sorted(range(1, len(whole)), key=depth.__getitem__):
            if whole[node]:
                self.rest[node], self.taken[node] = 0, 1
                continue
            parent, byte = parents[node]
            at, taken = self.rest[parent], self.taken[parent]
            while at >= 0 and (at << 8 | byte) not in self.child:
                taken += self.taken[at]
                at = self.rest[at]
            if at >= 0:
                self.rest[node], self.taken[node] = self.child[at << 8 | byte], taken

    def __reduce__(self):
        return PieceCounter, (self.pieces,)

    def count(self, word: bytes) -> int:
        child, rest, taken = self.child, self.rest, self.taken
        node = pieces = 0
        for byte in b" " + word:
            while (after := child.get(node << 8 | byte)) is None:
                pieces += taken[node]
                node = rest[node]
                if node < 0:
                    return 1
            node = after
        while node > 0:
            pieces += taken[node]
            node = rest[node]
        return pieces if node == 0 else 1

    def __missing__(self, word: bytes) -> int:
        pieces = self.count(word)
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = pieces
        return pieces


def count_tokens(docs: DataFrame, counter: PieceCounter, text: str = "text") -> DataFrame:
    """Replaces the text by ``n_words`` and ``n_tokens`` (``bigint``); a null text has none.

    Words are runs of anything but ASCII white space.  Columns already so named
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value.__getitem__
        for batch in batches:
            for first, end, data, offsets in text_runs(batch, text):
                raw = data.tobytes()
                words = [raw[a:b].split() for a, b in zip(offsets[:-1], offsets[1:])]
                counts = [pa.array(map(len, words), pa.int64()), pa.array((sum(map(pieces, w)) for w in words), pa.int64())]
                part = batch.slice(first, end - first).select([n for n in batch.schema.names if n != text])
                yield pa.RecordBatch.from_arrays([*part.columns, *counts], [*part.schema.names, "n_words", "n_tokens"])

    kept = docs.drop(*({"n_words", "n_tokens"} - {text}))
    counts = (F.lit(None).cast("long").alias(n) for n in ("n_words", "n_tokens"))
    return kept.mapInArrow(run, kept.select(*(c for c in kept.columns if c != text), *counts).schema)
