"""Groups the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  Seen as counts of their letters, near words differ by at most one
letter gained and one lost, a distance of at most two.  So near words are found
by range searches in k-d trees over letter counts: a branch is passed over if no
point in its box is that close.  Candidates are then compared letter by letter,
one pair of lengths at a time.

A small tree over a bounded sample of the words cuts the space into cells, and
Spark sends every word to its own cell and to those later ones that its range
touches, so every near pair meets in exactly one cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Letter counts kept per word; letters further apart share one.
COUNTS = 32
HIGHEST = 100
#: Words a cell should hold, and about the most words drawn to lay out the cells.
CELL_WORDS = 1 << 14
SAMPLE = 1 << 16
#: Distinct letter counts in a tree's leaf, queries walked at a time, and letters compared at a time.
LEAF = 4
QUERIES = 4096
COMPARED = 1 << 24


def count_words(docs: DataFrame, text: str = "text", letters: str = LETTERS) -> DataFrame:
    """``(word, n)``: how often each run of letters occurs in all texts, with only A-Z lower-cased; null texts have none."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(letters), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of :data:`COUNTS` letter counts per word; one edit raises at most one count and lowers at most one."""
    units = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * COUNTS + units % COUNTS, minlength=len(words) * COUNTS)
    # Capping both of two counts never moves them apart.
    return np.minimum(counts, HIGHEST).astype(np.int8).reshape(-1, COUNTS)


class Tree:
    """A k-d tree: nodes in arrays, each with its box and either two children or a run of ``order``.

    With ``open_space`` the boxes cover all points that a leaf would take in,
    instead of only those the tree was built from.
    """

    def __init__(self, points: np.ndarray, leaf: int, open_space: bool = False):
        self.order = np.arange(len(points))
        low, high, self.first, self.end = [np.zeros(COUNTS, np.int8)], [np.full(COUNTS, HIGHEST, np.int8)], [0], [len(points)]
        self.child = [-1]
        node = 0
        while node < len(self.first):
            a, b = self.first[node], self.end[node]
            inside = points[self.order[a:b]]
            lowest, highest = (inside.min(0), inside.max(0)) if b > a else (low[node], low[node])
            widest = int(np.argmax(highest - lowest))
            if b - a > leaf and highest[widest] > lowest[widest]:
                values = inside[:, widest]
                split = min(int(np.median(values)), int(highest[widest]) - 1)
                left = values <= split
                self.order[a:b] = np.concatenate([self.order[a:b][left], self.order[a:b][~left]])
                middle = a + int(left.sum())
                self.child[node] = len(self.first)
                self.first += [a, middle]
                self.end += [middle, b]
                self.child += [-1, -1]
                below, above = high[node].copy(), low[node].copy()
                below[widest], above[widest] = split, split + 1
                low += [low[node], above]
                high += [below, high[node]]
            if not open_space:
                low[node], high[node] = lowest, highest
            node += 1
        self.low, self.high = np.array(low), np.array(high)
        self.first, self.end, self.child = map(np.array, (self.first, self.end, self.child))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(query, leaf)`` wherever a leaf's box may hold a point within an edit of the query."""
        query, node, found = np.arange(len(queries)), np.zeros(len(queries), np.int64), []
        while len(query):
            near = within_an_edit(queries[query], queries[query], self.low[node], self.high[node])
            query, node = query[near], node[near]
            leaf = self.child[node] < 0
            found.append((query[leaf], node[leaf]))
            query, node = np.repeat(query[~leaf], 2), np.repeat(self.child[node[~leaf]], 2)
            node[1::2] += 1
        return join_parts(found)

    def near_points(self, other: Tree) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of points of two trees whose leaves' boxes are within an edit; of a tree with itself, each pair once."""
        a, b, found = np.zeros(1, np.int64), np.zeros(1, np.int64), []
        while len(a):
            near = within_an_edit(self.low[a], self.high[a], other.low[b], other.high[b])
            if other is self:
                near &= self.first[a] < self.end[b]
            a, b = a[near], b[near]
            size, other_size = np.where(self.child[a] < 0, 0, self.end[a] - self.first[a]), np.where(other.child[b] < 0, 0, other.end[b] - other.first[b])
            leaf = (size == 0) & (other_size == 0)
            found.append((a[leaf], b[leaf]))
            one, two = ~leaf & (size >= other_size), size < other_size
            a, b = (
                np.concatenate([self.child[a[one]], self.child[a[one]] + 1, a[two], a[two]]),
                np.concatenate([b[one], b[one], other.child[b[two]], other.child[b[two]] + 1]),
            )
        a, b = join_parts(found)
        pair, i = expand(self.first[a], (self.end - self.first)[a])
        again, j = expand(other.first[b[pair]], (other.end - other.first)[b[pair]])
        i = i[again]
        once = (i <= j) if other is self else slice(None)
        return self.order[i[once]], other.order[j[once]]


def join_parts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    first, second = zip((np.zeros(0, np.int64),) * 2, *parts)
    return np.concatenate(first), np.concatenate(second)


def within_an_edit(low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray) -> np.ndarray:
    """Can a point of one box reach the other by at most one letter gained and one lost?"""
    gained, lost = np.maximum(other_low - high, 0), np.maximum(low - other_high, 0)
    return (gained.sum(1, np.int16) <= 1) & (lost.sum(1, np.int16) <= 1)


def expand(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(run, place)`` for every place of the runs ``first[i]`` to ``first[i] + size[i]``."""
    run = np.repeat(np.arange(len(first)), size)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size) + first[run]


class SameLength:
    """Words of one length, those with the same letter counts side by side, and a tree over these counts.

    ``place`` says where each stood before; ``first`` and ``size`` give every point's run of words.
    """

    def __init__(self, words: list[str], place: np.ndarray):
        self.points, point, self.size = np.unique(letter_counts(words), axis=0, return_inverse=True, return_counts=True)
        order, self.first = np.argsort(point.reshape(-1), kind="stable"), np.cumsum(self.size) - self.size
        self.place = place[order]
        self.letters = np.array(words).view(np.uint32).reshape(len(words), -1)[order]
        self.tree = Tree(self.points, LEAF)

    def candidates(self, other: SameLength) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of words whose letter counts are within an edit, some at a time; of a group with itself, each pair once."""
        left, right = self.tree.near_points(other.tree)
        fits = within_an_edit(self.points[left], self.points[left], other.points[right], other.points[right])
        left, right = left[fits], right[fits]
        # The pairs of words are numbered over all pairs of points.
        products = self.size[left] * other.size[right]
        ends, step = np.cumsum(products), max(1, COMPARED // self.letters.shape[1])
        for start in range(0, int(products.sum()), step):
            number = np.arange(start, min(start + step, int(ends[-1])))
            pair = np.searchsorted(ends, number, "right")
            inner, width = number - (ends - products)[pair], other.size[right[pair]]
            i, j = self.first[left[pair]] + inner // width, other.first[right[pair]] + inner % width
            once = (left[pair] != right[pair]) | (i < j) if other is self else slice(None)
            yield i[once], j[once]


def near_words(words: list[str], own: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places of near words, each once; at least one of the two is marked in ``own``."""
    length = np.array([len(w) for w in words])
    groups = {int(n): SameLength([words[i] for i in at], at) for n in np.unique(length) for at in [np.flatnonzero(length == n)]}
    for n, group in groups.items():
        for other in (groups[m] for m in (n, n + 1) if m in groups):
            for i, j in group.candidates(other):
                wanted = own[group.place[i]] | own[other.place[j]]
                i, j = i[wanted], j[wanted]
                near = one_edit(group.letters[i], other.letters[j])
                yield group.place[i[near]], other.place[j[near]]


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced letter, or by one that ``b`` has more?"""
    n = a.shape[1]
    if b.shape[1] == n:
        return (a != b).sum(1) == 1
    alike_before = np.logical_and.accumulate(a == b[:, :n], axis=1).sum(1)
    alike_behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return alike_before + alike_behind >= n


def near_pairs(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for every near pair of the distinct ``words``, in both directions."""
    total = words.count()
    drawn = words.select("word").where(F.pmod(F.xxhash64("word"), F.lit(-(-total // SAMPLE) or 1)) == 0).collect()
    cells = Tree(letter_counts([r.word for r in drawn]), max(16, len(drawn) * CELL_WORDS // max(total, 1)), open_space=True)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                counts = letter_counts(batch.column("word").to_pylist())
                row, cell = cells.search(counts)
                home = ((counts[row] >= cells.low[cell]) & (counts[row] <= cells.high[cell])).all(1)
                home_cell = np.zeros(len(batch), np.int64)
                home_cell[row[home]] = cell[home]
                keep = cell >= home_cell[row]
                dealt = batch.take(pa.array(row[keep]))
                columns = [*dealt.columns, pa.array(cell[keep]), pa.array(home[keep])]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n", "cell", "own"])

    def compare(cell: pa.Table) -> pa.Table:
        names, own = cell.column("word").to_pylist(), cell.column("own").to_numpy()
        pairs = [*near_words(names, own), (np.zeros(0, np.int64),) * 2]
        i, j = map(np.concatenate, zip(*pairs))
        left, right = cell.select(["word", "n"]).take(np.concatenate([i, j])), cell.select(["word", "n"]).take(np.concatenate([j, i]))
        return pa.Table.from_arrays([*left.columns, *right.columns], ["word", "n", "near", "near_n"])

    dealt = words.select("word", "n").mapInArrow(deal, "word string, n long, cell long, own boolean")
    return dealt.groupBy("cell").applyInArrow(compare, "word string, n long, near string, near_n long")


def group_variants(counts: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of every word of a table of ``word`` and its count ``n``.

    A word's ``form`` is its most frequent near word (of equals the first in code
    point order), if that occurs at least ``ratio`` times as often, else null.
    ``root`` is where following the forms ends, for a word without a form the word
    itself.  ``n_near`` counts the near words and ``form_n`` is the form's count.

    Counts of rows that repeat a word are added.  Only words of at least
    ``min_letters`` characters and ``min_count`` occurrences take part; null words
    and counts don't, and other columns are left out.  No words give no rows.
    """
    words = counts.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    words = words.where((F.char_length("word") >= max(1, min_letters)) & (F.col("n") >= min_count)).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best")
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= ratio * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    joined = joined.checkpoint()
    roots = follow(joined.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def follow(links: DataFrame) -> DataFrame:
    """The ends of the chains ``word`` to ``root``; every round doubles the steps taken.

    Each step of a chain multiplies the count, so chains are short and end.
    """
    links = links.checkpoint()
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        moved = moved.checkpoint()
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links
