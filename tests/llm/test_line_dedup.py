"""Repeated runs of lines against a direct scan in document order."""

import random
import re

from pyspark.sql import functions as F

from cograph.llm import line_dedup


def scan(texts, window=3):
    """Texts are in order of first occurrence; equal (id, text) rows count once."""
    seen, out = set(), []
    for text in texts:
        if text is None:
            out.append((None, 0))
            continue
        # Lines end at line feeds and after sentences, whose space belongs to them.
        parts = [(n, part) for n, line in enumerate(text.split("\n")) for part in re.split(r"(?<=[.!?] )", line)]
        lines = [re.sub(r"(?<=[.!?]) $", "", part) for _, part in parts]
        worded, cut, new = [i for i, line in enumerate(lines) if line.strip(" \t\n\r\x0b\x0c")], set(), set()
        size = min(window, len(worded)) or window
        for w in zip(*(worded[i:] for i in range(size))):
            key = tuple(lines[i] for i in w)
            if key in seen or key in new:
                cut.update(range(w[0], w[-1] + 1))
            new.add(key)
        seen |= new
        hit, left = {parts[i][0] for i in cut}, {}
        for i, (n, part) in enumerate(parts):
            left[n] = left.get(n, "") + part * (i not in cut)
        out.append(("\n".join(line for n, line in left.items() if line or n not in hit), len(hit)))
    return out


def test_later_occurrences_go(spark):
    draw = random.Random(5)
    texts = ["\n".join(draw.choices(["a", "b", "c d", "é", "", " ", "a. b", "b! c d? a", "é.. b. "], k=draw.randint(0, 14))) for _ in range(80)]
    texts += [None, "", "\n\n", "a\r\nb\r\nc", "x\ny\nz\nx\ny\nz\nx\ny\nz", texts[3]]
    rows = [(i, t, "n") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[4]], "doc_id long, text string, cuts string").withColumns({n: F.lit(n) for n in ("key", "row", "removed", "window", "text_hash")})
    got = sorted(((r.doc_id, r.text, r.n_removed_lines) for r in line_dedup.drop_repeated_lines(docs).collect()), key=lambda r: r[0])
    want = [(i, *w) for i, w in enumerate(scan(texts))]
    assert got == sorted([*want, want[4]], key=lambda r: r[0])


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc"), (None, "a\nb\nc\nd"), (None, None)], "doc_id long, text string")
    got = {(r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {(1, ""), (None, "a\nb\nc\nd"), (None, None)}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_copies_of_short_texts_go(spark):
    texts = ["one line", "one line", "two\n\nlines", "two\nlines", "one line\nand more\nof it", "lines"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("", 1), 2: (texts[2], 0), 3: ("", 2), 4: (texts[4], 0), 5: (texts[5], 0)}


def test_passages_inside_long_lines_go(spark):
    draw = random.Random(8)

    def prose(sentences):
        return [" ".join(f"w{draw.randrange(10**6)}" for _ in range(12)) + draw.choice(".!?") for _ in range(sentences)]

    passages = [prose(4) for _ in range(60)]
    rows = [(copy * 100 + i, " ".join(prose(draw.randint(0, 4)) + p + prose(draw.randint(0, 4)))) for i, p in enumerate(passages) for copy in (0, 1)]
    before = dict(rows)
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, passage in enumerate(passages):
        assert got[i] == before[i]
        assert got[100 + i] == before[100 + i].replace(" ".join(passage) + " ", "").replace(" ".join(passage), "")
