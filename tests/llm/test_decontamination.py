"""Benchmark passages in documents against a search of every window in every document."""

import random
import re

from cograph.llm import decontamination


def words(text):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def search(text, items, window):
    have, hit, found = words(text), set(), set()
    for item, content in items:
        want = words(content)
        size = min(window, len(want))
        for i in range(len(want) - size + 1 if size else 0):
            for j in range(len(have) - size + 1):
                if have[j : j + size] == want[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(have), len(hit), sorted(found)


def test_hits_equal_a_full_search(spark):
    draw = random.Random(3)
    some = [" ".join(draw.choices("a b c D é 7".split(), k=draw.randint(1, 40))) for _ in range(25)]
    items = [(i, t) for i, t in enumerate(some)] + [(90, None), (91, "--"), (92, some[0]), (10, "unheard of"), (10, "b"), (11, "é é")]
    texts = [" ".join(draw.choices("a b, c d É é 7 zz".split(), k=draw.randint(0, 60))) for _ in range(60)]
    texts += [None, "", f"x\n{some[1]}!", some[2].upper(), some[3] + "." + some[3], "zz", "x " * 3000 + some[4]]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, some[1]), (5, texts[5]), (6, texts[7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for window in 10, 4:
        got = sorted(((r.doc_id or -1, r.n_words, r.n_hit, r["items"]) for r in decontamination.find_passages(docs, benchmark, window).collect()))
        assert got == sorted((i or -1, *search(t, items, window)) for i, t in rows)


def test_removal_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three", "x"), (2, "four", "y"), (None, None, None)], "doc_id long, text string, size string")
    benchmark = spark.createDataFrame([("q", "two THREE"), (None, None)], "item_id string, text string")
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, None}
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == 3
    assert decontamination.find_passages(docs.limit(0), benchmark).count() == 0
