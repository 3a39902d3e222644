"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from pyspark.sql import functions as F

from cograph.llm import decontamination, jaccard_join
from cograph.operators.components import components


def groups(rows, words, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                label[root(i)] = root(j)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            ids[root(i)] = min(doc, ids.get(root(i), doc))
    return sorted((-1 if d is None else d, len(s), ids.get(root(i), -1)) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw, texts = random.Random(11), []
    for length in [3, 8, 12, 20, 33, 60, 120, 400] * 3:
        base = [draw.choice("abcdefghijk") + draw.choice("LMNOP") for _ in range(length)]
        texts.append(" ".join(base))
        for _ in range(14):
            copy = list(draw.choice([base, texts[-1].split()]))
            for _ in range(draw.randint(0, 1 + length // 30)):
                copy[draw.randrange(len(copy))] = draw.choice(["x", "y z", ""])
            texts.append(" ".join(copy))
    texts += [None, "", " ", "one", "ONE", "one two", "one  two", "x " * 5000]
    draw.shuffle(texts)
    rows = list(enumerate(texts)) + [(None, texts[0]), (None, None), (3, texts[3]), (4, texts[9])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for words, percent in (4, 85), (5, 80):
        found = jaccard_join.near_duplicates(docs, words, percent).collect()
        got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_shingles, -1 if r.component_id is None else r.component_id) for r in found)
        assert got == groups(rows, words, percent)


def test_shared_parts_are_found_across_small_batches(spark):
    """Whatever the batches, a part is listed with all its sets, each once, if it has several."""
    texts = [" ".join(f"w{i % 7}{j}" for j in range(30)) + f" end{i % 13}" for i in range(120)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    found, limit = [], "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(limit)
    for rows in ("10000", "3"):
        spark.conf.set(limit, rows)
        found.append(sorted(map(tuple, jaccard_join._shared_parts(docs, 5, 80).collect())))
    spark.conf.set(limit, usual)
    assert found[0] == found[1] and len(set(found[0])) == len(found[0])
    sets = {}
    for part, set_id, leader in found[0]:
        sets.setdefault((part, leader), set()).add(set_id)
    assert sets and all(len(s) > 1 and min(s) == leader for (_, leader), s in sets.items())


def test_sketch_rows_do_not_multiply_with_the_lots(spark):
    docs = spark.createDataFrame([(" ".join(f"w{i}x{j}" for j in range(80)),) for i in range(300)], "text string").repartition(1)
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "10000")
    try:
        found = [jaccard_join._dealt_parts(docs, 5, 80, lots).agg(F.count("*"), F.sum(F.size("high"))).first() for lots in (4, 40)]
    finally:
        spark.conf.set(limit, usual)
    assert [f[0] for f in found] == [4, 40] and found[0][1] == found[1][1]


def test_texts_that_share_few_shingles_are_not_compared(spark):
    draw = random.Random(5)
    common = [" ".join(f"c{i}{j}" for j in range(9)) for i in range(30)]
    texts = [" ".join(draw.choice(common) if j % 8 == 0 else f"own{i}x{j}" for j in range(900)) for i in range(20)]
    docs = spark.createDataFrame([(t,) for t in [*texts, texts[3] + " end"]], "text string")
    assert {r.set_id for r in jaccard_join._shared_parts(docs, 5, 80).collect()} == {
        r.set_id for r in jaccard_join.summaries(docs.withColumn("doc_id", F.lit(1)).where(F.col("text").startswith(texts[3])), 5).collect()
    }


def test_long_chains_are_one_component(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (103, 101), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100, 103: 100}


def test_components_meet_across_tasks(spark, monkeypatch):
    monkeypatch.setitem(components.__globals__, "TASK_LINKS", 20)
    links = [(i, i + 5) for i in range(200)] + [(500 + i, 501 + i) for i in range(0, 40, 2)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long").repartition(9)).collect()}
    assert got == {i: i % 5 for i in range(205)} | {i: i - i % 2 for i in range(500, 540)}


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text, 1), (3, text, 2), (4, text + " end", 3), (8, "something else", 4), (9, None, 5), (10, "", 6), (None, "alone here", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component long")
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.component for r in kept.collect()) == [2, 4, 5, 6, 7]
    assert jaccard_join.drop_near_duplicates(docs.limit(0)).count() == 0


def test_one_of_repeated_rows_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text)] * 3 + [(2, "alone here"), (2, "alone here"), (None, text), (None, text), (3, ""), (3, ""), (4, None), (4, None), (5, "another")]
    kept = jaccard_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    assert got == [(0, text), (2, "alone here"), (3, ""), (3, ""), (4, ""), (4, ""), (5, "another")]


def test_other_columns_may_have_any_name(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (2, text), (3, "other words"), (3, "other words"), (None, None)], "doc_id long, text string")
    docs = docs.withColumns({n: F.lit("x") for n in ("key", "row", "gone_id", "gone_hash", "text_hash", "worded", "id", "hit_id")})
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, ((r.doc_id, r.text, r.gone_id) for r in kept.collect()))) == sorted(
        map(str, [(1, text, "x"), (3, "other words", "x"), (None, None, "x")])
    )
    items = spark.createDataFrame([("i", "two three four")], "item_id string, text string")
    assert [r.doc_id for r in decontamination.remove_contaminated(docs, items).select("doc_id").distinct().collect() if r.doc_id] == [3]
