"""Reports on the stored graph and the feed, against plain computations on small rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from cograph.operators import copies, coverage, distances, influence, lookups, variants
from cograph.operators import graph as g
from cograph.plans import batch
from cograph.sources.store import GraphStore

EDGES = "src string, dst string, weight bigint"
VERTICES = "name string, community string, comm2 string, fullrun boolean, batch_id bigint"


def line(date="", themes="", persons="", organizations="", tone=""):
    """A record with some of its fields: 1, 7, 12, 14 and 16."""
    fields = [""] * 27
    fields[1], fields[7], fields[12], fields[14], fields[16] = date, themes, persons, organizations, tone
    return "\t".join(fields)


def test_influence_is_the_solution_of_its_equations(spark):
    rng = random.Random(2)
    names = [f"n{i}" for i in range(40)]
    rows = [(*rng.sample(names[:30], 2), rng.choice([1, 2, 50, 1000])) for _ in range(60)] + [(n, "n0", 3) for n in names[1:30]]
    rows += [("n31", "n31", 5), ("n32", "n33", 2), ("n33", "n32", -2), ("new", "n34", 1)]
    got = {r.name: r["rank"] for r in influence.influence_ranks(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame(rows, EDGES)).collect()}
    every = sorted({*names, "new"})
    weight = np.zeros((len(every),) * 2)
    for a, b, w in rows:
        if a != b:
            weight[every.index(a), every.index(b)] += w
            weight[every.index(b), every.index(a)] += w
    weight = np.maximum(weight, 0)
    strength = weight.sum(1)
    moves = np.where(strength[:, None] > 0, weight / np.where(strength, strength, 1)[:, None], 1 / len(every))
    ranks = np.linalg.solve(np.eye(len(every)) - 0.85 * moves.T, np.full(len(every), 0.15 / len(every)))
    assert set(got) == set(every) and abs(sum(got.values()) - 1) < 1e-3
    assert all(abs(got[n] - r) < 1e-3 * r for n, r in zip(every, ranks))


def test_influence_without_links_or_vertices(spark):
    none = spark.createDataFrame([], EDGES)
    alone = influence.influence_ranks(spark.createDataFrame([("a",), ("b",)], "name string"), none)
    assert {r.name: round(r["rank"], 9) for r in alone.collect()} == {"a": 0.5, "b": 0.5}
    assert influence.influence_ranks(none.select(F.col("src").alias("name")), none).count() == 0


def test_separation_equals_a_search_from_each_name(spark):
    path = [f"p{i:02}" for i in range(26)]
    pairs = [*zip(path[1:], path), *(("hub", f"h{i}") for i in range(50)), ("h3", "h4"), ("p00", "p00"), ("x", "y"), ("lone", "lone")]
    near = defaultdict(set)
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    watched, expected = ["p00", "p09", "hub", "h3", "lone", "absent"], {}
    for name in watched:
        level, hops = {name} if near[name] else set(), 0
        while level:
            expected |= {(name, n): hops for n in level}
            level = {m for n in level for m in near[n] if (name, m) not in expected}
            hops += 1
    names = spark.createDataFrame([(n,) for n in [*watched, "hub"]], "name string")
    got = distances.degrees_of_separation(names, spark.createDataFrame([(*p, 1) for p in pairs], EDGES)).collect()
    assert len(got) == len(expected) and {(r.watched, r.name): r.hops for r in got} == expected


def test_watch_report_lists_neighbours_by_weight(spark):
    log = [("A", "one", None, False, 1), ("A", None, "A", False, 2), ("B", "two", None, True, 1), ("D", None, "D", False, 1), ("lone", "L", None, False, 1)]
    edges = [("A", "B", 2), ("B", "A", 3), ("A", "C", 5), ("A", "D", 9), ("A", "A", 99), ("C", "E", 1), ("A", "B", 1)]
    names = spark.createDataFrame([(n,) for n in ("A", "C", "lone", "a", "A")], "name string")
    report = lookups.watch_report(names, spark.createDataFrame(log, VERTICES), spark.createDataFrame(edges, EDGES))
    got = {r.name: (r.found, r.community, [tuple(n) for n in r.neighbors]) for r in report.collect()}
    assert got == {
        "A": (True, "one", [("D", 9, None), ("B", 6, "two"), ("C", 5, None)]),
        "C": (False, None, [("A", 5, "one"), ("E", 1, None)]),
        "lone": (True, "L", []),
        "a": (False, None, []),
    }


def test_organizations_are_looked_up_in_their_own_graph(spark):
    feed = spark.createDataFrame([(1, line(organizations="Orb,0;Ink,10;Ink,20;Far,5000")), (2, line(organizations="Ink,3;Ash,4"))], "seq bigint, value string")
    lists = g.mention_lists(feed, index=14)
    names = spark.createDataFrame([("Ink",), ("Far",), ("ink",)], "name string")
    got = {tuple(r)[:5]: [tuple(n) for n in r.neighbors] for r in lookups.mention_lookup(names, lists, g.edge_weights(g.proximity_pairs(lists))).collect()}
    assert got == {("Ink", True, 1, 2, 3): [("Orb", 2), ("Ash", 1)], ("Far", True, 0, 0, 0): [], ("ink", False, 0, 0, 0): []}


def test_links_are_new_only_if_stored_in_neither_orientation(spark):
    rows = [(1, "2026-03-02 10:00:00", line(persons="A,0;B,5;C,9")), (2, "2026-03-01 10:00:00", line(persons="C,0;B,5;B,7"))]
    feed = spark.createDataFrame(rows, "seq bigint, ts string, value string").withColumn("ts", F.to_timestamp("ts"))
    stored = spark.createDataFrame([("B", "A", 1)], EDGES)
    got = coverage.emerging_links(feed, spark.createDataFrame([("A",), ("C",), ("C",)], "name string"), stored).collect()
    assert {(r.src, r.dst, r.weight, str(r.first_seen), r.src_known, r.dst_known) for r in got} == {
        ("A", "C", 1, "2026-03-02 10:00:00", True, True),
        ("B", "C", 3, "2026-03-01 10:00:00", False, True),
    }


def test_name_variants_become_one_person(spark):
    rows = [("ANA  BO ", "Zoë", 2), ("Zoë", "ana bo", 3), ("ana bo", "Ana Bo", 7), ("Zoe", " Ana\tBo", 4), (" ", "Zoe", 5)]
    got = {(r.src, r.dst): r.weight for r in variants.merge_name_variants(spark.createDataFrame(rows, EDGES)).collect()}
    assert got == {("ana bo", "zoë"): 5, ("ana bo", "zoe"): 4}


def test_topics_count_members_and_themes_once_per_record(spark):
    labels = {"A": "one", "B": "one", "C": "two"}
    records = [("A,0;A,5;B,9", "TAX;TAX;WAR"), ("B,0;C,3", "WAR"), ("C,1", ""), ("D,1", "TAX"), ("", "WAR"), ("", "")]
    communities = [{labels[p[0]] for p in people.split(";") if p[:1] in labels} for people, _ in records]
    themes = [set(t.split(";")) - {""} for _, t in records]
    both = Counter((c, t) for cs, ts in zip(communities, themes) for c in cs for t in ts)
    expected = {
        (c, t): (n, round(n / sum(c in cs for cs in communities) / (sum(t in ts for ts in themes) / len(records)), 9))
        for (c, t), n in both.items()
    }
    feed = spark.createDataFrame([(i, line(persons=p, themes=t)) for i, (p, t) in enumerate(records)], "seq bigint, value string")
    got = coverage.community_topics(feed, spark.createDataFrame(list(labels.items()), "id string, community string")).collect()
    assert {(r.community, r.theme): (r.records, round(r.lift, 9)) for r in got} == expected


def test_tone_is_averaged_over_records_with_one(spark):
    rows = [
        line("20260301120000", persons="A,0;A,9;B,1", tone="2#3#1#4#5;9#9#9#9#9"),
        line("20260301230000", persons="A,0", tone="-1#3#1#4#5"),
        line("20260301000000", persons="A,0"),
        line("20260302000000", persons="A,0"),
        line("no date", persons="A,0", tone="7#3#1#4#5"),
    ]
    feed = spark.createDataFrame(list(enumerate(rows)), "seq bigint, value string")
    got = {(r.name, str(r.day)): (r.records, r.mean_tone) for r in coverage.coverage_tone(feed).collect()}
    assert got == {("A", "2026-03-01"): (3, 0.5), ("B", "2026-03-01"): (1, 2.0), ("A", "2026-03-02"): (1, None)}


def test_chains_of_copies_leave_their_earliest_article(spark):
    rng = random.Random(4)

    def prose(n):
        return [f"w{rng.randrange(500)}" for _ in range(n)]

    chain = [prose(300)]
    for _ in range(12):  # each differs a little from the one before, the last a lot from the first
        words = list(chain[-1])
        words[rng.randrange(300)] = "changed"
        chain.append(words)
    texts = [" ".join(words) for words in chain] + [" ".join(prose(300)) for _ in range(10)] + ["same  text", "same text", "", " "]
    rows = [(i, None, None, f"2026-01-{28 - i % 28:02}", text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, url string, lang string, published string, text string")
    kept = {r.doc_id: (r.copies, r.text) for r in copies.deduplicate_articles(docs).collect()}
    assert sum(n for n, _ in kept.values()) == len(texts) - 2
    assert all(kept[i] == (1, texts[i]) for i in range(13, 23)) and kept[24] == (2, "same text")
    # A link also needs close fingerprints, so the chain may fall into a few groups.
    assert sum(i < 13 for i in kept) < 7
    named = {r.doc_id: r.kept_id for r in copies.article_copies(docs).collect()}
    assert set(named) == set(range(25)) and set(named.values()) == set(kept)


def test_surges_compare_a_day_with_the_history(spark):
    history = [line("20260101000000", persons="A,0;A,9"), line("20260102000000", persons="B,0"), line("20260102000000"), line("20260103000000"), line("no date", persons="C,0")]
    rows = [line("20260301000000", persons="A,0;A,5;C,9"), line("20260301000000", persons="A,0"), line("20260301000000"), line("20260302000000", persons="bad;B,1"), line("", persons="A,0")]
    for copies_of_history in (1, 3):
        past = spark.createDataFrame([(v,) for v in history * copies_of_history], "value string")
        feed = spark.createDataFrame([(v,) for v in rows], "value string")
        got = {(r.name, str(r.day)): (r.records, r.expected, r.lift) for r in coverage.coverage_surges(feed, past).collect()}
        assert got == {("A", "2026-03-01"): (2, 0.75, 2 / 0.75), ("C", "2026-03-01"): (1, 0, None), ("B", "2026-03-02"): (1, 0.25, 4)}
    got = coverage.coverage_surges(feed, past.limit(0)).collect()
    assert len(got) == 3 and all(r.expected == 0 and r.lift is None for r in got)


def test_likely_links_share_neighbours(spark):
    edges = spark.createDataFrame([("A", "B", 1), ("C", "B", 5), ("B", "C", 2), ("A", "A", 1)], EDGES)
    names = spark.createDataFrame([("A",), ("A",), ("B",), ("nobody",)], "name string")
    assert [(r.watched, r.name, r.shared, round(r.score, 4)) for r in lookups.likely_links(names, edges).collect()] == [("A", "C", 1, 1.4427)]


def test_erased_people_leave_no_trace(spark, scratch):
    store = GraphStore(spark, f"{scratch}/old")
    store.write_vertices(spark.createDataFrame([("A", "A", None), ("B", "A", "A"), ("C", "A", "B"), ("D", None, "A")], "name string, community string, comm2 string"), 1)
    store.write_vertices(spark.createDataFrame([("C", "B")], "name string, community string"), 2)
    store.write_edges(spark.createDataFrame([("A", "B", 1), ("B", "C", 2), ("A", "A", 1)], EDGES), 2)
    store.write_edges(spark.createDataFrame([("B", "C", 3)], EDGES), 3)
    store.overwrite_sample(spark.createDataFrame([("A", "B", 1), ("C", "D", 1)], EDGES), 4)
    names = spark.createDataFrame([("A",), ("A",), ("nobody",), (None,)], "name string")
    kept, report = batch.erase_people(store, names, f"{scratch}/new")
    rows = {r.name: r for r in kept.vertices().collect()}
    assert set(rows) == {"B", "C", "D"} and rows["C"].community == "B" and rows["C"].comm2 == "B" and rows["D"].community is None
    assert rows["B"].comm2 == rows["D"].comm2 and not {rows["B"].comm2, rows["B"].community} & {"A", "B", "C", "D", None}
    assert [tuple(r) for r in kept.edges().select("src", "dst", "weight").collect()] == [("B", "C", 5)]
    assert [(r.src, r.dst) for r in kept.sample_edges().collect()] == [("C", "D")]
    assert sorted(tuple(r) for r in report.collect()) == [("A", 1, 2, 1), ("nobody", 0, 0, 0)]
    assert store.vertices().count() == 4
