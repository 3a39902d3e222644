"""Spelling variants: near words, forms and roots against a brute-force search over all pairs."""

import random
from collections import Counter

from cograph.llm import spelling


def near(a, b):
    """Does one inserted, deleted or replaced character turn ``a`` into ``b``?"""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def expected(counts, min_letters, min_count, ratio):
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    found, form = {}, {}
    for w, n in words.items():
        others = [o for o in words if near(w, o)]
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if others and words[best] >= ratio * n else None
        found[w] = len(others)
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, found[w], words.get(form[w])))
    return rows


def invented_words(seed, size, letters="abeé÷ñ"):
    """Words made up for the test, many of them near one another."""
    rng = random.Random(seed)
    words = {}
    while len(words) < size:
        word = "".join(rng.choices(letters, k=rng.randint(2, 7)))
        words[word] = int(10 ** rng.uniform(0, 4))
    return words


def test_variants_equal_brute_force(spark, monkeypatch):
    counts = invented_words(1, 700) | {"z" * 300: 9, "z" * 299: 900, "z" * 301: 90_000, "ба": 7, "баб": 40}
    rows = [(w, n - 1, 0) for w, n in counts.items()] + [(w, 1, 0) for w in counts] + [(None, 9, 0), ("ab", None, 0)]
    table = spark.createDataFrame(rows, "word string, n long, near int")
    for cell_words in (50, 1 << 14):  # many cells and a single one
        monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
        got = spelling.group_variants(table, min_letters=3, min_count=5, ratio=5).collect()
        assert len(got) == len({r.word for r in got})
        assert {tuple(r) for r in got} == expected(counts, 3, 5, 5)


def test_chains_of_forms_end_at_one_root(spark):
    chain = {"abcdef" + "x" * i: 5 ** (7 - i) * 5 for i in range(7)}
    got = spelling.group_variants(spark.createDataFrame(list(chain.items()), "word string, n long")).collect()
    assert {r.root for r in got} == {"abcdef"} and sum(r.form is None for r in got) == 1


def test_ties_take_the_first_word_in_code_point_order(spark):
    rows = [("abcdez", 50), ("abcdeé", 50), ("abcdea", 50), ("abcdeq", 10)]
    got = {r.word: r for r in spelling.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got["abcdeq"].form == "abcdea" and got["abcdea"].form is None and got["abcdez"].n_near == 3


def test_words_of_whole_texts(spark):
    texts = ["Été, ÉTÉ été", None, "", "  12 ", "a-B a×b " * 30_000]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    counts = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert counts == Counter({"Été": 1, "ÉtÉ": 1, "été": 1, "a": 30_000, "b": 30_000, "a×b": 30_000})


def test_no_words_give_no_rows(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
