"""Rule measures against plain Python, and host verdicts on hand-made hosts."""

import re

from cograph.llm import quality_rules


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(covered),
    )


def test_measures_equal_plain_python(spark):
    texts = [None, "", " \n\t ", "a b c a b c", "a a a a", "é # <x>\né # <x>\n\n \nü\r\nü", "a b\na b\n a b", "x" * 9000 + " y", "a b c", "a b c"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id long, text string, n_words string")
    got = {r.id: tuple(r[m] for m in quality_rules.MEASURES) for r in quality_rules.measure(docs).collect()}
    assert got == {i: measures(t) for i, t in enumerate(texts)}


def test_bad_hosts_take_their_documents_along_but_small_ones_are_spared(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [("fine", good)] * 95 + [("fine", bad)] * 5 + [("spam", good)] * 3 + [("spam", bad)] * 97
    rows += [(f"h{i}", good) for i in range(40)] + [("tiny", good), ("tiny", bad), (None, good), (None, None)]
    docs = spark.createDataFrame([(i, h, t) for i, (h, t) in enumerate(rows)], "id long, host string, text string")
    got = {r.id: r for r in quality_rules.judge(docs, "host").collect()}
    assert len(got) == len(rows)
    for i, (host, text) in enumerate(rows):
        assert got[i].base_failed == (text != good)
        assert got[i].kept == (text == good and host != "spam"), host
    assert quality_rules.judge(docs.limit(0), "host").count() == 0
