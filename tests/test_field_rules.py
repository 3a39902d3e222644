"""Items that end in odd characters or look like numbers without being one."""

from pyspark.sql import functions as F

from cograph.functions import fields as fx
from cograph.operators import fingerprints


def parsed(spark, parser, *items):
    df = spark.createDataFrame([(i, item) for i, item in enumerate(items)], "i int, item string")
    return [r.p for r in df.select("i", parser(F.col("item")).alias("p")).orderBy("i").collect()]


def test_only_plain_decimals_are_numbers(spark):
    bad = ["1#2#3#4#NaN", "1#2#3#4#12d", "1#2#3#4#1f", "1#2#3#4#5#\r", "1#2#3#4#Infinity", "1#2#3#4"]
    good = ["1#2#3#4#5", "-1.5#.5#3.#4e1#+5##", "1#2#3#4# 5 "]
    assert [p._ok for p in parsed(spark, fx.parse_tone, *bad)] == [False] * 6
    assert [p._ok for p in parsed(spark, fx.parse_tone, *good)] == [True] * 3
    places = ["1#n#c#a#NaN#2#f", "1#n#c#a#1#2d#f", "1#n#c#a##2#f"]
    assert [p._ok for p in parsed(spark, fx.parse_location, *places)] == [False, False, True]
    mentions = ["A,7\r", "A, 7 ", "A,+7", "A,7.0", "A,99999999999"]
    assert [p._ok for p in parsed(spark, fx.parse_mention, *mentions)] == [False, True, True, False, False]


def test_final_line_ends_are_text(spark):
    assert parsed(spark, fx.last_segment, "hello|\r", "hello|", "|") == ["\r", "hello", None]
    assert parsed(spark, fingerprints.words, "a b \u0085", "a b \u2028", "a b ") == [["a", "b", "\u0085"], ["a", "b", "\u2028"], ["a", "b"]]
    assert parsed(spark, fingerprints.has_words, "\u2028", " \n", "a") == [True, False, True]
