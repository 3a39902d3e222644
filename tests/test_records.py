"""Record field parsers on hand-written items (all records made up for the tests)."""

from __future__ import annotations

import pytest

from cograph.operators import records as r

from .records import record


def _raw(spark, value):
    return spark.createDataFrame([(1, value)], "seq bigint, value string")


def test_counts_with_and_without_location(spark):
    raw = _raw(spark, record("r", {5: "KILL#12#civilians#1#Syria#SY#SY#35#38#SY;ARREST#3##0######;KILL#2#"}))
    rows = r.article_counts(raw, on_error="drop").orderBy("pos").collect()
    assert [(x.pos, x.count_type, x.num, x.object_type) for x in rows] == [(0, "KILL", 12, "civilians"), (1, "ARREST", 3, "")]
    loc = rows[0].location
    assert (loc.location_type, loc.name, loc.latitude, loc.longitude, loc.feature_id) == (1, "Syria", 35.0, 38.0, "SY")
    assert rows[1].location is None


def test_locations_empty_coordinates_are_zero(spark):
    raw = _raw(spark, record("r", {9: "4#Paris, France#FR#FR11###-1456928;1#France#FR#FR#46#2#"}))
    rows = r.article_locations(raw, on_error="drop").collect()
    assert len(rows) == 1
    assert (rows[0].name, rows[0].latitude, rows[0].longitude, rows[0].feature_id) == ("Paris, France", 0.0, 0.0, "-1456928")


def test_themes_drop_every_empty_item(spark):
    rows = r.article_themes(_raw(spark, record("r", {7: "TAX;;ECON;"}))).collect()
    assert [(x.pos, x.theme) for x in rows] == [(0, "TAX"), (1, "ECON")]


def test_mentions_extra_piece_and_malformed(spark):
    raw = _raw(spark, record("r", {12: "Ann,5,extra;Smith, Jr,40;Ann;Bo, 7 "}))
    rows = r.person_mentions(raw, on_error="drop").collect()
    assert [(x.pos, x.name, x.offset) for x in rows] == [(0, "Ann", 5), (3, "Bo", 7)]
    bad = r.malformed_items(raw).collect()
    assert sorted((x.field, x.pos, x.item) for x in bad) == [(12, 1, "Smith, Jr,40"), (12, 2, "Ann")]


def test_tone_five_or_seven_values(spark):
    raw = _raw(spark, record("r", {16: "1.5#3#1.5#4.5#20;1.5#3#1.5#4.5#20#0.5#310;1#x#1#1#1;1#2"}))
    rows = r.article_tone(raw, on_error="drop").orderBy("pos").collect()
    assert [x.pos for x in rows] == [0, 1]
    assert rows[0].self_density is None and rows[0].word_count is None
    assert rows[1].word_count == 310.0


def test_all_names_last_segment(spark):
    raw = _raw(spark, record("r", {22: "10|5|said|hello;plain;|||;a|b||"}))
    rows = r.article_names(raw).orderBy("pos").collect()
    assert [(x.pos, x.name) for x in rows] == [(0, "hello"), (1, "plain"), (3, "b")]


def test_project_fields_past_the_end_are_empty(spark):
    rows = r.project_fields(_raw(spark, "id\tdate"), {"record_id": 0, "date": 1, "doc": 4}).collect()
    assert (rows[0].record_id, rows[0].date, rows[0].doc) == ("id", "date", "")


def test_articles_skip_short_records_and_keep_order(spark):
    full = record("r1", {2: "7", 7: "A;B", 12: "Ann,5;Bo,x", 16: "1#2#3#4#5"})
    raw = spark.createDataFrame([(1, full), (2, "r2\tshort")], "seq bigint, value string")
    rows = r.articles(raw, on_error="drop").collect()
    assert len(rows) == 1
    row = rows[0]
    assert row.source_collection_id == 7 and row.themes == ["A", "B"]
    assert [(m.name, m.offset) for m in row.person_mentions] == [("Ann", 5)]
    assert len(row.tone) == 1


def test_unknown_error_mode_is_refused(spark):
    with pytest.raises(ValueError):
        r.person_mentions(_raw(spark, ""), on_error="ignore")


def test_malformed_summary_counts_items_and_records(spark):
    rows = [
        (1, record("r1", {12: "Ann;Bo,x;Cy,3", 9: "1#A#B#C#1#2#"})),
        (2, record("r2", {12: "Dee"})),
        (3, record("r3", {12: "Eve,1"})),
    ]
    raw = spark.createDataFrame(rows, "seq bigint, value string")
    got = {(x.field, x.items, x.records) for x in r.malformed_summary(raw).collect()}
    assert got == {(12, 3, 2), (9, 1, 1)}


def test_mention_timeline_counts_records_and_mentions_per_hour(spark):
    rows = [
        (1, record("r1", {1: "20260301101500", 12: "Ann,0;Ann,9;Bo,4"})),
        (2, record("r2", {1: "20260301105900", 12: "Ann,3"})),
        (3, record("r3", {1: "20260301110000", 12: "Ann,3;Bo,x"})),
        (4, record("r4", {1: "not a date", 12: "Ann,3"})),
    ]
    raw = spark.createDataFrame(rows, "seq bigint, value string")
    got = {(x.name, str(x.period), x.records, x.mentions) for x in r.mention_timeline(raw).collect()}
    assert got == {
        ("Ann", "2026-03-01 10:00:00", 2, 3),
        ("Bo", "2026-03-01 10:00:00", 1, 1),
        ("Ann", "2026-03-01 11:00:00", 1, 1),
    }
