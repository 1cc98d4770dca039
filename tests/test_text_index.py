"""Parsing and choosing lines of the exported text index, and saved scores."""

import pytest

from lexis.operators import index_lines as il
from lexis.operators import indexing as ix
from lexis.operators import search as se
from lexis.plans import jobs


def lines_df(spark, lines):
    return spark.createDataFrame(
        [(i + 1, "export", line) for i, line in enumerate(lines)], "line_id bigint, source string, line string"
    )


CASES = [
    ("zip\ta.txt-3,b.txt-1,2", "zip", [("a.txt", 3.0), ("b.txt", 1.0)], 2.0, None),
    ("\ta.txt-2,1", " ", [("a.txt", 2.0)], 1.0, None),
    ("x\ta.txt-0.5,1", "x", [("a.txt", 0.5)], 1.0, None),
    ("x\ta.txt-1,9", "x", [("a.txt", 1.0)], 9.0, None),
    ("x\t3", "x", [], 3.0, None),
    ("x\ta.txt-1,1,", "x", [("a.txt", 1.0)], 1.0, None),
    ("x\ta.txt-1,1 extra", "x", [("a.txt", 1.0)], 1.0, None),
    ("x\tmy-file.txt-3,1", "x", [("my-file.txt", 3.0)], 1.0, None),
    ("x\treport-2011-3,1", "x", [("report-2011", 3.0)], 1.0, None),
    ("x\ta.txt-5.0E-4,1", "x", [("a.txt", 0.0005)], 1.0, None),
    ("x\trun-12e-4,1", "x", [("run-12e", 4.0)], 1.0, None),
    ("  x   a.txt-1,12.0  \r", "x", [("a.txt", 1.0)], 12.0, None),
    ("x\ta.txt-1,0", None, None, None, "df not positive"),
    ("x\ta.txt,1", None, None, None, "bad posting"),
    ("x\ta.txt-1,,1", None, None, None, "bad posting"),
    ("x\ta.txt-1,b c.txt-2,2", None, None, None, "df not numeric"),
    ("x\ta.txt-1,1.0E", None, None, None, "df not numeric"),
    ("", None, None, None, "empty"),
    (" \t ", None, None, None, "empty"),
]


def test_parse_index_lines(spark):
    parsed = il.parse_index_lines(lines_df(spark, [c[0] for c in CASES])).orderBy("line_id").collect()
    for row, (line, term, postings, df, reason) in zip(parsed, CASES):
        got_postings = None if row.postings is None else [(p.doc, p.tf) for p in row.postings]
        assert (row.term, got_postings, row.df, row.reject_reason) == (term, postings, df, reason), line


def test_reject_report(spark):
    parsed = il.parse_index_lines(lines_df(spark, [c[0] for c in CASES]))
    report = {r.reject_reason: (r.lines, r.first_line_id) for r in il.line_rejects(parsed).collect()}
    assert report == {"df not positive": (1, 13), "bad posting": (2, 14), "df not numeric": (2, 16), "empty": (2, 18)}


def test_newest_line_wins_and_last_posting_per_doc(spark):
    lines = ["x\ta.txt-1,1", "x\tb.txt-2,a.txt-5,b.txt-7,1", "y\tc.txt-1,1", "x\tbroken", "y\t2"]
    parsed = il.parse_index_lines(lines_df(spark, lines))
    latest = {r.term: (r.line_id, r.df, r.postings, r.lines) for r in il.latest_line_per_term(parsed).collect()}
    assert latest == {"x": (2, 1.0, 2, 2), "y": (5, 2.0, 0, 2)}
    chosen = {(r.term, r.doc): (r.tf, r.df) for r in il.chosen_postings(il.latest_lines(parsed)).collect()}
    assert chosen == {("x", "a.txt"): (5.0, 1.0), ("x", "b.txt"): (7.0, 1.0)}
    exploded = [(r.line_id, r.pos, r.doc) for r in il.explode_lines(parsed).orderBy("line_id", "pos").collect()]
    assert exploded == [(1, 1, "a.txt"), (2, 1, "b.txt"), (2, 2, "a.txt"), (2, 3, "b.txt"), (3, 1, "c.txt")]


def test_filter_lines(spark):
    lines = ["x\ta.txt-1,1", "x\tb.txt-2,a.txt-5,2", "X\tc.txt-1,1", "y\tc.txt-1,1"]
    parsed = il.parse_index_lines(lines_df(spark, lines))
    rows = {(r.line_id, r.term, r.df, r.postings) for r in il.filter_lines(parsed, ["x", "x", "z"]).collect()}
    assert rows == {(1, "x", 1.0, 1), (2, "x", 2.0, 2)}


def test_search_index_lines_job(spark, scratch):
    lines = lines_df(
        spark,
        ["00\ta.txt-1,b.txt-3,2", "data\ta.txt-1,c.txt-1,2", "rare\td.txt-1,1", "zip\ta.txt-3,b.txt-1,c.txt-1,d.txt-1,4"],
    )
    ranked = jobs.search_index_lines(lines, ["zip", "00"], f"{scratch}/results", f"{scratch}/sorted")
    assert [(r.doc, r.score, r.rank) for r in ranked.orderBy("rank").collect()] == [("b.txt", 1.75, 1), ("a.txt", 1.25, 2)]
    results = sorted(r.value for r in spark.read.text(f"{scratch}/results").collect())
    assert results == ["a.txt\t1.25", "b.txt\t1.75"]
    assert [r.value for r in spark.read.text(f"{scratch}/sorted").collect()] == ["output\tb.txt,a.txt"]
    with pytest.raises(ValueError):
        jobs.search_index_lines(lines, [], f"{scratch}/r2", f"{scratch}/s2")


def test_export_then_import_is_lossless(spark, scratch):
    corpus = spark.createDataFrame(
        [("a-1.txt", "zip zip 00"), ("b.txt", "zip data"), ("report-2011", "00 00 zip")], "doc string, text string"
    )
    postings = ix.build_index(corpus)
    jobs.export_index_text(postings, f"{scratch}/lines", f"{scratch}/report")
    raw = spark.read.text(f"{scratch}/lines").selectExpr("monotonically_increasing_id() as line_id", "'x' as source", "value as line")
    parsed = il.parse_index_lines(raw)
    assert parsed.where("reject_reason is not null").count() == 0
    back = {(r.term, r.doc): (r.tf, r.df) for r in il.chosen_postings(il.latest_lines(parsed)).collect()}
    original = {(r.term, r.doc): (float(r.tf), float(r.df)) for r in postings.collect()}
    assert back == original


SCORES = ["a.txt\t1.25", "b.txt\t1.75", "my-file.txt\t0.5", "tiny.txt\t5.0E-4", "zero.txt\t0.0"]


def test_rank_of_fixture_scores(spark, scratch):
    ranked = jobs.rank_saved_scores(lines_df(spark, SCORES), f"{scratch}/sorted")
    assert [r.doc for r in ranked.orderBy("rank").collect()] == ["b.txt", "a.txt", "my-file.txt", "tiny.txt", "zero.txt"]
    empty = jobs.rank_saved_scores(lines_df(spark, ["", "x"]), f"{scratch}/none")
    assert empty.count() == 0
    assert spark.read.text(f"{scratch}/none").collect()[0].value == "output\tNothing relative found"


def test_weighted_index_lines_agree_with_search(spark):
    lines = lines_df(spark, ["zip\ta.txt-3,b.txt-1,2", "00\tb.txt-3,1", "zip\tb.txt-2,1"])
    postings = il.chosen_postings(il.latest_lines(il.parse_index_lines(lines)))
    rows = se.search(ix.weigh_postings(postings), ["zip", "00"]).collect()
    assert [(r.doc, r.score) for r in rows] == [("b.txt", 5.0)]


def test_lines_of_a_few_terms_are_found_before_parsing(spark):
    lines = [(1, "a\tx-1,1"), (2, " a  y-1,1"), (3, "ab\tx-1,1"), (4, "x-1,1"), (5, ""), (6, "b\ta-1,1"), (7, "a bad")]
    raw = spark.createDataFrame(lines, "line_id long, line string")
    assert sorted(r.line_id for r in il.lines_of_terms(raw, ["a", " "]).collect()) == [1, 2, 4, 7]
