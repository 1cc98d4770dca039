"""The versioned term store: cells, postings, reloads and validation."""

import datetime as dt

from pyspark.sql import functions as F

from lexis.operators import index_lines as il
from lexis.operators import indexing as ix
from lexis.operators import store as st
from lexis.plans import jobs
from tests.test_corpus_fixture import CORPUS

T0 = dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc)


def fixture_postings(spark):
    return ix.build_index(spark.createDataFrame(CORPUS, "doc string, text string"))


def batch(spark, lines):
    df = spark.createDataFrame(
        [(i + 1, "export", line) for i, line in enumerate(lines)], "line_id bigint, source string, line string"
    )
    latest = il.latest_lines(il.parse_index_lines(df))
    return il.chosen_postings(latest), il.chosen_terms(latest)


def test_cells_of_index(spark):
    cells = st.postings_to_cells(fixture_postings(spark), T0)
    rows = cells.collect()
    assert len(rows) == 13
    assert {(r.family, r.qualifier, r.value) for r in rows if r.term == "00"} == {
        ("df", "value", "2"),
        ("tf", "a.txt", "1"),
        ("tf", "b.txt", "3"),
    }
    assert {r.written_at for r in rows} == {dt.datetime(2011, 1, 1)}
    back = st.store_postings(st.current_cells(cells))
    assert {(r.term, r.doc): (r.tf, r.df) for r in back.collect()} == {
        (r.term, r.doc): (float(r.tf), float(r.df)) for r in fixture_postings(spark).collect()
    }


def test_merge_and_replace(spark):
    old = st.store_postings(st.current_cells(st.postings_to_cells(fixture_postings(spark), T0)))
    new_postings, new_terms = batch(spark, ["zip\ta.txt-5,f.txt-2,2"])
    merged = st.upsert(old, new_postings, new_terms, "merge")
    zip_rows = {r.doc: (r.tf, r.df) for r in merged.where(F.col("term") == "zip").collect()}
    assert zip_rows == {"a.txt": (5.0, 2.0), "b.txt": (1.0, 2.0), "c.txt": (1.0, 2.0), "d.txt": (1.0, 2.0), "f.txt": (2.0, 2.0)}
    assert merged.count() == 10
    replaced = st.upsert(old, new_postings, new_terms, "replace")
    assert {r.doc: (r.tf, r.df) for r in replaced.where(F.col("term") == "zip").collect()} == {
        "a.txt": (5.0, 2.0),
        "f.txt": (2.0, 2.0),
    }
    assert replaced.count() == 7
    twice = st.upsert(merged, new_postings, new_terms, "merge")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merged.collect()))
    preview = {r.term: tuple(r)[1:] for r in st.reload_preview(old, new_postings, new_terms).collect()}
    assert preview == {"zip": (1, 1, 0, 3, 4.0, 2.0)}


def test_replace_with_empty_line_clears_term(spark):
    old = st.store_postings(st.current_cells(st.postings_to_cells(fixture_postings(spark), T0)))
    new_postings, new_terms = batch(spark, ["rare\t1"])
    replaced = st.upsert(old, new_postings, new_terms, "replace")
    assert replaced.where(F.col("term") == "rare").count() == 0
    merged = st.upsert(old, new_postings, new_terms, "merge")
    assert [(r.tf, r.df) for r in merged.where(F.col("term") == "rare").collect()] == [(1.0, 1.0)]


def cells_df(spark, rows):
    return spark.createDataFrame(
        [(t, f, q, v, T0 + dt.timedelta(seconds=s)) for t, f, q, v, s in rows],
        "term string, family string, qualifier string, value string, written_at timestamp",
    )


STORE_ROWS = [
    ("zip", "df", "value", "1", 0),
    ("zip", "tf", "a.txt", "3", 0),
    ("zip", "df", "value", "2", 5),
    ("zip", "tf", "a.txt", "4", 5),
    ("zip", "tf", "a.txt", "4", 5),
    ("zip", "tf", "b c.txt", "1", 5),
    ("odd", "tf", "a.txt", "x", 0),
    ("odd", "df", "value", "0", 0),
    ("nodf", "tf", "a.txt", "1", 0),
    (" ", "df", "value", "1", 0),
    (" ", "tf", "a.txt", "1", 0),
    ("frac", "df", "value", "12.0", 0),
    ("frac", "tf", "a.txt", "1.0E-4", 0),
]


def test_current_cells_and_postings(spark):
    current = st.current_cells(cells_df(spark, STORE_ROWS))
    rows = {(r.term, r.family, r.qualifier): (r.value, r.versions) for r in current.collect()}
    assert rows[("zip", "df", "value")] == ("2", 2)
    assert rows[("zip", "tf", "a.txt")] == ("4", 2)
    postings = {(r.term, r.doc): (r.tf, r.df) for r in st.store_postings(current).collect()}
    assert postings == {
        ("zip", "a.txt"): (4.0, 2.0),
        ("zip", "b c.txt"): (1.0, 2.0),
        ("nodf", "a.txt"): (1.0, None),
        (" ", "a.txt"): (1.0, 1.0),
        ("frac", "a.txt"): (0.0001, 12.0),
    }
    weights = {(r.term, r.doc): r.weight for r in st.weigh_store_postings(st.store_postings(current)).collect()}
    assert weights[("nodf", "a.txt")] is None


def test_lookup_reads_only_given_terms(spark, scratch):
    path = f"{scratch}/cells"
    cells_df(spark, STORE_ROWS).write.parquet(path)
    looked = st.lookup_terms(spark.read.parquet(path), ["zip", "Zip", "zip"])
    assert {r.doc for r in looked.collect()} == {"a.txt", "b c.txt"}
    plan = looked._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and all("In(term, [Zip,zip])" in line for line in pushed)


def test_mismatch_and_problems(spark):
    current = st.current_cells(cells_df(spark, STORE_ROWS))
    mismatch = {r.term: (r.df_value, r.df, r.tf_cells) for r in st.df_mismatch(current).collect()}
    assert mismatch == {"odd": ("0", 0.0, 0), "nodf": (None, None, 1), "frac": ("12.0", 12.0, 1)}
    problems = {r.problem: r.terms for r in st.cell_problems(current).collect()}
    assert problems == {
        "tf not numeric": 1,
        "df missing": 1,
        "df not positive": 1,
        "blank term": 1,
        "name not writable": 1,
    }


def test_export_store_text(spark, scratch):
    current = st.current_cells(cells_df(spark, STORE_ROWS))
    lines = {r.term: r.line for r in jobs.export_store_text(current, f"{scratch}/lines", f"{scratch}/report").collect()}
    assert lines == {"zip": "zip\ta.txt-4,2", "frac": "frac\ta.txt-1.0E-4,12.0"}
    report = {(r.term, r.qualifier, r.reason) for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert report == {
        ("zip", "b c.txt", "name not writable"),
        ("odd", None, "df not usable"),
        ("nodf", None, "df missing"),
        (" ", None, "blank term"),
    }


def test_load_term_store_quarantines(spark, scratch):
    lines = spark.createDataFrame(
        [(1, "s", "zip\ta.txt-1,1"), (2, "s", "zip\tb.txt-2,1"), (3, "s", "bad\ta.txt,1")],
        "line_id bigint, source string, line string",
    )
    try:
        jobs.load_term_store(lines, f"{scratch}/store", f"{scratch}/q")
        raised = False
    except jobs.RejectedInputError:
        raised = True
    assert raised
    store = jobs.load_term_store(lines, f"{scratch}/store", f"{scratch}/q", skip_rejects=True)
    assert [tuple(r) for r in store.collect()] == [("zip", "b.txt", 2.0, 1.0)]
    assert [(r.line_id, r.reject_reason) for r in spark.read.parquet(f"{scratch}/q").collect()] == [(3, "bad posting")]
    again = jobs.load_term_store(lines, f"{scratch}/store", f"{scratch}/q", skip_rejects=True)
    assert [tuple(r) for r in again.collect()] == [("zip", "b.txt", 2.0, 1.0)]
