"""Plan checks: filters reach the scan, no Python UDFs, no cartesian products."""

import pytest

from lexis.plans import runs
from lexis.sources import tables as src
from lexis.operators import store as st
from lexis.operators import indexing as ix
from lexis.operators import search as se

LAZY_RUNS = [
    "term_frequencies",
    "document_frequencies",
    "build_nested_index",
    "term_statistics",
    "corpus_summary",
    "top_terms_per_document",
    "postings_to_cells",
    "parse_index_lines",
    "latest_index_line_per_term",
    "index_lines_to_cells",
    "current_store_cells",
    "store_postings",
    "weigh_store_postings",
    "search_batch_corpus",
    "reload_preview",
    "unknown_request_terms",
    "popular_request_terms",
    "store_df_mismatch",
    "store_cell_problems",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_RUNS)
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = plan_text(getattr(runs, name)(spark, f"{data_dir}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan


def test_search_filter_reaches_scan(spark, data_dir, scratch):
    postings = ix.build_index(ix.corpus_from_files(src.read_corpus_files(spark, f"{data_dir}/sf0.001")))
    postings.write.parquet(f"{scratch}/index")
    stored = spark.read.parquet(f"{scratch}/index")
    scored = se.score_documents(ix.weigh_postings(stored), ["zip", "00"])
    scans = [line for line in plan_text(scored).splitlines() if "FileScan parquet" in line]
    assert scans and all("In(term, [00,zip])" in line.split("PushedFilters:")[1] for line in scans)
    assert all("ReadSchema: struct<term:string,doc:string,tf:bigint,df:bigint>" in line for line in scans)


def test_term_filter_moves_below_tokenising(spark, data_dir):
    corpus = ix.corpus_from_files(src.read_corpus_files(spark, f"{data_dir}/sf0.001"))
    scored = se.score_documents(ix.weigh_postings(ix.build_index(corpus)), ["zip"])
    optimized = scored._jdf.queryExecution().optimizedPlan().toString()
    # The word filter is applied to tokens before the per-(term, doc) count.
    agg_pos = optimized.find("Aggregate [term")
    filter_pos = optimized.find("Filter (isnotnull(term")
    assert filter_pos > agg_pos >= 0 or "In(term" in optimized


def test_store_lookup_scans_only_given_terms(spark, data_dir):
    looked = st.lookup_terms(src.read_term_cells(spark, f"{data_dir}/sf0.001"), ["a", "b"])
    pushed = [line for line in plan_text(looked).splitlines() if "PushedFilters" in line]
    assert pushed and all("In(term, [a,b])" in line for line in pushed)
