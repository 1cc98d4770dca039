"""Every job of the engine run over a folder of tables, one function each.

Each function takes a session and a folder holding ``corpus_files``,
``index_lines``, ``score_lines``, ``term_cells`` and ``search_requests`` as
``<name>.parquet``, runs over the whole tables and returns the result as a
DataFrame. Jobs that write output write it to a fresh folder under the
session's checkpoint folder and return the written table.

Query words, k and write times are optional arguments. Without query words a
search takes the most widely held terms of the index being searched, so it has
hits at any scale. Picking them brings at most a handful of words to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.operators import changes as ch
from lexis.operators import history as hi
from lexis.operators import index_lines as il
from lexis.operators import indexing as ix
from lexis.operators import score_lines as sl
from lexis.operators import search as se
from lexis.operators import similar as si
from lexis.operators import store as st
from lexis.operators import suggest as su
from lexis.plans import jobs
from lexis.session import new_run_dir
from lexis.sinks.tables import write_clustered
from lexis.sources import tables as src
from lexis.sources.textio import read_index_text
from lexis.streaming import jobs as sj

TOP_K = 10
KEYWORDS_PER_DOCUMENT = 5
SEARCH_WORDS = 2
FILTER_WORDS = 3
WRITE_TIME = "2011-12-31T00:00:00+00:00"


def _corpus(spark: SparkSession, tables: str) -> DataFrame:
    return ix.corpus_from_files(src.read_corpus_files(spark, tables))


def _index(spark: SparkSession, tables: str) -> DataFrame:
    return ix.build_index(_corpus(spark, tables))


def _widest_terms(postings: DataFrame, n: int) -> list[str]:
    """The ``n`` terms with the most postings (ties by term): a few words to the driver.

    Without any term it is the empty word, which no text holds.
    """
    counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("_n"))
    rows = counts.orderBy(F.col("_n").desc(), F.col("term").asc()).limit(n).collect()
    return [r["term"] for r in rows] or [""]


def _widest_corpus_terms(spark: SparkSession, tables: str, n: int) -> list[str]:
    """The same for the corpus files, counted without building an index."""
    top = ix.top_terms_by_df(ix.corpus_document_frequencies(_corpus(spark, tables)), n)
    return [r["term"] for r in top.orderBy("rank").collect()] or [""]


def _stored(spark: SparkSession, postings: DataFrame, label: str) -> DataFrame:
    """Write postings once, sorted by (term, doc) within each file, and continue
    from the table.

    Searches then skip row groups without their words, and the several
    branches of a plan share one materialised input instead of recomputing it.
    The rows keep the partitioning they come with (the df join already grouped
    them by term), so this costs no extra shuffle or sampling pass.
    """
    path = new_run_dir(spark, label)
    postings.sortWithinPartitions("term", "doc").write.parquet(path)
    return spark.read.parquet(path)


def _stored_index(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.index_corpus(_corpus(spark, tables), new_run_dir(spark, "index"))


def _stored_store(spark: SparkSession, tables: str) -> DataFrame:
    return _stored(spark, _store(spark, tables), "store")


def _chosen_index_postings(spark: SparkSession, tables: str) -> DataFrame:
    parsed = il.parse_index_lines(src.read_index_lines(spark, tables))
    return il.chosen_postings(il.latest_lines(parsed))


def _store(spark: SparkSession, tables: str) -> DataFrame:
    return st.store_postings(st.current_cells(src.read_term_cells(spark, tables)))


def _searchable_store(spark: SparkSession, tables: str) -> DataFrame:
    return st.searchable(st.weigh_store_postings(_stored_store(spark, tables)))


# ----------------------------------------------------------------- corpus index


def term_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    return ix.term_frequencies(_corpus(spark, tables))


def document_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    return ix.corpus_document_frequencies(_corpus(spark, tables))


def build_nested_index(spark: SparkSession, tables: str) -> DataFrame:
    return ix.nest_postings(_index(spark, tables))


def tf_idf_log(spark: SparkSession, tables: str) -> DataFrame:
    corpus = _corpus(spark, tables)
    return ix.tf_idf_log(ix.build_index(corpus), ix.corpus_size(corpus))


def term_statistics(spark: SparkSession, tables: str) -> DataFrame:
    return ix.term_statistics(_index(spark, tables))


def top_terms_by_df(spark: SparkSession, tables: str, k: int = TOP_K) -> DataFrame:
    return ix.top_terms_by_df(ix.corpus_document_frequencies(_corpus(spark, tables)), k)


def document_term_counts(spark: SparkSession, tables: str) -> DataFrame:
    return ix.document_term_counts(_corpus(spark, tables))


def corpus_summary(spark: SparkSession, tables: str) -> DataFrame:
    return ix.corpus_summary(_corpus(spark, tables))


def top_terms_per_document(spark: SparkSession, tables: str) -> DataFrame:
    return ix.top_terms_per_document(ix.weigh_postings(_index(spark, tables)), KEYWORDS_PER_DOCUMENT)


def postings_to_cells(spark: SparkSession, tables: str, written_at: str = WRITE_TIME) -> DataFrame:
    return st.postings_to_cells(_index(spark, tables), written_at)


def index_corpus_files(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.index_corpus(_corpus(spark, tables), new_run_dir(spark, "index"))


def weigh_corpus_files(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.weigh_corpus(_corpus(spark, tables), new_run_dir(spark, "weights"))


def export_index_text(spark: SparkSession, tables: str) -> DataFrame:
    run = new_run_dir(spark, "export-index")
    return jobs.export_index_text(
        _stored_index(spark, tables), f"{run}/lines", f"{run}/left_out", skip_unwritable=True
    )


def approx_document_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    return ix.approximate_document_frequencies(_corpus(spark, tables))


def approx_top_terms(spark: SparkSession, tables: str) -> DataFrame:
    return ix.approximate_top_terms(ix.approximate_document_frequencies(_corpus(spark, tables)), TOP_K)


def refresh_corpus_index(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus index after the logged file changes, corrected from the one written before them."""
    latest = ch.latest_changes(src.read_file_changes(spark, tables))
    return jobs.refresh_index(_stored_index(spark, tables), latest, new_run_dir(spark, "refreshed-index"))


def corpus_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """All pairs of current corpus files whose term sets are nearly equal."""
    latest = ch.latest_changes(src.read_file_changes(spark, tables))
    return si.near_duplicate_pairs(ch.current_corpus(_corpus(spark, tables), latest), refresh_corpus_index(spark, tables))


def similar_corpus_files(spark: SparkSession, tables: str, path: str | None = None, k: int = TOP_K) -> DataFrame:
    """The ``k`` corpus files most like the one at ``path`` (default: the first path)."""
    weighted = weigh_corpus_files(spark, tables)
    path = weighted.agg(F.min("doc")).first()[0] or "" if path is None else path
    return si.most_similar(weighted, path, k)


# ----------------------------------------------------------------- corpus search


def _corpus_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Weighted postings of the corpus; a search's word filter moves below their counts."""
    return ix.weigh_postings(_index(spark, tables))


def search_corpus(
    spark: SparkSession, tables: str, words: Sequence[str] | None = None, limit: int | None = None
) -> DataFrame:
    words = _widest_corpus_terms(spark, tables, SEARCH_WORDS) if words is None else words
    return se.search(_corpus_weights(spark, tables), words, limit)


def top_k_search(spark: SparkSession, tables: str, words: Sequence[str] | None = None, k: int = TOP_K) -> DataFrame:
    return search_corpus(spark, tables, words, k)


def score_documents(spark: SparkSession, tables: str, words: Sequence[str] | None = None) -> DataFrame:
    words = _widest_corpus_terms(spark, tables, FILTER_WORDS) if words is None else words
    return se.score_documents(_corpus_weights(spark, tables), words)


def intersect_term_hits(spark: SparkSession, tables: str, words: Sequence[str] | None = None) -> DataFrame:
    words = _widest_corpus_terms(spark, tables, 2) if words is None else words
    return se.intersect_hits(_corpus_weights(spark, tables), words[0], words[-1])


def search_exported_corpus(spark: SparkSession, tables: str, words: Sequence[str] | None = None) -> DataFrame:
    """From files to answer through the text format: index, export, and search the written lines alone."""
    words = _widest_corpus_terms(spark, tables, SEARCH_WORDS) if words is None else words
    run = new_run_dir(spark, "exported-corpus")
    jobs.export_index_text(_stored_index(spark, tables), f"{run}/lines", f"{run}/left_out", skip_unwritable=True)
    return jobs.search_index_lines(read_index_text(spark, f"{run}/lines"), words, f"{run}/results", f"{run}/sorted")


def search_batch_corpus(spark: SparkSession, tables: str) -> DataFrame:
    return se.search_batch(ix.weigh_postings(_stored_index(spark, tables)), src.read_search_requests(spark, tables))


# ----------------------------------------------------------------- text index


def parse_index_lines(spark: SparkSession, tables: str) -> DataFrame:
    return il.parse_index_lines(src.read_index_lines(spark, tables))


def index_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return il.line_rejects(parse_index_lines(spark, tables))


def explode_index_lines(spark: SparkSession, tables: str) -> DataFrame:
    return il.explode_lines(parse_index_lines(spark, tables))


def latest_index_line_per_term(spark: SparkSession, tables: str) -> DataFrame:
    return il.latest_line_per_term(parse_index_lines(spark, tables))


def index_lines_to_cells(spark: SparkSession, tables: str, written_at: str = WRITE_TIME) -> DataFrame:
    parsed = il.parse_index_lines(src.read_index_lines(spark, tables), as_text=True)
    return st.lines_to_cells(il.latest_lines(parsed), written_at)


def filter_index_terms(spark: SparkSession, tables: str, words: Sequence[str] | None = None) -> DataFrame:
    parsed = parse_index_lines(spark, tables)
    words = _widest_terms(il.valid_lines(parsed).select("term"), FILTER_WORDS) if words is None else words
    return il.filter_lines(parsed, words)


def weigh_index_postings(spark: SparkSession, tables: str) -> DataFrame:
    return ix.weigh_postings(_chosen_index_postings(spark, tables))


def search_index_lines(
    spark: SparkSession, tables: str, words: Sequence[str] | None = None, limit: int | None = None
) -> DataFrame:
    words = _widest_terms(_chosen_index_postings(spark, tables), SEARCH_WORDS) if words is None else words
    run = new_run_dir(spark, "search-lines")
    lines = src.read_index_lines(spark, tables)
    return jobs.search_index_lines(lines, words, f"{run}/results", f"{run}/sorted", limit)


def search_index_lines_top_k(
    spark: SparkSession, tables: str, words: Sequence[str] | None = None, k: int = TOP_K
) -> DataFrame:
    """The ``k`` best hits of one query over the exported index, best first."""
    return search_index_lines(spark, tables, words, k).select("rank", "doc", "score")


def search_index_lines_batch(spark: SparkSession, tables: str) -> DataFrame:
    weighted = ix.weigh_postings(_stored(spark, _chosen_index_postings(spark, tables), "chosen-lines"))
    return jobs.answer_requests(
        weighted, src.read_search_requests(spark, tables), new_run_dir(spark, "lines-answers")
    )


def load_term_store(spark: SparkSession, tables: str) -> DataFrame:
    run = new_run_dir(spark, "load-store")
    return jobs.load_term_store(
        src.read_index_lines(spark, tables), f"{run}/store", f"{run}/quarantine", skip_rejects=True
    )


# ----------------------------------------------------------------- saved scores


def parse_score_lines(spark: SparkSession, tables: str) -> DataFrame:
    return sl.parse_score_lines(src.read_score_lines(spark, tables))


def score_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return sl.score_rejects(parse_score_lines(spark, tables))


def latest_score_per_doc(spark: SparkSession, tables: str) -> DataFrame:
    return sl.latest_score_per_doc(parse_score_lines(spark, tables))


def rank_saved_scores(spark: SparkSession, tables: str) -> DataFrame:
    run = new_run_dir(spark, "rank-scores")
    return jobs.rank_saved_scores(src.read_score_lines(spark, tables), f"{run}/sorted")


# ----------------------------------------------------------------- term store


def current_store_cells(spark: SparkSession, tables: str) -> DataFrame:
    return st.current_cells(src.read_term_cells(spark, tables))


def store_postings(spark: SparkSession, tables: str) -> DataFrame:
    return _store(spark, tables)


def lookup_store_terms(spark: SparkSession, tables: str, words: Sequence[str] | None = None) -> DataFrame:
    cells = src.read_term_cells(spark, tables)
    words = _widest_terms(cells.where(F.col("family") == st.TF_FAMILY), FILTER_WORDS) if words is None else words
    return st.lookup_terms(cells, words)


def store_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """The store with one version per cell, written anew and clustered so that a lookup reads few files."""
    path = new_run_dir(spark, "compacted-store")
    current = st.current_cells(src.read_term_cells(spark, tables)).drop("versions")
    write_clustered(current, path, cluster_by=("term", "family", "qualifier"))
    return spark.read.parquet(path)


def term_store_loads(spark: SparkSession, tables: str) -> DataFrame:
    """What each load of the store wrote and how much of it is still current."""
    return st.store_loads(src.read_term_cells(spark, tables))


def weigh_store_postings(spark: SparkSession, tables: str) -> DataFrame:
    return st.weigh_store_postings(_store(spark, tables))


def _store_weights(spark: SparkSession, tables: str, words: Sequence[str]) -> DataFrame:
    """Searchable postings of a few terms, reading no other term."""
    return st.searchable(st.weigh_store_postings(st.lookup_terms(src.read_term_cells(spark, tables), words)))


def _widest_store_terms(spark: SparkSession, tables: str, n: int) -> list[str]:
    return _widest_terms(st.searchable(_store(spark, tables)), n)


def search_term_store(spark: SparkSession, tables: str, words: Sequence[str] | None = None) -> DataFrame:
    words = _widest_store_terms(spark, tables, SEARCH_WORDS) if words is None else words
    return se.search(_store_weights(spark, tables, words), words)


def intersect_store_hits(spark: SparkSession, tables: str, words: Sequence[str] | None = None) -> DataFrame:
    words = _widest_store_terms(spark, tables, 2) if words is None else words
    return se.intersect_hits(_store_weights(spark, tables, words), words[0], words[-1])


def answer_search_requests(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.answer_requests(
        _searchable_store(spark, tables), src.read_search_requests(spark, tables), new_run_dir(spark, "answers")
    )


def answer_requests_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Every logged request answered over the store as it stood when the request was asked."""
    return hi.search_as_of(src.read_term_cells(spark, tables), src.read_search_requests(spark, tables))


def top_hits_per_request(spark: SparkSession, tables: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` best hits of every logged request."""
    requests = src.read_search_requests(spark, tables)
    hits = jobs.answer_requests(_searchable_store(spark, tables), requests, new_run_dir(spark, "top-answers"), k)
    return hits.select("query_id", "rank", "doc", "score")


def ranked_list_per_request(spark: SparkSession, tables: str) -> DataFrame:
    requests = src.read_search_requests(spark, tables)
    asked = se.group_requests(requests)
    hits = jobs.answer_requests(_searchable_store(spark, tables), se.questions(asked), new_run_dir(spark, "question-answers"))
    return se.ranked_lists(hits, requests, asked=asked)


def request_hit_counts(spark: SparkSession, tables: str) -> DataFrame:
    requests = src.read_search_requests(spark, tables)
    asked = se.group_requests(requests)
    return se.hit_counts(se.batch_hits(_searchable_store(spark, tables), se.questions(asked)), requests, asked)


def unknown_request_terms(spark: SparkSession, tables: str) -> DataFrame:
    return se.unknown_words(_searchable_store(spark, tables), src.read_search_requests(spark, tables))


def suggest_request_words(spark: SparkSession, tables: str) -> DataFrame:
    """The closest stored term for every requested word that the store cannot match."""
    store, requests = _searchable_store(spark, tables), src.read_search_requests(spark, tables)
    unknown = se.unknown_words(store, requests).where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("requests"))
    terms = store.where(F.col("weight").isNotNull()).groupBy("term").agg(F.max("df").alias("df"))
    return unknown.join(su.suggest_words(unknown.select("word"), terms), "word").select("word", "requests", "suggestion", "distance")


def rescue_failed_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The closest documents for every logged request that finds nothing in the term store."""
    return se.closest_hits(_searchable_store(spark, tables), src.read_search_requests(spark, tables))


def popular_request_terms(spark: SparkSession, tables: str) -> DataFrame:
    return se.popular_words(_searchable_store(spark, tables), src.read_search_requests(spark, tables))


def store_df_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    return st.df_mismatch(st.current_cells(src.read_term_cells(spark, tables)))


def store_cell_problems(spark: SparkSession, tables: str) -> DataFrame:
    return st.cell_problems(st.current_cells(src.read_term_cells(spark, tables)))


def export_store_index_text(spark: SparkSession, tables: str) -> DataFrame:
    run = new_run_dir(spark, "export-store")
    current = st.current_cells(src.read_term_cells(spark, tables))
    return jobs.export_store_text(current, f"{run}/lines", f"{run}/left_out")


def _reload(spark: SparkSession, tables: str, mode: str) -> DataFrame:
    run = new_run_dir(spark, f"reload-{mode}")
    return jobs.reload_term_store(
        _stored_store(spark, tables), src.read_index_lines(spark, tables), f"{run}/store", f"{run}/quarantine", mode
    )


def reload_store_merge(spark: SparkSession, tables: str) -> DataFrame:
    return _reload(spark, tables, "merge")


def reload_store_replace(spark: SparkSession, tables: str) -> DataFrame:
    return _reload(spark, tables, "replace")


def reload_preview(spark: SparkSession, tables: str) -> DataFrame:
    latest = il.latest_lines(il.parse_index_lines(src.read_index_lines(spark, tables)))
    return st.reload_preview(_stored_store(spark, tables), il.chosen_postings(latest), il.chosen_terms(latest))


def reload_search_impact(spark: SparkSession, tables: str) -> DataFrame:
    """How loading the exported text index would change the answer to every logged request."""
    run = new_run_dir(spark, "reload-impact")
    requests = src.read_search_requests(spark, tables)
    return jobs.preview_reload_answers(
        _stored_store(spark, tables), src.read_index_lines(spark, tables), requests, f"{run}/weights", f"{run}/quarantine"
    )


# ----------------------------------------------------------------- streams


def stream_index_corpus_files(spark: SparkSession, tables: str) -> DataFrame:
    run = new_run_dir(spark, "stream-index")
    sj.index_corpus_stream(spark, src.table_path(tables, "corpus_files"), f"{run}/out", f"{run}/checkpoint")
    return sj.current_corpus_index(spark, f"{run}/out")


def stream_load_index_lines(spark: SparkSession, tables: str) -> DataFrame:
    run = new_run_dir(spark, "stream-load")
    sj.load_index_lines_stream(spark, src.table_path(tables, "index_lines"), f"{run}/out", f"{run}/checkpoint")
    return sj.current_store(spark, f"{run}/out")


def stream_answer_search_requests(spark: SparkSession, tables: str) -> DataFrame:
    run = new_run_dir(spark, "stream-answers")
    sj.answer_requests_stream(
        spark,
        _searchable_store(spark, tables),
        src.table_path(tables, "search_requests"),
        f"{run}/out",
        f"{run}/checkpoint",
    )
    return sj.answered_hits(spark, f"{run}/out")


def daily_request_words(spark: SparkSession, tables: str) -> DataFrame:
    run = new_run_dir(spark, "daily-words")
    sj.daily_words_stream(spark, src.table_path(tables, "search_requests"), f"{run}/out", f"{run}/checkpoint")
    return sj.current_daily_words(spark, f"{run}/out")
