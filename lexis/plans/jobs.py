"""End-to-end jobs: each reads its inputs, runs one plan and writes its outputs.

Outputs are written with ``overwrite``, so a rerun after a stop replaces them
wholly; stores are always written to a new location, never over the table
being read. Jobs return the written table read back, so callers continue from
the materialised data rather than recomputing the plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.functions.lines import POSTING_PATTERN, holds_separator, is_number, try_double
from lexis.operators import changes as ch
from lexis.operators import index_lines as il
from lexis.operators import indexing as ix
from lexis.operators import score_lines as sl
from lexis.operators import search as se
from lexis.operators import store as st
from lexis.session import new_run_dir
from lexis.sinks.tables import write_clustered, write_hits
from lexis.sinks.textio import write_lines, write_ranking_text, write_scores_text
from lexis.sources.tables import spread


class RejectedInputError(ValueError):
    """Raised when input lines or postings fail validation and skipping was not asked for."""


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def index_corpus(corpus: DataFrame, out_path: str) -> DataFrame:
    """Build the inverted index of a corpus and write it clustered by (term, doc)."""
    write_clustered(ix.build_index(corpus), out_path)
    return _spark(corpus).read.parquet(out_path)


def refresh_index(index: DataFrame, latest: DataFrame, out_path: str) -> DataFrame:
    """Write a corpus index brought up to date with changed files (``doc, text``), clustered by (term, doc).

    ``index`` is the written index before the changes; ``out_path`` must be another place. The changed texts are
    written once and dealt evenly, so that no task splits very many of them into terms.
    """
    path = new_run_dir(_spark(index), "changed-files")
    latest.write.parquet(path)
    write_clustered(ch.refresh_index(index, spread(_spark(index).read.parquet(path), "doc")), out_path)
    return _spark(index).read.parquet(out_path)


def weigh_corpus(corpus: DataFrame, out_path: str) -> DataFrame:
    """Write every posting with ``weight = tf / df``, clustered by (term, doc)."""
    write_clustered(ix.weigh_postings(ix.build_index(corpus)), out_path)
    return _spark(corpus).read.parquet(out_path)


def _text_lines(keyed: DataFrame) -> DataFrame:
    """``term, line`` from ``term, items array<string>, df_text``."""
    joined = F.array_join("items", ",")
    listing = F.when(F.size("items") > 0, F.concat(joined, F.lit(","), F.col("df_text"))).otherwise(
        F.col("df_text")
    )
    return keyed.select("term", F.concat(F.col("term"), F.lit("\t"), listing).alias("line"))


def index_text_lines(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Text lines of an index and the postings they must leave out.

    Returns ``(lines, left_out)``: ``lines`` is ``term, line`` with postings as
    ``doc-tf`` items in ascending doc order and the term's full df last;
    ``left_out`` is ``term, doc, reason`` for postings whose doc holds white
    space or a comma, or would not parse back to the same name.
    """
    item = F.concat(F.col("doc").cast("string"), F.lit("-"), F.col("tf").cast("long").cast("string"))
    reason = F.when(holds_separator(F.col("doc").cast("string")), F.lit("name holds white space or comma")).when(
        F.regexp_extract(item, POSTING_PATTERN, 1) != F.col("doc").cast("string"), F.lit("name does not parse back")
    )
    marked = postings.select("term", F.col("doc").cast("string").alias("doc"), "tf", "df", item.alias("item"),
                             reason.alias("reason"))
    per_term = marked.groupBy("term").agg(
        F.array_sort(F.collect_list(F.when(F.col("reason").isNull(), F.struct("doc", "item")))).alias("_items"),
        F.max("df").alias("df"),
    )
    keyed = per_term.select(
        "term", F.transform("_items", lambda x: x["item"]).alias("items"), F.col("df").cast("long").cast("string").alias("df_text")
    )
    left_out = marked.where(F.col("reason").isNotNull()).select("term", "doc", "reason")
    return _text_lines(keyed), left_out


def export_index_text(
    postings: DataFrame, out_path: str, report_path: str, skip_unwritable: bool = False
) -> DataFrame:
    """Write an index as text lines; report postings that cannot be written.

    The report (``term, doc, reason``) is written first; if it is not empty
    and ``skip_unwritable`` is false the export stops with an error. Returns
    the written lines read back as ``term, line``.
    """
    lines, left_out = index_text_lines(postings)
    left_out.write.mode("overwrite").parquet(report_path)
    spark = _spark(postings)
    bad = spark.read.parquet(report_path).count()
    if bad and not skip_unwritable:
        raise RejectedInputError(f"{bad} postings cannot be written as text; see {report_path}")
    write_lines(lines, out_path)
    return read_back_lines(spark, out_path)


def read_back_lines(spark: SparkSession, path: str) -> DataFrame:
    """Written index lines as ``term, line``; the term is the text before the first tab."""
    text = spark.read.text(path)
    return text.select(F.regexp_extract("value", r"^([^\t]*)\t", 1).alias("term"), F.col("value").alias("line"))


def store_text_lines(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Text lines of the current term store and the terms and cells they leave out.

    Returns ``(lines, left_out)``; ``left_out`` is ``term, qualifier, reason``
    where reason is one of: blank term, term holds white space, df missing, df
    not usable, tf not numeric, name not writable. Values stay as stored text.
    """
    blank = F.col("term").rlike(r"^[ \t\n\r\f]*$")
    spaced = F.col("term").rlike(r"[ \t\n\r\f]")
    is_df = (F.col("family") == st.DF_FAMILY) & (F.col("qualifier") == st.DF_QUALIFIER)
    is_tf = F.col("family") == st.TF_FAMILY
    usable_df = is_number("value") & (try_double("value") > 0)
    tf_reason = F.when(~is_number("value"), F.lit("tf not numeric")).when(
        holds_separator("qualifier"), F.lit("name not writable")
    )
    per_term = current.groupBy("term").agg(
        F.max(F.when(is_df, F.col("value"))).alias("df_text"),
        F.max(F.when(is_df & usable_df, 1).otherwise(0)).alias("_df_ok"),
        F.max(F.when(is_df, 1).otherwise(0)).alias("_has_df"),
        F.array_sort(
            F.collect_list(
                F.when(is_tf & tf_reason.isNull(), F.struct("qualifier", F.concat("qualifier", F.lit("-"), "value").alias("item")))
            )
        ).alias("_items"),
        F.collect_list(F.when(is_tf & tf_reason.isNotNull(), F.struct("qualifier", tf_reason.alias("reason")))).alias(
            "_bad_cells"
        ),
    )
    term_reason = (
        F.when(blank, F.lit("blank term"))
        .when(spaced, F.lit("term holds white space"))
        .when(F.col("_has_df") == 0, F.lit("df missing"))
        .when(F.col("_df_ok") == 0, F.lit("df not usable"))
    )
    marked = per_term.withColumn("_reason", term_reason)
    keyed = marked.where(F.col("_reason").isNull()).select(
        "term", F.transform("_items", lambda x: x["item"]).alias("items"), "df_text"
    )
    terms_out = marked.where(F.col("_reason").isNotNull()).select(
        "term", F.lit(None).cast("string").alias("qualifier"), F.col("_reason").alias("reason")
    )
    cells_out = marked.where(F.col("_reason").isNull()).select("term", F.inline("_bad_cells"))
    return _text_lines(keyed), terms_out.unionByName(cells_out)


def export_store_text(current: DataFrame, out_path: str, report_path: str) -> DataFrame:
    """Write the current term store as text index lines and report what was left out."""
    lines, left_out = store_text_lines(current)
    left_out.write.mode("overwrite").parquet(report_path)
    write_lines(lines, out_path)
    return read_back_lines(_spark(current), out_path)


def _parsed_once(lines: DataFrame) -> DataFrame:
    """Parsed index lines written to a table, since a load reads them several times."""
    path = new_run_dir(_spark(lines), "parsed-lines")
    il.parse_index_lines(lines).write.parquet(path)
    return _spark(lines).read.parquet(path)


def quarantine_lines(lines: DataFrame, parsed: DataFrame, quarantine_path: str, skip_rejects: bool) -> int:
    """Write rejected lines (``line_id, line, reject_reason``) and enforce the policy.

    Returns the number of rejected lines; raises when there are any and
    ``skip_rejects`` is false.
    """
    il.rejected_lines(parsed, lines).write.mode("overwrite").parquet(quarantine_path)
    rejected = _spark(lines).read.parquet(quarantine_path).count()
    if rejected and not skip_rejects:
        raise RejectedInputError(f"{rejected} index lines were rejected; see {quarantine_path}")
    return rejected


def load_term_store(
    lines: DataFrame, store_path: str, quarantine_path: str, skip_rejects: bool = False
) -> DataFrame:
    """Bulk-load raw index lines into a store of postings ``term, doc, tf, df``.

    Rejected lines are quarantined; per term only the valid line with the
    largest line_id counts, and within it the last posting of each doc. The
    store is written clustered by (term, doc); a rerun gives the same table.
    """
    parsed = _parsed_once(lines)
    quarantine_lines(lines, parsed, quarantine_path, skip_rejects)
    write_clustered(il.chosen_postings(il.latest_lines(parsed)), store_path)
    return _spark(lines).read.parquet(store_path)


def reload_term_store(
    old_postings: DataFrame,
    lines: DataFrame,
    out_path: str,
    quarantine_path: str,
    mode: str = "merge",
    skip_rejects: bool = True,
) -> DataFrame:
    """Load raw index lines on top of a store of postings, writing a new store.

    ``mode`` is ``merge`` or ``replace`` (see ``store.upsert``). ``out_path``
    must differ from the location ``old_postings`` is read from.
    """
    parsed = _parsed_once(lines)
    quarantine_lines(lines, parsed, quarantine_path, skip_rejects)
    latest = il.latest_lines(parsed)
    merged = st.upsert(old_postings, il.chosen_postings(latest), il.chosen_terms(latest), mode)
    write_clustered(merged, out_path)
    return _spark(lines).read.parquet(out_path)


def preview_reload_answers(
    old_postings: DataFrame, lines: DataFrame, requests: DataFrame, weights_path: str, quarantine_path: str
) -> DataFrame:
    """Show how loading raw index lines would change the answer to every request.

    The store stays as it is. One row per request (see ``search.reload_impact``);
    the weights before and after the load are written to ``weights_path`` once.
    """
    parsed = _parsed_once(lines)
    quarantine_lines(lines, parsed, quarantine_path, skip_rejects=True)
    latest = il.latest_lines(parsed)
    weights = st.reload_weights(old_postings, il.chosen_postings(latest), il.chosen_terms(latest))
    weights.write.mode("overwrite").parquet(weights_path)
    return se.reload_impact(_spark(lines).read.parquet(weights_path), requests)


def search_index_lines(
    lines: DataFrame, words: Iterable[str], results_path: str, ranking_path: str, limit: int | None = None
) -> DataFrame:
    """Answer one query straight from raw index lines and write both result files.

    Writes ``doc<TAB>score`` lines to ``results_path`` and the single ranking
    line to ``ranking_path``; returns the ranked hits ``doc, score, rank``.
    Only the lines of the query's words are chosen and exploded. ``limit`` keeps
    the best hits only.
    """
    distinct = se.query_words(words)
    parsed = il.parse_index_lines(il.lines_of_terms(lines, distinct))
    postings = il.chosen_postings(il.latest_lines(parsed, distinct))
    ranked = se.search(ix.weigh_postings(postings), distinct, limit)
    write_scores_text(ranked, results_path)
    write_ranking_text(sl.ranking_line(ranked), ranking_path)
    return ranked


def rank_saved_scores(lines: DataFrame, ranking_path: str) -> DataFrame:
    """Rank saved score lines without searching again; write the ranking line.

    Returns ``doc, score, rank``: rejected lines are left out and each doc's
    newest valid score counts.
    """
    ranked = sl.rank_scores(sl.latest_score_per_doc(sl.parse_score_lines(lines)))
    write_ranking_text(sl.ranking_line(ranked), ranking_path)
    return ranked


def answer_requests(weighted: DataFrame, requests: DataFrame, out_path: str, limit: int | None = None) -> DataFrame:
    """Answer a table of requests in one job and write the hits as a table.

    The hits ``query_id, doc, score, rank`` are written in the order the
    ranking produced them (by request, then rank), replacing earlier output.
    ``limit`` keeps the best hits of each request only. The copies of a hit that
    many requests share take almost no space, see ``write_hits``.
    """
    write_hits(se.search_batch(weighted, requests, limit), out_path)
    return _spark(weighted).read.parquet(out_path)
