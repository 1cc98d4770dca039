"""From a corpus (``doc, text``) to postings, weights and corpus statistics.

Postings are flat: one row per (term, doc) with ``tf`` (occurrences of the term
in the doc) and ``df`` (documents holding the term). The flat form is the one
that scales; the nested form (one row per term with its whole posting list)
exists only for export.

Every document is one row, so per-document work (tokenising, distinct terms,
token counts) needs no shuffle. Counts are partially aggregated inside each task
before any exchange, and ``df`` is joined back to the postings by ``term``, where
adaptive execution splits the partitions of very common terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexis.functions.text import TERM_PATTERN, terms_of
from lexis.operators.ranking import top_rows
from lexis.operators.skew import join_per_key


def corpus_from_files(corpus_files: DataFrame) -> DataFrame:
    """The corpus of a ``corpus_files`` table: ``doc`` is the path, ``text`` the content."""
    return corpus_files.select(F.col("path").alias("doc"), F.col("text"))


def term_frequencies(corpus: DataFrame, pattern: str = TERM_PATTERN, fold_case: bool = True) -> DataFrame:
    """``term, doc, tf``: occurrences of each term in each document.

    Documents without terms add nothing; identical texts under different ids
    give separate rows. The outer explode keeps Spark from inferring a
    ``size(terms) > 0`` filter, which would tokenise every text twice.
    """
    tokens = corpus.select("doc", F.explode_outer(terms_of("text", pattern, fold_case)).alias("term"))
    return tokens.where(F.col("term").isNotNull()).groupBy("term", "doc").agg(F.count(F.lit(1)).alias("tf"))


def document_frequencies(tf: DataFrame) -> DataFrame:
    """``term, df`` from postings: the number of documents holding each term.

    Counting the postings with ``tf > 0`` (all of them) rather than rows keeps
    the tf aggregate intact in this branch, so the plan that joins df back to
    the postings reuses one tokenising shuffle for both sides instead of
    tokenising every text twice.
    """
    return tf.groupBy("term").agg(F.count(F.when(F.col("tf") > 0, 1)).alias("df"))


def corpus_document_frequencies(
    corpus: DataFrame, pattern: str = TERM_PATTERN, fold_case: bool = True
) -> DataFrame:
    """``term, df`` straight from the corpus, without building postings.

    Each document is one row, so its distinct terms are found in place and only
    per-task partial counts per term are shuffled. This is exact and much
    cheaper than counting distinct (term, doc) pairs.
    """
    distinct_terms = F.array_distinct(terms_of("text", pattern, fold_case))
    return (
        corpus.select(F.explode_outer(distinct_terms).alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )


def attach_df(tf: DataFrame, df: DataFrame) -> DataFrame:
    """Postings ``term, doc, tf, df``: each posting with its term's df.

    df is the term's number of postings, so terms held by very many documents
    are known in advance and their postings are salted over several tasks.
    """
    return join_per_key(tf, df, "term", size="df", spread_by="doc").select("term", "doc", "tf", "df")


def build_index(corpus: DataFrame, pattern: str = TERM_PATTERN, fold_case: bool = True) -> DataFrame:
    """The inverted index as flat postings ``term, doc, tf, df``."""
    tf = term_frequencies(corpus, pattern, fold_case)
    return attach_df(tf, document_frequencies(tf))


def nest_postings(postings: DataFrame) -> DataFrame:
    """Nested index ``term, postings array<struct<doc, tf>>, df`` for export.

    A term's whole posting list becomes one value, so this is an interchange
    format only; searches use the flat postings.
    """
    return postings.groupBy("term").agg(
        F.array_sort(F.collect_list(F.struct("doc", "tf"))).alias("postings"),
        F.count(F.lit(1)).alias("df"),
    )


def weigh_postings(postings: DataFrame) -> DataFrame:
    """Add ``weight = tf / df`` in double precision; null when df is null or zero."""
    return postings.withColumn("weight", F.try_divide(F.col("tf").cast("double"), F.col("df").cast("double")))


def tf_idf_log(postings: DataFrame, n_docs: int) -> DataFrame:
    """Add the textbook ``weight = tf * ln(n_docs / df)``.

    ``n_docs`` is the corpus size including documents without terms. A term
    held by every document weighs 0. An empty corpus has no postings to weigh.
    """
    if n_docs < 0:
        raise ValueError("n_docs must not be negative")
    ratio = F.lit(float(n_docs)) / F.col("df").cast("double")
    return postings.withColumn("weight", F.col("tf").cast("double") * F.log(ratio))


def corpus_size(corpus: DataFrame) -> int:
    """Number of documents of a corpus (one scalar to the driver)."""
    return corpus.count()


def term_statistics(postings: DataFrame) -> DataFrame:
    """Per term: ``df``, total ``occurrences`` and the largest tf in one document."""
    return postings.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.sum("tf").alias("occurrences"),
        F.max("tf").alias("max_tf"),
    )


def document_term_counts(corpus: DataFrame, pattern: str = TERM_PATTERN, fold_case: bool = True) -> DataFrame:
    """Per document: ``tokens`` (term occurrences) and ``terms`` (distinct terms).

    Computed in place per row, with no shuffle; documents without terms get 0, 0.
    """
    terms = terms_of("text", pattern, fold_case)
    return corpus.select(
        "doc",
        F.size(terms).cast("long").alias("tokens"),
        F.size(F.array_distinct(terms)).cast("long").alias("terms"),
    )


def corpus_summary(corpus: DataFrame, pattern: str = TERM_PATTERN, fold_case: bool = True) -> DataFrame:
    """One row: documents, empty_documents, tokens, terms, postings, top_term, top_df.

    The text is tokenised once. Each document's distinct terms are exploded
    with the document's token count riding on its first term (a document
    without terms gives one row with a null term), then a partial aggregate per
    term and one global aggregate give every figure, with no join. Ties for the
    top term go to the smallest term in binary order.
    """
    terms = terms_of("text", pattern, fold_case)
    per_doc = corpus.select(F.size(terms).cast("long").alias("_tokens"), F.array_distinct(terms).alias("_distinct"))
    rows = per_doc.select("_tokens", F.posexplode_outer("_distinct").alias("_pos", "term"))
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    per_term = rows.groupBy("term").agg(
        F.count("term").alias("df"),
        F.count(F.when(first, 1)).alias("_docs"),
        F.sum(F.when(first, F.col("_tokens")).otherwise(0)).alias("_tokens"),
    )
    top = F.min(F.when(F.col("term").isNotNull(), F.struct((-F.col("df")).alias("neg_df"), F.col("term").alias("term"))))
    summary = per_term.agg(
        F.coalesce(F.sum("_docs"), F.lit(0)).cast("long").alias("documents"),
        F.coalesce(F.sum(F.when(F.col("term").isNull(), F.col("_docs"))), F.lit(0)).cast("long").alias(
            "empty_documents"
        ),
        F.coalesce(F.sum("_tokens"), F.lit(0)).cast("long").alias("tokens"),
        F.count("term").alias("terms"),
        F.coalesce(F.sum("df"), F.lit(0)).cast("long").alias("postings"),
        top.alias("_top"),
    )
    return summary.select(
        "documents",
        "empty_documents",
        "tokens",
        "terms",
        "postings",
        F.col("_top.term").alias("top_term"),
        (-F.col("_top.neg_df")).alias("top_df"),
    )


def top_terms_by_df(dfs: DataFrame, k: int) -> DataFrame:
    """The ``k`` terms with the largest df (ties by term), with ``rank`` from 1."""
    order = [F.col("df").desc(), F.col("term").asc()]
    return top_rows(dfs, order, k).select("term", "df", "rank")


def top_terms_per_document(weighted: DataFrame, k: int) -> DataFrame:
    """Each document's ``k`` highest-weighted terms: ``doc, rank, term, weight``.

    A per-document window whose row limit Spark pushes below the shuffle
    (WindowGroupLimit), so each task ships at most ``k`` rows per document.
    """
    from pyspark.sql import Window

    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy("doc").orderBy(F.col("weight").desc(), F.col("term").asc())
    ranked = weighted.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("doc", F.col("rank").cast("int").alias("rank"), "term", "weight")


def approximate_document_frequencies(
    corpus: DataFrame, pattern: str = TERM_PATTERN, fold_case: bool = True
) -> DataFrame:
    """``term, df_estimate`` for every term, within any relative error bound.

    The cheap path to document frequencies does not need a sketch: every
    document is one row, so its distinct terms are known in place and the only
    shuffle carries one partial counter per term and task. That costs less than
    a cardinality sketch per term (a dense HyperLogLog holds kilobytes per
    group) and its error is zero, which meets any stated bound.
    """
    return corpus_document_frequencies(corpus, pattern, fold_case).select(
        "term", F.col("df").alias("df_estimate")
    )


def approximate_top_terms(dfs_estimate: DataFrame, k: int) -> DataFrame:
    """The ``k`` terms with the largest estimated df: ``term, df_estimate, rank``."""
    order = [F.col("df_estimate").desc(), F.col("term").asc()]
    return top_rows(dfs_estimate, order, k).select("term", "df_estimate", "rank")


def explode_postings(index: DataFrame) -> DataFrame:
    """Flat postings ``term, doc, tf, df`` from a nested index (one row per term)."""
    exploded = index.select("term", "df", F.inline_outer("postings"))
    return exploded.where(F.col("doc").isNotNull()).select("term", "doc", "tf", "df")
