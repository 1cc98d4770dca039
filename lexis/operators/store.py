"""The term store: a versioned table of cells keyed by term.

A term's row holds one ``df`` cell (qualifier ``value``) and one ``tf`` cell per
document (qualifier = document name), and each load writes a new version of
every cell it touches, stamped with ``written_at``. Reading the store means
keeping the newest version of each cell and decoding tf and df cells into
postings. Reloads either merge a batch into the store (new cells overwrite,
untouched ones survive) or replace whole terms.

Every aggregate here is keyed by (term, family, qualifier) or (term, doc), and
joins on ``term`` alone spread a term's postings over several tasks when it has
very many, so a hot term never meets in one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexis.functions.lines import holds_separator, is_number, try_double
from lexis.operators.skew import join_per_key

TF_FAMILY = "tf"
DF_FAMILY = "df"
DF_QUALIFIER = "value"

CELL_PROBLEMS = (
    "tf not numeric",
    "df missing",
    "df not numeric",
    "df not positive",
    "blank term",
    "name not writable",
)


def current_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every cell.

    ``term, family, qualifier, value, written_at, versions``: value and time of
    the cell's latest version; ``versions`` counts distinct write times
    (identical rows are one version). Keys compare exactly. Copies of a version
    are folded first (partial aggregation keeps that cheap), then the newest
    version of each cell is kept; both aggregates are keyed by the document
    name as well as the term, so the hot term is spread over many tasks.
    """
    keys = ["term", "family", "qualifier"]
    versions = cells.groupBy(*keys, "written_at").agg(F.max("value").alias("value"))
    return versions.groupBy(*keys).agg(
        F.max_by("value", "written_at").alias("value"),
        F.max("written_at").alias("written_at"),
        F.count(F.lit(1)).alias("versions"),
    )


def _df_cells(current: DataFrame) -> DataFrame:
    return current.where(
        (F.col("family") == DF_FAMILY) & (F.col("qualifier") == DF_QUALIFIER)
    ).select("term", F.col("value").alias("df_value"))


def store_postings(current: DataFrame) -> DataFrame:
    """Decode current cells into postings ``term, doc, tf, df`` (doubles).

    One row per current tf cell with a numeric value; df is the term's current
    df cell as a number, null when it is missing or not numeric. df is taken as
    stored, never recounted.
    """
    tf = current.where((F.col("family") == TF_FAMILY) & is_number("value")).select(
        "term", F.col("qualifier").alias("doc"), try_double("value").alias("tf")
    )
    dfs = _df_cells(current).select(
        "term", F.when(is_number("df_value"), try_double("df_value")).alias("df")
    )
    # Per term: its stored df and how many tf cells it has, so hot terms can be salted.
    sizes = tf.groupBy("term").agg(F.count(F.lit(1)).alias("_cells"))
    per_term = sizes.join(dfs, "term", "left")
    joined = join_per_key(tf, per_term, "term", size="_cells", spread_by="doc", how="left")
    return joined.select("term", "doc", "tf", "df")


def lookup_terms(cells: DataFrame, words: Iterable[str]) -> DataFrame:
    """Current postings of a few terms, reading no other term.

    The term filter is applied to the raw cells, so it reaches the Parquet scan
    as a pushed ``In`` filter before any aggregate.
    """
    wanted = sorted(set(words))
    return store_postings(current_cells(cells.where(F.col("term").isin(wanted))))


def weigh_store_postings(postings: DataFrame) -> DataFrame:
    """Add ``weight = tf / df``; null (never an error or infinity) when df is null or 0."""
    return postings.withColumn("weight", F.try_divide(F.col("tf"), F.col("df")))


def searchable(weighted: DataFrame) -> DataFrame:
    """Weighted postings that a search can score: a positive df."""
    return weighted.where(F.col("df") > 0)


def _as_timestamp(written_at: _dt.datetime | str):
    """A timestamp literal for an instant; naive times and text are taken as UTC."""
    if isinstance(written_at, str):
        written_at = _dt.datetime.fromisoformat(written_at)
    if written_at.tzinfo is None:
        written_at = written_at.replace(tzinfo=_dt.timezone.utc)
    micros = round(written_at.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def postings_to_cells(postings: DataFrame, written_at: _dt.datetime | str) -> DataFrame:
    """Cells of an index: per term one df cell, per posting one tf cell.

    Values are the integers as decimal text; every cell gets ``written_at``.
    The df side is one row per term and is produced by a partial aggregate.
    """
    ts = _as_timestamp(written_at)
    tf = postings.select(
        "term",
        F.lit(TF_FAMILY).alias("family"),
        F.col("doc").cast("string").alias("qualifier"),
        F.col("tf").cast("long").cast("string").alias("value"),
    )
    dfs = postings.groupBy("term").agg(F.max("df").alias("df")).select(
        "term",
        F.lit(DF_FAMILY).alias("family"),
        F.lit(DF_QUALIFIER).alias("qualifier"),
        F.col("df").cast("long").cast("string").alias("value"),
    )
    return tf.unionByName(dfs).withColumn("written_at", ts)


def lines_to_cells(latest: DataFrame, written_at: _dt.datetime | str) -> DataFrame:
    """Cells of the current index lines, values as written in the line.

    ``latest`` is the current line per term parsed as text (``term``, ``df``
    and ``postings`` of ``doc``, ``tf`` strings): one df cell per term and one
    tf cell per doc.
    """
    ts = _as_timestamp(written_at)
    dfs = latest.select(
        "term",
        F.lit(DF_FAMILY).alias("family"),
        F.lit(DF_QUALIFIER).alias("qualifier"),
        F.col("df").alias("value"),
    )
    exploded = latest.select("term", F.inline_outer("postings")).where(F.col("doc").isNotNull())
    tf = exploded.select(
        "term", F.lit(TF_FAMILY).alias("family"), F.col("doc").alias("qualifier"), F.col("tf").alias("value")
    )
    return dfs.unionByName(tf).withColumn("written_at", ts)


def df_mismatch(current: DataFrame) -> DataFrame:
    """Terms whose stored df is missing, unusable or differs from their tf cells.

    ``term, df_value, df, tf_cells``: ``df_value`` is the current df cell's text,
    ``df`` its number (null unless numeric), ``tf_cells`` the number of current
    tf cells with a numeric value. One aggregate per term; no join.
    """
    is_df = (F.col("family") == DF_FAMILY) & (F.col("qualifier") == DF_QUALIFIER)
    per_term = current.groupBy("term").agg(
        F.max(F.when(is_df, F.col("value"))).alias("df_value"),
        F.count(F.when((F.col("family") == TF_FAMILY) & is_number("value"), 1)).alias("tf_cells"),
    )
    df_num = F.when(is_number("df_value"), try_double("df_value"))
    flagged = per_term.select("term", "df_value", df_num.alias("df"), "tf_cells")
    return flagged.where(
        F.col("df").isNull() | (F.col("df") <= 0) | (F.col("df") != F.col("tf_cells").cast("double"))
    )


def cell_problems(current: DataFrame) -> DataFrame:
    """Validation report: per problem, the number of distinct terms affected.

    Problems: tf not numeric, df missing, df not numeric, df not positive,
    blank term (only white space), name not writable (a tf qualifier holding
    white space or a comma). A term can count under several problems.
    """
    is_tf = F.col("family") == TF_FAMILY
    is_df = (F.col("family") == DF_FAMILY) & (F.col("qualifier") == DF_QUALIFIER)
    per_term = current.groupBy("term").agg(
        F.max(F.when(is_tf & ~is_number("value"), 1).otherwise(0)).alias("tf not numeric"),
        F.max(F.when(is_df, 1).otherwise(0)).alias("_has_df"),
        F.max(F.when(is_df & ~is_number("value"), 1).otherwise(0)).alias("df not numeric"),
        F.max(F.when(is_df & is_number("value") & (try_double("value") <= 0), 1).otherwise(0)).alias(
            "df not positive"
        ),
        F.max(F.when(is_tf & holds_separator("qualifier"), 1).otherwise(0)).alias("name not writable"),
    )
    per_term = per_term.withColumn("df missing", 1 - F.col("_has_df")).withColumn(
        "blank term", F.when(F.col("term").rlike(r"^[ \t\n\r\f]*$"), 1).otherwise(0)
    )
    stack = ", ".join(f"'{p}', `{p}`" for p in CELL_PROBLEMS)
    long_form = per_term.selectExpr(f"stack({len(CELL_PROBLEMS)}, {stack}) as (problem, flag)")
    return (
        long_form.where(F.col("flag") == 1)
        .groupBy("problem")
        .agg(F.count(F.lit(1)).alias("terms"))
    )


def store_loads(cells: DataFrame) -> DataFrame:
    """Every load of the store: ``started_at, ended_at, terms, cells, current_terms, current_cells``.

    A load begins where a write time lies more than an hour after the one
    before it. Times within one clock hour never do, so loads are found from
    the first and last time of each hour, however many cells were written.
    """
    hour = F.floor(F.unix_micros("written_at") / F.lit(3_600_000_000)).alias("_hour")
    hours = cells.groupBy(hour).agg(F.min("written_at").alias("_from"), F.max("written_at").alias("_to"))
    # One row per hour in which anything was written.
    in_order = Window.orderBy("_hour")
    gap = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(in_order))
    begins = hours.withColumn("_begins", F.when(gap <= 3_600_000_000, 0).otherwise(1))
    numbered = begins.withColumn("_load", F.sum("_begins").over(in_order))
    loads = numbered.groupBy("_load").agg(F.min("_from").alias("started_at"), F.max("_to").alias("ended_at"))

    keys = ["term", "family", "qualifier"]
    written = cells.select(*keys, hour).distinct().join(numbered.select("_hour", "_load"), "_hour")
    versions = written.select(*keys, "_load").distinct()
    newest = F.max("_load").over(Window.partitionBy(*keys))
    per_term = versions.withColumn("_current", (F.col("_load") == newest).cast("long")).groupBy("_load", "term").agg(
        F.count(F.lit(1)).alias("_cells"), F.sum("_current").alias("_current")
    )
    counts = per_term.groupBy("_load").agg(
        F.count(F.lit(1)).alias("terms"),
        F.sum("_cells").alias("cells"),
        F.count(F.when(F.col("_current") > 0, 1)).alias("current_terms"),
        F.sum("_current").alias("current_cells"),
    )
    return loads.join(counts, "_load").select(
        "started_at", "ended_at", "terms", "cells", "current_terms", "current_cells"
    )


def with_batch_df(old: DataFrame, batch_terms: DataFrame) -> DataFrame:
    """Old postings plus ``batch_df``: the df that a batch gives their term, null without a line for it."""
    sizes = old.groupBy("term").agg(F.count(F.lit(1)).alias("_postings"))
    per_term = batch_terms.select("term", F.col("df").alias("batch_df")).join(sizes, "term")
    return join_per_key(old, per_term, "term", size="_postings", spread_by="doc", how="left").drop("_postings")


def upsert(
    old: DataFrame, batch_postings: DataFrame, batch_terms: DataFrame, mode: str = "merge"
) -> DataFrame:
    """Load a batch of postings into a store of postings: ``term, doc, tf, df``.

    ``batch_terms`` (``term, df``) lists every term the batch carries a line
    for, even one without postings; ``batch_postings`` carry their line's df.

    - ``merge``: a batch posting overwrites the old (term, doc); old postings the
      batch does not mention survive; every batch term takes the batch df.
    - ``replace``: a batch term's old postings all vanish and only the batch's
      postings remain; other terms keep their rows.

    Loading the same batch twice gives the same rows as loading it once.
    """
    if mode not in ("merge", "replace"):
        raise ValueError("mode must be 'merge' or 'replace'")
    old = with_batch_df(old, batch_terms)
    if mode == "replace":
        kept = old.where(F.col("batch_df").isNull()).select("term", "doc", "tf", "df")
        return kept.unionByName(batch_postings.select("term", "doc", "tf", "df"))
    o = old.select("term", "doc", F.col("tf").alias("_old_tf"), F.coalesce("batch_df", "df").alias("_old_df"))
    b = batch_postings.select("term", "doc", F.col("tf").alias("_new_tf"), F.col("df").alias("_new_df"))
    return o.join(b, ["term", "doc"], "full_outer").select(
        "term", "doc", F.coalesce("_new_tf", "_old_tf").alias("tf"), F.coalesce("_new_df", "_old_df").alias("df")
    )


def reload_weights(old: DataFrame, batch_postings: DataFrame, batch_terms: DataFrame) -> DataFrame:
    """Weights before a load and after either kind of load: ``term, doc, now, merge, replace``.

    One row per posting that a search can score in at least one of the three
    stores; a weight is null where that store lacks the posting or a positive df.
    """
    o = with_batch_df(old, batch_terms).select(
        "term", "doc", F.col("tf").alias("_old_tf"), F.col("df").alias("_old_df"), "batch_df"
    )
    b = batch_postings.select("term", "doc", F.col("tf").alias("_new_tf"), F.col("df").alias("_new_df"))
    both = o.join(b, ["term", "doc"], "full_outer")

    def weight(tf, df):
        return F.when(df > 0, F.try_divide(tf, df))

    now = weight(F.col("_old_tf"), F.col("_old_df"))
    new = weight(F.col("_new_tf"), F.col("_new_df"))
    survives = F.col("_new_tf").isNull()
    weights = both.select(
        "term",
        "doc",
        now.alias("now"),
        F.when(survives, weight(F.col("_old_tf"), F.coalesce("batch_df", "_old_df"))).otherwise(new).alias("merge"),
        F.when(survives & F.col("batch_df").isNull(), now).otherwise(new).alias("replace"),
    )
    return weights.where(F.coalesce("now", "merge", "replace").isNotNull())


def reload_preview(old: DataFrame, batch_postings: DataFrame, batch_terms: DataFrame) -> DataFrame:
    """Per batch term, what a load would do: ``added, changed, unchanged, kept``,
    plus ``old_df`` and ``new_df``.

    Old postings of terms outside the batch are dropped first; the counts
    come from one aggregate per term.
    """
    terms = batch_terms.select("term", F.col("df").alias("new_df"))
    old_in_batch = with_batch_df(old, batch_terms).where(F.col("batch_df").isNotNull())
    o = old_in_batch.select("term", "doc", F.col("tf").alias("_old_tf"), F.col("df").alias("_old_df"))
    b = batch_postings.select("term", "doc", F.col("tf").alias("_new_tf"))
    both = o.join(b, ["term", "doc"], "full_outer")
    in_old = F.col("_old_tf").isNotNull()
    in_new = F.col("_new_tf").isNotNull()
    counts = both.groupBy("term").agg(
        F.count(F.when(in_new & ~in_old, 1)).alias("added"),
        F.count(F.when(in_new & in_old & (F.col("_new_tf") != F.col("_old_tf")), 1)).alias("changed"),
        F.count(F.when(in_new & in_old & (F.col("_new_tf") == F.col("_old_tf")), 1)).alias("unchanged"),
        F.count(F.when(in_old & ~in_new, 1)).alias("kept"),
        F.max("_old_df").alias("old_df"),
    )
    joined = terms.join(counts, "term", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "term",
        F.coalesce("added", zero).alias("added"),
        F.coalesce("changed", zero).alias("changed"),
        F.coalesce("unchanged", zero).alias("unchanged"),
        F.coalesce("kept", zero).alias("kept"),
        "old_df",
        "new_df",
    )
