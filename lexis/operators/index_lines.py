"""The exported text index: parsing raw lines, validation, and choosing the
current line of each term.

A line is ``term<ws>doc-tf,doc-tf,...,df``. Lines are parsed in place (one row
per line, no shuffle) into ``term, postings array<struct<doc, tf>>, df`` with a
``reject_reason`` for lines that cannot be read. Of the valid lines of a term
only the one with the largest ``line_id`` counts, and within it the last
posting of each document.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexis.functions.lines import POSTING_PATTERN, fields_of, is_number, try_double

BLANK_TERM = " "
# Reasons a line is rejected, in the order the checks run.
REJECT_REASONS = ("empty", "df not numeric", "df not positive", "bad posting")

POSTINGS_TYPE = "array<struct<doc:string,tf:double>>"
POSTINGS_TEXT_TYPE = "array<struct<doc:string,tf:string>>"


def _term_and_listing(fields: Column) -> tuple[Column, Column]:
    """The term of a line and its posting list, from the line's fields."""
    single = F.size(fields) == 1
    return (
        F.when(single, F.lit(BLANK_TERM)).otherwise(F.get(fields, 0)),
        F.when(single, F.get(fields, 0)).otherwise(F.get(fields, 1)),
    )


def lines_of_terms(lines: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Raw lines of a few terms, found without parsing any posting list."""
    return lines.where(_term_and_listing(fields_of("line"))[0].isin(sorted(set(terms))))


def parse_index_lines(lines: DataFrame, as_text: bool = False) -> DataFrame:
    """``line_id, term, postings, df, reject_reason``, one row per input line.

    White space at both ends is ignored and only the first two fields are
    read. A single field is the posting list of the blank term ``" "``.
    Trailing commas are dropped; the last comma-separated item is df, the
    others are postings, each ``name-tf`` where tf is the number after the
    first hyphen that leaves a well-formed number. Reasons, first failure
    wins: ``empty``, ``df not numeric``, ``df not positive``, ``bad posting``.
    Rejected rows have null term, postings and df. With ``as_text`` the tf
    and df values stay the text written in the line instead of doubles.
    """
    fields = fields_of("line")
    n_fields = F.size(fields)
    term, listing = _term_and_listing(fields)
    items = F.split(F.regexp_replace(listing, ",+$", ""), ",", -1)

    staged = lines.select(
        "line_id",
        n_fields.alias("_n"),
        term.alias("_term"),
        F.element_at(items, -1).alias("_df_text"),
        F.slice(items, 1, F.size(items) - 1).alias("_items"),
    )
    df_value = try_double(F.col("_df_text"))
    well_formed = F.forall("_items", lambda x: x.rlike(POSTING_PATTERN))
    reason = (
        F.when(F.col("_n") == 0, F.lit("empty"))
        .when(~is_number("_df_text"), F.lit("df not numeric"))
        .when(df_value <= 0, F.lit("df not positive"))
        .when(~well_formed, F.lit("bad posting"))
    )
    def tf_of(x):
        text = F.regexp_extract(x, POSTING_PATTERN, 2)
        return text if as_text else try_double(text)

    postings = F.transform(
        "_items",
        lambda x: F.struct(F.regexp_extract(x, POSTING_PATTERN, 1).alias("doc"), tf_of(x).alias("tf")),
    )
    df_out = F.col("_df_text") if as_text else df_value
    parsed = staged.select("line_id", reason.alias("reject_reason"), "_term", "_items", df_out.alias("_df"))
    valid = F.col("reject_reason").isNull()
    postings_type = POSTINGS_TEXT_TYPE if as_text else POSTINGS_TYPE
    return parsed.select(
        "line_id",
        F.when(valid, F.col("_term")).alias("term"),
        F.when(valid, postings).cast(postings_type).alias("postings"),
        F.when(valid, F.col("_df")).alias("df"),
        "reject_reason",
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines without a reject reason."""
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_lines(parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """Quarantine rows ``line_id, line, reject_reason`` for lines that failed parsing."""
    bad = parsed.where(F.col("reject_reason").isNotNull()).select("line_id", "reject_reason")
    return lines.select("line_id", "line").join(bad, "line_id")


def line_rejects(parsed: DataFrame) -> DataFrame:
    """Validation report: per reject reason, the number of lines and the first line_id."""
    return (
        parsed.where(F.col("reject_reason").isNotNull())
        .groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("first_line_id"))
    )


def explode_lines(parsed: DataFrame) -> DataFrame:
    """One row per posting of every valid line: ``line_id, pos, term, doc, tf, df``.

    ``pos`` is the 1-based position in the line; repeated docs and repeated
    lines stay repeated.
    """
    exploded = valid_lines(parsed).select(
        "line_id", "term", "df", F.posexplode_outer("postings").alias("_pos", "_p")
    )
    return exploded.where(F.col("_pos").isNotNull()).select(
        "line_id",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        "term",
        F.col("_p.doc").alias("doc"),
        F.col("_p.tf").alias("tf"),
        "df",
    )


def keep_last_posting_per_doc(df: DataFrame, column: str = "postings") -> DataFrame:
    """Replace a postings array by its last posting of each doc, in doc order.

    Done in place on each row's array (sort by doc and by position descending,
    then keep the first item of each doc), so no shuffle is needed. The sorted
    array is projected once and then filtered by index.
    """
    keyed = F.transform(
        column, lambda p, i: F.struct(p["doc"].alias("doc"), (-i).alias("neg_pos"), p["tf"].alias("tf"))
    )
    staged = df.withColumn("_sorted", F.array_sort(keyed))
    arr = F.col("_sorted")
    kept = F.filter(arr, lambda x, i: (i == 0) | (F.get(arr, i - 1)["doc"] != x["doc"]))
    last = F.transform(kept, lambda x: F.struct(x["doc"].alias("doc"), x["tf"].alias("tf")))
    return staged.withColumn(column, last).drop("_sorted")


def latest_lines(parsed: DataFrame, terms: Iterable[str] | None = None) -> DataFrame:
    """The current line of every term: ``term, line_id, df, postings, lines``.

    Among a term's valid lines the largest ``line_id`` wins, even if it has
    no postings; ``lines`` counts the term's valid lines. Within the winner the
    last posting of each doc is kept. Only ids travel through the aggregate;
    the posting arrays are matched back by ``line_id``. ``terms`` restricts the
    work to those terms.
    """
    valid = valid_lines(parsed)
    if terms is not None:
        valid = valid.where(F.col("term").isin(sorted(set(terms))))
    newest = valid.groupBy("term").agg(
        F.max("line_id").alias("line_id"), F.count(F.lit(1)).alias("lines")
    )
    chosen = valid.join(newest.select("line_id", "lines"), "line_id")
    return keep_last_posting_per_doc(chosen).select("term", "line_id", "df", "postings", "lines")


def latest_line_per_term(parsed: DataFrame) -> DataFrame:
    """Report of the current line per term: ``term, line_id, df, postings, lines``.

    ``postings`` is the number of distinct docs of the chosen line.
    """
    return latest_lines(parsed).select(
        "term", "line_id", "df", F.size("postings").cast("long").alias("postings"), "lines"
    )


def chosen_postings(latest: DataFrame) -> DataFrame:
    """The postings of the current lines: ``term, doc, tf, df`` (doubles as parsed)."""
    # The outer form keeps Spark from inferring a size filter below this point,
    # which would re-evaluate the in-place posting sort once per posting.
    exploded = latest.select("term", "df", F.inline_outer("postings"))
    return exploded.where(F.col("doc").isNotNull()).select("term", "doc", "tf", "df")


def chosen_terms(latest: DataFrame) -> DataFrame:
    """Terms that have a current line, with that line's df: ``term, df``."""
    return latest.select("term", "df")


def filter_lines(parsed: DataFrame, words: Iterable[str]) -> DataFrame:
    """Valid lines whose term is one of ``words`` (exact match), older lines included.

    ``line_id, term, df, postings`` where ``postings`` counts the line's items.
    """
    wanted = sorted(set(words))
    return (
        valid_lines(parsed)
        .where(F.col("term").isin(wanted))
        .select("line_id", "term", "df", F.size("postings").cast("long").alias("postings"))
    )
