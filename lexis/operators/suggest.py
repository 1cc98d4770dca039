"""Stored terms that resemble a mistyped word.

Two words within two edits of each other are equal once at most two characters
are left out of each. Joining on what is left finds them without comparing every
word with every term. Long words would leave out too many pairs of characters:
they are cut into three pieces, one of which two edits cannot touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexis.functions.text import fold_case

MOST_EDITS = 2
LONG_TERM = 32


def _shorter(words: Column) -> Column:
    """All words with one character left out."""
    places = lambda word: F.when(F.length(word) > 0, F.sequence(F.lit(0), F.length(word) - 1)).otherwise(F.array().cast("array<int>"))
    without = lambda word: F.transform(places(word), lambda i: F.concat(F.substring(word, F.lit(1), i), F.substring(word, i + 2, F.length(word))))
    return F.array_distinct(F.flatten(F.transform(words, without)))


def _deletions(word: Column) -> Column:
    once = _shorter(F.array(word))
    return F.transform(F.array_distinct(F.concat(F.array(word), once, _shorter(once))), lambda left: F.concat(F.lit("-"), left))


def _piece(word: Column, size: Column, number: int, shift: int = 0) -> Column:
    """A key for one third of a term of ``size`` characters, looked up ``shift`` characters later."""
    start, end = F.floor(size * number / 3), F.floor(size * (number + 1) / 3)
    return F.concat_ws(":", size.cast("string"), F.lit(number), F.substring(word, (start + shift + 1).cast("int"), (end - start).cast("int")))


def _term_keys(term: Column) -> Column:
    return F.when(F.length(term) <= LONG_TERM, _deletions(term)).otherwise(F.array(*(_piece(term, F.length(term), k) for k in range(3))))


def _word_keys(word: Column) -> Column:
    edits = range(-MOST_EDITS, MOST_EDITS + 1)
    pieces = F.array(*(_piece(word, F.length(word) + longer, k, shift) for longer in edits for k in range(3) for shift in edits))
    none = F.array().cast("array<string>")
    short = F.when(F.length(word) <= LONG_TERM + MOST_EDITS, _deletions(word)).otherwise(none)
    return F.concat(short, F.when(F.length(word) > LONG_TERM - MOST_EDITS, F.array_distinct(pieces)).otherwise(none))


def suggest_words(words: DataFrame, terms: DataFrame) -> DataFrame:
    """The closest term for every row of ``words`` (distinct ``word``): word, suggestion, distance.

    ``terms`` is ``term, df``. Distances count edits of characters after lower-casing; ties go to the larger df, then
    to the smaller term. Without a term within ``MOST_EDITS`` both are null.
    """
    best = F.min(F.struct((-F.col("df")).alias("less_df"), "term")).alias("best")
    folded_terms = terms.where(F.length(F.trim("term")) > 0).groupBy(fold_case(F.col("term")).alias("folded_term")).agg(best)
    folded_words = words.select(fold_case(F.col("word")).alias("folded_word")).distinct()
    left = folded_words.select("folded_word", F.explode(_word_keys(F.col("folded_word"))).alias("key"))
    right = folded_terms.select("folded_term", F.explode(_term_keys(F.col("folded_term"))).alias("key"))
    met = left.join(right, "key").select("folded_word", "folded_term").distinct()
    near = met.withColumn("distance", F.levenshtein("folded_word", "folded_term")).where(F.col("distance") <= MOST_EDITS)
    closest = near.join(folded_terms, "folded_term").groupBy("folded_word").agg(F.min(F.struct("distance", "best")).alias("found"))
    keyed = words.withColumn("folded_word", fold_case(F.col("word")))
    return keyed.join(closest, "folded_word", "left").select("word", F.col("found.best.term").alias("suggestion"), F.col("found.distance").alias("distance"))
