"""Tokenising text into terms.

A term is a maximal run of Unicode letters, marks and digits (general categories
L, M and N) taken from the lower-cased text. Lower-casing is the JVM's
locale-independent full Unicode mapping, so a capital sigma at the end of a word
becomes a final sigma and a dotted capital I becomes i plus a combining dot.
Nothing is normalised or stemmed and there are no stop words: composed and
decomposed accents give different terms, and digits alone are terms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode letters, marks and digits (Java regex syntax).
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


# Capitals that a Turkish, Azeri or Lithuanian JVM lower-cases in its own way, and their default small letters.
LOCAL_CAPITALS, SMALL_LETTERS = "IJĮÌÍĨ", "ijįìíĩ"


def fold_case(text: Column) -> Column:
    """``text`` lower-cased by the full default mapping of Unicode, whatever the JVM's locale.

    The test for the locale is a constant, so in other locales it costs nothing.
    """
    by_hand = F.translate(F.replace(text, F.lit("İ"), F.lit("i\u0307")), LOCAL_CAPITALS, SMALL_LETTERS)
    return F.lower(F.when(F.lower(F.lit(LOCAL_CAPITALS)) == SMALL_LETTERS, text).otherwise(by_hand))


def terms_of(text: Column | str, pattern: str = TERM_PATTERN, fold: bool = True) -> Column:
    """Array of the terms of ``text`` in text order, repeats included.

    A null text gives a null array, which explodes to no rows.
    """
    col = F.col(text) if isinstance(text, str) else text
    source = fold_case(col) if fold else col
    return F.regexp_extract_all(source, F.lit(pattern), 0)
