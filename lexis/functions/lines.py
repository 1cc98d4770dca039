"""Expressions for the two text interchange formats.

An index line is ``term<ws>doc-tf,doc-tf,...,df`` and a score line is
``doc<ws>score``. White space is space, tab, CR, LF and FF; a line is split on
runs of it after ignoring it at both ends, and only the first fields are read.
Numbers are the way the JVM prints a double: digits, optionally a fraction and
an exponent such as ``5.0E-4``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space that separates fields: space, tab, LF, CR and FF.
WHITESPACE_CLASS = r"[ \t\n\r\f]"
# One field: a maximal run of anything but that white space.
FIELD_PATTERN = r"[^ \t\n\r\f]+"
# An unsigned number as a JVM double prints it: 3, 0.5, 1.0E-4.
NUMBER_PATTERN = r"[0-9]+(\.[0-9]+(E-?[0-9]+)?)?"
# The same with an optional minus sign, for saved scores.
SIGNED_NUMBER_PATTERN = r"-?" + NUMBER_PATTERN
# A posting: the shortest name followed by a hyphen and a whole number.
# (?s) lets the name hold any character, line separators included.
POSTING_PATTERN = r"(?s)^(.+?)-([0-9]+(?:\.[0-9]+(?:E-?[0-9]+)?)?)$"
# A name or term that a text line cannot carry: it holds white space or a comma.
SEPARATOR_PATTERN = r"[ \t\n\r\f,]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields_of(line: Column | str) -> Column:
    """Array of the white-space separated fields of a line (empty for a blank line)."""
    return F.regexp_extract_all(_col(line), F.lit(FIELD_PATTERN), 0)


def is_number(text: Column | str) -> Column:
    """True when the whole text is an unsigned number; null for a null text."""
    return _col(text).rlike("^" + NUMBER_PATTERN + r"\z")


def is_signed_number(text: Column | str) -> Column:
    """True when the whole text is a number with an optional minus sign."""
    return _col(text).rlike("^" + SIGNED_NUMBER_PATTERN + r"\z")


def holds_separator(text: Column | str) -> Column:
    """True when the text holds white space or a comma and so cannot be written to a line."""
    return _col(text).rlike(SEPARATOR_PATTERN)


def try_double(text: Column | str) -> Column:
    """The text as a double, or null when it is not a number."""
    return _col(text).try_cast("double")
