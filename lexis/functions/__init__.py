"""Column expressions shared by the operators: tokenising and line parsing."""

from lexis.functions.text import TERM_PATTERN, terms_of
from lexis.functions.lines import (
    FIELD_PATTERN,
    NUMBER_PATTERN,
    POSTING_PATTERN,
    SIGNED_NUMBER_PATTERN,
    WHITESPACE_CLASS,
    fields_of,
    is_number,
    is_signed_number,
    holds_separator,
)

__all__ = [
    "TERM_PATTERN",
    "terms_of",
    "FIELD_PATTERN",
    "NUMBER_PATTERN",
    "POSTING_PATTERN",
    "SIGNED_NUMBER_PATTERN",
    "WHITESPACE_CLASS",
    "fields_of",
    "is_number",
    "is_signed_number",
    "holds_separator",
]
