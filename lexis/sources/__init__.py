"""Readers for the engine's inputs: corpus tables and files, raw index and score
lines, the versioned term-store dump and the search-request log."""

from lexis.sources.tables import (
    CORPUS_FILES_SCHEMA,
    INDEX_LINES_SCHEMA,
    SCORE_LINES_SCHEMA,
    SEARCH_REQUESTS_SCHEMA,
    TERM_CELLS_SCHEMA,
    read_corpus_files,
    read_index_lines,
    read_score_lines,
    read_search_requests,
    read_table,
    read_term_cells,
    table_path,
)
from lexis.sources.textio import read_corpus_text, read_index_text, read_scores_text

__all__ = [
    "CORPUS_FILES_SCHEMA",
    "INDEX_LINES_SCHEMA",
    "SCORE_LINES_SCHEMA",
    "SEARCH_REQUESTS_SCHEMA",
    "TERM_CELLS_SCHEMA",
    "read_corpus_files",
    "read_index_lines",
    "read_score_lines",
    "read_search_requests",
    "read_table",
    "read_term_cells",
    "table_path",
    "read_corpus_text",
    "read_index_text",
    "read_scores_text",
]
