"""Binary training rows: token ids packed best fit first into rows of one width.

Each task packs the documents it reads, a bounded buffer at a time, so nothing
is shuffled and memory does not depend on the size of the corpus.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.llm.staging import read_documents
from lexis.llm.tokens import SEPARATOR_ID, cut, document_ids

WIDTH = 2048
ROWS_PER_BUFFER = 1024
COLUMNS = (
    "sequence_id long, n_tokens int, ids binary, position_ids binary, cumulative_lengths array<int>, "
    "doc_ids array<long>, starts array<long>"
)


class FreePlaces:
    """Open rows by free places: a segment tree that finds the fullest row with enough room."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.rows_below = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _count(self, free: int, change: int) -> None:
        node = self.leaves + free
        while node:
            self.rows_below[node] += change
            node >>= 1

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        self._count(free, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (free places, row) of the row with the least room for ``length``."""
        node = self.leaves + length
        while not self.rows_below[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.rows_below[2 * node])
        free = node - self.leaves
        self._count(free, -1)
        return free, self.rows[free].pop()


def best_fit_decreasing(lengths: list[int], width: int) -> list[list[int]]:
    """Rows of indices into ``lengths``: longest first, each into the fullest row that has room."""
    rows: list[list[int]] = []
    places = FreePlaces(width)
    for index in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = places.take(lengths[index])
        if found is None:
            found = (width, len(rows))
            rows.append([])
        free, row = found
        rows[row].append(index)
        places.add(free - lengths[index], row)
    return rows


def pack_id_rows(documents: DataFrame, width: int = WIDTH, tokenizer_dir: str | None = None) -> DataFrame:
    """Rows of an id matrix of ``width`` columns that hold every document whole.

    ``documents`` needs doc_id and text; other columns are ignored. ``ids`` and
    ``position_ids`` are little-endian unsigned 16-bit integers, padded to the
    width with the separator's id and position 0; ``cumulative_lengths`` starts
    at 0 and ends at ``n_tokens``; ``position_ids`` restart at 0 with every
    segment. ``doc_ids`` and ``starts`` say which document each segment comes
    from and where it starts there: documents longer than the width are cut
    without loss. A null or empty text is one separator; an empty table gives
    no rows.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first_id = TaskContext.get().partitionId() << 33
        segments: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = document_ids(text, tokenizer_dir)
                for start, length in cut(len(ids), width):
                    segments.append((None if doc_id is pd.NA else int(doc_id), start, array("H", ids[start : start + length])))
                    held += length
                    if held >= ROWS_PER_BUFFER * width:
                        rows = _matrix_rows(segments, width, first_id)
                        first_id += len(rows)
                        segments, held = [], 0
                        yield rows
        yield _matrix_rows(segments, width, first_id)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(pack, COLUMNS)


def _matrix_rows(segments: list[tuple], width: int, first_id: int) -> pd.DataFrame:
    counting = np.arange(width, dtype="<u2").tobytes()
    rows = []
    for at, row in enumerate(best_fit_decreasing([len(ids) for _, _, ids in segments], width)):
        parts = [segments[index] for index in row]
        bounds = np.cumsum([0] + [len(ids) for _, _, ids in parts]).tolist()
        padding = width - bounds[-1]
        ids = b"".join(ids.tobytes() for _, _, ids in parts) + array("H", [SEPARATOR_ID] * padding).tobytes()
        positions = b"".join(counting[: 2 * len(ids)] for _, _, ids in parts) + bytes(2 * padding)
        rows.append((first_id + at, bounds[-1], ids, positions, bounds, [p[0] for p in parts], [p[1] for p in parts]))
    return pd.DataFrame(rows, columns=[column.split()[0] for column in COLUMNS.split(", ")])


def write_document_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table as packed rows of 2,048 token ids."""
    return pack_id_rows(read_documents(spark, tables_dir))
