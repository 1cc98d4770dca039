"""Removes passages that a document shares with an earlier one, by recompression.

Recompression renames a text in rounds: runs of a token, then pairs of tokens,
get names of their own. A name is a hash of what it stands for, so every task
gives equal passages equal names, but for a few at their edges, whose extent
is known. Each window of words is represented by the highest-level name that
depends on its words alone. A name that one document alone uses rules all of
its windows out at once; a name that always stands in the same words settles
its windows together; only the windows of the few other names are compared
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.llm.staging import read_documents, stage
from lexis.llm.words import hash_windows, hash_words, in_parts, mix

WINDOW = 13
PAIR_ROUNDS = 3
HOT_ROWS = 50_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
DOCUMENT = ["doc_id", "tag"]


def recompress(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Names of the last round: (name, words spanned, lowest, highest place on which it depends).

    Places beside a text belong to no window, so what depends on the end of a
    text never stands for a window.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (text[1:] != text[:-1])])[: len(words)])
    length = np.diff(np.append(starts, len(words)))
    name, text = words[starts], text[starts]
    name = np.where(length > 1, mix(name * _MULTIPLIER + length.astype(np.uint64)), name)
    low, high = starts - 1, starts + length
    for level in range(PAIR_ROUNDS):
        opens = (mix(name + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        beside = text[1:] == text[:-1]
        paired = np.append(opens[:-1] & ~opens[1:] & beside, False)
        follows = np.concatenate([[False], paired[:-1]])
        after, before = np.append(high[1:], high[-1:] + 1), np.concatenate([low[:1] - 1, low[:-1]])
        # What stays alone depends on the neighbour that it could have been paired with.
        new_high = np.where(paired | opens, after, high)
        new_low = np.where(opens, low, before)
        joined = mix(name * _MULTIPLIER + np.append(name[1:], np.uint64(0)) + np.uint64(level))
        kept = ~follows
        name = np.where(paired, joined, name)[kept]
        length = np.where(paired, length + np.append(length[1:], 0), length)[kept]
        low, high, text = new_low[kept], new_high[kept], text[kept]
    return name, length, low, high


def represent(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each window of ``WINDOW`` words the name that stands for it; a window without one has its own hash."""
    windows = hash_windows(words, WINDOW)
    if not len(windows):
        return windows
    name, length, low, high = recompress(words, first)
    # Names of more words come first; among equals the hash decides.
    rank = (name >> np.uint64(3)) | ((np.uint64(7) - np.minimum(length, 7).astype(np.uint64)) << np.uint64(61))
    none = np.iinfo(np.uint64).max
    best = np.full(len(windows), none, np.uint64)
    for back in range(WINDOW):
        place = low - back
        fits = (place >= 0) & (place >= high - WINDOW + 1) & (place < len(windows))
        np.minimum.at(best, place[fits], rank[fits])
    return np.where(best == none, windows, best)


def window_runs(documents: DataFrame) -> DataFrame:
    """Windows in a row with one name: name, content (a hash of all their words), document, start, n windows."""
    schema = "name long, content long, doc_id long, tag long, start int, n int"

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            words, first = hash_words(part.column(2))
            if len(words) < WINDOW:
                continue
            names, windows = represent(words, first), hash_windows(words, WINDOW)
            place = np.arange(len(names))
            text = np.searchsorted(first, place, side="right") - 1
            inside = place + WINDOW <= first[text + 1]
            names, place, text = names[inside], place[inside], text[inside]
            if not len(names):
                continue
            begins = np.concatenate([[True], (names[1:] != names[:-1]) | (text[1:] != text[:-1])])
            since = np.arange(len(names)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]
            at = np.flatnonzero(since % WINDOW == 0)
            n = np.diff(np.append(at, len(names)))
            content = mix(windows[place[at]] * _MULTIPLIER + mix(windows[place[at] + n - 1] + n.astype(np.uint64)))
            rows = pa.array(text[at])
            columns = [names[at].view(np.int64), content.view(np.int64), part.column(0).take(rows), part.column(1).take(rows)]
            columns += [(place[at] - first[text[at]]).astype(np.int32), n.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=_arrow(schema))

    return documents.mapInArrow(runs, schema)


def _arrow(schema: str) -> pa.Schema:
    return pa.schema([(name, pa.int32() if kind == "int" else pa.int64()) for name, kind in (c.split() for c in schema.split(", "))])


def _by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*DOCUMENT).agg(F.sort_array(F.collect_set(F.struct("start", "n"))).alias("runs"))


def single_windows(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Every window of ``runs`` on its own: hash, document, start."""
    schema = "window long, doc_id long, tag long, start int"

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            words, first = hash_words(part.column(2))
            windows = hash_windows(words, WINDOW)
            rows, starts = [], []
            for row, found in enumerate(part.column(3).to_pylist()):
                places = np.concatenate([np.arange(run["start"], run["start"] + run["n"]) for run in found])
                rows.append(np.full(len(places), row))
                starts.append(places)
            rows, starts = np.concatenate(rows), np.concatenate(starts)
            columns = [windows[first[rows] + starts].view(np.int64), part.column(0).take(pa.array(rows)), part.column(1).take(pa.array(rows)), starts.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=_arrow(schema))

    return documents.join(_by_document(runs), DOCUMENT).select("doc_id", "tag", "text", "runs").mapInArrow(single, schema)


def with_earliest(single: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Windows that several documents share, with ``earliest``, the smallest id of those.

    Windows with more than ``hot_rows`` rows, at most the number of rows /
    ``hot_rows`` of them, are broadcast, so that their rows stay where they are
    instead of meeting in one task.
    """
    shared = single.groupBy("window").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"), F.count(F.lit(1)).alias("rows")
    ).where("earliest < latest")
    hot = F.broadcast(shared.where(F.col("rows") > hot_rows).select("window", "earliest"))
    common = single.join(hot, "window")
    others = single.join(hot, "window", "left_anti").join(shared.where(F.col("rows") <= hot_rows), "window")
    return common.unionByName(others.select(common.columns))


def earlier_windows(documents: DataFrame) -> DataFrame:
    """Runs of windows that also start in a document with a smaller id: doc_id, tag, start, n."""
    runs = window_runs(documents)
    shared = runs.groupBy("name").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"), F.min("content").alias("low"), F.max("content").alias("high")
    ).where("earliest < latest").select("name", "earliest", (F.col("low") == F.col("high")).alias("same"))
    found = runs.select("name", *DOCUMENT, "start", "n").join(shared, "name").where("not same or doc_id > earliest")
    found = stage(found.select(*DOCUMENT, "start", "n", "same"), "shared-runs")
    single = single_windows(documents, found.where("not same"))
    single = stage(single, "windows")
    repeated = with_earliest(single).where("doc_id > earliest").select(*DOCUMENT, "start", F.lit(1).alias("n"))
    return found.where("same").select(*DOCUMENT, "start", "n").union(repeated)


def remove_repeated(documents: DataFrame) -> DataFrame:
    """Drop every word of a passage of ``WINDOW`` words or more that starts in an earlier document too.

    ``documents`` needs doc_id and text; other columns are ignored. Earlier
    means a smaller doc_id; a null doc_id comes after all others. Passages
    repeated within one document, or between rows that share an id, stay.
    Returns one row per input row: doc_id, n_words, n_removed, text (the kept
    words joined by one space). A null or short text has nothing to remove.
    """
    last = (1 << 63) - 1
    keyed = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc_id"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("tag"),
        F.col("text").cast("string").alias("text"),
    )
    removed = _by_document(earlier_windows(keyed))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            rows = []
            for text, runs in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                words = (text or "").encode().split()
                kept, end = [], 0
                for run in runs or []:
                    kept += words[end : run["start"]] if run["start"] > end else []
                    end = max(end, run["start"] + run["n"] + WINDOW - 1)
                kept += words[end:]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            columns = [part.column(0), *(pa.array([row[c] for row in rows], kind) for c, kind in enumerate((pa.int64(), pa.int64(), pa.string())))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    joined = keyed.join(removed, DOCUMENT, "left").select("doc_id", "text", "runs")
    result = joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(last)))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document of the ``documents`` table, as counts and a digest."""
    left = remove_repeated(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
