"""Finds benchmark items in training documents, also edited or in part.

Pairs of neighbouring words that a document shares with an item point at a
passage; a Smith-Waterman alignment of the item with that passage then decides.
An alignment that scores enough holds a certain number of the item's pairs, so
pairs that many items share can be left out of the search without losing any:
the rarer ones must still be there. How common a passage is in the documents
plays no part. Test items are read in blocks of bounded size, each compared
with all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.llm.staging import read_documents, stage
from lexis.llm.words import PUNCTUATION, hash_windows, hash_words, in_parts

SEED_WORDS = 2
# Shorter items match nothing.
SHORTEST_ITEM = 5
# A pair of words that more items share is a common one.
COMMON_ITEMS = 8
BLOCK_BYTES = 16 << 20
# An alignment counts one for an equal word and minus one for a changed, missing or added one.
# A match needs half of the item, or this many words of a long one, and never fewer than the least;
# an item of fewer words than that must be there whole.
ENOUGH_WORDS, LEAST_WORDS = 13, 8
ALIGNED_AT_ONCE = 256
CANDIDATES = "doc_id long, item int, start long, passage array<long>"


def needed_score(sizes: np.ndarray) -> np.ndarray:
    """The least score with which an item of so many words matches."""
    return np.ceil(np.minimum(sizes, np.maximum(LEAST_WORDS, np.minimum(sizes / 2, ENOUGH_WORDS)))).astype(np.int64)


@dataclass
class ItemBlock:
    """Test items as word hashes, and the word pairs that lead to them in hash order.

    An alignment with ``score`` more equal words than edits has at most one run of equal words more than edits, so it
    holds ``score - 1`` pairs at least. An item's commonest pairs are left out of the search, but always fewer than
    that; ``hits`` is how many of the others a passage must hold.
    """

    ids: list
    words: list[np.ndarray]
    pairs: list[np.ndarray]
    needed: np.ndarray
    hits: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_place: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: pa.Array) -> ItemBlock:
        hashes, first = hash_words(texts, PUNCTUATION, fold_case=True)
        words = [hashes[a:b] if b - a >= SHORTEST_ITEM else hashes[:0] for a, b in zip(first[:-1], first[1:])]
        pairs = [hash_windows(w, SEED_WORDS) for w in words]
        needed = needed_score(np.array([len(w) for w in words], np.int64))
        seeds = np.concatenate([*pairs, np.zeros(0, np.uint64)])
        items = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
        places = np.concatenate([*(np.arange(len(p)) for p in pairs), np.zeros(0, np.int64)])
        _, which, counts = np.unique(seeds, return_inverse=True, return_counts=True)
        shared = counts[which]
        # The commonest pairs of each item first: those in excess are left out while enough others remain.
        order = np.lexsort((-shared, items))
        rank = np.arange(len(order)) - np.searchsorted(items[order], items[order])
        out = order[(shared[order] > COMMON_ITEMS) & (rank < needed[items[order]] - 2)]
        kept = np.delete(np.arange(len(seeds)), out)
        hits = needed - 1 - np.bincount(items[out], minlength=len(pairs))
        kept = kept[np.argsort(seeds[kept], kind="stable")]
        return cls(ids, words, pairs, needed, hits, seeds[kept], items[kept], places[kept])


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """The best local alignment score of each item with its passage."""
    width = max(map(len, passages))
    a = np.zeros((len(items), max(map(len, items))), np.uint64)
    b = np.ones((len(items), width), np.uint64)
    for row, (item, passage) in enumerate(zip(items, passages)):
        a[row, : len(item)], b[row, : len(passage)] = item, passage
    scores, best, step = np.zeros((len(items), width + 1), np.int32), np.zeros(len(items), np.int32), np.arange(width, dtype=np.int32)
    for i in range(a.shape[1]):
        same = np.where(a[:, i, None] == b, 1, -1)
        reached = np.maximum(np.maximum(scores[:, :-1] + same, scores[:, 1:] - 1), 0)
        scores[:, 1:] = np.maximum.accumulate(reached + step, axis=1) - step
        best = np.maximum(best, scores.max(axis=1))
    return best


def find_passages(documents: DataFrame, block: ItemBlock) -> DataFrame:
    """Passages that hold enough word pairs of an item: doc_id, item, where the passage starts, and its words."""
    size = np.array([len(w) for w in block.words], np.int64)
    marked = np.zeros(1 << 22, bool)
    marked[block.seeds & np.uint64(len(marked) - 1)] = True

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches):
            words, first = hash_words(part.column(1), PUNCTUATION, fold_case=True)
            grams = hash_windows(words, SEED_WORDS)
            at = np.flatnonzero(marked[grams & np.uint64(len(marked) - 1)])
            low, high = (np.searchsorted(block.seeds, grams[at], side=side) for side in ("left", "right"))
            doc = np.searchsorted(first, at, side="right") - 1
            whole = (high > low) & (at + SEED_WORDS <= first[np.minimum(doc + 1, len(first) - 1)])
            at, low, high, doc = at[whole], low[whole], high[whole], doc[whole]
            times = high - low
            seed = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            at, doc, item = np.repeat(at, times), np.repeat(doc, times), block.seed_item[seed]
            begin = at - block.seed_place[seed]
            found = {}
            # Pairs of one copy begin within the item's size of each other, so they share one of two overlapping stretches.
            for shift in (0, 1):
                stretch = (begin + shift * size[item]) // (2 * size[item])
                order = np.lexsort((stretch, item, doc))
                d, i, s, b = doc[order], item[order], stretch[order], begin[order]
                if not len(d):
                    continue
                edges = np.flatnonzero(np.concatenate([[True], (d[1:] != d[:-1]) | (i[1:] != i[:-1]) | (s[1:] != s[:-1]), [True]]))
                for k in np.flatnonzero(np.diff(edges) >= block.hits[i[edges[:-1]]]):
                    one, members = edges[k], b[edges[k] : edges[k + 1]]
                    n, needed = size[i[one]], block.needed[i[one]]
                    start = max(first[d[one]], members.min() - (n - needed))
                    end = min(first[d[one] + 1], members.max() + n + (n - needed))
                    if np.isin(block.pairs[i[one]], grams[start : end - 1]).sum() >= needed - 1:
                        found[int(d[one]), int(i[one]), int(start), int(end)] = None
            rows = [(part.column(0)[k].as_py(), i, start - int(first[k]), words[start:end].view(np.int64)) for k, i, start, end in found]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
            columns = [pa.array([row[c] for row in rows], kind) for c, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item", "start", "passage"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, CANDIDATES)


def _match_block(documents: DataFrame, block: ItemBlock) -> DataFrame:
    candidates = stage(find_passages(documents, block), "passages")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ALIGNED_AT_ONCE):
                rows = batch.slice(start, ALIGNED_AT_ONCE).to_pylist()
                items = [block.words[row["item"]] for row in rows]
                scores = align(items, [np.array(row["passage"], np.int64).view(np.uint64) for row in rows])
                sizes = np.array([len(item) for item in items])
                good = scores >= needed_score(sizes)
                found = [(row["doc_id"], block.ids[row["item"]], row["start"], int(s), s / n) for row, s, n, g in zip(rows, scores, sizes, good) if g]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
                columns = [pa.array([row[c] for row in found], kind) for c, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start", "score", "similarity"])

    return candidates.mapInArrow(score, "doc_id long, item_id long, start long, score long, similarity double")


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a test item: doc_id, item_id, score, similarity, start.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Each document and item that match give one row with
    their best alignment; ``start`` is the word where its passage begins, and
    similarity 1 means that every word of the item is there. Null and empty
    texts and items of fewer than ``SHORTEST_ITEM`` words match nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    n_blocks = math.ceil((items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] + 1) / BLOCK_BYTES)
    found = None
    for number in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == number).toArrow()
        block = ItemBlock.of(rows["item_id"].to_pylist(), rows["text"].combine_chunks())
        matches = _match_block(documents, block)
        found = matches if found is None else found.union(matches)
    best = F.max(F.struct("score", "similarity", -F.col("start")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.score", "best.similarity", (-F.col("best.col3")).alias("start")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return find_contamination(read_documents(spark, tables_dir), benchmark)
