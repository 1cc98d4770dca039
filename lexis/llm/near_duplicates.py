"""Near-duplicate groups of texts by SuperMinHash signatures.

A text is its set of word shingles. Texts with equal sets form one class, so
thousands of copies cost one signature. Classes that agree on a band of their
signatures are candidates; a link counts only when the full sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.llm.components import smallest_reachable
from lexis.llm.listed import KeyMarks
from lexis.llm.staging import read_documents, stage
from lexis.llm.words import hash_windows, hash_words, in_parts, mix

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# 32 bands of 5 values miss one pair in 300,000 at a similarity of exactly 0.8.
BANDS, BAND_VALUES = 32, 5
# A sketch has four bits of each of the 160 signature values. At a similarity of 0.8, 30 values differ on average, and
# more than this in one pair of 100,000.
MOST_VALUES_APART = 52
SKETCH = [f"sketch{i}" for i in range(BANDS * BAND_VALUES // 16)]
# Shingles are dealt into this many bins, and a set keeps whether each bin holds an odd number. A bin differs between
# two sets only if a shingle does, so the bins that differ are never more than the shingles that do.
PARITY_BINS = 512
PARITY = [f"parity{i}" for i in range(PARITY_BINS // 64)]
# Pivots are changed for as long as one comparison in this many finds a link.
WORTHWHILE = 4


def super_min_hash(elements: np.ndarray, size: int) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit element hashes.

    In round j every element offers j plus a random fraction to the place that
    its own random permutation puts j-th. Offers of later rounds are larger,
    so the rounds end as soon as every place holds an offer of an earlier one.
    """
    signature = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    order = None
    for j in range(size):
        drawn = mix(elements + np.uint64((0x9E3779B97F4A7C15 * j) % 2**64))
        swap = j + ((drawn & np.uint64(0xFFFFFFFF)) % np.uint64(size - j)).astype(np.int64)
        offer = (drawn >> np.uint64(32)) | (np.uint64(j) << np.uint64(32))
        if j == 0:
            place, first = swap, swap
        else:
            rows = np.arange(len(elements))
            if order is None:
                order = np.tile(np.arange(size, dtype=np.int16), (len(elements), 1))
                order[rows, first] = 0
            place = order[rows, swap].astype(np.int64)
            order[rows, swap] = order[rows, j]
        np.minimum.at(signature, place, offer)
        if signature.max() >> np.uint64(32) <= j:
            break
    return signature


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted set of hashed ``n``-word shingles of each text; a shorter text is one shingle."""
    words, first = hash_words(texts, fold_case=True)
    windows = hash_windows(words, n)
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= n:
            yield np.unique(windows[start : end - n + 1])
        else:
            yield hash_windows(words[start:end], end - start) if end > start else words[:0]


def _class_of(elements: np.ndarray) -> bytes:
    """128 bits that stand for a whole set."""
    return b"".join(int((mix(elements ^ np.uint64(seed))).sum() & np.uint64(2**64 - 1)).to_bytes(8, "big") for seed in (1, 2))


def _parity_of(elements: np.ndarray) -> np.ndarray:
    """One bit per bin: whether it holds an odd number of the elements."""
    bins = (mix(elements) % np.uint64(PARITY_BINS)).astype(np.int64)
    odd = np.bincount(bins, minlength=PARITY_BINS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sign_documents(documents: DataFrame, n: int) -> DataFrame:
    """Per document: doc_id, n_shingles, class (null without words), bands and sketch (SKETCH, then PARITY)."""
    schema = "doc_id long, n_shingles long, class binary, bands array<long>, sketch array<long>"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(BANDS, dtype=np.uint64)
        for part in in_parts(batches):
            sizes, classes, bands, sketches = [], [], [], []
            for elements in shingle_sets(part.column(1), n):
                sizes.append(len(elements))
                classes.append(_class_of(elements) if len(elements) else None)
                if len(elements):
                    signature = super_min_hash(elements, BANDS * BAND_VALUES)
                    values = (mix(signature) & np.uint64(15)).reshape(len(SKETCH), 16)
                    sketch = np.bitwise_or.reduce(values << np.arange(0, 64, 4, dtype=np.uint64), axis=1).view(np.int64)
                    sketches.append(np.concatenate([sketch, _parity_of(elements)]))
                    rows = signature.reshape(BANDS, BAND_VALUES)
                    key = salt.copy()
                    for column in rows.T:
                        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
                    bands.append(key.view(np.int64))
                else:
                    bands.append(np.zeros(0, np.int64))
                    sketches.append(np.zeros(0, np.int64))
            columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary())]
            columns += [pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "class", "bands", "sketch"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, schema)


def class_shingles(documents: DataFrame, n: int, chosen: KeyMarks) -> DataFrame:
    """The full shingle set of every document whose id is marked: class, shingles."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = (b.filter(pa.array(chosen.has(b.column(1).to_numpy(), b.column(2).to_numpy()))) for b in batches)
        for part in in_parts(marked):
            found = [elements for elements in shingle_sets(part.column(0), n) if len(elements)]
            columns = [pa.array(map(_class_of, found), pa.binary()), pa.array([e.view(np.int64) for e in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["class", "shingles"])

    return documents.select("text", *(place.alias(f"place{k}") for k, place in enumerate(chosen.places(F.col("doc_id"))))).mapInArrow(sets, "class binary, shingles array<long>")


def confirm_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough.

    Sets that no pair needs are left out before the join, so a few pairs move few sets.
    """
    needed = lambda side: sets.select(F.col("class").alias(side), F.col("shingles").alias(f"of_{side}")).join(pairs.select(side), side, "left_semi")
    left, right = needed("a"), needed("b")
    shared = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    both = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= SIMILAR_PERCENT * both).select("a", "b")


def _can_be_similar(a: Column, b: Column) -> Column:
    """Whether sizes and sketches allow a similarity of ``SIMILAR_PERCENT``."""

    def values_apart(part: str) -> Column:
        bits = a[part].bitwiseXOR(b[part])
        bits = bits.bitwiseOR(F.shiftright(bits, 1))
        return F.bit_count(bits.bitwiseOR(F.shiftright(bits, 2)).bitwiseAND(F.lit(0x1111111111111111)))

    apart = sum(map(values_apart, SKETCH), F.lit(0))
    bins_apart = sum((F.bit_count(a[part].bitwiseXOR(b[part])) for part in PARITY), F.lit(0))
    # Sets of sizes a and b with d shingles in only one of them have a union of (a + b + d) / 2.
    differ_enough = 200 * bins_apart > (100 - SIMILAR_PERCENT) * (a["n"] + b["n"] + bins_apart)
    sizes_fit = 100 * F.least(a["n"], b["n"]) >= SIMILAR_PERCENT * F.greatest(a["n"], b["n"])
    return sizes_fit & ~differ_enough & (apart <= MOST_VALUES_APART)


def _plausible(pairs: DataFrame, about: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) that sizes and sketches do not rule out."""
    left = about.select(F.col("class").alias("a"), F.col("about").alias("about_a"))
    right = about.select(F.col("class").alias("b"), F.col("about").alias("about_b"))
    fits = _can_be_similar(F.col("about_a"), F.col("about_b"))
    return pairs.join(left, "a").join(right, "b").where(fits).select("a", "b")


def _unlinked(buckets: DataFrame, roots: DataFrame | None, salt: int) -> DataFrame:
    """Buckets that hold several components: each member with its root, a pivot of the largest component and that root."""
    if roots is None:
        rooted = buckets.withColumn("root", F.col("class"))
    else:
        rooted = buckets.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    order = F.xxhash64("class", "key", F.lit(salt)) if salt else F.lit(0)
    pivot = F.max(F.struct(order.alias("order"), F.col("class").alias("pivot"))).alias("p")
    parts = rooted.groupBy("key", "root").agg(F.count("*").alias("members"), pivot)
    main = parts.groupBy("key").agg(F.max(F.struct("members", "p", "root")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    return stage(rooted.join(main.select("key", "main.p.pivot", F.col("main.root").alias("main_root")), "key"), "unlinked")


def find_links(buckets: DataFrame, about: DataFrame, sets: DataFrame) -> DataFrame:
    """Confirmed links (a, b) that connect all similar classes that share a bucket.

    ``buckets`` has a row (key, class) for each bucket of a class, and ``about``
    the size and sketch of each class. Comparing a bucket's members with one
    pivot connects most groups. What stays apart is compared with other pivots,
    one per bucket, for as long as that is worthwhile; the members still apart
    are compared with all others of their bucket. Pairs within a component are
    never needed, so buckets that have become one component are left behind.
    """
    pair = [F.greatest("class", "pivot").alias("a"), F.least("class", "pivot").alias("b")]
    links, roots, salt = None, None, 0
    while True:
        buckets = _unlinked(buckets, roots, salt)
        apart = buckets.where("root <> main_root").select(*pair).distinct()
        pairs = stage(_plausible(apart, about), "pairs")
        new = stage(confirm_links(pairs, sets), "links")
        buckets = buckets.select("key", "class")
        compared, found = pairs.count(), new.count()
        if found:
            links = new if links is None else links.union(new)
            roots = stage(smallest_reachable(links), "roots")
        if found * WORTHWHILE <= compared:
            break
        salt += 1
    mixed = _unlinked(buckets, roots, 0).select("key", "class", "root", "main_root").join(about, "class")
    others = mixed.where("root <> main_root").select("key", F.col("class").alias("pivot"), F.col("about").alias("pivot_about"), F.col("root").alias("other_root"))
    fits = _can_be_similar(F.col("about"), F.col("pivot_about"))
    rest = mixed.join(others, (mixed["key"] == others["key"]) & (F.col("root") != F.col("other_root")) & fits).select(*pair).distinct()
    last = confirm_links(stage(rest, "pairs"), sets)
    return last if links is None else links.union(last)


def group_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents linked by a shingle similarity of ``SIMILAR_PERCENT`` or more.

    ``documents`` needs doc_id and text; other columns are ignored. Returns one
    row per input row: doc_id, n_shingles, component_id (the smallest doc_id
    that links lead to) and kept (doc_id = component_id). A null, empty or
    white-space text has no shingles and is linked with nothing. Rows that
    repeat an id are copies of each other and share their result. A null
    doc_id never names a component that also holds other ids.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    signed = stage(sign_documents(documents, shingle_words), "signatures")
    classes = signed.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
    )
    classes = stage(classes, "classes")
    banded = classes.select("class", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").count().where("count > 1").select("key")
    buckets = stage(banded.join(shared, "key"), "buckets")
    about = F.struct("n", *(F.col("sketch")[i].alias(part) for i, part in enumerate(SKETCH + PARITY))).alias("about")
    candidates = stage(classes.join(buckets.select("class").distinct(), "class").select("class", "doc_id", about), "candidates")
    chosen = KeyMarks.of(candidates.select("doc_id"))
    sets = stage(class_shingles(documents, shingle_words, chosen).groupBy("class").agg(F.first("shingles").alias("shingles")), "shingles")
    roots = stage(smallest_reachable(find_links(buckets, candidates.select("class", "about"), sets)), "roots")

    rooted = classes.join(roots.withColumnRenamed("node", "class"), "class", "left").select("class", "doc_id", F.coalesce("root", "class").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    grouped = signed.join(rooted.join(smallest, "root").select("class", "component_id"), "class", "left")
    component = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table by shingles of four words."""
    return group_near_duplicates(read_documents(spark, tables_dir), shingle_words=4)
