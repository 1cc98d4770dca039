"""A trie of conversations: which openings they share, and what sharing them saves.

A node stands for all conversations that begin with the same turns. Totals over
a subtree are rolled up in bands of depth: a node adds its own values to the
nodes above it within its band only, and once the totals of a band are complete
those at its top are added to the band above. So a node is copied a bounded
number of times, and the number of rounds is the depth divided by that bound.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexis.llm.conversations import by_conversation, in_order
from lexis.llm.staging import stage
from lexis.operators.skew import join_per_key

BAND = 32
ROOT = bytes(16)
PREFIXES = pa.schema(
    [("conv_id", pa.int64()), ("depth", pa.int64()), ("key", pa.binary()), ("n_bytes", pa.int64()), ("ends", pa.bool_()), ("above", pa.list_(pa.binary()))]
)


def prefixes(turns: DataFrame, band: int) -> DataFrame:
    """One row for every beginning of every conversation, the empty one included.

    key stands for all its turns, n_bytes is the size of the last one, ends tells whether the conversation stops
    there, and above lists the keys of shorter beginnings up to the top of the band, the shortest first.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for conv_id, rows in by_conversation(batches):
            depth, key, size, path = 0, ROOT, 0, []
            for _, _, role, text in rows:
                waiting.append((conv_id, depth, key, size, False, path))
                # A node at the top of a band belongs to the band above it, whose keys end here.
                path = [key] if depth % band == 0 else [*path, key]
                role, data = (role or "").encode(), (text or "").encode()
                key = hashlib.blake2b(key + len(role).to_bytes(8) + role + data, digest_size=16).digest()
                depth, size = depth + 1, len(data)
                if len(waiting) >= 4096:
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*waiting), PREFIXES.types)], schema=PREFIXES)
                    waiting = []
            waiting.append((conv_id, depth, key, size, True, path))
        if waiting:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*waiting), PREFIXES.types)], schema=PREFIXES)

    return in_order(turns).mapInArrow(read, "conv_id long, depth long, key binary, n_bytes long, ends boolean, above array<binary>")


def digest_ends(ends: DataFrame) -> DataFrame:
    """key and the SHA-256 of the ascending, comma-joined ids of its rows (key, conv_id), read as a stream."""
    schema = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        found = []
        for key, members in groupby(rows, key=lambda row: row[0]):
            sha, between = hashlib.sha256(), ""
            for _, conv_id in members:
                sha.update(f"{between}{'' if conv_id is None else conv_id}".encode())
                between = ","
            found.append((key, sha.hexdigest()))
            if len(found) == 4096:
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found), schema.types)], schema=schema)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*found), schema.types)], schema=schema)

    return ends.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(digest, "key binary, ends_sha256 string")


def roll_up(nodes: DataFrame, values: list[str], band: int) -> DataFrame:
    """Sums of ``values`` over every node's subtree, the node included: key and values.

    ``nodes`` has key, depth, above and the values of each node alone.
    """
    total = [F.sum(name).alias(name) for name in values]
    upwards = lambda rows: rows.select(F.explode("above").alias("key"), *values)
    is_top = F.col("depth") % band == 0
    within = stage(nodes.select("key", *values).union(upwards(nodes.where(~is_top))).groupBy("key").agg(*total), "band-totals")
    tops = stage(nodes.where(is_top & (F.col("depth") > 0)).select("key", "depth", "above").join(within, "key"), "band-tops")
    deepest = tops.agg(F.max("depth")).first()[0] or 0
    parts, received = [within], None
    for depth in range(deepest, 0, -band):
        complete = tops.where(F.col("depth") == depth)
        if received is not None:
            more = received.select("key", *(F.col(name).alias(f"more_{name}") for name in values))
            added = [(F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name) for name in values]
            complete = complete.join(more, "key", "left").select("key", "above", *added)
        received = stage(upwards(complete).groupBy("key").agg(*total), "band-totals")
        parts.append(received)
    everything = parts[0]
    for part in parts[1:]:
        everything = everything.union(part)
    return everything.groupBy("key").agg(*total)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations.

    ``turns`` needs conv_id, turn, role and text; turns go by number, nulls first, and a null role or text counts as
    empty. ``conversations`` may list more conv_id values, of conversations without turns. Other columns are ignored.
    Returns conv_id (the smallest of the node's conversations; with depth it identifies the node), depth (0 for the
    root), parent_conv_id, n_convs, n_children, n_leaves (in the subtree), saved_tokens (bytes of text that the
    subtree's conversations need not repeat) and ends_sha256 (a digest of the conversations that end at the node).
    Repeated turns are turns of their own. No conversations give no nodes.
    """
    longest = turns.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    band = max(BAND, math.isqrt(longest))
    found = prefixes(turns, band)
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long")).distinct().join(turns.select("conv_id").distinct(), "conv_id", "left_anti")
        nothing = [F.lit(0).cast("long"), F.lit(bytearray(ROOT)), F.lit(0).cast("long"), F.lit(True), F.array().cast("array<binary>")]
        found = found.union(silent.select("conv_id", *nothing))
    found = stage(found, "prefixes")
    same = [F.first(name).alias(name) for name in ("depth", "n_bytes", "above")]
    nodes = found.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *same)
    nodes = stage(nodes.withColumn("parent", F.try_element_at("above", F.lit(-1))), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = stage(nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "nodes")
    alone = nodes.select(
        "key", "depth", "above", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens")
    )
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"))
    placed = join_per_key(nodes.select("key", "parent", "conv_id", "depth", "n_convs", "n_children"), parents, "parent", "siblings", "key", "left")
    return (
        placed.join(roll_up(alone, ["n_leaves", "saved_tokens"], band), "key")
        .join(digest_ends(found.where("ends").select("key", "conv_id")), "key", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
