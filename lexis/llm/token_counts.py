"""Token counts of texts by finite-state transducers, without making the tokens.

Two transducers stand for a byte-level BPE tokenizer. The first one has eight
states and finds where the pieces begin that are encoded on their own. A text is
cut into chunks of equal size; each chunk becomes a map from the state before it
to the state after it, and a parallel prefix scan composes the maps, which gives
every chunk its first state. The second transducer reads the bytes of a piece,
and each transition says by how much the number of tokens changes. Its states
are compiled from the merge rules as texts need them.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.llm.staging import read_documents
from lexis.llm.words import in_parts

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
CHUNK = 128
PIECES_AT_ONCE = 1 << 17
# Compiled transitions are forgotten once there are this many, and counted pieces once there are half as many.
MOST_KNOWN = 1 << 20

# Kinds of characters: a space or other white space that ends its run is told from one that more white space or the end
# follows, and an apostrophe may open a contraction of two or three characters.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE_BEFORE, BLANK_BEFORE, BLANK = range(8)
CONTRACTIONS = ["'s", "'t", "'m", "'d", "'re", "'ve", "'ll"]
FIRST = 8
# What the last character leaves open: nothing, a run of letters, numbers or others, a space that joins what follows, a
# run of white space, or one or two more characters of a contraction.
CLOSED, LETTERS, NUMBERS, OTHERS, JOINING, BLANKS, ONE_MORE, TWO_MORE = range(8)


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece begins, for each kind of character (plus FIRST for the first of a text) and state."""
    after, begins = np.zeros((16, 8), np.int64), np.ones((16, 8), bool)
    runs = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, BLANK: BLANKS}
    for state in range(8):
        for kind, run in runs.items():
            after[kind, state], begins[kind, state] = run, state != run and (state != JOINING or kind == BLANK)
        for kind, left in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):
            inside = state in (OTHERS, JOINING)
            after[kind, state], begins[kind, state] = OTHERS if inside else left, not inside
        after[SPACE_BEFORE, state], after[BLANK_BEFORE, state] = JOINING, CLOSED
    after[:FIRST, ONE_MORE], after[:FIRST, TWO_MORE] = CLOSED, ONE_MORE
    begins[:FIRST, ONE_MORE:] = False
    after[FIRST:] = after[:FIRST, [CLOSED]]
    return after.ravel(), begins.ravel()


AFTER, BEGINS = _splitter()


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """LETTER, NUMBER, OTHER or BLANK for every code point."""
    kinds = np.full(0x110000, OTHER, np.int64)
    everything = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, everything):
            kinds[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    return kinds


def states_before(kinds: np.ndarray) -> np.ndarray:
    """The splitter's state before each character, as index into its tables."""
    lanes = -(-len(kinds) // CHUNK)
    steps = np.ascontiguousarray(np.append(kinds, np.full(lanes * CHUNK - len(kinds), BLANK)).reshape(lanes, CHUNK).T * 8)
    maps = np.tile(np.arange(8), (lanes, 1))
    for step in steps:
        maps = AFTER[step[:, None] + maps]
    reach = 1
    while reach < lanes:
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    now = np.append(CLOSED, maps[:-1, CLOSED])
    found = np.empty_like(steps)
    for place, step in enumerate(steps):
        found[place] = step + now
        now = AFTER[found[place]]
    return found.T.ravel()[: len(kinds)]


def find_pieces(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All texts as UTF-8, where each piece begins there, and the number of pieces before each text and in all."""
    joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    firsts = np.cumsum([0, *map(len, texts)])
    if not len(points):
        return b"", np.zeros(0, np.int64), firsts * 0
    kinds = _kinds()[points]
    is_first = np.zeros(len(points) + 1, bool)
    is_first[firsts] = True
    blank = kinds == BLANK
    ends_run = blank & ~np.append(blank[1:], True) & ~is_first[1:]
    kinds[ends_run] = np.where(points[ends_run] == ord(" "), SPACE_BEFORE, BLANK_BEFORE)
    at = np.flatnonzero(points == ord("'"))
    for opened in CONTRACTIONS:
        rest = at[at + len(opened) <= len(points)]
        for k in range(1, len(opened)):
            rest = rest[(points[rest + k] == ord(opened[k])) & ~is_first[rest + k]]
        kinds[rest] = SHORT if len(opened) == 2 else LONG
    begins = np.flatnonzero(BEGINS[states_before(kinds + FIRST * is_first[:-1])])
    sizes = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
    return joined.encode(), (np.cumsum(sizes) - sizes)[begins], np.searchsorted(begins, firsts)


class CountingTransducer:
    """Counts the tokens of a piece byte by byte.

    The encoding of a piece up to any byte ends with one certain token. It begins where the rest up to there has an
    encoding whose own last token stays apart from it. So a state holds each place where a longer token could still
    have begun: its node in the tree of tokens, the last token before it, and how many tokens fewer there were.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self.special = [token["content"] for token in described["added_tokens"]]
        # The file writes bytes as characters: printable ones as they are, the others from code point 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        vocabulary = described["model"]["vocab"]
        self.ranks, self.made_of = {}, {}
        for rank, pair in enumerate(described["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            left, right, both = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.ranks[left, right] = rank
            self.made_of[both] = left, right, rank
        self.children, self.tokens = [{}], [None]
        for token, number in vocabulary.items():
            node = 0
            for byte in map(byte_of.__getitem__, token):
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.tokens.append(None)
                node = self.children[node][byte]
            self.tokens[node] = number
        self.apart, self.counts = {}, {}
        self.forget()

    def forget(self) -> None:
        start = ((0, None, 0),)
        self.states, self.numbers, self.moves = [start], {start: 0}, {}

    @lru_cache(maxsize=MOST_KNOWN)
    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at one edge of a token while it is put together, and the rank of the merge that ends that."""
        found, until = [(token, math.inf)], math.inf
        while token in self.made_of:
            *halves, until = self.made_of[token]
            token = halves[side]
            found.append((token, until))
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens in a row are what their bytes are encoded as.

        Merges happen by rank, so they do unless a merge across the border comes before what stands there is merged
        with its own side. Equal merges go from left to right.
        """
        get = self.ranks.get
        for ours, until in self.edge(left, 1):
            for theirs, also_until in self.edge(right, 0):
                rank = get((ours, theirs))
                if rank is not None and rank < until and rank <= also_until:
                    return False
        return True

    def compile_move(self, state: int, byte: int) -> int:
        """The transition as the next state times 256, plus 128 and the change of the count."""
        longer, found = [], None
        for node, last, behind in self.states[state >> 8]:
            child = self.children[node].get(byte)
            if child is None:
                continue
            token = self.tokens[child]
            if token is not None and found is None:
                apart = self.apart.get((last, token)) if last is not None else True
                if apart is None:
                    apart = self.apart[last, token] = self.stay_apart(last, token)
                if apart:
                    found = token, behind + 1
            if self.children[child]:
                longer.append((child, last, behind))
        token, change = found
        after = (*((node, last, behind - change) for node, last, behind in longer), (0, token, 0))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        move = self.moves[state | byte] = (number << 8) + 128 + change
        return move

    def count(self, piece: bytes) -> int:
        state = total = 0
        moves = self.moves
        for byte in piece:
            move = moves.get(state | byte) or self.compile_move(state, byte)
            total += move & 255
            state = move & ~255
        return total - 128 * len(piece)

    def count_all(self, data: bytes, begins: np.ndarray) -> np.ndarray:
        """The number of tokens of each piece of ``data``."""
        counted = [np.zeros(0, np.int64)]
        ends = np.append(begins[1:], len(data))
        for start in range(0, len(begins), PIECES_AT_ONCE):
            block = slice(start, start + PIECES_AT_ONCE)
            if len(self.moves) > MOST_KNOWN:
                self.forget()
            if len(self.counts) > MOST_KNOWN // 2:
                self.counts.clear()
            pieces = [data[a:b] for a, b in zip(begins[block].tolist(), ends[block].tolist())]
            for piece in set(pieces) - self.counts.keys():
                self.counts[piece] = self.count(piece)
            counted.append(np.fromiter(map(self.counts.__getitem__, pieces), np.int64, len(pieces)))
        return np.concatenate(counted)


@lru_cache(maxsize=1)
def transducer(path: str) -> CountingTransducer:
    """The transducer of a tokenizer file, kept by each process."""
    return CountingTransducer(path)


def count_tokens(texts: list[str], counter: CountingTransducer) -> np.ndarray:
    """The number of tokens of each text; the name of a special token in a text is one token."""
    special = re.compile("|".join(map(re.escape, counter.special)) or r"(?!)")
    parts = [special.split(text) for text in texts]
    firsts = np.cumsum([0, *map(len, parts)])
    data, begins, pieces_before = find_pieces(list(chain.from_iterable(parts)))
    total = np.append(0, np.cumsum(counter.count_all(data, begins)))
    return np.diff(total[pieces_before[firsts]]) + np.diff(firsts) - 1


def add_token_counts(documents: DataFrame, tokenizer_file: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per row: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``documents`` needs doc_id and text; other columns are ignored. A null text counts as empty and has no tokens;
    repeated rows are counted each. ``tokenizer_file`` describes a byte-level BPE tokenizer and lies at the same path
    on every machine; it defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = transducer(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        for part in in_parts(batches):
            texts = pc.fill_null(part.column(1), "")
            n_tokens = count_tokens(texts.to_pylist(), counter)
            columns = [part.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(n_tokens), pa.array(n_tokens > limit)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    narrow = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the ``documents`` table."""
    return add_token_counts(read_documents(spark, tables_dir))
