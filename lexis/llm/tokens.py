"""Token ids of texts under a byte-level BPE vocabulary, and how long documents are cut."""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR_ID = 0


@lru_cache(maxsize=1)
def encoding(tokenizer_dir: str | None = None) -> tiktoken.Encoding:
    """The vocabulary, loaded once per process; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def document_ids(text: str | None, tokenizer_dir: str | None = None) -> array:
    """The ids of a text (none for null) and the separator that ends every document.

    Strings that name special tokens are ordinary text.
    """
    ids = array("I", encoding(tokenizer_dir).encode_ordinary(text or ""))
    ids.append(SEPARATOR_ID)
    return ids


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first can be shorter than the capacity."""
    first = length % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]
