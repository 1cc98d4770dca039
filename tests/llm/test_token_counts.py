"""Token counts against the tokenizer library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from lexis.llm import token_counts

from .conftest import ROWS


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def counter():
    return token_counts.transducer(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))


def test_random_texts(tokenizer, counter):
    rng = random.Random(1)
    parts = ["a", "th", "ing", "'s", "'", "'re", "'v", " ", "  ", "\n", "\t ", "12", "!?", "--", "<|endoftext|>", "<|", "é", "中文", "​", "🙂", "A", "٣"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(5000)] + ["a" * 20000, " " * 3000, "ab=" * 9000]
    texts += ["".join(chr(rng.randrange(33, 0x3000)) for _ in range(60)) for _ in range(2000)]
    expected = [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert token_counts.count_tokens(texts, counter).tolist() == expected
    assert token_counts.count_tokens([], counter).tolist() == []


def test_counts_stay_right_when_transitions_are_forgotten(tokenizer, counter, monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_KNOWN", 100)
    monkeypatch.setattr(token_counts, "PIECES_AT_ONCE", 7)
    texts = [text or "" for _, text in ROWS]
    assert token_counts.count_tokens(texts, counter).tolist() == [len(e.ids) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_every_row_is_counted(docs, no_docs, tokenizer):
    found = sorted(tuple(r) for r in token_counts.add_token_counts(docs.where("doc_id is not null")).collect())
    sizes = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in ROWS if i is not None]
    assert found == sorted((i, n_bytes, n, n > 512) for i, n_bytes, n in sizes)
    assert token_counts.add_token_counts(no_docs).count() == 0
