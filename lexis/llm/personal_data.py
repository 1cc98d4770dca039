"""Personal data and secrets in texts, as spans in code points.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are
found by pattern and check. Secrets have no fixed form, so several weak
labelers vote on every long word, and on every word that is assigned to a name
that secrets are given. Expectation-maximisation finds from all votes how far
each labeler can be trusted, without any labelled text. Its estimates are the
labels from which a logistic regression learns to tell secrets by their votes
and their characters.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.llm.quality_rules import let
from lexis.llm.staging import read_documents

# Kinds in the order in which spans are listed. Quantifiers are possessive and words are only entered at their
# start (or where the last match ended), so long runs of letters or digits take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])[0-9](?:[ -]?+[0-9]){15,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
LONG_WORD = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
KINDS = ["email", "ip", "card", "phone", "secret"]

SECRET_NAMES = ["token", "secret", "password", "passwd", "api_key", "apikey", "access_key", "private_key", "bearer", "credential"]
# A value of any length after a name of secrets and a sign, without the full stop of a sentence.
NAMED_WORD = rf"""(?<=[=: "'])(?<=[=:][ "']{{0,2}})(?<=(?i:{"|".join(SECRET_NAMES)})["']?[ ]?[=:][ ]?["']?)[^\s"'<>,;]{{4,}}(?<![.])"""
SECRET = f"{LONG_WORD}|{NAMED_WORD}"
KEY_SHAPES = r"^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{30,}|(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_-]{24,})$"
CONTEXT_CHARS = 24
ACCEPTED = 0.5

PLACE = "struct<start:int,end:int,value:string>"
BLOCK_ITEMS, BLOCK_CHARS = 512, 4096


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("long"), F.lit(256)) <= 255)


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


def read_on(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], found_type: str) -> Column:
    """Reads a filled array from left to right: struct of end (where reading got to in a text) and found (one value per item).

    ``step`` takes the end so far and an item and gives the new end and the item's value. Appending copies an array,
    so values are gathered in short blocks first, which keeps the time in proportion to the number of items.
    """
    none = lambda kind: F.array().cast(f"array<{kind}>")

    def add(done: Column, place: Column) -> Column:
        end, value = step(done["end"], F.get(items, place))
        return F.struct(end.alias("end"), F.concat(done["found"], F.array(value)).alias("found"))

    def add_block(done: Column, block: Column) -> Column:
        places = F.sequence(block * BLOCK_ITEMS, F.least((block + 1) * BLOCK_ITEMS, F.size(items)) - 1)
        read = F.aggregate(places, F.struct(done["end"].alias("end"), none(found_type).alias("found")), add)
        return let(read, lambda r: F.struct(r["end"].alias("end"), F.concat(done["blocks"], F.array(r["found"])).alias("blocks")))

    start = F.struct(F.lit(0).alias("end"), none(f"array<{found_type}>").alias("blocks"))
    blocks = F.sequence(F.lit(0), F.ceil(F.size(items) / BLOCK_ITEMS).cast("int") - 1)
    return F.aggregate(blocks, start, add_block, lambda done: F.struct(done["end"].alias("end"), F.flatten(done["blocks"]).alias("found")))


def in_blocks(text: Column) -> Column:
    """``text`` in pieces of ``BLOCK_CHARS``: finding a place in a string takes time in proportion to what lies before it."""
    return F.when(F.length(text) <= BLOCK_CHARS, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), 0))


def part_of(blocks: Column, start: Column, length: Column) -> Column:
    """``length`` characters from place ``start`` (from 0) of a text in blocks."""
    first = F.floor(start / BLOCK_CHARS).cast("int")
    last = F.floor((start + length) / BLOCK_CHARS).cast("int")
    return F.substring(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""), start % BLOCK_CHARS + 1, length)


def located(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` with its place: array of (start, end, value).

    The pieces between the matches and the matches themselves add up to the text, which gives the places.
    """

    def step(end: Column, pair: Column) -> tuple[Column, Column]:
        start = end + F.length(pair["gap"])
        after = start + F.length(pair["value"])
        return after, F.struct(start.alias("start"), after.alias("end"), pair["value"].alias("value"))

    def places(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        pairs = F.zip_with(gaps, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        return let(pairs, lambda pairs: read_on(pairs, step, PLACE))["found"]

    none = F.array().cast(f"array<{PLACE}>")
    return let(F.regexp_extract_all(text, F.lit(pattern), 0), lambda found: F.when(F.size(found) == 0, none).otherwise(places(found)))


def _spans(kind: str, found: Column) -> Column:
    return F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def checked_spans(text: Column) -> dict[str, Column]:
    """Spans of each well-formed kind; a match that fails its check is dropped."""
    emails = F.when(F.contains(text, F.lit("@")), located(text, EMAIL)).otherwise(F.array().cast(f"array<{PLACE}>"))
    return {
        "email": _spans("email", emails),
        "ip": _spans("ip", F.filter(located(text, IP), lambda s: _is_ip(s["value"]))),
        "card": _spans("card", F.filter(located(text, CARD), lambda s: _is_card(s["value"]))),
        "phone": _spans("phone", F.filter(located(text, PHONE), lambda s: _is_phone(s["value"]))),
    }


# What is noted of each candidate, one bit each: the labelers' votes, then what else the classifier looks at.
MARKS = ["key_shape", "named", "assigned", "mixed", "joined", "varied", "digit", "upper", "lower", "other", "long", "is_word"]
# Labelers that have a say about long words, and about shorter ones, which are all named and assigned.
LABELERS = {True: ["key_shape", "named", "assigned", "mixed"], False: ["joined", "varied"]}


def secret_marks(text: Column) -> Column:
    """Words that may be secrets, with their marks: array of (start, end, marks)."""

    def marked(blocks: Column, s: Column) -> Column:
        before = F.lower(part_of(blocks, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)), F.least(s["start"], F.lit(CONTEXT_CHARS))))
        value = s["value"]
        tests = {
            "key_shape": value.rlike(KEY_SHAPES),
            "named": before.rlike("(?:" + "|".join(SECRET_NAMES) + ")[^a-z]*$"),
            "assigned": before.rlike("[=:] *[\"']?$"),
            "mixed": value.rlike("[0-9].*[A-Za-z].*[0-9]"),
            "joined": before.rlike("(?:=|[\"'])$"),
            "varied": value.rlike("[0-9]|[a-z].*[A-Z]|[^A-Za-z0-9].*[^A-Za-z0-9]"),
            "digit": value.rlike("[0-9]"),
            "upper": value.rlike("[A-Z]"),
            "lower": value.rlike("[a-z]"),
            "other": value.rlike("[^A-Za-z0-9]"),
            "long": F.length(value) >= 32,
            "is_word": value.rlike("^[A-Za-z0-9+/_-]{20,}$"),
        }
        marks = sum((F.when(tests[name], 1 << bit).otherwise(0) for bit, name in enumerate(MARKS)), F.lit(0))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), marks.alias("marks"))

    return let(located(text, SECRET), lambda found: let(in_blocks(text), lambda blocks: F.transform(found, lambda s: marked(blocks, s))))


def estimate_secrets(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How probable a secret is for each row of ``votes`` (one column per labeler), seen ``counts`` times.

    Expectation-maximisation, starting from the majority. One secret and one
    other word on which labelers are mostly right are assumed on top, so that
    votes never seen have a defined answer.
    """
    share, on_secret, on_other = 0.1, np.full(votes.shape[1], 0.8), np.full(votes.shape[1], 0.1)
    for _ in range(rounds):
        odds = math.log(share / (1 - share)) + np.where(votes, np.log(on_secret / on_other), np.log((1 - on_secret) / (1 - on_other))).sum(axis=1)
        probable = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        secret, other = counts * probable, counts * (1 - probable)
        share = (1 + secret.sum()) / (2 + counts.sum())
        on_secret, on_other = (0.8 + secret @ votes) / (1 + secret.sum()), (0.1 + other @ votes) / (1 + other.sum())
    return probable


def fit_logistic(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float = 0.01, steps: int = 50) -> np.ndarray:
    """Weights (the constant last) of a logistic regression on labels between 0 and 1, by damped Newton steps."""
    x = np.column_stack([features, np.ones(len(features))])
    loss = lambda w: counts @ (np.logaddexp(0, x @ w) - labels * (x @ w)) + penalty / 2 * w @ w
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        step = np.linalg.solve((x.T * (counts * p * (1 - p))) @ x + penalty * np.eye(len(weights)), x.T @ (counts * (labels - p)) - penalty * weights)
        size = 1.0
        while size > 1e-6 and loss(weights + size * step) > loss(weights):
            size /= 2
        weights = weights + size * step
    return weights


def train_span_classifier(documents: DataFrame) -> dict[bool, list[float]]:
    """Weights of the marks and a constant, for long words (True) and for shorter ones, from all candidates in ``documents``.

    Only the number of candidates with equal marks reaches the driver. Every
    combination of votes is learned from at least a little, so that a kind of
    secret that these texts lack is still told by its votes.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select(F.explode(secret_marks(text)).alias("span")).groupBy("span.marks").count().collect()
    weights = {}
    for is_word, labelers in LABELERS.items():
        columns = [MARKS.index(name) for name in labelers]
        counts = Counter({tuple(row["marks"] >> bit & 1 for bit in range(len(MARKS))): row["count"] for row in found if bool(row["marks"] >> MARKS.index("is_word") & 1) == is_word})
        for votes in product((0, 1), repeat=len(labelers)):
            marks = np.zeros(len(MARKS), int)
            marks[columns], marks[MARKS.index("is_word")] = votes, is_word
            counts[tuple(marks.tolist())] += 0
        features, seen = np.array(list(counts)), np.array(list(counts.values()), float)
        labels = estimate_secrets(features[:, columns], seen)
        weights[is_word] = fit_logistic(features, labels, np.maximum(seen, 1)).tolist()
    return weights


def is_secret(marks: Column, weights: dict[bool, list[float]]) -> Column:
    """Whether the classifier finds a secret more probable than ``ACCEPTED``."""
    score = lambda w: sum((F.when(marks.bitwiseAND(1 << bit) != 0, w[bit]).otherwise(0.0) for bit in range(len(MARKS))), F.lit(w[-1]))
    least = math.log(ACCEPTED / (1 - ACCEPTED))
    return F.when(marks.bitwiseAND(1 << MARKS.index("is_word")) != 0, score(weights[True]) >= least).otherwise(score(weights[False]) >= least)


def find_spans(documents: DataFrame, text: str = "text") -> Column:
    """All spans of a text by kind and start, as one column: array of (kind, start, end)."""
    weights = train_span_classifier(documents.select(F.col(text).alias("text")))
    whole = F.coalesce(F.col(text), F.lit(""))
    chosen = F.filter(secret_marks(whole), lambda s: is_secret(s["marks"], weights))
    return F.concat(*checked_spans(whole).values(), _spans("secret", chosen))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Counts and spans of every document.

    ``documents`` needs doc_id and text; other columns are ignored. Returns
    doc_id, n_email, n_ip, n_card, n_phone, n_secret, base_sha256 (a digest of
    the spans found by pattern and check) and spans, each written kind:start:end
    with the end exclusive. Null and empty texts have no spans; repeated rows
    get equal results.
    """
    found = documents.select("doc_id", F.inline(F.array(F.struct(find_spans(documents).alias("found")))))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"] != "secret")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"), count("secret"))


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping spans the first stands for all."""

    def masked(blocks: Column, items: Column) -> Column:
        def step(end: Column, s: Column) -> tuple[Column, Column]:
            piece = F.concat(part_of(blocks, end, s["start"] - end), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
            return F.greatest(end, s["end"]), F.when(s["start"] >= end, piece)

        rest = lambda done: F.concat(F.array_join(done["found"], ""), F.substring(text, done["end"] + 1, F.length(text)))
        return let(read_on(items, step, "string"), rest)

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    whole = let(ordered, lambda items: let(in_blocks(text), lambda blocks: masked(blocks, items)))
    return F.when(F.size(spans) == 0, text).otherwise(whole)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and secrets in the ``documents`` table."""
    return find_personal_data(read_documents(spark, tables_dir))
