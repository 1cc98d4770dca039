"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Texts that nobody marked are mostly, but not all, harmless. Non-negative
positive-unlabelled learning corrects for the toxic share among them: the risk
on harmless texts is the risk on unlabelled ones less the share that toxic
texts contribute, and never less than nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.llm.staging import read_documents

THRESHOLD = 0.7
# Most texts of each kind that the classifier is fitted on; every text is scored.
FITTED_TOXIC = 2_000
FITTED_UNLABELLED = 6_000
# Features of fewer texts say nothing about others; those of a larger share of unlabelled texts are common words.
LEAST_TEXTS = 5
MOST_SHARE = 0.2
# Beginnings of words are features too: they carry a stem to forms that were never seen.
STEM_LENGTHS = (5, 6, 7)
KEPT_WORDS = 300_000
_LETTERS = re.compile(r"[^\W\d_]+")


def is_held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from, so that accuracy can be measured on them."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")), F.lit(0)) % 3 == 1


def words_of(text: str | None) -> set[str]:
    return set(_LETTERS.findall((text or "").lower()))


def features_of(word: str) -> list[str]:
    return [word] + [word[:n] + "-" for n in STEM_LENGTHS if len(word) >= n]


class WordScorer(dict):
    """A linear classifier over the distinct words of a text and their stems.

    Maps a word to its share of the score; the table of words seen is bounded.
    """

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __reduce__(self):
        return WordScorer, (self.weights, self.bias)

    def __missing__(self, word: str) -> float:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = share = sum(self.weights.get(feature, 0.0) for feature in features_of(word))
        return share

    def score(self, text: str | None) -> float:
        total = self.bias + sum(map(self.__getitem__, sorted(words_of(text))))
        return 1 / (1 + math.exp(-min(30.0, max(-30.0, total))))


NOTHING_LEARNED = WordScorer({}, -5.0)


def fit_positive_unlabelled(
    toxic: Iterable[set[str]], unlabelled: Iterable[set[str]], prior: float, rounds: int = 150, rate: float = 0.05, shrink: float = 2e-4
) -> WordScorer:
    """Minimise the non-negative positive-unlabelled risk of the logistic loss.

    ``prior`` is the toxic share among unlabelled texts. Features of very few
    or very many texts are left out and small weights are shrunk to zero.
    Without toxic texts nothing can be learned, and every text scores near 0.
    """
    number: dict[str, int] = {}

    def numbered(words: set[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [number.setdefault(feature, len(number)) for word in sorted(words) for feature in features_of(word)]
        features, times = np.unique(np.array(found, np.int32), return_counts=True)
        return features, times.astype(np.int32)

    texts = [numbered(words) for words in toxic]
    n_toxic = len(texts)
    texts += [numbered(words) for words in unlabelled]
    n_other = len(texts) - n_toxic
    if not n_toxic or not n_other:
        return NOTHING_LEARNED
    seen = np.bincount(np.concatenate([features for features, _ in texts]), minlength=len(number))
    common = np.bincount(np.concatenate([features for features, _ in texts[n_toxic:]]), minlength=len(number))
    kept = (seen >= LEAST_TEXTS) & (common <= MOST_SHARE * n_other)
    column = np.where(kept, np.cumsum(kept) - 1, -1)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(features) for features, _ in texts])
    col = column[np.concatenate([features for features, _ in texts])]
    times = np.concatenate([n for _, n in texts])[col >= 0]
    row, col = row[col >= 0], col[col >= 0]
    weights, moment, square = (np.zeros(kept.sum() + 1) for _ in range(3))
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, rounds + 1):
        z = np.bincount(row, weights[:-1][col] * times, len(texts)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        harmless_loss = np.logaddexp(0, z)
        harmless_risk = harmless_loss[n_toxic:].mean() - prior * harmless_loss[:n_toxic].mean()
        pull = np.concatenate([-prior * p[:n_toxic] / n_toxic, p[n_toxic:] / n_other])
        if harmless_risk < 0:
            pull[:] = 0  # the estimate is overfitted and counts as nothing
        slope = pull + np.concatenate([prior * (p[:n_toxic] - 1) / n_toxic, np.zeros(n_other)])
        gradient = np.append(np.bincount(col, slope[row] * times, kept.sum()), slope.sum())
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        scale = np.sqrt(square / (1 - 0.99**step)) + 1e-4
        weights -= rate * moment / (1 - 0.9**step) / scale
        shrunk = np.abs(weights[:-1]) - rate * shrink / scale[:-1]
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(shrunk, 0)
    return WordScorer({feature: float(weights[column[i]]) for feature, i in number.items() if kept[i] and weights[column[i]]}, float(weights[-1]))


def _share(column: str, part: float) -> Column:
    """A repeatable random share of the rows, chosen by a hash of the id."""
    return F.pmod(F.xxhash64(column, F.lit("fit")), F.lit(1_000_000)) < int(part * 1_000_000)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> WordScorer:
    """Fit on at most ``FITTED_TOXIC`` toxic and ``FITTED_UNLABELLED`` other texts that are not held out.

    A document counts as toxic when all of its labels say so. Copies of a text
    are fitted once. The toxic share is taken from the labels. One task fits the
    sample, and only the weights that are not zero come back from it.
    """
    known = labels.where(~is_held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.min("toxic").alias("toxic"))
    n_known, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_toxic:
        return NOTHING_LEARNED
    texts = documents.select("doc_id", "text").where(~is_held_out(F.col("doc_id")) & F.col("text").isNotNull())
    chosen = known.where("toxic = 1").where(_share("doc_id", FITTED_TOXIC / n_toxic)).select("doc_id").limit(FITTED_TOXIC)
    toxic = texts.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").limit(FITTED_TOXIC)
    unlabelled = texts.where(_share("doc_id", FITTED_UNLABELLED / max(1, documents.count()))).select("text").limit(FITTED_UNLABELLED)

    prior = min(0.9, max(1e-4, n_toxic / n_known))

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("text")
        toxic, other = (map(words_of, sample["text"][sample["toxic"] == is_toxic]) for is_toxic in (True, False))
        model = fit_positive_unlabelled(toxic, other, prior)
        return pd.DataFrame({"feature": [None, *model.weights], "weight": [model.bias, *model.weights.values()]})

    sample = toxic.distinct().withColumn("toxic", F.lit(True)).union(unlabelled.distinct().withColumn("toxic", F.lit(False)))
    weights = dict(map(tuple, sample.groupBy().applyInPandas(fit, "feature string, weight double").collect()))
    return WordScorer(weights, weights.pop(None)) if weights else NOTHING_LEARNED


def score_toxicity(documents: DataFrame, model: WordScorer) -> Column:
    """The score of ``documents.text`` as a column: 0 to 1, higher means likelier toxic."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype("float64")

    return score(documents["text"])


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: doc_id, held_out, score, predicted (1 from ``THRESHOLD`` on).

    Only the words of a text enter its score. A null or empty text gets the
    score of no words, repeated rows get equal scores, a null doc_id is kept,
    and columns other than doc_id and text (toxic in ``labels``) are ignored.
    """
    documents = documents.select("doc_id", "text")
    scored = documents.withColumn("score", score_toxicity(documents, fit_toxicity(documents, labels)))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from the toxic marks in ``labels``."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return toxicity(read_documents(spark, tables_dir), labels)
