"""Quality filter by a learned decision list over text statistics.

Each rule is a conjunction of thresholds that a person can read. Rules are
learned one after the other from labelled documents: a rule grows by the
threshold that best separates poor texts from good ones, loses the conditions
that don't hold up on other labelled texts, and the texts it covers are set
aside. The list becomes one Spark conditional expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexis.llm.staging import read_documents, stage

WORD_SPACE = r"[ \t-\r]+"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
THRESHOLDS = 24
MOST_RULES, MOST_CONDITIONS = 8, 3
LEAST_COVERED = 5
LEAST_PRECISION = 0.8

# What the rules look at, from the statistics of a text.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more."""
    window = lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))
    windows = F.when(F.size(words) >= 3, F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))

    def starts(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k - 1)["hash"] == x["hash"], F.lit(False)) | F.coalesce(F.get(ordered, k + 1)["hash"] == x["hash"], F.lit(False))
        return F.array_sort(F.transform(F.filter(ordered, same), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda start, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - start, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    return F.coalesce(let(F.array_sort(windows), lambda ordered: let(starts(ordered), covered)), F.lit(0)).cast("long")


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts over every whole text; a null text has none of anything."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WORD_SPACE), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    from_words = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).alias("n_repeat_words")
        ),
    )
    from_lines = let(lines, lambda l: F.struct(F.size(l).cast("long").alias("n_lines"), (F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines")))
    counted = documents.select(
        "doc_id",
        F.inline(F.array(F.struct(from_words.alias("w"), from_lines.alias("l"), *(
            F.regexp_count(text, F.lit(pattern)).cast("long").alias(name)
            for name, pattern in (("n_symbols", r"[#*$%&|<>]"), ("n_capitals", r"\p{Lu}"), ("n_marks", r"[!?:;=_~^@]"))
        )))),
    )
    return counted.select("doc_id", "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines", "n_capitals", "n_marks")


def fails_base(statistics: DataFrame) -> Column:
    """Too short, or mostly repeated."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def learn_rules(labelled: DataFrame) -> list[list[str]]:
    """Ordered conjunctions that mark poor texts, learned by sequential covering.

    ``labelled`` has one column per feature, ``poor`` (boolean) and ``grow``
    (boolean: rules grow on these rows and are pruned on the others). Every
    step is two aggregates over the labelled rows that the growing rule still
    covers: one for thresholds, one for what they separate. Without poor or good rows the
    list is empty.
    """
    rules: list[list[str]] = []
    while len(rules) < MOST_RULES:
        left = " and ".join(f"not ({' and '.join(rule)})" for rule in rules) or "true"
        rule: list[str] = []
        poor, good = _covered(labelled, [f"{left} and grow"])[0]
        while len(rule) < MOST_CONDITIONS and good and poor:
            inside = " and ".join([left, "grow", *rule])
            covered = labelled.where(inside)
            below = _thresholds(covered)
            counts = _covered(covered, below)
            tests = below + [test.replace("<=", ">") for test in below]
            counts += [(poor - p, good - g) for p, g in counts]
            gain = [p * (math.log2(p / (p + g)) - math.log2(poor / (poor + good))) if p else 0.0 for p, g in counts]
            best = max(range(len(tests)), key=gain.__getitem__, default=None)
            if best is None or gain[best] <= 0:
                break
            rule.append(tests[best])
            poor, good = counts[best]
        if not rule:
            break
        shorter = [rule[:n] for n in range(1, len(rule) + 1)]
        checked = _covered(labelled, [" and ".join([left, "not grow", *r]) for r in shorter])
        worth = [(p - g) / max(1, p + g) for p, g in checked]
        best = max(range(len(shorter)), key=lambda n: (worth[n], -n))
        poor, good = checked[best]
        if poor < LEAST_COVERED or poor < LEAST_PRECISION * (poor + good):
            break
        rules.append(shorter[best])
    return rules


def _thresholds(rows: DataFrame) -> list[str]:
    """Upper bounds on each feature at the quantiles of poor and of good rows, ends included, so that rare extremes have bounds of their own."""
    levels = [i / THRESHOLDS for i in range(THRESHOLDS + 1)]
    kinds = {"poor": F.col("poor"), "good": ~F.col("poor")}
    cuts = rows.agg(*(F.percentile_approx(F.when(of_kind, F.col(name)), levels, 1000).alias(f"{kind} {name}") for name in FEATURES for kind, of_kind in kinds.items())).first()
    return [f"{name} <= {float(cut)!r}D" for name in FEATURES for cut in sorted({cut for kind in kinds for cut in cuts[f"{kind} {name}"] or []})]


def _covered(rows: DataFrame, conditions: list[str]) -> list[tuple[int, int]]:
    """(poor, good) rows that meet each condition."""
    if not conditions:
        return []
    counts = rows.agg(*(F.count_if(F.expr(f"{c} and {kind}")) for c in conditions for kind in ("poor", "not poor"))).first()
    return list(zip(counts[::2], counts[1::2]))


def filter_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    ``documents`` needs doc_id and text, ``labels`` doc_id and quality (0 poor,
    1 good; null is ignored); other columns are ignored. Returns doc_id, the
    counts, base_failed, kept and ``rule``, the number of the learned rule that
    rejects the text (from 1, else null). Null and empty texts fail the base
    rules; repeated rows get equal verdicts.
    """
    statistics = stage(text_statistics(documents), "statistics").withColumn("base_failed", fails_base(documents))
    features = [F.expr(f"cast({value} as double)").alias(name) for name, value in FEATURES.items()]
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = statistics.where("not base_failed").join(known, "doc_id").select(
        *features, (F.col("quality") == 0).alias("poor"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grow")
    )
    rules = learn_rules(stage(labelled, "labelled"))
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        verdict = F.when(F.expr(" and ".join(rule)), number).otherwise(verdict)
    scored = statistics.select("*", *features).withColumn("rule", F.when(~F.col("base_failed"), verdict))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the ``documents`` table by rules learned from the marks in ``labels``."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return filter_quality(read_documents(spark, tables_dir), labels)
