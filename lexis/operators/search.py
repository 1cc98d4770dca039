"""All-words ranked keyword search over weighted postings.

A query is a set of words. A document is a hit when it holds every distinct
word, and its score is the sum of the words' weights (tf / df) added in
ascending word order, so scores are repeatable bit for bit whatever the plan.
Hits are ranked by score descending, then doc ascending.

Input postings are ``term, doc, weight`` (plus anything else). Words match terms
exactly: nothing is lower-cased, trimmed or split.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexis.operators.ranking import rank_by, rank_within, top_rows, top_within
from lexis.operators.score_lines import NO_HITS_TEXT
from lexis.operators.skew import join_per_key
from lexis.session import new_run_dir

ANSWERS_PER_TASK = 20_000_000
POSTINGS_PER_SHARE = 1_000_000


def rank_order() -> list[Column]:
    """Score descending, then doc ascending."""
    return [F.col("score").desc(), F.col("doc").asc()]


def query_words(words: Iterable[str]) -> list[str]:
    """The distinct words of a query in binary order; an empty query is refused."""
    if isinstance(words, str):
        raise TypeError("query words must be a list of words, not one string")
    distinct = sorted(set(words))
    if not distinct:
        raise ValueError("a query needs at least one word")
    return distinct


def ordered_sum(term: str = "term", weight: str = "weight") -> Column:
    """Aggregate: the sum of ``weight`` added in ascending ``term`` order.

    Each group holds at most one item per query word, so the collected list is
    bounded by the query length.
    """
    items = F.array_sort(F.collect_list(F.struct(F.col(term).alias("t"), F.col(weight).alias("w"))))
    return F.aggregate(items, F.lit(0.0).cast("double"), lambda acc, x: acc + x["w"])


def filter_terms(postings: DataFrame, words: Iterable[str]) -> DataFrame:
    """Postings whose term is one of ``words``; pushed to the scan when reading Parquet."""
    return postings.where(F.col("term").isin(query_words(words)))


def score_documents(weighted: DataFrame, words: Iterable[str]) -> DataFrame:
    """``doc, score, matched`` for every doc holding at least one distinct word.

    ``matched`` counts the distinct words the doc holds and ``score`` sums their
    weights in word order. Postings with a null weight never match.
    """
    distinct = query_words(words)
    hits = filter_terms(weighted, distinct).where(F.col("weight").isNotNull())
    return hits.groupBy("doc").agg(ordered_sum().alias("score"), F.count(F.lit(1)).alias("matched"))


def require_all_terms(scored: DataFrame, n_words: int) -> DataFrame:
    """Keep the docs that hold all ``n_words`` words: ``doc, score``."""
    return scored.where(F.col("matched") == n_words).select("doc", "score")


def search(weighted: DataFrame, words: Iterable[str], limit: int | None = None) -> DataFrame:
    """Answer one query: ``doc, score, rank`` for the docs holding every word.

    With ``limit`` only the best ``limit`` hits come back (a distributed top-k);
    without it every hit is ranked by a range-partitioned sort.
    """
    distinct = query_words(words)
    hits = require_all_terms(score_documents(weighted, distinct), len(distinct))
    if limit is not None:
        return top_rows(hits, rank_order(), limit).select("doc", "score", "rank")
    return rank_by(hits, rank_order()).select("doc", "score", "rank")


def intersect_hits(weighted: DataFrame, a: str, b: str) -> DataFrame:
    """Docs holding both words: ``doc, first_weight, second_weight, score``.

    ``first`` is the smaller word in binary order. When both words are the same
    each doc holding it appears once with both weights equal to its weight and
    ``score`` equal to that weight.
    """
    first, second = sorted([a, b])
    usable = weighted.where(F.col("weight").isNotNull())
    left = usable.where(F.col("term") == first).select("doc", F.col("weight").alias("first_weight"))
    if first == second:
        return left.select("doc", "first_weight", F.col("first_weight").alias("second_weight"),
                           F.col("first_weight").alias("score"))
    right = usable.where(F.col("term") == second).select("doc", F.col("weight").alias("second_weight"))
    return left.join(right, "doc").select(
        "doc", "first_weight", "second_weight", (F.col("first_weight") + F.col("second_weight")).alias("score")
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``query_id`` (retried rows repeat the whole row)."""
    return requests.select("query_id", "terms").dropDuplicates(["query_id"])


def request_words(requests: DataFrame) -> DataFrame:
    """``query_id, term``: the distinct words of every distinct request."""
    return distinct_requests(requests).select(
        "query_id", F.explode(F.array_distinct("terms")).alias("term")
    )


def word_counts(requests: DataFrame) -> DataFrame:
    """``query_id, words``: the number of distinct words per request (0 for none)."""
    return distinct_requests(requests).select(
        "query_id", F.when(F.col("terms").isNull(), 0).otherwise(F.size(F.array_distinct("terms"))).cast("long").alias("words")
    )


def group_requests(requests: DataFrame, *same: str) -> DataFrame:
    """``query_id, question, terms``: requests for the same words share a ``question``, which is answered once.

    ``terms`` are the distinct words in order. Requests that also differ in a
    column of ``same`` are different questions. Requests that can have no
    hits, without words or with a null among them, are left out. The result is
    a written table.
    """
    spark = requests.sparkSession
    folder = new_run_dir(spark, "questions")
    distinct = requests.dropDuplicates(["query_id"]).select("query_id", F.array_sort(F.array_distinct("terms")).alias("terms"), *same)
    asked = distinct.where((F.size("terms") > 0) & ~F.exists("terms", lambda word: word.isNull()))
    # Written before they are joined, so that every reader sees the same numbers.
    numbered = asked.select("terms", *same).distinct().withColumn("question", F.monotonically_increasing_id())
    numbered.write.parquet(f"{folder}/numbered")
    asked.join(spark.read.parquet(f"{folder}/numbered"), ["terms", *same]).write.parquet(f"{folder}/asked")
    return spark.read.parquet(f"{folder}/asked").select("query_id", "question", "terms", *same)


def questions(asked: DataFrame) -> DataFrame:
    """The questions of ``group_requests`` as requests of their own: ``query_id`` is the question."""
    return asked.drop("query_id").withColumnRenamed("question", "query_id").dropDuplicates(["query_id"])


def for_each_request(answers: DataFrame, asked: DataFrame) -> DataFrame:
    """Answers to questions, one row per question, given to every request that asks them."""
    return answers.withColumnRenamed("query_id", "question").join(asked.select("question", "query_id"), "question").drop("question")


def hits_for_each_request(ranked: DataFrame, asked: DataFrame) -> DataFrame:
    """``query_id, doc, score, rank`` for every request from the ranked hits of its question.

    The hits of a question with very many answers are dealt over several tasks.
    The copies of a hit follow each other, so a written table keeps them in little space.
    """
    hits = ranked.groupBy("query_id").agg(F.count(F.lit(1)).alias("_hits")).withColumnRenamed("query_id", "question")
    uses = asked.groupBy("question").agg(F.count(F.lit(1)).alias("_uses"))
    answers = hits.join(uses, "question").select("question", (F.col("_hits") * F.col("_uses")).alias("_answers"))
    askers = asked.select("question", "query_id").join(answers, "question")
    ranked = ranked.withColumnRenamed("query_id", "question")
    joined = join_per_key(ranked, askers, "question", size="_answers", spread_by="doc", hot_rows=ANSWERS_PER_TASK)
    return joined.select("query_id", "doc", "score", "rank")


def rank_hits(hits: DataFrame, limit: int | None = None) -> DataFrame:
    """Hits ranked within each request, or only the best ``limit`` of each: ``query_id, doc, score, rank``."""
    if limit is None:
        ranked = rank_within(hits, ["query_id"], rank_order())
    else:
        ranked = top_within(hits, ["query_id"], rank_order(), limit)
    return ranked.select("query_id", "doc", "score", "rank")


def search_batch(weighted: DataFrame, requests: DataFrame, limit: int | None = None) -> DataFrame:
    """Answer a table of requests ``query_id, terms`` in one job.

    Returns ``query_id, doc, score, rank``: the hits of ``batch_hits`` ranked
    within each request by score descending, then doc ascending. With ``limit``
    only the best ``limit`` hits of each request come back. Requests for the
    same words are answered and ranked once.
    """
    asked = group_requests(requests)
    path = new_run_dir(weighted.sparkSession, "ranked")
    # Written once, since they are counted before they are given to the requests.
    rank_hits(batch_hits(weighted, questions(asked)), limit).write.parquet(path)
    return hits_for_each_request(weighted.sparkSession.read.parquet(path), asked)


def batch_hits(weighted: DataFrame, requests: DataFrame) -> DataFrame:
    """Unranked hits ``query_id, doc, score`` of a table of requests.

    Each request is led by its rarest word: only the docs holding that word
    are candidates. A candidate is checked against the request's other words
    where the doc's postings lie, so only hits leave the task.
    """
    return _hits(weighted.where(F.col("weight").isNotNull()), requests, ["weight"]).withColumnRenamed("weight", "score")


def _hits(postings: DataFrame, requests: DataFrame, values: Sequence[str]) -> DataFrame:
    """``query_id, doc`` for the docs that hold all words of a request, with the sum of each of ``values`` in word order."""
    spark = postings.sparkSession
    words = request_words(requests)
    asked_path = _write_asked(postings, words, values)
    asked = spark.read.parquet(asked_path)
    sizes = asked.groupBy("term").agg(F.count(F.lit(1)).alias("_size"))
    per_query = words.join(sizes.hint("merge"), "term", "left").groupBy("query_id").agg(
        F.array_sort(F.collect_list("term")).alias("_words"),
        F.count(F.lit(1)).alias("_n"),
        F.count("_size").alias("_known"),
        F.min(F.struct("_size", "term")).alias("_rarest"),
        *[F.bit_or(mark).alias(f"_mark_{i}") for i, mark in enumerate(_marks("term"))],
    )
    # A word without postings means the request has no hits; the rarest word leads.
    path = new_run_dir(spark, "lead-words")
    per_query.where(F.col("_n") == F.col("_known")).select("query_id", "_words", "_mark_0", "_mark_1", "_rarest.*").write.parquet(path)
    leads = spark.read.parquet(path)

    single = leads.where(F.size("_words") == 1).select("query_id", "term", "_size")
    led = single.groupBy("term").agg((F.count(F.lit(1)) * F.max("_size")).alias("_candidates"))
    alone = join_per_key(asked, single.drop("_size").join(led, "term"), "term", size="_candidates", spread_by="doc")
    holds_all = _may_hold_all() & F.forall("_words", lambda word: F.array_contains("_terms", word))
    session = _joining_in_place(spark)
    leads = session.read.parquet(path).where(F.size("_words") > 1).drop("_size")
    several = _join_docs(session.read.parquet(asked_path), leads, values, holds_all)
    path = new_run_dir(spark, "hits")
    several.select("query_id", "doc", *[_sum_held("_words", value).alias(value) for value in values]).write.parquet(path)
    return alone.select("query_id", "doc", *values).unionByName(spark.read.parquet(path))


def _write_asked(postings: DataFrame, words: DataFrame, values: Sequence[str]) -> str:
    """Write the postings of the words in ``words`` once, for the several steps that read them; returns their folder."""
    path = new_run_dir(postings.sparkSession, "asked-postings")
    asked = postings.join(words.select("term").distinct().hint("merge"), "term", "left_semi")
    asked.select("term", "doc", *values).write.parquet(path)
    return path


def _join_docs(asked: DataFrame, leads: DataFrame, values: Sequence[str], holds: Column) -> DataFrame:
    """Join lead words with the docs that hold them, keeping the pairs that meet ``holds``.

    ``leads`` has ``query_id, term`` and columns about the request. A pair also
    has ``_terms``, the asked words of the doc, a list of each of ``values`` in
    the same order, and ``_held_0, _held_1``, the marks of the words. The docs
    are dealt into shares and every share gets a copy of the leads. Pairs are
    made and tested within a share, so those that fail, mostly very many, are
    never shuffled, and a common word is spread over all shares. Both tables come
    from a session of ``_joining_in_place``.
    """
    spark = asked.sparkSession
    shares = max(2 * spark.sparkContext.defaultParallelism, asked.count() // POSTINGS_PER_SHARE)
    dealt = asked.withColumn("_share", F.pmod(F.xxhash64("doc"), F.lit(shares))).repartition("_share")
    items = F.array_sort(F.collect_list(F.struct("term", *values))).alias("_items")
    held = [F.bit_or(mark).alias(f"_held_{i}") for i, mark in enumerate(_marks("term"))]
    docs = dealt.groupBy("_share", "doc").agg(items, *held).select(
        "_share", "doc", "_held_0", "_held_1", F.col("_items.term").alias("_terms"), *[F.col(f"_items.{v}").alias(v) for v in values]
    )
    every_share = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long")))
    copies = leads.withColumn("_share", every_share).repartition("_share")
    pairs = dealt.select("_share", "term", "doc").join(copies.hint("merge"), ["_share", "term"])
    return pairs.join(docs.hint("shuffle_hash"), ["_share", "doc"]).where(holds)


def _joining_in_place(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` in which tables dealt by one column are joined on further columns without a shuffle."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    return session


def _sum_held(words: Column | str, value: str) -> Column:
    """The sum of ``value`` over ``words``, added in their order, in a row of ``_join_docs`` whose doc holds them all."""
    held = lambda word: F.get(F.col(value), (F.array_position("_terms", word) - 1).cast("int"))
    return F.aggregate(words, F.lit(0.0), lambda total, word: total + held(word))


def _marks(term: Column | str) -> list[Column]:
    """Two numbers with one bit set each, by the hash of a word."""
    return [F.expr(f"shiftleft(1L, cast(pmod(shiftright(xxhash64({term}), {place}), 64) as int))") for place in (0, 20)]


def _mark_docs(postings: DataFrame) -> DataFrame:
    """Postings with ``_held_0, _held_1``: the marks of all words that their doc holds among the postings."""
    per_doc = Window.partitionBy("doc")
    return postings.select("*", *[F.bit_or(mark).over(per_doc).alias(f"_held_{i}") for i, mark in enumerate(_marks("term"))])


def _may_hold_all() -> Column:
    """Whether a doc has the marks of all words of a request. A doc that holds the words always has."""
    return (F.col("_held_0").bitwiseAND(F.col("_mark_0")) == F.col("_mark_0")) & (
        F.col("_held_1").bitwiseAND(F.col("_mark_1")) == F.col("_mark_1")
    )


def _may_hold_one() -> Column:
    """Whether a doc has marks in common with some words. A doc that holds one of them always has."""
    return (F.col("_held_0").bitwiseAND(F.col("_mark_0")) != 0) & (F.col("_held_1").bitwiseAND(F.col("_mark_1")) != 0)


def matched_postings(
    postings: DataFrame, words: DataFrame, applies: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """The postings of every request's words in the docs that hold its rarest word.

    ``words`` has one row per request and distinct word (``query_id, term``) and
    ``postings`` has ``term, doc``; further columns of both are carried along.
    ``applies`` is a condition on these columns that a posting must meet to
    count for a word, such as a time span. The result is one table for requests of
    a single word and one for the others, both with ``_n``, the request's number
    of words: a doc with ``_n`` rows holds them all. Docs that can't hold all
    words are mostly left out while they are joined, by bits that stand for their words.
    """
    spark = postings.sparkSession
    about_word = [c for c in words.columns if c not in ("query_id", "term")]
    values = [c for c in postings.columns if c not in ("term", "doc")]
    applies = F.lit(True) if applies is None else applies
    asked = postings.join(words.select("term").distinct(), "term", "left_semi")

    sizes = asked.groupBy("term").agg(F.count(F.lit(1)).alias("_size"))
    per_query = words.join(sizes, "term", "left").groupBy("query_id").agg(
        F.collect_list(F.struct("term", *about_word)).alias("_words"),
        F.count(F.lit(1)).alias("_n"),
        F.count("_size").alias("_known"),
        F.min(F.struct("_size", "term", *about_word)).alias("_rarest"),
        *[F.bit_or(mark).alias(f"_mark_{i}") for i, mark in enumerate(_marks("term"))],
    )
    # A word without postings means the request has no hits; the rarest word leads.
    leads = per_query.where(F.col("_n") == F.col("_known")).select("query_id", "_words", "_n", "_mark_0", "_mark_1", "_rarest.*")
    leads = leads.withColumn("_single", F.col("_n") == 1)
    # A lead word gives a candidate for each of its postings and each request that it leads.
    led = leads.groupBy("term", "_single").agg((F.count(F.lit(1)) * F.max("_size")).alias("_candidates"))
    # Written once, so that the branches below don't count the postings again.
    path = new_run_dir(spark, "lead-words")
    leads.drop("_size").join(led, ["term", "_single"]).write.parquet(path)
    leads = spark.read.parquet(path)

    found = ["query_id", "doc", "_n", "term", *about_word, *values]
    alone = join_per_key(asked, leads.where("_single").drop("_words"), "term", size="_candidates", spread_by="doc")
    several = join_per_key(_mark_docs(asked), leads.where("not _single"), "term", size="_candidates", spread_by="doc")
    several = several.where(_may_hold_all() & applies)
    others = F.filter("_words", lambda word: word["term"] != F.col("term"))
    probes = several.select("query_id", "doc", "_n", F.inline(others))
    rest = probes.join(asked, ["term", "doc"]).where(applies)
    return alone.where(applies).select(found), several.select(found).unionByName(rest.select(found))


def hits_by_version(weights: DataFrame, requests: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Unranked hits in several versions of an index at once: ``query_id, doc`` and a score per version.

    ``weights`` has ``term, doc`` and one weight column for each of ``versions``,
    null where that version lacks the posting. A doc's score is null in the
    versions where it lacks a word. Candidates are looked for once.
    """
    return _hits(weights, requests, versions).where(F.coalesce(*versions).isNotNull())


def reload_impact(weights: DataFrame, requests: DataFrame) -> DataFrame:
    """How a load would change each request's answer; ``weights`` come from ``store.reload_weights``.

    One row per distinct request: ``query_id``, the number of hits now, after a
    merge and after a replace, the hits that a replace loses, and the best doc
    of each version (null without hits).
    """
    versions = ("now", "merge", "replace")
    asked = group_requests(requests)
    hits = hits_by_version(weights, questions(asked), versions)
    counts = [F.count(v).alias(f"hits_{v}") for v in versions]
    lost = F.count(F.when(F.col("now").isNotNull() & F.col("replace").isNull(), 1)).alias("lost_replace")
    best = [
        F.min(F.when(F.col(v).isNotNull(), F.struct((-F.col(v)).alias("below"), "doc")))["doc"].alias(f"top_{v}")
        for v in versions
    ]
    per_query = for_each_request(hits.groupBy("query_id").agg(*counts, lost, *best), asked)
    numbers = [f"hits_{v}" for v in versions] + ["lost_replace"]
    return distinct_requests(requests).select("query_id").join(per_query, "query_id", "left").select(
        "query_id", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers], *[f"top_{v}" for v in versions]
    )


def closest_hits(weighted: DataFrame, requests: DataFrame) -> DataFrame:
    """For every request with words but without hits, the docs that hold as many of its words as possible.

    One row per such request: ``query_id, words, matched, hits, doc, score``.
    ``matched`` of its ``words`` distinct words are the most that any doc holds,
    ``hits`` docs hold that many, and ``doc`` is the best of them by score, then
    name (null when no doc holds any word). Nulls in a list are no words.
    Requests for the same words are answered once. Only docs that hold two or
    more of a request's words are looked for; where there are none, the totals of
    its single words give the answer.
    """
    spark = weighted.sparkSession
    requests = distinct_requests(requests).withColumn("terms", F.filter("terms", lambda word: word.isNotNull()))
    asked = group_requests(requests)
    usable = weighted.where(F.col("weight").isNotNull()).select("term", "doc", "weight")
    answered = batch_hits(usable, questions(asked)).select("query_id").distinct()
    words = questions(asked).join(answered, "query_id", "left_anti").select("query_id", "terms", F.explode("terms").alias("term"))
    best = F.min(F.struct((-F.col("score")).alias("below"), "doc", "score")).alias("best")
    totals = usable.withColumn("score", F.col("weight")).groupBy("term").agg(F.count(F.lit(1)).alias("_size"), best)
    known = F.collect_list(F.when(F.col("_size").isNotNull(), F.struct("_size", "term")))
    path = new_run_dir(spark, "failed-requests")
    words.join(totals, "term", "left").groupBy("query_id").agg(
        F.size(F.first("terms")).alias("words"),
        F.array_sort(known).alias("_known"),
        F.sum("_size").alias("hits"),
        F.min("best").alias("best"),
    ).write.parquet(path)
    failed = spark.read.parquet(path)

    top = _docs_with_most_words(usable, failed.where(F.size("_known") > 1).select("query_id", "_known"))
    single = F.when(F.size("_known") > 0, F.struct(F.lit(1).cast("long").alias("matched"), "hits", "best"))
    found = failed.select("query_id", "words", single.alias("_single")).join(top, "query_id", "left")
    found = found.select("query_id", "words", F.coalesce("top", "_single").alias("top"))
    return for_each_request(found, asked).select(
        "query_id",
        F.col("words").cast("long").alias("words"),
        F.coalesce("top.matched", F.lit(0)).cast("long").alias("matched"),
        F.coalesce("top.hits", F.lit(0)).cast("long").alias("hits"),
        F.col("top.best.doc").alias("doc"),
        F.col("top.best.score").alias("score"),
    )


def _docs_with_most_words(usable: DataFrame, requests: DataFrame) -> DataFrame:
    """``query_id, top``: for requests with a doc that holds two or more of their words, the docs that hold most.

    ``requests`` has ``_known``, two or more words with their numbers of postings, the most common one last. Such
    a doc holds a word besides the most common one, so the docs of that word alone are not looked at.
    """
    spark = usable.sparkSession
    asked_path = _write_asked(usable, requests.select(F.explode("_known.term").alias("term")), ["weight"])
    leads = requests.select("query_id", F.col("_known.term").alias("_words")).select("query_id", "_words", F.posexplode(F.slice("_words", 1, F.size("_words") - 1)).alias("_place", "term"))
    leads = leads.select("query_id", "term", F.slice("_words", F.lit(1), F.col("_place")).alias("_before"), F.slice("_words", F.col("_place") + 2, F.size("_words")).alias("_after"))
    marks = [F.bit_or(mark).alias(f"_mark_{i}") for i, mark in enumerate(_marks("_word"))]
    marks = leads.select("query_id", "term", F.explode("_after").alias("_word")).groupBy("query_id", "term").agg(*marks)
    leads_path = new_run_dir(spark, "lead-words")
    leads.join(marks, ["query_id", "term"]).write.parquet(leads_path)
    session = _joining_in_place(spark)
    in_doc = lambda word: F.array_contains("_terms", word)
    # A doc meets a request at each of its words that the doc holds; the first one counts.
    first = _may_hold_one() & F.exists("_after", in_doc) & ~F.exists("_before", in_doc)
    found = _join_docs(session.read.parquet(asked_path), session.read.parquet(leads_path), ["weight"], first)
    held = F.array_sort(F.concat(F.array("term"), F.filter("_after", in_doc))).alias("_held")
    per_doc = found.select("query_id", "doc", "_terms", "weight", held)
    per_doc = per_doc.select("query_id", "doc", F.size("_held").cast("long").alias("matched"), _sum_held("_held", "weight").alias("score"))
    best = F.min(F.struct((-F.col("score")).alias("below"), "doc", "score")).alias("best")
    levels = per_doc.groupBy("query_id", "matched").agg(F.count(F.lit(1)).alias("hits"), best)
    path = new_run_dir(spark, "closest-docs")
    levels.groupBy("query_id").agg(F.max_by(F.struct("matched", "hits", "best"), "matched").alias("top")).write.parquet(path)
    return spark.read.parquet(path)


def ranked_lists(
    hits: DataFrame, requests: DataFrame, no_hits: str = NO_HITS_TEXT, asked: DataFrame | None = None
) -> DataFrame:
    """``query_id, ranking`` for every distinct request: hit docs joined by ``,``
    in rank order, or ``no_hits`` when it has none. With ``asked`` (see
    ``group_requests``) the hits are those of its questions."""
    lists = hits.groupBy("query_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "doc"))), lambda x: x["doc"]), ","
        ).alias("_ranking")
    )
    lists = lists if asked is None else for_each_request(lists, asked)
    ids = distinct_requests(requests).select("query_id")
    return ids.join(lists, "query_id", "left").select(
        "query_id", F.coalesce("_ranking", F.lit(no_hits)).alias("ranking")
    )


def hit_counts(hits: DataFrame, requests: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """``query_id, words, hits`` for every distinct request.

    With ``asked`` (see ``group_requests``) the hits are those of its questions.
    """
    per_query = hits.groupBy("query_id").agg(F.count(F.lit(1)).alias("_hits"))
    per_query = per_query if asked is None else for_each_request(per_query, asked)
    return word_counts(requests).join(per_query, "query_id", "left").select(
        "query_id", "words", F.coalesce("_hits", F.lit(0)).cast("long").alias("hits")
    )


def matchable_terms(weighted: DataFrame) -> DataFrame:
    """``term``: terms that some searchable posting carries."""
    return weighted.where(F.col("weight").isNotNull()).groupBy("term").agg(F.count(F.lit(1)).alias("_n")).select("term")


def unknown_words(weighted: DataFrame, requests: DataFrame) -> DataFrame:
    """``query_id, word``: request words that no searchable posting matches."""
    words = request_words(requests)
    return words.join(matchable_terms(weighted), "term", "left_anti").select(
        "query_id", F.col("term").alias("word")
    )


def popular_words(weighted: DataFrame, requests: DataFrame) -> DataFrame:
    """``word, requests, in_store``: how many distinct requests use each word."""
    per_word = request_words(requests).groupBy("term").agg(F.count(F.lit(1)).alias("requests"))
    known = matchable_terms(weighted).withColumn("_known", F.lit(True))
    return per_word.join(known, "term", "left").select(
        F.col("term").alias("word"), "requests", F.coalesce("_known", F.lit(False)).alias("in_store")
    )
