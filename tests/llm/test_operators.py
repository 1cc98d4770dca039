"""Each operator on small odd rows, against a plain computation of the same result."""

import hashlib
import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexis.llm import decontamination, id_matrix, licences, near_duplicates, packing, patterns, personal_data
from lexis.llm import quality_rules, repeated_passages, sharding, toxicity
from lexis.llm.tokens import document_ids

from .conftest import BASE, ROWS


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_licences(spark, docs, no_docs):
    known = licences.known_licences(spark)
    found = licences.scan_licences(docs, known).collect()
    assert [(r.doc_id, r.scope, r.line_no, r.licence_id) for r in found] == [(9, "line", 1, "MIT")]
    text = "Copyright (c) 2020 Someone\n" + licences.KNOWN_LICENCES[1][1].upper().replace(",", " ,")
    whole = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert ("document", "MIT") in {(r.scope, r.licence_id) for r in licences.scan_licences(whole, known).collect()}
    assert licences.scan_licences(no_docs, known).count() == 0


def test_whole_licence_texts(spark):
    files = sorted((Path(licences.__file__).parent / "licence_texts").glob("*/*.txt"))
    texts = [(file.parent.name, file.read_text("utf-8")) for file in files]
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"} <= {name for name, _ in texts}
    copies = [(name, "Copyright 2020 Someone\n\n" + copy) for name, text in texts for copy in (text, text.upper(), re.sub(r"(?<!\n)\n(?!\n)", " ", text))]
    bullets = "Copyright (c) 2020, Someone\nAll rights reserved.\n\n" + re.sub(r"(?m)^[0-9]\. ", "* ", dict(texts)["BSD-2-Clause"])
    narrow = "\n\n".join(textwrap.fill(part, 50) for part in dict(texts)["BSD-3-Clause"].split("\n\n"))
    copies += [("BSD-2-Clause", bullets), ("BSD-3-Clause", narrow)]
    documents = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(copies)], "doc_id long, text string")
    found = licences.scan_licences(documents, licences.known_licences(spark)).where("scope = 'document'").collect()
    assert {r.doc_id: r.licence_id for r in found} == {k: name for k, (name, _) in enumerate(copies)}


def test_shards(docs, no_docs):
    dealt = sharding.shuffle_into_shards(docs, 4).select("row.doc_id", "row.text", "shard", "slot").collect()
    assert Counter((r.doc_id, r.text) for r in dealt) == Counter(ROWS)
    slots = {s: sorted(r.slot for r in dealt if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [2, 3, 3, 3] and all(v == list(range(len(v))) for v in slots.values())
    assert sharding.shuffle_into_shards(no_docs, 4).count() == 0


def test_hypergeometric_law():
    rng = np.random.default_rng(1)
    drawn = np.bincount([sharding.draw_hypergeometric(rng, 5, 7, 4) for _ in range(20000)], minlength=5) / 20000
    assert np.allclose(drawn, [35 / 495, 175 / 495, 210 / 495, 70 / 495, 5 / 495], atol=0.02)


def test_toxicity(spark, docs, no_docs):
    rng = random.Random(1)
    plain = [f"p{i}lain" for i in range(200)]
    made = [(i, " ".join(rng.choices(plain, k=40) + ["nastyword"] * (i % 8 == 0)), int(i % 8 == 0)) for i in range(1600)]
    texts = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    scored = toxicity.toxicity(texts.drop("toxic"), texts.drop("text")).join(texts, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.toxic for r in scored]) > 0.97
    nothing = toxicity.toxicity(docs, texts.drop("text").where("false")).collect()
    assert len(nothing) == len(ROWS) and not any(r.predicted for r in nothing)
    assert toxicity.toxicity(no_docs, texts.drop("text")).count() == 0


def test_packing(docs, no_docs):
    placed = packing.pack_documents(docs, capacity=512).collect()
    assert sum(r.length for r in placed) == sum(len(document_ids(text)) for _, text in ROWS)
    by_sequence = {}
    for r in placed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in by_sequence.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and sum(spans[-1]) <= 512
    assert packing.pack_documents(no_docs).count() == 0


def test_plan_is_close_to_the_bound():
    rng = random.Random(2)
    counts = Counter(rng.randint(1, 2048) for _ in range(20000))
    plan = patterns.Placement(counts, 2048)
    assert plan.n_sequences < 1.03 * sum(n * c for n, c in counts.items()) / 2048


def test_id_rows_round_trip(docs, no_docs):
    rebuilt = {}
    for r in id_matrix.pack_id_rows(docs.where("doc_id <> 3"), width=64).collect():
        ids, positions = np.frombuffer(r.ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == 64 and r.cumulative_lengths[-1] == r.n_tokens
        for a, b, doc_id, start in zip(r.cumulative_lengths, r.cumulative_lengths[1:], r.doc_ids, r.starts):
            assert positions[a:b].tolist() == list(range(b - a))
            rebuilt.setdefault(doc_id, {})[start] = ids[a:b].tolist()
    for doc_id, text in ROWS:
        if doc_id not in (None, 3):
            assert sum((part for _, part in sorted(rebuilt[doc_id].items())), []) == document_ids(text).tolist()
    assert id_matrix.pack_id_rows(no_docs).count() == 0


def test_repeated_passages(docs, no_docs):
    seen, expected = {}, []
    rows = [(2**63 - 1 if i is None else i, (text or "").encode().split()) for i, text in ROWS]
    for i, words in sorted(rows):
        for k in range(len(words) - 12):
            seen.setdefault(tuple(words[k : k + 13]), i)
    for i, words in rows:
        gone = {k + j for k in range(len(words) - 12) if seen[tuple(words[k : k + 13])] < i for j in range(13)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        expected.append((None if i == 2**63 - 1 else i, len(words), len(gone), kept))
    assert rows_of(repeated_passages.remove_repeated(docs)) == sorted(expected, key=repr)
    assert repeated_passages.remove_repeated(no_docs).count() == 0


def test_common_windows_keep_their_earliest_document(spark):
    rows = [(1, doc, 0, 0) for doc in range(5, 25)] + [(2, 3, 0, 0), (2, 4, 0, 1), (3, 9, 0, 2), (3, 9, 0, 7)]
    single = spark.createDataFrame(rows, "window long, doc_id long, tag long, start int")
    found = {}
    for hot_rows in (1, 10, 1000):
        result = repeated_passages.with_earliest(single, hot_rows).select("window", "doc_id", "start", "earliest")
        found[hot_rows] = sorted(map(tuple, result.collect()))
    assert found[1] == found[10] == found[1000] == sorted((w, d, s, {1: 5, 2: 3}[w]) for w, d, _, s in rows if w < 3)


def test_near_duplicates(docs, no_docs):
    found = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.group_near_duplicates(docs).collect()}
    alone = {(i, i, True) for i in (4, 5, 6, 7, 8, 9, None)}
    assert found == alone | {(1, 1, True), (2, 1, False), (3, 1, False)}
    assert near_duplicates.group_near_duplicates(no_docs).count() == 0


def test_decontamination(spark, docs, no_docs):
    words = BASE.split()
    edited = " ".join("changed" if k % 9 == 4 else w for k, w in enumerate(words[10:50]))
    items = spark.createDataFrame([(1, edited), (2, None), (3, ""), (4, "an item that no text holds at all")], "item_id long, text string")
    found = decontamination.find_contamination(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (3, 1)} and all(0.5 < r.similarity < 1 for r in found)
    assert decontamination.find_contamination(no_docs, items).count() == 0
    assert decontamination.find_contamination(docs, items.where("false")).count() == 0


def test_contamination_of_partial_copies_beside_whole_ones(spark):
    item, other = [f"q{k}" for k in range(40)], [f"r{k}" for k in range(20)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item[:20] + other))], "item_id long, text string")
    texts = [item, *[["before", *item[:20], f"after{k}"] for k in range(5)]]
    copies = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_contamination(copies, items).collect()}
    assert found == {(k, i): 40 if (k, i) == (0, 1) else 20 for k in range(6) for i in (1, 2)}


def test_contamination_equals_that_of_all_pairs(spark):
    rng = random.Random(8)
    common = "which of the following is true about".split()
    items = [common * (k % 3 == 0) + [f"q{rng.randrange(60 + 40 * k)}" for _ in range(rng.randrange(3, 50))] for k in range(30)]
    texts = []
    for k in range(120):
        copy = list(items[k % 30])
        for _ in range(rng.randrange(len(copy))):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randrange(2)] = [f"x{rng.randrange(99)}"] * rng.randrange(2)
            copy = copy or ["x"]
        texts.append([f"y{rng.randrange(99)}" for _ in range(rng.randrange(30))] + copy + common + copy[: k % 20])
    texts.append([w if k % 5 else "changed" for k, w in enumerate(items[1] + items[2])])
    expected = {}
    code = {word: k + 2 for k, word in enumerate(sorted({w for words in items + texts for w in words}))}
    as_codes = lambda words: np.array([code[w] for w in words], np.uint64)
    for i, item in enumerate(items):
        scores = decontamination.align([as_codes(item)] * len(texts), [as_codes(text) for text in texts])
        needed = min(len(item), max(8, min(len(item) / 2, 13)))
        expected |= {(d, i): s for d, s in enumerate(scores.tolist()) if s >= needed and len(item) >= 5}
    frame = lambda rows, name: spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(rows)], f"{name} long, text string")
    found = decontamination.find_contamination(frame(texts, "doc_id"), frame(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id): r.score for r in found} == expected and len(expected) > 60


def test_common_openings_make_no_candidates(spark):
    # Questions and texts are made up for this test.
    opening = "which of the following is true about"
    items = [f"{opening} " + " ".join(f"item{k}word{j}" for j in range(9)) for k in range(300)]
    texts = spark.createDataFrame([(k, f"{opening} " + " ".join(f"text{k}word{j}" for j in range(30))) for k in range(300)], "doc_id long, text string")
    block = decontamination.ItemBlock.of(list(range(300)), pa.array(items))
    assert decontamination.find_passages(texts, block).count() == 0


def test_contamination_by_short_items(spark):
    # The question and the texts are made up for this test.
    items = spark.createDataFrame([(1, "Who wrote the book of hours?")], "item_id long, text string")
    texts = ["Asked: who wrote the book of hours? Nobody knew.", "Asked: who wrote the book of days? Nobody knew."]
    found = decontamination.find_contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()
    assert [(r.doc_id, r.score, r.similarity) for r in found] == [(0, 6, 1.0)]


def test_quality_rules(spark, docs, no_docs):
    rng = random.Random(3)
    made = [(i, " ".join(f"w{rng.randint(0, 9999)}" + "##" * (i % 5 == 0) for _ in range(80)), int(i % 5 > 0)) for i in range(300)]
    texts = spark.createDataFrame(made, "doc_id long, text string, quality int")
    judged = quality_rules.filter_quality(texts.drop("quality"), texts.drop("text")).join(texts, "doc_id").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in judged]) > 0.98
    for r in quality_rules.filter_quality(docs, texts.drop("text").where("false")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", dict(ROWS)[r.doc_id] or "")
        count = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if count[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert quality_rules.filter_quality(no_docs, texts.drop("text")).count() == 0


def test_rare_extremes_get_a_quality_rule(spark):
    rng = random.Random(5)
    made = []
    for i in range(1500):
        marked = rng.randint(60, 70) if i % 50 == 0 else rng.randint(0, 50)
        words = [("#" if k < marked else "w") + str(rng.randint(10000, 99999)) for k in range(80)]
        made.append((i, " ".join(words), int(i % 50 > 0)))
    texts = spark.createDataFrame(made, "doc_id long, text string, quality int")
    judged = quality_rules.filter_quality(texts.drop("quality"), texts.drop("text")).join(texts, "doc_id").collect()
    assert all(r.kept == (r.quality == 1) for r in judged)


def test_short_secrets_after_their_names(spark):
    # All passwords and tokens are made up for this test.
    rng = random.Random(6)
    texts = ["login with password=hT7pq2Lx9vRb now", 'set "api_key": "k3y-Zz81!" here', "Forgot the password: please ask us.", "a plain text-with-a-very-long-hyphenated-word in it"]
    texts += [f"the token {rng.getrandbits(160):040x} was here" for _ in range(200)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = dict(documents.select("doc_id", personal_data.mask_spans(F.col("text"), personal_data.find_spans(documents))).collect())
    assert masked[0] == "login with password=<SECRET> now" and masked[1] == 'set "api_key": "<SECRET>" here'
    assert masked[2] == texts[2] and masked[3] == texts[3]
    assert {masked[k] for k in range(4, 204)} == {"the token <SECRET> was here"}


def test_personal_data(docs, no_docs):
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    text = dict(ROWS)[9]
    spans = [("email", "a.b@c-d.org"), ("ip", "10.0.0.255"), ("phone", "+1 (017) 555-7713")]
    listed = ",".join(f"{kind}:{text.index(value)}:{text.index(value) + len(value)}" for kind, value in spans)
    assert found[9].spans == listed and found[9].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert all(r.spans == "" for i, r in found.items() if i != 9)
    masked = docs.where("doc_id = 9").select(personal_data.mask_spans(F.col("text"), personal_data.find_spans(docs))).first()[0]
    assert masked.startswith("Grüße, mail <EMAIL> or call <PHONE> from <IP>.")
    assert personal_data.find_personal_data(no_docs).count() == 0


def plain_spans(text):
    """Personal data by Python's patterns; a match that fails its check is dropped."""
    luhn = lambda digits: sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
    digits = lambda match: re.sub("[^0-9]", "", match)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, good) in kinds.items() for m in re.finditer(pattern, text) if good(m[0])]


def test_well_formed_spans_equal_those_of_plain_patterns(spark):
    # All addresses and numbers are made up for this test.
    rng = random.Random(9)
    parts = ["a.b@c-d.org", "x@y", "@", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111", "12 34 ", "5", "-", " ", ".", "+", "+49 (0)30 1234567", "+1", "Grüße 🙂 ", "\n", "word"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    texts += ["10.0.0.1 or +49 30 1234567 é " * 1500, "1234 x " * 20000 + "4111 1111 1111 1111"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        expected = plain_spans(texts[r.doc_id])
        assert [s for s in r.spans.split(",") if s and not s.startswith("secret")] == expected, texts[r.doc_id][:200]
        assert r.n_card == sum(s.startswith("card") for s in expected)
    long = spark.createDataFrame([(texts[-2],)], "text string")
    masked = long.select(personal_data.mask_spans(F.col("text"), personal_data.find_spans(long))).first()[0]
    assert masked == "<IP> or <PHONE> é " * 1500


def test_super_min_hash_estimates_similarity():
    rng = np.random.default_rng(4)
    agree = []
    for _ in range(100):
        a = rng.integers(0, 2**63, 90).astype(np.uint64)
        b = np.concatenate([a[:80], rng.integers(0, 2**63, 10).astype(np.uint64)])
        agree.append((near_duplicates.super_min_hash(a, 160) == near_duplicates.super_min_hash(b, 160)).mean())
    assert np.mean(agree) == pytest.approx(0.8, abs=0.02)


def test_parity_bins_never_differ_more_than_sets():
    rng = np.random.default_rng(3)
    for size in (1, 5, 60, 4000):
        ours = rng.integers(0, 2**63, size).astype(np.uint64)
        theirs = np.concatenate([ours[size // 4 :], rng.integers(0, 2**63, size // 3).astype(np.uint64)])
        bits = near_duplicates._parity_of(np.unique(ours)) ^ near_duplicates._parity_of(np.unique(theirs))
        apart = sum(int(part).bit_count() for part in bits.view(np.uint64))
        assert apart <= len(np.setxor1d(ours, theirs))
        assert apart or size // 4 + size // 3 == 0


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(20, 300))]
        for edits in (0, 1, 2, 3, 4, 6, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(component))
