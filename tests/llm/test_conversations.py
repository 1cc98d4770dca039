"""Repair and trie of conversations on small odd rows. All turns are made up for the tests."""

import random
import re

import pytest

from lexis.llm import conversation_repair, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, key string, depth int"


def turns_of(spark, rows):
    return spark.createDataFrame([(*row, "x", 0) for row in rows], TURNS)


def every_repair(turns):
    """All (cost, letters) that leave a sound conversation, with two inserted turns in a row at most."""
    found = []

    def go_on(place, roles, cost, letters, inserted):
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, letters))
        if place < len(turns):
            initial, fault = turns[place]
            go_on(place + 1, roles, cost + 2, letters + "D", 0)
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                go_on(place + 1, roles + (initial or "?"), cost + extra, letters + "K", 0)
                for role in "ua":
                    go_on(place + 1, roles + role, cost + extra + 1, letters + "R", 0)
        if inserted < 2:
            for role in "ua":
                go_on(place, roles + role, cost + 5, letters + "I", inserted + 1)

    go_on(0, "", 0, "", 0)
    return found


def test_cheapest_edits_equal_those_of_all_repairs():
    rng = random.Random(1)
    for _ in range(150):
        turns = [(rng.choice(["u", "u", "a", "a", "s", ""]), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(4))]
        assert conversation_repair.cheapest_edits(turns) == min(every_repair(turns))


def test_repaired_turns(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "IN_MEMORY", 8)
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi there."), (1, 2, "user", "Hi there."), (1, 4, "user", "Hello!"),
        (2, None, None, None), (2, 3, "user", " \n"), (None, 1, "tool", "Grüße."), (None, 2, "assistant", "Yes."),
    ]
    turns = turns_of(spark, rows)
    edits = {}
    for r in conversation_repair.repair_conversations(turns).orderBy("conv_id", "place").collect():
        edits.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    assert edits[1] == [("K", "system", "Be kind."), ("K", "user", "Hi there."), ("D", "user", "Hi there."), ("R", "assistant", "Hello!")]
    assert [e[0] for e in edits[2]] == ["D", "D"] and edits[None] == [("R", "user", "Grüße."), ("K", "assistant", "Yes.")]
    summary = {r.conv_id: r for r in conversation_repair.summarise_repairs(turns).collect()}
    assert tuple(summary[1])[1:8] == (1, 0, 1, 0, 2, 3, "KKDR") and tuple(summary[2])[1:8] == (0, 2, 0, 0, 1, 4, "DD")
    assert conversation_repair.summarise_repairs(turns.where("false")).count() == 0


@pytest.mark.parametrize("band", [1, 2, 32])
def test_trie_totals_do_not_depend_on_the_band(spark, monkeypatch, band):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    monkeypatch.setattr(prefix_trie.math, "isqrt", lambda n: 1)
    rng = random.Random(2)
    given = {c: [(rng.choice(["user", None]), rng.choice(["one", "two", None])) for _ in range(rng.randrange(1, 7))] for c in range(30)}
    rows = [(c, k, role, text) for c, turns in given.items() for k, (role, text) in enumerate(turns)]
    silent = spark.createDataFrame([(3,), (77,), (78,), (78,)], "conv_id long")
    found = {(r.conv_id, r.depth): r for r in prefix_trie.build_trie(turns_of(spark, rows), silent).collect()}
    texts = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in (given | {77: [], 78: []}).items()}
    nodes = {}
    for c, turns in sorted(texts.items()):
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(c)
    assert set(found) == {(ids[0], len(node)) for node, ids in nodes.items()}
    for node, ids in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        leaves = sum(not any(len(m) > len(n) and m[: len(n)] == n for m in nodes) for n in below)
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n)
        r = found[ids[0], len(node)]
        assert (r.n_convs, r.n_leaves, r.saved_tokens) == (len(ids), leaves, saved)
        assert r.parent_conv_id == (nodes[node[:-1]][0] if node else None)
    assert prefix_trie.build_trie(turns_of(spark, rows).where("false")).count() == 0
