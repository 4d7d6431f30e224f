"""Exact copies, repeated runs of words and the repair of conversations against
brute force, on rows that the tests make up, odd ones included."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from seriesguard.llm import exact_copies, repeated_runs, suffix_automaton, turn_repair
from seriesguard.llm.recompression import Grammar

DOCS = "doc_id long, text string, size long, head string, hash string, row string, kept string"


def documents(spark, rows):
    """Documents with extra columns that are named as results and working columns are."""
    return spark.createDataFrame([(i, t, 1, "x", "y", "z", "no") for i, t in rows], DOCS)


# Exact copies ---------------------------------------------------------------

COPIES = [
    (7, "one two"), (3, "one \n\t two"), (3, "one two"), (9, "one two "), (4, " one two"), (None, "one two"),
    (12, None), (11, ""), (13, " "), (14, "\r\n"), (15, "x" * 300 + "a"), (16, "x" * 300 + "b"), (17, "x" * 300 + "a"),
    (None, "only without id"), (None, "only without id"), (20, "long " * 50_000), (21, "long  " * 50_000), (22, "é"), (23, "e"),
]


def test_one_of_each_group_of_equal_texts_is_kept(spark):
    got = exact_copies.exact_copies(documents(spark, COPIES)).collect()
    groups = defaultdict(list)
    for i, text in COPIES:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    smallest = [min((i for i in ids if i is not None), default=None) for ids in groups.values()]
    want = [(i, first, len(ids)) for ids, first in zip(groups.values(), smallest) for i in ids]
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in got), key=str) == sorted(want, key=str)
    assert sorted((r["doc_id"] for r in got if r["kept"]), key=str) == sorted(smallest, key=str)


def test_shared_bits_and_equal_beginnings_make_no_false_group(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "BITS", 6)
    rows = [(i, "same beginning " * 40 + str(i // 2)) for i in range(400)]
    got = exact_copies.exact_copies(documents(spark, rows)).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in got} == {(i, i - i % 2, 2) for i in range(400)}


# Repeated runs --------------------------------------------------------------


def runs_by_hand(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(monkeypatch):
    rng = random.Random(5)
    for grid in (1 << 15, 16):
        monkeypatch.setattr(repeated_runs, "GRID", grid)
        repeated_runs._short_grid.cache_clear()
        for _ in range(400):
            texts = []
            for _ in range(rng.randint(1, 5)):
                kinds, n = rng.choice([1, 2, 3, 40]), rng.choice([0, 5, 6, 30, 150])
                words = [rng.randrange(kinds) for _ in range(n)]
                at = rng.randrange(n + 1)
                period = 1 + (n - at) // rng.randint(3, 9)
                words = [*words[:at], *(words[at + i % period] for i in range(n - at))]
                texts.append(np.array(words, np.int64))
            assert repeated_runs.find_runs(texts) == [runs_by_hand(t.tolist()) for t in texts]
    repeated_runs._short_grid.cache_clear()


def test_extensions_equal_a_plain_comparison():
    rng = np.random.default_rng(3)
    part = rng.integers(0, 3, 200)
    text = np.concatenate(([9], part, part, [1] * 70, part, [10]))
    a, b = np.sort(rng.integers(1, len(text) - 1, (2, 3000)), axis=0)
    a, b = a[a < b], b[a < b]
    grammar = Grammar(text)
    ahead = [next(k for k in range(len(text)) if text[i + k] != text[j + k]) for i, j in zip(a, b)]
    behind = [next(k for k in range(len(text)) if text[i - k] != text[j - k]) for i, j in zip(a, b)]
    assert grammar.extensions(a, b).tolist() == ahead
    assert grammar.extensions(a, b, forward=False).tolist() == behind


def test_repeats_of_a_run_are_taken_out(spark):
    rows = [(1, "a b  " * 4 + "c"), (2, None), (3, ""), (4, "no repeats in this one"), (5, "x\n" * 6), (5, "x " * 5), (None, "y " * 9_000 + "z")]
    got = {(r["doc_id"], r["n_runs"]): r for r in repeated_runs.repeated_runs(documents(spark, rows)).collect()}
    assert len(got) == 7
    assert got[1, 1]["collapsed"] == "a b c" and got[1, 1][2:6] == (0, 8, 2, 4000)
    assert got[1, 1]["runs_sha256"] == sha256(b"0,8,2\n").hexdigest()
    assert got[2, 0]["collapsed"] == got[3, 0]["collapsed"] == "" and got[2, 0][2:6] == (None,) * 4
    assert got[4, 0]["collapsed"] == "no repeats in this one"
    assert got[5, 1]["collapsed"] == "x" and got[5, 0]["collapsed"] == "x x x x x"
    assert got[None, 1]["collapsed"] == "y z"


# Conversations --------------------------------------------------------------


def cheapest_edits(signature):
    """The least cost and then the first list of edits, by trying all in order of both."""

    def after(state, role):
        return {"s": "s" if state == "" else None, "u": "u" if state != "u" else None, "a": "a" if state == "u" else None}.get(role)

    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, state = heapq.heappop(heap)
        if at == len(signature) and state in ("", "a"):
            return cost, edits
        if (at, state) in seen:
            continue
        seen.add((at, state))
        symbol = signature[at : at + 1]
        extra = 3 * symbol.isupper()
        for role in "ua":
            if to := after(state, role):
                heapq.heappush(heap, (cost + 3, edits + "I", at, to))
                if symbol not in ("", "-"):
                    heapq.heappush(heap, (cost + 3 + extra, edits + "R", at + 1, to))
        if symbol:
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, state))
            if to := after(state, symbol.lower()):
                heapq.heappush(heap, (cost + extra, edits + "K", at + 1, to))


@pytest.mark.parametrize(("segment", "nodes"), [(64, 100_000), (3, 20)])
def test_edits_are_the_cheapest_and_first(monkeypatch, segment, nodes):
    monkeypatch.setattr(suffix_automaton, "SEGMENT", segment)
    monkeypatch.setattr(suffix_automaton, "MOST_NODES", nodes)
    rng, automaton = random.Random(6), suffix_automaton.Automaton()
    for _ in range(3000):
        signature = "".join(rng.choices("suaoSUAO-uaua", k=rng.randint(0, 11)))
        assert automaton.solve(signature) == cheapest_edits(signature)


def test_equal_endings_share_their_nodes():
    automaton = suffix_automaton.Automaton()
    automaton.solve("suauaua")
    before = automaton.made
    automaton.solve("ouauaua")
    assert automaton.made == before + 1


TURNS = "conv_id long, turn long, role string, text string, found string, audit string, at int, hash string"


def test_conversations_are_repaired(spark, monkeypatch):
    # Made-up turns.
    monkeypatch.setattr(turn_repair, "BLOCK", 2)
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 2, "user", "Two?"), (2, 5, "assistant", "cut off"),
        (3, 0, "user", "Same."), (3, 0, "user", "Same."), (3, 1, "assistant", " \n"), (3, None, "assistant", "First."),
        (4, None, None, None), (None, 1, "tool", "x."), (None, 2, "assistant", "Yes."),
    ]
    rows += [(9, i, "ua"[i % 2].replace("u", "user").replace("a", "assistant"), f"{i}.") for i in range(301)]
    turns = spark.createDataFrame([(*r, "x", "y", 1, "z") for r in rows], TURNS)
    listed = spark.createDataFrame([(1,), (1,), (None,), (77,)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.repair(turns, listed).collect()}

    def text(*lines):
        return sha256("\n".join(lines).encode()).hexdigest()

    assert len(got) == 7
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", text("system:Be kind.", "user:Hi!", "assistant:Hello."))
    assert got[2] == (3, 0, 0, 1, 1, 6, "KIKK", text("user:One?", "assistant:", "user:Two?", "assistant:cut off"))
    assert got[3][:5] == (0, 1, 1, 0, 1) and got[3][5:7] == cheapest_edits("au--")
    assert got[4] == (0, 1, 0, 0, 0, 4, "D", text())
    assert got[None] == (0, 0, 0, 0, 1, 3, "RK", text("user:x.", "assistant:Yes."))
    assert got[77] == (0, 0, 0, 0, 0, 0, "", text())
    assert got[9][5:7] == cheapest_edits("ua" * 150 + "u")


def test_empty_tables(spark):
    none = documents(spark, [])
    assert exact_copies.exact_copies(none).count() == repeated_runs.repeated_runs(none).count() == 0
    assert turn_repair.repair(spark.createDataFrame([], TURNS)).count() == 0
