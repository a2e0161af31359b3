"""Repairs against a search through every sequence of edits. The turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from tidemark.llm import conversation_repair, edit_lattice
from tidemark.llm.conversation_repair import repair, report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, k string, at int"
ACCEPTED = re.compile(r"(s?(ua)+)?")


def plain_repair(rows):
    """(cost, audit, repaired turns): the least of all edits by cost, then by audit. ``rows``: role, text, fault."""
    best = None

    def go(i, cost, audit, turns):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(rows) and ACCEPTED.fullmatch("".join(role[:1] for role, _ in turns)):
            best = min(best or (cost, audit, turns), (cost, audit, turns))
        if audit[-2:] != "II":
            for role in ("user", "assistant"):
                go(i, cost + 3, audit + "I", turns + [(role, "")])
        if i == len(rows):
            return
        role, text, fault = rows[i]
        go(i + 1, cost + 4, audit + "D", turns)
        if fault not in ("b", "d"):
            cost += 3 * (fault == "t")
            go(i + 1, cost, audit + "K", turns + [(role, text)])
            for other in ("user", "assistant"):
                go(i + 1, cost + 3, audit + "R", turns + [(other, text)])

    # A first bound: delete everything.
    best = (4 * len(rows), "D" * len(rows), [])
    go(0, 0, "", [])
    return best


def with_faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        found.append((role, text, "b" if not words else "d" if (role, text) in seen else "-" if words[-1] in ".!?" else "t"))
        seen.add((role, text))
    return found


def expected(rows):
    rows = [(turn, role or " ", " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    faults = with_faults(rows)
    turns = [t for t, _, _ in rows if t is not None]
    initials = [role[:1] for _, role, _ in rows]
    cost, audit, repaired = plain_repair(faults)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(sum(f == x for _, _, f in faults) for x in "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())


def made_up(rng, n):
    texts = ["Hi.", "Yes!", "cut off", "", None, " \n", "What?", "é x", "A.\n"]
    return [(rng.choice([None, *range(20)]) if rng.random() < 0.2 else i, rng.choice(["user", "assistant", "system", "tool", None, "user", "assistant"]),
             rng.choice(texts) if rng.random() < 0.6 else f"Text {i}.") for i in range(n)]


def table(spark, conversations):
    # One turn number stands on one row only, as ties between different rows follow a hash.
    rows = [(k, t, r, x, "k", 1) for k, turns in conversations.items() for t, r, x in turns]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def conversations(seed, count, most):
    rng, found = random.Random(seed), {}
    for k in range(count):
        rows = {turn: (turn, role, text) for turn, role, text in made_up(rng, rng.randint(1, most))}
        found[k] = list(rows.values())
    return found


def test_repairs_equal_an_exhaustive_search(spark):
    given = conversations(1, 150, 6)
    given[500] = [(0, "user", "Same."), (0, "user", "Same."), (3, "assistant", "Answer.")]
    given[None] = [(0, "user", "Without a key."), (1, "assistant", "Yes.")]
    got = {r[0]: tuple(r)[1:] for r in report(repair(table(spark, given))).collect()}
    assert got == {k: expected(rows) for k, rows in given.items()}


def test_search_equals_an_exhaustive_search_and_joined_runs():
    """Runs of two turns, and runs of those, give the audits of one search over all turns."""
    kinds = [r + f for r in "sua?" for f in "-tbd"]
    rng = random.Random(2)
    cases = [tuple(rng.choice(kinds) for _ in range(rng.randint(1, 6))) for _ in range(300)]
    for turns in cases + list(itertools.product(("s-", "u-", "a-", "ut"), repeat=3)):
        roles = {"s": "system", "u": "user", "a": "assistant", "?": "tool"}
        cost, audit, _ = plain_repair([(roles[t[0]], "x", t[1]) for t in turns])
        edits = edit_lattice.edits(turns, "-", ".")
        assert "".join(edits).translate(str.maketrans("uaUAkd", "IIRRKD")) == audit
        layers = list(map(edit_lattice.layer_of, turns)) + [edit_lattice.CLOSING]
        assert edit_lattice.cheapest(layers, "-", ".")[0] == cost
        runs = [turns[i:i + 2] for i in range(0, len(turns), 2)]
        nodes = ["-", *(node for _, node in edit_lattice.solve(tuple(map(edit_lattice.run_layer, runs)), "-", "."))]
        nodes[-1] = "."
        assert sum((edit_lattice.edits(run, *ends) for run, ends in zip(runs, zip(nodes, nodes[1:]))), []) == edits


def test_long_conversations_are_solved_in_runs(spark, monkeypatch):
    given = conversations(3, 12, 40)
    whole = sorted(map(tuple, report(repair(table(spark, given))).collect()))
    monkeypatch.setattr(conversation_repair, "RUN", 2)
    assert sorted(map(tuple, report(repair(table(spark, given))).collect())) == whole


def test_repaired_turns_are_accepted(spark):
    given = conversations(4, 40, 12)
    rows = repair(table(spark, given)).selectExpr("k", "at", "posexplode(repaired) AS (i, turn)").orderBy("k", "at", "i").collect()
    for _, turns in itertools.groupby(rows, lambda r: r.k):
        assert ACCEPTED.fullmatch("".join(r.turn.role[0] for r in turns))


def test_no_conversation(spark):
    rows = table(spark, {1: [(0, "user", "Hi.")]}).limit(0)
    assert report(repair(rows)).count() == 0
