"""Cheapest repairs against a search over all edit sequences. The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from marquee.llm import conversations


def plain_repair(rows: list[tuple[str, str]]) -> dict:
    """Faults, and the cheapest repair by a best-first search over whole edit strings."""
    faults, seen = [], set()
    for role, text in rows:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen
                      else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, turns = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        # The same rows and grammar state again can only cost more or come later.
        key = (at, roles[-1:])
        if key in done:
            continue
        done.add(key)

        def push(extra, edit, step, turn=None):
            initials = roles + ((turn[0] or " ")[:1] if turn else "")
            if re.fullmatch("s?(ua)*u?", initials):
                heapq.heappush(heap, (cost + extra, audit + edit, at + step, initials, turns + ((turn,) if turn else ())))

        for role in ("user", "assistant"):
            push(5, "I", 0, (role, ""))
        if at < len(rows):
            push(2, "D", 1)
            if faults[at] in (None, "truncated"):
                stays = 5 if faults[at] else 0
                push(stays, "K", 1, rows[at])
                for role in ("user", "assistant"):
                    push(stays + 1, "R", 1, (role, rows[at][1]))
    text = "\n".join(f"{r}:{t}" for r, t in turns)
    return {"cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256(text.encode()).hexdigest(),
            "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows)),
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")}}


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(12)
    texts = ["Fine.", "Why?", "cut off", " ", "", "Go on! ", "Yes.\n", "so it\t"]
    roles = ["user", "assistant", "system", "tool", "", "u2"]
    chats = {}
    for conv in range(700):
        rows = []
        for i in range(rng.randint(1, 9)):
            role = rng.choice(roles) if rng.random() < 0.3 else ("user", "assistant")[i % 2]
            text = rng.choice(texts)
            rows.append((role, text if rng.random() < 0.3 else f"{i} {text}"))
        chats[conv] = rows
    return chats


def table(spark, rows):
    schema = "conv_id long, turn long, role string, text string, audit string, position long"
    return spark.createDataFrame([(*r, "x", 1) for r in rows], schema).repartition(5)


def test_repairs_match_a_search(spark, made_up):
    turns = table(spark, [(c, i, *r) for c, rows in made_up.items() for i, r in enumerate(rows)])
    ids = spark.range(701).withColumnRenamed("id", "conv_id")
    found = {r.conv_id: r.asDict() for r in conversations.repair_digests(turns, ids).collect()}
    for conv, rows in made_up.items():
        expected = plain_repair(rows)
        assert {k: found[conv][k] for k in expected} == expected, (rows, found[conv], expected)
    nothing = found[700]
    assert nothing["audit"] == "" and nothing["cost"] == 0
    assert nothing["repaired_sha256"] == hashlib.sha256(b"").hexdigest()


def test_shared_suffixes_are_computed_once(made_up):
    signatures = sorted({"".join(random.Random(i).choices("suaxUAd", k=i % 12)) for i in range(3_000)})
    alone = [next(conversations.best_repairs(iter([s]))) for s in signatures]
    assert list(conversations.best_repairs(iter(signatures))) == alone
    # Costs are relative, so long conversations add no nodes.
    nodes = conversations.node_before.cache_info().currsize
    next(conversations.best_repairs(iter(["ua" * 5_000 + "dxU" * 100])))
    assert conversations.node_before.cache_info().currsize <= nodes + 10


def test_gaps_and_odd_rows(spark):
    turns = table(spark, [
        (1, None, "user", "Hi."), (1, 3, "assistant", "Yes."), (1, 7, "user", "And?"), (1, 7, "user", "And?"),
        (2, None, None, None), (2, None, "user", "No."), (3, 5, "system", "Be kind."), (None, 1, "user", "Lost.")])
    rows = {r.conv_id: r for r in conversations.audit_conversations(turns).collect()}
    assert (rows[1].gaps, rows[1].duplicate, rows[1].audit, rows[1].cost) == (3, 1, "KKDD", 4)
    assert (rows[2].gaps, rows[2].blank, rows[2].audit) == (0, 1, "DD")
    assert (rows[3].gaps, rows[3].audit, rows[3].cost) == (0, "D", 2) and None in rows
    repaired = conversations.repaired_turns(turns, conversations.audit_conversations(turns)).collect()
    assert [(r.position, r.role, r.text) for r in repaired] == [(1, "user", "Hi."), (2, "assistant", "Yes.")]
    assert conversations.repair_digests(turns.limit(0), turns.select("conv_id").limit(0)).count() == 0
