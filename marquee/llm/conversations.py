"""Repairing the turn structure of conversations at the least cost.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn. Each conversation is reduced to a signature, one letter per
turn for its role and fault. The cheapest repair from a turn onwards depends
only on the rest of the signature, so signatures are minimised from their end
into an automaton (a DAWG): they are sorted by their reversed text, and each
shared suffix is one node whose cost-to-go and best next edit are computed
once per grammar state. Spark deals the sorted distinct signatures out in
ranges, which keeps shared suffixes together; a task holds only the nodes of
the signature at hand.

Turns are streamed in order, never collected, so one conversation may be large.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.common import cut

#: What an edit costs. A truncated turn that stays costs ``TRUNCATED`` more.
DELETE, INSERT, KEEP, REROLE, TRUNCATED = 2, 5, 0, 1, 5
LEGAL_PAIRS = ("su", "ua", "au")
#: Signature letter of a turn that has to go: it is blank or repeats an earlier one.
GONE = "d"

#: Grammar states: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Role initial that a state expects next, and the state it leads to.
EXPECTED = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
ROLES = {"u": "user", "a": "assistant"}
MAY_END = (START, ASSISTANT)
NEVER = 10**9

Node = tuple[tuple[int, ...], str]


def _node(edits: list[dict[str, int]]) -> tuple[int, Node]:
    """Completes one node from the costs of its edits per state, insertions excluded.

    Costs are kept relative to the cheapest state, so equal nodes are equal objects.
    """
    cost = [min(e.values(), default=NEVER) for e in edits]
    for _ in range(2):  # more than two insertions in a row never pay
        cost = [min(c, INSERT + cost[EXPECTED[q][1]]) for q, c in enumerate(cost)]
    for q, e in enumerate(edits):
        e["I"] = INSERT + cost[EXPECTED[q][1]]
    # Among equally cheap repairs the first letter decides, as all options differ in it.
    best = "".join(min((letter for letter, c in e.items() if c == cost[q]), default="") for q, e in enumerate(edits))
    low = min(cost)
    return low, (tuple(c - low for c in cost), best)


@cache
def end_node() -> tuple[int, Node]:
    """The node of the empty suffix; ``.`` ends a repair."""
    return _node([{".": 0} if q in MAY_END else {} for q in range(4)])


@cache
def node_before(letter: str, after: tuple[int, ...]) -> tuple[int, Node]:
    """The node of one more turn in front of a suffix with the given costs."""
    edits = []
    for state in range(4):
        expected, then = EXPECTED[state]
        options = {"D": DELETE + after[state]}
        if letter != GONE:
            stays = TRUNCATED if letter.isupper() else 0
            if letter.lower() == expected:
                options["K"] = KEEP + stays + after[then]
            elif letter.lower() == "s" and state == START:
                options["K"] = KEEP + stays + after[SYSTEM]
            options["R"] = REROLE + stays + after[then]
        edits.append(options)
    return _node(edits)


def _shared(a: str, b: str) -> int:
    """How many letters two texts have in common at their start."""
    if a == b:
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def best_repairs(backward: Iterator[str]) -> Iterator[tuple[int, str]]:
    """(cost, edits) of signatures given from their end, in sorted order.

    Edits are the letters D(elete), I(nsert), K(eep) and R(erole); of equally
    cheap repairs the first in ASCII order is taken.
    """
    path: list[tuple[int, Node]] = [end_node()]
    before = ""
    for signature in backward:
        del path[_shared(before, signature) + 1:]
        for letter in signature[len(path) - 1:]:
            base, (costs, _) = path[-1]
            more, node = node_before(letter, costs)
            path.append((base + more, node))
        before = signature
        state, at, edits = START, len(signature), []
        total = path[at][0] + path[at][1][0][START]
        while (edit := path[at][1][1][state]) != ".":
            edits.append(edit)
            if edit == "K" and signature[at - 1] in "sS":
                state = SYSTEM
            elif edit != "D":
                state = EXPECTED[state][1]
            at -= edit != "I"
        yield total, "".join(edits)


def _ordered(turns: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in one partition each, their turns in order."""
    return turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.asc_nulls_first("turn"), "role", "text_hash")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation: its counts and signature."""
    def row() -> tuple:
        turns = max_turn - min_turn + 1 - n_turns if n_turns else 0
        return conv, turns, *faults.values(), illegal, "".join(letters)

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "signature"]
    conv, started = None, False
    for batch in batches:
        rows = []
        for conv_id, turn, initial, fault in zip(*(batch.column(c).to_pylist()
                                                   for c in ("conv_id", "turn", "initial", "fault"))):
            if not started or conv_id != conv:
                if started:
                    rows.append(row())
                conv, started, letters, illegal = conv_id, True, [], 0
                faults = {"blank": 0, "duplicate": 0, "truncated": 0}
                n_turns, min_turn, max_turn, last = 0, turn, turn, None
            if turn is not None and (not n_turns or turn != max_turn):
                min_turn = min_turn if n_turns else turn
                max_turn, n_turns = turn, n_turns + 1
            if fault:
                faults[fault] += 1
            illegal += last is not None and last + initial not in LEGAL_PAIRS
            last = initial
            letter = initial if initial in ("s", "u", "a") else "x"
            letters.append(GONE if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        yield _batch(rows, names, [pa.int64()] * 6 + [pa.string()])
    if started:
        yield _batch([row()], names, [pa.int64()] * 6 + [pa.string()])


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(signature, cost, audit) of sorted backward signatures."""
    def backward() -> Iterator[str]:
        for batch in batches:
            yield from batch.column("backward").to_pylist()

    found: list[tuple] = []
    names, types = ["backward", "cost", "audit"], [pa.string(), pa.int64(), pa.string()]
    signatures: list[str] = []

    def noted() -> Iterator[str]:
        for signature in backward():
            signatures.append(signature)
            yield signature

    for cost, audit in best_repairs(noted()):
        found.append((signatures.pop(), cost, audit))
        if len(found) == 10_000:
            yield _batch(found, names, types)
            found = []
    yield _batch(found, names, types)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of each repaired conversation; its audit comes before its turns."""
    def inserted() -> Iterator[tuple]:
        """Turns to add before the next one at hand."""
        nonlocal at, expected
        while at < len(audit) and audit[at] == "I":
            yield conv, position + 1, ROLES[expected], ""
            step()

    def step() -> None:
        nonlocal at, expected, position
        at, position, expected = at + 1, position + 1, "a" if expected == "u" else "u"

    conv, audit, at, position, expected = None, "", 0, 0, "u"
    names, types = ["conv_id", "position", "role", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string()]
    for batch in batches:
        rows: list[tuple] = []
        for conv_id, plan, role, text in zip(*(batch.column(c).to_pylist()
                                               for c in ("conv_id", "audit", "role", "text"))):
            if plan is not None:
                conv, audit, at, position, expected = conv_id, plan, 0, 0, "u"
                rows.extend(inserted())
                continue
            edit = audit[at]
            if edit == "D":
                at += 1
            else:
                rows.append((conv, position + 1, ROLES[expected] if edit == "R" else role, text))
                if edit == "K" and role.startswith("s"):
                    at, position = at + 1, position + 1
                else:
                    step()
            rows.extend(inserted())
        yield _batch(rows, names, types)


def _turns(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                        F.xxhash64(text, F.length(text)).alias("text_hash"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns
    are taken by ``turn``, nulls first; rows of one turn by role, then by a hash
    of their text. Null roles and texts count as empty. Each row has one fault
    at most, the first that applies of

    * ``blank``: no character but white space,
    * ``duplicate``: role and text stood earlier in the conversation,
    * ``truncated``: the last character that isn't white space doesn't end a sentence.

    Further columns: ``gaps`` counts missing turn numbers between the smallest
    and largest, ``illegal`` neighbouring turns whose roles may not follow each
    other. ``audit`` lists the edits of the cheapest repair in order and
    ``cost`` is what they cost.
    """
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    seen = Window.partitionBy("conv_id", "role", "text_hash").orderBy(F.asc_nulls_first("turn"))
    narrow = _turns(turns).select("conv_id", "turn", "role", "text_hash", last.alias("last"))
    faults = narrow.withColumn("copy", F.row_number().over(seen)).select(
        "conv_id", "turn", "role", "text_hash", F.substring("role", 1, 1).alias("initial"),
        F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated").alias("fault"))
    found = cut(_ordered(faults).mapInArrow(
        _conversations, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                        "signature string").withColumn("backward", F.reverse("signature")))
    repairs = found.select("backward").distinct().repartitionByRange("backward").sortWithinPartitions("backward")
    return found.join(cut(repairs.mapInArrow(_repairs, "backward string, cost long, audit string")), "backward").drop(
        "backward", "signature")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the conversations after the edits of their audits.

    Positions count from 1. A conversation's rows come in order within one partition.
    """
    first = F.lit(None)
    plans = audits.select("conv_id", first.cast("long").alias("turn"), first.cast("string").alias("role"),
                          first.cast("string").alias("text"), first.cast("long").alias("text_hash"), "audit")
    both = _turns(turns).withColumn("audit", first.cast("string")).union(plans)
    return _ordered(both.withColumn("is_turn", F.col("audit").isNull()), "is_turn").select(
        "conv_id", "audit", "role", "text").mapInArrow(
        _edited, "conv_id long, position long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, types = ["conv_id", "repaired_sha256"], [pa.int64(), pa.string()]
    conv, digest = None, None
    for batch in batches:
        rows = []
        for conv_id, position, role, text in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)):
            if position == 1:
                if digest is not None:
                    rows.append((conv, digest.hexdigest()))
                conv, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _batch(rows, names, types)
    if digest is not None:
        yield _batch([(conv, digest.hexdigest())], names, types)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Audit and digest of the repaired text, one row per conv_id of ``conversations``.

    The digest is the SHA-256 of the repaired turns as ``role:text`` lines. A
    conversation without turns has counts of 0 and the digest of no text.
    """
    audits = cut(audit_conversations(turns))
    digests = repaired_turns(turns, audits).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (conversations.select(F.col("conv_id").cast("long")).distinct()
            .join(audits, "conv_id", "left").join(digests, "conv_id", "left")
            .select("conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
