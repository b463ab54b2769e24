"""Conversation repair against a search of all edits on short, made-up conversations."""

import hashlib
import random
import re
from itertools import product

from sparkmarts.llm import turn_repair

SOUND, PREFIX = re.compile(r"(s?(ua)+)?"), re.compile(r"s?(ua)*u?")


def fault(rows, k):
    role, text = rows[k]
    solid = re.findall(r"[^\x20\x09-\x0D]", text)
    if not solid:
        return "blank"
    if rows[k] in rows[:k]:
        return "duplicate"
    return None if solid[-1] in ".!?" else "truncated"


def all_repairs(rows):
    """(cost, audit, lines) of every repair with at most two inserts in a row."""
    options = []
    for k, (role, text) in enumerate(rows):
        bad = fault(rows, k)
        ways = [(3, "D", [])]
        if bad not in ("blank", "duplicate"):
            extra = int(bad == "truncated")
            ways += [(extra, "K", [(role, text)])] + [(2 + extra, "R", [(new, text)]) for new in ("user", "assistant")]
        options += [ways]
    gaps = [(2 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in product(("user", "assistant"), repeat=n)]
    partial = [(0, "", [])]
    for ways in [w for o in options for w in (gaps, o)] + [gaps]:
        partial = [(c + d, a + b, x + y) for c, a, x in partial for d, b, y in ways if PREFIX.fullmatch(initials(x + y))]
    return min(p for p in partial if SOUND.fullmatch(initials(p[2])))


def initials(lines):
    return "".join(role[:1] or "-" for role, _ in lines)


def expected(turns):
    rows = sorted(((t is not None, t or 0), r or "", x or "") for t, r, x in turns)
    rows, numbers = [(r, x) for _, r, x in rows], {t for t, _, _ in turns if t is not None}
    faults = [fault(rows, k) for k in range(len(rows))]
    cost, audit, lines = all_repairs(rows)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in lines).encode()).hexdigest())


def test_repairs_are_the_cheapest_of_all(spark, monkeypatch):
    rng = random.Random(4)
    made = {i: [(rng.choice([None, 0, 1, 2, 3, 5]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
                 rng.choice(["One.", "Two?", "Three", "cut, ", " \n", None, f"No {rng.random()}!"])) for _ in range(rng.randint(1, 4))]
            for i in range(150)}
    frame = spark.createDataFrame([(i, t, r, x, "extra") for i, turns in made.items() for t, r, x in turns],
                                  "conv_id long, turn int, role string, text string, step string")
    ids = spark.createDataFrame([(i,) for i in [*made, 900, None]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(frame, ids).collect()}
    assert got[900] == got[None] == (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())
    assert {i: got[i] for i in made} == {i: expected(turns) for i, turns in made.items()}


def test_edits_leave_memory_once_they_are_final():
    rng = random.Random(1)
    turns = [(rng.choice("suax"), rng.choice([None, None, "blank", "truncated"])) for _ in range(3000)]
    whole, parts, most = turn_repair.Repair(), turn_repair.Repair(), 0
    early = []
    for k, (initial, fault_) in enumerate(turns):
        for repair in (whole, parts):
            repair.add((k,), initial, fault_)
        early += parts.settled()
        most = max(most, len(parts.turns))
    assert early + list(parts.finish()) == list(whole.finish())
    assert most < 500


def test_empty_table(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repaired_turns(frame).count() == turn_repair.repair_report(frame, frame).count() == 0
