"""Repairs against a search over all edits, and odd conversations. All turns are made up."""

import hashlib
import heapq
import random
from itertools import groupby

from molspark.llm.turn_repair import audit_turns, cheapest_edits, repair_digests, repair_turns


def cheapest(turns):
    """Cost and least initials, by trying edits in the order of what they cost."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(waiting)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        said = [role for role in "ua" if role in follows[last]]
        waiting += [(cost + 3, audit + "I", at, role) for role in said]
        if at < len(turns):
            role, fault = turns[at]
            waiting.append((cost + 4, audit + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                waiting += [(cost + 3, audit + "R", at + 1, new) for new in said] + [(cost, audit + "K", at + 1, role)] * (role in follows[last] and role != "")
        heapq.heapify(waiting)


def test_repairs_are_the_cheapest_and_least():
    pick = random.Random(1)
    for _ in range(400):
        turns = [turn for _ in range(pick.randint(0, 6)) for turn in [(pick.choice("suax"), pick.choice(["", "", "truncated", "blank", "duplicate"]))] * pick.choice([1, 1, 2, 5])]
        assert cheapest_edits([(turn, len([*own])) for turn, own in groupby(turns)]) == cheapest(turns)


def test_long_runs_are_cut_into_halves():
    assert cheapest_edits([(("u", ""), 301)]) == cheapest([("u", "")] * 301)


def test_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "And"),
        (2, None, None, None), (3, 0, "system", "Rules."), (3, 1, "user", "x" * 100_000 + "!"), (3, 2, "user", "No."),
    ]
    df = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn long, role string, text string, audit int")
    audits = {row.conv_id: tuple(row)[1:] for row in audit_turns(df).collect()}
    assert audits == {1: (2, 0, 1, 1, 1, 8, "KKDD"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 0, 0, 1, 3, "KKR")}
    turns = [(row.conv_id, row.place, row.role, row.text[:6]) for row in repair_turns(df, audit_turns(df)).orderBy("conv_id", "place").collect()]
    assert turns == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (3, 0, "system", "Rules."), (3, 1, "user", "xxxxxx"), (3, 2, "assistant", "No.")]
    digests = {row.conv_id: row.repaired_sha256 for row in repair_digests(df).collect()}
    assert digests[1] == hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest() and digests[2] == hashlib.sha256(b"").hexdigest()
    assert repair_digests(df.limit(0)).count() == 0
