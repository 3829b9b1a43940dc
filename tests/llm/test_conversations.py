"""Repairing conversations. All turns here are made up for the tests."""

import hashlib
import itertools
import random
from functools import lru_cache

from kindred.llm import conversations, queries

SCHEMA = "conv_id long, turn long, role string, text string"
WHITE = " \t\n\x0b\f\r"


def plain_repair(turns):
    """Cost and edits of ``(role initial, must go, truncated)`` turns by trying every edit."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i, before):
        found = [(0, "")] if i == len(turns) and before in ("", "a") else []
        cost, edits = best_without_insert(i, follows[before]) if i < len(turns) or follows[before] == "a" else (99, "")
        found.append((cost + 3, "I" + edits))
        found.append((best_two(i, before)))
        return min(found + own(i, before))

    def own(i, before):
        if i == len(turns):
            return []
        (role, gone, truncated), found = turns[i], []
        cost, edits = best(i + 1, before)
        found.append((cost + 4, "D" + edits))
        if not gone:
            if role == follows[before] or (role == "s" and before == ""):
                cost, edits = best(i + 1, role)
                found.append((cost + 3 * truncated, "K" + edits))
            cost, edits = best(i + 1, follows[before])
            found.append((cost + 3 + 3 * truncated, "R" + edits))
        return found

    def best_without_insert(i, before):
        return min(own(i, before) + ([(0, "")] if i == len(turns) and before == "a" else []), default=(99, ""))

    def best_two(i, before):
        cost, edits = best_without_insert(i, follows[follows[before]])
        return cost + 6, "II" + edits

    return best(0, "")


def test_edits_are_the_cheapest_and_first_in_order():
    letters = {"s": ("s", 0, 0), "u": ("u", 0, 0), "a": ("a", 0, 0), "x": ("x", 0, 0), "-": ("u", 1, 0), "U": ("u", 0, 1), "A": ("a", 0, 1), "S": ("s", 0, 1)}
    names = ["".join(n) for size in range(5) for n in itertools.product(letters, repeat=size)]
    ends = conversations.SharedEnds()
    for name in sorted(names, key=lambda n: n[::-1]):
        assert ends.edits(name) == plain_repair(tuple(letters[c] for c in name)), name


def plain_audit(rows):
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.rstrip(WHITE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    cost, audit = plain_repair(tuple((r[1][:1], f in ("blank", "duplicate"), f == "truncated") for r, f in zip(rows, faults)))
    out, left = [], iter(rows)
    for edit in audit:
        follows = "assistant" if out and out[-1][0] == "u" else "user"
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            out.append(f"{role if edit == 'K' else follows}:{text}")
    return (gaps, *[faults.count(k) for k in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_repaired_conversations_equal_a_plain_repair(spark):
    rng, rows = random.Random(3), []
    for conv_id in range(150):
        turns = [rng.choice([None, *range(12)]) for _ in range(rng.choice([1, 2, 3, 5, 7]))]
        rows += [(conv_id, t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""][:7]),
                  rng.choice(["Yes.", "No!", "And then", "Why? \n", " \t", "", None, "Ja.", "　", "Yes."])) for t in turns]
    rows += [(500, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(3000)]
    got = {r[0]: tuple(r)[1:] for r in queries.repaired_conversations(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([*[(r[0],) for r in rows], (900,)], "conv_id long")).collect()}
    assert got.pop(900) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got[500][5:7] == (6, "I" + "K" * 3000 + "I")
    for conv_id in range(150):
        assert got[conv_id] == plain_audit([r[1:] for r in rows if r[0] == conv_id]), conv_id
    assert len(got) == 151


def test_repaired_turns_are_returned_in_order(spark):
    rows = [(1, 0, "user", "Hello."), (1, 2, "user", "Still there?"), (1, 3, "assistant", "Yes."), (2, None, "user", " ")]
    audits, turns = conversations.repair(spark.createDataFrame([(*r, "own") for r in rows], SCHEMA + ", place string"))
    assert {r["conv_id"]: r["audit"] for r in audits.collect()} == {1: "KIKK", 2: "D"}
    assert [tuple(r) for r in turns.orderBy("conv_id", "place").collect()] == [
        (1, 1, "user", "Hello.", "K"), (1, 2, "assistant", "", "I"), (1, 3, "user", "Still there?", "K"), (1, 4, "assistant", "Yes.", "K")]


def test_no_conversations(spark):
    audits, turns = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert audits.count() == 0 and turns.count() == 0
