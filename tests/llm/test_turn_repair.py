"""Repaired conversations against a search over all edits; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from levelcast.llm import turn_repair

TABLE = "conv_id long, turn long, role string, text string, task string, same string, c string"


def searched(rows):
    """Cost, audit and repaired turns by trying every edit, the cheapest and least audit first."""
    seen, faults = set(), []
    for role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        cut_off = "truncated" * (last not in ".!?")
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else cut_off)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, out = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return faults, cost, audit, out
        if (at, roles[-1:]) in done or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        done.add((at, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role[0], (*out, (role, ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles, out))
            if faults[at] in ("", "truncated"):
                more = 3 * (faults[at] == "truncated")
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + role[0], (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + more, audit + "R", at + 1, roles + new[0], (*out, (new, text))))


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    out = []
    for conv in range(300):
        for turn in range(pick.randint(1, 9) if conv else 400):
            role = pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = pick.choice(["Yes.", "No", "", " \n", None, "Why?", "So\r\n", f"It is {turn}.", f"Or {turn}! "])
            out.append((conv, pick.choice([turn, turn, turn + 2, None]) if conv % 9 == 1 else turn, role, text, *"abc"))
            if not pick.randrange(8):
                out.append(out[-1])
    return [*out, (None, 1, "user", "Hm", *"abc")]


@pytest.mark.parametrize("rows_a_task", [turn_repair.ROWS_A_TASK, 40])
def test_repair_equals_search(spark, rows, monkeypatch, rows_a_task):
    monkeypatch.setattr(turn_repair, "ROWS_A_TASK", rows_a_task)
    turns = spark.createDataFrame(rows, TABLE).repartition(3)
    missing = spark.createDataFrame([(7000,), (5,), (5,)], "conv_id long")
    got = {r["conv_id"]: r for r in turn_repair.repair_report(turns, turns.select("conv_id").union(missing)).collect()}
    by_id = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        role, text = role or " ", " " if text is None else text
        by_id[conv].append(((turn is not None, turn or 0), role, hashlib.md5(text.encode()).hexdigest(), text))
    assert len(got) == len(by_id) + 1
    for conv, ordered in by_id.items():
        ordered.sort()
        faults, cost, audit, out = searched([(r[1], r[3]) for r in ordered])
        row, numbers = got[conv], [r[0][1] for r in ordered if r[0][0]]
        assert (row["cost"], row["audit"]) == (cost, audit)
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [
            faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(ordered, ordered[1:]))
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(map(":".join, out)).encode()).hexdigest()
    assert tuple(got[7000])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_rules_expand_to_the_sequences():
    symbols = np.array([*[1, 4] * 50, -1, *[2] * 33, -1, 3, -1, *[1, 4, 2] * 9, -1])
    short, rules = turn_repair.compress(symbols)

    def expand(s):
        if s < len(turn_repair.SYMBOLS):
            return [s]
        return [x for part in rules[s - len(turn_repair.SYMBOLS)] for x in expand(part)]

    assert [x for s in short for x in expand(s)] == symbols.tolist() and len(short) < 30


def test_no_turns(spark):
    none = spark.createDataFrame([], TABLE)
    assert turn_repair.repair(none).count() == 0 and turn_repair.repair_report(none, none).count() == 0
