"""Repair of conversations against a search over all edits, on made-up turns."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

from borrowscope.llm import conversations
from borrowscope.llm.conversations import repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def faults_of(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        words = (text or "").strip(" \t\n\x0b\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def cheapest(rows):
    """(cost, edits, repaired lines) by trying every treatment of every row with up to two insertions anywhere."""
    faults, found = faults_of(rows), []
    choices = []
    for (_, role, text), fault in zip(rows, faults):
        own = [("D", 4, None)]
        if fault not in ("blank", "duplicate"):
            extra = 3 * (fault == "truncated")
            own += [("K", extra, (role, text))] + [("R", 3 + extra, (new, text)) for new in ("user", "assistant")]
        choices.append(own)
    gaps = [[()] + [(r,) for r in ("user", "assistant")] + list(product(("user", "assistant"), repeat=2))] * (len(rows) + 1)
    for treatment in product(*choices):
        for inserts in product(*gaps):
            audit, cost, lines = "", 0, []
            for i, new in enumerate(inserts):
                audit += "I" * len(new)
                cost += 3 * len(new)
                lines += [(r, "") for r in new]
                if i < len(rows):
                    audit += treatment[i][0]
                    cost += treatment[i][1]
                    lines += [treatment[i][2]] if treatment[i][2] else []
            if re.fullmatch("(s?(ua)+)?", "".join((r or " ")[0] for r, _ in lines)):
                found.append((cost, audit, lines))
    return min(found, key=lambda f: f[:2])


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(5)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 3)):
            rows.append((conv, rng.choice([turn, turn, turn * 2, None]), rng.choice(["user", "assistant", "system", "tool", None]),
                         rng.choice(["Yes.", "No!", "cut of", " \n", "", None, "What?", f"{turn}."]), "extra"))
    rows += [(None, 1, "user", "Hello.", "extra"), (None, 2, "assistant", "Hello.", "extra")]
    given = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        given[conv].append((turn, role, text))
    result = {r["conv_id"]: r for r in summarise_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert set(result) == set(given)
    low = lambda v: (v is not None, v or 0)
    for conv, turns in given.items():
        turns.sort(key=lambda t: (low(t[0]), t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))
        row, faults = result[conv], faults_of(turns)
        cost, audit, lines = cheapest(turns)
        assert (row["cost"], row["audit"]) == (cost, audit), turns
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
        assert [row["blank"], row["duplicate"], row["truncated"]] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {t for t, *_ in turns if t is not None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [(r or "")[:1] for _, r, _ in turns]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_a_long_conversation_is_planned_in_blocks(monkeypatch):
    kinds = [("a", None), ("a", "truncated"), ("u", None), ("s", None), ("u", "blank")] * 40
    whole = conversations.Repair(conversations._Moves())
    whole.add(kinds)
    expected = [list(edits) if not isinstance(edits, int) else edits for edits in whole.finish()]
    monkeypatch.setattr(conversations, "_BLOCK", 7)
    parts = conversations.Repair(conversations._Moves())
    parts.add(kinds)
    edits, missing = parts.finish()
    assert [list(edits), missing] == expected and parts.cost == whole.cost


def test_repaired_rows(spark):
    rows = [(1, 0, "assistant", "Hi.", ""), (1, 1, "user", "How?", ""), (1, 2, "user", "How?", ""), (1, 3, "assistant", "So.", "")]
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("position").collect()
    assert [(r["role"], r["text"], r["edit"], r["turn"]) for r in repaired] == [
        ("user", "", "I", None), ("assistant", "Hi.", "K", 0), ("user", "How?", "K", 1), ("user", "How?", "D", 2), ("assistant", "So.", "K", 3)]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert summarise_repairs(repair_conversations(empty)).collect() == []
