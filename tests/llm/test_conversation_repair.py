"""Conversation repair against plain versions. All turns are made up."""

import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.llm import conversation_repair as repair
from tests.llm import plain

SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(letters):
    """The least (cost, audit) of all edits with up to two turns put in at each place."""
    found = []
    for inserted in product(range(3), repeat=len(letters) + 1):
        for edits in product("DKR", repeat=len(letters)):
            roles, cost, audit = "", 2 * sum(inserted), ""
            for n, edit, letter in zip(inserted, edits, letters):
                role, must_go, truncated = repair.kind_of(letter)
                roles, audit = roles + "?" * n, audit + "I" * n + edit
                if edit != "D":
                    cost += truncated + 1000 * must_go
                    roles += (role or "x") if edit == "K" else "?"
                cost += {"D": 3, "K": 0, "R": 2}[edit]
            roles, audit = roles + "?" * inserted[-1], audit + "I" * inserted[-1]
            # A question mark can be the user or the assistant, as its place asks for.
            for start in ("", "s"):
                want = start + "ua" * ((len(roles) - len(start)) // 2)
                fits = len(want) == len(roles) and want != "s" and all(a == b or (a == "?" and b != "s") for a, b in zip(roles, want))
                if fits:
                    assert SOUND.fullmatch(want)
                    found.append((cost, audit))
    return min(found)


def test_audit_is_the_least_of_all():
    rng = np.random.default_rng(1)
    for size in [0, 1, 2, 3] * 12 + [4] * 3:
        letters = "".join(rng.choice(list("AABCEEFGIIJKMN"), size))
        assert repair.cheapest_audit(letters) == every_repair(letters), letters


def test_long_runs_equal_single_steps():
    rng = np.random.default_rng(2)
    names = {"s": "system", "u": "user", "a": "assistant", "": "tool"}
    for _ in range(60):
        letters = "".join(str(rng.choice(list("ABEFGIJMO"))) * int(rng.integers(1, 40)) for _ in range(6))
        rows = []
        for i, letter in enumerate(letters):
            role, must_go, truncated = repair.kind_of(letter)
            rows.append((i, names[role], "" if must_go else f"{i}" if truncated else f"{i}."))
        measures, audit, _ = plain.repair(rows)
        assert repair.cheapest_audit(letters) == (measures[-1], audit)


def test_a_very_long_run():
    cost, audit = repair.cheapest_audit("E" * 100_001)
    assert len(audit) >= 100_001 and cost == 100_001 // 2 * 2 + 2


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hello."),
    (2, 5, None, None), (2, None, "user", "no end"), (2, 9, "user", " \t\n"), (2, 9, "user", "Same."), (2, 9, "user", "Same."), (2, 12, "tool", "42."),
    (3, None, "", "x."), (3, None, "User", "y. \r\n"),
    (None, 1, "user", "Who?"), (None, 2, "user", "Who?"),
    *[(4, n, "user" if n % 3 else "assistant", f"Long {n % 900}.") for n in range(1500)],
]


@pytest.mark.parametrize("rows", [ROWS, []])
def test_repair_equals_plain_version(spark, rows, monkeypatch):
    monkeypatch.setattr(repair, "PIECE", 400)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({c: F.lit("own") for c in ("row", "first", "place", "letters")})
    judged, repaired = repair.repair_conversations(turns.repartition(5))
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r["place"]):
        texts.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    got = {r["conv_id"]: (tuple(r)[1:7], r["audit"], texts.get(r["conv_id"], [])) for r in judged.collect()}
    assert judged.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert got == {conv: plain.repair([r[1:] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
