"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn, then a user and an assistant turn once or
more. Every row of a conversation has at most one fault, the first that applies: ``blank`` (nothing but white
space), ``duplicate`` (an earlier row has its role and text) or ``truncated`` (it doesn't end in ``.``, ``!``
or ``?``). The edits, each with its letter in the audit and its cost:

* ``K`` keeps a row, 0;
* ``R`` keeps its text but makes it the user's or the assistant's, 2;
* ``D`` deletes it, 3; blank and duplicate rows must go;
* ``I`` inserts an empty turn of the user or the assistant anywhere, 2.

A truncated row that stays costs 1 more. Of equally cheap audits the first in ASCII order is taken.

The search is a shortest path over four states: nothing yet, after the system, after the user, after the
assistant. Equal rows in a row form a run, which advances in few steps: each kind of row has a min-plus
matrix of costs between states, whose powers of two are kept. The choices are then unrolled row by row.

Rows are numbered in order over many tasks, so a very long conversation is sorted and checked in parts.
One task sees a conversation only as one letter a row, as its audit is too.

Defined results: rows are taken by turn, nulls first, then by role and text; a null role or text counts as
empty; roles count by their first letter, s, u or a, and others can't be kept; rows with a null
conversation id form one conversation; an empty table works; further columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.operators.lineage import checkpoint
from fareflow.operators.numbering import number_rows

ROLES = "sua"
FAULTS = ["", "truncated", "blank", "duplicate"]
# A row is one letter: four for each first letter of a role and for other roles, one a fault.
LETTERS = "ABCDEFGHIJKLMNOP"
KEEP_TRUNCATED, RENAME, DELETE, INSERT = 1, 2, 3, 2

START, SYSTEM, USER, ASSISTANT = range(4)
# The state after a user or assistant turn is put in, whichever of them is due.
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NEVER = 1 << 60
# Rows of one conversation that are joined in one task at first.
PIECE = 10_000

Matrix = tuple[tuple[int, ...], ...]
Costs = tuple[int, ...]


def kept_state(state: int, role: str) -> int | None:
    """The state after a row of this role is kept, or None if it can't stand here."""
    if role == "s":
        return SYSTEM if state == START else None
    due = DUE[state]
    return due if role == ROLES[due - 1] else None


def _then(a: Matrix, costs: Costs) -> Costs:
    return tuple(min(x + y for x, y in zip(row, costs, strict=True)) for row in a)


def _product(a: Matrix, b: Matrix) -> Matrix:
    columns = [_then(a, column) for column in zip(*b, strict=True)]
    return tuple(zip(*columns, strict=True))


def _matrix(moves: dict[tuple[int, int], int]) -> Matrix:
    return tuple(tuple(moves.get((a, b), NEVER) for b in range(4)) for a in range(4))


# Up to two turns can be put in before a state comes again.
_ONE_MORE = _matrix({(q, q): 0 for q in range(4)} | {(q, DUE[q]): INSERT for q in range(4)})
INSERTS = _product(_ONE_MORE, _ONE_MORE)
# What it costs to end in each state.
LAST = _then(INSERTS, (0, NEVER, NEVER, 0))


def kind_of(letter: str) -> tuple[str, bool, bool]:
    """The role's first letter (or ''), whether the row must go, and whether it is truncated."""
    role, fault = divmod(LETTERS.index(letter), len(FAULTS))
    must_go = fault > 1
    return ("" if must_go else (*ROLES, "")[role]), must_go, fault == 1


def choices(kind: tuple[str, bool, bool], state: int) -> list[tuple[str, int, int]]:
    """The edits of one row, in ASCII order: letter, cost and next state."""
    role, must_go, truncated = kind
    found = [("D", DELETE, state)]
    if not must_go:
        kept = kept_state(state, role)
        if kept is not None:
            found.append(("K", KEEP_TRUNCATED * truncated, kept))
        found.append(("R", RENAME + KEEP_TRUNCATED * truncated, DUE[state]))
    return found


@cache
def power(kind: tuple[str, bool, bool], exponent: int) -> Matrix:
    """The costs between states over 2 ** exponent rows of one kind."""
    if exponent:
        half = power(kind, exponent - 1)
        return _product(half, half)
    moves: dict[tuple[int, int], int] = {}
    for state in range(4):
        for _, cost, after in choices(kind, state):
            moves[state, after] = min(cost, moves.get((state, after), NEVER))
    return _product(INSERTS, _matrix(moves))


def _over(kind: tuple[str, bool, bool], rows: int, costs: Costs) -> Costs:
    """What it costs to finish from before ``rows`` rows, given the costs from after them."""
    for exponent in range(rows.bit_length()):
        if rows >> exponent & 1:
            costs = _then(power(kind, exponent), costs)
    return costs


def _unroll(kind: tuple[str, bool, bool], rows: int, after: Costs, state: int, audit: list[str]) -> int:
    """Append the choices for a run of rows and return the state after it."""
    if rows > 1:
        exponent = (rows - 1).bit_length() - 1
        state = _unroll(kind, rows - (1 << exponent), _then(power(kind, exponent), after), state, audit)
        return _unroll(kind, 1 << exponent, after, state, audit)
    before = _then(power(kind, 0), after)
    while True:
        options = [(letter, cost + after[end], end) for letter, cost, end in choices(kind, state)]
        options.append(("I", INSERT + before[DUE[state]], DUE[state]))
        letter, _, end = min(o for o in options if o[1] == before[state])
        audit.append(letter)
        state = end
        if letter != "I":
            return state


def cheapest_audit(letters: str) -> tuple[int, str]:
    """The cost and the audit of the cheapest repair of a conversation."""
    runs = [(kind, sum(1 for _ in same)) for kind, same in groupby(map(kind_of, letters))]
    ends = [LAST]
    for kind, rows in reversed(runs):
        ends.append(_over(kind, rows, ends[-1]))
    cost, state, audit = ends.pop()[START], START, []
    for kind, rows in runs:
        state = _unroll(kind, rows, ends.pop(), state, audit)
    while state in (SYSTEM, USER):
        audit.append("I")
        state = DUE[state]
    return cost, "".join(audit)


REPAIR = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _repair(conversations: pd.Series) -> pd.DataFrame:
    def one(letters: str):
        faults = [sum(letters.count(x) for x in LETTERS[FAULTS.index(f) :: len(FAULTS)]) for f in ("blank", "duplicate", "truncated")]
        roles = "".join((*ROLES, "-")[LETTERS.index(x) // len(FAULTS)] for x in letters)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        return *faults, illegal, *cheapest_audit(letters)

    return pd.DataFrame([one(x) for x in conversations], columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def joined_in_order(rows: DataFrame, key: str, at: str, value: str, between: str = "") -> DataFrame:
    """One row for each key: ``value`` of its rows, joined in the order of ``at``; and ``first``, the least ``at``.

    Stretches of rows are joined first, so the rows of a frequent key are dealt over many tasks.
    """
    joined = lambda items: F.array_join(F.transform(F.array_sort(F.collect_list(items)), lambda x: x[value]), between)
    pieces = rows.groupBy(key, F.floor(F.col(at) / PIECE).alias("_piece"))
    pieces = pieces.agg(joined(F.struct(at, value)).alias(value), F.min(at).alias("first"))
    return pieces.groupBy(key).agg(joined(F.struct("_piece", value)).alias(value), F.min("first").alias("first"))


def _letters(rows: DataFrame) -> Column:
    """The letter of every row, from its role, its text and the first row with its content."""
    text = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", " " * 5))
    fault = (
        F.when(text == "", FAULTS.index("blank"))
        .when(F.col("_seen") < F.col("row"), FAULTS.index("duplicate"))
        .when(~F.substring(text, -1, 1).isin(".", "!", "?"), FAULTS.index("truncated"))
        .otherwise(0)
    )
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(len(ROLES))
    return F.substring(F.lit(LETTERS), role * len(FAULTS) + fault + 1, F.lit(1))


def number_turns(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The rows (conv_id, turn, role, text) in order, numbered in ``row``."""
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return number_rows(rows, [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], "row")


def judge_conversations(rows: DataFrame) -> DataFrame:
    """One row for each conversation of numbered turns: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.

    ``gaps`` counts the turn numbers missing between the first and the last; ``illegal`` counts neighbours
    whose roles can't follow each other; ``first`` is the number of the first row, and ``letters`` has its rows.
    """
    content = F.md5(F.concat_ws("\x00", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), "role", "text"))
    keyed = rows.withColumn("_content", content)
    again = keyed.groupBy("_content").agg(F.min("row").alias("_seen"), F.count(F.lit(1)).alias("_n"))
    # Checkpointed, so that the join may split the rows of a frequent text.
    again = checkpoint(again.where(F.col("_n") > 1).drop("_n"))
    marked = keyed.join(again, "_content", "left")
    marked = marked.select("conv_id", "row", _letters(marked).alias("letters"))
    told = joined_in_order(marked, "conv_id", "row", "letters")
    turns = rows.groupBy("conv_id", "turn").agg(F.lit(1).alias("_one")).groupBy(F.col("conv_id").alias("_conv"))
    turns = turns.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    told = told.join(turns, F.col("conv_id").eqNullSafe(F.col("_conv"))).withColumn("_found", F.pandas_udf(_repair, REPAIR)("letters"))
    return told.select("conv_id", "gaps", "_found.*", "first", "letters")


def _edits(conversations: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each turn that a repaired conversation has: its place, the row it comes from and the role it gets, if new."""
    columns = ["conv_id", "place", "row", "new_role"]
    found: list[tuple] = []
    for batch in conversations:
        for conv, first, letters, audit in zip(batch["conv_id"], batch["first"], batch["letters"], batch["audit"], strict=True):
            state, row, conv = START, first, None if pd.isna(conv) else conv
            for place, edit in enumerate(audit):
                if edit == "K":
                    state = kept_state(state, kind_of(letters[row - first])[0])
                elif edit != "D":
                    state = DUE[state]
                if edit != "D":
                    role = None if edit == "K" else ("user" if state == USER else "assistant")
                    found.append((conv, place, None if edit == "I" else row, role))
                row += edit != "I"
                if len(found) >= PIECE:
                    yield pd.DataFrame(found, columns=columns, dtype=object)
                    found = []
    yield pd.DataFrame(found, columns=columns, dtype=object)


def repaired_turns(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (in order, with gaps), role and text."""
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, place long, row long, new_role string"
    edits = checkpoint(judged.select("conv_id", "first", "letters", "audit").mapInPandas(_edits, schema))
    kept = edits.where("row is not null").join(rows.select("row", "role", "text"), "row")
    kept = kept.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text")
    return kept.union(edits.where("row is null").select("conv_id", "place", "new_role", F.lit("")))


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation (see ``judge_conversations``), and the repaired turns."""
    rows = number_turns(turns, conv_col)
    judged = checkpoint(judge_conversations(rows))
    return judged.drop("first", "letters"), repaired_turns(rows, judged)
