"""Packing of tokenised documents into as few training sequences as possible.

Documents are tokenised and closed with an end token. Longer ones are cut so that all pieces but
the first are full. Pieces of equal length are interchangeable, so the packing is solved on the
number of pieces of each length, at most one number per length whatever the amount of data, and
each solution step is a filling together with how often it is used.

The solver is bin completion with branch and bound. It takes the longest piece left and
enumerates the fillings around it that no other dominates, the least wasteful first. A branch
ends when the space it has wasted rules out fewer sequences than the best packing known. The
first such packing comes from best fit; the search stops at a lower bound or after a fixed number
of steps, and keeps the best packing found.

Pieces are then numbered in order of length, which splits a frequent length over many tasks, and
look up their sequence and place in the list of fillings.

Defined results: a null or empty text is one piece with the end token alone; repeated rows are
packed each; an empty table gives no rows; all columns but the text stay, except that columns
called piece, start, length, ids_crc32, sequence_id and offset are replaced.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.numbering import number_rows

# How byte-level BPE splits a text before merging; runs are taken whole, so nothing is tried twice.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# One token wherever a text holds it; its id follows the last rank.
END_OF_TEXT = "<|endoftext|>"
PIECE_SCHEMA = "array<struct<start: long, length: int, ids_crc32: long>>"


# The pattern would go back over a run of white space from its end, and fails on very long ones. Texts over this many
# characters are therefore cut at such runs first, where the pattern cuts them too: before their last character.
LONG = 100_000
LONG_RUN = re.compile(r"[^\S\x1c-\x1f]{1000,}+(?!\Z)")


def stretches(text: str) -> list[str]:
    """The parts of a text that can be encoded one by one."""
    if len(text) <= LONG:
        return [text]
    cuts = [0, *(m.end() - 1 for m in LONG_RUN.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def encoder(ranks: bytes):
    """A function from a text to its token ids, for the content of a byte-level BPE rank file."""
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    special = {END_OF_TEXT: max(merges.values()) + 1}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens=special)
    return lambda text: list(chain.from_iterable(encoding.encode(part, allowed_special="all") for part in stretches(text)))


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of n tokens: all but the first are full."""
    first = n % size or size
    return [(0, first)] + [(at, size) for at in range(first, n, size)]


def _pieces(ranks: bytes, size: int, end_id: int):
    @F.pandas_udf(PIECE_SCHEMA)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(ranks)

        def one(text):
            ids = np.array(encode(text or "") + [end_id], dtype="<u4")
            return [{"start": at, "length": n, "ids_crc32": zlib.crc32(ids[at : at + n])} for at, n in cut(len(ids), size)]

        for texts in batches:
            yield texts.map(one)

    return pieces


def best_fit(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest pieces first: each goes where it leaves the least room. Fillings and how often each is used.

    Sequences with the same content are filled together. The one that took a piece is the fullest for the
    next, so it takes as many of a length as fit.
    """
    open_ones: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(filling: tuple[int, ...], times: int, room: int) -> None:
        if room not in open_ones:
            insort(rooms, room)
        open_ones.setdefault(room, []).append((filling, times))

    for n in sorted(counts, reverse=True):
        left = counts[n]
        while left:
            at = bisect_left(rooms, n)
            if at < len(rooms):
                room = rooms[at]
                filling, times = open_ones[room].pop()
                if not open_ones[room]:
                    del open_ones[room], rooms[at]
            else:
                room, filling, times = size, (), left
            most = room // n
            whole = min(times, left // most)
            if whole:
                put(filling + (n,) * most, whole, room - n * most)
                left -= whole * most
            if left and whole < times:
                put(filling + (n,) * left, 1, room - n * left)
                left, whole = 0, whole + 1
            if filling and whole < times:
                put(filling, times - whole, room)
    return [found for room in rooms for found in open_ones[room]]


def least_sequences(counts: dict[int, int], size: int) -> int:
    """A lower bound on the number of sequences (Martello and Toth's L2)."""
    number, total = np.zeros(size + 1, np.int64), np.zeros(size + 1, np.int64)
    for n, k in counts.items():
        number[n], total[n] = k, n * k
    number, total = number.cumsum(), total.cumsum()
    best = -(-int(total[size]) // size)
    half = size // 2
    for k in range(half + 1):
        large = int(number[size] - number[size - k])
        middle = int(number[size - k] - number[half])
        spare = middle * size - int(total[size - k] - total[half])
        small = int(total[half] - (total[k - 1] if k else 0))
        best = max(best, large + middle + max(0, -(-(small - spare) // size)))
    return best


def dominates(filling: tuple[int, ...], other: tuple[int, ...]) -> bool:
    """Whether the pieces of ``other`` fit into the places of ``filling``'s pieces, so that swapping them loses nothing.

    Both are in descending order. Each piece takes the smallest place left that holds it; a filling may
    dominate another without this being found.
    """
    places = sorted(filling)
    for n in other:
        at = bisect_left(places, n)
        if at == len(places):
            return False
        rest = places.pop(at) - n
        if rest:
            insort(places, rest)
    return True


def fillings(left: dict[int, int], lengths: list[int], longest: int, size: int, most_waste: int, width: int) -> list[tuple[int, ...]]:
    """Fillings of a sequence around ``longest`` that none of the others found dominates.

    A single piece that fills the room exactly dominates all. Otherwise up to three more pieces are
    tried, longest first, and best fit takes what room is left. At most ``width`` are returned, the
    least wasteful first.
    """
    room = size - longest
    free = dict(left)
    free[longest] -= 1
    if free.get(room):
        return [(longest, room)]
    found: dict[tuple[int, ...], int] = {}

    def add(chosen: tuple[int, ...], room: int) -> None:
        rest = []
        at = bisect_right(lengths, min(room, chosen[-1] if len(chosen) > 1 else room))
        while at and room:
            n = lengths[at - 1]
            take = min(room // n, free[n] - chosen[1:].count(n))
            if take > 0:
                rest += [n] * take
                room -= n * take
            at = min(at - 1, bisect_right(lengths, room))
        if room <= most_waste:
            found.setdefault(chosen + tuple(rest), room)

    add((longest,), room)
    at = bisect_right(lengths, room)
    for n in reversed(lengths[max(0, at - 4 * width) : at]):
        if free[n]:
            other = room - n
            if free.get(other, 0) > (other == n):
                found.setdefault((longest, max(n, other), min(n, other)), 0)
            else:
                add((longest, n), other)
        if len(found) >= 4 * width:
            break
    # Those that can dominate others come first: less waste, then fewer and longer pieces.
    best: list[tuple[int, ...]] = []
    for filling in sorted(found, key=lambda f: (found[f], len(f), [-n for n in f])):
        if not any(dominates(b, filling) for b in best):
            best.append(filling)
            if len(best) == width:
                break
    return best


def bin_completion(counts: dict[int, int], size: int, steps: int = 20_000, width: int = 4) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how often each is used, in as few sequences as the search finds."""
    counts = {n: k for n, k in counts.items() if k}
    best = best_fit(counts, size)
    fewest, bound = sum(k for _, k in best), least_sequences(counts, size)
    total = sum(n * k for n, k in counts.items())
    left, lengths = dict(counts), sorted(counts)
    plan: list[tuple[tuple[int, ...], int]] = []
    choices: list[list[tuple[int, ...]]] = []
    wasted = 0

    def undo() -> None:
        nonlocal wasted
        filling, times = plan.pop()
        wasted -= times * (size - sum(filling))
        for n in filling:
            left[n] += times

    while fewest > bound and steps:
        steps -= 1
        while lengths and not left[lengths[-1]]:
            lengths.pop()
        if not lengths:
            best, fewest = list(plan), sum(k for _, k in plan)
        # What may still be wasted if the packing is to have fewer sequences than the best.
        spare = (fewest - 1) * size - total - wasted
        choices.append(fillings(left, lengths, lengths[-1], size, spare, width) if lengths and spare >= 0 else [])
        while choices and not choices[-1]:
            choices.pop()
            if plan:
                undo()
        if not choices:
            break
        filling = choices[-1].pop(0)
        used = {n: filling.count(n) for n in set(filling)}
        times = min(left[n] // k for n, k in used.items())
        waste = size - sum(filling)
        spare = (fewest - 1) * size - total - wasted
        if waste:
            times = max(1, min(times, spare // waste))
        plan.append((filling, times))
        wasted += times * waste
        for n, k in used.items():
            left[n] -= k * times
        lengths = sorted(n for n, k in left.items() if k)
    return best


def placements(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, pieces, first sequence, pieces in each, first offset), pieces in order of length."""
    rows, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for n in sorted(set(filling)):
            k = filling.count(n)
            rows.append((n, k * times, sequence, k, offset))
            offset += k * n
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _places(rows: np.ndarray):
    starts = np.cumsum(rows[:, 1]) - rows[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def places(numbers: pd.Series) -> pd.DataFrame:
        number = numbers.to_numpy()
        at = np.searchsorted(starts, number, "right") - 1
        length, _, sequence, each, offset = rows[at].T
        nth = number - starts[at]
        return pd.DataFrame({"sequence_id": sequence + nth // each, "offset": offset + nth % each * length})

    return places


def pack_documents(
    docs: DataFrame,
    ranks: bytes,
    size: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: where it starts in its document, its length, its sequence and offset there.

    ``ranks`` is the content of a byte-level BPE rank file (base64 token and rank on each line).
    """
    new = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    docs = docs.drop(*new)
    others = [c for c in docs.columns if c != text_col]
    pieces = docs.select(*others, F.posexplode(_pieces(ranks, size, end_id)(text_col)).alias("piece", "_p"))
    pieces = pieces.select(*others, "piece", "_p.*")
    numbered = number_rows(pieces, [F.col("length"), F.col(id_col), F.col("piece"), F.col("ids_crc32")], "_number")
    # Bounded: one row for each length up to the sequence size.
    counts = {r["length"]: r["count"] for r in numbered.groupBy("length").count().collect()}
    placed = numbered.withColumn("_place", _places(placements(bin_completion(counts, size)))("_number"))
    return placed.select(*others, "piece", "start", "length", "ids_crc32", "_place.*")
