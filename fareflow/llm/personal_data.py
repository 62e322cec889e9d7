"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns find what is written in the usual way; those spans always count. A character tagger (a
bidirectional LSTM with CRF transitions, trained here from spans that the patterns label) adds what is
written otherwise, such as a phone number without its plus sign.

The tagger reads overlapping windows. All four kinds hold a digit or an @, so only windows with one are
read. A window tags the characters it sees; the spans of all windows of a text compete, and the set of
spans that don't overlap and have the highest total score wins. A winner is added if it doesn't touch a
span of the patterns, stands free of letters and digits, and has the digits its kind needs.

Training takes a bounded sample of windows from the documents; every text is searched whole.

Defined results: a null text counts as empty and has no spans; without a window to learn from, only
the patterns are used; positions are code points, ends exclusive; repeated rows are searched each; all
columns stay, except that columns called base_spans and spans are replaced.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.sequence_tagger import Tagger, decode, train_tagger

KINDS = ("email", "ip", "card", "phone")
WINDOW = 96
STEP = 48
# Training reads about so many documents at most, whole, and at most so many of their windows.
SAMPLE_DOCS = 25_000
SAMPLE_WINDOWS = 6000
STEPS = 250
BATCH = 64
SEED = 11
READ_AT_ONCE = 512
SPANS = "array<struct<kind: string, start: int, end: int>>"

LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A run of digits is tried from its first digit only: a later one has no more to offer.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])
    return (sum(digits[::-2]) + doubled) % 10 == 0


def _parts_fit(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def emails(text: str) -> Iterator[Span]:
    """From each @ back over the characters of a name and on over the domain; linear in the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(LOCAL))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield Span("email", start, found.end())
        free = found.end() if found else at + 1
        at = text.find("@", free)


def pattern_spans(text: str, check_luhn: bool = True) -> list[Span]:
    """The spans of all patterns, by start, then kind."""
    if not TELLING.search(text):
        return []
    found = list(emails(text))
    found += [Span("ip", *m.span()) for m in IP.finditer(text) if _parts_fit(m[0])]
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and (not check_luhn or passes_luhn(digits)):
            found.append(Span("card", *m.span()))
    found += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def windows(text: str) -> list[int]:
    """The starts of the windows that hold a digit or an @."""
    starts: dict[int, None] = {}
    last = max(0, -(-(len(text) - WINDOW) // STEP)) * STEP
    for m in TELLING.finditer(text):
        first = max(0, (m.start() - WINDOW) // STEP + 1) * STEP
        for at in range(first, min(m.start() // STEP * STEP, last) + 1, STEP):
            starts[at] = None
    return list(starts)


def codes(text: str, start: int) -> bytes:
    """One byte for each character of a window: the character if it is ASCII, all digits alike."""
    part = text[start : start + WINDOW].encode("ascii", "replace").ljust(WINDOW, b"\0")
    return part.translate(DIGITS_ALIKE)


DIGITS_ALIKE = bytes(48 if 48 <= b <= 57 else b for b in range(256))


def tags(spans: list[Span], start: int) -> bytes:
    """One byte for each character: 0 outside, 1 + 2k at the start of a span of kind k, 2 + 2k in it."""
    out = bytearray(WINDOW)
    for kind, a, b in spans:
        tag = 1 + 2 * KINDS.index(kind)
        for at in range(max(a, start), min(b, start + WINDOW)):
            out[at - start] = tag + (at > a)
    return bytes(out)


def without_plus(seen: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows that hold a phone number with a plus sign, again with a blank in its place."""
    begins = 1 + 2 * KINDS.index("phone")
    signs = (wanted == begins) & (seen == ord("+"))
    signs[:, -1] = False
    some = signs.any(1)
    seen, wanted, signs = seen[some].copy(), wanted[some].copy(), signs[some]
    seen[signs], wanted[signs] = ord(" "), 0
    wanted[:, 1:][signs[:, :-1]] = begins
    return seen, wanted


def fit_tagger(
    docs: DataFrame, text_col: str = "text", most_docs: int = SAMPLE_DOCS, most_windows: int = SAMPLE_WINDOWS
) -> Tagger | None:
    """Train on at most ``most_windows`` different windows of about ``most_docs`` documents, labelled by the patterns.

    Documents are drawn by a hash of their text, so the sample is as large for any corpus. Copies of a text,
    and equal windows of different texts, count once.

    The patterns' check digits are left out of the labels: a network learns shapes, not sums.
    """

    @F.pandas_udf("array<struct<codes: binary, tags: binary>>")
    def labelled(texts: pd.Series) -> pd.Series:
        def one(text):
            text = text or ""
            at = windows(text)
            spans = pattern_spans(text, check_luhn=False) if at else []
            starts = [s.start for s in spans]
            near = lambda a: spans[max(0, bisect_right(starts, a) - len(KINDS)) : bisect_right(starts, a + WINDOW)]
            return [{"codes": codes(text, a), "tags": tags(near(a), a)} for a in at]

        return texts.map(one)

    share = min(1.0, most_docs / max(docs.count(), 1))
    digest = F.xxhash64(F.lit(SEED), text_col)
    drawn = docs.where(F.pmod(digest, F.lit(1 << 30)) < int(share * (1 << 30)))
    drawn = drawn.groupBy(digest.alias("_digest")).agg(F.any_value(text_col).alias("_text"))
    rows = drawn.select(F.explode(labelled("_text")).alias("w")).select("w.*").distinct()
    rows = rows.orderBy(F.xxhash64("codes"), "codes", "tags").limit(most_windows).toPandas()
    if rows.empty:
        return None
    read = lambda column: np.frombuffer(b"".join(rows[column]), np.uint8).reshape(-1, WINDOW)
    seen, wanted = read("codes"), read("tags")
    more = without_plus(seen, wanted)
    seen, wanted = np.concatenate([seen, more[0]]), np.concatenate([wanted, more[1]])
    return train_tagger(seen, wanted, 1 + 2 * len(KINDS), 128, STEPS, BATCH, SEED)


class Scored(NamedTuple):
    span: Span
    score: float


def tagged_spans(found: np.ndarray, lead: np.ndarray, start: int) -> list[Scored]:
    """The spans in one window's tags."""
    out, at = [], 0
    while at < len(found):
        if not found[at]:
            at += 1
            continue
        kind, end = (found[at] - 1) // 2, at + 1
        while end < len(found) and found[end] == 2 + 2 * kind:
            end += 1
        out.append(Scored(Span(KINDS[kind], start + at, start + end), float(lead[at:end].sum())))
        at = end
    return out


def best_spans(spans: list[Scored]) -> list[Span]:
    """The spans that don't overlap and have the highest total score."""
    spans = sorted({s for s in spans if s.score > 0}, key=lambda s: (s.span.end, s.span.start))
    ends = [s.span.end for s in spans]
    total, taken = [0.0], []
    for i, (span, score) in enumerate(spans):
        before = bisect_right(ends, span.start, 0, i)
        taken.append(before if total[before] + score > total[i] else None)
        total.append(max(total[i], total[before] + score))
    out, i = [], len(spans)
    while i:
        if taken[i - 1] is None:
            i -= 1
        else:
            out.append(spans[i - 1].span)
            i = taken[i - 1]
    return out


def holds(text: str, span: Span) -> bool:
    """Whether a tagged span stands free and has what its kind needs."""
    part = text[span.start : span.end]
    digits = _digits(part)
    if text[max(0, span.start - 1) : span.start].isalnum() or text[span.end : span.end + 1].isalnum() or part != part.strip():
        return False
    if span.kind == "email":
        name, _, domain = part.partition("@")
        return bool(name) and "." in domain.strip(".")
    if span.kind == "ip":
        numbers = re.findall("[0-9]+", part)
        return len(numbers) == 4 and _parts_fit(".".join(numbers))
    if any(c.isalpha() for c in part):
        return False
    return 12 <= len(digits) <= 19 and passes_luhn(digits) if span.kind == "card" else 9 <= len(digits) <= 15


def added_spans(model: Tagger, texts: list[str], base: list[list[Span]]) -> list[list[Span]]:
    """What the tagger adds to the patterns' spans of each text."""
    places = ((i, at) for i, text in enumerate(texts) for at in windows(text))
    scored: list[list[Scored]] = [[] for _ in texts]
    while part := [place for _, place in zip(range(READ_AT_ONCE), places, strict=False)]:
        seen = np.frombuffer(b"".join(codes(texts[i], at) for i, at in part), np.uint8).reshape(-1, WINDOW)
        for (i, at), found, lead in zip(part, *decode(model, seen), strict=True):
            scored[i] += tagged_spans(found, lead, at)
    out = []
    for text, own, found in zip(texts, base, scored, strict=True):
        starts, reach = [s.start for s in own], np.maximum.accumulate([s.end for s in own]) if own else []
        free = lambda s: not (n := bisect_right(starts, s.end - 1)) or reach[n - 1] <= s.start
        out.append([s for s in best_spans(found) if s.end <= len(text) and free(s) and holds(text, s)])
    return out


def find_personal_data(docs: DataFrame, model: Tagger | None, text_col: str = "text") -> DataFrame:
    """Add base_spans, the patterns' spans, and spans, those with what the tagger adds."""

    @F.pandas_udf(f"base_spans {SPANS}, spans {SPANS}")
    def find(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        base = [pattern_spans(t) for t in texts]
        more = added_spans(model, texts, base) if model else [[]] * len(texts)
        rows = lambda spans: [s._asdict() for s in spans]
        return pd.DataFrame({"base_spans": list(map(rows, base)), "spans": [rows(in_order(b + m)) for b, m in zip(base, more, strict=True)]})

    docs = docs.drop("base_spans", "spans")
    return docs.withColumn("_found", find(F.col(text_col))).select(*docs.columns, "_found.*")
