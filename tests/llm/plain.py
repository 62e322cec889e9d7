"""Plain, slow versions of what the jobs compute, to compare them with."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import xxhash

WHITE = " \t\n\x0b\x0c\r"


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def url_verdict(url, rules):
    url = url or ""
    rest = url.split("://", 1)[1] if "://" in url else ""
    host = lower(re.split(r"[/?#]", rest)[0])
    path = re.split(r"[?#]", rest[len(host) :])[0]
    fitting = [(h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    rule, verdict = max(fitting, key=lambda r: len(r[0]), default=(None, "allow"))
    return host, path, rule, verdict


def shared_lines(docs, min_chars=40, min_docs=5):
    """docs: {id: text}. {id: (lines, dropped lines, digest)}."""
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(WHITE))
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(holders.get(key(x), ())) >= min_docs and i != max(holders[key(x)]))]
        out[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def fingerprint(text) -> int:
    words = [w for w in re.split(f"[{WHITE}]+", lower(text or "")) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_duplicates(docs):
    """{id: (fingerprint, smallest id reachable)}."""
    prints = {i: fingerprint(t) for i, t in docs.items()}
    members = defaultdict(list)
    for i, p in prints.items():
        members[p].append(i)
    values = sorted(members)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for n, a in enumerate(values):
        for b in values[n + 1 :]:
            if (a ^ b).bit_count() <= 3:
                root[find(b)] = find(a)
    least = {}
    for v in values:
        least[find(v)] = min(least.get(find(v), 1 << 62), *members[v])
    return {i: (f"{p:016x}", least[find(p)]) for i, p in prints.items()}


def rule_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def contamination(docs, items):
    """docs and items: lists of (id, text). [(id, words, hit, items, digest, contaminated)]."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])].add(item)
    sizes = {len(w) for w in windows}
    out = []
    for i, text in docs:
        words, hit, found = split(text), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[at : at + size])):
                    found |= owners
                    hit |= set(range(at, at + size))
        listed = ",".join(sorted(map(str, found)))
        out.append((i, len(words), len(hit), len(found), sha(listed), bool(hit) and 20 * len(hit) >= len(words)))
    return out


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def personal_data(text):
    """(kind, start, end) by start, then kind."""
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            twice = [d if n % 2 == 0 else sum(divmod(2 * d, 10)) for n, d in enumerate(reversed(digits))]
            fits = {
                "email": True,
                "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and sum(twice) % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((m.start(), rank, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def fold(doc_id, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def target_draws(docs, target, percent=10, min_words=20, buckets=10_000, longest=1):
    """docs: lists of (id, text), target: texts. {id: (features, weight, score, rank)}."""

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = {i: features(t) for i, t in docs}
    source = Counter(b for _, runs in found.values() for b in runs)
    wanted = Counter(b for t in target for b in features(t)[1])
    all_source, all_wanted = source.total() + buckets, wanted.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted)))
    out = {}
    for i, (_, runs) in found.items():
        weight = sum(map(gain, runs)) // len(runs) if runs else 0
        draw = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = (len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296))))
    able = sorted((i for i, (n, _) in found.items() if n >= min_words), key=lambda i: (-out[i][2], i))
    ranks = {i: n for n, i in enumerate(able[: len(able) * percent // 100], 1)}
    return {i: (*measures, ranks.get(i)) for i, measures in out.items()}


def repair(rows):
    """rows: (turn, role, text) of one conversation. (faults and costs, audit, repaired turns), by trying every edit."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    turns = {t for known, t, _, _ in rows if known}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    faults = []
    for i, (_, _, role, text) in enumerate(rows):
        bare = text.strip(WHITE)
        seen = any((r, x) == (role, text) for _, _, r, x in rows[:i])
        faults.append("blank" if not bare else "duplicate" if seen else "truncated" if bare[-1] not in ".!?" else "")
    roles = [role[:1] for _, _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))

    best = {(len(rows), s): (0, "", []) for s in ("", "a")}
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    for i in range(len(rows), -1, -1):
        if i < len(rows):
            _, _, role, text = rows[i]
            for s in after:
                found = []

                def edit(letter, cost, state, turn, i=i, found=found):
                    if (i + 1, state) in best:
                        c, audit, rest = best[i + 1, state]
                        found.append((c + cost, letter + audit, turn + rest))

                edit("D", 3, s, [])
                if faults[i] in ("", "truncated"):
                    extra = int(faults[i] == "truncated")
                    if role[:1] == after[s] or (s == "" and role[:1] == "s"):
                        edit("K", extra, role[:1], [(role, text)])
                    edit("R", 2 + extra, after[s], [({"u": "user", "a": "assistant"}[after[s]], text)])
                best[i, s] = min(found)
        for _ in range(3):
            for s, due in after.items():
                if (i, due) in best:
                    c, audit, rest = best[i, due]
                    put = (c + 2, "I" + audit, [({"u": "user", "a": "assistant"}[due], ""), *rest])
                    best[i, s] = min(best.get((i, s), put), put)
    cost, audit, repaired = best[0, ""]
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost), audit, repaired
