"""Odd rows through every operator: nulls, empty texts and tables, repeated rows, ties, a very long text,
and further columns whose names clash with those that the operators use. All texts are made up."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareflow.llm import (
    decontamination,
    jobs,
    line_dedup,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    sharding,
    toxicity,
    url_rules,
)
from tests.llm import plain

SHARED = "This line stands in very many of the documents here."
WORDS = " ".join(f"w{n}" for n in range(60))
ROWS = [
    (1, None, "en"),
    (2, "", "en"),
    (3, " \n\t", None),
    (4, f"one\n{SHARED}\nfour", "en"),
    (5, f"  {SHARED.upper()}\nfive\n{SHARED}", "en"),
    (6, SHARED, "de"),
    (6, SHARED, "de"),
    (7, SHARED + "\r\nseven", "de"),
    (None, SHARED, None),
    (8, WORDS, "fr"),
    (9, WORDS + " x", "fr"),
    (9, "Another text with the same id.", "fr"),
    (10, "abc " * 200_000, "fr"),
    (11, "z" * 300_000, "fr"),
]
CLASHING = [
    "_id", "_text", "_holder", "a", "b", "at", "hash", "host", "path", "rule", "verdict", "n", "n_words", "n_lines", "kept", "items", "size", "slot",
    "shard", "piece", "start", "length", "offset", "sequence_id", "fingerprint", "component_id", "root", "fp", "spans", "label", "key", "words", "q",
]


def make(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module", params=["plain", "clashing", "empty"])
def docs(spark, request):
    df = make(spark, [] if request.param == "empty" else ROWS)
    return df.withColumns({c: F.lit("own") for c in CLASHING}) if request.param == "clashing" else df


def rows_of(df, expected):
    found = df.collect()
    assert len(found) == expected.count()
    return found


def test_line_dedup(docs):
    out = line_dedup.drop_shared_lines(docs)
    assert set(docs.columns) <= set(out.columns)
    by_id = {}
    for r in rows_of(out, docs):
        by_id.setdefault(r["doc_id"], []).append((r["text"], r["n_lines"], r["n_dropped"]))
    if by_id:
        assert by_id[1] == by_id[2] == [("", 1, 0)]
        assert by_id[4] == [("one\nfour", 3, 1)]
        assert by_id[5] == [("five", 3, 2)]
        assert by_id[6] == [("", 1, 1)] * 2
        assert by_id[7] == [(SHARED + "\r\nseven", 2, 0)]
        assert by_id[None] == [("", 1, 1)]


def test_near_duplicates(docs):
    found = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in rows_of(near_duplicates.near_duplicate_groups(docs), docs)}
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    if found:
        assert {i for (i, p) in found if p == 0} == {1, 2, 3}
        assert all(c == 1 for (i, p), c in found.items() if i in (1, 2, 3))
        assert {c for (i, _), c in found.items() if i in (6, None)} == {6}
        assert 2 not in ids and None not in ids and {1, 6, 8} <= set(ids)


def test_near_duplicate_pairs_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    values = {int(v) for v in base}
    for v in base:
        for bits in range(1, 6):
            values.add(int(v) ^ sum(1 << int(b) for b in rng.choice(64, bits, replace=False)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = {tuple(r) for r in near_duplicates.close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long"), 3).collect()}
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert got == want and len(want) > 100


def test_decontamination(spark, docs):
    items = [(1, WORDS), (1, WORDS), (2, None), (3, "..."), (None, "unseen words"), (4, "same ID"), (5, "w3 W4 w5"), (6, " ".join(f"w{n}" for n in range(9, 22)))]
    out = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert set(docs.columns) <= set(out.columns) | {"n_words", "items"}
    got = sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], len(r["items"]), r["contaminated"]) for r in rows_of(out, docs))
    texts = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert got == sorted((str(r[0]), *r[1:4], r[5]) for r in plain.contamination(texts, items))
    none = decontamination.find_contamination(docs, spark.createDataFrame([], "item_id long, text string"))
    assert none.where("contaminated").isEmpty()


def test_decontamination_without_broadcast(spark):
    """Beyond the bound the fingerprints are shuffled; the result is the same."""
    rng = np.random.default_rng(3)
    word = lambda: "k" + str(rng.integers(0, 40))
    items = [(i, " ".join(word() for _ in range(30))) for i in range(30)]
    docs = []
    for i in range(60):
        words = [word() for _ in range(rng.integers(0, 60))]
        part = items[rng.integers(0, 30)][1].split()
        at, size = rng.integers(0, 18), rng.integers(11, 16)
        docs.append((i, " ".join(words + part[at : at + size] + words[::-1]), "en"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((i, n, hit, k) for i, n, hit, k, _, _ in plain.contamination([d[:2] for d in docs], items))
    for bound in (0, 1_000_000):
        out = decontamination.find_contamination(make(spark, docs), bench, max_broadcast_marks=bound)
        assert sorted((r["doc_id"], r["n_words"], r["n_hit"], len(r["items"])) for r in out.collect()) == want


def test_packing(docs):
    out = packing.pack_documents(docs, jobs.tokenizer_ranks())
    found = out.collect()
    filled = {}
    for r in found:
        filled[r["sequence_id"]] = filled.get(r["sequence_id"], 0) + r["length"]
    assert all(n <= 1024 for n in filled.values())
    assert sum(r["piece"] == 0 for r in found) == docs.count()
    assert all(r["length"] == 1 for r in found if r["doc_id"] in (1, 2))


def test_end_of_text_inside_a_text_is_one_token():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.encoder(jobs.tokenizer_ranks())
    for text in ("one<|endoftext|>two", " <|endoftext|> <|endoftext|>\n", "<|endoftext", "plain"):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("blank", [" ", "\n", "\u3000"])
def test_very_long_white_space_is_encoded(blank):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.encoder(jobs.tokenizer_ranks())
    for text in (blank * 2_000_000 + "word", "a" + blank * 150_000 + " b\n" + blank * 5000, blank * 120_000 + "\x1c x" + blank * 999 + "."):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def plain_best_fit(pieces, size):
    open_ones = []
    for n in sorted(pieces, reverse=True):
        fits = [s for s in open_ones if sum(s) + n <= size]
        max(fits, key=sum).append(n) if fits else open_ones.append([n])
    return sorted(map(sum, open_ones))


def fewest_sequences(pieces, size):
    """By trying every place for every piece."""
    best = len(pieces)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(pieces):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= pieces[at]:
                rest = list(rooms)
                rest[rest.index(room)] -= pieces[at]
                place(at + 1, rest)
        place(at + 1, [*rooms, size - pieces[at]])

    place(0, [])
    return best


def test_packing_equals_plain_versions():
    assert sorted(packing.best_fit({60: 1, 50: 1, 45: 1, 5: 1}, 100)) == [((50, 45, 5), 1), ((60,), 1)]
    assert packing.dominates((60, 30, 10), (60, 19, 10)) and packing.dominates((60, 40), (60, 30, 10))
    assert not packing.dominates((60, 20, 20), (60, 30))
    rng = np.random.default_rng(6)
    for _ in range(300):
        size = int(rng.integers(10, 60))
        pieces = sorted((int(n) for n in rng.integers(1, size + 1, rng.integers(1, 10))), reverse=True)
        counts = {n: pieces.count(n) for n in set(pieces)}
        fitted = packing.best_fit(counts, size)
        assert sorted(s for filling, times in fitted for s in [sum(filling)] * times) == plain_best_fit(pieces, size)
        assert sum(times for _, times in packing.bin_completion(counts, size)) == fewest_sequences(pieces, size), (counts, size)


@pytest.mark.parametrize("counts", [{}, {1024: 3}, {1: 5000}, {513: 7, 511: 7}, {600: 4, 400: 2, 24: 2, 300: 3, 124: 3}, {342: 9, 341: 9}])
def test_bin_completion_reaches_the_bound(counts):
    plan = packing.bin_completion(counts, 1024)
    used = {}
    for filling, times in plan:
        assert sum(filling) <= 1024
        for n in filling:
            used[n] = used.get(n, 0) + times
    assert used == counts
    assert sum(times for _, times in plan) == packing.least_sequences(counts, 1024)


def test_bin_completion_beats_best_fit():
    counts = {5: 1, 4: 1, 3: 2, 2: 2, 1: 1}  # 20 in sequences of 10
    assert sum(t for _, t in packing.bin_completion(counts, 10)) == 2
    counts = {44: 2, 24: 2, 22: 2, 21: 2, 17: 4, 8: 2, 6: 4}
    assert sum(t for _, t in packing.bin_completion(counts, 61)) <= sum(t for _, t in packing.best_fit(counts, 61))


def test_quality_rules(docs):
    out = quality_rules.apply_quality_rules(docs)
    for r in rows_of(out, docs):
        assert r["kept"] is (not r["base_failed"]) and r["base_failed"] == (r["doc_id"] not in (8, 9) or r["n_words"] < 50)
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == ([8, 9] if docs.count() else [])


@pytest.mark.parametrize("count", [5, 19, 20, 40])
def test_noise_is_rejected_in_small_languages_too(spark, count):
    """The texts and the noise are made up."""
    rng = np.random.default_rng(8)
    known = ["".join(rng.choice(list("aeiounrstl"), rng.integers(3, 9))) for _ in range(300)]
    noise = " ".join("".join(rng.choice(list("qxzjkvwy#$%&"), 7)) for _ in range(150))
    rows = [(n, " ".join(rng.choice(known, 150)), "en") for n in range(count)]
    kept = {r["doc_id"] for r in quality_rules.apply_quality_rules(make(spark, [*rows, (-1, noise, "en")])).where("kept").collect()}
    assert kept == set(range(count))


@pytest.mark.parametrize("changed", [0, 2])
def test_copies_do_not_set_the_quality_bands(spark, changed):
    """Over half of the texts are copies of one, with ``changed`` words replaced. All texts are made up."""
    rng = np.random.default_rng(4)
    known = ["".join(rng.choice(list("aeiounrstl"), rng.integers(3, 9))) for _ in range(400)]
    write = lambda: rng.choice(known, 150).tolist()
    copied, texts = write(), [write() for _ in range(120)]
    for _ in range(200):
        copy = list(copied)
        for at in rng.integers(0, 150, changed):
            copy[at] = rng.choice(known)
        texts.append(copy)
    noise = ["".join(rng.choice(list("qxzjkvwy#$%&"), 7)) for _ in range(150)]
    rows = [(n, " ".join(t), "en") for n, t in enumerate([*texts, noise])]
    kept = {r["doc_id"] for r in quality_rules.apply_quality_rules(make(spark, rows)).where("kept").collect()}
    assert len(kept & set(range(120))) >= 117 and len(kept & set(range(120, 320))) >= 195
    assert 320 not in kept


def test_quality_and_toxicity_scores(spark, docs):
    labels = spark.createDataFrame([(4, 1, 1), (5, 1, 1), (6, 0, 0), (7, 0, None), (99, 1, 1), (8, 0, 0)], "doc_id long, quality int, toxic int")
    for marks in (labels, labels.where("false")):
        quality = quality_classifier.quality_score(F.col("text"), quality_classifier.fit_quality(docs, marks))
        toxic = toxicity.toxicity_score(F.col("text"), toxicity.fit_toxicity(docs, marks))
        for r in rows_of(docs.select(quality.alias("x"), toxic.alias("y")), docs):
            assert 0 <= r["x"] <= 1 and 0 <= r["y"] <= 1


def test_misspelt_words_share_subwords(spark):
    rng = np.random.default_rng(1)
    word = lambda: "".join(rng.choice(list("aeiounrstl"), 6))
    texts, marks = [], []
    for i in range(400):
        words = [word() for _ in range(40)]
        if i % 4 == 0:
            words[5::9] = ["blorgface"] * len(words[5::9])  # an invented insult
        texts.append(" ".join(words))
        marks.append(int(i % 4 == 0))
    labels = spark.createDataFrame(list(enumerate(marks)), "doc_id long, toxic int")
    model = toxicity.fit_toxicity(make(spark, [(n, t, "en") for n, t in enumerate(texts)]), labels)
    calm = [word() for _ in range(40)]
    rude = list(calm)
    rude[3::7] = ["blorgfaze"] * len(rude[3::7])
    assert model.score(" ".join(rude)) > 0.7 > 0.3 > model.score(" ".join(calm))


def test_insults_of_a_rare_language_are_learnt(spark):
    """The texts and insults are made up."""
    rng = np.random.default_rng(2)
    word = lambda letters: "".join(rng.choice(list(letters), 6))

    def text(lang, toxic):
        words = [word("aeiounrstl" if lang == "en" else "aeoukmpvdj") for _ in range(40)]
        if toxic:
            words[5::9] = ["blorgface" if lang == "en" else "zwixhub"] * len(words[5::9])
        return " ".join(words)

    kinds = [("en", 0)] * 900 + [("en", 1)] * 900 + [("xx", 0)] * 14 + [("xx", 1)] * 14
    docs = make(spark, [(n, text(*kind), kind[0]) for n, kind in enumerate(kinds)])
    labels = spark.createDataFrame([(n, kind[1]) for n, kind in enumerate(kinds)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, rows_per_class=200)
    assert model.score(text("xx", 1)) > 0.7 > 0.3 > model.score(text("xx", 0))


def test_personal_data(docs):
    model = personal_data.fit_tagger(docs)
    assert all(r["base_spans"] == r["spans"] == [] for r in rows_of(personal_data.find_personal_data(docs, model), docs))


def test_patterns_equal_plain_search():
    rng = np.random.default_rng(2)
    letters = list("0149a@..+-_ ()é\n")
    for _ in range(20_000):
        text = "".join(rng.choice(letters, rng.integers(0, 40)))
        assert [tuple(s) for s in personal_data.pattern_spans(text)] == plain.personal_data(text), text


def test_tagger_adds_numbers_without_a_plus_sign(spark):
    """Phone numbers and words are made up."""
    rng = np.random.default_rng(4)
    word = lambda: "".join(rng.choice(list("abcdefghij"), 5))
    phone = lambda: f"1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"
    rows = [(i, f"{word()} {word()} +{phone()} {word()} {word()} version {i % 9}.0 {word()}", "en") for i in range(600)]
    model = personal_data.fit_tagger(make(spark, rows))
    text = f"{word()} {word()} {phone()} {word()} {word()}"
    found = personal_data.find_personal_data(make(spark, [(1, text, "en")]), model).first()
    assert found["base_spans"] == [] and [s["kind"] for s in found["spans"]] == ["phone"]


def test_copies_leave_room_for_other_windows(spark, monkeypatch):
    """Phone numbers and words are made up."""
    rng = np.random.default_rng(4)
    word = lambda: "".join(rng.choice(list("abcdefghij"), 5))
    text = lambda: " ".join(f"{word()} {word()} +1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)} {word()}" for _ in range(3))
    seen = []
    monkeypatch.setattr(personal_data, "train_tagger", lambda codes, *_: seen.append(codes))
    personal_data.fit_tagger(make(spark, [(n, t, "en") for n, t in enumerate([text()] * 3000 + [text() for _ in range(1000)])]), most_windows=800)
    assert len(np.unique(seen[0], axis=0)) >= 800


def test_sharding(spark, docs, tmp_path):
    slotted = sharding.with_slots(docs)
    sizes = sharding.slot_bytes(slotted)
    maps = str(tmp_path / "maps")
    old = sharding.rebalance(sharding.first_map(5), sizes, 5)
    sharding.save_map(spark, old, 0, maps)
    sharding.save_map(spark, sharding.rebalance(old, sizes, 6), 1, maps)
    assert sharding.load_map(spark, maps, 0).count() == sharding.load_map(spark, maps).count() == sharding.SLOTS
    slot_map = sharding.load_map(spark, maps)
    placed = rows_of(sharding.place_in_shard(sharding.assign_shards(slotted, slot_map), slot_map, ["doc_id"]), docs)
    for shard in {r["shard"] for r in placed}:
        places = sorted(r["place"] for r in placed if r["shard"] == shard)
        assert places == list(range(len(places)))


def test_rebalancing_moves_little():
    rng = np.random.default_rng(0)
    sizes = {s: int(n) for s, n in enumerate(rng.pareto(2, sharding.SLOTS) * 1000)}
    old = sharding.rebalance(sharding.first_map(40), sizes, 40)
    new = sharding.rebalance(old, sizes, 41)
    total = lambda m, k: np.bincount(m, [sizes[s] for s in range(len(m))], k)
    assert np.ptp(total(old, 40)) < 0.001 * total(old, 40).mean() and np.ptp(total(new, 41)) < 0.001 * total(new, 41).mean()
    assert sum(sizes[s] for s in range(len(old)) if old[s] != new[s]) < 1.5 * sum(sizes.values()) / 41


RULES = [("com", "/", "allow"), ("b.com", "/x", "block"), ("B.com", "/x", "allow"), ("b.com", "", "block"), (None, "/", "block"), ("c.org", "/p/q/", "block")]
URLS = [None, "", "no scheme", "http://", "http://A.B.com", "http://b.com/xyz", "http://b.com/x?y=://c.org", "https://c.org/p/q", "https://c.org/p/q/r#s", "x://ab.com/", "http://b.com:80/x", "http://..com//", "http://c.org/" + "p/" * 50_000]


@pytest.mark.parametrize("bound", [0, 1000])
def test_url_rules(spark, bound):
    known = [(h.lower(), p, v) for h, p, v in RULES if h and (h, v) != ("B.com", "allow")]
    pages = spark.createDataFrame([(i, u, "own", "own") for i, u in enumerate(URLS * 2)], "page_id int, url string, host string, n string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules, max_broadcast_rules=bound).collect()}
    assert got == {i: plain.url_verdict(u, known) for i, u in enumerate(URLS * 2)}, json.dumps(got)
    assert url_rules.judge_urls(pages.where("false"), rules).isEmpty()
    assert {r["verdict"] for r in url_rules.judge_urls(pages, rules.where("false"), max_broadcast_rules=bound).collect()} == {"allow"}
