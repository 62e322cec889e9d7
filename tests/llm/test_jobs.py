"""Every job over whole tables, compared with a plain version, an exact round trip or held-out labels."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fareflow.llm import jobs
from tests.helpers import data_dir
from tests.llm import plain


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def texts(spark, folder):
    return {r["doc_id"]: r["text"] for r in jobs.table(spark, folder, "documents").select("doc_id", "text").collect()}


def test_url_verdicts(spark, folder):
    urls = {r["page_id"]: r["url"] for r in jobs.table(spark, folder, "pages").select("page_id", "url").collect()}
    got = {r[0]: tuple(r)[1:] for r in jobs.url_verdicts(spark, folder).collect()}
    assert got == {i: plain.url_verdict(u, jobs.URL_RULES) for i, u in urls.items()}


def test_shared_line_report(spark, folder):
    got = {r[0]: tuple(r)[1:] for r in jobs.shared_line_report(spark, folder).collect()}
    assert got == plain.shared_lines(texts(spark, folder))


def test_shard_placement(spark, folder):
    docs = texts(spark, folder)
    rows = jobs.shard_placement(spark, folder).collect()
    assert len(rows) == len(docs)
    shards = defaultdict(list)
    for r in rows:
        data = (docs[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        shards[r["shard"]].append(r)
    assert sorted(shards) == list(range(40))
    assert all(sorted(r["slot"] for r in own) == list(range(len(own))) for own in shards.values())
    bytes_of = [sum(r["size"] for r in own) for own in shards.values()]
    assert max(bytes_of) - min(bytes_of) < 0.02 * np.mean(bytes_of)


def test_near_duplicate_classes(spark, folder):
    got = {r[0]: tuple(r)[1:] for r in jobs.near_duplicate_classes(spark, folder).collect()}
    assert got == plain.near_duplicates(texts(spark, folder))


def test_quality_rule_verdicts(spark, folder):
    docs = texts(spark, folder)
    rows = {r["doc_id"]: r for r in jobs.quality_rule_verdicts(spark, folder).collect()}
    assert rows.keys() == docs.keys()
    for i, text in docs.items():
        r = rows[i]
        measured = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
        assert measured == plain.rule_counts(text), i
        assert not (r["base_failed"] and r["kept"])
    clean = {r["doc_id"] for r in jobs.table(spark, folder, "labels").where("quality = 1").collect()}
    passed = [rows[i]["kept"] for i in clean if i in rows and not rows[i]["base_failed"]]
    assert np.mean(passed) > 0.97


def test_contamination_report(spark, folder):
    docs = jobs.table(spark, folder, "documents").select("doc_id", "text").collect()
    items = jobs.table(spark, folder, "benchmark").select("item_id", "text").collect()
    got = sorted(map(tuple, jobs.contamination_report(spark, folder).collect()))
    assert got == sorted(plain.contamination(docs, items))


def test_personal_data_report(spark, folder):
    docs = texts(spark, folder)
    added = 0
    for r in jobs.personal_data_report(spark, folder).collect():
        want = plain.personal_data(docs[r["doc_id"]])
        written = [f"{k}:{a}:{b}" for k, a, b in want]
        counts = tuple(sum(k == kind for k, _, _ in want) for kind in plain.PATTERNS)
        assert (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) == counts
        assert r["base_sha256"] == plain.sha(",".join(written))
        spans = r["spans"].split(",") if r["spans"] else []
        assert set(written) <= set(spans)
        added += len(spans) - len(written)
    assert added < 10


def test_packed_sequences(spark, folder):
    docs = texts(spark, folder)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == docs.keys()
    total = 0
    for i, own in pieces.items():
        ids = np.array(tokenizer.encode(docs[i] or "", add_special_tokens=False).ids + [2], dtype="<u4")
        total += len(ids)
        own.sort(key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own)))
        assert [r["length"] for r in own[1:]] == [1024] * (len(own) - 1)
        at = 0
        for r in own:
            part = ids[at : at + r["length"]]
            assert (r["start"], r["ids_crc32"], r["length"]) == (at, zlib.crc32(part.tobytes()), len(part))
            at += r["length"]
        assert at == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    lengths = [n for places in sequences.values() for _, n in places]
    assert len(sequences) <= 1.01 * max(total / 1024, sum(n > 512 for n in lengths)) + 1


@pytest.mark.parametrize("name, label, folds, fold, least", [("quality_scores", "quality", 4, 2, 0.96), ("toxicity_scores", "toxic", 3, 1, 0.95)])
def test_scores_on_held_out_labels(spark, name, label, folds, fold, least):
    folder = data_dir("sf0.1")
    marks = {r["doc_id"]: r[label] for r in jobs.table(spark, folder, "labels").collect()}
    rows = getattr(jobs, name)(spark, folder).collect()
    assert len(rows) == jobs.table(spark, folder, "documents").count()
    assert all(r["held_out"] == (plain.fold(r["doc_id"], folds) == fold) and 0 <= r["score"] <= 1 for r in rows)
    assert all(r["predicted"] == (r["score"] >= 0.7) for r in rows)
    right = [r["predicted"] == marks[r["doc_id"]] for r in rows if r["held_out"] and marks.get(r["doc_id"]) is not None]
    assert np.mean(right) > least
