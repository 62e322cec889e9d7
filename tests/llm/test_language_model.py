"""The language model's word level against plain counting. All texts are made up."""

import re
from collections import Counter

import numpy as np
import pytest

from fareflow.llm import language_model as lm
from fareflow.llm import quality_rules

TEXTS = [
    "the cat sat on the mat, the end.",
    "the dog sat on a log",
    "the dog sat on a log",
    "A Word123 of ünïcode and the REST\nof the line",
    "",
    None,
    " .,\n",
    "qqq zzz qqq the",
]


def plain_words(text):
    """Capitals are alike, and so are digits."""
    text = re.sub("[0-9]", "0", re.sub("[A-Z]", "X", text or ""))
    return [w for w in re.split(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text) if w]


def keys(text):
    return [k for of, block in lm.keys_of([text]) for k in lm.words_of(of, block).keys.tolist()]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(t,) for t in TEXTS], "text string")


def test_words_have_one_key_each():
    key_of = {}
    for text in TEXTS:
        found, want = keys(text), plain_words(text)
        assert len(found) == len(want)
        for key, word in zip(found, want, strict=True):
            assert key < 0 and key_of.setdefault(word, key) == key
    assert len(set(key_of.values())) == len(key_of)


def test_words_end_with_their_text():
    together = [(of, block) for of, block in lm.keys_of(["one", "two", "one"])]
    found = lm.words_of(*together[0]).keys.tolist()
    assert found == keys("one") + keys("two") + keys("one")


def test_every_word_of_the_corpus_is_counted(texts):
    want = Counter(k for t in TEXTS for k in keys(t))
    assert {r["key"]: r["n"] for r in lm.count_ngrams(texts).where("key < 0").collect()} == want


def test_a_text_does_not_vouch_for_its_own_words(texts):
    model, vocabulary, rare = lm.fit_language_model(texts)
    assert rare.isEmpty()
    own = lm.surprise(model, vocabulary, ["qqq"])
    block = next(lm.keys_of(["qqq"]))[1]
    assert vocabulary.counts[np.searchsorted(vocabulary.keys, keys("qqq")[0])] == 2
    # One use is this text's, the other counts for it.
    others = vocabulary.log_chance(np.array([1]), model.log_chance(block).sum(keepdims=True))
    assert own.of_words[0] == pytest.approx(-others[0], rel=1e-5)
    both = lm.surprise(model, vocabulary, ["qqq qqq"])
    assert both.of_words[0] > 2 * own.of_words[0]


def test_rare_words_found_by_the_join_cost_the_same(spark):
    rows = [(n, "en", t) for n, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = [
        quality_rules.apply_quality_rules(docs, frequent=frequent).orderBy("doc_id").toPandas()[quality_rules.PERPLEXITIES].to_numpy()
        for frequent in (1 << 20, 8, 1)
    ]
    assert np.isfinite(found[0]).sum() > len(rows)
    np.testing.assert_allclose(found[1], found[0], rtol=1e-9)
    np.testing.assert_allclose(found[2], found[0], rtol=1e-9)
