"""The language model against plain counts, its own normalisation and held-out texts. All texts are made up."""

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from barforge.llm import language_model
from barforge.llm.language_model import Model

WORDS = {"a": ["ka", "ki", "ku", "Kat", "kit"], "b": ["mo", "mä", "mi", "mat", "mit", "met"]}


@pytest.fixture(scope="module")
def texts():
    """Each text keeps to the words of one of two languages, so words before a word tell which ones may follow."""
    rng = random.Random(6)
    found = {}
    for i in range(1200):
        words = WORDS["ab"[i % 2]]
        found[i] = " ".join(rng.choice(words) if rng.random() < 0.95 else f"{words[0]}{rng.randrange(5000)}" for _ in range(60))
    return found | {5000: None, 5001: "", 5002: "\n\t", 5003: "KA ka"}


def held(i):
    return crc32(str(i).encode()) % 10 == 0


def test_scores_in_one_and_in_many_parts(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    one, many = ({r.doc_id: r for r in language_model.score_texts(docs.repartition(n)).collect()} for n in (1, 64))
    assert len(one) == len(texts)

    def tokens(i):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in texts[i] or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]

    counts = Counter(t for i in texts if not held(i) for t in tokens(i))
    n, v = sum(counts.values()), len(counts)
    for i, r in one.items():
        words = tokens(i)
        base = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(i), len(words), sum(t in counts for t in words), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert math.isclose(r.score, many[i].score, rel_tol=1e-4)
    new = [r for r in one.values() if r.held_out]
    assert sum(r.score - r.base_score for r in new) / sum(r.n_tokens for r in new) > 0.15


@pytest.mark.parametrize("size", [0, 1, 2, 50, 3000])
def test_shares_of_all_words_add_up_to_one(size):
    rng = np.random.default_rng(size)
    counts = np.sort(rng.integers(3, 1000, size))[::-1]
    model = Model(np.arange(size).astype(np.uint64), counts, int(counts.sum()) + 500, size + 200, size)
    flat = np.concatenate([p.ravel() for p in model.parameters()])
    model = model.with_parameters(flat + rng.normal(0, 0.5, len(flat)).astype(np.float32))
    before = np.tile(rng.integers(-1, size + 1, 4), (size + 1, 1))
    assert math.isclose((10 ** model.log_shares(np.arange(size + 1), before)).sum(), 1, rel_tol=1e-3)
