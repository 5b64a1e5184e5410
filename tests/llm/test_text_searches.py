"""Periodic runs, fingerprints and spelling variants against plain versions, with odd rows. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from barforge.llm import fingerprints, periodic_runs, spelling_variants
from barforge.llm.words import mix

SCHEMA = "doc_id long, text string, fingerprint int, n int"  # other columns of a name that the operators use


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], SCHEMA)


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and not any(s <= i and j + q <= e for s, e, _ in found):
                found.append((i, j + q, q))
            i = j + 1
    return sorted(found)


def test_runs_equal_a_plain_scan():
    rng, total = random.Random(2), 0
    for _ in range(500):
        words, rows, wanted = [], [0], []
        for _ in range(3):
            text = []
            for _ in range(rng.randint(0, 6)):
                period = rng.randint(1, 5)
                text += ([rng.randrange(4) for _ in range(period)] * 8)[:rng.randint(1, 8 * period)]
                text += [rng.randrange(9) for _ in range(rng.randint(0, 2))]
            words += text
            wanted += [(s + rows[-1], e + rows[-1], q) for s, e, q in plain_runs(text)]
            rows.append(len(words))
        hashes = mix(np.array(words, np.uint64) + np.uint64(1))
        found = [(lo + s, lo + e, q) for lo, hi in periodic_runs.surviving_segments(hashes, np.array(rows))
                 for s, e, q in periodic_runs.runs_of(hashes[lo:hi])]
        assert sorted(found) == sorted(wanted)
        total += len(found)
    assert total > 1000


def test_runs_of_odd_texts(spark):
    texts = [None, "", " \n", "one", "a b " * 4, "x a b a b a b a b y", "no " * 6, "No no no no no no", "la " * 200_000, "a b " * 4]
    found = periodic_runs.collapse_runs(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.collapsed_text) for r in found] == [
        *[(0, None, None, None, None, "")] * 3, (0, None, None, None, None, "one"), (1, 0, 8, 2, 4000, "a b"),
        (1, 1, 8, 2, 4000, "x a b y"), (1, 0, 6, 1, 6000, "no"), (0, None, None, None, None, "No no no no no no"),
        (1, 0, 200_000, 1, 200_000_000, "la"), (1, 0, 8, 2, 4000, "a b")]
    assert periodic_runs.collapse_runs(frame(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("radius, group_rows", [(7, 1 << 14), (20, 8)])
def test_near_fingerprints_equal_all_pairs(spark, monkeypatch, radius, group_rows):
    monkeypatch.setattr(fingerprints, "GROUP_ROWS", group_rows)  # few rows, so that groups are split
    rng = random.Random(1)
    base = [str(rng.randrange(10**6)) for _ in range(600)]
    texts = [None, "", "one", "One", "one two", "a " * 3000]
    for i in range(70):
        words = list(base)
        for _ in range(i % 5):
            words[rng.randrange(600)] = "x"
        texts.append(" ".join(words))
    docs = frame(spark, texts).drop("fingerprint", "n").withColumn("fingerprint", fingerprints.simhash("text"))
    prints = {r.doc_id: fingerprints.signed(np.array(r.fingerprint)).view(np.uint64) for r in docs.collect()}
    assert not prints[0].any() and (prints[0] == prints[1]).all() and (prints[2] == prints[3]).all()
    wanted = {i: sum(int(np.bitwise_count(a ^ b).sum()) <= radius for b in prints.values()) - 1 for i, a in prints.items()}
    near = docs.join(fingerprints.near_fingerprints(docs, radius), "fingerprint", "left").collect()
    assert {r.doc_id: r.n_near or 0 for r in near} == wanted and max(wanted.values()) > 20
    assert fingerprints.near_fingerprints(docs.limit(0)).count() == 0


def test_spelling_variants_equal_a_plain_search(spark):
    rng = random.Random(1)
    words = ["".join(rng.choice("abÄé") for _ in range(rng.randint(4, 9))) for _ in range(500)]
    texts = [" ".join(rng.choice(words[:rng.randint(1, 500)]) for _ in range(300)) for _ in range(40)]
    texts += [None, "", "1 2", "LONGWORD longword Longword " + "longwörds " * 7, ("z" * 3000 + " ") * 3, ("z" * 2999 + " ") * 6]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def one_apart(a, b):
        a, b = sorted((a, b), key=len)
        k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
        return a != b and a[k + (len(a) == len(b)):] == b[k + 1:]

    near = {w: [x for x in counts if abs(len(x) - len(w)) < 2 and one_apart(w, x)] for w in counts}
    forms = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in near.items() if found}
    forms = {w: f for w, f in forms.items() if counts[f] >= 2 * counts[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    found = {tuple(r) for r in spelling_variants.spelling_variants(frame(spark, texts)).collect()}
    assert found == {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    assert forms["z" * 3000] == "z" * 2999 and len(forms) > 30
    assert spelling_variants.spelling_variants(frame(spark, [None]).limit(0)).count() == 0
