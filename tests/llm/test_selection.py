"""Target sampling, quality rules and hard negatives against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tessera.llm.hard_negatives import hard_negatives
from tessera.llm.quality_rules import judge
from tessera.llm.target_sampling import BUCKETS, sample_like

DOCS = "doc_id long, text string, score string"


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mi", "übe", "ZÉ", "东") for b in ("", "ra", "to2", "ne.", "su-pa")]
    made = [" ".join(rng.choice(words, rng.integers(1, 120))) for _ in range(150)]
    repeated = "one two three four five\n" * 20
    return [None, "", " \n\t", "...", "a", "A b", made[0], made[0], repeated, "x" * 100_000, "wörd, " * 30_000, "a\x00b\x0bc#*", *made]


def test_sampling_equals_plain_version(spark, texts):
    wanted = ["mira mito2 übera", None, "", texts[20]]

    def features(text):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
        return len(words), [crc32(" ".join(words[i : i + n]).encode()) % BUCKETS for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    each = [features(t) for t in texts]
    every, target = Counter(b for _, f in each for b in f), Counter(b for t in wanted for b in features(t)[1])
    all_, some = every.total() + BUCKETS, target.total() + BUCKETS
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * all_ / ((every[b] + 1) * some)))
    want = {}
    for i, (n, found) in enumerate(each):
        chance = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(map(gain, found))
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
    long_enough = sorted((i for i, (n, _) in enumerate(each) if n >= 20), key=lambda i: (-want[i][2], i))
    for place, i in enumerate(long_enough[: 30 * len(long_enough) // 100]):
        want[i][3] = place + 1

    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS).repartition(3)
    drawn = sample_like(docs, spark.createDataFrame([(t,) for t in wanted], "text string"), percent=30).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in drawn} == want
    assert sample_like(docs.limit(0), docs.select("text"), percent=5).count() == 0
    assert sample_like(docs, docs.select("text").limit(0), percent=0).where("rank is null").count() == len(texts)


def plain_figures(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_fixed_rules_equal_plain_version(spark, texts):
    docs = spark.createDataFrame([(i, t, "kept as it is") for i, t in enumerate(texts)], DOCS)
    judged = {r.doc_id: r for r in judge(docs, "false").collect()}
    for i, text in enumerate(texts):
        r, want = judged[i], plain_figures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept == (not r.base_failed) and r.score == "kept as it is"
    assert judge(docs.limit(0), "true").count() == 0


def test_untrusted_kinds_of_text_are_rejected(spark):
    rng = np.random.default_rng(5)
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "po"]
    word = lambda: "".join(rng.choice(syllables, 2))
    good = [" ".join(word() for _ in range(rng.integers(60, 200))) for _ in range(600)]
    junk = [" ".join(word() + "$$$" for _ in range(80)) for _ in range(60)]
    # One bad passage in a long text of good words.
    mixed = [text + " vile crude words " + text[::-1].replace(" ", " x", 1) for text in good[:60]]
    rows = [(i, t, "good" if i < 500 else "") for i, t in enumerate([*good, *junk, *mixed])]
    kept = {r.doc_id for r in judge(spark.createDataFrame(rows, DOCS), "score = 'good'").where("kept").collect()}
    assert sum(i < 600 for i in kept) >= 560
    assert not any(600 <= i < 660 for i in kept)
    assert sum(i >= 660 for i in kept) <= 6


def test_hard_negatives_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1500, 8)) * 0.3 + 0.2
    x[300:700] = x[299]
    x[900:905] = 0
    labels = rng.integers(0, 4, len(x))
    labels[7] = 9
    odd = [(5000, None, [0.1] * 8), (5010, 1, None), (5020, 1, [None] * 8), (5030, 1, [float("inf")] * 8), (5040, 2, [])]
    rows = [(i, int(n), v.tolist()) for i, (n, v) in enumerate(zip(labels, x))]
    vectors = spark.createDataFrame([*rows, *odd], "id long, label int, vector array<double>").repartition(3)
    whole = np.floor(256 * x).astype(np.int64)
    want = {}
    for a in range(0, len(x), 10):
        score = whole @ whole[a]
        order = np.lexsort((np.arange(len(x)), -score))
        order = order[order != a]
        for p in order[labels[order] == labels[a]][:5]:
            fits = (labels[order] != labels[a]) & (50 * score[p] <= 100 * score[order]) & (100 * score[order] <= 95 * score[p])
            for rank, n in enumerate(order[fits][:3]):
                want[a, p, rank + 1] = n, score[p], score[n]
    for shard_rows in (400, 20_000):
        found = hard_negatives(vectors, "id % 10 = 0", shard_rows=shard_rows).collect()
        assert {(r.anchor_id, r.positive_id, r["rank"]): (r.negative_id, r.positive_score, r.negative_score) for r in found} == want
    assert hard_negatives(vectors.limit(0), "true").count() == 0
