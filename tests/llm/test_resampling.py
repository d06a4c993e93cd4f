"""Resampling against a plain computation of every run's CRC-32 sum."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from storeshelf.llm import resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [None, "", " .. ", "One", "Ünit tests, UNIT tests; 42 times", "x" * 70_000 + " y", "naïve 日本語 text " * 12,
         *[f"Word{i % 7} follows word{i % 5} and then {i} " * (3 + i % 4) for i in range(40)]]


def features(text):
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def test_draw_equals_plain_computation(spark):
    schema = "doc_id bigint, text string, weight string, part int, rank double"
    docs = spark.createDataFrame([(i, t, "own", 1, 0.5) for i, t in enumerate(TEXTS)], schema)
    target = ["Unit tests follow word3", None, "naïve text 42"]
    got = {r.doc_id: r for r in resampling.draw_like(
        docs, spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id int, text string")).collect()}
    found = [features(t) for t in TEXTS]
    s, t = Counter(b for _, f in found for b in f), Counter(b for x in target for b in features(x)[1])
    scores = {}
    for i, (n_words, runs) in enumerate(found):
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
                 for b in runs]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        assert (got[i].n_features, got[i].weight, got[i].score) == (len(runs), weight, score)
        if n_words >= 20:
            scores[i] = score
    best = sorted(scores, key=lambda i: (-scores[i], i))[:25 * len(scores) // 100]
    assert {i: r.rank for i, r in got.items() if r.rank} == {i: n for n, i in enumerate(best, 1)}


def test_no_documents_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e " * 9)] * 8 + [(None, "a b " * 20)], "doc_id bigint, text string")
    assert resampling.draw_like(docs.limit(0), docs).collect() == []
    rows = resampling.draw_like(docs, docs.limit(0)).collect()
    assert len(rows) == 9 and sorted(r.rank for r in rows if r.rank) == [1, 2]


def test_shifted_sums_cancel():
    rng = np.random.default_rng(3)
    data, shift = rng.bytes(5000), resampling.Shift()
    at = np.sort(rng.integers(0, 5001, (200, 2)), axis=1)
    sums = np.array([zlib.crc32(data[:i]) for i in range(5001)], dtype=np.uint32)
    runs = sums[at[:, 1]] ^ shift(sums[at[:, 0]], at[:, 1] - at[:, 0])
    assert runs.tolist() == [zlib.crc32(data[a:b]) for a, b in at]
