"""Language-model scores from a weighted backoff automaton over word n-grams.

Smoothed n-grams are the automaton: every sequence of up to `order` - 1 words is a state with an arc for
each word seen after it, and a failure arc to the state without its first word, down to the root, which
has an arc for every word. A document's score is one walk from left to right that carries the state and
adds up log10 weights. The weight of a seen n-gram is (c(h, w) + mu * p(w | shorter h)) / (c(h) + mu), that
of a failure arc mu / (c(h) + mu); the root takes `DISCOUNT` off each count and gives it to unknown words,
so all weights of a state sum to one.

The automaton grows with the corpus, so no task holds all of it. Documents are dealt into blocks by
hash. A block asks for the counts of its own n-grams; the askers' own counts, summed by slices of
the n-grams' hashes, are the corpus counts, and each block gets those it asked for: the part of the
automaton that its documents can walk through. An n-gram reaches its slice once per block, however
frequent it is.

Null and empty texts consist of the end token. Repeated rows count and are scored one by one. Without
training rows every token is unknown and has weight one. An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
BLOCKS_PER_SLICE = 4
DISCOUNT = 0.5
END, START, NONE = np.uint64(2), np.uint64(4), np.uint64(1)  # hashes of words are even, of longer n-grams odd


def score_documents(docs: DataFrame, training: Column, order: int = 2, mu: float = 8.0) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score (unigrams) and score, one row per input row."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil((size + 1) / BLOCK_BYTES)
    slices = math.ceil(blocks / BLOCKS_PER_SLICE)
    dealt = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))

    def ask(block: pa.Table) -> pa.Table:
        words, flat = tokens(block["text"].to_pylist())
        taught = np.repeat(block["training"].to_numpy(), [len(w) for w in words])
        keys, where = ngrams(words, flat, order)
        counts = np.bincount(where[np.tile(taught, order)], minlength=len(keys))
        rows = [(keys[at].tobytes(), counts[at].astype("<u4").tobytes()) for at in _slices(keys, slices)]
        return pa.table({"block": [block["block"][0].as_py()] * slices, "slice": list(range(slices)),
                         "keys": [k for k, _ in rows], "counts": [c for _, c in rows]},
                        schema=pa.schema([("block", pa.int64()), ("slice", pa.int64()),
                                          ("keys", pa.binary()), ("counts", pa.binary())]))

    def answer(asked: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_buffer(), dtype="<u8") for k in asked["keys"]]
        every = np.sort(np.concatenate(keys))
        every = every[np.concatenate(([True], every[1:] != every[:-1]))[:len(every)]]
        totals = np.zeros(len(every), dtype=np.int64)
        for k, c in zip(keys, asked["counts"]):
            totals[np.searchsorted(every, k)] += np.frombuffer(c.as_buffer(), dtype="<u4")
        of_words = totals[every % 2 == 0]
        return pa.table({
            "block": asked["block"], "slice": asked["slice"],
            "counts": pa.array([totals[np.searchsorted(every, k)].astype("<i8").tobytes() for k in keys], pa.binary()),
            "n": [int(of_words.sum())] * len(keys), "v": [int((of_words > 0).sum())] * len(keys)})

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        words, flat = tokens(block["text"].to_pylist())
        keys, where = ngrams(words, flat, order)
        counts = np.zeros(len(keys), dtype=np.int64)
        asked_for = _slices(keys, slices)
        for s, c in zip(answers["slice"].to_pylist(), answers["counts"]):
            counts[asked_for[s]] = np.frombuffer(c.as_buffer(), dtype="<i8")
        n, v = sum(answers["n"].to_pylist()), sum(answers["v"].to_pylist())
        return walk(block["doc_id"], words, counts[where].reshape(order, -1), n, v, mu)

    asked = dealt.groupBy("block").applyInArrow(ask, "block bigint, slice bigint, keys binary, counts binary")
    answers = asked.groupBy("slice").applyInArrow(
        answer, "block bigint, slice bigint, counts binary, n bigint, v bigint")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def tokens(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of each text's words and end token, by text and in one array."""
    out = []
    for text in texts:
        words = (text or "").encode().lower().split()
        hashes = np.empty(len(words) + 1, dtype=np.uint64)
        hashes[:-1] = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
        hashes[-1] = END
        out.append(hashes & ~np.uint64(1))
    return out, np.concatenate(out)


def longer(shorter: np.ndarray, flat: np.ndarray) -> np.ndarray:
    """The hash of each token with the n-gram that ends before it."""
    mixed = (shorter * np.uint64(0x9E3779B97F4A7C15)) ^ (flat >> np.uint64(1))
    return (mixed * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (mixed >> np.uint64(29)) | np.uint64(1)


def ngrams(words: list[np.ndarray], flat: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all n-grams, and where those of each length stand among them, one by token.

    The start mark counts as the word before a text; longer n-grams that would begin before it are NONE.
    """
    starts = np.cumsum([0] + [len(w) for w in words[:-1]])
    every, before = [flat], np.empty_like(flat)
    for n in range(2, order + 1):
        before[1:] = every[-1][:-1]
        before[starts] = START if n == 2 else NONE
        every.append(np.where(before == NONE, NONE, longer(before, flat)))
    every = np.concatenate(every)
    by_key = np.argsort(every, kind="stable")  # much faster here than np.unique and a search
    ordered = every[by_key]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    where = np.empty(len(every), dtype=np.int64)
    where[by_key] = np.cumsum(new) - 1
    return ordered[new], where


def _slices(keys: np.ndarray, n: int) -> list[np.ndarray]:
    """Positions of the keys of each of n slices."""
    which = (keys >> np.uint64(20)) % np.uint64(n)
    order = np.argsort(which, kind="stable")
    return np.split(order, np.searchsorted(which[order], np.arange(1, n)))


def walk(doc_ids: pa.ChunkedArray, words: list[np.ndarray], counts: np.ndarray, n: int, v: int,
         mu: float) -> pa.Table:
    """Score all texts of a block; the counts name every token's state, so the steps run side by side.

    counts: how often the n-gram of each length (rows) that ends with each token was seen.
    """
    starts = np.cumsum([0] + [len(w) for w in words[:-1]])
    ends = starts + [len(w) - 1 for w in words]
    seen = counts[0].astype(np.float64)
    weight = np.where(seen > 0, seen - DISCOUNT, DISCOUNT * v) / n if n else np.ones(len(seen))
    place = np.arange(len(seen)) - np.repeat(starts, [len(w) for w in words])
    for length in range(2, len(counts) + 1):
        state = np.empty_like(seen)  # how often what stands before the token was seen
        state[1:] = counts[length - 2][:-1]
        state[starts] = seen[ends] if length == 2 else 0  # a text starts where others end
        real = place >= length - 2
        weight = np.where(real, (counts[length - 1] + mu * weight) / (state + mu), weight)
    base = np.log10((seen + 0.5) / (n + 0.5 * (v + 1)))
    return pa.table({
        "doc_id": doc_ids, "n_tokens": pa.array([len(w) for w in words], pa.int64()),
        "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts),
        "train_tokens": pa.array([n] * len(words), pa.int64()),
        "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(weight), starts)})
