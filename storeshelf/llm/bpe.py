"""Byte-pair encoding and decoding with a public word vocabulary.

Encoding keeps the symbols of a word in a doubly linked list and its possible merges in a priority
queue by rank. A merge whose symbols have changed meanwhile is stale and skipped. Decoding puts the
vocabulary's strings one after another, with a blank between them, as the vocabulary's file names no
other way. Special tokens written out in a text count as such.

The file describes the tokenizer: vocabulary, merges, end-of-word mark, word pattern, special tokens.
Null texts encode as empty ones; repeated rows are encoded one by one.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from storeshelf.llm.text import map_batches

CACHED_WORDS = 400_000
# Most texts use these characters only, for which the standard library's faster patterns do.
LATIN = "a-zA-ZÀ-ÖØ-öø-ɏ"
PLAIN = re.compile(rf"[\x00-\x7f{LATIN}]*")


def plain_pattern(pattern: str) -> re.Pattern:
    """The same word pattern for texts that PLAIN matches."""
    return re.compile(pattern.replace(r"\p{L}", LATIN).replace(r"\p{N}", "0-9").replace(r"\s", r"\t-\r "))


def byte_symbols() -> list[str]:
    """A visible character for each byte: itself if printable, else the next one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a vocabulary whose words end in a mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        self.ranks = {(m if isinstance(m, str) else " ".join(m)): i for i, m in enumerate(model["merges"])}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.strings = {i: s for s, i in [*self.ids.items(), *special.items()]}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.plain_words = plain_pattern(pattern)
        self.symbols = byte_symbols()
        self.cache: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        parts = self.split.split(text) if self.split and "<|" in text else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(np.uint32(self.special[part]).tobytes())
                continue
            # The vocabulary knows one small sigma, wherever it stands in a word.
            part = (part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")).lower()
            words = (self.plain_words if PLAIN.fullmatch(part) else self.words).findall(part)
            out += [self.cache.get(w) or self.encode_word(w) for w in words]
        return np.frombuffer(b"".join(out), dtype="<u4")

    def encode_word(self, word: str) -> bytes:
        symbols = [self.symbols[b] for b in word.encode()]
        symbols[-1] += self.end
        ids = np.array([self.ids[s] for s in merge(symbols, self.ranks)], dtype="<u4").tobytes()
        if len(self.cache) < CACHED_WORDS:
            self.cache[word] = ids
        return ids

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


def merge(symbols: list[str], ranks: dict[str, int]) -> list[str]:
    """Merge neighbours, lowest rank first and leftmost among equals, until no merge is left."""
    symbols: list[str | None] = list(symbols)
    n = len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    queue = [(ranks[pair], i, pair) for i in range(n - 1)
             if (pair := f"{symbols[i]} {symbols[i + 1]}") in ranks]
    heapq.heapify(queue)
    while queue:
        _, left, pair = heapq.heappop(queue)
        right = after[left]
        if symbols[left] is None or right >= n or f"{symbols[left]} {symbols[right]}" != pair:
            continue  # stale
        symbols[left] += symbols[right]
        symbols[right] = None
        after[left] = after[right]
        if after[left] < n:
            before[after[left]] = left
        for i, j in ((before[left], left), (left, after[left])):
            if i >= 0 and j < n and (pair := f"{symbols[i]} {symbols[j]}") in ranks:
                heapq.heappush(queue, (ranks[pair], i, pair))
    return [s for s in symbols if s is not None]


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    return WordBpe(path)


def encode_documents(docs: DataFrame, tokenizer_file: str, with_ids: bool = True) -> DataFrame:
    """Per document: doc_id, n_tokens, digests of ids and decoded text; the ids themselves on request."""

    def make():
        codec = word_bpe(tokenizer_file)

        def encode(batch: dict) -> dict:
            out: dict = {"doc_id": batch["doc_id"], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            if with_ids:
                out["ids"] = []
            for text in batch["text"]:
                ids = codec.encode(text or "")
                out["n_tokens"].append(len(ids))
                out["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
                if with_ids:
                    out["ids"].append(ids.tobytes())
            return out
        return encode

    return map_batches(docs.select("doc_id", "text"), make,
                       "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
                       + (", ids binary" if with_ids else ""))
