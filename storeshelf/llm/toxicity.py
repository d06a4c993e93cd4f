"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text. Every word of a text is
a window in a fixed frame, compressed once with each. What counts is how many bytes the toxic
dictionary saves over the ordinary one. Labelled documents tell what a saving means for words of each
length: its weight is the logarithm of how much more often toxic documents have such a window. The sum
over a document gives its score, through rates measured on labelled documents that the dictionaries
have not seen.

The toxic dictionary is filled with the stretches of characters that are far more frequent in toxic
text, as most of that text consists of ordinary words. Stretches have any length up to the whole word.

The training sample is bounded: at most `max_toxic` and `max_ordinary` labelled documents, those whose
ids have the smallest hashes, as sets of words. Every document is scored over its whole text. Null and
empty texts have no window and get the rate of such documents. Repeated rows are scored one by one and
extra columns are left alone. Without toxic labels every score is 0; no documents give no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeshelf.llm.text import map_batches

# A window stands between these bytes, both known to either dictionary's user: zstandard looks for
# no match in the last eight bytes of its input and leaves very short inputs as they are.
BEFORE, AFTER = bytes(range(1, 17)), b"\x11\x12\x13\x14\x15\x16\x17\x18\x19"
SHORTEST = 4  # characters of a telling stretch; the spaces around a word count
CACHED_WINDOWS = 300_000
LONGEST, MOST_SAVED = 14, 9  # longer words and larger savings count as these


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: dict[tuple[int, int], float]  # by a word's length and the bytes saved
    least: float  # sum of weights from which a document is likelier toxic than not
    rates: tuple[float, ...]  # without weight, under `least`, from there on, and from twice that on


def train_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = 1500,
                   max_ordinary: int = 3000) -> ToxicityModel:
    """Train on labelled documents: three quarters for the dictionaries, one for the calibration."""
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id")
    sample = (known.where("toxic = 1").orderBy(order, "doc_id").limit(max_toxic)
              .union(known.where("toxic = 0").orderBy(order, "doc_id").limit(max_ordinary)))
    order_by = (order, "doc_id", "words")
    texts = docs.select("doc_id", "text").join(F.broadcast(sample.withColumnRenamed("toxic", "label")), "doc_id")
    sets = map_batches(texts, lambda: lambda batch: {
        "doc_id": batch["doc_id"], "label": batch["label"], "words": [b" ".join(sorted(windows(t))) for t in batch["text"]]},
        "doc_id bigint, label int, words binary")
    rows = [(set(r.words.split()), r.label) for r in
            sets.orderBy(*order_by).limit(2 * (max_toxic + max_ordinary)).collect()]
    return fit([r for i, r in enumerate(rows) if i % 4], rows[::4])


def windows(text: str | None) -> set[bytes]:
    return set((text or "").lower().encode().split())


def fit(train: list[tuple[set, int]], check: list[tuple[set, int]]) -> ToxicityModel:
    toxic, ordinary = ([w for w, y in train if y == k] for k in (1, 0))
    if not toxic or not ordinary:
        return ToxicityModel(b"", b"", {}, 1.0, (0.0,))
    dictionaries = (_toxic_dictionary(toxic, telling_stretches(toxic, ordinary)),
                    _dictionary([b" ".join([b"", *sorted(d), b""]) for d in ordinary], 4096))
    weights = saving_weights(savings(*dictionaries), toxic, ordinary)
    weight = window_weight(ToxicityModel(*dictionaries, weights, 1.0, (0.0,)))
    sums = [(math.fsum(map(weight, ws)), y) for ws, y in check]
    right = {k / 4: sum((n >= k / 4) == bool(y) for n, y in sums) for k in range(4, 80)}
    least = max(right, key=right.get)  # of equally good ones the first, which finds most toxic documents
    base = len(toxic) / len(train)
    rates, low = [], 0.0
    for band in range(4):  # a little of the base rate keeps rare sums off 0 and 1
        ys = [y for n, y in sums if _band(n, least) == band]
        low = max(low, (sum(ys) + base) / (len(ys) + 1))
        rates.append(low)
    return ToxicityModel(*dictionaries, weights, least, tuple(rates))


def saving_weights(saved, toxic: list[set], ordinary: list[set], least: float = 2.0, support: int = 3) -> dict:
    """Log ratio of the shares of toxic and of ordinary documents with a window of that length and saving."""
    here, there = (Counter(c for words in docs for c in {_kind(w, saved(w)) for w in words}) for docs in (toxic, ordinary))
    ratios = {kind: math.log(n / len(toxic) / ((there[kind] + 1) / len(ordinary)))
              for kind, n in here.items() if kind[1] > 0 and n >= support}
    return {kind: r for kind, r in ratios.items() if r >= least}


def _kind(word: bytes, saved: int) -> tuple[int, int]:
    return min(len(word), LONGEST), min(saved, MOST_SAVED)


def _band(total: float, least: float) -> int:
    return (total > 0) + (total >= least) + (total >= 2 * least)


def telling_stretches(toxic: list[set], ordinary: list[set], ratio: float = 15, support: float = 0.02) -> set[str]:
    """Stretches of characters that are `ratio` times as frequent in toxic documents.

    A stretch is as frequent as the shorter ones in it at most, so each length only looks where the one
    before was frequent.
    """
    here, there = ({f" {w.decode()} ": n for w, n in Counter(w for d in docs for w in d).items()}
                   for docs in (toxic, ordinary))
    least, length, frequent, out = max(3, support * len(toxic)), SHORTEST, None, set()
    while here:
        counts = _count(here, length, lambda s: frequent is None or (s[1:] in frequent and s[:-1] in frequent))
        frequent = {s for s, n in counts.items() if n >= least}
        here, there = ({x: n for x, n in words.items() if not frequent.isdisjoint(_stretches(x, length))}
                       for words in (here, there))
        usual = _count(there, length, frequent.__contains__)
        out |= {s for s in frequent if counts[s] / len(toxic) >= ratio * (usual[s] + 1) / len(ordinary)}
        length += 1
    return out


def _stretches(x: str, length: int) -> set[str]:
    return {x[i:i + length] for i in range(len(x) - length + 1)}


def _count(words: dict[str, int], length: int, wanted) -> Counter:
    out: Counter = Counter()
    for x, n in words.items():
        for s in _stretches(x, length):
            if wanted(s):
                out[s] += n
    return out


def _toxic_dictionary(toxic: list[set], telling: set[str]) -> bytes:
    """All that telling stretches cover of the words of toxic documents, the most frequent last."""
    lengths = sorted({len(s) for s in telling}, reverse=True)
    covered: Counter = Counter()
    for word, n in Counter(w for d in toxic for w in d).items():
        x, start, end = f" {word.decode()} ", 0, 0
        for i in range(len(x)):
            stop = next((i + k for k in lengths if x[i:i + k] in telling), 0)
            if stop and i > end:
                covered[x[start:end]] += n
                start = i
            elif stop and not end:
                start = i
            end = max(end, stop)
        covered[x[start:end]] += n
    del covered[""]
    return "\n".join(sorted(covered, key=lambda s: (covered[s], s))).encode()


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """Trained on one sample per document, so that all of them count, however many words they have."""
    try:
        return zstandard.train_dictionary(size, samples, k=16, d=8).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: all of them fit
        return b"".join(dict.fromkeys(samples))[:size]


def savings(toxic: bytes, ordinary: bytes):
    """A function from a word to the bytes that the toxic dictionary saves over the ordinary one."""
    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        data = zstandard.ZstdCompressionDict(content + BEFORE, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        params = zstandard.ZstdCompressionParameters.from_level(
            12, min_match=3, write_content_size=False, write_checksum=False, write_dict_id=False,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        data.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=data, compression_params=params)

    with_toxic, with_ordinary = compressor(toxic), compressor(ordinary)

    def saved(word: bytes) -> int:
        framed = BEFORE + b" " + word + b" " + AFTER
        return len(with_ordinary.compress(framed)) - len(with_toxic.compress(framed))

    return saved


def window_weight(model: ToxicityModel):
    """A function from a word to the weight of what the toxic dictionary saves on it."""
    saved, cache = savings(model.toxic, model.ordinary), {}

    def weight(word: bytes) -> float:
        found = cache.get(word)
        if found is None:
            found = model.weights.get(_kind(word, saved(word)), 0.0)
            if len(cache) < CACHED_WINDOWS:
                cache[word] = found
        return found

    return weight


def rater(model: ToxicityModel):
    """A function from a text to its score and its number of telling windows."""
    weight = window_weight(model)

    def rate(text: str | None) -> tuple[float, int]:
        weights = [x for x in map(weight, windows(text)) if x]
        return model.rates[min(_band(math.fsum(weights), model.least), len(model.rates) - 1)], len(weights)
    return rate


def filter_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The input rows, all columns, whose score is under the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = rater(model)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            yield batch.filter(pa.array([rate(t)[0] < threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and the number of telling windows, one row per input row."""

    def make():
        rate = rater(model)

        def score(batch: dict) -> dict:
            rated = [rate(t) for t in batch["text"]]
            return {"doc_id": batch["doc_id"], "score": [r[0] for r in rated], "n_telling": [r[1] for r in rated]}
        return score

    return map_batches(docs.select("doc_id", "text"), make, "doc_id bigint, score double, n_telling bigint")
