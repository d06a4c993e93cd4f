"""Quality classifier by co-training on two views of a document.

One logistic classifier sees the text's content (symbols, capitals, repetition, layout), the other
the page's metadata (source, language, length). Over some rounds each scores all unlabelled documents
and labels those that it is surest about, for the other to learn from. On labelled documents that
neither has learned from, both are calibrated and combined; the result scores all documents.

The labelled sample is bounded: at most `max_labelled` documents, those whose ids have the smallest
hashes. Of the others only the few chosen ones leave the cluster. Every document is scored over its whole text. Null and empty
texts have content features of zero; unknown metadata counts as a value of its own. Without labels
of both kinds every score is 0.5.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeshelf.llm.text import map_batches, stored

SCHEMA = "doc_id bigint, text_score double, meta_score double, score double, kept boolean"


def content_view(text: str | None) -> list[float]:
    words = (text or "").split()
    n = len(words)
    if not n:
        return [0.0] * 9
    text = text or ""
    return [1.0, sum(map(text.count, "#*$%&|<>")) / n, text.count("!") / n, text.count(".") / n,
            sum(map(str.isupper, words)) / n, len(set(words)) / n,
            sum(a == b for a, b in zip(words, words[1:])) / n, len(text) / n / 10, text.count("\n") / n]


def metadata_view(source: str | None, lang: str | None, n_chars: int | None) -> list[float]:
    out = [0.0] * 26
    out[zlib.crc32(repr(source).encode()) % 16] = 1.0
    out[16 + zlib.crc32(repr(lang).encode()) % 8] = 1.0
    out[24], out[25] = 1.0, math.log1p(max(n_chars or 0, 0)) / 10
    return out


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass(frozen=True)
class QualityModel:
    content: np.ndarray
    metadata: np.ndarray
    calibration: tuple[np.ndarray, np.ndarray]  # per view: offset and slope of its log-odds
    combination: np.ndarray

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Columns: calibrated content score, calibrated metadata score, combined score."""
        odds = [c[0] + c[1] * (x @ w) for x, w, c in zip(
            (content, metadata), (self.content, self.metadata), self.calibration)]
        odds.append(np.column_stack([np.ones(len(content)), *odds]) @ self.combination)
        return 1 / (1 + np.exp(-np.clip(np.column_stack(odds), -30, 30)))


def fit(content: np.ndarray, metadata: np.ndarray, labels: np.ndarray, unlabelled: DataFrame, rounds: int = 5,
        surest: int = 50) -> QualityModel | None:
    """labels: 1 or 0. unlabelled: row, doc_id, content, metadata. None without both kinds of labels."""
    check = np.arange(len(labels))[::4]
    learn = np.setdiff1d(np.arange(len(labels)), check)
    if any(len(set(labels[part].tolist())) < 2 for part in (learn, check)):
        return None
    views = (content, metadata)
    lessons = [(x[learn], labels[learn].astype(float)) for x in views]
    known: tuple[set, set] = (set(), set())  # the unlabelled rows that each view has learned from
    share = labels[learn].mean()
    wanted = (round(surest * (1 - share)), round(surest * share))
    for _ in range(rounds):
        weights = [logistic(*lesson) for lesson in lessons]
        chosen = surest_rows(unlabelled, weights, [[n + len(known[1 - view]) for n in wanted] for view in (0, 1)])
        for view, other in ((0, 1), (1, 0)):
            for label in (0, 1):
                new = [r for r in chosen if (r.view, r.label) == (view, label) and r.row not in known[other]]
                new = [r for r in sorted(new, key=lambda r: (-r.sure, r.doc_id or 0, r.row))[:wanted[label]] if r.sure > 2]
                if new:
                    x, y = lessons[other]
                    lessons[other] = (np.vstack([x, [(r.content, r.metadata)[other] for r in new]]),
                                      np.append(y, [float(label)] * len(new)))
                    known[other].update(r.row for r in new)
    weights = [logistic(*lesson) for lesson in lessons]
    odds = [x[check] @ w for x, w in zip(views, weights)]
    ones = np.ones(len(check))
    calibration = tuple(logistic(np.column_stack([ones, o]), labels[check], 0.1) for o in odds)
    combination = logistic(np.column_stack([ones, *[c[0] + c[1] * o for c, o in zip(calibration, odds)]]),
                           labels[check], 0.1)
    return QualityModel(weights[0], weights[1], calibration, combination)


def surest_rows(unlabelled: DataFrame, weights: list[np.ndarray], counts: list[list[int]]) -> list:
    """For each view and label the `counts[view][label]` rows of the whole table with the clearest log-odds."""
    parts = []
    for view, name in enumerate(("content", "metadata")):
        odds = sum((F.col(name)[i] * float(w) for i, w in enumerate(weights[view])), F.lit(0.0))
        for label in (0, 1):
            parts.append(unlabelled.select("row", "doc_id", "content", "metadata", F.lit(view).alias("view"),
                                           F.lit(label).alias("label"), (odds if label else -odds).alias("sure"))
                         .orderBy(F.desc("sure"), "doc_id", "row").limit(counts[view][label]))
    return reduce(DataFrame.union, parts).collect()


def _views(batch: dict) -> tuple[np.ndarray, np.ndarray]:
    return (np.array([content_view(t) for t in batch["text"]]).reshape(-1, 9),
            np.array([metadata_view(*m) for m in zip(batch["source"], batch["lang"], batch["n_chars"])]).reshape(-1, 26))


def train_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 4000) -> QualityModel | None:
    order = F.xxhash64("doc_id")
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    known = known.orderBy(order, "doc_id").limit(max_labelled)

    def make():
        def features(batch: dict) -> dict:
            content, metadata = _views(batch)
            return {"doc_id": batch["doc_id"], "content": content.tolist(), "metadata": metadata.tolist()}
        return features

    features = stored(map_batches(docs.select("doc_id", "text", "source", "lang", "n_chars"), make,
                                  "doc_id bigint, content array<double>, metadata array<double>")
                      .withColumn("row", F.monotonically_increasing_id()), "quality_features")
    rows = (features.join(F.broadcast(known), "doc_id").orderBy(order, "doc_id", "content")
            .limit(2 * max_labelled).collect())
    if not rows:
        return None
    unlabelled = stored(features.join(labels.select("doc_id").distinct(), "doc_id", "left_anti"), "unlabelled")
    return fit(*(np.array([r[c] for r in rows]) for c in ("content", "metadata", "quality")), unlabelled)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id, both views' calibrated scores, the combined score and kept (score of at least 0.5)."""

    def make():
        def score(batch: dict) -> dict:
            n = len(batch["doc_id"])
            scores = model.scores(*_views(batch)) if model and n else np.full((n, 3), 0.5)
            return {"doc_id": batch["doc_id"], "text_score": scores[:, 0], "meta_score": scores[:, 1],
                    "score": scores[:, 2], "kept": scores[:, 2] >= 0.5}
        return score

    return map_batches(docs.select("doc_id", "text", "source", "lang", "n_chars"), make, SCHEMA)
