"""Line-first cleaning: bad lines go first, then documents that lost too much text.

Every line with a word is judged on its own by three kinds of rules:

- punctuation: too many markup symbols or exclamation marks per word, or one word over and over;
- navigation: menu-like lines cut up by separators, and short lines that end no sentence;
- boilerplate: short lines with a known legal, cookie or script notice.

A document is kept if it passes the base rules (length, repetition) and the removed lines hold at
most `max_lost` of its words. Null and empty texts have no words and are not kept. Repeated rows
are judged one by one; columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from storeshelf.llm.text import SPACES, map_batches

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = tuple(".!?…:;\"'”’»)")
# Phrases of notices that web pages repeat around their text.
BOILERPLATE = re.compile(
    r"all rights reserved|licensed under|terms of (?:use|service)|privacy policy|cookie"
    r"|enable javascript|sign up for|click here|subscribe to|©", re.IGNORECASE)

SCHEMA = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, base_failed boolean, kept boolean, lost_words bigint")


def clean_lines(docs: DataFrame, max_lost: float = 0.3, with_text: bool = True) -> DataFrame:
    """Measures and verdict per document, and the cleaned text (without removed lines) on request."""

    def make():
        def judge(batch: dict) -> dict:
            rows = [_judge(t or "", max_lost) for t in batch["text"]]
            names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                     "base_failed", "kept", "lost_words", "clean_text"]
            cols = dict(zip(names, zip(*rows))) if rows else {n: [] for n in names}
            if not with_text:
                del cols["clean_text"]
            return {"doc_id": batch["doc_id"], **cols}
        return judge

    return map_batches(docs.select("doc_id", "text"), make,
                       SCHEMA + (", clean_text string" if with_text else ""))


def _judge(text: str, max_lost: float) -> tuple:
    words = text.encode().split()
    n = len(words)
    repeated = repeat_words(words)
    seen, copies, lost, good = set(), 0, 0, []
    for line in text.split("\n"):
        k = len(line.encode().split())
        if not k:
            good.append(line)
            continue
        copies += line in seen
        seen.add(line)
        if line_fails(line, k):
            lost += k
        else:
            good.append(line)
    base_failed = n < 50 or 100 * repeated > 50 * n
    return (n, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), copies, repeated,
            base_failed, not base_failed and lost <= max_lost * n, lost, "\n".join(good))


def line_fails(line: str, n_words: int) -> bool:
    """Whether a line of n_words words breaks a punctuation, navigation or boilerplate rule."""
    marks = sum(map(line.count, SYMBOLS))
    if marks > 0.3 * n_words and marks > 2:
        return True
    if line.count("!") > 0.5 * n_words and n_words > 2:
        return True
    if n_words >= 10 and len(set(line.split())) < 0.2 * n_words:
        return True
    if n_words < 4 and not line.rstrip().endswith(SENTENCE_ENDS):
        return True
    return n_words < 30 and BOILERPLATE.search(line) is not None


def repeat_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    n = len(words)
    if n < 4:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), dtype=np.int64, count=n)
    pairs = ids[:-1] * len(codes) + ids[1:]
    if len(codes) > 2_000_000:  # three codes would not fit in 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(codes) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    twice = np.zeros(n - 2, dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    inside = np.zeros(n, dtype=bool)
    for shift in range(3):
        inside[shift:n - 2 + shift] |= twice
    return int(inside.sum())
