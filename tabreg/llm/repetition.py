"""Quality rules on repetition inside a text.

Words are hashed once; rolling hashes of several window lengths then show which
windows occur before in the same text, and the characters they cover are measured.
Text that mostly repeats itself teaches a model little and is turned down.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.rows import per_text

#: Most characters, in percent of all word characters, that may lie in windows of so many words seen before.
MOST_COVERED = {5: 15.0, 7: 13.0, 10: 10.0}
#: Most characters, in percent, in lines seen before.
MOST_LINE_CHARS = 20.0
#: Fewest words, and most words (in percent) in three-word windows that occur twice.
FEWEST_WORDS, MOST_REPEATED = 50, 50

SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, dup_line_pct double, " + ", ".join(
    f"dup_{n}gram_pct double" for n in MOST_COVERED
)
_SEPARATORS = re.compile("[\x20\x09-\x0d]+")
_SYMBOLS = re.compile(r"[#*$%&|<>]")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _covered(repeated: np.ndarray, n: int, words: int) -> np.ndarray:
    """Which words lie in a window of ``n`` words that starts at a ``repeated`` place."""
    edge = np.zeros(words + 1, np.int64)
    edge[: len(repeated)] += repeated
    edge[n : n + len(repeated)] -= repeated
    return np.cumsum(edge[:words]) > 0


def measures(text: str) -> tuple:
    """The fields of SCHEMA for a text.

    The percentages count characters of words and leave out the first occurrence;
    ``n_repeat_words`` counts it.  A text without words has zeros.
    """
    data = text.encode()
    words = data.split()
    n = len(words)
    if not n:
        return (0, 0, len(_SYMBOLS.findall(text))) + (0,) * 2 + (0.0,) * (1 + len(MOST_COVERED))
    chars = np.fromiter(map(len, words), np.int64, n)
    if len(data) != len(text):
        chars = np.fromiter(map(len, filter(None, _SEPARATORS.split(text))), np.int64, n)
    total = int(chars.sum())

    seen, dup_lines, dup_chars = set(), 0, 0
    for line in text.split("\n"):
        inside = sum(map(len, _SEPARATORS.split(line)))
        if inside:
            if line in seen:
                dup_lines += 1
                dup_chars += inside
            seen.add(line)

    single = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    rolling, repeat_words, shares = single, 0, []
    for length in range(2, max(MOST_COVERED) + 1):
        if length > n:
            shares += [0.0] * (len(MOST_COVERED) - len(shares))
            break
        rolling = rolling[:-1] * _MULTIPLIER + single[length - 1 :]
        rolling ^= rolling >> np.uint64(29)
        if length == 3 or length in MOST_COVERED:
            order = np.argsort(rolling, kind="stable")
            equal = rolling[order[1:]] == rolling[order[:-1]]
            later = np.zeros(len(rolling), bool)
            later[order[1:]] = equal
            if length == 3:
                later[order[:-1]] |= equal
                repeat_words = int(_covered(later, 3, n).sum())
            else:
                shares.append(100.0 * int(chars[_covered(later, length, n)].sum()) / total)
    return (n, total, len(_SYMBOLS.findall(text)), dup_lines, repeat_words, 100.0 * dup_chars / total, *shares)


def repetition_quality(docs: DataFrame, text_col: str, prefix: str = "") -> DataFrame:
    """``docs`` with one more column ``<prefix>quality``: the measures and the verdict of each text.

    A null text has no words.  A text with fewer than FEWEST_WORDS words, or with over
    MOST_REPEATED percent of its words in repeated three-word windows, fails; so does one
    that repeats more characters than MOST_COVERED and MOST_LINE_CHARS allow.
    """
    name = f"{prefix}quality"
    q = F.col(name)
    failed = (q.n_words < FEWEST_WORDS) | (100 * q.n_repeat_words > MOST_REPEATED * q.n_words)
    within = q.dup_line_pct <= MOST_LINE_CHARS
    for n, most in MOST_COVERED.items():
        within &= q[f"dup_{n}gram_pct"] <= most
    return docs.withColumn(name, per_text(measures, SCHEMA)(docs[text_col])).withColumn(
        name, q.withField("base_failed", failed).withField("kept", ~failed & within)
    )
