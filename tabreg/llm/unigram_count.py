"""Token counts under a unigram vocabulary, without building the tokens.

A unigram tokenizer splits a text into the pieces with the highest sum of scores.
Aho-Corasick lists all pieces that end at each character; going through them, only
the best score so far and its number of pieces are kept.  Ties go to the longest last
piece, as in the tokenizer itself.  A character that is no piece costs ten more than
the worst score and counts as its UTF-8 bytes.

No piece continues past the beginning of a word, so words are counted one by one, and
a worker remembers the counts of words it has seen.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabreg.llm.rows import texts

SPACE = "▁"
REMEMBERED = 400_000


class UnigramCounter:
    """Counts pieces; ``vocabulary`` has pieces and scores, with SPACE only at the beginning of a piece."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        if any(SPACE in piece.lstrip(SPACE) for piece, _ in vocabulary):
            raise ValueError("a piece continues past the beginning of a word")
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - 10
        self.known: dict[str, int] = {}

    def of_word(self, word: str) -> int:
        n = len(word)
        score, count = [0.0] + [None] * n, [0] * (n + 1)
        single = [False] * n
        matches: list[list] = [[] for _ in range(n)]
        for end, match in self.pieces.iter(word):
            matches[end].append(match)
            single[end] |= match[0] == 1
        for end in range(n):
            best, pieces = None, 0
            for length, value in matches[end]:
                total = score[end + 1 - length] + value
                if best is None or total > best:
                    best, pieces = total, count[end + 1 - length] + 1
            if not single[end]:
                total = score[end] + self.unknown
                if best is None or total > best:
                    best, pieces = total, count[end] + len(word[end].encode())
            score[end + 1], count[end + 1] = best, pieces
        return count[n]

    def __call__(self, text: str) -> int:
        """Pieces of a text, before which a space is put; none for an empty text."""
        if not text:
            return 0
        known, total = self.known, 0
        if len(known) > REMEMBERED:
            known.clear()
        gap = ""
        for word in text.split(" "):
            if not word:  # more than one space: they stand before the next word
                gap += SPACE
                continue
            word = f"{gap}{SPACE}{word}"
            gap = ""
            found = known.get(word)
            if found is None:
                found = known[word] = self.of_word(word)
            total += found
        return total + (self.of_word(gap) if gap else 0)


def piece_scores(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece file, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    usable = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return [(model.id_to_piece(i), model.get_score(i)) for i in usable]


@functools.cache
def _counter(model_file: str) -> UnigramCounter:
    return UnigramCounter(piece_scores(model_file))


def token_count(model_file: str, text: Column | str) -> Column:
    """Number of pieces of a text; 0 for a null or empty one."""

    def count(column: pa.Array) -> pa.Array:
        counter = _counter(model_file)
        return pa.array([counter(t) for t in texts(column)], pa.int64())

    count.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, "long")(text)
