"""Packing tokenised documents into training sequences of one length.

Documents longer than a sequence are cut into full pieces and a rest.  Only the
histogram of piece lengths is needed to plan the packing: lengths are placed from
the longest down, each into the emptiest sequences that still have room or else into
new ones that are filled with pieces of this length, and what is kept are patterns (which lengths share a sequence) with their counts.  Pieces
then find their place by their rank among the pieces of the same length.

The plan has at most a few thousand patterns whatever the number of documents.
"""

from __future__ import annotations

import functools
import os
import string
import zlib
from array import array
from collections import Counter, defaultdict
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.llm.rows import texts
from tabreg.session import new_work_dir, write_table

#: Words whose ids a Python worker remembers: those of late and those of the time before.
REMEMBERED = 300_000
#: Texts with one of these keep their case, as lower-casing first could change their ids:
#: special tokens, and marks that combine with the letter before them (U+0300 to U+037F).
_CASE_COUNTS = (b"<|", b"\xcc", b"\xcd")
#: What may follow a word's last letter and has ids of its own; ">" could end a special token.
_PUNCTUATION = string.punctuation.replace(">", "").encode()
_PIECES = "array<struct<start:long,length:long,ids_crc32:long>>"


class WordIds:
    """The ids of texts, for tokenizers that drop white space and case.

    Their ids follow from each word alone, so a word is encoded once and remembered.
    When there are REMEMBERED words, those not used since the last time are forgotten.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        data = text.encode()
        if not any(mark in data for mark in _CASE_COUNTS):
            data = data.lower()
        words = data.split()
        if unseen := set(filterfalse(self.known.__contains__, words)):
            self._learn(unseen)
        found = b"".join(map(self.known.__getitem__, words))
        if len(self.known) > REMEMBERED:
            self.before, self.known = self.known, {}
        return found

    def _learn(self, words: set[bytes]) -> None:
        known, before = self.known, self.before
        for word in list(filter(before.__contains__, words)):
            known[word] = before[word]
            words.remove(word)
        whole, ended = set(), []
        for word in words:
            stem = word.rstrip(_PUNCTUATION)
            if len(stem) < len(word) and stem.decode()[-1:].isalpha():
                ended.append((word, stem, end := word[len(stem) :]))
                whole.update((stem, end))
            else:
                whole.add(word)
        new = list(filterfalse(known.__contains__, whole))
        encodings = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        known.update(zip(new, [array("I", e.ids).tobytes() for e in encodings]))
        for word, stem, end in ended:
            known[word] = known[stem] + known[end]


_word_ids = functools.cache(WordIds)


def token_ids(text: str, tokenizer_path: str) -> bytes:
    """The ids of a text as little-endian unsigned 32-bit integers."""
    return _word_ids(tokenizer_path)(text)


def pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str, end_id: int, length: int) -> DataFrame:
    """The pieces of each document: doc_id, start, length, ids_crc32, doc_tokens.

    ``end_id`` is added to every document, so that an empty or null text has one token.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(column: pa.Array) -> pa.Array:
        out = []
        for text in texts(column):
            ids = token_ids(text, tokenizer_path) + end
            out.append([{"start": i // 4, "length": min(4 * length, len(ids) - i) // 4, "ids_crc32": zlib.crc32(ids[i : i + 4 * length])} for i in range(0, len(ids), 4 * length)])
        return pa.array(out, _ARROW_PIECES)

    cut.__annotations__ = {"column": pa.Array, "return": pa.Array}
    found = docs.select(F.col(id_col).alias("doc_id"), F.arrow_udf(cut, _PIECES)(docs[text_col]).alias("pieces"))
    total = F.element_at("pieces", -1)
    # Every document has a piece.  For inline() Spark would first filter out those without, and tokenise twice.
    return found.select("doc_id", (total["start"] + total["length"]).alias("doc_tokens"), F.inline_outer("pieces"))


_ARROW_PIECES = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))


def packing_patterns(histogram: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths that share a sequence) and their counts, from the counts of each length."""
    by_room: dict[int, list[list]] = defaultdict(list)
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            room = max((r for r, open_ in by_room.items() if open_ and r >= size), default=None)
            if room is None:  # new sequences, each with as many pieces of this length as fit
                fit = min(left, length // size)
                by_room[length - fit * size].append([(size,) * fit, left // fit])
                left %= fit
                continue
            pattern = by_room[room][-1]
            taken = min(left, pattern[1])
            pattern[1] -= taken
            if not pattern[1]:
                by_room[room].pop()
            by_room[room - size].append([(*pattern[0], size), taken])
            left -= taken
    return [(pattern, count) for open_ in by_room.values() for pattern, count in open_]


def _places(histogram: dict[int, int], length: int) -> list[tuple[int, int, int, int, int, int]]:
    """For each length, ranges of ranks [low, high) with the first sequence and offset they get.

    The last number is that of the sequences: after so many ranks, the next go behind the first ones.
    """
    rank: dict[int, int] = defaultdict(int)
    places, sequence = [], 0
    for pattern, count in packing_patterns(histogram, length):
        offset = 0
        for size, times in Counter(pattern).items():
            places.append((size, rank[size], rank[size] + count * times, sequence, offset, count))
            rank[size] += count * times
            offset += size * times
        sequence += count
    return places


def pack(docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Place every token of ``docs`` in a sequence of at most ``length`` tokens.

    One row per piece: doc_id, start (tokens of its document before it), length,
    ids_crc32, doc_tokens, sequence_id and offset.  Offsets leave no gaps.
    Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "packing")
    found = write_table(pieces(docs, id_col, text_col, tokenizer_path, end_id, length), f"{folder}/pieces")
    dealt = found.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(1024)))
    counts = write_table(dealt.groupBy("length", "bucket").count(), f"{folder}/counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    before = F.sum("count").over(Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("length", "bucket", F.coalesce(before, F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "bucket").orderBy("doc_id", "start", "ids_crc32")
    ranked = dealt.withColumn("inside", F.row_number().over(inside)).join(offsets, ["length", "bucket"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("inside") - 1)

    places = spark.createDataFrame(_places(histogram, length), "length long, low long, high long, first long, offset long, sequences long")
    placed = ranked.join(F.broadcast(places), "length").where("rank >= low AND rank < high")
    nth = F.col("rank") - F.col("low")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("first") + nth % F.col("sequences")).alias("sequence_id"),
        (F.col("offset") + F.col("length") * F.floor(nth / F.col("sequences"))).alias("offset"),
    )
