"""How text filters overlap: what each removes, alone and after others, in every order.

Five filters have 32 subsets.  A document becomes a word of 32 bits, one for each subset
that it survives; failing a filter clears the bits of all subsets that hold it.  How many documents
survive each subset is then a count of set bits by position, which carry-save adders take
over many words at once.  Every figure for every order of the filters is a difference of such counts,
so the documents are read once, however many orders are reported.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.session import new_work_dir, write_table

FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
#: For each filter, the subsets without it, as bits of a word.
WITHOUT = [sum(1 << subset for subset in range(ALL + 1) if not subset >> f & 1) for f in range(len(FILTERS))]
#: Documents counted by label: all, those labelled good, those labelled toxic.
COUNTED = ["all", "good", "toxic"]
_WORD, _SYMBOL = r"[\x20\x09-\x0D]+", "[#$%&*|]"


def failures(text: Column) -> list[Column]:
    """Filters A to D: few words, few different words, many capitals, a symbol (null: empty text)."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _WORD), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals.cast("long") > 3 * F.length(text).cast("long"),
        text.rlike(_SYMBOL),
    ]


def survival_word(fails: list[Column]) -> Column:
    """The subsets of filters that a document survives, one bit each."""
    word = F.lit((1 << ALL + 1) - 1)
    for failed, without in zip(fails, WITHOUT):
        word = word.bitwiseAND(F.when(failed, F.lit(without)).otherwise(F.lit((1 << ALL + 1) - 1)))
    return word


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many words have each of the 32 bits set.

    A carry-save adder turns three words into one of sums and one of carries, for all 32
    positions at once; carries count double and are added up in the next turn.
    """
    counts, weight = np.zeros(ALL + 1, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            a, b, c = words[: len(words) // 3 * 3].reshape(3, -1)
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, words[3 * len(a) :]])
        counts += weight * (words[:, None] >> np.arange(ALL + 1, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def _survivors(judged: DataFrame) -> DataFrame:
    """part, counted (of COUNTED) and the number of documents that survive each subset."""

    def count(batches):
        for batch in batches:
            part = batch.column(0).dictionary_encode()
            code, word = part.indices.to_numpy(), batch.column(1).to_numpy().astype(np.uint32)
            order = np.argsort(code, kind="stable")
            ends = np.cumsum(np.bincount(code, minlength=len(part.dictionary)))
            labels = [np.ones(len(code), bool), *(batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))]
            rows = [(p, name, bit_counts(word[own][chosen[own]]).tolist()) for p, own in zip(part.dictionary.to_pylist(), np.split(order, ends[:-1])) for name, chosen in zip(COUNTED, labels)] if len(code) else []
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.string(), pa.string(), pa.list_(pa.int64())])], ["part", "counted", "n"])

    counts = judged.select("part", "word", "good", "toxic").mapInArrow(count, "part string, counted string, n array<long>")
    return counts.groupBy("part", "counted").agg(F.array(*[F.sum(F.col("n")[s]) for s in range(ALL + 1)]).alias("n"))


def steps(survivors: dict[str, list[int]]) -> list[tuple]:
    """filter_order, step and the seven counts of each step of each order, from survivors by subset."""
    n, good, toxic = (survivors[name] for name in COUNTED)
    size, found = len(FILTERS), []
    alone = [1 << f for f in range(size)]
    # Removed by a filter over all orders: a subset goes before it in |subset|! * (others)! of them.
    shares = [
        sum(factorial(s.bit_count()) * factorial(size - 1 - s.bit_count()) * (n[s] - n[s | bit]) for s in range(ALL + 1) if not s & bit)
        for bit in alone
    ]
    for order in permutations(range(size)):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | alone[f]
            removed = n[before] - n[after]
            found.append((
                "".join(FILTERS[i] for i in order), step, n[after], removed, n[0] - n[alone[f]] - removed,
                n[ALL & ~alone[f]] - n[ALL], good[before] - good[after], toxic[before] - toxic[after], shares[f],
            ))
            before = after
    return found


_STEP_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
_SCHEMA = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *[(name, pa.int64()) for name in _STEP_COUNTS]])


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """One row per part of the documents, order of the five filters and step in it.

    Filters A to D are ``failures``; E fails a text that a smaller id has too (texts are compared by
    their SHA-256).  ``kept``: documents left after the step; ``removed``: by it; ``redundant``: they fail its filter
    but were gone; ``unique_fails``: they fail no other filter; ``good_lost`` and ``toxic_lost``: removed,
    with ``quality`` or ``toxic`` 1 in ``labels``; ``shapley``: removed by the filter, over all orders.

    A null text is empty, a null part is the part ''.  A row without an id never fails E, nor
    makes others fail it.  Rows that repeat an id count each; labels of a repeated id count if any is 1.
    No documents, no rows.  Other columns are ignored.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    judged = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"),
        F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        survival_word(failures(text)).alias("word"),
    )
    judged = write_table(judged, f"{new_work_dir(docs.sparkSession, 'filter-audit')}/judged")
    # The rows that pass E are joined by id, so a text with very many copies is no hot key.
    first = judged.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    rows = judged.join(marks, "doc_id", "left").join(first, ["doc_id", "digest"], "left").select(
        "part",
        F.when(repeated, F.col("word").bitwiseAND(F.lit(WITHOUT[4]))).otherwise(F.col("word")).alias("word"),
        F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )
    survivors = _survivors(rows).groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("counted", "n"))).alias("n"))

    def reported(batches):
        for batch in batches:
            found = [(row["part"], *step) for row in batch.to_pylist() for step in steps(dict(row["n"]))]
            yield pa.RecordBatch.from_pylist([dict(zip(_SCHEMA.names, row)) for row in found], _SCHEMA)

    return survivors.mapInArrow(reported, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in _STEP_COUNTS))
