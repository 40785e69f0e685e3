"""Near-duplicate texts by SimHash fingerprints.

Every text gets a 64-bit fingerprint: each word shingle votes with the bits of its
hash, and the majority decides.  Texts whose fingerprints differ in few bits are
linked, and linked texts form a component.

Links are found by joining the binary trie of all distinct fingerprints with
itself: pairs of nodes are followed downwards together, each disagreeing branch
costs one bit, and a pair is dropped as soon as it has cost more than allowed.
The upper part of that walk is done by Spark, which deals pairs of subtrees out as
groups; a group that is still large goes one step further down.  The lower part runs
in numpy within a group.

Exact copies share one fingerprint and are merged before anything is joined, so
a text copied a million times costs as much as a single one.  A fingerprint has at
most 2080 neighbours within two bits, so links grow in proportion to the distinct
fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.rows import per_text
from tabreg.session import new_work_dir, write_table

#: Most fingerprints in one pair of subtrees before the pair is split further down.
GROUP_ROWS = 1 << 15
#: Levels by which a large pair of subtrees goes down at a time.
STEP = 4
#: Node pairs followed at once within a group; more wait on a stack.
FRONTIER = 1 << 19


def fingerprint_of(text: str, shingle_words: int = 3) -> int:
    """The unsigned fingerprint of a text; 0 if it has no word.

    A text shorter than a shingle counts as one shingle.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size + 1) - 1
    n = min(shingle_words, len(words))
    first, last = (end - size)[: len(words) - n + 1].tolist(), end[n - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(first, last)], "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


_LOWER = bytes(range(256)).lower()


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a signed long (same bits); null counts as empty."""
    def signed(value: str) -> tuple:
        bits = fingerprint_of(value, shingle_words)
        return (bits - (1 << 64) if bits >> 63 else bits,)

    return per_text(signed, "bits long")(text)["bits"]


def trie_links(values: np.ndarray, depth: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``values`` (sorted, distinct, unsigned) that differ in at most ``budget`` bits.

    ``values`` share their first ``depth`` bits, or have two different such prefixes; then
    only pairs across the two are given.
    """
    n = len(values)
    if not n:
        return
    prefix = values >> np.uint64(64 - depth) if depth else np.zeros(n, np.uint64)
    cut = int(np.searchsorted(prefix, prefix[0], side="right"))
    if cut == n:
        start = [0, n, 0, n, 0]
    else:
        start = [0, cut, cut, n, int(np.bitwise_count(prefix[0] ^ prefix[-1]))]
    ones: dict[int, np.ndarray] = {}
    stack = [(depth, np.array([start], np.int32))]
    while stack:
        level, pairs = stack.pop()
        if len(pairs) > FRONTIER:
            half = len(pairs) // 2
            stack += [(level, pairs[half:]), (level, pairs[:half])]
            continue
        a0, a1, b0, b1, spent = pairs.T
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaf.any():
            i, j = a0[leaf], b0[leaf]
            near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= budget)
            yield i[near], j[near]
            a0, a1, b0, b1, spent = pairs[~leaf].T
        if level == 64 or not len(a0):
            continue
        if level not in ones:
            bit = (values >> np.uint64(63 - level)) & np.uint64(1)
            ones[level] = np.concatenate([[0], np.cumsum(bit)]).astype(np.int32)
        c = ones[level]
        am, bm = a1 - (c[a1] - c[a0]), b1 - (c[b1] - c[b0])
        same = a0 == b0
        below = np.concatenate(
            [
                np.stack([a0, am, b0, bm, spent], 1),
                np.stack([am, a1, bm, b1, spent], 1),
                np.stack([a0, am, bm, b1, spent + 1], 1),
                np.stack([am, a1, b0, bm, spent + 1], 1)[~same],
            ]
        )
        below = below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= budget)]
        if len(below):
            stack.append((level + 1, below))


def merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` (smallest index of each component so far) after linking ``a`` with ``b``."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(up := label[label], label):
            label = up


def _subtree_links(budget: int):
    def solve(group: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(group["bits"].to_numpy().view(np.uint64))
        label = np.arange(len(values))
        if group["lo"].iloc[0] != group["hi"].iloc[0] and not (group["own"] != group["own"].iloc[0]).any():
            values = values[:0]  # only one of the two subtrees has fingerprints
            label = label[:0]
        for a, b in trie_links(values, int(group["depth"].iloc[0]), budget):
            label = merged(label, a, b)
        linked = np.flatnonzero(label != np.arange(len(values)))
        signed = values.view(np.int64)
        return pd.DataFrame({"a": signed[linked], "b": signed[label[linked]]})

    return solve


def _masks(bits: int, budget: int) -> list[int]:
    return [sum(1 << i for i in c) for k in range(budget + 1) for c in combinations(range(bits), k)]


def fingerprint_links(distinct: DataFrame, max_distance: int, folder: str) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``bits``), enough to connect all that are near.

    Every pair within ``max_distance`` bits is found; a chain of links may stand for a pair.
    """
    masks = F.explode(F.array(*[F.lit(m).cast("long") for m in _masks(STEP, max_distance)])).alias("mask")
    pairs = distinct.select("bits", F.shiftrightunsigned("bits", 64 - STEP).alias("own"), masks)
    pairs = pairs.select("bits", "own", F.col("own").bitwiseXOR(F.col("mask")).alias("other"))
    depth, solved = STEP, []
    while True:
        pairs = pairs.select("bits", "own", "other", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
        large = pairs.groupBy("lo", "hi").count().where(F.col("count") > GROUP_ROWS).select("lo", "hi")
        more = depth < 64 - STEP and not large.isEmpty()
        ready = pairs.join(large, ["lo", "hi"], "left_anti") if more else pairs
        solved.append(ready.withColumn("depth", F.lit(depth)).groupBy("lo", "hi").applyInPandas(_subtree_links(max_distance), "a long, b long"))
        if not more:
            return reduce(DataFrame.unionByName, solved).distinct()
        rest = pairs.join(large, ["lo", "hi"], "left_semi")
        nibble = F.shiftrightunsigned("bits", 64 - depth - STEP).bitwiseAND(F.lit((1 << STEP) - 1).cast("long"))
        rest = rest.select("bits", "own", "other", masks).select(
            "bits",
            (F.shiftleft("own", STEP) + nibble).alias("own"),
            (F.shiftleft("other", STEP) + nibble.bitwiseXOR(F.col("mask"))).alias("other"),
        )
        depth += STEP
        rest = rest.where(F.bit_count(F.col("own").bitwiseXOR(F.col("other"))) <= max_distance)
        pairs = write_table(rest, f"{folder}/subtrees-{depth}")


def connected(links: DataFrame, folder: str) -> DataFrame:
    """Map every node of ``links`` (a, b) to the smallest node it can reach: (node, root).

    Alternates two steps until nothing changes: every node hands its larger neighbours
    to its smallest one, then its smaller neighbours.  Each pass is a grouped minimum
    and a join, written below ``folder``, so no task holds the neighbours of a node.
    """
    spark = links.sparkSession
    edges = write_table(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/links-0")
    before, turn = None, 0
    while True:
        turn += 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        small = small.where("a <> b").distinct()
        edges = write_table(small, f"{folder}/links-{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = state


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: its id, fingerprint (16 hex digits) and component.

    ``component_id`` is the smallest id that can be reached over links of at most
    ``max_distance`` differing bits.  Null and wordless texts have fingerprint zero and
    are linked like any other.  Repeated rows each get their row.  A row without an id
    belongs to the component of its text (null if no row there has an id).
    """
    folder = new_work_dir(docs.sparkSession, "simhash")
    marked = write_table(docs.select(F.col(id_col).alias("doc_id"), fingerprint(docs[text_col], shingle_words).alias("bits")), f"{folder}/fingerprints")
    distinct = write_table(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), f"{folder}/distinct")
    roots = connected(fingerprint_links(distinct, max_distance, folder), folder)
    placed = distinct.join(roots, distinct.bits == roots.node, "left").select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    component = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_bits = placed.join(component, "root").select("bits", "component_id")
    return marked.join(of_bits, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_each(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of each component left: the one with the smallest id.

    Columns stay as they are.  Rows that repeat an id count as one document, of which
    one row stays.  Rows without an id can't be told apart and all stay.  The
    documents are shuffled once by id, at every size, to meet their verdicts.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    gone = found.groupBy("doc_id").agg(F.min("component_id").alias("c")).where("doc_id <> c").select(F.col("doc_id").alias(id_col))
    gone = write_table(gone, new_work_dir(docs.sparkSession, "duplicates"))
    left = docs.join(gone.hint("shuffle_merge"), id_col, "left_anti").select(docs.columns)
    apart = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    return left.withColumn("_apart", apart).dropDuplicates([id_col, "_apart"]).select(docs.columns)
