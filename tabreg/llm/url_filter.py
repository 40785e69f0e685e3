"""Allowing and blocking URLs by long lists of hosts and path beginnings.

A rule names a host and the beginning of a path; it fits the host, all its
subdomains and every path that starts so, and the longest fitting rule decides.  So
a URL has a handful of possible rules, which are looked up by name.

Most of these names are on no list.  A blocked Bloom filter of the listed names, whose
size is bounded, turns them away inside the scan; what passes is joined with the
list itself, which removes the filter's false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.rows import ASCII_LOWER, ASCII_UPPER

#: A name sets one bit in each of the words of its block.
BLOCK_WORDS, BITS_A_NAME = 6, 16
#: Most blocks of the filter (48 MB); longer lists only have more false positives.
MOST_BLOCKS = 1 << 20


def host(url: Column) -> Column:
    """What stands between the first "://" and "/", "?" or "#", ASCII letters in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), ASCII_UPPER, ASCII_LOWER)


def path(url: Column) -> Column:
    """What follows the host up to "?" or "#"."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _place(name: Column) -> tuple[Column, Column]:
    code = F.xxhash64(name)
    return F.shiftrightunsigned(code, 6 * BLOCK_WORDS), code


def bloom_filter(names: DataFrame) -> np.ndarray:
    """The filter of a one-column table of names: blocks x BLOCK_WORDS unsigned integers."""
    count = names.count()
    blocks = min(MOST_BLOCKS, count * BITS_A_NAME // (64 * BLOCK_WORDS) + 1)
    block, code = _place(F.col(names.columns[0]))
    rows = names.select((block % blocks).alias("block"), code.alias("code"), F.explode(F.sequence(F.lit(0), F.lit(BLOCK_WORDS - 1))).alias("word"))
    mask = F.expr("shiftleft(1L, CAST(shiftrightunsigned(code, CAST(6 * word AS INT)) & 63 AS INT))")
    words = rows.groupBy("block", "word").agg(F.bit_or(mask).alias("bits")).toPandas()  # at most MOST_BLOCKS x BLOCK_WORDS
    found = np.zeros((blocks, BLOCK_WORDS), np.int64)
    found[words["block"], words["word"]] = words["bits"]
    return found.view(np.uint64)


def may_contain(bloom: np.ndarray, name: Column) -> Column:
    """False only where ``name`` is surely not in the filter."""

    def test(codes: pa.Array) -> pa.Array:
        code = codes.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        block = bloom[((code >> np.uint64(6 * BLOCK_WORDS)) % np.uint64(len(bloom))).astype(np.int64)]
        hit = np.ones(len(code), bool)
        for i in range(BLOCK_WORDS):
            hit &= (block[:, i] >> ((code >> np.uint64(6 * i)) & np.uint64(63)) & np.uint64(1)).astype(bool)
        return pa.array(hit)

    test.__annotations__ = {"codes": pa.Array, "return": pa.Array}
    return F.arrow_udf(test, "boolean")(F.xxhash64(name))


def judge_urls(pages: DataFrame, url_col: str, rules: DataFrame, otherwise: str = "allow", prefix: str = "") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict, their names after ``prefix``.

    Columns of ``pages`` that have these names are replaced; a prefix keeps them.

    ``rules`` has the columns host, path and verdict.  A URL that no rule fits, also a
    null one or one without "://", has a null rule and the verdict ``otherwise``.  Of two
    equally long rules the one with the longer host decides, then the first verdict in
    order.  Each URL is judged once, however often it occurs.
    """
    listed = rules.select(F.translate("host", ASCII_UPPER, ASCII_LOWER).alias("h"), "path", "verdict").where("h <> ''")
    listed = listed.groupBy(F.concat("h", "path").alias("name"), F.length("h").alias("host_length"), F.length("path").alias("path_length")).agg(F.min("verdict").alias("v"))
    bloom = bloom_filter(listed.select("name"))
    lengths = [r[0] for r in listed.select("path_length").distinct().collect()]  # at most as many as a path has characters

    urls = pages.select(F.col(url_col).alias("url")).where("url IS NOT NULL").distinct()
    urls = urls.select("url", host(F.col("url")).alias("h"), path(F.col("url")).alias("p")).where("h <> ''")
    labels = F.split("h", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(
        F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("p")), lambda n: F.substring(F.col("p"), F.lit(1), n)
    )
    names = urls.select("url", F.explode(suffixes).alias("suffix"), starts.alias("starts"))
    names = names.select("url", F.explode("starts").alias("start"), "suffix").select("url", F.concat("suffix", "start").alias("name"))
    hits = names.where(may_contain(bloom, F.col("name"))).join(listed, "name")
    longest = F.struct(F.length("name"), "host_length")
    verdicts = hits.groupBy("url").agg(F.max_by(F.struct("name", "v"), longest).alias("best"))
    judged = pages.join(verdicts, pages[url_col] == verdicts["url"], "left")
    best = verdicts["best"]
    found = {"host": host(pages[url_col]), "path": path(pages[url_col]), "rule": best["name"], "verdict": F.coalesce(best["v"], F.lit(otherwise))}
    found = {f"{prefix}{name}": column for name, column in found.items()}
    return judged.select(*[pages[c] for c in pages.columns if c not in found], *[column.alias(name) for name, column in found.items()])
