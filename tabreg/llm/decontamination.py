"""Passages of test sets in training documents, found with DataFrame functions alone.

Test items are cut into windows of neighbouring words.  Their hashes are broadcast, and every
window of words of every document is looked up among them; a hit counts only if the words themselves
are equal.  Documents are neither shuffled nor joined with each other: after the lookup
one row remains for each document and one for each hit.

The set of windows is measured first.  A test collection too large for one broadcast is dealt
into several, and the documents are scanned once for each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.rows import ASCII_LOWER, ASCII_UPPER

#: Bytes of windows that are broadcast at once, and bytes that a window takes besides its text.
BROADCAST_BYTES, WINDOW_BYTES = 64 << 20, 64
_WORDS, _SEPARATORS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), ASCII_UPPER, ASCII_LOWER)
    return F.array_remove(F.split(lower, _SEPARATORS), "")


def _windows(found: Column, hashes: Column, length: int | Column) -> Column:
    """Hash and first place of every window of a length (none in a shorter text)."""
    last = F.size(found) - length + 1
    places = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(F.xxhash64(F.slice(hashes, i, length)).alias("hash"), i.alias("place"), F.lit(length).alias("length")))


def _text(found: Column, place: Column, length: Column) -> Column:
    return F.array_join(F.slice(found, place, length), " ")


def _hashed(table: DataFrame) -> DataFrame:
    return table.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))


def item_windows(items: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """hash, window text, window_length and item_ids (as text) of every distinct window of the test items.

    An item of fewer words is one window; one without words has none.
    """
    own = _hashed(items.select(F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")).alias("item_id"), words(F.col(f"`{text_col}`")).alias("words")))
    cut = own.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(length)))
    each = cut.select("item_id", "words", F.inline(_windows(F.col("words"), F.col("hashes"), F.col("size"))))
    each = each.select("item_id", "hash", "length", _text(F.col("words"), F.col("place"), F.col("length")).alias("window"))
    return each.groupBy("hash", "window", F.col("length").alias("window_length")).agg(F.collect_set("item_id").alias("item_ids"))


def find_passages(docs: DataFrame, id_col: str, text_col: str, items: DataFrame, item_id: str, item_text: str, length: int = 10) -> DataFrame:
    """One row per document: doc_id, code, n_words, hit_words and item_ids.

    ``hit_words`` are the places (from 0, in order) of all words inside any window of ``length`` words that a
    test item has too; ``item_ids`` are the items with such windows, as text in order.  ``code`` hashes the text.

    A null or empty text has no words and no hits, nor has a null or empty item.  A null item id counts as
    empty text.  Rows that repeat id and text have equal results.  Other columns are ignored.
    """
    spark = docs.sparkSession
    windows = item_windows(items, item_id, item_text, length)
    sizes = windows.groupBy("window_length").agg(F.sum(F.octet_length("window") + F.size("item_ids") * 16 + WINDOW_BYTES).alias("bytes")).collect()
    passes = max(1, -(-sum(r["bytes"] for r in sizes) // BROADCAST_BYTES))
    # Each document ends with one window that always hits, so that none gets lost.
    end = F.array(F.struct(F.lit(0).cast("long").alias("hash"), F.lit(0).alias("place"), F.lit(0).alias("length")))
    always = spark.range(1).select(F.lit(0).cast("long").alias("hash"), F.lit("").alias("window"), F.lit(0).alias("window_length"), F.array().cast("array<string>").alias("item_ids"))
    own = _hashed(docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.xxhash64(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).alias("code"), words(F.col(f"`{text_col}`")).alias("words")))
    cut = F.concat(end, *[_windows(F.col("words"), F.col("hashes"), r["window_length"]) for r in sizes])
    scanned = own.select("doc_id", "code", "words", F.size("words").cast("long").alias("n_words"), F.inline(cut))

    def hits(part: int) -> DataFrame:
        wanted = windows.where(F.pmod("hash", F.lit(passes)) == part) if passes > 1 else windows
        wanted = wanted.unionByName(always) if part == 0 else wanted
        equal = (F.col("length") == F.col("window_length")) & (_text(F.col("words"), F.col("place"), F.col("length")) == F.col("window"))
        return scanned.join(F.broadcast(wanted), "hash").where((F.col("length") == 0) & (F.col("window_length") == 0) | equal).select("doc_id", "code", "n_words", "place", "length", "item_ids")

    found = reduce(DataFrame.unionByName, map(hits, range(passes)))
    # Places are at most as many as the document has words, and items as the measured set has.
    per_text = found.groupBy("doc_id", "code", "n_words").agg(
        F.count_if(F.col("length") == 0).cast("int").alias("copies"),
        F.collect_set(F.when(F.col("length") > 0, F.struct("place", "length"))).alias("places"),
        F.collect_set("item_ids").alias("item_ids"),
    )
    inside = F.flatten(F.transform("places", lambda p: F.sequence(p["place"] - 1, p["place"] + p["length"] - 2)))
    return per_text.select(
        "doc_id", "code", "n_words", F.array_sort(F.array_distinct(inside)).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten("item_ids"))).alias("item_ids"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")


def remove_passages(docs: DataFrame, id_col: str, text_col: str, items: DataFrame, item_id: str, item_text: str, length: int = 10, whole: bool = False) -> DataFrame:
    """``docs`` without the words that ``find_passages`` hits, or, if ``whole``, without the documents that have any.

    A removed word takes the separators behind it along.  Texts without hits stay as they are, null included.
    """
    found = find_passages(docs, id_col, text_col, items, item_id, item_text, length)
    found = found.where(F.size("hit_words") > 0).dropDuplicates(["doc_id", "code"])
    text = F.col(f"`{text_col}`")
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("code"))
    if whole:
        return keyed.join(found, same, "left_anti").select("row.*")
    text = F.col("row").getField(text_col)
    parts, gaps = F.regexp_extract_all(text, F.lit(f"({_WORDS})"), 1), F.split(text, _WORDS)
    left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("hit_words"))
    kept = F.concat(gaps[0], F.array_join(F.transform(left, lambda i: F.concat(parts[i], gaps[i + 1])), ""))
    cleaned = F.when(F.col("hit_words").isNull(), text).otherwise(kept).alias(text_col)
    return keyed.join(found, same, "left").select(*[cleaned if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns])
