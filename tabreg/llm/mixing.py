"""Sampling a corpus so that its sources, languages and topics get the shares asked for.

The tokens of every combination of source, language and topic are summed once.
Iterative proportional fitting then scales the combinations in turn until all
three sets of shares hold for the part of the corpus to keep, never above what a
combination has; a category that is too small gives all it has.  What remains of
each combination is the probability with which its documents are drawn.

Topics come from the words themselves: documents are assigned to the nearest of a
few centres, which are the means of all their documents (k-means).
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.rows import texts
from tabreg.session import new_work_dir, write_table

TOPICS, WORD_BINS = 8, 512
#: Distinct documents among which the first centres are chosen, and most passes over all documents after that.
CANDIDATES, PASSES = 256, 20
#: Tables of combinations up to this size are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Shares asked for are the shares found to this power: below 1, large ones shrink and small ones grow.
TEMPER = 0.85
#: Part of all tokens that is kept.  The smaller it is, the more small categories can reach their shares.
KEEP = 0.5
NONE = "(none)"
DIMENSIONS = ("source", "lang", "topic")


def _word_bins(text: str) -> np.ndarray:
    codes = np.fromiter(map(zlib.crc32, text.encode().lower().split()), np.int64)
    return np.bincount(codes % WORD_BINS, minlength=WORD_BINS)


def _bins_column(column: pa.Array) -> pa.Array:
    return pa.array([_word_bins(t).astype("<u4").tobytes() for t in texts(column)], pa.binary())


def _logs(column: pa.Array) -> np.ndarray:
    return np.log1p(np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, WORD_BINS).astype(np.float32))


def _unit(points: np.ndarray) -> np.ndarray:
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-12)


def _total(bins: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all documents of an array that ``measure`` gives for some of them; one array a task comes back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for low in range(0, batch.num_rows, 2048):
                total = total + measure(_logs(batch.column(0).slice(low, 2048)))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"total": [total.astype("<f8").tobytes()]})

    found = bins.mapInArrow(run, "total binary").toArrow()["total"].to_pylist()
    return np.sum([np.frombuffer(t, "<f8") for t in sorted(found)], axis=0)


def _first_centres(points: np.ndarray, topics: int) -> np.ndarray:
    """Up to ``topics`` different points; each in turn is the one that brings the points closest to a centre."""
    apart = np.maximum(1 - points @ points.T, 0)
    far, chosen = np.ones(len(points)), []
    while len(chosen) < topics and far.max() > 1e-6:
        chosen.append(int(np.minimum(far[:, None], apart).sum(0).argmin()))
        far = np.minimum(far, apart[:, chosen[-1]])
    return points[chosen]


def fit_topics(docs: DataFrame, text_col: str, topics: int = TOPICS) -> np.ndarray:
    """Topic centres (at most ``topics`` x WORD_BINS) of all documents with words; fewer where fewer differ."""
    count = F.arrow_udf(_bins_column, "binary")
    bins = write_table(docs.select(count(F.col(text_col)).alias("bins")), f"{new_work_dir(docs.sparkSession, 'topics')}/bins")
    bins = bins.where(F.col("bins") != F.lit(bytes(4 * WORD_BINS)))
    code = F.xxhash64("bins")
    codes = [r[0] for r in bins.select(code.alias("code")).distinct().orderBy("code").limit(CANDIDATES).collect()]
    if not codes:
        return np.zeros((1, WORD_BINS))
    candidates = bins.where(code <= codes[-1]).groupBy(code.alias("code")).agg(F.min("bins").alias("bins")).toArrow().sort_by("code")["bins"]
    held = _total(bins, lambda logs: np.append((logs > 0).sum(0), len(logs)))
    rarity = (np.log((1 + held[-1]) / (1 + held[:-1])) + 0.1).astype(np.float32)
    centres = _first_centres(_unit(_logs(candidates) * rarity), topics)
    for _ in range(PASSES):

        def sums(logs: np.ndarray, centres: np.ndarray = centres) -> np.ndarray:
            points = _unit(logs * rarity)
            nearest = (points @ centres.T).argmax(1)
            return (np.eye(len(centres), dtype=np.float32)[nearest].T @ points).astype(float).ravel()

        found = _total(bins, sums).reshape(centres.shape)
        moved = np.where(found.any(1, keepdims=True), _unit(found), centres).astype(np.float32)
        done = np.abs(moved - centres).max() < 1e-3
        centres = moved
        if done:
            break
    return (centres * rarity).astype(float)


def tokens_and_topic(centres: np.ndarray, text: Column | str) -> Column:
    """A struct of the number of words of a text and its topic; a null text has no words."""

    def assign(column: pa.Array) -> pa.Array:
        bins = [_word_bins(t) for t in texts(column)]
        topic = [int((centres @ np.log1p(b)).argmax()) for b in bins]
        return pa.StructArray.from_arrays([pa.array([int(b.sum()) for b in bins], pa.int64()), pa.array(topic, pa.int32())], names=["tokens", "topic"])

    assign.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(assign, "tokens long, topic int")(text)


def _goals(tokens: np.ndarray, share: np.ndarray, total: float) -> np.ndarray:
    """Tokens to keep of each category: by its share, or all where that is more than it has; the others make up for it."""
    full = share <= 0
    goals = np.where(full, 0.0, tokens)
    while not full.all():
        even = share * max(total - goals[full].sum(), 0.0) / share[~full].sum()
        short = ~full & (even >= tokens)
        if not short.any():
            return np.where(full, goals, even)
        full |= short
    return goals


def rake(tokens: np.ndarray, cells: np.ndarray, targets: list[np.ndarray], keep: float = KEEP, rounds: int = 200) -> np.ndarray:
    """Which part of each cell to keep, so that ``keep`` of all tokens stay and have the target shares.

    ``cells`` holds the category of each cell in each dimension.  No cell gives more than
    it has.  Categories too small for their share are kept whole, and the others of the
    dimension make up for them; so do the other cells of a category for those used up.
    """
    wanted = np.all([share[cells[:, d]] > 0 for d, share in enumerate(targets)], axis=0)
    usable = np.where(wanted, tokens, 0.0)
    total = min(keep * tokens.sum(), usable.sum())
    goals = [_goals(np.bincount(cells[:, d], usable, len(share)), share, total) for d, share in enumerate(targets)]
    kept = usable * (total / max(usable.sum(), 1e-12))
    for _ in range(rounds):
        before = kept
        for d, goal in enumerate(goals):
            now = np.bincount(cells[:, d], kept, len(goal))
            kept = np.minimum(kept * (goal / np.maximum(now, 1e-12))[cells[:, d]], usable)
        if np.abs(kept - before).max() <= 1e-9 * total:
            break
    return np.divide(kept, tokens, out=np.zeros_like(kept), where=tokens > 0)


def _tempered(tokens: np.ndarray, category: np.ndarray, power: float) -> np.ndarray:
    share = np.bincount(category, tokens) ** power
    return share / share.sum()


def mix(
    docs: DataFrame, id_col: str, text_col: str, source_col: str, lang_col: str, temper: float = TEMPER,
    targets: dict[str, dict[str, float]] | None = None, name: str = "mix", seed: int = 42,
    keep: float = KEEP,
) -> DataFrame:
    """The sampled rows of ``docs`` with one more column, ``name``: tokens, topic and probability.

    About ``keep`` of all tokens stay.  ``targets`` gives shares for any of "source", "lang" and "topic"; categories that it
    leaves out get none.  Without it, shares found are tempered.  A null source or
    language is a category of its own.  Documents without words are kept, as they
    change no share.  Rows with equal id and text are drawn together; an empty table stays empty.
    """
    centres = fit_topics(docs, text_col)
    marked = docs.withColumn(name, tokens_and_topic(centres, docs[text_col]))
    own = F.col(name)
    keys = {"source": F.coalesce(F.col(source_col).cast("string"), F.lit(NONE)), "lang": F.coalesce(F.col(lang_col).cast("string"), F.lit(NONE)), "topic": own["topic"].cast("string")}
    sums = marked.groupBy(*[c.alias(k) for k, c in keys.items()]).agg(F.sum(own["tokens"]).alias("tokens")).where("tokens > 0")
    table = sums.toArrow().sort_by([(k, "ascending") for k in DIMENSIONS])  # a row per combination that occurs
    if not table.num_rows:
        return marked.withColumn(name, own.withField("probability", F.lit(1.0)))

    tokens, cells, shares = table["tokens"].to_numpy().astype(float), [], []
    for key in DIMENSIONS:
        coded = table[key].combine_chunks().dictionary_encode()
        category = coded.indices.to_numpy()
        cells.append(category)
        asked = np.array([(targets or {}).get(key, {}).get(n, 0.0) for n in coded.dictionary.to_pylist()])
        shares.append(asked / asked.sum() if asked.any() else _tempered(tokens, category, temper))
    table = table.select(DIMENSIONS).append_column("probability", pa.array(rake(tokens, np.array(cells).T, shares, keep)))
    found = docs.sparkSession.createDataFrame(table.rename_columns([f"{name}_{c}" for c in table.column_names]))
    found = F.broadcast(found) if table.num_rows <= BROADCAST_ROWS else found
    joined = marked.join(found, [keys[k] == F.col(f"{name}_{k}") for k in DIMENSIONS], "left")
    chance = F.when(own["tokens"] == 0, 1.0).otherwise(F.coalesce(f"{name}_probability", F.lit(0.0)))
    draw = F.pmod(F.xxhash64(F.lit(seed), docs[id_col], docs[text_col]), F.lit(1 << 30)) / float(1 << 30)
    return joined.withColumn(name, own.withField("probability", chance)).where(draw < own["probability"]).select(*docs.columns, name)
