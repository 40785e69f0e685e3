"""Toxic texts by a small convolutional network over words.

A word's vector is the sum of hashed vectors for the word and its beginnings, so
inflected and invented forms of an insult share what was learned about its stem.
Filters over one, two and three words run across the whole text, each keeps its
highest response, and a logistic unit weighs these.  The decision threshold is set
for each language, which is told from common words of the text itself.

The network is trained in numpy on a bounded sample of labelled texts.  Half of the
sample gives every hashed vector its first value (how much likelier toxic texts have
it); the other half trains the network and sets the thresholds.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.rows import texts

#: Labelled texts that training uses at most.
TRAINING_TEXTS = 8000
BUCKETS, DIMENSIONS, WIDTHS, FILTERS = 1 << 17, 8, (1, 2, 3), 4
EPOCHS, BATCH, RATE = 4, 64, 0.05
#: Lengths of the word beginnings that have vectors of their own.
BEGINNINGS = (4, 5, 6)
#: Words and texts handled at once when scoring, and words whose responses a worker remembers.
BLOCK_WORDS, REMEMBERED = 1 << 17, 300_000
#: Common words that tell a language.
COMMON_WORDS = {
    "en": "the of and to in is that it for with was this are from have not",
    "de": "der die und das den von zu nicht ist ein eine mit dem sich auf für",
    "fr": "le les et des est une un du que dans qui pour pas sur au avec",
    "es": "el los las y del que una por con para se no su como más al",
}
_COLUMNS = FILTERS * sum(WIDTHS)
_LETTERS = re.compile(r"[^\W\d_]+")
_LANGUAGE_OF = {w: i for i, words in enumerate(COMMON_WORDS.values()) for w in words.split() if sum(w in o.split() for o in COMMON_WORDS.values()) == 1}


def words_of(text: str) -> list[str]:
    return _LETTERS.findall(text.lower())


def _buckets(words: list[str]) -> np.ndarray:
    """The rows of the vector table that make up each word."""
    parts = ([w, *(f"{w[:n]}-" for n in BEGINNINGS)] for w in words)
    return np.array([[zlib.crc32(p.encode()) % BUCKETS for p in ps] for ps in parts], np.int64).reshape(-1, 1 + len(BEGINNINGS))


def _windows(responses: np.ndarray) -> np.ndarray:
    """Responses of all filters at each word, from the responses of their single places."""
    found, at = [], 0
    for width in WIDTHS:
        total = responses[:, at : at + FILTERS].copy()
        for j in range(1, width):
            total[:-j] += responses[j:, at + j * FILTERS : at + (j + 1) * FILTERS]
        found.append(total)
        at += width * FILTERS
    return np.concatenate(found, 1)


@dataclass
class ToxicityModel:
    """Trained parameters; ``thresholds`` has one value for each language and one for others."""

    vectors: np.ndarray
    filters: np.ndarray  # DIMENSIONS x _COLUMNS: for each width, one block of FILTERS for each place
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(COMMON_WORDS) + 1))

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.bias, 0) @ self.weights + self.offset


class _Scorer:
    """Scores texts with a model; remembers the filter responses of words."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.known = {"": 0}
        self.responses = np.zeros((1024, _COLUMNS), np.float32)
        self.language = np.full(1024, len(COMMON_WORDS), np.int8)

    def _ids(self, words: list[str]) -> list[int]:
        known = self.known
        new = [w for w in dict.fromkeys(words) if w not in known]
        if new:
            if len(known) + len(new) > REMEMBERED and len(known) > 1:
                self._forget()
                return self._ids(words)
            first, last = len(known), len(known) + len(new)
            while last > len(self.responses):
                self.responses = np.concatenate([self.responses, np.zeros_like(self.responses)])
                self.language = np.concatenate([self.language, np.full_like(self.language, len(COMMON_WORDS))])
            self.responses[first:last] = self.model.vectors[_buckets(new)].sum(1) @ self.model.filters
            self.language[first:last] = [_LANGUAGE_OF.get(w, len(COMMON_WORDS)) for w in new]
            known.update(zip(new, range(first, last)))
        return list(map(known.__getitem__, words))

    def pooled(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of each filter over a text, and its common words by language."""
        best = np.full(FILTERS * len(WIDTHS), -np.inf, np.float32)
        votes = np.zeros(len(COMMON_WORDS) + 1, np.int64)
        overlap = max(WIDTHS) - 1
        for start in range(0, len(words) or 1, BLOCK_WORDS):
            block = words[start : start + BLOCK_WORDS + overlap]
            ids = np.array([*self._ids(block), *[0] * overlap])
            np.maximum(best, _windows(self.responses[ids]).max(0), out=best)
            votes += np.bincount(self.language[ids[: min(len(block), BLOCK_WORDS)]], minlength=len(votes))
        return best, votes

    def scores(self, all_texts) -> tuple[np.ndarray, np.ndarray]:
        """Logits and languages of texts; without common words the language is the last, "other"."""
        rows = [self.pooled(words_of(t)) for t in all_texts]
        if not rows:
            return np.zeros(0), np.zeros(0, np.int64)
        votes = np.array([v[:-1] for _, v in rows])
        language = np.where(votes.any(1), votes.argmax(1), len(COMMON_WORDS))
        return self.model.logits(np.array([p for p, _ in rows])), language


def train(all_texts: list[str], toxic: np.ndarray, seed: int = 42) -> ToxicityModel:
    """Fit a model on texts and their 0/1 labels; without both labels every text scores near the common rate."""
    rng = np.random.default_rng(seed)
    toxic = np.asarray(toxic, np.float32)
    rate = min(max(float(toxic.mean()) if len(toxic) else 0.0, 1e-3), 1 - 1e-3)
    vocabulary: dict[str, int] = {"": 0}
    docs = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words_of(t)] + [0] * (max(WIDTHS) - 1)) for t in all_texts]
    buckets = _buckets(list(vocabulary))
    first = rng.random(len(docs)) < 0.5

    # How much likelier toxic texts have a bucket, pulled to "no difference" where few texts have it.
    counts = np.zeros((2, BUCKETS), np.float32)
    for i in np.flatnonzero(first):
        counts[int(toxic[i]), np.unique(buckets[np.unique(docs[i])])] += 1
    vectors = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    vectors[:, 0] = np.log((counts[1] + 4 * rate) / (counts[0] + 4 * (1 - rate)) * (1 - rate) / rate)
    buckets[0] = _buckets([""])[0]
    vectors[np.unique(buckets[0])] = 0  # the padding after a text
    filters = rng.normal(0, 0.1, (DIMENSIONS, _COLUMNS)).astype(np.float32)
    at = 0
    for width in WIDTHS:
        filters[0, at : at + width * FILTERS] = 0.5 / width
        at += width * FILTERS
    model = ToxicityModel(vectors, filters, np.zeros(FILTERS * len(WIDTHS), np.float32), np.full(FILTERS * len(WIDTHS), 0.1, np.float32), float(np.log(rate / (1 - rate))))

    second = np.flatnonzero(~first)
    squares = [np.full_like(p, 1e-2) for p in (model.vectors, model.filters, model.bias, model.weights)]
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(second), max(1, len(second) // BATCH)):
            if len(batch):
                _step(model, squares, [docs[i] for i in batch], toxic[batch], buckets)

    scorer = _Scorer(model)
    logits, language = scorer.scores(all_texts[i] for i in second)
    overall = _threshold(logits, toxic[second], 0.0)
    model.thresholds = np.array([_threshold(logits[language == k], toxic[second][language == k], overall) for k in range(len(COMMON_WORDS) + 1)])
    return model


def _step(model: ToxicityModel, squares: list[np.ndarray], docs: list[np.ndarray], toxic: np.ndarray, buckets: np.ndarray) -> None:
    """One gradient step over a few texts; only the windows with the highest responses get a gradient."""
    ids = np.concatenate(docs)
    ends = np.cumsum([len(d) for d in docs])
    words = model.vectors[buckets[ids]].sum(1)
    windows = _windows(words @ model.filters)
    best = np.array([windows[e - len(d) : e].argmax(0) + e - len(d) for d, e in zip(docs, ends)])
    pooled = np.take_along_axis(windows, best, 0) + model.bias
    hidden = np.maximum(pooled, 0)
    error = (1 / (1 + np.exp(-(hidden @ model.weights + model.offset))) - toxic)[:, None] / len(docs)
    back = error * model.weights * (pooled > 0)
    d_filters, changed, d_words = np.zeros_like(model.filters), [], []
    at = 0
    for k, width in enumerate(WIDTHS):
        g = back[:, k * FILTERS : (k + 1) * FILTERS]
        for j in range(width):
            place = np.minimum(best[:, k * FILTERS : (k + 1) * FILTERS] + j, len(ids) - 1)
            columns = slice(at + j * FILTERS, at + (j + 1) * FILTERS)
            d_filters[:, columns] = np.einsum("bf,bfd->df", g, words[place])
            changed.append(ids[place].ravel())
            d_words.append((g[:, :, None] * model.filters[:, columns].T).reshape(-1, DIMENSIONS))
        at += width * FILTERS
    rows = buckets[np.concatenate(changed)]
    unique, back_to = np.unique(rows, return_inverse=True)
    d_vectors = np.zeros((len(unique), DIMENSIONS), np.float32)
    np.add.at(d_vectors, back_to.reshape(rows.shape), np.concatenate(d_words)[:, None, :])
    squares[0][unique] += d_vectors**2
    model.vectors[unique] -= RATE * d_vectors / np.sqrt(squares[0][unique])
    for p, s, g in ((model.filters, squares[1], d_filters), (model.bias, squares[2], back.sum(0)), (model.weights, squares[3], (error * hidden).sum(0))):
        s += g**2
        p -= RATE * g / np.sqrt(s)
    model.offset -= RATE * float(error.sum())


def _threshold(logits: np.ndarray, toxic: np.ndarray, otherwise: float) -> float:
    """The middle of the gap between neighbouring logits that tells the labels apart with fewest errors."""
    if toxic.sum() < 5 or (1 - toxic).sum() < 5:
        return otherwise
    order = np.argsort(logits, kind="stable")
    x, y = logits[order], toxic[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
    errors[1:-1][x[1:] == x[:-1]] = len(x)
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]])
    width = np.concatenate([[0], x[1:] - x[:-1], [0]])
    return float(edges[best[width[best].argmax()]])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int = TRAINING_TEXTS) -> ToxicityModel:
    """Train on at most ``most`` labelled documents, chosen by a hash of their id.

    Rows without an id or a label are left out; a null text is empty.
    """
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(most)
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = own.join(F.broadcast(chosen), "id").toArrow().sort_by("id")
    return train(rows["text"].to_pylist(), np.array(rows["label"].to_pylist(), np.float32))


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """Probability-like score of a text: 0.5 or more where its logit reaches its language's threshold.

    A null text is scored as an empty one.
    """

    def score(column: pa.Array) -> pa.Array:
        scorer = _scorer(model)
        logits, language = scorer.scores(texts(column))
        return pa.array(1 / (1 + np.exp(model.thresholds[language] - logits.astype(np.float64))), pa.float64())

    score.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(text)


def _scorer(model: ToxicityModel) -> _Scorer:
    """One scorer for a model in each worker."""
    if getattr(model, "_scorer", None) is None:
        model._scorer = _Scorer(model)
    return model._scorer
