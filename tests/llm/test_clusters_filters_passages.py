"""Clusters, filter audit and test-set passages against plain Python versions, on small made-up rows."""

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from tabreg.llm import clustering, decontamination, filter_audit

SPACE, SEPARATOR = "[\x20\x09-\x0d]+", "[\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def slow_clusters(rows, clusters=8, rounds=10):
    whole = [(i, [int(np.floor(1024 * float(x))) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    name = lambda i: hashlib.sha256(f"3:{'' if i is None else i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(whole, key=lambda r: (name(r[0]), r[1]))[:clusters]]
    for turn in range(rounds + 1):
        found = []
        for i, v in whole:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found.append((i, distances.index(min(distances)), min(distances), v))
        for c in range(len(centroids) if turn < rounds else 0):
            own = [v for _, cluster, _, v in found if cluster == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own)]
    inertia = Counter()
    for _, cluster, distance, _ in found:
        inertia[cluster] += distance
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return Counter((i, c, d, inertia[c], inertia.total(), sha[c]) for i, c, d, _ in found)


def test_clusters_equal_plain_search(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 0.2, (12, 64))
    rows = [(i, [float(x) for x in centres[i % 12] + rng.normal(0, 0.05, 64)]) for i in range(300)]
    rows += [(7, rows[7][1]), (None, rows[8][1]), (301, None), (302, [1.0] * 63), (303, [float("nan")] * 64), (304, [None, *[0.5] * 63])]
    rows += [(305, [float("inf"), *[0.0] * 63]), (306, [0.0] * 64), (307, [0.0] * 64), (308, [-0.0001] * 64), (309, [30000.0] * 64)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "id long, v array<double>, cluster int").repartition(3)
    assert Counter(map(tuple, clustering.cluster_vectors(table, "id", "v").collect())) == slow_clusters(rows)
    few = table.where("id < 3")
    assert Counter(map(tuple, clustering.cluster_vectors(few, "id", "v").collect())) == slow_clusters(rows[:3])
    empty = clustering.cluster_vectors(table.where("id > 999"), "id", "v")
    assert empty.columns[:3] == ["vec_id", "cluster", "distance"] and empty.collect() == []


def test_nearest_keeps_the_smaller_number_on_ties():
    rng = np.random.default_rng(2)
    vectors, centroids = rng.integers(-3, 4, (500, 16)), rng.integers(-3, 4, (20, 16))
    centroids[11] = centroids[4]
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    best, distance = clustering.nearest(clustering.walsh_hadamard(vectors), clustering.walsh_hadamard(centroids))
    assert (best == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def fails(rows, at):
    i, text, _ = rows[at]
    words = [w for w in re.split(SPACE, text or "") if w]
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text or "")) > 3 * len(text or ""),
        "D": bool(re.search("[#$%&*|]", text or "")),
        "E": any((t or "") == (text or "") and j is not None and i is not None and j < i for j, t, _ in rows),
    }


def slow_audit(rows, labels):
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    judged = [(p or "", i, fails(rows, at)) for at, (i, _, p) in enumerate(rows)]
    found = []
    for part in {p for p, _, _ in judged}:
        own, shares, steps = [(i, f) for p, i, f in judged if p == part], Counter(), []
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                out = [(i, f) for i, f in left if f[letter]]
                left = [(i, f) for i, f in left if not f[letter]]
                failing = [f for _, f in own if f[letter]]
                shares[letter] += len(out)
                steps.append((part, "".join(order), step, len(left), len(out), len(failing) - len(out), sum(sum(f.values()) == 1 for f in failing), sum(i in good for i, _ in out), sum(i in toxic for i, _ in out), letter))
        found += [(*s[:-1], shares[s[-1]]) for s in steps]
    return Counter(found)


def test_audit_equals_applying_every_order(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "bcdfgklm" for b in ("a", "or", "éta", "in,", "UST", "%")]
    texts = [None, "", " ", "x " * 5000, *[" ".join(rng.choices(words[: rng.randint(2, 48)], k=rng.choice([5, 199, 200, 260]))) for _ in range(60)]]
    texts += [" ".join(f"w{i}" for i in range(n)) for n in (199, 200, 201)]
    rows = [(i, t, rng.choice(["en", "de", None, ""])) for i, t in enumerate(texts + texts[:20] + texts[:9])]
    rows += [(4, texts[4], "fr"), (4, "another text of one id", "en"), (None, texts[5], "en"), (None, None, "en")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 90, 2)] + [(2, 1, 1), (2, 0, 0), (None, 1, 1), (5000, 1, 1)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "id long, text string, lang string, part string").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert Counter(map(tuple, filter_audit.audit_filters(docs, marks, "id", "text", "lang").collect())) == slow_audit(rows, labels)
    assert filter_audit.audit_filters(docs.where("id > 999"), marks, "id", "text", "lang").collect() == []


def test_bit_counts():
    rng = np.random.default_rng(4)
    for n in (0, 1, 2, 3, 7, 1000, 4321):
        words = rng.integers(0, 2**32, n, dtype=np.uint32)
        assert filter_audit.bit_counts(words).tolist() == [int((words >> b & 1).sum()) for b in range(32)]


def slow_words(text):
    return [w for w in re.split(SEPARATOR, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def slow_passages(text, items, length=10):
    words, hit, found = slow_words(text), set(), set()
    for i, item in items:
        own = slow_words(item)
        size = min(len(own), length)
        windows = {tuple(own[a : a + size]) for a in range(len(own) - size + 1)} if own else set()
        for a in range(len(words) - size + 1 if own else 0):
            if tuple(words[a : a + size]) in windows:
                hit |= set(range(a, a + size))
                found.add("" if i is None else str(i))
    return len(words), sorted(hit), sorted(found)


def passages(spark):
    """Made-up items and documents that hold them whole, in part, cased and punctuated otherwise, or just miss them."""
    rng = random.Random(6)
    pool = [f"{a}{b}" for a in "bcdfgklm" for b in ("a", "or", "éta", "ist", "KK")]
    text = lambda n: " ".join(rng.choices(pool, k=n))
    items = [(i, text(n)) for i, n in enumerate([30, 10, 12, 11, 45])] + [(10, "Ünten und oben"), (11, None), (12, " ,. "), (3, text(20)), (None, text(15))]
    items += [(20, items[0][1])]
    docs = [None, "", "--", "Unten und Oben", "ünten UND oben", "Ünten, und\noben! Ünten und oben", text(5)]
    for _, item in items[:5] + items[8:]:
        words = item.split()
        docs += [item, item.upper(), f"{text(20)}. {', '.join(words)}; {text(3)}", f"{text(9)} {' '.join(words[2:12])} {text(9)}", " ".join(words[:9]), f"{item} {item} {item}"]
    docs += [text(3000) + " " + items[4][1]]
    rows = [(i, t) for i, t in enumerate(docs)] + [(7, docs[7]), (7, "another text"), (None, docs[8])]
    return rows, items, spark.createDataFrame([(*r, 1) for r in rows], "id long, text string, place int").repartition(3), spark.createDataFrame(items, "item long, text string")


def test_passages_equal_plain_search(spark, monkeypatch):
    rows, items, docs, table = passages(spark)
    want = Counter((i, *map(str, slow_passages(t, items))) for i, t in rows)
    find = lambda of, by=table: decontamination.find_passages(of, "id", "text", by, "item", "text").drop("code").collect()
    assert Counter((i, *map(str, rest)) for i, *rest in find(docs)) == want
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 8000)
    assert Counter((i, *map(str, rest)) for i, *rest in find(docs)) == want
    assert find(docs.where("id > 999")) == []
    assert Counter((i, n, len(h)) for i, n, h, _ in find(docs, table.where("item > 999"))) == Counter((i, len(slow_words(t)), 0) for i, t in rows)


def test_passages_are_removed(spark):
    rows, items, docs, table = passages(spark)
    left = decontamination.remove_passages(docs, "id", "text", table, "item", "text")
    assert left.columns == docs.columns
    want = Counter()
    for i, text in rows:
        _, hit, _ = slow_passages(text, items)
        want[i, text if not hit else tuple(w for a, w in enumerate(slow_words(text)) if a not in hit)] += 1
    clean = {(i, t) for i, t in rows if not slow_passages(t, items)[1]}
    assert Counter((i, t if (i, t) in clean else tuple(slow_words(t))) for i, t, _ in left.collect()) == want
    kept = decontamination.remove_passages(docs, "id", "text", table, "item", "text", whole=True)
    assert Counter((i, t) for i, t, _ in kept.collect()) == Counter((i, t) for i, t in rows if (i, t) in clean)
