"""Text operators against brute-force versions, on small made-up rows with nulls, repeats and odd texts."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tabreg.llm import html_text, licenses, mixing, packing, repetition, simhash, toxicity, unigram_count, url_filter

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SEPARATOR = "[\x20\x09-\x0d]+"
ODD = [None, "", " \n\t", "one", "a b", "A\x0bb\u00a0c É", "x " * 3000, "line one\nline one\n\nline one", "K\u0301 İstanbul ﬁ 😀 <|endoftext|>"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "bcdfgklm" for b in ("a", "or", "éta", "in,", "UST")]
    found = ODD + [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    found += [found[20], found[20] + " end", found[21].upper()]
    return [(i, t) for i, t in enumerate(found)] + [(3, "one"), (None, "no id at all")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Two columns that clash with names the operators use come along."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "id long, text string, bits string, tokens int").repartition(3)


def split(text):
    return [w for w in re.split(SEPARATOR, text or "") if w]


def slow_fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in split(text)]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(docs, rows):
    prints = [slow_fingerprint(t) for _, t in rows]
    component = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = component[i], component[j]
                component = [min(a, b) if c in (a, b) else c for c in component]
    least = {c: min((rows[i][0] for i in range(len(rows)) if component[i] == c and rows[i][0] is not None), default=None) for c in component}
    want = Counter((r[0], f"{p:016x}", least[c]) for r, p, c in zip(rows, prints, component))
    assert Counter(map(tuple, simhash.near_duplicates(docs, "id", "text").collect())) == want
    kept = simhash.keep_one_each(docs, "id", "text")
    assert kept.columns == docs.columns
    ids = {r[0] for r, c in zip(rows, component) if r[0] is not None and least[c] == r[0]}
    assert Counter(r["id"] for r in kept.collect()) == Counter([*ids, None])


def test_trie_finds_every_near_pair(monkeypatch):
    monkeypatch.setattr(simhash, "FRONTIER", 64)
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 60).astype(np.uint64)
    flips = [np.uint64(1) << rng.integers(0, 64, 60).astype(np.uint64) for _ in range(3)]
    values = np.unique(np.concatenate([base, base ^ flips[0], base ^ flips[0] ^ flips[1], base ^ flips[2]]))
    for budget in (0, 1, 2, 3):
        found = {(min(i, j), max(i, j)) for a, b in simhash.trie_links(values, 0, budget) for i, j in zip(a.tolist(), b.tolist())}
        near = np.bitwise_count(values[:, None] ^ values[None]) <= budget
        assert found == {(i, j) for i, j in np.argwhere(near).tolist() if i < j}


def test_large_subtrees_are_split_without_losing_links(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 12)
    values = [1 << b for b in range(44, 62)] + [0, -1, -2, 7 << 30]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "bits long"), 2, str(tmp_path))
    label = {v: v for v in values}
    for a, b in links.collect():
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= 2 * len(values)
        x, y = label[a], label[b]
        label = {v: min(x, y) if c in (x, y) else c for v, c in label.items()}
    assert len(set(label.values())) == 3


def test_repetition_measures(docs, rows):
    def slow(text):
        text = text or ""
        words = split(text)
        grams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        inside = {i + k for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if split(line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)

    found = repetition.repetition_quality(docs, "text").select("id", "text", "quality.*").collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == slow(r["text"])
        failed = r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]
        assert r["base_failed"] == failed and not (failed and r["kept"])
    sentence = " ".join(f"w{i}" for i in range(12))
    fresh = " ".join(f"v{i}" for i in range(60))
    assert repetition.measures(f"{fresh} {sentence} {sentence}")[-1] > 10 and repetition.measures(fresh)[-3:] == (0.0, 0.0, 0.0)


def test_license_places_and_notices(spark):
    notice = dict(licenses.NOTICES)["mit"]
    texts = [None, "", "MIT License", "the mit-license; GNU General Public License. Mit license", "mit license " * 3, "mité license", "MIT", notice.replace("free of charge", "free of any charge"), "MiT\x7fLICENSE", "MIT license, MIT licenses \u212aIT"]
    df = spark.createDataFrame(list(enumerate(texts)) + [(2, "MIT License")], "id long, text string")
    found = [tuple(r) for r in licenses.scan_licenses(df, "id", "text").select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels").orderBy("doc_id").collect()]
    assert found == [
        (0, 0, 0, None, None, "", ""),
        (1, 0, 0, None, None, "", ""),
        (2, 2, 1, 0, 0, "mit", "mit"),
        (2, 2, 1, 0, 0, "mit", "mit"),
        (3, 9, 3, 1, 7, "gpl,mit", "gpl,mit"),
        (4, 6, 3, 0, 4, "mit", "mit"),
        (5, 2, 0, None, None, "", ""),
        (6, 1, 0, None, None, "", ""),
        (7, len(notice.split()) + 1, 0, None, None, "", "mit"),
        (8, 2, 1, 0, 0, "mit", "mit"),
        (9, 5, 1, 0, 0, "mit", "mit"),
    ]


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("a.net", "", "block")]
    urls = [None, "", "no scheme.com/", "http://x.com", "http://X.COM/q?//", "https://m.example.com/en/1", "https://WWW.example.com/en/", "http://www.example.com/EN/", "http://notexample.com/en/", "ftp://b.net/es/#x", "http://b.net/es", "u://a.net?x", "u://x.a.net/es/://", "http://net/es/"]

    def slow(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        return host, path, *(max(fits)[2:] if fits else (None, "allow"))

    df = spark.createDataFrame([(i % 14, u) for i, u in enumerate(urls * 2)], "page_id long, url string")
    found = url_filter.judge_urls(df, "url", spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert Counter(tuple(r)[1:] for r in found.collect()) == Counter((u, *slow(u)) for u in urls * 2)


def test_unigram_counts_equal_the_tokenizer(rows):
    from tokenizers import Tokenizer, models

    vocabulary = [("<unk>", 0.0), *unigram_count.piece_scores(PIECES)]
    whole = Tokenizer(models.Unigram(vocabulary, unk_id=0))
    counter = unigram_count.UnigramCounter(vocabulary[1:])
    single = {piece for piece, _ in vocabulary if len(piece) == 1} | {" "}
    for text in [t for _, t in rows if t] + ["the  two   gaps ", "  lead"]:
        if single.issuperset(text):
            assert counter(text) == len(whole.encode("▁" + text.replace(" ", "▁")).ids), text
    assert counter("") == 0 and counter("\x07") == 2
    ties = unigram_count.UnigramCounter([("▁", -1.0), ("a", -1.0), ("▁a", -2.0), ("aa", -2.0), ("▁aa", -3.0)])
    assert [ties(t) for t in ("a", "aa", "aaa")] == [1, 1, 2]


def test_packing_is_an_exact_round_trip(docs, rows):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    length = 256
    found = packing.pack(docs, "id", "text", TOKENIZER, 1, length).collect()
    ids = {i: whole.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    assert sum(r["length"] for r in found) == sum(len(ids[i]) for i, _ in rows)
    for r in found:
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(np.array(own[r["start"] : r["start"] + r["length"]], "<u4").tobytes())
    sequences = {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for placed in sequences.values():
        end = 0
        for offset, n in sorted(placed):
            assert offset == end
            end += n
        assert end <= length


@pytest.mark.parametrize("common", [1, 60, 300, 700])
def test_packing_pads_little_where_a_third_has_one_length(common):
    lengths = np.clip(np.random.default_rng(1).lognormal(5.5, 0.8, 40000), 1, 2048).astype(int).tolist() + [common] * 20000
    patterns = packing.packing_patterns(Counter(lengths), 2048)
    placed = Counter()
    for pattern, count in patterns:
        assert sum(pattern) <= 2048 and count > 0
        for size in pattern:
            placed[size] += count
    assert placed == Counter(lengths)
    assert sum(lengths) > 0.98 * 2048 * sum(count for _, count in patterns)
    assert sum(count for _, count in packing.packing_patterns({common: 20000}, 2048)) == -(-20000 // (2048 // common))


def test_packing_tokenises_each_text_once(docs):
    plan = packing.pieces(docs, "id", "text", TOKENIZER, 1, 256)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_word_ids_equal_those_of_the_whole_text(monkeypatch):
    """Also where words are forgotten at once, and for case, punctuation and marks that depend on their neighbours."""
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "REMEMBERED", 3)
    whole, ids = Tokenizer.from_file(TOKENIZER), packing.WordIds(TOKENIZER)
    odd = [
        "", " ", "H\u0331 h\u0331. J\u030c", "A<|endoftext|>. <|ENDOFTEXT|> x<|startoftext|>y", "\u0130 \u0391\u03a3. \u03a3,",
        "Dog's. dogs' It'S, we'll!?", "a.,;b ..., \u00abwort\u00bb. x\u00a0y. \u00bd. 2020. 3,5", "\x85a\x1cb\x1fc\x0bd\r\ne", "\u00df.%% \u1e9e! \u212a a\u200d.",
    ]
    for text in odd * 2:
        assert ids(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_raking_reaches_the_shares():
    tokens = np.array([100.0, 50, 30, 80, 60, 40])
    cells = np.array([[0, 0], [0, 1], [1, 0], [1, 1], [2, 0], [2, 1]])
    targets = [np.array([0.3, 0.4, 0.3]), np.array([0.5, 0.5])]
    kept = tokens * mixing.rake(tokens, cells, targets)
    assert (kept <= tokens + 1e-9).all()
    for d, share in enumerate(targets):
        np.testing.assert_allclose(np.bincount(cells[:, d], kept) / kept.sum(), share, atol=0.02)


def test_a_tiny_category_does_not_shrink_the_others():
    tokens = np.array([5000.0, 4000, 3000, 1])
    cells = np.array([[0, 0], [1, 0], [2, 1], [3, 1]])
    targets = [mixing._tempered(tokens, cells[:, d], 0.85) for d in (0, 1)]
    part = mixing.rake(tokens, cells, targets)
    assert abs((part * tokens).sum() / tokens.sum() - mixing.KEEP) < 0.01
    assert part[3] > 0.99 and part[0] < part[1]


def test_topics_are_told_apart_where_half_of_the_rows_are_copies(spark):
    rng = random.Random(4)
    groups = [[f"{a}{b}" for b in range(40)] for a in "abcd"]
    found = [(i, " ".join(rng.choices(groups[i % 4], k=60)), i % 4) for i in range(400)]
    copies = [(1000 + i, found[0][1], 0) for i in range(400)]
    df = spark.createDataFrame(found + copies, "id long, text string, words int").repartition(4)
    centres = mixing.fit_topics(df, "text", 4)
    topics = df.select("words", mixing.tokens_and_topic(centres, df["text"])["topic"].alias("topic")).distinct().collect()
    assert len(topics) == 4 and len({r["topic"] for r in topics}) == 4


def test_equal_sources_are_kept_alike_however_many(spark):
    df = spark.createDataFrame([(i, "same words here", f"s{i % 600}", "en") for i in range(1200)], "id long, text string, source string, lang string")
    found = mixing.mix(df, "id", "text", "source", "lang", keep=0.8).select("mix.probability").collect()
    assert 850 < len(found) < 1070
    assert all(abs(r[0] - 0.8) < 1e-6 for r in found)


def test_mixing_draws_rows_and_keeps_columns(spark):
    df = spark.createDataFrame([(i, f"w{i} text {i % 7}" if i % 50 else None, "big" if i % 4 else None, "en") for i in range(2000)], "id long, text string, source string, lang string")
    found = mixing.mix(df, "id", "text", "source", "lang", targets={"source": {"big": 0.5, "(none)": 0.5}, "lang": {"en": 1.0}})
    assert found.columns == [*df.columns, "mix"]
    tokens = {r["source"]: r["n"] for r in found.groupBy("source").agg(F.sum("mix.tokens").alias("n")).collect()}
    assert 0.8 < tokens["big"] / tokens[None] < 1.25
    assert mixing.mix(df.limit(0), "id", "text", "source", "lang").count() == 0


def test_toxicity_learns_held_out_texts():
    rng = random.Random(3)  # insults and texts are made up for the test
    words = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("ra", "sto", "nim")]

    def text(toxic):
        found = rng.choices(words, k=rng.randint(20, 120))
        return " ".join(found[:10] + ["grumpf" + rng.choice(words)] + found[10:]) if toxic else " ".join(found)

    labels = np.array([i % 4 == 0 for i in range(900)], np.float32)
    texts = [text(y) for y in labels]
    model = toxicity.train(texts[:600], labels[:600])
    logits, language = toxicity._Scorer(model).scores(texts[600:] + ["", "..."])
    assert np.isfinite(logits).all()
    assert ((logits >= model.thresholds[language])[:300] == (labels[600:] == 1)).mean() > 0.97


def test_toxicity_without_labels(spark, docs):
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "id long, toxic int"), "id", "text", "toxic")
    assert all(0 <= r[0] <= 1 for r in docs.select(toxicity.toxicity_score(model, docs["text"])).collect())


def test_main_text_of_a_layout_not_seen_in_training(spark):
    page = """<!doctype html><html><head><title>T</title><script>if (a < b) document.write("<p>x</p>")</script></head>
    <body class=home><div class="top-menu"><ul><li><a href=/>Start</a><li><a href=/b>Blog</a></ul></div>
    <article><h1>Fish &amp; chips</h1><p>First&nbsp;part, <i>with</i> mark<b>up</b>.<p>Second<br>part &lt;here&gt;.
    <div class="ad"><p>Buy a boat now.</p></div><p>Third &eacute;.</article>
    <div id="comments"><div class="comment"><p>Lovely, thanks for this.</p></div></div><footer><p>&copy; us</footer><!-- end --></body>"""
    df = spark.createDataFrame([(page,), (None,), ("",), ("<nav>Menu</nav>",), ("<p",)], "html string")
    found = [r[0] for r in df.select(html_text.main_text("html")).collect()]
    assert found[0] == "Fish & chips First part, with markup. Second part <here>. Third é."
    assert found[1:3] == ["", ""] and found[3] == "" and found[4] == ""
