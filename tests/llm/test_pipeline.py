"""The whole pipeline on a small corpus, and URL rules beside clashing columns; all texts are made up for the test."""

import random

import corpus_pipeline
from tabreg.llm import url_filter

WORDS = [f"{a}{b}{c}" for a in "bdfgklmprst" for b in "aeiou" for c in ("ra", "sto", "nim", "lek")]


def test_pipeline_drops_what_each_stage_rejects(spark, tmp_path):
    rng = random.Random(8)
    docs, labels = [], []

    def add(text, toxic=0):
        docs.append((len(docs), text, "web" if len(docs) % 3 else "books", "en"))
        labels.append((len(docs) - 1, toxic))
        return len(docs) - 1

    for i in range(500):
        words = rng.choices(WORDS, k=rng.randint(70, 160))
        if i % 4 == 0:
            words[10:10] = ["grumpf", "zonk"]
        add(" ".join(words), int(i % 4 == 0))
    clean = [i for i, toxic in labels if not toxic]
    copies = {add(docs[i][1]): i for i in clean[:60]}
    repetitive = {add("one and the same again " * 30) for _ in range(3)} | {add("too short"), add(None), add("")}
    spark.createDataFrame(docs, "doc_id long, text string, source string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in pieces}
    assert not kept & repetitive and not kept & set(copies)
    assert len(kept & {i for i, toxic in labels if toxic}) <= 3
    assert 0.35 < len(kept) / len(clean) < 0.65  # the mixing stage keeps half of all tokens
    lengths = {}
    for r in pieces:
        lengths[r["doc_id"]] = lengths.get(r["doc_id"], 0) + r["length"]
    assert all(lengths[r["doc_id"]] == r["doc_tokens"] for r in pieces)


def test_url_columns_may_clash(spark):
    rules = spark.createDataFrame([("a.net", "/x", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([("u://a.net/x1", 1, 2, 3, 4), (None, 5, 6, 7, 8)], "url string, best int, _url int, host int, verdict int")
    found = url_filter.judge_urls(pages, "url", rules)
    assert found.columns == ["url", "best", "_url", "host", "path", "rule", "verdict"]
    assert {tuple(r) for r in found.collect()} == {("u://a.net/x1", 1, 2, "a.net", "/x1", "a.net/x", "block"), (None, 5, 6, "", "", None, "allow")}
    apart = url_filter.judge_urls(pages, "url", rules, prefix="url_")
    assert {(r["host"], r["verdict"], r["url_host"], r["url_verdict"]) for r in apart.collect()} == {(3, 4, "a.net", "block"), (7, 8, "", "allow")}
    assert url_filter.judge_urls(pages.limit(0), "url", rules).count() == 0
