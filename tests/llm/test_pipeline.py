"""The corpus pipeline on a small made-up corpus: every stage's decisions take effect in the next."""

import random

import pytest

import corpus_pipeline

WORDS = ["river", "stone", "light", "garden", "window", "morning", "paper", "quiet", "north", "glass", "letter", "copper", "maple", "harbour"]


@pytest.fixture()
def corpus(spark, scratch):
    rng = random.Random(11)
    good = ["\n".join(" ".join(rng.choices(WORDS, k=40)) + "." for _ in range(3)) + "\nAll rights reserved." for _ in range(200)]
    bad = ["!!! ".join(w.upper() for w in rng.choices(WORDS, k=80)) for _ in range(60)]
    texts = [*good, *bad, good[0], good[1] + " ", None]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in range(260)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_stages(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus).cache()
        assert docs.columns == columns
        kept.append({r["doc_id"]: r for r in docs.collect()})
    good, lines, single = kept
    assert not set(range(200, 260)) & set(good) and len(set(range(200)) & set(good)) >= 198
    assert lines.keys() == good.keys() and not any("rights" in r["text"] for r in lines.values())
    assert all(r["n_chars"] == len(r["text"]) for r in lines.values())
    assert 260 not in single and 261 not in single and len(set(range(200)) & set(single)) >= 198
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, corpus)
    assert {r["doc_id"] for r in packed.collect()} == set(single)
    assert corpus_pipeline.run(spark, corpus).count() == packed.count()


def test_odd_rows(spark, corpus, scratch):
    """Repeated rows, null ids and texts, a column named like a count of lines, and no rows at all."""
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    first, second = docs.where("doc_id = 0"), docs.where("doc_id = 1")
    nameless = second.selectExpr("cast(null as long) as doc_id", "concat(text, ' one more') as text", "lang", "source", "n_chars")
    odd = docs.union(first).union(first).union(nameless).union(nameless).selectExpr("*", "'mine' as n_lines")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        odd = stage(spark, odd, corpus).cache()
        assert odd.columns == [*docs.columns, "n_lines"] and {r["n_lines"] for r in odd.collect()} == {"mine"}
        assert odd.where("doc_id = 0").count() == (1 if name == "near-duplicates" else 3)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), corpus).count() == 0
