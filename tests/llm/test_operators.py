"""The corpus operators against brute force, exact round trips and hand-made odd rows.

All texts here are made up for the tests.
"""

import os
import random

from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repforge.llm import (
    byte_bpe, graph, hash_forest, imatch, line_dedup, neighbours, packing, page_text, quality, queries, sharding, simhash,
    token_files, tokens, url_templates,
)

#: Null, empty, blank, repeated and very long texts; one row comes twice.  Other columns have names used inside the library.
LONG = "alpha beta gamma " * 20_000
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "same text here\nand more"), (6, "same text here\nand more"),
    (6, "same text here\nand more"), (7, LONG), (8, "İstanbul straße Σίσυφος 的 \x1f x\x00y 😀"), (9, "a\n\n\nb\n"),
]
COLUMNS = ("doc_id long, text string, size string, shard string, offset string, first string, good string, key string, pos string, "
           "fp string, id string, term string, host string, template string, n string")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, *["x"] * 13) for i, t in ODD], COLUMNS)


@pytest.fixture(scope="module")
def empty(odd):
    return odd.where("false")


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_components(spark):
    links = [(5, 4), (4, 3), (3, 2), (9, 8), (8, 7), (7, 9), (1, 1), (None, 4), (20, 5)]
    got = {r["node"]: r["component"] for r in graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {2: 2, 3: 2, 4: 2, 5: 2, 20: 2, 7: 7, 8: 7, 9: 7}


def test_fingerprint_links_find_every_pair(spark):
    rng = random.Random(3)
    prints = {0, -1}
    for _ in range(150):  # clusters of values a few bits apart, over all 64 bits
        value = rng.getrandbits(64)
        for _ in range(4):
            prints.add(value - (1 << 64) if value >> 63 else value)
            value ^= 1 << rng.randrange(64)
    rows = list(enumerate(sorted(prints)))
    got = {(min(r), max(r)) for r in simhash.fingerprint_links(spark.createDataFrame(rows, "id long, fp long")).collect()}
    want = {(i, j) for i, a in rows for j, b in rows if i < j and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert got == want and len(want) > 300


def test_near_duplicates_odd_rows(odd, empty):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(odd).collect()}
    assert got[1]["fingerprint"] == got[2]["fingerprint"] == got[3]["fingerprint"] == "0" * 16
    assert [got[i]["component_id"] for i in (1, 2, 3, 5, 6)] == [1, 1, 1, 5, 5]
    assert simhash.near_duplicates(odd).count() == len(ODD)
    assert simhash.near_duplicates(empty).count() == 0
    kept = simhash.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 7, 8, 9]


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    other, third = (" ".join(f"{c}{i}" for i in range(300)) for c in "xy")
    rows = [(1, text), (1, text), (2, text + " "), (2, other), (None, third), (None, third), (None, text), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, text), (2, other), (None, third), (3, None)], key=str)
    assert simhash.keep_one_of_each(docs.where("false")).count() == 0


def test_common_lines(spark, odd, empty):
    rows = [(i, f" Terms APPLY \nown {i}\n\nterms apply") for i in range(9)] + [(9, "x\nterms apply\r"), (10, None), (11, "Terms apply")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in line_dedup.drop_common_lines(docs, min_documents=11).collect()}
    assert got[0] == ("own 0\n", 4, 2) and got[9] == ("x", 2, 1) and got[10] == ("", 1, 0) and got[11] == ("", 1, 1)
    assert line_dedup.drop_common_lines(docs, min_documents=12).agg(F.sum("n_dropped")).first()[0] == 0
    out = line_dedup.drop_common_lines(odd, min_documents=3)
    assert out.count() == len(ODD) and out.where("doc_id = 6").first()["text"] == ""
    assert out.where("doc_id = 9").first()["text"] == "a\n\n\nb\n"
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_quality_separates_held_out_texts(spark, odd, empty):
    rng = random.Random(1)
    words = ["river", "stone", "light", "garden", "window", "morning", "paper", "quiet"]
    good = [" ".join(rng.choices(words, k=60)) + "." for _ in range(300)]
    bad = ["!!! ".join(w.upper() for w in rng.choices(words, k=60)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"))
    model = quality.fit_quality(docs.where("doc_id % 5 > 0"), labels.where("doc_id % 5 > 0"))
    scores = docs.where("doc_id % 5 = 0").select("doc_id", model.score(F.col("text")).alias("s")).collect()
    assert all((r["s"] >= 0.5) == (r["doc_id"] < 300) for r in scores)
    assert all(0 <= r[0] <= 1 for r in odd.select(model.score(F.col("text"))).collect())
    flat = quality.fit_quality(empty, labels.where("false"))
    assert [r[0] for r in odd.select(flat.score(F.col("text"))).distinct().collect()] == [0.5]


def test_quality_learns_from_long_texts(spark):
    rng = random.Random(13)
    words = ["river", "stone", "light", "garden", "window", "morning", "paper", "quiet"]
    texts = [" ".join(rng.choices(words, k=60)) + "." for _ in range(100)]
    texts += ["!!! ".join(w.upper() for w in rng.choices(words, k=1000)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality.fit_quality(docs, docs.select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality")))
    scores = docs.select("doc_id", model.score(F.col("text")).alias("s")).collect()
    assert all((r["s"] >= 0.5) == (r["doc_id"] < 100) for r in scores)


def test_plan_fills_sequences():
    rng = random.Random(5)
    for counts in ({}, {2048: 3}, {1: 5000}, {1025: 4, 1023: 3}, Counter(rng.randrange(1, 2049) for _ in range(3000)),
                   Counter(rng.randrange(1, 400) for _ in range(3000))):
        plan = packing.plan_sequences(dict(counts))
        placed = Counter()
        for lengths, times in plan:
            assert sum(lengths) <= 2048 and times > 0
            for length in lengths:
                placed[length] += times
        assert placed == Counter(counts)
        least = -(-sum(k * n for k, n in counts.items()) // 2048)
        assert sum(times for _, times in plan) <= least * 1.02 + 1


def test_pack_leaves_no_gaps(spark, empty):
    rng = random.Random(2)
    rows = [(i, 0, rng.choice([3, 700, 701, 2048, rng.randrange(1, 2049)]), "x", "y") for i in range(2000)] + [(1, 0, 9, "x", "y")] * 2
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, offset string, _x string")
    sequences = defaultdict(list)
    packed = packing.pack(pieces).collect()
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert len(packed) == len(rows)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack(pieces.where("false")).count() == 0
    with pytest.raises(ValueError):
        packing.pack(pieces.withColumn("length", F.lit(2049).cast("long")))


def test_text_encoder_equals_tokenizer(tokenizer_dir):
    rng = random.Random(4)
    bits = ["a", "B", "é", "É", "ß", "×", "的", "Ж", "ς", "Σ", "İ", "0", "²", "ª", " ", "  ", "\n", "!!", ".", ",", "\u0301", "e\u0301",
            "\x1f", "\x85", "\xa0", "'s", "'", "the", "Ing", "<|endoftext|>"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(tokenizer_dir, name)
        library, own = Tokenizer.from_file(path), tokens.TextEncoder(path)
        library.encode_special_tokens = True
        for text in ["", *("".join(rng.choices(bits, k=rng.randrange(1, 12))) for _ in range(3000))]:
            assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_simple8b_round_trip():
    rng = np.random.default_rng(0)
    for ids in ([], [0] * 1000, [2**60 - 1, 2**60, 2**63 + 5, 0], rng.integers(0, 50_000, 5000), 2 ** rng.integers(0, 63, 3000)):
        ids = np.array(ids, np.uint64)
        words, escapes, blocks = token_files.pack_ids(ids)
        assert (token_files.unpack_ids(words, escapes)[: len(ids)] == ids).all()
        if len(blocks) > 3 and not len(escapes):  # any block can be read alone
            third = token_files.unpack_ids(words[blocks[2] : blocks[3]], escapes)
            assert (third == ids[2 * token_files.BLOCK : 3 * token_files.BLOCK]).all()


def test_token_files_round_trip(spark, odd, empty, tokenizer_dir, scratch):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    token_files.write_token_files(odd, f"{scratch}/files", path, 1)
    got = sorted((r["doc_id"], r["start"], bytes(r["ids"])) for r in token_files.read_token_files(spark, f"{scratch}/files").collect())
    library, start = Tokenizer.from_file(path), 0
    for (doc_id, text), row in zip(ODD, got, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert row == (doc_id, start, np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(empty, f"{scratch}/none", path, 1)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_quick_split_equals_the_pattern():
    # Random characters of all kinds, made up for this test.
    rng = random.Random(4)
    kinds = [" a", "'s", "\n", "  ", "É", "Ж9", "²", "_", "\x1c", "\x85", "\u200b", "\u3000", "中", "\U0001f600", "\U0001d7d8", "\ud800"]
    texts = ["".join(rng.choices(kinds, k=12)) for _ in range(3000)] + [f"a{chr(c)} {chr(c)}1 " for c in range(0x10000)]
    assert [t for t in texts if byte_bpe.split_text(t) != byte_bpe.SPLIT.findall(t)] == []


def test_byte_bpe_equals_tiktoken(odd, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    encoder, rng = byte_bpe.prefix_encoder(path), random.Random(6)
    known = [t.decode("utf-8", "ignore") for t in rng.sample(list(ranks), 2000)]
    for _ in range(2000):
        text = "".join(rng.choices(known, k=rng.randrange(1, 6)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode_ordinary(text)
    whole, part = encoder.last_tokens(b"unbelievably"), encoder.last_tokens(b"unbeliev")
    assert encoder.last_tokens(b"unbelievably", part) == whole and whole[: len(part)] == part
    back = odd.select("text", byte_bpe.decode(byte_bpe.encode(F.col("text"), path), path).alias("b")).collect()
    assert all(bytes(r["b"]).decode() == (r["text"] or "") for r in back)


def test_next_row(spark):
    rng = random.Random(8)
    ids = rng.sample(range(-(10**12), 10**12), 5000)
    table = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    ids.sort(reverse=True)
    want = dict(zip(ids, ids[1:] + ids[:1]))
    assert {r["doc_id"]: int(r["after"]) for r in neighbours.with_next(table, "doc_id", {"after": "text"}).collect()} == want
    # Ids in two dense clusters and one far away: no range gets many more rows than another.
    dense = spark.range(20_000).union(spark.range(10**9, 10**9 + 20_000)).union(spark.range(10**17, 10**17 + 1)).withColumnRenamed("id", "doc_id")
    sizes = dense.groupBy(neighbours._ranges(dense, F.col("doc_id"))).count().collect()
    assert max(r["count"] for r in sizes) <= neighbours.RANGE_ROWS
    one = spark.createDataFrame([(3, "x"), (None, "y")], "doc_id long, text string")
    assert {(r["doc_id"], r["after"]) for r in neighbours.with_next(one, "doc_id", {"after": "text"}).collect()} == {(3, "x"), (None, None)}
    assert neighbours.with_next(one.where("false"), "doc_id", {"after": "text"}).count() == 0


def test_document_fingerprints(spark, odd, empty):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(100)]
    rows = [(i, t, " ".join(t.split()[:180] + rng.choices(words, k=20))) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string")
    lexicon = imatch.lexicon(docs)
    prints = imatch.with_fingerprint(imatch.with_fingerprint(docs, lexicon, "text", "a"), lexicon, "edited", "b")
    near = prints.select(imatch.likeness(F.col("a"), F.col("b"))).collect()
    other = prints.alias("x").join(prints.alias("y"), F.expr("x.doc_id = y.doc_id + 1")).select(imatch.likeness(F.col("x.a"), F.col("y.a"))).collect()
    assert min(r[0] for r in near) > max(r[0] for r in other)
    got = {r["doc_id"]: r["f"] for r in imatch.with_fingerprint(odd, lexicon, "text", "f").collect()}
    assert got[1] == got[2] == got[3] == [0] * imatch.HASHES and got[5] == got[6] != got[4]
    assert imatch.with_fingerprint(empty, imatch.lexicon(empty)).count() == 0


def test_shards_are_even_and_move_little(spark, odd, empty):
    records = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 97).cast("int")).alias("text"))
    placed = sharding.shard(records, 7).collect()
    sizes, places = Counter(), defaultdict(list)
    for r in placed:
        sizes[r["shard"]] += r["size"]
        places[r["shard"]].append(r["position"])
    assert len(placed) == 4000 and max(sizes.values()) - min(sizes.values()) < 100
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    totals = sharding.slot_totals(records, F.col("doc_id"), F.length("text").cast("long"))
    first = sharding.assign_slots(totals, 7).cache()
    grown = sharding.assign_slots(totals, 8, first)
    both = grown.alias("g").join(first.alias("f"), "virtual_slot").select("g.version", "g.shard", F.col("f.shard").alias("old"), "g.bytes").collect()
    moved = sum(r["bytes"] for r in both if r["shard"] != r["old"])
    assert {r["version"] for r in both} == {2} and moved < 1.1 * sum(r["bytes"] for r in both) / 8
    assert sharding.shard(odd, 3).count() == len(ODD) and sharding.shard(empty, 3).count() == 0


def test_url_rules_and_templates(spark):
    rules = {"org/": True, "example.org/es/": False, "shop.com/item/": True, "shop.com/ad/": False}
    urls = ["https://Example.ORG/es/1?q", "http://a.example.org/en", "notexample.com", None, "", "x://org", "http://borg/", "http://m.org/es/#a"]
    urls += [f"http://shop.com/item/{i}" for i in range(60)] + [f"http://shop.com/ad/{i}" for i in range(60)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: r for r in url_templates.judge_urls(pages, rules).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(8)] == [
        ("example.org", "/es/1", "example.org/es/"), ("a.example.org", "/en", "org/"), ("", "", None), ("", "", None), ("", "", None),
        ("org", "", None), ("borg", "/", None), ("m.org", "/es/", "org/")]
    assert got[0]["verdict"] == "block" and got[1]["verdict"] == "allow" and len(got) == len(urls)
    assert got[10]["template"] == "/item/*" and got[10]["purity"] > 0.8 and got[100]["purity"] < 0.2
    assert url_templates.judge_urls(pages.where("false"), rules).count() == 0


def test_url_templates_follow_deep_and_similar_branches(spark):
    deep = "/a/b/c/d/e"
    good = [(f"{deep}/fine/{i}", True) for i in range(200)] + [(f"{deep}/once/{i}/x", True) for i in range(10)]
    bad = [(f"{deep}/{part}/{i}", i == 0) for part in ("ads", "bets", "pills") for i in range(20 + len(part))]
    pages = spark.createDataFrame([(i, f"http://h.com{path}", ok) for i, (path, ok) in enumerate(good + bad)], "page_id long, url string, ok boolean")
    got = {r["template"]: r["purity"] for r in url_templates.judge_urls(pages, {"org/": True}, label_col="ok").collect()}
    # Ten URLs are too few for a branch of their own.
    assert got.keys() == {f"{deep}/{part}/*" for part in ("fine", "ads", "bets", "pills")} | {f"{deep}/*"}
    assert got[f"{deep}/ads/*"] == got[f"{deep}/bets/*"] == got[f"{deep}/pills/*"] < 0.2 < 0.9 < got[f"{deep}/fine/*"]


def test_page_text(spark):
    pages = {
        '<html><title>t</title><script>var t="</p>";</script><nav><a href="/x">menu</a></nav><P>a &lt;b&gt; &amp;lt;<br>2 < 3<!-- no --></p>'
        "<footer>f</footer>": "a <b> &lt;\n2 < 3",
        "<b>on</b>e<div>two<script>never ends": "one\ntwo", "<p> </p>": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(html,) for html in pages], "html string")
    assert [r[0] for r in rows.select(page_text.page_text(F.col("html"))).collect()] == list(pages.values())


def test_hosts_of_bad_text_are_blocked(spark, scratch):
    rng = random.Random(12)
    words = ["river", "stone", "light", "garden", "window", "morning", "paper", "quiet"]
    good = lambda: " ".join(rng.choices(words, k=60)) + "."
    bad = lambda: "!!! ".join(w.upper() for w in rng.choices(words, k=60))
    docs = [(i, good() if i < 200 else bad()) for i in range(300)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i, _ in docs], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    pages = [(i, f"http://{host}.net/a/{i}", f"<p>{text()}</p>") for i in range(40) for host, text in (("fine", good), ("junk", bad))]
    pages += [(40, "http://junk.net/a/40", None), (41, "http://fine.net/a/41", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    judged = queries.judged_pages(spark, scratch).collect()
    assert len(judged) == len(pages)
    assert {(r["host"], r["verdict"]) for r in judged} == {("fine.net", "allow"), ("junk.net", "block")}


def test_nearest_reaches_recall(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    vectors = centres[rng.integers(0, 20, 2000)] + 0.3 * rng.normal(size=(2000, 16))
    vectors[100:130] = vectors[100]  # copies tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0, 2.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in hash_forest.nearest(table, F.col("vec_id") % 20 == 0, k=20).collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 2000, 20))
    exact, found = vectors.astype(np.float32).astype(float), 0
    for q, hits in got.items():
        scores = exact @ exact[q]
        best = [i for i in np.lexsort((np.arange(2000), -scores)) if i != q][:20]
        found += len({v for _, v, _ in hits} & set(best))
        assert sorted(hits) == [(n + 1, v, s) for n, (s, v) in enumerate(sorted(((s, v) for _, v, s in hits), key=lambda x: (-x[0], x[1])))]
        assert all(abs(scores[v] - s) < 1e-9 for _, v, s in hits)
    assert found / (20 * len(got)) >= 0.9
    assert hash_forest.nearest(table.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("n", [2, 5, 21, 22, 100])
@pytest.mark.parametrize("copies", [1, 13])
def test_small_tables_give_every_neighbour(spark, n, copies):
    """Lists are full although a group of copies lies together under long prefixes."""
    rng = np.random.default_rng(n)
    vectors = np.repeat(rng.normal(size=(n, 8)), copies, axis=0) if n < 100 else np.vstack([rng.normal(size=(n - copies, 8)), np.ones((copies, 8))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = Counter(r["query_id"] for r in hash_forest.nearest(table, F.lit(True), k=20).collect())
    assert got == {i: min(20, len(vectors) - 1) for i in range(len(vectors))}


def test_stored_slots_are_kept_for_grown_data(spark, scratch):
    records = lambda n: spark.range(n).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    first = {r["doc_id"]: r["shard"] for r in sharding.shard(records(100), 5, store=f"{scratch}/v1").collect()}
    stored = spark.read.parquet(f"{scratch}/v1")
    assert stored.count() == sharding.SLOTS
    placed = sharding.shard(records(3000), 5, current=stored, store=f"{scratch}/v2").collect()
    assert len(placed) == 3000 and spark.read.parquet(f"{scratch}/v2").select("version").distinct().collect()[0][0] == 2
    assert sum(first[r["doc_id"]] == r["shard"] for r in placed if r["doc_id"] < 100) > 60
    sizes, places = Counter(), defaultdict(list)
    for r in placed:
        sizes[r["shard"]] += r["size"]
        places[r["shard"]].append(r["position"])
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_line_counts_can_be_left_out(spark):
    docs = spark.createDataFrame([(i, "same\nown", "mine") for i in range(12)], "doc_id long, text string, n_lines string")
    kept = line_dedup.drop_common_lines(docs, min_documents=13, counts=False)
    assert kept.columns == docs.columns and {r["n_lines"] for r in kept.collect()} == {"mine"}
