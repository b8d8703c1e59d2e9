"""The corpus queries over whole tables against plain Python, one document at a time."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
import xxhash
from tokenizers import Tokenizer

from repforge.llm import queries


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def docs(spark, tables):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text)
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def test_fingerprints_and_groups(spark, tables, docs):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text) for i, text in docs.items()}
    component = {i: i for i in prints}
    near = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 2]
    changed = True
    while changed:
        changed = False
        for i, j in near:
            low = min(component[i], component[j])
            changed |= component[i] != low or component[j] != low
            component[i] = component[j] = low
    got = by_id(queries.near_duplicate_groups(spark, tables))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}


def test_edited_texts(spark, tables, docs):
    order = sorted(docs, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    got = by_id(queries.document_fingerprints(spark, tables))
    assert sum(r["near_edited"] > r["near_next"] for r in got.values()) >= 0.95 * sum(len(text.split()) > 10 for text in docs.values())
    for i, r in got.items():
        text, half = docs[i], len(docs[i]) // 2
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), sha(text[: len(text) - half] + docs[following[i]][:half]))
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1


def test_common_lines(spark, tables, docs):
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    found_in = Counter(k for text in docs.values() for k in {key(line) for line in text.split("\n")})
    for i, r in by_id(queries.documents_without_common_lines(spark, tables)).items():
        lines = docs[i].split("\n")
        kept = [line for line in lines if not key(line) or found_in[key(line)] < 10]
        assert (r["n_lines"], r["n_dropped"], r["kept_sha256"]) == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_packed_pieces(spark, tables, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, tables).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == docs.keys()
    for i, own in pieces.items():
        ids, at = tokenizer.encode(docs[i], add_special_tokens=False).ids + [0], 0
        for n, (piece, start, length, crc) in enumerate(sorted(own)):
            assert (piece, start) == (n, at) and (length == 2048 or n == 0 or len(ids) <= 2048)
            assert crc == crc32(b"".join(x.to_bytes(4, "little") for x in ids[start : start + length]))
            at += length
        assert at == len(ids)
    for places in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 2048


def test_shards(spark, tables, docs):
    sizes, slots = Counter(), defaultdict(list)
    for i, r in by_id(queries.sharded_documents(spark, tables)).items():
        data = docs[i].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, crc32(data))
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert set(sizes) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= max(len(text.encode()) + 8 for text in docs.values())


def test_judged_urls(spark, tables):
    def parse(url):
        found = re.search("://([^/?#]*)([^?#]*)", url or "", re.S)
        return (lower(found[1]), found[2]) if found else ("", "")

    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url").collect()}
    got = by_id(queries.judged_pages(spark, tables), "page_id")
    assert got.keys() == urls.keys()
    for i, r in got.items():
        host, path = parse(urls[i])
        fits = [rule for rule in queries.URL_RULES if re.search(rf"(^|\.){re.escape(rule.partition('/')[0])}\Z", host)
                and path.startswith("/" + rule.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] in ("allow", "block") and (rule is None or r["verdict"] == ("allow" if queries.URL_RULES[rule] else "block"))
