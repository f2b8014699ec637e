"""Corpus operators against brute force on small rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airq.llm import (bpe, decontamination, passages, pii, sharding, simhash, topk, toxicity, url_filters,
                      warc)

SCHEMA = "doc_id long, text string, spans string, doc string"
ODD = [None, "", " ", "a", "Ünï\x00 <|endoftext|> 'll  \n\n x", "word " * 3000, "word " * 3000, "日本 ²Ⅷ\r\n"]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA)


def test_ids_equal_the_tokenizers_library_and_decode_to_the_text(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode(docs(spark, ODD)).cache()
    for row in encoded.collect():
        text = ODD[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert {r["doc_id"]: r["text"] for r in bpe.decode(encoded).collect()} == {
        i: t or "" for i, t in enumerate(ODD)}


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = docs(spark, ODD * 50).unionByName(docs(spark, ODD))
    placed = sharding.assign_shards(rows, "doc_id", "text", sharding.even_tree(16)).collect()
    assert len(placed) == len(ODD) * 51
    assert {r["grown_shard"] for r in placed if r["grown_shard"] != r["shard"]} == {16}
    for shard in {r["shard"] for r in placed}:
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("version", [1, 2])
def test_arc_records_come_back_from_warc(spark, tmp_path, version):
    late = "200 - - 0 - " if version == 2 else ""
    fields = "URL IP-address Archive-date Content-type " + (
        "Result-code Checksum Location Offset Filename " if version == 2 else "") + "Archive-length"
    block = f"{version} 0 made-up\n{fields}\n\n"
    payloads = [b"", b"a\r\n\r\nWARC/1.0\r\n\r\nb", b"\xff\x00same", b"\xff\x00same"]
    data = f"filedesc://x.arc 0.0.0.0 20240102 text/plain {len(block)}\n{block}".encode()
    for n, payload in enumerate(payloads):
        body = f"HTTP/1.1 200 OK\r\nX-N: {n}\r\n\r\n".encode() + payload
        data += f"http://a/ {n} 192.0.2.1 20240102030405 text/html {late}{len(body)}\n".encode() + body + b"\n"
    archives = spark.createDataFrame([("x.arc", bytearray(data)), ("none", None)], "name string, content binary")
    records = warc.convert_arc(archives).withColumn("n", F.regexp_extract("http_head", r"X-N: (\d+)", 1))
    warc.write_warc(warc.mark_revisits(records, "n"), str(tmp_path / "out"))
    back = {r["url"]: r for r in warc.read_warc(spark, str(tmp_path / "out")).collect()}
    assert [bytes(back[f"http://a/ {n}"]["payload"]) for n in range(3)] == payloads[:3]
    last = back["http://a/ 3"]
    assert (last["record_type"], last["refers_to"]) == ("revisit", back["http://a/ 2"]["record_id"])
    assert (last["payload_bytes"], last["payload_digest"]) == (6, warc.sha1_base32(payloads[3]))
    assert last["date"] == "2024-01-02T03:04:05Z"


def test_formats_and_context_find_identifiers(spark):
    # All identifiers here are made up.
    texts = [*[f"please call me at +1 (235) 555-380{i} now" for i in range(5)], "please call me at 235-555-3899 now",
             "a@b.c_d@e.f 999.1.1.1 1.2.3.4", *ODD]
    found = {r["doc"]: r for r in pii.find_private(docs(spark, texts), "doc_id", "text")
             .select("doc", pii.span_list("base").alias("base"), pii.span_list("spans").alias("spans")).collect()}
    assert found[6]["base"] == "email:0:5,email:5:11,ip:22:29"
    assert (found[5]["base"], found[5]["spans"]) == ("", "phone:18:30")
    masked = {r["doc_id"]: r["text"] for r in pii.mask_private(docs(spark, texts), "doc_id", "text").collect()}
    assert masked[5] == "please call me at [phone] now" and masked[7] is None and len(masked) == len(texts)


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(700, 8)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [None] * 8), (901, [float("nan")] * 8)]
    frame = spark.createDataFrame(rows, "id long, vector array<double>")
    got = topk.top_products(frame, "id", "vector", F.col("id") % 50 == 0).collect()
    whole = np.floor(vectors * 256).astype(int)
    want = {(q, n + 1, i, -s) for q in range(0, 700, 50) for n, (s, i) in enumerate(
        sorted((-int(whole[q] @ whole[i]), i) for i in range(700) if i != q)[:5])}
    assert {tuple(r) for r in got} == want


def test_copies_of_a_candidate_take_one_place(spark):
    rows = ([(0, [1.0])] + [(1, [9.0])] * 10 + [(i, [10.0 - i]) for i in range(2, 8)] + [(3, [6.0]), (3, [7.0])])
    got = topk.top_products(spark.createDataFrame(rows, "id long, vector array<double>").coalesce(1),
                            "id", "vector", F.col("id") == 0, scale=1).orderBy("rank").collect()
    assert [(r["id"], r["score"]) for r in got] == [(1, 9), (2, 8), (3, 7), (3, 6), (4, 6)]


def test_repeated_spans_equal_brute_force_in_one_array_or_many():
    random.seed(5)
    for _ in range(100):
        parts = [bytes(random.choices(b"ab", k=random.randint(0, 30))) for _ in range(5)]
        pieces = [random.choice(parts) + random.choice(parts) for _ in range(random.randint(1, 9))]
        keys = np.array([random.randint(0, 5) for _ in pieces])
        least: dict[bytes, int] = {}
        for piece, key in zip(pieces, keys):
            for i in range(len(piece) - 5):
                least[piece[i:i + 6]] = min(key, least.get(piece[i:i + 6], 99))
        want = sorted((n, i) for n, (piece, key) in enumerate(zip(pieces, keys))
                      for i in range(len(piece) - 5) if least[piece[i:i + 6]] < key)
        for size in (1 << 20, 25):
            places, offsets = passages.repeated_spans(pieces, keys, 6, size)
            assert sorted(zip(places.tolist(), offsets.tolist())) == want


def test_later_copies_of_a_passage_go(spark):
    shared = "".join(chr(97 + i * i % 26) + str(i) for i in range(30))
    texts = [f"x{shared}y", f"0{shared}1", *ODD]
    got = {r["doc_id"]: r for r in passages.remove_repeats(docs(spark, texts), "doc_id", "text").collect()}
    assert bytes(got[0]["kept"]).decode() == texts[0] and bytes(got[1]["kept"]) == b"01"
    assert got[1]["n_spans"] == 1 and len(got[8]["kept"]) == 0 and len(got) == len(texts)


def test_texts_are_shuffled_compressed_and_tagged_only_where_keys_repeat(spark):
    texts = [t for t in ODD if t is not None]
    rows, size, n_docs = passages.keyed_texts(docs(spark, texts), "doc_id", "text")
    assert (size, n_docs) == (sum(len(t.encode()) for t in texts), len(texts))
    assert {r["tag"] for r in rows.collect()} == {0}
    packed, = passages.pack_texts(iter([rows.toArrow().combine_chunks().to_batches()[0]]))
    assert sum(len(p) for p in packed.column("packed").to_pylist()) < size / 50
    assert sorted(passages.unpack_texts(packed.column("n_bytes"), packed.column("packed"))) == sorted(map(str.encode, texts))

    twice = docs(spark, texts).unionByName(docs(spark, ["another text under the first key"]))
    rows, _, _ = passages.keyed_texts(twice, "doc_id", "text")
    assert len({r["tag"] for r in rows.where("key = 0").collect()}) == 2


def test_a_common_line_in_different_surroundings_is_not_one_group(spark):
    rng = random.Random(3)
    line = "All rights reserved. No part of this page may be copied without our leave."
    texts = ["".join(rng.choices("abcdefgh ", k=90)) + line + "".join(rng.choices("abcdefgh ", k=90))
             for _ in range(400)]
    rows = docs(spark, texts).select(F.col("text").cast("binary").alias("text"))

    def largest(common):
        forms: dict[int, set[bytes]] = {}
        for text in map(str.encode, texts):
            for gram, start, count in zip(*passages.filed_passages(text, 50, common)):
                forms.setdefault(int(gram), set()).add(text[start:start + count + 49])
        return max(map(len, forms.values()))

    assert largest(None) > 200 and largest(passages._common_grams(rows, len(texts))) < 100
    least: dict[str, int] = {}
    for n, text in enumerate(texts):
        for i in range(len(text) - 49):
            least.setdefault(text[i:i + 50], n)
    got = {r["doc_id"]: bytes(r["kept"]).decode() for r in
           passages.remove_repeats(docs(spark, texts), "doc_id", "text").collect()}
    for n, text in enumerate(texts):
        gone = {j for i in range(len(text) - 49) if least[text[i:i + 50]] < n for j in range(i, i + 50)}
        assert got[n] == "".join(c for j, c in enumerate(text) if j not in gone)


def looked_into(texts: list[str]) -> int:
    """How many stretches are cut out to be compared byte by byte."""
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array([0] * len(texts), pa.int32()),
                                        pa.array([t.encode() for t in texts])], ["key", "tag", "text"])
    filed = pa.Table.from_batches(passages._file(iter([batch]), 1, 50, None))
    return passages._compare(filed, 50).column("gram").drop_null().length()


def test_words_that_recur_without_a_shared_passage_are_not_looked_into():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=20)) for _ in range(40)]
    texts = [" ".join(rng.choice(words) + "".join(rng.choices("qrstuvwxyz", k=25)) for _ in range(20))
             for _ in range(60)]
    assert looked_into(texts) == 0
    assert looked_into([*texts, "0" + texts[0][100:170] + "1"]) > 0


def test_removed_bytes_equal_brute_force_where_texts_repeat_themselves(spark):
    rng = random.Random(6)
    parts = ["".join(rng.choices("ab", k=rng.randint(1, 45))) * rng.randint(1, 4) for _ in range(12)]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(150)]
    least: dict[str, int] = {}
    for n, text in enumerate(texts):
        for i in range(len(text) - 49):
            least.setdefault(text[i:i + 50], n)
    got = {r["doc_id"]: bytes(r["kept"]).decode() for r in
           passages.remove_repeats(docs(spark, texts), "doc_id", "text").collect()}
    for n, text in enumerate(texts):
        gone = {j for i in range(len(text) - 49) if least[text[i:i + 50]] < n for j in range(i, i + 50)}
        assert got[n] == "".join(c for j, c in enumerate(text) if j not in gone)


def test_the_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block")], url_filters.RULE_SCHEMA)
    urls = ["http://b.A.org/xy?z", "http://aa.org/xy", "http://a.org", None, "a.org/x", "http://a.org/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "id long, url string")
    got = {r["id"]: (r["rule"], r["verdict"]) for r in url_filters.judge_urls(pages, "id", "url", rules).collect()}
    assert got == {0: ("a.org/x", "block"), 1: ("org/", "allow"), 2: (None, "allow"), 3: (None, "allow"),
                   4: (None, "allow"), 5: ("a.org/x", "block")}


def test_the_chain_learns_made_up_toxic_words(spark):
    texts = [f"plain text number {i}" + (" foul" if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, low int, toxic int")
    chain = toxicity.fit_chain(docs(spark, texts), "doc_id", "text", labels, ("low", "toxic"))
    got = toxicity.predict_chain(docs(spark, texts), "text", chain).where("doc_id >= 300").collect()
    assert all((r["p_toxic"] > 0.5) == (r["doc_id"] % 4 == 0) for r in got)
    none = toxicity.fit_chain(docs(spark, ODD), "doc_id", "text", labels.limit(0), ("toxic",))
    assert toxicity.predict_chain(docs(spark, ODD), "text", none).where("p_toxic < 0.5").count() == len(ODD)


def test_benchmark_windows_are_counted_by_word(spark):
    item = " ".join(f"w{i}" for i in range(12))
    items = spark.createDataFrame([(7, item), (8, "Two words"), (9, None)], "item_id long, text string")
    texts = [f"a {item.upper()} b", "two, WORDS two", "w0 w1 w2", *ODD]
    got = {r["doc_id"]: r for r in decontamination.contamination(
        docs(spark, texts), "doc_id", "text", items, "item_id", "text").collect()}
    assert [(got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) for i in range(3)] == [
        (14, 12, ["7"]), (3, 2, ["8"]), (3, 0, [])]
    assert len(got) == len(texts)


def test_words_of_a_window_in_another_order_are_near(spark):
    items = spark.createDataFrame([(7, "red green blue")], "item_id long, text string")
    texts = ["one blue red green two", "red green blue", "red green", "red one two three four blue green"]
    found = {near: {(r["doc"], r["kind"]) for r in decontamination.passage_matches(
        docs(spark, texts), "doc_id", "text", items, "item_id", "text", 3, near).collect()} for near in (False, True)}
    assert found == {False: {(1, "phrase")}, True: {(0, "near"), (1, "phrase")}}


def test_trie_join_links_all_close_fingerprints():
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(20)]
    prints = np.array(sorted({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (2**64 - 1)
                              for b in base for _ in range(15)}), np.uint64)
    roots = simhash.trie_links(np.zeros(len(prints), int), prints, 4)
    want = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if int(prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = want[i], want[j]
                want = [min(a, b) if x in (a, b) else x for x in want]
    assert roots.tolist() == want


def test_a_dense_group_is_linked_without_all_its_pairs(monkeypatch):
    prints = np.array(sorted({1 << i | 1 << j for i in range(64) for j in range(i)}), np.uint64)
    links, merge = [], simhash._merge

    def counted(labels, a, b):
        links.append(len(a))
        merge(labels, a, b)

    monkeypatch.setattr(simhash, "_merge", counted)
    assert not simhash.trie_links(np.zeros(len(prints), int), prints, 4).any()
    assert sum(links) < 2 * len(prints)


def test_near_duplicates_of_odd_rows(spark):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs(spark, ODD), "doc_id", "text").collect()}
    assert [got[i]["component_id"] for i in (0, 1, 2)] == [0, 0, 0] and got[0]["fingerprint"] == "0" * 16
    assert got[6]["component_id"] == 5 and len(got) == len(ODD)
