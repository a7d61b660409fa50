"""Corpus operators against brute force, on small rows made up for the tests.

The rows hold nulls, empty and repeated texts, repeated ids and a clashing extra column.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dockflow.llm import exact_dedup, hnsw, mixing, packing, quality, ranges, revisits, sharding, simhash, substring_dedup
from dockflow.llm.substring_dedup import remove_repeated_passages
from dockflow.llm.suffixes import suffix_array
from dockflow.operators.graph import component_roots

RNG = np.random.default_rng(5)
WORDS = [f"{a}{b}" for a in "ka lo mi nu re sa to vi".split() for b in "rin tas mel dop gus".split()]
SCHEMA = "doc_id long, text string, source string, kept string, slot int"


def words(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


SHARED = words(90)
ROWS = [
    (1, f"{words(30)} {SHARED} {words(20)}", "a", "x", 0),
    (2, words(40), "a", "x", 0),
    (3, words(3000), None, None, None),
    (4, SHARED, "b", "x", 0),
    (4, "another text under the same id", "b", "x", 0),
    (5, None, "b", "x", 0),
    (6, "", None, "x", 0),
    (None, "no id", "c", "x", 0),
    *[(i, "one text with many copies", "a", "x", 0) for i in range(10, 60)],
    (60, "one text with many copies", "a", "x", 0),
    (60, "one text with many copies", "a", "x", 0),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_exact_duplicates(docs, none, keep, pick):
    groups = defaultdict(list)
    for i, text, *_ in ROWS:
        groups[text or ""].append(i)
    rows = exact_dedup.mark_exact_duplicates(docs, keep=keep).collect()
    assert len(rows) == len(ROWS) and sum(r.kept for r in rows) == len(groups)
    for r in rows:
        group = groups[r.text or ""]
        assert r.group_size == len(group) and r.keep_id == pick((i for i in group if i is not None), default=None)
        assert r.text_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
        assert not r.kept or r.doc_id == r.keep_id
    assert exact_dedup.mark_exact_duplicates(none).count() == 0


def test_shards_are_even_and_gapless(spark):
    df = spark.range(4000).select("id", F.expr("if(id % 3 = 0, 'hot', string(id))").alias("key"), (10 + F.col("id") % 90).alias("size"))
    rows = sharding.assign_shards(df, 7, "key", "size").toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 4000 and len(sizes) == 7 and sizes.max() < 1.02 * sizes.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard").slot)
    assert rows[rows.key != "hot"].groupby("key").shard.nunique().max() == 1
    assert sharding.assign_shards(df.where("false"), 7, "key", "size").count() == 0


def test_document_shards_keep_equal_texts_together(spark, tmp_path):
    """Groups of all sizes, one of them larger than a shard, and one text that outweighs a shard."""
    texts = [(i, words(int(RNG.integers(1, 60)))) for i in range(3000)]
    texts += [(3000 + i, t) for i, t in enumerate(text for n in range(2, 40) for text in [words(30)] * n)]
    texts += [(5000 + i, "a text with very many copies " * 4) for i in range(900)] + [(6000, words(9000)), (6001, None), (6002, "")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = sharding.document_shards(spark, str(tmp_path), shards=20).toPandas().sort_values("doc_id")
    assert rows.doc_id.tolist() == sorted(i for i, _ in texts)
    known = dict(texts)
    rows["text"] = [known[i] or "" for i in rows.doc_id]
    assert (rows["size"] == [len(t.encode()) + 16 for t in rows.text]).all()
    split = rows.groupby("text").shard.nunique()
    assert split[split > 1].index.tolist() == ["a text with very many copies " * 4]
    sizes = rows.groupby("shard")["size"].sum()
    others = sizes.drop(rows[rows.doc_id == 6000].shard)
    assert len(sizes) == 20 and others.max() < 1.01 * others.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard").slot)


def test_splitters_cut_heavy_keys_only():
    sample = [("A", f"{i:016X}", 1.0) for i in range(500)] + [(f"B{i:03}", "0", 1.0) for i in range(500)]
    found = ranges.choose_splitters(sample, 10)
    assert found.heavy == ["A"] and 9 <= found.count <= 11


def test_targets_stop_at_the_limit_and_share_the_rest():
    assert mixing.targets([100, 100, 400], [3, 1, 2], 900, 2.0) == pytest.approx([200, 200, 500])
    assert mixing.targets([0, 10], [1, 1], 15, 2.0) == [0, 15]


def test_mix_meets_targets_and_repeats(docs, none):
    sized = docs.withColumn("size", mixing.word_count("text"))
    mixed = mixing.mix_sources(sized, "size")
    rows = sorted(mixed.collect(), key=str)
    assert len(rows) == len(ROWS) and rows == sorted(mixing.mix_sources(sized, "size").collect(), key=str)
    assert all(0 <= r.copies <= 2 for r in rows)
    assert mixing.repeat_rows(mixed).count() == sum(r.copies for r in rows)
    assert mixing.mixed_documents(none).columns == docs.columns and mixing.mixed_documents(none).count() == 0


def test_mix_of_many_sources_is_the_same(spark, monkeypatch):
    """Above the limit the plan of the sources is a table; small sources fill up at different times."""
    sizes = [(i, f"s{i % 97}" if i % 97 else None, 1 + i * i % 50 * (i % 97 < 9)) for i in range(5000)]
    df = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    plain = mixing.mix_sources(df, "size").collect()
    monkeypatch.setattr(mixing, "MAX_SOURCES", 5)
    assert sorted(mixing.mix_sources(df, "size").collect()) == sorted(plain)
    taken, aims = defaultdict(int), {}
    for r in plain:
        taken[r.source] += r.copies * r.size
        aims[r.source] = r.target
    assert sum(aims.values()) == pytest.approx(1.5 * sum(s for *_, s in sizes))
    assert all(taken[s] == pytest.approx(aims[s], rel=0.1, abs=3) for s in aims)


def test_packing_round_trip(docs, none):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    limits = packing.Limits(tokens=256, segments=5, loss_tokens=200)
    plain = Tokenizer.from_file(path)
    unique = docs.where("doc_id < 4 or doc_id in (5, 6)").withColumn("text", F.concat("text", F.lit(" İΣ 漢字 <|endoftext|> it's")))
    pieces = packing.pack_examples(unique, path, 2, limits=limits).toPandas()
    for r in unique.collect():
        own = pieces[pieces.doc_id == r.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.token_ids), "<u4").tolist()
        assert ids == [*plain.encode(r.text or "", add_special_tokens=False).ids, 2]
    by = pieces.groupby("sequence_id")
    assert by.length.sum().max() <= 256 and by.size().max() <= 5 and by.loss_tokens.sum().max() <= 200
    assert packing.pack_examples(none, path, 2).count() == 0
    prompted = packing.pack_examples(docs, path, 2, prompt_col="kept", limits=limits, cut=False).toPandas()
    assert prompted.groupby("sequence_id").loss_tokens.sum().max() <= 200


def test_quality_model_learns_and_scores_all(docs, none):
    clean, junk = [f"{words(20)}." for _ in range(80)], [f"{words(20)}$$$ ###" for _ in range(80)]
    rows = [(i, t, int(i < 80)) for i, t in enumerate(clean + junk)]
    known = docs.sparkSession.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality_model(known, known.where("doc_id % 4 > 0"))
    scored = known.where("doc_id % 4 = 0").select("quality", quality.quality_score("text", model).alias("s")).collect()
    assert all((r.s >= 0.5) == r.quality for r in scored)
    untrained = quality.train_quality_model(none, known)
    for m in (model, untrained):
        assert all(0 <= r.s <= 1 for r in docs.select(quality.quality_score("text", m).alias("s")).collect())


def test_simhash_follows_its_definition():
    text = "Ab c\td  E\nf ab C d"
    parts = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[i : i + 3]), 42) for i in range(len(parts) - 2)]
    assert simhash.simhash(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash("A b") == xxhash.xxh64_intdigest("a b", 42) and simhash.simhash(None) == simhash.simhash(" ") == 0


@pytest.mark.parametrize("limit", [3, 1024])
def test_near_groups_match_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "BUCKET_LIMIT", limit)
    prints = [int(x) for x in RNG.integers(-(2**63), 2**63 - 1, 40)]
    for p in prints[:10]:
        prints += [p ^ (1 << int(b)) ^ (1 << int(c)) for b, c in RNG.integers(0, 63, (6, 2))]
    df = spark.createDataFrame(list(enumerate(prints)), "doc_id long, print long")
    found = {r.print: r.component_id for r in simhash.similar_groups(df).collect()}
    group = list(range(len(prints)))
    for _ in prints:
        for i, p in enumerate(prints):
            group[i] = min(group[j] for j, q in enumerate(prints) if ((p ^ q) & (2**64 - 1)).bit_count() <= 2)
    assert [found[p] for p in prints] == group


def test_one_of_each_near_group_stays(docs, none):
    kept = simhash.drop_near_duplicates(exact_dedup.mark_exact_duplicates(docs).where("kept").select(*docs.columns))
    assert kept.columns == docs.columns and kept.where("text like 'one text%'").count() == 1
    assert simhash.drop_near_duplicates(none).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (7, 7), (None, 3)], "a long, b long")
    assert {r.node: r.root for r in component_roots(links).collect()} == {i: 0 for i in range(1, 21)} | {50: 40}


def test_neighbours_reach_brute_force(spark):
    vectors = RNG.normal(size=(1500, 12))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [1.0]), (None, [1.0] * 12)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in sorted(hnsw.nearest_neighbours(df, "id % 20 = 0", 10).collect(), key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 1500, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(1500), -np.round(scores, 9))) if i != q][:10]
        hits += len(set(best) & set(found[q]))
    assert set(found) == set(range(0, 1500, 20)) and hits >= 0.9 * 10 * len(found)
    assert hnsw.nearest_neighbours(df.where("false"), "id % 20 = 0", 10).count() == 0


def test_suffixes_are_in_order():
    for _ in range(50):
        text = np.append(RNG.integers(1, 4, RNG.integers(1, 50)), 0).astype(np.uint16)
        assert suffix_array(text, 5, 99).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_repeated_passages_match_brute_force(docs, none):
    first, last = {}, 2**63
    texts = [(last if i is None else i, (t or "").encode()) for i, t, *_ in ROWS]
    for i, t in texts:
        for s in range(len(t) - 49):
            first[t[s : s + 50]] = min(i, first.get(t[s : s + 50], last))
    expected = []
    for i, t in texts:
        cut = bytearray(len(t))
        for s in range(len(t) - 49):
            if first[t[s : s + 50]] < i:
                cut[s : s + 50] = b"\1" * 50
        expected.append((i, bytes(b for b, c in zip(t, cut) if not c)))
    rows = remove_repeated_passages(docs).collect()
    assert sorted((last if r.doc_id is None else r.doc_id, bytes(r.kept)) for r in rows) == sorted(expected)
    assert remove_repeated_passages(none).count() == 0


def test_copies_of_a_text_leave_a_slice_as_one(spark, monkeypatch):
    unpacked, unpack = spark.sparkContext.accumulator(0), substring_dedup.unpack_blobs

    def counted(blobs):
        data = unpack(blobs)
        unpacked.add(len(data))
        return data

    monkeypatch.setattr(substring_dedup, "unpack_blobs", counted)
    text = words(60)
    copies = spark.createDataFrame([(i, text) for i in range(2000)], "doc_id long, text string")
    kept = {r.doc_id: bytes(r.kept).decode() for r in remove_repeated_passages(copies).collect()}
    assert kept == {i: "" if i else text for i in range(2000)}
    assert 0 < unpacked.value < 100 * len(text)


def test_revisits(spark):
    rows = [  # crawl records made up for the test
        ("r1", "http://www.A.org:80/x?b=1&a=2#top", 1, "response", {"ETag": "e1", "Content-Type": "t"}, "old"),
        ("r2", "https://a.org/x?a=2&b=1", 90_000, "response", {"etag": "e2"}, "new"),
        ("v1", "http://a.org/x?a=2&b=1", 80_000, "revisit", {"ETAG": "e1", "Content-Type": "u", "Date": "d"}, None),
        ("v2", "http://a.org/x?a=2&b=1", 400_000, "revisit", {"etag": "e1"}, None),
        ("v3", "http://a.org/x?a=2&b=1", 1, "revisit", None, None),
        ("v4", None, 5, "revisit", {}, None),
        ("v5", "http://a.org/x?a=2&b=1", 500_000, "revisit", {}, None),
    ]
    df = spark.createDataFrame(rows, "record_id string, url string, t long, kind string, headers map<string,string>, payload string")
    df = df.withColumn("date", F.timestamp_seconds("t"))
    found = {r.record_id: r for r in revisits.resolve_revisits(df).collect()}
    assert {k: (r.outcome, r.payload) for k, r in found.items()} == {
        "v1": ("restored", "old"), "v2": ("validators differ", None), "v3": ("no response", None),
        "v4": ("no response", None), "v5": ("restored", "new"),
    }
    assert found["v1"].headers == {"etag": "e1", "content-type": "t", "date": "d"}
    assert revisits.resolve_revisits(df.where("false")).count() == 0
    urls = ["a.org:8080/x", "b.org:8080/x", "http://b.org:8080/x", "//b.org:8080/x", "HTTPS://WWW.b.org/x", "b.org:443/x"]
    sites = spark.createDataFrame([(u,) for u in urls], "url string").select(revisits.canonical_url("url")).collect()
    assert [s[0] for s in sites] == ["a.org:8080/x", *["b.org:8080/x"] * 3, *["b.org/x"] * 2]
    tags = [("r", "a.org/x", 1, "response", {"ETag": 'W/"q"'}, "text"), ("v", "a.org/x", 2, "revisit", {"ETag": '"q"'}, None)]
    weak = spark.createDataFrame(tags, df.drop("date").schema).withColumn("date", F.timestamp_seconds("t"))
    assert revisits.resolve_revisits(weak).first().outcome == "restored"
    again = [(f"w{i}", "http://a.org/x", 90_000 + i, "revisit", {}, None) for i in range(200)]  # one popular response
    popular = spark.createDataFrame([("r", "a.org/x", 5, "response", {}, "text"), *again, *again[:3]], df.drop("date").schema)
    found = revisits.resolve_revisits(popular.withColumn("date", F.timestamp_seconds("t"))).collect()
    assert len(found) == 203 and {(r.response_id, r.payload) for r in found} == {("r", "text")}
