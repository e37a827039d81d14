"""Operators over whole corpora against plain versions, and the pipeline."""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from sample_rows import documents, save
from tidelog.llm import decontaminate, mixing, neighbours, sharding, warc


def plain_hits(text, items):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item_id, item in items:
        item = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        n = min(13, len(item))
        windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_contamination_matches_a_plain_search(spark):
    rng = random.Random(5)
    item = [" ".join(rng.choices(["the", "of", "Été", "a1", "zebra", "yak"], k=n)) for n in (13, 40, 20, 3, 1)]
    items = [(1, item[0]), (10, item[1]), (2, item[2]), (3, item[3]), (4, None), (5, " ,"), (6, "unseen word"), (7, item[0])]
    noise = [" ".join(rng.choices(["the", "of", "été", "b2"], k=60)) for _ in range(20)]
    texts = [None, "", item[0].upper().replace("ÉTÉ", "Été"), f"{noise[0]} {item[1]}, {item[1]}", item[1][10:150], item[3]] + noise
    texts += [f"{noise[1]} {' '.join(item[2].split()[:14])}-{noise[2]}", item[0] + " " + " ".join(noise)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontaminate.contamination(documents(spark, texts), benchmark).collect()}
    assert got == {i: plain_hits(t, items) for i, t in enumerate(texts)}
    assert decontaminate.contamination(documents(spark, texts), benchmark.where("false")).where("n_hit > 0").count() == 0
    near = decontaminate.find_phrases(documents(spark, [" ".join(reversed(item[2].split()[:13]))]), benchmark.where("item_id = 2"), proximity=True)
    assert near.where("not exact").count() > 0


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(6)
    texts = ["w " * rng.randint(0, 40) for _ in range(3000)] + [None, ""]
    docs = documents(spark, texts, sources=["a"] * 6 + ["b", "c", "d", None])
    rows = mixing.mix(docs, mixing.text_quality()).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[r.source] += r.size
        taken[r.source] += r.size * r.epochs
        target[r.source] = r.target
        assert 0 <= r.epochs <= 3
    # a, b, c, d, null weigh 5, 2, 1, 5, 2; d and null stop at three times their size.
    limits = {s: 3 * n for s, n in size.items()}
    assert len(rows) == len(texts) and sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] <= limits[s] + 1e-6 and abs(taken[s] - target[s]) <= 40 for s in size)
    free = {s: w for s, w in zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]) if target[s] < limits[s] - 1e-6}
    assert len({round(target[s] / w, 6) for s, w in free.items()}) == 1
    again = mixing.mix(docs.repartition(7), mixing.text_quality()).collect()
    assert {(r.doc_id, r.epochs) for r in rows} == {(r.doc_id, r.epochs) for r in again}
    assert mixing.mix(docs.where("false")).count() == 0


def test_good_texts_are_drawn_more_often(spark):
    docs = documents(spark, ["plain words here"] * 2000, sources=["a", "a", "a", "b"]).withColumn("text", F.concat("text", F.lit(" "), "doc_id"))
    weight = F.when(F.col("doc_id") % 8 < 4, 4.0).otherwise(0.25)
    rows = [r for r in mixing.mix(docs, weight, weights=(1, 9)).collect() if r.source == "a"]
    good = sum(r.epochs for r in rows if r.doc_id % 8 < 4)
    assert good > 2 * sum(r.epochs for r in rows if r.doc_id % 8 >= 4)


def test_best_fit_takes_the_tightest_bin():
    assert sharding.best_fit([6, 5, 4, 4, 1], 10) == [0, 1, 0, 1, 1]
    loads = Counter()
    sizes = [97, 30, 29, 28, 11, 10, 10, 9, 5, 1]
    for size, bin_ in zip(sizes, sharding.pack_evenly(sizes, 4)):
        loads[bin_] += size
    assert loads[0] == 97 and max(loads[b] for b in (1, 2, 3)) <= 1.1 * (sum(sizes) - 97) / 3


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(7)
    texts = [f"{i} " * rng.randint(1, 60) for i in range(2000)] + ["copy"] * 50 + [None, "", None]
    docs = documents(spark, texts).withColumn("shard", F.lit("other column")).drop("shard")
    rows = sharding.with_slots(sharding.with_shards(docs, 8)).collect()
    size, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shards[r.text or ""].add(r.shard)
    assert len(rows) == len(texts) and sorted(size) == list(range(8))
    assert max(size.values()) - min(size.values()) < 0.02 * max(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in shards.values())
    assert sharding.with_shards(docs.where("false"), 8).count() == 0


def test_archives_round_trip(spark, tmp_path):
    rng = random.Random(8)
    html = [f"<p>{' '.join(rng.choices(['some', 'words', 'for', 'pages'], k=300))} {i}</p>" for i in range(200)]
    html += [html[0], html[5], None, "", "é\r\n\r\nWARC/1.1\r\n" * 3, html[0]]
    rows = [(i, None if i % 9 == 0 else f"http://x.example/{i}\n", h) for i, h in enumerate(html)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        payload = (h or "").encode()
        first = next(j for j, o in enumerate(html) if (o or "") == (h or ""))
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[i].payload_bytes == len(payload)
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))
        assert first != i or bytes(got[i].payload) == payload


def test_archives_keep_every_payload_of_a_repeated_id(spark, tmp_path):
    rows = [(1, "u", "a"), (2, "u", "b"), (3, "u", "a"), (3, "u", "b"), (3, "u", "only here")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = warc.read_archives(spark, str(tmp_path / "w")).collect()
    assert sorted((r.page_id, r.refers_to or 0, bytes(r.payload or b"")) for r in got) == [
        (1, 0, b"a"), (2, 0, b"b"), (3, 0, b"only here"), (3, 1, b""), (3, 2, b"")]


def test_damaged_archives_are_refused():
    good = warc.record(1, "u", b"text", None, "2025-01-01T00:00:00Z")
    assert warc.parse(good)["payload"] == b"text"
    frame = zstandard.ZstdCompressor().compress(good)
    assert list(warc.frames(frame + frame)) == [good, good]
    for bad in (good.replace(b"text", b"texts"), good.replace(b"text", b"tex!"), good.replace(b"WARC-Date", b"Date"), b"x"):
        with pytest.raises(ValueError):
            warc.parse(bad)
    for bad in (frame[:-9], b"nonsense" + frame):
        with pytest.raises(ValueError):
            list(warc.frames(bad))


def test_neighbours_match_all_inner_products(spark):
    rng = np.random.default_rng(9)
    vectors = (rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))).astype("float32").tolist()
    vectors[3:9] = [vectors[2]] * 6
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    rows = list(enumerate(vectors + odd))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("vector", F.lit("other column"))
    got = defaultdict(list)
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, nearest=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    matrix, hits = np.array(vectors, dtype=float), 0
    assert sorted(got) == list(range(0, 600, 20))
    for query, found in got.items():
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        best = sorted(range(600), key=lambda i: (-round(scores[i], 9), i))[:5]
        hits += len(set(best) & {i for i, _ in found})
        assert len(found) == 5 and np.allclose([s for _, s in found], scores[[i for i, _ in found]])
    assert hits >= 0.9 * 5 * len(got)
    few = neighbours.nearest_neighbours(df.where("vec_id < 4"), F.col("vec_id") == 0, nearest=5)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2, 3]
    assert neighbours.nearest_neighbours(df.where("false"), F.lit(True)).count() == 0


def test_repeated_rows_do_not_displace_neighbours(spark):
    vectors = np.random.default_rng(11).normal(size=(30, 8))
    vectors[1] = 3 * vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows + [rows[1]] * 20, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, F.col("vec_id") == 0, nearest=20).orderBy("rank").collect()
    scores = vectors[1:] @ vectors[0]
    assert len(got) == 20 and got[0].vec_id == 1 and len({r.vec_id for r in got}) == 20
    assert np.allclose([r.score for r in got], sorted(scores, reverse=True)[:20])


def test_nearest_of_equal_scores_go_by_place():
    scores = np.random.default_rng(13).integers(0, 6, (40, 300)).astype(float)
    scores[:, ::7] = -np.inf
    for width in (3, 20, 80, 81, 300):
        rows, places = neighbours._top(scores[:, :width], 20)
        for i, row in enumerate(scores[:, :width]):
            assert sorted(places[rows == i]) == sorted(np.argsort(-row, kind="stable")[:20])


def test_far_pairs_are_dropped_before_the_shuffle(spark):
    rows = [(bucket, i, [float(i), 1.0]) for bucket in (0, 1) for i in range(9)]
    asked, vectors = (spark.createDataFrame(x, "bucket int, vec_id long, vector array<double>") for x in (rows[1:3] + rows[10:12], rows))
    found = neighbours._search(asked, vectors, 3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    ranked, shuffled = plan.index("Partial"), plan.index("hashpartitioning(query_id")
    assert shuffled < ranked < plan.index("FlatMapCoGroupsInArrow")
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found.collect()) == [(1, 1, 8), (1, 2, 7), (1, 3, 6), (2, 1, 8), (2, 2, 7), (2, 3, 6)]


def test_documents_with_repeated_or_null_ids(spark, tmp_path):
    rng = random.Random(12)
    a, b, c, d, e, item = (" ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(40)) for _ in range(6))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (3, c), (None, d), (None, d), (None, e), (4, e)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (2, b), (3, c), (None, d), (4, e)])
    save(spark.createDataFrame([(1, item)], "item_id long, text string"), tmp_path, "benchmark")
    rows = [(1, a), (1, item), (None, item), (None, b)]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (None, b)])


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(10)
    words = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(3000)]
    clean = [" ".join(rng.choices(words, k=80)) for _ in range(60)]
    item = " ".join(rng.choices(words, k=20))
    texts = clean + [clean[0], clean[1] + " ", None, "123", f"{item} {clean[2][:100]}"]
    folder = save(documents(spark, texts, sources=["a"]), tmp_path, "documents")
    save(spark.createDataFrame([(1, item)], "item_id long, text string"), tmp_path, "benchmark")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.text for r in rows) == sorted(clean)
    assert {r.shard for r in rows} <= set(range(40))


def test_pipeline_keeps_further_columns(spark, tmp_path):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(3000)]
    names = ["target", "source_size", "size", "score", "epoch", "epochs", "key_id", "key_hash", "bundle", "own_shard", "row", "lang_pred"]
    docs = documents(spark, [" ".join(rng.choices(words, k=80)) for _ in range(40)], sources=["a"])
    docs = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    save(spark.createDataFrame([(1, "unseen item")], "item_id long, text string"), tmp_path, "benchmark")
    rows = corpus_pipeline.run(spark, save(docs, tmp_path, "documents")).collect()
    assert len(rows) == 40
    for r in rows:
        assert all(r["original_size" if name == "size" else name] == f"{name}{r.doc_id}" for name in names)
        assert r.size == len(r.text) + 16


def test_pipeline_of_no_documents(spark, tmp_path):
    save(documents(spark, []), tmp_path, "documents")
    save(spark.createDataFrame([], "item_id long, text string"), tmp_path, "benchmark")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
