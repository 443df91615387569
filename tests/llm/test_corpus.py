"""Corpus operators against brute force, exact round trips and held-out labels. All texts are made up for the tests."""

import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearth.llm import decontaminate, licences, mixing, near_duplicates, neighbours, quality, repeats, sharding, toxicity, warc

DOCS = "doc_id long, text string, source string, score double"


def sentence(rng, n, words="river stone cloud lamp green walk seven paper north quiet bread wheel".split()):
    return " ".join(rng.choice(words) + str(rng.randrange(300)) for _ in range(n))


def documents(spark, texts, sources=("a", "b", None)):
    # A column named like a result must not disturb the operators.
    return spark.createDataFrame([(i, t, sources[i % len(sources)], 0.5) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [sentence(rng, rng.randrange(3, 120)) for _ in range(60)]
    shared = sentence(rng, 40)
    odd = [None, "", " ", "é", "x" * 150, "x" * 400, base[3], base[3], base[5] + " end", shared, base[7] + shared, shared + base[8] + shared, "ab" * 3000]
    return base + odd


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (repeats.remove_repeats(docs), mixing.mix_sources(docs), sharding.shard_documents(docs), near_duplicates.near_duplicates(docs),
                   decontaminate.find_leaks(docs, benchmark)):
        assert result.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, F.lit(True)).count() == 0


def test_repeats_equal_brute_force(spark, texts):
    want, seen = {}, set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            window = data[s:s + 100]
            if window in seen:
                gone[s:s + 100] = True
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert got == want and any(w[1] for w in want.values())


def test_hot_names_are_split_without_changing_results(spark, texts, monkeypatch):
    docs = documents(spark, texts)
    plain = sorted(map(tuple, repeats.remove_repeats(docs).collect()))
    monkeypatch.setattr(repeats, "TOGETHER", 1)
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect())) == plain


def test_passage_of_many_documents_is_not_sorted_in_one_task(spark, monkeypatch):
    rng = random.Random(6)
    passage = sentence(rng, 60)
    docs = documents(spark, [sentence(rng, 20) + passage + sentence(rng, 20) for _ in range(40)])
    plain = sorted(map(tuple, repeats.remove_repeats(docs).collect()))
    match = repeats._match_suffixes

    def watched(length):
        inner = match(length)

        def check(batches):
            batches = list(batches)
            names = [name for batch in batches for name in batch.column("name").to_pylist()]
            assert max(map(names.count, names), default=0) <= 10
            yield from inner(iter(batches))
        return check

    monkeypatch.setattr(repeats, "TOGETHER", 10)
    monkeypatch.setattr(repeats, "_match_suffixes", watched)
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect())) == plain and sum(row[2] > 0 for row in plain) == 39


def test_only_suffixes_that_share_their_first_bytes_are_sorted(monkeypatch):
    rng = np.random.default_rng(3)
    alone, passage = ([rng.integers(0, 256, n, np.uint8).tobytes() for _ in range(30)] for n in (180, 120))
    # Passage 0 comes twice in document 5 and once in one without an id. Row 7 is repeated in full.
    rows = [(5, 1, 0, passage[0]), (5, 1, 400, passage[0] + b"x"), (repeats.NO_ID, 2, 3, b"y" + passage[0]), (7, 3, 9, passage[1]), (7, 3, 9, passage[1])]
    rows += [(100 + i, 0, 0, text) for i, text in enumerate(alone)]
    doc, mark, start, data = zip(*rows)
    batch = pa.RecordBatch.from_arrays([pa.array([1] * len(rows), pa.int64()), pa.array(doc, pa.int64()), pa.array(mark, pa.int32()), pa.array(start, pa.int32()),
                                        pa.array(data, pa.binary())], ["name", "doc", "mark", "start", "bytes"])
    sizes, match = [], repeats.earlier_matches
    monkeypatch.setattr(repeats, "earlier_matches", lambda data, suffixes, *rest: sizes.append(len(suffixes)) or match(data, suffixes, *rest))
    found = pa.Table.from_batches(repeats._match_suffixes(100)(iter([batch]))).to_pylist()
    assert [tuple(row.values()) for row in found] == [(5, 1, 400, 21), (repeats.NO_ID, 2, 4, 21)]
    assert sizes == [5 * 21]


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, None), (3, "http://c.example/\r\nx", "<p>é</p>"), (4, "u", ""), (None, "v", "<p>é</p>"), (5, "w", "y" * 100_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, str(tmp_path / "w"))
    rows = warc.read_archives(spark, str(tmp_path / "w"), range_bytes=97).collect()
    got = sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows)
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    refers = {2: None, 3: 1, 4: 2, 0: 1}
    want = sorted((i or 0, len((h or "").encode()), digest(h), "revisit" if refers.get(i or 0) else "response", refers.get(i or 0)) for i, _, h in pages)
    assert got == want


def test_scan_passes_over_false_magic_and_damage():
    import io
    record = warc.encode_record(7, "u", b"data", None, False, "1970-01-01T00:00:00Z")
    data = b"\x1f\x8b\x08junk" + record + record[:30] + record
    found = [warc.decode_record(r)[0] for _, r in warc.scan_range(io.BytesIO(data), 0, len(data))]
    assert found == [7, 7]


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    docs = documents(spark, [sentence(rng, rng.randrange(1, 60)) for _ in range(600)] + [None, ""], ("a", "b", "b", "b", None))
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 602 and all(r.taken <= 3 * r.size for r in rows)
    of = {}
    for r in rows:
        size, target, taken = of.get(r.source, (0, r.target, 0))
        of[r.source] = (size + r.size, target, taken + r.taken)
    total = sum(s for s, _, _ in of.values())
    assert of["a"][1] == 3 * of["a"][0]  # its share is larger, so it stops at three epochs
    rest = total - of["a"][1]
    assert of["b"][1] == pytest.approx(rest * 2 / 3) and of[None][1] == pytest.approx(rest / 3)
    assert all(abs(taken - target) <= 60 for _, target, taken in of.values())
    assert sorted((r.doc_id, r.taken) for r in mixing.mix_sources(docs.repartition(7)).collect()) == sorted((r.doc_id, r.taken) for r in rows)


def test_shards_are_balanced_and_gapless(spark, texts):
    rows = sharding.shard_documents(documents(spark, texts), shards=5, points=8).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(rows) == len(texts)


def test_one_more_shard_moves_few_documents(spark):
    docs = documents(spark, [str(i) for i in range(8000)])
    before, after = ({r.doc_id: r.shard for r in sharding.shard_documents(docs, n).collect()} for n in (16, 17))
    moved = [i for i in before if before[i] != after[i]]
    # At least a seventeenth has to move.
    assert len(moved) < 0.1 * len(before)
    assert sum(after[i] < 16 for i in moved) < 0.04 * len(before)


def test_overflow_moves_clockwise():
    runs = sharding.plan_overflow([0, 1, 2, 0], [7, 1, 1, 0], 3)
    assert sorted((r["point"], r["first"], r["last"], r["shard"]) for r in runs) == [(0, 0, 2, 0), (0, 3, 4, 1), (0, 5, 6, 2), (1, 0, 0, 1), (2, 0, 0, 2)]


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 16))
    vectors[40:80] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0])]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10).collect()
    hits = 0
    for q in range(0, 900, 20):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:10]
        mine = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        assert len(mine) == 10
        hits += len(set(best) & set(mine))
        if q == 40:
            assert mine == best  # equal vectors, by smaller id
    assert hits >= 0.9 * 450 and {r.query_id for r in found} == set(range(0, 900, 20))


@pytest.mark.parametrize("column", ["quality", "toxic"])
def test_held_out_accuracy(spark, data_dir, column):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels"))
    aside = quality.held_out(F.col("doc_id"), 3, 1)
    known = labels.where(~aside).select("doc_id", F.col(column).alias("label"))
    scores = (quality.score_quality(docs, quality.learn_quality(docs, known)) if column == "quality"
              else toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, known)))
    rows = scores.join(labels, "doc_id").where(aside).select("score", column).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum((r.score >= 0.5) == bool(r[column]) for r in rows) >= 0.93 * len(rows)


def test_clauses_are_read_by_the_grammar():
    grammar = toxicity.ToxicityGrammar({"idiot": 5.0})
    read = lambda clause: [r for r, _ in grammar.read(clause)]
    assert read("you are an idiot") == ["attack"] and read("what an idiot") == ["insult"]
    assert read("he is not an idiot") == ["denied insult"] and read("the man said idiot") == ["reported insult"]
    assert read("burn the wood") == [] and read("i will kill") == []
    scores = grammar.score(pa.array(["you are an idiot.", "what a day.", "", None]))
    assert scores[0] > scores[1] == scores[2] == scores[3]


def test_licence_families(spark):
    docs = documents(spark, ["Some text.\nLicensed under the Apache License, Version 2.0.\nMore", "This software is released under the MIT license", "No notice here", None,
                             "Work under CC BY-NC 4.0", "Licensed under the Blue Harbour Reading License."])
    found = {(r.doc_id, r.paragraph): (r.family, r.confirmed) for r in licences.scan_licences(docs).collect()}
    assert found[0, 1] == ("Apache-2.0", True) and found[1, 0][0] == "MIT" and found[4, 0][0] == "CC-BY-NC"
    assert found[5, 0] == (licences.UNKNOWN, False) and {d for d, _ in found} == {0, 1, 4, 5}


def test_every_training_notice_is_read(spark):
    notices = [r.text for r in licences.notices(spark).select("text").distinct().collect()]
    found = {r.doc_id for r in licences.scan_licences(documents(spark, [*notices, "Nothing of the kind."])).collect()}
    assert [n for i, n in enumerate(notices) if i not in found] == [] and len(notices) not in found


def test_leaks_are_found(spark):
    rng = random.Random(8)
    items = [sentence(rng, 40) for _ in range(12)]
    plain = [sentence(rng, 200) for _ in range(40)]
    reworded = " ".join(w if i % 5 else "other" for i, w in enumerate(items[1].split()))
    docs = documents(spark, [*plain, plain[0] + " " + items[0] + " " + plain[1], reworded.upper(), None, ""])
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()) == [(40, 0), (41, 1)]


def test_reworded_leaks_are_found_at_any_offset(spark):
    rng = random.Random(9)
    items = [sentence(rng, n) for n in (59, 64, 96, 40, 18)]
    texts = []
    for offset in range(64):
        words = items[offset % 5].split()
        # 50 to 75 % of the words stay, the last eight among them, which stand for the answer.
        left = -(-len(words) * rng.randrange(50, 76) // 100) - 8
        kept = {*rng.sample(range(len(words) - 8), left), *range(len(words) - 8, len(words))}
        texts.append(" ".join([sentence(rng, offset), *(w if i in kept else "other" for i, w in enumerate(words)), sentence(rng, 70)]))
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(i, i % 5) for i in range(64)}


def test_longest_common_subsequence():
    rng = np.random.default_rng(0)
    for _ in range(50):
        a, b = rng.integers(1, 6, rng.integers(1, 20)), rng.integers(1, 6, rng.integers(0, 25))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert decontaminate.common_words(a, b) == table[-1, -1]


def test_near_duplicates_are_grouped(spark):
    rng = random.Random(3)
    base = [sentence(rng, 200) for _ in range(20)]
    edited = [" ".join("changed" if i == 90 + k else w for i, w in enumerate(base[0].split())) for k in range(5)]
    docs = documents(spark, [*base, *edited, base[4], None, "", "two words", "two words"])
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert all(groups[i] == i for i in range(20))
    assert [groups[i] for i in range(20, 30)] == [0] * 5 + [4, 26, 26, 28, 28]


def test_wanted_texts_are_found_without_moving_the_others(spark):
    docs = spark.range(-2000, 3000).selectExpr("nullif(id, 7) AS id", "concat('text ', id) AS text")
    ids = spark.range(-2000, 3000, 10).unionByName(spark.range(0, 100, 10))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = near_duplicates.holding(docs, ids)
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = [tuple(r) for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {(i, f"text {i}") for i in range(-2000, 3000, 10)} <= set(rows)
    assert len(rows) == len(set(rows)) < 520


def test_all_texts_of_one_id_are_one_group(spark):
    rng = random.Random(7)
    base = [sentence(rng, 50) for _ in range(5)]
    docs = spark.createDataFrame([*enumerate(base), *((10, text) for text in base[:4])], "doc_id long, text string")
    groups = {(r.doc_id, r.group_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert groups == {(0, 0), (1, 0), (2, 0), (3, 0), (10, 0), (4, 4)}


def test_samples_match_as_often_as_weighted_jaccard():
    rng = random.Random(5)
    words = sentence(rng, 400).split()
    one, other = " ".join(words[:350]), " ".join(words[50:])
    found = near_duplicates.shingle_counts(pa.array([one, other]))
    weights = np.random.default_rng(1).uniform(1, 6, near_duplicates.COUNTERS).astype(np.float32)
    a, b = near_duplicates.WeightedSampler(weights, 4000).sample(*found)
    packed = found[0] << np.uint64(12) | found[1].astype(np.uint64)
    exact = near_duplicates.weighted_jaccard(packed[:found[2][1]], packed[found[2][1]:], weights)
    assert abs((a == b).mean() - exact) < 0.04


def test_blocks_are_compared_as_pairs_are():
    rng = random.Random(8)
    base = sentence(rng, 60).split()
    found, counts, bounds = near_duplicates.shingle_counts(pa.array([" ".join(base[rng.randrange(20):rng.randrange(30, 60)] * (1 + i % 2)) for i in range(15)] + ["one"]))
    weights = np.random.default_rng(2).uniform(1, 6, near_duplicates.COUNTERS).astype(np.float32)
    packed = [found[a:b] << np.uint64(12) | counts[a:b].astype(np.uint64) for a, b in zip(bounds, bounds[1:])]
    sides = packed[:9], packed[5:]
    got = np.array(list(near_duplicates.similarities(*([t.tobytes() for t in side] + [b""] for side in sides), weights)))
    want = [[near_duplicates.weighted_jaccard(one, other, weights) for other in sides[1]] for one in sides[0]]
    np.testing.assert_allclose(got[:-1, :-1], want)
    assert not got[-1].any() and not got[:, -1].any()


def test_chains_are_one_group(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(30)] + [(51, 50)], "id long, typical long")
    assert {r.id: r.group for r in near_duplicates.connected(links).collect()} == {**{i: 0 for i in range(31)}, 50: 50, 51: 50}


def test_groups_of_a_bucket_are_joined_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TOGETHER", 7)
    rng = random.Random(6)
    base = [sentence(rng, 150).split() for _ in range(12)]
    texts = []
    for i in range(72):
        words = list(base[i % 12])
        for _ in range(i % 5):
            words[rng.randrange(150)] = "changed"
        texts.append(" ".join(words))
    weights = np.ones(near_duplicates.COUNTERS, np.float32)
    found, counts, bounds = near_duplicates.shingle_counts(pa.array(texts))
    samples = near_duplicates.WeightedSampler(weights).sample(found, counts, bounds)
    marks = (near_duplicates.mix(samples.view(np.uint32).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)).astype(np.uint8)
    banded = spark.createDataFrame([(i // 36, i, bytearray(m.tobytes()), 36) for i, m in enumerate(marks)], "key long, id long, marks binary, size long")
    groups = spark.createDataFrame([(i, i % 12) for i in range(36) if i % 12 < 2], "id long, group long")
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    links = near_duplicates.links_across_groups(banded, groups, docs, spark.sparkContext.broadcast(weights), 0.8).collect()

    packed = [found[a:b] << np.uint64(12) | counts[a:b].astype(np.uint64) for a, b in zip(bounds, bounds[1:])]
    similar = [(i, j) for i in range(72) for j in range(i) if i // 36 == j // 36 and near_duplicates.weighted_jaccard(packed[i], packed[j], weights) >= 0.8]
    assert {(max(r), min(r)) for r in links} <= set(similar)

    def parts(edges):
        of = {i: i for i in range(72)}
        for i, j in [*edges, *((i, i % 12) for i in range(36) if i % 12 < 2)]:
            of = {k: of[i] if v == of[j] else v for k, v in of.items()}
        return {frozenset(k for k, v in of.items() if v == g) for g in set(of.values())}

    assert parts(map(tuple, links)) == parts(similar) and len(links) > 20
