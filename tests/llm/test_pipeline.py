"""The corpus pipeline on rows with known fates. All texts are made up for the test."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    words = "river stone cloud lamp green walk seven paper north quiet bread wheel".split()
    return " ".join(" ".join(rng.choice(words) + str(rng.randrange(900)) for _ in range(8)).capitalize() + "." for _ in range(n // 8))


def test_each_stage_drops_what_it_should(spark, tmp_path):
    rng = random.Random(8)
    item = prose(rng, 48)
    good = [prose(rng, 80) for _ in range(80)]
    junk = ["".join(rng.choice("$#|%&=*~ ") for _ in range(600)) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(good)] + [(100 + i, t) for i, t in enumerate(junk)]
    rows += [(5, good[5])] * 3 + [(200, good[6]), (None, good[7]), (None, good[7])]
    new, leaked = prose(rng, 80), prose(rng, 40) + " " + item
    rows += [(None, new)] * 4 + [(None, leaked), (201, prose(rng, 40) + " " + item), (202, None), (203, "")]
    docs = spark.createDataFrame([(i, t, "en", "ab"[k % 2], len(t or "")) for k, (i, t) in enumerate(rows)], DOCS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, 0) for i in range(0, 80, 2)] + [(100 + i, 0, 0) for i in range(0, 30, 2)]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")
    root = str(tmp_path)
    stages = dict(corpus_pipeline.STAGES)

    kept = stages["quality"](spark, docs, root)
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} - {None, ""} == set(good) | {new, leaked, rows[-3][1]}
    single = stages["near duplicates"](spark, docs, root)
    texts = [r.text for r in single.where("text != ''").collect()]
    assert single.columns == docs.columns and sorted(texts) == sorted(set(good) | set(junk) | {new, leaked, rows[-3][1]})
    assert {r.doc_id for r in single.where(single.text.isin(good[5:8])).collect()} == {5, 6, 7}
    clean = stages["decontamination"](spark, docs, root)
    assert clean.columns == docs.columns and sorted(r.text or "" for r in clean.collect()) == sorted(t or "" for _, t in rows if item not in (t or ""))
    placed = corpus_pipeline.run(spark, root)
    assert {r.text for r in placed.collect()} <= set(good) | {new, None, ""} and {"shard", "slot"} <= set(placed.columns)


def test_empty_tables(spark, tmp_path):
    for name, schema in (("documents", DOCS), ("benchmark", "item_id long, text string"), ("labels", "doc_id long, quality long, toxic long")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
