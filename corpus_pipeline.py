"""Turns raw documents into a sharded training corpus.

Each stage takes ``(spark, docs, root)``, reads labels or the benchmark from
``root`` where it needs them, and returns the documents it keeps. Every stage's
result is written before the next one starts, so a lost executor costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import decontaminate, mixing, near_duplicates, quality, sharding
from hearth.session import checkpoint_root, fresh_dir
from hearth.sources.tables import read_table


#: Keys made for rows without an id lie above this number, so that documents with an id come first.
UNNAMED = 1 << 62


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds ``_key``: the id, or for rows without one a number made from the text."""
    made = F.lit(UNNAMED) + F.pmod(F.xxhash64("text"), F.lit(UNNAMED - 1))
    return docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), made))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    return docs.join(keys.select(F.col("doc_id").alias("_dropped")).distinct(), F.col("_key") == F.col("_dropped"), "left_anti")


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; it learns from those of ``docs`` that have a label."""
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.learn_quality(docs, labels)
    return docs.where(quality.quality_of(F.col("text"), model) >= 0.5)


def keep_first_of_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document from each group of near duplicates: the one of smallest id, or any if none has an id.

    Rows that share an id are one document, of which the first row by text stays.
    """
    keyed = _keyed(docs)
    groups = near_duplicates.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    # Most documents are neither dropped nor repeated and need no row here.
    listed = groups.groupBy(F.col("doc_id").alias("_listed")).agg(F.max(F.col("doc_id") != F.col("group_id")).alias("_gone"), F.count(F.lit(1)).alias("_n"))
    # Once the list is written, Spark knows its size and sends it to the documents if it is small.
    path = fresh_dir(checkpoint_root(spark), "duplicates")
    listed.where("_gone or _n > 1").write.parquet(path)
    marked = keyed.join(spark.read.parquet(path), F.col("_key") == F.col("_listed"), "left")
    columns = [F.col(c) for c in docs.columns]
    first = marked.where("not _gone").groupBy("_key").agg(F.min_by(F.struct(*columns), F.struct("text", *columns)).alias("row"))
    return marked.where("_listed is null").select(*columns).unionByName(first.select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    keyed = _keyed(docs)
    leaks = decontaminate.find_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, root, "benchmark"))
    return _without(keyed, leaks).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its weight; a document taken twice has two rows."""
    mixed = mixing.mix_sources(docs).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with the training shard and the slot of each."""
    placed = ["shard", "slot"]
    return sharding.shard_documents(docs).select(*[F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in placed], *placed)


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_first_of_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root``; the results stay in a new folder beside the checkpoints."""
    docs = read_table(spark, root, "documents")
    folder = fresh_dir(checkpoint_root(spark), "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
