"""Jobs of the corpus operators over a folder of tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import decontaminate, importance, language_model, licences, mixing, near_duplicates, neighbours, quality, repeats, sharding, toxicity, warc
from hearth.session import checkpoint_root, fresh_dir
from hearth.sources.tables import read_table


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages as WARC records and reads the archives back."""
    path = fresh_dir(checkpoint_root(spark), "archives")
    warc.write_archives(read_table(spark, root, "pages"), path)
    return warc.read_archives(spark, path)


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once text that repeats earlier text is gone."""
    return repeats.remove_repeats(read_table(spark, root, "documents")).drop("kept")


def _scored(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    return scores.select("doc_id", quality.held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _training_labels(spark: SparkSession, root: str, label: str, folds: int, fold: int) -> DataFrame:
    labels = read_table(spark, root, "labels")
    return labels.where(~quality.held_out(F.col("doc_id"), folds, fold)).select("doc_id", F.col(label).alias("label"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    docs = read_table(spark, root, "documents")
    grammar = toxicity.learn_toxicity(docs, _training_labels(spark, root, "toxic", 5, 0))
    return _scored(toxicity.score_toxicity(docs, grammar), 5, 0)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    return mixing.mix_sources(read_table(spark, root, "documents")).drop("row")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Places every document in one of 16 training shards."""
    return sharding.shard_documents(read_table(spark, root, "documents")).drop("row")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out from learning."""
    docs = read_table(spark, root, "documents")
    model = quality.learn_quality(docs, _training_labels(spark, root, "quality", 3, 1))
    return _scored(quality.score_quality(docs, model), 3, 1)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents, with their licence family."""
    return licences.scan_licences(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontaminate.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def target_like_draw(spark: SparkSession, root: str) -> DataFrame:
    """Draws the tenth of the documents whose words are spread most like the benchmark's."""
    return importance.draw_like_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under a language model; a tenth of the documents is held out from learning."""
    apart = quality.held_out(F.col("doc_id"), 10, 0)
    scores = language_model.score_texts(read_table(spark, root, "documents"), ~apart)
    return scores.select("doc_id", apart.alias("held_out"), *scores.columns[1:])
