"""Draws the documents whose words are spread most like those of a target corpus.

Every run of words is a feature, hashed into a fixed number of buckets. Buckets
that are more common in the target than in the documents gain weight; a document
weighs the mean gain of its features. Gumbel noise added to the weights turns the
highest scores into a weighted draw without replacement.

Features are found by scanning: all that separates words becomes one space, and
an overlapping regular expression then yields each run of words as one span. Texts
are scanned once; the buckets of each are written to the shared checkpoint folder
and read again to weigh them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.session import checkpoint_root, fresh_dir

BUCKETS = 10000
#: ASCII capitals as small letters; digits, letters and multi-byte characters as they are; all else a space.
_PLAIN = bytes(b + 32 if 65 <= b < 91 else b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else 32 for b in range(256))
_GAPS = regex.compile(rb" +")


def span_patterns(longest: int) -> list[regex.Pattern]:
    """Patterns for runs of 1 to ``longest`` words between single spaces; overlapping matches begin at every word."""
    return [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % more) for more in range(longest)]


def feature_buckets(text: str | None, patterns: list[regex.Pattern], buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each of its features."""
    plain = _GAPS.sub(b" ", (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN))
    found = [np.fromiter((crc32(m[0]) for m in p.finditer(plain, overlapped=True)), np.int64) for p in patterns]
    return len(found[0]), np.concatenate(found) % buckets


def _scan(texts: DataFrame, key: str, longest: int, buckets: int) -> DataFrame:
    patterns = span_patterns(longest)
    schema = pa.schema([("key", pa.int64()), ("n_words", pa.int64()), ("buckets", pa.binary())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, words, found, size = [], [], [], 0
            for id_, text in zip(batch.column("key"), batch.column("text")):
                n, hit = feature_buckets(text.as_py(), patterns, buckets)
                keys.append(id_.as_py())
                words.append(n)
                found.append(hit.astype(np.uint32).tobytes())
                size += len(found[-1])
                if size > 1 << 25:
                    yield pa.record_batch([keys, words, found], schema=schema)
                    keys, words, found, size = [], [], [], 0
            if keys:
                yield pa.record_batch([keys, words, found], schema=schema)

    return texts.select(F.col(key).cast("long").alias("key"), "text").mapInArrow(scan, "key long, n_words long, buckets binary")


def bucket_counts(scanned: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for hits in batch.column("buckets"):
                total += np.bincount(np.frombuffer(hits.as_buffer(), np.uint32), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    rows = scanned.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log of how much more common each bucket is in the target, with one more feature in every bucket."""
    of, wanted, n = float(documents.sum()), float(target.sum()), len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * (of + n) / ((s + 1) * (wanted + n)))) for s, t in zip(documents.tolist(), target.tolist())])


def _weigh(scanned: DataFrame, gains: np.ndarray) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, weights = [], []
            for hits in batch.column("buckets"):
                found = np.frombuffer(hits.as_buffer(), np.uint32)
                features.append(len(found))
                weights.append(int(gains[found].sum()) // len(found) if len(found) else 0)
            yield pa.record_batch([batch.column("key"), batch.column("n_words"), pa.array(features, pa.int64()), pa.array(weights, pa.int64())],
                                  ["doc_id", "n_words", "n_features", "weight"])

    return scanned.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _top_ranks(rows: DataFrame, wanted: int) -> DataFrame:
    """Adds ``rank`` to the ``wanted`` rows of highest score, ties to the smaller id; all others get null.

    Scores are whole numbers within a few ten thousand of zero, so the table of
    how many rows have each score stays small whatever the number of documents.
    """
    order = Window.orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    above = rows.where("fit").groupBy(F.col("score").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    above = above.select("at", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("above")).where(F.col("above") < wanted)
    rows = rows.join(F.broadcast(above), F.col("fit") & (F.col("score") == F.col("at")), "left")
    near = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last(), "n_features", "weight")
    drawn = rows.where("above is not null").withColumn("rank", F.col("above") + F.row_number().over(near))
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return drawn.unionByName(rows.where("above is null").withColumn("rank", F.lit(None).cast("long")))


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20,
                     buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Weighs all of ``docs`` (doc_id, text) by likeness to ``target`` (text) and draws ``percent`` of those with ``least_words``.

    One row per document: ``doc_id, n_features, weight, score, rank``; ``rank`` is
    null for documents not drawn. Null and empty texts have no features and weigh
    0, and so do all documents if the target is empty and none has words. The noise
    depends on the id alone, so reruns agree and rows that repeat an id share it;
    null ids share one value too. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = fresh_dir(checkpoint_root(spark), "features")
    _scan(docs, "doc_id", longest, buckets).write.parquet(path)
    scanned = spark.read.parquet(path)
    wanted = bucket_counts(_scan(target.select(F.lit(0).alias("key"), "text"), "key", longest, buckets), buckets)
    rows = _weigh(scanned, bucket_gains(bucket_counts(scanned, buckets), wanted))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    rows = rows.select("doc_id", "n_features", "weight", score.alias("score"), (F.col("n_words") >= least_words).alias("fit"))
    fit = scanned.where(F.col("n_words") >= least_words).count()
    return _top_ranks(rows, percent * fit // 100).select("doc_id", "n_features", "weight", "score", "rank")
