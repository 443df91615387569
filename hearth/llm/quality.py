"""Scores text quality by the votes of similar labelled documents.

A document becomes a vector of terms: short sequences of character classes
(which tell prose from tables, shouting and symbol noise in any language) and
how its words repeat. A latent-semantic space, the leading singular vectors of
the labelled documents' TF-IDF matrix, reduces it to a few dimensions. The
labelled vectors are broadcast; every document is compared with all of them in
blocks, and the labels of the nearest vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.text import PIECE, mix, pieces, strings, words
from hearth.session import checkpoint_root, fresh_dir

#: Most labelled documents that the classifier keeps; a fixed bound on what is broadcast.
KNOWN = 6000
DIMENSIONS = 48
VOTERS = 15
#: Hashed sequences of character classes, and how often a word is the one 1, 2 or 3 before it.
GRAMS = 2048
TERMS = GRAMS + 3
GRAM = 4

#: Classes of bytes: lower case (with multi-byte letters), upper case, digits, spaces, line ends; other signs stand for themselves.
_CLASSES = np.array([1 if chr(b).islower() or b >= 128 else 2 if chr(b).isupper() else 3 if chr(b).isdigit() else 4 if b in (9, 32)
                     else 5 if b in (10, 13) else b for b in range(256)], np.uint64)


def term_counts(column: pa.Array) -> np.ndarray:
    """Counts of hashed terms for each text of an Arrow column."""
    data, offsets = strings(column)
    texts = len(offsets) - 1
    out = np.zeros((texts, TERMS), np.float32)
    for at in range(0, len(data), PIECE):
        block = data[at:at + PIECE + GRAM - 1]
        n = len(block) - GRAM + 1
        if n <= 0:
            break
        codes, gram = _CLASSES[block], np.zeros(n, np.uint64)
        for j in range(GRAM):
            gram = gram * np.uint64(256) + codes[j:j + n]
        first = np.searchsorted(offsets, at, "right") - 1
        text = np.repeat(np.arange(first, texts), np.diff(np.clip(offsets[first:], at, at + n)))
        last = int(text[-1]) + 1
        cell = (text - first) * GRAMS + (mix(gram) & np.uint64(GRAMS - 1)).astype(np.int64)
        out[first:last, :GRAMS] += np.bincount(cell, minlength=(last - first) * GRAMS).reshape(-1, GRAMS)
    hashes, _, _, begins = words(data, offsets)
    if len(hashes):
        text = np.repeat(np.arange(texts), np.diff(begins))
        for slot, gap in enumerate((1, 2, 3)):
            again = (hashes[gap:] == hashes[:-gap]) & (text[gap:] == text[:-gap])
            out[:, GRAMS + slot] = np.bincount(text[gap:][again], minlength=texts)
    return out


@dataclass
class LatentVotes:
    """Term weights, the basis of a latent-semantic space, and the labelled documents' vectors in it."""

    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def _unit(matrix: np.ndarray) -> np.ndarray:
        return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)

    @classmethod
    def _weigh(cls, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return cls._unit(np.sqrt(share) * weights)

    def score(self, counts: np.ndarray, voters: int = VOTERS) -> np.ndarray:
        """Share of label 1 in the votes of the nearest; texts without terms get the share among all."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        out = np.full(len(counts), float(self.labels.mean()))
        for at in range(0, len(counts), 512):
            block = counts[at:at + 512]
            near = self._unit(self._weigh(block, self.weights) @ self.basis) @ self.vectors.T
            k = min(voters, near.shape[1])
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            vote = np.maximum(np.take_along_axis(near, best, 1), 0) ** 8
            told = (vote * self.labels[best]).sum(axis=1) / np.maximum(vote.sum(axis=1), 1e-12)
            some = (block.sum(axis=1) > 0) & (vote.sum(axis=1) > 0)
            out[at:at + 512][some] = told[some]
        return np.clip(out, 0, 1)


def _total(known: DataFrame, make: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``make(counts)`` over all labelled documents; each task adds up its own and sends one array."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [make(_counts(batch)) for batch in batches if batch.num_rows]
        if parts:
            total = np.sum(parts, axis=0, dtype=np.float64)
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary()), [list(total.shape)]], ["part", "shape"])

    rows = known.mapInArrow(add, "part binary, shape array<long>").toArrow().to_pylist()
    return np.sum([np.frombuffer(r["part"]).reshape(r["shape"]) for r in rows], axis=0)


def _counts(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.float32).reshape(-1, TERMS)


def learn_quality(docs: DataFrame, labels: DataFrame, known: int = KNOWN, dimensions: int = DIMENSIONS) -> LatentVotes:
    """Fits the classifier on at most ``known`` rows of ``labels`` (doc_id, label 0 or 1), the first by a hash of their id.

    The labelled documents' term counts stay on the executors, in the shared
    checkpoint folder. Only sums over them and their latent vectors reach the driver.
    """
    spark = docs.sparkSession
    chosen = labels.where(F.col("label").isin(0, 1)).select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                counts = term_counts(piece.column("text"))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("label"), pa.array([c.tobytes() for c in counts], pa.binary())],
                                                 ["doc_id", "label", "counts"])

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"), "text")
    path = fresh_dir(checkpoint_root(spark), "labelled")
    # A few thousand rows make a few tasks of some megabytes each.
    found.mapInArrow(count, "doc_id long, label int, counts binary").limit(2 * known).repartition(8, "doc_id").write.parquet(path)
    rows = spark.read.parquet(path)
    size = rows.count()
    if not size:
        return LatentVotes(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32))
    weights = (np.log((1 + size) / (1 + _total(rows, lambda c: (c > 0).sum(axis=0)))) + 1).astype(np.float32)

    # Randomised range finder with two power steps.
    basis = np.random.default_rng(3).normal(size=(TERMS, min(dimensions + 10, size, TERMS))).astype(np.float32)
    for _ in range(3):
        def product(counts: np.ndarray, basis: np.ndarray = basis) -> np.ndarray:
            matrix = LatentVotes._weigh(counts, weights)
            return matrix.T @ (matrix @ basis)
        basis = np.linalg.qr(_total(rows, product))[0].astype(np.float32)

    def squares(counts: np.ndarray) -> np.ndarray:
        latent = LatentVotes._weigh(counts, weights) @ basis
        return latent.T @ latent

    _, turn = np.linalg.eigh(_total(rows, squares))
    basis = basis @ turn[:, ::-1][:, :dimensions].astype(np.float32)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = LatentVotes._unit(LatentVotes._weigh(_counts(batch), weights) @ basis)
            yield pa.record_batch([batch.column("doc_id"), batch.column("label"), pa.array([v.tobytes() for v in vectors], pa.binary())], ["doc_id", "label", "vector"])

    latent = rows.mapInArrow(place, "doc_id long, label int, vector binary").toArrow().sort_by("doc_id")
    vectors = np.frombuffer(b"".join(latent.column("vector").to_pylist()), np.float32).reshape(latent.num_rows, -1)
    return LatentVotes(weights, basis, vectors, latent.column("label").to_numpy().astype(np.float32))


def quality_of(text: Column, model: LatentVotes) -> Column:
    """Score of a text from 0 to 1; null and empty texts score the share of label 1 among the labelled documents."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([shared.value.score(term_counts(p.column("text"))) for p in pieces(batch, "text", 1 << 20)] or [[]]), pa.float64())

    return score(text)


def score_quality(docs: DataFrame, model: LatentVotes) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, from its text alone.

    Equal texts score the same, and rows that repeat an id are each scored. If
    nothing was labelled, all scores are 0.5.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), quality_of(F.col("text"), model).alias("score"))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for ids whose checksum, as text, leaves ``fold`` when divided by ``folds``; a null id is never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
