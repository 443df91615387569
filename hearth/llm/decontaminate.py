"""Finds documents that contain benchmark items, word for word or paraphrased.

Documents are read once, as the numbers of those words that the benchmark has;
other words can't match. Passages are weighed by TF-IDF over the whole corpus, and
a randomised singular value decomposition, summed over all passages, gives a
latent-semantic space. Passages near a benchmark item in that space are
candidates. They count as leaks if the longest common subsequence covers most of
the item's words, or a fair part of them together with its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.text import pieces, strings, words
from hearth.session import checkpoint_root

#: Words of half a passage; passages overlap by half.
HALF = 32
#: Dimensions of the latent space, and extra ones while it is computed.
RANK, EXTRA = 64, 8
#: Words in a larger share both of all passages and of the benchmark's items have no weight. A leaked
#: item can be in many passages, but its own words are in few items.
COMMON = 0.02
#: Cosine, and share of an item's own length along its direction, from which a passage is compared word by word.
#: A passage may cover only three quarters of an item, of which half the words may be left, and those may be
#: light ones; a short item is a small part of its passage. Both stay below that, so that no leak is passed over.
NEAR, HELD = 0.15, 0.25
#: Shares of an item's words, in order, that make a leak: alone, and along with its answer.
COPIED, PARAPHRASED, ANSWERED = 0.7, 0.5, 0.8
#: Words at the end of an item that stand for its answer if it has none.
ANSWER_WORDS = 8
#: Benchmark items searched for at once, which bounds what is broadcast.
ITEMS_AT_ONCE = 2000
#: Words whose vectors are gathered at once.
GATHERED = 20_000


@dataclass
class Items:
    """Benchmark items as numbers of their words; number 0 stands for all other words."""

    ids: list
    vocabulary: np.ndarray
    texts: list[np.ndarray]
    answers: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple]) -> Items:
        """From ``(id, text, answer)``; without an answer, the last words of the text stand for it."""
        def hashed(texts: list[str]) -> list[np.ndarray]:
            found, _, _, begins = words(*strings(pa.array([t.lower() for t in texts], pa.string())))
            return [found[a:b] for a, b in zip(begins[:-1], begins[1:])]
        rows = [r for r in rows if r[1]]
        texts = hashed([r[1] for r in rows])
        answers = [a if len(a) else t[-ANSWER_WORDS:] for a, t in zip(hashed([r[2] or "" for r in rows]), texts)]
        vocabulary = np.unique(np.concatenate([*texts, np.zeros(0, np.uint64)]))
        items = cls([r[0] for r in rows], vocabulary, [], [])
        items.texts, items.answers = [items.numbers(t) for t in texts], [items.numbers(t) for t in answers]
        return items

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.uint32)
        at = np.searchsorted(self.vocabulary, hashes)
        at[at == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(np.uint32)


def _number_words(items: Items):
    """Each document as the numbers of its words; those without two benchmark words are left out."""
    kind = np.uint16 if len(items.vocabulary) < 1 << 16 else np.uint32
    marks = np.zeros(1 << 20, bool)
    marks[(items.vocabulary & np.uint64(len(marks) - 1)).astype(np.int64)] = True

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, _, _, begins = words(*strings(piece.column("text")))
                numbers = np.zeros(len(hashes), kind)
                likely = np.flatnonzero(marks[(hashes & np.uint64(len(marks) - 1)).astype(np.int64)])
                numbers[likely] = items.numbers(hashes[likely])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array([numbers[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])], pa.binary())], ["doc_id", "words"])
    return number, kind


def _halves(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Benchmark words of many documents: number, half passage they are in, each document's first half, and its words' offsets."""
    data, offsets = strings(column)
    numbers, offsets = data.view(kind), offsets // np.dtype(kind).itemsize
    first = np.r_[0, np.cumsum(-(-np.diff(offsets) // HALF))]
    at = np.flatnonzero(numbers)
    doc = np.searchsorted(offsets, at, "right") - 1
    return numbers[at].astype(np.int64), first[doc] + (at - offsets[doc]) // HALF, first, offsets


def _latent(numbers: np.ndarray, half: np.ndarray, halves: int, vectors: np.ndarray) -> np.ndarray:
    """Sum of the words' vectors for each half passage."""
    out = np.zeros((halves, vectors.shape[1]), np.float32)
    for a in range(0, len(numbers), GATHERED):
        h = half[a:a + GATHERED]
        first = np.flatnonzero(np.diff(h, prepend=-1))
        out[h[first]] += np.add.reduceat(vectors[numbers[a:a + GATHERED]], first)
    return out


def _passage_counts(kind: type, size: int):
    """In how many half passages each word is; word 0 counts all of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            numbers, half, first, _ = _halves(batch.column("words"), kind)
            seen = np.sort(half * size + numbers)
            total += np.bincount(seen[np.diff(seen, prepend=-1) > 0] % size, minlength=size)
            total[0] += first[-1]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["word", "n"])
    return count


def _sketch(kind: type, weights: np.ndarray, test: np.ndarray):
    """This task's part of A'A times a test matrix, where A has a row of TF-IDF weights for each half passage."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(test)
        weighed = test * weights[:, None]
        for batch in batches:
            numbers, half, first, _ = _halves(batch.column("words"), kind)
            told = weights[numbers] > 0
            numbers, half = numbers[told], half[told]
            seen = _latent(numbers, half, int(first[-1]), weighed)
            order = np.argsort(numbers, kind="stable")
            for a in range(0, len(order), GATHERED):
                part = order[a:a + GATHERED]
                begin = np.flatnonzero(np.diff(numbers[part], prepend=-1))
                total[numbers[part][begin]] += np.add.reduceat(seen[half[part]], begin)
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([(total * weights[:, None]).tobytes()], pa.binary())], ["part", "sketch"])
    return sketch


def _sum_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for packed in batch.column("sketch"):
            one = np.frombuffer(packed.as_buffer(), np.float32)
            total = one.astype(np.float64) if total is None else total + one
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["part", "sketch"])


def latent_space(passages: DataFrame, items: Items, kind: type) -> np.ndarray:
    """A latent vector for every word number, from one pass over all passages for counts and one for the decomposition."""
    size = len(items.vocabulary) + 1
    counts = np.zeros(size)
    for row in passages.mapInArrow(_passage_counts(kind, size), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row.word] = row.n
    share = np.maximum(counts, 1) / max(counts[0], 1)
    items_with = np.bincount(np.concatenate([np.unique(t) for t in items.texts] or [[]]).astype(np.int64), minlength=size)
    common = (share > COMMON) & (items_with > max(2, COMMON * len(items.texts)))
    weights = np.where(common, 0, 0.1 - np.log(np.minimum(share, 1))).astype(np.float32)
    weights[0] = 0
    test = np.random.default_rng(5).normal(size=(size, min(RANK + EXTRA, size))).astype(np.float32)
    sketches = passages.mapInArrow(_sketch(kind, weights, test), "part long, sketch binary")
    # Sums of sums, so that the driver gets a few matrices however many tasks there are.
    few = max(1, int(sketches.rdd.getNumPartitions() ** 0.5))
    total = np.zeros(test.shape)
    for row in sketches.repartition(few).mapInArrow(_sum_sketches, "part long, sketch binary").toLocalIterator():
        total += np.frombuffer(row.sketch, np.float32).reshape(test.shape)
    # The benchmark's own passages weigh as much as the corpus, so that the space tells its items apart.
    own = np.zeros(test.shape)
    for text in items.texts:
        np.add.at(own, text, weights[text][:, None] * (weights[text] @ test[text]))
    total += own * max(1.0, np.linalg.norm(total) / max(np.linalg.norm(own), 1e-9))
    basis, _ = np.linalg.qr(total)
    core = (basis.T @ total) @ np.linalg.pinv(test.T @ total, rcond=1e-6) @ (total.T @ basis)
    strength, turn = np.linalg.eigh((core + core.T) / 2)
    return (weights[:, None] * (basis @ turn[:, np.argsort(-strength)[:RANK]])).astype(np.float32)


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, a row of the table at a time in the bits of an integer."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        if hit := row & places.get(word, 0):
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def _find_items(items: Items, vectors: np.ndarray, kind: type):
    """Candidates by cosine, then word by word."""
    # Long items are searched for by each of their passages. These are equally long and cover the item, so one of them keeps its share of the words.
    parts = [(i, part) for i, text in enumerate(items.texts) for part in np.array_split(text, max(1, -(-len(text) // (2 * HALF))))]
    owner = np.array([i for i, _ in parts])
    asked = np.array([vectors[p].sum(axis=0) for _, p in parts]) if parts else np.zeros((0, vectors.shape[1]))
    length = np.maximum(np.linalg.norm(asked, axis=1), 1e-9)
    asked = (asked / length[:, None]).astype(np.float32)
    wanted_word = np.zeros(len(vectors), bool)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, half, first, offsets = _halves(batch.column("words"), kind)
            text = strings(batch.column("words"))[0].view(kind)
            told = np.abs(vectors[:, 0]) + np.abs(vectors[:, -1]) > 0
            seen = _latent(numbers[told[numbers]], half[told[numbers]], int(first[-1]), vectors)
            both = seen.copy()
            both[:-1] += seen[1:]
            last = first[1:][np.diff(first) > 0] - 1
            both[last] = seen[last]
            found: dict[tuple[int, int], tuple[float, float, bool]] = {}
            for a in range(0, len(both), 4096):
                along = both[a:a + 4096] @ asked.T
                near = along / np.maximum(np.linalg.norm(both[a:a + 4096], axis=1, keepdims=True), 1e-9)
                for passage, part in zip(*np.nonzero((near >= NEAR) & (along >= HELD * length))):
                    item, doc = int(owner[part]), int(np.searchsorted(first, passage + a, "right") - 1)
                    wanted, answer = items.texts[item], items.answers[item]
                    start = offsets[doc] + (passage + a - first[doc]) * HALF
                    around = text[max(offsets[doc], start - len(wanted)):min(offsets[doc + 1], start + 2 * HALF + len(wanted))]
                    wanted_word[wanted] = True
                    around = around[wanted_word[around]]
                    wanted_word[wanted] = False
                    if len(around) < PARAPHRASED * len(wanted):
                        continue
                    overlap = common_words(wanted, around) / len(wanted)
                    if overlap < PARAPHRASED or overlap <= found.get((doc, item), (0,))[0]:
                        continue
                    answered = len(answer) > 0 and common_words(answer, around) >= ANSWERED * len(answer)
                    if overlap >= COPIED or answered:
                        found[doc, item] = (overlap, float(near[passage, part]), answered)
            docs = batch.column("doc_id").to_pylist()
            rows = [(docs[d], items.ids[i], *what) for (d, i), what in found.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, (
                pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_()))], ["doc_id", "item_id", "overlap", "cosine", "answered"])
    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains.

    ``benchmark`` has ``item_id``, ``text`` and may have ``answer``. Returns
    ``doc_id``, ``item_id``, ``overlap`` (share of the item's words found in order),
    ``cosine`` and ``answered``. Items and documents with null or empty texts match
    nothing; rows that repeat a document or an item repeat its leaks once. An empty
    benchmark or corpus gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select(F.col("item_id").cast("long"), "text", answer.alias("answer")).dropDuplicates().toLocalIterator()
    found, waiting = None, True
    while waiting:
        some = [tuple(r) for _, r in zip(range(ITEMS_AT_ONCE), rows)]
        waiting = len(some) == ITEMS_AT_ONCE
        items = Items.of(some)
        number, kind = _number_words(items)
        passages = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text")).mapInArrow(number, "doc_id long, words binary").checkpoint()
        leaks = passages.mapInArrow(_find_items(items, latent_space(passages, items, kind), kind),
                                    "doc_id long, item_id long, overlap double, cosine double, answered boolean")
        found = leaks if found is None else found.unionByName(leaks)
    return found.groupBy("doc_id", "item_id").agg(F.max_by(F.struct("overlap", "cosine", "answered"), "overlap").alias("best")).select("doc_id", "item_id", "best.*")
