"""Scores texts with a class-based bigram model learned from the corpus.

Words belong to classes. A word's probability is that of its class after the class
before it, times its share of its class. Exchange clustering finds the classes: each
word moves to the class that makes the corpus most likely. Words that make up at
least 1 in ``1 / SHARE`` tokens, whose number has this bound, are exchanged in several
sweeps; every other word then joins the class that suits the words around it best.

The vocabulary grows with the corpus, so no task or driver holds all of it. Texts
are encoded once, in blocks that number their own words. Each block's words are
looked up by a shuffle on the word and sent back to the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.text import pieces, strings, words
from hearth.session import checkpoint_root, fresh_dir

CLASSES = 64
SHARE = 1 / 20_000
SWEEPS = 6
#: Bytes of text encoded together; a longer text makes a block of its own.
BLOCK = 1 << 25
#: Bits that hold the place of a word or text in its block; the block's number has the bits above.
PLACES = 31
#: Part of one occurrence of every word that its class sets aside for unknown words.
DISCOUNT = 0.75
#: Weight, in tokens, of the classes' overall shares in the transitions from each class.
PRIOR = 20.0
#: Stands for the end of a text, which is the only member of class 0.
END = np.int64(1)

_LOWER = np.array([b + 32 if 65 <= b < 91 else b for b in range(256)], np.uint8)
_TOKEN = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def _bytes(array: np.ndarray, kind: type) -> bytes:
    return array.astype(kind).tobytes()


def encode(docs: DataFrame, block_bytes: int = BLOCK) -> DataFrame:
    """One row per block of ``docs`` (doc_id, text, learn): its distinct words, and its texts as places in that list.

    ``words`` holds hashes, the most frequent first, ``counts`` how often each occurs
    in texts to learn from, ``tokens`` all texts with their ends, end to end.
    """
    schema = pa.schema([("block", pa.int64()), ("words", pa.binary()), ("counts", pa.binary()), ("tokens", pa.binary()), ("lengths", pa.binary()),
                        ("ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_()))])

    def block(number: int, held: list[tuple]) -> pa.RecordBatch:
        ids, learn, lengths, tokens = (np.concatenate(c) if i else sum(c, []) for i, c in enumerate(zip(*held)))
        found, places, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        places = rank[places]
        learned = np.bincount(places[np.repeat(learn, lengths)], minlength=len(order))
        return pa.record_batch([[number], [_bytes(found[order], np.int64)], [_bytes(learned, np.int32)], [_bytes(places, np.int32)],
                                [_bytes(lengths, np.int32)], [ids], [learn.tolist()]], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers leave 31 bits for the places of a block's words.
        number, size, held = TaskContext.get().partitionId() << 12, 0, []
        for batch in batches:
            for piece in pieces(batch, "text"):
                data, offsets = strings(piece.column("text"))
                hashes, _, _, begins = words(_LOWER[data], offsets, _TOKEN)
                tokens = np.insert(hashes.view(np.int64), begins[1:], END)
                held.append((piece.column("doc_id").to_pylist(), piece.column("learn").to_numpy(zero_copy_only=False), np.diff(begins) + 1, tokens))
                size += len(data)
                if size >= block_bytes:
                    yield block(number, held)
                    number, size, held = number + 1, 0, []
        if held:
            yield block(number, held)

    return docs.mapInArrow(run, "block long, words binary, counts binary, tokens binary, lengths binary, ids array<long>, learn array<boolean>")


@dataclass
class Block:
    """The words and texts of one encoded block."""

    number: int
    words: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray
    learn: np.ndarray

    def steps(self, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``kinds`` of all tokens to learn from, and of the token before each; a text starts after an end."""
        now = kinds[self.tokens]
        # The last token of every block is an end.
        before = np.r_[now[-1:], now[:-1]]
        use = np.repeat(self.learn, self.lengths)
        return before[use], now[use]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in range(batch.num_rows):
            def numbers(name: str, kind: type) -> np.ndarray:
                return np.frombuffer(batch.column(name)[row].as_buffer(), kind)

            yield Block(batch.column("block")[row].as_py(), numbers("words", np.int64), numbers("counts", np.int32), numbers("tokens", np.int32),
                        numbers("lengths", np.int32), np.array(batch.column("learn")[row].as_py(), bool))


def _per_block(encoded: DataFrame, schema: str, make: Callable[[Block], list[np.ndarray]]) -> DataFrame:
    """Rows of ``schema`` from each block, as equally long arrays."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield pa.record_batch([pa.array(c) for c in make(block)], names)

    return encoded.select("block", "words", "counts", "tokens", "lengths", "learn").mapInArrow(run, schema)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-12))


@dataclass
class Classes:
    """Frequent words in order of their hash with the class of each, and how often classes follow each other among them."""

    words: np.ndarray
    classes: np.ndarray
    moves: np.ndarray
    sizes: np.ndarray

    def places(self, found: np.ndarray) -> np.ndarray:
        """Index of each word among the frequent ones, or -1."""
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        return np.where(self.words[at] == found, at, -1)

    def of_block(self, block: Block) -> np.ndarray:
        """The class of each of a block's words: its own if it is frequent, else the one that suits its neighbours there best."""
        at = self.places(block.words)
        known = np.where(at >= 0, self.classes[at], CLASSES)
        follow = np.log((self.moves + 0.1) / (self.moves.sum(axis=1, keepdims=True) + 0.1 * CLASSES)).astype(np.float32)
        # Words without a class tell nothing about their neighbours.
        none = np.zeros((1, CLASSES), np.float32)
        after, before = np.r_[follow, none], np.r_[follow.T, none]
        use = np.repeat(block.learn, block.lengths)
        kinds = known[block.tokens]
        spots = np.flatnonzero(use & (kinds == CLASSES))
        spots = spots[np.argsort(block.tokens[spots], kind="stable")]
        out, cost = known.copy(), np.log(self.sizes + 1).astype(np.float32)
        out[known == CLASSES] = 1
        owners = block.tokens[spots]
        starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]]) if len(owners) else np.zeros(0, np.int64)
        ends = np.r_[starts[1:], len(owners)]
        step = 0
        while step < len(starts):
            to = max(step + 1, int(np.searchsorted(ends, starts[step] + 100_000, "right")))
            part = spots[starts[step]:ends[to - 1]]
            # An end always follows, and the token before the first is an end too.
            fit = after[kinds[part - 1]] + before[kinds[part + 1]] - cost
            fit = np.add.reduceat(fit, starts[step:to] - starts[step])
            fit[:, 0] = -np.inf
            out[owners[starts[step:to]]] = fit.argmax(axis=1)
            step = to
        return out


def exchange(around: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], counts: np.ndarray, end: int, sweeps: int = SWEEPS) -> tuple[np.ndarray, np.ndarray]:
    """Classes of words by exchange, and how often they follow each other.

    ``around(classes)`` counts, for each word, the classes after it and before it.
    In a sweep each word, the most frequent first, leaves its class for the one that
    raises the likelihood of the corpus most. The word at ``end`` stays alone in class 0.
    """
    order = np.argsort(-counts, kind="stable")
    classes = np.empty(len(counts), np.int64)
    classes[order] = np.arange(len(counts)) % (CLASSES - 1) + 1
    classes[end] = 0
    for sweep in range(sweeps + 1):
        after, before = around(classes)
        moves = np.zeros((CLASSES, CLASSES))
        np.add.at(moves, classes, after)
        if sweep == sweeps:
            break
        sizes = np.bincount(classes, counts, CLASSES)
        for word in order[order != end]:
            a, b, n, old = after[word], before[word], counts[word], classes[word]
            moves[old] = np.maximum(moves[old] - a, 0)
            moves[:, old] = np.maximum(moves[:, old] - b, 0)
            sizes[old] -= n
            x, y = np.flatnonzero(a), np.flatnonzero(b)
            rows, columns = moves[:, x], moves[y]
            gain = (_xlogx(rows + a[x]) - _xlogx(rows)).sum(axis=1) + (_xlogx(columns + b[y][:, None]) - _xlogx(columns)).sum(axis=0)
            gain -= 2 * (_xlogx(sizes + n) - _xlogx(sizes))
            gain[0] = -np.inf
            new = int(gain.argmax())
            moves[new] += a
            moves[:, new] += b
            sizes[new] += n
            classes[word] = new
    return classes, moves


def learn_classes(encoded: DataFrame, frequent: np.ndarray, counts: np.ndarray, folder: str) -> Classes:
    """Exchanges the ``frequent`` words, given by hash in ascending order, by their neighbours among themselves."""
    spark, size = encoded.sparkSession, len(frequent)
    known = Classes(frequent, np.zeros(size, np.int64), np.zeros((CLASSES, CLASSES)), np.zeros(CLASSES))

    def pairs(block: Block) -> list[np.ndarray]:
        before, now = block.steps(known.places(block.words))
        both = (before >= 0) & (now >= 0)
        code, n = np.unique(before[both] * size + now[both], return_counts=True)
        return [code // size, code % size, n]

    found = _per_block(encoded, "a long, b long, n long", pairs).groupBy("a", "b").agg(F.sum("n").alias("n"))
    sides = found.select(F.inline(F.array(F.struct(F.col("a").alias("word"), F.lit(0).alias("side"), F.col("b").alias("other"), "n"),
                                          F.struct(F.col("b").alias("word"), F.lit(CLASSES).alias("side"), F.col("a").alias("other"), "n"))))
    # A word has at most twice as many neighbours as there are frequent words.
    sides.groupBy("word").agg(F.collect_list(F.struct("side", "other", "n")).alias("near")).write.parquet(f"{folder}/neighbours")
    neighbours = spark.read.parquet(f"{folder}/neighbours")

    def around(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                near = batch.column("near")
                side, other, n = (c.to_numpy(zero_copy_only=False) for c in near.flatten().flatten())
                row = np.repeat(np.arange(len(near)), np.diff(near.offsets.to_numpy()))
                total = np.bincount(row * 2 * CLASSES + side + classes[other], n, len(near) * 2 * CLASSES).astype(np.float32).reshape(len(near), -1)
                yield pa.record_batch([batch.column("word"), pa.array([r.tobytes() for r in total], pa.binary())], ["word", "counts"])

        rows = neighbours.mapInArrow(count, "word long, counts binary").toArrow()
        out = np.zeros((size, 2 * CLASSES))
        if rows.num_rows:
            out[rows.column("word").to_numpy()] = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.float32).reshape(-1, 2 * CLASSES)
        return out[:, :CLASSES], out[:, CLASSES:]

    classes, moves = exchange(around, counts, int(np.searchsorted(frequent, END)))
    return Classes(frequent, classes, moves, np.bincount(classes, counts, CLASSES))


@dataclass
class Probabilities:
    """Log10 probabilities of class steps; the last row and column stand for unknown words."""

    steps: np.ndarray
    sizes: np.ndarray
    tokens: int
    vocabulary: int

    @classmethod
    def fit(cls, moves: np.ndarray, sizes: np.ndarray, members: np.ndarray, tokens: int) -> Probabilities:
        """From class steps, tokens and distinct words of each class; the rows of ``steps`` add up to 1 over all words and the unknown."""
        share = np.where(sizes > 0, sizes, 0) / max(tokens, 1)
        follow = (moves + PRIOR * share) / (moves.sum(axis=1, keepdims=True) + PRIOR)
        unseen = np.where(sizes > 0, DISCOUNT * members / np.maximum(sizes, 1), 0)
        # Unknown words resemble the rare words of all classes.
        rare = members / max(members.sum(), 1)
        follow = np.r_[follow, (rare @ follow)[None]]
        steps = np.c_[follow, follow @ unseen] if tokens else np.ones((len(sizes) + 1, len(sizes) + 1))
        return cls(np.log10(np.maximum(steps, 1e-300)), sizes, tokens, int(members.sum()))

    def score(self, counts: np.ndarray, classes: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """For each text of a block: tokens, known tokens, the plain unigram score and the model's."""
        known = counts > 0
        plain = np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.vocabulary + 1)))
        kinds = np.where(known, classes, CLASSES)
        word = np.where(known, np.log10(np.maximum(counts - DISCOUNT, 1e-12) / np.maximum(self.sizes[np.minimum(classes, CLASSES - 1)], 1)), 0)
        now = kinds[tokens]
        # Every text begins as if after an end, known or not.
        before = np.r_[now[-1:], now[:-1]]
        starts = np.r_[0, np.cumsum(lengths)[:-1]]
        return [lengths.astype(np.int64), np.add.reduceat(known[tokens].astype(np.int64), starts), np.add.reduceat(plain[tokens], starts),
                np.add.reduceat(self.steps[before, now] + word[tokens], starts)]


def score_texts(docs: DataFrame, learn: Column, block_bytes: int = BLOCK) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text), learned from the rows where ``learn`` holds.

    One row per document: ``doc_id, n_tokens, n_known, train_tokens, base_score,
    score, perplexity``. Tokens are runs of anything but white space, with small ASCII
    letters, and an end; a null text has the end alone. All words never learned count
    as one unknown word, here and in ``base_score``, the score of single words with 0.1
    added to every count. Repeated rows are scored alike and learned as often as they
    occur. With nothing to learn from all scores are 0. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = fresh_dir(checkpoint_root(spark), "language-model")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    encode(rows, block_bytes).write.option("compression", "zstd").parquet(f"{folder}/blocks")
    encoded = spark.read.parquet(f"{folder}/blocks")

    counted = _per_block(encoded, "word long, n long", lambda b: [b.words[b.counts > 0], b.counts[b.counts > 0].astype(np.int64)])
    tokens = counted.agg(F.sum("n")).first()[0] or 0
    often = (F.col("n") >= tokens * SHARE) | (F.col("word") == int(END))
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).where(often).orderBy("word").toArrow()
    if not top.num_rows:
        top = pa.table({"word": [int(END)], "n": [0]})
    known = learn_classes(encoded, top.column("word").to_numpy(), top.column("n").to_numpy().astype(float), folder)

    def members(block: Block) -> list[np.ndarray]:
        size = len(block.words)
        return [block.words, (block.number << PLACES) + np.arange(size), block.counts, known.of_block(block).astype(np.int8)]

    # A word has one row per block at most; the block where it is most frequent decides its class.
    one = Window.partitionBy("word")
    found = _per_block(encoded, "word long, place long, n int, class byte", members).select(
        "place", F.sum("n").over(one).alias("n"), F.max(F.struct("n", "class")).over(one)["class"].alias("class"),
        (F.col("place") == F.min("place").over(one)).alias("first"))
    found.write.option("compression", "zstd").parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")

    def steps(block: Block) -> list[np.ndarray]:
        before, now = block.steps(known.of_block(block))
        n = np.bincount(before * CLASSES + now, minlength=CLASSES * CLASSES)
        return [np.flatnonzero(n), n[n > 0]]

    moves, sizes, kinds = np.zeros(CLASSES * CLASSES), np.zeros(CLASSES), np.zeros(CLASSES)
    for code, n in _per_block(encoded, "code long, n long", steps).groupBy("code").agg(F.sum("n")).collect():
        moves[code] = n
    for at, n, distinct in vocabulary.where("first and n > 0").groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        sizes[at], kinds[at] = n, distinct
    model = Probabilities.fit(moves.reshape(CLASSES, CLASSES), sizes, kinds, tokens)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, classes = [], []
        for batch in batches:
            n, kind = (batch.column(c).fill_null(0).to_numpy(zero_copy_only=False) for c in ("n", "class"))
            at = 0
            # A block's texts follow its words.
            for row in np.flatnonzero(batch.column("tokens").is_valid().to_numpy(zero_copy_only=False)):
                counts.append(n[at:row])
                classes.append(kind[at:row])
                texts, lengths = (np.frombuffer(batch.column(c)[row].as_buffer(), np.int32) for c in ("tokens", "lengths"))
                found = model.score(np.concatenate(counts), np.concatenate(classes).astype(np.int64), texts, lengths)
                yield pa.record_batch([batch.column("ids")[row].values, *map(pa.array, found)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])
                counts, classes, at = [], [], row + 1
            counts.append(n[at:])
            classes.append(kind[at:])

    texts = encoded.select((F.shiftleft(F.col("block") + 1, PLACES) - 1).alias("place"), "tokens", "lengths", "ids")
    rows = vocabulary.drop("first").unionByName(texts, allowMissingColumns=True)
    # One whole number as the key lets Spark sort without comparing rows.
    rows = rows.repartition(F.shiftright("place", PLACES)).sortWithinPartitions("place")
    scored = rows.select("n", "class", "tokens", "lengths", "ids").mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score",
                         F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
