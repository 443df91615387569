"""Groups near-duplicate documents by consistent weighted sampling.

A document is the set of its five-word shingles, weighed by TF-IDF over the whole
corpus. Improved consistent weighted sampling draws samples that two documents
share with a probability equal to their weighted Jaccard similarity. Samples are
banded into buckets, documents of a bucket are compared with its most typical
ones, and pairs whose exact weighted Jaccard similarity reaches the threshold are
linked. Linked documents form groups. Where a bucket then still holds several
groups, documents outside its largest one are compared with all others in it, so
no link is lost.

Exact copies are one document until the end. No step brings a whole bucket into
one task, and documents already in one group are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.text import mix, pieces, shingles, strings, words
from hearth.session import checkpoint_root, fresh_dir

SIMILAR = 0.8
SHINGLE = 5
#: A pair of similarity 0.8 misses all bands once in 1,300 times.
BANDS, ROWS = 10, 3
SAMPLES = BANDS * ROWS
#: Samples that two documents share before their texts are compared; at similarity 0.8, 24 are expected.
ALIKE = 17
#: Documents of each bucket that all others in it are compared with. Smaller buckets are compared in full.
TYPICAL = 4
#: Documents and bytes in a block of a larger bucket, on average; blocks are compared in pairs, each pair on its own.
TOGETHER, TOGETHER_BYTES = 256, 1 << 21
#: Hashed shingles share counters; each then counts about 1 in 500 documents by chance, at any corpus size.
COUNTERS = 1 << 18
SLICES = 16
BLOCK = 1 << 14
#: Bits that stand for the ids whose texts are wanted; 64 of them make one row of a broadcast table, at any corpus size.
ID_BITS = 1 << 25
#: Bits of a shingle's hash that are kept beside the number of its text within a batch.
KEPT_BITS = 52


def shingle_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of up to 4,096 texts: hash, count, and where each text's begin."""
    found, begins = shingles(*(lambda w: (w[0], w[3]))(words(*strings(column))), SHINGLE)
    text = np.repeat(np.arange(len(begins) - 1, dtype=np.uint64), np.diff(begins))
    keys = np.sort(text << np.uint64(KEPT_BITS) | found >> np.uint64(64 - KEPT_BITS))
    first = np.flatnonzero(np.diff(keys, prepend=np.uint64(0)) != 0) if len(keys) else np.zeros(0, np.int64)
    if len(keys) and (not len(first) or first[0] != 0):
        first = np.r_[0, first]
    keys, counts = keys[first], np.diff(np.r_[first, len(keys)])
    bounds = np.searchsorted(keys, np.arange(len(begins), dtype=np.uint64) << np.uint64(KEPT_BITS))
    return keys & np.uint64((1 << KEPT_BITS) - 1), counts, bounds


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            for a in range(0, piece.num_rows, 4096):
                yield piece.slice(a, 4096)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of this task each counter's shingles are; the last slice counts documents."""
    total, documents = np.zeros(COUNTERS, np.int64), 0
    for batch in _batches(batches):
        found, _, _ = shingle_counts(batch.column("text"))
        total += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        documents += batch.num_rows
    parts = [p.tobytes() for p in total.reshape(SLICES, -1)] + [np.array([documents]).tobytes()]
    yield pa.RecordBatch.from_arrays([pa.array(range(SLICES + 1), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, packed in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
            total[number] = total.get(number, 0) + np.frombuffer(packed, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["slice", "counts"])


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency by counter, over all documents; a fixed number of values."""
    counted = texts.mapInArrow(_count_documents, "slice int, counts binary").repartition(SLICES + 1, "slice").mapInArrow(_sum_counts, "slice int, counts binary")
    parts = {r.slice: np.frombuffer(r.counts, np.int64) for r in counted.collect()}
    documents = parts.pop(SLICES, np.zeros(1))[0]
    counts = np.concatenate([parts[i] for i in range(SLICES)]) if parts else np.zeros(COUNTERS)
    return (np.log((2 + documents) / (1 + counts)) + 0.05).astype(np.float32)


class WeightedSampler:
    """Improved consistent weighted sampling with its random numbers looked up by hash."""

    def __init__(self, weights: np.ndarray, samples: int = SAMPLES, seed: int = 9) -> None:
        rng = np.random.default_rng(seed)
        self.weights = weights
        self.factors = rng.integers(1 << 32, 1 << 63, samples).astype(np.uint64) | np.uint64(1)
        # Gamma(2, 1) draws, one for every 16-bit hash.
        self.r = rng.gamma(2, 1, 1 << 16).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, 1 << 16)).astype(np.float32)

    def sample(self, found: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The smallest hash value of each text for each sample; equal values mean the same shingle at the same weight level."""
        texts = len(bounds) - 1
        out = np.full((len(self.factors), texts), np.inf, np.float32)
        log_weight = np.log(self.weights[(found % np.uint64(COUNTERS)).astype(np.int64)] * counts.astype(np.float32))
        text = np.repeat(np.arange(texts), np.diff(bounds))
        for a in range(0, len(found), BLOCK):
            h, w, t = found[a:a + BLOCK], log_weight[a:a + BLOCK], text[a:a + BLOCK]
            first = np.flatnonzero(np.diff(t, prepend=-1))
            for k, factor in enumerate(self.factors):
                x = mix(h * factor)
                r = self.r[x >> np.uint64(48)]
                shift = (x >> np.uint64(32) & np.uint64(0xFFFF)).astype(np.float32) / np.float32(1 << 16)
                level = np.floor(w / r + shift)
                value = self.log_c[x & np.uint64(0xFFFF)] - r * (level - shift + 1)
                out[k, t[first]] = np.minimum(out[k, t[first]], np.minimum.reduceat(value, first))
        return out.T.copy()


def _signatures(sampler: WeightedSampler):
    factors = np.random.default_rng(13).integers(1, 1 << 63, (BANDS, ROWS + 1)).astype(np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            found, counts, bounds = shingle_counts(batch.column("text"))
            samples = np.ascontiguousarray(sampler.sample(found, counts, bounds)).view(np.uint32).astype(np.uint64)
            keys = mix((samples.reshape(-1, BANDS, ROWS) * factors[:, :ROWS]).sum(axis=2, dtype=np.uint64) + factors[:, ROWS]).view(np.int64)
            marks = (mix(samples * factors[0, 0]) >> np.uint64(20)).astype(np.uint8)
            some = np.diff(bounds) > 0
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "a", "b")), pa.array([k if s else [] for k, s in zip(keys, some)], pa.list_(pa.int64())),
                 pa.array([m.tobytes() for m in marks], pa.binary())], ["doc_id", "a", "b", "keys", "marks"])
    return sign


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that share enough samples."""
    for batch in batches:
        if batch.num_rows:
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SAMPLES) for c in ("marks", "typical_marks"))
            near = pa.array((one == other).sum(axis=1) >= ALIKE)
            yield batch.select(["id", "typical"]).filter(near)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A document's shingles with their counts, as bytes."""
    for batch in _batches(batches):
        found, counts, bounds = shingle_counts(batch.column("text"))
        packed = found << np.uint64(12) | np.minimum(counts, 4095).astype(np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([packed[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())], ["id", "shingles"])


def weighted_jaccard(one: np.ndarray, other: np.ndarray, weights: np.ndarray) -> float:
    """Sum of the smaller weights over the sum of the larger ones, for packed shingles."""
    (a, na), (b, nb) = ((x >> np.uint64(12), (x & np.uint64(4095)).astype(float)) for x in (one, other))
    wa, wb = (n * weights[(h % np.uint64(COUNTERS)).astype(np.int64)] for h, n in ((a, na), (b, nb)))
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    both = b[at] == a
    shared = np.minimum(wa[both], wb[at[both]]).sum()
    return float(shared / max(wa.sum() + wb.sum() - shared, 1e-12))


def _verify(weights, similar: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = [weighted_jaccard(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), weights.value)
                     for a, b in zip(batch.column("shingles").to_pylist(), batch.column("typical_shingles").to_pylist())]
            yield batch.select(["id", "typical"]).append_column("similarity", pa.array(score, pa.float64())).filter(pa.array([s >= similar for s in score], pa.bool_()))
    return verify


def _sides(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[np.ndarray, np.ndarray, list[bytes]]]]:
    """Both blocks of each pair: ids, groups and contents."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids, groups, contents = ([batch.column(side + c)[row].values for side in ("", "other_")] for c in ("ids", "groups", "contents"))
            yield [(i.to_numpy(), g.to_numpy(), c.to_pylist()) for i, g, c in zip(ids, groups, contents)]


def _with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that share enough samples with one of another group."""
    for (ids, groups, marks), (other_ids, other_groups, other_marks) in _sides(batches):
        shared = np.zeros((len(ids), len(other_ids)), np.uint8)
        for one, other in zip(*(np.frombuffer(b"".join(m), np.uint8).reshape(-1, SAMPLES).T.copy() for m in (marks, other_marks))):
            shared += one[:, None] == other
        near = (shared >= ALIKE) & (groups[:, None] != other_groups)
        yield pa.RecordBatch.from_arrays([pa.array(np.union1d(ids[near.any(axis=1)], other_ids[near.any(axis=0)]))], ["id"])


def similarities(texts: list[bytes], others: list[bytes], weights: np.ndarray) -> Iterator[np.ndarray]:
    """For each of ``texts``, its weighted Jaccard similarity to all ``others``; both hold packed shingles."""
    sides = [np.frombuffer(b"".join(t), np.uint64) for t in (texts, others)]
    ends = np.cumsum([len(t) // 8 for t in texts])
    names, place = np.unique(np.concatenate(sides) >> np.uint64(12), return_inverse=True)
    weight = np.concatenate([(x & np.uint64(4095)).astype(float) for x in sides]) * weights[(names % np.uint64(COUNTERS)).astype(np.int64)][place]
    (place, other_place), (weight, other_weight) = (np.split(x, [len(sides[0])]) for x in (place, weight))
    of = np.repeat(np.arange(len(others)), [len(t) // 8 for t in others])
    other_total = np.bincount(of, other_weight, len(others))
    held = np.zeros(len(names))
    for begin, end in zip(np.r_[0, ends[:-1]], ends):
        held[place[begin:end]] = weight[begin:end]
        shared = np.bincount(of, np.minimum(held[other_place], other_weight), len(others))
        held[place[begin:end]] = 0
        yield shared / np.maximum(weight[begin:end].sum() + other_total - shared, 1e-12)


def _join_groups(weights, similar: float):
    """Links that join groups within a pair of blocks; groups that earlier links have joined need no other."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, groups, texts), (other_ids, other_groups, other_texts) in _sides(batches):
            above = {g: g for g in np.union1d(groups, other_groups).tolist()}

            def top(g: int) -> int:
                while above[g] != g:
                    above[g] = g = above[above[g]]
                return g

            links = []
            for i, scores in enumerate(similarities(texts, other_texts, weights.value)):
                for j in np.flatnonzero((scores >= similar) & (other_groups != groups[i])).tolist():
                    a, b = top(int(groups[i])), top(int(other_groups[j]))
                    if a != b:
                        above[a] = b
                        links.append((int(ids[i]), int(other_ids[j])))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["id", "typical"])
    return join


def block_pairs(members: DataFrame) -> DataFrame:
    """Pairs of blocks of each bucket that holds several groups, but for those within its largest group.

    ``members`` has ``key``, ``id``, ``group`` and binary ``content``. Each
    block is one row of arrays, bounded in documents and bytes.
    """
    held = members.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("content")).alias("bytes"))
    mixed = held.groupBy("key").agg(
        F.max(F.struct("n", "group"))["group"].alias("largest"), F.count(F.lit(1)).alias("groups"),
        F.ceil(F.greatest(F.sum("n") / TOGETHER, F.sum("bytes") / TOGETHER_BYTES)).alias("blocks")).where("groups > 1")
    blocks = members.join(mixed, "key").groupBy(
        "key", (F.col("group") != F.col("largest")).alias("apart"), F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")).agg(F.collect_list(F.struct("id", "group", "content")).alias("m"))
    names = ["ids", "groups", "contents"]
    blocks = blocks.select("key", "apart", "block", *[F.col(f"m.{n[:-1]}").alias(n) for n in names])
    others = blocks.select("key", *[F.col(c).alias(f"other_{c}") for c in blocks.columns if c != "key"])
    met = blocks.where("apart").join(others, "key").where("not other_apart or block <= other_block")
    return met.select(*[side + n for side in ("", "other_") for n in names])


def _written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a written table, whose size Spark knows: if it is small, texts that are joined with it stay where they are."""
    path = fresh_dir(checkpoint_root(rows.sparkSession), name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def holding(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows of ``texts`` whose ``id`` is in ``ids``, and few others.

    Ids are hashed to a fixed number of bits that every task gets, so texts stay
    where they are, however long the list is. A join with ``ids`` leaves out the few
    others.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(ID_BITS))
    word, place = F.floor(bit / 64), (bit % 64).cast("int")
    wanted = ids.select(word.alias("_word"), place.alias("place")).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, place))").alias("_bits"))
    return texts.join(F.broadcast(wanted), (word == F.col("_word")) & (F.getbit("_bits", place) == 1), "left_semi")


def links_across_groups(banded: DataFrame, groups: DataFrame, texts: DataFrame, weights, similar: float) -> DataFrame:
    """Links (id, typical) that join all groups that hold similar documents of one bucket.

    ``banded`` has ``key``, ``id``, ``marks`` and the bucket's ``size``; ``groups``
    has ``id`` and ``group`` of linked documents; ``weights`` are broadcast. Buckets
    small enough to have been compared in full are passed over. Samples are compared
    first; documents with a likely partner are then compared with each other by their shingles.
    """
    members = banded.where(F.col("size") > TYPICAL + 1).join(groups, "id", "left").select(
        "key", "id", F.coalesce("group", "id").alias("group"), F.col("marks").alias("content"))
    likely = _written(block_pairs(members).mapInArrow(_with_partner, "id long").distinct(), "likely")
    packed = holding(texts, likely).join(likely, "id").mapInArrow(_pack, "id long, shingles binary")
    return block_pairs(members.drop("content").join(packed.withColumnRenamed("shingles", "content"), "id")).mapInArrow(_join_groups(weights, similar), "id long, typical long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``group``, the smallest id it is connected to, for every end of ``links`` (id, typical).

    Every round, an id takes the smallest group among its neighbours, then the group
    of that group, so chains shorten by half.
    """
    both = links.select("id", F.col("typical").alias("other")).unionByName(links.select(F.col("typical").alias("id"), F.col("id").alias("other"))).distinct().checkpoint()
    groups = both.groupBy("id").agg(F.least(F.col("id"), F.min("other")).alias("group")).checkpoint()
    while True:
        near = both.join(groups.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("group").alias("near"))
        lower = groups.join(near, "id").select("id", F.least("group", "near").alias("lower"), "group")
        of_group = groups.select(F.col("id").alias("lower"), F.col("group").alias("jump"))
        after = lower.join(of_group, "lower", "left").select("id", F.least("lower", "jump").alias("group"), (F.least("lower", "jump") != F.col("group")).alias("moved")).checkpoint()
        groups = after.drop("moved")
        if after.where("moved").isEmpty():
            return groups


def near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """One row per document: ``doc_id`` and ``group_id``, the smallest id in its group.

    Equal texts are always in one group, null counting as empty. Others are linked
    from a weighted Jaccard similarity of ``similar``, over words in lower case. A
    text of fewer than five words is one shingle; texts without words match only
    exact copies. Rows that share an id count as one document; a row without an id
    takes the group of its text, which is null if no copy has an id. An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"), F.lower(text).alias("text"))
    weights = shingle_weights(texts.select("text"))
    signed = texts.mapInArrow(_signatures(WeightedSampler(weights)), "doc_id long, a long, b long, keys array<long>, marks binary").checkpoint()

    firsts = signed.groupBy("a", "b").agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"), F.first("marks").alias("marks")).where("id is not null")
    banded = firsts.select("id", "a", F.explode("keys").alias("key"))
    sizes = banded.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    # Most buckets hold one document; only the others' documents need their samples. An id may have several texts.
    banded = banded.join(sizes, "key").join(firsts.select("id", "a", "marks"), ["id", "a"]).drop("a").checkpoint()
    # A document is typical of its buckets if it shares them with many others.
    rank = banded.groupBy("id").agg(F.sum("size").alias("rank"))
    ranked = banded.select("key", "id", "marks").join(rank, "id")
    order = Window.partitionBy("key").orderBy(F.desc("rank"), "id")
    typical = ranked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= TYPICAL).select(
        "key", F.col("id").alias("typical"), F.col("marks").alias("typical_marks"))
    met = banded.select("key", "id", "marks").join(typical, "key").where("id != typical").select("id", "marks", "typical", "typical_marks")
    pairs = _written(met.mapInArrow(_alike, "id long, typical long").select(
        F.greatest("id", "typical").alias("id"), F.least("id", "typical").alias("typical")).distinct(), "pairs")

    shared = spark.sparkContext.broadcast(weights)
    by_id = texts.select(F.col("doc_id").alias("id"), "text")
    wanted = pairs.select("id").unionByName(pairs.select(F.col("typical").alias("id")))
    packed = holding(by_id, wanted).mapInArrow(_pack, "id long, shingles binary")
    links = pairs.join(packed, "id").join(packed.select(F.col("id").alias("typical"), F.col("shingles").alias("typical_shingles")), "typical").mapInArrow(
        _verify(shared, similar), "id long, typical long, similarity double")
    # An id with several texts links them.
    same_id = signed.select("doc_id", "a", "b").join(firsts.select("a", "b", "id"), ["a", "b"]).where("doc_id is not null").select("doc_id", "id").distinct()
    several = same_id.groupBy("doc_id").agg(F.min("id").alias("typical"), F.max("id").alias("last")).where("last != typical")
    repeated = same_id.join(several, "doc_id").where("id != typical").select("id", "typical").distinct()
    links = links.select("id", "typical").unionByName(repeated).checkpoint()
    groups = connected(links)
    missed = links_across_groups(banded, groups, by_id, shared, similar).checkpoint()
    if not missed.isEmpty():
        groups = connected(links.unionByName(missed))

    first = firsts.select("a", "b", "id")
    return signed.select("doc_id", "a", "b").join(first, ["a", "b"], "left").join(groups, "id", "left").select("doc_id", F.coalesce("group", "id").alias("group_id"))
