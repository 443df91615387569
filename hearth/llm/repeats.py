"""Removes text that repeats earlier text of the corpus, byte by byte.

A byte goes if some string of ``length`` bytes around it also starts earlier: in
a document of smaller id, or earlier in the same one. That is where the
longest-previous-factor array of the whole corpus is at least ``length``. The
array comes from suffix order: the earlier match of a suffix is its previous or
next smaller position there.

Sorting every suffix of the corpus is not needed, since only suffixes that share
their first ``length`` bytes matter:

1. Each window of ``length`` bytes is named after its smallest short hash, so
   equal windows share a name and neighbouring windows mostly do too. Runs of
   windows of one name are compared as wholes: all but the first of equal runs
   are repeats, and a name that only one run has needs no more work.
2. Runs that share a name but differ are brought together with their bytes. A
   suffix array over the suffixes that may begin alike finds each one's earlier match.

Equal runs are combined before the shuffle. For names with very many different
runs, the first place of each window's content is found by an aggregate instead,
so no text that many documents share is sorted in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.text import PIECE, mix, pieces, prefix_hash, strings, window_hashes
from hearth.session import checkpoint_root

LENGTH = 100
#: Bytes of the short hashes that name windows.
GRAM = 24
#: Different runs of one name that are compared in one task; beyond, each window is looked up by its hash.
TOGETHER = 20_000
#: Suffixes sorted at once.
SORTED = 1_000_000
#: Stands for a missing document id, which comes after all others.
NO_ID = (1 << 63) - 1

RUN = np.dtype([("name", "u8"), ("content", "u8"), ("doc", "i8"), ("mark", "i4"), ("start", "i4"), ("windows", "u1"), ("repeat", "u1")])


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        hashes = np.minimum(hashes[:-step], hashes[step:])
        step *= 2
    return np.minimum(hashes[:len(hashes) - width + step], hashes[width - step:]) if width > step else hashes


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of windows of one name: name, hash of all their bytes, first window's start in ``data``, number of windows."""
    found = []
    gram = min(GRAM, length)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    for at in range(0, len(data) - length + 1, PIECE):
        block = data[at:at + PIECE + length - 1]
        total, down = prefix_hash(block)
        hashes = mix((total[gram:] - total[:-gram]) * down[:len(block) - gram + 1])
        names = _smallest(hashes, length - gram + 1)
        n = len(names)
        # A window is whole if no text begins after its first byte and before its end.
        begun = np.cumsum(cut[at:at + len(block) + 1])
        whole = begun[length - 1:length - 1 + n] == begun[:n]
        # The leftmost smallest hash names a window, so a new run also begins once that one has been left behind.
        fresh = np.r_[True, (names[1:] != names[:-1]) | (hashes[:n - 1] == names[:-1]) | cut[at + 1:at + n] | ~whole[:-1]]
        starts = np.flatnonzero(fresh & whole)
        ends = np.flatnonzero(whole & np.r_[fresh[1:] | ~whole[1:], True]) + length
        content = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        found.append((names[starts], content, starts + at, ends - starts - length + 1))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found)))


def _later_copies(runs: np.ndarray) -> np.ndarray:
    """Sorts runs by name, content and place; true for those whose content an earlier place has too."""
    runs[:] = runs[np.lexsort((runs["start"], runs["mark"], runs["doc"], runs["content"], runs["name"]))]
    same = (runs["name"][1:] == runs["name"][:-1]) & (runs["content"][1:] == runs["content"][:-1])
    first = np.maximum.accumulate(np.where(np.r_[True, ~same], np.arange(len(runs)), 0))
    return (runs["doc"] != runs["doc"][first]) | (runs["mark"] != runs["mark"][first]) | (runs["start"] != runs["start"][first])


def _name_runs(length: int, buckets: int):
    """Sends the runs of each batch to the bucket of their name; repeats within the batch need no comparing and go anywhere."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                data, offsets = strings(piece.column("text"))
                names, content, starts, windows = window_runs(data, offsets, length)
                text = np.searchsorted(offsets, starts, "right") - 1
                runs = np.empty(len(names), RUN)
                runs["name"], runs["content"], runs["windows"] = names, content, windows
                runs["doc"] = piece.column("doc").to_numpy()[text]
                runs["mark"] = piece.column("mark").to_numpy()[text]
                runs["start"] = starts - offsets[text]
                runs["repeat"] = _later_copies(runs) if len(runs) else 0
                spread = np.where(runs["repeat"] == 1, runs["start"].astype(np.uint64) + runs["content"], runs["name"])
                bucket = (mix(spread) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                bounds = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1)) if len(runs) else np.zeros(1, int)
                # One column after the other: alike values compress better.
                packed = [b"".join(runs[f][order[a:b]].tobytes() for f in RUN.names) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(bucket[order][bounds[:-1]], pa.int32()), pa.array(packed, pa.binary())], ["bucket", "runs"])
    return send


def _unpack(packed: bytes) -> np.ndarray:
    runs, at = np.empty(len(packed) // RUN.itemsize, RUN), 0
    for field in RUN.names:
        kind = RUN[field]
        runs[field] = np.frombuffer(packed, kind, len(runs), at)
        at += len(runs) * kind.itemsize
    return runs


def _match_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that repeat earlier ones (``rivals`` 0), and those that share a name with ``rivals`` different runs."""
    parts = [_unpack(p) for batch in batches for p in batch.column("runs").to_pylist()]
    if not parts:
        return
    runs = np.concatenate(parts)
    del parts
    done = runs[runs["repeat"] == 1]
    open_ = runs[runs["repeat"] == 0]
    del runs
    later = _later_copies(open_) if len(open_) else np.zeros(0, bool)
    firsts = open_[~later]
    _, group, count = np.unique(firsts["name"], return_inverse=True, return_counts=True)
    rivals = count[group] if len(firsts) else np.zeros(0, np.int64)
    out = np.concatenate([done, open_[later], firsts[rivals > 1]])
    rivals = np.r_[np.zeros(len(done) + int(later.sum()), np.int64), rivals[rivals > 1]]
    for a in range(0, len(out), 100_000):
        some = out[a:a + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(some["doc"].copy()), pa.array(some["mark"].copy()), pa.array(some["start"].copy()), pa.array(some["windows"].astype(np.int32)),
             pa.array(some["name"].view(np.int64).copy()) if some["name"].flags.c_contiguous else pa.array(some["name"].copy().view(np.int64)),
             pa.array(rivals[a:a + 100_000])], ["doc", "mark", "start", "windows", "name", "rivals"])


def _cut_runs(length: int):
    """The bytes of each document's open runs."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = (batch.column("text")[i].as_py() or "").encode()
                runs = batch.column("runs")[i].values
                start, windows, name = (runs.field(f).to_numpy() for f in ("start", "windows", "name"))
                size = len(start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name), pa.array(np.full(size, batch.column("doc")[i].as_py(), np.int64)), pa.array(np.full(size, batch.column("mark")[i].as_py(), np.int32)),
                     pa.array(start), pa.array([text[s:s + w + length - 1] for s, w in zip(start.tolist(), windows.tolist())], pa.binary())],
                    ["name", "doc", "mark", "start", "bytes"])
    return cut


def _hash_runs(length: int):
    """Name, content hash and place of every window of each document's crowded runs."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = (batch.column("text")[i].as_py() or "").encode()
                runs = batch.column("runs")[i].values
                start, windows, name = (runs.field(f).to_numpy() for f in ("start", "windows", "name"))
                each = np.repeat(start - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                hashes = window_hashes(np.frombuffer(text, np.uint8), length)[each].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(name, windows)), pa.array(hashes), pa.array(np.full(len(each), batch.column("doc")[i].as_py(), np.int64)),
                     pa.array(np.full(len(each), batch.column("mark")[i].as_py(), np.int32)), pa.array(each.astype(np.int32))],
                    ["name", "content", "doc", "mark", "start"])
    return split


def later_windows(windows: DataFrame) -> DataFrame:
    """Windows whose ``name`` and ``content`` an earlier place has too, however many share them."""
    key, place = ["name", "content"], F.struct("doc", "mark", "start")
    firsts = windows.groupBy(*key).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Contents with very many places are few, so they are broadcast, and their windows stay where they are.
    hot = F.broadcast(firsts.where(F.col("n") > TOGETHER))
    rest = windows.join(hot, key, "left_anti").join(firsts.where(F.col("n") <= TOGETHER), key)
    return windows.join(hot, key).unionByName(rest).where(place > F.col("first")).select("doc", "mark", "start", F.lit(1).alias("windows"))


def _first_bytes(data: np.ndarray, suffixes: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """The first ``length`` bytes of each suffix of ``data``, eight at a time, as numbers that sort like them."""
    width = min(8, length)
    padded = np.r_[data, np.zeros(8, np.uint8)]
    view = np.lib.stride_tricks.as_strided(padded, (len(data) + 1, 8), (1, 1))
    mask = np.uint64((1 << 64) - 1) << np.uint64(8 * (8 - width))
    for s in [*range(0, length - width, width), length - width]:
        yield np.ascontiguousarray(view[suffixes + s]).view(">u8").ravel().astype(np.uint64) & mask


def with_rivals(data: np.ndarray, suffixes: np.ndarray, group: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Indices of the suffixes whose first ``length`` bytes hash like those of another in their group; no others can match."""
    hashes = group.astype(np.uint64)
    for key in _first_bytes(data, suffixes, length):
        hashes = mix(hashes) + key
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    return np.sort(order[np.r_[False, same] | np.r_[same, False]])


def earlier_matches(data: np.ndarray, suffixes: np.ndarray, group: np.ndarray, place: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which suffixes of ``data`` have a previous factor of ``length`` bytes or more in their group.

    ``place`` sorts the suffixes of a group as in the corpus; equal ones are one place.
    The suffix array orders suffixes by their first ``length`` bytes, then by place.
    In that order, the previous smaller position of a suffix with an earlier match
    is its neighbour, and the next smaller one shares fewer bytes.
    """
    keys = list(_first_bytes(data, suffixes, length))
    order = np.lexsort((place, *keys[::-1], group))
    shared = group[order][1:] == group[order][:-1]
    for key in keys:
        shared &= key[order][1:] == key[order][:-1]
    # Rows that repeat a document share its places; none of them is earlier than the other.
    first = np.maximum.accumulate(np.where(np.r_[True, ~shared], np.arange(len(order)), 0))
    out = np.zeros(len(order), bool)
    out[order] = place[order] != place[order][first]
    return out


def _match_suffixes(length: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = [b for b in batches if b.num_rows]
        if not cut:
            return
        table = pa.Table.from_batches(cut)
        name, doc, mark, start = (table.column(c).to_numpy() for c in ("name", "doc", "mark", "start"))
        order = np.lexsort((start, mark, doc, name))
        table, name, doc, mark, start = table.take(order), name[order], doc[order], mark[order], start[order]
        text = np.cumsum(np.r_[False, (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1])])
        data, offsets = strings(table.column("bytes"))
        count = np.diff(offsets) - length + 1
        run = np.repeat(np.arange(len(count)), count)
        inner = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        # Whole groups at a time, up to a number of suffixes.
        edges = np.r_[0, np.flatnonzero(name[1:] != name[:-1]) + 1, len(name)]
        ends = np.cumsum(count)[edges[1:] - 1]
        repeats = np.zeros(len(run), bool)
        at = 0
        while at < len(run):
            to = int(ends[max(np.searchsorted(ends, at + SORTED, "right") - 1, np.searchsorted(ends, at, "right"))])
            some = at + with_rivals(data, offsets[run[at:to]] + inner[at:to], name[run[at:to]], length)
            r, i = run[some], inner[some]
            repeats[some] = earlier_matches(data, offsets[r] + i, name[r], (text[r] << 32) + start[r] + i, length)
            at = to
        # Back to runs of repeated windows.
        begins = np.flatnonzero(repeats & np.r_[True, ~repeats[:-1] | (run[1:] != run[:-1])])
        stops = np.flatnonzero(repeats & np.r_[~repeats[1:] | (run[1:] != run[:-1]), True])
        r = run[begins]
        yield pa.RecordBatch.from_arrays([pa.array(doc[r]), pa.array(mark[r]), pa.array((start[r] + inner[begins]).astype(np.int32)),
                                          pa.array((stops - begins + 1).astype(np.int32))], ["doc", "mark", "start", "windows"])
    return match


def _drop_repeats(length: int):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        for batch in batches:
            for piece in pieces(batch, "text"):
                rows = []
                for doc, text, runs in zip(piece.column("doc").to_pylist(), piece.column("text"), piece.column("runs")):
                    data, removed, spans = (text.as_py() or "").encode(), 0, 0
                    kept = data
                    if runs.is_valid and len(runs.values):
                        start = runs.values.field("start").to_numpy().astype(np.int64)
                        end = start + runs.values.field("windows").to_numpy() + length - 1
                        order = np.argsort(start, kind="stable")
                        start, end = start[order], np.maximum.accumulate(end[order])
                        first = np.r_[True, start[1:] > end[:-1]]
                        start, end = start[first], end[np.r_[np.flatnonzero(first)[1:] - 1, len(end) - 1]]
                        removed, spans = int((end - start).sum()), len(start)
                        kept = b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(data)]))
                    rows.append((None if doc == NO_ID else doc, len(data), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))], names)
    return drop


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the ``kept`` bytes.

    Texts are UTF-8 bytes, none for null. Repeats are judged on the input, so
    overlapping repeats all go, and a first copy stays whole. A removed run may
    end inside a character, which is why ``kept`` is binary. Rows without an id
    come last. Rows that share an id are ordered by their text's hash; equal rows
    count as one place and don't remove each other. An empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.hash(text).alias("mark"), text.alias("text"))
    buckets = 2 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    runs = texts.select("doc", "mark", "text").mapInArrow(_name_runs(length, buckets), "bucket int, runs binary")
    runs = runs.repartition(buckets, "bucket").mapInArrow(
        _match_runs, "doc long, mark int, start int, windows int, name long, rivals long").checkpoint()

    def of_documents(found: DataFrame, *columns: str) -> DataFrame:
        return found.groupBy("doc", "mark").agg(F.collect_list(F.struct(*columns)).alias("runs"))

    open_ = of_documents(runs.where(F.col("rivals").between(1, TOGETHER)), "start", "windows", "name")
    cut = texts.join(open_, ["doc", "mark"]).select("doc", "mark", "text", "runs").mapInArrow(
        _cut_runs(length), "name long, doc long, mark int, start int, bytes binary")
    matched = cut.repartition(buckets, "name").mapInArrow(_match_suffixes(length), "doc long, mark int, start int, windows int")
    crowded = runs.where(F.col("rivals") > TOGETHER)
    if not crowded.isEmpty():
        windows = texts.join(of_documents(crowded, "start", "windows", "name"), ["doc", "mark"]).select("doc", "mark", "text", "runs").mapInArrow(
            _hash_runs(length), "name long, content long, doc long, mark int, start int")
        matched = matched.unionByName(later_windows(windows.checkpoint()))
    repeated = of_documents(runs.where("rivals = 0").select("doc", "mark", "start", "windows").unionByName(matched), "start", "windows")
    # Both joins read the same columns of the texts, so that these are shuffled once.
    return texts.join(repeated, ["doc", "mark"], "left").select("doc", "text", "runs").mapInArrow(
        _drop_repeats(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
