"""Assigns documents to shards on a consistent-hash ring with bounded loads.

Shards own several points (virtual nodes) on a ring of hash cells. A document
hashes to a cell and belongs to the next point clockwise. No shard may hold more
than its fair share of rows: documents that overflow a full shard continue
clockwise to the next point whose shard has room. Only the overflow leaves its
home shard, so adding rows or shards moves few documents, and the row counts of
any two shards differ by one at most.

Only row counts per point, at most ``shards * points`` numbers, are planned on
the driver; documents are ranked and placed with DataFrame functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.ordered import Key, running_totals
from hearth.session import checkpoint_root

#: Cells of the ring. Each cell is ranked in one task, so cells are kept small.
CELLS = 1 << 16


def _cell(*values: Column) -> Column:
    return F.pmod(F.xxhash64(*values), F.lit(CELLS)).cast("int")


def ring_points(spark, shards: int, points: int) -> list[tuple[int, int]]:
    """``(cell, shard)`` of every virtual node, clockwise, at most one for each cell.

    A node's cell depends on its shard and its number within the shard, so nodes
    stay where they are when shards are added.
    """
    shard, number = F.floor(F.col("id") / points).cast("int"), F.col("id") % points
    nodes = spark.range(shards * points).select(_cell(F.lit("point"), shard, number).alias("cell"), shard.alias("shard"))
    return [(r.cell, r.shard) for r in nodes.groupBy("cell").agg(F.min("shard").alias("shard")).orderBy("cell").collect()]


def plan_overflow(owners: list[int], loads: list[int], shards: int) -> list[dict]:
    """Splits each point's documents, by rank, into runs that stay or move on.

    ``owners`` and ``loads`` hold each point's shard and row count, clockwise.
    A shard keeps its own documents up to its capacity, in ring order; what is
    left over is carried clockwise, once around, to shards with room.
    """
    total = sum(loads)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    runs: list[dict] = []

    def place(point: int, first: int, rows: int, shard: int) -> None:
        runs.append({"point": point, "first": first, "last": first + rows - 1, "shard": shard, "slot": filled[shard]})
        filled[shard] += rows
        room[shard] -= rows

    def move_on(carried: list[list[int]], shard: int) -> None:
        while carried and room[shard]:
            point, first, rows = carried[0]
            moved = min(rows, room[shard])
            place(point, first, moved, shard)
            carried[0] = [point, first + moved, rows - moved]
            if moved == rows:
                carried.pop(0)

    waiting: dict[int, list[int]] = {}
    for point, (shard, load) in enumerate(zip(owners, loads)):
        kept = min(load, room[shard])
        if kept:
            place(point, 0, kept, shard)
        if load > kept:
            waiting[point] = [point, kept, load - kept]
    carried: list[list[int]] = []
    for step in range(2 * len(owners)):
        point = step % len(owners)
        if step < len(owners) and point in waiting:
            carried.append(waiting[point])
        move_on(carried, owners[point])
    # A shard may have lost all its points to others in the same cells; it takes what is still carried.
    for shard in range(shards):
        move_on(carried, shard)
    return runs


def shard_documents(docs: DataFrame, shards: int = 16, points: int = 128) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``, ``grown_shard``, and ``row`` with the input's columns.

    ``size`` is the text's UTF-8 bytes plus one (a null text has none), ``slot``
    numbers a shard's documents from 0 without gaps. Balance is by ``rows``, so a
    document's shard after adding a shard depends on the others and
    ``grown_shard`` is null. Documents without an id are spread by their text's
    checksum; equal rows are interchangeable. An empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce(F.col("row.text"), F.lit(""))
    crc = F.crc32(F.encode(text, "UTF-8"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).select(
        F.col("row.doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        crc.alias("text_crc32"), _cell(F.col("row.doc_id"), F.when(F.col("row.doc_id").isNull(), crc)).alias("cell"), "row")

    nodes = ring_points(spark, shards, points)
    # The point of a cell: how many points lie before it, back to the first one past the last.
    marks = spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps([c for c, _ in nodes])), "array<int>")).alias("at"))
    steps = marks.select((F.col("at") + 1).alias("cell"), F.lit(1).alias("n"))
    cells = spark.range(CELLS).select(F.col("id").cast("int").alias("cell")).join(steps, "cell", "left")
    arcs = running_totals(cells, [Key("cell")], [((F.col("cell") / 1024).cast("int"), True)],
                          row_number=None, measure="n", total="point", total_type="bigint")
    arcs = arcs.select("cell", (F.coalesce("point", F.lit(0)) % len(nodes)).cast("int").alias("point"))
    before = Window.partitionBy("point").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    arcs = arcs.join(rows.groupBy("cell").count(), "cell").withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).checkpoint()

    loads = {r.point: r.load for r in arcs.groupBy("point").agg(F.sum("count").alias("load")).collect()}
    plan = plan_overflow([s for _, s in nodes], [loads.get(i, 0) for i in range(len(nodes))], shards)
    runs = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(plan)), "array<struct<point:int,first:bigint,last:bigint,shard:int,slot:bigint>>")))

    # Both broadcasts are bounded by the ring: 65,536 cells, and a few runs for each virtual node.
    place = F.row_number().over(Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size"))
    ranked = rows.withColumn("place", place).join(F.broadcast(arcs.drop("count")), "cell").alias("r")
    rank = F.col("r.before") + F.col("r.place") - 1
    return ranked.join(F.broadcast(runs).alias("p"), (F.col("r.point") == F.col("p.point")) & rank.between(F.col("p.first"), F.col("p.last"))).select(
        "r.doc_id", "r.size", "r.text_crc32", F.lit("rows").alias("law"), "p.shard",
        (F.col("p.slot") + rank - F.col("p.first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "r.row")
