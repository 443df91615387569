"""Mixes sources to target weights by weighted sampling without replacement.

Each source gets a share of the corpus by its weight. Where the share exceeds
the source, the source is taken in complete epochs first; the rest is a weighted
sample: every document draws an exponential key scaled by its quality weight
(Efraimidis and Spirakis), keys are sorted within the source, and documents are
taken in that order until the word budget is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.ordered import Key, running_totals
from hearth.session import checkpoint_root

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Most times any document may be taken.
MOST_EPOCHS = 3
#: Weights by a source's place in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Parts of a source's key order that are summed on their own.
PARTS = 4096


def text_quality(text: Column) -> Column:
    """Weight from 0.05 to 1: the share of a text's characters that are letters, spaces or plain punctuation."""
    plain = F.length(F.regexp_replace(text, r"[^\p{L}\s.,;:'()-]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(plain / F.nullif(F.length(text), F.lit(0)), F.lit(0.05)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """Adds each source's ``target``: its weighted share of all words, at most ``most`` times its own.

    ``sizes`` has one row per ``source`` with its ``source_size``. What a capped
    source can't take is shared again by weight among the others, which is the
    same as filling all sources at one common level: sources are ordered by the
    level at which they are full, and the level is the first that the words left
    over don't reach.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(place) - 1, F.lit(len(weights))) + 1).cast("int"))
    full = sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size").cast("double") * most)
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy()
    full = full.withColumns({
        "_left": F.sum("source_size").over(all_rows) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)),
        "_weights": F.sum("_weight").over(all_rows) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))})
    level = F.col("_left") / F.col("_weights")
    full = full.withColumn("_level", F.max(F.when(level <= F.col("_cap") / F.col("_weight"), level)).over(all_rows))
    return full.withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap")))).drop(
        "_weight", "_cap", "_left", "_weights", "_level")


def sample_bounds(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how many whole epochs to take and which keys get one more.

    ``drawn`` has ``source``, ``size`` and ``key`` of each document. Documents are
    taken up to ``last_key`` while they fit whole; ``fill_key`` is the document
    after them whose size comes nearest to the words still missing, if it brings
    the source closer to its target.
    """
    # Keys run from 0 without end; 1 - exp(-key) keeps their order between 0 and 1.
    part = F.floor((1 - F.exp(-F.col("key"))) * PARTS)
    summed = running_totals(drawn, [Key("key")], [(part, True)], partition_by=["source"], row_number=None,
                            measure="size", total="through", total_type="bigint")
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)).cast("int")
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - epochs * F.col("source_size"))

    def of_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
        return rows.join(sources.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of"))).drop("_of")

    fits = of_source(summed, targets.select("source", "rest")).where("through <= rest and rest > 0")
    fits = fits.groupBy("source").agg(F.max("key").alias("last_key"), F.max("through").alias("filled"))
    bounds = targets.join(fits.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")
    bounds = bounds.withColumn("last_key", F.coalesce("last_key", F.lit(-1.0))).withColumn("gap", F.col("rest") - F.coalesce("filled", F.lit(0)))
    miss = F.abs(F.col("size") - F.col("gap"))
    later = of_source(drawn, bounds.select("source", "last_key", "gap")).where((F.col("key") > F.col("last_key")) & (miss < F.col("gap")))
    fill = later.groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "key"))["key"].alias("fill_key"))
    return bounds.join(fill.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")), "left").select(
        "source", "source_size", "target", "epochs", "last_key", "fill_key")


def mix_sources(docs: DataFrame, quality: Column | None = None, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """One row per document with how often the mix takes it.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its
    source, in words), ``taken`` (words taken, repeats counted), ``copies``,
    ``source``, and ``row`` with the input's columns. Documents are taken whole.
    ``quality`` weighs the draws, by default :func:`text_quality`. Null and empty
    texts have no words; a source without words is not taken. A null source is a
    source of its own. Draws depend on the seed, id and text alone, so reruns
    agree and equal rows are taken together.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col("row.text")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col("row.doc_id"), text), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    drawn = rows.select(
        "row", F.col("row.source").alias("source"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (-F.log(uniform) / (text_quality(text) if quality is None else quality)).alias("key"))
    numbers = drawn.select("source", "size", "key").checkpoint()
    targets = source_targets(numbers.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    bounds = sample_bounds(numbers, targets).alias("b")
    one_more = (F.col("d.key") <= F.col("b.last_key")) | F.coalesce(F.col("d.key") == F.col("b.fill_key"), F.lit(False))
    copies = F.col("b.epochs") + one_more.cast("int")
    return drawn.alias("d").join(bounds, F.col("d.source").eqNullSafe(F.col("b.source"))).select(
        F.col("d.row.doc_id").alias("doc_id"), "d.size", "b.source_size", "b.target", (F.col("d.size") * copies).alias("taken"),
        copies.alias("copies"), "d.source", "d.row")
