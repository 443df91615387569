"""Brick-set collection: dimensions, facts and reports over owned sets and catalogue inventories.

Owned copies repeat set numbers heavily (one set can be a tenth of all rows),
so every query that multiplies copies by inventory lines first reduces the
owned table to one row per set number with its copy count. That aggregate is
combined map-side, which removes the hot key before any join shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.keys import surrogate_key
from hearth.functions.money import exact_sum
from hearth.functions.text import strip_spaces

SET_COLUMNS = ["lego_set_number", "lego_set_name", "lego_set_year", "lego_set_image_url", "lego_set_url"]
PART_COLUMNS = ["lego_inventory_number", "lego_part_number", "lego_part_name", "lego_part_url",
                "lego_part_image_url", "lego_part_color_name", "lego_part_color_rgb",
                "lego_part_color_is_transparent"]
MINIFIG_COLUMNS = ["lego_minifig_number", "lego_minifig_name", "lego_minifig_image_url"]

# Catalogue endpoints requested for every owned set number.
CATALOGUE_ENDPOINTS = [
    ("lego_sets", "/lego/sets/{}/"),
    ("lego_parts", "/lego/sets/{}/parts/"),
    ("lego_minifigs", "/lego/sets/{}/minifigs/"),
    ("lego_alternates", "/lego/sets/{}/alternates/"),
]


def copies_per_set(owned: DataFrame) -> DataFrame:
    """``set_number, copies``: owned copies per exact set number, NULL included."""
    return owned.groupBy(F.col("fields__set_number").alias("set_number")).agg(
        F.count(F.lit(1)).alias("copies"))


def not_spare(parts: DataFrame) -> DataFrame:
    return parts.where(~F.coalesce(F.col("is_spare"), F.lit(False)))


def owned_set_dimension(owned: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Distinct owned set numbers with catalogue details; unknown sets keep NULL details."""
    numbers = owned.select(F.col("fields__set_number").alias("n")).distinct()
    cat = catalogue.select("set_num", "name", "year", "set_img_url", "set_url")
    joined = numbers.join(cat, numbers.n == cat.set_num, "left")
    return joined.select(
        surrogate_key("n").alias("lego_set_id"),
        F.col("n").alias("lego_set_number"),
        F.col("name").alias("lego_set_name"),
        F.col("year").alias("lego_set_year"),
        F.col("set_img_url").alias("lego_set_image_url"),
        F.col("set_url").alias("lego_set_url"),
    ).distinct()


def part_dimension(parts: DataFrame) -> DataFrame:
    """One row per distinct inventory part line, keyed by the hashed ``inv_part_id``."""
    return parts.select(
        surrogate_key("inv_part_id").alias("lego_part_id"),
        F.col("inv_part_id").alias("lego_inventory_number"),
        F.col("part__part_num").alias("lego_part_number"),
        F.col("part__name").alias("lego_part_name"),
        F.col("part__part_url").alias("lego_part_url"),
        F.col("part__part_img_url").alias("lego_part_image_url"),
        F.col("color__name").alias("lego_part_color_name"),
        F.col("color__rgb").alias("lego_part_color_rgb"),
        F.col("color__is_trans").alias("lego_part_color_is_transparent"),
    ).distinct()


def minifig_dimension(minifigs: DataFrame) -> DataFrame:
    """Distinct figures; a figure with differing names or images keeps one row per variant."""
    return minifigs.select(
        surrogate_key("set_num").alias("lego_minifig_id"),
        F.col("set_num").alias("lego_minifig_number"),
        F.col("set_name").alias("lego_minifig_name"),
        F.col("set_img_url").alias("lego_minifig_image_url"),
    ).distinct()


def set_parts_fact(parts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per inventory part line with the catalogue's part count of its set."""
    cat = catalogue.select(F.col("set_num").alias("cat_set_num"), "num_parts")
    joined = parts.select("set_num", "inv_part_id", "quantity").join(
        cat, F.col("set_num") == F.col("cat_set_num"), "left")
    return joined.select(
        surrogate_key("set_num").alias("lego_set_id"),
        surrogate_key("inv_part_id").alias("lego_part_id"),
        F.col("quantity").alias("lego_part_quantity"),
        F.col("num_parts").alias("lego_set_total_quantity"),
    )


def minifig_inventory_fact(minifigs: DataFrame) -> DataFrame:
    """Distinct (figure, set, quantity) rows."""
    return minifigs.select(
        surrogate_key("set_num").alias("lego_minifig_id"),
        surrogate_key("_inventory_sets_set_num").alias("lego_set_id"),
        F.col("quantity").alias("lego_minifig_quantity"),
    ).distinct()


def collection_parts_report(fact: DataFrame, sets: DataFrame, parts: DataFrame) -> DataFrame:
    """Each part line with set and part descriptions, hashed keys dropped (15 columns)."""
    out = (fact.join(sets, "lego_set_id", "left")
           .join(parts, "lego_part_id", "left"))
    return out.select(*SET_COLUMNS, *PART_COLUMNS, "lego_part_quantity", "lego_set_total_quantity")


def collection_minifigs_report(fact: DataFrame, sets: DataFrame, figures: DataFrame) -> DataFrame:
    """Each figure-in-set row with set and figure descriptions, hashed keys dropped (9 columns)."""
    out = (fact.join(sets, "lego_set_id", "left")
           .join(figures, "lego_minifig_id", "left"))
    return out.select(*SET_COLUMNS, *MINIFIG_COLUMNS, "lego_minifig_quantity")


def catalogue_request_keys(owned: DataFrame) -> DataFrame:
    """Four catalogue request paths per distinct non-NULL owned set number, as written."""
    numbers = (owned.where(F.col("fields__set_number").isNotNull())
               .select(F.col("fields__set_number").alias("set_num")).distinct())
    n = F.col("set_num")
    reqs = []
    for resource, template in CATALOGUE_ENDPOINTS:
        head, tail = template.split("{}")
        reqs.append(F.struct(F.lit(resource).alias("resource"),
                             F.concat(F.lit(head), n, F.lit(tail)).alias("request_path")))
    return numbers.select("set_num", F.inline(F.array(*reqs)))


def part_colour_demand(owned: DataFrame, parts: DataFrame) -> DataFrame:
    """Pieces per part and colour over every owned copy, spares left out."""
    copies = copies_per_set(owned).where(F.col("set_number").isNotNull())
    lines = not_spare(parts).select("set_num", "part__part_num", "color__id", "color__name", "quantity")
    # Per (set, part, colour) first, so the copy multiplier applies to a small table.
    per_set = lines.groupBy("set_num", "part__part_num", "color__id").agg(
        F.sum("quantity").alias("q"), F.min("color__name").alias("color_name"))
    joined = per_set.join(copies, per_set.set_num == copies.set_number, "inner")
    return joined.groupBy(F.col("part__part_num").alias("part_num"),
                          F.col("color__id").alias("color_id")).agg(
        F.min("color_name").alias("color_name"),
        F.sum(F.col("q") * F.col("copies")).cast("bigint").alias("pieces"),
        F.count(F.lit(1)).alias("sets"),
    )


def duplicate_minifigs(owned: DataFrame, minifigs: DataFrame) -> DataFrame:
    """Figures held two or more times across all owned copies of the sets containing them."""
    copies = copies_per_set(owned).where(F.col("set_number").isNotNull())
    per_set = minifigs.groupBy("set_num", "_inventory_sets_set_num").agg(
        F.sum("quantity").alias("q"), F.min("set_name").alias("name"))
    joined = per_set.join(copies, per_set._inventory_sets_set_num == copies.set_number, "inner")
    out = joined.groupBy(F.col("set_num").alias("figure_num")).agg(
        F.min("name").alias("figure_name"),
        F.sum(F.col("q") * F.col("copies")).cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("sets"),
    )
    return out.where(F.col("copies") >= 2)


def unmatched_owned_sets(owned: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Owned set numbers missing from the catalogue, with a repaired number where one matches."""
    copies = copies_per_set(owned)
    known = catalogue.select(F.col("set_num").alias("known"))
    missing = copies.join(known, copies.set_number == known.known, "left_anti")
    trimmed = strip_spaces(F.col("set_number"))
    repaired = F.when(F.col("set_number").isNull(), F.lit(None).cast("string")) \
        .when(trimmed.contains("-"), trimmed).otherwise(F.concat(trimmed, F.lit("-1")))
    missing = missing.withColumn("_repaired", repaired)
    hit = catalogue.select(F.col("set_num").alias("suggested_set_num"))
    out = missing.join(hit, missing._repaired == hit.suggested_set_num, "left")
    return out.select("set_number", "copies", "suggested_set_num")


def owned_sets_by_year_theme(owned: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Distinct sets, copies, part counts and spend per catalogue year and theme."""
    per_set = owned.groupBy(F.col("fields__set_number").alias("set_number")).agg(
        F.count(F.lit(1)).alias("copies"), F.sum(F.col("fields__price").cast("decimal(38,10)")).alias("spent"))
    cat = catalogue.select("set_num", "year", "theme_id", "num_parts")
    joined = per_set.join(cat, per_set.set_number == cat.set_num, "inner")
    return joined.groupBy("year", "theme_id").agg(
        F.count(F.lit(1)).alias("sets"),
        F.sum("copies").cast("bigint").alias("copies"),
        F.coalesce(F.sum(F.col("num_parts") * F.col("copies")), F.lit(0)).cast("bigint").alias("parts"),
        F.sum("spent").cast("double").alias("spent"),
    )


def set_inventory_reconciliation(catalogue: DataFrame, parts: DataFrame) -> DataFrame:
    """Stated part count of each catalogued set against the pieces its lines add up to."""
    spare = F.coalesce(F.col("is_spare"), F.lit(False))
    totals = parts.groupBy(F.col("set_num").alias("line_set")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(~spare, F.col("quantity")).otherwise(0)).alias("pieces"),
        F.sum(F.when(spare, F.col("quantity")).otherwise(0)).alias("spare_pieces"))
    cat = catalogue.select("set_num", "num_parts")
    j = cat.join(totals, cat.set_num == totals.line_set, "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    pieces = F.coalesce(F.col("pieces"), F.lit(0)).cast("bigint")
    status = (F.when(lines == 0, "no_inventory")
              .when(F.col("num_parts").isNull(), "unknown")
              .when(pieces == F.col("num_parts"), "match")
              .otherwise("mismatch"))
    return j.select("set_num", "num_parts", lines.alias("lines"), pieces.alias("pieces"),
                    F.coalesce(F.col("spare_pieces"), F.lit(0)).cast("bigint").alias("spare_pieces"),
                    status.alias("status"))


def approx_distinct_parts_by_theme(catalogue: DataFrame, parts: DataFrame,
                                   rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (part, colour) pairs per theme.

    ``rsd`` 0.01 keeps the standard error at 1%, so the stated 5% bound holds
    with a wide margin; sketches merge map-side, so a large theme costs no
    more memory than a small one.
    """
    cat = catalogue.select(F.col("set_num").alias("cat_set"), "theme_id")
    j = parts.select("set_num", "part__part_num", "color__id").join(
        cat, F.col("set_num") == F.col("cat_set"), "inner")
    out = j.groupBy("theme_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(F.struct("part__part_num", "color__id"), rsd).alias("approx"))
    return out.select("theme_id", "lines",
                      F.least(F.col("approx"), F.col("lines")).cast("double").alias("approx_combinations"))


def top_parts_by_set_count(parts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` parts found in the most distinct sets, colour and spares ignored."""
    per_set = not_spare(parts).groupBy("part__part_num", "set_num").agg(
        F.sum("quantity").alias("q"), F.min("part__name").alias("name"))
    per_part = per_set.groupBy(F.col("part__part_num").alias("part_num")).agg(
        F.min("name").alias("part_name"),
        F.count(F.lit(1)).alias("sets"),
        F.sum("q").cast("bigint").alias("pieces"))
    top = per_part.orderBy(F.col("sets").desc(), F.col("part_num").asc()).limit(k)
    # The window runs over the k rows left after the top-k, not over the parts.
    w = F.row_number().over(Window.orderBy(F.col("sets").desc(), F.col("part_num").asc()))
    return top.select(w.cast("int").alias("rank"), "part_num", "part_name", "sets", "pieces")


def alternate_builds_per_set(owned: DataFrame, alternates: DataFrame) -> DataFrame:
    """Alternate builds the catalogue offers for each owned set number."""
    numbers = (owned.where(F.col("fields__set_number").isNotNull())
               .select(F.col("fields__set_number").alias("set_number")).distinct())
    alt = alternates.select("set_num", "num_parts", "_inventory_sets_set_num")
    j = numbers.join(alt, numbers.set_number == alt._inventory_sets_set_num, "inner")
    return j.groupBy("set_number").agg(
        F.count(F.lit(1)).alias("alternates"),
        F.sort_array(F.collect_list("set_num")).alias("alternate_nums"),
        F.max("num_parts").alias("max_parts"))


def alternate_build_feasibility(alternates: DataFrame, parts: DataFrame, owned: DataFrame) -> DataFrame:
    """Whether each alternate build can be made from the parts of owned copies of its base set.

    An alternate is built from one catalogue set. It is feasible when the
    collection owns that set and the owned copies hold at least as many
    non-spare pieces as the alternate needs. ``collection_pieces`` also shows
    the pieces of the whole collection, for builds that may borrow from other sets.
    """
    copies = copies_per_set(owned).where(F.col("set_number").isNotNull())
    pieces = not_spare(parts).groupBy(F.col("set_num").alias("piece_set")).agg(
        F.sum("quantity").alias("set_pieces"))
    owned_pieces = copies.join(pieces, copies.set_number == pieces.piece_set, "left").select(
        "set_number", "copies",
        (F.coalesce(F.col("set_pieces"), F.lit(0)) * F.col("copies")).alias("owned_pieces"))
    # Scalar subquery: one number, computed once and shared by every row.
    collection = owned_pieces.select(F.sum("owned_pieces")).scalar()
    alt = alternates.select(F.col("set_num").alias("alternate_num"), F.col("name").alias("alternate_name"),
                            "designer_name", F.col("num_parts").alias("needed_parts"),
                            F.col("_inventory_sets_set_num").alias("base_set_num"))
    j = alt.join(owned_pieces, alt.base_set_num == owned_pieces.set_number, "left")
    available = F.coalesce(F.col("owned_pieces"), F.lit(0)).cast("bigint")
    return j.select(
        "alternate_num", "alternate_name", "designer_name", "base_set_num",
        F.coalesce(F.col("copies"), F.lit(0)).cast("bigint").alias("base_copies"),
        F.col("needed_parts").cast("bigint").alias("needed_parts"),
        available.alias("available_pieces"),
        F.coalesce(collection, F.lit(0)).cast("bigint").alias("collection_pieces"),
        ((F.coalesce(F.col("copies"), F.lit(0)) > 0)
         & (available >= F.col("needed_parts"))).alias("feasible"),
    )


def unowned_set_needs(owned: DataFrame, parts: DataFrame) -> DataFrame:
    """Pieces that each set outside the collection needs, by part and colour, with how many the collection holds (``stock``).

    Both sides are summed before they meet, so a part found in every set costs one
    stock row and one row per set.
    """
    numbers = owned.where("fields__set_number is not null").select(F.col("fields__set_number").alias("_owned")).distinct()
    needs = not_spare(parts).join(numbers, F.col("set_num") == F.col("_owned"), "left_anti").groupBy(
        "set_num", F.col("part__part_num").alias("part_num"), F.col("color__id").alias("color_id")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("needed"))
    stock = part_colour_demand(owned, parts).select(F.col("part_num").alias("_part"), F.col("color_id").alias("_color"), "pieces")
    held = needs.join(stock, F.col("part_num").eqNullSafe(F.col("_part")) & F.col("color_id").eqNullSafe(F.col("_color")), "left")
    return held.select("set_num", "part_num", "color_id", "needed", F.coalesce("pieces", F.lit(0)).alias("stock"))


def unowned_set_buildability(needs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """How much of each set the collection's pieces could build; each set is judged alone, with the whole stock."""
    short = F.col("needed") > F.col("stock")
    sets = needs.groupBy("set_num").agg(
        F.sum("needed").alias("pieces_needed"), F.sum(F.least("needed", "stock")).alias("pieces_in_stock"), F.count_if(short).alias("missing_lots"))
    names = catalogue.select(F.col("set_num").alias("_set"), F.col("name").alias("set_name"))
    return sets.join(names, F.col("set_num") == F.col("_set"), "left").select(
        "set_num", "set_name", "pieces_needed", "pieces_in_stock", "missing_lots", (F.col("missing_lots") == 0).alias("buildable"))


def collection_spend_by_year(owned: DataFrame) -> DataFrame:
    """Copies, priced copies, spend and average price per UTC purchase year."""
    out = owned.groupBy(F.year("fields__bought").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count("fields__price").alias("priced"),
        F.coalesce(exact_sum("fields__price"), F.lit(0.0)).alias("spent"))
    return out.withColumn("avg_price", F.when(F.col("priced") > 0, F.col("spent") / F.col("priced")))


# The same results stated in plain SQL (DuckDB dialect, tables as views by name); the tests compare them.
KEY_NULL = "'_dbt_utils_surrogate_key_null_'"

OWNED_SET_DIMENSION_SQL = f"""
SELECT DISTINCT md5(coalesce(o.fields__set_number, {KEY_NULL})) AS lego_set_id,
       o.fields__set_number AS lego_set_number, c.name AS lego_set_name, c.year AS lego_set_year,
       c.set_img_url AS lego_set_image_url, c.set_url AS lego_set_url
FROM owned_sets o LEFT JOIN set_catalogue c ON o.fields__set_number = c.set_num
"""

MINIFIG_DIMENSION_SQL = f"""
SELECT DISTINCT md5(coalesce(set_num, {KEY_NULL})) AS lego_minifig_id, set_num AS lego_minifig_number,
       set_name AS lego_minifig_name, set_img_url AS lego_minifig_image_url
FROM set_minifigs
"""

MINIFIG_INVENTORY_FACT_SQL = f"""
SELECT DISTINCT md5(coalesce(set_num, {KEY_NULL})) AS lego_minifig_id,
       md5(coalesce(_inventory_sets_set_num, {KEY_NULL})) AS lego_set_id, quantity AS lego_minifig_quantity
FROM set_minifigs
"""

SET_PARTS_FACT_SQL = f"""
SELECT md5(coalesce(p.set_num, {KEY_NULL})) AS lego_set_id,
       md5(coalesce(CAST(p.inv_part_id AS VARCHAR), {KEY_NULL})) AS lego_part_id,
       p.quantity AS lego_part_quantity, c.num_parts AS lego_set_total_quantity
FROM set_parts p LEFT JOIN set_catalogue c ON p.set_num = c.set_num
"""

CATALOGUE_REQUEST_KEYS_SQL = """
SELECT s.n AS set_num, r.resource, r.head || s.n || r.tail AS request_path
FROM (SELECT DISTINCT fields__set_number AS n FROM owned_sets WHERE fields__set_number IS NOT NULL) s,
     (VALUES ('lego_sets', '/lego/sets/', '/'), ('lego_parts', '/lego/sets/', '/parts/'),
             ('lego_minifigs', '/lego/sets/', '/minifigs/'),
             ('lego_alternates', '/lego/sets/', '/alternates/')) r(resource, head, tail)
"""

SET_INVENTORY_RECONCILIATION_SQL = """
WITH t AS (
  SELECT set_num, count(*) AS lines,
         sum(CASE WHEN coalesce(is_spare, false) THEN 0 ELSE quantity END) AS pieces,
         sum(CASE WHEN coalesce(is_spare, false) THEN quantity ELSE 0 END) AS spare_pieces
  FROM set_parts GROUP BY set_num)
SELECT c.set_num, c.num_parts, CAST(coalesce(t.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(t.pieces, 0) AS BIGINT) AS pieces, CAST(coalesce(t.spare_pieces, 0) AS BIGINT) AS spare_pieces,
       CASE WHEN coalesce(t.lines, 0) = 0 THEN 'no_inventory' WHEN c.num_parts IS NULL THEN 'unknown'
            WHEN coalesce(t.pieces, 0) = c.num_parts THEN 'match' ELSE 'mismatch' END AS status
FROM set_catalogue c LEFT JOIN t ON c.set_num = t.set_num
"""

DUPLICATE_MINIFIGS_SQL = """
SELECT m.set_num AS figure_num, min(m.set_name) AS figure_name, CAST(sum(m.quantity) AS BIGINT) AS copies,
       count(DISTINCT m._inventory_sets_set_num) AS sets
FROM owned_sets o JOIN set_minifigs m ON m._inventory_sets_set_num = o.fields__set_number
GROUP BY m.set_num HAVING sum(m.quantity) >= 2
"""

PART_COLOUR_DEMAND_SQL = """
SELECT p.part__part_num AS part_num, p.color__id AS color_id, min(p.color__name) AS color_name,
       CAST(sum(p.quantity) AS BIGINT) AS pieces, count(DISTINCT p.set_num) AS sets
FROM owned_sets o JOIN set_parts p ON p.set_num = o.fields__set_number
WHERE NOT coalesce(p.is_spare, false)
GROUP BY p.part__part_num, p.color__id
"""

TOP_PARTS_BY_SET_COUNT_SQL = """
WITH per AS (
  SELECT part__part_num AS part_num, min(part__name) AS part_name, count(DISTINCT set_num) AS sets,
         CAST(sum(quantity) AS BIGINT) AS pieces
  FROM set_parts WHERE NOT coalesce(is_spare, false) GROUP BY part__part_num)
SELECT CAST(row_number() OVER (ORDER BY sets DESC, part_num) AS INTEGER) AS rank, part_num, part_name, sets, pieces
FROM per QUALIFY rank <= 20
"""

COLLECTION_SPEND_BY_YEAR_SQL = """
SELECT CAST(year(timezone('UTC', fields__bought)) AS INTEGER) AS year, count(*) AS copies,
       count(fields__price) AS priced,
       coalesce(CAST(sum(CAST(fields__price AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS spent,
       CASE WHEN count(fields__price) > 0
            THEN coalesce(CAST(sum(CAST(fields__price AS DECIMAL(38, 10))) AS DOUBLE), 0.0) / count(fields__price)
       END AS avg_price
FROM owned_sets GROUP BY 1
"""
