"""Spending per merchant, with merchants recognised in free-text descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.text import normalise_description
from hearth.functions.timeparts import utc_date
from hearth.plans.finance import RULES, LedgerRules

MONEY = "decimal(38,10)"


def merchant_spending(tx: DataFrame, rules: LedgerRules = RULES) -> DataFrame:
    """One row per merchant with its transactions, spellings, money and first and last day.

    Towns, card prefixes and references vary, while a merchant's name comes back: the
    merchant is the pair of neighbouring words that most transactions contain (of equal
    ones, the first in the description). A description of one word is its own merchant;
    one without words gives ``''``. Transfers are left out.

    Transactions are summed per description first, so a frequent one is a single row
    from then on.
    """
    amount, day = F.col("amount"), utc_date("date")
    spellings = tx.where(~F.col("category_name").eqNullSafe(F.lit(rules.transfer_category))).groupBy("description").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(F.when(amount < 0, amount).cast(MONEY)).alias("outflow"),
        F.sum(F.when(amount > 0, amount).cast(MONEY)).alias("inflow"), F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    sums = [*[F.sum(c).alias(c) for c in ("transactions", "spellings", "outflow", "inflow")], F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")]
    texts = spellings.withColumns({"text": F.coalesce(normalise_description("description"), F.lit("")), "spellings": F.lit(1)}).groupBy("text").agg(*sums)

    words = F.split("text", " ")
    pairs = F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda word, i: F.concat_ws(" ", F.get(words, i), word))
    # A single word holds no blank, so it can't be taken for a pair.
    names = F.when(F.size(words) > 1, F.array_distinct(pairs)).otherwise(F.array("text"))
    named = texts.select("*", F.posexplode(names).alias("place", "merchant"))
    common = named.groupBy("merchant").agg(F.sum("transactions").alias("common"))
    chosen = named.join(common, "merchant").groupBy("text").agg(
        F.min_by(F.struct("merchant", *[c for c in texts.columns if c != "text"]), F.struct(-F.col("common"), F.col("place"))).alias("row"))
    return chosen.select("row.*").groupBy("merchant").agg(*sums).withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("outflow", "inflow")})
