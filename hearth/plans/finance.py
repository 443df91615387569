"""Household finance: category dimension, postings with transfer eliminations,
the monthly budget fact, the ledger and budget reports, and bank analytics.

Money sums are taken in decimal so totals do not depend on how partitions
are combined. Windows that run over a whole account or the whole ledger go
through :mod:`hearth.operators.ordered`, which splits them by day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.keys import surrogate_key
from hearth.functions.money import exact_sum, to_money
from hearth.functions.text import merchant_key, normalise_description
from hearth.functions.timeparts import month_end, utc_date, year_month
from hearth.operators.ordered import Key, running_totals
from hearth.operators.stats import exact_median

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


@dataclass(frozen=True)
class LedgerRules:
    """Account and category names the finance models single out."""

    budget_account: str = "C&V Budget"
    salary_account: str = "Lønkonto"
    building_account: str = "Byggekonto"
    transfer_category: str = "Kontooverførsel"
    replacement_category: str = "Anden indkomst"
    saving_type: str = "Saving"
    missing_category: str = "None"
    opening_date: str = "1999-01-01"
    opening_month: str = "1900-1"
    opening_description: str = "balance correction"
    opening_main_category: str = "Vis ikke"
    opening_amount: str = "8894.57"


RULES = LedgerRules()


def pointer_key(pointer: str, own_id: str) -> Column:
    """Join key for a nullable pointer column.

    A NULL pointer matches nothing; instead of sending every such row to the
    one reducer that NULL hashes to, it gets a key no real id can equal.
    """
    return F.coalesce(F.col(pointer), F.concat(F.lit("\u0000"), F.col(own_id)))


def category_dimension(tx: DataFrame, rules: LedgerRules = RULES) -> DataFrame:
    """Distinct categories with their attributes; the text sentinel and NULL are left out."""
    named = tx.where(F.col("category_name").isNotNull()
                     & (F.col("category_name") != rules.missing_category))
    return named.select(
        surrogate_key("category_name").alias("category_id"),
        "category_name", "main_category_name", "category_type", "expense_type",
    ).distinct()


def with_counter_account(tx: DataFrame) -> DataFrame:
    """Adds ``counter_account_name``: the account of the row this row's counter entry points at."""
    counter = tx.select(F.col("id").alias("_counter_id"), F.col("account_name").alias("counter_account_name"))
    left = tx.withColumn("_ptr", pointer_key("counter_entry_id", "id"))
    out = left.join(counter, left._ptr == counter._counter_id, "left")
    return out.drop("_ptr", "_counter_id")


def postings_with_eliminations(tx: DataFrame, rules: LedgerRules = RULES) -> DataFrame:
    """Every transaction as leg 0, plus two elimination legs for salary transfers into the budget account.

    Leg 1 negates the amount; leg 2 keeps it under the replacement category,
    so the total is unchanged. All legs come from one pass over the joined
    rows (an exploded array of leg numbers), not a three-way union.
    """
    p = with_counter_account(tx.select("id", "date", "account_name", "counter_entry_id", "description",
                                       "amount", "currency", "comment", "category_name"))
    eliminate = ((F.col("category_name") == rules.transfer_category)
                 & (F.col("account_name") == rules.budget_account)
                 & (F.col("counter_account_name") == rules.salary_account))
    legs = F.when(eliminate, F.array(F.lit(0), F.lit(1), F.lit(2))).otherwise(F.array(F.lit(0)))
    p = p.withColumn("leg", F.explode(legs))
    leg = F.col("leg")
    category = F.when(leg == 2, F.lit(rules.replacement_category)).otherwise(F.col("category_name"))
    p = p.withColumn("category_name", category)
    return p.select(
        surrogate_key("category_name").alias("category_id"),
        utc_date("date").alias("calendar_posting_id"),
        "category_name", "account_name", "description",
        F.when(leg == 1, -F.col("amount")).otherwise(F.col("amount")).alias("amount"),
        "currency", "comment", "counter_account_name",
        F.when(leg == 0, "original").otherwise("elimination").alias("transaction_type"),
        F.col("id").alias("posting_id"),
        leg.cast("int").alias("leg"),
    )


def budget_cells(budget: DataFrame) -> DataFrame:
    """One row per non-NULL month cell: ``id, year, category, type, month, amount``."""
    cells = F.array(*[F.struct(F.lit(i + 1).alias("month"), F.col(f"fields__{m}").alias("amount"))
                      for i, m in enumerate(MONTHS)])
    out = budget.select("id", "fields__year", "fields__category", "fields__type", F.inline(cells))
    return out.where(F.col("amount").isNotNull())


def monthly_budget_fact(budget: DataFrame) -> DataFrame:
    """Budget per month end, category and type; NULL cells dropped, zeros kept."""
    cells = budget_cells(budget)
    keyed = cells.select(
        month_end("fields__year", "month").alias("calendar_id"),
        surrogate_key("fields__category").alias("category_id"),
        F.col("fields__type").alias("transaction_type"),
        "amount")
    return keyed.groupBy("calendar_id", "category_id", "transaction_type").agg(
        exact_sum("amount").alias("amount"))


def ledger_balance_report(postings: DataFrame, calendar: DataFrame, categories: DataFrame,
                          rules: LedgerRules = RULES) -> DataFrame:
    """The budget account's postings with an opening row and a running balance, newest first."""
    p = postings.where(F.col("account_name") == rules.budget_account)
    # The calendar is a fixed 12-year dimension (4,383 rows): always safe to broadcast.
    cal = F.broadcast(calendar.select("calendar_id", "date_actual", "year", "month_zero_added"))
    j = p.join(cal, p.calendar_posting_id == cal.calendar_id, "left")
    cat = categories.select(F.col("category_id").alias("_cat_id"), "main_category_name",
                            F.col("category_type").alias("_dim_type"),
                            F.col("category_name").alias("_dim_name"))
    j = j.join(cat, j.category_id == cat._cat_id, "left")
    ctype = (F.when(F.col("counter_account_name") == rules.salary_account, "Income")
             .when(F.col("counter_account_name") == rules.building_account, "Expense")
             .when(F.col("_dim_type") == rules.saving_type, "Expense")
             .otherwise(F.col("_dim_type")))
    rows = j.select(
        F.col("date_actual"),
        F.concat(F.col("year"), F.lit("-"), F.col("month_zero_added")).alias("month"),
        "description", "account_name", "counter_account_name", "main_category_name",
        ctype.alias("category_type"),
        F.col("_dim_name").alias("category_name"),
        to_money("amount").alias("amount"),
        "posting_id", "leg",
        F.lit(1).alias("_opening_last"))
    spark = postings.sparkSession
    opening = spark.createDataFrame(
        [(rules.opening_date, rules.opening_month, rules.opening_description, rules.budget_account,
          rules.opening_main_category, "Income", rules.transfer_category, rules.opening_amount)],
        "d string, month string, description string, account_name string, main_category_name string, "
        "category_type string, category_name string, amount string")
    opening = opening.select(
        F.to_date("d").alias("date_actual"), "month", "description", "account_name",
        F.lit(None).cast("string").alias("counter_account_name"), "main_category_name",
        "category_type", "category_name", F.col("amount").cast("decimal(10,2)").alias("amount"),
        F.lit(None).cast("string").alias("posting_id"), F.lit(None).cast("int").alias("leg"),
        F.lit(0).alias("_opening_last"))
    rows = rows.unionByName(opening)
    order = [Key("date_actual"), Key("_opening_last"), Key("posting_id"), Key("leg"),
             Key("main_category_name"), Key("category_type"), Key("category_name")]
    buckets = [(F.col("date_actual"), True), (F.col("_opening_last"), True),
               (F.substring("posting_id", 1, 2), True)]
    out = running_totals(rows, order, buckets, row_number="row_number",
                         measure="amount", total="balance", total_type="decimal(38,2)")
    return out.select("date_actual", "month", "description", "account_name", "counter_account_name",
                      "main_category_name", "category_type", "category_name", "amount", "balance",
                      "row_number", "posting_id", "leg").orderBy(F.col("row_number").desc())


def budget_report(fact: DataFrame, calendar: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly budget amounts with calendar labels and category attributes."""
    cal = F.broadcast(calendar.select(
        F.col("calendar_id").alias("_cal_id"), "year", "month_actual", "month_name_long",
        "month_name_short", "month_zero_added"))
    cat = categories.select(F.col("category_id").alias("_cat_id"), "expense_type",
                            "main_category_name", "category_name")
    j = (fact.join(cal, fact.calendar_id == cal._cal_id, "left")
         .join(cat, fact.category_id == cat._cat_id, "left"))
    return j.select(
        F.col("transaction_type").alias("category_type"),
        "expense_type", "main_category_name", "category_name",
        F.col("year").cast("int").alias("year"),
        F.col("month_actual").cast("int").alias("month_actual"),
        "month_name_long", "month_name_short", "month_zero_added",
        F.concat(F.col("year"), F.lit("-"), F.col("month_zero_added")).alias("month"),
        to_money("amount").alias("amount"))


def account_running_balances(tx: DataFrame) -> DataFrame:
    """Per account: rows numbered by date then id, with an exact running balance."""
    rows = tx.select("account_name", "id", "date", to_money("amount").alias("amount"))
    out = running_totals(rows, [Key("date"), Key("id")], [(F.date_trunc("day", "date"), True)],
                         partition_by=["account_name"], row_number="row_number",
                         measure="amount", total="balance", total_type="decimal(38,2)")
    return out.select("account_name", "id", "date", "row_number", "amount", "balance")


def monthly_actuals_vs_budget(postings: DataFrame, fact: DataFrame, rules: LedgerRules = RULES) -> DataFrame:
    """Monthly actual postings of the budget account against the signed monthly budget."""
    actual = (postings.where(F.col("account_name") == rules.budget_account)
              .select(year_month("calendar_posting_id").alias("month"), "category_id", "amount")
              .where(F.col("month").isNotNull())
              .groupBy("month", "category_id").agg(exact_sum("amount").alias("actual")))
    signed = F.when(F.col("transaction_type") == "Income", F.col("amount")).otherwise(-F.col("amount"))
    budget = (fact.select(year_month("calendar_id").alias("month"), "category_id", signed.alias("amount"))
              .where(F.col("month").isNotNull())
              .groupBy("month", "category_id").agg(exact_sum("amount").alias("budget")))
    j = actual.join(budget, ["month", "category_id"], "full")
    a = F.coalesce(F.col("actual"), F.lit(0.0))
    b = F.coalesce(F.col("budget"), F.lit(0.0))
    return j.select("month", "category_id", a.alias("actual"), b.alias("budget"), (a - b).alias("variance"))


def monthly_cashflow(tx: DataFrame, rules: LedgerRules = RULES) -> DataFrame:
    """Inflow and outflow per month, account and main category, transfers left out."""
    rows = tx.where(~F.col("category_name").eqNullSafe(F.lit(rules.transfer_category)))
    amt = F.col("amount")
    return rows.groupBy(year_month("date").alias("month"), "account_name", "main_category_name").agg(
        F.coalesce(exact_sum(F.when(amt > 0, amt)), F.lit(0.0)).alias("inflow"),
        F.coalesce(exact_sum(F.when(amt < 0, amt)), F.lit(0.0)).alias("outflow"),
        F.count(F.lit(1)).alias("transactions"))


def transfer_pair_audit(tx: DataFrame, rules: LedgerRules = RULES) -> DataFrame:
    """Checks each transfer's counter entry: present, pointing back, opposite amount."""
    rows = tx.where(F.col("counter_entry_id").isNotNull()
                    | (F.col("category_name") == rules.transfer_category))
    rows = rows.select("id", "counter_entry_id", "account_name", "amount")
    counter = tx.select(F.col("id").alias("_c_id"), F.col("counter_entry_id").alias("_c_ptr"),
                        F.col("account_name").alias("counter_account_name"),
                        F.col("amount").alias("_c_amount"))
    rows = rows.withColumn("_ptr", pointer_key("counter_entry_id", "id"))
    j = rows.join(counter, rows._ptr == counter._c_id, "left")
    cents = (to_money("amount") + to_money("_c_amount"))
    status = (F.when(F.col("counter_entry_id").isNull(), "unpaired")
              .when(F.col("_c_id").isNull(), "dangling")
              .when(~F.col("_c_ptr").eqNullSafe(F.col("id")), "one_way")
              .when(cents != 0, "amount_mismatch")
              .otherwise("matched"))
    return j.select("id", "counter_entry_id", "account_name", "counter_account_name", "amount",
                    status.alias("status"))


def duplicate_transaction_candidates(tx: DataFrame) -> DataFrame:
    """Groups of two or more rows with equal account, UTC day, amount and normalised description."""
    keyed = tx.select("account_name", utc_date("date").alias("day"), "amount",
                      normalise_description("description").alias("description_norm"), "id")
    out = keyed.groupBy("account_name", "day", "amount", "description_norm").agg(
        F.count(F.lit(1)).alias("count"), F.sort_array(F.collect_list("id")).alias("ids"))
    return out.where(F.col("count") >= 2).select(
        "account_name", "day", "amount", "description_norm", "ids", "count")


def recurring_payments(tx: DataFrame, min_months: int = 6, min_share: float = 0.8,
                       gap_days: tuple[int, int] = (25, 35)) -> DataFrame:
    """Monthly recurring outflows per account and merchant.

    A series recurs when it spans ``min_months`` distinct months and at least
    ``min_share`` of the gaps between its consecutive distinct days fall within
    ``gap_days``. Gaps run over distinct days, at most one row per day per
    series, so the window stays small even for a very busy merchant.
    """
    out = tx.where(F.col("amount") < 0).select(
        "account_name", merchant_key("description").alias("description_norm"),
        utc_date("date").alias("day"), "amount")
    series = ["account_name", "description_norm"]
    days = out.groupBy(*series, "day").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*series).orderBy("day")
    gap = F.datediff("day", F.lag("day", 1).over(w))
    days = days.withColumn("gap", gap)
    lo, hi = gap_days
    per_series = days.groupBy(*series).agg(
        F.countDistinct(F.date_format("day", "yyyy-MM")).alias("months"),
        F.sum("n").alias("occurrences"),
        F.count("gap").alias("gaps"),
        F.sum(F.when(F.col("gap").between(lo, hi), 1).otherwise(0)).alias("good_gaps"),
        F.max("day").alias("last_day"))
    recurring = per_series.where((F.col("months") >= min_months)
                                 & (F.col("good_gaps") >= F.lit(min_share) * F.col("gaps"))
                                 & (F.col("gaps") > 0))
    medians = exact_median(out, series, "amount", "median_amount")
    j = recurring.join(medians, series, "left")
    return j.select(*series, F.col("months").cast("bigint"), F.col("occurrences").cast("bigint"),
                    "median_amount", "last_day")


def unusual_spending_flags(tx: DataFrame, min_rows: int = 10, k: float = 5.0) -> DataFrame:
    """Outflows above median + k x MAD of their account and category (groups of ``min_rows`` or more)."""
    out = tx.where(F.col("amount") < 0).select("id", "account_name", "category_name", "amount",
                                               F.abs("amount").alias("size"))
    group = ["account_name", "category_name"]
    m = exact_median(out, group, "size", "group_median", null_safe=True)
    with_m = out.join(m, [out[g].eqNullSafe(m[g]) for g in group], "inner")
    for g in group:
        with_m = with_m.drop(m[g])
    with_m = with_m.withColumn("dev", F.abs(F.col("size") - F.col("group_median")))
    d = exact_median(with_m, group, "dev", "group_mad", null_safe=True, count_as="n")
    j = with_m.join(d, [with_m[g].eqNullSafe(d[g]) for g in group], "inner")
    for g in group:
        j = j.drop(d[g])
    flagged = j.where((F.col("n") >= min_rows) & (F.col("group_mad") > 0)
                      & (F.col("size") > F.col("group_median") + k * F.col("group_mad")))
    return flagged.select("id", "account_name", "category_name", "amount", "group_median", "group_mad")


def category_attribute_conflicts(tx: DataFrame, rules: LedgerRules = RULES) -> DataFrame:
    """Category names with two or more attribute combinations in the category dimension."""
    dim = category_dimension(tx, rules)
    variants = dim.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sort_array(F.collect_set("main_category_name")).alias("main_categories"))
    variants = variants.where(F.col("variants") >= 2)
    counts = tx.groupBy(F.col("category_name").alias("_name")).agg(F.count(F.lit(1)).alias("transactions"))
    j = variants.join(counts, variants.category_name == counts._name, "left")
    return j.select("category_name", "variants", "transactions", "main_categories")


def working_day_spending(tx: DataFrame, calendar: DataFrame, rules: LedgerRules = RULES) -> DataFrame:
    """Yearly outflows on working days against weekends and holidays, with day counts."""
    cal = calendar.select("calendar_id", "year", "is_working_day")
    days = cal.groupBy("year").agg(
        F.sum(F.when(F.col("is_working_day"), 1).otherwise(0)).cast("bigint").alias("working_days"),
        F.sum(F.when(F.col("is_working_day"), 0).otherwise(1)).cast("bigint").alias("other_days"))
    outflows = tx.where((F.col("amount") < 0)
                        & ~F.col("category_name").eqNullSafe(F.lit(rules.transfer_category)))
    outflows = outflows.select(utc_date("date").alias("d"), "amount")
    j = outflows.join(F.broadcast(cal), outflows.d == cal.calendar_id, "inner")
    amt = F.col("amount")
    sums = j.groupBy("year").agg(
        exact_sum(F.when(F.col("is_working_day"), amt)).alias("working_outflow"),
        exact_sum(F.when(~F.col("is_working_day"), amt)).alias("other_outflow"))
    out = days.join(sums, "year", "left")
    return out.select("year",
                      F.coalesce(F.col("working_outflow"), F.lit(0.0)).alias("working_outflow"),
                      F.coalesce(F.col("other_outflow"), F.lit(0.0)).alias("other_outflow"),
                      "working_days", "other_days")


def monthly_spend_forecast(tx: DataFrame, rules: LedgerRules = RULES, window: int = 3) -> DataFrame:
    """Next month's outflow per main category.

    Monthly outflows (transfers left out) are filled with zeros between a
    category's first month and the latest month of the data. The forecast
    blends the mean of the last ``window`` months with the same month a year
    earlier, when the history reaches that far; otherwise it is the mean.
    """
    outflows = tx.where((F.col("amount") < 0)
                        & ~F.col("category_name").eqNullSafe(F.lit(rules.transfer_category)))
    monthly = outflows.groupBy("main_category_name",
                               F.trunc(utc_date("date"), "month").alias("month")).agg(
        exact_sum("amount").alias("outflow"))
    latest = monthly.select(F.max("month")).scalar()
    spans = monthly.groupBy("main_category_name").agg(F.min("month").alias("first_month"))
    grid = spans.select("main_category_name", F.explode(F.sequence(
        F.col("first_month"), latest, F.expr("interval 1 month"))).alias("month"))
    seen = monthly.select(F.col("main_category_name").alias("_cat"), F.col("month").alias("_month"), "outflow")
    filled = grid.join(seen, [grid.main_category_name.eqNullSafe(seen._cat),
                              grid.month == seen._month], "left").select(
        "main_category_name", "month", F.coalesce(F.col("outflow"), F.lit(0.0)).alias("outflow"))
    w = Window.partitionBy("main_category_name").orderBy("month")
    recent = w.rowsBetween(-(window - 1), 0)
    filled = filled.withColumns({
        "recent_mean": F.avg("outflow").over(recent),
        "history_months": F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "year_ago": F.lag("outflow", 11).over(w),
        "is_last": F.lead("month", 1).over(w).isNull(),
    })
    last = filled.where("is_last")
    forecast = F.when(F.col("year_ago").isNotNull(),
                      0.5 * F.col("recent_mean") + 0.5 * F.col("year_ago")).otherwise(F.col("recent_mean"))
    return last.select(
        F.add_months("month", 1).alias("forecast_month"), "main_category_name",
        F.col("history_months").cast("bigint").alias("history_months"),
        F.col("outflow").alias("last_month_outflow"),
        F.col("recent_mean").alias("recent_mean_outflow"),
        F.col("year_ago").alias("same_month_last_year"),
        forecast.alias("forecast_outflow"))


def calendar_for(spark: SparkSession, as_of: str = "2024-12-31") -> DataFrame:
    from hearth.plans.shared import calendar_dimension
    return calendar_dimension(spark, as_of)


def budget_total_check(budget: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Budget rows whose typed total is missing or differs from the sum of their month cells."""
    month_sum = None
    for m in MONTHS:
        cell = F.coalesce(F.col(f"fields__{m}"), F.lit(0.0))
        month_sum = cell if month_sum is None else month_sum + cell
    rows = budget.select("id", "fields__year", "fields__category", "fields__total",
                         month_sum.alias("month_sum"))
    diff = F.col("fields__total") - F.col("month_sum")
    flagged = rows.where(F.col("fields__total").isNull() | (F.abs(diff) > tolerance))
    return flagged.select("id", "fields__year", "fields__category", "fields__total", "month_sum",
                          diff.alias("difference"),
                          F.when(F.col("fields__total").isNull(), "missing_total")
                          .otherwise("mismatch").alias("status"))


# The same results stated in plain SQL (DuckDB dialect, tables as views by name); the tests compare them.
CATEGORY_DIMENSION_SQL = """
SELECT DISTINCT md5(category_name) AS category_id, category_name, main_category_name, category_type, expense_type
FROM bank_transactions WHERE category_name IS NOT NULL AND category_name <> 'None'
"""

MONTHLY_CASHFLOW_SQL = """
SELECT strftime(timezone('UTC', date), '%Y-%m') AS month, account_name, main_category_name,
       coalesce(CAST(sum(CAST(CASE WHEN amount > 0 THEN amount END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS inflow,
       coalesce(CAST(sum(CAST(CASE WHEN amount < 0 THEN amount END AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS outflow,
       count(*) AS transactions
FROM bank_transactions WHERE category_name IS DISTINCT FROM 'Kontooverførsel'
GROUP BY 1, 2, 3
"""

TRANSFER_PAIR_AUDIT_SQL = """
SELECT t.id, t.counter_entry_id, t.account_name, c.account_name AS counter_account_name, t.amount,
       CASE WHEN t.counter_entry_id IS NULL THEN 'unpaired'
            WHEN c.id IS NULL THEN 'dangling'
            WHEN c.counter_entry_id IS DISTINCT FROM t.id THEN 'one_way'
            WHEN round(t.amount * 100) + round(c.amount * 100) <> 0 THEN 'amount_mismatch'
            ELSE 'matched' END AS status
FROM bank_transactions t LEFT JOIN bank_transactions c ON c.id = t.counter_entry_id
WHERE t.counter_entry_id IS NOT NULL OR t.category_name = 'Kontooverførsel'
"""

BUDGET_TOTAL_CHECK_SQL = """
WITH s AS (
  SELECT id, fields__year, fields__category, fields__total,
         coalesce(fields__jan, 0) + coalesce(fields__feb, 0) + coalesce(fields__mar, 0) + coalesce(fields__apr, 0)
         + coalesce(fields__may, 0) + coalesce(fields__jun, 0) + coalesce(fields__jul, 0) + coalesce(fields__aug, 0)
         + coalesce(fields__sep, 0) + coalesce(fields__oct, 0) + coalesce(fields__nov, 0)
         + coalesce(fields__dec, 0) AS month_sum
  FROM budget_lines)
SELECT id, fields__year, fields__category, fields__total, month_sum, fields__total - month_sum AS difference,
       CASE WHEN fields__total IS NULL THEN 'missing_total' ELSE 'mismatch' END AS status
FROM s WHERE fields__total IS NULL OR abs(fields__total - month_sum) > 0.005
"""

POSTINGS_WITH_ELIMINATIONS_SQL = """
WITH p AS (
  SELECT t.*, c.account_name AS counter_account_name
  FROM bank_transactions t LEFT JOIN bank_transactions c ON t.counter_entry_id = c.id),
legs AS (
  SELECT p.*, l.leg FROM p, (VALUES (0), (1), (2)) l(leg)
  WHERE l.leg = 0 OR (p.category_name = 'Kontooverførsel' AND p.account_name = 'C&V Budget'
                      AND p.counter_account_name = 'Lønkonto'))
SELECT md5(coalesce(CASE WHEN leg = 2 THEN 'Anden indkomst' ELSE category_name END,
                    '_dbt_utils_surrogate_key_null_')) AS category_id,
       CAST(timezone('UTC', date) AS DATE) AS calendar_posting_id,
       CASE WHEN leg = 2 THEN 'Anden indkomst' ELSE category_name END AS category_name,
       account_name, description, CASE WHEN leg = 1 THEN -amount ELSE amount END AS amount,
       currency, comment, counter_account_name,
       CASE WHEN leg = 0 THEN 'original' ELSE 'elimination' END AS transaction_type,
       id AS posting_id, CAST(leg AS INTEGER) AS leg
FROM legs
"""
