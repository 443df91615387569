"""Finance jobs: each reads the landed tables under ``root`` and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.plans import finance as fin
from hearth.plans import merchants
from hearth.plans.shared import calendar_dimension, time_of_day_dimension
from hearth.session import use_utc
from hearth.sources.tables import read_table

# Reference date of the shared calendar the reports join.
CALENDAR_AS_OF = "2024-12-31"


def _tx(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "bank_transactions")


def _budget(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "budget_lines")


def calendar(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return calendar_dimension(spark, CALENDAR_AS_OF)


def time_of_day(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return time_of_day_dimension(spark)


def category_dimension(spark: SparkSession, root: str) -> DataFrame:
    return fin.category_dimension(_tx(spark, root))


def postings_with_eliminations(spark: SparkSession, root: str) -> DataFrame:
    return fin.postings_with_eliminations(_tx(spark, root))


def monthly_budget_fact(spark: SparkSession, root: str) -> DataFrame:
    return fin.monthly_budget_fact(_budget(spark, root))


def ledger_balance_report(spark: SparkSession, root: str) -> DataFrame:
    tx = _tx(spark, root)
    return fin.ledger_balance_report(fin.postings_with_eliminations(tx),
                                     calendar_dimension(spark, CALENDAR_AS_OF),
                                     fin.category_dimension(tx))


def budget_report(spark: SparkSession, root: str) -> DataFrame:
    tx, budget = _tx(spark, root), _budget(spark, root)
    return fin.budget_report(fin.monthly_budget_fact(budget),
                             calendar_dimension(spark, CALENDAR_AS_OF),
                             fin.category_dimension(tx))


def account_running_balances(spark: SparkSession, root: str) -> DataFrame:
    return fin.account_running_balances(_tx(spark, root))


def monthly_actuals_vs_budget(spark: SparkSession, root: str) -> DataFrame:
    tx, budget = _tx(spark, root), _budget(spark, root)
    return fin.monthly_actuals_vs_budget(fin.postings_with_eliminations(tx), fin.monthly_budget_fact(budget))


def monthly_cashflow(spark: SparkSession, root: str) -> DataFrame:
    return fin.monthly_cashflow(_tx(spark, root))


def transfer_pair_audit(spark: SparkSession, root: str) -> DataFrame:
    return fin.transfer_pair_audit(_tx(spark, root))


def duplicate_transaction_candidates(spark: SparkSession, root: str) -> DataFrame:
    return fin.duplicate_transaction_candidates(_tx(spark, root))


def recurring_payments(spark: SparkSession, root: str) -> DataFrame:
    return fin.recurring_payments(_tx(spark, root))


def unusual_spending_flags(spark: SparkSession, root: str) -> DataFrame:
    return fin.unusual_spending_flags(_tx(spark, root))


def category_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return fin.category_attribute_conflicts(_tx(spark, root))


def working_day_spending(spark: SparkSession, root: str) -> DataFrame:
    return fin.working_day_spending(_tx(spark, root), calendar_dimension(spark, CALENDAR_AS_OF))


def monthly_spend_forecast(spark: SparkSession, root: str) -> DataFrame:
    return fin.monthly_spend_forecast(_tx(spark, root))


def budget_total_check(spark: SparkSession, root: str) -> DataFrame:
    return fin.budget_total_check(_budget(spark, root))


def transaction_category_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Predicted categories for held-out and uncategorised rows; saves the model in the warehouse."""
    from hearth.plans.categorise import transaction_category_prediction as run
    from hearth.session import warehouse_root
    out, accuracy = run(_tx(spark, root), model_path=warehouse_root(spark) + "/models/category_nb")
    spark.conf.set("hearth.category_prediction.held_out_accuracy", f"{accuracy:.4f}")
    return out


def merchant_spending(spark: SparkSession, root: str) -> DataFrame:
    return merchants.merchant_spending(_tx(spark, root))
