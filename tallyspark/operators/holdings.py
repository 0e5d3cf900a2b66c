"""Reports that follow money over time: holdings, balances and restated deposits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import month_label
from tallyspark.operators.extract import typed_transactions
from tallyspark.operators.joins import attach_scalars
from tallyspark.rules import DEFAULT_RULES, LedgerRules


def _month_start(label: Column) -> Column:
    return F.to_date(F.concat(label, F.lit("-01")))


def month_end_holdings(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Money held per asset type at each month's end, and by how many customers.

    Flows are first summed per customer, asset type and month, so the running
    sums see one row per active month however busy a customer is. A customer
    counts as a holder from the month their GHS holding rises above zero until
    it no longer is, so only these changes are added up per asset type. Months
    without transactions carry the holdings on.
    """
    flows = (ledger.filter(F.col("transaction_cohort").isNotNull())
             .groupBy("asset_type", "customer_id", F.col("transaction_cohort").alias("month"))
             .agg(F.sum("ghs_cash_flow").alias("ghs"), F.sum("usd_cash_flow").alias("usd")))
    held = F.sum("ghs").over(Window.partitionBy("asset_type", "customer_id").orderBy("month")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    changes = (flows.withColumn("_held", held)
               .withColumn("_joined", (F.col("_held") > 0).cast("long")
                           - (F.col("_held") - F.col("ghs") > 0).cast("long"))
               .groupBy("asset_type", "month")
               .agg(F.sum("_joined").alias("_joined"), F.sum("ghs").alias("ghs"), F.sum("usd").alias("usd")))
    span = changes.groupBy("asset_type").agg(F.min("month").alias("_first"))
    months = (attach_scalars(span, changes.agg(F.max("month").alias("_last")))
              .select("asset_type", F.explode(F.sequence(
                  _month_start(F.col("_first")), _month_start(F.col("_last")),
                  F.expr("INTERVAL 1 MONTH"))).alias("_start"))
              .select("asset_type", F.date_format("_start", "yyyy-MM").alias("month")))
    so_far = (Window.partitionBy("asset_type").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (months.join(changes, ["asset_type", "month"], "left")
            .select("month", "asset_type", F.sum("_joined").over(so_far).alias("holders"),
                    F.sum("ghs").over(so_far).cast(rules.total_type).alias("ghs_holdings"),
                    F.sum("usd").over(so_far).cast(rules.total_type).alias("usd_holdings")))


def latest_rate(monthly_rates: DataFrame) -> DataFrame:
    """One row: the average GHS per USD rate of the latest month that has one."""
    return monthly_rates.filter(F.col("avg_rate").isNotNull()).agg(F.max_by("avg_rate", "month").alias("rate"))


def balance_reconciliation(ledger: DataFrame, balances: DataFrame, users: DataFrame, rate: DataFrame,
                           rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Recorded balances against the balance that the ledger implies, per customer.

    ``rate`` holds one row with the GHS per USD ``rate``; where that is NULL,
    the recorded value and the gap are too. Balances of nobody known count for
    the unknown customer, like ownerless ledger rows. Balances are summed per
    user before they meet the users.
    """
    currency = F.coalesce(F.upper(F.trim("currency")), F.lit(""))
    kind = F.when(currency.isin("GHS", "USD"), currency).otherwise(F.lit("other"))
    names = {"GHS": "recorded_ghs", "USD": "recorded_usd", "other": "recorded_other"}
    per_user = balances.groupBy("user_id").agg(
        *[F.sum(F.when(kind == F.lit(k), F.col("balance"))).alias(n) for k, n in names.items()])
    known = users.select(F.col("id").alias("_uid"))
    customer = F.coalesce(F.col("_uid").cast("string"), F.lit(rules.unknown_label))
    recorded = (per_user.join(known, F.col("user_id") == F.col("_uid"), "left")
                .groupBy(customer.alias("customer_id")).agg(*[F.sum(n).alias(n) for n in names.values()]))
    implied = ledger.groupBy("customer_id").agg(F.sum("ghs_cash_flow").alias("ledger_value"))
    sums = [*names.values(), "ledger_value"]
    both = recorded.join(implied, "customer_id", "full").select(
        "customer_id", *[F.coalesce(F.col(c), F.lit(0)).cast(rules.total_type).alias(c) for c in sums])
    value = F.col("recorded_ghs").cast("double") + F.col("recorded_usd").cast("double") * F.col("rate")
    return (attach_scalars(both, rate).withColumn("recorded_value", value)
            .select("customer_id", *names.values(), "recorded_value", "ledger_value",
                    (F.col("recorded_value") - F.col("ledger_value").cast("double")).alias("gap")))


def deposit_report_restatement(transactions: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Each month's deposits as known when the month ended, and as known now.

    A deposit's month, type and amount do not depend on plans or users, so the
    report is one aggregation over the scan.
    """
    deposits = typed_transactions(transactions, rules).filter(
        F.col("id").isNotNull() & F.col("created_at").isNotNull() & (F.col("tx_type") == F.lit(rules.deposit_type)))
    month_end = F.date_trunc("month", "created_at") + F.expr("INTERVAL 1 MONTH")
    in_time = F.coalesce(F.col("updated_at") < month_end, F.lit(False))
    amount = F.coalesce(F.col("amount"), F.lit(0))
    per_month = deposits.groupBy(month_label(F.col("created_at")).alias("month")).agg(
        F.count_if(in_time).alias("first_count"),
        F.sum(F.when(in_time, amount).otherwise(F.lit(0))).cast(rules.total_type).alias("first_total"),
        F.count(F.lit(1)).alias("final_count"),
        F.sum(amount).cast(rules.total_type).alias("final_total"),
        F.max("updated_at").alias("last_recorded"))
    return per_month.select(
        "month", "first_count", "first_total", "final_count", "final_total",
        (F.col("final_total") - F.col("first_total")).cast(rules.total_type).alias("restated_by"), "last_recorded")
