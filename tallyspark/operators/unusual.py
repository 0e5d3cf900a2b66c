"""Transactions out of line with what the same customer moved before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.running import running_totals
from tallyspark.rules import DEFAULT_RULES, LedgerRules


def unusual_transactions(ledger: DataFrame, days: int = 90, least_earlier: int = 5, times: int = 10,
                         rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Deposits and withdrawals at least ``times`` the customer's mean of the ``days`` before.

    Every amount enters the running total of its customer and type at its own
    instant and leaves it ``days`` later. What the total holds just before an
    instant is the sum of the earlier rows that count, so no row looks at other
    rows, however many a customer has. Rows with fewer than ``least_earlier``
    earlier ones, or none worth anything, aren't judged.
    """
    key = ["customer_id", "transaction_type", "transaction_date"]
    rows = (ledger.where(F.col("transaction_cohort").isNotNull() & (F.col("customer_id") != rules.unknown_label)
                         & F.col("transaction_type").isin(rules.deposit_type, rules.withdrawal_type))
            .select("transaction_id", *key, "ghs_amount"))
    instants = rows.groupBy(*key).agg(F.sum("ghs_amount").alias("amount"), F.count("*").alias("n"))
    leaving = instants.select(*key[:2], (F.col("transaction_date") + F.expr(f"INTERVAL {int(days)} DAYS")).alias(key[2]),
                              (-F.col("amount")).alias("amount"), (-F.col("n")).alias("n"))
    changes = instants.unionAll(leaving).groupBy(*key).agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"))
    held = running_totals(changes, key[:2], key[2:], {"total": "amount", "count": "n"}).select(
        *key, (F.col("total") - F.col("amount")).alias("earlier_total"), (F.col("count") - F.col("n")).alias("earlier_count"))
    return (rows.join(held.where((F.col("earlier_count") >= least_earlier) & (F.col("earlier_total") > 0)), key)
            .where(F.col("ghs_amount") * F.col("earlier_count") >= F.col("earlier_total") * times)
            .select("transaction_id", *key, "ghs_amount", "earlier_count",
                    (F.col("earlier_total").cast("double") / F.col("earlier_count")).alias("earlier_average")))
