"""Values, money and transactions followed through time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import month_label, nan_to_null
from tallyspark.operators.carry import carry_forward, slice_rows
from tallyspark.operators.extract import successful_transactions, typed_transactions
from tallyspark.operators.joins import attach_scalars
from tallyspark.operators.running import running_totals
from tallyspark.rules import DEFAULT_RULES, LedgerRules

_DAY_MICROS = 86_400_000_000


def days_between(start: Column, end: Column) -> Column:
    """Days from one instant to another, with fractions."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(_DAY_MICROS)


def rate_at_transaction(transactions: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Successful transactions with missing exchange rates filled from the latest one before.

    A NaN rate is missing. Of several rates of one instant the highest counts;
    a rate of the transaction's own instant may fill it. Only rows that lack a
    rate look for one; all others pass through where they are.
    """
    rows = successful_transactions(transactions, rules).select(
        F.col("id").alias("transaction_id"), F.col("created_at").alias("transaction_date"),
        nan_to_null(F.col("exchange_rate")).alias("exchange_rate"))
    asks = F.col("exchange_rate").isNull() & F.col("transaction_date").isNotNull()
    dated = rows.where("transaction_date IS NOT NULL").select(
        F.when(asks, F.col("transaction_id")).alias("transaction_id"), "transaction_date", "exchange_rate",
        asks.alias("asks"))
    # At one instant the rates come first, the highest last, then those that look for one.
    order = ["transaction_date", "asks", "exchange_rate"]
    found = F.when(~F.col("asks"), F.struct("exchange_rate", F.col("transaction_date").alias("rate_date")))
    filled = (carry_forward(slice_rows(dated, [], order), order, "found", found).where("asks")
              .select("transaction_id", "transaction_date", "found.exchange_rate", "found.rate_date",
                      F.col("found").isNotNull().alias("filled")))
    own_date = F.when(F.col("exchange_rate").isNotNull(), F.col("transaction_date"))
    return (rows.where(~asks).select("*", own_date.alias("rate_date"), F.lit(False).alias("filled"))
            .unionAll(filled))


def deposit_holding_time(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """How long customers' money stays, first in, first out, per month in which it came in.

    All money that a customer brings in lies on a line in order of date, and so
    does all that is taken out. A payment covers a stretch of its line. Where a
    stretch begins on either line, the payments in force on both are known, and
    they stay the same up to the nearer of their two ends. So a customer's
    stretches are matched in one pass, never pair by pair.
    """
    flow, zero = F.col("ghs_cash_flow"), F.lit(0)
    known = ledger.where(F.col("transaction_cohort").isNotNull() & (F.col("customer_id") != rules.unknown_label))
    days = (known.where(flow != 0).groupBy("customer_id", "transaction_date")
            .agg(F.sum(F.when(flow > 0, flow).otherwise(zero)).alias("money_in"),
                 F.sum(F.when(flow < 0, -flow).otherwise(zero)).alias("money_out")))
    lines = running_totals(days, ["customer_id"], ["transaction_date"],
                           {"in_end": "money_in", "out_end": "money_out"}).checkpoint()

    def stretches(side: str) -> DataFrame:
        payment = F.struct(F.col(f"{side}_end").alias("end"), F.col("transaction_date").alias("date"))
        return lines.where(f"money_{side} > 0").select(
            "customer_id", (F.col(f"{side}_end") - F.col(f"money_{side}")).alias("start"), F.lit(side).alias("side"),
            payment.alias("payment"))

    order = ["start", "side"]
    rows = slice_rows(stretches("in").unionAll(stretches("out")), ["customer_id"], order)
    for side in ("in", "out"):
        rows = carry_forward(rows, order, f"_{side}", F.when(F.col("side") == side, F.col("payment")))
    amount = F.least("_in.end", "_out.end") - F.col("start")
    matched = (rows.where(F.col("_in").isNotNull() & F.col("_out").isNotNull() & (amount > 0))
               .select(month_label(F.col("_in.date")).alias("month"), zero.alias("money_in"), amount.alias("money_out"),
                       F.greatest(days_between(F.col("_in.date"), F.col("_out.date")), F.lit(0.0)).alias("days")))
    brought = lines.where("money_in > 0").select(month_label(F.col("transaction_date")).alias("month"), "money_in",
                                                 zero.alias("money_out"), F.lit(0.0).alias("days"))
    held = F.sum(F.col("money_out").cast("double") * F.col("days"))
    out = F.sum("money_out")
    return brought.unionAll(matched).groupBy("month").agg(
        F.sum("money_in").cast(rules.total_type).alias("ghs_in"), out.cast(rules.total_type).alias("ghs_out"),
        F.when(out > 0, held / out.cast("double")).alias("average_days"))


def transaction_versions(transactions: DataFrame) -> DataFrame:
    """Every recorded version of each transaction with the period in which it was the latest known.

    Rows without an id are left out, and equal rows are one version. The table
    is shuffled once, by id. Versions without a recording time were known from
    the start. Versions recorded at the same time share a period.
    """
    versions = transactions.where("id IS NOT NULL").repartition("id").distinct()
    next_time = F.lead("updated_at").over(Window.partitionBy("id").orderBy("updated_at"))
    later = F.when(F.col("updated_at").isNull() | (F.col("_next") > F.col("updated_at")), F.col("_next"))
    return (versions.withColumn("_next", next_time)
            .withColumn("valid_to", F.max(later).over(Window.partitionBy("id", "updated_at")))
            .select(*[c for c in transactions.columns if c != "updated_at"],
                    F.col("updated_at").alias("valid_from"), "valid_to"))


def write_history(versions: DataFrame, folder: str) -> None:
    """Store versions by the year in which they were replaced, so that a lookup skips those replaced before."""
    versions.withColumn("replaced_in", F.year("valid_to")).write.partitionBy("replaced_in").parquet(folder)


def known_transactions(history: DataFrame, made_until: dt.datetime, known_at: dt.datetime) -> DataFrame:
    """The transactions made up to one instant, as they were known at another.

    ``history`` is a table that :func:`write_history` stored.
    """
    at = F.lit(known_at)
    return history.where(
        (F.col("created_at") <= F.lit(made_until))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= at))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
        & (F.col("replaced_in").isNull() | (F.col("replaced_in") >= F.year(at)))).drop("replaced_in")


def withdrawal_survival(investment_plans: DataFrame, assets: DataFrame, transactions: DataFrame,
                        as_of: dt.datetime | None = None, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Share of investment plans still untouched n days after they were opened, per asset name.

    Plans without a withdrawal up to ``as_of`` (by default the latest
    successful transaction) count as watched until then. Plans are counted per
    asset and day before the shares are multiplied up, so only these counts are
    ordered.
    """
    latest = (successful_transactions(transactions, rules).agg(F.max("created_at").alias("as_of")) if as_of is None
              else transactions.sparkSession.createDataFrame([(as_of,)], "as_of timestamp"))
    names = assets.select(F.col("id").alias("asset_id"), F.col("name"))
    plans = (attach_scalars(investment_plans.select("id", "asset_id", F.col("created_at").alias("opened")), latest)
             .where("opened <= as_of"))
    taken = typed_transactions(transactions, rules).where(
        F.col("id").isNotNull() & (F.col("tx_type") == rules.withdrawal_type)).select(
        F.col("investment_plan_id").alias("id"), "created_at")
    first = (taken.join(plans, "id").where("created_at >= opened AND created_at <= as_of")
             .groupBy("id").agg(F.min("created_at").alias("first")))
    day = F.floor(days_between(F.col("opened"), F.coalesce("first", "as_of"))).cast("int")
    per_day = (plans.join(first, "id", "left").join(names, "asset_id", "left")
               .groupBy(F.coalesce("name", F.lit(rules.unknown_label)).alias("asset_type"), day.alias("day"))
               .agg(F.count("*").alias("plans"), F.count("first").alias("withdrawn")))
    by_day = Window.partitionBy("asset_type").orderBy("day")
    left = 1 - F.col("withdrawn") / F.col("at_risk")
    return (per_day.withColumn("at_risk", F.sum("plans").over(Window.partitionBy("asset_type").orderBy(F.desc("day"))))
            .where("withdrawn > 0").withColumn("untouched_share", F.product(left).over(by_day))
            .select("asset_type", "day", "at_risk", "withdrawn", "untouched_share"))
