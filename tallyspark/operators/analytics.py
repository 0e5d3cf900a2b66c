"""Reports over the processed ledger.

Each function takes the processed ledger (and, where needed, a rules
object) and returns a report DataFrame. They are grouped aggregations with
map-side partial aggregation, so a hot customer or month never forces all
its rows through one task before they are combined. Distinct counts are
planned by Spark as a two-level aggregation on (group, customer).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import (
    floor_days, iso_week_year, label_contains, month_index, round_half_even_2, sum_or_zero,
)
from tallyspark.operators.joins import attach_scalars
from tallyspark.operators.ranks import nearest_rank_percentiles
from tallyspark.operators.running import running_totals
from tallyspark.rules import DEFAULT_RULES, LedgerRules


def _is(kind: str) -> Column:
    return F.col("transaction_type") == F.lit(kind)


def _count() -> Column:
    return F.count(F.lit(1))


def _total(col: str | Column, rules: LedgerRules) -> Column:
    return F.sum(col).cast(rules.total_type)


def _deposits(ledger: DataFrame, rules: LedgerRules, dated: bool = False) -> DataFrame:
    out = ledger.filter(_is(rules.deposit_type))
    if dated:
        out = out.filter(F.col("transaction_cohort").isNotNull())
    return out


def top_depositors(ledger: DataFrame, n: int = 10, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """The ``n`` known customers with the largest total GHS deposits."""
    per_customer = (_deposits(ledger, rules)
                    .filter(F.col("customer_id") != F.lit(rules.unknown_label))
                    .groupBy("customer_id")
                    .agg(F.first("customer_name").alias("customer_name"),
                         _total("ghs_amount", rules).alias("ghs_deposits"),
                         _count().alias("deposit_count")))
    top = per_customer.orderBy(F.col("ghs_deposits").desc(), F.col("customer_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("ghs_deposits").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "customer_name",
                      "ghs_deposits", "deposit_count")


def customer_running_balance(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Running GHS and USD balance of each customer along the ledger.

    Rows are ordered per customer by date, id and type; tied rows are peers
    and share the balance that includes all of them. A busy customer (the
    pooled account, or ``unknown``) would put all its rows in one window
    task, so the sums run over range slices of the ordered ledger with
    per-slice offsets (``operators/running.py``), which checkpoints the
    sliced narrow projection once: the ledger is built once, and a lost
    executor re-reads the checkpoint instead of the sources.
    """
    order = ["transaction_date", "transaction_id", "transaction_type"]
    rows = ledger.select("customer_id", *order, "ghs_cash_flow", "usd_cash_flow")
    balances = running_totals(rows, ["customer_id"], order,
                              {"ghs_balance": "ghs_cash_flow", "usd_balance": "usd_cash_flow"})
    return balances.select(
        "customer_id", "transaction_date", "transaction_id", "transaction_type",
        "ghs_cash_flow", "usd_cash_flow",
        F.col("ghs_balance").cast(rules.total_type).alias("ghs_balance"),
        F.col("usd_balance").cast(rules.total_type).alias("usd_balance"))


def asset_flows(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per asset: rows, customers, deposits, withdrawals, fees and net flows."""
    def typed(kind):
        return sum_or_zero(F.when(_is(kind), F.col("ghs_amount")), rules.total_type)
    return ledger.groupBy("asset_type").agg(
        _count().alias("row_count"),
        F.count_distinct("customer_id").alias("customers"),
        typed(rules.deposit_type).alias("ghs_deposits"),
        typed(rules.withdrawal_type).alias("ghs_withdrawals"),
        typed(rules.fee_type).alias("ghs_breakage_fees"),
        _total("ghs_cash_flow", rules).alias("ghs_net_cash_flow"),
        _total("usd_cash_flow", rules).alias("usd_net_cash_flow"))


def latest_dated_transaction(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Known customers' dated ledger rows."""
    return ledger.filter((F.col("customer_id") != F.lit(rules.unknown_label))
                         & F.col("transaction_cohort").isNotNull())


def dormant_customers(ledger: DataFrame, as_of=None, days: int = 90,
                      rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Known customers whose last dated transaction is over ``days`` days before ``as_of``.

    ``as_of`` defaults to the latest dated transaction of a known customer,
    taken from the per-customer aggregate within the same plan.
    """
    dated = latest_dated_transaction(ledger, rules)
    last = dated.groupBy("customer_id").agg(F.max("transaction_date").alias("last_transaction_date"))
    if as_of is None:
        withref = attach_scalars(last, last.agg(F.max("last_transaction_date").alias("_as_of")))
    else:
        withref = last.withColumn("_as_of", F.lit(as_of).cast("timestamp"))
    gap = F.unix_micros(F.col("_as_of")) - F.unix_micros(F.col("last_transaction_date"))
    return (withref.filter(gap > F.lit(days * 86_400_000_000))
            .select("customer_id", "last_transaction_date",
                    floor_days(F.col("last_transaction_date"), F.col("_as_of")).alias("days_inactive")))


def customer_cash_flow_statement(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per customer: rows, deposits, withdrawals, fees and net flows."""
    fees = F.col("transaction_type").isin(rules.fee_type, rules.maintenance_type)
    return ledger.groupBy("customer_id").agg(
        F.first("customer_name").alias("customer_name"),
        _count().alias("row_count"),
        sum_or_zero(F.when(_is(rules.deposit_type), F.col("ghs_amount")), rules.total_type).alias("ghs_deposits"),
        sum_or_zero(F.when(_is(rules.withdrawal_type), F.col("ghs_amount")), rules.total_type).alias("ghs_withdrawals"),
        sum_or_zero(F.when(fees, F.col("ghs_amount")), rules.total_type).alias("ghs_fees"),
        _total("ghs_cash_flow", rules).alias("ghs_net_cash_flow"),
        _total("usd_cash_flow", rules).alias("usd_net_cash_flow"))


def monthly_net_cash_flow(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per transaction month (NULL for undated rows): activity and net flows."""
    flow = F.col("ghs_cash_flow")
    return ledger.groupBy(F.col("transaction_cohort").alias("month")).agg(
        _count().alias("row_count"),
        F.count_distinct("customer_id").alias("active_customers"),
        sum_or_zero(F.when(flow > 0, flow), rules.total_type).alias("ghs_inflow"),
        sum_or_zero(F.when(flow < 0, flow), rules.total_type).alias("ghs_outflow"),
        _total("ghs_cash_flow", rules).alias("ghs_net_cash_flow"),
        _total("usd_cash_flow", rules).alias("usd_net_cash_flow"))


def weekly_deposit_activity(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Deposits per ISO week (week-based year and week number)."""
    deps = _deposits(ledger, rules).filter(F.col("week_number").isNotNull())
    return deps.groupBy(iso_week_year(F.col("transaction_date")).alias("iso_year"),
                        F.col("week_number").alias("iso_week")).agg(
        _count().alias("deposit_count"),
        F.count_distinct("customer_id").alias("customers"),
        _total("ghs_amount", rules).alias("ghs_total"),
        _total("usd_amount", rules).alias("usd_total"))


def signup_cohort_deposit_matrix(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Depositing customers, deposits and GHS total per sign-up month and deposit month."""
    deps = _deposits(ledger, rules, dated=True).filter(F.col("sign_up_cohort").isNotNull())
    return (deps.groupBy("sign_up_cohort", "transaction_cohort").agg(
                F.count_distinct("customer_id").alias("customers"),
                _count().alias("deposit_count"),
                _total("ghs_amount", rules).alias("ghs_total"))
            .withColumn("months_since_signup",
                        (month_index(F.col("transaction_cohort")) - month_index(F.col("sign_up_cohort"))).cast("int"))
            .select("sign_up_cohort", "transaction_cohort", "months_since_signup",
                    "customers", "deposit_count", "ghs_total"))


def kyc_cohort_deposits(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Deposits per KYC month (NULL month for rows without one)."""
    return _deposits(ledger, rules).groupBy("kyc_cohort").agg(
        F.count_distinct("customer_id").alias("customers"),
        _count().alias("deposit_count"),
        _total("ghs_amount", rules).alias("ghs_total"),
        _total("usd_amount", rules).alias("usd_total"))


def breakage_fees_by_asset_month(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Breakage fee rows per asset and transaction month."""
    return ledger.filter(_is(rules.fee_type)).groupBy("asset_type", "transaction_cohort").agg(
        _count().alias("fee_count"),
        F.count_distinct("customer_id").alias("customers"),
        _total("ghs_amount", rules).alias("ghs_fees"),
        _total("usd_amount", rules).alias("usd_fees"))


def product_mix_by_month(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Savings, investment, both and neither rows per dated month."""
    sav = label_contains(F.col("investment_type"), "savings")
    inv = label_contains(F.col("investment_type"), "investment")
    return (ledger.filter(F.col("transaction_cohort").isNotNull())
            .groupBy(F.col("transaction_cohort").alias("month")).agg(
                _count().alias("row_count"),
                F.count_if(sav).alias("savings_rows"),
                F.count_if(inv).alias("investment_rows"),
                F.count_if(sav & inv).alias("both_rows"),
                F.count_if(~sav & ~inv).alias("neither_rows")))


def funding_source_by_month(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Rows and unsigned amounts per month and funding source."""
    return ledger.groupBy(F.col("transaction_cohort").alias("month"), "funding_source").agg(
        _count().alias("row_count"),
        _total("ghs_amount", rules).alias("ghs_amount_total"),
        _total("usd_amount", rules).alias("usd_amount_total"))


def maintenance_fees_by_month(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Monthly maintenance fee deductions: count, customers, totals."""
    return ledger.filter(_is(rules.maintenance_type)).groupBy(
        F.col("transaction_cohort").alias("month")).agg(
        _count().alias("fee_count"),
        F.count_distinct("customer_id").alias("customers"),
        _total("ghs_amount", rules).alias("ghs_fees"),
        _total("usd_amount", rules).alias("usd_fees"))


def ledger_totals(ledger: DataFrame, keys: list[Column], rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Rows, amount totals and cash-flow totals per grouping key."""
    return ledger.groupBy(*keys).agg(
        _count().alias("row_count"),
        _total("ghs_amount", rules).alias("ghs_amount_total"),
        _total("usd_amount", rules).alias("usd_amount_total"),
        _total("ghs_cash_flow", rules).alias("ghs_cash_flow_total"),
        _total("usd_cash_flow", rules).alias("usd_cash_flow_total"))


def daily_ledger_totals(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per UTC day and transaction type: rows, amounts and signed flows."""
    return ledger_totals(ledger, [F.to_date("transaction_date").alias("day"), F.col("transaction_type")], rules)


def ledger_totals_by_type(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per final transaction type: rows, amounts and signed flows."""
    return ledger_totals(ledger, [F.col("transaction_type")], rules)


def average_deposit_by_investment_type(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Deposit count, customers, total and mean per investment type label."""
    total = F.sum("ghs_amount")
    return _deposits(ledger, rules).groupBy("investment_type").agg(
        _count().alias("deposit_count"),
        F.count_distinct("customer_id").alias("customers"),
        total.cast(rules.total_type).alias("ghs_total"),
        (total.cast("double") / _count()).alias("ghs_mean"))


def customer_monthly_activity(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per customer and dated month: rows, deposits, withdrawals, net GHS flow."""
    return (ledger.filter(F.col("transaction_cohort").isNotNull())
            .groupBy("customer_id", F.col("transaction_cohort").alias("month")).agg(
                _count().alias("row_count"),
                F.count_if(_is(rules.deposit_type)).alias("deposit_count"),
                F.count_if(_is(rules.withdrawal_type)).alias("withdrawal_count"),
                _total("ghs_cash_flow", rules).alias("ghs_net_cash_flow")))


def new_vs_returning_depositors(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per month: depositing customers split into first-time and returning."""
    pairs = (_deposits(ledger, rules, dated=True)
             .filter(F.col("customer_id") != F.lit(rules.unknown_label))
             .select("customer_id", F.col("transaction_cohort").alias("month"))
             .distinct())
    first = pairs.groupBy("customer_id").agg(F.min("month").alias("_first_month"))
    joined = pairs.join(first, "customer_id")
    is_new = F.col("month") == F.col("_first_month")
    return joined.groupBy("month").agg(
        _count().alias("depositors"),
        F.count_if(is_new).alias("new_depositors"),
        F.count_if(~is_new).alias("returning_depositors"))


def repeat_depositors(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per month: depositors, those with two or more deposits, and their share."""
    per = (_deposits(ledger, rules, dated=True)
           .groupBy(F.col("transaction_cohort").alias("month"), "customer_id")
           .agg(_count().alias("_n")))
    return per.groupBy("month").agg(
        _count().alias("depositors"),
        F.count_if(F.col("_n") >= 2).alias("repeat_depositors"),
    ).withColumn("repeat_share", F.col("repeat_depositors").cast("double") / F.col("depositors"))


def deposit_amount_percentiles(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Exact nearest-rank median, 90th percentile and maximum of GHS deposits per month.

    Computed with ``nearest_rank_percentiles``, which never gathers a month
    into one task, however busy the month; the maximum is the rank-n value.
    """
    deps = _deposits(ledger, rules, dated=True).select(
        F.col("transaction_cohort").alias("month"), "ghs_amount")
    ranks = nearest_rank_percentiles(deps, "month", "ghs_amount",
                                     {"p50": 0.5, "p90": 0.9, "max_deposit": 1.0})
    money = rules.money_type
    return ranks.select("month", F.col("n").cast("long").alias("deposit_count"),
                        F.col("p50").cast(money), F.col("p90").cast(money),
                        F.col("max_deposit").cast(money))


def deposits_by_funding_source(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Deposit totals per funding source, one row per currency."""
    per = _deposits(ledger, rules).groupBy("funding_source").agg(
        _count().alias("deposit_count"),
        _total("ghs_amount", rules).alias("GHS"),
        _total("usd_amount", rules).alias("USD"))
    return per.select("funding_source", "deposit_count",
                      F.expr("stack(2, 'GHS', GHS, 'USD', USD) AS (currency, total_deposits)")) \
              .select("funding_source", "currency", "deposit_count", "total_deposits")


def missing_customer_rate(flagged_ledger: DataFrame) -> DataFrame:
    """Count and percentage of ledger rows whose customer was missing."""
    flagged = F.count_if(F.col("missing_customer_flag"))
    total = _count()
    pct = F.when(total > 0, round_half_even_2(flagged.cast("double") * F.lit(100.0) / total.cast("double")))
    return flagged_ledger.agg(flagged.alias("Transactions_With_Missing_Customer_ID"),
                              F.coalesce(pct, F.lit(0.0)).alias("Percent_Transactions_With_Missing_Customer_ID"))


def approx_distinct_customers_by_month(ledger: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per dated month: exact rows and a HyperLogLog sketch estimate of customers.

    The DataSketches sketch (``2**lg_config_k`` buckets, about 0.8% standard
    error at 14) keeps exact coupons while a group is small, so small months
    are counted exactly. Sketches merge map-side and are mergeable across
    runs, so each partial aggregate is a fixed-size buffer.
    """
    return (ledger.filter(F.col("transaction_cohort").isNotNull())
            .groupBy(F.col("transaction_cohort").alias("month")).agg(
                _count().alias("row_count"),
                F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
                 .cast("double").alias("approx_customers")))


def approx_deposit_quantiles(ledger: DataFrame, accuracy: int = 10_000,
                             rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per dated month: exact count and Greenwald-Khanna quantile estimates."""
    q = F.percentile_approx(F.col("ghs_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (_deposits(ledger, rules, dated=True)
            .groupBy(F.col("transaction_cohort").alias("month"))
            .agg(_count().alias("deposit_count"), q.alias("_q"))
            .select("month", "deposit_count", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def ledger_cube(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Activity and flows by month, asset type and transaction type, with every subtotal.

    NULL in a dimension stands for all its values. The ledger is first reduced
    to one row per customer and combination, so the eight groupings, and the
    distinct counts in them, go over that smaller table.
    """
    dimensions = ["month", "asset_type", "transaction_type"]
    sums = ["ghs_amount", "usd_amount", "ghs_cash_flow", "usd_cash_flow"]
    month = F.coalesce("transaction_cohort", F.lit("undated")).alias("month")
    per_customer = ledger.groupBy(month, *dimensions[1:], "customer_id").agg(
        F.count("*").alias("row_count"), *[F.sum(c).alias(c) for c in sums])
    return per_customer.cube(*dimensions).agg(
        F.sum("row_count").alias("row_count"), F.count_distinct("customer_id").alias("customers"),
        *[F.sum(c).cast(rules.total_type).alias(f"{c}_total") for c in sums])
