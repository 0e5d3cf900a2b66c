"""Customer- and user-level views that combine the users table with the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.columns import customer_name, floor_days, lag_days, month_label
from tallyspark.rules import DEFAULT_RULES, LedgerRules


def time_to_first_transaction(users: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Per user: sign-up, first successful transaction and whole days between."""
    ft = first_dates.select(F.col("user_id").alias("_owner"), "first_transaction_date")
    return (users.join(ft, users["id"] == ft["_owner"], "left")
            .select(F.col("id").alias("user_id"), F.col("created_at").alias("sign_up_date"),
                    "first_transaction_date",
                    floor_days(F.col("created_at"), F.col("first_transaction_date"))
                    .alias("days_to_first_transaction")))


def kyc_completion_lag(users: DataFrame) -> DataFrame:
    """Per sign-up month: users, users with a KYC date and the lag in days."""
    lag = lag_days(F.col("created_at"), F.col("updated_at"))
    return (users.filter(F.col("created_at").isNotNull())
            .groupBy(month_label(F.col("created_at")).alias("sign_up_cohort")).agg(
                F.count(F.lit(1)).alias("users"),
                F.count("updated_at").alias("with_kyc_date"),
                F.avg(lag).alias("avg_lag_days"),
                F.min(lag).alias("min_lag_days"),
                F.max(lag).alias("max_lag_days")))


_METADATA = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
_STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def kyc_verified(metadata) -> "F.Column":
    """True when the metadata is a JSON object whose top-level ``kyc_completed``
    holds true or the string "true"; false otherwise, also when malformed.

    The text is parsed as the only element of an array, since the parser
    ignores whatever follows a complete value.
    """
    parsed = F.from_json(F.concat(F.lit("["), metadata, F.lit("]")), _METADATA, _STRICT_JSON)
    return F.coalesce((F.size(parsed) == 1) & (F.get(parsed, F.lit(0))["kyc_completed"] == "true"), F.lit(False))


def verified_kyc_dates(users: DataFrame) -> DataFrame:
    """KYC date only for users whose metadata says KYC is completed."""
    verified = kyc_verified(F.col("metadata"))
    kyc_date = F.when(verified, F.col("updated_at"))
    return users.select(F.col("id").alias("user_id"), verified.alias("kyc_verified"),
                        kyc_date.alias("kyc_completed_date"),
                        month_label(kyc_date).alias("kyc_cohort"))


def never_transacted_users(users: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Users who own no successful transaction (anti join on owners)."""
    owners = first_dates.select(F.col("user_id").alias("_owner"))
    return (users.join(owners, users["id"] == owners["_owner"], "left_anti")
            .select(F.col("id").alias("user_id"), F.col("created_at").alias("sign_up_date"),
                    F.col("updated_at").alias("kyc_completed_date")))


def _plan_counts(plans: DataFrame, name: str) -> DataFrame:
    return (plans.filter(F.col("user_id").isNotNull())
            .groupBy(F.col("user_id").alias(f"_{name}_owner"))
            .agg(F.count(F.lit(1)).alias(f"{name}_plan_count")))


def customer_profile(users: DataFrame, first_dates: DataFrame, ledger: DataFrame,
                     savings_plans: DataFrame, investment_plans: DataFrame,
                     rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """One profile row per user, combining user, ledger and plan facts.

    Each side is aggregated to one row per user before the joins, so the
    joins are between tables of user size.
    """
    activity = ledger.groupBy(F.col("customer_id").alias("_cid")).agg(
        F.max(F.when(F.col("transaction_cohort").isNotNull(), F.col("transaction_date")))
         .alias("last_transaction_date"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("ghs_cash_flow").alias("_ghs"))
    ft = first_dates.select(F.col("user_id").alias("_owner"), "first_transaction_date")
    sp = _plan_counts(savings_plans, "savings")
    ip = _plan_counts(investment_plans, "investment")
    out = (users.join(ft, users["id"] == ft["_owner"], "left")
           .join(activity, users["id"].cast("string") == activity["_cid"], "left")
           .join(sp, users["id"] == sp["_savings_owner"], "left")
           .join(ip, users["id"] == ip["_investment_owner"], "left"))
    return out.select(
        F.col("id").alias("user_id"),
        F.coalesce(customer_name(F.col("first_name"), F.col("last_name")),
                   F.lit(rules.unknown_label)).alias("customer_name"),
        F.col("created_at").alias("sign_up_date"),
        "first_transaction_date", "last_transaction_date",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("ledger_rows"),
        F.coalesce(F.col("_ghs"), F.lit(0)).cast(rules.total_type).alias("ghs_net_cash_flow"),
        F.coalesce(F.col("savings_plan_count"), F.lit(0)).cast("long").alias("savings_plan_count"),
        F.coalesce(F.col("investment_plan_count"), F.lit(0)).cast("long").alias("investment_plan_count"))


def signup_funnel(users: DataFrame, first_dates: DataFrame, ledger: DataFrame,
                  rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per sign-up month: users, with a KYC date, transacted, deposited."""
    owners = first_dates.select(F.col("user_id").alias("_owner"), F.lit(True).alias("_transacted"))
    depositors = (ledger.filter(F.col("transaction_type") == F.lit(rules.deposit_type))
                  .groupBy(F.col("customer_id").alias("_depositor")).agg(F.lit(True).alias("_deposited")))
    u = users.filter(F.col("created_at").isNotNull())
    joined = (u.join(owners, u["id"] == owners["_owner"], "left")
               .join(depositors, u["id"].cast("string") == depositors["_depositor"], "left"))
    return joined.groupBy(month_label(F.col("created_at")).alias("sign_up_cohort")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count("updated_at").alias("with_kyc_date"),
        F.count_if(F.coalesce(F.col("_transacted"), F.lit(False))).alias("transacted"),
        F.count_if(F.coalesce(F.col("_deposited"), F.lit(False))).alias("deposited"))


def maturity_calendar(investment_plans: DataFrame, assets: DataFrame) -> DataFrame:
    """Investment plans coming due per maturity month and asset name."""
    a = assets.select(F.col("id").alias("_aid"), F.col("name").alias("asset_name"),
                      F.col("maturity_date").alias("_asset_maturity"))
    plans = investment_plans.filter(F.col("maturity_date").isNotNull())
    joined = plans.join(a, plans["asset_id"] == a["_aid"], "left")
    return joined.groupBy(month_label(F.col("maturity_date")).alias("maturity_month"), "asset_name").agg(
        F.count(F.lit(1)).alias("plan_count"),
        F.count_distinct("user_id").alias("owners"),
        F.count_if(F.col("_asset_maturity") < F.col("maturity_date")).alias("asset_matures_first"))
