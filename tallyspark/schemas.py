"""Declared schemas of the source tables and of the processed ledger.

Sources are read with these schemas rather than inferred ones, so a
drifting upstream type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

_MONEY = T.DecimalType(18, 2)

TRANSACTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("tx_type", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("plan_id", T.LongType()),
    T.StructField("investment_plan_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("amount", _MONEY),
    T.StructField("usd_amount", _MONEY),
    T.StructField("exchange_rate", T.DoubleType()),
])

USERS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

SAVINGS_PLANS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("plan_option", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

INVESTMENT_PLANS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("plan_option", T.StringType()),
    T.StructField("maturity_date", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
])

# The app's log of plan screens; not one of the operational database's tables.
PLAN_VISITS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("investment_plan_id", T.LongType()),
    T.StructField("screen", T.StringType()),
    T.StructField("visited_at", T.TimestampType()),
])

ASSETS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("maturity_date", T.TimestampType()),
])

ACCOUNT_BALANCE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("balance", _MONEY),
    T.StructField("updated_at", T.TimestampType()),
])

CATEGORIES = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
])

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "savings_plans": SAVINGS_PLANS,
    "investment_plans": INVESTMENT_PLANS,
    "assets": ASSETS,
    "wallet_transactions": TRANSACTIONS,
    "account_balance": ACCOUNT_BALANCE,
    "categories": CATEGORIES,
}

# Columns of the raw extract, in output order.
EXTRACT_COLUMNS = [
    "transaction_id", "transaction_type", "customer_id", "customer_name",
    "first_transaction_date", "transaction_cohort", "sign_up_cohort",
    "kyc_cohort", "week_number", "transaction_date", "ghs_amount",
    "usd_amount", "exchange_rate", "sign_up_date", "kyc_completed_date",
    "investment_type", "asset_type", "assets_maturity_date",
    "investment_maturity_date",
]

TIMESTAMP_COLUMNS = [
    "first_transaction_date", "transaction_date", "sign_up_date",
    "kyc_completed_date", "assets_maturity_date", "investment_maturity_date",
]

CLEANED_COLUMNS = EXTRACT_COLUMNS + ["funding_source"]
FEE_COLUMNS = CLEANED_COLUMNS + ["breakage_fee_applied"]
LEDGER_COLUMNS = FEE_COLUMNS + ["ghs_cash_flow", "usd_cash_flow"]

LEDGER = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("first_transaction_date", T.TimestampType()),
    T.StructField("transaction_cohort", T.StringType()),
    T.StructField("sign_up_cohort", T.StringType()),
    T.StructField("kyc_cohort", T.StringType()),
    T.StructField("week_number", T.IntegerType()),
    T.StructField("transaction_date", T.TimestampType()),
    T.StructField("ghs_amount", _MONEY),
    T.StructField("usd_amount", _MONEY),
    T.StructField("exchange_rate", T.DoubleType()),
    T.StructField("sign_up_date", T.TimestampType()),
    T.StructField("kyc_completed_date", T.TimestampType()),
    T.StructField("investment_type", T.StringType()),
    T.StructField("asset_type", T.StringType()),
    T.StructField("assets_maturity_date", T.TimestampType()),
    T.StructField("investment_maturity_date", T.TimestampType()),
    T.StructField("funding_source", T.StringType()),
    T.StructField("breakage_fee_applied", T.BooleanType()),
    T.StructField("ghs_cash_flow", _MONEY),
    T.StructField("usd_cash_flow", _MONEY),
])
