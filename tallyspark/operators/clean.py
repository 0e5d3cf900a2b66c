"""Cleaning of the raw extract: fills, id check and funding source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.columns import coerce_number, coerce_timestamp, nan_to_null
from tallyspark.rules import DEFAULT_RULES, LedgerRules
from tallyspark.schemas import CLEANED_COLUMNS, TIMESTAMP_COLUMNS

LABEL_COLUMNS = ["investment_type", "asset_type", "transaction_type", "customer_name", "customer_id"]
AMOUNT_COLUMNS = ["ghs_amount", "usd_amount"]


def flag_missing_customer(extract: DataFrame) -> DataFrame:
    """Mark rows whose customer is missing, before cleaning fills it in."""
    return extract.withColumn("missing_customer_flag", F.col("customer_id").isNull())


def funding_source(transaction_type, rules: LedgerRules = DEFAULT_RULES):
    """The dollar wallet for internal transfers, mobile money otherwise."""
    return (F.when(transaction_type == F.lit(rules.transfer_type), F.lit(rules.transfer_funding))
             .otherwise(F.lit(rules.default_funding)))


def coerce_types(df: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Bring loosely typed extract columns to their ledger types.

    Sources read from text (CSV, or a database returning strings) may carry
    timestamps and numbers as text. Timestamps become UTC instants, amounts
    decimals, the rate a double and the week an integer; values that do not
    parse become NULL instead of failing the job. Absent columns are skipped
    and typed columns pass unchanged.
    """
    types = dict(df.dtypes)
    targets = {"ghs_amount": rules.money_type, "usd_amount": rules.money_type,
               "exchange_rate": "double", "week_number": "int"}
    fixes = {c: coerce_timestamp(F.col(c), types[c]) for c in TIMESTAMP_COLUMNS
             if c in types and types[c] != "timestamp"}
    fixes.update({c: coerce_number(F.col(c), t) for c, t in targets.items()
                  if c in types and types[c] != t})
    return df.withColumns(fixes) if fixes else df


def clean_transactions(extract: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Drop rows without a transaction id and fill missing values.

    Labels and the customer id (as decimal text) become ``unknown``, amounts
    0 and the six timestamps the epoch. Cohorts and the week keep their
    NULLs; a NaN exchange rate becomes NULL. All ownerless rows therefore
    share the customer id ``unknown``. Empty strings are left as they are.
    """
    epoch = F.timestamp_seconds(F.lit(rules.fill_epoch_seconds))
    unknown = F.lit(rules.unknown_label)
    fills = {c: F.coalesce(F.col(c).cast("string"), unknown) for c in LABEL_COLUMNS}
    fills.update({c: F.coalesce(F.col(c), F.lit(0).cast(rules.money_type)) for c in AMOUNT_COLUMNS})
    fills.update({c: F.coalesce(F.col(c), epoch) for c in TIMESTAMP_COLUMNS})
    fills["exchange_rate"] = nan_to_null(F.col("exchange_rate"))
    extract = coerce_types(extract, rules)
    extra = [c for c in extract.columns if c not in CLEANED_COLUMNS]
    return (extract.filter(F.col("transaction_id").isNotNull())
            .withColumns(fills)
            .withColumn("funding_source", funding_source(F.col("transaction_type"), rules))
            .select(*CLEANED_COLUMNS, *extra))
