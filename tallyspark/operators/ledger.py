"""The processed ledger: extract, clean, add fees, sign cash flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.cashflow import add_cash_flows
from tallyspark.operators.clean import clean_transactions, flag_missing_customer
from tallyspark.operators.extract import extract_transactions, project_extract
from tallyspark.operators.fees import add_breakage_fees
from tallyspark.rules import DEFAULT_RULES, LedgerRules
from tallyspark.sources.tables import LedgerSources


def ledger_from_extract(extract: DataFrame, rules: LedgerRules = DEFAULT_RULES,
                        flag_missing: bool = False) -> DataFrame:
    """Clean, add fee rows and sign cash flows of an extract.

    With ``flag_missing`` the rows keep a ``missing_customer_flag`` column,
    set before cleaning fills the customer in; fee rows inherit it.
    """
    if flag_missing:
        extract = flag_missing_customer(extract)
    return (extract.transform(lambda df: clean_transactions(df, rules))
                   .transform(lambda df: add_breakage_fees(df, rules))
                   .transform(lambda df: add_cash_flows(df, rules)))


def processed_ledger(sources: LedgerSources, rules: LedgerRules = DEFAULT_RULES,
                     flag_missing: bool = False, with_recorded: bool = False) -> DataFrame:
    """The 23-column processed ledger of all successful transactions.

    ``with_recorded`` adds ``recorded_at``; fee rows have their withdrawal's.
    """
    return ledger_from_extract(extract_transactions(sources, rules, with_recorded), rules, flag_missing)


def ledger_of_resolved(resolved: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Ledger rows of transactions resolved row by row, without first transaction dates."""
    return ledger_from_extract(project_extract(resolved), rules).drop("first_transaction_date")


def attach_first_dates(rows: DataFrame, first_dates: DataFrame, columns: list[str],
                       rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Add the owners' first transaction dates to ledger rows stored without them.

    ``first_dates`` holds one row per user_id. Rows without such a date get
    the fill date, as in cleaning.
    """
    firsts = first_dates.select(F.col("user_id").cast("string").alias("_owner"),
                                F.col("first_transaction_date").alias("_first"))
    epoch = F.timestamp_seconds(F.lit(rules.fill_epoch_seconds))
    return (rows.join(firsts, rows["customer_id"] == firsts["_owner"], "left")
            .withColumn("first_transaction_date", F.coalesce(F.col("_first"), epoch)).select(*columns))
