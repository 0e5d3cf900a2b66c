"""Plain-SQL statements of what the streams hold once the whole table has
been consumed: the same results as their batch counterparts."""

from tallyspark.plans import ledger_sql, report_sql

STREAMING_LEDGER_SQL = ledger_sql.PROCESSED_LEDGER_SQL

STREAMING_DEPOSIT_COHORTS_SQL = ledger_sql.DEPOSIT_COHORT_REPORT_SQL

STREAMING_SUMMARY_TOTALS_SQL = report_sql.LEDGER_TOTALS_BY_TYPE_SQL
