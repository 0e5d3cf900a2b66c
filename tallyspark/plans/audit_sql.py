"""Plain-SQL statements of the audits, for cross-checking in DuckDB."""

from pyspark.sql import types as T

from tallyspark.plans.ledger_sql import LEDGER_CTES
from tallyspark.schemas import SOURCE_SCHEMAS

_TABLES = ["users", "savings_plans", "investment_plans", "assets", "wallet_transactions",
           "account_balance", "categories"]

SOURCE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in _TABLES)

MISSING_KEY_AUDIT_SQL = LEDGER_CTES + """
SELECT COUNT(*), COUNT(*) FILTER (WHERE transaction_id IS NULL), COUNT(*) FILTER (WHERE transaction_id IS NULL),
       COUNT(*) FILTER (WHERE customer_id IS NULL),
       COUNT(*) FILTER (WHERE transaction_id IS NOT NULL AND customer_id IS NULL)
FROM extract
"""

MISSING_CUSTOMER_SAMPLE_SQL = LEDGER_CTES + """
, kept AS (SELECT transaction_id FROM extract WHERE transaction_id IS NOT NULL AND customer_id IS NULL)
SELECT CAST(row_number() OVER (ORDER BY transaction_id) AS INTEGER) AS position, transaction_id,
       GREATEST((SELECT COUNT(*) FROM kept) - 10, 0)
FROM kept ORDER BY transaction_id LIMIT 10
"""

DANGLING_REFERENCE_AUDIT_SQL = """
WITH j AS (
    SELECT t.plan_id, t.investment_plan_id, p.id AS p_id, ip.id AS ip_id, ip.asset_id, a.id AS a_id,
           COALESCE(p.user_id, ip.user_id) AS owner_id
    FROM wallet_transactions t
    LEFT JOIN savings_plans p ON p.id = t.plan_id
    LEFT JOIN investment_plans ip ON ip.id = t.investment_plan_id
    LEFT JOIN assets a ON a.id = ip.asset_id
    WHERE t.status = 'success'
)
SELECT 'plan_not_found', COUNT(*) FILTER (WHERE plan_id IS NOT NULL AND p_id IS NULL) FROM j
UNION ALL SELECT 'investment_plan_not_found',
       COUNT(*) FILTER (WHERE investment_plan_id IS NOT NULL AND ip_id IS NULL) FROM j
UNION ALL SELECT 'asset_not_found',
       COUNT(*) FILTER (WHERE ip_id IS NOT NULL AND (asset_id IS NULL OR a_id IS NULL)) FROM j
UNION ALL SELECT 'owner_not_found', COUNT(*) FILTER (WHERE owner_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = owner_id)) FROM j
UNION ALL SELECT 'no_plan_key', COUNT(*) FILTER (WHERE plan_id IS NULL AND investment_plan_id IS NULL) FROM j
"""

DUPLICATE_TRANSACTION_ROWS_SQL = """
WITH v AS (SELECT id, COUNT(*) AS c FROM wallet_transactions WHERE id IS NOT NULL
           GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT id, SUM(c), COUNT(*) FROM v GROUP BY id HAVING SUM(c) >= 2
""".replace("ALL_COLUMNS_PLACEHOLDER", "id, status, tx_type, metadata, plan_id, investment_plan_id, "
            "created_at, updated_at, amount, usd_amount, exchange_rate")

TRANSACTION_STATUS_MIX_SQL = """
SELECT strftime(created_at, '%Y-%m'), status, COUNT(*), CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)),
       COALESCE(status = 'success', FALSE)
FROM wallet_transactions GROUP BY 1, 2
"""

MONTHLY_EXCHANGE_RATES_SQL = """
WITH t AS (SELECT *, CASE WHEN isnan(exchange_rate) THEN NULL ELSE exchange_rate END AS rate,
                  amount IS NOT NULL AND usd_amount IS NOT NULL AND usd_amount <> 0 AS usable
           FROM wallet_transactions WHERE status = 'success' AND created_at IS NOT NULL)
SELECT strftime(created_at, '%Y-%m'), COUNT(rate), AVG(rate), MIN(rate), MAX(rate),
       CASE WHEN SUM(usd_amount) FILTER (WHERE usable) <> 0
            THEN CAST(SUM(amount) FILTER (WHERE usable) AS DOUBLE) / CAST(SUM(usd_amount) FILTER (WHERE usable) AS DOUBLE)
       END
FROM t GROUP BY 1
"""

LATE_TRANSACTION_ARRIVALS_SQL = """
SELECT strftime(created_at, '%Y-%m'), COUNT(*),
       COUNT(*) FILTER (WHERE epoch_us(updated_at) - epoch_us(created_at) > 86400000000),
       MAX(epoch_us(updated_at) - epoch_us(created_at)) / 3600000000.0
FROM wallet_transactions WHERE created_at IS NOT NULL AND updated_at IS NOT NULL GROUP BY 1
"""

_PLAN_COUNTS = """
WITH t AS (SELECT * FROM wallet_transactions WHERE status = 'success'),
k AS (SELECT 'savings' AS plan_kind, plan_id FROM t WHERE plan_id IS NOT NULL
      UNION ALL SELECT 'investment', investment_plan_id FROM t WHERE investment_plan_id IS NOT NULL),
c AS (SELECT plan_kind, plan_id, COUNT(*) AS row_count FROM k GROUP BY 1, 2)
"""

BUSIEST_PLANS_SQL = _PLAN_COUNTS + """
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, plan_kind, plan_id) AS INTEGER), plan_kind, plan_id,
       row_count, row_count / (SELECT COUNT(*) FROM t)
FROM c ORDER BY row_count DESC, plan_kind, plan_id LIMIT 20
"""

APPROX_TOP_PLANS_SQL = _PLAN_COUNTS + """
SELECT plan_kind, plan_id, CAST(row_count AS DOUBLE) FROM c
WHERE row_count >= 0.01 * (SELECT COUNT(*) FROM t)
"""


def _null_profile_sql(table: str, schema) -> str:
    """Rows, missing values and blank strings of every column of one table."""
    # Characters trimmed before a string counts as blank: space, tab, line
    # feed, carriage return, form feed, vertical tab.
    blank_chars = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
    parts = []
    for field in schema.fields:
        col = f'"{field.name}"'
        missing = f"{col} IS NULL"
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing += f" OR isnan({col})"
        blank = "FALSE"
        if isinstance(field.dataType, T.StringType):
            blank = f"coalesce(trim({col}, {blank_chars}) = '', FALSE)"
        parts.append(f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
                     f"COUNT(*) AS row_count, COUNT(*) FILTER (WHERE {missing}) AS null_count, "
                     f"COUNT(*) FILTER (WHERE {blank}) AS empty_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _column_null_profile_sql() -> str:
    return "\nUNION ALL\n".join(_null_profile_sql(t, SOURCE_SCHEMAS[t]) for t in _TABLES)


COLUMN_NULL_PROFILE_SQL = _column_null_profile_sql()

# Column names, positions and types as stored, from the SQL catalog, with the
# engine's type names mapped to the lower-case names the audit reports.
SOURCE_COLUMN_TYPES_SQL = f"""
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal,
       CASE lower(data_type)
            WHEN 'varchar' THEN 'string'
            WHEN 'integer' THEN 'int'
            WHEN 'timestamp with time zone' THEN 'timestamp'
            ELSE lower(replace(data_type, ' ', '')) END AS data_type
FROM information_schema.columns
WHERE table_name IN ({", ".join(f"'{t}'" for t in _TABLES)})
"""
