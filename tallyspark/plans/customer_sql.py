"""Plain-SQL statements of the user and customer views, for cross-checking in DuckDB."""

from tallyspark.plans.ledger_sql import LEDGER_CTES

TIME_TO_FIRST_TRANSACTION_SQL = LEDGER_CTES + """
SELECT u.id, u.created_at, f.first_transaction_date,
       CAST(floor((epoch_us(f.first_transaction_date) - epoch_us(u.created_at)) / 86400000000.0) AS INTEGER)
FROM users u LEFT JOIN first_tx f ON f.user_id = u.id
"""

KYC_COMPLETION_LAG_SQL = """
SELECT strftime(created_at, '%Y-%m'), COUNT(*), COUNT(updated_at),
       AVG((epoch_us(updated_at) - epoch_us(created_at)) / 86400000000.0),
       MIN((epoch_us(updated_at) - epoch_us(created_at)) / 86400000000.0),
       MAX((epoch_us(updated_at) - epoch_us(created_at)) / 86400000000.0)
FROM users WHERE created_at IS NOT NULL GROUP BY 1
"""

VERIFIED_KYC_DATES_SQL = """
WITH v AS (
    SELECT id, updated_at,
           COALESCE(CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT'
                         THEN json_extract_string(metadata, '$.kyc_completed') = 'true'
                              AND json_type(json_extract(metadata, '$.kyc_completed')) IN ('BOOLEAN', 'VARCHAR')
                    END, FALSE) AS ok
    FROM users)
SELECT id, ok, CASE WHEN ok THEN updated_at END, strftime(CASE WHEN ok THEN updated_at END, '%Y-%m') FROM v
"""

NEVER_TRANSACTED_USERS_SQL = LEDGER_CTES + """
SELECT u.id, u.created_at, u.updated_at FROM users u
WHERE NOT EXISTS (SELECT 1 FROM first_tx f WHERE f.user_id = u.id)
"""

CUSTOMER_PROFILE_SQL = LEDGER_CTES + """
, act AS (SELECT customer_id, MAX(transaction_date) FILTER (WHERE transaction_cohort IS NOT NULL) AS last_dt,
                 COUNT(*) AS n, SUM(ghs_cash_flow) AS ghs FROM ledger GROUP BY 1)
, sp AS (SELECT user_id, COUNT(*) AS n FROM savings_plans WHERE user_id IS NOT NULL GROUP BY 1)
, ipc AS (SELECT user_id, COUNT(*) AS n FROM investment_plans WHERE user_id IS NOT NULL GROUP BY 1)
SELECT u.id, COALESCE(u.first_name || ' ' || u.last_name, 'unknown'), u.created_at,
       f.first_transaction_date, act.last_dt, COALESCE(act.n, 0),
       CAST(COALESCE(act.ghs, 0) AS DECIMAL(38,2)), COALESCE(sp.n, 0), COALESCE(ipc.n, 0)
FROM users u
LEFT JOIN first_tx f ON f.user_id = u.id
LEFT JOIN act ON act.customer_id = CAST(u.id AS VARCHAR)
LEFT JOIN sp ON sp.user_id = u.id
LEFT JOIN ipc ON ipc.user_id = u.id
"""

SIGNUP_FUNNEL_SQL = LEDGER_CTES + """
SELECT strftime(u.created_at, '%Y-%m'), COUNT(*), COUNT(u.updated_at),
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM first_tx f WHERE f.user_id = u.id)),
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM ledger l WHERE l.transaction_type = 'deposit'
                                      AND l.customer_id = CAST(u.id AS VARCHAR)))
FROM users u WHERE u.created_at IS NOT NULL GROUP BY 1
"""

MATURITY_CALENDAR_SQL = """
SELECT strftime(ip.maturity_date, '%Y-%m'), a.name, COUNT(*), COUNT(DISTINCT ip.user_id),
       COUNT(*) FILTER (WHERE a.maturity_date < ip.maturity_date)
FROM investment_plans ip LEFT JOIN assets a ON a.id = ip.asset_id
WHERE ip.maturity_date IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_CUSTOMERS_SQL = r"""
WITH named AS (
    SELECT id, trim(regexp_replace(strip_accents(lower(first_name || ' ' || last_name)), '\s+', ' ', 'g')) AS name
    FROM users WHERE trim(first_name) <> '' AND trim(last_name) <> ''
), pairs AS (
    SELECT a.id AS user_id, b.id AS other_id, levenshtein(a.name, b.name) AS distance
    FROM named a JOIN named b ON a.id <> b.id AND abs(length(a.name) - length(b.name)) <= 1
)
SELECT user_id, COUNT(*) AS lookalikes, arg_min(other_id, (distance, other_id)) AS closest_user_id,
       CAST(MIN(distance) AS INTEGER) AS distance
FROM pairs WHERE distance <= 1 GROUP BY user_id
"""
