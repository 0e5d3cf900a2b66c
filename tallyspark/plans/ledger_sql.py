"""Plain-SQL statements of the ledger and its reports, for cross-checking.

Each constant states, in portable SQL over the source tables registered as
views under their own names, what one job returns. The test suite runs them
in DuckDB (with the session zone set to UTC) and compares the results with
the Spark jobs. They are a specification, not an execution path.
"""

# Stages of the processed ledger as common table expressions.
LEDGER_CTES = """
WITH t AS (
    SELECT * FROM wallet_transactions WHERE status = 'success'
), resolved AS (
    SELECT t.*, ip.user_id AS ip_user_id, ip.plan_option AS ip_plan_option,
           ip.maturity_date AS ip_maturity_date, p.user_id AS p_user_id,
           p.plan_option AS p_plan_option, a.name AS a_name,
           a.maturity_date AS a_maturity_date,
           COALESCE(p.user_id, ip.user_id) AS owner_id
    FROM t
    LEFT JOIN investment_plans ip ON ip.id = t.investment_plan_id
    LEFT JOIN savings_plans p ON p.id = t.plan_id
    LEFT JOIN assets a ON a.id = ip.asset_id
), first_tx AS (
    SELECT owner_id AS user_id, MIN(created_at) AS first_transaction_date,
           COUNT(*) AS transaction_count
    FROM resolved WHERE owner_id IS NOT NULL GROUP BY owner_id
), extract AS (
    SELECT r.id AS transaction_id,
           CASE WHEN COALESCE(lower(r.metadata) LIKE '%monthly maintenance fee deduction%', FALSE)
                THEN 'maintenance_fee' ELSE r.tx_type END AS transaction_type,
           u.id AS customer_id,
           u.first_name || ' ' || u.last_name AS customer_name,
           ft.first_transaction_date,
           strftime(r.created_at, '%Y-%m') AS transaction_cohort,
           strftime(u.created_at, '%Y-%m') AS sign_up_cohort,
           strftime(u.updated_at, '%Y-%m') AS kyc_cohort,
           CAST(week(r.created_at) AS INTEGER) AS week_number,
           r.created_at AS transaction_date,
           r.amount AS ghs_amount, r.usd_amount, r.exchange_rate,
           u.created_at AS sign_up_date, u.updated_at AS kyc_completed_date,
           CASE WHEN r.investment_plan_id IS NOT NULL THEN r.ip_plan_option
                WHEN r.plan_id IS NOT NULL THEN r.p_plan_option END AS investment_type,
           r.a_name AS asset_type, r.a_maturity_date AS assets_maturity_date,
           r.ip_maturity_date AS investment_maturity_date
    FROM resolved r
    LEFT JOIN users u ON u.id = r.owner_id
    LEFT JOIN first_tx ft ON ft.user_id = u.id
), cleaned AS (
    SELECT transaction_id,
           COALESCE(transaction_type, 'unknown') AS transaction_type,
           COALESCE(CAST(customer_id AS VARCHAR), 'unknown') AS customer_id,
           COALESCE(customer_name, 'unknown') AS customer_name,
           COALESCE(first_transaction_date, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS first_transaction_date,
           transaction_cohort, sign_up_cohort, kyc_cohort, week_number,
           COALESCE(transaction_date, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS transaction_date,
           COALESCE(ghs_amount, 0) AS ghs_amount,
           COALESCE(usd_amount, 0) AS usd_amount,
           CASE WHEN isnan(exchange_rate) THEN NULL ELSE exchange_rate END AS exchange_rate,
           COALESCE(sign_up_date, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS sign_up_date,
           COALESCE(kyc_completed_date, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS kyc_completed_date,
           COALESCE(investment_type, 'unknown') AS investment_type,
           COALESCE(asset_type, 'unknown') AS asset_type,
           COALESCE(assets_maturity_date, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS assets_maturity_date,
           COALESCE(investment_maturity_date, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS investment_maturity_date,
           CASE WHEN transaction_type = 'internal_transfer' THEN 'Flex Dollar'
                ELSE 'mobile money' END AS funding_source,
           customer_id IS NULL AS missing_customer_flag
    FROM extract WHERE transaction_id IS NOT NULL
), flagged AS (
    SELECT *, (transaction_type = 'withdrawal'
               AND asset_type IN ('Risevest Real Estate', 'Risevest Fixed Income')
               AND transaction_date < assets_maturity_date) AS early
    FROM cleaned
), with_fees AS (
    SELECT * EXCLUDE (early),
           CASE WHEN early THEN NULL ELSE FALSE END AS breakage_fee_applied
    FROM flagged
    UNION ALL
    SELECT * EXCLUDE (early) REPLACE (
               'breakage_fee' AS transaction_type,
               CAST(round_even(CAST(ghs_amount AS DOUBLE) * 0.025 * 100, 0) / 100 AS DECIMAL(18,2)) AS ghs_amount,
               CAST(round_even(CAST(usd_amount AS DOUBLE) * 0.025 * 100, 0) / 100 AS DECIMAL(18,2)) AS usd_amount),
           TRUE AS breakage_fee_applied
    FROM flagged WHERE early
), ledger_flagged AS (
    SELECT *,
           CAST(CASE WHEN transaction_type = 'deposit' THEN ghs_amount
                     WHEN transaction_type IN ('withdrawal', 'maintenance_fee', 'breakage_fee') THEN -ghs_amount
                     ELSE 0 END AS DECIMAL(18,2)) AS ghs_cash_flow,
           CAST(CASE WHEN transaction_type = 'deposit' THEN usd_amount
                     WHEN transaction_type IN ('withdrawal', 'maintenance_fee', 'breakage_fee') THEN -usd_amount
                     ELSE 0 END AS DECIMAL(18,2)) AS usd_cash_flow
    FROM with_fees
), ledger AS (
    SELECT * EXCLUDE (missing_customer_flag) FROM ledger_flagged
)
"""

PROCESSED_LEDGER_SQL = LEDGER_CTES + "SELECT * FROM ledger"

TRANSACTION_EXTRACT_SQL = LEDGER_CTES + "SELECT * FROM extract"

CLEANED_EXTRACT_SQL = LEDGER_CTES + "SELECT * EXCLUDE (missing_customer_flag) FROM cleaned"

LEDGER_WITH_BREAKAGE_FEES_SQL = LEDGER_CTES + "SELECT * EXCLUDE (missing_customer_flag) FROM with_fees"

DEPOSIT_COHORT_REPORT_SQL = LEDGER_CTES + """
SELECT transaction_cohort AS Transaction_Cohort,
       COUNT(DISTINCT customer_id) AS Unique_Customers,
       COUNT(*) AS Deposit_Count,
       CAST(SUM(ghs_amount) AS DECIMAL(38,2)) AS Total_Deposit_Amount,
       CAST(SUM(ghs_amount) AS DOUBLE) / COUNT(*) AS Average_Deposit_Amount
FROM ledger
WHERE transaction_type = 'deposit' AND transaction_cohort IS NOT NULL
GROUP BY transaction_cohort ORDER BY transaction_cohort
"""

CUSTOMER_FIRST_TRANSACTION_SQL = LEDGER_CTES + "SELECT * FROM first_tx"

SUCCESSFUL_TRANSACTIONS_SQL = "SELECT * FROM wallet_transactions WHERE status = 'success'"

MAINTENANCE_FEE_RECLASSIFICATION_SQL = """
SELECT id, tx_type,
       CASE WHEN COALESCE(lower(metadata) LIKE '%monthly maintenance fee deduction%', FALSE)
            THEN 'maintenance_fee' ELSE tx_type END
FROM wallet_transactions WHERE status = 'success'
"""

TRANSACTION_OWNER_RESOLUTION_SQL = LEDGER_CTES + """
SELECT r.id, r.p_user_id, r.ip_user_id, r.owner_id,
       EXISTS (SELECT 1 FROM users u WHERE u.id = r.owner_id)
FROM resolved r
"""

INVESTMENT_TYPE_RESOLUTION_SQL = LEDGER_CTES + "SELECT transaction_id, investment_type FROM extract"

EARLY_WITHDRAWALS_SQL = LEDGER_CTES + """
SELECT transaction_id, customer_id, asset_type, transaction_date, assets_maturity_date, ghs_amount, usd_amount
FROM flagged WHERE early
"""

BREAKAGE_FEE_ROWS_SQL = LEDGER_CTES + """
SELECT transaction_id, customer_id, asset_type, transaction_date,
       CAST(round_even(CAST(ghs_amount AS DOUBLE) * 0.025 * 100, 0) / 100 AS DECIMAL(18,2)),
       CAST(round_even(CAST(usd_amount AS DOUBLE) * 0.025 * 100, 0) / 100 AS DECIMAL(18,2))
FROM flagged WHERE early
"""
