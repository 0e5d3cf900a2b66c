"""Plain-SQL statements of the ledger reports, for cross-checking in DuckDB.

Each builds on the ledger stages of ``ledger_sql.LEDGER_CTES``.
"""

from tallyspark.plans.ledger_sql import LEDGER_CTES

_D = "transaction_type = 'deposit'"

TOP_DEPOSITORS_SQL = LEDGER_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY ghs_deposits DESC, customer_id) AS INTEGER) AS rank, *
FROM (SELECT customer_id, any_value(customer_name) AS customer_name,
             CAST(SUM(ghs_amount) AS DECIMAL(38,2)) AS ghs_deposits, COUNT(*) AS deposit_count
      FROM ledger WHERE {_D} AND customer_id <> 'unknown' GROUP BY customer_id)
ORDER BY ghs_deposits DESC, customer_id LIMIT 10
"""

CUSTOMER_RUNNING_BALANCE_SQL = LEDGER_CTES + """
SELECT customer_id, transaction_date, transaction_id, transaction_type, ghs_cash_flow, usd_cash_flow,
       CAST(SUM(ghs_cash_flow) OVER w AS DECIMAL(38,2)) AS ghs_balance,
       CAST(SUM(usd_cash_flow) OVER w AS DECIMAL(38,2)) AS usd_balance
FROM ledger
WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id, transaction_type
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ASSET_FLOWS_SQL = LEDGER_CTES + """
SELECT asset_type, COUNT(*) AS row_count, COUNT(DISTINCT customer_id) AS customers,
       CAST(COALESCE(SUM(ghs_amount) FILTER (WHERE transaction_type = 'deposit'), 0) AS DECIMAL(38,2)),
       CAST(COALESCE(SUM(ghs_amount) FILTER (WHERE transaction_type = 'withdrawal'), 0) AS DECIMAL(38,2)),
       CAST(COALESCE(SUM(ghs_amount) FILTER (WHERE transaction_type = 'breakage_fee'), 0) AS DECIMAL(38,2)),
       CAST(SUM(ghs_cash_flow) AS DECIMAL(38,2)), CAST(SUM(usd_cash_flow) AS DECIMAL(38,2))
FROM ledger GROUP BY asset_type
"""

DORMANT_CUSTOMERS_SQL = LEDGER_CTES + """
, dated AS (SELECT * FROM ledger WHERE customer_id <> 'unknown' AND transaction_cohort IS NOT NULL)
, last AS (SELECT customer_id, MAX(transaction_date) AS last_transaction_date FROM dated GROUP BY customer_id)
, report_day AS (SELECT MAX(transaction_date) AS as_of FROM dated)
SELECT customer_id, last_transaction_date,
       CAST(floor((epoch_us(as_of) - epoch_us(last_transaction_date)) / 86400000000.0) AS INTEGER)
FROM last, report_day
WHERE epoch_us(as_of) - epoch_us(last_transaction_date) > 90 * 86400000000
"""

CUSTOMER_CASH_FLOW_STATEMENT_SQL = LEDGER_CTES + """
SELECT customer_id, any_value(customer_name), COUNT(*),
       CAST(COALESCE(SUM(ghs_amount) FILTER (WHERE transaction_type = 'deposit'), 0) AS DECIMAL(38,2)),
       CAST(COALESCE(SUM(ghs_amount) FILTER (WHERE transaction_type = 'withdrawal'), 0) AS DECIMAL(38,2)),
       CAST(COALESCE(SUM(ghs_amount) FILTER (WHERE transaction_type IN ('breakage_fee', 'maintenance_fee')), 0)
            AS DECIMAL(38,2)),
       CAST(SUM(ghs_cash_flow) AS DECIMAL(38,2)), CAST(SUM(usd_cash_flow) AS DECIMAL(38,2))
FROM ledger GROUP BY customer_id
"""

MONTHLY_NET_CASH_FLOW_SQL = LEDGER_CTES + """
SELECT transaction_cohort, COUNT(*), COUNT(DISTINCT customer_id),
       CAST(COALESCE(SUM(ghs_cash_flow) FILTER (WHERE ghs_cash_flow > 0), 0) AS DECIMAL(38,2)),
       CAST(COALESCE(SUM(ghs_cash_flow) FILTER (WHERE ghs_cash_flow < 0), 0) AS DECIMAL(38,2)),
       CAST(SUM(ghs_cash_flow) AS DECIMAL(38,2)), CAST(SUM(usd_cash_flow) AS DECIMAL(38,2))
FROM ledger GROUP BY transaction_cohort
"""

WEEKLY_DEPOSIT_ACTIVITY_SQL = LEDGER_CTES + f"""
SELECT CAST(isoyear(transaction_date) AS INTEGER), week_number, COUNT(*), COUNT(DISTINCT customer_id),
       CAST(SUM(ghs_amount) AS DECIMAL(38,2)), CAST(SUM(usd_amount) AS DECIMAL(38,2))
FROM ledger WHERE {_D} AND week_number IS NOT NULL GROUP BY 1, 2
"""

SIGNUP_COHORT_DEPOSIT_MATRIX_SQL = LEDGER_CTES + f"""
SELECT sign_up_cohort, transaction_cohort,
       CAST((CAST(substr(transaction_cohort, 1, 4) AS INTEGER) * 12 + CAST(substr(transaction_cohort, 6, 2) AS INTEGER))
          - (CAST(substr(sign_up_cohort, 1, 4) AS INTEGER) * 12 + CAST(substr(sign_up_cohort, 6, 2) AS INTEGER))
            AS INTEGER),
       COUNT(DISTINCT customer_id), COUNT(*), CAST(SUM(ghs_amount) AS DECIMAL(38,2))
FROM ledger WHERE {_D} AND sign_up_cohort IS NOT NULL AND transaction_cohort IS NOT NULL
GROUP BY 1, 2
"""

KYC_COHORT_DEPOSITS_SQL = LEDGER_CTES + f"""
SELECT kyc_cohort, COUNT(DISTINCT customer_id), COUNT(*),
       CAST(SUM(ghs_amount) AS DECIMAL(38,2)), CAST(SUM(usd_amount) AS DECIMAL(38,2))
FROM ledger WHERE {_D} GROUP BY kyc_cohort
"""

BREAKAGE_FEES_BY_ASSET_MONTH_SQL = LEDGER_CTES + """
SELECT asset_type, transaction_cohort, COUNT(*), COUNT(DISTINCT customer_id),
       CAST(SUM(ghs_amount) AS DECIMAL(38,2)), CAST(SUM(usd_amount) AS DECIMAL(38,2))
FROM ledger WHERE transaction_type = 'breakage_fee' GROUP BY 1, 2
"""

PRODUCT_MIX_BY_MONTH_SQL = LEDGER_CTES + """
SELECT transaction_cohort, COUNT(*),
       COUNT(*) FILTER (WHERE lower(investment_type) LIKE '%savings%'),
       COUNT(*) FILTER (WHERE lower(investment_type) LIKE '%investment%'),
       COUNT(*) FILTER (WHERE lower(investment_type) LIKE '%savings%' AND lower(investment_type) LIKE '%investment%'),
       COUNT(*) FILTER (WHERE NOT lower(investment_type) LIKE '%savings%' AND NOT lower(investment_type) LIKE '%investment%')
FROM ledger WHERE transaction_cohort IS NOT NULL GROUP BY 1
"""

FUNDING_SOURCE_BY_MONTH_SQL = LEDGER_CTES + """
SELECT transaction_cohort, funding_source, COUNT(*),
       CAST(SUM(ghs_amount) AS DECIMAL(38,2)), CAST(SUM(usd_amount) AS DECIMAL(38,2))
FROM ledger GROUP BY 1, 2
"""

MAINTENANCE_FEES_BY_MONTH_SQL = LEDGER_CTES + """
SELECT transaction_cohort, COUNT(*), COUNT(DISTINCT customer_id),
       CAST(SUM(ghs_amount) AS DECIMAL(38,2)), CAST(SUM(usd_amount) AS DECIMAL(38,2))
FROM ledger WHERE transaction_type = 'maintenance_fee' GROUP BY 1
"""

_TOTALS = """COUNT(*), CAST(SUM(ghs_amount) AS DECIMAL(38,2)), CAST(SUM(usd_amount) AS DECIMAL(38,2)),
       CAST(SUM(ghs_cash_flow) AS DECIMAL(38,2)), CAST(SUM(usd_cash_flow) AS DECIMAL(38,2))"""

DAILY_LEDGER_TOTALS_SQL = LEDGER_CTES + f"""
SELECT CAST(transaction_date AS DATE), transaction_type, {_TOTALS} FROM ledger GROUP BY 1, 2
"""

LEDGER_TOTALS_BY_TYPE_SQL = LEDGER_CTES + f"""
SELECT transaction_type, {_TOTALS} FROM ledger GROUP BY 1
"""

AVERAGE_DEPOSIT_BY_INVESTMENT_TYPE_SQL = LEDGER_CTES + f"""
SELECT investment_type, COUNT(*), COUNT(DISTINCT customer_id), CAST(SUM(ghs_amount) AS DECIMAL(38,2)),
       CAST(SUM(ghs_amount) AS DOUBLE) / COUNT(*)
FROM ledger WHERE {_D} GROUP BY 1
"""

CUSTOMER_MONTHLY_ACTIVITY_SQL = LEDGER_CTES + """
SELECT customer_id, transaction_cohort, COUNT(*),
       COUNT(*) FILTER (WHERE transaction_type = 'deposit'),
       COUNT(*) FILTER (WHERE transaction_type = 'withdrawal'),
       CAST(SUM(ghs_cash_flow) AS DECIMAL(38,2))
FROM ledger WHERE transaction_cohort IS NOT NULL GROUP BY 1, 2
"""

NEW_VS_RETURNING_DEPOSITORS_SQL = LEDGER_CTES + f"""
, pairs AS (SELECT DISTINCT customer_id, transaction_cohort AS month FROM ledger
            WHERE {_D} AND transaction_cohort IS NOT NULL AND customer_id <> 'unknown')
, firsts AS (SELECT customer_id, MIN(month) AS first_month FROM pairs GROUP BY 1)
SELECT month, COUNT(*), COUNT(*) FILTER (WHERE month = first_month),
       COUNT(*) FILTER (WHERE month <> first_month)
FROM pairs JOIN firsts USING (customer_id) GROUP BY month
"""

REPEAT_DEPOSITORS_SQL = LEDGER_CTES + f"""
, per AS (SELECT transaction_cohort AS month, customer_id, COUNT(*) AS n FROM ledger
          WHERE {_D} AND transaction_cohort IS NOT NULL GROUP BY 1, 2)
SELECT month, COUNT(*), COUNT(*) FILTER (WHERE n >= 2),
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / COUNT(*)
FROM per GROUP BY month
"""

DEPOSIT_AMOUNT_PERCENTILES_SQL = LEDGER_CTES + f"""
, ranked AS (SELECT transaction_cohort AS month, ghs_amount,
                    row_number() OVER (PARTITION BY transaction_cohort ORDER BY ghs_amount) AS pos,
                    COUNT(*) OVER (PARTITION BY transaction_cohort) AS n
             FROM ledger WHERE {_D} AND transaction_cohort IS NOT NULL)
SELECT month, any_value(n),
       any_value(ghs_amount) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)),
       any_value(ghs_amount) FILTER (WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)),
       MAX(ghs_amount)
FROM ranked GROUP BY month
"""

DEPOSIT_WITHDRAWAL_SPLIT_SQL = LEDGER_CTES + """
SELECT transaction_id, transaction_type,
       CASE WHEN transaction_type = 'deposit' THEN ghs_amount ELSE 0 END,
       CASE WHEN transaction_type = 'deposit' THEN usd_amount ELSE 0 END,
       CASE WHEN transaction_type = 'withdrawal' THEN ghs_amount ELSE 0 END,
       CASE WHEN transaction_type = 'withdrawal' THEN usd_amount ELSE 0 END
FROM ledger
"""

DEPOSITS_BY_FUNDING_SOURCE_SQL = LEDGER_CTES + f"""
SELECT funding_source, 'GHS', COUNT(*), CAST(SUM(ghs_amount) AS DECIMAL(38,2)) FROM ledger WHERE {_D} GROUP BY 1
UNION ALL
SELECT funding_source, 'USD', COUNT(*), CAST(SUM(usd_amount) AS DECIMAL(38,2)) FROM ledger WHERE {_D} GROUP BY 1
"""

MISSING_CUSTOMER_RATE_SQL = LEDGER_CTES + """
SELECT COUNT(*) FILTER (WHERE missing_customer_flag),
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE
            round_even(CAST(COUNT(*) FILTER (WHERE missing_customer_flag) AS DOUBLE) * 100.0 / COUNT(*) * 100, 0) / 100
       END
FROM ledger_flagged
"""

MONTH_END_HOLDINGS_SQL = LEDGER_CTES + """
, dated AS (
    SELECT * FROM ledger WHERE transaction_cohort IS NOT NULL
), months AS (
    SELECT strftime(m, '%Y-%m') AS month
    FROM (SELECT unnest(generate_series(CAST(MIN(transaction_cohort) || '-01' AS TIMESTAMP),
                                        CAST(MAX(transaction_cohort) || '-01' AS TIMESTAMP),
                                        INTERVAL 1 MONTH)) AS m FROM dated)
), held AS (
    SELECT m.month, d.asset_type, d.customer_id, SUM(d.ghs_cash_flow) AS ghs, SUM(d.usd_cash_flow) AS usd
    FROM months m JOIN dated d ON d.transaction_cohort <= m.month
    GROUP BY ALL
)
SELECT month, asset_type, COUNT(*) FILTER (ghs > 0) AS holders,
       CAST(SUM(ghs) AS DECIMAL(38,2)), CAST(SUM(usd) AS DECIMAL(38,2))
FROM held GROUP BY month, asset_type
"""

BALANCE_RECONCILIATION_SQL = LEDGER_CTES + """
, rate AS (
    SELECT AVG(exchange_rate) AS rate FROM t
    WHERE created_at IS NOT NULL AND exchange_rate IS NOT NULL AND NOT isnan(exchange_rate)
    GROUP BY strftime(created_at, '%Y-%m') ORDER BY strftime(created_at, '%Y-%m') DESC LIMIT 1
), sides AS (
    SELECT COALESCE(CAST(u.id AS VARCHAR), 'unknown') AS customer_id,
           COALESCE(b.balance, 0) AS balance, COALESCE(upper(trim(b.currency)), '') AS currency, 0 AS flow
    FROM account_balance b LEFT JOIN users u ON u.id = b.user_id
    UNION ALL
    SELECT customer_id, 0, 'GHS', ghs_cash_flow FROM ledger
), sums AS (
    SELECT customer_id,
           CAST(SUM(CASE WHEN currency = 'GHS' THEN balance ELSE 0 END) AS DECIMAL(38,2)) AS ghs,
           CAST(SUM(CASE WHEN currency = 'USD' THEN balance ELSE 0 END) AS DECIMAL(38,2)) AS usd,
           CAST(SUM(CASE WHEN currency IN ('GHS', 'USD') THEN 0 ELSE balance END) AS DECIMAL(38,2)) AS other,
           CAST(SUM(flow) AS DECIMAL(38,2)) AS flow
    FROM sides GROUP BY customer_id
)
SELECT customer_id, ghs, usd, other, CAST(ghs AS DOUBLE) + CAST(usd AS DOUBLE) * (SELECT rate FROM rate), flow,
       CAST(ghs AS DOUBLE) + CAST(usd AS DOUBLE) * (SELECT rate FROM rate) - CAST(flow AS DOUBLE)
FROM sums
"""

DEPOSIT_REPORT_RESTATEMENT_SQL = LEDGER_CTES + """
, deposits AS (
    SELECT strftime(created_at, '%Y-%m') AS month, COALESCE(amount, 0) AS amount, updated_at,
           COALESCE(strftime(updated_at, '%Y-%m') <= strftime(created_at, '%Y-%m'), FALSE) AS in_time
    FROM t
    WHERE id IS NOT NULL AND created_at IS NOT NULL AND tx_type = 'deposit'
      AND NOT COALESCE(lower(metadata) LIKE '%monthly maintenance fee deduction%', FALSE)
)
SELECT month, COUNT(*) FILTER (in_time),
       CAST(COALESCE(SUM(amount) FILTER (in_time), 0) AS DECIMAL(38,2)), COUNT(*),
       CAST(SUM(amount) AS DECIMAL(38,2)),
       CAST(COALESCE(SUM(amount) FILTER (NOT in_time), 0) AS DECIMAL(38,2)), MAX(updated_at)
FROM deposits GROUP BY month
"""

LEDGER_CUBE_SQL = LEDGER_CTES + """
SELECT month, asset_type, transaction_type, COUNT(*) AS row_count, COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(ghs_amount) AS DECIMAL(38,2)) AS ghs_amount_total,
       CAST(SUM(usd_amount) AS DECIMAL(38,2)) AS usd_amount_total,
       CAST(SUM(ghs_cash_flow) AS DECIMAL(38,2)) AS ghs_cash_flow_total,
       CAST(SUM(usd_cash_flow) AS DECIMAL(38,2)) AS usd_cash_flow_total
FROM (SELECT *, COALESCE(transaction_cohort, 'undated') AS month FROM ledger)
GROUP BY CUBE (month, asset_type, transaction_type)
"""
