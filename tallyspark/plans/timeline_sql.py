"""Plain-SQL statements of what the timeline jobs return, for cross-checking in DuckDB."""

from tallyspark.plans.ledger_sql import LEDGER_CTES

RATE_AT_TRANSACTION_SQL = """
WITH t AS (
    SELECT id, created_at, CASE WHEN isnan(exchange_rate) THEN NULL ELSE exchange_rate END AS rate
    FROM wallet_transactions WHERE status = 'success'
), rates AS (
    SELECT created_at, MAX(rate) AS rate FROM t WHERE rate IS NOT NULL AND created_at IS NOT NULL GROUP BY created_at
)
SELECT t.id AS transaction_id, t.created_at AS transaction_date, COALESCE(t.rate, r.rate) AS exchange_rate,
       CASE WHEN t.rate IS NULL THEN r.created_at ELSE t.created_at END AS rate_date,
       t.rate IS NULL AND r.rate IS NOT NULL AS filled
FROM t ASOF LEFT JOIN rates r ON t.created_at >= r.created_at
"""

# Every pair of a payment in and a payment out that share some of the money.
DEPOSIT_HOLDING_TIME_SQL = LEDGER_CTES + """
, flows AS (
    SELECT customer_id, transaction_cohort AS month, transaction_date, ghs_cash_flow > 0 AS is_in,
           abs(ghs_cash_flow) AS amount,
           SUM(abs(ghs_cash_flow)) OVER (PARTITION BY customer_id, ghs_cash_flow > 0
               ORDER BY transaction_date, transaction_id ROWS UNBOUNDED PRECEDING) AS upto
    FROM ledger WHERE transaction_cohort IS NOT NULL AND customer_id <> 'unknown' AND ghs_cash_flow <> 0
), matched AS (
    SELECT i.month, least(i.upto, o.upto) - greatest(i.upto - i.amount, o.upto - o.amount) AS amount,
           greatest(epoch_us(o.transaction_date) - epoch_us(i.transaction_date), 0) / 86400000000.0 AS days
    FROM flows i JOIN flows o ON i.customer_id = o.customer_id AND i.is_in AND NOT o.is_in
        AND i.upto - i.amount < o.upto AND o.upto - o.amount < i.upto
), taken AS (
    SELECT month, SUM(amount) AS ghs_out, SUM(CAST(amount AS DOUBLE) * days) AS held FROM matched GROUP BY month
)
SELECT month, CAST(SUM(amount) AS DECIMAL(38,2)) AS ghs_in,
       CAST(COALESCE(any_value(ghs_out), 0) AS DECIMAL(38,2)) AS ghs_out,
       any_value(held) / CAST(any_value(ghs_out) AS DOUBLE) AS average_days
FROM flows LEFT JOIN taken USING (month) WHERE is_in GROUP BY month
"""

TRANSACTION_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT * FROM wallet_transactions WHERE id IS NOT NULL)
, times AS (
    SELECT id, updated_at, LEAD(updated_at) OVER (PARTITION BY id ORDER BY updated_at NULLS FIRST) AS valid_to
    FROM (SELECT DISTINCT id, updated_at FROM versions)
)
SELECT v.id, status, tx_type, metadata, plan_id, investment_plan_id, created_at, amount, usd_amount, exchange_rate,
       v.updated_at AS valid_from, t.valid_to
FROM versions v JOIN times t ON t.id = v.id AND t.updated_at IS NOT DISTINCT FROM v.updated_at
"""

WITHDRAWAL_SURVIVAL_SQL = """
WITH t AS (SELECT * FROM wallet_transactions WHERE status = 'success')
, taken AS (
    SELECT investment_plan_id, created_at FROM t
    WHERE id IS NOT NULL AND tx_type = 'withdrawal'
      AND NOT COALESCE(lower(metadata) LIKE '%monthly maintenance fee deduction%', FALSE)
), watched AS (
    SELECT COALESCE(a.name, 'unknown') AS asset_type, p.created_at AS opened,
           (SELECT MAX(created_at) FROM t) AS as_of,
           (SELECT MIN(created_at) FROM taken WHERE investment_plan_id = p.id AND created_at >= p.created_at) AS first
    FROM investment_plans p LEFT JOIN assets a ON a.id = p.asset_id
), days AS (
    SELECT asset_type, first IS NOT NULL AS withdrawn,
           CAST(floor((epoch_us(COALESCE(first, as_of)) - epoch_us(opened)) / 86400000000.0) AS INTEGER) AS day
    FROM watched WHERE opened <= as_of
), risks AS (
    SELECT d.asset_type, d.day, COUNT(*) AS withdrawn,
           (SELECT COUNT(*) FROM days o WHERE o.asset_type = d.asset_type AND o.day >= d.day) AS at_risk
    FROM days d WHERE withdrawn GROUP BY ALL
)
SELECT asset_type, day, at_risk, withdrawn,
       product(1 - withdrawn / at_risk) OVER (PARTITION BY asset_type ORDER BY day) AS untouched_share
FROM risks
"""

MONTH_END_CLOSE_SQL = LEDGER_CTES.replace("r.created_at AS transaction_date,", "r.created_at AS transaction_date, r.updated_at,", 1).replace(
    "transaction_cohort, sign_up_cohort, kyc_cohort, week_number,\n",
    "transaction_cohort, updated_at, sign_up_cohort, kyc_cohort, week_number,\n", 1) + """
, booked AS (
    SELECT *, COALESCE(greatest(transaction_cohort, strftime(updated_at, '%Y-%m')), 'undated') AS booking_month FROM ledger
)
SELECT booking_month, transaction_type, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE transaction_cohort < booking_month AND booking_month <> 'undated') AS late_rows,
       CAST(SUM(ghs_cash_flow) AS DECIMAL(38,2)) AS ghs_cash_flow_total,
       CAST(SUM(usd_cash_flow) AS DECIMAL(38,2)) AS usd_cash_flow_total,
       CAST(COALESCE(SUM(ghs_cash_flow) FILTER (WHERE transaction_cohort < booking_month), 0) AS DECIMAL(38,2))
           AS late_ghs_cash_flow
FROM booked GROUP BY booking_month, transaction_type
"""

UNUSUAL_TRANSACTIONS_SQL = LEDGER_CTES + """
, moved AS (
    SELECT *, COUNT(*) OVER w AS earlier_count, SUM(ghs_amount) OVER w AS earlier_total
    FROM (SELECT *, epoch_us(transaction_date) AS micros FROM ledger
          WHERE transaction_cohort IS NOT NULL AND customer_id <> 'unknown'
            AND transaction_type IN ('deposit', 'withdrawal'))
    WINDOW w AS (PARTITION BY customer_id, transaction_type ORDER BY micros
                 RANGE BETWEEN 7776000000000 PRECEDING AND 1 PRECEDING)
)
SELECT transaction_id, customer_id, transaction_type, transaction_date, ghs_amount, earlier_count,
       CAST(earlier_total AS DOUBLE) / earlier_count AS earlier_average
FROM moved
WHERE earlier_count >= 5 AND earlier_total > 0 AND ghs_amount * earlier_count >= 10 * earlier_total
"""
