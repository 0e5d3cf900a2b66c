"""Plain-SQL statements of what the visit jobs return, for cross-checking in DuckDB."""

VISIT_SESSIONS_SQL = """
WITH owned AS (
    SELECT p.user_id, v.*, epoch_us(visited_at) - LAG(epoch_us(visited_at))
           OVER (PARTITION BY p.user_id ORDER BY visited_at, v.id) AS pause
    FROM plan_visits v JOIN investment_plans p ON p.id = v.investment_plan_id
    WHERE visited_at IS NOT NULL AND p.user_id IS NOT NULL
), numbered AS (
    SELECT *, COUNT(*) FILTER (WHERE pause IS NULL OR pause > 1800000000)
           OVER (PARTITION BY user_id ORDER BY visited_at, id ROWS UNBOUNDED PRECEDING) AS session
    FROM owned
)
SELECT user_id, MIN(visited_at) AS session_start, MAX(visited_at) AS session_end, COUNT(*) AS visits,
       COUNT(DISTINCT investment_plan_id) AS plans,
       COALESCE(bool_or(lower(trim(screen)) = 'exit_terms'), FALSE) AS saw_exit_terms
FROM numbered GROUP BY user_id, session
"""

_WITHDRAWALS = """
    t.id IS NOT NULL AND t.status = 'success' AND t.tx_type = 'withdrawal'
    AND NOT COALESCE(lower(t.metadata) LIKE '%monthly maintenance fee deduction%', FALSE)
"""

VISIT_PATHS_SQL = f"""
WITH early AS (
    SELECT row_number() OVER () AS w, t.investment_plan_id AS plan, t.created_at AS withdrawn_at
    FROM wallet_transactions t JOIN investment_plans p ON p.id = t.investment_plan_id JOIN assets a ON a.id = p.asset_id
    WHERE {_WITHDRAWALS} AND a.name IN ('Risevest Real Estate', 'Risevest Fixed Income')
      AND t.created_at < a.maturity_date
), seen AS (
    SELECT w, lower(trim(screen)) AS screen, row_number() OVER (PARTITION BY w ORDER BY visited_at, id) AS at
    FROM early JOIN plan_visits ON investment_plan_id = plan
        AND visited_at < withdrawn_at AND visited_at >= withdrawn_at - INTERVAL 30 DAY
    WHERE trim(screen) <> ''
), paths AS (
    SELECT w, screen AS path FROM seen
    UNION SELECT w, a.screen || ' > ' || b.screen FROM seen a JOIN seen b USING (w) WHERE a.at < b.at
    UNION SELECT w, a.screen || ' > ' || b.screen || ' > ' || c.screen
    FROM seen a JOIN seen b USING (w) JOIN seen c USING (w) WHERE a.at < b.at AND b.at < c.at
)
SELECT path, COUNT(*) AS withdrawals, COUNT(*) / (SELECT COUNT(*) FROM early) AS share
FROM paths GROUP BY path HAVING share >= 0.01
"""

VISIT_WITHDRAWAL_STREAM_SQL = f"""
SELECT v.id AS visit_id, v.investment_plan_id, v.screen, v.visited_at, MIN(t.created_at) AS withdrawn_at
FROM plan_visits v JOIN wallet_transactions t ON t.investment_plan_id = v.investment_plan_id
    AND t.created_at >= v.visited_at AND t.created_at <= v.visited_at + INTERVAL 30 DAY
WHERE {_WITHDRAWALS} AND (t.updated_at IS NULL OR t.updated_at <= t.created_at + INTERVAL 24 HOUR)
GROUP BY ALL
"""
