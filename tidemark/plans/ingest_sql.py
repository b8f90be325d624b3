"""Reference SQL (DuckDB dialect) for jobs over the raw feeds, which the tests compare them with."""

# What the payments known at each month's end say of the revenue of every month.
PAYMENTS_MONTH_END_CLOSE_SQL = """
WITH v AS (SELECT DISTINCT date_trunc('month', updated_at) + INTERVAL 1 MONTH AS d FROM payments),
known AS (SELECT d, p.* FROM v JOIN payments p ON updated_at < d
          QUALIFY row_number() OVER (PARTITION BY d, payment_id ORDER BY updated_at DESC) = 1),
m AS (SELECT d, date_trunc('month', paid_at)::DATE AS month_start, count(*) FILTER (status = 'success') AS payments,
             coalesce(sum(amount) FILTER (status = 'success'), 0)::DECIMAL(18,2) AS revenue FROM known GROUP BY ALL),
n AS (SELECT d, row_number() OVER (ORDER BY d) AS i FROM v)
SELECT m.d::DATE AS version_date, m.month_start, m.payments, m.revenue, (m.revenue - b.revenue)::DECIMAL(18,2) AS change
FROM m JOIN n USING (d) LEFT JOIN n AS o ON o.i = n.i - 1 LEFT JOIN m AS b ON b.d = o.d AND b.month_start = m.month_start
"""

# Exact active users per day, week and month.
ACTIVE_USERS_SQL = """
WITH a AS (SELECT user_id, created_at FROM product_events WHERE user_id IS NOT NULL AND event_type <> 'registration'),
p AS (SELECT 'day' AS period, date_trunc('day', created_at)::DATE AS period_start, user_id FROM a UNION ALL
      SELECT 'week', date_trunc('week', created_at)::DATE, user_id FROM a UNION ALL
      SELECT 'month', date_trunc('month', created_at)::DATE, user_id FROM a)
SELECT period, period_start, count(DISTINCT user_id) AS active_users FROM p GROUP BY ALL
"""
