"""Reference SQL (DuckDB dialect) stating what the product jobs return.

Each constant is named for what it computes and reads the raw tables as views
under their own names.  The tests run these in DuckDB and compare them with
the Spark jobs.  Percentages of counts are rounded half away from zero with
integer arithmetic, as the jobs do.
"""

_CURRENT_PAYMENTS = """
cur AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC) = 1
),
ok AS (SELECT * FROM cur WHERE status = 'success' AND paid_at < TIMESTAMP '2025-01-01')
"""


def _pct(a: str, b: str) -> str:
    return (f"(CASE WHEN ({b}) = 0 OR ({b}) IS NULL THEN NULL ELSE sign({a}) * "
            f"((2000 * abs({a}) + ({b})) // (2 * ({b}))) / 10.0 END)")


ACTIVATION_FUNNEL_SQL = f"""
WITH {_CURRENT_PAYMENTS},
u AS (SELECT * FROM app_users WHERE registered_at >= TIMESTAMP '2025-01-01' - INTERVAL 180 DAY
      AND registered_at < TIMESTAMP '2025-01-01'),
f AS (
  SELECT u.user_id,
    EXISTS (SELECT 1 FROM product_events e WHERE e.user_id = u.user_id AND e.event_type = 'onboarding_complete'
            AND e.created_at <= u.registered_at + INTERVAL 7 DAY)::INT AS onb,
    EXISTS (SELECT 1 FROM product_events e WHERE e.user_id = u.user_id AND e.event_type = 'feature_used'
            AND e.created_at <= u.registered_at + INTERVAL 14 DAY)::INT AS feat,
    (SELECT count(*) FROM ok WHERE ok.user_id = u.user_id) AS npay
  FROM u),
t AS (SELECT count(*) s1, sum(onb) s2, sum(feat) s3, sum((npay >= 1)::INT) s4, sum((npay >= 2)::INT) s5 FROM f),
steps AS (
  SELECT 1 step_order, 'registered' funnel_step, s1 users, s1 prev, s1 top FROM t UNION ALL
  SELECT 2, 'onboarded', s2, s1, s1 FROM t UNION ALL
  SELECT 3, 'key_feature', s3, s2, s1 FROM t UNION ALL
  SELECT 4, 'first_payment', s4, s3, s1 FROM t UNION ALL
  SELECT 5, 'repeat_payment', s5, s4, s1 FROM t)
SELECT step_order::INT step_order, funnel_step, coalesce(users, 0)::BIGINT users,
  CASE WHEN step_order = 1 THEN 100.0 ELSE {_pct('coalesce(users,0)', 'coalesce(prev,0)')} END conv_from_prev_pct,
  {_pct('coalesce(users,0)', 'top')} conv_from_top_pct
FROM steps
"""

FUNNEL_BY_COUNTRY_SQL = f"""
WITH {_CURRENT_PAYMENTS},
u AS (SELECT * FROM app_users WHERE registered_at >= TIMESTAMP '2025-01-01' - INTERVAL 180 DAY
      AND registered_at < TIMESTAMP '2025-01-01'),
f AS (
  SELECT u.user_id, u.country,
    EXISTS (SELECT 1 FROM product_events e WHERE e.user_id = u.user_id AND e.event_type = 'onboarding_complete')::INT onb,
    EXISTS (SELECT 1 FROM product_events e WHERE e.user_id = u.user_id AND e.event_type = 'feature_used')::INT feat,
    EXISTS (SELECT 1 FROM ok WHERE ok.user_id = u.user_id)::INT paid
  FROM u),
g AS (SELECT country, count(*) n, sum(onb) o, sum(feat) fe, sum(paid) p FROM f GROUP BY country
      ORDER BY n DESC, country ASC NULLS LAST LIMIT 5)
SELECT country, n::BIGINT n_users, {_pct('o', 'n')} onboarding_pct, {_pct('fe', 'n')} feature_pct,
  {_pct('p', 'n')} paid_pct
FROM g WHERE country IS NOT NULL
"""

# Each step is the first occurrence after the step before.
ORDERED_FUNNEL_SQL = f"""
WITH {_CURRENT_PAYMENTS},
s1 AS (SELECT user_id, registered_at t0, registered_at t FROM app_users
       WHERE registered_at >= TIMESTAMP '2025-01-01' - INTERVAL 180 DAY AND registered_at < TIMESTAMP '2025-01-01'),
e AS (SELECT user_id, event_type, created_at FROM product_events WHERE created_at < TIMESTAMP '2025-01-01'),
s2 AS (SELECT user_id, t0, t p, min(created_at) t FROM s1 JOIN e USING (user_id)
       WHERE event_type = 'onboarding_complete' AND created_at > s1.t AND created_at <= t0 + INTERVAL 7 DAY GROUP BY ALL),
s3 AS (SELECT user_id, t0, t p, min(created_at) t FROM s2 JOIN e USING (user_id)
       WHERE event_type = 'feature_used' AND created_at > s2.t AND created_at <= t0 + INTERVAL 14 DAY GROUP BY ALL),
s4 AS (SELECT user_id, t0, t p, min(paid_at) t FROM s3 JOIN ok USING (user_id) WHERE paid_at > s3.t GROUP BY ALL),
s5 AS (SELECT user_id, t0, t p, min(paid_at) t FROM s4 JOIN ok USING (user_id) WHERE paid_at > s4.t GROUP BY ALL),
g AS (
  SELECT 1 o, 'registered' f, count(*) n, NULL::DOUBLE h FROM s1 UNION ALL
  SELECT 2, 'onboarded', count(*), median(epoch_us(t) - epoch_us(p)) / 3.6e9 FROM s2 UNION ALL
  SELECT 3, 'key_feature', count(*), median(epoch_us(t) - epoch_us(p)) / 3.6e9 FROM s3 UNION ALL
  SELECT 4, 'first_payment', count(*), median(epoch_us(t) - epoch_us(p)) / 3.6e9 FROM s4 UNION ALL
  SELECT 5, 'repeat_payment', count(*), median(epoch_us(t) - epoch_us(p)) / 3.6e9 FROM s5),
w AS (SELECT *, lag(n) OVER (ORDER BY o) b, first_value(n) OVER (ORDER BY o) top FROM g)
SELECT o::INT step_order, f funnel_step, n users, CASE WHEN o = 1 THEN 100.0 ELSE {_pct('n', 'b')} END conv_from_prev_pct,
  {_pct('n', 'top')} conv_from_top_pct, h median_hours_from_prev
FROM w
"""

COHORT_RETENTION_MATRIX_SQL = f"""
WITH {_CURRENT_PAYMENTS},
um AS (SELECT DISTINCT user_id, date_trunc('month', paid_at)::DATE m FROM ok),
c AS (SELECT user_id, min(m) cm FROM um GROUP BY user_id),
a AS (SELECT c.cm, (year(um.m) - year(c.cm)) * 12 + month(um.m) - month(c.cm) k FROM um JOIN c USING (user_id)),
g AS (SELECT cm, count(*) FILTER (WHERE k = 0) n0, count(*) FILTER (WHERE k = 1) n1,
        count(*) FILTER (WHERE k = 2) n2, count(*) FILTER (WHERE k = 3) n3, count(*) FILTER (WHERE k = 4) n4,
        count(*) FILTER (WHERE k = 5) n5, count(*) FILTER (WHERE k = 6) n6
      FROM a WHERE cm >= DATE '2024-01-01' GROUP BY cm)
SELECT cm cohort_month, n0::BIGINT m0_users, {_pct('n0', 'n0')} m0, {_pct('n1', 'n0')} m1, {_pct('n2', 'n0')} m2,
  {_pct('n3', 'n0')} m3, {_pct('n4', 'n0')} m4, {_pct('n5', 'n0')} m5, {_pct('n6', 'n0')} m6
FROM g
"""

COHORT_RETENTION_CURVE_SQL = f"""
WITH {_CURRENT_PAYMENTS},
um AS (SELECT DISTINCT user_id, date_trunc('month', paid_at)::DATE m FROM ok),
c AS (SELECT user_id, min(m) cm FROM um GROUP BY user_id),
cs AS (SELECT cm, count(*) sz FROM c WHERE cm >= DATE '2024-07-01' GROUP BY cm),
a AS (SELECT c.cm, (year(um.m) - year(c.cm)) * 12 + month(um.m) - month(c.cm) k, um.user_id
      FROM um JOIN c USING (user_id) WHERE c.cm >= DATE '2024-07-01'),
ks AS (SELECT range::INT k FROM range(0, 7)),
reached AS (SELECT ks.k, cs.cm, cs.sz FROM ks JOIN cs ON cs.cm + to_months(ks.k) < DATE '2025-01-01'),
r AS (SELECT reached.k, sum(sz) tot,
        sum((SELECT count(*) FROM a WHERE a.cm = reached.cm AND a.k = reached.k)) ret
      FROM reached GROUP BY reached.k)
SELECT ks.k month_number, coalesce(r.tot, 0)::BIGINT total_cohort_users, coalesce(r.ret, 0)::BIGINT retained_users,
  {_pct('coalesce(r.ret, 0)', 'coalesce(r.tot, 0)')} avg_retention_pct
FROM ks LEFT JOIN r USING (k)
"""

_RFM_USERS = f"""
WITH {_CURRENT_PAYMENTS},
w AS (SELECT * FROM ok WHERE paid_at >= TIMESTAMP '2025-01-01' - INTERVAL 365 DAY),
m AS (SELECT user_id, (DATE '2025-01-01' - max(paid_at)::DATE)::INT recency_days, count(*)::BIGINT frequency,
        sum(coalesce(amount, 0))::DECIMAL(18,2) monetary FROM w GROUP BY user_id),
s AS (SELECT *, ntile(4) OVER (ORDER BY recency_days DESC, user_id) r,
        ntile(4) OVER (ORDER BY frequency, user_id) f, ntile(4) OVER (ORDER BY monetary, user_id) mm FROM m),
seg AS (SELECT user_id, recency_days, frequency, monetary, r::INT r_score, f::INT f_score, mm::INT m_score,
  (r + f + mm)::INT rfm_total,
  CASE WHEN r = 4 AND f >= 3 THEN 'Champions'
       WHEN r >= 3 AND f >= 3 THEN 'Loyal Customers'
       WHEN r >= 3 AND f <= 2 AND mm >= 3 THEN 'Potential Loyalists'
       WHEN r >= 3 AND f = 1 THEN 'Recent Customers'
       WHEN r = 2 AND f >= 3 AND mm >= 3 THEN 'At Risk'
       WHEN r = 2 AND f <= 2 THEN 'Customers Needing Attention'
       WHEN r = 1 AND f >= 3 THEN 'Cant Lose Them'
       WHEN r = 1 AND f <= 2 AND mm >= 3 THEN 'Hibernating'
       ELSE 'Lost' END segment FROM s)
"""

RFM_USER_SEGMENTS_SQL = _RFM_USERS + "SELECT * FROM seg"

RFM_SEGMENTATION_SQL = _RFM_USERS + f"""
, g AS (SELECT segment, count(*) users, avg(recency_days) rec, avg(frequency) fr, avg(monetary) mon,
          sum(monetary) rev FROM seg GROUP BY segment),
t AS (SELECT sum(users) tu, sum(rev) tr FROM g)
SELECT segment, users::BIGINT users, {_pct('users', 'tu')} pct_users,
  round(rec::DECIMAL(38,6), 0)::DOUBLE avg_recency, round(fr::DECIMAL(38,6), 1)::DOUBLE avg_frequency,
  round(mon::DECIMAL(38,6), 0)::DOUBLE avg_monetary, round(rev, 0)::DECIMAL(18,0) revenue,
  round(rev::DECIMAL(38,6) * 100 / tr::DECIMAL(38,6), 1)::DOUBLE pct_revenue
FROM g, t
"""

RFM_CRM_EXPORT_SQL = _RFM_USERS + """
SELECT seg.user_id, segment, country, recency_days, frequency, monetary, rfm_total
FROM seg JOIN app_users USING (user_id)
WHERE segment IN ('Champions', 'At Risk', 'Cant Lose Them')
"""

_ACTIVE = """
WITH act AS (SELECT * FROM product_events WHERE user_id IS NOT NULL AND event_type IS NOT NULL
  AND event_type <> 'registration' AND created_at >= TIMESTAMP '2025-01-01' - INTERVAL 90 DAY
  AND created_at < TIMESTAMP '2025-01-01')
"""

DAILY_ACTIVE_USERS_SQL = _ACTIVE + """
SELECT created_at::DATE activity_date, count(DISTINCT user_id)::BIGINT dau FROM act GROUP BY 1
"""

WEEKLY_ACTIVE_USERS_SQL = _ACTIVE + """
SELECT date_trunc('week', created_at)::DATE week_start, count(DISTINCT user_id)::BIGINT wau FROM act GROUP BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = _ACTIVE + """
SELECT date_trunc('month', created_at)::DATE month_start, count(DISTINCT user_id)::BIGINT mau FROM act GROUP BY 1
"""

STICKINESS_SQL = _ACTIVE + f"""
, d AS (SELECT created_at::DATE dt, count(DISTINCT user_id) dau FROM act GROUP BY 1),
m AS (SELECT date_trunc('month', created_at)::DATE ms, count(DISTINCT user_id) mau FROM act GROUP BY 1)
SELECT d.dt activity_date, d.dau::BIGINT dau, m.mau::BIGINT mau, {_pct('d.dau', 'm.mau')} stickiness_pct,
  p.dau::BIGINT dau_7d_ago, {_pct('d.dau - p.dau', 'p.dau')} dau_wow_pct
FROM d JOIN m ON date_trunc('month', d.dt)::DATE = m.ms LEFT JOIN d p ON p.dt = d.dt - INTERVAL 7 DAY
"""

FEATURE_ADOPTION_SQL = f"""
WITH w AS (SELECT * FROM product_events WHERE user_id IS NOT NULL
  AND created_at >= TIMESTAMP '2025-01-01' - INTERVAL 30 DAY AND created_at < TIMESTAMP '2025-01-01'),
t AS (SELECT count(DISTINCT user_id) active FROM w),
g AS (SELECT event_type, count(DISTINCT user_id) users, count(DISTINCT event_id) events FROM w
      WHERE event_type IS NOT NULL AND event_type <> 'registration' GROUP BY event_type)
SELECT event_type, users::BIGINT users, events::BIGINT events, {_pct('users', 'active')} pct_of_active
FROM g, t ORDER BY users DESC, event_type LIMIT 10
"""

MONTHLY_REVENUE_SQL = f"""
WITH {_CURRENT_PAYMENTS},
g AS (SELECT date_trunc('month', paid_at)::DATE ms, count(DISTINCT user_id) payers, sum(amount) rev
      FROM ok WHERE paid_at >= TIMESTAMP '2024-01-01' GROUP BY 1)
SELECT g.ms month_start, g.payers::BIGINT payers, round(g.rev, 0)::DECIMAL(18,0) revenue,
  round(g.rev / g.payers, 2)::DECIMAL(18,2) arpu, p.rev::DECIMAL(18,2) prev_revenue,
  CASE WHEN p.rev IS NULL OR p.rev = 0 THEN NULL
       ELSE round((g.rev - p.rev) * 100 / p.rev, 1)::DOUBLE END growth_pct
FROM g LEFT JOIN g p ON p.ms = g.ms - INTERVAL 1 MONTH
"""

# Revenue at both ends of each month and what moved it; a payment counts for 45 days.
REVENUE_MOVEMENTS_SQL = f"""
WITH {_CURRENT_PAYMENTS},
months AS (
  SELECT unnest(generate_series(date_trunc('month', (SELECT min(paid_at) FROM ok)), TIMESTAMP '2024-12-31', INTERVAL 1 MONTH)) AS b
),
days AS (SELECT b AS d FROM months UNION SELECT b + INTERVAL 1 MONTH FROM months),
paying AS (
  SELECT d, user_id, coalesce(amount, 0) AS rate FROM days JOIN ok ON paid_at >= d - INTERVAL 45 DAY AND paid_at < d
  QUALIFY row_number() OVER (PARTITION BY d, user_id ORDER BY paid_at DESC, payment_id DESC) = 1
),
pairs AS (
  SELECT m.b, u.user_id, o.rate AS before, c.rate AS after, u.since < m.b AS known
  FROM months m CROSS JOIN (SELECT user_id, min(paid_at) AS since FROM ok GROUP BY user_id) u
  LEFT JOIN paying o ON o.d = m.b AND o.user_id = u.user_id
  LEFT JOIN paying c ON c.d = m.b + INTERVAL 1 MONTH AND c.user_id = u.user_id
)
SELECT b::DATE AS month_start, coalesce(sum(before), 0)::DECIMAL(18,2) AS opening_revenue,
  coalesce(sum(after) FILTER (WHERE before IS NULL AND NOT known), 0)::DECIMAL(18,2) AS new_revenue,
  coalesce(sum(after) FILTER (WHERE before IS NULL AND known), 0)::DECIMAL(18,2) AS returning_revenue,
  coalesce(sum(after - before) FILTER (WHERE after > before), 0)::DECIMAL(18,2) AS expansion,
  coalesce(sum(before - after) FILTER (WHERE after < before), 0)::DECIMAL(18,2) AS contraction,
  coalesce(sum(before) FILTER (WHERE after IS NULL), 0)::DECIMAL(18,2) AS churned_revenue,
  coalesce(sum(after), 0)::DECIMAL(18,2) AS closing_revenue, count(before) AS opening_payers,
  count(after) FILTER (WHERE before IS NULL AND NOT known) AS new_payers,
  count(after) FILTER (WHERE before IS NULL AND known) AS returning_payers,
  count(before) FILTER (WHERE after IS NULL) AS churned_payers, count(after) AS closing_payers
FROM pairs GROUP BY b
"""

# Failed payments by month: recovered ones, hours until then, and payers lost after a failure.
FAILED_PAYMENT_RECOVERY_SQL = f"""
WITH {_CURRENT_PAYMENTS},
failures AS (SELECT payment_id, min(updated_at) AS failed_at FROM payments WHERE status = 'failed' GROUP BY payment_id),
f AS (
  SELECT c.*, date_trunc('month', c.paid_at)::DATE AS month_start, coalesce(c.status = 'success', false) AS recovered,
    date_diff('microsecond', failed_at, (SELECT min(p.updated_at) FROM payments p WHERE p.payment_id = c.payment_id
      AND p.status = 'success' AND p.updated_at > failed_at)) / 3.6e9 AS hours
  FROM cur c JOIN failures USING (payment_id) WHERE c.paid_at < TIMESTAMP '2025-01-01'
),
lost AS (
  SELECT month_start, count(DISTINCT user_id) AS n FROM f
  WHERE NOT recovered AND EXISTS (SELECT 1 FROM ok WHERE ok.user_id = f.user_id AND ok.paid_at < f.paid_at)
    AND NOT EXISTS (SELECT 1 FROM ok WHERE ok.user_id = f.user_id AND ok.paid_at BETWEEN f.paid_at AND f.paid_at + INTERVAL 45 DAY)
  GROUP BY month_start
)
SELECT month_start, count(*) AS failed_payments, count(*) FILTER (WHERE recovered) AS recovered_payments,
  coalesce(sum(amount), 0)::DECIMAL(18,2) AS failed_amount,
  coalesce(sum(amount) FILTER (WHERE recovered), 0)::DECIMAL(18,2) AS recovered_amount,
  {_pct('count(*) FILTER (WHERE recovered)', 'count(*)')} AS recovery_pct,
  median(hours) FILTER (WHERE recovered) AS median_hours_to_recover,
  CASE WHEN month_start + INTERVAL 1 MONTH <= DATE '2025-01-01' - INTERVAL 45 DAY THEN coalesce(any_value(lost.n), 0) END AS lost_payers
FROM f LEFT JOIN lost USING (month_start) GROUP BY month_start
"""

_REVENUE_SO_FAR = ",\n  ".join(
    f"CASE WHEN cohort_month + INTERVAL {k} MONTH < DATE '2025-01-01' THEN "
    f"(SELECT coalesce(sum(amount), 0) FROM placed p WHERE p.cohort_month = s.cohort_month AND p.k <= {k}) END AS s{k}"
    for k in range(13))
# Rounded half away from zero in whole cents.
_PER_USER = ", ".join(f"(((s{k} * 200)::HUGEINT + m0_users) // (2 * m0_users) / 100)::DECIMAL(18,2) AS m{k}" for k in range(13))

# Revenue per user of each monthly payment cohort, summed up over months 0 to 12.
COHORT_REVENUE_LTV_SQL = f"""
WITH {_CURRENT_PAYMENTS},
firsts AS (SELECT user_id, date_trunc('month', min(paid_at))::DATE AS cohort_month FROM ok GROUP BY user_id),
placed AS (SELECT cohort_month, date_diff('month', cohort_month, paid_at) AS k, amount FROM ok JOIN firsts USING (user_id)),
sizes AS (SELECT cohort_month, count(*) AS m0_users FROM firsts GROUP BY cohort_month),
sums AS (SELECT cohort_month, m0_users,
  {_REVENUE_SO_FAR}
  FROM sizes s)
SELECT cohort_month, m0_users, {_PER_USER} FROM sums
"""

PRODUCT_SQL = {
    "revenue_movements": REVENUE_MOVEMENTS_SQL,
    "failed_payment_recovery": FAILED_PAYMENT_RECOVERY_SQL,
    "cohort_revenue_ltv": COHORT_REVENUE_LTV_SQL,
    "ordered_funnel": ORDERED_FUNNEL_SQL,
    "activation_funnel": ACTIVATION_FUNNEL_SQL,
    "funnel_by_country": FUNNEL_BY_COUNTRY_SQL,
    "cohort_retention_matrix": COHORT_RETENTION_MATRIX_SQL,
    "cohort_retention_curve": COHORT_RETENTION_CURVE_SQL,
    "rfm_user_segments": RFM_USER_SEGMENTS_SQL,
    "rfm_segmentation": RFM_SEGMENTATION_SQL,
    "rfm_crm_export": RFM_CRM_EXPORT_SQL,
    "daily_active_users": DAILY_ACTIVE_USERS_SQL,
    "weekly_active_users": WEEKLY_ACTIVE_USERS_SQL,
    "monthly_active_users": MONTHLY_ACTIVE_USERS_SQL,
    "stickiness": STICKINESS_SQL,
    "feature_adoption": FEATURE_ADOPTION_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
}
