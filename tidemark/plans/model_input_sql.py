"""Reference SQL (DuckDB dialect) for the survival summary and the churn feature table.

Each constant reads the raw tables as views under their own names.  The
tests run these in DuckDB and compare them with the Spark jobs.
"""

# Subjects, events, censored, event rate and plain median duration per plan and for all plans.
SURVIVAL_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM plan_lifetimes),
g AS (SELECT plan, duration, event FROM d UNION ALL SELECT 'all' AS plan, duration, event FROM d)
SELECT plan,
       count(*) AS subjects,
       count(*) FILTER (WHERE event = 1) AS events,
       count(*) FILTER (WHERE event = 0) AS censored,
       round_even(count(*) FILTER (WHERE event = 1) / count(*), 2) AS event_rate,
       round_even(median(duration), 2) AS median_duration
FROM g GROUP BY plan
"""

# The 18 model features and the label, one row per (user, snapshot).
CHURN_FEATURES_SQL = """
WITH s AS (SELECT DISTINCT * FROM churn_snapshots)
SELECT user_id, snapshot_date, account_age_days,
       CASE plan_type WHEN 'free_trial' THEN 0 WHEN 'basic' THEN 1 WHEN 'pro' THEN 2 WHEN 'enterprise' THEN 3 END
         AS plan_encoded,
       country_tier, logins_30d, sessions_30d, features_used_30d, support_tickets_30d, activity_trend,
       CASE WHEN activity_trend < -0.5 THEN 1 ELSE 0 END AS is_declining,
       payments_12m, avg_payment_amount, days_since_last_payment, payment_failures_3m, nps_score,
       CASE WHEN nps_score IS NULL THEN NULL WHEN nps_score <= 6 THEN 1 ELSE 0 END AS low_nps,
       logins_30d / (sessions_30d + 1) AS logins_per_session,
       CASE WHEN support_tickets_30d >= 2 THEN 1 ELSE 0 END AS high_support_burden,
       last_survey_days, churned_30d
FROM s
"""

# Users who were paying at each month start, with features from what was known by then.
CHURN_SNAPSHOT_BUILD_SQL = """
WITH s AS (SELECT unnest(range(DATE '2022-01-01', DATE '2024-12-03', INTERVAL 1 MONTH)) AS d),
known AS (SELECT d, p.* FROM s JOIN payments p ON updated_at < d
          QUALIFY row_number() OVER (PARTITION BY d, payment_id ORDER BY updated_at DESC) = 1),
paid AS (
  SELECT d, user_id,
    count(*) FILTER (status = 'success' AND paid_at >= d - INTERVAL 12 MONTH) AS payments_12m,
    avg(amount::DOUBLE) FILTER (status = 'success' AND paid_at >= d - INTERVAL 12 MONTH) AS avg_payment_amount,
    max(paid_at) FILTER (status = 'success') AS latest,
    count(*) FILTER (status = 'failed' AND paid_at >= d - INTERVAL 3 MONTH) AS payment_failures_3m
  FROM known WHERE paid_at < d GROUP BY ALL),
final AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY updated_at DESC) = 1),
e AS (SELECT event_id, user_id, event_type, created_at, min(ingested_at) AS known_at FROM product_events
      WHERE event_type IN ('onboarding_complete', 'feature_used', 'invite_sent') GROUP BY ALL),
act AS (
  SELECT d, user_id, count(*) FILTER (event_type = 'feature_used' AND created_at >= d - INTERVAL 30 DAY) AS used,
    count(*) FILTER (created_at >= d - INTERVAL 30 DAY) - count(*) FILTER (created_at < d - INTERVAL 30 DAY) AS trend
  FROM s JOIN e ON known_at < d AND created_at < d AND created_at >= d - INTERVAL 60 DAY GROUP BY ALL)
SELECT p.user_id, p.d::DATE AS snapshot_date, date_diff('day', u.registered_at::DATE, p.d::DATE) AS account_age_days, plan_type,
  coalesce(used, 0) AS features_used_30d, coalesce(trend, 0)::DOUBLE AS activity_trend, payments_12m, avg_payment_amount,
  date_diff('day', latest::DATE, p.d::DATE) AS days_since_last_payment, payment_failures_3m,
  (NOT EXISTS (SELECT 1 FROM final f WHERE f.user_id = p.user_id AND f.status = 'success' AND f.paid_at >= p.d
               AND f.paid_at < p.d + INTERVAL 30 DAY))::INT AS churned_30d
FROM paid p JOIN app_users u ON u.user_id = p.user_id AND u.registered_at < p.d
LEFT JOIN act a ON a.d = p.d AND a.user_id = p.user_id
WHERE latest >= p.d - INTERVAL 45 DAY
"""

MODEL_INPUT_SQL = {
    "churn_snapshot_build": CHURN_SNAPSHOT_BUILD_SQL,
    "survival_summary": SURVIVAL_SUMMARY_SQL,
    "churn_features": CHURN_FEATURES_SQL,
}
