"""Reference SQL (DuckDB dialect) for the A/B test reports.

Each constant reads the raw tables as views under their own names.  The tests
run these in DuckDB and compare them with the Spark jobs.
"""

# One assignment per experiment and user, without users seen in both arms.
_ASSIGNED = """
arms AS (SELECT * FROM experiment_users WHERE arm IN ('control', 'treatment')),
assigned AS (
  SELECT * FROM arms a
  WHERE NOT EXISTS (SELECT 1 FROM arms b WHERE b.experiment_id = a.experiment_id AND b.user_id = a.user_id AND b.arm <> a.arm)
  QUALIFY row_number() OVER (PARTITION BY experiment_id, user_id
                             ORDER BY assigned_at, activated_7d, onboarding_time_sec NULLS LAST) = 1
)
"""

# Users, activations, dropouts and onboarding time of each arm; shares keep four decimals before they become percent.
AB_SUMMARY_SQL = f"""WITH {_ASSIGNED}
SELECT experiment_id, arm, count(*) AS users, sum(activated_7d) AS activated,
       round(round_even(sum(activated_7d) / count(*), 4) * 100, 2) AS activation_rate_pct,
       round(round_even(avg(onboarding_dropout), 4) * 100, 2) AS dropout_rate_pct,
       round_even(avg(onboarding_time_sec), 4) AS avg_onboarding_sec
FROM assigned GROUP BY experiment_id, arm
"""

# Activation rate of each arm by day since the experiment started.
AB_DAILY_RATE_SQL = f"""WITH {_ASSIGNED}
SELECT a.experiment_id, a.arm, date_diff('day', e.started_at::DATE, a.assigned_at::DATE) AS day, count(*) AS users,
       avg(a.activated_7d) AS activation_rate
FROM assigned a JOIN experiments e USING (experiment_id) GROUP BY 1, 2, 3
"""

# Means of the guardrail metrics in both arms and the direction of their change.
AB_GUARDRAILS_SQL = f"""WITH {_ASSIGNED},
long AS (
  SELECT experiment_id, arm, 'onboarding_dropout' AS metric, onboarding_dropout AS value FROM assigned UNION ALL
  SELECT experiment_id, arm, 'onboarding_time_sec', onboarding_time_sec FROM assigned
),
means AS (
  SELECT experiment_id, metric, avg(value) FILTER (WHERE arm = 'control') AS control_mean,
         avg(value) FILTER (WHERE arm = 'treatment') AS treatment_mean
  FROM long GROUP BY experiment_id, metric HAVING count(DISTINCT arm) = 2
)
SELECT *, treatment_mean - control_mean AS change,
       CASE sign(treatment_mean - control_mean) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END AS direction
FROM means
"""

EXPERIMENTS_SQL = {
    "ab_summary": AB_SUMMARY_SQL,
    "ab_daily_rate": AB_DAILY_RATE_SQL,
    "ab_guardrails": AB_GUARDRAILS_SQL,
}
