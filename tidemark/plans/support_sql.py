"""Reference SQL (DuckDB dialect) for the cleaned support tables and the churn reports on them.

Each constant reads the raw sheets as views under their own names.  The tests
run these in DuckDB and compare them with the Spark jobs.
"""

# Unicode white space: ASCII space and controls, vertical tab, next line and every space separator.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


# Date layouts tried in order; the first that reads the whole text as a real date wins.
_LAYOUTS = "['%Y/%m/%d', '%Y-%m-%d', '%d/%m/%Y', '%d-%m-%Y', '%m/%d/%Y', '%Y-%m-%d %H:%M:%S', '%d.%m.%Y']"

_CLEANED = f"""
blocked AS (SELECT DISTINCT client_id FROM error_log),
sub AS (
  SELECT client_id,
         CASE lower({_strip('segment')}) WHEN 'smb' THEN 'SMB' WHEN 'enterprise' THEN 'Enterprise'
              ELSE 'Unknown' END AS segment,
         try_strptime({_strip('contract_start_date')}, {_LAYOUTS}) AS contract_start,
         CASE WHEN isnan(monthly_revenue) THEN NULL ELSE monthly_revenue END AS rev
  FROM subscribers WHERE client_id NOT IN (SELECT client_id FROM blocked)
),
by_segment AS (SELECT *, coalesce(rev, median(rev) OVER (PARTITION BY segment)) AS r1 FROM sub),
clean_sub AS (
  SELECT client_id, segment, contract_start, coalesce(r1, median(r1) OVER ()) AS monthly_revenue FROM by_segment
),
parsed AS (
  SELECT row_id, client_id, try_strptime({_strip('churn_date')}, {_LAYOUTS}) AS churn_date, reason_code
  FROM churn_log WHERE client_id NOT IN (SELECT client_id FROM blocked)
),
first_row AS (
  SELECT * FROM parsed WHERE client_id IN (SELECT client_id FROM clean_sub)
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY row_id) = 1
),
clean_churn AS (
  SELECT f.row_id, f.client_id, f.churn_date, f.reason_code
  FROM first_row f JOIN clean_sub s USING (client_id)
  WHERE (f.churn_date IS NULL OR s.contract_start IS NULL OR f.churn_date >= s.contract_start)
    AND f.churn_date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
)
"""

# Tickets after each cleaning step, up to one row per ticket with title-case status and filled times.
_TICKETS = f"""
seen_tickets AS (
  SELECT row_id, ticket_id, client_id, try_strptime({_strip('created_at')}, {_LAYOUTS}) AS created_at, status,
         CASE WHEN isnan(resolution_time_hours) THEN NULL ELSE resolution_time_hours END AS hours, is_first_contact
  FROM support_tickets WHERE client_id NOT IN (SELECT client_id FROM blocked)
),
distinct_tickets AS (SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM seen_tickets GROUP BY ALL),
one_each AS (
  SELECT * FROM distinct_tickets
  QUALIFY row_number() OVER (
    PARTITION BY ticket_id
    ORDER BY (created_at IS NULL)::INT + (status IS NULL)::INT + (hours IS NULL)::INT + (is_first_contact IS NULL)::INT, row_id) = 1
),
titled AS (
  SELECT * EXCLUDE (status, hours), CASE WHEN hours >= 0 THEN hours END AS resolution_time_hours,
         array_to_string(list_transform(regexp_extract_all({_strip('status')}, '\\p{{L}}+|\\P{{L}}+'),
                                        lambda x: upper(x[1]) || lower(x[2:])), '') AS status
  FROM one_each
),
clean_tick AS (
  SELECT *, coalesce(resolution_time_hours,
                     CASE WHEN status IS NOT NULL THEN median(resolution_time_hours) OVER (PARTITION BY status) END)
              AS resolution_time_filled,
         coalesce(is_first_contact = 1 AND status = 'Closed', false) AS resolved_first
  FROM titled
),
per_client AS (
  SELECT t.client_id, count(*) AS tickets, count(*) FILTER (WHERE resolved_first) AS fcr_tickets,
         count(*) FILTER (WHERE resolved_first) / count(*) AS client_fcr,
         (t.client_id IN (SELECT client_id FROM clean_churn))::INT AS churned
  FROM clean_tick t GROUP BY t.client_id
)
"""

# Client table without blocked clients, with normalised segment, parsed start date and imputed revenue.
CLEAN_SUBSCRIBERS_SQL = f"WITH {_CLEANED} SELECT client_id, segment, contract_start, monthly_revenue FROM clean_sub"

# First churn row of each known client, dated in 2023 and not before the contract start.
CLEAN_CHURN_LOG_SQL = f"WITH {_CLEANED} SELECT row_id, client_id, churn_date, reason_code FROM clean_churn"

# Churned clients per stated reason.
CHURN_REASONS_SQL = f"""WITH {_CLEANED}
SELECT reason_code, count(*) AS clients FROM clean_churn WHERE reason_code IS NOT NULL GROUP BY reason_code
"""

# Clients, churned clients, mean revenue and churn rate per segment.
CHURN_BY_SEGMENT_SQL = f"""WITH {_CLEANED}
SELECT s.segment, count(*) AS clients, count(c.client_id) AS churned, avg(s.monthly_revenue) AS avg_revenue,
       count(c.client_id) / count(*) AS churn_rate
FROM clean_sub s LEFT JOIN clean_churn c USING (client_id) GROUP BY s.segment
"""

# Revenue of churned clients and its share of all revenue.
LOST_REVENUE_SQL = f"""WITH {_CLEANED},
t AS (
  SELECT sum(s.monthly_revenue) AS total_revenue,
         sum(s.monthly_revenue) FILTER (WHERE c.client_id IS NOT NULL) AS lost_revenue
  FROM clean_sub s LEFT JOIN clean_churn c USING (client_id)
)
SELECT total_revenue, lost_revenue, CASE WHEN total_revenue = 0 THEN NULL ELSE lost_revenue / total_revenue END
  AS lost_share
FROM t
"""

# Churn rate per contract-start quarter of at least 50 clients; the highest rate (earliest on ties) is the peak.
CHURN_BY_QUARTER_COHORT_SQL = f"""WITH {_CLEANED},
q AS (
  SELECT year(s.contract_start) || 'Q' || quarter(s.contract_start) AS quarter, count(*) AS clients,
         count(c.client_id) AS churned, count(c.client_id) / count(*) AS churn_rate
  FROM clean_sub s LEFT JOIN clean_churn c USING (client_id)
  WHERE s.contract_start IS NOT NULL GROUP BY 1 HAVING count(*) >= 50
)
SELECT quarter, clients, churned, churn_rate,
       row_number() OVER (ORDER BY churn_rate DESC, quarter) = 1 AS is_peak
FROM q
"""

# Churn rate per revenue decile; a value's decile is one more than the inner edges strictly below it.
CHURN_BY_REVENUE_DECILE_SQL = f"""WITH {_CLEANED},
e AS (SELECT quantile_cont(monthly_revenue, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM clean_sub),
d AS (
  SELECT 1 + len(list_filter(e.edges, lambda x: x < s.monthly_revenue)) AS decile, count(*) AS clients,
         count(c.client_id) AS churned, avg(s.monthly_revenue) AS avg_revenue,
         count(c.client_id) / count(*) AS churn_rate
  FROM clean_sub s CROSS JOIN e LEFT JOIN clean_churn c USING (client_id) GROUP BY 1
)
SELECT decile, clients, churned, avg_revenue, churn_rate,
       row_number() OVER (ORDER BY churn_rate DESC, decile) = 1 AS is_peak
FROM d
"""

# Days from contract start to churn: summary, quartiles and the share under 90 days.
TIME_TO_CHURN_SQL = f"""WITH {_CLEANED},
t AS (
  SELECT floor(date_diff('second', s.contract_start, c.churn_date) / 86400)::BIGINT AS days
  FROM clean_churn c JOIN clean_sub s USING (client_id)
  WHERE c.churn_date IS NOT NULL AND s.contract_start IS NOT NULL
),
k AS (SELECT days FROM t WHERE days >= 0)
SELECT count(*) AS n, avg(days) AS mean, stddev_samp(days) AS std, min(days) AS min,
       quantile_cont(days, 0.25) AS q25, quantile_cont(days, 0.5) AS q50, quantile_cont(days, 0.75) AS q75,
       max(days) AS max, count(*) FILTER (WHERE days < 90) AS early,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE days < 90) / count(*) END AS early_share
FROM k
"""

# One row per ticket, without blocked clients, repeats and negative times.
CLEAN_SUPPORT_TICKETS_SQL = f"""WITH {_CLEANED}, {_TICKETS}
SELECT row_id, ticket_id, client_id, created_at, status, resolution_time_hours, resolution_time_filled, is_first_contact
FROM clean_tick
"""

# Tickets and first-contact resolutions of each client.
CLIENT_FCR_SQL = f"""WITH {_CLEANED}, {_TICKETS}
SELECT p.*, s.segment, s.monthly_revenue FROM per_client p LEFT JOIN clean_sub s USING (client_id)
"""

# Churn of clients whose tickets are mostly resolved at first contact, and of the others.
CHURN_BY_FCR_BUCKET_SQL = f"""WITH {_CLEANED}, {_TICKETS}
SELECT CASE WHEN client_fcr >= 0.5 THEN 'high' ELSE 'low' END AS bucket, count(*) AS clients, sum(churned) AS churned,
       sum(churned) / count(*) AS churn_rate
FROM per_client GROUP BY 1
"""

# First-contact resolutions over closed tickets per segment of known clients.
FCR_BY_SEGMENT_SQL = f"""WITH {_CLEANED}, {_TICKETS},
g AS (
  SELECT segment, count(*) FILTER (WHERE status = 'Closed') AS closed_tickets,
         count(*) FILTER (WHERE resolved_first) AS fcr_tickets
  FROM clean_tick JOIN clean_sub USING (client_id) GROUP BY segment
)
SELECT *, CASE WHEN closed_tickets > 0 THEN fcr_tickets / closed_tickets END AS fcr_rate FROM g
"""

# Share of each status among the tickets of churned and of retained clients; absent pairs count 0.
STATUS_MIX_BY_CHURN_SQL = f"""WITH {_CLEANED}, {_TICKETS},
t AS (SELECT status, (client_id IN (SELECT client_id FROM clean_churn))::INT AS churned FROM clean_tick WHERE status IS NOT NULL),
cells AS (SELECT * FROM (SELECT DISTINCT churned FROM t) CROSS JOIN (SELECT DISTINCT status FROM t))
SELECT c.churned, c.status, count(t.status) AS tickets, count(t.status) / sum(count(t.status)) OVER (PARTITION BY c.churned) AS share
FROM cells c LEFT JOIN t ON t.churned = c.churned AND t.status = c.status GROUP BY c.churned, c.status
"""

# Days from each ticket to its client's churn, within a year.
TICKET_TO_CHURN_LAG_SQL = f"""WITH {_CLEANED}, {_TICKETS},
k AS (
  SELECT floor(date_diff('second', t.created_at, c.churn_date) / 86400)::BIGINT AS lag
  FROM clean_tick t JOIN clean_churn c USING (client_id)
),
d AS (SELECT lag FROM k WHERE lag BETWEEN 0 AND 365)
SELECT count(*) AS n, avg(lag) AS mean, stddev_samp(lag) AS std, min(lag) AS min, quantile_cont(lag, 0.25) AS q25,
       quantile_cont(lag, 0.5) AS q50, quantile_cont(lag, 0.75) AS q75, max(lag) AS max,
       count(*) FILTER (WHERE lag < 30) AS early,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE lag < 30) / count(*) END AS early_share
FROM d
"""

# Rows before and after each cleaning step.
SUPPORT_CLEANING_SQL = f"""WITH {_CLEANED}, {_TICKETS},
known_churn AS (SELECT * FROM parsed WHERE client_id IN (SELECT client_id FROM clean_sub)),
possible AS (
  SELECT f.* FROM first_row f JOIN clean_sub s USING (client_id)
  WHERE f.churn_date IS NULL OR s.contract_start IS NULL OR f.churn_date >= s.contract_start
),
steps(step_order, step, table_name, rows_before, rows_after) AS (
  SELECT 1, 'exclude_error_log', 'subscribers', (SELECT count(*) FROM subscribers), (SELECT count(*) FROM sub) UNION ALL
  SELECT 1, 'exclude_error_log', 'support_tickets', (SELECT count(*) FROM support_tickets), (SELECT count(*) FROM seen_tickets) UNION ALL
  SELECT 1, 'exclude_error_log', 'churn_log', (SELECT count(*) FROM churn_log), (SELECT count(*) FROM parsed) UNION ALL
  SELECT 2, 'drop_exact_repeats', 'support_tickets', (SELECT count(*) FROM seen_tickets), (SELECT count(*) FROM distinct_tickets) UNION ALL
  SELECT 3, 'dedupe_ticket_id', 'support_tickets', (SELECT count(*) FROM distinct_tickets), (SELECT count(*) FROM one_each) UNION ALL
  SELECT 4, 'drop_orphans', 'churn_log', (SELECT count(*) FROM parsed), (SELECT count(*) FROM known_churn) UNION ALL
  SELECT 5, 'dedupe_client', 'churn_log', (SELECT count(*) FROM known_churn), (SELECT count(*) FROM first_row) UNION ALL
  SELECT 6, 'drop_impossible_dates', 'churn_log', (SELECT count(*) FROM first_row), (SELECT count(*) FROM possible) UNION ALL
  SELECT 7, 'observation_window', 'churn_log', (SELECT count(*) FROM possible), (SELECT count(*) FROM clean_churn)
)
SELECT step_order, step, table_name, rows_before, rows_before - rows_after AS removed, rows_after FROM steps
"""

# Ten counts of dirt in the raw sheets; NaN counts as missing.
SUPPORT_QUALITY_AUDIT_SQL = """
SELECT 'segment_spellings' AS check_name, count(DISTINCT segment) AS count FROM subscribers UNION ALL
SELECT 'segment_nulls', count(*) FROM subscribers WHERE segment IS NULL UNION ALL
SELECT 'contract_date_nulls', count(*) FROM subscribers WHERE contract_start_date IS NULL UNION ALL
SELECT 'revenue_nulls', count(*) FROM subscribers WHERE monthly_revenue IS NULL OR isnan(monthly_revenue) UNION ALL
SELECT 'ticket_id_repeats', count(*) - count(DISTINCT ticket_id) FROM support_tickets UNION ALL
SELECT 'negative_resolution', count(*) FROM support_tickets WHERE resolution_time_hours < 0 UNION ALL
SELECT 'resolution_nulls', count(*) FROM support_tickets WHERE resolution_time_hours IS NULL OR isnan(resolution_time_hours) UNION ALL
SELECT 'first_contact_nulls', count(*) FROM support_tickets WHERE is_first_contact IS NULL UNION ALL
SELECT 'orphan_churn_rows', count(*) FROM churn_log WHERE client_id NOT IN (SELECT client_id FROM subscribers) UNION ALL
SELECT 'blocked_clients', count(DISTINCT client_id) FROM error_log
"""

SUPPORT_SQL = {
    "support_quality_audit": SUPPORT_QUALITY_AUDIT_SQL,
    "support_cleaning": SUPPORT_CLEANING_SQL,
    "clean_support_tickets": CLEAN_SUPPORT_TICKETS_SQL,
    "client_fcr": CLIENT_FCR_SQL,
    "churn_by_fcr_bucket": CHURN_BY_FCR_BUCKET_SQL,
    "fcr_by_segment": FCR_BY_SEGMENT_SQL,
    "status_mix_by_churn": STATUS_MIX_BY_CHURN_SQL,
    "ticket_to_churn_lag": TICKET_TO_CHURN_LAG_SQL,
    "clean_subscribers": CLEAN_SUBSCRIBERS_SQL,
    "clean_churn_log": CLEAN_CHURN_LOG_SQL,
    "churn_reasons": CHURN_REASONS_SQL,
    "churn_by_segment": CHURN_BY_SEGMENT_SQL,
    "lost_revenue": LOST_REVENUE_SQL,
    "churn_by_quarter_cohort": CHURN_BY_QUARTER_COHORT_SQL,
    "churn_by_revenue_decile": CHURN_BY_REVENUE_DECILE_SQL,
    "time_to_churn": TIME_TO_CHURN_SQL,
}
