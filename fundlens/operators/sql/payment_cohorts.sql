-- Members by month of joining, and how many of them settled a bill in each month since.
WITH joined AS (
  SELECT member_id, CAST(date_trunc('month', joined_at) AS DATE) AS cohort_month FROM members
), cohorts AS (
  SELECT cohort_month, count(*) AS members FROM joined WHERE cohort_month < DATE '2026-03-01' GROUP BY cohort_month
), months AS (
  SELECT cohort_month, members, unnest(range(date_diff('month', cohort_month, DATE '2026-03-01'))) AS months_since FROM cohorts
), payers AS (
  SELECT cohort_month, date_diff('month', cohort_month, settled_at) AS months_since, count(DISTINCT member_id) AS payers
  FROM joined JOIN bills USING (member_id)
  WHERE settled_at >= cohort_month AND settled_at < DATE '2026-03-01'
  GROUP BY ALL
)
SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, members, coalesce(payers, 0) AS payers,
       coalesce(payers, 0) / members AS payer_share
FROM months LEFT JOIN payers USING (cohort_month, months_since)
