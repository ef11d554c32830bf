WITH lines AS (
    SELECT supplier, day, spend, date_trunc('quarter', min(day) OVER (PARTITION BY supplier))::DATE AS cohort
    FROM @spend_lines WHERE supplier IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT supplier) AS cohort_size FROM lines GROUP BY cohort
)
SELECT cohort, date_diff('quarter', cohort, day)::INT AS age, cohort_size, count(DISTINCT supplier) AS n_active,
    n_active / cohort_size AS retention, sum(spend) AS spend
FROM lines JOIN sizes USING (cohort) GROUP BY cohort, age, cohort_size
