WITH totals AS (
    SELECT region, month, count(DISTINCT id_oc) AS n_orders, sum(spend) AS spend
    FROM @spend_lines GROUP BY region, month
), months AS (
    SELECT date_trunc('month', day)::DATE AS month, count(*) FILTER (isodow(day) <= 5) AS working_days
    FROM generate_series(DATE '2022-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days(day) GROUP BY ALL
), dense AS (
    SELECT month, region, sum(n_orders)::BIGINT AS n_orders, sum(spend) AS spend
    FROM (
        SELECT * FROM totals
        UNION ALL SELECT region, unnest((SELECT list(month) FROM months)), 0, 0
        FROM (SELECT DISTINCT region FROM totals)
    )
    GROUP BY month, region
)
SELECT dense.*, spend / working_days AS spend_per_working_day,
    sum(spend) OVER (PARTITION BY region, year(month) ORDER BY month) AS spend_ytd,
    lag(spend, 12) OVER (PARTITION BY region ORDER BY month) AS spend_prior_year
FROM dense JOIN months USING (month)
