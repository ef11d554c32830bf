WITH gaps AS (
    SELECT buyer, supplier, id_oc, day, spend, day - lag(day) OVER (PARTITION BY buyer, supplier ORDER BY day) AS gap
    FROM @spend_lines WHERE buyer IS NOT NULL AND supplier IS NOT NULL AND @flag(EsTratoDirecto)
), runs AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY buyer, supplier ORDER BY day) AS run FROM gaps
)
SELECT buyer, supplier, min(day) AS first_day, max(day) AS last_day, count(DISTINCT id_oc) AS n_orders,
    sum(spend) AS spend
FROM runs GROUP BY buyer, supplier, run HAVING n_orders >= 3
