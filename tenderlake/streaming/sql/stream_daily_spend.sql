SELECT day, region, count(*) AS n_lines, count(DISTINCT id_oc) AS n_orders, sum(spend) AS spend
FROM @spend_lines GROUP BY day, region
