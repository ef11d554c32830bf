WITH sales AS (
    SELECT year, product, sum(spend) AS spend FROM @spend_lines
    WHERE supplier IS NOT NULL AND product IS NOT NULL GROUP BY year, product, supplier
), shares AS (
    SELECT *, spend / sum(spend) OVER (PARTITION BY year, product) AS share FROM sales WHERE spend > 0
)
SELECT year, product, count(*) AS n_suppliers, sum(spend) AS spend, 10000 * sum(share * share) AS hhi,
    max(share) AS top1_share, list_sum(max(share, 4)) AS top4_share
FROM shares GROUP BY year, product
