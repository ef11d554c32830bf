WITH prices AS (
    SELECT segment, product, unit, year, median(price) AS price FROM @spend_lines
    WHERE price > 0 GROUP BY segment, product, unit, year
)
SELECT this.segment, this.year, count(*) AS n_goods, geomean(this.price / before.price) AS price_ratio
FROM prices AS this
JOIN prices AS before ON this.product = before.product AND this.unit = before.unit AND this.year = before.year + 1
GROUP BY ALL
