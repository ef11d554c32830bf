WITH lines AS (
    SELECT segment, product, unit, year, ln(price) AS y, @flag(EsTratoDirecto)::INT AS x FROM @spend_lines
    WHERE price > 0 AND product IS NOT NULL AND unit IS NOT NULL AND x IS NOT NULL
), centred AS (
    SELECT *, x - avg(x) OVER cell AS dx, y - avg(y) OVER cell AS dy FROM lines
    WINDOW cell AS (PARTITION BY product, unit, year) QUALIFY min(x) OVER cell < max(x) OVER cell
), fitted AS (
    SELECT *, sum(dx * dy) OVER own / sum(dx * dx) OVER own AS b FROM centred WINDOW own AS (PARTITION BY segment)
), segments AS (
    SELECT segment, count(DISTINCT (product, unit, year)) AS n_cells, count(*) AS n_lines, sum(x)::BIGINT AS n_direct,
        any_value(b) AS slope, sqrt(sum((dy - b * dx) ^ 2) / nullif(n_lines - n_cells - 1, 0) / sum(dx * dx)) AS s
    FROM fitted GROUP BY segment
)
SELECT segment, n_cells, n_lines, n_direct, exp(slope) AS price_ratio, exp(slope - 1.96 * s) AS ratio_low,
    exp(slope + 1.96 * s) AS ratio_high
FROM segments
