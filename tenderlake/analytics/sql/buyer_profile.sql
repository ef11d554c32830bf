WITH lines AS (
    SELECT buyer, year, id_oc, supplier, spend, @flag(EsTratoDirecto) AS is_direct, @flag(EsCompraAgil) AS is_quick
    FROM @spend_lines WHERE buyer IS NOT NULL
), totals AS (
    SELECT buyer, year, count(DISTINCT id_oc) AS n_orders, count(DISTINCT supplier) AS n_suppliers, sum(spend) AS spend,
        sum(if(is_direct, spend, 0)) AS direct_spend, sum(if(is_quick, spend, 0)) AS quick_spend
    FROM lines GROUP BY buyer, year
), typical AS (
    SELECT buyer, year, median(spend) AS median_order
    FROM (SELECT buyer, year, sum(spend) AS spend FROM lines GROUP BY buyer, year, id_oc) GROUP BY buyer, year
), favourites AS (
    SELECT buyer, year, supplier AS top_supplier, sum(spend) AS top_supplier_spend
    FROM lines WHERE supplier IS NOT NULL GROUP BY buyer, year, supplier
    QUALIFY row_number() OVER (PARTITION BY buyer, year ORDER BY sum(spend) DESC, supplier) = 1
)
SELECT * FROM totals JOIN typical USING (buyer, year) LEFT JOIN favourites USING (buyer, year)
