WITH offers AS (
    SELECT tender, @clean(CodigoItem) AS item, @body(RutProveedor) AS supplier,
        min(@amount(MontoUnitarioOferta)) AS price, coalesce(bool_or(@amount(CantidadAdjudicada) > 0), false) AS won
    FROM @current_tenders WHERE @amount(MontoUnitarioOferta) > 0 GROUP BY ALL
)
SELECT *, count(*) OVER rivals AS n_offers, rank() OVER (rivals ORDER BY price) AS price_rank,
    min(price) FILTER (won) OVER rivals AS winning_price, price / winning_price AS price_ratio,
    price < winning_price AS passed_over
FROM offers WHERE item IS NOT NULL AND supplier IS NOT NULL
WINDOW rivals AS (PARTITION BY tender, item)
