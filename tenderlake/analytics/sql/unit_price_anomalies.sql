SELECT id_oc, @clean(IDItem) AS id_item, product, unit, price, median(price) OVER peers AS median_price,
    count(*) OVER peers AS n_peers,
    CASE WHEN price > 5 * median_price THEN 'high' WHEN price * 5 < median_price THEN 'low' END AS direction
FROM @spend_lines WHERE product IS NOT NULL AND unit IS NOT NULL AND price > 0
WINDOW peers AS (PARTITION BY product, unit)
QUALIFY n_peers >= 10 AND direction IS NOT NULL
