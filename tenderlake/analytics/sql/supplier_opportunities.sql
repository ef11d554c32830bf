WITH tenders AS (
    SELECT tender, max(@upper(Estado)) AS state, max(@region(RegionUnidad)) AS region,
        max(@date(FechaCierre)) AS closes_at, unnest(list(DISTINCT @product(CodigoProductoONU))) AS product
    FROM @current_tenders GROUP BY tender
), experience AS (
    SELECT supplier, product, region, count(DISTINCT id_oc) AS n_orders FROM @spend_lines
    WHERE supplier IS NOT NULL GROUP BY supplier, product, region
), scores AS (
    SELECT supplier, tender, max(n_orders) AS score, closes_at
    FROM tenders JOIN experience USING (product, region) WHERE state = 'PUBLICADA' GROUP BY ALL
)
SELECT supplier,
    (row_number() OVER (PARTITION BY supplier ORDER BY score DESC, closes_at DESC NULLS LAST, tender))::INT AS rank,
    tender, score, closes_at
FROM scores QUALIFY rank <= 5
