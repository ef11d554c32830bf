WITH tenders AS (
    SELECT count(*) AS n, count(@clean(RutProveedor)) AS with_rut,
        count(*) FILTER (@amount(MontoEstimado) > 1e10) AS n_outliers
    FROM licitaciones WHERE @clean(CodigoExterno) IS NOT NULL
), orders AS (
    SELECT count(*) AS n, count(@body(RutSucursal)) AS with_rut,
        count(*) FILTER (@amount(MontoTotalOC) > 1e10) AS n_outliers
    FROM ordenes_compra WHERE @clean(ID) IS NOT NULL
), facts AS (
    SELECT 'licitaciones' AS item, 'v_fact_licitaciones_clean' AS view_name, * FROM tenders
    UNION ALL SELECT 'ordenes', 'v_fact_ordenes_compra_clean', * FROM orders
)
SELECT 'suppliers' AS section, item, count(fuente)::DOUBLE AS value
FROM facts LEFT JOIN @supplier_mentions ON fuente = item GROUP BY item
UNION ALL SELECT 'outliers', item, n_outliers FROM facts
UNION ALL SELECT 'match_rate', item, CASE WHEN with_rut > 0 THEN 100 END FROM facts
UNION ALL SELECT 'views', view_name, n - n_outliers FROM facts
UNION ALL SELECT 'views', 'v_fact_licitaciones_dated', n FROM tenders
UNION ALL (
    SELECT 'undated', item, count(*) AS n
    FROM (
        SELECT @upper(Estado) AS item FROM licitaciones
        WHERE @clean(CodigoExterno) IS NOT NULL AND @date(FechaCreacion) IS NULL
    )
    GROUP BY item ORDER BY n DESC, item NULLS LAST LIMIT 5
)
